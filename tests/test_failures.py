"""Loads and parses that must fail rather than produce wrong rows."""

from __future__ import annotations

import os

import pytest

from reviewhouse import schemas
from reviewhouse.operators import gold, silver
from reviewhouse.sources import read_input


def test_malformed_json_line_aborts_the_load(spark, scratch_dir):
    # A made-up export whose second line is broken.
    path = os.path.join(scratch_dir, "business.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"business_id": "b1", "is_open": 1}\n{oops\n')
    with pytest.raises(Exception):
        read_input(spark, path, schemas.RAW_BUSINESS, "json").collect()


def test_csv_lookup_reads_every_value_as_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "states.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Name,Abbreviation,Region\n Pennsylvania , pa ,Northeast\nGuam,GU,\n")
    rows = read_input(spark, path, schemas.RAW_STATE, "csv").collect()
    assert [tuple(r) for r in rows] == [(" Pennsylvania ", " pa ", "Northeast"), ("Guam", "GU", None)]


def test_bare_review_date_fails_the_review_fact(spark):
    # A made-up review that passes the text cutoff but has no time of day.
    raw = spark.createDataFrame(
        [("r1", "u1", "b1", 4.0, 0, 0, 0, "fine", "2021-03-04")], schemas.RAW_REVIEW
    )
    fact = gold.fact_review(silver.silver_review(raw.select(*schemas.BRONZE_REVIEW_COLUMNS)))
    with pytest.raises(Exception, match="malformed review date"):
        fact.collect()


def test_review_without_ids_is_dropped_before_parsing(spark):
    raw = spark.createDataFrame(
        [(None, "u1", "b1", 4.0, 0, 0, 0, "x", "not a date")], schemas.RAW_REVIEW
    )
    fact = gold.fact_review(silver.silver_review(raw.select(*schemas.BRONZE_REVIEW_COLUMNS)))
    assert fact.count() == 0
