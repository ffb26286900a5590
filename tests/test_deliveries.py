"""Delivered reviews: the same tables as a full build, once each, whatever was stopped before."""

from __future__ import annotations

import os

import pytest
from compare import as_bag
from conftest import sample
from pyspark.sql import functions as F

from reviewhouse.plans import deliveries
from reviewhouse.plans.deliveries import add_reviews, apply_deliveries
from reviewhouse.plans.erasure import erase_reviewers
from reviewhouse.plans.jobs import GOLD_TABLES, Warehouse
from reviewhouse.sources import RawInputs, add_part, overwrite_table, read_table

TABLES = [("bronze", "review"), ("silver", "review"), *[("gold", name) for name in GOLD_TABLES]]


def contents(wh: Warehouse) -> dict:
    rows = {t: as_bag(wh.stored_table(*t).collect()) for t in TABLES}
    return rows | {"summary": as_bag(wh.summary_view().collect())}


@pytest.fixture(scope="module")
def raw():
    return RawInputs.in_folder(sample("odd"))


@pytest.fixture(scope="module")
def full(spark, raw, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("full")), as_of="2025-01-01")
    wh.run(raw)
    return contents(wh)


@pytest.fixture()
def early(spark, raw, scratch_dir):
    """A warehouse of the reviews before 2023."""
    path = os.path.join(scratch_dir, "early")
    raw.read_review(spark).where("date < '2023'").write.parquet(path)
    wh = Warehouse(spark, os.path.join(scratch_dir, "warehouse"), as_of="2025-01-01")
    wh.run(raw.with_source("review", path))
    return wh


@pytest.fixture()
def late(spark, raw):
    rows = raw.read_review(spark).where("date >= '2023'")
    return [("y2023", rows.where("date < '2024'")), ("rest", rows.where("date >= '2024'")), ("none", rows.limit(0))]


def test_tables_equal_a_full_build_and_a_second_time_adds_nothing(early, late, full):
    report = as_bag(apply_deliveries(early, late).collect())
    assert report and contents(early) == full
    assert as_bag(apply_deliveries(early, reversed(late)).collect()) == report
    assert contents(early) == full


def test_a_stopped_delivery_is_finished_by_a_rerun(early, late, full, monkeypatch):
    whole = add_part
    for layer in ("silver", "gold"):

        def stop(df, path, *args, **options):
            if f"/{layer}/" in path:
                raise KeyboardInterrupt
            whole(df, path, *args, **options)

        monkeypatch.setattr(deliveries, "add_part", stop)
        with pytest.raises(KeyboardInterrupt):
            add_reviews(early, *late[0])
    monkeypatch.setattr(deliveries, "add_part", whole)
    apply_deliveries(early, late)
    assert contents(early) == full


def test_erased_reviewers_do_not_come_back_with_a_repeated_delivery(spark, early, late):
    apply_deliveries(early, late)
    ids = late[0][1].where("user_id is not null").select("user_id").distinct().orderBy("user_id").limit(3)
    erase_reviewers(early, ids)
    left = contents(early)
    apply_deliveries(early, late)
    assert contents(early) == left
    assert early.gold_table("fact_review").join(ids, "user_id").isEmpty()


def test_a_delivery_reads_no_old_reviews(early, late):
    apply_deliveries(early, late)
    files = early.summary_view().inputFiles()
    assert files and not any("/fact_review/" in f and "/totals/" not in f for f in files)


def test_half_written_additions_are_not_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    overwrite_table(spark.range(3), path)
    broken = F.when(F.col("id") > 90, F.raise_error(F.lit("broken row")).cast("long")).otherwise(F.col("id"))
    with pytest.raises(Exception, match="broken row"):
        add_part(spark.range(100).repartition(4).select(broken.alias("id")), path, "more")
    assert read_table(spark, path).count() == 3
    add_part(spark.range(5), path, "more")
    add_part(spark.range(50), path, "more")
    assert read_table(spark, path).count() == 8
    with pytest.raises(ValueError):
        add_part(spark.range(5), path, "../elsewhere")
