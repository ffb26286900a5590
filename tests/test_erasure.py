"""Erasing reviewers: later layers equal a rebuild, no file keeps an id, and asking again is harmless."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from compare import as_bag
from conftest import sample
from pyspark.sql import functions as F

from reviewhouse.operators import erasure
from reviewhouse.plans.erasure import PROFILE_TABLES, REVIEW_TABLES, erase_reviewers
from reviewhouse.plans.jobs import Warehouse
from reviewhouse.sources import RawInputs

TABLES = REVIEW_TABLES + PROFILE_TABLES


def files_under(folder: str) -> dict[str, float]:
    found = glob.glob(os.path.join(glob.escape(folder), "**", "*"), recursive=True)
    return {f: os.path.getmtime(f) for f in found if os.path.isfile(f)}


def words_in(folder: str) -> set[str]:
    """Every piece of every text value in any Parquet file under a folder."""
    words: set[str] = set()
    for path in files_under(folder):
        if path.endswith(".parquet"):
            for column in pq.ParquetFile(path).read().columns:
                if str(column.type) == "string":
                    words.update(p.strip() for v in column.to_pylist() if v is not None for p in v.split(","))
    return words


@pytest.fixture()
def stored(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir, as_of="2025-01-01")
    wh.run(RawInputs.in_folder(sample("odd")))
    return wh


@pytest.fixture()
def requests(spark):
    profiles = spark.read.parquet(os.path.join(sample("odd"), "reviewer_profiles.parquet"))
    return profiles.where(F.col("member_since").startswith("2021")).select("user_id")


def test_erased_ids_are_in_no_file_and_later_layers_equal_a_rebuild(spark, stored, requests, scratch_dir):
    ids = {r.user_id for r in requests.collect()} - {None}
    assert ids & words_in(scratch_dir)
    before = {t: stored.stored_table(*t).count() for t in TABLES}
    report = {(r.layer, r.table_name): r.rows_removed for r in erase_reviewers(stored, requests).collect()}
    assert not ids & words_in(scratch_dir)
    assert report == {t: n - stored.stored_table(*t).count() for t, n in before.items()}
    assert all(report.values())
    # The summary view reads the cleaned tables.
    after = {t: as_bag(stored.stored_table(*t).collect()) for t in TABLES}
    summary = as_bag(spark.table("vw_business_performance_summary").collect())
    for entity in ("review", "user"):
        stored.clean_silver(entity)
    stored.build_gold()
    assert after == {t: as_bag(stored.stored_table(*t).collect()) for t in TABLES}
    assert summary == as_bag(stored.summary_view().collect())


def test_erasing_again_writes_nothing(spark, stored, requests, scratch_dir):
    erase_reviewers(stored, requests)
    files = files_under(os.path.join(scratch_dir, "bronze")) | files_under(os.path.join(scratch_dir, "gold"))
    assert not any(r.rows_removed for r in erase_reviewers(stored, requests).collect())
    assert files == files_under(os.path.join(scratch_dir, "bronze")) | files_under(os.path.join(scratch_dir, "gold"))


def test_an_interrupted_erasure_is_finished_by_the_next(spark, stored, requests, scratch_dir, monkeypatch):
    ids = {r.user_id for r in requests.collect()} - {None}

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(stored, "build_gold_table", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            erase_reviewers(stored, requests)
    assert ids & words_in(scratch_dir)
    erase_reviewers(stored, requests)
    assert not ids & words_in(scratch_dir)


def test_friend_lists_keep_order_repeats_and_untouched_text(spark):
    """Made-up friend lists."""
    lists = {
        "a, gone, b, a": "a, b, a",
        "gone": "None",
        " gone ,, ": "None",
        "gone, b, ": "b, ",
        "a ,b,  a": "a ,b,  a",
        "None": "None",
        "Gone, gone2": "Gone, gone2",
        "": "",
        None: None,
    }
    users = spark.createDataFrame([(None, f) for f in lists for _ in range(2)], "user_id string, friends string")
    ids = spark.createDataFrame([("gone",), ("nobody",)], "user_id string")
    got = as_bag(erasure.without_friends(users, ids).select("friends").collect())
    assert got == as_bag([(f,) for f in lists.values() for _ in range(2)])
