"""Replacing stored tables: complete or not at all, written once, old rows kept until the next refresh."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from reviewhouse.sources import forget_previous, overwrite_table, read_table, sinks


def ids(spark, path) -> list[int]:
    return sorted(r.id for r in read_table(spark, path).collect())


def test_a_failed_refresh_leaves_the_table_and_the_next_one_succeeds(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    overwrite_table(spark.range(5), path)
    late = F.when(F.col("id") > 90, F.raise_error(F.lit("broken row")).cast("long")).otherwise(F.col("id"))
    for _ in range(2):
        with pytest.raises(Exception, match="broken row"):
            overwrite_table(spark.range(100).repartition(4).select(late.alias("id")), path)
        assert ids(spark, path) == list(range(5))
    overwrite_table(spark.range(3), path)
    assert ids(spark, path) == [0, 1, 2]


def test_a_stop_just_before_the_switch_leaves_the_old_table(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "table")
    overwrite_table(spark.range(5), path)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "make_folder", stop)
        with pytest.raises(KeyboardInterrupt):
            overwrite_table(spark.range(9), path)
    assert ids(spark, path) == list(range(5))


def test_a_first_write_that_stops_leaves_no_table(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "table")
    monkeypatch.setattr(sinks, "make_folder", lambda *args: None)
    overwrite_table(spark.range(5), path)
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)


def test_a_job_may_replace_the_table_that_it_reads(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    overwrite_table(spark.range(4), path)
    for size in (8, 16, 32):
        before = read_table(spark, path)
        overwrite_table(before.unionByName(before), path)
        # A reader that began before the switch still finds its rows.
        assert before.count() == size // 2
        assert read_table(spark, path).count() == size


def test_rows_are_written_once(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    overwrite_table(spark.range(1000).mapInArrow(count, "id long"), path)
    assert seen.value == 1000
    stored = glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True)
    assert {os.path.relpath(f, path).split(os.sep)[0] for f in stored} == {"a"}


def test_partitions_without_rows_go_and_old_rows_can_be_forgotten(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    rows = spark.range(40).withColumn("month", (F.col("id") % 4).cast("string"))
    overwrite_table(rows, path, partition_by="month")
    overwrite_table(rows.where("month != '2'"), path, partition_by="month")
    assert {r.month for r in read_table(spark, path, rows.schema).collect()} == {"0", "1", "3"}
    assert os.path.isdir(os.path.join(path, "a", "month=2"))
    forget_previous(spark, path)
    assert not os.path.isdir(os.path.join(path, "a", "month=2"))
    assert read_table(spark, path).count() == 30
    overwrite_table(rows, path, partition_by="month")
    assert read_table(spark, path).count() == 40
