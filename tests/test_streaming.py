"""Streaming jobs against brute-force answers, including a stop and restart between files."""

from __future__ import annotations

import os
import time

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from compare import as_bag
from conftest import sample

from reviewhouse.streaming import jobs
from reviewhouse.streaming.tables import VersionedTable

COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]
ARROW = pa.schema(
    [
        ("review_id", pa.string()), ("user_id", pa.string()), ("business_id", pa.string()),
        ("stars", pa.float64()), ("useful", pa.int64()), ("funny", pa.int64()), ("cool", pa.int64()),
        ("text", pa.string()), ("date", pa.string()),
    ]
)

# Made-up feed rows: a repeat delivered later, an edit of an earlier review, a
# late arrival, invalid dates and a missing id, spread over three files.
FILES = [
    [
        ("r1", "u1", "b1", 5.0, 1, 0, 0, "great", "2021-03-04 10:00:00"),
        ("r2", "u2", "b1", 2.0, 0, 0, 0, "meh", "2021-03-05 11:00:00"),
        ("r3", "u1", "b2", None, 0, 0, 0, "no stars", "2021-04-01 09:00:00"),
        ("r9", "u3", "b2", 4.0, 0, 0, 0, "bare date", "2021-04-02"),
    ],
    [
        ("r1", "u1", "b1", 5.0, 1, 0, 0, "great", "2021-03-04 10:00:00"),
        ("r4", "u3", "b2", 4.0, 2, 1, 0, "late", "2020-06-30 23:00:00"),
        (None, "u4", "b3", 3.0, 0, 0, 0, "no id", "2021-05-01 08:00:00"),
        ("r2", "u2", "b1", 4.0, 0, 0, 0, "edited", "2021-03-05 11:00:00"),
    ],
    [
        ("r5", "u2", None, 1.0, 0, 0, 0, "no business", "2021-05-02 08:00:00"),
        ("r6", "u5", "b3", 3.0, 0, 0, 0, "feb", "2021-02-30 10:00:00"),
        ("r4", "u3", "b2", 1.0, 2, 1, 0, "edited late", "2020-06-30 23:00:00"),
    ],
]


def _write_feed(folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(FILES[:upto]):
        path = os.path.join(folder, f"feed-{i:03d}.parquet")
        if not os.path.exists(path):
            table = pa.Table.from_pylist([dict(zip(COLUMNS, r)) for r in rows], schema=ARROW)
            pq.write_table(table, path)
            time.sleep(0.05)


def _expected():
    arrived = [(f, i, r) for f, rows in enumerate(FILES) for i, r in enumerate(rows)]
    valid_date = {"2021-03-04 10:00:00", "2021-03-05 11:00:00", "2021-04-01 09:00:00",
                  "2020-06-30 23:00:00", "2021-05-01 08:00:00", "2021-05-02 08:00:00"}
    valid = [(f, i, r) for f, i, r in arrived if r[0] is not None and r[8] in valid_date]
    first, last = {}, {}
    for f, i, r in valid:
        first.setdefault(r[0], r)
        last[r[0]] = r
    return [r for _, _, r in valid], list(first.values()), list(last.values())


def _run_all(spark, feed, tables):
    jobs.finish(jobs.start_ingest(spark, feed, tables, max_files_per_trigger=1))
    jobs.finish(jobs.start_dedup(spark, tables))
    jobs.finish(jobs.start_monthly_counts(spark, tables))
    jobs.finish(jobs.start_review_upsert(spark, feed, tables, max_files_per_trigger=1))


@pytest.mark.parametrize("restart", [False, True])
def test_stream_jobs_match_brute_force(spark, scratch_dir, restart):
    feed = os.path.join(scratch_dir, "feed")
    tables = jobs.StreamTables(os.path.join(scratch_dir, "tables"))
    if restart:
        _write_feed(feed, 1)
        _run_all(spark, feed, tables)
        _write_feed(feed, 2)
        _run_all(spark, feed, tables)
    _write_feed(feed, 3)
    _run_all(spark, feed, tables)
    _run_all(spark, feed, tables)

    valid, first, last = _expected()
    bronze = jobs.review_rows(jobs.bronze_table(spark, tables))
    assert as_bag(bronze.collect()) == as_bag(valid)
    quarantined = jobs.quarantine_table(spark, tables).collect()
    assert sorted((r.review_id or "", r.reason) for r in quarantined) == [
        ("", "missing_review_id"), ("r6", "malformed_date"), ("r9", "malformed_date")
    ]
    dedup = jobs.review_rows(jobs.dedup_table(spark, tables))
    assert as_bag(dedup.collect()) == as_bag(first)
    upserted = VersionedTable(spark, tables.reviews, jobs.ARRIVED_REVIEW).latest()
    assert as_bag(jobs.review_rows(upserted).collect()) == as_bag(last)

    ratings = {
        r.business_id: (r.reviews, r.avg_stars, str(r.last_review_at))
        for r in VersionedTable(spark, tables.ratings, jobs.BUSINESS_RATING).latest().collect()
    }
    assert ratings == {
        "b1": (2, 3.5, "2021-03-05 11:00:00"),
        "b2": (2, 4.0, "2021-04-01 09:00:00"),
    }
    months = {
        r.month: (r.reviews, r.avg_stars)
        for r in VersionedTable(spark, tables.months, jobs.MONTHLY_COUNT).latest().collect()
    }
    assert months == {"2021-03": (4, 4.0), "2021-04": (1, None), "2020-06": (2, 2.5), "2021-05": (1, 1.0)}


def _forget_last_commit(tables, job):
    """Make a job repeat its last batch, as after a crash between its write and its commit."""
    commits = os.path.join(tables.checkpoint(job), "commits")
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_replayed_batches_count_once(spark, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    tables = jobs.StreamTables(os.path.join(scratch_dir, "tables"))
    _write_feed(feed, 3)
    _run_all(spark, feed, tables)

    def stored():
        frames = [
            jobs.bronze_table(spark, tables),
            jobs.dedup_table(spark, tables),
            VersionedTable(spark, tables.ratings, jobs.BUSINESS_RATING).latest(),
            VersionedTable(spark, tables.months, jobs.MONTHLY_COUNT).latest(),
            VersionedTable(spark, tables.reviews, jobs.ARRIVED_REVIEW).latest(),
        ]
        return [as_bag(frame.collect()) for frame in frames]

    before = stored()
    for job in ("ingest", "dedup", "months", "upsert"):
        _forget_last_commit(tables, job)
    _run_all(spark, feed, tables)
    assert stored() == before


def test_catalogue_streams_on_a_sample_folder(spark):
    from reviewhouse.plans import catalogue

    folder = sample("sf0.01")
    con = duckdb.connect()
    con.execute(
        f"CREATE VIEW feed AS SELECT *, file_row_number AS pos FROM read_parquet('{folder}/review_posts.parquet', file_row_number=true)"
    )
    valid = """review_id IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL"""
    cols = ", ".join(COLUMNS)
    ingested = con.execute(f"SELECT {cols} FROM feed WHERE {valid}").fetchall()
    assert as_bag(catalogue.review_stream_ingest(spark, folder).collect()) == as_bag(ingested)
    first = con.execute(
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY pos) AS k FROM feed WHERE {valid}) WHERE k = 1"
    ).fetchall()
    assert as_bag(catalogue.review_stream_dedup(spark, folder).collect()) == as_bag(first)
    last = con.execute(
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY pos DESC) AS k FROM feed WHERE {valid}) WHERE k = 1"
    ).fetchall()
    assert as_bag(catalogue.incremental_review_upsert(spark, folder).collect()) == as_bag(last)
    months = con.execute(
        f"SELECT substr(date, 1, 7), count(*), avg(stars) FROM feed WHERE {valid} GROUP BY 1"
    ).fetchall()
    assert as_bag(catalogue.streaming_monthly_review_counts(spark, folder).collect()) == as_bag(months)
    ratings = con.execute(
        f"""SELECT business_id, count(*), avg(stars), max(strptime(date, '%Y-%m-%d %H:%M:%S'))
            FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY pos) AS k FROM feed WHERE {valid})
            WHERE k = 1 AND business_id IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert as_bag(catalogue.streaming_business_rating_upsert(spark, folder).collect()) == as_bag(ratings)
