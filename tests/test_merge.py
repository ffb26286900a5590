"""Keyed merges of listings and profiles: one whole input row per id, stable on rerun."""

from __future__ import annotations

import os

from compare import as_bag

from reviewhouse import schemas
from reviewhouse.operators import merge
from reviewhouse.streaming.tables import VersionedTable


def _listings(spark, rows):
    names = schemas.RAW_BUSINESS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.RAW_BUSINESS)


# Made-up listings: a re-crawl with other counts, an exact repeat, a rename and a missing id.
ROWS = [
    dict(business_id="b1", name="Alder", review_count=10, stars=4.0, attributes={"WiFi": "u'free'"}),
    dict(business_id="b1", name="Alder Cafe", review_count=12, stars=3.5, attributes=None),
    dict(business_id="b2", name="Birch", review_count=None, stars=2.0),
    dict(business_id="b2", name="Birch", review_count=None, stars=2.0),
    dict(business_id=None, name="Nameless", review_count=1),
]


def test_merge_keeps_one_whole_row_per_id(spark, scratch_dir):
    table = VersionedTable(spark, os.path.join(scratch_dir, "business"), schemas.RAW_BUSINESS)
    incoming = _listings(spark, ROWS)
    quarantine = os.path.join(scratch_dir, "quarantine")
    first = merge.merge_into(table, incoming, "business_id", merge.listing_preference(), quarantine)
    rows = {r.business_id: r for r in first.collect()}
    assert set(rows) == {"b1", "b2"}
    inputs = as_bag(incoming.collect())
    assert all(as_bag([r])[0] in inputs for r in rows.values())
    assert rows["b1"].name == "Alder Cafe"
    second = merge.merge_into(table, incoming, "business_id", merge.listing_preference(), quarantine)
    assert as_bag(second.collect()) == as_bag(first.collect())
    assert table.versions() == [0, 1]
    held = spark.read.parquet(quarantine).collect()
    assert [r.name for r in held] == ["Nameless", "Nameless"]


def test_later_merge_replaces_stored_rows(spark, scratch_dir):
    table = VersionedTable(spark, os.path.join(scratch_dir, "business"), schemas.RAW_BUSINESS)
    quarantine = os.path.join(scratch_dir, "quarantine")
    merge.merge_into(table, _listings(spark, ROWS[:1]), "business_id", merge.listing_preference(), quarantine)
    update = [dict(business_id="b1", name="Renamed", review_count=1, stars=1.0), dict(business_id="b3", name="New")]
    out = merge.merge_into(table, _listings(spark, update), "business_id", merge.listing_preference(), quarantine)
    assert sorted((r.business_id, r.name) for r in out.collect()) == [("b1", "Renamed"), ("b3", "New")]


def test_catalogue_merges_on_a_sample_folder(spark):
    from conftest import sample

    from reviewhouse.plans import catalogue

    folder = sample("odd")
    for name, source, key in (
        ("business_listing_upsert", "business_listings", "business_id"),
        ("user_profile_upsert", "reviewer_profiles", "user_id"),
    ):
        merged = getattr(catalogue, name)(spark, folder)
        raw = spark.read.parquet(f"{folder}/{source}.parquet").select(*merged.columns)
        rows = merged.collect()
        ids = [getattr(r, key) for r in rows]
        assert len(ids) == len(set(ids))
        assert set(ids) == {getattr(r, key) for r in raw.collect() if getattr(r, key) is not None}
        inputs = set(as_bag(raw.collect()))
        assert all(row in inputs for row in as_bag(rows))
