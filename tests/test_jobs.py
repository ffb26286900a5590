"""Stored warehouse jobs: reruns replace tables, counts are observed, stored layers match lazy ones."""

from __future__ import annotations

import pytest
from compare import as_bag
from conftest import sample

from reviewhouse.operators import reports
from reviewhouse.plans import catalogue
from reviewhouse.plans.jobs import GOLD_TABLES, Warehouse
from reviewhouse.session import WAREHOUSE_CONF
from reviewhouse.sources import RawInputs


def test_rerun_replaces_every_table(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir, as_of="2025-01-01")
    raw = RawInputs.in_folder(sample("sf0.001"))
    first = wh.load_all(raw)
    gold_first = {r.table_name: r.row_count for r in wh.build_gold().collect()}
    second = Warehouse(spark, scratch_dir, as_of="2025-01-01").load_all(raw)
    gold_second = {r.table_name: r.row_count for r in wh.build_gold().collect()}
    assert first == second
    assert gold_first == gold_second
    assert set(gold_first) == set(GOLD_TABLES) | {"vw_business_performance_summary"}
    assert wh.bronze_table("review").count() == first[1].rows_kept
    assert wh.gold_table("fact_review").count() == gold_first["fact_review"]


def test_silver_reads_the_recorded_bronze_count(spark, scratch_dir):
    raw = RawInputs.in_folder(sample("sf0.001"))
    Warehouse(spark, scratch_dir).load_bronze(raw, "user")
    writer = Warehouse(spark, scratch_dir)
    writer.load_bronze(raw, "business")
    writer.save_load_counts()
    later = Warehouse(spark, scratch_dir)
    count = later.clean_silver("business")
    assert count.rows_read == writer.recorded("bronze", "business").rows_kept


def test_reports_over_stored_gold_match_the_lazy_chain(spark, scratch_dir):
    folder = sample("sf0.01")
    wh = Warehouse(spark, scratch_dir, as_of="2025-01-01")
    wh.run(RawInputs.in_folder(folder))
    stored = wh.stored_layers()
    got = reports.report_regional(
        stored.dim_business_data, stored.dim_state_mapping, stored.fact_business_data, stored.fact_review
    )
    assert as_bag(got.collect()) == as_bag(catalogue.report_regional(spark, folder).collect())


def test_named_table_sink_replaces_on_rerun(spark):
    folder = sample("sf0.001")
    first = catalogue.sink_overwrite_table(spark, folder).collect()
    second = catalogue.sink_overwrite_table(spark, folder).collect()
    assert as_bag(first) == as_bag(second)
    assert spark.catalog.tableExists("reviewhouse_silver_state")
    assert len(second) == catalogue.silver_state_clean(spark, folder).count()


def test_stored_gold_tables_equal_the_lazy_chain(spark, scratch_dir):
    folder = sample("odd")
    wh = Warehouse(spark, scratch_dir, as_of="2025-01-01")
    wh.run(RawInputs.in_folder(folder))
    lazy = catalogue.layers(spark, folder)
    for name in GOLD_TABLES:
        stored = wh.gold_table(name)
        derived = getattr(lazy, name)
        if name in ("dim_category", "bridge_business_category"):
            # Ids are numbered per build; compare through the names they stand for.
            stored = stored if name == "dim_category" else stored.join(wh.gold_table("dim_category"), "category_id")
            derived = derived if name == "dim_category" else derived.join(lazy.dim_category, "category_id")
            stored, derived = stored.select(sorted(stored.columns)), derived.select(sorted(derived.columns))
        assert as_bag(stored.collect()) == as_bag(derived.select(*stored.columns).collect()), name


@pytest.mark.parametrize("name", ["bronze_review_load", "silver_business_clean", "dim_user", "gold_layer_build"])
def test_catalogue_jobs_replace_their_tables_on_rerun(spark, name):
    folder = sample("sf0.001")
    first = as_bag(getattr(catalogue, name)(spark, folder).collect())
    second = as_bag(getattr(catalogue, name)(spark, folder).collect())
    assert first == second


@pytest.mark.parametrize("name", ["business_performance_summary", "fact_review"])
def test_gold_queries_need_no_stored_silver(spark, scratch_dir, name):
    before = spark.conf.get(WAREHOUSE_CONF)
    spark.conf.set(WAREHOUSE_CONF, scratch_dir)
    try:
        assert getattr(catalogue, name)(spark, sample("sf0.001")).count() > 0
    finally:
        spark.conf.set(WAREHOUSE_CONF, before)
