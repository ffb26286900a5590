"""Physical plans: pushed filters, pruned scans, partition pruning, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

import pytest
from conftest import sample

from reviewhouse.plans import catalogue
from reviewhouse.plans.jobs import Warehouse
from reviewhouse.sources import RawInputs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("plans")), as_of="2025-01-01")
    wh.load_all(RawInputs.in_folder(sample("sf0.001")))
    return wh


def test_silver_scan_gets_the_null_filter_and_a_pruned_schema(stored):
    text = plan_text(stored.silver_frame("business"))
    assert "PushedFilters: [IsNotNull(review_count)]" in text
    read_schema = next(line for line in text.splitlines() if "ReadSchema" in line)
    assert "attributes" not in read_schema and "hours" not in read_schema


def test_month_filter_reads_only_its_partition(stored):
    df = stored.silver_table("review").where("review_month = '2021-03'")
    text = plan_text(df)
    line = next(x for x in text.splitlines() if "PartitionFilters" in x)
    assert "isnotnull(review_month" in line and "= 2021-03)" in line
    rows = df.collect()
    assert rows and all(r.review_month == "2021-03" and r.date.startswith("2021-03") for r in rows)


def test_bronze_filter_reaches_the_raw_scan(spark):
    df = catalogue.layers(spark, sample("sf0.001")).bronze_review
    assert "GreaterThan(date,2020-01-01)" in plan_text(df)


@pytest.mark.parametrize(
    "name",
    ["business_performance_summary", "report_regional", "report_drilldown", "engaged_users",
     "category_cooccurrence", "friend_list_integrity", "approx_review_length_quantiles_by_state",
     "approx_distinct_reviewers_by_business"],
)
def test_no_python_evaluation_in_report_plans(spark, name):
    text = plan_text(getattr(catalogue, name)(spark, sample("sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_top_k_is_limited_before_the_shuffle(spark):
    text = plan_text(catalogue.top_businesses_by_state(spark, sample("sf0.001")))
    assert "WindowGroupLimit" in text


def test_summary_aggregates_reviews_before_the_join(spark):
    lay = catalogue.layers(spark, sample("sf0.001"))
    from reviewhouse.operators.gold import business_performance_summary

    text = plan_text(business_performance_summary(lay.fact_review, lay.dim_business_data))
    physical = text.split("\n\n")[0]
    join_at = physical.find("Join")
    # The partial aggregate over reviews appears below (after, in the printed tree) the join.
    assert join_at >= 0 and "HashAggregate" in physical[join_at:]


def test_pushed_scan_reads_only_the_listed_columns(spark):
    df = catalogue.scan_pushdown(spark, sample("sf0.001"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(review_count)]" in text
    read_schema = next(line for line in text.splitlines() if "ReadSchema" in line)
    for dropped in ("attributes", "hours", "latitude", "postal_code", "is_open"):
        assert dropped not in read_schema


@pytest.mark.parametrize(
    "name",
    ["active_user_count", "engaged_users", "review_count", "business_star_histogram",
     "top_businesses_by_state", "report_sliced", "report_elite_impact", "state_monthly_review_volume",
     "review_hour_weekday_pattern", "business_performance_summary", "user_cohort_activity"],
)
def test_no_fact_rows_meet_in_a_single_partition(spark, name):
    text = plan_text(getattr(catalogue, name)(spark, sample("sf0.001")))
    assert "SinglePartition" not in text
