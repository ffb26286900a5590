"""Properties that hold for any input: invariance to partitioning and time zone, measure relations."""

from __future__ import annotations

import pytest
from compare import as_bag
from conftest import sample

from reviewhouse.operators import measures
from reviewhouse.plans import catalogue

QUERIES = ["report_regional", "dim_category", "review_hour_weekday_pattern", "report_drilldown", "fact_review"]


@pytest.mark.parametrize("name", QUERIES)
def test_results_do_not_depend_on_partitions_or_time_zone(spark, name):
    folder = sample("sf0.01")
    baseline = as_bag(getattr(catalogue, name)(spark, folder).collect())
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        again = as_bag(getattr(catalogue, name)(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert again == baseline


def test_surrogate_ids_are_exactly_one_to_n(spark):
    ids = sorted(r.category_id for r in catalogue.dim_category(spark, sample("sf0.01")).collect())
    assert ids == list(range(1, len(ids) + 1))
    states = sorted(r.state_id for r in catalogue.dim_state_mapping(spark, sample("odd")).collect())
    assert states == list(range(1, len(states) + 1))


def test_measure_relations(spark):
    lay = catalogue.layers(spark, sample("odd"))
    by_month = measures.active_user_count(lay.fact_review)
    reviewed_by_month = measures.active_user_count(lay.fact_review, ["review_yearmonth"])
    assert as_bag(by_month.collect()) == as_bag(reviewed_by_month.collect())
    sweep = [r.engaged_users or 0 for r in measures.star_threshold_sweep(lay.fact_review, lay.dim_user).orderBy("threshold").collect()]
    assert sweep == sorted(sweep, reverse=True)
    for r in measures.weighted_score(lay.dim_business_data, lay.fact_business_data).collect():
        if r.weighted_score is not None and r.review_volume >= 0:
            assert r.weighted_score <= r.high_rated_pct + 1e-12


def test_sequence_ids_hold_across_many_partitions(spark):
    from reviewhouse.operators.keys import with_sequence_id

    df = spark.range(0, 5000).selectExpr("cast(id * 7919 % 5000 as string) as name").repartition(13)
    numbered = with_sequence_id(df, ["name"], "seq").collect()
    ordered = sorted(numbered, key=lambda r: r.seq)
    assert [r.seq for r in ordered] == list(range(1, 5001))
    assert [r.name for r in ordered] == sorted(r.name for r in numbered)
