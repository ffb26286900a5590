"""Hand-made inputs covering the edge cases of every layer, with hand-derived results."""

from __future__ import annotations

import datetime as dt

import pytest

from reviewhouse import schemas
from reviewhouse.operators import checks, measures, reports
from reviewhouse.plans.layers import Layers


def _rows(schema, records):
    names = schema.fieldNames()
    return [tuple(rec.get(n) for n in names) for rec in records]


@pytest.fixture(scope="module")
def lay(spark):
    # Made-up states, listings, profiles and reviews, one edge case per row.
    state = [
        {"Name": " Pennsylvania ", "Abbreviation": " pa ", "Region": "Northeast"},
        {"Name": "Florida", "Abbreviation": "FL", "Region": "South"},
        {"Name": "District of Columbia", "Abbreviation": "District of Columbia", "Region": "Northeast"},
        {"Name": "Nowhere", "Abbreviation": "NW", "Region": None},
        {"Name": "Blank", "Abbreviation": None, "Region": "West"},
    ]
    business = [
        dict(business_id="b1", name="Alder Cafe", city="Erie", state=" pa", stars=4.5, review_count=900, is_open=1, categories="Cafes, Bakeries"),
        dict(business_id="b2", name="Birch Bar", city="Erie", state="PA", stars=3.0, review_count=300, is_open=1, categories="Bars,cafes , Bars"),
        dict(business_id="b3", name="Cedar Gym", city="Tampa", state="FL", stars=4.0, review_count=150, is_open=1, categories=None),
        dict(business_id="b3", name="Cedar Gym", city="Tampa", state="FL", stars=5.0, review_count=50, is_open=1, categories=None),
        dict(business_id="b4", name="Dune Deli", city="Tampa", state="FL", stars=5.0, review_count=10, is_open=0, categories="Delis"),
        dict(business_id="b5", name="Elm Inn", city="Washington", state="DC", stars=2.0, review_count=40, is_open=1, categories="Hotels"),
        dict(business_id="b6", name="Fir Spa", city="Tampa", state="FL", stars=4.0, review_count=None, is_open=1, categories="Spas"),
    ]
    user = [
        dict(user_id="u1", review_count=10, member_since="2020-01-01 00:00:00", elite="2020,2021", friends="u2, u3", compliment_hot=2, compliment_note=3),
        dict(user_id="u2", review_count=3, member_since="2021-06-15", elite="", friends="None", compliment_hot=None, compliment_note=1),
        dict(user_id="u3", review_count=5, member_since="2020-01-01", elite="", friends="u1", compliment_hot=0, compliment_note=0),
        dict(user_id="u4", review_count=None, member_since="2021-01-01", elite="", friends="u1", compliment_hot=0, compliment_note=0),
        dict(user_id="u5", review_count=1, member_since="2022-02-02"),
        dict(user_id="u5", review_count=1, member_since="2022-02-02"),
    ]
    review = [
        dict(review_id="r1", user_id="u1", business_id="b1", stars=5.0, useful=2, date="2020-01-01 00:00:00"),
        dict(review_id="r2", user_id="u2", business_id="b1", stars=3.0, useful=1, date="2021-03-04 10:00:00"),
        dict(review_id="r3", user_id="u3", business_id="b2", stars=4.0, useful=None, date="2021-07-01 12:30:00"),
        dict(review_id="r4", user_id="u1", business_id="b4", stars=5.0, useful=7, date="2021-08-01 09:00:00"),
        dict(review_id="r5", user_id="u2", business_id="b3", stars=2.0, useful=0, date="2022-12-31 23:59:59"),
        dict(review_id="r6", user_id="u1", business_id="b1", stars=1.0, useful=9, date="2019-12-31 23:59:59"),
        dict(review_id="r7", user_id=None, business_id="b1", stars=4.0, useful=1, date="2021-01-01 00:00:00"),
    ]
    frames = {
        "business": spark.createDataFrame(_rows(schemas.RAW_BUSINESS, business), schemas.RAW_BUSINESS),
        "review": spark.createDataFrame(_rows(schemas.RAW_REVIEW, review), schemas.RAW_REVIEW),
        "user": spark.createDataFrame(_rows(schemas.RAW_USER, user), schemas.RAW_USER),
        "state": spark.createDataFrame(_rows(schemas.RAW_STATE, state), schemas.RAW_STATE),
    }
    return Layers.from_frames(spark, as_of="2025-01-01", **frames)


def test_state_dimension(lay):
    got = [(r.state_id, r.state) for r in lay.dim_state_mapping.orderBy("state_id").collect()]
    assert got == [(1, "DISTRICT OF COLUMBIA"), (2, "FL"), (3, "PA")]


def test_category_dimension_and_bridge(lay):
    cats = [(r.category_id, r.category_name) for r in lay.dim_category.orderBy("category_id").collect()]
    assert cats == [(1, "bakeries"), (2, "bars"), (3, "cafes"), (4, "hotels")]
    bridge = sorted(tuple(r) for r in lay.bridge_business_category.collect())
    assert bridge == [("b1", 1), ("b1", 3), ("b2", 2), ("b2", 2), ("b2", 3), ("b5", 4)]


def test_business_dimension_and_fact(lay):
    assert sorted(r.business_id for r in lay.dim_business_data.collect()) == ["b1", "b2", "b3", "b5"]
    facts = sorted((r.business_id, r.stars, r.review_count) for r in lay.fact_business_data.collect())
    assert facts == [("b1", 4.5, 900), ("b2", 3.0, 300), ("b3", 4.5, 200), ("b5", 2.0, 40)]


def test_user_dimension_and_fact(lay):
    dims = sorted((r.user_id, r.member_since) for r in lay.dim_user.collect())
    assert dims == [("u1", None), ("u2", dt.date(2021, 6, 15)), ("u5", dt.date(2022, 2, 2))]
    facts = sorted(
        (r.user_id, r.compliment_total, r.friends_count, r.is_elite, r.elite_year_count)
        for r in lay.fact_user_metrics.collect()
    )
    assert facts == [
        ("u1", 5, 2, True, 2),
        ("u2", 1, 1, False, 1),
        ("u5", 0, None, False, None),
        ("u5", 0, None, False, None),
    ]


def test_review_fact_and_summary(lay):
    facts = sorted((r.review_id, r.review_yearmonth) for r in lay.fact_review.collect())
    assert facts == [("r1", "2020-01"), ("r2", "2021-03"), ("r3", "2021-07"), ("r4", "2021-08"), ("r5", "2022-12")]
    from reviewhouse.operators.gold import business_performance_summary

    summary = sorted(
        (r.business_id, r.total_reviews, r.avg_rating, r.total_useful_votes)
        for r in business_performance_summary(lay.fact_review, lay.dim_business_data).collect()
    )
    assert summary == [("b1", 2, 4.0, 3), ("b2", 1, 4.0, None), ("b3", 1, 2.0, 0)]


def test_duplicate_checks(lay):
    assert [tuple(r) for r in checks.duplicate_user_keys(lay.silver_user).collect()] == [("u5", 2)]
    assert [tuple(r) for r in checks.multi_review_businesses(lay.fact_review).collect()] == [("b1", 2)]


def test_user_measures(lay):
    active = measures.active_user_count(lay.fact_review, [])
    assert active.collect()[0].active_users == 3
    assert measures.review_count(lay.fact_review, []).collect()[0].review_count == 5
    sweep = [(r.threshold, r.engaged_users) for r in measures.star_threshold_sweep(lay.fact_review, lay.dim_user).orderBy("threshold").collect()]
    assert sweep == [(1, 2), (2, 2), (3, 2), (4, 1), (5, 1)]


def test_category_volume_counts_each_business_once(lay):
    got = {
        r.category_name: r.review_volume
        for r in reports.report_category(
            lay.dim_category, lay.bridge_business_category, lay.fact_business_data, lay.fact_review
        ).collect()
    }
    assert got == {"bakeries": 900, "bars": 300, "cafes": 1200, "hotels": 40}


def test_regional_scorecard(lay):
    got = {
        r.region_name: (r.business_count, r.high_rated_pct, r.avg_rating, r.review_volume, r.weighted_score)
        for r in reports.report_regional(
            lay.dim_business_data, lay.dim_state_mapping, lay.fact_business_data, lay.fact_review
        ).collect()
    }
    assert got["Northeast"] == (2, 0.5, 3.75, 1200, 0.5)
    assert got["South"] == (1, 1.0, 4.5, 200, pytest.approx(0.2))
    assert got[None] == (1, None, 2.0, 40, None)


def test_drilldown_total_is_recomputed(lay):
    rows = reports.report_drilldown(lay.dim_business_data, lay.dim_state_mapping, lay.fact_business_data)
    total = [r for r in rows.collect() if r.level == "total"]
    assert len(total) == 1
    t = total[0]
    assert (t.business_count, t.high_rated_pct, t.avg_rating, t.review_volume) == (4, 0.5, 3.5, 1440)
    regions = {r.region_name for r in rows.collect() if r.level == "region"}
    assert regions == {"Northeast", "South", None}
