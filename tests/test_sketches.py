"""Sketch estimates stay within 5% of the exact answers, the hot business included."""

from __future__ import annotations

import pytest
from conftest import sample
from pyspark.sql import functions as F

from reviewhouse.operators import measures, sketches
from reviewhouse.plans import catalogue


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lay(spark, request):
    return catalogue.layers(spark, sample(request.param))


def test_distinct_reviewers_by_month(lay):
    exact = measures.active_user_count(lay.fact_review)
    approx = sketches.approx_distinct_reviewers_by_month(lay.fact_review)
    joined = exact.join(approx, "review_yearmonth", "full").collect()
    assert joined and all(r.active_users is not None and r.approx_active_users is not None for r in joined)
    assert all(abs(r.approx_active_users - r.active_users) <= 0.05 * r.active_users for r in joined)


def test_distinct_reviewers_by_business(lay):
    fact = lay.fact_review
    exact = fact.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("users")
    )
    approx = sketches.approx_distinct_reviewers_by_business(fact)
    joined = exact.join(approx, "business_id", "full").collect()
    assert all(r.n == r.reviews for r in joined)
    assert all(abs(r.approx_reviewers - r.users) <= 0.05 * r.users for r in joined)
    hot = max(joined, key=lambda r: r.n)
    assert hot.n > 0.05 * sum(r.n for r in joined)


def _exact_quantile(values, q):
    values = sorted(values)
    for v in values:
        if sum(1 for x in values if x <= v) >= q * len(values):
            return v
    return None


def test_review_length_quantiles_by_state(lay):
    # Every fact row meets every dimension row of its business, as in the review-business join.
    rows = (
        lay.fact_review.join(lay.dim_business_data.select("business_id", "state"), "business_id")
        .where(F.col("review_text").isNotNull())
        .select("state", F.length("review_text").alias("chars"))
        .collect()
    )
    by_state: dict = {}
    for r in rows:
        by_state.setdefault(r.state, []).append(r.chars)
    got = {r.state: r for r in sketches.approx_review_length_quantiles_by_state(lay.fact_review, lay.dim_business_data).collect()}
    assert set(got) == set(by_state)
    for state, values in by_state.items():
        assert got[state].reviews == len(values)
        for q, col in ((0.5, "p50_chars"), (0.9, "p90_chars")):
            exact = _exact_quantile(values, q)
            assert abs(getattr(got[state], col) - exact) <= 0.05 * max(exact, 1)
