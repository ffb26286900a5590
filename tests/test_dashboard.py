"""The dashboard refresh agrees with the individual measures it is made of."""

from __future__ import annotations

import pytest
from conftest import sample

from reviewhouse.plans import catalogue


@pytest.fixture(scope="module")
def refreshed(spark):
    return catalogue.dashboard_refresh(spark, sample("sf0.01")).collect()


def test_monthly_active_users_and_review_counts(spark, refreshed):
    folder = sample("sf0.01")
    active = {r.review_yearmonth: r.active_users for r in catalogue.active_user_count(spark, folder).collect()}
    counts = {r.review_yearmonth: r.review_count for r in catalogue.review_count(spark, folder).collect()}
    cells = [r for r in refreshed if r.page == "reviews" and r.period_level == "month"
             and r.star_filter == "all" and r.member_level == "all"]
    assert {r.period: int(r.value) for r in cells if r.measure == "active_users"} == active
    assert {r.period: int(r.value) for r in cells if r.measure == "review_count"} == counts


def test_engaged_users_per_threshold(spark, refreshed):
    folder = sample("sf0.01")
    engaged = {r.review_yearmonth: r.engaged_users for r in catalogue.engaged_users(spark, folder).collect()}
    cells = {r.period: (None if r.value is None else int(r.value)) for r in refreshed
             if r.measure == "engaged_users" and r.period_level == "month" and r.threshold == 4
             and r.member_level == "all"}
    assert cells == engaged
    sweep = {r.threshold: r.engaged_users for r in catalogue.star_threshold_sweep(spark, folder).collect()}
    overall = {r.threshold: (None if r.value is None else int(r.value)) for r in refreshed
               if r.measure == "engaged_users" and r.period_level == "all" and r.member_level == "all"}
    assert overall == sweep


def test_regional_business_measures(spark, refreshed):
    regional = {r.region_name: r for r in catalogue.report_regional(spark, sample("sf0.01")).collect()}
    cells = {(r.member, r.measure): r.value for r in refreshed
             if r.page == "business" and r.member_level == "region"}
    for region, row in regional.items():
        member = region if region is not None else "(no region)"
        assert cells[(member, "business_count")] == row.business_count
        assert cells[(member, "review_volume")] == row.review_volume
        assert cells[(member, "weighted_score")] == pytest.approx(row.weighted_score)


def test_yearly_distinct_counts_are_not_sums_of_months(refreshed):
    cells = [r for r in refreshed if r.page == "reviews" and r.measure == "active_users"
             and r.star_filter == "all" and r.member_level == "all"]
    years = {r.period: r.value for r in cells if r.period_level == "year"}
    months: dict = {}
    for r in cells:
        if r.period_level == "month":
            months[r.period[:4]] = months.get(r.period[:4], 0) + r.value
    assert all(years[y] <= months[y] for y in years)
    assert any(years[y] < months[y] for y in years)


def test_elite_visual_agrees_with_the_report(spark, refreshed):
    names = {True: "elite", False: "not elite", None: "(no profile)"}
    cells = {(r.member, r.measure): r.value for r in refreshed
             if r.page == "elite" and r.period_level == "all" and r.star_filter == "all"}
    report = catalogue.report_elite_impact(spark, sample("sf0.01")).collect()
    assert len(cells) == 4 * len(report)
    for row in report:
        for measure in ("reviews", "reviewers", "businesses_reached", "avg_stars"):
            assert cells[(names[row.is_elite], measure)] == pytest.approx(row[measure])


def test_regions_have_one_name_on_all_pages(refreshed):
    regions = {page: {r.member for r in refreshed if r.page == page and r.member_level == "region"}
               for page in ("business", "reviews")}
    assert "(no region)" in regions["reviews"]
    assert regions["reviews"] <= regions["business"]
