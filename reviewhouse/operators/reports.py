"""Dashboard pages as tables: slices, elite impact, regions, categories, drill-down.

Business measures are computed over distinct (group, business) pairs and joined
to the listing fact at business grain; review counts are reduced to one row per
business before they meet the groups. No report joins the two facts row by
row, so listing volumes are never multiplied by review rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions import damp_by_volume, safe_ratio
from reviewhouse.operators.measures import (
    HIGH_RATING,
    VOLUME_FLOOR,
    _qualifying_users,
    region_membership,
)


def report_sliced(
    fact: DataFrame,
    dim_user: DataFrame,
    years: Iterable[int] | None = None,
    stars: Iterable[float] | None = None,
) -> DataFrame:
    """Active reviewers, engaged users and review count per month under year and star filters.

    The star filter applies to the active-user and review counts; engaged users
    always use ratings of 4 and above, under the year filter only.
    """
    year_filter = F.lit(True) if years is None else F.col("review_year").isin([int(y) for y in years])
    star_filter = F.lit(True) if stars is None else F.col("stars").isin([float(s) for s in stars])
    passing = fact.where(year_filter & star_filter)
    counts = passing.groupBy("review_yearmonth").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count("review_id").alias("review_count"),
    )
    engaged = (
        _qualifying_users(fact, dim_user, 4, ["review_yearmonth"], year_filter)
        .groupBy("review_yearmonth")
        .agg(F.count(F.lit(1)).alias("engaged_users"))
    )
    return counts.join(engaged, "review_yearmonth", "left").select(
        "review_yearmonth", "active_users", "engaged_users", "review_count"
    )


def report_elite_impact(fact: DataFrame, fact_users: DataFrame) -> DataFrame:
    """Reviews, reviewers, businesses reached and mean stars by the reviewer's elite status.

    A user is elite when any of its rows is; reviewers absent from the user fact
    form the NULL group. Reviews are first reduced to (user, business) pairs, so a
    prolific reviewer is a handful of rows before the join.
    """
    status = fact_users.groupBy("user_id").agg(F.bool_or("is_elite").alias("is_elite"))
    pairs = fact.groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("stars").alias("_star_sum"),
        F.count("stars").alias("_star_n"),
    )
    tagged = pairs.join(status, "user_id", "left")
    return tagged.groupBy("is_elite").agg(
        F.sum("_rows").cast("long").alias("reviews"),
        F.count_distinct("user_id").alias("reviewers"),
        F.count_distinct("business_id").alias("businesses_reached"),
        F.try_divide(F.sum("_star_sum"), F.sum("_star_n")).alias("avg_stars"),
    )


def reviews_per_business(fact: DataFrame) -> DataFrame:
    """Review fact rows per business id."""
    return fact.groupBy("business_id").agg(F.count(F.lit(1)).alias("_reviews"))


def group_scorecard(
    membership: DataFrame, fact_business: DataFrame, fact: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Business count, high-rated share, rating, volume, review count and weighted score per group."""
    pairs = membership.select(*keys, "business_id").distinct()
    facts = fact_business.select(
        "business_id", "stars", "review_count", F.lit(True).alias("_has_fact")
    )
    joined = pairs.join(facts, "business_id", "left").join(
        reviews_per_business(fact), "business_id", "left"
    )
    agg = joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("business_count"),
        safe_ratio(
            F.count_if(F.col("stars") >= F.lit(HIGH_RATING)), F.count("_has_fact")
        ).alias("high_rated_pct"),
        F.avg("stars").alias("avg_rating"),
        F.sum("review_count").cast("long").alias("review_volume"),
        F.coalesce(F.sum("_reviews"), F.lit(0)).cast("long").alias("review_count"),
    )
    return agg.select(
        *keys,
        "business_count",
        "high_rated_pct",
        "avg_rating",
        "review_volume",
        "review_count",
        damp_by_volume(F.col("high_rated_pct"), F.col("review_volume"), VOLUME_FLOOR).alias(
            "weighted_score"
        ),
    )


def report_regional(
    dim_business: DataFrame, dim_state: DataFrame, fact_business: DataFrame, fact: DataFrame
) -> DataFrame:
    """Region scorecard; businesses of unmapped states form the NULL region."""
    membership = region_membership(dim_business, dim_state)
    return group_scorecard(membership, fact_business, fact, ["region_name"])


def report_category(
    dim_category: DataFrame, bridge: DataFrame, fact_business: DataFrame, fact: DataFrame
) -> DataFrame:
    """Category scorecard; a business counts once per category however often it lists it."""
    membership = bridge.select("business_id", "category_id").distinct().join(
        dim_category.select("category_id", "category_name"), "category_id"
    )
    return group_scorecard(membership, fact_business, fact, ["category_name"])


def report_drilldown(
    dim_business: DataFrame, dim_state: DataFrame, fact_business: DataFrame
) -> DataFrame:
    """Business measures at total, region, state and city level, each level computed afresh.

    Grouping sets first reduce the members to one row per (level key, business),
    so a business present in two cities of a state counts once in the state; the
    level marker tells a subtotal from a NULL region, state or city.
    """
    members = region_membership(dim_business, dim_state).select(
        "business_id", "region_name", "state", "city"
    ).distinct()
    facts = fact_business.select(
        "business_id", "stars", "review_count", F.lit(True).alias("_has_fact")
    )
    joined = members.join(facts, "business_id", "left")
    r, s, c, b = (F.col(x) for x in ("region_name", "state", "city", "business_id"))
    per_business = joined.groupingSets(
        [[r, s, c, b], [r, s, b], [r, b], [b]], r, s, c, b
    ).agg(
        F.first("stars").alias("stars"),
        F.first("review_count").alias("review_count"),
        F.first("_has_fact").alias("_has_fact"),
        F.grouping("region_name").alias("_g_region"),
        F.grouping("state").alias("_g_state"),
        F.grouping("city").alias("_g_city"),
    )
    level = (
        F.when(F.col("_g_region") == 1, F.lit("total"))
        .when(F.col("_g_state") == 1, F.lit("region"))
        .when(F.col("_g_city") == 1, F.lit("state"))
        .otherwise(F.lit("city"))
    )
    leveled = per_business.select(
        level.alias("level"), "region_name", "state", "city", "business_id", "stars",
        "review_count", "_has_fact",
    )
    keys = ["level", "region_name", "state", "city"]
    return leveled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("business_count"),
        F.avg("stars").alias("avg_rating"),
        F.sum("review_count").cast("long").alias("review_volume"),
        safe_ratio(
            F.count_if(F.col("stars") >= F.lit(HIGH_RATING)), F.count("_has_fact")
        ).alias("high_rated_pct"),
    ).select(*keys, "business_count", "avg_rating", "review_volume", "high_rated_pct")
