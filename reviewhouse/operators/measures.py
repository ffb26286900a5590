"""Dashboard measures over the gold tables, evaluated per group.

Each measure takes gold DataFrames and returns one row per group. Business
measures aggregate over distinct (group, business) pairs, so a business listed
twice in a group counts once and review rows never multiply listing values.
Review measures reduce the fact at its own grain before any join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions import damp_by_volume, normalize_label, safe_ratio, selected_threshold

# Listing rating at or above which a business counts as high-rated.
HIGH_RATING = 4.0
# Listed review volume at or above which the weighted score is not damped.
VOLUME_FLOOR = 1000.0


# Joins.


def region_membership(dim_business: DataFrame, dim_state: DataFrame) -> DataFrame:
    """(business_id, region_name, state, city) per dimension row and matching lookup row.

    States match exactly; a row whose state has no mapping gets a NULL region, and
    a state mapped twice gives two rows.
    """
    lookup = dim_state.select("state", "region_name")
    members = dim_business.select("business_id", "state", "city").distinct()
    return members.join(lookup, "state", "left")


def business_state_join(dim_business: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Business rows with their state name and region; unmapped states keep NULLs."""
    lookup = dim_state.select("state", "state_name", "region_name")
    return dim_business.join(lookup, "state", "left").select(
        "business_id", "name", "city", "state", "state_name", "region_name"
    )


def review_business_join(fact: DataFrame, dim_business: DataFrame) -> DataFrame:
    """Review rows with business name, city and state; reviews of unknown businesses drop out."""
    return fact.select("review_id", "business_id", "stars", "useful", "review_date").join(
        dim_business.select("business_id", "name", "city", "state"), "business_id"
    ).select("review_id", "business_id", "name", "city", "state", "stars", "useful", "review_date")


def users_with_reviews(dim_user: DataFrame, fact: DataFrame, threshold: int = 4) -> DataFrame:
    """Dimension users with at least one review at or above ``threshold`` stars."""
    qualifying = fact.where(F.col("stars") >= F.lit(float(threshold))).select("user_id").distinct()
    return dim_user.join(qualifying, "user_id", "left_semi")


def filter_by_category(
    fact: DataFrame,
    bridge: DataFrame,
    dim_category: DataFrame,
    categories: Iterable[str],
) -> DataFrame:
    """Review rows of businesses linked to any chosen category, each row kept once.

    The chosen names are normalised like the category dimension, so case and
    outer whitespace do not matter. The semi-join keeps fact repeats and never
    multiplies a row, however many of a business's categories match.
    """
    spark = fact.sparkSession
    chosen = spark.createDataFrame([(c,) for c in categories], "name string").select(
        normalize_label("name").alias("category_name")
    )
    ids = dim_category.join(F.broadcast(chosen), "category_name", "left_semi").select("category_id")
    businesses = bridge.join(ids, "category_id", "left_semi").select("business_id")
    return fact.join(businesses, "business_id", "left_semi").select(
        "review_id", "user_id", "business_id", "stars", "review_date"
    )


# Business measures.


def business_measures(membership: DataFrame, fact_business: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Business count, high-rated share, mean rating and listed volume per group.

    ``membership`` holds (keys..., business_id); each pair counts once.
    """
    pairs = membership.select(*keys, "business_id").distinct()
    facts = fact_business.select(
        "business_id", "stars", "review_count", F.lit(True).alias("_has_fact")
    )
    joined = pairs.join(facts, "business_id", "left")
    return joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("business_count"),
        safe_ratio(
            F.count_if(F.col("stars") >= F.lit(HIGH_RATING)), F.count("_has_fact")
        ).alias("high_rated_pct"),
        F.avg("stars").alias("avg_rating"),
        F.sum("review_count").cast("long").alias("review_volume"),
    )


def business_count(dim_business: DataFrame, keys: Sequence[str] = ("state",)) -> DataFrame:
    """Distinct business ids per group of the business dimension."""
    return (
        dim_business.select(*keys, "business_id")
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("business_count"))
    )


def high_rated_business_pct(dim_business: DataFrame, fact_business: DataFrame) -> DataFrame:
    """Per state: share of businesses whose fact rating is at least 4 (NULL when none is)."""
    m = business_measures(dim_business, fact_business, ["state"])
    return m.select("state", "high_rated_pct")


def regional_average_rating(
    dim_business: DataFrame, dim_state: DataFrame, fact_business: DataFrame
) -> DataFrame:
    """Per region: unweighted mean of business fact ratings; unmapped states form a NULL region."""
    m = business_measures(region_membership(dim_business, dim_state), fact_business, ["region_name"])
    return m.select("region_name", "avg_rating")


def regional_review_volume(
    dim_business: DataFrame, dim_state: DataFrame, fact_business: DataFrame
) -> DataFrame:
    """Per region: sum of the businesses' own listed review counts."""
    m = business_measures(region_membership(dim_business, dim_state), fact_business, ["region_name"])
    return m.select("region_name", "review_volume")


def weighted_score(dim_business: DataFrame, fact_business: DataFrame) -> DataFrame:
    """Per state: high-rated share, damped linearly while listed volume is under 1000."""
    m = business_measures(dim_business, fact_business, ["state"])
    return m.select(
        "state",
        "high_rated_pct",
        "review_volume",
        damp_by_volume(F.col("high_rated_pct"), F.col("review_volume"), VOLUME_FLOOR).alias(
            "weighted_score"
        ),
    )


# Review measures.


def active_user_count(fact: DataFrame, keys: Sequence[str] = ("review_yearmonth",)) -> DataFrame:
    """Distinct reviewers per group, reviewers missing from the user dimension included."""
    return fact.groupBy(*keys).agg(F.count_distinct("user_id").alias("active_users"))


def users_count_reviewed(fact: DataFrame) -> DataFrame:
    """Distinct reviewers per review year; the active user count at year grain."""
    return fact.groupBy("review_year").agg(F.count_distinct("user_id").alias("reviewers"))


def review_count(fact: DataFrame, keys: Sequence[str] = ("review_yearmonth",)) -> DataFrame:
    """Review rows with a review id per group, repeats included."""
    return fact.groupBy(*keys).agg(F.count("review_id").alias("review_count"))


def _qualifying_users(
    fact: DataFrame, dim_user: DataFrame, threshold: int, keys: Sequence[str], extra: Column | None
) -> DataFrame:
    cond = F.col("stars") >= F.lit(float(threshold))
    if extra is not None:
        cond = cond & extra
    pairs = fact.where(cond).select(*keys, "user_id").distinct()
    return pairs.join(dim_user.select("user_id").distinct(), "user_id", "left_semi")


def engaged_users(
    fact: DataFrame,
    dim_user: DataFrame,
    threshold: int | Iterable[int] | None = None,
    keys: Sequence[str] = ("review_yearmonth",),
) -> DataFrame:
    """Per group of the fact: dimension users with a review at or above the threshold.

    Groups without a qualifying user show NULL, not 0. A star filter on the fact
    does not apply here: the threshold replaces it.
    """
    t = selected_threshold(threshold)
    groups = fact.select(*keys).distinct()
    counts = (
        _qualifying_users(fact, dim_user, t, keys, None)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("engaged_users"))
    )
    return groups.join(counts, [*keys], "left").select(*keys, "engaged_users")


def star_threshold_sweep(fact: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Engaged users over the whole fact at thresholds 1 to 5 (NULL when none).

    One pass: each dimension user's best review rating, then one conditional
    count per threshold, unpivoted into five rows.
    """
    best = (
        fact.where(F.col("stars").isNotNull())
        .groupBy("user_id")
        .agg(F.max("stars").alias("best"))
        .join(dim_user.select("user_id").distinct(), "user_id", "left_semi")
    )
    wide = best.agg(
        *[F.count_if(F.col("best") >= F.lit(float(t))).alias(f"t{t}") for t in range(1, 6)]
    )
    long = wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(t).cast("long").alias("threshold"), F.col(f"t{t}").alias("n"))
                    for t in range(1, 6)
                ]
            )
        )
    )
    return long.select("threshold", F.nullif(F.col("n"), F.lit(0)).cast("long").alias("engaged_users"))
