"""Gold layer: the star schema of dimensions, facts, the category bridge and the summary.

Dimensions keep whole-row distinct tuples (a business whose silver rows differ in
name, city or state keeps one row per variant), facts are per silver row or per
key, and the bridge keeps one row per listed category occurrence. Snapshot
dates come from ``as_of`` (default: the run date).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse import schemas
from reviewhouse.functions import (
    count_pieces,
    non_empty,
    normalize_label,
    null_safe_sum,
    parse_bare_date,
    require_review_time,
)
from reviewhouse.operators.keys import require_keys, with_sequence_id


def snapshot_date(as_of: dt.date | str | None) -> Column:
    """The load date stamped on facts: ``as_of`` when given, else the run date."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def dim_state_mapping(silver_state: DataFrame) -> DataFrame:
    """Complete lookup rows numbered 1..n by state, then name, then region.

    The lookup is a hand-kept list of states and territories that does not grow
    with the data, so the numbering window runs over a few dozen rows.
    """
    complete = require_keys(silver_state, "state", "state_name", "region")
    order = Window.orderBy("state", "state_name", "region")
    return complete.select(
        F.row_number().over(order).cast("long").alias("state_id"),
        "state",
        "state_name",
        F.col("region").alias("region_name"),
    )


def explode_categories(silver_business: DataFrame) -> DataFrame:
    """One row per listed category element, unnormalised; NULL or empty lists give none."""
    return silver_business.select(
        "business_id", F.explode("categories").alias("category")
    )


def distinct_categories(silver_business: DataFrame) -> DataFrame:
    """Distinct normalised category names over all silver rows; '' is a name."""
    elements = explode_categories(silver_business).where(F.col("category").isNotNull())
    return elements.select(normalize_label("category").alias("category_name")).distinct()


def dim_category(silver_business: DataFrame) -> DataFrame:
    """Category names numbered 1..n in code-point order."""
    names = distinct_categories(silver_business)
    return with_sequence_id(names, ["category_name"], "category_id")


def bridge_business_category(silver_business: DataFrame, categories: DataFrame) -> DataFrame:
    """(business_id, category_id) per category occurrence of rows with an id; repeats kept."""
    elements = explode_categories(require_keys(silver_business, "business_id")).where(
        F.col("category").isNotNull()
    )
    named = elements.select("business_id", normalize_label("category").alias("category_name"))
    return named.join(categories.select("category_name", "category_id"), "category_name").select(
        "business_id", "category_id"
    )


def dim_business_data(silver_business: DataFrame) -> DataFrame:
    """Distinct (business_id, name, city, state) rows having an id."""
    return (
        require_keys(silver_business, "business_id")
        .select("business_id", "name", "city", "state")
        .distinct()
    )


def dim_user(silver_user: DataFrame) -> DataFrame:
    """Distinct (user_id, name, join date, elite, friends) rows having an id.

    The join time becomes a date only when it is a bare 'yyyy-M-d' date; a value
    with a time of day becomes NULL.
    """
    return (
        require_keys(silver_user, "user_id")
        .select(
            "user_id",
            "name",
            parse_bare_date("member_since").alias("member_since"),
            "elite",
            "friends",
        )
        .distinct()
    )


def fact_business_data(silver_business: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per business id: mean listing stars, summed listing review counts, snapshot date."""
    return (
        require_keys(silver_business, "business_id")
        .groupBy("business_id")
        .agg(
            F.avg("stars").alias("stars"),
            F.sum("review_count").cast("long").alias("review_count"),
        )
        .select("business_id", "stars", "review_count", snapshot_date(as_of).alias("create_date"))
    )


def fact_user_metrics(silver_user: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per silver user row with an id: votes, fans, compliment total, friends and elite counts."""
    return require_keys(silver_user, "user_id").select(
        "user_id",
        "review_count",
        "average_stars",
        F.col("useful").alias("useful_votes"),
        F.col("funny").alias("funny_votes"),
        F.col("cool").alias("cool_votes"),
        "fans",
        null_safe_sum(schemas.COMPLIMENT_COLUMNS).alias("compliment_total"),
        count_pieces("friends").alias("friends_count"),
        non_empty("elite").alias("is_elite"),
        count_pieces("elite").alias("elite_year_count"),
        snapshot_date(as_of).alias("create_date"),
    )


def parsed_reviews(silver_review: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Review fact columns plus ``review_ts``, the wall-clock time they were parsed from.

    Rows need all three ids. A kept row whose date is not 'yyyy-MM-dd HH:mm:ss'
    fails the query instead of producing a NULL date.
    """
    kept = require_keys(silver_review, "review_id", "user_id", "business_id")
    timed = kept.select(
        "review_id",
        "user_id",
        "business_id",
        "stars",
        "useful",
        "funny",
        "cool",
        F.col("text").alias("review_text"),
        require_review_time("date").alias("review_ts"),
    )
    return timed.select(
        "review_id",
        "user_id",
        "business_id",
        "stars",
        "useful",
        "funny",
        "cool",
        "review_text",
        F.col("review_ts").cast("date").alias("review_date"),
        F.year("review_ts").cast("long").alias("review_year"),
        F.date_format("review_ts", "yyyy-MM").alias("review_yearmonth"),
        snapshot_date(as_of).alias("create_date"),
        "review_ts",
    )


def fact_review(silver_review: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Silver reviews with all three ids, with date, year, year-month and snapshot date."""
    return parsed_reviews(silver_review, as_of).drop("review_ts")


def business_performance_summary(fact: DataFrame, dim_business: DataFrame) -> DataFrame:
    """Per dimension row with reviews: review count, mean review stars, useful votes.

    Reviews are reduced to one row per business before the join, so a listing
    holding a large share of all reviews never lands whole in one join task; the
    dimension row then picks up its business's totals, exactly as if every review
    had been joined and grouped.
    """
    per_business = fact.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg("stars").alias("avg_rating"),
        F.sum("useful").cast("long").alias("total_useful_votes"),
    )
    return dim_business.join(per_business, "business_id").select(
        "business_id", "name", "city", "state", "total_reviews", "avg_rating", "total_useful_votes"
    )


def review_totals(fact: DataFrame) -> DataFrame:
    """Totals per business that add up: those of all reviews are the sums over any split of the reviews."""
    return fact.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("stars").alias("rated"),
        F.sum("stars").alias("stars"),
        F.sum("useful").alias("useful_votes"),
    )


def summary_from_totals(totals: DataFrame, dim_business: DataFrame) -> DataFrame:
    """The business performance summary from :func:`review_totals` of all parts of the review fact."""
    per_business = totals.groupBy("business_id").agg(
        F.sum("reviews").alias("total_reviews"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
        F.sum("useful_votes").alias("total_useful_votes"),
    )
    return dim_business.join(per_business, "business_id").select(
        "business_id", "name", "city", "state", "total_reviews", "avg_rating", "total_useful_votes"
    )


def summary_changes(totals: DataFrame, dim_business: DataFrame, new: Column) -> DataFrame:
    """Summary rows that gained a review from the totals marked ``new``, with their values before and after."""

    def values(when: str, chosen: Column) -> list[Column]:
        def total(name: str) -> Column:
            return F.sum(F.when(chosen, F.col(name)))

        return [
            F.coalesce(total("reviews"), F.lit(0)).alias(f"reviews_{when}"),
            F.try_divide(total("stars"), total("rated")).alias(f"avg_rating_{when}"),
            total("useful_votes").alias(f"useful_votes_{when}"),
        ]

    changed = totals.groupBy("business_id").agg(*values("before", ~new), *values("after", F.lit(True)))
    gained = changed.where("reviews_after > reviews_before")
    return dim_business.join(gained, "business_id").select(
        "business_id", "name", "city", "state",
        *[f"{name}_{when}" for name in ("reviews", "avg_rating", "useful_votes") for when in ("before", "after")],
    )
