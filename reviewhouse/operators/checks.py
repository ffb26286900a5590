"""Data checks: duplicate keys, orphans, unmatched codes, spelling variants, bad dates.

These are the warehouse's health reports. They read silver and gold tables (or
the raw feeds, for reconciliation against the listed totals) and return the
offending keys with counts; none of them changes data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions import is_valid_review_time, normalize_label
from reviewhouse.operators.bronze import DEFAULT_CUTOFF
from reviewhouse.operators.gold import explode_categories
from reviewhouse.operators.keys import splittable


def duplicate_keys(df: DataFrame, key: str, count_col: str = "n") -> DataFrame:
    """Keys held by more than one row, NULL being a key of its own, with their counts."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def duplicate_user_keys(silver_user: DataFrame) -> DataFrame:
    return duplicate_keys(silver_user, "user_id")


def multi_review_businesses(fact: DataFrame) -> DataFrame:
    return duplicate_keys(fact, "business_id")


def orphan_review_report(fact: DataFrame, dim_business: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Review rows whose business or user has no dimension row: rows and distinct ids per kind.

    The distinct ids of both dimensions are joined to the fact in one pass.
    """
    businesses = splittable(dim_business.select(F.col("business_id").alias("_business")).distinct(), "_business")
    users = splittable(dim_user.select(F.col("user_id").alias("_user")).distinct(), "_user")
    tagged = (
        fact.select("review_id", "business_id", "user_id")
        .join(businesses, F.col("business_id") == F.col("_business"), "left")
        .join(users, F.col("user_id") == F.col("_user"), "left")
        .withColumns({"_no_business": F.col("_business").isNull(), "_no_user": F.col("_user").isNull()})
    )
    kinds = {
        "missing_business": F.col("_no_business"),
        "missing_user": F.col("_no_user"),
        "missing_both": F.col("_no_business") & F.col("_no_user"),
    }
    wide = tagged.agg(
        *[F.count_if(cond).alias(f"{k}_rows") for k, cond in kinds.items()],
        *[F.count_distinct(F.when(cond, F.col("review_id"))).alias(f"{k}_ids") for k, cond in kinds.items()],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(k).alias("kind"),
                F.col(f"{k}_rows").cast("long").alias("review_rows"),
                F.col(f"{k}_ids").cast("long").alias("review_ids"),
            )
            for k in kinds
        ]
    )
    return wide.select(F.inline(rows))


def state_code_validation(silver_business: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Normalised listing states (NULL included) that match no state of the state dimension."""
    per_state = silver_business.groupBy("state").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("business_id").alias("businesses"),
    )
    return per_state.join(dim_state.select("state").distinct(), "state", "left_anti")


def category_label_variants(silver_business: DataFrame) -> DataFrame:
    """Normalised category names reached by two or more distinct raw spellings."""
    elements = explode_categories(silver_business).where(F.col("category").isNotNull())
    named = elements.select("category", normalize_label("category").alias("category_name"))
    return (
        named.groupBy("category_name")
        .agg(
            F.count_distinct("category").alias("variants"),
            F.count(F.lit(1)).alias("occurrences"),
        )
        .where(F.col("variants") >= 2)
    )


def _listed_vs_counted(
    listed: DataFrame, feed: DataFrame, key: str, listed_col: str
) -> DataFrame:
    totals = (
        listed.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max("review_count").alias(listed_col))
    )
    counted = (
        feed.where(F.col(key).isNotNull() & F.col("review_id").isNotNull())
        .groupBy(key)
        .agg(F.count_distinct("review_id").alias("counted_reviews"))
    )
    joined = totals.join(counted, key, "left")
    n = F.coalesce(F.col("counted_reviews"), F.lit(0)).cast("long")
    return joined.select(
        key,
        F.col(listed_col).cast("long").alias(listed_col),
        n.alias("counted_reviews"),
        (F.col(listed_col) - n).cast("long").alias("gap"),
    )


def business_review_count_reconciliation(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each listing's own review total against the distinct reviews the feed holds for it."""
    return _listed_vs_counted(listings, reviews, "business_id", "listed_review_count")


def user_review_count_reconciliation(profiles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each reviewer's stated review total against the distinct reviews the feed holds by them."""
    return _listed_vs_counted(profiles, reviews, "user_id", "stated_review_count")


def invalid_review_dates(raw_review: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Raw reviews whose date is missing or not 'yyyy-MM-dd HH:mm:ss', and whether the cutoff passes them."""
    bad = raw_review.where(~is_valid_review_time("date"))
    return bad.select(
        "review_id",
        "date",
        F.when(F.col("date").isNull(), F.lit("missing")).otherwise(F.lit("malformed")).alias("reason"),
        F.coalesce(F.col("date") > F.lit(cutoff), F.lit(False)).alias("passes_cutoff"),
    )


# Inner runs of ASCII whitespace, folded to one space when comparing city names.
_INNER_SPACES = r"[ \t\n\x0B\f\r]+"


def listing_recrawl_conflicts(listings: DataFrame) -> DataFrame:
    """Business ids whose listing rows disagree, with the spread of the disagreeing fields.

    A re-crawl can deliver one id twice with other stars, review counts, names
    or city spelling; nothing says which is newer. One row per id having at
    least two distinct (name, city, state, stars, review_count, is_open)
    versions.
    """
    version = F.struct("name", "city", "state", "stars", "review_count", "is_open")
    per_id = listings.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.count_distinct(version).alias("versions"),
        F.count_distinct("name").alias("names"),
        F.min("stars").alias("min_stars"),
        F.max("stars").alias("max_stars"),
        F.min("review_count").alias("min_review_count"),
        F.max("review_count").alias("max_review_count"),
    )
    return per_id.where(F.col("versions") >= 2)


def city_name_variants(silver_business: DataFrame) -> DataFrame:
    """City names typed more than one way (case, outer or repeated whitespace), with counts."""
    named = silver_business.where(F.col("city").isNotNull()).select(
        "city",
        F.regexp_replace(normalize_label("city"), _INNER_SPACES, " ").alias("city_name"),
    )
    return (
        named.groupBy("city_name")
        .agg(F.count_distinct("city").alias("variants"), F.count(F.lit(1)).alias("listings"))
        .where(F.col("variants") >= 2)
    )
