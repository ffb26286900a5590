"""Silver layer: cleaned tables with normalised codes and split category lists.

All four steps are narrow (no shuffle): a projection and a filter that the
Parquet reader receives as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse import schemas
from reviewhouse.functions import normalize_code, split_list, strip_spaces


def silver_state(bronze: DataFrame) -> DataFrame:
    """Code upper-cased and stripped, name and region stripped; rows without a code dropped."""
    return bronze.select(
        normalize_code("Abbreviation").alias("state"),
        strip_spaces("Name").alias("state_name"),
        strip_spaces("Region").alias("region"),
    ).where(F.col("state").isNotNull())


def silver_business(bronze: DataFrame) -> DataFrame:
    """Listings with a review_count, state normalised and categories split into a list."""
    return bronze.where(F.col("review_count").isNotNull()).select(
        "business_id",
        normalize_code("state").alias("state"),
        "name",
        split_list("categories").alias("categories"),
        "city",
        "stars",
        "review_count",
    )


# Narrow staging projections: profile fields without compliments, and review
# keys with stars and date only. Gold needs more (compliments, text, votes), so
# the default silver tables keep every bronze column.
PROFILE_COLUMNS = [
    "user_id", "name", "review_count", "member_since", "friends", "useful", "funny", "cool",
    "fans", "elite", "average_stars",
]
REVIEW_KEY_COLUMNS = ["review_id", "user_id", "business_id", "stars", "date"]


def silver_user(bronze: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Profiles with a review_count; all 22 fields kept (compliments included) unless ``columns`` narrows them."""
    kept = columns or schemas.BRONZE_USER_COLUMNS
    return bronze.where(F.col("review_count").isNotNull()).select(*kept)


def silver_review(bronze: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Bronze reviews plus ``review_month`` ('yyyy-MM' prefix of the date), the storage partition.

    ``columns`` narrows the result to just those bronze columns.
    """
    if columns:
        return bronze.select(*columns)
    return bronze.select(*schemas.BRONZE_REVIEW_COLUMNS, F.substring("date", 1, 7).alias("review_month"))
