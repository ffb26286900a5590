"""Bronze layer: filtered, unchanged copies of the raw inputs.

The cutoffs compare the date text by code point, as the exports are staged:
'2020-01-01 00:00:00' passes '2020-01-01', the bare '2020-01-01' does not, and
text that is not a date at all may pass. Nothing is parsed or deduplicated here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse import schemas

# Rows dated after this text are kept by the review and user loads.
DEFAULT_CUTOFF = "2020-01-01"


def bronze_business(raw: DataFrame) -> DataFrame:
    """Open businesses (is_open = 1) with the thirteen warehouse fields."""
    return raw.where(F.col("is_open") == 1).select(*schemas.BRONZE_BUSINESS_COLUMNS)


def bronze_review(raw: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Reviews whose date text sorts after ``cutoff``; NULL dates fail."""
    return raw.where(F.col("date") > F.lit(cutoff)).select(*schemas.BRONZE_REVIEW_COLUMNS)


def bronze_user(raw: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Profiles whose join text sorts after ``cutoff``; NULL join times fail."""
    return raw.where(F.col("member_since") > F.lit(cutoff)).select(
        *schemas.BRONZE_USER_COLUMNS
    )


def bronze_state(raw: DataFrame) -> DataFrame:
    """The lookup, unfiltered and unchanged."""
    return raw.select(*schemas.BRONZE_STATE_COLUMNS)
