"""Approximate distinct counts and quantiles with bounded error.

Distinct counts use the Apache DataSketches HLL sketch (``hll_sketch_agg``):
small groups are kept as exact coupon lists, large ones switch to 2^14 HLL
registers (relative standard error about 0.8%). Quantiles use the
Greenwald-Khanna summary of ``percentile_approx``. Both are mergeable: each
task builds a bounded sketch for its share of a group and only sketches are
shuffled, so a group holding a tenth of all rows costs no more memory than any
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL register count; 14 gives about 0.8% relative standard error,
# so a 5% bound sits more than six standard errors out.
HLL_LG_K = 14
# Rank accuracy of the quantile summary: rank error at most 1/ACCURACY of the group.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    """Estimated number of distinct non-null values of ``col`` in the group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_distinct_reviewers_by_month(fact: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct reviewers per review month."""
    return fact.groupBy("review_yearmonth").agg(
        approx_distinct("user_id", lg_k).alias("approx_active_users")
    )


def approx_distinct_reviewers_by_business(fact: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact review rows and estimated distinct reviewers per reviewed business."""
    return fact.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        approx_distinct("user_id", lg_k).alias("approx_reviewers"),
    )


def approx_review_length_quantiles_by_state(
    fact: DataFrame, dim_business: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Review count and estimated median and 90th-percentile text length per business state.

    Length is in Unicode code points; rows without text are skipped. Each review
    row joins every dimension row of its business, as in the review-business join.
    """
    lengths = fact.where(F.col("review_text").isNotNull()).select(
        "business_id", F.length("review_text").alias("chars")
    )
    joined = lengths.join(dim_business.select("business_id", "state"), "business_id")
    q = F.percentile_approx("chars", [0.5, 0.9], accuracy)
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("reviews"), q.alias("_q")
    ).select(
        "state",
        "reviews",
        F.col("_q")[0].cast("double").alias("p50_chars"),
        F.col("_q")[1].cast("double").alias("p90_chars"),
    )
