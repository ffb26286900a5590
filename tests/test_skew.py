"""Joins on a key that holds most rows: Spark splits its rows between tasks in the final plan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewhouse.operators import analyses, checks, components, dashboard, measures

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
ROWS = 120_000


@pytest.fixture(scope="module")
def small_limits(spark):
    """Limits at which a small table counts as skewed, and no side is small enough to broadcast."""
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture(scope="module")
def facts(spark):
    """Made-up reviews, two of three about one business, and dimensions that lack every seventh id."""
    key = F.when(F.col("id") % 3 > 0, F.lit("hot")).otherwise((F.col("id") % 500).cast("string"))
    reviews = spark.range(ROWS).repartition(8).select(
        F.sha1(F.col("id").cast("string")).alias("review_id"),
        (F.col("id") % 900).cast("string").alias("user_id"),
        key.alias("business_id"),
        F.lit(4.0).alias("stars"),
        F.current_date().alias("review_date"),
    )
    ids = spark.range(1000).where("id % 7 > 0").select(F.col("id").cast("string").alias("i"))
    businesses = ids.unionByName(spark.createDataFrame([("hot",)], "i string"))
    return reviews, businesses.withColumnRenamed("i", "business_id"), ids.withColumnRenamed("i", "user_id")


def split_rows(df):
    """The collected rows of a query whose final plan must split a hot key."""
    rows = df.collect()
    assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    return rows


def test_category_filter_splits_a_hot_business(spark, small_limits, facts):
    reviews, businesses, _ = facts
    bridge = businesses.select("business_id", F.explode(F.array(F.lit(1), F.lit(1), F.lit(2))).alias("category_id"))
    names = spark.createDataFrame([(1, "food"), (2, "bars"), (3, "other")], "category_id int, category_name string")
    rows = split_rows(measures.filter_by_category(reviews, bridge, names, ["Food", " bars"]))
    assert len(rows) == reviews.join(businesses, "business_id", "left_semi").count()


def test_orphan_report_splits_a_hot_business(small_limits, facts):
    reviews, businesses, users = facts
    found = {r.kind: r.review_rows for r in split_rows(checks.orphan_review_report(reviews, businesses.unionByName(businesses), users))}
    assert found["missing_business"] == reviews.join(businesses, "business_id", "left_anti").count()
    assert found["missing_user"] == reviews.join(users, "user_id", "left_anti").count()


def test_friend_check_splits_a_popular_friend(spark, small_limits):
    people = spark.range(ROWS).repartition(8).select(
        F.sha1(F.col("id").cast("string")).alias("user_id"), F.concat(F.lit("star, x"), F.col("id") % 50).alias("friends")
    )
    profiles = people.unionByName(spark.createDataFrame([("star", None), ("star", None)], "user_id string, friends string"))
    rows = split_rows(analyses.friend_list_integrity(profiles))
    assert len(rows) == ROWS and all((r.friends, r.unknown_friends) == (2, 1) for r in rows)


def test_component_step_splits_the_centre_of_a_star(spark, small_limits):
    edges = spark.range(1, ROWS).repartition(8).select(F.col("id").alias("src"), F.lit(0).cast("long").alias("dst"))
    assert len(split_rows(components._large_star(edges))) == ROWS - 1


def test_dashboard_spreads_the_reviews_of_one_business(spark, small_limits):
    reviews = spark.range(ROWS).select(F.lit("hot").alias("business_id"), F.col("id").cast("string").alias("user_id"))
    members = spark.createDataFrame(
        [("hot", "all", None), ("hot", "region", "West"), ("cold", "all", None)], "business_id string, member_level string, member string"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = dashboard.link_members(reviews, members).withColumn("task", F.spark_partition_id())
        sizes = [r["count"] for r in rows.groupBy("task").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 2 * ROWS
    assert max(sizes) < ROWS
