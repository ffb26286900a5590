"""Dashboard measures for saved slicer selections, all selections in one pass.

A saved view names the years, review stars, categories and regions a user chose,
and the star threshold of engaged reviewers. Businesses are matched to the views
once; reviews are reduced to one row per business, reviewer, year and star value
before they meet the views, and to one row per view and reviewer after that.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions import damp_by_volume, normalize_label
from reviewhouse.operators.measures import VOLUME_FLOOR, business_measures, region_membership


@dataclass(frozen=True)
class SavedView:
    """A named slicer selection; None means no filter."""

    name: str
    years: Sequence[int] | None = None
    stars: Sequence[float] | None = None
    categories: Sequence[str] | None = None
    regions: Sequence[str] | None = None
    threshold: int = 4

    @property
    def picks_businesses(self) -> bool:
        return self.categories is not None or self.regions is not None


def _names(views: Sequence[SavedView], condition) -> Column:
    """The names of the views whose condition holds, as an array."""
    flags = [F.when(F.coalesce(condition(v), F.lit(False)), F.lit(v.name)) for v in views]
    return F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")


def _any_of(column: str, chosen: Sequence | None, kind: str) -> Column:
    if chosen is None:
        return F.lit(True)
    return F.array_contains(F.array(*[F.lit(c) for c in chosen]).cast(f"array<{kind}>"), F.col(column))


def businesses_of_views(
    views: Sequence[SavedView],
    dim_business: DataFrame,
    dim_state: DataFrame,
    bridge: DataFrame,
    dim_category: DataFrame,
) -> DataFrame:
    """(business_id, views): the views that each dimension business belongs to."""

    def chosen_category(view: SavedView) -> Column:
        if view.categories is None:
            return F.lit(True)
        wanted = F.array(*[normalize_label(F.lit(c)) for c in view.categories]).cast("array<string>")
        return F.array_contains(wanted, F.col("category_name"))

    by_category = (
        bridge.select("business_id", "category_id")
        .join(dim_category.select("category_id", "category_name"), "category_id")
        .select("business_id", F.explode(_names([v for v in views if v.categories is not None], chosen_category)).alias("view"))
        .groupBy("business_id")
        .agg(F.collect_set("view").alias("in_category"))
    )
    by_region = (
        region_membership(dim_business, dim_state)
        .select("business_id", _names(views, lambda v: _any_of("region_name", v.regions, "string")).alias("names"))
        .groupBy("business_id")
        .agg(F.array_distinct(F.flatten(F.collect_set("names"))).alias("in_region"))
    )
    free = F.array(*[F.lit(v.name) for v in views if v.categories is None]).cast("array<string>")
    in_category = F.concat(free, F.coalesce("in_category", F.array().cast("array<string>")))
    return by_region.join(by_category, "business_id", "left").select(
        "business_id", F.array_intersect("in_region", in_category).alias("views")
    )


def dashboard_saved_views(
    views: Sequence[SavedView],
    fact: DataFrame,
    dim_user: DataFrame,
    dim_business: DataFrame,
    dim_state: DataFrame,
    fact_business: DataFrame,
    bridge: DataFrame,
    dim_category: DataFrame,
) -> DataFrame:
    """One row per view with every dashboard measure; a count of nothing is NULL.

    Years and stars filter reviews only. Without a category or region filter, the
    reviews of unknown businesses count too. Engaged users ignore the star
    filter: the threshold replaces it.
    """
    if len({v.name for v in views}) < len(views):
        raise ValueError("each saved view needs a name of its own")
    chosen = businesses_of_views(views, dim_business, dim_state, bridge, dim_category)
    business = business_measures(
        chosen.select(F.explode("views").alias("view_name"), "business_id"), fact_business, ["view_name"]
    ).withColumn("weighted_score", damp_by_volume(F.col("high_rated_pct"), F.col("review_volume"), VOLUME_FLOOR))

    reduced = fact.groupBy("business_id", "user_id", "review_year", "stars").agg(F.count(F.lit(1)).alias("rows"))
    matched = reduced.join(chosen, "business_id", "left")

    def reviewed(view: SavedView) -> Column:
        inside = F.array_contains("views", F.lit(view.name)) if view.picks_businesses else F.lit(True)
        return F.coalesce(inside & _any_of("review_year", view.years, "int"), F.lit(False))

    hits = [
        F.when(
            reviewed(v),
            F.struct(
                F.lit(v.name).alias("view_name"),
                F.coalesce(_any_of("stars", v.stars, "double"), F.lit(False)).alias("counted"),
                F.coalesce(F.col("stars") >= F.lit(float(v.threshold)), F.lit(False)).alias("engaged"),
            ),
        )
        for v in views
    ]
    per_user = (
        matched.select("user_id", "rows", F.inline(F.array_compact(F.array(*hits))))
        .groupBy("view_name", "user_id")
        .agg(
            F.sum(F.when(F.col("counted"), F.col("rows"))).alias("rows"),
            F.bool_or("counted").alias("active"),
            F.bool_or("engaged").alias("engaged"),
        )
    )
    known = dim_user.select("user_id", F.lit(True).alias("known")).distinct()
    reviews = per_user.join(known, "user_id", "left").groupBy("view_name").agg(
        F.sum("rows").cast("long").alias("review_count"),
        F.nullif(F.count_if(F.col("active") & F.col("user_id").isNotNull()), F.lit(0)).cast("long").alias("active_users"),
        F.nullif(F.count_if(F.col("engaged") & F.col("known")), F.lit(0)).cast("long").alias("engaged_users"),
    )
    names = fact.sparkSession.createDataFrame([(v.name,) for v in views], "view_name string")
    return names.join(business, "view_name", "left").join(reviews, "view_name", "left").select(
        "view_name", "business_count", "high_rated_pct", "avg_rating", "review_volume", "weighted_score",
        "review_count", "active_users", "engaged_users",
    )
