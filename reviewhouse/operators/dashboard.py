"""A full dashboard refresh: every measure under every slicer and cross-filter, as one long table.

Three pages:

* **business**: business count, high-rated share, mean rating, listed review
  volume and weighted score for the total, each region, state and city (the
  drill-down visual) and each category. Review slicers do not reach them.
* **reviews**: active reviewers (also shown as "users reviewed"), review count
  and engaged users for each period (month, year, all time) and each
  review-star slicer value (or none), cross-filtered by nothing, by each region
  or by each category. Engaged users take a threshold from 1 to 5 instead of
  the star slicer, so they appear once per threshold with the slicer at "all".
* **elite**: reviews, reviewers, businesses reached and mean stars of elite
  reviewers, others and those without a profile, for each period and star value.

Each measure is recomputed at its own level with grouping sets, never summed
from a finer level: distinct counts over a year are not sums over its months.
Reviews are reduced to (business, month, stars, reviewer) rows before they
meet the cross-filter members, so a business in many categories multiplies
only these partial rows. They are multiplied after a business's rows were spread
over all tasks, so a business with a tenth of all reviews holds up none of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions import damp_by_volume
from reviewhouse.operators.measures import region_membership
from reviewhouse.operators.reports import report_category, report_drilldown

THRESHOLDS = (1, 2, 3, 4, 5)
DASHBOARD_COLUMNS = [
    "page", "visual", "period_level", "period", "star_filter", "threshold",
    "member_level", "member", "measure", "value",
]


def _long(df: DataFrame, measures: list[str], fixed: dict[str, Column]) -> DataFrame:
    """Unpivot measure columns into (measure, value) rows next to the fixed columns."""
    pairs = F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    )
    return df.select(*[c.alias(name) for name, c in fixed.items()], F.inline(pairs)).select(
        *DASHBOARD_COLUMNS
    )


def _null_str() -> Column:
    return F.lit(None).cast("string")


def business_page(
    dim_business: DataFrame,
    dim_state: DataFrame,
    fact_business: DataFrame,
    bridge: DataFrame,
    dim_category: DataFrame,
    fact: DataFrame,
) -> DataFrame:
    drill = report_drilldown(dim_business, dim_state, fact_business).withColumn(
        "weighted_score", damp_by_volume(F.col("high_rated_pct"), F.col("review_volume"))
    )
    measures = ["business_count", "high_rated_pct", "avg_rating", "review_volume", "weighted_score"]
    member = F.concat_ws(
        " / ",
        F.coalesce(F.col("region_name"), F.lit("(no region)")),
        *[F.when(F.col("level").isin("state", "city"), F.coalesce(F.col("state"), F.lit("(no state)")))],
        *[F.when(F.col("level") == "city", F.coalesce(F.col("city"), F.lit("(no city)")))],
    )
    fixed = {
        "page": F.lit("business"),
        "visual": F.lit("drilldown"),
        "period_level": F.lit("all"),
        "period": _null_str(),
        "star_filter": F.lit("all"),
        "threshold": F.lit(None).cast("long"),
        "member_level": F.col("level"),
        "member": F.when(F.col("level") == "total", _null_str()).otherwise(member),
    }
    drilled = _long(drill, measures, fixed)
    cats = report_category(dim_category, bridge, fact_business, fact)
    fixed_cat = dict(fixed, visual=F.lit("category"), member_level=F.lit("category"), member=F.col("category_name"))
    return drilled.unionByName(_long(cats, measures, fixed_cat))


def _members(
    dim_business: DataFrame, dim_state: DataFrame, bridge: DataFrame, dim_category: DataFrame, fact: DataFrame
) -> DataFrame:
    """(business_id, member_level, member): no filter, each region, each category."""
    everyone = fact.select("business_id").distinct().select(
        "business_id", F.lit("all").alias("member_level"), _null_str().alias("member")
    )
    regions = region_membership(dim_business, dim_state).select(
        "business_id", F.lit("region").alias("member_level"), F.coalesce("region_name", F.lit("(no region)")).alias("member")
    )
    categories = bridge.select("business_id", "category_id").join(
        dim_category.select("category_id", "category_name"), "category_id"
    ).select("business_id", F.lit("category").alias("member_level"), F.col("category_name").alias("member"))
    return everyone.unionByName(regions).unionByName(categories).distinct()


def link_members(partial: DataFrame, members: DataFrame) -> DataFrame:
    """Each row of ``partial`` once for every (member_level, member) of its business."""
    lists = members.groupBy("business_id").agg(F.collect_list(F.struct("member_level", "member")).alias("_members"))
    spread = partial.join(lists, "business_id").repartition("business_id", "user_id")
    return spread.select(*partial.columns, F.inline("_members"))


def _period(df: DataFrame) -> tuple[Column, Column]:
    level = (
        F.when(F.col("_g_year") == 1, F.lit("all"))
        .when(F.col("_g_month") == 1, F.lit("year"))
        .otherwise(F.lit("month"))
    )
    value = (
        F.when(F.col("_g_year") == 1, _null_str())
        .when(F.col("_g_month") == 1, F.col("review_year").cast("string"))
        .otherwise(F.col("review_yearmonth"))
    )
    return level, value


def reviews_page(
    fact: DataFrame, dim_user: DataFrame, members: DataFrame
) -> DataFrame:
    partial = fact.groupBy("business_id", "review_year", "review_yearmonth", "stars", "user_id").agg(
        F.count("review_id").alias("_rows")
    )
    linked = link_members(partial, members)
    ml, m, y, mo, s, u = (
        F.col(c) for c in ("member_level", "member", "review_year", "review_yearmonth", "stars", "user_id")
    )
    sets = [[ml, m, y, mo, s], [ml, m, y, mo], [ml, m, y, s], [ml, m, y], [ml, m, s], [ml, m]]
    counted = linked.groupingSets(sets, ml, m, y, mo, s).agg(
        F.sum("_rows").alias("review_count"),
        F.count_distinct("user_id").alias("active_users"),
        F.grouping("review_year").alias("_g_year"),
        F.grouping("review_yearmonth").alias("_g_month"),
        F.grouping("stars").alias("_g_stars"),
    )
    counted = counted.withColumn("users_count_reviewed", F.col("active_users"))
    level, value = _period(counted)
    fixed = {
        "page": F.lit("reviews"),
        "visual": F.lit("review_trend"),
        "period_level": level,
        "period": value,
        "star_filter": F.when(F.col("_g_stars") == 1, F.lit("all")).otherwise(
            F.format_number(F.col("stars"), 1)
        ),
        "threshold": F.lit(None).cast("long"),
        "member_level": F.col("member_level"),
        "member": F.col("member"),
    }
    counts = _long(counted, ["active_users", "users_count_reviewed", "review_count"], fixed)

    best = (
        linked.join(dim_user.select("user_id").distinct(), "user_id", "left_semi")
        .where(F.col("stars").isNotNull())
        .groupingSets([[ml, m, y, mo, u], [ml, m, y, u], [ml, m, u]], ml, m, y, mo, u)
        .agg(
            F.max("stars").alias("best"),
            F.grouping("review_year").alias("_g_year"),
            F.grouping("review_yearmonth").alias("_g_month"),
        )
    )
    engaged = best.groupBy("member_level", "member", "review_year", "review_yearmonth", "_g_year", "_g_month").agg(
        *[F.count_if(F.col("best") >= F.lit(float(t))).alias(f"t{t}") for t in THRESHOLDS]
    )
    level, value = _period(engaged)
    rows = F.array(
        *[F.struct(F.lit(t).cast("long").alias("threshold"), F.col(f"t{t}").alias("n")) for t in THRESHOLDS]
    )
    engaged_long = engaged.select(
        F.lit("reviews").alias("page"),
        F.lit("engaged_users").alias("visual"),
        level.alias("period_level"),
        value.alias("period"),
        F.lit("all").alias("star_filter"),
        "member_level",
        "member",
        F.inline(rows),
    ).select(
        "page", "visual", "period_level", "period", "star_filter", "threshold", "member_level", "member",
        F.lit("engaged_users").alias("measure"),
        F.nullif(F.col("n"), F.lit(0)).cast("double").alias("value"),
    )
    return counts.unionByName(engaged_long)


def elite_page(fact: DataFrame, fact_users: DataFrame) -> DataFrame:
    """Reviews by the reviewer's elite status under every period and review-star choice."""
    status = fact_users.groupBy("user_id").agg(F.bool_or("is_elite").alias("is_elite"))
    partial = fact.groupBy("user_id", "business_id", "review_year", "review_yearmonth", "stars").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    member = (
        F.when(F.col("is_elite"), "elite").when(~F.col("is_elite"), "not elite").otherwise("(no profile)")
    )
    tagged = partial.join(status, "user_id", "left").withColumn("member", member)
    m, y, mo, s = (F.col(c) for c in ("member", "review_year", "review_yearmonth", "stars"))
    # The star value is needed under its own name only as a group, so sums take a copy.
    tagged = tagged.withColumn("_given", F.col("stars") * F.col("_rows"))
    counted = tagged.groupingSets([[m, y, mo, s], [m, y, mo], [m, y, s], [m, y], [m, s], [m]], m, y, mo, s).agg(
        F.sum("_rows").alias("reviews"),
        F.count_distinct("user_id").alias("reviewers"),
        F.count_distinct("business_id").alias("businesses_reached"),
        F.try_divide(F.sum("_given"), F.sum(F.when(F.col("_given").isNotNull(), F.col("_rows")))).alias("avg_stars"),
        F.grouping("review_year").alias("_g_year"),
        F.grouping("review_yearmonth").alias("_g_month"),
        F.grouping("stars").alias("_g_stars"),
    )
    level, value = _period(counted)
    fixed = {
        "page": F.lit("elite"),
        "visual": F.lit("elite_impact"),
        "period_level": level,
        "period": value,
        "star_filter": F.when(F.col("_g_stars") == 1, F.lit("all")).otherwise(F.format_number(F.col("stars"), 1)),
        "threshold": F.lit(None).cast("long"),
        "member_level": F.lit("elite_status"),
        "member": F.col("member"),
    }
    return _long(counted, ["reviews", "reviewers", "businesses_reached", "avg_stars"], fixed)


def dashboard_refresh(
    fact: DataFrame,
    dim_user: DataFrame,
    dim_business: DataFrame,
    dim_state: DataFrame,
    fact_business: DataFrame,
    bridge: DataFrame,
    dim_category: DataFrame,
    fact_users: DataFrame,
) -> DataFrame:
    """All measures of the dashboard pages under every slicer and cross-filter value."""
    members = _members(dim_business, dim_state, bridge, dim_category, fact)
    business = business_page(dim_business, dim_state, fact_business, bridge, dim_category, fact)
    return business.unionByName(reviews_page(fact, dim_user, members)).unionByName(elite_page(fact, fact_users))
