"""Analyses over the gold tables: drift, histograms, time patterns, categories, cohorts.

Review-level inputs are reduced at their own grain (per business, per user,
per month) before they meet a dimension, so the hot listing and the hot
reviewer arrive at each join as a few pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.functions import normalize_code, parse_bare_date, split_trimmed
from reviewhouse.operators.keys import splittable


def business_rating_drift(fact_business: DataFrame, fact: DataFrame) -> DataFrame:
    """Listed rating against the mean stars of the business's rated reviews."""
    rated = (
        fact.where(F.col("stars").isNotNull())
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("review_avg"))
    )
    return fact_business.select("business_id", F.col("stars").alias("listing_stars")).join(
        rated, "business_id"
    ).select(
        "business_id",
        "listing_stars",
        "reviews",
        "review_avg",
        (F.col("review_avg") - F.col("listing_stars")).alias("drift"),
    )


def business_star_histogram(fact: DataFrame) -> DataFrame:
    """Per reviewed business: rows at 1 to 5 stars, and all rows."""
    return fact.groupBy("business_id").agg(
        *[F.count_if(F.col("stars") == F.lit(float(s))).alias(f"stars_{s}") for s in range(1, 6)],
        F.count(F.lit(1)).alias("total"),
    )


def review_hour_weekday_pattern(parsed: DataFrame) -> DataFrame:
    """Review volume and mean stars by weekday (1 Monday .. 7 Sunday) and hour of posting."""
    timed = parsed.select(
        (F.weekday("review_ts") + 1).cast("long").alias("weekday"),
        F.hour("review_ts").cast("long").alias("hour"),
        "stars",
    )
    return timed.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars")
    )


def business_category_names(bridge: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Distinct (business_id, category_name) pairs linked by the bridge."""
    return (
        bridge.select("business_id", "category_id")
        .distinct()
        .join(dim_category.select("category_id", "category_name"), "category_id")
        .select("business_id", "category_name")
    )


def category_cooccurrence(bridge: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Unordered pairs of distinct categories held by one business, with business counts.

    The pairs of one business are the output itself; their number is the square
    of that listing's category count, which stays small for a listing. A listing
    with a very long list lands in a skewed join partition, which adaptive
    execution splits across tasks.
    """
    names = business_category_names(bridge, dim_category)
    left = names.select("business_id", F.col("category_name").alias("category_a"))
    right = names.select("business_id", F.col("category_name").alias("category_b"))
    pairs = left.join(right, "business_id").where(F.col("category_a") < F.col("category_b"))
    return pairs.groupBy("category_a", "category_b").agg(
        F.count(F.lit(1)).alias("businesses")
    )


def category_rating_trend(fact: DataFrame, bridge: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Per category and review year: reviews, businesses reviewed and mean stars.

    Reviews are summed per (business, year) first; the category links then fan
    these partial sums out, never the review rows.
    """
    per_business_year = fact.groupBy("business_id", "review_year").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("stars").alias("_star_sum"),
        F.count("stars").alias("_star_n"),
    )
    linked = per_business_year.join(business_category_names(bridge, dim_category), "business_id")
    return linked.groupBy("category_name", "review_year").agg(
        F.sum("_rows").cast("long").alias("reviews"),
        F.count_distinct("business_id").alias("businesses"),
        F.try_divide(F.sum("_star_sum"), F.sum("_star_n")).alias("avg_stars"),
    )


def state_monthly_review_volume(fact: DataFrame, dim_business: DataFrame) -> DataFrame:
    """Per business state and review month: reviews and distinct reviewers."""
    per_key = fact.groupBy("business_id", "review_yearmonth", "user_id").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    states = dim_business.select("business_id", "state").distinct()
    linked = per_key.join(states, "business_id")
    return linked.groupBy("state", "review_yearmonth").agg(
        F.sum("_rows").cast("long").alias("reviews"),
        F.count_distinct("user_id").alias("reviewers"),
    )


def top_businesses_by_state(summary: DataFrame, k: int = 10) -> DataFrame:
    """Per state, the ``k`` most-reviewed summary rows, ranked 1..k.

    The rank filter lets Spark keep only the best ``k`` rows per state in each
    task before the shuffle, so a state holding a third of all businesses sends
    at most ``k`` rows per task to its window.
    """
    order = Window.partitionBy("state").orderBy(
        F.col("total_reviews").desc(),
        F.col("business_id").asc_nulls_first(),
        F.col("name").asc_nulls_first(),
        F.col("city").asc_nulls_first(),
    )
    ranked = summary.select(
        "state", "business_id", "name", "city", "total_reviews", "avg_rating",
        F.row_number().over(order).alias("rank"),
    ).where(F.col("rank") <= k)
    return ranked.select(
        "state",
        F.col("rank").cast("long").alias("rank"),
        "business_id",
        "name",
        "city",
        "total_reviews",
        "avg_rating",
    )


def user_review_totals(fact: DataFrame) -> DataFrame:
    """Per reviewer: review rows, star sum and rated rows."""
    return fact.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("stars").alias("_star_sum"),
        F.count("stars").alias("_star_n"),
    )


def user_cohort_activity(silver_user: DataFrame, fact: DataFrame) -> DataFrame:
    """Per join-year cohort: users, users with reviews, their reviews and mean stars."""
    cohort = F.when(
        F.col("member_since").rlike(r"^[0-9]{4}-"), F.substring("member_since", 1, 4).cast("long")
    )
    members = (
        silver_user.where(F.col("user_id").isNotNull())
        .select(cohort.alias("cohort_year"), "user_id")
        .distinct()
    )
    joined = members.join(user_review_totals(fact), "user_id", "left")
    return joined.groupBy("cohort_year").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("_rows").alias("active_users"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("reviews"),
        F.try_divide(F.sum("_star_sum"), F.sum("_star_n")).alias("avg_stars"),
    )


def elite_year_membership(silver_user: DataFrame, fact: DataFrame) -> DataFrame:
    """Per elite year named in profiles: users listing it and their reviews dated that year."""
    pieces = (
        silver_user.where(F.col("user_id").isNotNull())
        .select("user_id", F.explode(split_trimmed("elite")).alias("elite_year"))
        .where(F.col("elite_year") != "")
        .distinct()
    )
    per_user_year = fact.groupBy("user_id", "review_year").agg(F.count(F.lit(1)).alias("_rows"))
    year = F.expr("try_cast(elite_year AS BIGINT)")
    keyed = pieces.select("user_id", "elite_year", year.alias("review_year"))
    joined = keyed.join(per_user_year, ["user_id", "review_year"], "left")
    return joined.groupBy("elite_year").agg(
        F.count_distinct("user_id").alias("users"),
        F.when(
            F.first(F.col("review_year").isNotNull()),
            F.coalesce(F.sum("_rows"), F.lit(0)),
        ).cast("long").alias("reviews_that_year"),
    )


def friend_links(profiles: DataFrame) -> DataFrame:
    """(user_id, friend_id) for every listed friend; '' pieces and 'None' dropped, repeats kept."""
    return (
        profiles.where(F.col("user_id").isNotNull() & F.col("friends").isNotNull())
        .select("user_id", F.explode(split_trimmed("friends")).alias("friend_id"))
        .where((F.col("friend_id") != "") & (F.col("friend_id") != "None"))
    )


def friend_list_integrity(profiles: DataFrame) -> DataFrame:
    """Per reviewer with friends: distinct friends, friends with no profile, self-listing."""
    links = friend_links(profiles).distinct()
    known = profiles.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("friend_id")
    ).distinct().withColumn("_known", F.lit(True))
    tagged = links.join(splittable(known, "friend_id"), "friend_id", "left")
    return tagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("friends"),
        F.count_if(F.col("_known").isNull()).alias("unknown_friends"),
        F.bool_or(F.col("friend_id") == F.col("user_id")).alias("self_listed"),
    )


def reviewer_rating_gap(profiles: DataFrame, fact: DataFrame) -> DataFrame:
    """Per reviewer with rated reviews: stated average rating against the mean of its review stars.

    The stated average is the largest over the reviewer's profile rows (an
    export can repeat a profile); the gap is review mean minus stated average.
    """
    stated = (
        profiles.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max("average_stars").alias("stated_average"))
    )
    rated = (
        fact.where(F.col("stars").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("review_avg"))
    )
    return stated.join(rated, "user_id").select(
        "user_id",
        "stated_average",
        "reviews",
        "review_avg",
        (F.col("review_avg") - F.col("stated_average")).alias("gap"),
    )


# Weekday names of the listing hours map, Monday first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# Opening hours of one day as the listings publish them: 'H:M-H:M'.
_SPAN = r"^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$"


def listing_hours_coverage(bronze_business: DataFrame) -> DataFrame:
    """Per normalised state and weekday: open listings publishing hours that day, and mean open hours.

    A span closing at or before its opening time runs past midnight (a span
    from a time to the same time is a full day). Spans not shaped 'H:M-H:M'
    count as published but add no duration.
    """
    days = bronze_business.where(F.col("hours").isNotNull()).select(
        normalize_code("state").alias("state"), F.explode("hours").alias("weekday", "span")
    )

    def part(i: int):
        return F.when(F.col("span").rlike(_SPAN), F.regexp_extract("span", _SPAN, i).cast("int"))

    opens = part(1) * 60 + part(2)
    closes = part(3) * 60 + part(4)
    minutes = F.when(closes > opens, closes - opens).otherwise(closes - opens + 1440)
    order = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("weekday"))
    return days.groupBy("state", "weekday").agg(
        F.first(order).cast("long").alias("weekday_number"),
        F.count(F.lit(1)).alias("listings"),
        (F.avg(minutes) / 60.0).alias("avg_open_hours"),
    ).select(
        "state",
        "weekday",
        F.when(F.col("weekday_number") > 0, F.col("weekday_number")).alias("weekday_number"),
        "listings",
        "avg_open_hours",
    )


def review_length_by_stars(fact: DataFrame) -> DataFrame:
    """Per review star value (NULL a group): reviews, reviews with text, mean and longest text in code points."""
    chars = F.length("review_text")
    return fact.groupBy("stars").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_text").alias("with_text"),
        F.avg(chars).alias("avg_chars"),
        F.max(chars).cast("long").alias("max_chars"),
    )


def category_monthly_share(fact: DataFrame, bridge: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Per category and review month: the category's reviews and their share of all reviews that month.

    A review counts for every category its business is linked to (repeated
    links once); the month total counts every review fact row of the month.
    Reviews are counted per (business, month) before the categories fan out.
    """
    per_business = fact.groupBy("business_id", "review_yearmonth").agg(F.count(F.lit(1)).alias("_rows"))
    month_totals = per_business.groupBy("review_yearmonth").agg(F.sum("_rows").alias("month_reviews"))
    linked = per_business.join(business_category_names(bridge, dim_category), "business_id")
    per_category = linked.groupBy("category_name", "review_yearmonth").agg(
        F.sum("_rows").cast("long").alias("reviews")
    )
    return per_category.join(month_totals, "review_yearmonth").select(
        "category_name",
        "review_yearmonth",
        "reviews",
        F.col("month_reviews").cast("long").alias("month_reviews"),
        (F.col("reviews") / F.col("month_reviews")).alias("share"),
    )


def reviewer_first_review_lag(silver_user: DataFrame, fact: DataFrame) -> DataFrame:
    """Days from a reviewer joining to their first review in the review fact.

    The join date is the date part of the profile's join time (the text before
    a space, read as 'yyyy-M-d'); a reviewer whose rows disagree takes the
    earliest. One row per reviewer with a join date and at least one review; a
    negative lag means reviews dated before the profile's join time.
    """
    joined = (
        silver_user.where(F.col("user_id").isNotNull())
        .select("user_id", parse_bare_date(F.split("member_since", " ").getItem(0)).alias("joined"))
        .groupBy("user_id")
        .agg(F.min("joined").alias("joined"))
        .where(F.col("joined").isNotNull())
    )
    first = fact.groupBy("user_id").agg(F.min("review_date").alias("first_review"))
    return joined.join(first, "user_id").select(
        "user_id",
        "joined",
        "first_review",
        F.datediff("first_review", "joined").cast("long").alias("lag_days"),
    )


def business_response_to_rating(fact_business: DataFrame, fact: DataFrame) -> DataFrame:
    """Review volume around each month of listings rated below their listed stars, and of the others.

    A business is observed from three months after its first review's month to
    three months before the latest month of all reviews. It counts as ``below``
    in a month when the mean of its stars so far is less than its listed stars.
    Its reviews of that month and the two before are held against those of the
    next three. Reviews are summed per business and month before anything else.
    """
    monthly = (
        fact.where(F.col("review_date").isNotNull())
        .groupBy("business_id", (F.col("review_year") * 12 + F.month("review_date") - 1).alias("month_no"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("star_sum"), F.count("stars").alias("rated"))
    )
    latest = monthly.agg(F.max("month_no")).scalar()
    calendar = (
        monthly.groupBy("business_id")
        .agg(F.min("month_no").alias("first_month"))
        .join(fact_business.where("stars is not null").select("business_id", "stars"), "business_id")
        .withColumn("month_no", F.explode(F.sequence("first_month", latest)))
    )
    by_month = Window.partitionBy("business_id").orderBy("month_no")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    observed = (
        calendar.join(monthly, ["business_id", "month_no"], "left")
        .select(
            "month_no",
            "first_month",
            "stars",
            F.try_divide(F.sum("star_sum").over(so_far), F.sum("rated").over(so_far)).alias("mean_stars"),
            F.coalesce(F.sum("reviews").over(by_month.rowsBetween(-2, 0)), F.lit(0)).alias("before"),
            F.coalesce(F.sum("reviews").over(by_month.rowsBetween(1, 3)), F.lit(0)).alias("after"),
        )
        .where(F.col("month_no").between(F.col("first_month") + 3, latest - 3) & F.col("mean_stars").isNotNull())
    )
    first_day = F.make_date((F.col("month_no") / 12).cast("int"), (F.col("month_no") % 12 + 1).cast("int"), F.lit(1))
    return (
        observed.groupBy(
            F.date_format(first_day, "yyyy-MM").alias("month"),
            F.when(F.col("mean_stars") < F.col("stars"), "below").otherwise("not_below").alias("drift_group"),
        )
        .agg(
            F.count(F.lit(1)).alias("businesses"),
            F.sum("before").alias("reviews_before"),
            F.sum("after").alias("reviews_after"),
            F.count_if(F.col("after") < F.col("before")).alias("losing_businesses"),
        )
        .withColumn("volume_ratio", F.try_divide("reviews_after", "reviews_before"))
    )


def elite_review_effect(fact: DataFrame, fact_users: DataFrame, window_days: int = 90) -> DataFrame:
    """Reviews and mean stars of a business before and after its first review by an elite reviewer.

    The day of that review counts on neither side. ``windows_complete`` tells
    whether both windows lie within the dates of all reviews.
    """
    elite = fact_users.where("is_elite").select("user_id").distinct()
    first = (
        fact.groupBy("business_id", "user_id")
        .agg(F.min("review_date").alias("day"))
        .join(elite, "user_id", "left_semi")
        .groupBy("business_id")
        .agg(F.min("day").alias("first_elite_date"))
    )
    daily = fact.groupBy("business_id", "review_date").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("star_sum"), F.count("stars").alias("rated")
    )
    days = F.datediff("review_date", "first_elite_date")
    sides = {"before": days.between(-window_days, -1), "after": days.between(1, window_days)}

    def total(column: str, side: str) -> Column:
        return F.sum(F.when(sides[side], F.col(column)))

    earliest, latest = (fact.agg(end("review_date")).scalar() for end in (F.min, F.max))
    return (
        daily.join(first, "business_id")
        .groupBy("business_id", "first_elite_date")
        .agg(
            *[F.coalesce(total("reviews", s), F.lit(0)).alias(f"reviews_{s}") for s in sides],
            *[F.try_divide(total("star_sum", s), total("rated", s)).alias(f"avg_stars_{s}") for s in sides],
        )
        .withColumn(
            "windows_complete",
            (F.date_sub("first_elite_date", window_days) >= earliest)
            & (F.date_add("first_elite_date", window_days) <= latest),
        )
    )


def review_word_ratings(fact: DataFrame, bridge: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Per category and word: rated reviews containing the word and their mean stars.

    A word is a letter with the letters and combining marks right after it, in
    lower case. Words are counted per business first; the category links then fan
    out these counts, never the reviews.
    """
    rated = fact.where("stars is not null and review_text is not null").select("business_id", "stars", "review_text")
    names = business_category_names(bridge, dim_category)
    counts = [F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("star_sum")]
    sums = [F.sum("reviews").alias("reviews"), F.sum("star_sum").alias("star_sum")]
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_text"), F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0)))
    by_word = (
        rated.select("business_id", "stars", F.explode(words).alias("word"))
        .groupBy("business_id", "word")
        .agg(*counts)
        .join(names, "business_id")
        .groupBy("category_name", "word")
        .agg(*sums)
    )
    overall = rated.groupBy("business_id").agg(*counts).join(names, "business_id").groupBy("category_name").agg(*sums)
    means = overall.select("category_name", (F.col("star_sum") / F.col("reviews")).alias("category_avg_stars"))
    return by_word.join(means, "category_name").select(
        "category_name", "word", "reviews", (F.col("star_sum") / F.col("reviews")).alias("avg_stars"), "category_avg_stars"
    )
