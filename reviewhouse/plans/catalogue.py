"""The query catalogue: every warehouse job and report as a function of (spark, folder).

``folder`` holds the four raw inputs as exported (``business_listings``,
``review_posts``, ``reviewer_profiles`` and ``state_lookup``, one Parquet file
each). Report functions build the model lazily from the raw files, so each one
is a single optimised plan; job functions write their tables under the
session's warehouse folder (see :func:`reviewhouse.session.warehouse_root`) and
return what they stored, read back.

Snapshot dates: facts are stamped with ``spark.reviewhouse.asOf`` when the
session sets it, else with the catalogue's fixed snapshot date, so repeated
runs give identical rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse import schemas
from reviewhouse.operators import (
    analyses,
    checks,
    dashboard,
    gold,
    graph,
    measures,
    merge,
    models,
    nearest,
    recommender,
    reports,
    saved_views,
    silver,
    sketches,
)
from reviewhouse.plans.erasure import erase_reviewers
from reviewhouse.plans.jobs import Warehouse, load_counts_frame
from reviewhouse.plans.layers import Layers
from reviewhouse.session import SNAPSHOT_CONF, cut_lineage, warehouse_root
from reviewhouse.sources import (
    RawInputs,
    overwrite_table,
    read_inferred,
    read_pushed,
    read_table,
    save_table,
)
from reviewhouse.streaming import jobs as stream_jobs
from reviewhouse.streaming.tables import VersionedTable

# Snapshot date stamped on facts unless the session names another.
DEFAULT_SNAPSHOT = "2025-01-01"
# Categories the category filter report selects by default.
DEFAULT_CATEGORIES = ("Restaurants", " bars")
# Years and review stars of the default dashboard slice.
DEFAULT_SLICE_YEARS = (2021, 2022)
DEFAULT_SLICE_STARS = (4.0, 5.0)
# Join year of the reviewers that the erasure job removes unless it is given ids.
DEFAULT_ERASED_YEAR = "2021"
# Slicer selections of the saved dashboard views.
DEFAULT_VIEWS = (
    {"name": "all"},
    {"name": "good", "years": [2022, 2023], "stars": [4.0, 5.0]},
    {"name": "food", "categories": ["Restaurants", "Food"], "regions": ["Southeast"], "threshold": 5},
)


def snapshot(spark: SparkSession) -> str:
    return spark.conf.get(SNAPSHOT_CONF, None) or DEFAULT_SNAPSHOT


def layers(spark: SparkSession, folder: str) -> Layers:
    return Layers.from_folder(spark, folder, as_of=snapshot(spark))


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, warehouse_root(spark, folder), as_of=snapshot(spark))


# Bronze and silver loads.


def _bronze(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    wh = warehouse(spark, folder)
    wh.load_bronze(RawInputs.in_folder(folder), entity)
    wh.save_load_counts()
    return wh.bronze_table(entity)


def bronze_business_load(spark: SparkSession, folder: str) -> DataFrame:
    """Open listings with the thirteen warehouse fields, stored as the bronze business table."""
    return _bronze(spark, folder, "business")


def bronze_review_load(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews dated (as text) after 2020-01-01, stored as the bronze review table."""
    return _bronze(spark, folder, "review")


def bronze_user_load(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles joined (as text) after 2020-01-01, stored as the bronze user table."""
    return _bronze(spark, folder, "user")


def bronze_state_load(spark: SparkSession, folder: str) -> DataFrame:
    """The state lookup as text, unfiltered, stored as the bronze state table."""
    return _bronze(spark, folder, "state")


def _silver(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    wh = warehouse(spark, folder)
    wh.load_bronze(RawInputs.in_folder(folder), entity)
    wh.clean_silver(entity)
    wh.save_load_counts()
    return wh.silver_table(entity)


def silver_business_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze listings with a review count, normalised state and split categories."""
    return _silver(spark, folder, "business").select(
        "business_id", "state", "name", "categories", "city", "stars", "review_count"
    )


def silver_review_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze reviews stored partitioned by review month."""
    return _silver(spark, folder, "review")


def silver_user_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze profiles with a review count, all 22 fields."""
    return _silver(spark, folder, "user")


def silver_state_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup renamed, trimmed and upper-cased, rows without a code dropped."""
    return _silver(spark, folder, "state").select("state", "state_name", "region")


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read and kept by each bronze and silver load, observed while they ran."""
    wh = warehouse(spark, folder)
    return load_counts_frame(spark, wh.load_all(RawInputs.in_folder(folder)))


# Gold tables, each written with its declared types and read back.


def _gold(spark: SparkSession, folder: str, name: str) -> DataFrame:
    wh = warehouse(spark, folder)
    lay = layers(spark, folder)
    if name == "bridge_business_category":
        wh.build_gold_table("dim_category", lay.dim_category)
        frame = gold.bridge_business_category(lay.silver_business, wh.gold_table("dim_category"))
    else:
        frame = getattr(lay, name)
    wh.build_gold_table(name, frame)
    return wh.gold_table(name)


def dim_state_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """State dimension: complete lookup rows numbered from 1 in state-code order."""
    return _gold(spark, folder, "dim_state_mapping")


def dim_category(spark: SparkSession, folder: str) -> DataFrame:
    """Category dimension: normalised names numbered from 1 in name order."""
    return _gold(spark, folder, "dim_category")


def bridge_business_category(spark: SparkSession, folder: str) -> DataFrame:
    """Business-to-category links, one per listed occurrence."""
    return _gold(spark, folder, "bridge_business_category")


def dim_business_data(spark: SparkSession, folder: str) -> DataFrame:
    """Business dimension: distinct (id, name, city, state) rows."""
    return _gold(spark, folder, "dim_business_data")


def dim_user(spark: SparkSession, folder: str) -> DataFrame:
    """User dimension: distinct (id, name, join date, elite, friends) rows."""
    return _gold(spark, folder, "dim_user")


def fact_business_data(spark: SparkSession, folder: str) -> DataFrame:
    """Business fact: mean listing stars and summed listing review counts per id."""
    return _gold(spark, folder, "fact_business_data")


def fact_user_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """User fact: votes, fans, compliments, friends and elite counts per silver row."""
    return _gold(spark, folder, "fact_user_metrics")


def fact_review(spark: SparkSession, folder: str) -> DataFrame:
    """Review fact: silver reviews with all ids and a parsed date; a bad date fails the job."""
    return _gold(spark, folder, "fact_review")


def business_performance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews, mean stars and useful votes per business dimension row, as a view over gold."""
    wh = warehouse(spark, folder)
    lay = layers(spark, folder)
    wh.build_gold_table("fact_review", lay.fact_review)
    wh.build_gold_table("dim_business_data", lay.dim_business_data)
    return wh.summary_view()


def gold_layer_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build bronze and silver, then all eight gold tables and the view; rows per object."""
    wh = warehouse(spark, folder)
    wh.load_all(RawInputs.in_folder(folder))
    return wh.build_gold()


def warehouse_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Raw files to bronze, silver and gold in order; returns the performance summary."""
    return warehouse(spark, folder).run(RawInputs.in_folder(folder))


def reviewer_erasure(spark: SparkSession, folder: str, requests: Iterable[str] | None = None) -> DataFrame:
    """Profiles left, with their friend lists, after reviewers were erased from a stored warehouse.

    Without ``requests``, all who joined in the year ``DEFAULT_ERASED_YEAR`` are erased.
    The warehouse has a folder of its own, so other jobs keep their tables.
    """
    wh = Warehouse(spark, warehouse_root(spark, folder) + "/erased", as_of=snapshot(spark))
    wh.run(RawInputs.in_folder(folder))
    if requests is None:
        ids = layers(spark, folder).raw_user.where(F.col("member_since").startswith(DEFAULT_ERASED_YEAR))
    else:
        ids = spark.createDataFrame([(i,) for i in requests], "user_id string")
    erase_reviewers(wh, ids)
    return wh.bronze_table("user").select("user_id", "friends")


# Measures.


def business_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct businesses of the business dimension per state."""
    return measures.business_count(layers(spark, folder).dim_business_data)


def active_user_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct reviewers per review month."""
    return measures.active_user_count(layers(spark, folder).fact_review)


def engaged_users(spark: SparkSession, folder: str, threshold: int = 4) -> DataFrame:
    """Dimension users with a review at or above the threshold, per review month."""
    lay = layers(spark, folder)
    return measures.engaged_users(lay.fact_review, lay.dim_user, threshold)


def high_rated_business_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Share of businesses rated 4 or more per state."""
    lay = layers(spark, folder)
    return measures.high_rated_business_pct(lay.dim_business_data, lay.fact_business_data)


def regional_average_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean business rating per region."""
    lay = layers(spark, folder)
    return measures.regional_average_rating(
        lay.dim_business_data, lay.dim_state_mapping, lay.fact_business_data
    )


def regional_review_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of listed review counts per region."""
    lay = layers(spark, folder)
    return measures.regional_review_volume(
        lay.dim_business_data, lay.dim_state_mapping, lay.fact_business_data
    )


def review_count(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows per review month."""
    return measures.review_count(layers(spark, folder).fact_review)


def users_count_reviewed(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct reviewers per review year."""
    return measures.users_count_reviewed(layers(spark, folder).fact_review)


def weighted_score(spark: SparkSession, folder: str) -> DataFrame:
    """High-rated share damped by listed review volume, per state."""
    lay = layers(spark, folder)
    return measures.weighted_score(lay.dim_business_data, lay.fact_business_data)


def star_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Engaged users over all reviews at thresholds 1 to 5."""
    lay = layers(spark, folder)
    return measures.star_threshold_sweep(lay.fact_review, lay.dim_user)


# Joins.


def explode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed category of each silver business, unnormalised."""
    return gold.explode_categories(layers(spark, folder).silver_business)


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalised category names."""
    return gold.distinct_categories(layers(spark, folder).silver_business)


def review_business_join(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows with their business's name, city and state."""
    lay = layers(spark, folder)
    return measures.review_business_join(lay.fact_review, lay.dim_business_data)


def business_state_join(spark: SparkSession, folder: str) -> DataFrame:
    """Business rows with state name and region, unmapped states kept."""
    lay = layers(spark, folder)
    return measures.business_state_join(lay.dim_business_data, lay.dim_state_mapping)


def users_with_reviews(spark: SparkSession, folder: str, threshold: int = 4) -> DataFrame:
    """Dimension users with a review at or above the threshold."""
    lay = layers(spark, folder)
    return measures.users_with_reviews(lay.dim_user, lay.fact_review, threshold)


def filter_by_category(
    spark: SparkSession, folder: str, categories: Iterable[str] = DEFAULT_CATEGORIES
) -> DataFrame:
    """Reviews of businesses in any chosen category (restaurants and bars by default)."""
    lay = layers(spark, folder)
    return measures.filter_by_category(
        lay.fact_review, lay.bridge_business_category, lay.dim_category, categories
    )


# Reports.


def report_sliced(
    spark: SparkSession,
    folder: str,
    years: Iterable[int] | None = DEFAULT_SLICE_YEARS,
    stars: Iterable[float] | None = DEFAULT_SLICE_STARS,
) -> DataFrame:
    """Monthly reviewers, engaged users and reviews of chosen years and stars (2021-2022, 4 or 5)."""
    lay = layers(spark, folder)
    return reports.report_sliced(lay.fact_review, lay.dim_user, years, stars)


def report_elite_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews by elite, non-elite and unknown reviewers."""
    lay = layers(spark, folder)
    return reports.report_elite_impact(lay.fact_review, lay.fact_user_metrics)


def report_regional(spark: SparkSession, folder: str) -> DataFrame:
    """Region scorecard."""
    lay = layers(spark, folder)
    return reports.report_regional(
        lay.dim_business_data, lay.dim_state_mapping, lay.fact_business_data, lay.fact_review
    )


def report_category(spark: SparkSession, folder: str) -> DataFrame:
    """Category scorecard."""
    lay = layers(spark, folder)
    return reports.report_category(
        lay.dim_category, lay.bridge_business_category, lay.fact_business_data, lay.fact_review
    )


def report_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Business measures at total, region, state and city level."""
    lay = layers(spark, folder)
    return reports.report_drilldown(
        lay.dim_business_data, lay.dim_state_mapping, lay.fact_business_data
    )


# Checks.


def duplicate_user_keys(spark: SparkSession, folder: str) -> DataFrame:
    """User ids held by more than one silver row."""
    return checks.duplicate_user_keys(layers(spark, folder).silver_user)


def multi_review_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses with more than one review row."""
    return checks.multi_review_businesses(layers(spark, folder).fact_review)


def orphan_review_report(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows whose business or user has no dimension row."""
    lay = layers(spark, folder)
    return checks.orphan_review_report(lay.fact_review, lay.dim_business_data, lay.dim_user)


def state_code_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Listing states that match no state of the state dimension."""
    lay = layers(spark, folder)
    return checks.state_code_validation(lay.silver_business, lay.dim_state_mapping)


def category_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Category names spelled more than one way."""
    return checks.category_label_variants(layers(spark, folder).silver_business)


def business_review_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Listed review totals against distinct reviews in the raw feed."""
    lay = layers(spark, folder)
    return checks.business_review_count_reconciliation(lay.raw_business, lay.raw_review)


def user_review_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stated review totals of reviewers against distinct reviews in the raw feed."""
    lay = layers(spark, folder)
    return checks.user_review_count_reconciliation(lay.raw_user, lay.raw_review)


def review_date_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reviews with a missing or malformed date, written to a quarantine table."""
    lay = layers(spark, folder)
    wh = warehouse(spark, folder)
    target = wh.path("quarantine", "review_dates")
    overwrite_table(checks.invalid_review_dates(lay.raw_review, lay.cutoff), target)
    return read_table(spark, target)


# Analyses.


def business_rating_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Listed rating against mean review stars per business."""
    lay = layers(spark, folder)
    return analyses.business_rating_drift(lay.fact_business_data, lay.fact_review)


def business_response_to_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Review volume after months in which listings rate below their listed stars."""
    lay = layers(spark, folder)
    return analyses.business_response_to_rating(lay.fact_business_data, lay.fact_review)


def elite_review_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews of a business before and after its first elite reviewer."""
    lay = layers(spark, folder)
    return analyses.elite_review_effect(lay.fact_review, lay.fact_user_metrics)


def review_word_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Words in reviews of a category with the stars that go with them."""
    lay = layers(spark, folder)
    return analyses.review_word_ratings(lay.fact_review, lay.bridge_business_category, lay.dim_category)


def nearest_competitor(spark: SparkSession, folder: str) -> DataFrame:
    """Closest business sharing a category with each open business, and both ratings."""
    lay = layers(spark, folder)
    # Ids are numbered per build, so both tables must come from one.
    categories = cut_lineage(lay.dim_category, "categories")
    bridge = gold.bridge_business_category(lay.silver_business, categories)
    return nearest.nearest_competitor(lay.bronze_business, bridge, categories, lay.fact_business_data)


def business_star_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows per star value per business."""
    return analyses.business_star_histogram(layers(spark, folder).fact_review)


def review_hour_weekday_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Review volume and mean stars by weekday and hour."""
    return analyses.review_hour_weekday_pattern(layers(spark, folder).parsed_reviews)


def category_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of categories listed together, with business counts."""
    lay = layers(spark, folder)
    return analyses.category_cooccurrence(lay.bridge_business_category, lay.dim_category)


def category_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews, businesses and mean stars per category and review year."""
    lay = layers(spark, folder)
    return analyses.category_rating_trend(
        lay.fact_review, lay.bridge_business_category, lay.dim_category
    )


def state_monthly_review_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews and reviewers per business state and month."""
    lay = layers(spark, folder)
    return analyses.state_monthly_review_volume(lay.fact_review, lay.dim_business_data)


def top_businesses_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most-reviewed summary rows per state."""
    lay = layers(spark, folder)
    summary = gold.business_performance_summary(lay.fact_review, lay.dim_business_data)
    return analyses.top_businesses_by_state(summary, 10)


def user_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Join-year cohorts: size, active users, reviews and mean stars."""
    lay = layers(spark, folder)
    return analyses.user_cohort_activity(lay.silver_user, lay.fact_review)


def elite_year_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Users per elite year and their reviews dated that year."""
    lay = layers(spark, folder)
    return analyses.elite_year_membership(lay.silver_user, lay.fact_review)


def friend_list_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct and unknown friends per reviewer."""
    return analyses.friend_list_integrity(layers(spark, folder).raw_user)


# Sketches.


def approx_distinct_reviewers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reviewers per month (HLL sketch)."""
    return sketches.approx_distinct_reviewers_by_month(layers(spark, folder).fact_review)


def approx_distinct_reviewers_by_business(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reviewers per business (HLL sketch)."""
    return sketches.approx_distinct_reviewers_by_business(layers(spark, folder).fact_review)


def approx_review_length_quantiles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th-percentile review length per state."""
    lay = layers(spark, folder)
    return sketches.approx_review_length_quantiles_by_state(lay.fact_review, lay.dim_business_data)



# Friend graph.


def friend_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected friend communities: each reviewer's community (smallest member id) and size."""
    return graph.connected_components(layers(spark, folder).raw_user)


def friend_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank (damping 0.85) of reviewers over the directed friend graph."""
    return graph.influence_rank(layers(spark, folder).raw_user)


# Models.


def review_sentiment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Positive-review predictions for 2024+ reviews, learned from older review texts."""
    return models.review_sentiment_classifier(layers(spark, folder).fact_review)


def review_topic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Dominant latent topic of every review text, with the topic's top words."""
    return models.review_topic_model(layers(spark, folder).fact_review)


def reviewer_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """K-means activity segments of reviewers."""
    return models.reviewer_segmentation(layers(spark, folder).fact_user_metrics)


def business_recommender(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted stars of reviews after 2024; stores ten new businesses for each earlier reviewer.

    The recommendations are in ``recommendations`` under the warehouse folder.
    """
    earlier, later = recommender.split_by_year(layers(spark, folder).fact_review)
    tastes = recommender.learn_tastes(earlier)
    overwrite_table(tastes.recommend(), recommendations_path(spark, folder))
    return tastes.predict(later.select("user_id", "business_id").distinct())


def recommendations_path(spark: SparkSession, folder: str) -> str:
    """Where the businesses recommended to each reviewer are stored."""
    return warehouse_root(spark, folder) + "/recommendations"


# Streams and merges.


def _stream_tables(spark: SparkSession, folder: str) -> stream_jobs.StreamTables:
    return stream_jobs.StreamTables(warehouse_root(spark, folder) + "/stream")


def _feed(folder: str) -> str:
    return RawInputs.in_folder(folder).review


def review_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the review feed into bronze, invalid rows into quarantine; resumable."""
    tables = _stream_tables(spark, folder)
    stream_jobs.finish(stream_jobs.start_ingest(spark, _feed(folder), tables))
    return stream_jobs.review_rows(stream_jobs.bronze_table(spark, tables))


def review_stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """First-arriving copy of each streamed review id."""
    tables = _stream_tables(spark, folder)
    stream_jobs.finish(stream_jobs.start_ingest(spark, _feed(folder), tables))
    stream_jobs.finish(stream_jobs.start_dedup(spark, tables))
    return stream_jobs.review_rows(stream_jobs.dedup_table(spark, tables))


def streaming_business_rating_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Per-business review count, mean stars and latest review time from the deduplicated stream."""
    tables = _stream_tables(spark, folder)
    stream_jobs.finish(stream_jobs.start_ingest(spark, _feed(folder), tables))
    stream_jobs.finish(stream_jobs.start_dedup(spark, tables))
    table = VersionedTable(spark, tables.ratings, stream_jobs.BUSINESS_RATING)
    return table.latest().select("business_id", "reviews", "avg_stars", "last_review_at")


def streaming_monthly_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid streamed reviews and mean stars per posting month, late rows included."""
    tables = _stream_tables(spark, folder)
    stream_jobs.finish(stream_jobs.start_ingest(spark, _feed(folder), tables))
    stream_jobs.finish(stream_jobs.start_monthly_counts(spark, tables))
    table = VersionedTable(spark, tables.months, stream_jobs.MONTHLY_COUNT)
    return table.latest().select("month", "reviews", "avg_stars")


def incremental_review_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the review feed into a table keyed by review id; the last valid copy wins."""
    tables = _stream_tables(spark, folder)
    stream_jobs.finish(stream_jobs.start_review_upsert(spark, _feed(folder), tables))
    table = VersionedTable(spark, tables.reviews, stream_jobs.ARRIVED_REVIEW)
    return table.latest().select(
        "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"
    )


def business_listing_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge crawled listings into a one-row-per-business table; rows without an id quarantined."""
    lay = layers(spark, folder)
    root = warehouse_root(spark, folder)
    table = VersionedTable(spark, root + "/merged/business", schemas.RAW_BUSINESS)
    return merge.merge_into(
        table, lay.raw_business, "business_id", merge.listing_preference(), root + "/quarantine/business"
    )


def user_profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge exported profiles into a one-row-per-user table; rows without an id quarantined."""
    lay = layers(spark, folder)
    root = warehouse_root(spark, folder)
    table = VersionedTable(spark, root + "/merged/user", schemas.RAW_USER)
    return merge.merge_into(
        table, lay.raw_user, "user_id", merge.profile_preference(), root + "/quarantine/user"
    )


# The whole dashboard.


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Every dashboard measure under every period, star, threshold and cross-filter choice."""
    lay = layers(spark, folder)
    return dashboard.dashboard_refresh(
        lay.fact_review,
        lay.dim_user,
        lay.dim_business_data,
        lay.dim_state_mapping,
        lay.fact_business_data,
        lay.bridge_business_category,
        lay.dim_category,
        lay.fact_user_metrics,
    )


def dashboard_saved_views(
    spark: SparkSession, folder: str, views: Iterable[dict] = DEFAULT_VIEWS
) -> DataFrame:
    """Every dashboard measure for each saved slicer selection (fields of ``SavedView``)."""
    lay = layers(spark, folder)
    return saved_views.dashboard_saved_views(
        [saved_views.SavedView(**v) for v in views],
        lay.fact_review,
        lay.dim_user,
        lay.dim_business_data,
        lay.dim_state_mapping,
        lay.fact_business_data,
        lay.bridge_business_category,
        lay.dim_category,
    )


# Further checks.


def listing_recrawl_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Business ids whose crawled listing rows disagree, with the spread of values."""
    return checks.listing_recrawl_conflicts(layers(spark, folder).raw_business)


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """City names spelled more than one way in the silver listings."""
    return checks.city_name_variants(layers(spark, folder).silver_business)


def reviewer_rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Stated average rating of each reviewer against the mean of its reviews."""
    lay = layers(spark, folder)
    return analyses.reviewer_rating_gap(lay.raw_user, lay.fact_review)


# Scans and sinks on their own.


def scan_inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The state lookup read with the schema its file carries."""
    return read_inferred(spark, RawInputs.in_folder(folder).state)


def scan_pushdown(spark: SparkSession, folder: str) -> DataFrame:
    """Listings with a review count, reading only the silver columns, filter pushed to the scan."""
    columns = ["business_id", "state", "name", "categories", "city", "stars", "review_count"]
    return read_pushed(
        spark,
        RawInputs.in_folder(folder).business,
        schemas.RAW_BUSINESS,
        columns,
        F.col("review_count").isNotNull(),
    )


def sink_overwrite_table(spark: SparkSession, folder: str) -> DataFrame:
    """The silver state table saved as a named catalog table (replaced on rerun) and read back."""
    lay = layers(spark, folder)
    location = warehouse_root(spark, folder) + "/catalog/silver_state"
    return save_table(lay.silver_state, "reviewhouse_silver_state", location)


def silver_user_profile_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Silver profiles narrowed to the eleven profile fields (no compliment counters)."""
    lay = layers(spark, folder)
    return silver.silver_user(lay.bronze_user, silver.PROFILE_COLUMNS)


def silver_review_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Silver reviews narrowed to ids, stars and date, with the month partition value."""
    lay = layers(spark, folder)
    return silver.silver_review(lay.bronze_review, silver.REVIEW_KEY_COLUMNS)


def listing_hours_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Open listings publishing hours, and their mean open hours, per state and weekday."""
    return analyses.listing_hours_coverage(layers(spark, folder).bronze_business)


def review_length_by_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Review counts and text lengths per star value."""
    return analyses.review_length_by_stars(layers(spark, folder).fact_review)


def category_monthly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's reviews per month and their share of the month's reviews."""
    lay = layers(spark, folder)
    return analyses.category_monthly_share(
        lay.fact_review, lay.bridge_business_category, lay.dim_category
    )


def reviewer_first_review_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days between each reviewer's join date and first review."""
    lay = layers(spark, folder)
    return analyses.reviewer_first_review_lag(lay.silver_user, lay.fact_review)
