"""Streaming review jobs: ingest with quarantine, first-copy dedup, running aggregates, upserts.

Every job is a Structured Streaming query with its own checkpoint folder, so a
stopped job resumes where it stopped. Outputs are exactly-once:

* ingest uses Spark's file sink, whose log names the committed files: readers
  never see what a failed attempt left behind;
* dedup writes each micro-batch into a folder named after the batch id and, in
  the same step, business ratings into the table version numbered by it; a
  replayed batch overwrites both;
* monthly totals live in the state store; each batch merges the changed keys
  into a versioned table, as the review upsert does with its rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewhouse import schemas
from reviewhouse.functions import parse_review_time
from reviewhouse.session import path_exists
from reviewhouse.streaming.feed import (
    ARRIVAL_COLUMNS,
    REVIEW_COLUMNS,
    arrival,
    invalid_reason,
    is_valid_review,
    review_feed,
)
from reviewhouse.streaming.tables import VersionedTable, upsert_by_key

ARRIVED_REVIEW = schemas.struct(
    *[(f.name, f.dataType) for f in schemas.RAW_REVIEW.fields],
    ("arrival_file_time", T.TimestampType()),
    ("arrival_file", schemas.S),
    ("arrival_row", schemas.L),
)
ARRIVALS = schemas.struct(
    *[(f.name, f.dataType) for f in ARRIVED_REVIEW.fields], ("reason", schemas.S), ("valid", T.BooleanType())
)
BUSINESS_RATING = schemas.struct(
    ("business_id", schemas.S),
    ("reviews", schemas.L),
    ("avg_stars", schemas.D),
    ("last_review_at", schemas.TS_NTZ),
    ("star_sum", schemas.D),
    ("rated", schemas.L),
)
MONTHLY_COUNT = schemas.struct(
    ("month", schemas.S),
    ("reviews", schemas.L),
    ("avg_stars", schemas.D),
    ("star_sum", schemas.D),
    ("rated", schemas.L),
)


@dataclass(frozen=True)
class StreamTables:
    """Locations of the streamed tables and of each job's checkpoint under one root."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"

    @property
    def arrivals(self) -> str:
        return self.table("arrived_review")

    @property
    def dedup(self) -> str:
        return self.table("review_dedup")

    @property
    def ratings(self) -> str:
        return self.table("business_rating")

    @property
    def months(self) -> str:
        return self.table("monthly_review_counts")

    @property
    def reviews(self) -> str:
        return self.table("review_upsert")

    @property
    def upsert_quarantine(self) -> str:
        return self.table("review_upsert_quarantine")


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def finish(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger and surface its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming job {query.name} failed: {error}")


# Ingest.


def start_ingest(
    spark: SparkSession,
    feed: str,
    tables: StreamTables,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Store feed rows, the invalid ones apart and with a reason."""

    stream = (
        review_feed(spark, feed, max_files_per_trigger)
        .withColumn("valid", is_valid_review())
        .withColumn("reason", F.when(~F.col("valid"), invalid_reason()))
    )
    writer = (
        stream.writeStream.queryName("review_ingest")
        .format("parquet")
        .partitionBy("valid")
        .option("path", tables.arrivals)
        .option("checkpointLocation", tables.checkpoint("ingest"))
    )
    return _trigger(writer, available_now, interval).start()


def _arrivals(spark: SparkSession, tables: StreamTables) -> DataFrame:
    if not path_exists(spark, tables.arrivals):
        return spark.createDataFrame([], ARRIVALS)
    return spark.read.schema(ARRIVALS).parquet(tables.arrivals)


def bronze_table(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """The ingested valid rows (empty when none yet)."""
    return _arrivals(spark, tables).where("valid").select(*ARRIVED_REVIEW.fieldNames())


def quarantine_table(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """The ingested invalid rows with their reasons (empty when none yet)."""
    return _arrivals(spark, tables).where("NOT valid").drop("valid")


def bronze_stream(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """The ingested valid rows as a stream of committed files."""
    stored = spark.readStream.schema(ARRIVALS).parquet(tables.arrivals)
    return stored.where("valid").select(*ARRIVED_REVIEW.fieldNames())


# Dedup: keep the first-arriving copy of each review id.


def _dedup_batches(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """The dedup table with the batch that wrote each row (empty when none yet)."""
    schema = schemas.struct(*[(f.name, f.dataType) for f in ARRIVED_REVIEW.fields], ("batch_id", schemas.L))
    if not path_exists(spark, tables.dedup):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(tables.dedup)


def dedup_table(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return _dedup_batches(spark, tables).drop("batch_id")


def start_dedup(
    spark: SparkSession, tables: StreamTables, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Stream the first-arriving copy of each review id into the dedup table and business ratings.

    Within a batch the earliest arrival of an id wins; ids that earlier batches
    stored are dropped. The ratings of a batch are those before it plus its new
    reviews, so a replayed batch counts nothing twice.
    """
    ratings = VersionedTable(spark, tables.ratings, BUSINESS_RATING)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{tables.dedup}/batch_id={batch_id}"
        earlier = _dedup_batches(spark, tables).where(F.col("batch_id") < batch_id).select("review_id")
        first = batch.groupBy("review_id").agg(
            F.min_by(F.struct(*ARRIVED_REVIEW.fieldNames()), arrival()).alias("_row")
        )
        first.join(earlier, "review_id", "left_anti").select("_row.*").write.mode("overwrite").parquet(target)
        added = business_totals(spark.read.schema(ARRIVED_REVIEW).parquet(target))
        ratings.commit(add_totals(ratings.before(batch_id), added), batch_id)

    writer = (
        bronze_stream(spark, tables)
        .writeStream.queryName("review_dedup")
        .option("checkpointLocation", tables.checkpoint("dedup"))
        .foreachBatch(write_batch)
    )
    return _trigger(writer, available_now, interval).start()


def business_totals(reviews: DataFrame) -> DataFrame:
    """Reviews, star sum, rated reviews and latest review time per business."""
    return (
        reviews.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.sum("stars").alias("star_sum"),
            F.count("stars").alias("rated"),
            F.max(parse_review_time("date")).alias("last_review_at"),
        )
    )


def add_totals(current: DataFrame, added: DataFrame) -> DataFrame:
    """The rating table after adding the totals of new reviews."""
    return (
        current.select(*added.columns)
        .unionByName(added)
        .groupBy("business_id")
        .agg(*[F.sum(c).alias(c) for c in ("reviews", "star_sum", "rated")], F.max("last_review_at").alias("last_review_at"))
        .withColumn("avg_stars", F.try_divide(F.col("star_sum"), F.col("rated")))
    )


# Running aggregates merged into versioned tables.


def _merge_into(
    table: VersionedTable, key: str, finish_row: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """A batch function replacing the changed keys' rows; batch N writes table version N."""

    def merge(changed: DataFrame, batch_id: int) -> None:
        update = finish_row(changed)
        current = table.before(batch_id)
        columns = table.schema.fieldNames()
        table.commit(upsert_by_key(current, update, key, columns), batch_id)

    return merge


def start_monthly_counts(
    spark: SparkSession, tables: StreamTables, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Valid reviews (repeats included) and mean stars per posting month; late rows still count.

    No watermark: a month's total stays open for rows however late they arrive,
    and the state holds one row per calendar month.
    """
    totals = (
        bronze_stream(spark, tables)
        .select(F.date_format(parse_review_time("date"), "yyyy-MM").alias("month"), "stars")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.sum("stars").alias("star_sum"),
            F.count("stars").alias("rated"),
        )
    )

    def finish_row(changed: DataFrame) -> DataFrame:
        return changed.select(
            "month",
            "reviews",
            F.try_divide(F.col("star_sum"), F.col("rated")).alias("avg_stars"),
            "star_sum",
            "rated",
        )

    table = VersionedTable(spark, tables.months, MONTHLY_COUNT)
    writer = (
        totals.writeStream.queryName("monthly_counts")
        .outputMode("update")
        .option("checkpointLocation", tables.checkpoint("months"))
        .foreachBatch(_merge_into(table, "month", finish_row))
    )
    return _trigger(writer, available_now, interval).start()


# Upsert: the last-arriving valid copy of each review id wins.


def start_review_upsert(
    spark: SparkSession,
    feed: str,
    tables: StreamTables,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge feed increments into a review table keyed by review id; later copies replace earlier.

    Rows without an id or with an invalid date go to a quarantine folder of the
    batch. Table version N is built from the newest version below N, so the
    streaming checkpoint's batch ids are the merge's progress record.
    """
    table = VersionedTable(spark, tables.reviews, ARRIVED_REVIEW)
    columns = ARRIVED_REVIEW.fieldNames()

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_valid", is_valid_review()).persist()
        try:
            batch.where("NOT _valid").drop("_valid").withColumn("reason", invalid_reason()).write.mode(
                "overwrite"
            ).parquet(f"{tables.upsert_quarantine}/batch_id={batch_id}")
            valid = batch.where("_valid").drop("_valid")
            latest = valid.groupBy("review_id").agg(
                F.max_by(F.struct(*columns), arrival()).alias("_row")
            ).select("_row.*")
            current = table.before(batch_id)
            merged = current.unionByName(latest).groupBy("review_id").agg(
                F.max_by(F.struct(*columns), arrival()).alias("_row")
            ).select("_row.*")
            table.commit(merged, batch_id)
        finally:
            batch.unpersist()

    writer = (
        review_feed(spark, feed, max_files_per_trigger)
        .writeStream.queryName("review_upsert")
        .option("checkpointLocation", tables.checkpoint("upsert"))
        .foreachBatch(merge)
    )
    return _trigger(writer, available_now, interval).start()


def review_rows(df: DataFrame) -> DataFrame:
    """The nine review columns of a streamed table."""
    return df.select(*REVIEW_COLUMNS)
