"""The review feed as a stream, with each row's arrival position.

Rows arrive in files; within the feed, order is (file modification time, file
path, row index in the file). The position comes from Spark's file metadata
columns, so it is exact and survives restarts: a replayed batch reads the same
files and gets the same positions.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse import schemas
from reviewhouse.functions import is_valid_review_time

ARRIVAL_COLUMNS = ["arrival_file_time", "arrival_file", "arrival_row"]
REVIEW_COLUMNS = schemas.RAW_REVIEW.fieldNames()


def stream_location(location: str) -> str:
    """A path the file stream source accepts: a single local file becomes a one-file glob."""
    if "://" not in location and os.path.isfile(location):
        folder, name = os.path.split(location)
        return os.path.join(folder, f"[{name[0]}]{name[1:]}")
    return location


def review_feed(
    spark: SparkSession, location: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of raw reviews with the declared schema (no inference) and arrival columns."""
    reader = spark.readStream.format("parquet").schema(schemas.RAW_REVIEW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(stream_location(location))
    return raw.select(
        *REVIEW_COLUMNS,
        F.col("_metadata.file_modification_time").alias("arrival_file_time"),
        F.col("_metadata.file_path").alias("arrival_file"),
        F.col("_metadata.row_index").alias("arrival_row"),
    )


def arrival() -> Column:
    """Sort key of the arrival order."""
    return F.struct(*[F.col(c) for c in ARRIVAL_COLUMNS])


def is_valid_review() -> Column:
    """A feed row can be loaded: it has a review id and a valid 'yyyy-MM-dd HH:mm:ss' date."""
    return F.col("review_id").isNotNull() & is_valid_review_time("date")


def invalid_reason() -> Column:
    return (
        F.when(F.col("review_id").isNull(), F.lit("missing_review_id"))
        .when(F.col("date").isNull(), F.lit("missing_date"))
        .otherwise(F.lit("malformed_date"))
    )
