"""Raw input readers: declared schemas, and a failing load for malformed input.

The four raw inputs can arrive as Parquet, newline-delimited JSON or CSV with a
header. Every reader takes the declared schema, so nothing is inferred and a
file that does not fit it aborts the load (JSON and CSV run in FAILFAST mode).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewhouse import schemas


def read_input(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read one raw input with a declared schema; malformed records fail the read."""
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST").option("multiLine", "false")
    elif fmt == "csv":
        # With a null marker that no file holds, "" stays an empty text and only a bare gap is NULL.
        reader = reader.option("header", "true").option("mode", "FAILFAST").option("nullValue", "\u0000")
    if options:
        reader = reader.options(**options)
    return reader.load(path)


# An exported lookup keeps quotes doubled and line breaks inside quoted values.
CSV_EXPORT = {"escape": '"', "multiLine": "true"}


@dataclass(frozen=True)
class RawInputs:
    """Location, format (Parquet unless named) and reader options of each of the four raw inputs."""

    business: str
    review: str
    user: str
    state: str
    formats: dict[str, str] = field(default_factory=dict)
    options: dict[str, dict[str, str]] = field(default_factory=dict)

    @classmethod
    def in_folder(cls, folder: str, fmt: str = "parquet") -> "RawInputs":
        """One file per input named after its table: all Parquet, or as exported.

        Exports (``json``) are newline-delimited JSON, with the hand-kept lookup
        as a CSV file with a header.
        """
        root = folder.rstrip("/")
        ext, lookup = {"parquet": ("parquet", "parquet"), "json": ("json", "csv")}[fmt]
        return cls(
            business=f"{root}/business_listings.{ext}",
            review=f"{root}/review_posts.{ext}",
            user=f"{root}/reviewer_profiles.{ext}",
            state=f"{root}/state_lookup.{lookup}",
            formats={"business": fmt, "review": fmt, "user": fmt, "state": lookup},
            options={"state": CSV_EXPORT} if lookup == "csv" else {},
        )

    def with_source(
        self, name: str, path: str, format: str = "parquet", options: dict[str, str] | None = None
    ) -> "RawInputs":
        """The same inputs with another file for ``name`` (business, review, user or state)."""
        if name not in ("business", "review", "user", "state"):
            raise ValueError(f"no raw input is called {name}")
        formats, readers = {**self.formats, name: format}, {**self.options, name: options or {}}
        return replace(self, **{name: path}, formats=formats, options=readers)

    def _read(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        return read_input(
            spark, getattr(self, name), schema, self.formats.get(name, "parquet"), self.options.get(name)
        )

    def read_business(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "business", schemas.RAW_BUSINESS)

    def read_review(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "review", schemas.RAW_REVIEW)

    def read_user(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "user", schemas.RAW_USER)

    def read_state(self, spark: SparkSession) -> DataFrame:
        """The lookup, every value as text."""
        return self._read(spark, "state", schemas.RAW_STATE)


def read_inferred(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a staged table whose schema comes from the data itself (Parquet footers, JSON sampling).

    Only for tables this library wrote or that carry their own schema; raw
    exports go through :func:`read_input` with a declared schema.
    """
    return spark.read.format(fmt).load(path)


def read_pushed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    columns: list[str],
    predicate,
    fmt: str = "parquet",
) -> DataFrame:
    """Read only ``columns`` of the rows matching ``predicate``; both reach the file scan.

    The predicate is applied before the projection, so the reader receives it as
    a pushed filter and the read schema holds the listed columns plus those the
    predicate needs.
    """
    return read_input(spark, path, schema, fmt).where(predicate).select(*columns)
