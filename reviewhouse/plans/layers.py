"""The warehouse as one lazy chain of DataFrames, raw inputs to gold.

``Layers`` holds every table of the model as a DataFrame derived from the raw
inputs (or from stored tables, see :meth:`Layers.from_stored`). Nothing runs
until a result is needed, so a measure asked of it becomes one Catalyst plan
from the Parquet scans up: unused columns are pruned at the reader and the
layer filters are pushed into it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reviewhouse import schemas
from reviewhouse.operators import bronze, gold, silver
from reviewhouse.sources import RawInputs, read_table


class Layers:
    """Bronze, silver and gold tables of one set of inputs."""

    def __init__(
        self,
        spark: SparkSession,
        raw: RawInputs | None = None,
        as_of: dt.date | str | None = None,
        cutoff: str = bronze.DEFAULT_CUTOFF,
    ) -> None:
        self.spark = spark
        self.raw = raw
        self.as_of = as_of
        self.cutoff = cutoff
        self._stored: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, as_of: dt.date | str | None = None
    ) -> "Layers":
        return cls(spark, RawInputs.in_folder(folder), as_of=as_of)

    @classmethod
    def from_frames(
        cls,
        spark: SparkSession,
        business: DataFrame,
        review: DataFrame,
        user: DataFrame,
        state: DataFrame,
        as_of: dt.date | str | None = None,
    ) -> "Layers":
        """Layers over raw inputs that are already DataFrames (for example streamed or merged)."""
        layers = cls(spark, None, as_of=as_of)
        layers._stored.update(
            raw_business=business, raw_review=review, raw_user=user, raw_state=state
        )
        return layers

    @classmethod
    def from_stored(
        cls, spark: SparkSession, tables: dict[str, str], as_of: dt.date | str | None = None
    ) -> "Layers":
        """Layers whose named tables are read from stored locations instead of derived."""
        layers = cls(spark, None, as_of=as_of)
        for name, path in tables.items():
            schema = schemas.GOLD_SCHEMAS.get(name)
            layers._stored[name] = read_table(spark, path, schema)
        return layers

    def _get(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        stored = self._stored.get(name)
        return stored if stored is not None else build()

    # Raw inputs.
    @cached_property
    def raw_business(self) -> DataFrame:
        return self._get("raw_business", lambda: self.raw.read_business(self.spark))

    @cached_property
    def raw_review(self) -> DataFrame:
        return self._get("raw_review", lambda: self.raw.read_review(self.spark))

    @cached_property
    def raw_user(self) -> DataFrame:
        return self._get("raw_user", lambda: self.raw.read_user(self.spark))

    @cached_property
    def raw_state(self) -> DataFrame:
        return self._get("raw_state", lambda: self.raw.read_state(self.spark))

    # Bronze.
    @cached_property
    def bronze_business(self) -> DataFrame:
        return self._get("bronze_business", lambda: bronze.bronze_business(self.raw_business))

    @cached_property
    def bronze_review(self) -> DataFrame:
        return self._get("bronze_review", lambda: bronze.bronze_review(self.raw_review, self.cutoff))

    @cached_property
    def bronze_user(self) -> DataFrame:
        return self._get("bronze_user", lambda: bronze.bronze_user(self.raw_user, self.cutoff))

    @cached_property
    def bronze_state(self) -> DataFrame:
        return self._get("bronze_state", lambda: bronze.bronze_state(self.raw_state))

    # Silver.
    @cached_property
    def silver_business(self) -> DataFrame:
        return self._get("silver_business", lambda: silver.silver_business(self.bronze_business))

    @cached_property
    def silver_review(self) -> DataFrame:
        return self._get("silver_review", lambda: silver.silver_review(self.bronze_review))

    @cached_property
    def silver_user(self) -> DataFrame:
        return self._get("silver_user", lambda: silver.silver_user(self.bronze_user))

    @cached_property
    def silver_state(self) -> DataFrame:
        return self._get("silver_state", lambda: silver.silver_state(self.bronze_state))

    # Gold.
    @cached_property
    def dim_state_mapping(self) -> DataFrame:
        return self._get("dim_state_mapping", lambda: gold.dim_state_mapping(self.silver_state))

    @cached_property
    def dim_category(self) -> DataFrame:
        return self._get("dim_category", lambda: gold.dim_category(self.silver_business))

    @cached_property
    def bridge_business_category(self) -> DataFrame:
        return self._get("bridge_business_category", lambda: gold.bridge_business_category(
            self.silver_business, self.dim_category
        ))

    @cached_property
    def dim_business_data(self) -> DataFrame:
        return self._get("dim_business_data", lambda: gold.dim_business_data(self.silver_business))

    @cached_property
    def dim_user(self) -> DataFrame:
        return self._get("dim_user", lambda: gold.dim_user(self.silver_user))

    @cached_property
    def fact_business_data(self) -> DataFrame:
        return self._get("fact_business_data", lambda: gold.fact_business_data(
            self.silver_business, self.as_of
        ))

    @cached_property
    def fact_user_metrics(self) -> DataFrame:
        return self._get("fact_user_metrics", lambda: gold.fact_user_metrics(
            self.silver_user, self.as_of
        ))

    @cached_property
    def fact_review(self) -> DataFrame:
        return self._get("fact_review", lambda: gold.fact_review(self.silver_review, self.as_of))

    @cached_property
    def parsed_reviews(self) -> DataFrame:
        """The review fact with the wall-clock time each row was parsed from."""
        return gold.parsed_reviews(self.silver_review, self.as_of)
