"""Warehouse jobs: bronze loads, silver cleaning, the gold build and the full run.

Each job reads the layer below from storage, writes its own tables with a full
refresh, and reports what it read and kept. Counts are taken by Spark
observations on the write itself, never by reading a table again. Silver scans
bronze with its null filter pushed into the Parquet reader; its rows-read count
is the bronze table's row count as observed when bronze was written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewhouse import schemas
from reviewhouse.operators import bronze, gold, silver
from reviewhouse.session import path_exists
from reviewhouse.sources import (
    RawInputs,
    add_part,
    added_parts,
    overwrite_table,
    read_parts,
    read_table,
    register_view,
)

ENTITIES = ("business", "review", "user", "state")
GOLD_TABLES = (
    "dim_state_mapping",
    "dim_category",
    "bridge_business_category",
    "dim_business_data",
    "dim_user",
    "fact_business_data",
    "fact_user_metrics",
    "fact_review",
)
SUMMARY_VIEW = "vw_business_performance_summary"

LOAD_COUNT_SCHEMA = schemas.struct(
    ("layer", schemas.S), ("entity", schemas.S), ("rows_read", schemas.L), ("rows_kept", schemas.L)
)
SILVER_REVIEW_SCHEMA = schemas.struct(
    *[(name, schemas.RAW_REVIEW[name].dataType) for name in schemas.BRONZE_REVIEW_COLUMNS],
    ("review_month", schemas.S),
)
REVIEW_TOTALS_SCHEMA = schemas.struct(
    ("business_id", schemas.S), ("reviews", schemas.L), ("rated", schemas.L), ("stars", schemas.D), ("useful_votes", schemas.L)
)


@dataclass(frozen=True)
class LoadCount:
    layer: str
    entity: str
    rows_read: int
    rows_kept: int


def _count(obs: Observation) -> int:
    return int(obs.get["rows"])


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


class Warehouse:
    """Stored bronze, silver and gold tables under one root folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: dt.date | str | None = None,
        cutoff: str = bronze.DEFAULT_CUTOFF,
        table_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.table_format = table_format
        self.as_of = as_of
        self.cutoff = cutoff
        self._loads: dict[tuple[str, str], LoadCount] = {}

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _table(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        return read_table(self.spark, self.path(layer, name), schema, self.table_format)

    # Bookkeeping of observed counts: kept in memory during a run and stored
    # with the tables, so a later silver run can read what bronze wrote.

    def _record(self, count: LoadCount) -> None:
        self._loads[(count.layer, count.entity)] = count

    def load_counts(self) -> list[LoadCount]:
        """Counts of the loads run through this object, in run order."""
        return list(self._loads.values())

    def save_load_counts(self) -> None:
        """Store this run's load counts next to the tables, one partition per load."""
        if not self._loads:
            return
        rows = [(c.layer, c.entity, c.rows_read, c.rows_kept) for c in self._loads.values()]
        self.spark.createDataFrame(rows, LOAD_COUNT_SCHEMA).coalesce(1).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("layer", "entity").parquet(self.path("_meta", "load_counts"))

    def recorded(self, layer: str, entity: str) -> LoadCount:
        """The counts of a load of this run, else the ones stored when that load last ran."""
        found = self._loads.get((layer, entity))
        if found is not None:
            return found
        where = f"{self.path('_meta', 'load_counts')}/layer={layer}/entity={entity}"
        if not path_exists(self.spark, where):
            raise RuntimeError(f"no {layer} {entity} load has been recorded under {self.root}")
        row = self.spark.read.parquet(where).collect()[0]
        return LoadCount(layer, entity, row.rows_read, row.rows_kept)

    # Bronze.

    def _raw_frame(self, raw: RawInputs, entity: str) -> DataFrame:
        return {
            "business": raw.read_business,
            "review": raw.read_review,
            "user": raw.read_user,
            "state": raw.read_state,
        }[entity](self.spark)

    def load_bronze(self, raw: RawInputs, entity: str) -> LoadCount:
        """Filter one raw input into its bronze table (full refresh) and count the load."""
        source, read_obs = _observed(self._raw_frame(raw, entity), f"bronze_{entity}_read")
        step = {
            "business": bronze.bronze_business,
            "review": lambda df: bronze.bronze_review(df, self.cutoff),
            "user": lambda df: bronze.bronze_user(df, self.cutoff),
            "state": bronze.bronze_state,
        }[entity]
        kept, kept_obs = _observed(step(source), f"bronze_{entity}_kept")
        overwrite_table(kept, self.path("bronze", entity), fmt=self.table_format)
        count = LoadCount("bronze", entity, _count(read_obs), _count(kept_obs))
        self._record(count)
        return count

    def replace_bronze(self, entity: str, rows: DataFrame) -> LoadCount:
        """Replace a bronze table by ``rows`` made from it; the load counts what is left."""
        kept, kept_obs = _observed(rows, f"bronze_{entity}_left")
        target = self.path("bronze", entity)
        overwrite_table(kept, target, fmt=self.table_format, holds=added_parts(self.spark, target))
        count = LoadCount("bronze", entity, self.recorded("bronze", entity).rows_read, _count(kept_obs))
        self._record(count)
        return count

    def bronze_table(self, entity: str) -> DataFrame:
        return self._table("bronze", entity)

    # Silver.

    def silver_frame(self, entity: str) -> DataFrame:
        """The silver step over the stored bronze table, filters pushed to the scan."""
        source = self.bronze_table(entity)
        return {
            "business": silver.silver_business,
            "review": silver.silver_review,
            "user": silver.silver_user,
            "state": silver.silver_state,
        }[entity](source)

    def clean_silver(self, entity: str) -> LoadCount:
        """Write one silver table (reviews partitioned by month) and count the load."""
        kept, kept_obs = _observed(self.silver_frame(entity), f"silver_{entity}_kept")
        target = self.path("silver", entity)
        months = "review_month" if entity == "review" else None
        held = added_parts(self.spark, self.path("bronze", entity))
        overwrite_table(kept, target, fmt=self.table_format, partition_by=months, holds=held)
        rows_read = self.recorded("bronze", entity).rows_kept
        count = LoadCount("silver", entity, rows_read, _count(kept_obs))
        self._record(count)
        return count

    def silver_table(self, entity: str) -> DataFrame:
        return self._table("silver", entity, SILVER_REVIEW_SCHEMA if entity == "review" else None)

    # Gold.

    def gold_frame(self, name: str) -> DataFrame:
        """The gold step ``name`` over stored silver (the bridge reads the stored category table)."""
        sb = self.silver_table("business")
        if name == "dim_state_mapping":
            return gold.dim_state_mapping(self.silver_table("state"))
        if name == "dim_category":
            return gold.dim_category(sb)
        if name == "bridge_business_category":
            return gold.bridge_business_category(sb, self.gold_table("dim_category"))
        if name == "dim_business_data":
            return gold.dim_business_data(sb)
        if name == "dim_user":
            return gold.dim_user(self.silver_table("user"))
        if name == "fact_business_data":
            return gold.fact_business_data(sb, self.as_of)
        if name == "fact_user_metrics":
            return gold.fact_user_metrics(self.silver_table("user"), self.as_of)
        if name == "fact_review":
            return gold.fact_review(self.silver_table("review"), self.as_of)
        raise KeyError(name)

    def build_gold_table(self, name: str, frame: DataFrame | None = None) -> int:
        """Write one typed gold table (full refresh); returns the rows written.

        A ``frame`` of the caller's own needs no stored silver table and holds no additions to one.
        """
        df, obs = _observed(frame if frame is not None else self.gold_frame(name), f"gold_{name}")
        from_silver = frame is None and name == "fact_review"
        held = added_parts(self.spark, self.path("silver", "review")) if from_silver else []
        overwrite_table(df, self.path("gold", name), schemas.GOLD_SCHEMAS[name], self.table_format, holds=held)
        return _count(obs)

    def gold_table(self, name: str) -> DataFrame:
        return self._table("gold", name, schemas.GOLD_SCHEMAS[name])

    def stored_table(self, layer: str, name: str) -> DataFrame:
        """A stored table of any layer."""
        return {"bronze": self.bronze_table, "silver": self.silver_table, "gold": self.gold_table}[layer](name)

    def summary_view(self) -> DataFrame:
        """Register the business performance summary over the stored gold tables and read it."""
        summary = gold.summary_from_totals(self.review_totals(), self.gold_table("dim_business_data"))
        return register_view(summary, SUMMARY_VIEW)

    def review_totals(self) -> DataFrame:
        """Stored review totals per business and ``part`` of the review fact.

        The rows of the last full build are one part, each delivery since is another.
        A part's reviews are read once, when its totals are first asked for.
        """
        path, schema = self.path("gold", "fact_review"), schemas.FACT_REVIEW
        done = added_parts(self.spark, path, "totals")
        if "build" not in done:
            built = read_table(self.spark, path, schema, self.table_format, additions=False)
            add_part(gold.review_totals(built), path, "build", "totals", self.table_format)
        added = read_parts(self.spark, path, schema, fmt=self.table_format)
        for part in added_parts(self.spark, path) if added is not None else []:
            if f"delivery-{part}" not in done:
                rows = added.where(F.col("part") == part)
                add_part(gold.review_totals(rows), path, f"delivery-{part}", "totals", self.table_format)
        return read_parts(self.spark, path, REVIEW_TOTALS_SCHEMA, "totals", self.table_format)

    def build_gold(self) -> DataFrame:
        """All eight gold tables (categories before the bridge) and the summary view.

        Returns one row per object with the rows it holds; the view's count is
        an aggregate over the stored tables it reads.
        """
        counts = [(name, self.build_gold_table(name)) for name in GOLD_TABLES]
        view_rows, obs = _observed(self.summary_view(), "summary_rows")
        view_rows.write.format("noop").mode("overwrite").save()
        counts.append((SUMMARY_VIEW, _count(obs)))
        return self.spark.createDataFrame(counts, "table_name string, row_count long")

    def stored_layers(self) -> "Layers":
        """The model over the stored silver and gold tables, for measures and reports.

        At scale the warehouse is built once and every report reads the stored
        gold tables instead of re-deriving them from the raw files.
        """
        from reviewhouse.plans.layers import Layers

        layers = Layers(self.spark, None, as_of=self.as_of, cutoff=self.cutoff)
        for entity in ENTITIES:
            layers._stored[f"silver_{entity}"] = self.silver_table(entity)
        for name in GOLD_TABLES:
            layers._stored[name] = self.gold_table(name)
        return layers

    # Everything.

    def load_all(self, raw: RawInputs) -> list[LoadCount]:
        """Bronze then silver for the four inputs."""
        counts = [self.load_bronze(raw, e) for e in ENTITIES]
        counts += [self.clean_silver(e) for e in ENTITIES]
        self.save_load_counts()
        return counts

    def run(self, raw: RawInputs) -> DataFrame:
        """Raw files to bronze, silver and gold; returns the summary view. Safe to rerun."""
        self.load_all(raw)
        self.build_gold()
        return self.summary_view()

    def run_and_count(self, raw: RawInputs) -> DataFrame:
        """The whole run as :meth:`run`; returns the rows that each table and the view hold."""
        loads = [(c.layer, c.entity, c.rows_kept) for c in self.load_all(raw)]
        stored = self.spark.createDataFrame(loads, "layer string, object_name string, row_count long")
        built = self.build_gold().select(F.lit("gold").alias("layer"), F.col("table_name").alias("object_name"), "row_count")
        return stored.unionByName(built)


def load_counts_frame(spark: SparkSession, counts: list[LoadCount]) -> DataFrame:
    return spark.createDataFrame(
        [(c.layer, c.entity, c.rows_read, c.rows_kept) for c in counts], LOAD_COUNT_SCHEMA
    )
