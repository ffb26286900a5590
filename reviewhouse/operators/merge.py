"""Keyed merges of crawled listings and exported profiles into one-row-per-id tables.

Rows without an id cannot be merged and go to a quarantine folder. Among an
id's rows a whole row is chosen, never a mix of fields: the one with the most
reviews, then the most stars or fans, then a content hash, so the choice does
not depend on file order and merging the same input twice changes nothing.
Incoming rows replace stored rows of the same id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.streaming.tables import VersionedTable


def _content_hash(df: DataFrame) -> Column:
    return F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in df.columns])))


def pick_one_per_key(df: DataFrame, key: str, preference: list[Column]) -> DataFrame:
    """One whole row per key: the row with the highest ``preference`` tuple (hash breaks ties).

    A max-by aggregate, so each task keeps one candidate per key before the
    shuffle and a key repeated a million times costs one row per task.
    """
    order = F.struct(*preference, _content_hash(df))
    return df.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in df.columns]), order).alias("_row")).select(
        "_row.*"
    )


def merge_into(
    table: VersionedTable,
    incoming: DataFrame,
    key: str,
    preference: list[Column],
    quarantine_path: str,
) -> DataFrame:
    """Merge ``incoming`` into ``table`` by ``key``; returns the new table state."""
    version = table.next_version()
    incoming.where(F.col(key).isNull()).write.mode("overwrite").parquet(
        f"{quarantine_path}/version={version}"
    )
    chosen = pick_one_per_key(incoming.where(F.col(key).isNotNull()), key, preference)
    current = table.before(version)
    kept = current.join(chosen.select(key), key, "left_anti")
    merged = kept.select(*chosen.columns).unionByName(chosen)
    table.commit(merged, version)
    return table.read_version(version)


def listing_preference() -> list[Column]:
    return [F.coalesce(F.col("review_count"), F.lit(-1)), F.coalesce(F.col("stars"), F.lit(-1.0))]


def profile_preference() -> list[Column]:
    return [F.coalesce(F.col("review_count"), F.lit(-1)), F.coalesce(F.col("fans"), F.lit(-1))]
