"""Tables that streaming and merge jobs update in place, one committed version per batch.

A ``VersionedTable`` stores each state of the table in its own ``version=N``
folder. Batch ``N`` builds its state from the newest version below ``N`` and
overwrites folder ``N``, so replaying a batch after a failure rewrites the same
version from the same input: updates are applied exactly once, and a job never
overwrites what it is reading. Readers take the newest version whose write
committed (its ``_SUCCESS`` marker exists), so a half-written version left by
a crash is never read; versions are found by listing folders, not files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewhouse.session import list_subfolders, path_exists

_VERSION_DIR = re.compile(r"version=(\d+)")


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def versions(self) -> list[int]:
        """Committed versions: ``version=N`` folders holding a commit marker."""
        found = []
        for name in list_subfolders(self.spark, self.path):
            match = _VERSION_DIR.fullmatch(name)
            if match and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                found.append(int(match.group(1)))
        return sorted(found)

    def read_version(self, version: int | None) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/version={version}")

    def before(self, version: int) -> DataFrame:
        """The newest state committed before ``version`` (empty when none)."""
        older = [v for v in self.versions() if v < version]
        return self.read_version(older[-1] if older else None)

    def latest(self) -> DataFrame:
        found = self.versions()
        return self.read_version(found[-1] if found else None)

    def next_version(self) -> int:
        found = self.versions()
        return found[-1] + 1 if found else 0

    def commit(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version`` (replacing a partial or earlier attempt of it)."""
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        out.write.mode("overwrite").parquet(f"{self.path}/version={version}")


def upsert_by_key(
    current: DataFrame, changes: DataFrame, key: str, columns: list[str]
) -> DataFrame:
    """Rows of ``current`` whose key has no change, plus all of ``changes``."""
    kept = current.join(changes.select(key), key, "left_anti")
    return kept.select(*columns).unionByName(changes.select(*columns))
