"""Writers and readers of stored tables: full refresh, month partitions, typed tables and views.

Every write replaces its target, so rerunning a job never duplicates rows. A
table's folder has two slots. A refresh writes the slot that nobody reads and
then marks it with the next generation number; readers follow the newest mark.
So rows are written once, a job may read the table that it replaces, and one that
stops at any moment leaves the table as it was. The rows before the last refresh
stay in the other slot, for readers that are still at work, until the next one.

Between refreshes a table can take additions: named parts in the current slot,
each written once and read together with the slot's own rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewhouse.session import list_subfolders, make_folder

SLOTS = ("a", "b")
_MARK = re.compile(r"_generation-(\d+)")
_PART_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


def _generations(spark: SparkSession, path: str) -> dict[str, int]:
    """The generation of each slot that was written completely."""
    marks = {slot: [_MARK.fullmatch(name) for name in list_subfolders(spark, f"{path}/{slot}")] for slot in SLOTS}
    return {slot: max(int(m[1]) for m in found if m) for slot, found in marks.items() if any(found)}


def _current_slot(spark: SparkSession, path: str) -> str | None:
    generations = _generations(spark, path)
    return max(generations, key=generations.get) if generations else None


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def overwrite_table(
    df: DataFrame,
    path: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    partition_by: str | None = None,
    holds: Iterable[str] = (),
) -> None:
    """Replace the table at ``path`` with ``df`` (cast to ``schema`` when given).

    With ``partition_by`` there is one folder per value. Rows are spread by it
    first, and a value with many rows is split between several tasks. One job at
    a time may replace a table. ``holds`` names the additions whose rows are in ``df``
    already, so that they are not added again.
    """
    spark = df.sparkSession
    generations = _generations(spark, path)
    slot = min(SLOTS, key=lambda s: generations.get(s, 0))
    rows = conform(df, schema) if schema is not None else df
    if partition_by:
        rows = rows.hint("rebalance", partition_by)
    # Static overwrite: the whole slot is replaced, not only the partitions written.
    writer = rows.write.option("partitionOverwriteMode", "static").mode("overwrite").format(fmt)
    (writer.partitionBy(partition_by) if partition_by else writer).save(f"{path}/{slot}")
    for part in holds:
        make_folder(spark, f"{path}/{slot}/_added/rows/complete/{part}")
    make_folder(spark, f"{path}/{slot}/_generation-{max(generations.values(), default=0) + 1}")


def forget_previous(spark: SparkSession, path: str, fmt: str = "parquet") -> None:
    """Empty the slot that holds the rows from before the last refresh of the table at ``path``."""
    current = _current_slot(spark, path)
    for slot in SLOTS:
        folder = f"{path}/{slot}"
        if slot != current and list_subfolders(spark, path).count(slot) and "_empty" not in list_subfolders(spark, folder):
            spark.createDataFrame([], "nothing int").write.mode("overwrite").format(fmt).save(folder)
            make_folder(spark, f"{folder}/_empty")


def _additions(spark: SparkSession, path: str, kind: str) -> str:
    slot = _current_slot(spark, path)
    if slot is None:
        raise FileNotFoundError(f"no complete table is stored at {path}")
    return f"{path}/{slot}/_added/{kind}"


def added_parts(spark: SparkSession, path: str, kind: str = "rows") -> list[str]:
    """Names of the additions that the table at ``path`` holds completely."""
    return sorted(list_subfolders(spark, f"{_additions(spark, path, kind)}/complete"))


def add_part(
    df: DataFrame, path: str, part: str, kind: str = "rows", fmt: str = "parquet", partition_by: str | None = None
) -> None:
    """Add ``df`` to the table at ``path`` under the name ``part``; a part that is complete stays as it is.

    A job that stops leaves no rows that readers see, and a rerun writes the part
    anew. Parts of another ``kind`` than rows are kept with the table, not read as its rows,
    and go when it is replaced.
    """
    if not _PART_NAME.fullmatch(part):
        raise ValueError(f"an addition's name may hold letters, digits, '.', '_' and '-', not {part!r}")
    spark = df.sparkSession
    if part in added_parts(spark, path, kind):
        return
    folder = _additions(spark, path, kind)
    rows = df.hint("rebalance", partition_by) if partition_by else df
    writer = rows.write.option("partitionOverwriteMode", "static").mode("overwrite").format(fmt)
    (writer.partitionBy(partition_by) if partition_by else writer).save(f"{folder}/stored/part={part}")
    make_folder(spark, f"{folder}/complete/{part}")


def read_parts(
    spark: SparkSession, path: str, schema: T.StructType, kind: str = "rows", fmt: str = "parquet"
) -> DataFrame | None:
    """Rows of all complete additions with their name in ``part``; None where no rows were added."""
    folder = _additions(spark, path, kind)
    stored = {name.removeprefix("part=") for name in list_subfolders(spark, f"{folder}/stored")}
    complete = sorted(stored.intersection(added_parts(spark, path, kind)))
    if not complete:
        return None
    typed = T.StructType([*schema.fields, T.StructField("part", T.StringType())])
    return spark.read.format(fmt).schema(typed).load(f"{folder}/stored").where(F.col("part").isin(complete))


def read_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet", additions: bool = True
) -> DataFrame:
    """The table that :func:`overwrite_table` stored last at ``path``, with what was added since."""
    slot = _current_slot(spark, path)
    if slot is None:
        raise FileNotFoundError(f"no complete table is stored at {path}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    table = reader.load(f"{path}/{slot}")
    added = read_parts(spark, path, table.schema, fmt=fmt) if additions else None
    return table if added is None else table.unionByName(added.drop("part"))


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session view and return the view read whole."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def save_table(df: DataFrame, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Create or replace the named catalog table ``name`` stored at ``location``; return it.

    The table is external (its files live at ``location``), so replacing it
    never touches the session's default warehouse folder.
    """
    df.write.mode("overwrite").format(fmt).option("path", location).saveAsTable(name)
    return df.sparkSession.table(name)
