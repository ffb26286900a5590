"""Key helpers: gap-free surrogate ids, key guards.

Surrogate ids are numbered 1..n in a sort order without funnelling the rows
through one task: the rows are range-partitioned and sorted by Spark, frozen
as a table in the checkpoint folder (so a recomputation cannot move a row to
another partition), and each partition adds the row count of the partitions before it.
Only the per-partition counts, one row per partition, meet in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.session import cut_lineage


def with_sequence_id(df: DataFrame, order_by: Sequence[Column | str], id_col: str) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..n in ``order_by`` order (ties in any order).

    The sorted rows are stored; ``release_cut`` on the result removes them.
    """
    columns = df.columns
    ordered = df.orderBy(*order_by).select(
        *columns,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    frozen = cut_lineage(ordered, "sequence")
    counts = frozen.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        "_first",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
    )
    # One row per partition: a size bound that does not grow with the data.
    numbered = frozen.join(F.broadcast(offsets), "_part")
    result = numbered.select(
        (F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1).cast("long").alias(id_col),
        *columns,
    )
    result._cut_path = frozen._cut_path
    return result


def splittable(df: DataFrame, *keys: str) -> DataFrame:
    """Grouped or distinct rows ``df`` in a form that lets a join on ``keys`` split hot keys.

    Spark splits the rows of a hot key between tasks only when both sides of the
    join come straight from a shuffle. Rows grouped by the key skip theirs, so the
    hot key's rows on the other side meet in one task. Here the keys are computed
    anew, and the few grouped rows are shuffled once more. A semi-join needs no
    ``distinct`` in the first place.
    """
    return df.withColumns({k: F.array_max(F.array(k)) for k in keys})


def require_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Rows with no NULL in any of ``columns``."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)
