"""Connected components of any edge table by alternating star contraction.

Each round rewires every node to the smallest node it can see: first its larger
neighbours (large star), then its smaller ones (small star). Edges never
multiply and the distance to a component's smallest node shrinks by a constant
factor, so even a long chain settles in a number of rounds that grows with the
logarithm of its length. The driver sees one value per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.operators.keys import splittable
from reviewhouse.session import cut_lineage, release_cut


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("low"))
    return both.where("dst > src").join(splittable(smallest, "src"), "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger to the smaller node."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    inner = edges.join(splittable(smallest, "src"), "src").where("dst != low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return inner.unionByName(smallest.select("src", F.col("low").alias("dst"))).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node has at most one edge to a smaller one, which has none itself: components are stars then."""
    ends = [F.struct(F.col(node).alias("id"), F.col("dst").alias("low")) for node in ("src", "dst")]
    lows = edges.select(F.inline(F.array(*ends))).groupBy("id").agg((F.min("low") < F.max("low")).alias("apart"))
    return not lows.agg(F.max("apart")).first()[0]


def contract(edges: DataFrame, label: str = "contracted", rounds: int = 2) -> DataFrame:
    """Fewer stored edges (src, dst) that connect the same nodes, each from a node to a smaller one.

    After two rounds most nodes of a star-like component point to its smallest
    node. ``edges`` may point either way; each round reads them several times, so
    they should be stored.
    """
    current = edges.where("src != dst")
    for _ in range(rounds):
        following = cut_lineage(_small_star(_large_star(current)), label)
        release_cut(current)
        current = following
    return current


def component_labels(edges: DataFrame, label: str = "components") -> DataFrame:
    """(id, label) for every node of ``edges`` (src, dst): the smallest node reachable from it.

    Self-loops, repeated edges and NULL ends are ignored; nodes without any
    other edge do not appear. The ids may be of any orderable type.
    """
    current = cut_lineage(
        edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(),
        label,
    )
    while not _settled(current):
        following = cut_lineage(_small_star(_large_star(current)), label)
        release_cut(current)
        current = following
    ends = current.select(F.col("src").alias("id"), F.col("dst").alias("label"))
    return ends.unionByName(current.select(F.col("dst").alias("id"), F.col("dst").alias("label")).distinct())
