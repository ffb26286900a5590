"""The reviewer friend graph: connected communities and link-analysis influence.

Both jobs iterate joins and aggregations over an edge table; each round's
result is cut from its lineage with a reliable checkpoint (into the cluster's
checkpoint folder), so a lost executor recomputes at most one round and the
plans stay small however many rounds run. The driver only sees one aggregate
row per round to decide whether to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reviewhouse.operators.analyses import friend_links
from reviewhouse.operators.components import component_labels
from reviewhouse.operators.keys import with_sequence_id
from reviewhouse.session import cut_lineage, release_cut

DAMPING = 0.85


def graph_nodes(profiles: DataFrame) -> DataFrame:
    """Distinct non-null reviewer ids."""
    return profiles.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")).distinct()


def directed_edges(profiles: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs where src lists dst, dst is a reviewer and differs from src."""
    nodes = profiles.select(F.col("user_id").alias("dst"))
    links = friend_links(profiles).select(F.col("user_id").alias("src"), F.col("friend_id").alias("dst"))
    return (
        links.where(F.col("src") != F.col("dst"))
        .join(nodes, "dst", "left_semi")
        .distinct()
    )


def undirected_edges(profiles: DataFrame) -> DataFrame:
    """Each friend link in both directions, once."""
    d = directed_edges(profiles)
    return d.unionByName(d.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(profiles: DataFrame) -> DataFrame:
    """Label every reviewer with the smallest id of its friend-graph component, and the size."""
    nodes = graph_nodes(profiles)
    linked = component_labels(directed_edges(profiles), "friends")
    labels = nodes.join(linked, "id", "left").select("id", F.coalesce("label", "id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("user_id"), F.col("label").alias("component_id"), "component_size"
    )


def influence_rank(
    profiles: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 2e-5,
    rounds_per_cut: int = 5,
) -> DataFrame:
    """PageRank over the directed friend graph; dangling nodes spread their rank evenly.

    The iteration runs without the dangling term, y <- (1-d)/N + d * P y, whose
    fixed point is proportional to the PageRank vector (the dangling mass only
    adds a uniform source, which scales the solution); the ranks are y divided
    by its sum. Each round is one join of the edge table with the current shares
    and a sum by target, and reads the previous round once, so
    ``rounds_per_cut`` rounds run as one job that ends in a lineage cut. The
    largest relative move of any rank over those rounds and the sum of y are
    observed on that write. Iteration stops when nothing moves by more than
    ``tolerance``; with damping 0.85 the remaining error is then below
    6 x ``tolerance``. Rounds know reviewers by number, as every round shuffles ranks and edges.
    """
    spark = profiles.sparkSession
    numbered = with_sequence_id(graph_nodes(profiles), ["id"], "number")
    names = cut_lineage(numbered.select("number", "id"), "rank-names")
    release_cut(numbered)
    links = directed_edges(profiles)
    for end in ("src", "dst"):
        links = links.withColumnRenamed(end, "id").join(names, "id").drop("id").withColumnRenamed("number", end)
    edges = cut_lineage(links.select("src", "dst"), "rank-edges")
    out_degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    nodes = names.select(F.col("number").alias("id")).join(out_degree.withColumnRenamed("src", "id"), "id", "left").select(
        "id", F.coalesce("out", F.lit(0)).alias("out")
    )
    counted = Observation("rank-nodes")
    nodes = cut_lineage(nodes.observe(counted, F.count(F.lit(1)).alias("n")), "rank-nodes")
    n = counted.get["n"]
    if n == 0:
        return spark.createDataFrame([], "user_id string, rank double")
    base = F.lit((1.0 - damping) / n)
    ranks = nodes.select("id", "out", F.lit(1.0 / n).alias("rank"))
    stored = nodes
    while True:
        start = ranks.select("id", "out", F.col("rank").alias("start"))
        current = start.select("id", "out", F.col("start").alias("rank"))
        for _ in range(rounds_per_cut):
            shares = current.where(F.col("out") > 0).select(
                F.col("id").alias("src"), (F.col("rank") / F.col("out")).alias("share")
            )
            inflow = edges.join(shares, "src").groupBy("dst").agg(F.sum("share").alias("inflow"))
            current = start.join(inflow.withColumnRenamed("dst", "id"), "id", "left").select(
                "id", "out", "start", (base + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank")
            )
        watch = Observation("rank-block")
        current = current.observe(
            watch,
            F.max(F.abs(F.col("rank") - F.col("start")) / F.col("rank")).alias("moved"),
            F.sum("rank").alias("total"),
        )
        ranks = cut_lineage(current.select("id", "out", "rank"), "rank-round")
        release_cut(stored)
        stored = ranks
        total = watch.get["total"]
        if watch.get["moved"] <= tolerance:
            break
    release_cut(edges)
    named = ranks.withColumnRenamed("id", "number").join(names, "number")
    return named.select(F.col("id").alias("user_id"), (F.col("rank") / F.lit(total)).alias("rank"))
