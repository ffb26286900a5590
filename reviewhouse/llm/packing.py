"""Pack documents into sequences of a fixed length, each into the tightest one it may join.

Open sequences are kept in order of the room they have left. A piece looks from
the first one with enough room upwards until it meets one that holds neither its
source nor a copy of it; both are bits of the sequence's bitmaps. Documents are
packed in groups of bounded size, spread by a hash of their ids, so a source with
a third of all documents is in every group and no task grows with the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of a sequence: about two thousand tokens.
CAPACITY = 8192
GROUP_DOCUMENTS = 8192


def pack_group(pieces: list[tuple[int, object, object]], capacity: int) -> list[tuple[int, int]]:
    """Sequence and offset of each piece (length, source, cluster), longest first.

    A piece without a source or cluster (None) conflicts with nothing on that count.
    """
    source_bits: dict[object, int] = {}
    cluster_bits: dict[object, int] = {}
    rooms: list[tuple[int, int]] = []  # room left and sequence, ascending
    sources: list[int] = []
    clusters: list[int] = []
    placed = [(0, 0)] * len(pieces)
    for k in sorted(range(len(pieces)), key=lambda k: -pieces[k][0]):
        length, source, cluster = pieces[k]
        source_bit = 0 if source is None else 1 << source_bits.setdefault(source, len(source_bits))
        cluster_bit = 0 if cluster is None else 1 << cluster_bits.setdefault(cluster, len(cluster_bits))
        for at in range(bisect_left(rooms, (length, -1)), len(rooms)):
            room, sequence = rooms[at]
            if not (sources[sequence] & source_bit or clusters[sequence] & cluster_bit):
                del rooms[at]
                break
        else:
            room, sequence = capacity, len(sources)
            sources.append(0)
            clusters.append(0)
        placed[k] = (sequence, capacity - room)
        sources[sequence] |= source_bit
        clusters[sequence] |= cluster_bit
        if room > length:
            insort(rooms, (room - length, sequence))
    return placed


def _pack(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        # An order of its own makes the result independent of how rows arrived.
        table = table.sort_by([(c, "ascending") for c in ("id", "piece", "length", "source", "cluster")])
        columns = [table.column(c).to_pylist() for c in ("length", "source", "cluster")]
        placed = pack_group(list(zip(*columns)), capacity)
        group = table.column("group")[0].as_py() << 32
        return pa.table(
            {
                "doc_id": table.column("id"),
                "piece": table.column("piece"),
                "sequence": pa.array([group + s for s, _ in placed], pa.int64()),
                "offset": pa.array([o for _, o in placed], pa.int64()),
                "length": table.column("length"),
            }
        )

    return run


def text_length() -> Column:
    """Bytes of ``text`` and one end mark."""
    return F.coalesce(F.octet_length("text"), F.lit(0)) + 1


def pack_documents(
    documents: DataFrame,
    length: Column | None = None,
    cluster: Column | None = None,
    capacity: int = CAPACITY,
    group_documents: int = GROUP_DOCUMENTS,
) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``piece``, ``sequence``, ``offset`` and ``length``.

    ``length`` defaults to the bytes of ``text`` and one end mark; ``cluster``,
    whose members never share a sequence, to texts alike but for case. Longer
    documents are cut: whole pieces fill a sequence each, the remainder is packed
    as a document of its own. NULL and empty texts take up their end mark. Repeated
    rows are packed as often as they occur; they are copies, so in different
    sequences. Rows without a source are held apart from nothing but copies.
    """
    length = length if length is not None else text_length()
    cluster = cluster if cluster is not None else F.xxhash64(F.lower("text"))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("id"),
        F.col("source").alias("source"),
        cluster.alias("cluster"),
        length.cast("long").alias("total"),
    )
    groups = -(-max(documents.count(), 1) // group_documents)
    pieces = rows.select(
        F.pmod(F.xxhash64("id", "cluster"), F.lit(groups)).alias("group"),
        "id",
        "source",
        "cluster",
        "total",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("total") - 1) / capacity))).alias("piece"),
    ).withColumn("length", F.least(F.lit(capacity).cast("long"), F.col("total") - F.col("piece") * capacity))
    return (
        pieces.drop("total")
        .groupBy("group")
        .applyInArrow(_pack(capacity), "doc_id long, piece long, sequence long, offset long, length long")
    )
