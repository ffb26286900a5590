"""Hard negatives: rows of another label that look almost as close to an anchor as its positives do.

Vectors are compared by inner product, exactly, after their components became
whole numbers. All rows are searched for each anchor, by length and coordinate:

* Rows of about the same length form a level, dealt into chunks of a few thousand
  by the hash of their ids. An anchor only visits levels whose longest vector can
  reach the score it needs.
* A chunk keeps each coordinate of its rows, at unit length, in a sorted list. The
  needed score limits the angle between a row and the anchor, and with it the
  range of every coordinate. The rows within range in all of the anchor's largest
  coordinates (its focus) are scored exactly.
* The score that an anchor needs comes from one chunk searched beforehand for
  positives, and from the positives for negatives.

Anchors come in blocks, so a task holds one chunk and streams one block past it,
however many rows or anchors there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.session import cut_lineage, release_cut

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
MIN_PERCENT = 80
CHUNK_ROWS = 4096
BLOCK_ANCHORS = 16384
# Coordinates of an anchor by which rows are ruled out.
FOCUS = 6
# Levels of length for each doubling.
LEVELS = 8
# Scores of shorter vectors fit into 64 bits.
LONGEST = 2.0**31
_ROUNDING = 1e-9
_VECTORS = "id long, anchor boolean, label long, length double, vector binary"


def _whole_vectors(scale: int):
    """Rows whose vector is complete and finite, with its components as whole numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            bounds = column.offsets.to_numpy()
            values = pc.fill_null(column.values.cast(pa.float64()), np.nan).to_numpy()
            keep, lengths, vectors = [], [], []
            for row, valid in enumerate(column.is_valid().to_pylist()):
                whole = np.floor(scale * values[bounds[row] : bounds[row + 1]])
                length = float(np.linalg.norm(whole))
                if valid and length < LONGEST:
                    keep.append(row)
                    lengths.append(length)
                    vectors.append(whole.astype("<i4").tobytes())
            kept = batch.select(["id", "anchor", "label"]).take(pa.array(keep, pa.int64()))
            yield pa.record_batch([*kept.columns, pa.array(lengths, pa.float64()), pa.array(vectors, pa.binary())], [*kept.schema.names, "length", "vector"])

    return run


class CoordinateLists:
    """Rows of a chunk with a sorted list for each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, lengths: np.ndarray, vectors: list[bytes]):
        self.ids, self.labels, self.lengths = ids, labels, lengths
        self.longest = float(lengths.max())
        width = max(len(v) for v in vectors) // 4
        self.vectors = np.zeros((len(vectors), width))
        for row, vector in enumerate(vectors):
            self.vectors[row, : len(vector) // 4] = np.frombuffer(vector, "<i4")
        self.units = self.vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(self.units, axis=0)
        self.sorted = np.take_along_axis(self.units, self.order, axis=0)

    def within_reach(self, vector: np.ndarray, length: float, need: int) -> np.ndarray:
        """The rows that may score ``need`` or more with ``vector``."""
        if need <= 0:
            return np.arange(len(self.ids))
        reach = length * self.longest
        if need > reach * (1 + _ROUNDING):
            return np.empty(0, np.int64)
        unit = vector / length
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        between = np.arccos(np.clip(unit[focus], -1, 1))
        angle = np.arccos(min(1.0, need / reach))
        low = np.cos(np.minimum(np.pi, between + angle)) - _ROUNDING
        high = np.cos(np.maximum(0, between - angle)) + _ROUNDING
        begin = [np.searchsorted(self.sorted[:, f], x, "left") for f, x in zip(focus, low)]
        end = [np.searchsorted(self.sorted[:, f], x, "right") for f, x in zip(focus, high)]
        shortest = int(np.argmin(np.subtract(end, begin)))
        rows = self.order[begin[shortest] : end[shortest], focus[shortest]]
        for k, coordinate in enumerate(focus):
            if k != shortest:
                place = self.units[rows, coordinate]
                rows = rows[(place >= low[k]) & (place <= high[k])]
        return rows

    def scores(self, vector: np.ndarray, length: float, rows: np.ndarray) -> np.ndarray:
        """Exact inner products of ``vector`` with the rows."""
        if length * self.longest >= 2.0**53:
            return self.vectors[rows].astype(np.int64) @ vector.astype(np.int64)
        # No partial sum leaves the range in which floating point numbers are exact.
        few = len(rows) * 4 < len(self.ids)
        return (self.vectors[rows] @ vector if few else (self.vectors @ vector)[rows]).astype(np.int64)

    def search(self, anchor: int, label: int, vector: np.ndarray, length: float, need: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores, best first, of other rows of the same or of another label that score ``need`` or more."""
        width = self.vectors.shape[1]
        # Coordinates that one side lacks are 0.
        fitted = np.zeros(width)
        fitted[: len(vector)] = vector[:width]
        rows = self.within_reach(fitted, length, need) if length else np.arange(len(self.ids) if need <= 0 else 0)
        rows = rows[((self.labels[rows] == label) == same) & (self.ids[rows] != anchor)]
        scores = self.scores(fitted, length, rows)
        rows, scores = rows[scores >= need], scores[scores >= need]
        best = np.lexsort((self.ids[rows], -scores))
        return self.ids[rows][best], scores[best]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bool, pa.RecordBatch]]:
    """The parts of sorted batches that belong to one chunk and block: its rows first, then its anchors."""
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("level", "chunk", "block", "visits")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if end > begin:
                yield tuple(keys[:3, begin]), bool(keys[3, begin]), batch.slice(begin, end - begin)


def _search(same: bool, count: int, min_percent: int):
    """For each anchor and score in ``limits``, the best rows of a chunk.

    Positives reach the limit. Negatives do not exceed it, and reach ``min_percent`` of it.
    """

    def pick(lists: CoordinateLists, visits: pa.RecordBatch) -> Iterator[tuple]:
        for row in visits.select(["id", "label", "length", "vector", "limits"]).to_pylist():
            vector = np.frombuffer(row["vector"], "<i4").astype(float)
            limits = row["limits"]
            lowest = min(limits) if same else -(-min_percent * min(limits) // 100)
            ids, scores = lists.search(row["id"], row["label"], vector, row["length"], lowest, same)
            for limit in limits:
                begin = 0 if same else int(np.searchsorted(-scores, -limit))
                for found, score in zip(ids[begin : begin + count].tolist(), scores[begin : begin + count].tolist()):
                    if same or 100 * score >= min_percent * limit:
                        yield row["id"], limit, found, score

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, lists = None, [], None
        for found_key, visits, part in _runs(batches):
            if found_key != key:
                key, rows, lists = found_key, [], None
            if not visits:
                rows.append(part.select(["id", "label", "length", "vector"]))
            elif rows:
                if lists is None:
                    table = pa.Table.from_batches(rows)
                    lists = CoordinateLists(*[table.column(c).to_numpy() for c in ("id", "label", "length")], table.column("vector").to_pylist())
                found = list(pick(lists, part))
                columns = zip(*found) if found else [[]] * 4
                yield pa.record_batch([pa.array(list(c), pa.int64()) for c in columns], ["anchor_id", "limit", "found_id", "score"])

    return run


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
    scale: int = SCALE,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """One row per anchor, positive and negative, with both scores and the negative's ``rank``.

    A component x becomes ``floor(scale * x)``, and a score is an inner product of
    such vectors; equal scores are ordered by id. An anchor's positives are its
    best ``positives`` other rows of the same label. A positive's negatives are
    the best ``negatives`` rows of other labels that do not score more than it
    does, and at least ``min_percent`` percent of it. Fewer are returned where
    there are no more, and none for positives that score below zero.

    Rows without id, label or vector take no part, nor do vectors with a NULL or
    non-finite component, or of a length (after scaling) of 2^31 or more. Missing
    last components are 0. Of rows that repeat an id, the one with the smallest
    label and vector counts. Other columns are ignored, whatever their names.
    """
    named = rows.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        F.when(F.col(label_column).isNotNull(), F.xxhash64(label_column)).alias("label"),
        F.col(vector_column).alias("vector"),
    ).where("id is not null and label is not null and vector is not null")
    level = F.when(F.col("length") < 1, 0).otherwise(F.floor(F.log2("length") * LEVELS) + 1).cast("int")
    vectors = cut_lineage(
        named.mapInArrow(_whole_vectors(scale), _VECTORS)
        .groupBy("id")
        .agg(F.min(F.struct("label", "vector", "length", "anchor")).alias("row"))
        .select("id", "row.*")
        .withColumn("level", level),
        "vectors",
    )
    # Lengths from 0 to 2^31 have 249 levels at most.
    levels = vectors.groupBy("level").agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("longest")).collect()
    if not levels:
        levels = [(0, 0, 0.0)]
    chunks = {number: -(-n // CHUNK_ROWS) for number, n, _ in levels}
    blocks = -(-vectors.where("anchor").count() // BLOCK_ANCHORS)
    chunk_count = F.create_map(*[F.lit(x) for pair in chunks.items() for x in pair])

    def search(anchors: DataFrame, places: Column, same: bool, count: int) -> DataFrame:
        """The best ``count`` rows for each anchor and limit in the chunks of ``places``."""
        block = F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))).cast("int")
        visits = (
            anchors.select("id", "label", "length", "vector", "limits", F.lit(True).alias("visits"), block.alias("block"), F.explode(places).alias("place"))
            .select("*", "place.level", F.explode(F.sequence("place.first", "place.last")).alias("chunk"))
            .drop("place")
        )
        held = vectors.select(
            "id",
            "label",
            "length",
            "vector",
            F.lit(None).cast("array<long>").alias("limits"),
            F.lit(False).alias("visits"),
            F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))).alias("block"),
            "level",
            F.pmod(F.xxhash64("id"), chunk_count[F.col("level")]).cast("int").alias("chunk"),
        )
        place = ["level", "chunk", "block"]
        met = held.unionByName(visits).repartition(*place).sortWithinPartitions(*place, "visits")
        found = met.mapInArrow(_search(same, count, min_percent), "anchor_id long, limit long, found_id long, score long")
        best = Window.partitionBy("anchor_id", "limit").orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)

    anchors = vectors.where("anchor").drop("anchor")
    nothing = F.lit(-(2**63)).cast("long")
    # A level's chunks are alike, so any of the fullest level's gives a fair first limit.
    fullest = max(levels, key=lambda x: x[1])[0]
    trial = F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(max(chunks[fullest], 1))).cast("int")
    one_place = F.array(F.struct(F.lit(fullest).alias("level"), trial.alias("first"), trial.alias("last")))
    tried = search(anchors.withColumn("limits", F.array(nothing)), one_place, True, positives)
    limits = tried.where(F.col("rank") == positives).select(F.col("anchor_id").alias("id"), F.col("score").alias("need"))

    def reachable(need: Column) -> Column:
        """The chunks of all levels whose longest vector can reach the needed score."""
        known = F.array(
            *[
                F.struct(F.lit(number).alias("level"), F.lit(0).alias("first"), F.lit(max(chunks[number], 1) - 1).alias("last"), F.lit(longest).alias("longest"))
                for number, _, longest in levels
            ]
        )
        return F.filter(known, lambda x: (need <= 0) | (F.col("length") * x["longest"] * (1 + _ROUNDING) >= need))

    wanted = anchors.join(limits, "id", "left").withColumn("limits", F.array(F.coalesce("need", nothing))).drop("need")
    close = cut_lineage(
        search(wanted, reachable(F.col("limits")[0]), True, positives).select(
            "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")
        ),
        "positives",
    )
    scores = close.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("limits"))
    least = F.array_min("limits") * F.lit(min_percent / 100)
    far = search(anchors.join(scores, "id"), reachable(least), False, negatives).select(
        "anchor_id", F.col("limit").alias("positive_score"), "rank", F.col("found_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    result = cut_lineage(
        close.join(far, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"),
        "hard-negatives",
    )
    release_cut(vectors, close)
    return result
