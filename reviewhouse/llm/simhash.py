"""Near-duplicate groups of documents from 64-bit fingerprints (SimHash).

A fingerprint bit is set when more than half of the hashes of a text's word
shingles have it set, so texts that share most shingles differ in few bits. All
pairs that differ in at most three bits are found with anchors:

1. Three differing bits leave one half of the fingerprint with at most one.
2. The anchors of a half are the words of a covering code: a Hamming code on 31
   bits, and both values of the last. Every half is within one bit of an anchor.
3. Each fingerprint has its nearest anchor as its home, and visits every anchor
   within two bits: covering radius plus threshold, 17 at most. If two
   halves differ in one bit at most, each visits the other's home.
4. Fingerprints that meet at a home are compared as a whole.

Anchors over all 64 bits at once would need hundreds of visits for each
fingerprint. Copies share a fingerprint and are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.words import GAPS, Words, column_array, text_slices
from reviewhouse.operators.components import component_labels
from reviewhouse.session import cut_lineage, release_cut

SHINGLE_WORDS = 3
SEED = 42
# Shingles whose bits are counted at once.
BLOCK = 1 << 16
_CODE_BITS = 31
_FREE_BIT = np.uint64(1 << _CODE_BITS)


def fingerprints(texts: pa.Array, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text; A-Z count as a-z, and texts without words have 0."""
    words = Words(texts, lower=True)
    data = words.data[: words.size]
    gap = np.isin(data, np.frombuffer(GAPS.encode(), np.uint8))
    # One space stays between words, so that every shingle is one span of bytes.
    kept = ~gap
    kept[:-1] |= gap[:-1] & ~gap[1:]
    data[gap] = ord(" ")
    place = np.cumsum(kept) - 1
    joined = data[kept].tobytes()
    result = np.zeros(len(texts), np.uint64)
    digest = xxhash.xxh64_intdigest
    for row, (begin, end) in enumerate(zip(words.first[:-1], words.first[1:])):
        if begin == end:
            continue
        span = min(width, end - begin)
        starts = place[words.starts[begin : end - span + 1]]
        ends = place[words.ends[begin + span - 1 : end] - 1] + 1
        ones = np.zeros(64, np.int64)
        for at in range(0, len(starts), BLOCK):
            spans = zip(starts[at : at + BLOCK].tolist(), ends[at : at + BLOCK].tolist())
            hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        result[row] = np.packbits(2 * ones > len(starts)).view(">u8")[0]
    return result


def _two_bit_steps() -> np.ndarray:
    """Per syndrome of the Hamming code, the pairs of bits that lead to a code word when flipped."""
    steps = np.zeros((_CODE_BITS + 1, _CODE_BITS // 2), np.uint64)
    for syndrome in range(1, _CODE_BITS + 1):
        pairs = [(i, i ^ syndrome) for i in range(1, _CODE_BITS + 1) if i < i ^ syndrome]
        steps[syndrome] = [(1 << i - 1) | (1 << j - 1) for i, j in pairs]
    return steps


_STEPS = _two_bit_steps()


def anchors(halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The home of each 32-bit half, and a row of all anchors within two bits of it (some repeated)."""
    syndrome = np.zeros(len(halves), np.int64)
    for bit in range(_CODE_BITS):
        syndrome ^= ((halves >> np.uint64(bit)) & np.uint64(1)).astype(np.int64) * (bit + 1)
    flip = np.where(syndrome > 0, np.uint64(1) << np.maximum(syndrome - 1, 0).astype(np.uint64), np.uint64(0))
    home = halves ^ flip
    # A code word has no other code word within two bits, so it only visits its home.
    others = np.where((syndrome > 0)[:, None], halves[:, None] ^ _STEPS[syndrome], home[:, None])
    return home, np.column_stack([home, home ^ _FREE_BIT, others])


def _fingerprint_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = fingerprints(column_array(batch), width).view(np.int64)
            yield pa.record_batch([batch.column("id"), pa.array(found)], ["id", "fingerprint"])

    return run


def _anchor_rows(visits: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            for half in (0, 1):
                home, near = anchors((values.view(np.uint64) >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF))
                places = near if visits else home[:, None]
                again = np.sort(places, axis=1)
                fresh = np.column_stack([np.ones(len(again), bool), again[:, 1:] != again[:, :-1]])
                keys = (again[fresh] | np.uint64(half << 32)).view(np.int64)
                yield pa.record_batch([pa.array(keys), pa.array(np.repeat(values, fresh.sum(1)))], ["anchor", "fingerprint"])

    return run


def linked_fingerprints(found: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (src, dst) of distinct fingerprints that differ in at most ``max_bits`` (three or fewer) bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the anchors find fingerprints that differ in at most three bits")
    home = found.mapInArrow(_anchor_rows(False), "anchor long, fingerprint long").withColumnRenamed("fingerprint", "src")
    visits = found.mapInArrow(_anchor_rows(True), "anchor long, fingerprint long").withColumnRenamed("fingerprint", "dst")
    # Each pair is found from both sides, and perhaps in both halves.
    close = (F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)
    # Many visits come from each fingerprint, which Spark cannot foresee: it must not send them whole to every task.
    return home.join(visits.hint("merge"), "anchor").where(close).select("src", "dst").distinct()


def fingerprint_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = SHINGLE_WORDS,
    max_bits: int = 3,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (a signed 64-bit number) and ``component_id``.

    ``component_id`` is the smallest id reachable through fingerprints that
    differ in at most ``max_bits`` bits, the document's own included. Texts of
    fewer words than ``width`` have one shingle; NULL, empty and wordless texts
    have fingerprint 0 and are linked like any other. Repeated rows stay. A row
    without an id takes part in links and gets the smallest id of its component,
    if any. Other columns are ignored, whatever their names.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = cut_lineage(texts.mapInArrow(_fingerprint_rows(width), "id long, fingerprint long"), "fingerprints")
    # One row per fingerprint: a group of copies, however large, is one from here on.
    distinct = cut_lineage(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    labels = component_labels(linked_fingerprints(distinct.select("fingerprint"), max_bits), "fingerprint-links")
    labelled = distinct.join(labels.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label")
    )
    smallest = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    # Stored before the join, so that Spark can split the rows of a fingerprint with very many copies.
    components = cut_lineage(labelled.join(smallest, "label").select("fingerprint", "component_id"), "fingerprint-components")
    release_cut(distinct)
    return rows.join(components, "fingerprint", "left").select(F.col("id").alias(id_column), "fingerprint", "component_id")
