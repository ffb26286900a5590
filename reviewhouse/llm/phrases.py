"""Collocations: phrases of two to four words that occur together far more often than apart.

A phrase found ``a`` times scores ``2000000 * a / (l + r)``, rounded down, at its
weakest cut into a first part found ``l`` times and a rest found ``r`` times. The
best phrases of each language are found best first:

* A phrase that grows from a node found ``a`` times is found ``a`` times at most.
  So growing to the right it scores at most ``2000000 * a / (first + a)``, where
  ``first`` counts the node's first word, and to the left at most
  ``2000000 * a / (a + last)``.
* Words, and pairs of frequent words, are counted in full. The score of a
  language's pairs then gives a first threshold, and every node whose bound
  reaches it is grown in that direction, to three words and then to four.
* Now every phrase that scores the threshold or more is counted, and so is every
  longer phrase that could make it redundant. When too few phrases survive, the
  threshold falls and only the nodes in between are grown.

Texts are read in place for each step: tasks sum their counts by hash before the
shuffle, and know the nodes by bit arrays of a fixed size, in which a false hit
only causes a phrase to be counted that nobody needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.llm.words import Words, column_array, fold, mix, text_slices
from reviewhouse.session import cut_lineage, release_cut

MAX_WORDS = 4
MIN_COUNT = 30
BEST = 2000
COVER_PERCENT = 80
NO_LANGUAGE = "und"
SCALE = 2_000_000
# Bits of the arrays that tell tasks which nodes to count: two megabytes each.
FILTER_BITS = 24
# Thresholds are multiples of this score.
SCORE_STEP = 1000
# The threshold of the first round is the score of this many times the wanted number of pairs.
FIRST_RANK = 2
RANK_GROWTH = 4

_BREAKS = "[.,;:!?]"
_KEY = [f"w{i}" for i in range(1, MAX_WORDS + 1)]


class _PieceWords:
    """The words of a batch as hashes that differ between languages, and which follow their predecessor in a piece."""

    def __init__(self, batch: pa.RecordBatch):
        # Line feeds and the like end a piece; the other marks become line feeds.
        texts = pc.replace_substring_regex(pc.fill_null(column_array(batch), ""), _BREAKS, "\n")
        self.words = Words(texts, lower=True)
        data = self.words.data[: self.words.size]
        counts = np.diff(self.words.first)
        self.text_of = np.repeat(np.arange(len(counts)), counts)
        keys = batch.column("lang_key").to_numpy().view(np.uint64)
        self.hashes = mix(self.words.hashes() ^ keys[self.text_of])
        pieces = np.cumsum((data >= 10) & (data <= 13))
        piece = pieces[self.words.starts] if len(self.hashes) else np.empty(0, np.int64)
        self.follows = (piece[1:] == piece[:-1]) & (self.text_of[1:] == self.text_of[:-1])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        found = _PieceWords(batch)
        hashes, first, counts = np.unique(found.hashes, return_index=True, return_counts=True)
        data = found.words.data.tobytes()
        spans = zip(found.words.starts[first].tolist(), found.words.ends[first].tolist())
        yield pa.record_batch(
            [
                batch.column("lang").take(pa.array(found.text_of[first])),
                pa.array([data[a:b].decode() for a, b in spans], pa.string()),
                pa.array(hashes.view(np.int64)),
                pa.array(counts),
            ],
            ["lang", "word", "w1", "n"],
        )


def _held(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    places = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0


def _phrase_counts(size: int, parts: np.ndarray, grows_right: np.ndarray | None = None, grows_left: np.ndarray | None = None):
    """Count the phrases of ``size`` words made of frequent ``parts`` that a node grows into."""
    part_size = 1 if size == 2 else 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = _PieceWords(batch)
            hashes = found.hashes
            total = len(hashes) - size + 1
            if total < 1:
                continue
            wanted = np.ones(total, bool)
            for k in range(size - 1):
                wanted &= found.follows[k : k + total]
            frequent = _held(parts, fold(hashes, part_size))
            for k in range(size - part_size + 1):
                wanted &= frequent[k : k + total]
            if grows_right is not None:
                nodes = fold(hashes, size - 1)
                wanted &= _held(grows_right, nodes[:-1]) | _held(grows_left, nodes[1:])
            at = np.flatnonzero(wanted)
            _, first, counts = np.unique(fold(hashes, size)[at], return_index=True, return_counts=True)
            at = at[first]
            words = [pa.array(hashes[at + k].view(np.int64)) for k in range(size)]
            yield pa.record_batch([*words, pa.array(counts)], [*_KEY[:size], "n"])

    return run


def _bit_slots(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.stack([batch.column(c).to_numpy().view(np.uint64) for c in _KEY[:size]], 1).ravel()
            places = (fold(hashes, size)[::size] >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            bits = np.uint64(1) << (places & 63).astype(np.uint64)
            yield pa.record_batch([pa.array(places >> 6), pa.array(bits.view(np.int64))], ["slot", "bits"])

    return run


def _bit_array(nodes: DataFrame, size: int) -> np.ndarray:
    """The nodes' hashes as an array of 2^FILTER_BITS bits, whatever their number."""
    slots = nodes.select(*_KEY[:size]).mapInArrow(_bit_slots(size), "slot long, bits long")
    merged = slots.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[merged.column("slot").to_numpy()] = merged.column("bits").to_numpy()
    return bits.view(np.uint8)


def _key(words: Sequence[str]) -> list[Column]:
    """A phrase's key columns, filled up with zeros."""
    return [(F.col(w) if w else F.lit(0).cast("long")).alias(k) for k, w in zip(_KEY, [*words, *[None] * MAX_WORDS])]


def _ratio(times: str, apart: str) -> Column:
    """``SCALE * times / apart`` rounded down, exactly: the product may need more than 64 bits."""
    return F.expr(f"cast({times} as decimal(20,0)) * {SCALE} div ({apart})")


def _scored(phrases: DataFrame, size: int, known: DataFrame) -> DataFrame:
    """Phrases of ``size`` words with language, weakest cut, score and bounds.

    ``known`` holds all frequent shorter phrases that matter. A phrase of which a
    part was not counted scores less than the threshold, and is left out.
    """
    words = _KEY[:size]
    cuts = F.explode(
        F.array(
            *[
                F.struct(F.lit(k).alias("k"), F.struct(*_key(words[:k])).alias("left"), F.struct(*_key(words[k:])).alias("right"))
                for k in range(1, size)
            ]
        )
    ).alias("cut")
    parts = known.select(F.struct(*_KEY).alias("part"), F.col("a").alias("times"), "lang")
    left = parts.select(F.col("part").alias("left"), F.col("times").alias("l"), "lang")
    right = parts.select(F.col("part").alias("right"), F.col("times").alias("r"))
    both = phrases.select(*_KEY, "a", cuts).select(*_KEY, "a", "cut.*").join(left, "left").join(right, "right")
    weakest = F.min(F.struct(_ratio("a", "l + r").alias("score"), "k", "l", "r"))
    return (
        both.groupBy(*_KEY, "a")
        .agg(
            F.count(F.lit(1)).alias("cuts"),
            weakest.alias("cut"),
            F.max(F.when(F.col("k") == 1, F.col("l"))).alias("first"),
            F.max(F.when(F.col("k") == size - 1, F.col("r"))).alias("last"),
            F.max("lang").alias("lang"),
        )
        .where(F.col("cuts") == size - 1)
        .select(
            "lang",
            *_KEY,
            "a",
            "cut.l",
            "cut.r",
            "cut.score",
            _ratio("a", "first + a").alias("right_bound"),
            _ratio("a", "a + last").alias("left_bound"),
        )
    )


def _thresholds(pairs: DataFrame, rank: int, before: DataFrame | None) -> DataFrame:
    """Per open language the score that ``rank`` pairs reach (``low``) and the threshold before it (``high``)."""
    steps = pairs.groupBy("lang", F.floor(F.col("score") / SCORE_STEP).alias("step")).count()
    # At most a thousand steps a language.
    so_far = F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("step")))
    reached = steps.withColumn("so_far", so_far).groupBy("lang").agg(
        F.coalesce(F.max(F.when(F.col("so_far") >= rank, F.col("step") * SCORE_STEP)), F.lit(0)).alias("low")
    )
    if before is None:
        return reached.withColumn("high", F.lit(SCALE).cast("long"))
    return reached.join(before.select("lang", F.col("low").alias("high")), "lang").where("low < high")


def _surrounded(longer: DataFrame, size: int) -> DataFrame:
    """Phrases of ``size`` words with the count of the commonest phrase of one more word around them."""
    words = _KEY[: size + 1]
    inside = F.explode(F.array(F.struct(*_key(words[:-1])), F.struct(*_key(words[1:])))).alias("inside")
    return longer.select(inside, "a").groupBy("inside").agg(F.max("a").alias("around")).select("inside.*", "around")


def collocations(
    documents: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    min_count: int = MIN_COUNT,
    best: int = BEST,
    cover_percent: int = COVER_PERCENT,
) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are split into pieces at ``.,;:!?`` and line ends, and pieces into words
    at spaces and tabs; A-Z count as a-z. A phrase is found at least ``min_count``
    times, overlaps included, within pieces. It is left out when a longer phrase
    around it is found at least ``cover_percent`` percent as often. ``n`` counts
    the language's words. Equal scores are ordered by count, then phrase.

    NULL texts are empty, and a NULL language is ``und``. Repeated rows count as
    often as they occur. Languages without such phrases have no rows. Other
    columns are ignored, whatever their names.
    """
    lang = F.coalesce(F.col(lang_column), F.lit(NO_LANGUAGE))
    texts = documents.select(F.col(text_column).alias("text"), lang.alias("lang")).withColumn("lang_key", F.xxhash64("lang"))
    counted: list[DataFrame] = []

    def stored(frame: DataFrame, label: str) -> DataFrame:
        counted.append(cut_lineage(frame, label))
        return counted[-1]

    def count(size: int, *nodes: np.ndarray) -> DataFrame:
        schema = ", ".join(f"{w} long" for w in _KEY[:size])
        rows = texts.select("text", "lang_key").mapInArrow(_phrase_counts(size, *nodes), f"{schema}, n long")
        sums = rows.groupBy(*_KEY[:size]).agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)
        return stored(sums.select(*_key(_KEY[:size]), "a"), f"phrases-{size}")

    words = stored(
        texts.mapInArrow(_word_counts, "lang string, word string, w1 long, n long")
        .groupBy("lang", "word", "w1")
        .agg(F.sum("n").alias("a")),
        "words",
    )
    frequent = words.where(F.col("a") >= min_count)
    known = frequent.select(*_key(_KEY[:1]), "a", "lang")
    pairs = stored(_scored(count(2, _bit_array(frequent, 1)), 2, known), "pairs")
    pair_bits = _bit_array(pairs, 2)
    known = known.unionByName(pairs.select(*_KEY, "a", F.lit(None).cast("string").alias("lang")))

    def grow(nodes: DataFrame, size: int, thresholds: DataFrame) -> DataFrame:
        """Count what the nodes grow into whose bounds lie between the thresholds."""
        limits = nodes.join(thresholds, "lang")
        sides = [limits.where(f"{side} >= low and {side} < high") for side in ("right_bound", "left_bound")]
        return count(size + 1, pair_bits, *[_bit_array(side, size) for side in sides])

    rank = FIRST_RANK * best
    thresholds = open_languages = triples = fours = None
    while True:
        bounds = stored(_thresholds(pairs, rank, open_languages), "bounds")
        grown = grow(pairs, 2, bounds)
        triples = grown if triples is None else stored(triples.unionByName(grown).distinct(), "triples")
        scored_triples = stored(_scored(triples, 3, known), "scored-triples")
        grown = grow(scored_triples, 3, bounds)
        fours = grown if fours is None else stored(fours.unionByName(grown).distinct(), "fours")
        scored_fours = _scored(fours, 4, known.unionByName(triples.withColumn("lang", F.lit(None).cast("string"))))
        # Languages that were settled before keep their last threshold.
        low = bounds.select("lang", "low")
        if thresholds is not None:
            low = low.unionByName(thresholds).groupBy("lang").agg(F.min("low").alias("low"))
        thresholds = stored(low, "thresholds")
        around = _surrounded(triples, 2).unionByName(_surrounded(fours, 3))
        settled = stored(
            pairs.unionByName(scored_triples)
            .unionByName(scored_fours)
            .join(thresholds, "lang")
            .where("score >= low")
            .join(around, _KEY, "left")
            .where(F.col("around").isNull() | (F.lit(100) * F.col("around") < F.lit(cover_percent) * F.col("a")))
            .select("lang", *_KEY, "a", "l", "r", "score"),
            "settled",
        )
        survivors = settled.groupBy("lang").count()
        few = F.coalesce("count", F.lit(0)) < best
        open_languages = stored(thresholds.where("low > 0").join(survivors, "lang", "left").where(few).select("lang", "low"), "open")
        if open_languages.isEmpty():
            break
        rank *= RANK_GROWTH

    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    leading = settled.withColumn("place", F.rank().over(by_score)).where(F.col("place") <= best).drop("place")
    spelled = leading.select(*_KEY, F.posexplode(F.array(*_KEY)).alias("at", "w")).where("w != 0")
    names = frequent.select(F.col("w1").alias("w"), "word")
    phrases = (
        spelled.join(names, "w")
        .groupBy(*_KEY)
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    )
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = leading.join(phrases, _KEY).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    result = cut_lineage(
        ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"),
        "collocations",
    )
    release_cut(*counted)
    return result
