"""Near-duplicate join on word shingles with several global token orders.

Two texts are linked when their sets of five-word shingles overlap by at least
75 % (Jaccard). The join is exact:

1. One pass gives each text a 64-bit key of its whole set (copies share it, so
   they form one class), its size, and a small bitmap of its shingles.
   Shingles that many texts of a task share are noted as common.
2. Under any order of all shingles, linked sets must share one of their first
   ``n - ceil(0.75 n) + 1`` shingles. The first order puts common shingles last
   and sorts the rest by hash; only those prefixes are shuffled.
3. Texts that share a prefix shingle are compared. Where many share one, each is
   first compared with one leader, then those not connected yet with another
   leader for each shingle, and only what is left after that with the others. So
   a group of thousands of near copies costs few comparisons per member.
   These last comparisons take place inside the join, on parity bits, so pairs
   that differ too much never become rows.
4. A pair is dropped when sizes or bitmaps rule the overlap out, or when
   its prefixes under any of the other orders share nothing; what remains is
   verified on the whole sets.

Class keys and shingles are 64-bit hashes: among ten billion distinct texts
about three pairs of keys are expected to meet by chance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.llm.words import Words, column_array, distinct, fold, mix, text_slices
from reviewhouse.operators.components import component_labels, contract
from reviewhouse.session import cut_lineage, release_cut

SHINGLE_WORDS = 5
PERCENT = 75
# Shingles put last in every order: at most this many, the most widely shared.
COMMON_SHINGLES = 1 << 18
# A task reports a shingle as common when so many of its distinct texts hold it.
COMMON_IN_TASK = 2
# Up to so many texts that share a prefix shingle are compared with one another at once.
SMALL_GROUP = 32
# Bits by which members of large groups are compared: enough to tell most texts of up to a thousand words apart.
PARITY_BITS = 1024
# Odd multipliers that reshuffle the hashes into further global orders.
OTHER_ORDERS = (np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its shingles.

    A text of fewer words than ``width`` has one shingle, all its words; a text
    without words has none. A-Z count as a-z.
    """
    words = Words(texts, lower=True)
    hashes = words.hashes()
    shingles = fold(hashes, width)
    sets = []
    for begin, end in zip(words.first[:-1], words.first[1:]):
        if end - begin >= width:
            sets.append(distinct(shingles[begin : end - width + 1]))
        elif end > begin:
            sets.append(fold(hashes[begin:end], int(end - begin)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit key of each whole set of shingles."""
    ends = np.cumsum([0] + [len(s) for s in sets])
    # Sums wrap around, so differences of running sums are right too.
    running = np.append(np.uint64(0), np.cumsum(mix(np.concatenate([np.empty(0, np.uint64), *sets]))))
    return mix(np.diff(running[ends]) + np.diff(ends).astype(np.uint64)).view(np.int64)


def needed(size: int, percent: int) -> int:
    """Shingles that a linked set must share with a set of this size."""
    return -(-percent * size // 100)


def prefix(ranked: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of which a linked set shares one, from a set in global order."""
    return ranked[: len(ranked) - needed(len(ranked), percent) + 1] if len(ranked) else ranked


def linked(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets are similar enough: the other orders' prefixes first, then all."""
    for factor in OTHER_ORDERS:
        heads = [prefix(np.sort(side * factor), percent) for side in (left, right)]
        if not len(np.intersect1d(*heads, assume_unique=True)):
            return False
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * shared >= percent * (len(left) + len(right) - shared)


def occupancy(shingles: np.ndarray) -> bytes:
    """A bitmap of the leading bits that occur among the shingles, four to eight bits for each of them."""
    bits = max((4 * len(shingles) - 1).bit_length(), 3)
    flags = np.zeros(1 << bits, bool)
    flags[(shingles >> np.uint64(64 - bits)).astype(np.int64)] = True
    return np.packbits(flags).tobytes()


def most_shared(left: bytes, right: bytes, left_size: int, right_size: int) -> int:
    """An upper bound, from their bitmaps, of the shingles that two sets share.

    Each bit that only one set has stands for a shingle that the other lacks.
    """
    a, b = (np.unpackbits(np.frombuffer(x, np.uint8)).astype(bool) for x in (left, right))
    size = min(len(a), len(b))
    a, b = a.reshape(size, -1).any(1), b.reshape(size, -1).any(1)
    return min(left_size - int(np.count_nonzero(a & ~b)), right_size - int(np.count_nonzero(b & ~a)))


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles has each value of the leading bits, as 64-bit integers.

    Each bit in which two sets differ stands for a shingle that only one of them has.
    """
    places = (shingles >> np.uint64(65 - PARITY_BITS.bit_length())).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=PARITY_BITS).astype(np.uint8) & 1).view(np.int64)


def differ_little(percent: int) -> Column:
    """Whether the parity bits of sets a and b allow them to be linked."""
    apart = sum((F.bit_count(F.col(f"a_parity{k}").bitwiseXOR(F.col(f"b_parity{k}"))) for k in range(PARITY_BITS // 64)), F.lit(0))
    return F.lit(100 + percent) * apart <= F.lit(100 - percent) * (F.col("a_n") + F.col("b_n"))


def _signatures(width: int):
    names = ["id", "text_key", "class", "n", "bitmap", "parity", "common"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        repeated = [np.empty((0, 2), np.uint64)]
        for batch in text_slices(batches):
            sets = shingle_sets(column_array(batch), width)
            keys = set_keys(sets).tolist()
            bitmaps = [occupancy(s) for s in sets]
            fresh = [s for key, s in zip(keys, sets) if key not in seen and not seen.add(key)]
            if fresh:
                values, counts = np.unique(np.concatenate(fresh), return_counts=True)
                # A shingle once in each of two slices is met again through its count there.
                repeated.append(np.stack([values, counts.astype(np.uint64)], 1)[counts > 1])
            yield pa.record_batch(
                [
                    batch.column("id"),
                    batch.column("text_key"),
                    pa.array(keys, pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(bitmaps, pa.binary()),
                    pa.array([parities(s) for s in sets], pa.list_(pa.int64())),
                    pa.nulls(len(sets), pa.list_(pa.int64())),
                ],
                names,
            )
        table = np.concatenate(repeated)
        values, where = np.unique(table[:, 0], return_inverse=True)
        common = values[np.bincount(where, table[:, 1].astype(np.int64), len(values)) >= COMMON_IN_TASK]
        if len(common):
            yield pa.record_batch(
                [pa.nulls(1, pa.int64())] * 4
                + [pa.nulls(1, pa.binary()), pa.nulls(1, pa.list_(pa.int64())), pa.array([common.view(np.int64)], pa.list_(pa.int64()))],
                names,
            )

    return run


def _prefixes(width: int, percent: int, common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Copies have the same prefix: one of them per task keeps their shingles' groups small.
        seen: set[int] = set()
        for batch in text_slices(batches):
            tokens, classes, sizes = [], [], []
            sets = shingle_sets(column_array(batch), width)
            for key, s in zip(set_keys(sets).tolist(), sets):
                if not len(s) or key in seen:
                    continue
                seen.add(key)
                if len(common):
                    late = common[np.minimum(np.searchsorted(common, s), len(common) - 1)] == s
                    head = prefix(np.concatenate([s[~late], s[late]]), percent)
                else:
                    head = prefix(s, percent)
                tokens.append(head.view(np.int64))
                classes.append(np.repeat(key, len(head)))
                sizes.append(np.repeat(len(s), len(head)))
            if tokens:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in (tokens, classes, sizes)], ["token", "class", "n"])

    return run


def _overlap_possible(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("a_bitmap", "b_bitmap", "a_size", "b_size")]
            bounds = [(most_shared(a, b, m, n), m + n) for a, b, m, n in zip(*columns)]
            keep = pa.array([100 * most >= percent * (total - most) for most, total in bounds], pa.bool_())
            yield batch.select(["a", "b", "a_id", "b_id", "a_key", "b_key"]).filter(keep)

    return run


def _verify(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices([batch], "a_text"):
                pairs = zip(shingle_sets(column_array(part, "a_text"), width), shingle_sets(column_array(part, "b_text"), width))
                keep = pa.array([linked(x, y, percent) for x, y in pairs], pa.bool_())
                yield part.select(["a", "b"]).filter(keep)

    return run


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = SHINGLE_WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable through links, the document's
    own included. NULL, empty and wordless texts have no shingles and no links.
    Repeated rows stay and share a component; a row without an id takes part in
    links and gets the smallest id of its component, if any. Other columns are
    ignored, whatever their names.
    """
    return near_duplicate_groups(documents, id_column, text_column, width, percent).select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("first.id", "id").alias("component_id")
    )


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    fold: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """One row per document: ``id``, ``text_key``, ``n_shingles``, ``group`` and ``first``.

    ``text_key`` is the text's ``xxhash64``; with the id it tells documents apart
    that share an id. ``group`` is a number that exactly the documents reachable
    through links share, and ``first`` holds the ``id`` and ``text_key`` of the
    one with the smallest id. Both are NULL for texts without shingles. Texts are
    compared as ``fold`` makes them; it is applied only where shingles are made.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).withColumn(
        "text_key", F.xxhash64("text")
    )
    folded = fold(F.col("text")).alias("text")
    signatures = cut_lineage(
        texts.select("id", folded, "text_key").mapInArrow(
            _signatures(width),
            "id long, text_key long, class long, n long, bitmap binary, parity array<long>, common array<long>",
        ),
        "signatures",
    )
    common = (
        signatures.where("common is not null")
        .select(F.explode("common").alias("token"))
        .groupBy("token")
        .count()
        .orderBy(F.desc("count"), "token")
        .limit(COMMON_SHINGLES)
        .select("token")
        .toArrow()
    )
    late = np.sort(common.column(0).to_numpy().astype(np.int64).view(np.uint64))
    members = signatures.where("n > 0")
    classes = cut_lineage(
        members.groupBy("class").agg(
            # NULL sorts first, so a copy without an id must come after those with one.
            F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")).alias("first"),
            F.max("n").alias("n"),
            F.min("bitmap").alias("bitmap"),
            F.min("parity").alias("parity"),
        ),
        "classes",
    )
    by_token = Window.partitionBy("token")
    shared = cut_lineage(
        texts.select(folded)
        .mapInArrow(_prefixes(width, percent, late), "token long, class long, n long")
        .withColumns({"low": F.min("class").over(by_token), "high": F.max("class").over(by_token)})
        .where("low < high")
        .select("token", "class", "n")
        .distinct()
        .withColumn("holders", F.count(F.lit(1)).over(by_token)),
        "shared-shingles",
    )

    def links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """The linked ones among pairs (a, b, a_n, b_n) of classes."""
        held = {"bitmap": "bitmap", "size": "n", "id": "first.id", "key": "first.text_key"}
        fits = F.lit(100) * F.least("a_n", "b_n") >= F.lit(percent) * F.greatest("a_n", "b_n")
        sides = {
            s: classes.select(F.col("class").alias(s), *[F.col(c).alias(f"{s}_{name}") for name, c in held.items()]) for s in "ab"
        }
        possible = (
            pairs.where(fits)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
            .join(sides["a"], "a")
            .join(sides["b"], "b")
            .mapInArrow(_overlap_possible(percent), "a long, b long, a_id long, b_id long, a_key long, b_key long")
        )
        ends = [F.struct(F.col(s).alias("class"), F.col(f"{s}_id").alias("first_id"), F.col(f"{s}_key").alias("first_key")) for s in "ab"]
        wanted = cut_lineage(possible.select("a", "b", F.inline(F.array(*ends))), "possible-pairs")
        with_text = wanted.join(texts, F.col("first_id").eqNullSafe(F.col("id")) & (F.col("first_key") == F.col("text_key")))
        both = with_text.groupBy("a", "b").agg(
            F.min(F.struct("class", "text")).getField("text").alias("a_text"),
            F.max(F.struct("class", "text")).getField("text").alias("b_text"),
        )
        compared = both.select("a", "b", *[fold(F.col(c)).alias(c) for c in ("a_text", "b_text")])
        found = cut_lineage(compared.mapInArrow(_verify(width, percent), "a long, b long"), "links")
        release_cut(wanted)
        return found

    def within_tokens(members: DataFrame, apart: Column) -> DataFrame:
        """Pairs of classes that share a token and meet a condition."""
        sides = [
            members.select("token", F.col("class").alias(s), *[F.col(c).alias(f"{s}_{c}") for c in members.columns if c not in ("token", "class")])
            for s in "ab"
        ]
        close = F.lit(100) * F.least("a_n", "b_n") >= F.lit(percent) * F.greatest("a_n", "b_n")
        return sides[0].join(sides[1], "token").where(apart & close).select("a", "b", "a_n", "b_n")

    by_leader = shared.where(F.col("holders") > SMALL_GROUP).withColumn("leader", F.min(F.struct("class", "n")).over(by_token))
    starred = by_leader.where("leader.class != class").select(
        F.col("leader.class").alias("a"), F.col("class").alias("b"), F.col("leader.n").alias("a_n"), F.col("n").alias("b_n")
    )
    small = shared.where(F.col("holders") <= SMALL_GROUP).withColumn("label", F.col("class"))
    found = links(within_tokens(small, F.col("a") < F.col("b")).unionByName(starred), texts.hint("merge"))

    def open_groups(labels: DataFrame) -> DataFrame:
        """The large groups whose classes do not all have the same one of the labels (class, label)."""
        groups = (
            shared.where(F.col("holders") > SMALL_GROUP)
            .join(labels, "class", "left")
            .withColumn("label", F.coalesce("label", "class"))
            .withColumns({"low": F.min("label").over(by_token), "high": F.max("label").over(by_token)})
            .where("low < high")
            .select("token", "class", "n", "label")
        )
        return cut_lineage(groups, "open-shingles")

    connected = contract(found.toDF("src", "dst"), "near-copies")
    # Nearly complete labels will do here: those missed cost one comparison per shingle and lose no link.
    groups = open_groups(connected.groupBy(F.col("src").alias("class")).agg(F.min("dst").alias("label")))
    any_member = F.min(F.struct(F.xxhash64("class", "token"), "class", "n", "label")).over(by_token)
    others = groups.withColumn("leader", any_member).where("leader.label != label")
    more = links(
        others.select(
            F.col("leader.class").alias("a"), F.col("class").alias("b"), F.col("leader.n").alias("a_n"), F.col("n").alias("b_n")
        ),
        texts,
    )
    release_cut(groups)
    # From here on members of a large group are compared in pairs, so connected ones must have the same label.
    labels = component_labels(connected.unionByName(more.toDF("src", "dst")), "near-copies")
    release_cut(found, connected, more)
    groups = open_groups(labels.withColumnRenamed("id", "class"))
    parity = [F.col("parity")[k].alias(f"parity{k}") for k in range(PARITY_BITS // 64)]
    rest = within_tokens(
        groups.join(classes.select("class", *parity), "class"),
        (F.col("a") < F.col("b")) & (F.col("a_label") != F.col("b_label")) & differ_little(percent),
    )
    last = links(rest, texts)
    release_cut(groups, shared)
    labels = component_labels(labels.toDF("src", "dst").unionByName(last.toDF("src", "dst")), "near-copies")
    release_cut(last)
    labelled_classes = (
        classes.select("class", "first")
        .join(labels.withColumnRenamed("id", "class"), "class", "left")
        .withColumn("label", F.coalesce("label", "class"))
    )
    smallest = labelled_classes.groupBy("label").agg(F.min("first").alias("first"))
    components = labelled_classes.select("class", "label").join(smallest, "label")
    documents_only = signatures.where("class is not null").select(
        "id", "text_key", "n", F.when(F.col("n") > 0, F.col("class")).alias("class")
    )
    return documents_only.join(components, "class", "left").select(
        "id", "text_key", F.col("n").alias("n_shingles"), F.col("label").alias("group"), "first"
    )
