"""Write a corpus as token ids in compact blocks, and read the blocks back.

Each block holds whole documents in ascending id order. Its tokens are numbered
by falling frequency, so common ones take a single byte. A number takes one to
four bytes; the lengths of four numbers stand in one control byte, apart from
the numbers, and numpy decodes a whole block by looking the control bytes up.

Blocks are rows of a Parquet table, which Spark commits as a whole: an executor
lost halfway leaves nothing behind. ``part`` and ``block`` give their order.

A block is, little-endian: counts of tokens and of distinct ids (two 32-bit
integers), the distinct ids by falling frequency (32-bit), the control bytes,
the bytes of the numbers.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewhouse.llm.piece_table import PieceTable, totals_at
from reviewhouse.llm.words import Words, column_array, text_slices

BLOCK_TOKENS = 1 << 20
# Byte lengths of the four numbers that each control byte stands for.
LENGTHS = np.stack([(np.arange(256) >> shift & 3) + 1 for shift in (0, 2, 4, 6)], 1).astype(np.int64)

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
# ASCII marks; an apostrophe is none, as it may begin a contraction.
_MARK = np.zeros(256, bool)
_MARK[[c for c in range(33, 127) if not chr(c).isalnum() and c != 39]] = True


def pack_ids(ids: np.ndarray) -> bytes:
    """Encode one block of ids."""
    counts = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    by_frequency = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    rank = np.zeros(len(counts), "<u4")
    rank[by_frequency] = np.arange(len(by_frequency))
    numbers = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    numbers[: len(ids)] = rank[ids]
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    head = np.array([len(ids), len(by_frequency)], "<u4")
    return b"".join(x.tobytes() for x in (head, by_frequency, control, data))


def unpack_ids(block: bytes) -> np.ndarray:
    """Decode one block of ids."""
    count, distinct = np.frombuffer(block, "<u4", 2)
    by_frequency = np.frombuffer(block, "<u4", distinct, 8)
    groups = -(-int(count) // 4)
    control = np.frombuffer(block, np.uint8, groups, 8 + 4 * int(distinct))
    data = np.frombuffer(block, np.uint8, offset=8 + 4 * int(distinct) + groups)
    lengths = LENGTHS[control].ravel()
    at = np.cumsum(lengths) - lengths
    numbers = data[at].astype(np.uint32)
    for k in range(1, 4):
        longer = np.flatnonzero(lengths > k)
        numbers[longer] |= data[at[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return by_frequency[numbers[:count]] if distinct else np.zeros(0, "<u4")


class WordTokenizer:
    """A tokenizers-library tokenizer that drops white space and lower-cases, with remembered pieces.

    Its words end with a token of their own kind, so many words can be encoded in
    one call and told apart afterwards.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ending = json.loads(definition)["model"]["end_of_word_suffix"]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(ending)]] = True
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces = PieceTable(self._encode_pieces)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        found: dict[int, list[int]] = {}
        plain = [k for k, piece in enumerate(pieces) if piece.isalpha() and max(piece) < "\u0100"]
        for a in range(0, len(plain), 1000):
            some = plain[a : a + 1000]
            ids = self._encode([" ".join([pieces[k] for k in some])])[0]
            cuts = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
            if len(cuts) == len(some):
                found.update((k, ids[x:y]) for k, x, y in zip(some, [0, *cuts], cuts))
        others = [k for k in range(len(pieces)) if k not in found]
        found.update(zip(others, self._encode([pieces[k] for k in others])))
        return [found[k] for k in range(len(pieces))]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts behind one another, as the library gives them for whole texts, and each text's bounds.

        Pieces are words, cut where letters meet marks: the tokenizer cuts there too.
        """
        words = Words(texts, lower=True)
        data = words.data
        letter, mark = _LETTER[data], _MARK[data]
        wide = np.zeros(len(data), bool)  # last bytes of the letters U+00C0 to U+00FF
        wide[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        cut = np.zeros(len(data), bool)
        cut[1:] = ((letter | wide)[:-1] & mark[1:]) | (mark[:-1] & letter[1:])
        # Texts follow one another without a gap, so a cut may be a word's start already.
        begins, stops = cut, cut.copy()
        begins[words.starts] = True
        stops[words.ends] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        ids, lengths = self.pieces.look_up(words, starts, ends)
        bounds = totals_at(lengths, np.searchsorted(starts, words.bounds))
        lowered = data.tobytes()
        if not any(s in lowered for s in self.special):
            return ids, bounds
        result = []
        for k, text in enumerate(texts.to_pylist()):
            rare = text and any(s.decode() in text.lower() for s in self.special)
            result.append(np.array(self._encode([text])[0], np.uint32) if rare else ids[bounds[k] : bounds[k + 1]])
        return np.concatenate(result), np.concatenate([[0], np.cumsum([len(x) for x in result])])


_tokenizers: dict[str, WordTokenizer] = {}


def _blocks(definition: str, end_id: int, block_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizers.get(definition) or _tokenizers.setdefault(definition, WordTokenizer(definition))
        end = np.array([end_id], np.uint32)
        ids, lengths, texts, number, size = [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([number], pa.int64()),
                    pa.array([ids], pa.list_(pa.int64())),
                    pa.array([lengths], pa.list_(pa.int64())),
                    pa.array([pack_ids(np.concatenate(texts))], pa.binary()),
                ],
                ["block", "doc_ids", "lengths", "tokens"],
            )

        for batch in text_slices(batches):
            found, bounds = tokenizer.encode(column_array(batch))
            for doc_id, begin, stop in zip(batch.column("doc_id").to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                length = stop - begin + 1
                if lengths and size + length > block_tokens:
                    yield block()
                    ids, lengths, texts, number, size = [], [], [], number + 1, 0
                size += length
                ids.append(doc_id)
                lengths.append(length)
                texts += [found[begin:stop], end]
        if lengths:
            yield block()

    return run


def write_token_files(
    documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Encode every text, add ``end_id`` to each, and write blocks in ascending ``doc_id`` order.

    NULL texts count as empty and give the end id alone. Rows that repeat an id
    are kept next to one another; rows without an id come first. ``path`` must
    not exist yet; ``tokenizer_file`` is read on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            _blocks(definition, end_id, block_tokens), "block long, doc_ids array<long>, lengths array<long>, tokens binary"
        )
        .select(F.spark_partition_id().alias("part"), "*")
        .write.parquet(path)
    )


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack_ids(row["tokens"]).astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["before"], pa.int64()),
                    pa.array(row["lengths"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (tokens before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian 32-bit integers. Positions come from the blocks'
    counts: one row per file meets in one place, and one per block in each file.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select("part", F.sum("size").over(earlier).alias("parts_before"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.join(parts, "part").select(
        "part",
        "block",
        (F.coalesce("parts_before", F.lit(0)) + F.coalesce(F.sum("size").over(within), F.lit(0))).alias("before"),
    )
    return (
        blocks.join(offsets, ["part", "block"])
        .select("doc_ids", "lengths", "tokens", "before")
        .mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")
    )

