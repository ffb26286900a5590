"""Byte-level BPE that proposes tokens greedily and merges only where that fails.

Each word is first cut into the longest known tokens. The cut is what merging
would give exactly if every token, and every pair of neighbouring tokens, comes
out of merging unchanged. The pairs of all words are checked together against a
table of pairs met before; new pairs are merged once to extend the table. Words
with a pair that fails are merged in full.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.piece_table import PieceTable, totals_at
from reviewhouse.llm.words import Words, column_array, distinct, text_slices

# How the vocabulary's training split texts: contractions, letters, digits, other marks, white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# UTF-8 of the white space outside ASCII, which a word may border on.
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_WIDE_STARTS = (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80")
KNOWN_PAIRS = 4_000_000


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes in
    ascending order for the characters from U+0100 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteBpe:
    """Encoder and decoder of a byte-level vocabulary in the tokenizers library's JSON format."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        letters = byte_characters()
        vocabulary = {bytes(letters[c] for c in token): i for token, i in parsed["model"]["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        self.ids = vocabulary
        self.special = {x["content"]: x["id"] for x in parsed["added_tokens"]}
        self.bytes_of = {i: t for t, i in vocabulary.items()} | {i: t.encode() for t, i in self.special.items()}
        self.merges = {}
        for rank, (left, right) in enumerate(merges):
            a, b = (bytes(letters[c] for c in side) for side in (left, right))
            self.merges[vocabulary[a], vocabulary[b]] = (rank, vocabulary[a + b])
        self.token_bytes = np.zeros(max(self.bytes_of) + 1, np.int64)
        for i, token in self.bytes_of.items():
            self.token_bytes[i] = len(token)
        self.single = [vocabulary[bytes([b])] for b in range(256)]
        self.longest: dict[bytes, int] = {}
        for token in vocabulary:
            self.longest[token[:2]] = max(len(token), self.longest.get(token[:2], 1))
        self.stable: dict[int, bool] = {}
        self.pairs, self.fits = np.zeros(0, np.int64), np.zeros(0, bool)
        self.chunks = PieceTable(self._encode_chunks)
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def merge(self, word: bytes) -> list[int]:
        """Exact merging: always the pair that was learnt first, the leftmost of equals."""
        ids = [self.single[b] for b in word]
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        merges = self.merges
        queue = [(*found, i) for i in range(len(ids) - 1) if (found := merges.get((ids[i], ids[i + 1])))]
        queue = [(rank, i, new) for rank, new, i in queue]
        heapq.heapify(queue)
        while queue:
            rank, i, new = heapq.heappop(queue)
            j = after[i]
            if ids[i] < 0 or j >= len(ids) or merges.get((ids[i], ids[j])) != (rank, new):
                continue
            ids[i], ids[j] = new, -1
            after[i] = k = after[j]
            if k < len(ids):
                before[k] = i
                if found := merges.get((new, ids[k])):
                    heapq.heappush(queue, (found[0], i, found[1]))
            if (h := before[i]) >= 0 and (found := merges.get((ids[h], new))):
                heapq.heappush(queue, (found[0], h, found[1]))
        return [i for i in ids if i >= 0]

    def propose(self, word: bytes) -> list[int]:
        """The longest known token at each place, from left to right."""
        ids, known, longest, at, size = [], self.ids, self.longest, 0, len(word)
        while at < size:
            end = min(size, at + longest.get(word[at : at + 2], 1))
            while (found := known.get(word[at:end])) is None:
                end -= 1
            ids.append(found)
            at = end
        return ids

    def _pairs_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of neighbouring tokens as it is."""
        keys = left.astype(np.int64) << 32 | right
        distinct, where = np.unique(keys, return_inverse=True)
        at = np.minimum(np.searchsorted(self.pairs, distinct), max(len(self.pairs) - 1, 0))
        known = self.pairs[at] == distinct if len(self.pairs) else np.zeros(len(distinct), bool)
        verdict = np.zeros(len(distinct), bool)
        verdict[known] = self.fits[at[known]]
        fresh = np.flatnonzero(~known)
        for k in fresh:
            a, b = int(distinct[k] >> 32), int(distinct[k] & 0xFFFFFFFF)
            verdict[k] = self.merge(self.bytes_of[a] + self.bytes_of[b]) == [a, b]
        if len(fresh) and len(self.pairs) < KNOWN_PAIRS:
            pairs = np.concatenate([self.pairs, distinct[fresh]])
            order = np.argsort(pairs)
            self.pairs, self.fits = pairs[order], np.concatenate([self.fits, verdict[fresh]])[order]
        return verdict[where]

    def _is_stable(self, token: int) -> bool:
        if token not in self.stable:
            self.stable[token] = self.merge(self.bytes_of[token]) == [token]
        return self.stable[token]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word, as merging gives them."""
        found = [self.propose(word) for word in words]
        ids = np.array([i for word in found for i in word], np.int64)
        word_of = np.repeat(np.arange(len(found)), [len(word) for word in found])
        inner = np.flatnonzero(word_of[1:] == word_of[:-1])
        failed = np.zeros(len(found), bool)
        failed[word_of[inner[~self._pairs_fit(ids[inner], ids[inner + 1])]]] = True
        if unstable := [i for i in distinct(ids).tolist() if not self._is_stable(i)]:
            failed[word_of[np.isin(ids, unstable)]] = True
        for k in np.flatnonzero(failed):
            found[k] = self.merge(words[k])
        return found

    def _encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        split = [SPLIT.findall(chunk) for chunk in chunks]
        words = list(dict.fromkeys(word for part in split for word in part))
        ids = dict(zip(words, self.encode_words([w.encode() for w in words])))
        return [[i for word in part for i in ids[word]] if len(part) != 1 else ids[part[0]] for part in split]

    def _encode_rare(self, text: str) -> np.ndarray:
        """A text with special tokens or wide white space, without remembering anything."""
        ids: list[int] = []
        for k, part in enumerate(self.at_special.split(text)):
            ids += [self.special[part]] if k % 2 else self._encode_chunks([part])[0]
        return np.array(ids, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts behind one another and each text's bounds; strings of special tokens give those tokens.

        A piece is a word with the white space before it, or the white space at
        the end of a text: the split pattern treats it alike wherever it stands.
        """
        self.last_words = words = Words(texts)
        count = np.diff(words.first)
        last = np.flatnonzero(np.diff(words.bounds) > 0)
        # Each text's pieces begin where the one before ended.
        ends = np.insert(words.ends, words.first[last + 1], words.bounds[last + 1])
        pieces = count.copy()
        pieces[last] += 1
        first = np.concatenate([[0], np.cumsum(pieces)])
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        ids, lengths = self.chunks.look_up(words, starts, ends)
        bounds = totals_at(lengths, first)
        data = words.data.tobytes()
        if not any(x in data for x in (*_WIDE_STARTS, *(s.encode() for s in self.special))):
            return ids, bounds
        result = []
        for k, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
            text = data[a:b]
            rare = _WIDE_SPACE.search(text) or any(s.encode() in text for s in self.special)
            result.append(self._encode_rare(text.decode()) if rare else ids[bounds[k] : bounds[k + 1]])
        return np.concatenate(result), np.concatenate([[0], np.cumsum([len(x) for x in result])])

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


_encoders: dict[str, ByteBpe] = {}


def encoder(definition: str) -> ByteBpe:
    """This process's encoder for a vocabulary, with the words it has met."""
    if definition not in _encoders:
        _encoders[definition] = ByteBpe(definition)
    return _encoders[definition]


def _round_trip(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(definition)
        for batch in text_slices(batches):
            ids, bounds = bpe.encode(column_array(batch))
            each = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(x) for x in each], pa.int64()),
                    pa.array([x.astype("<u4").tobytes() for x in each], pa.binary()),
                    pa.array([bpe.decode(x) for x in each], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids", "decoded"],
            )

    return run


def encode_and_decode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``ids`` (little-endian 32-bit) and the text ``decoded`` from them.

    NULL texts count as empty and have no tokens. Other columns are ignored.
    ``tokenizer_file`` is read on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _round_trip(definition), "doc_id long, n_tokens long, ids binary, decoded string"
    )
