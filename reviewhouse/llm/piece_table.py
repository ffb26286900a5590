"""Token ids of text pieces, remembered between texts.

Tokenizers split a text at white space before they merge anything, so a word has
the same ids wherever it stands. Most words recur: a task encodes a word once
and afterwards finds it by its 64-bit hash, all words of a slice at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from reviewhouse.llm.words import Words

# Pieces that one Python process remembers, about 30 bytes each; others are encoded anew.
REMEMBERED = 2_000_000


class HashIndex:
    """Numbers 64-bit keys in the order of their arrival: open addressing, all keys of a call at once."""

    def __init__(self, most: int):
        self.mask = (1 << (2 * most).bit_length()) - 1
        self.slots = np.full(self.mask + 1, -1, np.int32)
        self.keys = np.zeros(self.mask + 1, np.uint64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        at = (keys & np.uint64(self.mask)).astype(np.int64)
        while len(open_):
            number = self.slots[at]
            same = (number >= 0) & (self.keys[at] == keys[open_])
            found[open_[same]] = number[same]
            on = (number >= 0) & ~same
            open_, at = open_[on], (at[on] + 1) & self.mask
        return found

    def add(self, keys: np.ndarray, first: int) -> None:
        """Number distinct new keys from ``first`` on."""
        open_ = np.arange(len(keys))
        at = (keys & np.uint64(self.mask)).astype(np.int64)
        while len(open_):
            free = self.slots[at] < 0
            self.slots[at[free]] = first + open_[free]
            placed = self.slots[at] == first + open_
            self.keys[at[placed]] = keys[open_[placed]]
            open_, at = open_[~placed], (at[~placed] + 1) & self.mask


class PieceTable:
    """``encode`` takes a list of pieces and returns the ids of each."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], remembered: int = REMEMBERED):
        self.encode = encode
        self.remembered = remembered
        self.index = HashIndex(remembered)
        self.bounds = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def look_up(self, words: Words, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces from ``starts`` to ``ends``, and how many each piece has."""
        coded = pa.array(words.span_hashes(starts, ends)).dictionary_encode()
        piece, keys = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        place = self.index.find(keys)
        bounds, ids = self.bounds, self.ids
        new = np.flatnonzero(place < 0)
        if len(new):
            example = np.empty(len(keys), np.int64)
            example[piece] = np.arange(len(piece))
            example = example[new]
            data = words.data.tobytes()
            found = self.encode([data[a:b].decode() for a, b in zip(starts[example].tolist(), ends[example].tolist())])
            known = len(bounds) - 1
            place[new] = known + np.arange(len(new))
            bounds = np.concatenate([bounds, bounds[-1] + np.cumsum([len(x) for x in found])])
            ids = np.concatenate([ids, np.fromiter(chain.from_iterable(found), np.uint32)])
            if len(bounds) <= self.remembered:
                self.index.add(keys[new], known)
                self.bounds, self.ids = bounds, ids
        lengths = np.diff(bounds)[place][piece]
        begin = bounds[place][piece]
        shift = np.repeat(begin - (np.cumsum(lengths) - lengths), lengths)
        return ids[shift + np.arange(len(shift))], lengths


def totals_at(lengths: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``lengths`` before each of ``bounds``."""
    return np.concatenate([[0], np.cumsum(lengths)])[bounds]
