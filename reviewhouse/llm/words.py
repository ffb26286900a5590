"""Vectorised word handling for Arrow columns of text.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are handled as one flat byte array a slice at a
time, so the cost of Python is paid per slice and not per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GAPS = " \t\n\x0b\x0c\r"
SLICE_BYTES = 4 << 20

_IS_GAP = np.zeros(256, bool)
_IS_GAP[[ord(c) for c in GAPS]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
# Odd multipliers of a 64-bit multiply-and-shift mixer.
_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(32))
    values *= _M2
    values ^= values >> np.uint64(29)
    values *= _M1
    values ^= values >> np.uint64(32)
    return values


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of at most ``SLICE_BYTES`` of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(row, stop - row)
            row = stop


class Words:
    """The words of a column of texts.

    ``data`` holds the texts' UTF-8 bytes behind one another (with eight spare
    zeros), ``bounds`` where each text begins and ends in it, ``starts`` and
    ``ends`` the words, and words ``first[i]`` to ``first[i + 1]`` are text i's.
    NULL counts as an empty text.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts, "")
        wide = pa.types.is_large_string(texts.type)
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
        size = int(bounds[-1] - bounds[0]) if len(texts) else 0
        self.data = np.zeros(size + 8, np.uint8)
        if size:
            self.data[:size] = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
        if lower:
            self.data = _LOWER[self.data]
        self.bounds = (bounds - bounds[0]).astype(np.int64) if len(texts) else np.zeros(1, np.int64)
        self.size = size
        gap = _IS_GAP[self.data[:size]]
        cut = np.zeros(size + 1, bool)
        cut[self.bounds] = True
        cut[0] = True
        after_gap = cut[:-1].copy()
        after_gap[1:] |= gap[:-1]
        before_gap = cut[1:].copy()
        before_gap[:-1] |= gap[1:]
        if size:
            before_gap[-1] = True
        self.starts = np.flatnonzero(~gap & after_gap)
        self.ends = np.flatnonzero(~gap & before_gap) + 1
        self.first = np.searchsorted(self.starts, self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of every span, read eight at a time."""
        blocks = np.ndarray((len(self.data) - 7,), "<u8", self.data.data, 0, (1,))
        left = ends - starts
        result = left.astype(np.uint64) * _M1
        live = np.flatnonzero(left)
        at, left = starts[live], left[live]
        while len(live):
            result[live] = mix(result[live] ^ (blocks[at] & _KEEP[np.minimum(left, 8)]))
            more = left > 8
            live, at, left = live[more], at[more] + 8, left[more] - 8
        return result


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def fold(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` successive word hashes."""
    count = max(0, len(hashes) - width + 1)
    result = np.full(count, width, np.uint64)
    for k in range(width):
        result = mix(result * _M1 + hashes[k : k + count])
    return result


def column_array(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    """A column as text, whatever string type Arrow chose for it."""
    column = batch.column(name)
    return column if pa.types.is_large_string(column.type) or pa.types.is_string(column.type) else column.cast(pa.string())
