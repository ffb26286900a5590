"""Measurements of the lines of texts, for models that label lines."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reviewhouse.llm.words import Words, fold, mix

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8


def _flags(characters: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(characters)] = True
    return flags


_SYMBOL = _flags(SYMBOLS)
_UPPER = _flags(bytes(range(65, 91)))
_MARK = _flags(b"!?")
_DIGIT = _flags(b"0123456789")
_POINT = _flags(b".,;:")

# Kinds of characters: gaps, small letters, capitals, digits, stops, quotes and brackets, other marks; all else is 7.
_KINDS = (b" \t\n\x0b\x0c\r", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:!?", b"'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~")
_KIND = np.full(256, len(_KINDS))
for _number, _characters in enumerate(_KINDS):
    _KIND[list(_characters)] = _number
_PAIRS = (len(_KINDS) + 1) ** 2
TYPING_WIDTH = _PAIRS + 1


def _totals(flags: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])


@dataclass
class Lines:
    """The lines of a slice of texts; lines ``first[i]`` to ``first[i + 1]`` are text i's."""

    words: Words
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    n_words: np.ndarray
    repeats_earlier: np.ndarray
    in_repeated_window: np.ndarray
    features: np.ndarray

    def per_text(self, line_values: np.ndarray) -> np.ndarray:
        totals = np.concatenate([[0], np.cumsum(line_values)])
        return totals[self.first[1:]] - totals[self.first[:-1]]


def repeated_windows(words: Words, hashes: np.ndarray, width: int = WINDOW_WORDS) -> np.ndarray:
    """For each word, whether it lies in a run of ``width`` words that its text holds twice or more."""
    covered = np.zeros(len(hashes) + 1, np.int64)
    windows = fold(hashes, width)
    if len(windows):
        text_of = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        whole = np.flatnonzero(text_of[: len(windows)] == text_of[width - 1 :])
        keys = mix(windows[whole] + text_of[whole].astype(np.uint64))
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(keys), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        covered[whole[twice]] += 1
        covered[whole[twice] + width] -= 1
    return np.cumsum(covered)[:-1] > 0


def measure_lines(texts: pa.Array) -> Lines:
    """Split texts at line feeds and measure every line; an empty text has one empty line.

    Features, each from 0 to 1: shares of symbols, of capitals, of digits, of
    exclamation marks, of words repeated next to themselves, of words inside
    repeated passages; whether the line repeats an earlier one; brevity; word
    length; and punctuation. Square roots of them follow, which tell small
    shares apart.
    """
    words = Words(texts)
    data = words.data[: words.size]
    feeds = np.flatnonzero(data == 10)
    in_text = np.searchsorted(feeds, words.bounds)
    first = np.concatenate([[0], np.cumsum(np.diff(in_text) + 1)]).astype(np.int64)
    starts, ends = np.zeros(first[-1], np.int64), np.zeros(first[-1], np.int64)
    opens, closes = np.ones(first[-1], bool), np.ones(first[-1], bool)
    opens[first[:-1]], closes[first[1:] - 1] = False, False
    starts[first[:-1]], starts[opens] = words.bounds[:-1], feeds + 1
    ends[first[1:] - 1], ends[closes] = words.bounds[1:], feeds

    def count(flags: np.ndarray) -> np.ndarray:
        totals = _totals(flags[data])
        return totals[ends] - totals[starts]

    hashes = words.hashes()
    begin, end = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)

    def count_words(flags: np.ndarray) -> np.ndarray:
        totals = _totals(flags)
        return totals[end] - totals[begin]

    n_words = end - begin
    stutter = np.zeros(len(hashes), bool)
    for back in (1, 2):
        stutter[back:] |= hashes[back:] == hashes[:-back]
    in_repeated = repeated_windows(words, hashes)
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keys = mix(words.span_hashes(starts, ends) + text_of.astype(np.uint64))
    earlier = np.ones(len(keys), bool)
    filled = np.flatnonzero(n_words)
    earlier[:] = False
    _, firsts = np.unique(keys[filled], return_index=True)
    earlier[filled] = True
    earlier[filled[firsts]] = False
    size, many = np.maximum(ends - starts, 1), np.maximum(n_words, 1)
    shares = np.stack(
        [
            count(_SYMBOL) / size,
            count(_UPPER) / size,
            count(_DIGIT) / size,
            np.minimum(count(_MARK) / many, 1),
            count_words(stutter) / many,
            count_words(in_repeated) / many,
            earlier.astype(float),
            1 / (1 + n_words),
            np.minimum(size / many / 20, 1),
            np.minimum(count(_POINT) / many, 1),
        ],
        axis=1,
    )
    return Lines(words, first, starts, ends, n_words, earlier, in_repeated, np.hstack([shares, np.sqrt(shares)]))


def typing_features(lines: Lines, begin: int, stop: int) -> np.ndarray:
    """How lines ``begin`` to ``stop`` are typed: ``TYPING_WIDTH`` numbers from 0 to 1 for each.

    They are the shares of every pair of kinds of characters that follow one
    another, and of characters typed twice in a row, as square roots.
    """
    count = stop - begin
    if not count:
        return np.zeros((0, TYPING_WIDTH))
    starts, ends = lines.starts[begin:stop], lines.ends[begin:stop]
    data = lines.words.data[starts[0] : ends[-1]]
    data = data[data != 10]
    line = np.repeat(np.arange(count), ends - starts)
    inside = np.flatnonzero(line[1:] == line[:-1])
    line, before, after = line[inside], data[inside], data[inside + 1]
    pairs = np.bincount(line * _PAIRS + _KIND[before] * (len(_KINDS) + 1) + _KIND[after], minlength=count * _PAIRS)
    twice = np.bincount(line[before == after], minlength=count)
    return np.sqrt(np.column_stack([pairs.reshape(count, _PAIRS), twice]) / np.maximum(ends - starts, 1)[:, None])


def with_neighbours(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features, then those of the line before and after it in its text, and a constant."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.hstack([features, before, after, np.ones((len(features), 1))])
