"""A linear-chain conditional random field with two labels over the lines of texts.

Label 1 is a good line, 0 a bad one. The score of a labelling is the sum of
each good line's weighted features and of a weight for each pair of neighbouring
labels. All texts of a slice advance together, one line a step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.line_features import TYPING_WIDTH, Lines, measure_lines, typing_features, with_neighbours
from reviewhouse.llm.words import column_array, text_slices

# The model is fitted on at most this many labelled texts, chosen by a hash of their ids.
FIT_TEXTS = 4000
# Long texts are fitted in runs of so many lines.
FIT_RUN = 64
FIT_STEPS = 250
# Weights are drawn towards zero by this much of their size.
DECAY = 1e-3
# So many lines at a time have their typing measured, which takes half a kilobyte a line.
TYPING_LINES = 1 << 16
FOLDS = 5


@dataclass
class LineCrf:
    """Weights of the features, ``pairs[a, b]`` for label b after label a, and weights of how a line is typed."""

    weights: np.ndarray
    pairs: np.ndarray
    typing: np.ndarray | None = None

    def good_scores(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return with_neighbours(features, first) @ self.weights

    def typing_scores(self, lines: Lines) -> np.ndarray:
        """What the typing of each line adds to its score."""
        scores = np.zeros(len(lines.starts))
        if self.typing is not None:
            for begin in range(0, len(scores), TYPING_LINES):
                stop = min(begin + TYPING_LINES, len(scores))
                scores[begin:stop] = typing_features(lines, begin, stop) @ self.typing
        return scores

    def marginals(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Forward-backward: the probability that each line is good."""
        return _forward_backward(scores, first, self.pairs)[0]

    def best_labels(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Viterbi: the most likely labels of each text's lines taken together."""
        steps = _steps(first)
        came = np.zeros((len(scores), 2), np.int8)
        best = np.zeros((len(first) - 1, 2))
        for t, at in enumerate(steps):
            n = len(at)
            if t:
                through = best[:n, :, None] + self.pairs
                came[at] = through.argmax(1)
                best[:n] = through.max(1)
            best[:n, 1] += scores[at]
        labels = np.zeros(len(scores), np.int8)
        state = best.argmax(1)
        for t in range(len(steps) - 1, -1, -1):
            at = steps[t]
            labels[at] = state[: len(at)]
            if t:
                state[: len(at)] = came[at, state[: len(at)]]
        return labels


def _steps(first: np.ndarray) -> list[np.ndarray]:
    """Positions of the first lines of all texts, of the second lines, ...; longest texts first."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    return [begin[:n] + t for t, n in enumerate(alive)]


def _forward_backward(scores: np.ndarray, first: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of label 1, and the expected number of each pair of neighbouring labels."""
    steps = _steps(first)
    emit = np.exp(np.stack([np.minimum(0, -scores), np.minimum(0, scores)], 1))
    move = np.exp(pairs - pairs.max())
    ahead = np.ones((len(scores), 2))
    for t, at in enumerate(steps):
        value = emit[at] * (ahead[steps[t - 1][: len(at)]] @ move) if t else emit[at]
        ahead[at] = value / value.sum(1, keepdims=True)
    back = np.ones((len(scores), 2))
    expected = np.zeros((2, 2))
    for t in range(len(steps) - 1, 0, -1):
        at = steps[t]
        before = steps[t - 1][: len(at)]
        onward = emit[at] * back[at]
        both = ahead[before][:, :, None] * move * onward[:, None, :]
        expected += (both / both.sum((1, 2), keepdims=True)).sum(0)
        value = onward @ move.T
        back[before] = value / value.sum(1, keepdims=True)
    joint = ahead * back
    return joint[:, 1] / joint.sum(1), expected


def fit(
    features: np.ndarray,
    first: np.ndarray,
    good: np.ndarray,
    steps: int = FIT_STEPS,
    decay: float = DECAY,
    typing: np.ndarray | None = None,
) -> LineCrf:
    """Maximum likelihood by Adam steps; ``good`` marks whole texts, and so each of their lines."""
    inputs = with_neighbours(features, first)
    width = inputs.shape[1]
    if typing is not None:
        inputs = np.hstack([inputs, typing])
    lengths = np.diff(first)
    lines_good = np.repeat(good.astype(float), lengths)
    # Long texts become runs: every FIT_RUN-th line of a text begins one.
    offset = np.arange(first[-1]) - np.repeat(first[:-1], lengths)
    runs = np.append(np.flatnonzero(offset % FIT_RUN == 0), first[-1])
    inside = np.ones(len(lines_good), bool)
    inside[runs[:-1]] = False
    follows = np.flatnonzero(inside)
    seen = np.zeros((2, 2))
    np.add.at(seen, (lines_good[follows - 1].astype(int), lines_good[follows].astype(int)), 1)
    model = LineCrf(np.zeros(inputs.shape[1]), np.zeros((2, 2)))
    values = np.zeros(inputs.shape[1] + 4)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        model.weights, model.pairs = values[:-4], values[-4:].reshape(2, 2)
        likely, expected = _forward_backward(inputs @ model.weights, runs, model.pairs)
        slope = np.concatenate([inputs.T @ (lines_good - likely), (seen - expected).ravel()]) / len(runs) - decay * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return LineCrf(values[:width], values[-4:].reshape(2, 2), None if typing is None else values[width:-4])


def held_out(id_column: Column) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(id_column.cast("string").cast("binary")) % FOLDS == 0


def _features(typing: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            lines = measure_lines(column_array(batch))
            rows = []
            for a, b in zip(lines.first[:-1], lines.first[1:]):
                parts = [lines.features[a:b]] + ([typing_features(lines, a, b)] if typing else [])
                rows.append(np.hstack(parts).astype(np.float32).tobytes())
            yield pa.record_batch([batch.column("good"), pa.array(rows, pa.binary())], ["good", "features"])

    return run


def fit_from_labels(
    documents: DataFrame, labels: DataFrame, texts: int = FIT_TEXTS, typing: bool = False, decay: float = DECAY
) -> LineCrf:
    """A model learnt from texts rated 1 or 0 in ``labels`` (doc_id, quality) outside the held-out fifth.

    At most ``texts`` of them are used. With ``typing`` the model also weighs how
    lines are typed. Without any rated text every line counts as good.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select(F.col("doc_id").alias("id"), F.col("quality").alias("good"))
        .orderBy(F.xxhash64("id"), "id", "good")
        .limit(texts)
    )
    rated = documents.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen), "id")
    table = rated.select("good", "text").mapInArrow(_features(typing), "good int, features binary").toArrow()
    width = measure_lines(pa.array([""])).features.shape[1]
    if not table.num_rows:
        return LineCrf(np.append(np.zeros(3 * width), 5.0), np.zeros((2, 2)))
    columns = width + (TYPING_WIDTH if typing else 0)
    parts = [np.frombuffer(x, np.float32).reshape(-1, columns) for x in table.column("features").to_pylist()]
    first = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    lines = np.concatenate(parts).astype(float)
    good = table.column("good").to_numpy()
    return fit(lines[:, :width], first, good, decay=decay, typing=lines[:, width:] if typing else None)
