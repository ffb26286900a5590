"""Decide which documents to keep from counts and from which lines are content.

A conditional random field labels each line content or boilerplate, the whole
sequence at once (Viterbi); documents with too small a share of content go, and
so do very short ones and those that mostly repeat themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewhouse.llm.line_crf import LineCrf, fit_from_labels
from reviewhouse.llm.line_features import SYMBOLS, measure_lines
from reviewhouse.llm.words import column_array, text_slices

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _verdicts(model: LineCrf):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            lines = measure_lines(column_array(batch))
            words, data = lines.words, lines.words.data[: lines.words.size]
            content = model.best_labels(model.good_scores(lines.features, lines.first), lines.first)
            length = np.where(lines.n_words > 0, lines.ends - lines.starts, 0)
            share = lines.per_text(length * content) / np.maximum(lines.per_text(length), 1)

            def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
                totals = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
                return totals[bounds[1:]] - totals[bounds[:-1]]

            # Every byte but UTF-8's continuation bytes begins a character.
            begins = (data & 0xC0) != 0x80
            gaps = (data == 32) | ((data >= 9) & (data <= 13))
            counts = [
                np.diff(words.first),
                per_text(begins & ~gaps, words.bounds),
                per_text(_SYMBOL[data], words.bounds),
                lines.per_text(lines.repeats_earlier.astype(np.int64)),
                per_text(lines.in_repeated_window, words.first),
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(c.astype(np.int64)) for c in counts), pa.array(share.astype(float))],
                ["row", *COUNTS, "content_share"],
            )

    return run


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with their counts, ``content_share``, ``base_failed`` and ``kept``.

    ``base_failed`` marks fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEAT_PERCENT`` % of the words inside eight-word runs that the text
    repeats. The line model is learnt from ``labels`` (doc_id, quality) outside
    the held-out fifth. NULL and empty texts have no words and fail. Earlier
    columns of the added names are replaced.
    """
    model = fit_from_labels(documents, labels)
    added = (*COUNTS, "content_share", "base_failed", "kept")
    columns = [c for c in documents.columns if c.lower() not in added]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col("text"))
    schema = T.StructType([rows.schema["row"], *[T.StructField(c, T.LongType()) for c in COUNTS], T.StructField("content_share", T.DoubleType())])
    judged = rows.mapInArrow(_verdicts(model), schema)
    failed = (F.col("n_words") < MIN_WORDS) | (F.lit(100) * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return judged.select(
        *[F.col("row").getField(c).alias(c) for c in columns],
        *COUNTS,
        "content_share",
        failed.alias("base_failed"),
        (~failed & (F.col("content_share") >= MIN_CONTENT_SHARE)).alias("kept"),
    )
