"""Score documents from 0 to 1 by how likely their lines are good."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewhouse.llm.line_crf import LineCrf, fit_from_labels
from reviewhouse.llm.line_features import measure_lines
from reviewhouse.llm.words import column_array, text_slices

# Documents scoring at least this much are kept.
KEEP_SCORE = 0.3
# The many typing features need larger weights than the quality rules' few shares.
DECAY = 1e-4


def _scores(model: LineCrf):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            lines = measure_lines(column_array(batch))
            line_scores = model.good_scores(lines.features, lines.first) + model.typing_scores(lines)
            likely = model.marginals(line_scores, lines.first)
            length = lines.ends - lines.starts + 1
            score = np.clip(lines.per_text(likely * length) / np.maximum(lines.per_text(length), 1), 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(score)], ["row", "score"])

    return run


def score_quality(documents: DataFrame, labels: DataFrame, training: DataFrame | None = None) -> DataFrame:
    """``documents`` with a ``score``: the share of the text, by length, expected to lie in good lines.

    The model labels each line from its own features, those of its neighbours
    and the way it is typed, so it also finds bad texts that the quality rules
    let through. It is learnt from the rated ones of ``training`` (doc_id, text;
    by default ``documents``) outside the held-out fifth. Give the whole corpus
    where ``documents`` has lost its bad ones already. Only the text counts.
    NULL and empty texts are one empty line and get that line's score. Repeated
    rows each get their score. An earlier column named ``score`` is replaced.
    """
    model = fit_from_labels(documents if training is None else training, labels, typing=True, decay=DECAY)
    columns = [c for c in documents.columns if c.lower() != "score"]
    row = F.struct(*[F.col(f"`{c}`") for c in columns])
    rows = documents.select(row.alias("row"), F.col("text"))
    scored = rows.mapInArrow(_scores(model), T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())]))
    return scored.select(*[F.col("row").getField(c).alias(c) for c in columns], "score")
