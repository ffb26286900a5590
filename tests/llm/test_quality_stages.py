"""The quality classifier finds bad documents that the quality rules before it let through."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from conftest import sample
from pyspark.sql import functions as F

import corpus_pipeline
from reviewhouse.llm.line_crf import held_out
from reviewhouse.llm.line_features import TYPING_WIDTH, measure_lines, typing_features


def test_classifier_drops_bad_documents_that_pass_the_rules(spark):
    folder = sample("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    passed = corpus_pipeline.quality_rules(spark, docs, folder).select("doc_id", "text").cache()
    kept = corpus_pipeline.quality_classifier(spark, passed, folder).select("doc_id", F.lit(True).alias("kept"))
    rated = spark.read.parquet(f"{folder}/labels.parquet").where(held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    counts = passed.join(rated, "doc_id").join(kept, "doc_id", "left").groupBy("quality").agg(F.count("*").alias("n"), F.count("kept").alias("kept"))
    found = {r.quality: (r.n, r.kept) for r in counts.collect()}
    bad, bad_kept = found[0]
    good, good_kept = found[1]
    assert bad and bad_kept <= bad / 2
    assert good - good_kept < good / 100


def test_typing_is_measured_line_by_line():
    # Made-up texts: empty, blank lines, symbols, other scripts.
    texts = ["", "aa b\n\n##x", None, "é1", "\n", "Zz!!"]
    lines = measure_lines(pa.array(texts))
    got = typing_features(lines, 0, len(lines.starts))
    split = [line for text in texts for line in (text or "").split("\n")]
    assert got.shape == (len(split), TYPING_WIDTH)
    for line, row in zip(split, got**2):
        raw = line.encode()
        assert np.isclose(row[:-1].sum() * max(len(raw), 1), max(len(raw) - 1, 0))
        assert np.isclose(row[-1] * max(len(raw), 1), sum(a == b for a, b in zip(raw, raw[1:])))
    assert np.array_equal(typing_features(lines, 2, 5), got[2:5])
