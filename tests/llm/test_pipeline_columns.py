"""Pipeline stages on documents with other columns, and on copies without an id."""

from __future__ import annotations

import os

import pytest
from conftest import sample
from pyspark.sql import functions as F

import corpus_pipeline
from reviewhouse.llm import quality_classifier, quality_rules

ODD_NAMES = ["my col", "Score", "kept", "N_Dropped", "first_id", "a.b", "row"]


@pytest.fixture(scope="module")
def documents(spark):
    docs = spark.read.parquet(os.path.join(sample("sf0.001"), "documents.parquet"))
    return docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in ODD_NAMES})


def test_other_columns_pass_through_every_stage_unchanged(spark, documents):
    folder, docs = sample("sf0.001"), documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == documents.columns
    rows = docs.collect()
    assert rows
    assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in ODD_NAMES)


def test_quality_operators_accept_any_column_name(spark, documents):
    labels = spark.read.parquet(os.path.join(sample("sf0.001"), "labels.parquet"))
    scored = quality_classifier.score_quality(documents, labels)
    assert [c for c in scored.columns if c.lower() == "score"] == ["score"] and "my col" in scored.columns
    judged = quality_rules.judge_documents(documents.withColumnRenamed("kept", "Kept"), labels)
    assert [c for c in judged.columns if c.lower() == "kept"] == ["kept"]
    assert scored.count() == judged.count() == documents.count()


def test_one_of_several_copies_without_an_id_stays(spark):
    """Made-up texts: copies that all lack an id, and copies of which one has an id."""
    lone, named = (" ".join(f"{w}{i}" for i in range(30)) for w in "ab")
    rows = [(None, lone)] * 3 + [(None, named), (4, named), (None, named), (None, None), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.near_duplicate_removal(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(0, lone), (4, named), (0, ""), (5, ""), (6, "")])
