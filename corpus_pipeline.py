"""Clean a corpus and pack it into training sequences.

Each stage works on the documents that the one before kept; their tables are
written and read again in between, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm.line_dedup import dedup_lines
from reviewhouse.llm.packing import pack_documents
from reviewhouse.llm.quality_classifier import KEEP_SCORE, score_quality
from reviewhouse.llm.quality_rules import judge_documents
from reviewhouse.llm.shingle_join import near_duplicate_groups
from reviewhouse.llm.words import GAPS
from reviewhouse.session import checkpoint_root


# Columns that the stages read; all others only pass through.
USED = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _passing_others(stage: Stage) -> Stage:
    """A filtering stage that sees other columns under neutral names, so none of theirs can clash with its own."""

    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        neutral = [c if c in USED else f"passing_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*neutral), sf_dir).toDF(*docs.columns)

    return run


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


@_passing_others
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge_documents(docs, _labels(spark, sf_dir)).where("kept").select(*docs.columns)


@_passing_others
def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose lines are mostly bad.

    The model learns from the whole corpus: ``docs`` has hardly any bad ones left.
    """
    scored = score_quality(docs, _labels(spark, sf_dir), _documents(spark, sf_dir))
    return scored.where(F.col("score") >= KEEP_SCORE).select(*docs.columns)


@_passing_others
def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents of which nothing is left."""
    kept = dedup_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return kept.where((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(GAPS)) != "")).select(*docs.columns)


@_passing_others
def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat an id and its text are one document, different texts under
    one id are several. A document without an id stays only where no similar one
    has an id, and of its copies one stays.
    """
    groups = near_duplicate_groups(docs)
    leads = F.col("group").isNull() | (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_key") == F.col("first.text_key")))
    first = groups.where(leads).select(F.col("id").alias("first_id"), F.col("text_key").alias("first_key")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.xxhash64("text") == F.col("first_key"))
    return docs.join(first, same, "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document goes in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicate_removal),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packing."""
    docs = _documents(spark, sf_dir)
    root = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
