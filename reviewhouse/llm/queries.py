"""The operators applied to a folder of tables, each as a function of (spark, folder).

``folder`` holds ``documents`` (doc_id, text, source) and ``labels`` (doc_id,
quality) as Parquet. Tokenizer files come from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm import (
    byte_bpe,
    line_dedup,
    packing,
    phrases,
    quality_classifier,
    quality_rules,
    shingle_join,
    simhash,
    token_counts,
    token_files,
)
from reviewhouse.llm.line_crf import held_out
from reviewhouse.session import checkpoint_root, cut_lineage

# One document in so many is a query of the search over all documents.
QUERY_EVERY = 20


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(column: str) -> Column:
    return F.sha2(F.col(column).cast("binary"), 256)


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and list where each document lies in them, with a checksum."""
    path = f"{checkpoint_root(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(_documents(spark, folder), path, _tokenizer("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality and say which would be kept."""
    texts = _documents(spark, folder).select("doc_id", "text")
    scored = quality_classifier.score_quality(texts, _labels(spark, folder))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= quality_classifier.KEEP_SCORE).cast("int").alias("predicted"),
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and the verdict of the quality rules."""
    texts = _documents(spark, folder).select("doc_id", "text")
    judged = quality_rules.judge_documents(texts, _labels(spark, folder))
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept", "content_share")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into training sequences that hold no two near copies."""
    texts = _documents(spark, folder).select("doc_id", "source", "text", packing.text_length().alias("length"))
    # Without case, so that texts alike but for case are always near copies.
    groups = shingle_join.near_duplicate_groups(texts, fold=F.lower).where(F.col("group").isNotNull()).select("id", "text_key", "group").distinct()
    rows = texts.select("doc_id", "source", "length", F.xxhash64("text").alias("key"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("text_key"))
    clustered = rows.join(groups, same, "left").select("doc_id", "source", "length", F.coalesce("group", "key").alias("cluster"))
    return packing.pack_documents(cut_lineage(clustered, "clusters"), F.col("length"), F.col("cluster"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, with digests of both results."""
    coded = byte_bpe.encode_and_decode(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"))
    return coded.select(
        "doc_id", "n_tokens", _sha256("ids").alias("ids_sha256"), _sha256("decoded").alias("decoded_sha256")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that several documents share, with a digest of what each document keeps."""
    kept = line_dedup.dedup_lines(_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.count_section_tokens(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents."""
    return shingle_join.near_duplicates(_documents(spark, folder))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints differ in few bits."""
    grouped = simhash.fingerprint_groups(_documents(spark, folder))
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language."""
    return phrases.collocations(_documents(spark, folder))
