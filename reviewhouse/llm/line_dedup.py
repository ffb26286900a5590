"""Remove lines that many documents repeat, keeping each in one document.

Lines are exploded with their positions, normalised and hashed; an aggregation
counts in how many documents each hash occurs; lines over the threshold go from
all documents but the one with the smallest id; and the rest are put together
again by position. Only hashes, ids and positions take part in the counting, and
counts are partly summed before the shuffle, so a line found everywhere costs
no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.words import GAPS
from reviewhouse.operators.keys import splittable
from reviewhouse.session import cut_lineage

MIN_CHARS = 10
MIN_DOCUMENTS = 2
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_lines(text: Column) -> Column:
    """The lines of a text as an array; NULL and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(GAPS)), _UPPER, _UPPER.lower())


def dedup_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """``documents`` with shared lines dropped from the text, plus ``n_lines`` and ``n_dropped``.

    A line is shared when its key has at least ``min_chars`` characters and at
    least ``min_documents`` documents hold it. It stays, repeats included, in
    the document with the smallest id. Rows that repeat an id are one document
    for the count. Rows without an id lose shared lines that a document with an
    id holds, and are never the one that keeps them. All other columns pass
    through unchanged, but for earlier counts of the same names; NULL texts
    become empty.
    """
    columns = documents.columns
    row = F.struct(F.col(id_column).alias("id"), F.xxhash64(F.col(text_column)).alias("text"))
    lines = (
        documents.select(row.alias("_row"), F.posexplode(text_lines(F.col(text_column))).alias("_at", "_line"))
        .select("_row", "_at", line_key(F.col("_line")).alias("_key"))
        .where(F.char_length("_key") >= min_chars)
        # Two differently seeded 64-bit hashes: no chance meeting in any corpus.
        .select("_row", "_at", F.xxhash64("_key").alias("_h1"), F.xxhash64(F.lit(1), "_key").alias("_h2"))
    )
    lines = cut_lineage(lines, "line-hashes")
    holders = F.min("_row.id").alias("_first")
    if min_documents == 2:
        shared = lines.groupBy("_h1", "_h2").agg(
            holders, ((F.max("_row.id") > F.min("_row.id")) | F.bool_or(F.col("_row.id").isNull())).alias("_shared")
        )
    else:
        per_document = lines.groupBy("_h1", "_h2", "_row.id").agg(F.min("_row").alias("_row"))
        shared = per_document.groupBy("_h1", "_h2").agg(
            holders, (F.count(F.lit(1)) >= min_documents).alias("_shared")
        )
    dropped = (
        lines.join(splittable(shared.where("_shared and _first is not null").drop("_shared"), "_h1"), ["_h1", "_h2"])
        .where(F.col("_row.id").isNull() | (F.col("_row.id") > F.col("_first")))
        .groupBy("_row")
        .agg(F.collect_set("_at").alias("_gone"))
        .select(F.col("_row.id").alias("_id"), F.col("_row.text").alias("_text"), "_gone")
    )
    # The rows travel as one struct, so no column name of theirs can clash.
    whole = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"))
    body = F.col("row").getField(text_column)
    before = (
        whole.join(
            dropped,
            F.col("row").getField(id_column).eqNullSafe(F.col("_id")) & (F.xxhash64(body) == F.col("_text")),
            "left",
        )
        .withColumn("lines", text_lines(body))
    )
    gone = F.coalesce("_gone", F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone)
    text = F.when(F.col("_gone").isNull(), F.coalesce(body, F.lit(""))).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    )
    return before.select(
        *[
            text.alias(c) if c == text_column else F.col("row").getField(c).alias(c)
            for c in columns
            if c not in ("n_lines", "n_dropped")
        ],
        F.size("lines").cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_dropped"),
    )
