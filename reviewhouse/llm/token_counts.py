"""Count the tokens of each section of a document.

A document is encoded once, as a whole, so the counts add up to what a model
sees. Tokens and sections are then joined as intervals over the text's bytes. A
token that crosses from one section into another counts where it begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.byte_bpe import encoder
from reviewhouse.llm.words import column_array, text_slices

SECTIONS = "array<struct<start: long, end: long>>"


def _line_sections(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, begin and end of every line, its line feed included."""
    feeds = np.flatnonzero(data == 10) + 1
    text_of = np.concatenate([np.arange(len(bounds) - 1), np.searchsorted(bounds, feeds - 1, "right") - 1])
    starts = np.concatenate([bounds[:-1], feeds])
    order = np.lexsort((starts, text_of))
    text_of, starts = text_of[order], starts[order]
    last = np.append(text_of[1:] != text_of[:-1], True) if len(text_of) else np.zeros(0, bool)
    return text_of, starts, np.where(last, bounds[text_of + 1], np.append(starts[1:], 0))


def _counts(definition: str, given: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(definition)
        for batch in text_slices(batches):
            texts = column_array(batch)
            ids, _ = bpe.encode(texts)
            lengths = bpe.token_bytes[ids]
            # The tokens' bytes are the texts' bytes, one after another.
            token_starts = np.cumsum(lengths) - lengths
            token_ends = token_starts + lengths
            data, bounds = bpe.last_words.data[: bpe.last_words.size], bpe.last_words.bounds
            begins = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            first_char = np.searchsorted(begins, bounds)
            if given:
                sections = [(k, s["start"], s["end"]) for k, x in enumerate(batch.column("sections").to_pylist()) for s in x or []]
                text_of, starts, ends = np.array(sections, np.int64).reshape(-1, 3).T
                size = np.diff(first_char)[text_of]
                starts, ends = (begins[first_char[text_of] + np.clip(x, 0, size)] for x in (starts, ends))
            else:
                text_of, starts, ends = _line_sections(data, bounds)
            low, high = np.searchsorted(token_starts, starts), np.searchsorted(token_starts, np.maximum(starts, ends))
            crossing = (high > low) & (token_ends[np.maximum(high - 1, 0)] > ends) if len(ids) else np.zeros(len(low), bool)
            first = np.searchsorted(text_of, text_of)
            columns = [
                np.arange(len(text_of)) - first,
                np.searchsorted(begins, starts) - first_char[text_of],
                np.searchsorted(begins, ends) - first_char[text_of],
                high - low,
                crossing.astype(np.int64),
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text_of)), *(pa.array(c.astype(np.int64)) for c in columns)],
                ["doc_id", "section", "start", "end", "n_tokens", "n_crossing"],
            )

    return run


def count_section_tokens(documents: DataFrame, tokenizer_file: str, sections_column: str | None = None) -> DataFrame:
    """One row per section: ``doc_id``, its number, ``start`` and ``end`` in characters, and its tokens.

    Sections are the lines, each with its line feed, or what ``sections_column``
    holds: an array of (start, end) in characters, which may overlap or leave
    gaps and is cut to the text. ``n_crossing`` is 1 when the section's last
    token reaches beyond it. NULL and empty texts have one empty line and no
    tokens. ``tokenizer_file`` is read on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text")]
    if sections_column:
        columns.append(F.col(sections_column).cast(SECTIONS).alias("sections"))
    return documents.select(*columns).mapInArrow(
        _counts(definition, bool(sections_column)),
        "doc_id long, section long, start long, end long, n_tokens long, n_crossing long",
    )
