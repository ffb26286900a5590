"""Scalar column expressions: codes, labels, lists, dates and ratios."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock format of review and profile times.
REVIEW_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Exact shape of a review time: digits in fixed widths, one space between date and time.
_REVIEW_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# A bare date: four-digit year, one- or two-digit month and day.
_BARE_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# Leading or trailing characters with the Unicode White_Space property.
_OUTER_WHITESPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"
# A list separator: a comma and the ASCII whitespace right after it.
_LIST_SEPARATOR = r",[ \t\n\x0B\f\r]*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(_col(c))


def normalize_code(c: Column | str) -> Column:
    """State code as matched against the lookup: upper-cased, then stripped of spaces."""
    return F.trim(F.upper(_col(c)))


def normalize_label(c: Column | str) -> Column:
    """Category label: Unicode lower case, outer Unicode whitespace removed."""
    return F.regexp_replace(F.lower(_col(c)), _OUTER_WHITESPACE, "")


def split_list(c: Column | str) -> Column:
    """Split comma-joined text at each comma plus the ASCII whitespace after it.

    Empty tokens and a trailing empty token are kept; '' gives [''] and NULL stays NULL.
    """
    return F.split(_col(c), _LIST_SEPARATOR, -1)


def split_trimmed(c: Column | str) -> Column:
    """Split at every comma and strip U+0020 spaces from each piece."""
    return F.transform(F.split(_col(c), ",", -1), lambda piece: F.trim(piece))


def count_pieces(c: Column | str, separator: str = ",") -> Column:
    """Number of pieces a text splits into at ``separator``; NULL stays NULL, '' is 1.

    Counted from lengths instead of building the array, which matters for friend
    lists holding thousands of ids.
    """
    col = _col(c)
    removed = F.length(F.replace(col, F.lit(separator), F.lit("")))
    return ((F.length(col) - removed) / len(separator) + 1).cast("long")


def null_safe_sum(columns: Iterable[Column | str]) -> Column:
    """Sum of columns with NULL counted as 0."""
    total = F.lit(0).cast("long")
    for c in columns:
        total = total + F.coalesce(_col(c).cast("long"), F.lit(0).cast("long"))
    return total


def non_empty(c: Column | str) -> Column:
    """True when the text is neither NULL nor ''; never NULL."""
    return F.coalesce(_col(c), F.lit("")) != F.lit("")


def parse_bare_date(c: Column | str) -> Column:
    """Date from 'yyyy-M-d' text naming a real date; anything else, times included, is NULL."""
    col = _col(c)
    return F.when(col.rlike(_BARE_DATE_SHAPE), F.try_to_date(col, "yyyy-M-d"))


def is_valid_review_time(c: Column | str) -> Column:
    """True when the text is exactly 'yyyy-MM-dd HH:mm:ss' naming a real date and time."""
    col = _col(c)
    return F.coalesce(
        col.rlike(_REVIEW_TIME_SHAPE)
        & F.try_to_timestamp(col, F.lit(REVIEW_TIME_FORMAT)).isNotNull(),
        F.lit(False),
    )


def parse_review_time(c: Column | str) -> Column:
    """Wall-clock timestamp (no time zone) of a valid review time; NULL otherwise."""
    col = _col(c)
    return F.when(is_valid_review_time(col), F.to_timestamp_ntz(col, F.lit(REVIEW_TIME_FORMAT)))


def require_review_time(c: Column | str, what: str = "review date") -> Column:
    """Like :func:`parse_review_time`, but a malformed value fails the query."""
    col = _col(c)
    return F.when(
        is_valid_review_time(col), F.to_timestamp_ntz(col, F.lit(REVIEW_TIME_FORMAT))
    ).otherwise(
        F.raise_error(
            F.concat(
                F.lit(f"malformed {what}, expected {REVIEW_TIME_FORMAT}: "),
                F.coalesce(col, F.lit("NULL")),
            )
        )
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when either is 0 or NULL (a blank, not 0 or infinity)."""
    return F.try_divide(
        F.nullif(numerator.cast("double"), F.lit(0.0)),
        F.nullif(denominator.cast("double"), F.lit(0.0)),
    )


def damp_by_volume(score: Column, volume: Column, floor: float = 1000.0) -> Column:
    """Score as is when volume reaches ``floor``, scaled by volume / floor below it.

    NULL when either input is NULL.
    """
    return (
        F.when(score.isNull() | volume.isNull(), F.lit(None).cast("double"))
        .when(volume >= F.lit(floor), score)
        .otherwise(score * (volume.cast("double") / F.lit(float(floor))))
    )


def selected_threshold(selection: int | Iterable[int] | None, default: int = 4) -> int:
    """The one selected threshold; the default when none or several distinct ones are chosen."""
    if selection is None:
        return default
    if isinstance(selection, int):
        return selection
    chosen = set(selection)
    return next(iter(chosen)) if len(chosen) == 1 else default
