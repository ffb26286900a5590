"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reviewhouse.functions import (
    count_pieces,
    damp_by_volume,
    is_valid_review_time,
    non_empty,
    normalize_code,
    normalize_label,
    null_safe_sum,
    parse_bare_date,
    safe_ratio,
    selected_threshold,
    split_list,
    split_trimmed,
)


def _one(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r.out for r in df.select(fn(F.col("v")).alias("out")).collect()]


def test_normalize_code_strips_spaces_only(spark):
    got = _one(spark, [" pa ", "\tde ", None, "ak"], normalize_code)
    assert got == ["PA", "\tDE ", None, "AK"]


def test_normalize_label_unicode_lower_and_whitespace(spark):
    got = _one(spark, ["  Bars\t", " Cafes ", "İstanbul Food", "", "Ice  Cream"], normalize_label)
    assert got == ["bars", "cafes", "i̇stanbul food", "", "ice  cream"]


def test_split_list_keeps_empty_tokens(spark):
    got = _one(spark, ["a, b ,c", "a,", "", None, ",\tx"], split_list)
    assert got == [["a", "b ", "c"], ["a", ""], [""], None, ["", "x"]]


def test_split_trimmed(spark):
    got = _one(spark, [" u1 , u2,", None], split_trimmed)
    assert got == [["u1", "u2", ""], None]


def test_count_pieces(spark):
    got = _one(spark, ["u1, u2, u3", "None", "", None, "a,"], count_pieces)
    assert got == [3, 1, 1, None, 2]


def test_non_empty(spark):
    assert _one(spark, ["2020", "", None], non_empty) == [True, False, False]


def test_parse_bare_date(spark):
    got = _one(spark, ["2021-6-5", "2021-06-15", "2021-02-30", "2021-06-15 08:30:00", "unknown", None], parse_bare_date)
    assert got == [dt.date(2021, 6, 5), dt.date(2021, 6, 15), None, None, None, None]


def test_review_time_validity(spark):
    values = [
        "2021-03-04 10:00:00",
        "2021-3-04 10:00:00",
        "2021-02-30 10:00:00",
        "2021-03-04",
        "2021-03-04T10:00:00",
        "2021-03-04 24:00:00",
        "2021-03-04  10:00:00",
        None,
    ]
    assert _one(spark, values, is_valid_review_time) == [True] + [False] * 7


def test_null_safe_sum(spark):
    df = spark.createDataFrame([(1, None, 3), (None, None, None)], "a long, b long, c long")
    assert [r.s for r in df.select(null_safe_sum(["a", "b", "c"]).alias("s")).collect()] == [4, 0]


def test_ratio_and_damping(spark):
    df = spark.createDataFrame(
        [(1, 2, 500), (0, 2, 2000), (1, 0, None), (2, 4, 1000)], "n long, d long, v long"
    )
    rows = df.select(
        safe_ratio(F.col("n"), F.col("d")).alias("p"),
    ).select("p").collect()
    assert [r.p for r in rows] == [0.5, None, None, 0.5]
    damped = df.select(damp_by_volume(safe_ratio(F.col("n"), F.col("d")), F.col("v")).alias("w")).collect()
    assert [r.w for r in damped] == [0.25, None, None, 0.5]


def test_selected_threshold():
    assert selected_threshold(None) == 4
    assert selected_threshold(3) == 3
    assert selected_threshold([2, 2]) == 2
    assert selected_threshold([2, 5]) == 4
    assert selected_threshold([]) == 4
