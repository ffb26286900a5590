"""Hard negatives against a search of all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewhouse.llm import hard_negatives as mining

SCHEMA = "vec_id long, label string, embedding array<double>, score string"


def all_rows(rows, anchors, positives=5, negatives=5, percent=80):
    """The same result from sorting all rows for each anchor."""
    usable = {}
    for key, label, vector, _ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        if None in (key, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[key] = (label, [math.floor(256 * x) for x in vector])
    found = []
    for anchor in anchors:
        if anchor not in usable:
            continue
        label, vector = usable[anchor]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), k, l) for k, (l, v) in usable.items() if k != anchor)
        for near, positive, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [s for s in scored if s[2] != label and percent * -near <= 100 * -s[0] <= 100 * -near][:negatives]
            found += [(anchor, positive, rank, s[1], -near, -s[0]) for rank, s in enumerate(hard, 1)]
    return sorted(found)


def mined(spark, rows, **options):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(tuple(r) for r in mining.hard_negatives(frame, F.col("vec_id") % 10 == 0, **options).collect())


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors of very different lengths, copies, opposites, and rows that take no part."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(4)]
    made = []
    for key in range(240):
        centre = centres[key % 4]
        size = 2.0 ** rng.randint(-4, 4)
        made.append((key, "abc"[key % 3], [size * (x + rng.gauss(0, 0.3)) for x in centre], "other"))
    made += [(key, "a", made[0][2], None) for key in range(240, 260)]
    made += [(260, "b", [0.0] * 12, None), (270, "b", [-x for x in made[0][2]], None), (280, "b", made[1][2][:5], None)]
    made += [(290, None, [1.0] * 12, None), (300, "a", None, None), (310, "a", [1.0, None], None), (None, "a", [1.0], None)]
    return made + [(320, "a", [float("nan")] * 12, None), (330, "a", [float("inf")] + [0.0] * 11, None), (340, "c", [], None)]


def test_hard_negatives_match_a_search_of_all_rows(spark, rows, monkeypatch):
    expected = all_rows(rows, range(0, 350, 10))
    assert len(expected) > 200
    assert mined(spark, rows) == expected
    # Many small chunks and blocks give the same rows.
    monkeypatch.setattr(mining, "CHUNK_ROWS", 7)
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", 5)
    assert mined(spark, rows) == expected
    assert mined(spark, rows, positives=2, negatives=1, min_percent=95) == all_rows(rows, range(0, 350, 10), 2, 1, 95)


def test_repeated_rows_count_once(spark, rows):
    assert mined(spark, rows + rows[:50]) == mined(spark, rows)


def test_large_components_stay_exact(spark):
    rows = [(k, "ab"[k % 2], [3e6 + k, 1e6 - 7 * k, 0.5], None) for k in range(40)]
    assert mined(spark, rows) == all_rows(rows, range(0, 40, 10))


def test_tables_without_pairs_give_no_rows(spark, rows):
    assert mined(spark, []) == []
    assert mined(spark, rows[:1]) == []
    assert mined(spark, [(k, "a", [1.0], None) for k in range(30)]) == []


def test_coordinate_ranges_rule_out_rows_but_no_result():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 16))
    # One level of length, as in a chunk.
    vectors = np.floor(1000 * vectors / np.linalg.norm(vectors, axis=1)[:, None])
    query = vectors[0] + rng.normal(size=16).round()
    lengths = np.linalg.norm(vectors, axis=1)
    lists = mining.CoordinateLists(np.arange(2000), np.zeros(2000), lengths, [v.astype("<i4").tobytes() for v in vectors])
    left = []
    for share in (0.5, 0.8, 0.95):
        need = int(share * (lists.vectors[0] @ query))
        near = lists.within_reach(query, float(np.linalg.norm(query)), need)
        assert set(np.flatnonzero(lists.vectors @ query >= need)) <= set(near.tolist())
        left.append(len(near))
    assert left[0] > left[1] > left[2]
    assert left[1] < 1000 and left[2] < 100
