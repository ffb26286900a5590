"""Nearest others against all pairs of places, on made-up places all over the globe."""

from __future__ import annotations

import math
import random

import pytest

from reviewhouse.operators import nearest
from reviewhouse.session import cut_lineage

SCHEMA = "grp long, id string, latitude double, longitude double"


def km(a, b) -> float:
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    share = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, share)))


def all_pairs(members):
    best = {}
    for group, own, *place in members:
        for other_group, other, *other_place in members:
            if group == other_group and own != other:
                best[own] = min(best.get(own, (math.inf, "")), (km(place, other_place), other))
    return best


def check(spark, members):
    expected = all_pairs(members)
    got = {r.id: (r.km, r.other_id) for r in nearest.nearest_others(spark.createDataFrame(members, SCHEMA).repartition(3)).collect()}
    assert got.keys() == expected.keys()
    for own, (distance, other) in expected.items():
        assert got[own][0] == pytest.approx(distance, rel=1e-9, abs=1e-7), own
        assert got[own][1] == other, own
    return expected


def test_nearest_others_match_all_pairs_near_poles_and_date_line(spark):
    rng = random.Random(7)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    places += [(rng.choice([-1, 1]) * rng.uniform(89.5, 90), rng.uniform(-180, 180)) for _ in range(30)]
    places += [(rng.uniform(-5, 5), rng.choice([-1, 1]) * rng.uniform(179.9, 180)) for _ in range(30)]
    # A crowded city, and a lone place just outside.
    places += [(48 + rng.gauss(0, 0.01), 2 + rng.gauss(0, 0.01)) for _ in range(80)] + [(48.6, 2.0)]
    members = [(rng.randint(1, 3), f"b{i:03}", *p) for i, p in enumerate(places)]
    members += [(rng.randint(1, 3), f"b{i:03}", *p) for i, p in enumerate(places) if i % 5 == 0]
    expected = check(spark, members)
    assert len(expected) == len(places)


def test_several_places_of_one_business_and_shared_places(spark):
    members = [(1, "a", 10.0, 10.0 + i / 1000) for i in range(12)] + [(1, "b", 50.0, 60.0), (1, "c", 10.0, 12.0)]
    members += [(2, x, 1.0, 1.0) for x in "pqrs"] + [(2, "t", 1.0, 1.1), (2, "q", 1.0, 1.1)]
    # Alone in its group, and alone with all its places.
    members += [(3, "x", 0.0, 0.0), (4, "y", 0.0, 0.0), (4, "y", 0.0, 1.0)]
    expected = check(spark, members + members[:5])
    assert expected["q"] == (0.0, "p") and expected["t"] == (0.0, "q")
    assert "x" not in expected and "y" not in expected


def test_no_members_give_no_rows(spark):
    assert nearest.nearest_others(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_large_group_is_not_compared_as_a_whole(spark):
    """Of the pairs in a group of 3,000 places, the grid join compares a small share."""
    rng = random.Random(1)
    rows = [(1, f"b{i:04}", rng.gauss(40, 3), rng.gauss(-90, 3)) for i in range(3000)]
    members = spark.createDataFrame(rows, SCHEMA)
    places = members.selectExpr("grp", "latitude", "longitude", "id first_id", "cast(null as string) second_id")
    places = places.withColumns(nearest._point()).withColumn("curve", nearest._curve_position())
    compared = nearest._candidates(nearest._first_radius(places), places).count()
    assert 3000 <= compared < 3000 * 60


def test_search_shuffles_numbers_instead_of_ids(spark, monkeypatch):
    stored = {}

    def record(df, label="step"):
        stored[label] = dict(df.dtypes)
        return cut_lineage(df, label)

    monkeypatch.setattr(nearest, "cut_lineage", record)
    members = spark.createDataFrame([(1, "a", 0.0, 0.0), (1, "b", 0.0, 1.0)], "grp long, id string, latitude double, longitude double")
    assert {(r.id, r.other_id) for r in nearest.nearest_others(members).collect()} == {("a", "b"), ("b", "a")}
    assert stored["members"]["id"] == stored["places"]["first_id"] == "bigint"
