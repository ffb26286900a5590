"""Friend-graph jobs against brute-force answers: union-find and a dense linear solve."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import sample

from reviewhouse import schemas
from reviewhouse.operators import components, graph
from reviewhouse.session import cut_lineage
from reviewhouse.sources import read_input


def _profiles(spark, pairs):
    rows = []
    for user_id, friends in pairs:
        rec = {"user_id": user_id, "friends": friends}
        rows.append(tuple(rec.get(n) for n in schemas.RAW_USER.fieldNames()))
    return spark.createDataFrame(rows, schemas.RAW_USER)


def _brute_force(pairs):
    nodes = sorted({u for u, _ in pairs if u is not None})
    index = {u: i for i, u in enumerate(nodes)}
    edges = set()
    for u, friends in pairs:
        if u is None or friends is None:
            continue
        for piece in friends.split(","):
            v = piece.strip(" ")
            if v in ("", "None") or v not in index or v == u:
                continue
            edges.add((u, v))
    parent = list(range(len(nodes)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(index[u]), find(index[v])
        parent[max(a, b)] = min(a, b)
    groups: dict[int, list[str]] = {}
    for u in nodes:
        groups.setdefault(find(index[u]), []).append(u)
    components = {u: (min(g), len(g)) for g in groups.values() for u in g}

    n = len(nodes)
    out = np.zeros(n)
    for u, _ in edges:
        out[index[u]] += 1
    m = np.zeros((n, n))
    for u, v in edges:
        m[index[v], index[u]] += 1.0 / out[index[u]]
    dangling = (out == 0).astype(float)
    a = np.eye(n) - 0.85 * (m + np.outer(np.ones(n), dangling) / n)
    ranks = np.linalg.solve(a, np.full(n, 0.15 / n))
    return components, {u: ranks[index[u]] for u in nodes}


# Made-up reviewer ids and friend lists with the awkward cases of real exports:
# self-listing, 'None', unknown ids, repeated ids, trailing separators, a
# duplicated profile and a null id.
ODD_PROFILES = [
    ("a", "b, c, a, zz"),
    ("b", "a, "),
    ("c", "None"),
    ("d", "e,e, e"),
    ("e", None),
    ("f", ""),
    ("g", "h"),
    ("g", "i"),
    ("h", "None"),
    ("i", "g, unknown"),
    (None, "a, d"),
    ("j", "a"),
]


def test_components_and_ranks_on_odd_rows(spark):
    df = _profiles(spark, ODD_PROFILES)
    components, ranks = _brute_force(ODD_PROFILES)
    got = {r.user_id: (r.component_id, r.component_size) for r in graph.connected_components(df).collect()}
    assert got == components
    got_ranks = {r.user_id: r.rank for r in graph.influence_rank(df).collect()}
    assert set(got_ranks) == set(ranks)
    for user, exact in ranks.items():
        assert got_ranks[user] == pytest.approx(exact, rel=1e-3)
    assert sum(got_ranks.values()) == pytest.approx(1.0, rel=1e-9)


def test_graph_jobs_on_a_sample_folder(spark):
    df = read_input(spark, sample("sf0.001") + "/reviewer_profiles.parquet", schemas.RAW_USER)
    pairs = [(r.user_id, r.friends) for r in df.select("user_id", "friends").collect()]
    components, ranks = _brute_force(pairs)
    got = {r.user_id: (r.component_id, r.component_size) for r in graph.connected_components(df).collect()}
    assert got == components
    got_ranks = {r.user_id: r.rank for r in graph.influence_rank(df).collect()}
    worst = max(abs(got_ranks[u] - ranks[u]) / ranks[u] for u in ranks)
    assert worst < 1e-3


def test_rank_rounds_shuffle_numbers_instead_of_ids(spark, monkeypatch):
    stored = {}

    def record(df, label="step"):
        stored[label] = dict(df.dtypes)
        return cut_lineage(df, label)

    monkeypatch.setattr(graph, "cut_lineage", record)
    profiles = spark.createDataFrame([("a", "b"), ("b", "a")], "user_id string, friends string")
    assert {r.user_id: round(r["rank"], 6) for r in graph.influence_rank(profiles).collect()} == {"a": 0.5, "b": 0.5}
    assert stored["rank-edges"] == {"src": "bigint", "dst": "bigint"}
    assert stored["rank-round"]["id"] == "bigint"


def test_stars_settle_without_another_round(spark, monkeypatch):
    stored, cut = [], components.cut_lineage
    monkeypatch.setattr(components, "cut_lineage", lambda df, label: stored.append(label) or cut(df, label))
    edges = spark.createDataFrame([(5, 1), (1, 7), (9, 1), (8, 3), (5, 1)], "src long, dst long")
    labels = {r.id: r.label for r in components.component_labels(edges).collect()}
    assert labels == {1: 1, 5: 1, 7: 1, 9: 1, 3: 3, 8: 3}
    assert len(stored) == 1
