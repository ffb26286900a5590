"""Fingerprint groups against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reviewhouse.llm import simhash


def plain_fingerprint(text: str | None, width: int = 3) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42) for i in range(max(1, len(words) - width + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, empty, blank, very long and of few words."""
    rng = random.Random(2)
    words = [f"{w}é{i}" for i, w in enumerate("one TWO three Four five".split() * 40)]
    made = [" ".join(rng.choices(words, k=rng.randint(60, 400))) for _ in range(30)]
    for text in made[:12]:
        for k in range(3):
            changed = text.split()
            changed[rng.randrange(len(changed))] = f"new{k}"
            made.append(" \n".join(changed))
    return made + made[:3] + [None, "", " \t\n", "One", "one two", "ONE  two\r\nthree", "word " * 70000, " ".join(words * 400)]


def test_fingerprint_groups_match_all_pairs(spark, texts):
    prints = [plain_fingerprint(t) for t in texts]
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint long")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.fingerprint_groups(rows.repartition(4)).collect()}
    assert got == {i: (p, label[i]) for i, p in enumerate(prints)}
    assert len(set(label)) < len(set(prints))


def test_all_close_fingerprints_meet_at_an_anchor(spark):
    """Made-up fingerprints around a few centres, with up to six bits flipped."""
    rng = random.Random(4)
    values = {0, 2**64 - 1, 2**63, 2**31, 2**32}
    for centre in [0, *(rng.getrandbits(64) for _ in range(5))]:
        for flips in range(7):
            for _ in range(12):
                values.add(centre ^ sum(1 << bit for bit in rng.sample(range(64), flips)))
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    close = {(min(a, b), max(a, b)) for a, b in itertools.combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= 3}
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    assert {tuple(r) for r in simhash.linked_fingerprints(frame).collect()} == close
    assert len(close) > 100


def test_anchors_are_within_two_bits_and_the_home_within_one():
    halves = np.random.default_rng(1).integers(0, 2**32, 500, np.uint64)
    home, near = simhash.anchors(halves)
    assert int(np.bitwise_count(home ^ halves).max()) == 1
    assert int(np.bitwise_count(near ^ halves[:, None]).max()) == 2


def test_rows_without_id_repeated_rows_and_empty_tables(spark, texts):
    rows = [(7, texts[0]), (None, texts[0]), (5, texts[0]), (5, texts[0]), (None, "alone here"), (9, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = simhash.fingerprint_groups(frame)
    assert sorted(((r.doc_id or 0), r.component_id or 0) for r in found.collect()) == [(0, 0), (0, 5), (5, 5), (5, 5), (7, 5), (9, 9)]
    assert simhash.fingerprint_groups(frame.where(F.lit(False))).count() == 0


def test_visits_are_never_broadcast(spark):
    found = spark.range(1000).select(F.xxhash64("id").alias("fingerprint"))
    plan = simhash.linked_fingerprints(found)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
