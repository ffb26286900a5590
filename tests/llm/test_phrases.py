"""Collocations against counts of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from reviewhouse.llm import phrases


def counted_in_full(rows, min_count: int, best: int, percent: int = 80):
    found, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            found[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = []
    for lang, count in found.items():
        candidates = [p for p, a in count.items() if len(p) > 1 and a >= min_count]
        inside = {
            q[i : i + k] for q in candidates for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * count[q] >= percent * count[q[i : i + k]]
        }
        ranked = []
        for p in set(candidates) - inside:
            score, k = min((2000000 * count[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with set phrases, punctuation, several languages, and odd rows."""
    rng = random.Random(6)
    words = ["The", "cat", "é\x1c", "sat", "On", "mat", "x-y", "new", "york", "city", "hall", "a", "b"]
    fixed = ["new york city hall", "the cat sat", "a a a", "b b b b b", "on mat"]
    made = []
    for i in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else rng.choice(words) for _ in range(rng.randint(1, 40))]
        marks = [rng.choice([" "] * 8 + ["  ", "\t", ". ", ",", "\n", "\r\n", " ?"]) for _ in parts]
        made.append(("".join(p + m for p, m in zip(parts, marks)), rng.choice(["en", "en", "de", None, "und"])))
    return made + made[:20] + [(None, "en"), ("", "fr"), (" . \n", None), ("word " * 30000, "en"), ("only one here", "xx")]


@pytest.mark.parametrize("best", [3, 25, 2000])
def test_collocations_match_counts_of_every_phrase(spark, rows, best):
    frame = spark.createDataFrame([(t, l, "x", 1) for t, l in rows], "text string, lang string, word string, a int").repartition(3)
    got = sorted(tuple(r) for r in phrases.collocations(frame, min_count=5, best=best).collect())
    expected = counted_in_full(rows, 5, best)
    assert got == expected
    assert len(expected) >= 3 * min(best, 25)


def test_thresholds_fall_until_enough_phrases_survive(spark, rows, monkeypatch):
    """With single steps the search needs several rounds; each counts only what the last left out."""
    monkeypatch.setattr(phrases, "FIRST_RANK", 1)
    monkeypatch.setattr(phrases, "RANK_GROWTH", 2)
    rounds = []
    thresholds = phrases._thresholds
    monkeypatch.setattr(phrases, "_thresholds", lambda *args: rounds.append(args[1]) or thresholds(*args))
    frame = spark.createDataFrame(rows, "text string, lang string")
    got = sorted(tuple(r) for r in phrases.collocations(frame, min_count=5, best=8).collect())
    assert got == counted_in_full(rows, 5, 8)
    assert len(rounds) > 1


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [(2**62, 2**62 + 1), (10**13 - 1, 10**13), (1, 3)]
    frame = spark.createDataFrame(counts, "a long, s long").select("a", "s", phrases._ratio("a", "s").alias("score"))
    assert all(r.score == 2000000 * r.a // r.s for r in frame.collect())


def test_tables_without_phrases(spark):
    for rows in ([], [(None, None)], [("a b c", "en")]):
        assert phrases.collocations(spark.createDataFrame(rows, "text string, lang string")).count() == 0
