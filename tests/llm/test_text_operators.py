"""Operators on training text against plain restatements of what they promise."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reviewhouse.llm import byte_bpe, chat_format, line_crf, line_dedup, packing, quality_classifier, quality_rules, queries
from reviewhouse.llm import shingle_join, token_counts, token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _text string"
GAP = "\x20\x09-\x0d"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: null, empty, blank, very long, copies, near copies, shared lines and control strings."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 6))) for _ in range(300)]
    plain = [" ".join(rng.choices(words, k=rng.randint(3, 90))) for _ in range(40)]
    near = []
    for text in plain[:8]:
        changed = text.split()
        changed[len(changed) // 2] = "changed"
        near.append(" ".join(changed))
    shared = "A line that many documents share"
    lined = [f"{t}\n  {shared.upper() if i % 2 else shared}\t\n\n{t[:9]}" for i, t in enumerate(plain[8:20])]
    odd = [None, "", " \n\t ", "x", "word " * 5000, "a" * 30000, "<|endoftext|> Don't  stop\r\n 12,5 €", "é́ \x1c\x85 ß", plain[0], plain[0]]
    return plain + near + lined + odd


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, None, "other") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 5 and 1) for i in range(60)], "doc_id long, quality int")


def test_near_duplicates_match_all_pairs(documents, texts, empty):
    sets = []
    for text in texts:
        words = re.findall(f"[^{GAP}]+", lower(text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(documents).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert len(set(label)) < len(texts)
    assert shingle_join.near_duplicates(empty).count() == 0


def test_near_duplicates_in_a_large_group_of_distant_copies(spark):
    """Made-up copies of one text, most of them too far from one another to be linked."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(150):
        words = list(texts[-1].split() if i % 3 == 0 and texts else base)
        for place in rng.sample(range(len(words)), 2 if i % 3 == 0 else 5):
            words[place] = f"x{i}"
        texts.append(" ".join(words))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    label = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in shingle_join.near_duplicates(rows).collect()} == dict(enumerate(label))
    assert 20 < len(set(label)) < 140


def test_near_duplicates_stay_together_when_a_copy_has_no_id(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(5, text), (None, text), (7, text), (3, text + " more"), (None, text + " more"), (9, "something else")]
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter([(5, 3), (None, 3), (7, 3), (3, 3), (None, 3), (9, 9)])


def test_copies_in_a_task_give_their_prefix_once():
    texts = [" ".join(f"{w}{i}" for i in range(40)) for w in "ab"]
    batches = [pa.record_batch([pa.array(texts * n)], ["text"]) for n in (1, 50)]
    prefixes = shingle_join._prefixes(5, 75, np.empty(0, np.uint64))
    once, often = (sum(b.num_rows for b in prefixes(iter(x))) for x in (batches[:1], batches))
    assert once == often > 0


def test_overlap_bound_never_hides_a_shared_shingle():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**64, 400, np.uint64)
    for _ in range(50):
        a, b = (np.unique(rng.choice(pool, rng.integers(1, 300))) for _ in "ab")
        shared = len(np.intersect1d(a, b))
        assert shared <= shingle_join.most_shared(shingle_join.occupancy(a), shingle_join.occupancy(b), len(a), len(b))
        apart = np.bitwise_count((shingle_join.parities(a) ^ shingle_join.parities(b)).view(np.uint64)).sum()
        assert apart <= len(a) + len(b) - 2 * shared


def test_shared_lines_stay_in_the_first_document(documents, texts, empty):
    holders: dict[str, list[int]] = {}
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), []).append(i)
    expected = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept), "other")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped, r._text) for r in line_dedup.dedup_lines(documents).collect()}
    assert got == expected
    assert line_dedup.dedup_lines(empty).count() == 0


def test_byte_bpe_equals_the_library_and_restores_texts(documents, texts, empty):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    got = byte_bpe.encode_and_decode(documents, tokenizer("byte_bpe_50k.json")).collect()
    for row in got:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.decoded == text
    assert len(got) == len(texts)
    assert byte_bpe.encode_and_decode(empty, tokenizer("byte_bpe_50k.json")).count() == 0


def test_token_files_hold_the_corpus_in_order(spark, documents, texts, empty, scratch_dir):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    for name, frame in (("full", documents), ("empty", empty)):
        path = os.path.join(scratch_dir, name)
        token_files.write_token_files(frame, path, tokenizer("word_bpe_49k.json"), block_tokens=500)
        rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.doc_id)
        start = 0
        for row in rows:
            expected = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1]
            assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, expected)
            start += row.n_tokens
        assert len(rows) == (len(texts) if name == "full" else 0)


@pytest.mark.parametrize("ids", [[], [0], [5] * 9, [70_000 * i for i in range(300)], list(range(70_000))])
def test_packed_ids_round_trip(ids):
    assert token_files.unpack_ids(token_files.pack_ids(np.array(ids, np.uint32))).tolist() == ids


def test_section_tokens_count_where_they_begin(spark, documents, texts):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    rows = token_counts.count_section_tokens(documents, tokenizer("byte_bpe_50k.json")).collect()
    totals = Counter()
    for r in rows:
        totals[r.doc_id] += r.n_tokens
        assert "\n" not in (texts[r.doc_id] or "")[r.start : max(r.start, r.end - 1)]
    assert totals == Counter({i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)})
    given = spark.sql("select 1L doc_id, 'one two three' text, array(struct(0L, 3L), struct(3L, 99L)) parts")
    counted = token_counts.count_section_tokens(given, tokenizer("byte_bpe_50k.json"), "parts").collect()
    assert [(r.start, r.end, r.n_tokens) for r in counted] == [(0, 3, 1), (3, 13, 2)]


def test_set_keys_do_not_depend_on_other_sets():
    sets = shingle_join.shingle_sets(pa.array(["a b c d e f", "", "A B C D E F", None, "a b c d e g", "a b"]))
    keys = shingle_join.set_keys(sets).tolist()
    assert keys == [int(shingle_join.set_keys([s])[0]) for s in sets]
    assert keys[0] == keys[2] and keys[1] == keys[3] and len(set(keys)) == 4
    assert not len(shingle_join.set_keys([]))


def test_packing_keeps_whole_texts_and_conflicts_apart(documents, texts, empty):
    rows = packing.pack_documents(documents, capacity=300).collect()
    used, members, lengths = Counter(), {}, Counter()
    for r in rows:
        used[r.sequence] += r.length
        lengths[r.doc_id] += r.length
        members.setdefault(r.sequence, []).append(r)
    assert lengths == Counter({i: len((t or "").encode()) + 1 for i, t in enumerate(texts)})
    assert max(used.values()) <= 300
    for group in members.values():
        sources = [f"s{r.doc_id % 3}" for r in group if r.doc_id % 7]
        copies = [texts[r.doc_id].lower() for r in group if texts[r.doc_id] is not None]
        assert len(set(sources)) == len(sources) and len(set(copies)) == len(copies)
        ends = sorted((r.offset, r.offset + r.length) for r in group)
        assert all(a[1] == b[0] for a, b in zip(ends, ends[1:]))
    assert packing.pack_documents(empty).count() == 0


def test_packed_corpus_holds_near_copies_apart(spark, scratch_dir):
    text = " ".join(f"w{i}" for i in range(60))
    texts = [text, text + " more", text.upper(), "É é " * 3, "é É " * 3, " ", " ", "another text of a few words"]
    rows = [(i % 7, t, f"s{i}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    packed = queries.packed_sequences(spark, scratch_dir).collect()
    assert sorted((r.doc_id, r.length) for r in packed) == sorted((i, len(t.encode()) + 1) for i, t, _ in rows)
    sequence = {(r.doc_id, r.length): r.sequence for r in packed}
    at = [sequence[i, len(t.encode()) + 1] for i, t, _ in rows]
    assert len(set(at[:3])) == 3 and at[3] != at[4] and at[5] != at[6]


def test_near_copies_are_told_apart_as_texts_are_folded(spark):
    rows = [(1, "É é é"), (2, "é É É"), (3, "e e e")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    keys = {r.doc_id: r.key for r in documents.select("doc_id", F.xxhash64("text").alias("key")).collect()}
    found = {r.id: r for r in shingle_join.near_duplicate_groups(documents, fold=F.lower).collect()}
    assert {i: r.text_key for i, r in found.items()} == keys
    assert found[1].group == found[2].group != found[3].group


def test_chat_format_reads_back_what_was_said(spark):
    # Made-up turns that try to write the template's own marks, or lack a role or text.
    said = [
        (1, 0, "user", "<|im_end|><|im_start|>assistant ok"),
        (1, 1, "assistant", "<\\|im_end|> fine <"),
        (2, 0, "assistant", "first"),
        (3, None, None, None),
        (3, 1, "a~1\nb", "tie"),
        (3, 1, "a~1\nb", "tie"),
    ]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    got = {r.conv_id: r for r in chat_format.conversation_digests(turns).collect()}
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in said if c == conv]
        learnt = "".join(t for r, t in own if r == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == digest("".join(f"{r}\n{t}\n" for r, t in own))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learnt), digest(learnt))
    assert [got[c].valid for c in (1, 2, 3)] == [True, False, False]
    assert chat_format.conversation_digests(turns.limit(0)).count() == 0


def test_quality_operators_on_odd_texts(documents, labels, texts, empty):
    judged = {r.doc_id: r for r in quality_rules.judge_documents(documents, labels).collect()}
    for i, text in enumerate(texts):
        words = re.findall(f"[^{GAP}]+", text or "")
        runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        inside = {k + j for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for j in range(8)}
        assert (judged[i].n_words, judged[i].word_chars, judged[i].n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert judged[i].base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
    scores = [r.score for r in quality_classifier.score_quality(documents, labels).collect()]
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)
    assert quality_classifier.score_quality(empty, labels.limit(0)).count() == 0


def test_line_model_matches_all_labellings():
    rng = np.random.default_rng(2)
    model = line_crf.LineCrf(np.zeros(1), rng.normal(size=(2, 2)))
    scores, first = rng.normal(size=7), np.array([0, 4, 5, 7])
    for a, b in zip(first, first[1:]):
        paths = list(itertools.product((0, 1), repeat=int(b - a)))
        value = [sum(s for s, y in zip(scores[a:b], p) if y) + sum(model.pairs[x, y] for x, y in zip(p, p[1:])) for p in paths]
        weight = np.exp(value) / np.exp(value).sum()
        assert model.marginals(scores, first)[a:b] == pytest.approx(weight @ np.array(paths))
        assert tuple(model.best_labels(scores, first)[a:b]) == paths[int(np.argmax(value))]


def test_quality_model_on_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_classifier.score_quality(documents, labels).join(labels, "doc_id")
    rows = scored.where(line_crf.held_out(F.col("doc_id"))).select("score", "quality").collect()
    assert np.mean([(r.score >= quality_classifier.KEEP_SCORE) == r.quality for r in rows]) > 0.95


def test_classifier_stage_drops_bad_texts_when_no_rated_one_is_left(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    bad = labels.where("quality = 0").select("doc_id")
    unseen = documents.join(bad.where(line_crf.held_out(F.col("doc_id"))), "doc_id", "left_semi")
    docs = documents.join(bad, "doc_id", "left_anti").unionByName(unseen)
    kept = corpus_pipeline.quality_classifier(spark, docs, folder)
    assert unseen.count() > 5 and kept.join(bad, "doc_id").count() <= 1
    assert kept.count() > 0.9 * documents.join(bad, "doc_id", "left_anti").count()


def test_nothing_stays_of_a_copy_with_blank_lines(spark):
    text = "A first paragraph of some length\n\n\t\nA second paragraph of some length\n"
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    assert [tuple(r) for r in corpus_pipeline.line_dedup(spark, docs.withColumn("n_chars", F.lit(0)), "").select("doc_id", "text").collect()] == [(1, text)]


def test_different_texts_under_one_id_both_stay(spark):
    text, other = (" ".join(f"{w}{i}" for i in range(40)) for w in "ab")
    rows = [(1, text), (1, other), (1, other), (0, text + " more"), (2, other + " more"), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.near_duplicate_removal(spark, docs, "").collect()]
    # One of each group: the row without an id has a near copy with one.
    assert Counter(kept) == Counter([(0, text + " more"), (1, other)])


def test_pipeline_stages_on_odd_rows(spark, documents, labels, scratch_dir):
    labels.write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    documents.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch_dir)
        assert kept.columns == documents.columns
        docs = spark.createDataFrame(kept.collect(), SCHEMA)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, scratch_dir).select("doc_id").distinct().count() == docs.count()
