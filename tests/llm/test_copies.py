"""Exact and near duplicates against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sparkrec.llm import exact_duplicates, near_duplicates
from sparkrec.llm.components import connected_components
from tests.llm.conftest import DOCUMENTS

TEXTS = ["Abc É", "aBC É", "abc é", None, "", "x", "X", "x", "long " * 5000, "y"]


@pytest.mark.parametrize("settings", [{}, {"bucket_entries": 2, "max_depth": 3}, {"hash_bits": 1}])
def test_exact_copies_match_a_plain_grouping(spark, folder, settings):
    texts = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], DOCUMENTS + ", content string")
    rows = {r.doc_id: r for r in exact_duplicates.find_copies(texts, folder, **settings).collect()}
    lower = [(t or "").translate(str.maketrans(exact_duplicates.UPPER, exact_duplicates.LOWER)) for t in TEXTS]
    for i, text in enumerate(lower):
        same = [j for j, other in enumerate(lower) if other == text]
        assert rows[i][1:] == (max(same), len(same), i == max(same), hashlib.sha256(text.encode()).hexdigest())


def test_the_directory_splits_overfull_buckets_only(spark):
    cells = [(0, 5), (1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (6, 1), (7, 1)]
    entries = spark.createDataFrame([(c,) for c, n in cells for _ in range(n)], "cell bigint")
    buckets = {r.cell: r.bucket for r in exact_duplicates.directory(entries, bucket_entries=4, max_depth=3).collect()}
    assert buckets[0] == 0b1000  # deeper than its limit allows, and alone
    assert buckets[2] == buckets[3] == 0b101 and len({buckets[c] for c in (4, 5, 6, 7)}) == 1


def test_no_rows_no_copies(no_documents, folder):
    assert exact_duplicates.find_copies(no_documents, folder + "-exact").count() == 0
    assert near_duplicates.find_near_duplicates(no_documents, folder + "-near").count() == 0


def near_texts():
    """Made-up texts: families of edited copies, plus texts on their own."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for size in (1, 1, 2, 3, 40):
        base = rng.choices(words, k=150)
        for _ in range(size):
            edited = list(base)
            for at in rng.sample(range(150), rng.randint(0, 6)):
                edited[at] = rng.choice(words)
            texts.append(" ".join(edited))
    return [*texts, None, "", " \n", "two words", "Two  WORDS", "two other", "!!! ???", texts[0]]


@pytest.mark.parametrize("small_bucket, block", [(32, 1024), (2, 4)])
def test_near_copies_match_all_pairs(spark, folder, monkeypatch, small_bucket, block):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", small_bucket)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    texts = near_texts()
    table = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS)
    weights = near_duplicates.shingle_weights(table.selectExpr("doc_id AS key", "coalesce(text, '') AS text"), folder + "-weights")
    classes = list(range(len(texts)))
    every = pa.array([t or "" for t in texts])
    for i in range(len(texts)):
        alike = near_duplicates.similarities(pa.array([texts[i] or ""] * len(texts)), every, weights) >= near_duplicates.SIMILARITY
        blank = np.array([not (t or "").split() and not (texts[i] or "").split() for t in texts])
        joined = {classes[j] for j in np.flatnonzero(alike | blank)} | {classes[i]}
        classes = [min(joined) if c in joined else c for c in classes]
    rows = {r.doc_id: r.class_id for r in near_duplicates.find_near_duplicates(table, folder).collect()}
    assert [rows[i] for i in range(len(texts))] == classes


def test_similarity_is_the_weighted_jaccard_of_shingles():
    texts = ["a b c d e f g a b c d e", "a b c d e f g h", "a b"]
    weights = np.ones(near_duplicates.FREQUENCY_CELLS)

    def bag(text):
        words = text.split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))

    a, b = zip(*[(x, y) for x in texts for y in texts])
    want = [(bag(x) & bag(y)).total() / (bag(x) | bag(y)).total() for x, y in zip(a, b)]
    assert np.allclose(near_duplicates.similarities(pa.array(a), pa.array(b), weights), want)


def test_samples_agree_as_often_as_texts_are_similar():
    rng = np.random.default_rng(1)
    shared, own = rng.integers(0, 1 << 63, 1500, dtype=np.uint64), rng.integers(0, 1 << 63, (200, 2, 250), dtype=np.uint64)
    hits = []
    for x, y in own:
        shingles = [np.concatenate([shared, x]), np.concatenate([shared, y])]
        a, b = (near_duplicates.draw_samples(s, np.zeros(len(s), np.int64), np.full(len(s), 2.0), 1) for s in shingles)
        hits.append((a == b).mean())
    assert abs(np.mean(hits) - 1500 / 2000) < 0.06


def test_samples_follow_the_weights_of_short_texts():
    rng = np.random.default_rng(2)
    shared, own = rng.integers(0, 1 << 63, (300, 10), dtype=np.uint64), rng.integers(0, 1 << 63, (2, 300, 4), dtype=np.uint64)
    weight, text = np.tile([3.0] * 10 + [1.0] * 4, 300), np.repeat(np.arange(300), 14)
    a, b = (near_duplicates.draw_samples(np.hstack([shared, x]).ravel(), text, weight, 300) for x in own)
    assert abs((a == b).mean() - 30 / 38) < 0.02


def test_long_repeated_lines_make_near_copies(spark, folder):
    """Made-up texts: one line 200 times, after an introduction that differs from text to text."""
    line = " ".join(f"line{i}" for i in range(20))
    texts = [" ".join([*(f"intro{n}x{i}" for i in range(100)), *[line] * 200]) for n in range(12)]
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCUMENTS), folder).collect()
    assert {r.class_id for r in found} == {0}


@pytest.mark.parametrize("edits", [0, 1])
def test_a_large_group_keeps_links_it_would_have_in_a_small_one(spark, folder, edits):
    """Made-up texts: 40 of 110 are one text, unchanged or with an edited word each, and one shares 0.82 of its shingles."""
    words = [f"w{i}" for i in range(300)]
    group = [" ".join([*words[: 7 * n], *["edited"] * edits, *words[7 * n + edits :]]) for n in range(40)]
    near = " ".join([*words[:271], *(f"other{i}" for i in range(29))])
    rest = [" ".join(f"t{n}x{i}" for i in range(50)) for n in range(69)]
    table = spark.createDataFrame(list(enumerate([*group, near, *rest])), DOCUMENTS)
    rows = {r.doc_id: r.class_id for r in near_duplicates.find_near_duplicates(table, folder).collect()}
    assert rows == {i: 0 if i <= 40 else i for i in range(110)}


def test_wording_common_to_different_texts_weighs_less(spark, folder):
    texts = [" ".join([*(f"t{n}x{i}" for i in range(30)), "one line found in all texts"]) for n in range(20)]
    weights = near_duplicates.shingle_weights(spark.createDataFrame(list(enumerate(texts)), "key bigint, text string"), folder)
    shingle, _ = near_duplicates.shingles_of(pa.array(["one line found in all texts", "t0x0 t0x1 t0x2 t0x3 t0x4"]))
    assert np.allclose(weights[near_duplicates.cell_of(shingle)], [1, 1, 1 - np.log(0.1)])


def test_components_of_a_chain_a_star_and_a_pair(spark, folder):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 120)] + [(50, 60)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), folder).collect()
    assert {r.node: r.component for r in found} == {**{i: 1 for i in range(1, 31)}, **{i: 100 for i in range(100, 120)}, 50: 50, 60: 50}
