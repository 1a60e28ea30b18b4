"""Text scores, collocations and ranked search against plain Python versions."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkrec.llm import collocations, ranked_search, text_scoring
from tests.llm.conftest import DOCUMENTS, ODD_TEXTS


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def made_up_texts(n=120, seed=3, words=60):
    """Texts of few invented words, so that phrases repeat, with the odd texts and some copies."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(words)]
    weights = [1 / (i + 1) for i in range(words)]
    marks = rng.choices([" ", " ", " ", "  ", "\t", ", ", ".\n", " A"], k=40)
    texts = ["".join(w + rng.choice(marks) for w in rng.choices(vocabulary, weights, k=rng.randint(1, 60))) for _ in range(n)]
    return texts + texts[:5] + ODD_TEXTS


def plain_scores(texts, learn):
    """Prediction by partial matching with nested dictionaries, and the word counts."""
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", lower(t)) for t in texts]
    streams = [b"\n" * text_scoring.ORDER + (" ".join(t) + "\n").encode() for t in tokens]
    order = text_scoring.ORDER
    counts = [defaultdict(Counter) for _ in range(order + 1)]
    for stream, use in zip(streams, learn):
        if use:
            for i in range(order, len(stream)):
                counts[order][stream[i - order : i]][stream[i]] += 1
    for k in range(order, 0, -1):  # a shorter context counts each longer one that it ends once
        for context, following in counts[k].items():
            counts[k - 1][context[1:]].update(following.keys())
    known = Counter()
    for t, use in zip(tokens, learn):
        if use:
            known.update([*t, "\n"])
    total = sum(known.values())

    def price(context, byte):
        out, excluded = 0.0, set()
        for k in range(order, -1, -1):
            left = {b: n for b, n in counts[k][context[order - k :]].items() if b not in excluded}
            if byte in left:
                return out + math.log10((2 * left[byte] - 1) / (2 * sum(left.values())))
            if left:
                out += math.log10(len(left) / (2 * sum(left.values())))
            excluded |= left.keys()
        return out - math.log10(256 - len(excluded))

    for t, stream in zip(tokens, streams):
        words = [*t, "\n"]
        base = sum(math.log10((known[w] + 0.5) / (total + 0.5 * (len(known) + 1))) for w in words)
        score = sum(price(stream[i - order : i], stream[i]) for i in range(order, len(stream)))
        yield len(words), sum(known[w] > 0 for w in words), total, base, score


@pytest.mark.parametrize("block", [1 << 24, 500])
def test_scores_match_a_plain_model(spark, folder, monkeypatch, block):
    monkeypatch.setattr(text_scoring, "BLOCK_TEXT", block)
    texts = made_up_texts()
    learn = [i % 4 != 1 for i in range(len(texts))]
    rows = [(i, t, use or None, "x") for i, (t, use) in enumerate(zip(texts, learn))]
    table = spark.createDataFrame(rows, DOCUMENTS + ", learn boolean, block string").repartition(3)
    found = {r.doc_id: r for r in text_scoring.score_texts(table, F.col("learn"), folder, keep=["doc_id", "block"]).collect()}
    assert len(found) == len(texts) and found[0].block == "x"
    for i, expected in enumerate(plain_scores(texts, learn)):
        assert found[i][2:] == pytest.approx(expected, rel=1e-9), texts[i]


def test_scores_without_training_texts(spark, folder, no_documents):
    assert text_scoring.score_texts(no_documents, F.lit(True), folder + "-none").count() == 0
    row = text_scoring.score_texts(spark.createDataFrame([(1, "ab")], DOCUMENTS), F.lit(False), folder).first()
    assert row.train_tokens == 0 and row.score == pytest.approx(-3 * math.log10(256))


def test_a_text_longer_than_a_block(spark, folder):
    """Scores of a long text are those of its words, which the model knows by heart."""
    table = spark.createDataFrame([(1, "abc " * 1_500_000), (2, "abc")], DOCUMENTS)
    long, short = text_scoring.score_texts(table, F.lit(True), folder).orderBy("doc_id").collect()
    assert long.n_tokens == 1_500_001 and long.n_known == long.n_tokens and short.n_tokens == 2
    assert -10_000 < long.score < short.score < 0


def plain_collocations(rows, min_count, top, covered):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        found = []
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        longer = Counter()
        for p, a in frequent.items():
            if len(p) == 3:
                longer[p[:2]], longer[p[1:]] = max(longer[p[:2]], a), max(longer[p[1:]], a)
        for p, a in frequent.items():
            if 100 * longer[p] >= covered * a:
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("min_count, top", [(10, 2000), (3, 7)])
def test_collocations_match_plain_counts(spark, folder, min_count, top):
    texts = made_up_texts(200, seed=8, words=25)
    rows = [(t, [None, "en", "", "und"][i % 4], "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "text string, lang string, code string").repartition(4)
    found = collocations.find_collocations(table, folder, min_count=min_count, top=top).collect()
    expected = list(plain_collocations([r[:2] for r in rows], min_count, top, 50))
    assert len(expected) > 20 and sorted(map(tuple, found)) == sorted(expected)


def test_a_poor_sample_loses_no_phrase(spark, folder, monkeypatch):
    """With hardly any proposals, everything comes from the border and further passes."""
    monkeypatch.setattr(collocations, "SAMPLE_SHARE", 0.01)
    texts = made_up_texts(200, seed=9, words=25)
    table = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")
    found = collocations.find_collocations(table, folder).collect()
    assert sorted(map(tuple, found)) == sorted(plain_collocations([(t, "en") for t in texts], 10, 2000, 50))


def test_no_texts_no_collocations(spark, folder):
    assert collocations.find_collocations(spark.createDataFrame([], "text string, lang string"), folder).count() == 0


def plain_search(texts, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    held = [Counter(terms(t)) for t in texts]
    sizes = [sum(h.values()) for h in held]
    n, length = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for h in held for t in h)
    for item, text in items:
        scores = []
        for doc, h in enumerate(held):
            if sizes[doc]:
                m = 100 - 90 + (90 * sizes[doc] * n) // length
                score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * h[t]) // (1000 * h[t] + 8 * m)) for t in set(terms(text)) if h[t])
                if score > 0:
                    scores.append((-score, doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("settings", [{}, {"BLOCK_CELLS": 50, "FIRST_RANGES": 2, "ITEMS_AT_ONCE": 5}])
def test_search_matches_plain_scores(spark, folder, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(ranked_search, name, value)
    texts = made_up_texts(150, seed=4)
    items = [*enumerate(made_up_texts(10, seed=4)), (900, "nowhere to be found"), (901, None)]
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCUMENTS + ", key string, item int").repartition(3)
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    found = ranked_search.search(documents, asked, folder).collect()
    assert sorted(map(tuple, found)) == sorted(plain_search(texts, items, 10))


def test_search_of_and_for_nothing(spark, folder, no_documents):
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    documents = spark.createDataFrame([(1, "a b"), (None, "a")], DOCUMENTS)
    assert ranked_search.search(no_documents, items, folder + "-a").count() == 0
    assert ranked_search.search(documents, items.limit(0), folder + "-b").count() == 0
    assert [r.doc_id for r in ranked_search.search(documents, items, folder + "-c").collect()] == [1, None]


def test_the_grid_finds_its_greatest_sums():
    rng = np.random.default_rng(2)
    grid = rng.integers(0, 50, (13, 70)) * (rng.random((13, 70)) < 0.3)
    rows, columns = np.nonzero(grid)
    treap = ranked_search.Treap(rows, columns, grid[rows, columns])
    terms, sizes = np.array([0, 3, 12, 5, 5 + 1, 2]), np.array([3, 1, 2])
    item, column, total = ranked_search.best_columns(treap, terms, sizes, 4)
    for i, own in enumerate(np.split(terms, np.cumsum(sizes)[:-1])):
        sums = grid[own].sum(axis=0)
        expected = sorted((-s, c) for c, s in enumerate(sums) if s)[:4]
        assert sorted(zip(-total[item == i], column[item == i])) == expected
