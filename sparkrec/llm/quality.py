"""Quality scores from gradient-boosted trees over document statistics.

Statistics come from the bytes and word hashes of whole texts.  Trees are grown
on histograms of binned statistics, level by level, and stored as flat arrays:
scoring walks all documents down a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.text_arrays import NONSPACE_BYTES, Words, flat_bytes, text_blocks

#: Most labelled rows a model is fitted on, chosen by a hash of their key.
TRAINING_ROWS = 20_000
BINS, DEPTH, TREES, RATE, RIDGE = 64, 4, 80, 0.15, 2.0

BYTE_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t", "line": b"\n\r",
    "stop": b".!?", "pause": b",;:", "quote": b"'\"()-", "mark": b"#$%&*+/<=>@[\\]^_`{|}~", "beyond_ascii": bytes(range(128, 256)),
    "shout": b"!", "bar": b"|",
}


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text; an empty text gives zeros."""
    data, offsets = flat_bytes(texts)
    size = np.diff(offsets)
    counts = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(offsets[:-1], offsets[1:])]) if len(size) else np.zeros((0, 256))
    member = np.array([[b in group for group in BYTE_CLASSES.values()] for b in range(256)], float)
    share = counts @ member / np.maximum(size, 1)[:, None]
    words = Words(data, offsets, NONSPACE_BYTES)
    n = np.diff(words.bounds)
    some = np.maximum(n, 1)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.bincount(words.text[flags], minlength=len(n)) / some

    same = np.zeros(len(words.hashes), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])
    columns = [np.log1p(size), np.log1p(n), np.bincount(words.text, words.lengths, len(n)) / some, per_text(same), per_text(words.lengths > 12)]
    for width in (1, 3):  # how much of the text repeats words or runs of words
        runs, text = (words.hashes, words.text) if width == 1 else words.shingles(width)
        order = np.lexsort((runs, text))
        repeat = np.zeros(len(runs), bool)
        repeat[1:] = (runs[order][1:] == runs[order][:-1]) & (text[order][1:] == text[order][:-1])
        columns.append(np.bincount(text[order][repeat], minlength=len(n)) / some)
    return np.column_stack([share, *columns])


@dataclass
class Trees:
    """Complete binary trees: node i of a tree has children 2 i + 1 and 2 i + 2."""

    start: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; a larger value goes right
    leaf: np.ndarray  # trees x leaves

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(statistics), self.start)
        rows = np.arange(len(statistics))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(statistics), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (statistics[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def grow_trees(statistics: np.ndarray, label: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Boost trees on the logistic loss.  Without both labels the score is constant."""
    positive = (label.sum() + 0.5) / (len(label) + 1)
    start = float(np.log(positive / (1 - positive)))
    inner, features = (1 << depth) - 1, statistics.shape[1]
    if len(np.unique(label)) < 2:
        trees = 0
    cuts = np.quantile(statistics, np.linspace(0, 1, BINS + 1)[1:-1], axis=0) if trees else np.zeros((BINS - 1, features))
    binned = np.column_stack([np.searchsorted(cuts[:, f], statistics[:, f]) for f in range(features)])
    out = Trees(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    total = np.full(len(label), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, curvature = label - p, p * (1 - p)
        node = np.zeros(len(label), np.int64)
        for level in range(depth):
            first, nodes = (1 << level) - 1, 1 << level
            shape = (nodes, features, BINS)
            cell = ((node - first)[:, None] * features + np.arange(features)) * BINS + binned
            g, h = (np.bincount(cell.ravel(), np.repeat(w, features), nodes * features * BINS).reshape(shape).cumsum(2) for w in (gradient, curvature))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + RIDGE) + (all_g - g) ** 2 / (all_h - h + RIDGE) - all_g**2 / (all_h + RIDGE)
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(1)
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            at = first + np.arange(nodes)
            out.feature[t, at], out.threshold[t, at] = feature, cuts[cut, feature]
            node = 2 * node + 1 + (statistics[np.arange(len(node)), out.feature[t, node]] > out.threshold[t, node])
        leaf = node - inner
        sums = [np.bincount(leaf, w, inner + 1) for w in (gradient, curvature)]
        out.leaf[t] = RATE * sums[0] / (sums[1] + RIDGE)
        total += out.leaf[t][leaf]
    return out


def fit(texts: DataFrame, labels: DataFrame, label: str, learn_from: Column, key: str = "doc_id", text: str = "text", rows: int = TRAINING_ROWS) -> Trees:
    """Fit trees on at most ``rows`` labelled rows for which ``learn_from`` holds.

    Rows without a label or text row are passed over.
    """
    chosen = (
        labels.where(learn_from & F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("key"), "label").limit(rows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                found = document_statistics(block.column("text"))
                yield pa.RecordBatch.from_arrays([block.column("label"), pa.array(list(found), pa.list_(pa.float64()))], ["label", "statistics"])

    known = texts.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), "key")
    sample = known.select("label", "text").mapInArrow(run, "label double, statistics array<double>").toArrow()
    width = document_statistics(pa.array([], pa.string())).shape[1]
    statistics = sample.column("statistics").combine_chunks().flatten().to_numpy().reshape(-1, width)
    return grow_trees(statistics, sample.column("label").to_numpy())


def score(texts: DataFrame, model: Trees, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and ``score`` (0 to 1) of every row.

    A null text scores like an empty one; repeated rows are scored alike; other
    columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                found = model.score(document_statistics(block.column("text")))
                yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(found)], ["key", "score"])

    source = texts.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", key)
