"""Ranked lexical search in a K2-treap over the term-document grid.

The grid has a row for every term that some item asks for and a column for every
document; a cell holds what the term adds to the document's score.  Documents are
indexed in blocks.  A block's grid is cut into quarters again and again, down to
single cells.  Only quarters that hold something are stored, each with its greatest cell and the
place of its own quarters.

An item descends with all its terms at once.  For a range of documents, the sum of
the greatest cells on its terms' paths bounds every score in the range.  The best
ranges are opened first.  Once an item has k documents, ranges that cannot reach
the worst of them are left out.  Single documents have exact sums.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrec.llm.chunk_encoder import ragged_take
from sparkrec.llm.text_arrays import LOWER_BYTES, WORD_BYTES, Words, flat_bytes, row_blocks, text_blocks

#: Items asked in one pass over the documents; their terms are sent to every task.
ITEMS_AT_ONCE = 4096
#: Cells of a block's grid.  Small ones pay: each block starts from the scores that those before it have reached.
BLOCK_CELLS = 150_000
#: Ranges that an item opens at a time before it has k documents.
FIRST_RANGES = 32


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every term, its text, and how many terms each text has.  Terms are runs of ASCII
    letters, digits and all characters beyond ASCII, in lower case (A-Z only)."""
    data, offsets = flat_bytes(texts)
    words = Words(LOWER_BYTES[data], offsets, WORD_BYTES)
    return words.hashes, words.text, np.diff(words.bounds)


def _spread(values: np.ndarray) -> np.ndarray:
    """Put a zero bit before each of the low 31 bits."""
    v = values.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        v = (v | v << shift) & mask
    return v


class Treap:
    """All levels of a grid in one array each, the root last.

    ``greatest`` is the greatest value in a quarter, ``inner`` tells which of its own four
    quarters exist, as bits, and ``first`` where the first of them is stored.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.depth = int(max(rows.max(), columns.max())).bit_length()
        place = _spread(rows) << 1 | _spread(columns)
        order = np.argsort(place)
        place, value = place[order], values[order]
        greatest, inner, first, start = [value], [np.zeros(len(value), np.int8)], [np.zeros(len(value), np.int64)], 0
        for _ in range(self.depth):
            above = place >> 2
            at = np.flatnonzero(np.concatenate([[True], above[1:] != above[:-1]]))
            inner.append(np.bitwise_or.reduceat(1 << (place & 3), at).astype(np.int8))
            first.append(at + start)
            start += len(place)
            place, value = above[at], np.maximum.reduceat(value, at)
            greatest.append(value)
        self.greatest, self.inner, self.first = map(np.concatenate, (greatest, inner, first))

    def child(self, cell: np.ndarray, row_bit: np.ndarray, column_bit: np.ndarray) -> np.ndarray:
        """The chosen quarter of every cell, or -1 where it is empty."""
        quarter, inner = row_bit << 1 | column_bit, self.inner[cell].astype(np.int64)
        return np.where(inner >> quarter & 1, self.first[cell] + BITS[inner & ((1 << quarter) - 1)], -1)


BITS = np.array([bin(i).count("1") for i in range(16)])


@dataclass
class Ranges:
    """Document ranges that items may still open, and the cells of each item's terms in them."""

    item: np.ndarray
    level: np.ndarray
    start: np.ndarray  # number of the range among those of its level
    bound: np.ndarray
    sizes: np.ndarray  # cells of each range
    term: np.ndarray
    cell: np.ndarray

    def take(self, chosen: np.ndarray) -> Ranges:
        chosen = np.flatnonzero(chosen)
        cells = ragged_take((np.cumsum(self.sizes) - self.sizes)[chosen], self.sizes[chosen])
        return Ranges(*(a[chosen] for a in (self.item, self.level, self.start, self.bound, self.sizes)), self.term[cells], self.cell[cells])

    def join(self, other: Ranges) -> Ranges:
        return Ranges(*(np.concatenate([a, b]) for a, b in zip(vars(self).values(), vars(other).values(), strict=True)))

    def halves(self, treap: Treap) -> Ranges:
        """Both halves of every range, without empty ones."""
        of = np.repeat(np.arange(len(self.item)), self.sizes)
        parts = []
        row_bit = self.term >> (self.level[of] - 1) & 1
        for half in (0, 1):
            cell = treap.child(self.cell, row_bit, np.full(len(of), half))
            live = cell >= 0
            sizes = np.bincount(of[live], minlength=len(self.item))
            bound = np.bincount(of[live], treap.greatest[cell[live]], len(self.item)).astype(np.int64)  # sums below 2**53 are exact
            some = sizes > 0
            parts.append(Ranges(self.item[some], self.level[some] - 1, self.start[some] * 2 + half, bound[some], sizes[some], self.term[live], cell[live]))
        return parts[0].join(parts[1])


def _place_in_item(item: np.ndarray, *order: np.ndarray) -> np.ndarray:
    """Position of every entry among those of its item, in the given order (most important key last)."""
    sort = np.lexsort((*order, item))
    _, first, sizes = np.unique(item[sort], return_index=True, return_counts=True)
    place = np.empty(len(item), np.int64)
    place[sort] = np.arange(len(item)) - np.repeat(first, sizes)
    return place


def best_columns(
    treap: Treap, item_terms: np.ndarray, item_sizes: np.ndarray, k: int, to_beat: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k columns of each item with the greatest sums over its rows: item, column, sum.  Ties go to the first column.

    Columns that do not reach an item's ``to_beat`` may be missing.
    """
    items = len(item_sizes)
    root = len(treap.greatest) - 1
    inside = item_terms >> treap.depth == 0  # other rows are empty
    item_sizes = np.bincount(np.repeat(np.arange(items), item_sizes)[inside], minlength=items)
    item_terms = item_terms[inside]
    bound = np.full(items, np.iinfo(np.int64).max)
    waiting = Ranges(np.arange(items), np.full(items, treap.depth), np.zeros(items, np.int64), bound, item_sizes, item_terms, np.full(len(item_terms), root))
    waiting = waiting.take(item_sizes > 0)
    if treap.depth == 0:  # one cell
        waiting.bound = treap.greatest[root] * waiting.sizes
    found = waiting.take(waiting.level == 0)
    to_beat = np.zeros(items, np.int64) if to_beat is None else to_beat.copy()
    waiting = waiting.take(waiting.level > 0)
    while len(waiting.item):
        place = _place_in_item(waiting.item, -waiting.bound)
        opened = (place < FIRST_RANGES) | (to_beat[waiting.item] > 0)
        halves = waiting.take(opened).halves(treap)
        waiting = waiting.take(~opened).join(halves.take(halves.level > 0))
        found = found.join(halves.take(halves.level == 0))
        place = _place_in_item(found.item, found.start, -found.bound)
        last = place == k - 1
        to_beat[found.item[last]] = np.maximum(to_beat[found.item[last]], found.bound[last])
        found = found.take(place < k)
        waiting = waiting.take(waiting.bound >= to_beat[waiting.item])
    return found.item, found.start, found.bound


def _postings(terms: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every document its number of terms, and how often it holds each of the asked ones."""
    for batch in batches:
        for part in text_blocks(batch, "text"):
            hashes, text, sizes = term_hashes(part.column("text"))
            at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            asked = terms[at] == hashes
            codes, tf = np.unique(text[asked] * len(terms) + at[asked], return_counts=True)
            ends = np.searchsorted(codes, np.arange(len(sizes) + 1) * len(terms)).astype(np.int32)
            lists = (pa.ListArray.from_arrays(pa.array(ends), pa.array(v)) for v in (codes % len(terms), tf))
            yield pa.record_batch([part.column("key"), pa.array(sizes), *lists], ["key", "n", "term", "tf"])


def search(
    documents: DataFrame, items: DataFrame, folder: str, k: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The k documents of highest score for every item: item, rank, key, score.

    A term that df of the N documents with terms hold has the weight
    w = floor(1000 ln((2N + 2) / (2 df + 1))).  A document with n of all L terms that holds it tf times gets
    w * (10**9 tf div (1000 tf + 8 m)) for it, with m = 10 + 90 n N div L.  Equal scores go by
    ascending key, and documents without any term of the item are no results.

    Null texts have no terms; a null key comes before all others.  Repeated items are asked once
    for their joined terms, repeated documents are ranked one by one.  Other columns are left
    out.  More than ``ITEMS_AT_ONCE`` items take several passes.  ``folder`` takes the counted
    terms and must be shared.
    """
    spark = documents.sparkSession
    passes = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    asked = items.select(F.col(item).alias("item"), F.coalesce(F.col(item_text).cast("string"), F.lit("")).alias("text"))
    texts = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    found = None
    for i in range(passes):
        part = asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i).toArrow().combine_chunks()
        best = _search_pass(texts, part, os.path.join(folder, f"pass-{i}"), k)
        found = best if found is None else found.unionByName(best)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("key")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("item").alias(item), "rank", F.col("key").alias(key), "score"
    )


def _search_pass(texts: DataFrame, asked: pa.Table, folder: str, k: int) -> DataFrame:
    spark, key_type = texts.sparkSession, texts.schema["key"].dataType
    ids = asked.column("item").combine_chunks().dictionary_encode(null_encoding="encode")
    hashes, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if asked.num_rows:
        hashes, row, _ = term_hashes(pa.concat_arrays(asked.column("text").chunks))
        owner = ids.indices.to_numpy()[row]
    terms, number = np.unique(hashes, return_inverse=True)
    if not len(terms):
        terms = np.zeros(1, np.uint64)  # no item has a term, and no document this one
    pairs = np.unique(owner.astype(np.int64) * len(terms) + number)
    item_terms, item_sizes = pairs % len(terms), np.bincount(pairs // len(terms), minlength=len(ids.dictionary))
    schema = T.StructType([T.StructField("key", key_type)]).add("n", T.LongType()).add("term", T.ArrayType(T.LongType())).add("tf", T.ArrayType(T.LongType()))
    texts.mapInArrow(lambda batches: _postings(terms, batches), schema).where("n > 0").write.parquet(folder)
    counted = spark.read.parquet(folder)
    total, length = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = counted.select(F.explode("term").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df")).toArrow()
    df = np.zeros(len(terms), np.int64)
    df[frequency.column("term").to_numpy()] = frequency.column("df").to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in df.tolist()])
    result = T.StructType([T.StructField("item", T.IntegerType()), T.StructField("key", key_type)]).add("score", T.LongType())

    def block(rows: pa.Table, best: np.ndarray) -> pa.RecordBatch:
        """Results of one block; ``best`` has the k best scores of each item in the task so far."""
        rows = rows.take(pc.sort_indices(rows, [("key", "ascending")], null_placement="at_start")).combine_chunks()
        size = pc.list_value_length(rows.column("term")).to_numpy().astype(np.int64)
        column = np.repeat(np.arange(len(size)), size)
        term, tf = (pc.list_flatten(rows.column(c)).to_numpy() for c in ("term", "tf"))
        m = 10 + 90 * rows.column("n").to_numpy() * total // length
        treap = Treap(term, column, weight[term] * (10**9 * tf // (1000 * tf + 8 * m[column])))
        items, columns, scores = best_columns(treap, item_terms, item_sizes, k, best[:, 0])
        new = np.zeros_like(best)
        new[items, _place_in_item(items, -scores)] = scores
        best[:] = np.sort(np.hstack([best, new]), axis=1)[:, k:]
        some = scores > 0
        keys = rows.column("key").take(pa.array(columns[some])).combine_chunks()
        return pa.record_batch([pa.array(items[some], pa.int32()), keys, pa.array(scores[some])], ["item", "key", "score"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cells, best = [], 0, np.zeros((len(item_sizes), k), np.int64)
        for batch in batches:
            sizes = pc.list_value_length(batch.column("term")).to_numpy(zero_copy_only=False)
            for start, stop in row_blocks(sizes, BLOCK_CELLS):
                more = int(sizes[start:stop].sum())
                if held and cells + more > BLOCK_CELLS:
                    yield block(pa.Table.from_batches(held), best)
                    held, cells = [], 0
                held.append(batch.slice(start, stop - start))
                cells += more
        if cells:
            yield block(pa.Table.from_batches(held), best)

    best = counted.where(F.size("term") > 0).mapInArrow(blocks, result)
    names = spark.createDataFrame(pa.table({"item": pa.array(np.arange(len(ids.dictionary)), pa.int32()), "name": ids.dictionary}))
    return best.join(F.broadcast(names), "item").select(F.col("name").alias("item"), "key", "score")
