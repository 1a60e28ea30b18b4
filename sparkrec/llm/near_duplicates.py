"""Near duplicates by consistent weighted sampling, verified by weighted Jaccard similarity.

A text is a bag of five-word shingles, each weighing its count times an inverse
document frequency.  Consistent weighted sampling draws 64 shingles per text so that two
texts agree in a draw with the probability of their weighted similarity.  Every
occurrence of a shingle takes part in every draw, so repeated lines count in full.
Bands of four draws put texts into buckets.

Every member of a bucket is first compared with one leader.  Texts that verified
links join need no further comparison, which settles most groups of near copies at
one comparison per member.  Where a bucket still holds texts of several components,
all pairs across components are compared: as rows in a small bucket, and in a large
one block against block, by one matrix product per pair of blocks.  So no link is
lost, and only links leave a block.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.components import connected_components
from sparkrec.llm.text_arrays import NONSPACE_BYTES, Words, flat_bytes, mix, row_blocks, text_blocks

SHINGLE_WORDS = 5
SIMILARITY = 0.8
DRAWS, BANDS = 64, 16
#: Pairs that agree in fewer draws are not verified.  A pair of similarity 0.8 falls below once in 7,900 times,
#: and meets in no band once in 4,600 times.
LEAST_AGREEMENT = 0.6
#: Shingles are counted in this many cells.  A cell holds little beside a shingle found in many texts.
FREQUENCY_CELLS = 1 << 17
#: Shingles in a smaller share of the texts weigh as if they had this share, so only wording common
#: to the whole corpus weighs less.
LEVEL_SHARE = 0.1
#: Pairs of a bucket with more members are compared in blocks.
SMALL_BUCKET = 32
BLOCK_TEXTS = 1024


def shingles_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in lower case, and the text each belongs to."""
    return Words(*flat_bytes(pc.utf8_lower(texts)), NONSPACE_BYTES).shingles(SHINGLE_WORDS)


def counted(shingle: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their texts and counts."""
    order = np.lexsort((shingle, text))
    shingle, text = shingle[order], text[order]
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return shingle[first], text[first], np.diff(np.append(first, len(shingle)))


def cell_of(shingle: np.ndarray) -> np.ndarray:
    return (shingle >> np.uint64(40)).astype(np.int64) % FREQUENCY_CELLS


def shingle_weights(texts: DataFrame, folder: str) -> np.ndarray:
    """Inverse document frequency of every cell, over the distinct texts.

    A group of near copies counts as one text, so wording of its own keeps its
    full weight however large the group is.  Only texts with common wording are
    grouped for this, by their plain similarity.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_CELLS, np.int64)
        for batch in batches:
            for block in text_blocks(batch, "text"):
                total += np.bincount(cell_of(counted(*shingles_of(block.column("text")))[0]), minlength=FREQUENCY_CELLS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([at, total[at]], ["cell", "n"])

    found = texts.select("text").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    distinct = texts.agg(F.count_distinct(F.xxhash64("text"))).first()[0]
    common = np.zeros(FREQUENCY_CELLS, bool)
    common[found.column("cell").to_numpy()] = found.column("n").to_numpy() > LEVEL_SHARE * distinct
    share = np.zeros(FREQUENCY_CELLS)
    if common.any():
        path = os.path.join(folder, "common-wording")
        texts.mapInArrow(lambda batches: _holders(batches, common), "key bigint, text string, cells array<int>").write.parquet(path)
        holders = texts.sparkSession.read.parquet(path)
        groups = _Search(holders.select("key", "text"), os.path.join(folder, "common-groups"), np.ones(FREQUENCY_CELLS)).classes()
        one_each = holders.join(groups.where("key = class_id").select("key"), "key", "left_semi")
        held = one_each.select(F.explode("cells").alias("cell")).groupBy("cell").count().toArrow()
        share[held.column("cell").to_numpy()] = held.column("count").to_numpy() / distinct
    return 1 - np.log(np.clip(share, LEVEL_SHARE, 1))


def _holders(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Texts that hold common cells, and which."""
    for batch in batches:
        for block in text_blocks(batch, "text"):
            shingle, text, _ = counted(*shingles_of(block.column("text")))
            cell = cell_of(shingle)
            text, cell = np.divmod(np.unique((text * FREQUENCY_CELLS + cell)[common[cell]]), FREQUENCY_CELLS)
            rows, first = np.unique(text, return_index=True)
            cells = pa.ListArray.from_arrays(pa.array(np.append(first, len(text)), pa.int32()), pa.array(cell, pa.int32()))
            yield pa.RecordBatch.from_arrays([block.column("key").take(rows), block.column("text").take(rows), cells], ["key", "text", "cells"])


def occurrences(shingle: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A feature for every occurrence, the n-th of a shingle being the same in every text, and the index of its shingle."""
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return mix(np.repeat(shingle, count) ^ mix(number.astype(np.uint64))), np.repeat(np.arange(len(shingle)), count)


def draw_samples(feature: np.ndarray, text: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """Weighted samples of every text, texts x DRAWS; zeros for a text without words.

    A feature, whose weight is the same in every text, emits points at random times
    at the rate of its weight, and each point falls into a random draw.  A draw takes
    the feature of its earliest point.  Features go on until all later points of
    theirs come too late for every draw of the text.
    """
    earliest, samples = np.full(texts * DRAWS, np.inf), np.zeros(texts * DRAWS, np.uint32)
    time, turn = np.zeros(len(feature)), 0
    while len(feature):
        turn += 1
        point = mix(feature ^ np.uint64(turn * 0x632BE59BD9B4E019 % (1 << 64)))
        time = time - np.log(((point >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weight
        draw = text * DRAWS + (point & np.uint64(DRAWS - 1)).astype(np.int64)
        np.minimum.at(earliest, draw, time)
        first = np.flatnonzero(time == earliest[draw])
        samples[draw[first]] = feature[first] >> np.uint64(32)
        going = np.flatnonzero(time < earliest.reshape(texts, DRAWS).max(1)[text])
        feature, text, weight, time = feature[going], text[going], weight[going], time[going]
    return samples.reshape(texts, DRAWS)


def sketch_texts(texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """Key, two hashes of the whole bag of shingles, and the samples of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                shingle, text, count = counted(*shingles_of(block.column("text")))
                feature, of = occurrences(shingle, count)
                samples = draw_samples(feature, text[of], weights[cell_of(shingle)][of], block.num_rows)
                bag = [np.zeros(block.num_rows, np.uint64) for _ in range(2)]
                for i, total in enumerate(bag):
                    np.add.at(total, text, mix(shingle * np.uint64(2 * i + 1) + count.astype(np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [block.column("key"), *(pa.array(b.view(np.int64)) for b in bag), pa.array([s.tobytes() for s in samples], pa.binary())],
                    ["key", "bag1", "bag2", "samples"],
                )

    return texts.mapInArrow(run, "key bigint, bag1 bigint, bag2 bigint, samples binary")


def similarities(left: pa.Array, right: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts."""
    sides = [counted(*shingles_of(side)) for side in (left, right)]
    shingle, pair, count = (np.concatenate(parts) for parts in zip(*sides))
    order = np.lexsort((shingle, pair))
    shingle, pair, count = shingle[order], pair[order], count[order]
    both = np.flatnonzero((shingle[1:] == shingle[:-1]) & (pair[1:] == pair[:-1]))
    weight = weights[cell_of(shingle)]
    shared = np.bincount(pair[both], np.minimum(count[both], count[both + 1]) * weight[both], len(left))
    total = np.bincount(pair, count * weight, len(left)) - shared
    return np.divide(shared, total, out=np.zeros(len(left)), where=total > 0)


def links_between(left: pa.Table, right: pa.Table, weights: np.ndarray) -> pa.Table:
    """Links between texts of different components, one for each left text and right component at most.

    The n-th occurrence of a shingle is a feature of its own, so the shared weight
    of all pairs is the product of two 0/1 matrices.
    """
    features, texts, weight, totals = [], [], [], []
    for side in (left, right):
        shingle, text, count = counted(*shingles_of(side.column("text").combine_chunks()))
        totals.append(np.bincount(text, count * weights[cell_of(shingle)], side.num_rows))
        feature, of = occurrences(shingle, count)
        features.append(feature)
        texts.append(text[of])
        weight.append(weights[cell_of(shingle)][of])
    known, column = np.unique(np.concatenate(features), return_inverse=True)
    columns = np.split(column, [len(features[0])])
    on_both = np.flatnonzero(np.logical_and(*(np.bincount(c, minlength=len(known)) for c in columns)))
    of_column = np.zeros(len(known))
    of_column[column] = np.concatenate(weight)
    shared = np.zeros((left.num_rows, right.num_rows), np.float32)
    for start in range(0, len(on_both), 8192):
        part = on_both[start : start + 8192]
        place = np.full(len(known), -1)
        place[part] = np.arange(len(part))
        held = []
        for rows, c, side in zip(texts, columns, (left, right)):
            matrix = np.zeros((side.num_rows, len(part)), np.float32)
            inside = place[c] >= 0
            matrix[rows[inside], place[c[inside]]] = 1
            held.append(matrix)
        shared += (held[0] * of_column[part].astype(np.float32)) @ held[1].T
    either = totals[0][:, None] + totals[1][None, :] - shared
    component = [side.column("component").to_numpy() for side in (left, right)]
    i, j = np.nonzero((shared >= SIMILARITY * (1 - 1e-6) * either) & (component[0][:, None] != component[1][None, :]))
    _, first = np.unique(np.stack([i, component[1][j]]), axis=1, return_index=True)
    x, y = left.column("key").to_numpy()[i[first]], right.column("key").to_numpy()[j[first]]
    return pa.table({"a": np.minimum(x, y), "b": np.maximum(x, y)})


class _Search:
    """Tables of one run, all written under its folder."""

    def __init__(self, texts: DataFrame, folder: str, weights: np.ndarray):
        self.spark, self.folder, self.weights = texts.sparkSession, folder, weights
        self.sketches = self.write(sketch_texts(texts, self.weights), "sketches")
        self.copies = self.sketches.groupBy("bag1", "bag2").agg(F.min("key").alias("first"))
        distinct = self.sketches.join(self.copies.select(F.col("first").alias("key")), "key", "left_semi")
        self.samples = self.write(distinct.where("bag1 != 0 or bag2 != 0").select("key", "samples"), "samples")
        band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")
        width = 4 * DRAWS // BANDS
        bucket = F.xxhash64("band", F.expr(f"substring(samples, band * {width} + 1, {width})"))
        members = self.samples.select("key", "samples", band).select("key", bucket.alias("bucket"))
        shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.min("key").alias("leader")).where("members > 1")
        self.members = self.write(members.join(shared, "bucket"), "members")
        known = self.members.select("key").distinct()
        self.texts = self.write(texts.join(known.hint("merge"), "key", "left_semi"), "texts")

    def write(self, table: DataFrame, name: str) -> DataFrame:
        path = os.path.join(self.folder, name)
        table.write.parquet(path)
        return self.spark.read.parquet(path)

    def verified(self, pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b) whose similarity reaches the threshold."""
        weights = self.weights

        def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, DRAWS) for c in ("sa", "sb"))
                yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(1) >= LEAST_AGREEMENT))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                size = pc.add(pc.binary_length(batch.column("ta")), pc.binary_length(batch.column("tb"))).to_numpy()
                for start, stop in row_blocks(size):
                    part = batch.slice(start, stop - start)
                    found = similarities(part.column("ta"), part.column("tb"), weights)
                    yield part.select(["a", "b"]).filter(pa.array(found >= SIMILARITY))

        def of(table: DataFrame, column: str, end: str) -> DataFrame:
            return table.select(F.col("key").alias(end), F.col(column).alias(column[0] + end)).hint("merge")

        near = (
            pairs.distinct().join(of(self.samples, "samples", "a"), "a").join(of(self.samples, "samples", "b"), "b")
            .select("a", "b", "sa", "sb").mapInArrow(agree, "a bigint, b bigint")
        )
        near = self.write(near, f"{name}-candidates")
        return self.write(
            near.join(of(self.texts, "text", "a"), "a").join(of(self.texts, "text", "b"), "b")
            .select("a", "b", "ta", "tb").mapInArrow(compare, "a bigint, b bigint"),
            f"{name}-links",
        )

    def across_blocks(self, rows: DataFrame) -> DataFrame:
        """Links between components of large buckets.

        Members of the component that holds most of a bucket are only compared with the others.
        """
        weights = self.weights
        main = rows.groupBy("bucket", "component").count().groupBy("bucket").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
        blocks = F.ceil(F.col("members") / BLOCK_TEXTS)
        every_block = F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int")))
        own_block = F.pmod(F.xxhash64("key"), blocks).cast("int")
        rows = self.write(rows.join(main, "bucket").join(self.texts.hint("merge"), "key"), "large-buckets")
        right = rows.select("bucket", every_block.alias("i"), own_block.alias("j"), "key", "component", "text")
        left = rows.where("component != main").select(
            F.col("bucket").alias("left_bucket"), own_block.alias("left_i"), every_block.alias("left_j"),
            F.col("key").alias("x"), F.col("component").alias("cx"), F.col("text").alias("left_text"),
        )

        def cell(_: tuple, others: pa.Table, all_members: pa.Table) -> pa.Table:
            if not others.num_rows or not all_members.num_rows:
                return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
            others = others.select(["x", "cx", "left_text"]).rename_columns(["key", "component", "text"])
            return links_between(others, all_members, weights)

        found = left.groupBy("left_bucket", "left_i", "left_j").cogroup(right.groupBy("bucket", "i", "j"))
        return self.write(found.applyInArrow(cell, "a bigint, b bigint"), "large-links")

    def components(self) -> DataFrame:
        """Component of every text that has a link to a different text."""
        pairs = self.members.where("key != leader").select(F.col("leader").alias("a"), F.col("key").alias("b"))
        links = self.verified(pairs, "leaders")
        found = connected_components(links, os.path.join(self.folder, "first-components"))
        rows = self.members.join(found.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
        split = rows.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
        rows = rows.where("members > 2").join(split.select("bucket"), "bucket", "left_semi")
        rows = self.write(rows.select("bucket", "key", "component", "members"), "open-buckets")
        small = rows.where(F.col("members") <= SMALL_BUCKET)
        other = small.select("bucket", F.col("key").alias("b"), F.col("component").alias("other"))
        pairs = small.join(other, "bucket").where("key < b and component != other").select(F.col("key").alias("a"), "b")
        more = self.verified(pairs, "small-buckets").unionByName(self.across_blocks(rows.where(F.col("members") > SMALL_BUCKET)))
        return connected_components(links.unionByName(more), os.path.join(self.folder, "components"))

    def classes(self) -> DataFrame:
        """Every key with the smallest key of its class and of its copies."""
        rows = self.sketches.select("key", "bag1", "bag2").join(self.copies, ["bag1", "bag2"])
        return rows.join(self.components().withColumnRenamed("node", "first"), "first", "left").select(
            "key", F.coalesce("component", "first").alias("class_id"), F.col("first").alias("copy_of")
        )


def find_near_duplicates(texts: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Class of near duplicates of every row: the key, ``class_id`` and ``copy_of``.

    ``class_id`` is the smallest key among all texts joined by links of similarity
    0.8 or more; ``copy_of`` is the smallest key with the same shingles.  Keys are
    unique non-null 64-bit integers.  Texts shorter than five words are one
    shingle; null, empty and blank texts are copies of each other.  Other columns
    are left out.  ``folder`` takes all tables of the run and must be shared.
    """
    source = texts.select(F.col(key).cast("bigint").alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return _Search(source, folder, shingle_weights(source, folder)).classes().withColumnRenamed("key", key)
