"""Exact top-k inner products by norm-bucketed retrieval.

Candidates are grouped into buckets of similar length.  The bucket of the longest
vectors is searched first and gives every query a score to beat.  In any other
bucket that score, divided by the query's length and the bucket's greatest
length, is a local threshold on the cosine.  Above 1 the bucket holds nothing for
this query.  A high threshold makes it worthwhile to bound every product from a
few coordinates; a low one leaves only candidates out that are too short.  What
remains is verified by the full product.

Queries and candidates meet in cells of a grid, so a task holds one block of each.
After the first bucket, only cells in which some query can still win are sent.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Shortest length in a bucket as a share of the longest.
LENGTH_RATIO = 0.9
BUCKET_ROWS = 8192
QUERY_ROWS = 1024
#: From this cosine on, candidates are bounded by coordinates rather than by length alone.
COORDINATE_COSINE = 0.3
NO_SCORE = -(1 << 62)
#: Sums of products are exact in doubles while the product of both lengths stays below this.
EXACT = float(1 << 52)
RESULT = "query_id bigint, vec_id bigint, score bigint"


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column, shorter ones filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, to_beat: np.ndarray, vectors: np.ndarray, vec_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of one bucket for each query, of those that reach its score to beat.

    All numbers are integers.  Doubles only serve to leave candidates out, and for
    products so small that they are exact there too.  Returns query
    positions, candidate positions and scores.
    """
    whole_queries, whole_vectors, least = queries, vectors, to_beat
    queries, vectors, to_beat = queries.astype(float), vectors.astype(float), np.where(to_beat > NO_SCORE, to_beat, -np.inf)
    query_length, length = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    slack = 1 + 1e-9  # rounding never prunes a product that reaches the threshold
    most = query_length * length.max(initial=0.0)
    cosine = np.divide(to_beat, most, out=np.full(len(queries), -np.inf), where=most > 0)
    cosine[(most == 0) & (to_beat > 0)] = np.inf
    left = np.flatnonzero(cosine <= slack)
    if not len(left) or not len(vectors):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    whole_queries, least = whole_queries[left], least[left]
    queries, query_length, to_beat, cosine = queries[left], query_length[left], to_beat[left], cosine[left]
    bound = np.outer(query_length, length)
    by_coordinate = cosine >= COORDINATE_COSINE
    if by_coordinate.any():
        focus = np.argsort(-np.abs(vectors).sum(axis=0))[: max(1, vectors.shape[1] // 4)]
        rest = np.sqrt(np.maximum(length**2 - (vectors[:, focus] ** 2).sum(axis=1), 0))
        asked = queries[by_coordinate]
        asked_rest = np.sqrt(np.maximum((asked**2).sum(axis=1) - (asked[:, focus] ** 2).sum(axis=1), 0))
        bound[by_coordinate] = asked[:, focus] @ vectors[:, focus].T + np.outer(asked_rest, rest)
    open_pair = bound + 1e-9 * np.abs(bound) + 1e-6 >= to_beat[:, None]
    open_pair &= query_ids[left][:, None] != vec_ids[None, :]
    score = np.full(open_pair.shape, NO_SCORE)
    if query_length.max() * length.max() < EXACT and open_pair.mean() > 0.05:
        score[open_pair] = np.rint(queries @ vectors.T)[open_pair]
    else:
        q, c = np.nonzero(open_pair)
        for a in range(0, len(q), 1 << 16):
            part = slice(a, a + (1 << 16))
            score[q[part], c[part]] = np.einsum("ij,ij->i", whole_queries[q[part]], whole_vectors[c[part]])
    score[score < least[:, None]] = NO_SCORE
    order = np.argsort(vec_ids, kind="stable")  # among equal scores the smaller id comes first
    score = score[:, order]
    if score.shape[1] > k:
        lowest = -np.partition(-score, k - 1, axis=1)[:, k - 1 : k]
        above = score > lowest
        tied = score == lowest
        chosen = above | (tied & (np.cumsum(tied, axis=1) <= k - above.sum(axis=1, keepdims=True)))
    else:
        chosen = np.ones(score.shape, bool)
    q, c = np.nonzero(chosen & (score > NO_SCORE))
    return left[q], order[c], score[q, c]


def _search(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Search in every cell (block, bucket) for which both sides have rows."""

    def cell(_: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        width = max(pc.max(pc.list_value_length(t.column(c))).as_py() for t, c in ((left, "asked"), (right, "vector")))
        query_ids, vec_ids = left.column("query_id").to_numpy(), right.column("vec_id").to_numpy()
        to_beat = pc.fill_null(left.column("to_beat"), NO_SCORE).to_numpy()
        asked, vectors = _matrix(left.column("asked"), width), _matrix(right.column("vector"), width)
        q, c, score = search_block(asked, query_ids, to_beat, vectors, vec_ids, k)
        return pa.table({"query_id": query_ids[q], "vec_id": vec_ids[c], "score": score})

    return queries.groupBy("query_block", "query_bucket").cogroup(candidates.groupBy("block", "bucket")).applyInArrow(cell, RESULT)


def integer_vector(embedding: str) -> Column:
    """floor(256 x) of every component x."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * 256).cast("bigint"))


def top_products(embeddings: DataFrame, is_query: Column, folder: str, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query its k highest integer inner products: query_id, rank, vec_id, score.

    ``is_query`` picks the queries among the rows.  Ties go to the smaller id, and
    a query with fewer than k others gets them all.  Vectors that are null or hold
    null or non-finite components take no part; shorter vectors count as filled up
    with zeros.  Rows that share a query's id are never its result.  Other columns
    are left out.  ``folder`` takes the first results and must be shared.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    level = F.when(F.col("norm") > 0, F.floor(-F.log("norm") / -F.log(F.lit(LENGTH_RATIO)))).otherwise(F.lit(1 << 30))
    rows = (
        embeddings.where(F.col(key).isNotNull() & finite)
        .select(F.col(key).cast("bigint").alias("vec_id"), is_query.alias("is_query"), integer_vector(vector).alias("vector"))
        .withColumn("norm", norm).withColumn("level", level.cast("bigint"))
    )
    rows.write.parquet(os.path.join(folder, "vectors"))
    rows = embeddings.sparkSession.read.parquet(os.path.join(folder, "vectors"))
    # One row per tenth of length; buckets are numbered from the longest vectors on.
    before = Window.orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.groupBy("level").agg(F.ceil(F.count(F.lit(1)) / BUCKET_ROWS).alias("parts"))
        .withColumn("first", F.coalesce(F.sum("parts").over(before), F.lit(0)))
    )
    # Levels are few: a double spans no more than some thousand tenths of length.
    levels = parts.orderBy("level").collect()
    blocks = max(1, -(-rows.where("is_query").count() // QUERY_ROWS))
    candidates = rows.join(F.broadcast(parts), "level").select(
        "vec_id", "vector", (F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")).cast("bigint").alias("bucket")
    )
    asked = rows.where("is_query").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"), "norm", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("query_block")
    )
    first = asked.select("query_id", "asked", "query_block", F.lit(0).cast("bigint").alias("query_bucket"), F.lit(None).cast("bigint").alias("to_beat"))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    _search(first, candidates.where("bucket = 0").select("*", every_block), k).write.parquet(os.path.join(folder, "first"))
    found = embeddings.sparkSession.read.parquet(os.path.join(folder, "first"))
    if sum(level.parts for level in levels) > 1:
        scores = found.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("to_beat"))
        # Vectors of a level are no longer than LENGTH_RATIO ** level, so a query goes to the levels that can still reach its score.
        deepest = F.log(F.col("to_beat") / F.col("norm")) / F.log(F.lit(LENGTH_RATIO)) + 1e-6
        open_levels = F.size(F.filter(F.array(*(F.lit(level.level) for level in levels)), lambda x: x <= F.col("deepest")))
        last = F.array(F.lit(0).cast("bigint"), *(F.lit(int(level.first + level.parts)).cast("bigint") for level in levels))
        end = F.when((F.col("to_beat") > 0) & (F.col("norm") > 0), F.get(last, open_levels)).otherwise(last[len(levels)])
        path = os.path.join(folder, "open")
        asked.join(scores, "query_id", "left").withColumn("deepest", deepest).withColumn("end", end).where("end > 1").select(
            "query_id", "asked", "query_block", "to_beat", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("end") - 1)).alias("query_bucket")
        ).write.parquet(path)
        rest = embeddings.sparkSession.read.parquet(path)
        cells = rest.select(F.col("query_block").alias("block"), F.col("query_bucket").alias("bucket")).distinct()
        found = found.unionByName(_search(rest, candidates.join(cells, "bucket"), k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
