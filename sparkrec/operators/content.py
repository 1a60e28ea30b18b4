"""Content similarity of movies from their attributes.

A movie's features are the set of (field, token) indicators: its whole
director and certificate, and each element of its genre and cast lists.
The distance of two movies is the Euclidean distance of their 0/1 vectors,
sqrt(|A| + |B| - 2|A and B|), computed from set sizes and shared counts only.

Nearest neighbours are exact (see ``nearest_by_features``): a join on the
tokens where it makes few pairs, else counts of shared tokens between packed
blocks of movies.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkrec.operators.block_pairs import LISTS, BestLists, best_of_pairs, empty_lists
from sparkrec.operators.similarity import top_k_smallest
from sparkrec.session import new_work_path

WHITESPACE_EDGES = r"^\s+|\s+$"


def _list_tokens(col: str) -> Column:
    parts = F.transform(F.split(F.col(col), ","), lambda s: F.regexp_replace(s, WHITESPACE_EDGES, ""))
    return F.array_distinct(F.filter(parts, lambda s: s != ""))


def attribute_tokens(details: DataFrame, key: str = "movie_id") -> DataFrame:
    """Long indicator table: key, field, token (one row per distinct feature)."""
    def whole(col: str, field: str) -> DataFrame:
        return details.where(F.col(col).isNotNull() & (F.col(col) != "")).select(
            key, F.lit(field).alias("field"), F.col(col).alias("token")
        )

    def listed(col: str, field: str) -> DataFrame:
        return details.where(F.col(col).isNotNull()).select(
            key, F.lit(field).alias("field"), F.explode(_list_tokens(col)).alias("token")
        )

    return (
        whole("director", "director")
        .unionByName(whole("rated", "rated"))
        .unionByName(listed("genre", "genre"))
        .unionByName(listed("actors", "actor"))
        .dropDuplicates([key, "field", "token"])
    )


def feature_sizes(tokens: DataFrame, movies: DataFrame, key: str = "movie_id") -> DataFrame:
    """key, size for every movie of ``movies`` (0 when it has no feature)."""
    sizes = tokens.groupBy(key).agg(F.count(F.lit(1)).alias("size"))
    return movies.select(key).join(sizes, key, "left").select(key, F.coalesce("size", F.lit(0)).alias("size"))


# Token pairs a plain join on the token may produce before movies are compared in blocks instead.
PAIR_BUDGET = 50_000_000
BLOCK_SEEDS, BLOCK_MOVIES = 512, 8192


def nearest_by_features(
    tokens: DataFrame, sizes: DataFrame, seeds: DataFrame, k: int, key: str = "movie_id",
    frequent_df: int | None = None, pair_budget: int = PAIR_BUDGET,
) -> DataFrame:
    """seed_id, neighbor_id, rank, distance: the k nearest other movies of each seed.

    ``seeds`` holds the seed ids in column ``key``; ``sizes`` lists every
    candidate movie with its feature count.  When a join on every token would
    produce at most ``pair_budget`` pairs (the sum of squared token
    frequencies), that join finds the neighbours, else blocks of movies are
    compared.  With ``frequent_df`` neither holds, and pairs are found through
    signatures, which suits movies with few different sets of frequent tokens:

    * Tokens held by at most ``frequent_df`` movies are rare: movies sharing
      one with a seed are found by a join on the token (at most
      frequent_df^2 pairs per token).
    * The other tokens are frequent; a movie's set of them is its
      signature.  For a seed with signature S, a movie b that shares no rare
      token is at squared distance |A| + |B| - 2|S and sig(b)|, so within one
      signature group only the k + 1 smallest (|B|, id) members can make the
      list, and a group sharing nothing with S is covered by the k + 1
      smallest movies overall.  Signature groups meet the seeds' signatures
      through the frequent tokens they share.
    """
    token_df = tokens.groupBy("field", "token").agg(F.count(F.lit(1)).alias("df"))
    if frequent_df is None:
        pairs = token_df.agg(F.sum(F.col("df") * F.col("df"))).first()[0] or 0
        if pairs <= pair_budget:
            return _nearest_by_token_join(tokens, sizes, seeds, k, key)
        return _nearest_by_blocks(tokens, token_df, sizes, seeds, k, key)
    frequent = token_df.where(F.col("df") > frequent_df).select("field", "token")
    rare = tokens.join(frequent, ["field", "token"], "left_anti")
    freq = tokens.join(frequent, ["field", "token"], "left_semi").select(
        key, F.concat_ws("\u0001", "field", "token").alias("ft")
    )
    signature = freq.groupBy(key).agg(F.array_sort(F.collect_list("ft")).alias("sig"))
    movies = sizes.join(signature, key, "left").select(
        key, "size", F.coalesce("sig", F.array().cast("array<string>")).alias("sig")
    )
    seed_rows = movies.join(seeds.select(key), key, "left_semi").select(
        F.col(key).alias("seed_id"), F.col("size").alias("size_a"), F.col("sig").alias("sig_a")
    )

    # Candidates sharing a rare token with a seed.
    seed_rare = rare.join(seeds.select(key), key, "left_semi").select(
        F.col(key).alias("seed_id"), "field", "token"
    )
    by_rare = (
        seed_rare.join(rare.select(F.col(key).alias("neighbor_id"), "field", "token"), ["field", "token"])
        .where(F.col("seed_id") != F.col("neighbor_id"))
        .groupBy("seed_id", "neighbor_id")
        .agg(F.count(F.lit(1)).alias("rare_shared"))
    )

    # Candidates through signatures: per seed signature S, the k + 1 best movies by
    # (|B| - 2|S and sig(b)|, id), drawn from each overlapping group's k + 1 smallest
    # members and from the k + 1 smallest movies overall.
    group_top = (
        movies.withColumn("pos", F.row_number().over(
            Window.partitionBy("sig").orderBy(F.col("size").asc(), F.col(key).asc())))
        .where(F.col("pos") <= k + 1)
        .select(F.col(key).alias("neighbor_id"), F.col("size").alias("size_b"), F.col("sig").alias("sig_b"))
    )
    classes = seed_rows.select("sig_a").distinct()
    groups = group_top.select("sig_b").distinct()
    overlapping = (
        classes.select("sig_a", F.explode("sig_a").alias("ft"))
        .join(groups.select("sig_b", F.explode("sig_b").alias("ft")), "ft")
        .select("sig_a", "sig_b").distinct()
    )
    from_groups = overlapping.join(group_top, "sig_b")
    smallest = (
        movies.orderBy(F.col("size").asc(), F.col(key).asc()).limit(k + 1)
        .agg(F.collect_list(F.struct(F.col(key).alias("neighbor_id"), F.col("size").alias("size_b"),
                                     F.col("sig").alias("sig_b"))).alias("l"))
        .select("l").scalar()
    )
    from_smallest = classes.select("sig_a", F.explode(smallest).alias("m")).select("sig_a", "m.*")
    class_lists = (
        from_groups.select("sig_a", "neighbor_id", "size_b", "sig_b")
        .unionByName(from_smallest.select("sig_a", "neighbor_id", "size_b", "sig_b"))
        .withColumn("score", F.col("size_b") - 2 * F.size(F.array_intersect("sig_a", "sig_b")))
        .dropDuplicates(["sig_a", "neighbor_id"])
        .withColumn("pos", F.row_number().over(
            Window.partitionBy("sig_a").orderBy(F.col("score").asc(), F.col("neighbor_id").asc())))
        .where(F.col("pos") <= k + 1)
        .select("sig_a", "neighbor_id")
    )
    by_signature = seed_rows.join(class_lists, "sig_a").select("seed_id", "neighbor_id").where(
        F.col("seed_id") != F.col("neighbor_id")
    )

    candidates = (
        by_signature.join(by_rare, ["seed_id", "neighbor_id"], "full")
        .select("seed_id", "neighbor_id", F.coalesce("rare_shared", F.lit(0)).alias("rare_shared"))
    )
    b = movies.select(F.col(key).alias("neighbor_id"), F.col("size").alias("size_b"), F.col("sig").alias("sig_b"))
    scored = (
        candidates.join(seed_rows, "seed_id")
        .join(b, "neighbor_id")
        .withColumn("shared", F.col("rare_shared") + F.size(F.array_intersect("sig_a", "sig_b")))
        .withColumn("d2", F.col("size_a") + F.col("size_b") - 2 * F.col("shared"))
        .withColumn("distance", F.sqrt(F.col("d2").cast("double")))
    )
    return top_k_smallest(scored, "seed_id", "d2", "neighbor_id", k).select(
        "seed_id", "neighbor_id", "rank", "distance"
    )


def _nearest_by_token_join(tokens: DataFrame, sizes: DataFrame, seeds: DataFrame, k: int, key: str) -> DataFrame:
    """The plain exact path: shared counts by a join on every token, plus the
    k + 1 smallest feature sets for movies that share nothing."""
    seed_tokens = tokens.join(seeds.select(key), key, "left_semi").select(
        F.col(key).alias("seed_id"), "field", "token"
    )
    shared = (
        seed_tokens.join(tokens.select(F.col(key).alias("neighbor_id"), "field", "token"), ["field", "token"])
        .where(F.col("seed_id") != F.col("neighbor_id"))
        .groupBy("seed_id", "neighbor_id")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    smallest = (
        sizes.orderBy(F.col("size").asc(), F.col(key).asc()).limit(k + 1)
        .agg(F.collect_list(key).alias("ids")).select("ids").scalar()
    )
    fill = (
        seeds.select(F.col(key).alias("seed_id"), F.explode(smallest).alias("neighbor_id"))
        .where(F.col("seed_id") != F.col("neighbor_id"))
    )
    candidates = fill.join(shared, ["seed_id", "neighbor_id"], "full").select(
        "seed_id", "neighbor_id", F.coalesce("shared", F.lit(0)).alias("shared")
    )
    a = sizes.select(F.col(key).alias("seed_id"), F.col("size").alias("size_a"))
    b = sizes.select(F.col(key).alias("neighbor_id"), F.col("size").alias("size_b"))
    scored = (
        candidates.join(a, "seed_id")
        .join(b, "neighbor_id")
        .withColumn("d2", F.col("size_a") + F.col("size_b") - 2 * F.col("shared"))
        .withColumn("distance", F.sqrt(F.col("d2").cast("double")))
    )
    return top_k_smallest(scored, "seed_id", "d2", "neighbor_id", k).select(
        "seed_id", "neighbor_id", "rank", "distance"
    )


PACKED = "block bigint, ids binary, sizes binary, owners binary, tokens binary"


def _pack(rows: pa.Table) -> pa.Table:
    """One row for a block of movies in id order: ids, feature counts, and their tokens in token order with the movie's place."""
    rows = rows.sort_by("id")
    tokens = rows["tokens"].combine_chunks()
    owners, values = np.repeat(np.arange(len(rows)), tokens.value_lengths().to_numpy()), tokens.flatten().to_numpy()
    order = np.argsort(values, kind="stable")
    parts = {"ids": rows["id"].to_numpy(), "sizes": rows["size"].to_numpy(), "owners": owners[order], "tokens": values[order]}
    return pa.table({"block": rows["block"][:1]} | {name: pa.array([part.tobytes()], pa.binary()) for name, part in parts.items()})


def _nearest_in_block(one: dict, other: dict, lists: BestLists | None, k: int) -> BestLists:
    """The k nearest movies of each seed of ``one``, scored by the negative squared distance, after a look at ``other``."""
    ids, sizes, owners, tokens = (np.frombuffer(one[name].as_buffer(), np.int64) for name in ("ids", "sizes", "owners", "tokens"))
    ids_b, sizes_b, owners_b, tokens_b = (np.frombuffer(other[name].as_buffer(), np.int64) for name in ("ids", "sizes", "owners", "tokens"))
    shared = np.zeros((len(ids), len(ids_b)), np.int32)
    common = np.intersect1d(tokens, tokens_b)
    ends = [np.searchsorted(of, common, side) for of in (tokens, tokens_b) for side in ("left", "right")]
    for low, high, low_b, high_b in zip(*ends):
        shared[owners[low:high, None], owners_b[low_b:high_b]] += 1
    order = (sizes[:, None] + sizes_b - 2 * shared) * len(ids_b) + np.arange(len(ids_b))  # by distance, then id
    order[ids[:, None] == ids_b] = np.iinfo(np.int64).max
    best = np.partition(order, k - 1, axis=1)[:, :k] if k < len(ids_b) else order
    rows, cols = np.nonzero(best < np.iinfo(np.int64).max)
    distance, at = np.divmod(best[rows, cols], len(ids_b))
    lists = lists or BestLists(ids, *empty_lists(len(ids), k))
    lists.add(rows, ids_b[at], -distance.astype(float))
    return lists


def _nearest_by_blocks(tokens: DataFrame, token_df: DataFrame, sizes: DataFrame, seeds: DataFrame, k: int, key: str) -> DataFrame:
    """The exact path for frequent tokens: every seed against every movie, in blocks, with a few numbers per pair."""
    spark = tokens.sparkSession

    def written(table: DataFrame, name: str) -> DataFrame:
        path = new_work_path(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        count = max(1, math.ceil(rows.count() / size))
        return written(rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count))).groupBy("block").applyInArrow(_pack, PACKED), name)

    numbers = written(token_df.select("field", "token", F.monotonically_increasing_id().alias("number")), "token-numbers")
    held = tokens.join(numbers, ["field", "token"]).groupBy(key).agg(F.collect_list("number").alias("tokens"))
    movies = written(sizes.join(held, key, "left").select(
        F.col(key).cast("bigint").alias("id"), F.col("size").cast("bigint").alias("size"), F.coalesce("tokens", F.array().cast("array<bigint>")).alias("tokens")), "movie-tokens")
    found = best_of_pairs(
        blocks(movies.join(seeds.select(F.col(key).alias("id")), "id", "left_semi"), BLOCK_SEEDS, "seed-blocks"),
        blocks(movies, BLOCK_MOVIES, "movie-blocks").drop("block"),
        lambda one, other, lists: _nearest_in_block(one, other, lists, k), BestLists.table, LISTS,
    )
    scored = found.select(F.col("id").alias("seed_id"), F.col("item").alias("neighbor_id"), (-F.col("score")).alias("d2"))
    return top_k_smallest(scored, "seed_id", "d2", "neighbor_id", k).select("seed_id", "neighbor_id", "rank", F.sqrt("d2").alias("distance"))
