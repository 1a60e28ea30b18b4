"""Item-item similarity over shared raters, as joins and partial aggregates.

Every similarity is one aggregate of moment sums over co-rated entries
(see ``sparkrec.functions.stats``), keyed by the item pair.  Pairs come from
a self-join on the rater:

* ``seed_pair_moments`` pairs a few seed items with everything their raters
  rated (linear in the seeds' raters' ratings).
* ``all_pair_moments`` pairs every item with every other.  A rater with d
  items contributes d^2 / 2 pairs, so a heavy rater is split into chunks of
  at most ``chunk`` items; chunk pairs become separate join keys and
  separate tasks, so no single task holds one rater's whole quadratic.
  The item-pair aggregate is partial on the map side, so the hot item's
  many contributions are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkrec.functions.stats import moment_sums, pearson_from_sums

# Items per chunk of one rater in the pair self-join.
DEFAULT_CHUNK = 2000


def seed_pair_moments(
    ratings: DataFrame, seeds: DataFrame, user: str, item: str, value: str = "rating"
) -> DataFrame:
    """seed_id, item, n, sx, sy, sxx, syy, sxy for each seed and every other item.

    ``seeds`` is a bounded list of item ids (column ``item``); it is broadcast.
    """
    seed_rows = ratings.join(F.broadcast(seeds.select(item)), item, "left_semi").select(
        user, F.col(item).alias("seed_id"), F.col(value).alias("x")
    )
    others = ratings.select(user, item, F.col(value).alias("y"))
    pairs = seed_rows.join(others, user).where(F.col(item) != F.col("seed_id"))
    return pairs.groupBy("seed_id", item).agg(*moment_sums(F.col("x"), F.col("y")))


def chunked(ratings: DataFrame, user: str, item: str, chunk: int) -> DataFrame:
    """Adds n_chunks (per user) and chunk (per row) for splitting heavy users."""
    degree = ratings.groupBy(user).agg(F.count(F.lit(1)).alias("deg"))
    n_chunks = F.greatest(F.lit(1), F.ceil(F.col("deg") / F.lit(chunk))).cast("int")
    return (
        ratings.join(degree, user)
        .withColumn("n_chunks", n_chunks)
        .withColumn("chunk", F.pmod(F.xxhash64(F.col(item)), F.col("n_chunks")).cast("int"))
        .drop("deg")
    )


def all_pair_moments(
    ratings: DataFrame, user: str, item: str, value: str = "rating", chunk: int = DEFAULT_CHUNK
) -> DataFrame:
    """a, b (a < b), n, sx, sy, sxx, syy, sxy for every pair of items with a shared rater."""
    rows = chunked(ratings.select(user, item, value), user, item, chunk)
    peers = F.sequence(F.lit(0), F.col("n_chunks") - 1)
    left = rows.select(
        user, F.col("chunk").alias("c_a"), F.explode(peers).alias("c_b"),
        F.col(item).alias("a"), F.col(value).alias("x"),
    )
    right = rows.select(
        user, F.explode(peers).alias("c_a"), F.col("chunk").alias("c_b"),
        F.col(item).alias("b"), F.col(value).alias("y"),
    )
    pairs = left.join(right, [user, "c_a", "c_b"]).where(F.col("a") < F.col("b"))
    return pairs.groupBy("a", "b").agg(*moment_sums(F.col("x"), F.col("y")))


def mirrored(pair_scores: DataFrame, cols: list[str]) -> DataFrame:
    """Both directions of each (a, b) pair as (item, neighbor, cols...)."""
    fwd = pair_scores.select(F.col("a").alias("item"), F.col("b").alias("neighbor"), *cols)
    back = pair_scores.select(F.col("b").alias("item"), F.col("a").alias("neighbor"), *cols)
    return fwd.unionByName(back)


def top_k(scored: DataFrame, group: str, score: str, tie: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The k rows per group with the highest score rounded to 9 places, ties to the smaller ``tie``."""
    w = Window.partitionBy(group).orderBy(F.round(F.col(score), 9).desc(), F.col(tie).asc())
    return scored.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def top_k_smallest(scored: DataFrame, group: str, score: str, tie: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The k rows per group with the smallest score, ties to the smaller ``tie``."""
    w = Window.partitionBy(group).orderBy(F.col(score).asc(), F.col(tie).asc())
    return scored.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def pearson(prefix: str = "") -> Column:
    return pearson_from_sums(prefix)


def exact_pair_moments(ratings: DataFrame, pairs: DataFrame, user: str, item: str,
                       value: str = "rating") -> DataFrame:
    """Exact moment sums for a given list of item pairs (a, b).

    Each pair is driven from its item with fewer ratings (``pairs`` carries
    ``n_a`` and ``n_b``): that item's raters are looked up in the other
    item's ratings, so a pair with the hot item costs the other item's size.
    """
    small_first = pairs.select(
        F.when(F.col("n_a") <= F.col("n_b"), F.col("a")).otherwise(F.col("b")).alias("s"),
        F.when(F.col("n_a") <= F.col("n_b"), F.col("b")).otherwise(F.col("a")).alias("t"),
        F.col("a"), F.col("b"),
    )
    xs = ratings.select(user, F.col(item).alias("s"), F.col(value).alias("vs"))
    ys = ratings.select(user, F.col(item).alias("t"), F.col(value).alias("vt"))
    joined = small_first.join(xs, "s").join(ys, [user, "t"])
    x = F.when(F.col("s") == F.col("a"), F.col("vs")).otherwise(F.col("vt"))
    y = F.when(F.col("s") == F.col("a"), F.col("vt")).otherwise(F.col("vs"))
    return joined.groupBy("a", "b").agg(*moment_sums(x, y))


def sampled_raters(ratings: DataFrame, sizes: DataFrame, user: str, item: str, raters: int) -> DataFrame:
    """The ratings of about ``raters`` users per item, and every rating of items with no more.

    One hash of the user decides for all items, so the samples of two items
    hold the same users wherever they can.  ``sizes`` has the item and ``n``.
    """
    draw = F.pmod(F.xxhash64(user), F.lit(1 << 30)) / F.lit(1 << 30)
    return ratings.join(sizes, item).where(draw * F.col("n") < raters).select(ratings.columns)


def approx_pearson_neighbors(ratings: DataFrame, sizes: DataFrame, user: str, item: str, k: int, folder: str,
                             raters: int = 2000, candidates: int = 20) -> DataFrame:
    """item, neighbor, rank, corr, n_common: approximate top-k by Pearson, exact values.

    ``sizes`` lists the items to compare, with their number of ratings ``n``.
    Correlations over a sample of each item's raters give every item its
    ``candidates`` best partners.  Pairs with an item that has more than
    ``raters`` ratings are then scored again over all their common raters; the
    sample held all of the others'.  ``folder`` takes the candidates and is shared.
    """
    rough = all_pair_moments(sampled_raters(ratings, sizes, user, item, raters), user, item)
    scored = rough.withColumn("corr", pearson_from_sums()).where(F.col("corr").isNotNull()).withColumnRenamed("n", "n_common")
    shortlist = top_k(mirrored(scored, ["corr", "n_common"]), "item", "corr", "neighbor", candidates)
    shortlist.groupBy(F.least("item", "neighbor").alias("a"), F.greatest("item", "neighbor").alias("b")).agg(
        F.first("corr").alias("corr"), F.first("n_common").alias("n_common")
    ).join(sizes.select(F.col(item).alias("a"), F.col("n").alias("n_a")), "a").join(
        sizes.select(F.col(item).alias("b"), F.col("n").alias("n_b")), "b"
    ).write.parquet(folder)
    pairs = ratings.sparkSession.read.parquet(folder)
    whole = F.greatest("n_a", "n_b") <= raters
    again = exact_pair_moments(ratings, pairs.where(~whole), user, item).withColumn("corr", pearson_from_sums())
    exact = pairs.where(whole).select("a", "b", "corr", "n_common").unionByName(
        again.where(F.col("corr").isNotNull()).select("a", "b", "corr", F.col("n").alias("n_common"))
    ).withColumn("n_common", F.col("n_common").cast("bigint"))
    return top_k(mirrored(exact, ["corr", "n_common"]), "item", "corr", "neighbor", k)
