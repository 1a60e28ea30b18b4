"""Reproducible splits by hash uniforms.

Every assignment is a pure function of the row's keys and a seed, so it does
not change with partitioning, row order or retries of lost tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkrec.functions.hashing import hash_uniform

# Buckets of the uniform used to rank users exactly without one global sort task.
RANK_BUCKETS = 4096


def split_rows(ratings: DataFrame, user: str, item: str, train: float = 0.8, seed: int = 123) -> DataFrame:
    """Adds part = 'train' when u(seed, 'split', user, item) < train, else 'test'."""
    u = hash_uniform(seed, "split", user, item)
    return ratings.withColumn("part", F.when(u < F.lit(train), F.lit("train")).otherwise(F.lit("test")))


def split_kfold(ratings: DataFrame, user: str, item: str, k: int = 2, seed: int = 123) -> DataFrame:
    """Adds fold = floor(u(seed, 'fold', user, item) * k), from 0 to k - 1."""
    u = hash_uniform(seed, "fold", user, item)
    return ratings.withColumn("fold", F.floor(u * F.lit(k)).cast("int"))


def split_users(users: DataFrame, user: str, train: float = 0.8, seed: int = 123, exact: bool = False) -> DataFrame:
    """user, part for whole users.

    Without ``exact`` a user is 'test' when u(seed, 'split', user) >= train.
    With ``exact`` the test users are exactly round((1 - train) * n) users
    with the largest u (ties to the larger key).  Ranks are found without a
    global sort: users fall into buckets of u, bucket sizes are summed over
    the few thousand buckets, and only ranks within a bucket need a window.
    """
    u = hash_uniform(seed, "split", user)
    with_u = users.select(user, u.alias("u"))
    if not exact:
        return with_u.select(
            user, F.when(F.col("u") >= F.lit(train), F.lit("test")).otherwise(F.lit("train")).alias("part")
        )
    bucketed = with_u.withColumn("bucket", F.floor(F.col("u") * RANK_BUCKETS).cast("int"))
    sizes = bucketed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    above = sizes.withColumn(
        "offset",
        F.coalesce(
            F.sum("size").over(Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("bucket", "offset")
    n_test = F.round(F.lit(1.0 - train) * with_u.agg(F.count(F.lit(1))).scalar())
    within = Window.partitionBy("bucket").orderBy(F.col("u").desc(), F.col(user).desc())
    ranked = bucketed.join(F.broadcast(above), "bucket").withColumn(
        "rank", F.col("offset") + F.row_number().over(within)
    )
    return ranked.select(
        user, F.when(F.col("rank") <= n_test, F.lit("test")).otherwise(F.lit("train")).alias("part")
    )


def split_given_n(
    cells: DataFrame, user_parts: DataFrame, user: str, item: str, given: int = 30, seed: int = 123
) -> DataFrame:
    """The given-n scheme: train users' rows are 'train'; each test user reveals
    ``given`` rows ('known', the smallest u(seed, 'given', user, item), ties to
    the first item key) and hides the rest ('unknown').  Test users with at
    most ``given`` rows are left out.
    """
    joined = cells.join(user_parts, user, "inner")
    u = hash_uniform(seed, "given", user, item)
    w = Window.partitionBy(user).orderBy(u.asc(), F.col(item).asc())
    per_user = Window.partitionBy(user)
    test = (
        joined.where(F.col("part") == "test")
        .withColumn("pos", F.row_number().over(w))
        .withColumn("n_user", F.count(F.lit(1)).over(per_user))
        .where(F.col("n_user") > given)
        .withColumn("part", F.when(F.col("pos") <= given, F.lit("known")).otherwise(F.lit("unknown")))
        .drop("pos", "n_user")
    )
    return joined.where(F.col("part") == "train").unionByName(test)
