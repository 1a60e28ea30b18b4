"""Reshaping and per-user normalisation of rating tables.

Per-user statistics are windows partitioned by the user key, so each user's
rows stay in one task and no user-sized table is collected.  A user holds a
bounded number of items here (at most one row per item), so the partition
of even the most active user is bounded by the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkrec.functions.hashing import hash_uniform
from sparkrec.functions.stats import ZERO_VARIANCE
from sparkrec.session import task_count

# Spark refuses to pivot more than this many values; the wide form is only
# for a bounded item set.
PIVOT_LIMIT = 10000


def joke_cells(raw: DataFrame) -> DataFrame:
    """J: one rating per (user_key, joke_key), the mean of its distinct non-null values.

    Exact copies collapse before averaging; conflicting copies average.  The
    rows are dealt by user, so that the de-duplication, the mean and any later
    step per user share one shuffle, into parts that grow in number, not in size.
    """
    return (
        raw.where(F.col("rating").isNotNull())
        .select("user_key", "joke_key", "rating")
        .repartition(task_count(raw), "user_key")
        .dropDuplicates(["user_key", "joke_key", "rating"])
        .groupBy("user_key", "joke_key")
        .agg(F.avg("rating").alias("rating"))
    )


def pivot_wide(cells: DataFrame, row_key: str, col_key: str, values: list[str]) -> DataFrame:
    """Long to wide with one column per value of ``col_key`` (a bounded, explicit list)."""
    if len(values) > PIVOT_LIMIT:
        raise ValueError(f"refusing to pivot {len(values)} columns; keep ratings in long form")
    return cells.groupBy(row_key).pivot(col_key, values).agg(F.first("rating"))


def unpivot_long(wide: DataFrame, row_key: str, col_key: str) -> DataFrame:
    """Wide to long, keeping empty cells as null ratings."""
    value_cols = [c for c in wide.columns if c != row_key]
    return wide.unpivot([row_key], value_cols, col_key, "rating")


def normalize_center(ratings: DataFrame, user: str) -> DataFrame:
    """Adds user_mean and value = rating - user_mean."""
    w = Window.partitionBy(user)
    return ratings.withColumn("user_mean", F.avg("rating").over(w)).withColumn(
        "value", F.col("rating") - F.col("user_mean")
    )


def safe_deviation(sd):
    """A deviation that is undefined or ~0 becomes 1, so z-scores never divide by zero."""
    return F.when(sd.isNull() | F.isnan(sd) | (sd <= ZERO_VARIANCE), F.lit(1.0)).otherwise(sd)


def normalize_zscore(ratings: DataFrame, user: str) -> DataFrame:
    """Adds user_mean, user_sd (sample, with the safe replacement) and the z-score value."""
    w = Window.partitionBy(user)
    return (
        ratings.withColumn("user_mean", F.avg("rating").over(w))
        .withColumn("user_sd", safe_deviation(F.stddev_samp("rating").over(w)))
        .withColumn("value", (F.col("rating") - F.col("user_mean")) / F.col("user_sd"))
    )


def filter_active(ratings: DataFrame, key: str, more_than: int) -> DataFrame:
    """Rows of keys with strictly more than ``more_than`` rows (a count, then a semi join)."""
    active = ratings.groupBy(key).count().where(F.col("count") > more_than).select(key)
    return ratings.join(active, key, "left_semi")


def mask_cells(ratings: DataFrame, user: str, item: str, p: float, seed: int) -> DataFrame:
    """Hide each cell independently with probability p, by a hash of its keys."""
    masked = hash_uniform(seed, "mask", user, item) < F.lit(p)
    return ratings.select(
        user,
        item,
        masked.alias("masked"),
        F.when(masked, F.lit(None).cast("double")).otherwise(F.col("rating")).alias("rating"),
        F.col("rating").alias("original"),
    )


def pivot_strict(cells: DataFrame, row_key: str, col_key: str, values: list[str]) -> DataFrame:
    """Long to wide like ``pivot_wide``, but a repeated (row, column) cell fails the job."""
    counted = cells.withColumn("n_cell", F.count(F.lit(1)).over(Window.partitionBy(row_key, col_key)))
    checked = counted.withColumn(
        "rating",
        F.when(F.col("n_cell") > 1, F.raise_error(F.lit("repeated cell in a one-rating-per-cell matrix")))
        .otherwise(F.col("rating")),
    ).drop("n_cell")
    return pivot_wide(checked, row_key, col_key, values)


def impute_global_mean(cells: DataFrame, ratings: DataFrame, keys: list[str]) -> DataFrame:
    """Requested cells with their observed rating, or the mean rating where unrated."""
    mu = ratings.agg(F.avg("rating")).scalar()
    observed = ratings.select(*keys, F.col("rating").alias("observed"))
    return cells.select(*keys).join(observed, keys, "left").select(
        *keys, F.coalesce("observed", mu).alias("rating"), F.col("observed").isNull().alias("imputed")
    )


def item_rating_vectors(ratings: DataFrame, items: DataFrame, item: str) -> DataFrame:
    """The ratings of a chosen set of items (a semi join; the chosen set may be any size)."""
    return ratings.join(items.select(item).distinct(), item, "left_semi")
