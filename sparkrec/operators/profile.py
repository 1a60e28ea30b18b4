"""Profiling operators over a ratings DataFrame.

All of them are single aggregations (partial on the map side, final after
one shuffle on the group key) or reuse a per-key aggregate, so none of them
collects a user- or movie-sized table anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from sparkrec.functions.stats import equal_width_histogram, histogram_bin


def table_shape(named: dict[str, DataFrame]) -> DataFrame:
    """table_name, n_rows, n_columns for each named table (one count per table)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            F.col("n_rows").cast("bigint"),
            F.lit(len(df.columns)).cast("bigint").alias("n_columns"),
        )
        for name, df in named.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def matrix_density(ratings: DataFrame, user: str, item: str) -> DataFrame:
    """n_ratings, n_users, n_movies, density, sparsity, mean_rating of a ratings table.

    Density is ratings / (users * items) in double precision; the exact
    distinct counts are partial aggregations, not a collected set.
    """
    agg = ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct(user).alias("n_users"),
        F.count_distinct(item).alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
    )
    density = F.col("n_ratings").cast("double") / (
        F.col("n_users").cast("double") * F.col("n_movies").cast("double")
    )
    return agg.select(
        F.col("n_ratings").cast("bigint"),
        F.col("n_users").cast("bigint"),
        F.col("n_movies").cast("bigint"),
        density.alias("density"),
        (F.lit(1.0) - density).alias("sparsity"),
        "mean_rating",
    )


def null_counts(df: DataFrame) -> DataFrame:
    """column_name, n_missing for every column: null, or NaN for floating columns."""
    exprs = []
    for field in df.schema.fields:
        col = F.col(field.name)
        missing = col.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(col)
        exprs.append(F.count_if(missing).cast("bigint").alias(field.name))
    wide = df.agg(*exprs)
    return wide.unpivot([], [f.name for f in df.schema.fields], "column_name", "n_missing")


def item_rating_stats(ratings: DataFrame, key: str) -> DataFrame:
    """key, n_ratings, mean_rating: count and mean rating per key."""
    return ratings.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
    )


def describe_numeric(df: DataFrame, col: str) -> DataFrame:
    """n, mean, stddev (sample), min, q1, median, q3, max, with interpolated quartiles.

    ``percentile`` keeps a value-to-count map per aggregation buffer, so its
    memory follows the number of distinct values, not the number of rows.
    """
    c = F.col(col)
    q = F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return df.agg(
        F.count(c).cast("bigint").alias("n"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).cast("double").alias("min"),
        q.alias("q"),
        F.max(c).cast("double").alias("max"),
    ).select("n", "mean", "stddev", "min",
             F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "max")


def count_summary(counts: DataFrame, col: str) -> DataFrame:
    """n_users, min, q1, median, mean, q3, max of a per-user count column."""
    d = describe_numeric(counts, col)
    return d.select(
        F.col("n").alias("n_users"), "min", "q1", "median", "mean", "q3", "max"
    )


def top_by_count(stats: DataFrame, key: str, count_col: str, n: int) -> DataFrame:
    """The n keys with the largest count, ties to the smaller key, with rank 1..n.

    A global ``orderBy(...).limit(n)`` plans as TakeOrderedAndProject: each
    partition keeps its own top n and only n rows per partition move.
    """
    top = stats.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col(count_col).desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def joint_bins(stats: DataFrame, x: str, y: str, bins: int, x_name: str, y_name: str) -> DataFrame:
    """Counts of rows over a bins x bins grid of equal-width bins on x and y."""
    xb = stats.agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
    yb = stats.agg(F.min(y).alias("lo"), F.max(y).alias("hi"))
    x_lo, x_hi = xb.select("lo").scalar(), xb.select("hi").scalar()
    y_lo, y_hi = yb.select("lo").scalar(), yb.select("hi").scalar()
    return (
        stats.select(
            histogram_bin(F.col(x).cast("double"), x_lo.cast("double"), x_hi.cast("double"), bins).alias(x_name),
            histogram_bin(F.col(y).cast("double"), y_lo.cast("double"), y_hi.cast("double"), bins).alias(y_name),
        )
        .groupBy(x_name, y_name)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_movies"))
    )


def histogram(spark: SparkSession, values: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram of one column (see ``equal_width_histogram``)."""
    return equal_width_histogram(spark, values.select(F.col(col).cast("double").alias(col)), col, bins)


def marginal_totals(ratings: DataFrame, user: str, item: str) -> DataFrame:
    """axis, id, rating_sum, n_ratings for every user and every item."""
    def side(key: str, label: str) -> DataFrame:
        return ratings.groupBy(key).agg(
            F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).cast("bigint").alias("n_ratings")
        ).select(F.lit(label).alias("axis"), F.col(key).alias("id"), "rating_sum", "n_ratings")
    return side(user, "user").unionByName(side(item, "movie"))


def first_by(df: DataFrame, order: list[Column]) -> DataFrame:
    """The single first row under ``order`` (a top-1 that moves one row per partition)."""
    return df.orderBy(*order).limit(1)
