"""Small hand-checkable inputs shared by the tests."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import SparkSession

# Five users rating four items (user, item, rating); blank cells are unrated.
SMALL_MATRIX = [
    (1, 10, 5.0), (1, 20, 3.0), (1, 40, 1.0),
    (2, 10, 4.0), (2, 30, 2.0), (2, 40, 1.0),
    (3, 10, 1.0), (3, 20, 1.0), (3, 30, 5.0),
    (4, 10, 2.0), (4, 20, 2.0), (4, 30, 4.0), (4, 40, 1.0),
    (5, 20, 4.0), (5, 30, 3.0),
]


def small_ratings(spark: SparkSession, user: str = "user_id", item: str = "movie_id"):
    return spark.createDataFrame(SMALL_MATRIX, f"{user} bigint, {item} bigint, rating double")


def write_small_tables(spark: SparkSession, folder: str) -> str:
    """Write SMALL_MATRIX as a rating log plus a catalogue under ``folder``; return it."""
    t0 = datetime.datetime(2020, 1, 1)
    log = [(u, m, r, 1_600_000_000 + i, t0 + datetime.timedelta(seconds=i)) for i, (u, m, r) in enumerate(SMALL_MATRIX)]
    spark.createDataFrame(log, "user_id bigint, movie_id bigint, rating double, ts bigint, received_at timestamp") \
        .coalesce(1).write.parquet(os.path.join(folder, "movie_ratings.parquet"))
    movies = [(10, "Ten (1990)", "Drama"), (20, "Twenty (1991)", "Comedy"), (30, "Thirty (1992)", "Drama"),
              (40, "Forty (1993)", "Horror")]
    spark.createDataFrame(movies, "movie_id bigint, title string, genres string") \
        .coalesce(1).write.parquet(os.path.join(folder, "movies.parquet"))
    return folder
