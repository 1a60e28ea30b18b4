"""Inputs shared by the plans, and the matching SQL building blocks.

Each plan takes ``(spark, base_dir)``: a session and the folder that holds
the input tables as ``<name>.parquet``.  Most movie plans start from R, the
current ratings folded from the raw log; most joke plans start from J, one
rating per user and joke.

The ``*_CTE`` blocks state the same inputs in plain SQL over tables named
like the inputs; each plan module builds the SQL that checks its plans from
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrec.operators.reshape import joke_cells
from sparkrec.session import new_work_path, write_table
from sparkrec.sources.rating_log import current_ratings
from sparkrec.sources.tables import read_table


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def current_R(spark: SparkSession, base_dir: str) -> DataFrame:
    """R: user_id, movie_id, rating, ts, n_events."""
    return current_ratings(load(spark, base_dir, "movie_ratings"))


def ratings_R(spark: SparkSession, base_dir: str) -> DataFrame:
    """R reduced to user_id, movie_id, rating."""
    return current_R(spark, base_dir).select("user_id", "movie_id", "rating")


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table written once to the shared work folder and read back, for plans that use it several times."""
    path = new_work_path(table.sparkSession, name)
    write_table(table, path)
    return table.sparkSession.read.parquet(path)


def stored_R(spark: SparkSession, base_dir: str) -> DataFrame:
    """user_id, movie_id, rating of R, folded from the raw log once."""
    return stored(ratings_R(spark, base_dir), "current-ratings")


def joke_J(spark: SparkSession, base_dir: str) -> DataFrame:
    """J: user_key, joke_key, rating (mean of a cell's distinct values)."""
    return joke_cells(load(spark, base_dir, "joke_ratings"))


def movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "movies")


# Current ratings: valid events once each, then the latest per pair.
CURRENT_RATINGS_CTE = """
valid_events AS (
  SELECT DISTINCT user_id, movie_id, rating, ts, received_at
  FROM movie_ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5
),
ranked_events AS (
  SELECT *,
         row_number() OVER (PARTITION BY user_id, movie_id
                            ORDER BY ts DESC, received_at DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, movie_id) AS n_events
  FROM valid_events
),
R AS (
  SELECT user_id, movie_id, rating, ts, n_events FROM ranked_events WHERE rn = 1
)"""

# Joke cells: the mean of each (user, joke) cell's distinct non-null ratings.
JOKE_CELLS_CTE = """
J AS (
  SELECT user_key, joke_key, avg(rating) AS rating
  FROM (SELECT DISTINCT user_key, joke_key, rating FROM joke_ratings WHERE rating IS NOT NULL)
  GROUP BY user_key, joke_key
)"""


def with_ctes(*blocks: str) -> str:
    """Join CTE blocks into one WITH clause."""
    return "WITH " + ",\n".join(b.strip() for b in blocks) + "\n"


__all__ = [
    "CURRENT_RATINGS_CTE",
    "JOKE_CELLS_CTE",
    "current_R",
    "joke_J",
    "load",
    "movies",
    "ratings_R",
    "stored",
    "stored_R",
    "with_ctes",
]
