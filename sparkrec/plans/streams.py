"""Streaming plans: the rating log consumed as a stream into current ratings and movie statistics.

Each plan runs the stream over every log file available now under a fresh
state folder, then returns the final table.  Running the stream again on the
same folder resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrec.plans.common import CURRENT_RATINGS_CTE, with_ctes
from sparkrec.session import new_work_path
from sparkrec.sources.current_table import CurrentRatingsTable
from sparkrec.sources.fs import is_folder
from sparkrec.streaming.rating_stream import run_rating_stream

LOG_FILE = "movie_ratings.parquet"
# Part files of a folder table that one micro-batch takes.
FILES_PER_BATCH = 64


def stream_rating_log(spark: SparkSession, base_dir: str, root: str) -> CurrentRatingsTable:
    """Consume the rating log, stored as one file or as a folder of part files."""
    path = f"{base_dir}/{LOG_FILE}"
    if is_folder(spark, path):
        return run_rating_stream(spark, path, root, max_files_per_trigger=FILES_PER_BATCH)
    return run_rating_stream(spark, base_dir, root, LOG_FILE)


def stream_upsert_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current-ratings table kept up to date from the log read as a stream."""
    table = stream_rating_log(spark, base_dir, new_work_path(spark, "rating-stream"))
    return table.current().select("user_id", "movie_id", "rating", "ts")


STREAM_UPSERT_RATINGS_SQL = with_ctes(CURRENT_RATINGS_CTE) + "SELECT user_id, movie_id, rating, ts FROM R"


def stream_movie_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-movie count and mean over current ratings, maintained from the log stream."""
    table = stream_rating_log(spark, base_dir, new_work_path(spark, "movie-stats-stream"))
    return table.movie_stats()


STREAM_MOVIE_STATS_SQL = with_ctes(CURRENT_RATINGS_CTE) + """
SELECT movie_id, count(*)::BIGINT AS n_ratings, avg(rating) AS mean_rating FROM R GROUP BY movie_id
"""
