"""Declared schemas and readers for the service's input tables.

Tables are read with a fixed schema, never inferred, so that a column that
changes type fails the read instead of silently changing results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIE_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

MOVIE_DETAILS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("plot", T.StringType()),
    T.StructField("imdb_rating", T.DoubleType()),
    T.StructField("director", T.StringType()),
    T.StructField("rated", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("actors", T.StringType()),
])

JOKES = T.StructType([
    T.StructField("joke_key", T.StringType()),
    T.StructField("joke_text", T.StringType()),
])

JOKE_RATINGS = T.StructType([
    T.StructField("user_key", T.StringType()),
    T.StructField("joke_key", T.StringType()),
    T.StructField("rating", T.DoubleType()),
])

JOKE_PANEL = T.StructType([
    T.StructField("rating_id", T.LongType()),
    T.StructField("user_key", T.StringType()),
    T.StructField("joke_key", T.StringType()),
    T.StructField("rating", T.DoubleType()),
])

RATING_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("raw_line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "movie_ratings": MOVIE_RATINGS,
    "movies": MOVIES,
    "movie_details": MOVIE_DETAILS,
    "jokes": JOKES,
    "joke_ratings": JOKE_RATINGS,
    "joke_panel": JOKE_PANEL,
    "rating_lines": RATING_LINES,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of one table under a data folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
