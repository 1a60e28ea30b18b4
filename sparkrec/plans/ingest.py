"""Ingestion plans: the raw rating log and the legacy line export.

Jobs that write tables put them under a fresh folder of the shared work
area (``spark.checkpoint.dir``) and return the table as read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.plans.common import CURRENT_RATINGS_CTE, current_R, load, with_ctes
from sparkrec.session import new_work_path
from sparkrec.sources import legacy_export
from sparkrec.sources.current_table import CurrentRatingsTable
from sparkrec.sources.rating_log import EVENT_COLUMNS, classify_events, is_valid_rating, rating_history
from sparkrec.sources.tables import MOVIE_RATINGS


def ingest_rating_log(spark: SparkSession, log: DataFrame, out_dir: str) -> DataFrame:
    """Write invalid rows to ``out_dir/quarantine`` (with a reason) and the distinct
    valid rows to ``out_dir/history``; return the history as read back."""
    tagged = classify_events(log)
    tagged.where(F.col("reason").isNotNull()).write.mode("errorifexists").partitionBy("reason").parquet(
        os.path.join(out_dir, "quarantine")
    )
    history_path = os.path.join(out_dir, "history")
    rating_history(log).write.mode("errorifexists").parquet(history_path)
    return spark.read.schema(MOVIE_RATINGS).parquet(history_path)


def ingest_movie_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean typed rating history: each distinct valid event once, invalid rows quarantined."""
    log = load(spark, base_dir, "movie_ratings")
    return ingest_rating_log(spark, log, new_work_path(spark, "ingest")).select(*EVENT_COLUMNS)


INGEST_MOVIE_RATINGS_SQL = """
SELECT DISTINCT user_id, movie_id, rating, ts, (received_at AT TIME ZONE 'UTC') AS received_at FROM movie_ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5
"""


def current_movie_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the whole rating log into an empty current-ratings table; return the table."""
    table = CurrentRatingsTable(spark, new_work_path(spark, "current-ratings"))
    table.upsert(load(spark, base_dir, "movie_ratings"), version=0)
    return table.current().select("user_id", "movie_id", "rating", "ts", "n_events")


CURRENT_MOVIE_RATINGS_SQL = with_ctes(CURRENT_RATINGS_CTE) + """
SELECT user_id, movie_id, rating, ts, n_events::BIGINT AS n_events FROM R
"""


def parse_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the legacy export; unparseable lines are written to a quarantine.

    Lines are parsed once and written as one table split by validity: the
    invalid part is the quarantine (line_no, raw_line), the valid part is
    read back as the result.
    """
    lines = load(spark, base_dir, "rating_lines")
    out = new_work_path(spark, "parsed-lines")
    parsed = legacy_export.parse_lines(lines)
    parsed.write.mode("errorifexists").partitionBy("valid").parquet(out)
    return spark.read.schema(parsed.schema).parquet(out).where("valid").select("line_no", *legacy_export.CSV_COLUMNS)


PARSED_LINES_CTE = r"""
LS AS (SELECT line_no, string_split(regexp_replace(raw_line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '::') AS f
       FROM rating_lines),
LF AS (SELECT line_no,
              regexp_replace(f[1], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS a,
              regexp_replace(f[2], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS b,
              regexp_replace(f[3], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS c,
              regexp_replace(f[4], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS d
       FROM LS WHERE len(f) = 4),
PL AS (SELECT line_no, TRY_CAST(a AS BIGINT) AS user_id, TRY_CAST(b AS BIGINT) AS movie_id,
              TRY_CAST(c AS DOUBLE) AS rating, TRY_CAST(d AS BIGINT) AS ts
       FROM LF
       WHERE regexp_full_match(a, '[+-]?[0-9]+') AND regexp_full_match(b, '[+-]?[0-9]+')
         AND regexp_full_match(c, '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(d, '[+-]?[0-9]+')
         AND TRY_CAST(a AS BIGINT) IS NOT NULL AND TRY_CAST(b AS BIGINT) IS NOT NULL
         AND TRY_CAST(d AS BIGINT) IS NOT NULL AND coalesce(isfinite(TRY_CAST(c AS DOUBLE)), false))"""

PARSE_RATING_LINES_SQL = with_ctes(PARSED_LINES_CTE) + "SELECT line_no, user_id, movie_id, rating, ts FROM PL"


def convert_lines_to_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the valid legacy lines as a header CSV folder; return that CSV read back, typed."""
    lines = load(spark, base_dir, "rating_lines")
    path = new_work_path(spark, "ratings-csv")
    legacy_export.write_ratings_csv(legacy_export.parsed_ratings(lines), path)
    return legacy_export.read_ratings_csv(spark, path)


CONVERT_LINES_TO_CSV_SQL = with_ctes(PARSED_LINES_CTE) + "SELECT user_id, movie_id, rating, ts FROM PL"


def backfill_legacy_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ratings of the log and the legacy export as one table, the latest rating per pair.

    On equal times the log beats the export, and a later export line an earlier
    one.  Lines that cannot be parsed or lie off the star scale go to a quarantine.
    """
    out = new_work_path(spark, "backfill")
    lines = legacy_export.parse_lines(load(spark, base_dir, "rating_lines"))
    accepted = F.col("valid") & is_valid_rating()
    lines.where(~F.coalesce(accepted, F.lit(False))).select("line_no", "raw_line").write.parquet(os.path.join(out, "quarantine"))
    pair = ["user_id", "movie_id"]
    legacy = lines.where(accepted).select(*pair, F.struct("ts", F.lit(0).alias("from_log"), "line_no", "rating").alias("event"))
    log = current_R(spark, base_dir).select(
        *pair, F.struct("ts", F.lit(1).alias("from_log"), F.lit(0).cast("bigint").alias("line_no"), "rating").alias("event")
    )
    merged = log.unionByName(legacy).groupBy(*pair).agg(F.max("event").alias("event"))
    source = F.when(F.col("event.from_log") == 1, "log").otherwise("legacy").alias("source")
    merged.select(*pair, "event.rating", "event.ts", source).write.parquet(os.path.join(out, "ratings"))
    return spark.read.parquet(os.path.join(out, "ratings"))


BACKFILL_LEGACY_RATINGS_SQL = with_ctes(CURRENT_RATINGS_CTE, PARSED_LINES_CTE, """
BOTH_SOURCES AS (SELECT user_id, movie_id, rating, ts, 'log' AS source, 0 AS line_no FROM R
                 UNION ALL SELECT user_id, movie_id, rating, ts, 'legacy', line_no FROM PL WHERE rating BETWEEN 0.5 AND 5)""") + """
SELECT user_id, movie_id, rating, ts, source FROM BOTH_SOURCES
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, source DESC, line_no DESC) = 1
"""
