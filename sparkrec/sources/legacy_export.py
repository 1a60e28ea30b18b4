"""The legacy ratings export: one 'user::movie::rating::ts' text line per row.

Parsing is all column expressions (one pattern, split, try_cast), so it
runs in whole-stage code generation with no Python in the row path.  A line
is valid when, after stripping, it splits on '::' into exactly four fields
and, each field trimmed, the first, second and fourth are signed 64-bit
integers and the third is a finite decimal number.  Every other line goes to
the quarantine with its line number and raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space the export may put around a line or a field.
SPACE = r"[ \t\r\n]"
# A valid line: integer, integer, decimal and integer fields separated by '::',
# each optionally surrounded by white space.
LINE = (
    r"^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*::[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*::"
    r"[ \t\r\n]*([+-]?[0-9]+(?:\.[0-9]+)?)[ \t\r\n]*::[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*$"
)

RATINGS_CSV_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])
CSV_COLUMNS = [f.name for f in RATINGS_CSV_SCHEMA.fields]


def parse_lines(lines: DataFrame) -> DataFrame:
    """line_no, raw_line, user_id, movie_id, rating, ts, valid for every line.

    One pattern checks the whole line's shape (four '::'-separated fields,
    optional white space around each, integer, integer, decimal, integer);
    only then is the line split and its fields cast.  A 64-bit overflow makes
    the cast null and the line invalid, as does a rating too long for a double.
    """
    raw = F.col("raw_line")
    shaped = raw.rlike(LINE)
    fields = F.split(F.regexp_replace(raw, SPACE, ""), "::")
    out = lines.select(
        "line_no", "raw_line",
        F.when(shaped, F.get(fields, 0).try_cast("bigint")).alias("user_id"),
        F.when(shaped, F.get(fields, 1).try_cast("bigint")).alias("movie_id"),
        F.when(shaped, F.get(fields, 2).try_cast("double")).alias("rating"),
        F.when(shaped, F.get(fields, 3).try_cast("bigint")).alias("ts"),
    )
    valid = (
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
        & F.coalesce(F.abs("rating") < float("inf"), F.lit(False)) & F.col("ts").isNotNull()
    )
    return out.withColumn("valid", valid)


def parsed_ratings(lines: DataFrame) -> DataFrame:
    """line_no, user_id, movie_id, rating, ts for every valid line (repeats kept)."""
    return parse_lines(lines).where("valid").select("line_no", *CSV_COLUMNS)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """line_no, raw_line of every line that cannot be parsed."""
    return parse_lines(lines).where(~F.col("valid")).select("line_no", "raw_line")


def write_ratings_csv(ratings: DataFrame, path: str) -> None:
    """Write user_id, movie_id, rating, ts as UTF-8 CSV files with one header row each."""
    (ratings.select(*CSV_COLUMNS).write.mode("errorifexists")
     .option("header", True).option("encoding", "UTF-8").csv(path))


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV folder back with its header and a declared schema; malformed rows fail the read."""
    return (spark.read.schema(RATINGS_CSV_SCHEMA).option("header", True).option("mode", "FAILFAST")
            .option("enforceSchema", False).csv(path))
