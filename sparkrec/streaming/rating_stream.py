"""Keep current ratings and per-movie statistics up to date from the rating log stream.

The stream reads the log with its declared schema and hands each micro-batch to
the current-ratings table, which the batch job uses as well.  The streaming
checkpoint records which input files a batch covered, and the table may take a
batch twice, so nothing is lost or counted double after a restart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sparkrec.sources.current_table import CurrentRatingsTable
from sparkrec.sources.tables import MOVIE_RATINGS


def rating_log_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                      max_files_per_trigger: int = 1) -> DataFrame:
    """The rating log under ``source_dir`` as a stream with the declared schema."""
    reader = spark.readStream.schema(MOVIE_RATINGS).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source_dir)


def run_rating_stream(spark: SparkSession, source_dir: str, root: str, file_glob: str | None = None,
                      max_files_per_trigger: int = 1) -> CurrentRatingsTable:
    """Consume every file available now, then stop; progress is kept in ``root/_checkpoint``.

    Running it again with the same root resumes after the last finished batch.
    """
    table = CurrentRatingsTable(spark, root)
    stream = rating_log_stream(spark, source_dir, file_glob, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(table.upsert)
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table
