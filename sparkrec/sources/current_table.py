"""The current-ratings table, kept up to date by idempotent upserts from batches and streams.

Pairs of user and movie are hashed into a fixed number of buckets:

    <root>/buckets=<n>/events/bucket=<b>/batch=<v>/   the distinct valid events of every batch
    <root>/buckets=<n>/current/bucket=<b>/            the latest rating per pair
    <root>/buckets=<n>/movie_stats/bucket=<b>/        each bucket's current ratings per movie

A batch first stores its events, then folds the stored events of the buckets it
touches, and Spark replaces just those partitions.  Events of earlier batches are
never rewritten, so a batch that failed at any point is mended by applying it
again, and one applied twice changes nothing.  A reader should not span an upsert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.session import task_count
from sparkrec.sources.fs import exists, list_names
from sparkrec.sources.rating_log import EVENT_COLUMNS, PAIR_KEY, valid_events

SCHEMAS = {
    "events": "user_id bigint, movie_id bigint, rating double, ts bigint, received_at timestamp, bucket int, batch bigint",
    "current": "user_id bigint, movie_id bigint, rating double, ts bigint, received_at timestamp, n_events bigint, bucket int",
    "movie_stats": "movie_id bigint, n_ratings bigint, rating_sum double, bucket int",
}


class CurrentRatingsTable:
    """The table under ``root``; ``buckets`` is fixed when it is first written, about one per GB of events expected."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        stored = [name for name in list_names(spark, root) if name.startswith("buckets=")]
        self.buckets = int(stored[0].split("=")[1]) if stored else buckets
        self.folder = f"{root}/buckets={self.buckets}"

    def current(self) -> DataFrame:
        """user_id, movie_id, rating, ts, received_at and n_events after the last batch."""
        return self._read("current").drop("bucket")

    def movie_stats(self) -> DataFrame:
        """movie_id, n_ratings and mean_rating over the current ratings."""
        total = self._read("movie_stats").groupBy("movie_id").agg(
            F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").alias("rating_sum")
        )
        return total.select("movie_id", "n_ratings", (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating"))

    def upsert(self, batch: DataFrame, version: int) -> None:
        """Merge raw log rows as batch ``version``; the same version may come again, with the same rows."""
        fresh = _dealt(valid_events(batch).withColumn("bucket", self._bucket()), self.buckets, task_count(batch))
        self._replace("events", fresh.dropDuplicates(["bucket", "part", *EVENT_COLUMNS]).drop("part").withColumn("batch", F.lit(version)), ["bucket", "batch"])
        events = self._read("events")
        touched = [row.bucket for row in events.where(F.col("batch") == version).select("bucket").distinct().collect()]
        if touched:
            in_touched = F.col("bucket").isin(touched)
            stored = events.where(in_touched)
            self._replace("current", latest_ratings(_dealt(stored, len(touched), task_count(stored))))
            self._replace("movie_stats", self._read("current").where(in_touched).groupBy("bucket", "movie_id").agg(
                F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("rating_sum")).repartition(len(touched), "bucket"))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*PAIR_KEY), F.lit(self.buckets)).cast("int")

    def _read(self, kind: str) -> DataFrame:
        path = f"{self.folder}/{kind}"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], SCHEMAS[kind])
        return self.spark.read.schema(SCHEMAS[kind]).parquet(path)

    def _replace(self, kind: str, rows: DataFrame, partitions: tuple[str, ...] | list[str] = ("bucket",)) -> None:
        """Write the rows in place of the partitions they belong to, and of no others."""
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(f"{self.folder}/{kind}")


def _dealt(events: DataFrame, buckets: int, tasks: int) -> DataFrame:
    """The events of each bucket dealt by pair into as many parts (``part``) as about ``tasks`` tasks in all need."""
    parts = -(-tasks // buckets)
    return events.withColumn("part", F.pmod(F.hash(*PAIR_KEY), F.lit(parts))).repartition(buckets * parts, "bucket", "part")


def latest_ratings(events: DataFrame) -> DataFrame:
    """The latest event of each pair, with the number of its distinct events."""
    return events.dropDuplicates(["bucket", "part", *EVENT_COLUMNS]).groupBy("bucket", "part", *PAIR_KEY).agg(
        F.max(F.struct("ts", "received_at", "rating")).alias("last"), F.count(F.lit(1)).alias("n_events")
    ).select("bucket", *PAIR_KEY, "last.rating", "last.ts", "last.received_at", "n_events")
