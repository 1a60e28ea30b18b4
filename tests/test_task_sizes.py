"""Grouped parts grow in number with the input, not in size."""

import os

from pyspark.sql import functions as F

from sparkrec import session
from sparkrec.operators.reshape import joke_cells
from sparkrec.sources.current_table import CurrentRatingsTable
from sparkrec.sources.rating_log import current_ratings


def _largest(table, part) -> int:
    return table.groupBy(part.alias("part")).count().agg(F.max("count")).first()[0]


def _log(spark, rows: int):
    return spark.range(rows).selectExpr(
        "id % 999 AS user_id", "id AS movie_id", "3.0D AS rating", "id AS ts", "timestamp_seconds(id) AS received_at")


def test_joke_cells_are_grouped_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 1000)
    raw = spark.range(20_000).selectExpr("concat('u', id % 2000) AS user_key", "concat('j', id % 7) AS joke_key", "1.0D * id AS rating")
    cells = joke_cells(raw)
    assert cells.count() == 14_000
    assert _largest(cells, F.spark_partition_id()) <= 2000


def test_current_ratings_are_grouped_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 1000)
    found = current_ratings(_log(spark, 20_000))
    assert found.count() == 20_000
    assert _largest(found, F.spark_partition_id()) <= 2000


def test_a_bucket_of_the_current_table_is_grouped_by_several_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(session, "TASK_ROWS", 1000)
    table = CurrentRatingsTable(spark, str(tmp_path / "table"), buckets=2)
    table.upsert(_log(spark, 20_000), version=0)
    table.upsert(_log(spark, 20_000).withColumn("rating", F.lit(4.0)), version=1)
    found = table.current()
    assert found.count() == 20_000 and found.where("rating = 4 AND n_events = 2").count() == 20_000
    assert _largest(found, F.input_file_name()) <= 5000
