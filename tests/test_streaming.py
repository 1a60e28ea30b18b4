"""The streaming upsert survives restarts and replays and ends where the batch fold ends."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkrec.sources.current_table import CurrentRatingsTable
from sparkrec.sources.rating_log import current_ratings
from sparkrec.sources.tables import read_table
from sparkrec.streaming.rating_stream import run_rating_stream
from tests.helpers import data_dir


def _staged_log(spark, n_files: int):
    """The odd-rows log cut into files in arrival order (a fresh folder)."""
    log = read_table(spark, data_dir("odd"), "movie_ratings")
    stage = tempfile.mkdtemp(prefix="log-parts-")
    ranked = log.withColumn("slice", F.ntile(n_files).over(Window.orderBy("received_at", "user_id", "movie_id")))
    for i in range(1, n_files + 1):
        ranked.where(F.col("slice") == i).drop("slice").coalesce(1).write.parquet(os.path.join(stage, f"part{i}"))
    return log, stage


def _files(stage, i):
    folder = os.path.join(stage, f"part{i}")
    return [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")]


def test_stream_with_restart_matches_batch(spark):
    log, stage = _staged_log(spark, 4)
    source = tempfile.mkdtemp(prefix="log-src-")
    root = tempfile.mkdtemp(prefix="stream-state-")
    for i in (1, 2):
        for f in _files(stage, i):
            shutil.copy(f, os.path.join(source, f"part{i}.parquet"))
    run_rating_stream(spark, source, root)
    for i in (3, 4):
        for f in _files(stage, i):
            shutil.copy(f, os.path.join(source, f"part{i}.parquet"))
    table = run_rating_stream(spark, source, root)
    batches = {name for bucket in glob.glob(f"{table.folder}/events/bucket=*") for name in os.listdir(bucket) if name.startswith("batch=")}
    assert len(batches) == 4
    want = current_ratings(log)
    got = table.current()
    assert sorted(tuple(r) for r in got.select("user_id", "movie_id", "rating", "ts").collect()) == \
        sorted(tuple(r) for r in want.select("user_id", "movie_id", "rating", "ts").collect())
    stats_want = {r.movie_id: (r.n, r.m) for r in want.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("m")).collect()}
    for r in table.movie_stats().collect():
        n, m = stats_want.pop(r.movie_id)
        assert r.n_ratings == n and abs(r.mean_rating - m) < 1e-9
    assert not stats_want


def test_replayed_batch_is_not_applied_twice(spark):
    log = read_table(spark, data_dir("odd"), "movie_ratings")
    table = CurrentRatingsTable(spark, tempfile.mkdtemp(prefix="replay-"))
    table.upsert(log, 0)
    before = sorted(tuple(r) for r in table.movie_stats().collect())
    table.upsert(log, 0)
    table.upsert(log, 1)
    assert sorted(tuple(r) for r in table.movie_stats().collect()) == before


def test_a_batch_rewrites_only_the_buckets_it_touches(spark):
    log = read_table(spark, data_dir("odd"), "movie_ratings")
    table = CurrentRatingsTable(spark, tempfile.mkdtemp(prefix="buckets-"))
    table.upsert(log, 0)
    def files():
        return set(glob.glob(f"{table.folder}/current/bucket=*/*.parquet"))

    before = files()
    # Made-up later rating of one pair.
    newer = spark.createDataFrame([(1, 1, 4.5, 4_000_000_000, None)], log.schema)
    table.upsert(newer, 1)
    assert len(before) == 16 and len(files() - before) == len(before - files()) == 1
    want = {tuple(r) for r in current_ratings(log.unionByName(newer)).collect()}
    assert {tuple(r) for r in table.current().drop("received_at").collect()} == want


def test_a_batch_that_stopped_half_way_is_mended_by_its_replay(spark, monkeypatch):
    log = read_table(spark, data_dir("odd"), "movie_ratings")
    first, second = log.where("user_id % 2 = 0"), log.where("user_id % 2 = 1 or movie_id % 5 = 0")
    root = tempfile.mkdtemp(prefix="half-way-")
    table = CurrentRatingsTable(spark, root, buckets=4)
    table.upsert(first, 0)
    replace = table._replace

    def stop_before_current(kind, *rest):
        if kind == "current":
            raise OSError("made-up failure")
        replace(kind, *rest)

    monkeypatch.setattr(table, "_replace", stop_before_current)
    with pytest.raises(OSError):
        table.upsert(second, 1)
    again = CurrentRatingsTable(spark, root)
    assert again.buckets == 4
    again.upsert(second, 1)
    want = {tuple(r) for r in current_ratings(log).collect()}
    assert {tuple(r) for r in again.current().drop("received_at").collect()} == want


def test_a_batch_without_valid_rows_leaves_an_empty_table(spark):
    log = read_table(spark, data_dir("odd"), "movie_ratings")
    table = CurrentRatingsTable(spark, tempfile.mkdtemp(prefix="empty-"))
    table.upsert(log.where("false"), 0)
    assert table.current().count() == 0 and table.movie_stats().count() == 0
