"""Searches over pairs of packed blocks, against all pairs at once."""

import numpy as np
import pyarrow as pa

from sparkrec.operators import content


def test_nearest_movies_by_blocks_equal_those_by_tokens(spark, monkeypatch):
    monkeypatch.setattr(content, "BLOCK_SEEDS", 9)
    monkeypatch.setattr(content, "BLOCK_MOVIES", 25)
    rng = np.random.default_rng(3)
    has = {(m, "genre", f"g{t}") for m in range(70) for t in rng.integers(0, 6, 2)} | {(m, "actor", f"a{t}") for m in range(70) for t in rng.integers(0, 40, 3)}
    tokens = spark.createDataFrame(sorted(has), "movie_id bigint, field string, token string")
    movies = spark.range(72).withColumnRenamed("id", "movie_id")  # the last two have no feature
    sizes = content.feature_sizes(tokens, movies)
    plain = content.nearest_by_features(tokens, sizes, movies, 4, pair_budget=10**9)
    blocks = content.nearest_by_features(tokens, sizes, movies, 4, pair_budget=0)
    assert "CartesianProduct" in blocks._jdf.queryExecution().toString()
    assert sorted(blocks.collect()) == sorted(plain.collect()) and blocks.count() == 72 * 4
