"""Evaluation and reshaping helpers."""

import pytest

from sparkrec.operators import reshape
from tests.fixtures import small_ratings


def test_strict_pivot_rejects_repeated_cells(spark):
    cells = spark.createDataFrame([("u1", "j1", 1.0), ("u1", "j2", 2.0)], "user_key string, joke_key string, rating double")
    wide = reshape.pivot_strict(cells, "user_key", "joke_key", ["j1", "j2", "j3"]).first()
    assert (wide.j1, wide.j2, wide.j3) == (1.0, 2.0, None)
    # A made-up repeated cell.
    twice = cells.unionByName(cells.limit(1))
    with pytest.raises(Exception):
        reshape.pivot_strict(twice, "user_key", "joke_key", ["j1", "j2"]).collect()


def test_impute_and_item_slice(spark):
    R = small_ratings(spark)
    cells = spark.createDataFrame([(1, 10), (1, 30)], "user_id bigint, movie_id bigint")
    got = {r.movie_id: (r.rating, r.imputed) for r in reshape.impute_global_mean(cells, R, ["user_id", "movie_id"]).collect()}
    assert got[10] == (5.0, False)
    assert got[30][0] == pytest.approx(2.6) and got[30][1]
    chosen = spark.createDataFrame([(30,), (30,)], "movie_id bigint")
    assert reshape.item_rating_vectors(R, chosen, "movie_id").count() == 4
