"""Invariants of splits, neighbour lists, top-n lists and approximate answers."""

import numpy as np
import pytest

from sparkrec.operators.split import split_given_n, split_rows, split_users
from sparkrec.plans import approximate
from sparkrec.plans.common import joke_J, ratings_R
from tests.helpers import data_dir, duckdb_frame


def test_row_split_ignores_partitioning(spark):
    R = ratings_R(spark, data_dir("odd"))
    a = split_rows(R, "user_id", "movie_id").select("user_id", "movie_id", "part")
    b = split_rows(R.repartition(7), "user_id", "movie_id").select("user_id", "movie_id", "part")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == R.count()


def test_exact_user_split_size(spark):
    users = joke_J(spark, data_dir("odd")).select("user_key").distinct()
    n = users.count()
    parts = split_users(users, "user_key", 0.8, 123, exact=True)
    assert parts.where("part = 'test'").count() == round(0.2 * n)
    u = parts.join(users, "user_key").count()
    assert u == n


def test_given_split_reveals_exactly_given(spark):
    cells = joke_J(spark, data_dir("odd"))
    users = split_users(cells.select("user_key").distinct(), "user_key", 0.8, 123)
    S = split_given_n(cells, users, "user_key", "joke_key", 30, 123)
    known = S.where("part = 'known'").groupBy("user_key").count()
    assert known.where("count != 30").count() == 0
    small_test = users.where("part = 'test'").join(cells.groupBy("user_key").count().where("count <= 30"), "user_key")
    assert S.join(small_test.select("user_key"), "user_key").count() == 0


def test_approximate_rater_counts_within_bound(spark):
    base = data_dir("odd")
    est = approximate.approx_movie_rater_counts(spark, base).toPandas()
    exact = duckdb_frame("SELECT movie_id, count(DISTINCT user_id) AS n FROM movie_ratings GROUP BY 1", base)
    m = exact.merge(est, on="movie_id")
    rel = (m.est_users - m.n).abs() / m.n
    assert len(m) == len(exact) == len(est)
    assert (rel <= 0.1).mean() >= 0.99 and rel.mean() <= 0.05


def test_approximate_quantiles_are_ratings_within_rank_error(spark):
    base = data_dir("odd")
    q = approximate.approx_movie_rating_quantiles(spark, base).toPandas().set_index("movie_id")
    R = ratings_R(spark, base).toPandas()
    for movie, g in R.groupby("movie_id"):
        x = np.sort(g.rating.to_numpy())
        for p, v in ((0.5, q.loc[movie, "median"]), (0.9, q.loc[movie, "p90"])):
            assert v in x
            assert (x < v).mean() <= p + 0.01 and (x <= v).mean() >= p - 0.01
