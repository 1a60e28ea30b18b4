"""Operators on the five-user, four-item matrix, against values worked out by hand."""

import math
import tempfile

import numpy as np
import pytest

from sparkrec.functions.stats import  pearson_from_sums
from sparkrec.operators import  profile, similarity
from sparkrec.operators.reshape import normalize_center, normalize_zscore
from sparkrec.plans import baselines, profiling
from tests.fixtures import small_ratings, write_small_tables


@pytest.fixture(scope="module")
def small_dir(spark):
    return write_small_tables(spark, tempfile.mkdtemp(prefix="small-"))


def test_summary_and_density(spark, small_dir):
    row = profiling.rating_summary(spark, small_dir).first()
    assert row.n == 15 and row.mean == pytest.approx(2.6)
    assert row.stddev == pytest.approx(1.502379, abs=1e-6)
    assert (row.q1, row.median, row.q3) == (1.0, 2.0, 4.0)
    assert profiling.rating_density(spark, small_dir).first().density == pytest.approx(0.75)


def test_histogram_four_bins(spark):
    hist = profile.histogram(spark, small_ratings(spark), "rating", 4).orderBy("bin").collect()
    assert [r.n for r in hist] == [5, 3, 2, 5]


def test_error_of_filled_grid_and_spread(spark, small_dir):
    assert baselines.rmse_mean_imputed(spark, small_dir).first().rmse == pytest.approx(1.256981, abs=1e-6)
    assert baselines.baseline_spread(spark, small_dir).first().spread == pytest.approx(1.056067, abs=1e-6)


def test_zscores_of_one_user(spark):
    z = normalize_zscore(small_ratings(spark), "user_id").where("user_id = 1").orderBy("movie_id")
    assert [r.value for r in z.collect()] == pytest.approx([1.0, 0.0, -1.0])


def test_pearson_of_items_with_a_constant_item(spark):
    pairs = similarity.all_pair_moments(small_ratings(spark), "user_id", "movie_id")
    corr = {(r.a, r.b): r.c for r in pairs.select("a", "b", pearson_from_sums().alias("c")).collect()}
    assert corr[(10, 20)] == pytest.approx(0.960769, abs=1e-6)
    assert corr[(10, 30)] == pytest.approx(-1.0)
    assert corr[(10, 40)] is None


def test_attribute_neighbours_with_frequent_tokens(spark):
    """The signature path (frequent tokens) gives the same lists as the plain token join."""
    from sparkrec.operators import content

    # Made-up attribute rows: genre 'A' and rating 'PG' are held by every movie.
    details = spark.createDataFrame([
        (1, "d1", "PG", "A,B", "x,y"), (2, "d1", "PG", "A,B", "x,y"), (3, "d2", "PG", "A, C", "y,z"),
        (4, "d3", "PG", "A", "w"), (5, "d1", "PG", "B, A", "x,y"), (6, None, "PG", "A,C,D", ""),
        (7, "d4", "PG", "A", None), (8, "d5", "PG", "A,A", "v"),
    ], "movie_id bigint, director string, rated string, genre string, actors string")
    tokens = content.attribute_tokens(details)
    sizes = content.feature_sizes(tokens, details)
    seeds = details.select("movie_id")
    plain = content.nearest_by_features(tokens, sizes, seeds, 3, frequent_df=10**9)
    split = content.nearest_by_features(tokens, sizes, seeds, 3, frequent_df=2)
    assert sorted(tuple(r) for r in plain.collect()) == sorted(tuple(r) for r in split.collect())
    two = {r.neighbor_id: r.distance for r in plain.where("seed_id = 2").collect()}
    assert 1 in two and 2 not in two and two[1] == 0.0
