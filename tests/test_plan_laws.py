"""Laws of the plans that have no single reference answer."""

import math

import numpy as np
import pytest

from sparkrec.plans import approximate, splits
from sparkrec.plans.common import ratings_R
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def test_approximate_plans_cover_every_movie(spark, base):
    R = ratings_R(spark, base)
    q = approximate.approx_movie_rating_quantiles(spark, base)
    assert q.count() == R.select("movie_id").distinct().count()


def test_the_strict_matrix_holds_every_panel_rating(spark):
    base = data_dir("sf0.001")
    matrix = splits.strict_joke_matrix(spark, base)
    cells = matrix.unpivot(["user_key"], matrix.columns[1:], "joke_key", "rating").where("rating is not null")
    panel = spark.read.parquet(f"{base}/joke_panel.parquet").where("rating is not null").select("user_key", "joke_key", "rating")
    assert len(matrix.columns) == 101 and panel.count() == cells.count() and panel.exceptAll(cells).isEmpty()
