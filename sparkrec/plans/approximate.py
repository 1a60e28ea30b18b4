"""Approximate statistics with stated error bounds, for when exact answers cost too much.

* Distinct raters per movie: HyperLogLog++ sketches (``approx_count_distinct``)
  merge partially on the map side, so even the hot movie's buffer stays a
  few kilobytes.  Relative standard deviation 2%.
* Quantiles per movie: Greenwald-Khanna summaries (``percentile_approx``)
  with relative rank error 1 / accuracy; the answer is always one of the
  movie's own ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.plans.common import load, ratings_R

RATER_RSD = 0.02
QUANTILE_ACCURACY = 1000


def approx_movie_rater_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct users with any event per movie, over the raw log."""
    log = load(spark, base_dir, "movie_ratings")
    return log.groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd=RATER_RSD).cast("bigint").alias("est_users")
    )


def approx_movie_rating_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact count and approximate median and 90th percentile of each movie's current ratings."""
    q = F.percentile_approx("rating", [0.5, 0.9], QUANTILE_ACCURACY)
    return ratings_R(spark, base_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ratings"), q.alias("q")
    ).select("movie_id", "n_ratings", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90"))


__all__ = ["approx_movie_rater_counts", "approx_movie_rating_quantiles"]
