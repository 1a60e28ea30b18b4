"""Chosen cells and columns of the user by movie rating matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.operators.reshape import impute_global_mean
from sparkrec.plans.common import CURRENT_RATINGS_CTE, load, ratings_R, with_ctes
from sparkrec.plans.splits import SPLIT_CTE, movie_rating_split

PAIR = ["user_id", "movie_id"]


def imputed_cells(spark: SparkSession, base_dir: str, cells: list[tuple[int, int]] | None = None) -> DataFrame:
    """Requested cells with their training rating, or the training mean where unrated.

    By default every pair that occurs in the rating log.  Held-out ratings count
    as unrated, so a model that reads these cells never sees them.
    """
    if cells is None:
        wanted = load(spark, base_dir, "movie_ratings").select(*PAIR)
    else:
        wanted = spark.createDataFrame(cells, "user_id bigint, movie_id bigint")
    train = movie_rating_split(spark, base_dir).where("part = 'train'")
    filled = impute_global_mean(wanted.distinct(), train, PAIR)
    return filled.select(*PAIR, (~F.col("imputed")).alias("rated"), F.col("rating").alias("value"))


IMPUTED_CELLS_SQL = with_ctes(CURRENT_RATINGS_CTE, SPLIT_CTE) + """
SELECT c.user_id, c.movie_id, s.rating IS NOT NULL AS rated,
       coalesce(s.rating, (SELECT avg(rating) FROM S WHERE part = 'train')) AS value
FROM (SELECT DISTINCT user_id, movie_id FROM movie_ratings) c
LEFT JOIN (SELECT * FROM S WHERE part = 'train') s USING (user_id, movie_id)
"""


def chosen_movie_ratings(spark: SparkSession, base_dir: str, movie_ids: list[int] | None = None) -> DataFrame:
    """Every user's rating of each chosen movie, null where unrated; by default the two most rated movies."""
    R = ratings_R(spark, base_dir)
    if movie_ids is None:
        top = R.groupBy("movie_id").count().orderBy(F.desc("count"), "movie_id").limit(2)
        movie_ids = [r.movie_id for r in top.collect()]
    chosen = F.explode(F.lit(sorted(set(movie_ids))).cast("array<bigint>")).alias("movie_id")
    rated = R.where(F.col("movie_id").isin(movie_ids))
    return R.select("user_id").distinct().select("user_id", chosen).join(rated, PAIR, "left").select(*PAIR, "rating")


CHOSEN_MOVIE_RATINGS_SQL = with_ctes(CURRENT_RATINGS_CTE, """
TOP2 AS (SELECT movie_id FROM R GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 2)""") + """
SELECT u.user_id, t.movie_id, R.rating
FROM (SELECT DISTINCT user_id FROM R) u CROSS JOIN TOP2 t LEFT JOIN R ON R.user_id = u.user_id AND R.movie_id = t.movie_id
"""
