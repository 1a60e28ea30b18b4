"""Profiling plans: shapes, density, per-movie and per-joke statistics, histograms.

Each function takes ``(spark, base_dir)`` and returns a DataFrame; the
``*_SQL`` constant next to it states the same result in SQL over tables
named like the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.operators import profile
from sparkrec.operators.reshape import filter_active, normalize_center, normalize_zscore
from sparkrec.plans.common import (
    CURRENT_RATINGS_CTE,
    JOKE_CELLS_CTE,
    joke_J,
    load,
    movies,
    ratings_R,
    with_ctes,
)
from sparkrec.sources.tables import SCHEMAS

INPUT_TABLES = ["movie_ratings", "movies", "movie_details", "jokes", "joke_ratings", "rating_lines"]


def histogram_sql(values: str, col: str, bins: int) -> str:
    """SQL tail for an equal-width histogram of ``col`` in CTE ``values``."""
    return f"""
hist_bounds AS (SELECT min({col}::DOUBLE) AS lo, max({col}::DOUBLE) AS hi FROM {values}),
hist_binned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 0
              ELSE least(floor(({col}::DOUBLE - b.lo) * {bins} / (b.hi - b.lo)), {bins - 1}) END::INTEGER AS bin
  FROM {values}, hist_bounds b WHERE {col} IS NOT NULL
),
hist_counts AS (SELECT bin, count(*) AS n FROM hist_binned GROUP BY bin)
SELECT r.range::INTEGER AS bin,
       b.lo + r.range * (b.hi - b.lo) / {bins} AS bin_lo,
       b.lo + (r.range + 1) * (b.hi - b.lo) / {bins} AS bin_hi,
       coalesce(c.n, 0)::BIGINT AS n
FROM range({bins}) r CROSS JOIN hist_bounds b LEFT JOIN hist_counts c ON c.bin = r.range
"""


# ---------------------------------------------------------------- shapes


def dataset_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column counts of every input table, repeated and invalid rows included."""
    return profile.table_shape({name: spark.read.parquet(f"{base_dir}/{name}.parquet") for name in INPUT_TABLES})


DATASET_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS n_rows, {len(SCHEMAS[name].fields)}::BIGINT AS n_columns FROM {name}"
    for name in INPUT_TABLES
)


def rating_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and fill of the current user by movie matrix."""
    return profile.matrix_density(ratings_R(spark, base_dir), "user_id", "movie_id")


RATING_DENSITY_SQL = with_ctes(CURRENT_RATINGS_CTE) + """
SELECT count(*)::BIGINT AS n_ratings,
       count(DISTINCT user_id)::BIGINT AS n_users,
       count(DISTINCT movie_id)::BIGINT AS n_movies,
       count(*)::DOUBLE / (count(DISTINCT user_id)::DOUBLE * count(DISTINCT movie_id)::DOUBLE) AS density,
       1.0 - count(*)::DOUBLE / (count(DISTINCT user_id)::DOUBLE * count(DISTINCT movie_id)::DOUBLE) AS sparsity,
       avg(rating) AS mean_rating
FROM R
"""


def column_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the movie attribute table (NaN counts for doubles)."""
    return profile.null_counts(load(spark, base_dir, "movie_details"))


COLUMN_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL"
    + (f" OR isnan({f.name})" if f.dataType.typeName() == "double" else "")
    + ")::BIGINT AS n_missing FROM movie_details"
    for f in SCHEMAS["movie_details"].fields
)


# ---------------------------------------------------------------- movies


def user_liked_movies(spark: SparkSession, base_dir: str, user_id: int | None = None) -> DataFrame:
    """Movies one user rated strictly above four stars, with catalogue titles.

    Without a user_id, the most active user of R is chosen (ties to the
    smaller id) by a scalar subquery, so no id goes through the driver.
    """
    R = ratings_R(spark, base_dir)
    if user_id is None:
        counts = R.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
        chosen = counts.orderBy(F.col("n").desc(), F.col("user_id").asc()).limit(1).select("user_id").scalar()
    else:
        chosen = F.lit(user_id).cast("bigint")
    liked = R.where((F.col("user_id") == chosen) & (F.col("rating") > 4))
    return liked.join(movies(spark, base_dir).select("movie_id", "title"), "movie_id", "inner").select(
        "user_id", "movie_id", "title", "rating"
    )


USER_LIKED_MOVIES_SQL = with_ctes(CURRENT_RATINGS_CTE) + """,
chosen AS (SELECT user_id FROM R GROUP BY user_id ORDER BY count(*) DESC, user_id ASC LIMIT 1)
SELECT R.user_id, R.movie_id, m.title, R.rating
FROM R JOIN chosen USING (user_id) JOIN movies m ON m.movie_id = R.movie_id
WHERE R.rating > 4
"""


def ratings_with_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current rating with its movie's title and genres (inner join)."""
    R = ratings_R(spark, base_dir)
    return R.join(movies(spark, base_dir), "movie_id", "inner").select(
        "user_id", "movie_id", "rating", "title", "genres"
    )


RATINGS_WITH_TITLES_SQL = with_ctes(CURRENT_RATINGS_CTE) + """
SELECT R.user_id, R.movie_id, R.rating, m.title, m.genres
FROM R JOIN movies m ON m.movie_id = R.movie_id
"""


def popular_movies(spark: SparkSession, base_dir: str, more_than: int = 100) -> DataFrame:
    """Ratings of movies with strictly more than ``more_than`` current ratings."""
    return filter_active(ratings_R(spark, base_dir), "movie_id", more_than).select(
        "user_id", "movie_id", "rating"
    )


POPULAR_MOVIES_SQL = with_ctes(CURRENT_RATINGS_CTE) + """
SELECT user_id, movie_id, rating FROM R
WHERE movie_id IN (SELECT movie_id FROM R GROUP BY movie_id HAVING count(*) > 100)
"""


def movie_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean of current ratings per movie, catalogue or not."""
    return profile.item_rating_stats(ratings_R(spark, base_dir), "movie_id")


MOVIE_RATING_STATS_SQL = with_ctes(CURRENT_RATINGS_CTE) + """
SELECT movie_id, count(*)::BIGINT AS n_ratings, avg(rating) AS mean_rating FROM R GROUP BY movie_id
"""


def title_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean per exact title string, merging movies that share a title.

    Ratings are first reduced to one row per movie (the hot movie's tenth
    of the rows collapses map-side), and only then joined to the catalogue.
    """
    per_movie = ratings_R(spark, base_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    joined = per_movie.join(movies(spark, base_dir).select("movie_id", "title"), "movie_id", "inner")
    return joined.groupBy("title").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_movies"),
        F.sum("n").cast("bigint").alias("n_ratings"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
    )


TITLE_RATING_STATS_SQL = with_ctes(CURRENT_RATINGS_CTE) + """
SELECT m.title, count(DISTINCT R.movie_id)::BIGINT AS n_movies, count(*)::BIGINT AS n_ratings,
       avg(R.rating) AS mean_rating
FROM R JOIN movies m ON m.movie_id = R.movie_id
GROUP BY m.title
"""


def most_rated_movies(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The n movies with the most current ratings, ties to the smaller id, with titles."""
    stats = profile.item_rating_stats(ratings_R(spark, base_dir), "movie_id")
    top = profile.top_by_count(stats, "movie_id", "n_ratings", n)
    return top.join(movies(spark, base_dir).select("movie_id", "title"), "movie_id", "left").select(
        "rank", "movie_id", "title", "n_ratings"
    )


MOST_RATED_MOVIES_SQL = with_ctes(CURRENT_RATINGS_CTE) + """,
counts AS (SELECT movie_id, count(*)::BIGINT AS n_ratings FROM R GROUP BY movie_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY n_ratings DESC, movie_id ASC) AS rank FROM counts)
SELECT rank::INTEGER AS rank, r.movie_id, m.title, r.n_ratings
FROM ranked r LEFT JOIN movies m ON m.movie_id = r.movie_id
WHERE rank <= 5
"""


def rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles of current ratings."""
    return profile.describe_numeric(ratings_R(spark, base_dir), "rating")


RATING_SUMMARY_SQL = with_ctes(CURRENT_RATINGS_CTE) + """
SELECT count(rating)::BIGINT AS n, avg(rating) AS mean, stddev_samp(rating) AS stddev,
       min(rating)::DOUBLE AS min, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
       quantile_cont(rating, 0.75) AS q3, max(rating)::DOUBLE AS max
FROM R
"""


def hist_movie_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """100-bin histogram of each movie's mean current rating."""
    stats = profile.item_rating_stats(ratings_R(spark, base_dir), "movie_id")
    return profile.histogram(spark, stats, "mean_rating", 100)


HIST_MOVIE_MEAN_SQL = with_ctes(CURRENT_RATINGS_CTE, """
vals AS (SELECT avg(rating) AS v FROM R GROUP BY movie_id)""") + "," + histogram_sql("vals", "v", 100)


def hist_movie_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """50-bin histogram of the number of current ratings per movie."""
    stats = profile.item_rating_stats(ratings_R(spark, base_dir), "movie_id")
    return profile.histogram(spark, stats, "n_ratings", 50)


HIST_MOVIE_COUNT_SQL = with_ctes(CURRENT_RATINGS_CTE, """
vals AS (SELECT count(*) AS v FROM R GROUP BY movie_id)""") + "," + histogram_sql("vals", "v", 50)


def rating_vs_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies counted over a 10 x 10 grid of (mean rating, rating count) bins."""
    stats = profile.item_rating_stats(ratings_R(spark, base_dir), "movie_id")
    return profile.joint_bins(stats, "mean_rating", "n_ratings", 10, "mean_bin", "count_bin")


RATING_VS_POPULARITY_SQL = with_ctes(CURRENT_RATINGS_CTE, """
stats AS (SELECT movie_id, avg(rating) AS m, count(*)::DOUBLE AS c FROM R GROUP BY movie_id)""", """
b AS (SELECT min(m) AS mlo, max(m) AS mhi, min(c) AS clo, max(c) AS chi FROM stats)""") + """
SELECT (CASE WHEN b.mhi = b.mlo THEN 0 ELSE least(floor((m - b.mlo) * 10 / (b.mhi - b.mlo)), 9) END)::INTEGER AS mean_bin,
       (CASE WHEN b.chi = b.clo THEN 0 ELSE least(floor((c - b.clo) * 10 / (b.chi - b.clo)), 9) END)::INTEGER AS count_bin,
       count(*)::BIGINT AS n_movies
FROM stats, b GROUP BY 1, 2
"""


def rating_marginal_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum and count of current ratings per user and per movie."""
    return profile.marginal_totals(ratings_R(spark, base_dir), "user_id", "movie_id")


RATING_MARGINAL_TOTALS_SQL = with_ctes(CURRENT_RATINGS_CTE) + """
SELECT 'user' AS axis, user_id AS id, sum(rating) AS rating_sum, count(*)::BIGINT AS n_ratings FROM R GROUP BY user_id
UNION ALL
SELECT 'movie' AS axis, movie_id AS id, sum(rating) AS rating_sum, count(*)::BIGINT AS n_ratings FROM R GROUP BY movie_id
"""


# ---------------------------------------------------------------- jokes


def user_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum, quartiles, mean and maximum of the number of jokes each user rated."""
    counts = joke_J(spark, base_dir).groupBy("user_key").agg(F.count(F.lit(1)).cast("double").alias("n"))
    return profile.count_summary(counts, "n")


USER_ACTIVITY_SUMMARY_SQL = with_ctes(JOKE_CELLS_CTE, """
counts AS (SELECT user_key, count(*)::DOUBLE AS n FROM J GROUP BY user_key)""") + """
SELECT count(*)::BIGINT AS n_users, min(n) AS min, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS median,
       avg(n) AS mean, quantile_cont(n, 0.75) AS q3, max(n) AS max
FROM counts
"""


def hist_joke_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """100-bin histogram of joke ratings (one per user and joke)."""
    return profile.histogram(spark, joke_J(spark, base_dir), "rating", 100)


HIST_JOKE_RATINGS_SQL = with_ctes(JOKE_CELLS_CTE) + "," + histogram_sql("J", "rating", 100)


def hist_joke_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """100-bin histograms of centred and of z-scored joke ratings, labelled by method."""
    J = joke_J(spark, base_dir)
    centred = profile.histogram(spark, normalize_center(J, "user_key"), "value", 100)
    zscored = profile.histogram(spark, normalize_zscore(J, "user_key"), "value", 100)
    return centred.select(F.lit("center").alias("method"), "*").unionByName(
        zscored.select(F.lit("zscore").alias("method"), "*")
    )


def _hist_normalized_sql() -> str:
    head = with_ctes(JOKE_CELLS_CTE, """
stats AS (SELECT user_key, avg(rating) AS m, stddev_samp(rating) AS sd FROM J GROUP BY user_key)""", """
centred AS (SELECT J.rating - s.m AS v FROM J JOIN stats s USING (user_key))""", """
zscored AS (SELECT (J.rating - s.m) / (CASE WHEN s.sd IS NULL OR isnan(s.sd) OR s.sd <= 1e-9 THEN 1.0 ELSE s.sd END) AS v
            FROM J JOIN stats s USING (user_key))""")
    c = histogram_sql("centred", "v", 100).replace("hist_", "hc_")
    z = histogram_sql("zscored", "v", 100).replace("hist_", "hz_")
    c_ctes, c_select = c.split("SELECT r.range", 1)
    z_ctes, z_select = z.split("SELECT r.range", 1)
    return (head + "," + c_ctes.rstrip().rstrip(",") + "," + z_ctes.rstrip().rstrip(",") + "\n"
            + "SELECT 'center' AS method, r.range" + c_select
            + "UNION ALL\nSELECT 'zscore' AS method, r.range" + z_select)


HIST_JOKE_NORMALIZED_SQL = _hist_normalized_sql()


def hist_joke_user_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """50-bin histogram of the number of jokes rated per user."""
    counts = joke_J(spark, base_dir).groupBy("user_key").agg(F.count(F.lit(1)).alias("n"))
    return profile.histogram(spark, counts, "n", 50)


HIST_JOKE_USER_COUNT_SQL = with_ctes(JOKE_CELLS_CTE, """
vals AS (SELECT count(*) AS v FROM J GROUP BY user_key)""") + "," + histogram_sql("vals", "v", 50)


def best_rated_joke(spark: SparkSession, base_dir: str) -> DataFrame:
    """The joke with the highest mean rating (ties to the first key), with its text."""
    stats = profile.item_rating_stats(joke_J(spark, base_dir), "joke_key")
    best = profile.first_by(stats, [F.col("mean_rating").desc(), F.col("joke_key").asc()])
    return best.join(load(spark, base_dir, "jokes"), "joke_key", "left").select(
        "joke_key", "mean_rating", "n_ratings", "joke_text"
    )


BEST_RATED_JOKE_SQL = with_ctes(JOKE_CELLS_CTE, """
stats AS (SELECT joke_key, avg(rating) AS mean_rating, count(*)::BIGINT AS n_ratings FROM J GROUP BY joke_key)""", """
best AS (SELECT * FROM stats ORDER BY mean_rating DESC, joke_key ASC LIMIT 1)""") + """
SELECT b.joke_key, b.mean_rating, b.n_ratings, j.joke_text FROM best b LEFT JOIN jokes j USING (joke_key)
"""

