"""Plans that reshape, normalise, mask and split ratings for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrec.functions.hashing import duckdb_hash_uniform as hu
from sparkrec.operators import reshape, split
from sparkrec.plans.common import CURRENT_RATINGS_CTE, JOKE_CELLS_CTE, joke_J, load, ratings_R, with_ctes

SEED = 123
ACTIVE_MORE_THAN = 50
GIVEN = 30


# ---------------------------------------------------------------- joke cells


def joke_rating_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """One rating per user and joke: the mean of the cell's distinct non-null values."""
    return joke_J(spark, base_dir)


JOKE_RATING_CELLS_SQL = with_ctes(JOKE_CELLS_CTE) + "SELECT user_key, joke_key, rating FROM J"


def joke_matrix_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user x joke matrix in long form, unrated cells kept as nulls.

    The joke set is the fixed catalogue of jokes, so the wide form has one
    column per joke; users stay rows and are never collected.
    """
    J = joke_J(spark, base_dir)
    jokes = load(spark, base_dir, "jokes")
    keys = sorted(r.joke_key for r in jokes.select("joke_key").collect())
    wide = reshape.pivot_wide(J, "user_key", "joke_key", keys)
    return reshape.unpivot_long(wide, "user_key", "joke_key").select("user_key", "joke_key", "rating")


JOKE_MATRIX_CELLS_SQL = with_ctes(JOKE_CELLS_CTE) + """
SELECT u.user_key, jk.joke_key, c.rating
FROM (SELECT DISTINCT user_key FROM J) u CROSS JOIN jokes jk
LEFT JOIN J c ON c.user_key = u.user_key AND c.joke_key = jk.joke_key
"""


def strict_joke_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The closed panel's ratings as one row per member and one column per joke, for exports that need one rating per cell.

    A joke that a member was told twice fails the job rather than being averaged.
    """
    keys = sorted(r.joke_key for r in load(spark, base_dir, "jokes").select("joke_key").collect())
    return reshape.pivot_strict(load(spark, base_dir, "joke_panel"), "user_key", "joke_key", keys)


def joke_ratings_centered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings minus the user's mean rating, keeping the mean for the inverse."""
    return reshape.normalize_center(joke_J(spark, base_dir), "user_key").select(
        "user_key", "joke_key", "rating", "user_mean", "value"
    )


JOKE_RATINGS_CENTERED_SQL = with_ctes(JOKE_CELLS_CTE) + """
SELECT user_key, joke_key, rating, avg(rating) OVER (PARTITION BY user_key) AS user_mean,
       rating - avg(rating) OVER (PARTITION BY user_key) AS value
FROM J
"""


def joke_ratings_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user z-scores; an undefined or zero deviation is replaced by 1."""
    return reshape.normalize_zscore(joke_J(spark, base_dir), "user_key").select(
        "user_key", "joke_key", "rating", "user_mean", "user_sd", "value"
    )


JOKE_RATINGS_ZSCORE_SQL = with_ctes(JOKE_CELLS_CTE, """
s AS (SELECT user_key, avg(rating) AS m, stddev_samp(rating) AS sd FROM J GROUP BY user_key)""", """
t AS (SELECT J.*, s.m AS user_mean,
             CASE WHEN s.sd IS NULL OR isnan(s.sd) OR s.sd <= 1e-9 THEN 1.0 ELSE s.sd END AS user_sd
      FROM J JOIN s USING (user_key))""") + """
SELECT user_key, joke_key, rating, user_mean, user_sd, (rating - user_mean) / user_sd AS value FROM t
"""


def active_joke_users(spark: SparkSession, base_dir: str, more_than: int = ACTIVE_MORE_THAN) -> DataFrame:
    """Joke ratings of users with strictly more than ``more_than`` rated jokes."""
    return reshape.filter_active(joke_J(spark, base_dir), "user_key", more_than).select(
        "user_key", "joke_key", "rating"
    )


ACTIVE_USERS_CTE = f"""
A AS (SELECT * FROM J WHERE user_key IN (SELECT user_key FROM J GROUP BY user_key HAVING count(*) > {ACTIVE_MORE_THAN}))"""

ACTIVE_JOKE_USERS_SQL = with_ctes(JOKE_CELLS_CTE, ACTIVE_USERS_CTE) + "SELECT user_key, joke_key, rating FROM A"


def joke_masked_cells(spark: SparkSession, base_dir: str, p: float = 0.15, seed: int = 111) -> DataFrame:
    """Hide a reproducible random 15% of joke cells from a model."""
    return reshape.mask_cells(joke_J(spark, base_dir), "user_key", "joke_key", p, seed)


JOKE_MASKED_CELLS_SQL = with_ctes(JOKE_CELLS_CTE) + f"""
SELECT user_key, joke_key, {hu(111, 'mask', 'user_key', 'joke_key')} < 0.15 AS masked,
       CASE WHEN {hu(111, 'mask', 'user_key', 'joke_key')} < 0.15 THEN NULL ELSE rating END AS rating,
       rating AS original
FROM J
"""


# ---------------------------------------------------------------- movie splits


def movie_rating_split(spark: SparkSession, base_dir: str, train: float = 0.8, seed: int = SEED) -> DataFrame:
    """Each current rating to 'train' or 'test' by its own hash uniform."""
    return split.split_rows(ratings_R(spark, base_dir), "user_id", "movie_id", train, seed)


SPLIT_CTE = f"""
S AS (SELECT user_id, movie_id, rating,
             CASE WHEN {hu(SEED, 'split', 'user_id', 'movie_id')} < 0.8 THEN 'train' ELSE 'test' END AS part
      FROM R)"""

MOVIE_RATING_SPLIT_SQL = with_ctes(CURRENT_RATINGS_CTE, SPLIT_CTE) + "SELECT user_id, movie_id, rating, part FROM S"


def movie_rating_folds(spark: SparkSession, base_dir: str, k: int = 2, seed: int = SEED) -> DataFrame:
    """Each current rating to one of k folds by its own hash uniform."""
    return split.split_kfold(ratings_R(spark, base_dir), "user_id", "movie_id", k, seed)


FOLDS_CTE = f"""
FOLDS AS (SELECT user_id, movie_id, rating, floor({hu(SEED, 'fold', 'user_id', 'movie_id')} * 2)::INTEGER AS fold
          FROM R)"""

MOVIE_RATING_FOLDS_SQL = with_ctes(CURRENT_RATINGS_CTE, FOLDS_CTE) + "SELECT user_id, movie_id, rating, fold FROM FOLDS"


# ---------------------------------------------------------------- joke user splits


def active_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return reshape.filter_active(joke_J(spark, base_dir), "user_key", ACTIVE_MORE_THAN)


def joke_user_split(
    spark: SparkSession, base_dir: str, train: float = 0.8, seed: int = SEED, exact: bool = False
) -> DataFrame:
    """Active joke users, whole users at a time, to 'train' or 'test'."""
    users = active_cells(spark, base_dir).select("user_key").distinct()
    return split.split_users(users, "user_key", train, seed, exact)


USER_SPLIT_CTE = f"""
US AS (SELECT DISTINCT user_key,
              CASE WHEN {hu(SEED, 'split', 'user_key')} >= 0.8 THEN 'test' ELSE 'train' END AS part
       FROM A)"""

JOKE_USER_SPLIT_SQL = with_ctes(JOKE_CELLS_CTE, ACTIVE_USERS_CTE, USER_SPLIT_CTE) + "SELECT user_key, part FROM US"


def given_scheme(spark: SparkSession, base_dir: str, given: int = GIVEN, seed: int = SEED) -> DataFrame:
    """S: user_key, joke_key, rating, part in ('train', 'known', 'unknown')."""
    cells = active_cells(spark, base_dir)
    users = split.split_users(cells.select("user_key").distinct(), "user_key", 0.8, seed, False)
    return split.split_given_n(cells, users, "user_key", "joke_key", given, seed).select(
        "user_key", "joke_key", "rating", "part"
    )


def joke_given_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The given-30 scheme: train users, and test users' known and hidden rows."""
    return given_scheme(spark, base_dir)


SCHEME_CTE = f"""
TU AS (SELECT A.*, US.part FROM A JOIN US USING (user_key)),
TT AS (SELECT user_key, joke_key, rating,
              row_number() OVER (PARTITION BY user_key ORDER BY {hu(SEED, 'given', 'user_key', 'joke_key')}, joke_key) AS pos,
              count(*) OVER (PARTITION BY user_key) AS n_user
       FROM TU WHERE part = 'test'),
SCHEME AS (
  SELECT user_key, joke_key, rating, 'train' AS part FROM TU WHERE part = 'train'
  UNION ALL
  SELECT user_key, joke_key, rating, CASE WHEN pos <= {GIVEN} THEN 'known' ELSE 'unknown' END AS part
  FROM TT WHERE n_user > {GIVEN}
)"""

SCHEME_CTE_BLOCKS = (JOKE_CELLS_CTE, ACTIVE_USERS_CTE, USER_SPLIT_CTE, SCHEME_CTE)

JOKE_GIVEN_SPLIT_SQL = with_ctes(*SCHEME_CTE_BLOCKS) + "SELECT user_key, joke_key, rating, part FROM SCHEME"

