"""Bias-baseline plans: biases, held-out predictions, error tables,
cross-validation and the learning curve over nested samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkrec.functions.hashing import duckdb_hash_uniform as hu
from sparkrec.functions.hashing import hash_uniform
from sparkrec.operators import baseline
from sparkrec.operators.split import split_kfold, split_rows
from sparkrec.plans.common import CURRENT_RATINGS_CTE, stored_R, with_ctes
from sparkrec.plans.splits import FOLDS_CTE, SEED, SPLIT_CTE

# Nested sample sizes for the learning curve, smallest first.
SIZE_FRACTIONS = [0.001, 0.01, 0.1, 1.0]


def split_R(spark: SparkSession, base_dir: str, train: float = 0.8) -> DataFrame:
    return split_rows(stored_R(spark, base_dir), "user_id", "movie_id", train, SEED)


def user_biases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's mean training rating minus the global training mean."""
    train = split_R(spark, base_dir).where(F.col("part") == "train")
    mu = baseline.global_mean(train)
    return baseline.biases(train, "user_id", mu, "user_mean").select("user_id", "n_ratings", "user_mean", "bias")


TRAIN_CTE = """
TRAIN AS (SELECT * FROM S WHERE part = 'train'),
TEST AS (SELECT * FROM S WHERE part = 'test'),
MU AS (SELECT avg(rating) AS mu FROM TRAIN),
BU AS (SELECT user_id, count(*)::BIGINT AS n_ratings, avg(rating) AS user_mean,
              avg(rating) - (SELECT mu FROM MU) AS bias FROM TRAIN GROUP BY user_id),
BI AS (SELECT movie_id, count(*)::BIGINT AS n_ratings, avg(rating) AS movie_mean,
              avg(rating) - (SELECT mu FROM MU) AS bias FROM TRAIN GROUP BY movie_id)"""

USER_BIASES_SQL = with_ctes(CURRENT_RATINGS_CTE, SPLIT_CTE, TRAIN_CTE) + "SELECT user_id, n_ratings, user_mean, bias FROM BU"


def movie_biases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's mean training rating minus the global training mean."""
    train = split_R(spark, base_dir).where(F.col("part") == "train")
    mu = baseline.global_mean(train)
    return baseline.biases(train, "movie_id", mu, "movie_mean").select("movie_id", "n_ratings", "movie_mean", "bias")


MOVIE_BIASES_SQL = with_ctes(CURRENT_RATINGS_CTE, SPLIT_CTE, TRAIN_CTE) + "SELECT movie_id, n_ratings, movie_mean, bias FROM BI"


def baseline_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """mu + b_u + b_i for every held-out rating, unseen users and movies included."""
    rows = split_R(spark, base_dir)
    train = rows.where(F.col("part") == "train")
    test = rows.where(F.col("part") == "test").select("user_id", "movie_id", "rating")
    return baseline.predict_baseline(train, test, "user_id", "movie_id").select(
        "user_id", "movie_id", "rating", "prediction"
    )


PRED_CTE = """
PRED AS (SELECT S.user_id, S.movie_id, S.rating, S.part,
                (SELECT mu FROM MU) + coalesce(BU.bias, 0) + coalesce(BI.bias, 0) AS prediction
         FROM S LEFT JOIN BU USING (user_id) LEFT JOIN BI USING (movie_id))"""

BASELINE_PREDICTIONS_SQL = with_ctes(CURRENT_RATINGS_CTE, SPLIT_CTE, TRAIN_CTE, PRED_CTE) + """
SELECT user_id, movie_id, rating, prediction FROM PRED WHERE part = 'test'
"""


def baseline_vs_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE, MSE and MAE of the bias baseline and the plain mean on train and test.

    Both models and both parts are scored in one aggregation grouped by
    part; the model axis is then unpivoted.
    """
    rows = split_R(spark, base_dir)
    train = rows.where(F.col("part") == "train")
    mu = baseline.global_mean(train)
    scored = baseline.predict_baseline(train, rows, "user_id", "movie_id")
    e_base = F.col("prediction") - F.col("rating")
    e_mean = mu - F.col("rating")
    agg = scored.groupBy("part").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(e_base * e_base).alias("mse_baseline"),
        F.avg(F.abs(e_base)).alias("mae_baseline"),
        F.avg(e_mean * e_mean).alias("mse_mean"),
        F.avg(F.abs(e_mean)).alias("mae_mean"),
    )
    def model_rows(name: str) -> DataFrame:
        gain = (
            F.round(F.lit(100.0) * (F.lit(1.0) - F.sqrt("mse_baseline") / F.sqrt("mse_mean")), 1)
            if name == "baseline" else F.lit(None).cast("double")
        )
        return agg.select(
            F.lit(name).alias("model"), "part", "n",
            F.sqrt(f"mse_{name}").alias("rmse"), F.col(f"mse_{name}").alias("mse"),
            F.col(f"mae_{name}").alias("mae"), gain.alias("gain_pct"),
        )
    return model_rows("mean").unionByName(model_rows("baseline"))


BASELINE_VS_MEAN_SQL = with_ctes(CURRENT_RATINGS_CTE, SPLIT_CTE, TRAIN_CTE, PRED_CTE, """
E AS (SELECT part, count(*)::BIGINT AS n,
             avg((prediction - rating) * (prediction - rating)) AS mse_b, avg(abs(prediction - rating)) AS mae_b,
             avg(((SELECT mu FROM MU) - rating) * ((SELECT mu FROM MU) - rating)) AS mse_m,
             avg(abs((SELECT mu FROM MU) - rating)) AS mae_m
      FROM PRED GROUP BY part)""") + """
SELECT 'mean' AS model, part, n, sqrt(mse_m) AS rmse, mse_m AS mse, mae_m AS mae, NULL::DOUBLE AS gain_pct FROM E
UNION ALL
SELECT 'baseline' AS model, part, n, sqrt(mse_b) AS rmse, mse_b AS mse, mae_b AS mae,
       round(100 * (1 - sqrt(mse_b) / sqrt(mse_m)), 1) AS gain_pct FROM E
"""


def rmse_mean_imputed(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE of the mean-filled matrix against its own mean: filled cells add no error.

    Needs only sums over R; the users x movies grid is never built.
    """
    R = stored_R(spark, base_dir)
    mu = R.agg(F.avg("rating")).scalar()
    d = F.col("rating") - mu
    agg = R.agg(
        F.sum(d * d).alias("sse"),
        F.count_distinct("user_id").alias("nu"),
        F.count_distinct("movie_id").alias("ni"),
    )
    n_cells = (F.col("nu") * F.col("ni")).cast("bigint")
    return agg.select(n_cells.alias("n_cells"), F.sqrt(F.col("sse") / n_cells.cast("double")).alias("rmse"))


RMSE_MEAN_IMPUTED_SQL = with_ctes(CURRENT_RATINGS_CTE) + """
SELECT (count(DISTINCT user_id) * count(DISTINCT movie_id))::BIGINT AS n_cells,
       sqrt(sum((rating - (SELECT avg(rating) FROM R)) * (rating - (SELECT avg(rating) FROM R)))
            / (count(DISTINCT user_id) * count(DISTINCT movie_id))::DOUBLE) AS rmse
FROM R
"""


def baseline_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMS gap between baseline predictions and the mean over the full grid, from bias moments."""
    R = stored_R(spark, base_dir)
    mu = R.agg(F.avg("rating")).scalar()
    bu = R.groupBy("user_id").agg((F.avg("rating") - mu).alias("b")).agg(
        F.avg(F.col("b") * F.col("b")).alias("bu2"), F.avg("b").alias("bu")
    )
    bi = R.groupBy("movie_id").agg((F.avg("rating") - mu).alias("b")).agg(
        F.avg(F.col("b") * F.col("b")).alias("bi2"), F.avg("b").alias("bi")
    )
    spread = F.sqrt(
        bu.select("bu2").scalar() + bi.select("bi2").scalar()
        + F.lit(2.0) * bu.select("bu").scalar() * bi.select("bi").scalar()
    )
    return spark.range(1).select(spread.alias("spread"))


BASELINE_SPREAD_SQL = with_ctes(CURRENT_RATINGS_CTE, """
MU AS (SELECT avg(rating) AS mu FROM R)""", """
BU AS (SELECT avg(rating) - (SELECT mu FROM MU) AS b FROM R GROUP BY user_id)""", """
BI AS (SELECT avg(rating) - (SELECT mu FROM MU) AS b FROM R GROUP BY movie_id)""") + """
SELECT sqrt((SELECT avg(b * b) FROM BU) + (SELECT avg(b * b) FROM BI)
            + 2 * (SELECT avg(b) FROM BU) * (SELECT avg(b) FROM BI)) AS spread
"""


def fold_summary(per_fold: DataFrame, metrics: list[str], by: list[str] | None = None) -> DataFrame:
    """Per-fold rows (fold as text) plus 'mean' and 'std' (population) rows."""
    by = by or []
    folds = per_fold.select(*by, F.col("fold").cast("string").alias("fold"), "n", *metrics)
    grouped = per_fold.groupBy(*by) if by else per_fold.groupBy()
    mean = grouped.agg(*[F.avg(m).alias(m) for m in metrics]).select(
        *by, F.lit("mean").alias("fold"), F.lit(None).cast("bigint").alias("n"), *metrics
    )
    std = grouped.agg(*[F.stddev_pop(m).alias(m) for m in metrics]).select(
        *by, F.lit("std").alias("fold"), F.lit(None).cast("bigint").alias("n"), *metrics
    )
    return folds.unionByName(mean).unionByName(std)


def baseline_cross_validation(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """k-fold cross-validated RMSE and MAE of the bias baseline, with mean and deviation."""
    rows = split_kfold(stored_R(spark, base_dir), "user_id", "movie_id", k, SEED)
    scored = baseline.fold_complement_predictions(rows, "user_id", "movie_id", "fold")
    err = F.col("prediction") - F.col("rating")
    per_fold = scored.groupBy("fold").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )
    return fold_summary(per_fold, ["rmse", "mae"])


BASELINE_CROSS_VALIDATION_SQL = with_ctes(CURRENT_RATINGS_CTE, FOLDS_CTE, """
P AS (
  SELECT t.fold, t.rating,
         m.mu + coalesce(bu.b, 0) + coalesce(bi.b, 0) AS prediction
  FROM FOLDS t
  JOIN (SELECT f.fold, (SELECT avg(rating) FROM FOLDS x WHERE x.fold <> f.fold) AS mu
        FROM (SELECT DISTINCT fold FROM FOLDS) f) m ON m.fold = t.fold
  LEFT JOIN (SELECT f.fold, x.user_id, avg(x.rating) - (SELECT avg(rating) FROM FOLDS y WHERE y.fold <> f.fold) AS b
             FROM (SELECT DISTINCT fold FROM FOLDS) f JOIN FOLDS x ON x.fold <> f.fold GROUP BY f.fold, x.user_id) bu
         ON bu.fold = t.fold AND bu.user_id = t.user_id
  LEFT JOIN (SELECT f.fold, x.movie_id, avg(x.rating) - (SELECT avg(rating) FROM FOLDS y WHERE y.fold <> f.fold) AS b
             FROM (SELECT DISTINCT fold FROM FOLDS) f JOIN FOLDS x ON x.fold <> f.fold GROUP BY f.fold, x.movie_id) bi
         ON bi.fold = t.fold AND bi.movie_id = t.movie_id
)""", """
PF AS (SELECT fold, count(*)::BIGINT AS n, sqrt(avg((prediction - rating) ^ 2)) AS rmse,
              avg(abs(prediction - rating)) AS mae FROM P GROUP BY fold)""") + """
SELECT fold::VARCHAR AS fold, n, rmse, mae FROM PF
UNION ALL SELECT 'mean', NULL, avg(rmse), avg(mae) FROM PF
UNION ALL SELECT 'std', NULL, stddev_pop(rmse), stddev_pop(mae) FROM PF
"""


def baseline_across_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test error of the bias baseline on nested samples, and the gain from more data.

    All samples are evaluated in one job: each row is tagged with every
    fraction whose sample holds it (about 1.11 copies per row), and the
    sample becomes one more grouping key of the baseline fit.
    """
    R = stored_R(spark, base_dir)
    u_size = hash_uniform(SEED, "size", "user_id", "movie_id")
    fractions = F.array(*[F.lit(f) for f in SIZE_FRACTIONS])
    tagged = (
        R.withColumn("u_size", u_size)
        .withColumn("fraction", F.explode(F.filter(fractions, lambda f: F.col("u_size") < f)))
        .drop("u_size")
    )
    rows = split_rows(tagged, "user_id", "movie_id", 0.8, SEED)
    train = rows.where(F.col("part") == "train")
    mu = train.groupBy("fraction").agg(F.avg("rating").alias("mu"))
    bu = train.groupBy("fraction", "user_id").agg(F.avg("rating").alias("mu_u"))
    bi = train.groupBy("fraction", "movie_id").agg(F.avg("rating").alias("mu_i"))
    test = (
        rows.where(F.col("part") == "test")
        .join(F.broadcast(mu), "fraction", "left")
        .join(bu, ["fraction", "user_id"], "left")
        .join(bi, ["fraction", "movie_id"], "left")
        .withColumn(
            "prediction",
            F.col("mu")
            + F.coalesce(F.col("mu_u") - F.col("mu"), F.lit(0.0))
            + F.coalesce(F.col("mu_i") - F.col("mu"), F.lit(0.0)),
        )
    )
    err = F.col("prediction") - F.col("rating")
    n_rows = tagged.groupBy("fraction").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    scores = test.groupBy("fraction").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )
    axis = spark.createDataFrame([(f,) for f in SIZE_FRACTIONS], "fraction double")
    table = (
        axis.join(n_rows, "fraction", "left")
        .join(scores, "fraction", "left")
        .select(
            "fraction",
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
            "rmse",
            "mae",
        )
    )
    ordered = Window.orderBy("fraction").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_rmse = F.first("rmse", ignorenulls=True).over(ordered)
    return table.withColumn("rmse_gain_pct", F.lit(100.0) * (F.lit(1.0) - F.col("rmse") / first_rmse))


BASELINE_ACROSS_SIZES_SQL = with_ctes(CURRENT_RATINGS_CTE, f"""
FR AS (SELECT * FROM (VALUES (0.001::DOUBLE), (0.01::DOUBLE), (0.1::DOUBLE), (1.0::DOUBLE)) t(fraction))""", f"""
T AS (SELECT FR.fraction, R.user_id, R.movie_id, R.rating,
             CASE WHEN {hu(SEED, 'split', 'user_id', 'movie_id')} < 0.8 THEN 'train' ELSE 'test' END AS part
      FROM R JOIN FR ON {hu(SEED, 'size', 'user_id', 'movie_id')} < FR.fraction)""", """
MU AS (SELECT fraction, avg(rating) AS mu FROM T WHERE part = 'train' GROUP BY fraction)""", """
BU AS (SELECT fraction, user_id, avg(rating) AS m FROM T WHERE part = 'train' GROUP BY fraction, user_id)""", """
BI AS (SELECT fraction, movie_id, avg(rating) AS m FROM T WHERE part = 'train' GROUP BY fraction, movie_id)""", """
P AS (SELECT T.fraction, T.rating,
             MU.mu + coalesce(BU.m - MU.mu, 0) + coalesce(BI.m - MU.mu, 0) AS prediction
      FROM T LEFT JOIN MU USING (fraction) LEFT JOIN BU USING (fraction, user_id) LEFT JOIN BI USING (fraction, movie_id)
      WHERE T.part = 'test')""", """
AGG AS (SELECT FR.fraction,
               (SELECT count(*) FROM T WHERE T.fraction = FR.fraction)::BIGINT AS n_rows,
               count(P.rating)::BIGINT AS n_test,
               sqrt(avg((P.prediction - P.rating) ^ 2)) AS rmse,
               avg(abs(P.prediction - P.rating)) AS mae
        FROM FR LEFT JOIN P USING (fraction) GROUP BY FR.fraction)""") + """
SELECT fraction, n_rows, n_test, rmse, mae,
       100 * (1 - rmse / (SELECT rmse FROM AGG WHERE rmse IS NOT NULL ORDER BY fraction LIMIT 1)) AS rmse_gain_pct
FROM AGG
"""

