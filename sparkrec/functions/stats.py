"""Column expressions shared by profiling, similarity and evaluation.

* Equal-width histograms with the maximum in the last bin.
* Similarities from co-rating moment sums: one aggregate of
  n, Sx, Sy, Sxx, Syy, Sxy serves Pearson, cosine and mean squared
  difference, so every similarity is a single partial-aggregable groupBy.
* Error metrics in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A centred sum of squares at or below this is treated as zero: the
# similarity is then undefined.  It absorbs rounding noise of centred ratings.
ZERO_VARIANCE = 1e-9


def histogram_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin of x among ``bins`` equal-width bins over [lo, hi]; the maximum goes to the last."""
    raw = F.floor((x - lo) * F.lit(bins) / (hi - lo))
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")


def equal_width_histogram(spark: SparkSession, values: DataFrame, col: str, bins: int) -> DataFrame:
    """bin, bin_lo, bin_hi, n for every bin 0..bins-1, empty bins included.

    The bounds are scalar subqueries over ``values``; the bin axis is a
    ``bins``-row range, so only the per-bin counts depend on the data size.
    """
    bounds = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    counts = (
        values.where(F.col(col).isNotNull())
        .select(histogram_bin(F.col(col), lo, hi, bins).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    axis = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        axis.join(counts, "bin", "left")
        .select(
            "bin",
            (lo + F.col("bin") * (hi - lo) / F.lit(bins)).alias("bin_lo"),
            (lo + (F.col("bin") + 1) * (hi - lo) / F.lit(bins)).alias("bin_hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def moment_sums(x: Column, y: Column) -> list[Column]:
    """n, sx, sy, sxx, syy, sxy over co-rated entries, as aggregate columns."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(y * y).alias("syy"),
        F.sum(x * y).alias("sxy"),
    ]


def pearson_from_sums(prefix: str = "") -> Column:
    """Pearson correlation from moment sums; null when n < 2 or a centred sum of squares is ~0."""
    n, sx, sy, sxx, syy, sxy = (F.col(prefix + c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy"))
    cxx = sxx - sx * sx / n
    cyy = syy - sy * sy / n
    cxy = sxy - sx * sy / n
    defined = (n >= 2) & (cxx > ZERO_VARIANCE) & (cyy > ZERO_VARIANCE)
    return F.when(defined, cxy / F.sqrt(cxx * cyy))


def cosine_from_sums(prefix: str = "") -> Column:
    """Cosine over co-rated entries; null when a sum of squares is ~0."""
    sxx, syy, sxy = (F.col(prefix + c) for c in ("sxx", "syy", "sxy"))
    defined = (sxx > ZERO_VARIANCE) & (syy > ZERO_VARIANCE)
    return F.when(defined, sxy / F.sqrt(sxx * syy))


def msd_from_sums(prefix: str = "") -> Column:
    """Mean-squared-difference similarity 1 / (1 + sum((x - y)^2) / n)."""
    n, sxx, syy, sxy = (F.col(prefix + c) for c in ("n", "sxx", "syy", "sxy"))
    return F.when(n >= 1, F.lit(1.0) / (F.lit(1.0) + (sxx - 2 * sxy + syy) / n))


def error_aggregates(actual: str = "rating", predicted: str = "prediction") -> list[Column]:
    """n, rmse, mse, mae over the rows that carry a prediction, in one pass."""
    err = F.col(predicted) - F.col(actual)
    scored = F.col(predicted).isNotNull()
    mse = F.avg(F.when(scored, err * err))
    return [
        F.count_if(scored).cast("bigint").alias("n"),
        F.sqrt(mse).alias("rmse"),
        mse.alias("mse"),
        F.avg(F.when(scored, F.abs(err))).alias("mae"),
    ]
