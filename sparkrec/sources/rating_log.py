"""The raw rating log: validation, quarantine, history and current ratings.

The log holds every rating event as it reached the service: nulls, NaNs,
out-of-scale values, exact repeats, re-ratings and late arrivals included.

* ``classify_events`` tags each row with a quarantine reason (or none).
* ``rating_history`` keeps each distinct valid event once.
* ``current_ratings`` folds the history into one current rating per
  (user_id, movie_id): the event with the greatest ts, then received_at,
  then rating.  That fold is a max over a struct, so it is associative,
  commutative and idempotent: batches can be applied in any order, and
  applying one twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.session import task_count

EVENT_COLUMNS = ["user_id", "movie_id", "rating", "ts", "received_at"]
PAIR_KEY = ["user_id", "movie_id"]

# Valid ratings lie on the service's 0.5 to 5 star scale, both ends included.
RATING_MIN = 0.5
RATING_MAX = 5.0


def is_valid_rating(rating: Column | None = None) -> Column:
    """True for a rating that is not null, not NaN and on the star scale."""
    r = F.col("rating") if rating is None else rating
    return r.isNotNull() & ~F.isnan(r) & (r >= RATING_MIN) & (r <= RATING_MAX)


def quarantine_reason() -> Column:
    """'null', 'nan' or 'out_of_range' for an invalid rating, null for a valid one."""
    r = F.col("rating")
    return (
        F.when(r.isNull(), F.lit("null"))
        .when(F.isnan(r), F.lit("nan"))
        .when((r < RATING_MIN) | (r > RATING_MAX), F.lit("out_of_range"))
    )


def classify_events(log: DataFrame) -> DataFrame:
    """The log with a ``reason`` column; valid rows have a null reason."""
    return log.select(*EVENT_COLUMNS, quarantine_reason().alias("reason"))


def valid_events(log: DataFrame) -> DataFrame:
    """Valid rows of the log, repeats still included."""
    return log.where(is_valid_rating()).select(*EVENT_COLUMNS)


def rating_history(log: DataFrame) -> DataFrame:
    """Each distinct valid event once.

    The rows are hash-partitioned on the pair key first, so that removing
    repeats and any later fold per pair reuse one shuffle; larger logs get more parts, not larger ones.
    """
    return valid_events(log).repartition(task_count(log), *PAIR_KEY).dropDuplicates(EVENT_COLUMNS)


def _latest() -> Column:
    return F.max(F.struct("ts", "received_at", "rating"))


def current_ratings(log: DataFrame) -> DataFrame:
    """R: one current valid rating per (user_id, movie_id), with n_events.

    n_events is the number of distinct valid events of the pair.  Invalid
    rows never count, so a newer invalid row never erases a rating.
    """
    return (
        rating_history(log)
        .groupBy(*PAIR_KEY)
        .agg(_latest().alias("cur"), F.count(F.lit(1)).alias("n_events"))
        .select(*PAIR_KEY, F.col("cur.rating").alias("rating"), F.col("cur.ts").alias("ts"), "n_events")
    )


def current_rating_values(log: DataFrame) -> DataFrame:
    """R without n_events: user_id, movie_id, rating.  The form most models read."""
    return current_ratings(log).select(*PAIR_KEY, "rating")
