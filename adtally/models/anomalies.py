"""Unsupervised anomaly detection on each device's weekly activity.

Normal behaviour is modelled as a multivariate Gaussian over log-transformed counts, and the score
is the Mahalanobis distance from it. This flags unusual combinations, such as many apps within very
few minutes, even when no single count would exceed a threshold.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    lit,
    log1p,
    percentile_approx,
    pmod,
    sqrt,
    when,
)

from adtally.functions.times import period_number
from adtally.schedule import MINUTE
from adtally.sinks.scratch import materialize

SIGNALS = (
    "impressions",
    "apps",
    "exchanges",
    "peak_minute",
    "active_minutes",
    "hours_of_day",
    "seconds_of_minute",
)

# Added to every variance to avoid division by zero when a signal is constant across devices.
_VARIANCE_FLOOR = 0.01


def build_behaviour_profiles(weekly_impressions: DataFrame) -> DataFrame:
    """Compute the ``SIGNALS`` for each device in a single scan.

    The last two count the distinct hours of the day and seconds of the minute at which the device
    was seen. They separate humans, who sleep and act at irregular times, from timer-driven bots.
    """
    request_time = col("request_unixtime")

    def to_bitmask(position: Column) -> Column:
        return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))

    per_minute_count = when(col("minute").isNotNull(), col("count"))
    hour_of_day = pmod(period_number("minute", 60), lit(24))
    dimensions = ("minute", "app_id", "exchange")
    return materialize(
        weekly_impressions.withColumn("minute", period_number(request_time, MINUTE))
        .groupingSets(
            [["ifa", dimension] for dimension in dimensions], "ifa", *dimensions
        )
        .agg(
            count("*").alias("count"),
            bit_or(to_bitmask(pmod(request_time, lit(60)))).alias("seconds"),
        )
        .groupBy("ifa")
        .agg(
            F.sum(per_minute_count).alias("impressions"),
            count("app_id").alias("apps"),
            count("exchange").alias("exchanges"),
            F.max(per_minute_count).alias("peak_minute"),
            count("minute").alias("active_minutes"),
            bit_count(bit_or(to_bitmask(hour_of_day))).alias("hours_of_day"),
            bit_count(bit_or("seconds")).alias("seconds_of_minute"),
        )
    )


def train_anomaly_model(
    profiles: DataFrame, model_dir: str, trim_fraction: float = 0.01
) -> None:
    """Fit and save the Gaussian model and its anomaly score threshold.

    The model is refitted without the highest-scoring ``trim_fraction`` of devices, so that bots do
    not inflate the variance of the distribution they are scored against.
    """

    def compute_threshold(score: Column) -> float:
        return (
            profiles.agg(percentile_approx(score, 1 - trim_fraction)).first()[0] or 0.0
        )

    initial_score = _mahalanobis_distance(*_fit_gaussian(profiles))
    mean, whitening = _fit_gaussian(
        profiles.filter(initial_score <= compute_threshold(initial_score))
    )
    profiles.sparkSession.range(1, numPartitions=1).select(
        lit(mean).alias("mean"),
        lit(whitening).alias("whitening"),
        lit(compute_threshold(_mahalanobis_distance(mean, whitening))).alias("cutoff"),
    ).write.parquet(model_dir)


def score_anomalies(profiles: DataFrame, model_dir: str) -> DataFrame:
    """Add ``score`` and ``is_unusual`` columns to the profiles using a saved model."""
    model: Row = profiles.sparkSession.read.parquet(model_dir).first()
    scored = profiles.withColumn(
        "score", _mahalanobis_distance(model.mean, model.whitening)
    )
    return scored.withColumn("is_unusual", col("score") > model.cutoff)


def _fit_gaussian(profiles: DataFrame) -> tuple[list[float], list[list[float]]]:
    """Return the mean vector and whitening matrix of the log-transformed signals."""
    log_signals = [log1p(name) for name in SIGNALS]
    moments = profiles.agg(
        array(*map(avg, log_signals)),
        array(*(avg(a * b) for a in log_signals for b in log_signals)),
    ).first()
    mean, second_moments = (
        np.nan_to_num(np.array(values, dtype=float)) for values in moments
    )
    covariance = second_moments.reshape(len(log_signals), -1) - np.outer(mean, mean)
    cholesky_factor = np.linalg.cholesky(
        covariance + _VARIANCE_FLOOR * np.eye(len(log_signals))
    )
    return mean.tolist(), np.tril(np.linalg.inv(cholesky_factor)).tolist()


def _mahalanobis_distance(mean: list[float], whitening: list[list[float]]) -> Column:
    centred = [log1p(name) - signal_mean for name, signal_mean in zip(SIGNALS, mean)]
    whitened = [
        sum(weight * value for weight, value in zip(row, centred) if weight)
        for row in whitening
    ]
    return sqrt(sum(component**2 for component in whitened))
