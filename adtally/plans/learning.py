"""Plans that train a model on data as of the run time, save it, and score with the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.models.affinity import compute_app_usage, recommend_apps, train_affinity
from adtally.models.anomalies import (
    build_behaviour_profiles,
    score_anomalies,
    train_anomaly_model,
)
from adtally.models.clicks import score_requests, train_click_model
from adtally.models.forecast import forecast_exposure, train_forecast
from adtally.models.installs import score_installs, train_install_model
from adtally.models.lookalike import score_lookalike_devices
from adtally.models.segments import segment_devices
from adtally.plans.inputs import DEFAULT_RUN, read_history, read_week
from adtally.schedule import DAY, RunInstant
from adtally.sinks.scratch import Workspace
from adtally.sources.tables import read_table


def click_model(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Predict the click probability of each request in the two days after the run."""
    history = read_history(spark, data_dir)
    model_path = Workspace(spark, "clicks").path("model")
    train_click_model(
        history, read_table(spark, data_dir, "ad_responses"), run, model_path
    )
    return score_requests(history, run.unixtime, run.unixtime + 2 * DAY, model_path)


def install_propensity(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Predict install probability over the next two days for each device active in the week."""
    history = read_history(spark, data_dir)
    model_path = Workspace(spark, "installs").path("model")
    responses = read_table(spark, data_dir, "ad_responses")
    train_install_model(history, responses, run, model_path)
    return score_installs(history, responses, run, model_path)


def next_day_exposure_forecast(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Forecast next-day impressions for each device active in the week."""
    history = read_history(spark, data_dir)
    model_path = Workspace(spark, "forecast").path("model")
    train_forecast(history, run, model_path)
    return forecast_exposure(history, run, model_path)


def app_affinity(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Recommend five additional apps in which each device is likely to be reachable."""
    usage = compute_app_usage(read_week(spark, data_dir, run))
    model_path = Workspace(spark, "affinity").path("model")
    train_affinity(usage, model_path)
    return recommend_apps(usage, model_path)


def device_segments(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Cluster devices into six audience segments by their ad unit distribution."""
    centroids_path = Workspace(spark, "segments").path("centres")
    return segment_devices(read_week(spark, data_dir, run), centroids_path)


def lookalike_scores(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Score each device's similarity to the week's installers, based on shared app usage."""
    usage = compute_app_usage(read_week(spark, data_dir, run))
    return score_lookalike_devices(
        usage, read_table(spark, data_dir, "ad_responses"), run
    )


def invalid_traffic_scores(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Compute each device's anomaly score for the week to detect bots that fixed thresholds miss."""
    profiles = build_behaviour_profiles(read_week(spark, data_dir, run))
    model_path = Workspace(spark, "anomalies").path("model")
    train_anomaly_model(profiles, model_path)
    return score_anomalies(profiles, model_path)
