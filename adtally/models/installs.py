"""App install propensity model based on each device's past week of activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, log1p

from adtally.models.logistic import fit_logistic, with_probability
from adtally.models.snapshots import (
    build_device_snapshots,
    explode_by_snapshot,
    training_instants,
)
from adtally.schedule import DAY, RunInstant
from adtally.sinks.scratch import materialize

HORIZON = 2 * DAY

# These are log-transformed so that a single high-volume device cannot dominate the fit.
_NUMERIC_FEATURES = (
    "impressions_7d",
    "impressions_1d",
    "active_days",
    "spend",
    "clicks",
    "installs",
)


def train_install_model(
    history: DataFrame,
    responses: DataFrame,
    run: RunInstant,
    model_path: str,
    horizon: int = HORIZON,
    num_snapshots: int = 3,
) -> None:
    """Train and save the model, using past snapshots whose labels are known by ``run``.

    The ``num_snapshots`` snapshots are ``horizon`` seconds apart. Each yields one example per
    device active in its lookback week; older history is not used.
    """
    examples = _build_features(
        history, responses, training_instants(run, horizon, num_snapshots), horizon
    )
    feature_cols = ["quiet_days", *(f"log_{name}" for name in _NUMERIC_FEATURES)]
    train_df = examples.select(
        *feature_cols,
        (col("upcoming_installs") > 0).cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    fit_logistic(materialize(train_df), assembler).save(model_path)


def score_installs(
    history: DataFrame, responses: DataFrame, run: RunInstant, model_path: str
) -> DataFrame:
    """Predict the install ``probability`` of each device active in the lookback week of ``run``."""
    features = _build_features(history, responses, [run], horizon=0)
    return with_probability(features, model_path).select(
        "ifa", "impressions_7d", "probability"
    )


def _build_features(
    history: DataFrame,
    responses: DataFrame,
    instants: Sequence[RunInstant],
    horizon: int,
) -> DataFrame:
    in_lookback = col("age") >= 0
    is_install = col("kind") == "install"
    response_counts = (
        explode_by_snapshot(
            responses.distinct(), "response_unixtime", instants, horizon
        )
        .groupBy("as_of", "ifa")
        .agg(
            count_if(in_lookback & (col("kind") == "click")).alias("clicks"),
            count_if(in_lookback & is_install).alias("installs"),
            count_if(~in_lookback & is_install).alias("upcoming_installs"),
        )
    )
    return (
        build_device_snapshots(history, instants, horizon)
        .join(response_counts, ["as_of", "ifa"], "left")
        .fillna(0)
        .withColumns({f"log_{name}": log1p(name) for name in _NUMERIC_FEATURES})
    )
