"""Next-day impression forecast per device."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from adtally.models.snapshots import build_device_snapshots, training_instants
from adtally.schedule import DAY, WEEK, RunInstant
from adtally.sinks.scratch import materialize

FEATURES = ["impressions_7d", "impressions_3d", "impressions_1d", "active_days"]


def train_forecast(
    history: DataFrame,
    run: RunInstant,
    model_path: str,
    horizon: int = DAY,
    num_snapshots: int = 5,
) -> None:
    """Train and save the model, using past snapshots whose labels are known by ``run``.

    The ``num_snapshots`` snapshots are ``horizon`` seconds apart. Each yields one example per
    device active in its lookback week; older history is not used.

    The model is linear in recent counts, so it extrapolates to devices far more active than those
    in the training set. Examples are weighted by inverse volume because the variance of a count
    grows with volume; this also makes the fitted values sum to the observed total.
    """
    snapshots = build_device_snapshots(
        history, training_instants(run, horizon, num_snapshots), horizon
    )
    examples = snapshots.select(
        *FEATURES, "upcoming", (1 / col("impressions_7d")).alias("weight")
    )
    # Prior: in the absence of data, assume the past week's impression rate continues.
    volume = col("id")
    prior = history.sparkSession.range(2, numPartitions=1).select(
        volume.alias("impressions_7d"),
        (volume * horizon / WEEK).alias("upcoming"),
        lit(0.5).alias("weight"),
    )
    train_df = (
        materialize(examples).unionByName(prior, allowMissingColumns=True).fillna(0)
    )
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(
            labelCol="upcoming", weightCol="weight", solver="normal", regParam=1e-6
        ),
    ]
    Pipeline(stages=stages).fit(train_df).save(model_path)


def forecast_exposure(
    history: DataFrame, run: RunInstant, model_path: str
) -> DataFrame:
    """Return the impression ``forecast`` for each device active in the lookback week of ``run``."""
    predictions = PipelineModel.load(model_path).transform(
        build_device_snapshots(history, [run])
    )
    forecast = greatest("prediction", lit(0.0)).alias("forecast")
    return predictions.select("ifa", "impressions_7d", forecast)
