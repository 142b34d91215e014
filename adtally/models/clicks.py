"""Click-through rate (CTR) model based on ad context and the device's prior exposure."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from adtally.features.frequency import frequency_bucket, with_prior_exposure
from adtally.features.responses import CLICK_WINDOW, with_clicked
from adtally.functions.times import period_number
from adtally.models.logistic import fit_logistic, with_probability
from adtally.schedule import WEEK, RunInstant
from adtally.sinks.scratch import materialize

CONTEXT_FEATURES = ["exchange", "adunit", "activity", "app_id"]

# "weeks_ago" acts as a per-week intercept. Scoring uses the latest week's, so predictions are not
# biased by drift or by the first week of history, where frequencies are undercounted.
FEATURES = [*CONTEXT_FEATURES, "frequency", "weeks_ago"]


def train_click_model(
    history: DataFrame,
    responses: DataFrame,
    run: RunInstant,
    model_path: str,
    num_features: int = 2**18,
) -> None:
    """Train and save the model, using impressions whose click window has closed by ``run``.

    All features are categorical, so impressions are aggregated into one weighted example per
    feature combination and label. Cost per iteration is then independent of traffic volume.

    Categories are hashed to ``num_features`` coefficients, which every task holds in memory. With
    c categories the collision rate is about c / ``num_features``, so keep ``num_features`` well
    above the number of apps.
    """
    mature_impressions = history.filter(
        col("request_unixtime") <= run.unixtime - CLICK_WINDOW
    )
    observed_responses = responses.filter(col("response_unixtime") <= run.unixtime)
    # Impressions without a request ID cannot be labelled, but still count towards device frequency.
    label = when(col("request_id").isNotNull(), col("is_clicked").cast("double"))
    # Compute frequency first so that the device ID can be pruned before the join with clicks.
    examples = materialize(
        with_clicked(_with_frequency(mature_impressions), observed_responses)
        .withColumn("label", label)
        .dropna(subset="label")
        .withColumn(
            "weeks_ago", period_number(run.unixtime - col("request_unixtime"), WEEK)
        )
        .groupBy(*FEATURES, "label")
        .agg(count("*").cast("double").alias("weight"))
    )
    hasher = FeatureHasher(
        inputCols=FEATURES,
        categoricalCols=FEATURES,
        outputCol="features",
        numFeatures=num_features,
    )
    fit_logistic(examples, hasher).save(model_path)


def score_requests(
    history: DataFrame, start: int, end: int, model_path: str
) -> DataFrame:
    """Predict the click ``probability`` of each ``request_id`` with an impression in ``(start, end]``.

    A refreshed ad reuses its request ID. Only the first impression is scored, since the later ones
    had not yet occurred at request time.
    """
    event_time = col("request_unixtime")
    # Impressions inside every request's lookback week count equally, so collapse them to one timestamp.
    collapsed_time = when(event_time.between(end - WEEK, start), start).otherwise(
        event_time
    )
    recent = history.filter(event_time.between(start - WEEK, end)).withColumn(
        "request_unixtime", collapsed_time
    )
    requests = (
        _with_frequency(recent).filter(event_time > start).dropna(subset="request_id")
    )
    first_impression = F.min(struct("request_unixtime", "probability"))
    return (
        with_probability(requests.withColumn("weeks_ago", lit(0)), model_path)
        .groupBy("request_id")
        .agg(first_impression["probability"].alias("probability"))
    )


def _with_frequency(history: DataFrame) -> DataFrame:
    """Add ``frequency``, the device's bucketed impression count over the preceding week."""
    exposure = with_prior_exposure(history, {"frequency": WEEK})
    return exposure.withColumn("frequency", frequency_bucket(col("frequency")))
