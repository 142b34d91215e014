"""Attribute clicks and installs to impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from adtally.functions.columns import zero_if_null
from adtally.functions.times import day_start, period_number
from adtally.operators.joins import lookup_join, union_all
from adtally.operators.lookback import Lookback
from adtally.schedule import DAY, HOUR, WEEK

# A click is attributed to an impression if it occurs at most this many seconds after the request.
CLICK_WINDOW = HOUR


def clicks(responses: DataFrame) -> DataFrame:
    """Return clicks with a non-null request ID and timestamp. Supports streaming input."""
    return responses.filter(
        (col("kind") == "click")
        & col("request_id").isNotNull()
        & col("response_unixtime").isNotNull()
    )


def installs(responses: DataFrame) -> DataFrame:
    """Return install events without deduplicating them."""
    return responses.filter(col("kind") == "install")


def with_clicked(
    history: DataFrame, responses: DataFrame, window: int = CLICK_WINDOW
) -> DataFrame:
    """Add ``is_clicked``: whether the request was clicked 0 to ``window`` seconds later.

    Time is bucketed into ``window``-second slots, so each impression only needs two clicks: the
    last in its own slot and the first in the next. The join therefore has at most one match per
    row, even when a request ID is heavily duplicated on both sides.
    """
    click_time = col("response_unixtime")
    click_slot = period_number(click_time, window)
    candidate_clicks = (
        clicks(responses)
        .withColumn("_slot", explode(array(click_slot, click_slot - 1)))
        .groupBy("request_id", "_slot")
        .agg(
            F.max(when(col("_slot") == click_slot, click_time)).alias("_last"),
            F.min(when(col("_slot") < click_slot, click_time)).alias("_next"),
        )
    )
    request_time = col("request_unixtime")
    is_clicked = (col("_last") >= request_time) | (
        col("_next") - request_time <= window
    )
    bucketed = history.withColumn("_slot", period_number(request_time, window))
    return (
        lookup_join(bucketed, candidate_clicks, ["request_id", "_slot"], "left")
        .withColumn("is_clicked", is_clicked.eqNullSafe(True))
        .drop("_slot", "_last", "_next")
    )


def attribute_installs(
    history: DataFrame, responses: DataFrame, window: int = WEEK
) -> DataFrame:
    """Attribute each install to the device's last impression 0 to ``window`` seconds before it.

    ``touches`` counts the impressions in that window. Installs and impressions are unioned into
    one timeline per device, so cost scales with the sum of their row counts, not the product.
    """
    unique_installs = (
        installs(responses)
        .select("response_id", "ifa", col("response_unixtime").alias("time"))
        .distinct()
    )
    install_times = unique_installs.select("ifa", "time").dropna().distinct()
    days = sequence(day_start(col("time") - window), day_start("time"), lit(DAY))
    lookback_days = install_times.select(
        "ifa", explode(days).alias("day_start")
    ).distinct()
    touch = struct("request_unixtime", "exchange", "app_id")
    impression_counts = (
        lookup_join(history, lookback_days, ["ifa", "day_start"], "left_semi")
        .groupBy("ifa", col("request_unixtime").alias("time"))
        .agg(count("*").alias("shown"), F.max(touch).alias("touch"))
    )
    lookback = Lookback("ifa", "time", reach=window)
    attributions = lookback.apply(
        union_all([impression_counts, install_times]),
        touches=lookback.total("shown", window, 0),
        credited=lookback.latest("touch"),
    ).filter(col("shown").isNull() & (col("touches") > 0))
    return lookup_join(unique_installs, attributions, ["ifa", "time"], "left").select(
        "response_id",
        zero_if_null("touches").alias("touches"),
        "credited.exchange",
        "credited.app_id",
        (col("time") - col("credited.request_unixtime")).alias("lag_seconds"),
    )
