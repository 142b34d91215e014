"""Plans for exact and approximate reach, frequency and response reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.features.responses import attribute_installs
from adtally.plans.inputs import DEFAULT_RUN, read_history, read_week
from adtally.reports import audience, sketches
from adtally.schedule import RunInstant
from adtally.sinks.scratch import Workspace
from adtally.sources.tables import read_table


def reach_frequency_rollup(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Compute impressions, reach and frequency by exchange, ad unit and day, with all subtotals."""
    return audience.reach_and_frequency(read_week(spark, data_dir, run))


def exchange_audience_overlap(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Count the devices shared by each pair of exchanges."""
    return audience.exchange_overlap(read_week(spark, data_dir, run))


def over_cap_spend(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Report impressions and spend over the daily frequency cap of ten per device, by exchange."""
    return audience.spend_over_cap(read_week(spark, data_dir, run))


def click_rate_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ad fatigue: click rate per ad unit by the device's prior-week impression count."""
    responses = read_table(spark, data_dir, "ad_responses")
    return audience.ad_fatigue(read_history(spark, data_dir), responses)


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each install to the device's last impression in the preceding week."""
    responses = read_table(spark, data_dir, "ad_responses")
    return attribute_installs(read_history(spark, data_dir), responses)


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day reach per app from stored daily sketches."""
    daily_sketches = sketches.daily_reach_sketches(read_history(spark, data_dir))
    return sketches.rolling_reach(
        Workspace(spark, "reach").save(daily_sketches, "sketches")
    )


def approx_frequency_quantiles(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Estimate weekly per-device frequency percentiles by exchange and ad unit, to help set caps."""
    return sketches.frequency_percentiles(read_week(spark, data_dir, run))


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Find heavy hitters: devices and apps that account for at least 1% of the week's traffic."""
    return sketches.heavy_keys(read_week(spark, data_dir, run))


def approx_similar_apps(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Find app pairs with high audience overlap, where buying both adds frequency, not reach."""
    return sketches.similar_apps(read_week(spark, data_dir, run))
