"""Data quality audits for the impression traffic and the feature job's results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.features.eligibility import is_allowed_exchange, is_in_app
from adtally.plans.inputs import DEFAULT_RUN, read_history, read_week
from adtally.reports import quality
from adtally.schedule import RunInstant, Schedule
from adtally.sources.tables import read_table


def filter_funnel_audit(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Report how much traffic each filter drops, per arrival date and exchange."""
    return quality.filter_funnel(read_table(spark, data_dir, "impressions"), run)


def exchange_rules_filter(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Count impressions allowed and blocked by the exchange rules in effect at request time."""
    rules = read_table(spark, data_dir, "exchange_rules")
    return quality.exchange_rule_outcomes(
        read_table(spark, data_dir, "impressions"), rules, run
    )


def device_id_recovery(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Count impressions per normalized device ID to show what the strict rule drops or splits."""
    impressions = read_table(spark, data_dir, "impressions")
    return quality.device_id_variants(
        impressions.filter(run.covers() & is_in_app() & is_allowed_exchange())
    )


def redelivery_free_counts(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Return the week's counts before and after deduplicating redelivered impressions."""
    return quality.redelivery_counts(read_table(spark, data_dir, "impressions"), run)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays per exchange to help decide how far back to reprocess runs."""
    return quality.arrival_delays(read_table(spark, data_dir, "impressions"))


def abnormal_devices(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Find well-formed device IDs whose traffic suggests a shared ID or a bot."""
    return quality.suspicious_devices(read_week(spark, data_dir, run))


def feature_drift(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Measure week-over-week drift in the exchange, ad unit, activity and app distributions."""
    return quality.weekly_drift(read_history(spark, data_dir), run)


def served_feature_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often counts served by the 15-minute runs differ from the actual counts."""
    return quality.served_staleness(read_history(spark, data_dir), Schedule())
