"""Impression eligibility filters and the grouping keys used for features."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, coalesce, col, concat_ws, lead, lit, when

from adtally.functions.devices import normalize_device_id, is_valid_device
from adtally.functions.times import day_start
from adtally.operators.joins import fits_broadcast, lookup_join
from adtally.schedule import DAY, WEEK, RunInstant

# Exchanges whose traffic is eligible. Names must match exactly.
ALLOWED_EXCHANGES = (
    "adx",
    "applovin",
    "chartboost",
    "fyber",
    "ironsource",
    "unity",
    "vungle",
)

# Exchange names, or None if effective-dated rules have already been applied.
AllowList = Sequence[str] | None

KEY_SEPARATOR = "__"

# All case variants of "app". Unlike lower(), an IN filter is pushed down to the file scan.
_IN_APP_CASE_VARIANTS = ["".join(letters) for letters in product("aA", "pP", "pP")]


def is_in_app() -> Column:
    """Return whether the ad was shown in an app. A null publisher type is treated as in-app."""
    return col("publisher_type").isNull() | col("publisher_type").isin(
        _IN_APP_CASE_VARIANTS
    )


def is_allowed_exchange(exchanges: AllowList = ALLOWED_EXCHANGES) -> Column:
    """Return whether the ad was bought on one of ``exchanges``."""
    return lit(True) if exchanges is None else col("exchange").isin(list(exchanges))


def eligibility_rules(
    run: RunInstant | None, exchanges: AllowList = ALLOWED_EXCHANGES
) -> dict[str, Column]:
    """Return the eligibility predicates by name. Without a run, any non-null time passes."""
    return {
        "time": run.covers() if run else col("request_unixtime").isNotNull(),
        "publisher": is_in_app(),
        "device": is_valid_device(),
        "exchange": is_allowed_exchange(exchanges),
    }


def failed_rule(run: RunInstant, exchanges: AllowList = ALLOWED_EXCHANGES) -> Column:
    """Return the name of the first rule an impression fails, or null if it is eligible."""
    rules = eligibility_rules(run, exchanges)
    return coalesce(
        *(when(~rule.eqNullSafe(True), name) for name, rule in rules.items())
    )


def with_feature_keys(impressions: DataFrame) -> DataFrame:
    """Add ``adunit`` and ``day_start``, and append the bidding mode to ``activity``."""
    return impressions.withColumns(
        {
            "adunit": concat_ws(KEY_SEPARATOR, "ad_placement", "ad_format_type"),
            "activity": concat_ws(KEY_SEPARATOR, "activity", "traffic_type"),
            "day_start": day_start("request_unixtime"),
        }
    )


def filter_eligible(
    impressions: DataFrame,
    run: RunInstant | None = None,
    exchanges: AllowList = ALLOWED_EXCHANGES,
) -> DataFrame:
    """Return the impressions that pass every eligibility rule, with columns unchanged."""
    return impressions.filter(
        reduce(operator.and_, eligibility_rules(run, exchanges).values())
    )


def get_exposures(
    impressions: DataFrame,
    run: RunInstant | None = None,
    exchanges: AllowList = ALLOWED_EXCHANGES,
) -> DataFrame:
    """Return eligible impressions with feature keys, the input to most features and reports.

    By convention, ``week`` parameters take the exposures in one run's window, and ``history``
    parameters take exposures over any time range.
    """
    return with_feature_keys(filter_eligible(impressions, run, exchanges))


def filter_arrived_by(impressions: DataFrame, date: str) -> DataFrame:
    """Return the impressions that arrived on or before ``date``."""
    return impressions.filter(col("partition_date") <= date)


def prune_arrival_partitions(
    impressions: DataFrame, run: RunInstant, slack_days: int
) -> DataFrame:
    """Restrict the scan to arrival partitions within ``slack_days`` of the run's window.

    Rows that arrived any later are dropped; ``reports.quality.arrival_delays`` shows how many.
    """
    if slack_days < 0:
        raise ValueError("slack_days must not be negative")
    start = run.shifted(-WEEK - slack_days * DAY)
    end = run.shifted(slack_days * DAY)
    return impressions.filter(col("partition_date").between(start.date, end.date))


def with_exchange_allowed(impressions: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``is_allowed``: whether an effective-dated rule enabled the exchange at request time.

    Draft rules (rows containing a null) are ignored. If rules share an effective time, the highest
    ``rule_id`` takes precedence.
    """
    rule_window = Window.partitionBy("exchange").orderBy(
        "valid_from_unixtime", "rule_id"
    )
    enabled_periods = (
        rules.dropna()
        .withColumn("_until", lead("valid_from_unixtime").over(rule_window))
        .filter("enabled")
        .select(
            col("exchange").alias("_exchange"),
            col("valid_from_unixtime").alias("_from"),
            "_until",
        )
    )
    # Above the broadcast threshold this is a shuffle join, and AQE splits the few skewed keys.
    if fits_broadcast(rules):
        enabled_periods = broadcast(enabled_periods)
    request_time = col("request_unixtime")
    join_condition = (
        (col("exchange") == col("_exchange"))
        & (request_time >= col("_from"))
        & (col("_until").isNull() | (request_time < col("_until")))
    )
    return (
        impressions.join(enabled_periods, join_condition, "left")
        .withColumn("is_allowed", col("_exchange").isNotNull())
        .drop("_exchange", "_from", "_until")
    )


class OptOuts:
    """Filter for opted-out devices. Device IDs are normalized on both sides before matching."""

    def __init__(self, requests: DataFrame) -> None:
        devices = (
            requests.select(normalize_device_id().alias("_device")).dropna().distinct()
        )
        self._devices = broadcast(devices) if fits_broadcast(devices) else devices

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to opted-out devices."""
        return self._match(df, "left_semi")

    def remove_from(self, df: DataFrame) -> DataFrame:
        """Drop the rows that belong to opted-out devices."""
        return self._match(df, "left_anti")

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        keyed = df.withColumn("_device", normalize_device_id())
        return lookup_join(keyed, self._devices, ["_device"], how).drop("_device")
