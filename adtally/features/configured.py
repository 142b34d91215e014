"""Config-driven metrics that analysts can define in a table without a code release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, coalesce, forall, get, lit, size, when

from adtally.operators.metrics import (
    COLUMNAR,
    NESTED,
    METRIC_CONFIG_KEYS,
    Metric,
    stack_metrics,
)
from adtally.sources.tables import IMPRESSION_COLUMNS

# Allow-lists for definitions in the config table. Metrics defined in code are unrestricted.
ALLOWED_AGGREGATES = ("count", "max", "min", "sum")
ALLOWED_METRIC_COLUMNS = ("price_micros", "request_unixtime")
ALLOWED_GROUP_COLUMNS = tuple(
    col for col, dtype in IMPRESSION_COLUMNS.items() if dtype == "string"
)


def read_definitions(configs: DataFrame) -> list[Metric]:
    """Return the valid definitions in ``metric_configs``. Invalid rows are never collected."""
    valid = configs.filter(_rejection_reason().isNull()).select(
        "metric_name", *METRIC_CONFIG_KEYS
    )
    return [Metric(*row) for row in sorted(valid.collect())]


def get_invalid_definitions(configs: DataFrame) -> DataFrame:
    """Return the rows of ``configs`` that fail validation, with a ``reason`` column."""
    return configs.withColumn("reason", _rejection_reason()).dropna(subset="reason")


def compute_configured_metrics(
    eligible: DataFrame, definitions: list[Metric]
) -> DataFrame:
    """Compute each metric per device, returning ``metric_name``, ``ifa`` and ``value``."""
    if definitions:
        return stack_metrics(eligible, definitions)
    null_str = lit(None).cast("string")
    return eligible.select(
        null_str.alias("metric_name"), "ifa", null_str.alias("value")
    ).limit(0)


def _rejection_reason() -> Column:
    """Return the message for a definition's first failed check, or null if it is valid."""
    kind, aggregate, groups, values = map(F.col, METRIC_CONFIG_KEYS)
    has_valid_measure = (size(values) == 1) & get(values, 0).isin(
        *ALLOWED_METRIC_COLUMNS
    )
    has_valid_groups = forall(groups, lambda name: name.isin(*ALLOWED_GROUP_COLUMNS))
    checks = {
        f"unknown kind, expected {COLUMNAR!r} or {NESTED!r}": kind.isin(
            COLUMNAR, NESTED
        ),
        f"the aggregate must be one of {ALLOWED_AGGREGATES}": aggregate.isin(
            *ALLOWED_AGGREGATES
        ),
        f"the value column must be one of {ALLOWED_METRIC_COLUMNS}": has_valid_measure,
        "the first group column must be 'ifa'": get(groups, 0) == "ifa",
        "each group column must be a text column of impressions": has_valid_groups,
        "a group column is repeated": array_distinct(groups) == groups,
        "a plain metric can be grouped by the key only": (kind == NESTED)
        | (size(groups) == 1),
        "a nested metric needs a second group column": (kind == COLUMNAR)
        | (size(groups) > 1),
    }
    return coalesce(
        *(when(~check.eqNullSafe(True), msg) for msg, check in checks.items())
    )
