"""Config-driven metrics, computed per key.

A configuration maps each metric's name to four settings::

    {"spend_per_app": {"agg_type": "struct_json", "agg_func": "sum",
                       "group_cols": ["ifa", "app_id"], "metric_cols": ["price_micros"]}}
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    when,
)

from adtally.functions.columns import as_column
from adtally.operators.joins import merge_by_key, union_all
from adtally.operators.nesting import nest_json
from adtally.operators.ranking import first_or_last_per_group
from adtally.session import small_scans
from adtally.sinks.scratch import materialize

COLUMNAR = "columnar"
NESTED = "struct_json"
METRIC_CONFIG_KEYS = ("agg_type", "agg_func", "group_cols", "metric_cols")

# Aggregate functions that can be referenced by name. Any other can be passed as a callable.
AGGREGATES: dict[str, Callable[..., Column]] = {
    "avg": avg,
    "count": count,
    "count_distinct": count_distinct,
    "earliest": min_by,
    "latest": max_by,
    "max": F.max,
    "min": F.min,
    "sum": F.sum,
}


class MetricError(ValueError):
    """Raised when a metric definition is invalid."""

    def __init__(self, metric_name: str, reason: str) -> None:
        super().__init__(f"metric {metric_name!r}: {reason}")
        self.reason = reason


@dataclass(frozen=True)
class Metric:
    """Definition of one output column: ``agg_func(*metric_cols)`` grouped by ``group_cols``.

    The first group column is the key. A ``COLUMNAR`` metric is a plain value grouped by the key
    only; a ``NESTED`` metric is a JSON document with one level per additional group column.

    ``latest`` and ``earliest`` (or ``F.max_by`` and ``F.min_by``) take the value column followed
    by the columns to order by, most significant last, and break ties deterministically. A nested
    metric without an aggregate function requires rows that are already unique per group.
    """

    name: str
    agg_type: str
    agg_func: str | Callable[..., Column] | None
    group_cols: Sequence[str]
    metric_cols: Sequence[str]

    def __post_init__(self) -> None:
        error = self._problem()
        if error:
            raise MetricError(self.name, error)

    def _problem(self) -> str | None:
        if self.agg_type not in (COLUMNAR, NESTED):
            return (
                f"unknown kind {self.agg_type!r}, expected {COLUMNAR!r} or {NESTED!r}"
            )
        for setting in ("group_cols", "metric_cols"):
            cols = getattr(self, setting)
            if not cols or isinstance(cols, str) or not all(cols):
                return f"{setting} must list one or more column names"
        if len(set(self.group_cols)) < len(self.group_cols):
            return "a group column is repeated"
        if self.agg_type == NESTED and len(self.group_cols) == 1:
            return "a nested metric needs a group column after the key"
        if self.agg_type == COLUMNAR and len(self.group_cols) > 1:
            return "a plain metric can be grouped by the key only"
        if self.agg_type == COLUMNAR and self.agg_func is None:
            return "a plain metric needs an aggregate"
        if isinstance(self.agg_func, str) and self.agg_func not in AGGREGATES:
            return f"unknown aggregate {self.agg_func!r}"
        if self.picks_a_row and len(self.metric_cols) < 2:
            return "latest and earliest need a value column and a column to order by"
        return None

    @property
    def function(self) -> Callable[..., Column] | None:
        """The aggregate function, resolved from ``AGGREGATES`` if specified by name."""
        return AGGREGATES.get(self.agg_func, self.agg_func)

    @property
    def picks_a_row(self) -> bool:
        """Whether the value comes from the earliest or latest row of each group."""
        return self.function in (max_by, min_by)

    @property
    def aggregates(self) -> bool:
        """Whether the value is aggregated over all rows of each group."""
        return self.function is not None and not self.picks_a_row


def parse_metrics(config: Mapping[str, Mapping[str, Any]]) -> list[Metric]:
    """Parse ``config`` into metrics, raising a ``MetricError`` that names the first invalid entry."""
    metrics = []
    for name, settings in config.items():
        missing = [setting for setting in METRIC_CONFIG_KEYS if setting not in settings]
        if missing:
            raise MetricError(name, f"missing settings {missing}")
        metrics.append(
            Metric(
                name, **{setting: settings[setting] for setting in METRIC_CONFIG_KEYS}
            )
        )
    return metrics


def compute_metrics(
    df: DataFrame, metrics: Sequence[Metric], key: str = "ifa"
) -> DataFrame:
    """Compute metrics in wide format: one row per ``key`` and one column per metric."""
    output_cols = [key, *(metric.name for metric in metrics)]
    for name in output_cols:
        if output_cols.count(name) > 1:
            raise MetricError(name, "the name is already in use")
    metrics_by_alias = _validate_and_alias_metrics(metrics, df.columns, key)
    merged = merge_by_key(_compute_passes(df, _plan_passes(metrics_by_alias)), key)
    return merged.select(as_column(key), *metrics_by_alias).toDF(*output_cols)


def stack_metrics(
    df: DataFrame, metrics: Sequence[Metric], key: str = "ifa"
) -> DataFrame:
    """Compute metrics in long format: one row per ``metric_name`` and key, with a string ``value``."""
    unpivoted_dfs = []
    passes = _plan_passes(_validate_and_alias_metrics(metrics, df.columns, key))
    for batch, pass_df in zip(passes, _compute_passes(df, passes)):
        names = lit([metric.name for metric in batch.values()])
        values = array(*(col(alias).cast("string") for alias in batch))
        unpivot_expr = explode(map_from_arrays(names, values)).alias(
            "metric_name", "value"
        )
        unpivoted_dfs.append(pass_df.select(as_column(key), unpivot_expr))
    return union_all(unpivoted_dfs).select("metric_name", as_column(key), "value")


def _validate_and_alias_metrics(
    metrics: Sequence[Metric], input_cols: Sequence[str], key: str
) -> dict[str, Metric]:
    """Validate metrics against the input columns and assign each a unique internal column alias."""
    if not metrics:
        raise ValueError("no metrics are configured")
    for metric in metrics:
        unknown_cols = sorted(
            {*metric.group_cols, *metric.metric_cols}.difference(input_cols)
        )
        if unknown_cols:
            raise MetricError(metric.name, f"unknown columns {unknown_cols}")
        if metric.group_cols[0] != key:
            raise MetricError(metric.name, f"the first group column must be {key!r}")
    return {f"_metric_{i}": metric for i, metric in enumerate(metrics)}


def _plan_passes(metrics_by_alias: Mapping[str, Metric]) -> list[dict[str, Metric]]:
    """Batch metrics into the fewest passes; aggregates with the same group columns share a pass."""
    passes = defaultdict(dict)
    for alias, metric in metrics_by_alias.items():
        passes[tuple(metric.group_cols) if metric.aggregates else alias][alias] = metric
    return list(passes.values())


def _compute_passes(
    df: DataFrame, passes: Sequence[Mapping[str, Metric]]
) -> list[DataFrame]:
    """Return a DataFrame per pass with the key and a column per metric alias, scanning ``df`` once."""
    if len(passes) > 1:
        return list(map(_finalize_pass, _aggregate_grouping_sets(df, passes), passes))
    (batch,) = passes
    first_metric = next(iter(batch.values()))
    if first_metric.aggregates:
        df = df.groupBy(*map(as_column, first_metric.group_cols)).agg(
            *_build_aggregates(batch, as_column)
        )
    return [_finalize_pass(df, batch)]


def _build_aggregates(
    batch: Mapping[str, Metric], resolve_col: Callable[[str], Column]
) -> list[Column]:
    return [
        metric.function(*map(resolve_col, metric.metric_cols)).alias(alias)
        for alias, metric in batch.items()
        if metric.aggregates
    ]


def _aggregate_grouping_sets(
    df: DataFrame, passes: Sequence[Mapping[str, Metric]]
) -> list[DataFrame]:
    """Materialize one aggregation with a grouping set per pass, and return each pass's groups.

    Aggregate inputs are null outside their own grouping set. A pass without aggregates gets its
    distinct rows. Where rows must be unique, duplicates are re-added so that nesting rejects them.
    """
    first_metrics = [next(iter(batch.values())) for batch in passes]
    grouping_sets = [
        list(
            dict.fromkeys(
                [*metric.group_cols, *(() if metric.aggregates else metric.metric_cols)]
            )
        )
        for metric in first_metrics
    ]

    def mask_column(set_ids: list[int], name: str) -> Column:
        return when(col("_set").isin(set_ids), as_column(name))

    group_exprs = [
        mask_column(
            [set_id for set_id, cols in enumerate(grouping_sets) if name in cols], name
        ).alias(name)
        for name in dict.fromkeys(chain(*grouping_sets))
    ]
    agg_exprs = [
        _build_aggregates(batch, partial(mask_column, [set_id]))
        for set_id, batch in enumerate(passes)
    ]
    expanded = df.withColumn("_set", explode(lit(list(range(len(passes))))))
    # Keep input partitions small: a scan task holds up to one group per pass for every input row.
    with small_scans(df.sparkSession):
        aggregated = materialize(
            expanded.groupBy("_set", *group_exprs).agg(
                count("*").alias("_rows"), *chain(*agg_exprs)
            )
        )
    pass_dfs = [
        aggregated.filter(col("_set") == set_id) for set_id in range(len(passes))
    ]
    return [
        pass_df if metric.function else pass_df.union(pass_df.filter("_rows > 1"))
        for metric, pass_df in zip(first_metrics, pass_dfs)
    ]


def _finalize_pass(groups: DataFrame, batch: Mapping[str, Metric]) -> DataFrame:
    """Select the earliest or latest row per group and nest values as JSON, as the pass requires."""
    first_alias, first_metric = next(iter(batch.items()))
    if not first_metric.aggregates:
        value_col, *order_cols = first_metric.metric_cols
        if first_metric.picks_a_row:
            latest = first_metric.function is max_by
            groups = first_or_last_per_group(
                groups,
                first_metric.group_cols,
                value_col,
                order_cols[::-1],
                latest=latest,
            )
        groups = groups.withColumn(first_alias, as_column(value_col))
    flat_df = groups.select(*map(as_column, first_metric.group_cols), *batch)
    key, *levels = first_metric.group_cols
    return nest_json(flat_df, [key], levels, list(batch)) if levels else flat_df
