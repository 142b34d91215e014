"""Reconcile a run's published counts with its published documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    col,
    flatten,
    from_json,
    lit,
    map_values,
    transform,
    when,
)

from adtally.features.documents import NESTING_LEVELS, METRIC_NAME
from adtally.jobs.publish import FeatureOutputs
from adtally.operators.joins import union_all
from adtally.schedule import RunInstant
from adtally.sinks.scratch import materialize


class OutputMismatchError(RuntimeError):
    """Raised when a run's flat counts and documents are inconsistent."""


def reconcile(outputs: FeatureOutputs, run: RunInstant) -> DataFrame:
    """Return per-device totals from the flat counts and JSON documents, and their difference.

    Documents are expected to omit impressions without an app id. Raises ``OutputMismatchError``
    unless every device is in both outputs with exactly one parsable document and matching ``ttl``.
    """
    documents = (
        outputs.documents.read([run])
        .withColumn("counts", _leaf_values(col("imp_data")))
        .select(
            "ifa",
            "ttl",
            lit(True).alias("is_document"),
            array_size("counts").cast("long").alias("leaves"),
            aggregate("counts", lit(0).cast("long"), lambda acc, x: acc + x).alias(
                "leaf_sum"
            ),
        )
    )
    mismatch_reason = (
        when(F.count("is_document") != 1, "has no document or several")
        .when(F.count("impressions") == 0, "has no flat counts")
        .when(F.count("leaf_sum") == 0, "has an unreadable document")
        .when(
            (F.min("ttl") != F.max("ttl")) | (F.count("ttl") < F.count("*")),
            "differs in ttl",
        )
    )
    device_stats = materialize(
        union_all(
            [outputs.counts.read([run]).select("ifa", "ttl", "impressions"), documents]
        )
        .groupBy("ifa")
        .agg(
            F.count("impressions").alias("flat_rows"),
            F.sum("impressions").alias("flat_impressions"),
            F.sum("leaves").alias("document_leaves"),
            F.sum("leaf_sum").alias("document_impressions"),
            (F.sum("impressions") - F.sum("leaf_sum")).alias("lost_impressions"),
            mismatch_reason.alias("problem"),
        )
    )
    mismatches = (
        device_stats.dropna(subset="problem")
        .groupBy("problem")
        .agg(F.count("*"), F.min("ifa"))
    )
    errors = [
        f"{ifa} {reason} ({count} devices in all)"
        for reason, count, ifa in mismatches.collect()
    ]
    if errors:
        raise OutputMismatchError(f"run {run}: " + "; ".join(errors))
    return device_stats.drop("problem")


def _leaf_values(document: Column) -> Column:
    """Flatten a document's counts into an array, or return null if it cannot be parsed."""
    nested_type = (
        "map<string, " * len(NESTING_LEVELS) + "bigint" + ">" * len(NESTING_LEVELS)
    )
    values = array(from_json(document, f"{METRIC_NAME} {nested_type}")[METRIC_NAME])
    for _ in NESTING_LEVELS:
        values = flatten(transform(values, lambda level: map_values(level)))
    return values
