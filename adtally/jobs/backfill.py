"""Backfill runs requested by a scheduler or an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace, when

from adtally.functions.columns import zero_if_null
from adtally.functions.times import day_number
from adtally.jobs.publish import FeatureOutputs
from adtally.operators.joins import merge_by_key
from adtally.schedule import RunInstant
from adtally.sinks.run_table import run_partition

_INSTANT_PATTERN = r"\A(\d{4})-(\d\d)-(\d\d)T([01]\d|2[0-3]):([0-5]\d):[0-5]\d\z"
_PARTITION_TEMPLATE = "year=$1/month=$2/day=$3/hour=$4/minute=$5"


def classify_requests(requests: DataFrame) -> DataFrame:
    """Add ``run_partition`` and ``status`` to each request.

    Requests with an invalid timestamp are ``rejected``. Each partition holds one run, so among
    requests for the same minute the highest ``run_id`` is ``published`` and the rest ``replaced``.
    """
    instant = col("execution_datetime")
    is_valid = (
        instant.rlike(_INSTANT_PATTERN) & day_number(instant.substr(1, 10)).isNotNull()
    )
    with_partition = requests.withColumn(
        "run_partition",
        when(is_valid, regexp_replace(instant, _INSTANT_PATTERN, _PARTITION_TEMPLATE)),
    )
    latest_ids = with_partition.groupBy("run_partition").agg(
        F.max("run_id").alias("newest_id")
    )
    status = (
        when(col("run_partition").isNull(), "rejected")
        .when(col("run_id") == col("newest_id"), "published")
        .otherwise("replaced")
    )
    joined = with_partition.join(latest_ids, "run_partition", "left")
    return joined.withColumn("status", status).drop("newest_id")


def backfill(
    outputs: FeatureOutputs, impressions: DataFrame, requests: DataFrame
) -> DataFrame:
    """Publish valid requests and return each request's status, device count and impression count.

    Adjacent runs share a single scan of the impressions.
    """
    classified = classify_requests(requests)
    is_published = col("status") == "published"
    # Safe to collect: one row per partition to register, comparable to a catalog listing.
    instants = classified.filter(is_published).select("execution_datetime").collect()
    runs = [RunInstant.parse(instant) for (instant,) in instants]
    outputs.publish(impressions, runs)

    partition_col = run_partition(runs).alias("run_partition")
    partition_stats = merge_by_key(
        [
            outputs.documents.read(runs)
            .groupBy(partition_col)
            .agg(count("*").alias("devices")),
            outputs.counts.read(runs)
            .groupBy(partition_col)
            .agg(F.sum("impressions").alias("impressions")),
        ],
        "run_partition",
    )
    return classified.join(partition_stats, "run_partition", "left").select(
        "run_id",
        "status",
        "run_partition",
        *(
            when(is_published, zero_if_null(metric)).alias(metric)
            for metric in ("devices", "impressions")
        ),
    )
