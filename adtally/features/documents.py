"""Per-device JSON documents in the format served by the key-value store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, concat, desc, lit, octet_length

from adtally.features.counts import COUNT_KEYS
from adtally.operators.nesting import nest_json, compute_nested_size
from adtally.operators.ranking import top_with_totals
from adtally.operators.ttl import remaining_ttl_seconds
from adtally.schedule import RunInstant

# JSON key that consumers of the store use to look up the counts.
METRIC_NAME = (
    "impressions__count_impression_7d_per_exch_adunit_activity_appid_impression_date"
)

NESTING_LEVELS = COUNT_KEYS[1:]


def build_device_documents(
    counts: DataFrame, run: RunInstant | None = None
) -> DataFrame:
    """Build device documents (``ifa``, ``ttl``, ``imp_data``) from the flat counts of ``run``.

    If ``run`` is omitted, the counts may cover several runs, and both input and output have a
    ``run_unixtime`` column. Counts with a null ``app_id`` are omitted from the document, but their
    parent keys are retained and they still contribute to the device's TTL.
    """
    keys = ["ifa"] if run else ["ifa", "run_unixtime"]
    run_time = lit(run.unixtime) if run else col("run_unixtime")
    aggs = {"max_request_unixtime": F.max}
    nested = nest_json(
        counts, keys, NESTING_LEVELS, ["impressions"], aggs, alike=keys[1:]
    )
    return nested.select(
        *keys,
        remaining_ttl_seconds(col("max_request_unixtime"), run_time).alias("ttl"),
        _build_document_json(col("impressions"), run_time).alias("imp_data"),
    )


def document_bytes(counts: DataFrame, run: RunInstant) -> DataFrame:
    """Compute the exact byte size of each device's document, even if it is too large to build."""
    envelope_bytes = octet_length(_build_document_json(lit(""), lit(run.unixtime)))
    sizes = compute_nested_size(counts, ["ifa"], NESTING_LEVELS, "impressions")
    return sizes.select("ifa", (col("bytes") + envelope_bytes).alias("document_bytes"))


def build_capped_documents(
    counts: DataFrame, run: RunInstant, max_leaves: int
) -> DataFrame:
    """Build documents from each device's latest ``max_leaves`` counts and report dropped totals."""
    newest_first = [
        desc("day_start"),
        desc("impressions"),
        *map(asc, NESTING_LEVELS[:-1]),
    ]
    top_counts = top_with_totals(
        counts.filter(col("app_id").isNotNull()).select(*COUNT_KEYS, "impressions"),
        ["ifa"],
        newest_first,
        max_leaves,
        totals={"all_leaves": lit(1), "all_impressions": col("impressions")},
    ).withColumn("kept_impressions", col("impressions"))
    aggs = {
        "rank": F.max,
        "kept_impressions": F.sum,
        "all_leaves": F.max,
        "all_impressions": F.max,
    }
    return nest_json(
        top_counts, ["ifa"], NESTING_LEVELS, ["impressions"], aggs, small=True
    ).select(
        "ifa",
        _build_document_json(col("impressions"), lit(run.unixtime)).alias("imp_data"),
        (col("all_leaves") - col("rank")).alias("dropped_leaves"),
        (col("all_impressions") - col("kept_impressions")).alias("dropped_impressions"),
    )


def _build_document_json(nested_counts: Column, run_time: Column) -> Column:
    updated_at_ms = (run_time.cast("long") * 1000).cast("string")
    return concat(
        lit(f'{{"{METRIC_NAME}":'),
        nested_counts,
        lit(',"updated_at":'),
        updated_at_ms,
        lit("}"),
    )
