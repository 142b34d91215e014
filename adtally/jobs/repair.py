"""Sync catalog partitions with the run folders in storage."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from adtally.functions.columns import zero_if_null
from adtally.schedule import RunInstant
from adtally.sinks.run_table import RunTable, run_partition


def repair_counts(counts: RunTable) -> DataFrame:
    """Repair the table and return the ``action`` and device/impression totals per ``folder``."""
    actions = counts.repair()
    runs = [
        RunInstant.from_partition(path)
        for path, action in actions.items()
        if action != "refused"
    ]
    partition_stats = (
        counts.read(runs)
        .groupBy(run_partition(runs).alias("folder"))
        .agg(
            count_distinct("ifa").alias("devices"),
            F.sum("impressions").alias("impressions"),
        )
    )
    folder_actions = pa.table(
        {"folder": list(actions), "action": list(actions.values())}
    )
    is_readable = col("action") != "refused"
    return (
        counts.spark.createDataFrame(folder_actions, "folder string, action string")
        .join(partition_stats, "folder", "left")
        .withColumns(
            {
                metric: when(is_readable, zero_if_null(metric))
                for metric in partition_stats.columns[1:]
            }
        )
    )
