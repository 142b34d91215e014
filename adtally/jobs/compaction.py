"""Compact each arrival partition's small files into fewer files sorted by request time.

Non-overlapping time ranges let a run's seven-day filter skip files using min/max statistics.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from adtally.operators.joins import fits_broadcast, lookup_join
from adtally.session import small_scans
from adtally.sinks import files
from adtally.sinks.arrival_table import ArrivalTable

_WORK_DIR_PREFIX = "_compaction-"
# Write several files per sort task so that uneven sampled ranges leave few small remainder files.
_FILES_PER_TASK = 3


def compact(
    table: ArrivalTable, max_rows: int, cleanup: Callable[[str], None]
) -> list[str]:
    """Compact fragmented partitions and return their dates. Must not run concurrently with a load.

    A partition of n rows is compact if it has at most 2 + 2n / ``max_rows`` files, no file exceeds
    ``max_rows`` rows, and the files' time ranges do not overlap. Null times sort first.

    New files are written to a hidden work directory, then each partition is swapped with two
    renames. If the job fails between them, the partition is unavailable until the next invocation
    rolls it back. The job never deletes files: it calls ``cleanup`` with the work directory once
    that is no longer needed, so the storage owner can delete or expire it.
    """
    spark = table.spark
    for name in files.list_children(spark, table.location):
        if name.startswith(_WORK_DIR_PREFIX):
            _roll_back_incomplete_swaps(table, f"{table.location}/{name}")
            cleanup(f"{table.location}/{name}")

    row_counts = dict(_find_fragmented_days(table, max_rows).collect())
    if row_counts:
        work_dir = f"{table.location}/{_WORK_DIR_PREFIX}{uuid.uuid4().hex}"
        sort_keys = ["partition_date", "request_unixtime"]
        num_tasks = math.ceil(sum(row_counts.values()) / (_FILES_PER_TASK * max_rows))
        sorted_df = (
            table.read()
            .filter(col("partition_date").isin(list(row_counts)))
            # Use row position as a tiebreaker so a skewed timestamp can be split across tasks.
            .withColumn("_place", monotonically_increasing_id())
            .repartitionByRange(num_tasks, *sort_keys, "_place")
            .drop("_place")
            .sortWithinPartitions(*sort_keys)
        )
        with small_scans(spark):
            writer = sorted_df.write.option("maxRecordsPerFile", max_rows)
            writer.parquet(f"{work_dir}/new", partitionBy="partition_date")
        files.make_folder(spark, f"{work_dir}/old")
        for day in sorted(files.list_data_folders(spark, f"{work_dir}/new")):
            files.move(spark, f"{table.location}/{day}", f"{work_dir}/old/{day}")
            files.move(spark, f"{work_dir}/new/{day}", f"{table.location}/{day}")
        cleanup(work_dir)
    return sorted(row_counts)


def read_with_file_numbers(table: ArrivalTable) -> DataFrame:
    """Read the table with ``file_number``, the source file's 1-based time order within its day."""
    df = table.read(file_column="_file")
    file_numbers = _describe_files(table).select("_file", "file_number")
    # Without a hint, Spark only learns that the lookup is small after shuffling all rows.
    # The file listing is the same size as the lookup and can be measured without a table scan.
    listing = pa.table({"_file": pa.array(df.inputFiles(), pa.string())})
    if fits_broadcast(
        table.spark.createDataFrame(listing).withColumn("file_number", lit(1))
    ):
        file_numbers = broadcast(file_numbers)
    return lookup_join(df, file_numbers, ["_file"]).drop("_file")


def _describe_files(table: ArrivalTable) -> DataFrame:
    time = col("request_unixtime")
    # Structs make null times compare lowest. Wrap after aggregating to avoid sorting all rows.
    min_time = struct(when(count(time) == count("*"), F.min(time)).alias("time"))
    max_time = struct(F.max(time).alias("time"))
    file_stats = (
        table.read(file_column="_file")
        .groupBy("partition_date", "_file")
        .agg(count("*").alias("rows"), min_time.alias("first"), max_time.alias("last"))
    )
    window = Window.partitionBy("partition_date").orderBy("first", "last", "_file")
    overlaps = (col("first") < lag("last").over(window)).eqNullSafe(True)
    return file_stats.withColumns(
        {"file_number": row_number().over(window), "overlaps": overlaps}
    )


def _find_fragmented_days(table: ArrivalTable, max_rows: int) -> DataFrame:
    """Return the date and row count of each partition that needs compaction."""
    has_too_many_files = count("*") > 2 + 2 * F.sum("rows") / max_rows
    is_fragmented = (
        has_too_many_files | (F.max("rows") > max_rows) | bool_or("overlaps")
    )
    files_by_day = _describe_files(table).groupBy("partition_date")
    return (
        files_by_day.agg(F.sum("rows"), is_fragmented.alias("due"))
        .filter("due")
        .drop("due")
    )


def _roll_back_incomplete_swaps(table: ArrivalTable, work_dir: str) -> None:
    """Restore the original files of partitions that were moved out but never replaced."""
    spark = table.spark
    for day in files.list_children(
        spark, f"{work_dir}/old"
    ).keys() & files.list_children(spark, f"{work_dir}/new"):
        if not files.exists(spark, f"{table.location}/{day}"):
            files.make_folder(spark, f"{table.location}/{day}")
        for name in files.list_children(spark, f"{work_dir}/old/{day}"):
            files.move(
                spark, f"{work_dir}/old/{day}/{name}", f"{table.location}/{day}/{name}"
            )
