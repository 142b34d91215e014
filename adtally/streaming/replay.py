"""Replay stored tables through a streaming job to backfill its state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, pmod, when

from adtally.functions.times import day_number
from adtally.session import direct_writes
from adtally.sinks import files
from adtally.sinks.scratch import Workspace
from adtally.sources.tables import read_table
from adtally.streaming.job import StreamJob, read_file_stream

DEFAULT_NUM_BATCHES = 3


def replay(
    job: StreamJob, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Run a new ``job`` over its full input tables in batches and return its output.

    The columns the job uses are staged in a landing folder without a shuffle, whatever the source
    layout. The job exits after each batch and resumes from its checkpoint, as in scheduled runs.
    Files that are already in order can be streamed to ``job.process`` directly.
    """
    spark = job.spark
    tables = {
        name: read_table(spark, data_dir, name).drop(*job.unused_columns)
        for name in job.inputs
    }
    landing = Workspace(spark, "landing")
    files.make_temporary_folder(spark, landing.root)
    assign_batch = (
        _assign_batches_by_arrival
        if job.needs_arrival_order
        else _assign_batches_evenly
    )
    for name, df in tables.items():
        batched_df = df.withColumn("waiting", assign_batch(df, batches))
        with direct_writes(spark):
            batched_df.write.parquet(landing.path(name), partitionBy="waiting")

    for batch_id in range(batches):
        for name, df in tables.items():
            staging_dir = landing.path(f"{name}/waiting={batch_id}")
            if not files.exists(spark, staging_dir):
                df.limit(0).write.parquet(staging_dir)
            files.move(spark, staging_dir, landing.path(f"{name}/arrived-{batch_id}"))
        source_paths = {name: landing.path(f"{name}/arrived-*") for name in tables}
        job.process(
            *(
                read_file_stream(spark, path, name)
                for name, path in source_paths.items()
            )
        )
    return job.read()


def _assign_batches_evenly(rows: DataFrame, count: int) -> Column:
    """Assign batch IDs by row hash, giving batches of roughly equal size."""
    return pmod(F.hash(*rows.columns), lit(count))


def _assign_batches_by_arrival(rows: DataFrame, count: int) -> Column:
    """Assign batch IDs by arrival date range. Rows without a valid date go to the first batch."""
    day = day_number("partition_date")
    quantiles = [(batch_id + 1) / count for batch_id in range(count)]
    dates_df = rows.select("partition_date").distinct()
    upper_bounds = dates_df.agg(percentile_approx(day, quantiles)).first()[0] or []
    return sum(
        (when(day > bound, 1).otherwise(0) for bound in upper_bounds[:-1]), lit(0)
    )
