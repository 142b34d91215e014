"""Plans that ingest exchange messages into the impressions table and stage eligible rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from adtally.functions.columns import zero_if_null
from adtally.jobs.ingest import (
    impression_table,
    load_lines,
    merge_late_lines,
    quarantine_table,
    stage_eligible,
)
from adtally.operators.joins import union_all
from adtally.plans.inputs import DEFAULT_RUN
from adtally.schedule import RunInstant
from adtally.sinks.scratch import Workspace
from adtally.sources.exchange_lines import MESSAGE_FIELDS, OK
from adtally.sources.tables import read_table, table_path


def exchange_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw messages and return one row per line from the impressions or quarantine table."""
    workspace = Workspace(spark, "ingest")
    impressions = impression_table(spark, workspace.path("impressions"))
    quarantine = quarantine_table(spark, workspace.path("quarantine"))
    load_lines(read_table(spark, data_dir, "exchange_lines"), impressions, quarantine)
    lines = union_all(
        [impressions.read().withColumn("status", lit(OK)), quarantine.read()]
    )
    return lines.select("line_id", "status", "partition_date", *MESSAGE_FIELDS)


def late_lines_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new requests into a copy of the impressions and return merge stats per arrival date."""
    workspace = Workspace(spark, "merge")
    impressions = impression_table(spark, workspace.path("impressions"))
    impressions.append(read_table(spark, data_dir, "impressions"))
    quarantine = quarantine_table(spark, workspace.path("quarantine"))
    merge_late_lines(
        read_table(spark, data_dir, "exchange_lines"), impressions, quarantine
    )
    return (
        impressions.read()
        .groupBy("partition_date")
        .agg(
            count_if(col("line_id").isNull()).alias("rows_before"),
            count("line_id").alias("rows_inserted"),
            count("*").alias("rows_after"),
            zero_if_null(F.sum("price_micros")).alias("spend_after"),
        )
    )


def eligible_impressions_staging(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Stage a run's eligible impressions for downstream jobs and quarantine the rest."""
    workspace = Workspace(spark, "staging")
    # Infer the schema from the files: an explicit schema would fill a missing column with nulls.
    impressions = spark.read.parquet(table_path(data_dir, "impressions"))
    return stage_eligible(
        impressions, run, workspace.path("eligible"), workspace.path("quarantine")
    )
