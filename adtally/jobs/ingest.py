"""Load exchange messages into the impression table, and stage a run's eligible rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from adtally.features.eligibility import get_exposures, failed_rule
from adtally.operators.ranking import top_per_group
from adtally.schedule import RunInstant
from adtally.sinks.arrival_table import ArrivalTable
from adtally.sinks.scratch import materialize
from adtally.sources.exchange_lines import OK, parse_lines, require_request_id
from adtally.sources.tables import (
    CORE_IMPRESSION_COLUMNS,
    SCHEMAS,
    on_all_cores,
    require_columns,
)

STAGED_COLUMNS = (
    "ifa",
    "exchange",
    "adunit",
    "activity",
    "app_id",
    "request_unixtime",
    "day_start",
    "publisher_type",
    "os",
)


def impression_table(spark: SparkSession, location: str) -> ArrivalTable:
    """Return the arrival-partitioned impression table. Rows from messages have a ``line_id``."""
    return ArrivalTable(spark, location, f"{SCHEMAS['impressions']}, line_id bigint")


def quarantine_table(spark: SparkSession, location: str) -> ArrivalTable:
    """Return the table of rejected messages, with their raw text and rejection reason."""
    schema = f"{SCHEMAS['exchange_lines']}, status string, partition_date string"
    return ArrivalTable(spark, location, schema)


def load_lines(
    lines: DataFrame, impressions: ArrivalTable, quarantine: ArrivalTable
) -> None:
    """Append valid messages to ``impressions``, skipping lines that were already loaded."""
    parsed = parse_lines(on_all_cores(lines))
    impressions.append_new(_quarantine_invalid_lines(parsed, quarantine), "line_id")


def merge_late_lines(
    lines: DataFrame, impressions: ArrivalTable, quarantine: ArrivalTable
) -> None:
    """Append the earliest message per ``request_id`` absent from all ``impressions`` partitions."""
    parsed = require_request_id(parse_lines(on_all_cores(lines)))
    valid_lines = _quarantine_invalid_lines(parsed, quarantine)
    arrival_order = [col("received_unixtime"), col("line_id")]
    deduplicated = top_per_group(valid_lines, ["request_id"], arrival_order, 1)
    impressions.append_new(deduplicated, "request_id")


def _quarantine_invalid_lines(parsed: DataFrame, quarantine: ArrivalTable) -> DataFrame:
    """Quarantine invalid lines and return the valid ones, parsing each line only once."""
    is_valid = col("status") == OK
    materialized = materialize(parsed.withColumn("line", when(~is_valid, col("line"))))
    quarantine.append_new(materialized.filter(~is_valid), "line_id")
    return materialized.filter(is_valid)


def stage_eligible(
    impressions: DataFrame, run: RunInstant, staging: str, quarantine: str
) -> DataFrame:
    """Stage a run's eligible impressions for downstream jobs and return the staged data.

    Ineligible rows in the window are written to ``quarantine`` with an added ``failed_rule``
    column. Both outputs go to the run's partition folder, which is overwritten on a rerun.
    """
    require_columns(impressions, CORE_IMPRESSION_COLUMNS)
    checked = impressions.filter(run.covers()).withColumn(
        "failed_rule", failed_rule(run)
    )
    checked.dropna(subset="failed_rule").write.parquet(
        f"{quarantine}/{run.partition}", mode="overwrite"
    )
    eligible = get_exposures(impressions, run).select(*STAGED_COLUMNS)
    folder = f"{staging}/{run.partition}"
    eligible.write.parquet(folder, mode="overwrite")
    return impressions.sparkSession.read.schema(eligible.schema).parquet(folder)
