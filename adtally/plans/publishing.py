"""Plans that publish and maintain the flat counts and device documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from adtally.features.counts import (
    find_changed_devices,
    count_impressions,
    window_counts,
)
from adtally.features.documents import build_device_documents
from adtally.features.eligibility import filter_arrived_by, prune_arrival_partitions
from adtally.jobs.backfill import backfill
from adtally.jobs.erasure import erase_devices
from adtally.jobs.incremental import advance_window
from adtally.jobs.ingest import impression_table
from adtally.jobs.publish import FeatureOutputs, run_features
from adtally.jobs.reconcile import reconcile
from adtally.jobs.retention import apply_retention
from adtally.operators.joins import merge_by_key
from adtally.plans.inputs import DEFAULT_RUN, read_history, read_week
from adtally.schedule import DAY, RunInstant, Schedule
from adtally.session import small_tasks
from adtally.sinks.files import ManagedFolder
from adtally.sinks.run_table import DEFAULT_MAX_FILES, run_partition
from adtally.sinks.scratch import Workspace, materialize
from adtally.sources.tables import read_table, register_table

RETENTION_RUNS = tuple(
    RunInstant.parse(instant)
    for instant in (
        "2024-12-31T23:35:00",
        "2024-12-31T23:50:00",
        "2025-01-04T07:35:00",
        "2025-01-04T07:50:00",
        "2025-01-05T07:50:00",
    )
)


def create_temp_outputs(
    spark: SparkSession, max_files: int | None = None
) -> FeatureOutputs:
    """Create empty outputs in a new workspace. Files are sized by data volume by default."""
    workspace = Workspace(spark, "features")
    tables = workspace.table("counts"), workspace.table("documents")
    return FeatureOutputs(spark, workspace.root, *tables, max_files=max_files)


def feature_run(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Run the full scheduled job and return each published document with its flat count totals."""
    ws = Workspace(spark, "features")
    source_table = ws.table("impressions")
    register_table(spark, data_dir, "impressions", source_table)
    outputs = run_features(
        spark,
        str(run),
        source_table,
        ws.root,
        ws.table("counts"),
        ws.table("documents"),
    )
    totals = _read_device_totals(outputs, [run]).select(
        "ifa", "count_rows", "impressions"
    )
    return outputs.documents.read([run]).drop("run_unixtime").join(totals, "ifa")


def published_window_counts(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Publish a run's flat counts and read them back from the catalog table."""
    outputs = create_temp_outputs(spark)
    outputs.publish_counts(read_table(spark, data_dir, "impressions"), [run])
    return spark.table(outputs.counts.name)


def device_feature_documents(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Publish only a run's documents and read them back from the catalog table."""
    documents = create_temp_outputs(spark, DEFAULT_MAX_FILES).documents
    counts = count_impressions(read_week(spark, data_dir, run))
    documents.publish(build_device_documents(counts, run), [run])
    return spark.table(documents.name)


def rerun_after_late_rows(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Publish two daily runs as of their run dates, then rerun the second with late data."""
    impressions = read_table(spark, data_dir, "impressions")
    outputs = create_temp_outputs(spark)
    runs = [run.shifted(-DAY), run]
    for daily_run in runs:
        outputs.publish_counts(
            filter_arrived_by(impressions, daily_run.date), [daily_run]
        )
    outputs.publish_counts(impressions, [run])
    return _read_device_totals(outputs, runs).select(
        run_partition(runs).alias("run_partition"), "ifa", "impressions", "ttl"
    )


def backfill_requested_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the scheduler's valid run requests and report the status of every request."""
    impressions = read_table(spark, data_dir, "impressions")
    return backfill(
        create_temp_outputs(spark),
        impressions,
        read_table(spark, data_dir, "run_requests"),
    )


def outputs_reconciliation(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Publish a run, then reconcile its documents with its flat counts per device."""
    outputs = create_temp_outputs(spark)
    outputs.publish(read_table(spark, data_dir, "impressions"), [run])
    return reconcile(outputs, run)


def opt_out_erasure(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Publish two daily runs, erase opted-out devices and return the remaining device totals."""
    outputs = create_temp_outputs(spark)
    runs = [run.shifted(-DAY), run]
    outputs.publish(read_table(spark, data_dir, "impressions"), runs)
    erase_devices(outputs, read_table(spark, data_dir, "opt_outs"))
    return (
        _read_device_totals(outputs, runs)
        .drop("ttl")
        .join(outputs.documents.read(runs), ["run_unixtime", "ifa"], "full")
        .select(run_partition(runs).alias("run_partition"), "ifa", "impressions", "ttl")
    )


def run_retention(
    spark: SparkSession, data_dir: str, runs: Sequence[RunInstant] = RETENTION_RUNS
) -> DataFrame:
    """Publish the runs, apply the retention policy and report per-run totals before and after."""
    workspace = Workspace(spark, "features")
    target = ManagedFolder(spark, workspace.root)
    tables = workspace.table("counts"), workspace.table("documents")
    outputs = FeatureOutputs(spark, target.path, *tables, max_files=None)
    impressions = read_table(spark, data_dir, "impressions")
    with small_tasks(impressions):
        outputs.publish(impressions, runs)

    def sum_per_run(alias: str) -> DataFrame:
        per_run = outputs.counts.read(runs).groupBy("run_unixtime")
        return per_run.agg(F.sum("impressions").alias(alias))

    before = materialize(sum_per_run("impressions_before"))
    actions_by_run = apply_retention(outputs, max(runs), target.remove)
    documents = outputs.documents.read(runs).groupBy("run_unixtime")
    after = [
        sum_per_run("impressions_after"),
        documents.agg(count("*").alias("devices_after")),
    ]
    actions = spark.createDataFrame(
        [
            (run.unixtime, run.partition, action)
            for run, action in actions_by_run.items()
        ],
        "run_unixtime bigint, run_partition string, action string",
    )
    return (
        merge_by_key([actions, before, *after], "run_unixtime")
        .drop("run_unixtime")
        .fillna(0)
    )


def incremental_window_advance(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Compute a run's counts incrementally from the state saved by the previous day's run."""
    impressions = read_table(spark, data_dir, "impressions")
    state_path = Workspace(spark, "incremental").path("state")
    advance_window(
        filter_arrived_by(impressions, run.shifted(-2 * DAY).date),
        run.shifted(-DAY),
        state_path,
    )
    return advance_window(impressions, run, state_path)


def recent_partitions_counts(
    spark: SparkSession,
    data_dir: str,
    run: RunInstant = DEFAULT_RUN,
    slack_days: int = 1,
) -> DataFrame:
    """Compute a run's counts from the history table, pruning partitions by arrival date."""
    history = impression_table(spark, Workspace(spark, "history").path("impressions"))
    history.append(read_table(spark, data_dir, "impressions"))
    recent = prune_arrival_partitions(history.read(), run, slack_days)
    # Tasks are sized at execution time, so materialize the counts inside the block.
    with small_tasks(recent):
        return materialize(window_counts(recent, [run]).drop("run_unixtime"))


def run_change_feed(
    spark: SparkSession, data_dir: str, run: RunInstant = DEFAULT_RUN
) -> DataFrame:
    """Write and return a table of the devices whose counts changed since the previous run."""
    changes = find_changed_devices(
        read_history(spark, data_dir), run.shifted(-Schedule.period), run
    )
    return Workspace(spark, "change-feed").save(changes, "changes")


def _read_device_totals(
    outputs: FeatureOutputs, runs: Sequence[RunInstant]
) -> DataFrame:
    return (
        outputs.counts.read(runs)
        .groupBy("run_unixtime", "ifa")
        .agg(
            count("*").alias("count_rows"),
            F.sum("impressions").alias("impressions"),
            F.max("ttl").alias("ttl"),
        )
    )
