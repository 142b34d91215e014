"""Physical plan properties that determine whether jobs scale to large, skewed data."""

import re
from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id, when

from adtally.features import eligibility
from adtally.features.counts import HOT_DEVICE_IMPRESSIONS, window_counts
from adtally.features.documents import build_device_documents
from adtally.jobs import compaction
from adtally.jobs.compaction import read_with_file_numbers
from adtally.jobs.ingest import impression_table
from adtally.jobs.publish import FeatureOutputs
from adtally.operators.joins import lookup_join, with_group_aggregates
from adtally.operators.lookback import Lookback
from adtally.plans import audience, devices, metrics, publishing, quality, store
from adtally.reports.quality import served_staleness
from adtally.schedule import WEEK, Schedule
from adtally.session import overridden
from adtally.sinks.scratch import Workspace
from adtally.sources.exchange_lines import parse_lines
from adtally.sources.tables import read_table
from adtally.streaming.devices import WindowCounts
from adtally.streaming.job import read_file_stream
from tests.costs import (
    recorded_tasks,
    rows_read,
    total_shuffle_written,
    write_padded_traffic,
    write_traffic,
)
from tests.support import (
    NOW,
    RUN,
    device,
    list_file_mtimes,
    make_df,
    make_impression,
    collect_sorted,
)

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
EIGHT_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def final_plan(rows):
    """Execute the DataFrame and return its final physical plan after adaptive execution (AQE)."""
    with overridden(rows.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}):
        rows.collect()
        return (
            rows._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def make_skewed_df(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    return spark.range(90_000, numPartitions=8).select("id", key.alias("key"))


@pytest.mark.parametrize("runs", [[RUN], [RUN.shifted(-900), RUN]])
def test_counts_and_ttl_use_single_scan_with_pushdown(spark, small_tables, runs):
    with overridden(spark, NO_BROADCAST_SETTINGS):
        plan = final_plan(
            window_counts(read_table(spark, small_tables, "impressions"), runs)
        )
    (scan,) = [line for line in plan.splitlines() if "FileScan" in line]
    pushed_filters, read_schema = scan.split("PushedFilters")[1].split("ReadSchema")
    assert f"LessThanOrEqual(request_unixtime,{NOW})" in pushed_filters
    assert "In(exchange" in pushed_filters and "In(publisher_type" in pushed_filters
    assert "price_micros" not in read_schema and "os:" not in read_schema


@pytest.mark.parametrize("runs", [[RUN], [RUN.shifted(-900), RUN]])
def test_five_level_documents_use_two_shuffles(spark, small_tables, runs):
    outputs = publishing.create_temp_outputs(spark)
    outputs.write_counts(read_table(spark, small_tables, "impressions"), runs)
    assert final_plan(outputs.build_documents(runs)).count("Exchange") == 2


def test_rows_are_aggregated_before_exploding_by_run(spark, small_tables):
    runs = [RUN.shifted(-900 * steps) for steps in range(4)]
    plan = final_plan(
        window_counts(read_table(spark, small_tables, "impressions"), runs)
    )
    between_explode_and_scan = plan.split("FileScan")[0].split("Generate explode")[-1]
    assert "partial_count(1)" in between_explode_and_scan


@pytest.mark.parametrize(
    "plan", [metrics.configured_metrics_by_device, metrics.metrics_from_config_table]
)
def test_configured_metrics_use_single_scan(spark, small_tables, plan, monkeypatch):
    step_dfs, original_save = [], Workspace.save
    monkeypatch.setattr(
        Workspace,
        "save",
        lambda *args: step_dfs.append(args[1]) or original_save(*args),
    )
    step_dfs.append(plan(spark, small_tables))
    assert "".join(map(final_plan, step_dfs)).count("impressions.parquet") == 1


def test_timeline_has_one_row_per_second_regardless_of_volume(spark, monkeypatch):
    timelines, original_apply = [], Lookback.apply

    def spy_apply(lookback, timeline_df, **columns):
        timelines.append(timeline_df)
        return original_apply(lookback, timeline_df, **columns)

    monkeypatch.setattr(Lookback, "apply", spy_apply)
    rows = [
        make_impression(exchange=exchange, request_unixtime=NOW + 120 + second)
        for exchange in eligibility.ALLOWED_EXCHANGES * 3
        for second in range(100)
    ]
    report_df = served_staleness(make_df(spark, "impressions", rows), Schedule())
    assert (
        timelines[0].count() == 100
        and collect_sorted(report_df, "impressions") == [(300,)] * 7
    )


def test_prunes_out_of_range_arrival_partitions(spark, small_tables, tmp_path):
    history = impression_table(spark, str(tmp_path))
    history.append(read_table(spark, small_tables, "impressions"))
    # This deliberately corrupt file fails any scan that does not prune its partition.
    (tmp_path / "partition_date=2024-12-27" / "broken.parquet").write_text(
        "not parquet"
    )
    by_date = eligibility.prune_arrival_partitions(
        history.read(), RUN, slack_days=1
    ).groupBy("partition_date")
    dates = [date for date, _ in collect_sorted(by_date.agg(F.max("ifa")))]
    assert (dates[0], dates[-1]) == ("2024-12-28", "2025-01-06")


def test_group_aggregates_distribute_hot_key_across_partitions(spark):
    aqe_settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with overridden(spark, NO_BROADCAST_SETTINGS | aqe_settings):
        df = with_group_aggregates(
            make_skewed_df(spark), ["key"], {"size": F.count("*")}
        )
        partition_counts_df = df.groupBy(spark_partition_id()).agg(
            count_if(col("size") == 30_000)
        )
        hot_key_counts = [count for _, count in partition_counts_df.collect()]
    assert sum(hot_key_counts) == 30_000 and max(hot_key_counts) < 10_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_supports_aqe_skew_optimization(spark, how):
    skew_settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with overridden(spark, NO_BROADCAST_SETTINGS | skew_settings):
        skewed_df = make_skewed_df(spark)
        lookup_df = skewed_df.groupBy("key").count().filter("key < 500")
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], how).agg(
            F.max(F.hash("*"))
        )
        assert "skew=true" in final_plan(joined_df)


@pytest.mark.parametrize(
    "plan",
    [
        audience.over_cap_spend,
        devices.latest_device_per_profile,
        metrics.nested_latest_metric,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_tables, plan):
    assert re.search(
        r"WindowGroupLimit .* Partial", final_plan(plan(spark, small_tables))
    )


@pytest.mark.parametrize(
    "plan",
    [
        audience.click_rate_by_frequency,
        audience.exchange_audience_overlap,
        audience.install_attribution,
        quality.abnormal_devices,
        quality.feature_drift,
        store.size_capped_documents,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_tables, plan):
    assert not re.search(
        "Cartesian|NestedLoop|Python", final_plan(plan(spark, small_tables))
    )


def test_status_filter_does_not_reparse_json(spark, small_tables):
    parsed_df = parse_lines(read_table(spark, small_tables, "exchange_lines"))
    assert (
        final_plan(parsed_df.filter("status = 'ok' AND ifa <> ''")).count("from_json")
        == 1
    )


def test_rules_filter_results_match_with_and_without_broadcast(
    spark, small_tables, monkeypatch
):
    with overridden(spark, NO_BROADCAST_SETTINGS):
        broadcast_df = quality.exchange_rules_filter(spark, small_tables)
        monkeypatch.setattr(eligibility, "fits_broadcast", lambda _: False)
        shuffled_df = quality.exchange_rules_filter(spark, small_tables)
        assert "Broadcast" in final_plan(
            broadcast_df
        ) and "Broadcast" not in final_plan(shuffled_df)
        assert collect_sorted(shuffled_df) == collect_sorted(broadcast_df)


def test_file_numbering_does_not_shuffle_or_sort_rows(spark, tmp_path):
    table = impression_table(spark, str(tmp_path / "table"))
    for times in ([5, 6], [None, 9], [None]):
        rows = [make_impression(request_unixtime=time) for time in times * 100]
        table.append(make_df(spark, "impressions", rows).coalesce(1))
    with overridden(spark, NO_BROADCAST_SETTINGS), recorded_tasks(
        spark, tmp_path
    ) as tasks:
        numbered_df = read_with_file_numbers(table).select(
            "file_number", "request_unixtime"
        )
        plan = final_plan(numbered_df)
    assert total_shuffle_written(tasks) < 20 and "SortAggregate" not in plan
    assert collect_sorted(numbered_df.distinct()) == [
        (1, None),
        (2, 9),
        (2, None),
        (3, 5),
        (3, 6),
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_file_numbering_uses_single_timestamp_scan(
    spark, tmp_path, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(compaction, "fits_broadcast", lambda _: False)
    table = impression_table(spark, str(tmp_path / "table"))
    assert read_with_file_numbers(table).collect() == []
    file_numbers = {("", None): 1, ("", 5): 2, ("a/b ", 5): 1}
    for day, time in file_numbers:
        rows = [
            make_impression(ifa=None, partition_date=day, request_unixtime=time)
        ] * 100
        table.append(make_df(spark, "impressions", rows).coalesce(1))
    with overridden(spark, NO_BROADCAST_SETTINGS), recorded_tasks(
        spark, tmp_path
    ) as tasks:
        numbered_df = read_with_file_numbers(table)
        actual = collect_sorted(
            numbered_df, "partition_date", "request_unixtime", "file_number"
        )
    assert Counter(actual) == {
        (*file, number): 100 for file, number in file_numbers.items()
    }
    # One scan orders the files, and one returns their rows.
    assert sum(rows_read(tasks)) == 2 * 300


def test_shuffle_volume_does_not_grow_with_overlapping_runs(spark, tmp_path):
    impressions_df = read_table(spark, write_traffic(tmp_path, 500), "impressions")

    def measure_shuffle_writes(num_runs):
        outputs = publishing.create_temp_outputs(spark)
        runs = [RUN.shifted(60 * n) for n in range(num_runs)]
        with overridden(spark, NO_BROADCAST_SETTINGS), recorded_tasks(
            spark, tmp_path
        ) as tasks:
            outputs.write_counts(impressions_df, runs)
        assert outputs.counts.read_files(runs).count() == 500 * num_runs
        return total_shuffle_written(tasks)

    assert measure_shuffle_writes(6) == measure_shuffle_writes(2)


def test_large_micro_batch_has_bounded_task_size(spark, tmp_path):
    job = WindowCounts(spark, str(tmp_path / "job"), RUN)
    min_partitions_override = overridden(
        spark, {"spark.sql.files.minPartitionNum": "1"}
    )
    with min_partitions_override, recorded_tasks(spark, tmp_path) as tasks:
        job.process(
            read_file_stream(spark, write_padded_traffic(tmp_path), "impressions")
        )
    assert 0 < max(rows_read(tasks)) < 200 and collect_sorted(
        job.read(), "impressions"
    ) == [(400,)]


def test_counting_large_history_has_bounded_task_size(spark, tmp_path):
    tables = write_traffic(tmp_path, 6000)
    small_file_settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.files.maxRecordsPerFile": "500",
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with overridden(spark, small_file_settings):
        settings_before = spark.conf.getAll
        with recorded_tasks(spark, tmp_path) as tasks:
            counts = publishing.recent_partitions_counts(spark, tables).collect()
        assert spark.conf.getAll == settings_before
    assert [row.impressions for row in counts] == [1] * 6000
    assert (
        0
        < max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 1500
    )


def test_published_counts_are_clustered_by_device(spark, tmp_path):
    rows = [
        make_impression(ifa=device(i % 100), app_id=f"app{i // 100}")
        for i in range(3000)
    ]
    workspace = Workspace(spark, "test")
    target = tmp_path / "target"
    outputs = FeatureOutputs(
        spark, str(target), workspace.table("counts"), workspace.table("documents")
    )
    with overridden(
        spark, NO_BROADCAST_SETTINGS | EIGHT_PARTITION_SETTINGS
    ), recorded_tasks(spark, tmp_path) as tasks:
        outputs.write_counts(make_df(spark, "impressions", rows), [RUN])
    ifas_per_file = [
        pq.ParquetFile(path).read()["ifa"].to_pylist()
        for path in list_file_mtimes(target)
    ]
    assert len(ifas_per_file) == 4
    assert [
        len(list(group)) for ifas in ifas_per_file for _, group in groupby(ifas)
    ] == [30] * 100
    # Each count row is shuffled three times, and each task also writes one total per device.
    assert total_shuffle_written(tasks) <= 3 * 3000 + 8 * 100


@pytest.mark.parametrize("runs", [[RUN], [RUN.shifted(-900), RUN]])
def test_hot_device_spans_partitions_with_consistent_ttl(spark, runs):
    impressions_per_device = {
        device("busy"): HOT_DEVICE_IMPRESSIONS + 1,
        device("ordinary"): HOT_DEVICE_IMPRESSIONS,
    }
    rows = [
        make_impression(ifa=ifa, app_id=f"app{i}", request_unixtime=NOW - 10 - i)
        for ifa, num_impressions in impressions_per_device.items()
        for i in range(num_impressions)
    ]
    with overridden(spark, NO_BROADCAST_SETTINGS | EIGHT_PARTITION_SETTINGS):
        counts = window_counts(make_df(spark, "impressions", rows), runs)
        counts = counts.withColumn("task", spark_partition_id()).collect()
    assert {(row.ifa, row.run_unixtime, row.ttl) for row in counts} == {
        (ifa, run.unixtime, 605_810 if run == RUN else 605_820)
        for ifa in impressions_per_device
        for run in runs
    }
    assert (
        Counter(row.ifa for row in counts if row.run_unixtime == NOW)
        == impressions_per_device
    )
    if len(runs) == 1:
        rows_per_task = Counter(row.task for row in counts if row.ifa == device("busy"))
        assert max(rows_per_task.values()) < HOT_DEVICE_IMPRESSIONS / 4


@pytest.mark.parametrize("runs", [[RUN], [RUN.shifted(-900), RUN]])
def test_document_build_tasks_buffer_rows_only_once(spark, tmp_path, runs):
    outputs = publishing.create_temp_outputs(spark)
    outputs.publish_counts(
        read_table(spark, write_traffic(tmp_path, 3000), "impressions"), runs
    )
    with recorded_tasks(spark, tmp_path) as sort_tasks:
        outputs.counts.read_files(runs).coalesce(1).sortWithinPartitions(
            "ifa"
        ).collect()
    with recorded_tasks(spark, tmp_path) as tasks:
        outputs.publish_documents(runs)
    peak_memory, sort_peak_memory = (
        max(task["Peak On Heap Execution Memory"] for task in job_tasks)
        for job_tasks in (tasks, sort_tasks)
    )
    assert 0 < peak_memory < 2 * sort_peak_memory
    assert outputs.documents.read(runs).count() == 3000 * len(runs)


def test_publishing_large_runs_has_bounded_task_size(spark, tmp_path):
    impressions_df = read_table(spark, write_traffic(tmp_path, 6000), "impressions")
    impressions_df.repartition(8).write.parquet(
        str(tmp_path / "tables/impressions.parquet")
    )
    small_scan_settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.files.maxPartitionBytes": "256k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with overridden(spark, small_scan_settings):
        settings_before = spark.conf.getAll
        runs = [RUN.shifted(-900), RUN]
        with recorded_tasks(spark, tmp_path) as tasks:
            report_df = publishing.run_retention(spark, str(tmp_path / "tables"), runs)
        assert spark.conf.getAll == settings_before
    assert (
        collect_sorted(report_df, "impressions_after", "devices_after")
        == [(6000, 6000)] * 2
    )
    assert (
        0
        < max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 1500
    )


def test_sort_based_documents_preserve_nulls_duplicates_and_empty_runs(spark):
    edge_cases = [
        {},
        {"app_id": None},
        {"app_id": ""},
        {"app_id": None, "exchange": "adx"},
        {"ad_placement": None, "ad_format_type": None, "activity": None},
        {"ifa": None},
        {"request_unixtime": None},
    ]
    rows = [
        make_impression(ifa=device(i), request_unixtime=time) | overrides
        for i in range(200)
        for time in (NOW, NOW, NOW - 1000)
        for overrides in edge_cases
    ]
    impressions_df = make_df(spark, "impressions", rows)
    outputs = publishing.create_temp_outputs(spark)
    runs = [RUN.shifted(-WEEK), RUN.shifted(-900), RUN]
    outputs.publish(impressions_df, runs)
    counts_df = window_counts(impressions_df, runs)
    for table, expected_df in (
        (outputs.counts, counts_df),
        (outputs.documents, build_device_documents(counts_df)),
    ):
        assert collect_sorted(table.read(runs), *expected_df.columns) == collect_sorted(
            expected_df
        )
        assert table.registered_runs() == set(runs)
    assert outputs.documents.read(runs).count() == 400
