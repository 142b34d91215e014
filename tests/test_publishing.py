"""Test the files and catalog state produced by the publishing jobs, including after failures."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, raise_error, when

from adtally.features.counts import COUNT_KEYS, window_counts
from adtally.features.eligibility import filter_arrived_by
from adtally.jobs.backfill import backfill
from adtally.jobs.erasure import IncompleteErasureError, erase_devices
from adtally.jobs.incremental import advance_window
from adtally.jobs.publish import (
    COUNTS_COLUMNS,
    DOCUMENTS_COLUMNS,
    FeatureOutputs,
    run_features,
)
from adtally.jobs.reconcile import OutputMismatchError, reconcile
from adtally.jobs.repair import repair_counts
from adtally.jobs.retention import apply_retention
from adtally.plans.shared_sql import HISTORY
from adtally.schedule import DAY, PARTITION_KEYS, WEEK
from adtally.session import overridden
from adtally.sinks.files import ManagedFolder
from adtally.sinks.run_table import RunTable
from adtally.sinks.scratch import Workspace
from adtally.sources.tables import SCHEMAS, to_ddl, read_table
from tests.costs import recorded_tasks, total_shuffle_written, write_traffic
from tests.support import (
    NOW,
    RUN,
    assert_matches_sql,
    device,
    list_file_mtimes,
    make_df,
    make_impression,
    collect_sorted,
)

YESTERDAY = RUN.shifted(-DAY)


@pytest.fixture
def names(spark, tmp_path):
    workspace = Workspace(spark, "test")
    return (
        str(tmp_path / "it's out"),
        workspace.table("counts"),
        "default." + workspace.table("documents"),
    )


@pytest.fixture
def outputs(spark, names):
    return FeatureOutputs(spark, *names)


@pytest.fixture(scope="module")
def traffic(spark):
    """Return impressions for 30 devices seen just before the run and one seen two days earlier."""
    rows = [make_impression(ifa=device(i)) for i in range(30)]
    early_row = make_impression(ifa=device("early"), request_unixtime=NOW - 2 * DAY)
    return make_df(spark, "impressions", [*rows, early_row])


def test_run_writes_bounded_number_of_data_files_to_registered_partitions(
    spark, traffic, names
):
    traffic.createOrReplaceTempView("traffic")
    outputs = run_features(spark, "2025-01-05T07:50:00", "traffic", *names)
    for table, folder in [
        (outputs.counts, "sliding_window"),
        (outputs.documents, "sliding_window_base_columns"),
    ]:
        written_files = list_file_mtimes(Path(names[0], folder))
        assert {path.parent for path in written_files} == {
            Path(names[0], folder, RUN.partition)
        }
        assert {path.suffix for path in written_files} == {".parquet"} and len(
            written_files
        ) <= 4
        assert table.registered_partitions() == {RUN.partition}
        assert spark.table(table.name).count() == 31


def test_run_applies_effective_dated_rules_and_excludes_opted_out_devices(spark, names):
    tables = {
        "impressions": [
            make_impression(
                ifa=device("too early"), exchange="new", request_unixtime=NOW - 11
            ),
            make_impression(
                ifa=device("kept"), exchange="new", request_unixtime=NOW - 10
            ),
            make_impression(
                ifa=device("opted out"), exchange="new", request_unixtime=NOW
            ),
            make_impression(ifa=device("no rule"), exchange="unity"),
        ],
        "exchange_rules": [(1, "new", True, NOW - 10)],
        "opt_outs": [(device("opted out").upper(), None)],
    }
    for name, rows in tables.items():
        make_df(spark, name, rows).createOrReplaceTempView(name)
    exclusions = {"rules_table": "exchange_rules", "opt_outs_table": "opt_outs"}
    outputs = run_features(spark, str(RUN), "impressions", *names, **exclusions)
    assert collect_sorted(outputs.documents.read([RUN]), "ifa") == [(device("kept"),)]


def test_rejects_invalid_arguments_before_writing(spark, traffic, names, outputs):
    with pytest.raises(ValueError, match="run instant"):
        run_features(spark, "2025-01-05", "unused", *names)
    with pytest.raises(ValueError, match="publisher_type"):
        outputs.publish(traffic.drop("publisher_type"), [RUN])
    with pytest.raises(ValueError, match="same minute"):
        outputs.publish(traffic, [RUN, RUN.shifted(1)])
    assert not Path(names[0]).exists()


def test_column_names_and_file_counts_are_configurable(spark, traffic, names):
    outputs = FeatureOutputs(
        spark, *names, max_files=None, stored_names={"impressions": "seen.7d"}
    )
    outputs.publish(traffic, [RUN])
    assert "seen.7d" in spark.table(outputs.counts.name).columns
    assert len(list_file_mtimes(outputs.counts.location)) == 1
    assert outputs.documents.read([RUN]).count() == 31


def test_schema_mismatch_blocks_publish_and_erasure(spark, traffic, names):
    FeatureOutputs(spark, *names, stored_names={"ttl": "life"}).publish_counts(
        traffic, [RUN]
    )
    mtimes_before = list_file_mtimes(names[0])
    mismatched_outputs = FeatureOutputs(spark, *names)
    with pytest.raises(ValueError, match="life"):
        mismatched_outputs.publish(traffic, [RUN])
    with pytest.raises(ValueError, match="life"):
        erase_devices(
            mismatched_outputs, make_df(spark, "opt_outs", [(device(1), None)])
        )
    assert list_file_mtimes(names[0]) == mtimes_before


def test_rerun_overwrites_only_its_partition_even_with_empty_input(traffic, outputs):
    outputs.publish_counts(traffic, [YESTERDAY, RUN])
    yesterday_mtimes = list_file_mtimes(outputs.counts.folder(YESTERDAY))
    for row_count in (5, 0):
        outputs.publish_counts(traffic.limit(row_count), [RUN])
        assert outputs.counts.read([RUN]).count() == row_count
    assert list_file_mtimes(outputs.counts.folder(YESTERDAY)) == yesterday_mtimes
    assert outputs.counts.registered_partitions() == {
        YESTERDAY.partition,
        RUN.partition,
    }


def test_failed_rerun_preserves_published_partition(traffic, outputs):
    outputs.publish_counts(traffic, [RUN])
    failing_df = outputs.counts.read([RUN]).withColumn(
        "ttl", raise_error("lost").cast("long")
    )
    with pytest.raises(Exception, match="lost"):
        outputs.counts.write(failing_df, [RUN])
    assert outputs.counts.read([RUN]).count() == 31


def test_resume_rewrites_unregistered_files_and_is_idempotent(spark, traffic, names):
    FeatureOutputs(spark, *names).write_counts(traffic, [RUN])
    # Simulate an interrupted write by truncating one file.
    truncated_file = next(iter(list_file_mtimes(names[0])))
    truncated_file.write_bytes(truncated_file.read_bytes()[:100])

    restarted_outputs = FeatureOutputs(spark, *names)
    restarted_outputs.resume(traffic, RUN)
    assert reconcile(restarted_outputs, RUN).count() == 31
    mtimes_after_resume = list_file_mtimes(names[0])
    restarted_outputs.resume(traffic.limit(1), RUN)
    assert list_file_mtimes(names[0]) == mtimes_after_resume


def test_resume_builds_missing_or_stale_documents_from_counts(traffic, outputs):
    for row_count in (3, 8):
        outputs.publish_counts(traffic.limit(row_count), [RUN])
        outputs.resume(traffic, RUN)
        assert outputs.documents.read([RUN]).count() == row_count


def test_partition_registration_failure_aborts_run(spark, traffic, outputs):
    unpartitioned_ddl = to_ddl(COUNTS_COLUMNS | dict.fromkeys(PARTITION_KEYS, "string"))
    spark.sql(f"CREATE TABLE {outputs.counts.name} ({unpartitioned_ddl}) USING parquet")
    with pytest.raises(AnalysisException):
        outputs.publish(traffic, [RUN])
    assert not list_file_mtimes(outputs.documents.location)


def test_repair_registers_partitions_once_without_modifying_files(traffic, outputs):
    counts = outputs.counts
    empty_run = RUN.shifted(-4 * WEEK)
    assert collect_sorted(repair_counts(counts)) == []
    outputs.write_counts(traffic, [empty_run, YESTERDAY, RUN])
    counts.register([YESTERDAY])
    for invalid_path in (
        "year=2025/month=02",
        f".spark-staging-1/{RUN.shifted(60).partition}",
    ):
        traffic.write.parquet(f"{counts.location}/{invalid_path}")
    mtimes_before = list_file_mtimes(counts.location)

    assert collect_sorted(repair_counts(counts)) == [
        (empty_run.partition, "added", 0, 0),
        (YESTERDAY.partition, "kept", 1, 1),
        (RUN.partition, "added", 31, 31),
        ("year=2025/month=02", "refused", None, None),
    ]
    assert "added" not in counts.repair().values()
    assert list_file_mtimes(counts.location) == mtimes_before


def test_rejected_backfill_requests_write_nothing(spark, traffic, outputs, names):
    requests_df = make_df(
        spark, "run_requests", [(1, None), (2, "2025-02-30T00:00:00")]
    )
    report = collect_sorted(backfill(outputs, traffic, requests_df))
    assert report == [(run_id, "rejected", None, None, None) for run_id in (1, 2)]
    assert not Path(names[0]).exists()


def test_erasure_removes_device_from_all_files_and_is_idempotent(
    spark, traffic, outputs, names
):
    runs = [YESTERDAY, RUN]
    unregistered_run = RUN.shifted(60)
    unaffected_run = RUN.shifted(6 * DAY)
    outputs.publish(traffic, [*runs, unaffected_run])
    outputs.write_counts(traffic, [unregistered_run])
    erased_ifa = device("early")
    retained_rows = collect_sorted(
        outputs.documents.read(runs).filter(col("ifa") != erased_ifa)
    )
    unaffected_mtimes = list_file_mtimes(outputs.counts.folder(unaffected_run))
    opt_outs_df = make_df(
        spark,
        "opt_outs",
        [(f" {erased_ifa[:8]}-{erased_ifa[8:]}".upper(), None), (None, 1)] * 2,
    )

    assert erase_devices(outputs, opt_outs_df) == 5
    mtimes_after = list_file_mtimes(names[0])
    assert all(
        erased_ifa not in pq.ParquetFile(path).read()["ifa"].to_pylist()
        for path in mtimes_after
    )
    assert collect_sorted(outputs.documents.read(runs)) == retained_rows
    assert list_file_mtimes(outputs.counts.folder(unaffected_run)) == unaffected_mtimes
    assert len(outputs.documents.registered_partitions()) == 3
    assert (
        erase_devices(outputs, opt_outs_df) == 0
        and list_file_mtimes(names[0]) == mtimes_after
    )


def test_erasure_fails_if_device_remains_in_invalid_partition_path(
    spark, traffic, outputs
):
    outputs.publish(traffic, [RUN])
    traffic.write.parquet(
        f"{outputs.counts.location}/year=2025/month=01/day=05/hour=09"
    )
    with pytest.raises(IncompleteErasureError, match="hour=09"):
        erase_devices(outputs, make_df(spark, "opt_outs", [(device(1), None)]))
    assert outputs.documents.read([RUN]).count() == 30
    assert (
        erase_devices(outputs, make_df(spark, "opt_outs", [(device("unseen"), None)]))
        == 0
    )


def test_erasure_fails_if_device_remains_in_partition_outside_output_path(
    spark, traffic, names, outputs
):
    FeatureOutputs(spark, f"{names[0]}-theirs", *names[1:]).publish(traffic, [RUN])
    outputs.write_counts(traffic, [RUN])
    with pytest.raises(IncompleteErasureError, match="theirs/sliding_window/"):
        erase_devices(outputs, make_df(spark, "opt_outs", [(device(1), None)]))


def test_unregister_rejects_managed_tables(spark, traffic, outputs):
    partition_ddl = to_ddl(dict.fromkeys(PARTITION_KEYS, "string"))
    table_ddl = (
        f"({to_ddl(COUNTS_COLUMNS)}) USING parquet PARTITIONED BY ({partition_ddl})"
    )
    spark.sql(f"CREATE TABLE {outputs.counts.name} {table_ddl}")
    outputs.publish_counts(traffic, [RUN])
    with pytest.raises(ValueError, match="managed"):
        outputs.counts.unregister([RUN])
    assert outputs.counts.read([RUN]).count() == 31


def test_interrupted_erasure_preserves_other_devices(
    spark, traffic, names, monkeypatch
):
    target = ManagedFolder(spark, names[0])
    outputs = FeatureOutputs(spark, *names)
    outputs.publish(traffic, [RUN])
    opt_outs_df = make_df(spark, "opt_outs", [(device(1), None)])

    def delete_partition_and_fail(table, *_):
        target.remove(table.folder(RUN))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunTable, "_overwrite", delete_partition_and_fail)
        erase_devices(outputs, opt_outs_df)
    mtimes_after_failure = list_file_mtimes(outputs.counts.location)
    outputs.publish_counts(traffic, [RUN.shifted(900)])
    assert (
        mtimes_after_failure.items() < list_file_mtimes(outputs.counts.location).items()
    )
    erase_devices(outputs, opt_outs_df)
    assert reconcile(outputs, RUN).count() == 30


def test_retention_keeps_complete_runs_and_resumes_after_interruption(
    spark, traffic, names
):
    target = ManagedFolder(spark, names[0])
    outputs = FeatureOutputs(spark, *names)
    expired, daily, incomplete = (
        YESTERDAY.shifted(seconds) for seconds in (-120, -60, 0)
    )
    outputs.publish(traffic, [expired, daily, RUN.shifted(-60), RUN])
    outputs.publish_counts(traffic, [incomplete])
    mtimes = list_file_mtimes(names[0])

    def fail_on_remove(_):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        apply_retention(outputs, RUN, fail_on_remove, recent=60)
    assert (
        list_file_mtimes(names[0]) == mtimes
        and expired not in outputs.counts.registered_runs()
    )
    statuses = apply_retention(outputs, RUN, target.remove, recent=60)
    assert list(statuses.values()) == ["removed", "daily", "daily", "recent", "recent"]
    assert list_file_mtimes(names[0]) == {
        p: mtime for p, mtime in mtimes.items() if expired.partition not in str(p)
    }
    assert expired not in apply_retention(outputs, RUN, fail_on_remove, recent=60)


def test_run_reads_partitioned_source_and_writes_to_existing_tables(
    spark, traffic, names, tmp_path
):
    target, counts_table, documents_table = names
    source_table = Workspace(spark, "test").table("source")
    traffic.write.saveAsTable(source_table, "parquet", partitionBy="partition_date")

    def create_table(name, columns):
        spark.sql(
            f"CREATE TABLE {name} ({to_ddl(columns)}) USING parquet LOCATION '{tmp_path}/{name}' "
            "PARTITIONED BY (year int, month string, day string, hour string, minute string)"
        )

    create_table(counts_table, COUNTS_COLUMNS)
    create_table(f"{documents_table}_text", DOCUMENTS_COLUMNS | {"ttl": "string"})
    for invalid_table, error in {
        documents_table: "does not exist",
        f"{documents_table}_text": "ttl",
    }.items():
        with pytest.raises(ValueError, match=error):
            run_features(
                spark,
                str(RUN),
                source_table,
                target,
                counts_table,
                invalid_table,
                create=False,
            )
    assert not Path(target).exists()

    create_table(documents_table, DOCUMENTS_COLUMNS)
    for _ in range(2):
        outputs = run_features(
            spark, str(RUN), source_table, *names, create=False, slack_days=0
        )
    assert collect_sorted(
        spark.table(documents_table).groupBy("year", "month").count()
    ) == [(2025, "01", 31)]
    assert outputs.counts.registered_folder(RUN) == outputs.counts.folder(RUN)


def test_batched_window_counts_match_individual_runs(spark, awkward_tables):
    runs = [RUN.shifted(-900 * steps) for steps in range(96)]
    batched_df = window_counts(read_table(spark, awkward_tables, "impressions"), runs)
    run_times_sql = (
        f"(SELECT unnest({[run.unixtime for run in runs]})::BIGINT AS run_unixtime)"
    )
    per_run_sql = f"""
        SELECT *, 605820 - run_unixtime
            + max(max_request_unixtime) OVER (PARTITION BY ifa, run_unixtime) AS ttl
        FROM (SELECT {", ".join(COUNT_KEYS)}, run_unixtime, count(*) AS impressions,
                max(request_unixtime) AS max_request_unixtime
            FROM {HISTORY} JOIN {run_times_sql}
                ON request_unixtime BETWEEN run_unixtime - {WEEK} AND run_unixtime GROUP BY ALL)"""
    assert_matches_sql(batched_df, per_run_sql, awkward_tables)


def test_advance_window_detects_late_row_in_closed_partition(spark, tmp_path):
    def make_row(time):
        return make_impression(
            request_unixtime=time, partition_date=RUN.shifted(-WEEK).date
        )

    rows = [make_row(RUN.window_start + 1000)]
    next_run = RUN.shifted(900)
    advance_window(make_df(spark, "impressions", rows), RUN, str(tmp_path))
    updated_df = make_df(spark, "impressions", [*rows, make_row(RUN.window_start)])
    assert collect_sorted(
        advance_window(updated_df, next_run, str(tmp_path)), "impressions"
    ) == [(1,)]
    assert advance_window(
        updated_df, next_run, str(tmp_path), exchanges=["adx"]
    ).isEmpty()


def test_advance_window_detects_closed_partition_rewritten_with_same_row_count(
    spark, tmp_path
):
    source_path = str(tmp_path / "source")
    state_path = str(tmp_path / "state")
    for run, app in ((RUN, "misspelt"), (RUN.shifted(900), "corrected")):
        row = make_impression(
            app_id=app, request_unixtime=NOW - DAY, partition_date=YESTERDAY.date
        )
        make_df(spark, "impressions", [row]).write.parquet(
            source_path, "overwrite", "partition_date"
        )
        source_df = spark.read.schema(SCHEMAS["impressions"]).parquet(source_path)
        assert collect_sorted(
            advance_window(source_df, run, state_path), "app_id", "impressions"
        ) == [(app, 1)]


def test_reconcile_reports_every_mismatch_type(traffic, outputs):
    outputs.publish(traffic, [RUN])

    def corrupt_column(column, device_label, value):
        return when(col("ifa") == device(device_label), value).otherwise(col(column))

    # Simulate corruption in three published documents.
    corrupted_cols = {
        "ifa": corrupt_column("ifa", 1, device("stranger")),
        "ttl": corrupt_column("ttl", 2, 5),
        "imp_data": corrupt_column("imp_data", 3, "{"),
    }
    outputs.documents.write(
        outputs.documents.read([RUN]).withColumns(corrupted_cols), [RUN]
    )
    with pytest.raises(OutputMismatchError) as exc_info:
        reconcile(outputs, RUN)
    assert all(device(label) in str(exc_info.value) for label in (1, 2, 3, "stranger"))


def test_advance_window_matches_full_recompute_for_any_step(
    spark, awkward_tables, tmp_path
):
    impressions_df = read_table(spark, awkward_tables, "impressions")
    for run in (RUN.shifted(-9 * DAY), RUN.shifted(-900), RUN):
        arrived_df = filter_arrived_by(impressions_df, run.date)
        expected = collect_sorted(window_counts(arrived_df, [run]).drop("run_unixtime"))
        assert (
            collect_sorted(advance_window(arrived_df, run, str(tmp_path))) == expected
        )

    state_mtimes = list_file_mtimes(tmp_path)
    # Null out device IDs in closed partitions, keeping row counts, so the IDs must come from saved state.
    masked_df = arrived_df.withColumn(
        "ifa", when(col("partition_date") == RUN.date, col("ifa"))
    )
    assert collect_sorted(advance_window(masked_df, RUN, str(tmp_path))) == expected
    assert list_file_mtimes(tmp_path) == state_mtimes
    with pytest.raises(ValueError, match="cannot go back"):
        advance_window(impressions_df, YESTERDAY, str(tmp_path))


def test_backfill_shuffle_bytes_grow_sublinearly_for_shared_document_data(
    spark, names, tmp_path
):
    outputs = FeatureOutputs(spark, *names, max_files=None)
    runs = [RUN.shifted(60 * i) for i in range(4)]
    requests_df = make_df(spark, "run_requests", list(enumerate(map(str, runs))))
    impressions_df = read_table(spark, write_traffic(tmp_path, 2000), "impressions")
    report_df = backfill(outputs, impressions_df, requests_df)
    assert collect_sorted(report_df, "devices", "impressions") == [(2000, 2000)] * 4

    def measure_shuffle_bytes(selected_runs):
        shuffle_override = overridden(spark, {"spark.sql.shuffle.partitions": "32"})
        with shuffle_override, recorded_tasks(spark, tmp_path) as tasks:
            outputs.build_documents(selected_runs).collect()
        non_scan_tasks = [
            task for task in tasks if not task["Input Metrics"]["Records Read"]
        ]
        return total_shuffle_written(non_scan_tasks, "Bytes")

    assert measure_shuffle_bytes(runs) < 2.5 * measure_shuffle_bytes(runs[:1])
