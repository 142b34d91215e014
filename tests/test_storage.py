"""Idempotency and failure recovery for ingestion, the feature store and the underlying tables."""

from collections import defaultdict
from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, lit, raise_error

from adtally.jobs import ingest
from adtally.jobs.compaction import compact, read_with_file_numbers
from adtally.jobs.store import FeatureStore
from adtally.schedule import DAY
from adtally.sinks import files
from adtally.sinks.scratch import materialize, get_checkpoint_folder
from adtally.sinks.versioned_table import VersionedTable
from tests.costs import recorded_tasks
from tests.support import (
    NOW,
    RUN,
    list_file_mtimes,
    make_df,
    make_impression,
    collect_sorted,
)

KEY_VALUE_SCHEMA = "key string, value bigint"

# Synthetic messages: a duplicated request, a unique request, one without an ID and one truncated.
LINES = [
    (1, 90_000, '{"request_id":7,"request_unixtime":1,"os":"later"}'),
    (2, 5, '{"request_id":7,"request_unixtime":1,"os":"first"}'),
    (3, 5, '{"request_id":8,"request_unixtime":1}'),
    (4, 5, '{"request_unixtime":1}'),
    (5, 5, '{"request_id":9'),
]


@pytest.fixture
def loaded(spark, tmp_path):
    return ingest.impression_table(spark, str(tmp_path / "impressions"))


@pytest.fixture
def quarantine(spark, tmp_path):
    return ingest.quarantine_table(spark, str(tmp_path / "quarantine"))


def test_reloading_appends_only_new_lines(spark, loaded, quarantine):
    for lines in (LINES[1:], LINES, LINES):
        ingest.load_lines(make_df(spark, "exchange_lines", lines), loaded, quarantine)
    assert collect_sorted(loaded.read(), "line_id") == [(1,), (2,), (3,), (4,)]
    assert collect_sorted(quarantine.read(), "status", "line") == [
        ("malformed", '{"request_id":9')
    ]
    partitions = {
        path.parent.name
        for path in list_file_mtimes(loaded.location)
        if path.suffix == ".parquet"
    }
    assert partitions == {"partition_date=1970-01-01", "partition_date=1970-01-02"}


def test_merge_inserts_each_new_request_once(spark, loaded, quarantine):
    existing_rows = [
        make_impression(request_id=8),
        make_impression(request_id=8),
        make_impression(request_id=None),
    ]
    loaded.append(make_df(spark, "impressions", existing_rows))
    for _ in range(2):
        ingest.merge_late_lines(
            make_df(spark, "exchange_lines", LINES), loaded, quarantine
        )
    merged_rows = collect_sorted(loaded.read(), "request_id", "os")
    assert merged_rows == [(7, "first"), (8, "ios"), (8, "ios"), (None, "ios")]
    quarantined_rows = collect_sorted(quarantine.read(), "line_id", "status")
    assert quarantined_rows == [(4, "no_request_id"), (5, "malformed")]


@pytest.mark.parametrize("moves_before_stop", [2, 3])
def test_compaction_orders_files_and_recovers_from_failure(
    spark, loaded, monkeypatch, moves_before_stop
):
    folder = files.ManagedFolder(spark, loaded.location)
    max_rows = 50
    assert compact(loaded, max_rows, folder.remove) == []
    times = [None, 0, 0, *range(-3, 4)]
    rows = [
        make_impression(partition_date=day, request_unixtime=time and time * repeat)
        for day, repeats in {"": 2, "2025-01-04": 90, "a/b ": 7}.items()
        for repeat in range(repeats)
        for time in times
    ]
    loaded.append(make_df(spark, "impressions", rows).repartition(8))
    rows_before = collect_sorted(loaded.read())
    original_move = files.move
    move_counter = count()

    def flaky_move(*args):
        if next(move_counter) == moves_before_stop:
            raise InterruptedError
        original_move(*args)

    monkeypatch.setattr(files, "move", flaky_move)
    with pytest.raises(InterruptedError):
        compact(loaded, max_rows, folder.remove)
    assert len(compact(loaded, max_rows, folder.remove)) == 2
    assert collect_sorted(loaded.read()) == rows_before

    partitions = defaultdict(lambda: defaultdict(list))
    for row in (
        read_with_file_numbers(loaded)
        .orderBy("request_unixtime", "file_number")
        .collect()
    ):
        assert row.file_number >= max(partitions[row.partition_date], default=1)
        partitions[row.partition_date][row.file_number].append(row)
    for rows_by_file in partitions.values():
        sizes = [len(rows_by_file[i + 1]) for i in range(len(rows_by_file))]
        assert (
            0 < min(sizes)
            and max(sizes) <= max_rows
            and len(sizes) <= 2 + 2 * sum(sizes) / max_rows
        )
    compacted_mtimes = list_file_mtimes(loaded.location)
    assert sum(path.suffix == ".parquet" for path in compacted_mtimes) == sum(
        map(len, partitions.values())
    )
    assert (
        compact(loaded, max_rows, folder.remove) == []
        and list_file_mtimes(loaded.location) == compacted_mtimes
    )


def test_managed_folder_rejects_outside_paths_and_existing_folders(spark, tmp_path):
    folder = files.ManagedFolder(spark, str(tmp_path / "own"))
    for outside_path in (str(tmp_path), f"{folder.path}-other", f"{folder.path}/.."):
        with pytest.raises(PermissionError):
            folder.remove(outside_path)
    with pytest.raises(OSError, match="new folder"):
        files.ManagedFolder(spark, str(tmp_path))


def test_staging_quarantines_ineligible_rows_within_window(spark, tmp_path):
    invalid_cases = [
        {"publisher_type": ""},
        {"ifa": None},
        {"exchange": None},
        {"request_unixtime": 0},
    ]
    df = make_df(
        spark,
        "impressions",
        [make_impression(), *(make_impression(**case) for case in invalid_cases)],
    )
    folders = str(tmp_path / "staged"), str(tmp_path / "rejected")
    assert ingest.stage_eligible(df, RUN, *folders).count() == 1
    rejected_df = spark.read.parquet(folders[1])
    assert collect_sorted(rejected_df, "failed_rule") == [
        ("device",),
        ("exchange",),
        ("publisher",),
    ]
    with pytest.raises(ValueError, match="'os'"):
        ingest.stage_eligible(df.drop("os"), RUN, *folders)


def test_feature_store_apply_is_atomic_and_idempotent(spark, tmp_path):
    active_ttl = 605820 - 900
    inactive_ttl = 605820 - 901
    store = FeatureStore(spark, str(tmp_path))
    records = [
        ("absent", 1, NOW + 1, "old"),
        ("expired", 1, NOW, "old"),
        ("newer", NOW + 1, NOW + 5, "old"),
        ("quiet", NOW, None, "old"),
        ("revived", NOW + 1, NOW, "old"),
        ("seen", 1, None, "old"),
    ]
    store.load(make_df(spark, "store_records", records))
    ttls = {
        "inserted": inactive_ttl,
        "newer": active_ttl,
        "quiet": inactive_ttl,
        "revived": inactive_ttl,
        "seen": active_ttl,
    }
    documents_df = make_df(spark, "ifa string, ttl bigint", ttls.items())

    with pytest.raises(Exception, match="lost"):
        failing_col = raise_error("lost").cast("string")
        store.apply(
            documents_df.repartition(2).withColumn("imp_data", failing_col), RUN
        )
    assert collect_sorted(store.read()) == records

    for _ in range(2):
        store.apply(documents_df.withColumn("imp_data", lit("new")), RUN)
        assert collect_sorted(store.read()) == [
            ("absent", 1, NOW + 1, "old"),
            ("inserted", NOW, NOW + inactive_ttl, "new"),
            ("newer", NOW + 1, NOW + 5, "old"),
            ("quiet", NOW, None, "new"),
            ("revived", NOW, NOW + inactive_ttl, "new"),
            ("seen", NOW, NOW + active_ttl, "new"),
        ]


def test_upserts_replace_all_rows_per_key_and_are_compacted(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], compact_every=3)
    batches = [
        [("a", 1), ("a", 2), (None, 1)],
        [("a", 3)],
        [],
        [(None, 4), (None, 5)],
        [("b", 6)],
    ]
    for version, rows in enumerate(batches):
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, rows), version)
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("replayed", 0)]), 4)
    assert collect_sorted(table.read()) == [("a", 3), ("b", 6), (None, 4), (None, 5)]
    assert collect_sorted(table.read(only=make_df(spark, "key string", [("b",)]))) == [
        ("b", 6)
    ]
    assert all(
        "version=3" in path or "version=4" in path for path in table.read().inputFiles()
    )


def test_small_batch_avoids_full_table_scan_and_rewrite(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], compact_every=3)
    large_df = spark.range(400_000, numPartitions=1)
    table.upsert(
        large_df.select(col("id").cast("string").alias("key"), expr("id AS value")), 0
    )

    matched_df = table.read(only=make_df(spark, "key string", [("7",)]))
    assert [tuple(row) for row in matched_df.collect()] == [("7", 7)]
    scan = (
        matched_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
        .head()
    )
    assert scan.metrics().apply("numOutputRows").value() <= 40_000

    for version in range(1, 6):
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, [("7", -version), (f"new{version}", -1)]),
            version,
        )
    assert [path.parent.name for path in tmp_path.glob("*/content=snapshot*")] == [
        "version=0"
    ]
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 3
    changed_df = table.read().filter("value < 0 OR key = '7'")
    assert collect_sorted(changed_df) == [
        ("7", -5),
        *((f"new{version}", -1) for version in range(1, 6)),
    ]


def test_uncommitted_version_is_ignored_and_overwritten(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), 0)
    writer = make_df(spark, KEY_VALUE_SCHEMA, [("half", 0)]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{tmp_path}/version=1/content=changes-0"
    )
    assert collect_sorted(table.read()) == [("a", 1)]
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 2)]), 1)
    assert collect_sorted(table.read()) == [("a", 2)]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def make_single_partition_impressions(spark, num_days):
    rows = [
        make_impression(partition_date=RUN.shifted(-DAY * day).date)
        for day in range(num_days)
    ]
    return make_df(spark, "impressions", rows * 3).coalesce(1)


def test_partitioned_append_does_not_sort(spark, loaded, tmp_path):
    with recorded_tasks(spark, tmp_path) as tasks:
        loaded.append(make_single_partition_impressions(spark, 20))
    assert [task["Peak Execution Memory"] for task in tasks] == [0]
    assert loaded.read().count() == 60


def test_append_handles_more_partitions_than_concurrent_writers(spark, loaded):
    history_df = make_single_partition_impressions(spark, 40)
    loaded.append(history_df)
    assert collect_sorted(loaded.read(), *history_df.columns) == collect_sorted(
        history_df
    )
