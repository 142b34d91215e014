"""Micro-batch behavior of streaming jobs: late data, failure recovery and batch replay."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from adtally import session
from adtally.features.counts import count_impressions
from adtally.features.documents import build_device_documents
from adtally.features.eligibility import get_exposures
from adtally.schedule import DAY, HOUR, RunInstant
from adtally.sinks.versioned_table import VersionedTable
from adtally.streaming.devices import DeviceLifetimes, DocumentUpserts, WindowCounts
from adtally.streaming.events import ClickMatches, UniqueLines
from adtally.streaming.job import read_file_stream
from adtally.streaming.replay import replay
from adtally.streaming.windows import ClosedDayCounts
from tests.costs import recorded_tasks, rows_read, total_shuffle_written, write_traffic
from tests.support import (
    NOW,
    RUN,
    make_arrow_table,
    device,
    list_file_mtimes,
    make_df,
    make_impression,
    collect_sorted,
)

TODAY = NOW // DAY * DAY


def write_input_file(folder, table, rows):
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), folder / f"{uuid.uuid4()}.parquet")


def write_and_stream_inputs(job, *rows_per_input):
    """Add one file to each of the job's inputs and return them as streams."""
    streams = []
    for table, rows in zip(job.inputs, rows_per_input, strict=True):
        folder = Path(job.folder, "landing", table)
        write_input_file(folder, table, rows)
        streams.append(read_file_stream(job.spark, str(folder), table))
    return streams


def process_input_rows(job, *rows_per_input):
    job.process(*write_and_stream_inputs(job, *rows_per_input))


class FailsBeforeCommit(DocumentUpserts):
    """Writes its tables and then fails, so that Spark replays the same micro-batch."""

    def _store(self, changed_df, batch_id):
        super()._store(changed_df, batch_id)
        raise RuntimeError("stopped on purpose")


def test_writes_only_changed_documents_and_replay_is_idempotent(spark, tmp_path):
    job = DocumentUpserts(spark, str(tmp_path), RUN)
    process_input_rows(
        job, [make_impression(ifa=device(1)), make_impression(ifa=device(2))]
    )
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        process_input_rows(
            FailsBeforeCommit(spark, str(tmp_path), RUN),
            [make_impression(ifa=device(1))],
        )
    second_batch_path = tmp_path / "documents/version=1"
    mtimes_before = list_file_mtimes(second_batch_path)
    assert collect_sorted(spark.read.parquet(str(second_batch_path)), "ifa") == [
        (device(1),)
    ]

    process_input_rows(job, [make_impression(ifa=device(1))])
    documents = dict(collect_sorted(job.read(), "ifa", "imp_data"))
    assert (
        f'"{TODAY}":3' in documents[device(1)]
        and f'"{TODAY}":1' in documents[device(2)]
    )
    assert list_file_mtimes(second_batch_path) == mtimes_before


@pytest.mark.parametrize("file_count", [1, 12])
def test_replay_splits_table_into_batches_regardless_of_file_count(
    spark, tmp_path, file_count
):
    rows = [make_impression(request_unixtime=NOW - second) for second in range(60)]
    for file_index in range(file_count):
        write_input_file(
            tmp_path / "impressions.parquet",
            "impressions",
            rows[file_index::file_count],
        )
    counts_df = replay(WindowCounts(spark, str(tmp_path / "job"), RUN), str(tmp_path))
    assert collect_sorted(counts_df, "impressions") == [(60,)]
    history_df = spark.read.parquet(str(tmp_path / "job/counts"))
    versions, running_totals = zip(
        *collect_sorted(history_df, "version", "impressions")
    )
    assert (
        versions == (0, 1, 2)
        and running_totals[0] < running_totals[1] < running_totals[2]
    )


def test_pre_epoch_day_is_counted_and_closed(spark, tmp_path):
    arrival_dates = {-1: "1970-01-01", -(2**63): "1970-01-01", NOW: RUN.date}
    rows = [
        make_impression(request_unixtime=time, partition_date=day)
        for time, day in arrival_dates.items()
    ]
    write_input_file(tmp_path / "impressions.parquet", "impressions", rows)
    counts_df = replay(ClosedDayCounts(spark, str(tmp_path / "job")), str(tmp_path))
    assert collect_sorted(counts_df, "day_start", "impressions") == [(-DAY, 1)]


def test_cluster_uses_disk_backed_state_store(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    job = WindowCounts(spark, str(tmp_path), RUN)
    settings_before = spark.conf.getAll
    process_input_rows(job, [make_impression()])
    process_input_rows(job, [make_impression()])
    assert collect_sorted(job.read(), "impressions") == [(2,)]
    assert any(
        path.suffix == ".changelog"
        for path in list_file_mtimes(tmp_path / "checkpoints")
    )
    assert spark.conf.getAll == settings_before


def test_late_row_merges_two_device_lifetimes(spark, tmp_path):
    job = DeviceLifetimes(spark, str(tmp_path), lifetime=100)
    process_input_rows(
        job,
        [make_impression(request_unixtime=0), make_impression(request_unixtime=200)],
    )
    assert collect_sorted(job.read().drop("ifa")) == [
        (0, 0, 100, 1),
        (200, 200, 300, 1),
    ]
    process_input_rows(job, [make_impression(request_unixtime=100)])
    assert collect_sorted(job.read().drop("ifa")) == [(0, 200, 300, 3)]


def test_days_close_once_and_future_events_do_not_advance_watermark(spark, tmp_path):
    def make_event(event_day, arrival_day):
        arrival_date = RunInstant(TODAY + arrival_day * DAY).date
        return make_impression(
            request_unixtime=TODAY + (event_day + 1) * DAY - 1,
            partition_date=arrival_date,
        )

    job = ClosedDayCounts(spark, str(tmp_path))
    process_input_rows(
        job,
        [
            make_event(0, arrival_day=0),
            make_event(365, arrival_day=0),
            make_event(2, arrival_day=2),
        ],
    )
    assert job.read().count() == 0

    (query,) = job.start(
        *write_and_stream_inputs(
            job, [make_event(0, arrival_day=2), make_event(3, arrival_day=3)]
        )
    )
    query.awaitTermination()
    assert collect_sorted(job.read(), "day_start", "impressions") == [(TODAY, 2)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2

    # Rows that arrive too late are never counted, but they still advance the watermark.
    process_input_rows(
        job, [make_event(0, arrival_day=4), make_event(5, arrival_day=9)]
    )
    assert collect_sorted(job.read(), "day_start", "impressions") == [
        (TODAY, 2),
        (TODAY + 2 * DAY, 1),
    ]


@pytest.mark.parametrize("remember_for", [None, "1 day"])
def test_deduplicates_messages_regardless_of_json_formatting(
    spark, tmp_path, remember_for
):
    job = UniqueLines(spark, str(tmp_path), remember_for)
    # Synthetic messages: one impression serialized two ways, one without an ID and one truncated.
    original = '{"request_id":1,"request_unixtime":2,"ifa":"a","price_micros":"free"}'
    duplicate = (
        '{ "ifa":"\\u0061", "app_id":null, "request_unixtime":2, "request_id":1 }'
    )
    process_input_rows(job, [(1, NOW, original), (2, NOW, '{"request_unixtime":2}')])
    process_input_rows(job, [(3, NOW + HOUR, duplicate), (4, NOW + HOUR, "{")])
    assert collect_sorted(job.read()) == [(1, 2, "a", None, None)]
    quarantined_rows = collect_sorted(job.quarantined(), "line_id", "status")
    assert quarantined_rows == [(2, "no_request_id"), (4, "malformed")]


@pytest.mark.parametrize("remember_for", [None, "1 day"])
def test_click_join_handles_out_of_order_and_duplicate_events(
    spark, tmp_path, remember_for
):
    job = ClickMatches(spark, str(tmp_path), remember_for)
    impression = make_impression(request_unixtime=NOW)
    clicks = [
        (delay, 1, None, "click", NOW + delay) for delay in (-1, 0, HOUR, HOUR + 1)
    ]
    process_input_rows(job, [], clicks)
    process_input_rows(job, [impression], [])
    process_input_rows(job, [impression], clicks)
    assert collect_sorted(job.read(), "response_id", "delay_seconds") == [
        (0, 0),
        (HOUR, HOUR),
    ]


def test_duplicate_impressions_do_not_grow_state(spark, tmp_path):
    job = ClickMatches(spark, str(tmp_path))
    impressions = [
        make_impression(request_id=request_id)
        for request_id in [*range(100), *[7] * 5000]
    ]
    (query,) = job.start(*write_and_stream_inputs(job, impressions, []))
    query.awaitTermination()
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 100


def test_retention_period_bounds_click_join_state(spark, tmp_path):
    job = ClickMatches(spark, str(tmp_path), remember_for="1 millisecond")

    def make_impressions_and_clicks(request_ids):
        impressions = [
            make_impression(request_id=request_id) for request_id in request_ids
        ]
        return impressions, [
            (request_id, request_id, None, "click", NOW) for request_id in request_ids
        ]

    process_input_rows(job, *make_impressions_and_clicks(range(50)))
    (query,) = job.start(
        *write_and_stream_inputs(job, *make_impressions_and_clicks([50]))
    )
    query.awaitTermination()
    assert job.read().count() == 51
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) < 10


def test_replay_splits_rows_into_batches_without_sorting(spark, tmp_path):
    job = DocumentUpserts(spark, str(tmp_path / "job"), RUN)
    with recorded_tasks(spark, tmp_path) as tasks:
        documents_df = replay(job, write_traffic(tmp_path, 100), batches=2)
    (split_task,) = [
        task for task in tasks if task["Output Metrics"]["Records Written"] == 100
    ]
    assert split_task["Peak Execution Memory"] == 0 and documents_df.count() == 100


def test_batch_does_not_reread_counts_it_writes(spark, tmp_path):
    job = DocumentUpserts(spark, str(tmp_path / "job"), RUN)
    for num_existing_rows in (0, 300):
        with recorded_tasks(spark, tmp_path) as tasks:
            process_input_rows(
                job, [make_impression(ifa=device(i)) for i in range(300)]
            )
        # Each block of the cached batch counts as one extra row in the input metrics.
        assert (
            300 + num_existing_rows <= sum(rows_read(tasks)) < 320 + num_existing_rows
        )
        shuffle_records_read = sum(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
        )
        assert shuffle_records_read <= total_shuffle_written(tasks), "a stage ran twice"
    assert all(
        f'"{TODAY}":2' in document
        for (document,) in collect_sorted(job.read(), "imp_data")
    )


@pytest.mark.parametrize("stopped_batch", [0, 1])
def test_failure_between_table_writes_preserves_edge_case_rows(
    spark, tmp_path, monkeypatch, stopped_batch
):
    job = DocumentUpserts(spark, str(tmp_path), RUN)
    original_upsert = VersionedTable.upsert
    failed_versions = []

    def flaky_upsert(table, df, version):
        if (
            table.location.endswith("counts")
            and version == stopped_batch
            and not failed_versions
        ):
            failed_versions.append(version)
            raise RuntimeError("stopped on purpose")
        original_upsert(table, df, version)

    monkeypatch.setattr(VersionedTable, "upsert", flaky_upsert)
    edge_cases = [
        {},
        {},
        {"app_id": None},
        {"app_id": ""},
        {"activity": None},
        {"ifa": None},
    ]
    edge_case_rows = [make_impression(**overrides) for overrides in edge_cases]
    batches = [
        [*edge_case_rows, make_impression(ifa=device(1), app_id=None)],
        edge_case_rows[1:],
        [],
        edge_case_rows[:4],
    ]
    for batch_id, rows in enumerate(batches):
        streams = write_and_stream_inputs(job, rows)
        if batch_id == stopped_batch:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                job.process(*streams)
        job.process(*streams)
    expected_counts_df = count_impressions(
        get_exposures(make_df(spark, "impressions", sum(batches, [])), RUN)
    )
    assert collect_sorted(job.read()) == collect_sorted(
        build_device_documents(expected_counts_df, RUN)
    )
