"""Tests for the command-line interface."""

import pytest

from adtally.cli import main
from adtally.jobs.incremental import WindowState
from adtally.jobs.store import FeatureStore
from adtally.schedule import DAY
from adtally.sinks.scratch import Workspace
from adtally.streaming.devices import WindowCounts
from tests.support import RUN, device, make_df, make_impression, collect_sorted


def test_counts_and_documents_lifecycle(spark, tmp_path, capsys):
    workspace = Workspace(spark, "cli")
    tables = {
        "impressions": [
            make_impression(ifa=device(1)),
            make_impression(ifa=device(2), exchange="other"),
        ],
        "run_requests": [(1, "2025-01-05T08:05:00"), (2, "later")],
        "opt_outs": [(device(1), None)],
    }
    for name, rows in tables.items():
        make_df(spark, name, rows).createOrReplaceTempView(name)

    def run_cli(command):
        output_args = f"--counts-table {workspace.table('counts')} --documents-table {workspace.table('docs')}"
        main(f"{command} {output_args} --target {tmp_path}".split(), spark)
        return capsys.readouterr().out

    source_args = "--source-table impressions --exchanges unity other"
    run_cli(f"run --instant {RUN} {source_args} --slack-days 1 --resume")
    assert "2\trejected" in run_cli(
        f"backfill {source_args} --requests-table run_requests"
    )
    run_cli(
        f"advance --instant 2025-01-05T08:20:00 {source_args} --state {tmp_path}/state"
    )
    assert run_cli("erase --opt-outs-table opt_outs") == "6 partitions rewritten\n"
    assert run_cli("repair").count("kept") == 6
    assert "lost_impressions" in run_cli(f"reconcile --instant {RUN}")
    published = collect_sorted(spark.table(workspace.table("docs")), "minute", "ifa")
    assert published == [(minute, device(2)) for minute in ("05", "20", "50")]

    run_cli(f"store --instant {RUN} --store {tmp_path}/store")
    assert collect_sorted(FeatureStore(spark, f"{tmp_path}/store").read(), "ifa") == [
        (device(2),)
    ]
    with pytest.raises(SystemExit, match="not published"):
        run_cli(f"store --instant {RUN.shifted(60)} --store {tmp_path}/store")

    assert len(run_cli(f"retire --instant {RUN.shifted(2 * DAY)}").splitlines()) == 4
    assert collect_sorted(spark.table(workspace.table("docs")), "minute") == [("20",)]


def test_erased_device_is_excluded_from_later_runs(spark, tmp_path):
    workspace = Workspace(spark, "cli")
    opted_out_ifa = device(1)
    rows = [
        make_impression(
            ifa=ifa, request_unixtime=instant.unixtime, partition_date=instant.date
        )
        for ifa in (opted_out_ifa, device(2))
        for instant in (RUN.shifted(-2 * DAY), RUN)
    ]
    make_df(spark, "impressions", rows).createOrReplaceTempView("impressions")
    make_df(spark, "opt_outs", [(opted_out_ifa, None)]).createOrReplaceTempView(
        "opt_outs"
    )
    state_dir = f"{tmp_path}/state"
    store_dir = f"{tmp_path}/store"

    def run_cli(command):
        output_args = f"--counts-table {workspace.table('counts')} --documents-table {workspace.table('docs')}"
        main(f"{command} {output_args} --target {tmp_path}/out".split(), spark)

    def advance_and_store(run, options=""):
        run_cli(
            f"advance --instant {run} --source-table impressions --state {state_dir} {options}"
        )
        run_cli(f"store --instant {run} --store {store_dir}")

    def get_device_ids_per_output():
        published_df = spark.read.option("recursiveFileLookup", "true").parquet(
            f"{tmp_path}/out"
        )
        output_dfs = (
            published_df,
            WindowState(spark, state_dir).counts(),
            FeatureStore(spark, store_dir).read(),
        )
        return [{row.ifa for row in df.select("ifa").collect()} for df in output_dfs]

    advance_and_store(RUN)
    assert get_device_ids_per_output() == [{opted_out_ifa, device(2)}] * 3
    run_cli(f"erase --opt-outs-table opt_outs --state {state_dir} --store {store_dir}")
    assert get_device_ids_per_output() == [{device(2)}] * 3
    advance_and_store(RUN.shifted(DAY), "--opt-outs-table opt_outs")
    assert get_device_ids_per_output() == [{device(2)}] * 3


def test_loaded_lines_can_be_streamed(spark, small_tables, tmp_path):
    impressions_dir = str(tmp_path / "impressions")
    job_dir = str(tmp_path / "job")
    lines_path = f"{small_tables}/exchange_lines.parquet"
    quarantine_dir = str(tmp_path / "quarantine")
    main(
        [
            "load",
            "--lines",
            lines_path,
            "--impressions",
            impressions_dir,
            "--quarantine",
            quarantine_dir,
        ],
        spark,
    )
    main(["compact", "--impressions", impressions_dir, "--max-rows", "50"], spark)
    stream_args = [
        "stream",
        "window-counts",
        "--inputs",
        impressions_dir,
        "--folder",
        job_dir,
    ]
    with pytest.raises(SystemExit, match="needs --instant"):
        main(stream_args, spark)
    with pytest.raises(SystemExit, match="does not take --remember-for"):
        main([*stream_args, "--instant", str(RUN), "--remember-for", "1 day"], spark)
    spark.read.parquet(impressions_dir).filter("ifa < '4'").createOrReplaceTempView(
        "opt_outs"
    )
    main([*stream_args, "--instant", str(RUN), "--opt-outs-table", "opt_outs"], spark)
    assert min(collect_sorted(WindowCounts(spark, job_dir, RUN).read(), "ifa")) > ("4",)


def test_plan_command_runs_named_plan_at_given_instant(spark, small_tables, tmp_path):
    output_dir = str(tmp_path / "result")
    args = [
        "--data-dir",
        small_tables,
        "--output",
        output_dir,
        "--instant",
        "2020-01-01T00:00:00",
    ]
    main(["plan", "filter_funnel_audit", *args], spark)
    assert collect_sorted(
        spark.read.parquet(output_dir).select("outcome").distinct()
    ) == [("time",)]
