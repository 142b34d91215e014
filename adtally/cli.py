"""Per-device ad exposure features on Apache Spark."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import fields
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from adtally.features.eligibility import ALLOWED_EXCHANGES, OptOuts
from adtally.jobs import ingest
from adtally.jobs.backfill import backfill
from adtally.jobs.compaction import compact
from adtally.jobs.erasure import erase_devices
from adtally.jobs.incremental import WindowState, publish_incremental
from adtally.jobs.publish import FeatureOutputs, read_source, run_features
from adtally.jobs.reconcile import reconcile
from adtally.jobs.retention import apply_retention
from adtally.jobs.store import FeatureStore
from adtally.plans import PLAN_MODULES
from adtally.schedule import HOUR, RunInstant
from adtally.session import build_session
from adtally.sinks.run_table import DEFAULT_MAX_FILES
from adtally.streaming.devices import DeviceLifetimes, DocumentUpserts, WindowCounts
from adtally.streaming.events import ClickMatches, UniqueLines
from adtally.streaming.job import read_file_stream
from adtally.streaming.windows import ClosedDayCounts, SlidingExchangeCounts

STREAM_JOBS = {
    "window-counts": WindowCounts,
    "documents": DocumentUpserts,
    "lifetimes": DeviceLifetimes,
    "exchange-counts": SlidingExchangeCounts,
    "closed-days": ClosedDayCounts,
    "unique-lines": UniqueLines,
    "click-matches": ClickMatches,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if ``spark`` is not provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("adtally").setLevel(logging.INFO)
    with nullcontext(spark) if spark else build_session() as session:
        args.action(session, args)


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in plan functions, keyed by name."""
    modules = [
        import_module(f"adtally.plans.{module_name}") for module_name in PLAN_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and "data_dir" in inspect.signature(function).parameters
    }


def _run(spark: SparkSession, args: Namespace) -> None:
    """Publish the flat counts and device documents for one run."""
    run_features(
        spark,
        str(args.instant),
        slack_days=args.slack_days,
        resume=args.resume,
        exchanges=args.exchanges,
        **_source_options(args),
        **_output_options(args),
    )


def _advance(spark: SparkSession, args: Namespace) -> None:
    """Publish incrementally from the previous run's state instead of recomputing the full week."""
    outputs = FeatureOutputs(spark, exchanges=args.exchanges, **_output_options(args))
    opt_outs = args.opt_outs_table and OptOuts(spark.table(args.opt_outs_table))
    publish_incremental(
        outputs, spark.table(args.source_table), args.instant, args.state, opt_outs
    )


def _store(spark: SparkSession, args: Namespace) -> None:
    """Apply a run's published documents to the feature store table."""
    documents = FeatureOutputs(spark, **_output_options(args)).documents
    if args.instant.partition not in documents.registered_partitions():
        raise SystemExit(f"the documents of {args.instant} are not published")
    FeatureStore(spark, args.store).apply(documents.read([args.instant]), args.instant)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill every valid run in a table of run requests."""
    exchanges = None if args.rules_table else args.exchanges
    outputs = FeatureOutputs(spark, exchanges=exchanges, **_output_options(args))
    impressions = read_source(spark, **_source_options(args))
    report = backfill(outputs, impressions, spark.table(args.requests_table))
    for request in report.orderBy("run_id").collect():
        print(*request, sep="\t")


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Register run partitions that are missing from the catalog."""
    outputs = FeatureOutputs(spark, **_output_options(args))
    for table in (outputs.counts, outputs.documents):
        for directory, action in table.repair().items():
            print(action, f"{table.location}/{directory}", sep="\t")


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Delete opted-out devices from both outputs and, if specified, the state and feature store."""
    outputs = FeatureOutputs(spark, **_output_options(args))
    store_paths = {WindowState: args.state, FeatureStore: args.store}
    stores = [store_cls(spark, path) for store_cls, path in store_paths.items() if path]
    print(
        erase_devices(outputs, spark.table(args.opt_outs_table), stores),
        "partitions rewritten",
    )


def _retire(spark: SparkSession, args: Namespace) -> None:
    """Unregister old runs except the last of each day; print the directories safe to delete."""
    outputs = FeatureOutputs(spark, **_output_options(args))
    apply_retention(outputs, args.instant, print, args.recent_hours * HOUR)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small impression files, sorting by time; print the directories of replaced files."""
    compact(ingest.impression_table(spark, args.impressions), args.max_rows, print)


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile a run's documents with its flat counts; fail on a mismatch."""
    reconcile(
        FeatureOutputs(spark, **_output_options(args)), args.instant
    ).groupBy().sum().show()


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load exchange messages into an impression table, quarantining invalid lines."""
    load = ingest.merge_late_lines if args.new_requests_only else ingest.load_lines
    impressions = ingest.impression_table(spark, args.impressions)
    quarantine = ingest.quarantine_table(spark, args.quarantine)
    load(spark.read.parquet(args.lines), impressions, quarantine)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job with one file source directory per input table."""
    job_cls = STREAM_JOBS[args.job]
    options = {
        "run": args.instant,
        "first_run": args.instant,
        "last_run": args.last_instant,
    }
    runs = {
        field.name: options[field.name]
        for field in fields(job_cls)
        if field.name in options
    }
    if None in runs.values():
        required_flags = (
            "--instant and --last-instant" if "last_run" in runs else "--instant"
        )
        raise SystemExit(f"{args.job} needs {required_flags}")
    if len(args.inputs) != len(job_cls.inputs):
        raise SystemExit(
            f"{args.job} needs --inputs for {' and '.join(job_cls.inputs)}"
        )
    state_options = {"remember_for": args.remember_for} if args.remember_for else {}
    if state_options and not hasattr(job_cls, "remember_for"):
        raise SystemExit(f"{args.job} does not take --remember-for")
    if args.opt_outs_table and job_cls.inputs[0] != "impressions":
        raise SystemExit(f"{args.job} does not take --opt-outs-table")
    job = job_cls(spark, args.folder, interval=args.interval, **runs, **state_options)
    first, *others = (
        read_file_stream(spark, *source) for source in zip(args.inputs, job.inputs)
    )
    if args.opt_outs_table:
        first = OptOuts(spark.table(args.opt_outs_table)).remove_from(first)
    job.process(first, *others)


def _plan(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in plan on a directory of tables and write the result as Parquet."""
    plan = get_all_plans()[args.name]
    if args.instant and "run" not in inspect.signature(plan).parameters:
        raise SystemExit(f"{args.name} does not take --instant")
    options = {"run": args.instant} if args.instant else {}
    plan(spark, args.data_dir, **options).write.parquet(args.output)


def _source_options(args: Namespace) -> dict:
    return {
        name: getattr(args, name)
        for name in ("source_table", "rules_table", "opt_outs_table")
    }


def _output_options(args: Namespace) -> dict:
    return {
        "target": args.target,
        "counts_table": args.counts_table,
        "documents_table": args.documents_table,
        "max_files": args.max_files,
        "stored_names": dict(args.stored_name),
        "create": not args.existing_tables,
    }


def _instant(text: str) -> RunInstant:
    try:
        return RunInstant.parse(text)
    except ValueError as exc:
        raise ArgumentTypeError(str(exc)) from None


def _build_source_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--source-table", required=True, help="catalog table of impressions"
    )
    parser.add_argument("--opt-outs-table", help="devices to leave out")
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--exchanges", nargs="+", default=ALLOWED_EXCHANGES, help="allow-list"
    )
    group.add_argument("--rules-table", help="dated rules in place of the allow-list")
    return parser


def _build_output_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--target", required=True, help="folder that holds both outputs"
    )
    parser.add_argument("--counts-table", required=True)
    parser.add_argument("--documents-table", required=True)
    parser.add_argument(
        "--existing-tables", action="store_true", help="never create a table"
    )
    parser.add_argument(
        "--max-files",
        type=int,
        default=DEFAULT_MAX_FILES,
        help="files, and so writing tasks, per partition; 0 sizes them by volume",
    )
    parser.add_argument(
        "--stored-name",
        nargs=2,
        action="append",
        default=[],
        metavar=("COLUMN", "NAME"),
        help="what a column is called in existing tables",
    )
    return parser


def _build_parser() -> ArgumentParser:
    instant = {"type": _instant, "metavar": "YYYY-MM-DDTHH:MM:SS", "help": "in UTC"}
    source = _build_source_parser()
    outputs = _build_output_parser()
    parser = ArgumentParser(prog="adtally", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = action.__doc__
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    run = add_command("run", _run, source, outputs)
    run.add_argument("--instant", required=True, **instant)
    run.add_argument(
        "--slack-days", type=int, help="read only arrival days this near the window"
    )
    run.add_argument(
        "--resume", action="store_true", help="keep what an earlier attempt finished"
    )

    advance = add_command("advance", _advance, outputs)
    advance.add_argument("--instant", required=True, **instant)
    advance.add_argument(
        "--source-table", required=True, help="catalog table of impressions"
    )
    advance.add_argument(
        "--exchanges", nargs="+", default=ALLOWED_EXCHANGES, help="allow-list"
    )
    advance.add_argument("--opt-outs-table", help="devices to leave out")
    advance.add_argument("--state", required=True, metavar="FOLDER")

    store = add_command("store", _store, outputs)
    store.add_argument("--instant", required=True, **instant)
    store.add_argument("--store", required=True, metavar="FOLDER")

    backfill_parser = add_command("backfill", _backfill, source, outputs)
    backfill_parser.add_argument("--requests-table", required=True)

    add_command("repair", _repair, outputs)
    add_command("reconcile", _reconcile, outputs).add_argument(
        "--instant", required=True, **instant
    )

    erase = add_command("erase", _erase, outputs)
    erase.add_argument("--opt-outs-table", required=True)
    erase.add_argument("--state", metavar="FOLDER", help="the state of advance")
    erase.add_argument("--store", metavar="FOLDER")

    retire = add_command("retire", _retire, outputs)
    retire.add_argument("--instant", required=True, **instant)
    retire.add_argument(
        "--recent-hours", type=int, default=24, help="keep all runs this recent"
    )

    compaction = add_command("compact", _compact)
    compaction.add_argument("--impressions", required=True, metavar="FOLDER")
    compaction.add_argument(
        "--max-rows", type=int, default=5_000_000, help="rows per file"
    )

    load = add_command("load", _load)
    for flag in ("--lines", "--impressions", "--quarantine"):
        load.add_argument(flag, required=True, metavar="FOLDER")
    load.add_argument(
        "--new-requests-only", action="store_true", help="skip known request ids"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("--inputs", nargs="+", required=True, metavar="FOLDER")
    stream.add_argument(
        "--folder", required=True, help="for the job's tables and checkpoints"
    )
    stream.add_argument(
        "--interval", help='such as "1 minute"; without it, stop when caught up'
    )
    stream.add_argument("--instant", **instant)
    stream.add_argument("--last-instant", **instant)
    stream.add_argument(
        "--remember-for", help='such as "7 days"; bounds the state of event jobs'
    )
    stream.add_argument("--opt-outs-table", help="devices to leave out")

    plan = add_command("plan", _plan)
    plan.add_argument(
        "name", choices=sorted(get_all_plans()), metavar="NAME", help="%(choices)s"
    )
    plan.add_argument(
        "--data-dir", required=True, help="folder with one NAME.parquet per table"
    )
    plan.add_argument("--output", required=True, help="new folder for the result")
    plan.add_argument("--instant", **instant)
    return parser
