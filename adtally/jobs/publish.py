"""Scheduled job that aggregates impressions and publishes a run's counts and documents."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from adtally.features.counts import window_counts
from adtally.features.documents import build_device_documents
from adtally.features.eligibility import (
    ALLOWED_EXCHANGES,
    AllowList,
    OptOuts,
    prune_arrival_partitions,
    with_exchange_allowed,
)
from adtally.schedule import RunInstant
from adtally.session import small_tasks, sorted_groups
from adtally.sinks.run_table import DEFAULT_MAX_FILES, RunTable, split_into_passes
from adtally.sources.tables import CORE_IMPRESSION_COLUMNS, require_columns

logger = logging.getLogger(__name__)

# Subfolders of the target where downstream consumers expect the two outputs.
COUNTS_FOLDER = "sliding_window"
DOCUMENTS_FOLDER = "sliding_window_base_columns"

COUNTS_COLUMNS = {
    "ifa": "string",
    "exchange": "string",
    "adunit": "string",
    "activity": "string",
    "app_id": "string",
    "day_start": "bigint",
    "impressions": "bigint",
    "max_request_unixtime": "bigint",
    "ttl": "bigint",
}
DOCUMENTS_COLUMNS = {"ifa": "string", "ttl": "bigint", "imp_data": "string"}

# Document-building tasks per scan task. Counts are not filtered or pre-aggregated before the
# shuffle, and the document text is far larger in memory than its shuffle size.
_NESTING_SPLIT_FACTOR = 4


class FeatureOutputs:
    """The flat ``counts`` and per-device ``documents`` tables under one target folder.

    Documents are always built from the published counts, so the source is scanned once, nothing
    needs to be cached in executor memory, and the two outputs stay consistent.
    See ``RunTable`` for ``max_files``, ``stored_names`` and ``create``.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        counts_table: str,
        documents_table: str,
        *,
        exchanges: AllowList = ALLOWED_EXCHANGES,
        max_files: int | None = DEFAULT_MAX_FILES,
        stored_names: Mapping[str, str] | None = None,
        create: bool = True,
    ) -> None:
        def make_table(name: str, folder: str, columns: Mapping[str, str]) -> RunTable:
            options = (max_files, stored_names, create)
            return RunTable(spark, name, f"{target}/{folder}", columns, *options)

        self.exchanges = exchanges
        self.counts = make_table(counts_table, COUNTS_FOLDER, COUNTS_COLUMNS)
        self.documents = make_table(
            documents_table, DOCUMENTS_FOLDER, DOCUMENTS_COLUMNS
        )

    def check(self) -> None:
        """Fail fast on a missing or incompatible table, before either output is written."""
        self.counts.check()
        self.documents.check()

    def publish(self, impressions: DataFrame, runs: Sequence[RunInstant]) -> None:
        """Write and register both outputs for each run, overwriting its existing partitions."""
        self.check()
        for batch in split_into_passes(runs):
            self.publish_counts(impressions, batch)
            self.publish_documents(batch)

    def write_counts(self, impressions: DataFrame, runs: Sequence[RunInstant]) -> None:
        """Write the counts without registering their partitions in the catalog."""
        require_columns(impressions, CORE_IMPRESSION_COLUMNS)
        with sorted_groups(impressions.sparkSession):
            self.counts.write(window_counts(impressions, runs, self.exchanges), runs)

    def publish_counts(
        self, impressions: DataFrame, runs: Sequence[RunInstant]
    ) -> None:
        """Write and register the counts, the first step of a run."""
        self.write_counts(impressions, runs)
        self.counts.register(runs)
        logger.info("published the counts of %s", ", ".join(map(str, runs)))

    def build_documents(self, runs: Sequence[RunInstant]) -> DataFrame:
        """Build per-device documents from the stored counts of ``runs``."""
        # Pass a single run explicitly: a constant grouping key would add a shuffle per level.
        return build_device_documents(
            self.counts.read_files(runs), runs[0] if len(runs) == 1 else None
        )

    def publish_documents(self, runs: Sequence[RunInstant]) -> None:
        """Build, write and register the documents, the second step of a run."""
        counts = self.counts.read_files(runs)
        with small_tasks(counts, _NESTING_SPLIT_FACTOR), sorted_groups(
            counts.sparkSession
        ):
            self.documents.publish(self.build_documents(runs), runs)
        logger.info("published the documents of %s", ", ".join(map(str, runs)))

    def resume(self, impressions: DataFrame, run: RunInstant) -> None:
        """Resume an interrupted run. No-op if the run is already complete.

        Catalog registration is the only proof that a partition was fully written, so unregistered
        partitions are rewritten. Documents older than their counts are stale output left by an
        interrupted rerun and are rebuilt.
        """
        has_counts = run.partition in self.counts.registered_partitions()
        has_documents = run.partition in self.documents.registered_partitions()
        if not has_counts:
            self.publish(impressions, [run])
        elif not has_documents or self.documents.written_at(
            run
        ) < self.counts.written_at(run):
            self.publish_documents([run])


def read_source(
    spark: SparkSession,
    source_table: str,
    rules_table: str | None = None,
    opt_outs_table: str | None = None,
) -> DataFrame:
    """Read impressions from a catalog table, applying optional exchange rules and opt-outs.

    The effective-dated rules in ``rules_table`` replace the static exchange allow-list. Devices
    in ``opt_outs_table`` are excluded so that erased devices are not republished.
    """
    impressions = spark.table(source_table)
    if rules_table:
        flagged = with_exchange_allowed(impressions, spark.table(rules_table))
        impressions = flagged.filter("is_allowed").drop("is_allowed")
    if opt_outs_table:
        impressions = OptOuts(spark.table(opt_outs_table)).remove_from(impressions)
    return impressions


def run_features(
    spark: SparkSession,
    instant: str,
    source_table: str,
    target: str,
    counts_table: str,
    documents_table: str,
    *,
    slack_days: int | None = None,
    rules_table: str | None = None,
    opt_outs_table: str | None = None,
    resume: bool = False,
    **output_options,
) -> FeatureOutputs:
    """Publish the run at the UTC ``instant`` from the catalog table ``source_table``.

    Args:
        slack_days: if set, read only arrival partitions within this many days of the window.
        rules_table, opt_outs_table: see ``read_source``.
        resume: keep outputs completed by an earlier attempt instead of overwriting them.
        output_options: forwarded to ``FeatureOutputs``.
    """
    run = RunInstant.parse(instant)
    impressions = read_source(spark, source_table, rules_table, opt_outs_table)
    if rules_table:
        output_options["exchanges"] = None
    if slack_days is not None:
        impressions = prune_arrival_partitions(impressions, run, slack_days)
    outputs = FeatureOutputs(
        spark, target, counts_table, documents_table, **output_options
    )
    if resume:
        outputs.resume(impressions, run)
    else:
        outputs.publish(impressions, [run])
    return outputs
