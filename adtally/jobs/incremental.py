"""Update the seven-day counts incrementally from saved state, avoiding a full recompute."""

from __future__ import annotations

import json
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_millis

from adtally.features.counts import COUNT_KEYS, count_impressions, with_device_ttl
from adtally.features.eligibility import (
    ALLOWED_EXCHANGES,
    AllowList,
    OptOuts,
    get_exposures,
)
from adtally.jobs.publish import FeatureOutputs
from adtally.operators.joins import union_all
from adtally.schedule import DAY, RunInstant
from adtally.sinks.versioned_table import VersionedTable

logger = logging.getLogger(__name__)


class WindowState:
    """Saved counts, versioned together with their *basis*: metadata identifying their inputs."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._counts = VersionedTable(spark, f"{folder}/counts", COUNT_KEYS)
        self._basis = VersionedTable(spark, f"{folder}/basis", ["basis"])

    def counts(self) -> DataFrame:
        """Return the latest saved counts."""
        return self._counts.read()

    def basis(self) -> dict | None:
        """Return the latest basis, or ``None`` if there is no state or the save was interrupted."""
        version = self._counts.latest_version()
        if version is None or version != self._basis.latest_version():
            return None
        return json.loads(self._basis.read().first().basis)

    def save(self, counts: DataFrame, basis: dict | None) -> None:
        """Save the counts and their basis as a new version."""
        version = (self._counts.latest_version() or 0) + 1
        self._counts.replace(counts, version)
        one_row = counts.sparkSession.range(1, numPartitions=1)
        self._basis.replace(
            one_row.select(lit(json.dumps(basis)).alias("basis")), version
        )

    def erase(self, opt_outs: OptOuts) -> None:
        """Remove the counts of opted-out devices. No-op if none match."""
        if (
            self._counts.latest_version()
            and not opt_outs.among(self.counts()).isEmpty()
        ):
            self.save(opt_outs.remove_from(self.counts()), self.basis())


def advance_window(
    impressions: DataFrame,
    run: RunInstant,
    state_folder: str,
    exchanges: AllowList = ALLOWED_EXCHANGES,
    opt_outs: OptOuts | None = None,
) -> DataFrame:
    """Compute the flat counts and ``ttl`` for ``run`` and save state for the next run.

    The result matches a full recompute. State holds the window's counts from *closed* arrival
    partitions, those before the run date; rows in open partitions are added only to the result.
    An incremental update reads the previous state, newly closed partitions, and the two time
    ranges that entered and left the window. The window is fully recomputed if ``exchanges`` has
    changed, or if a closed partition has a different row count or a newer file. Devices in
    ``opt_outs`` are excluded from both the result and the state.
    """

    def exclude_opt_outs(counts: DataFrame) -> DataFrame:
        return opt_outs.remove_from(counts) if opt_outs else counts

    fingerprints = _get_day_fingerprints(impressions.filter(_is_closed_partition(run)))

    def build_basis(instant: RunInstant) -> dict:
        closed_days = {
            day: fingerprint
            for day, fingerprint in fingerprints.items()
            if day <= _last_closed_date(instant)
        }
        return {
            "run": instant.unixtime,
            "days": closed_days,
            "exchanges": sorted(exchanges or []),
        }

    state = WindowState(impressions.sparkSession, state_folder)
    exposures = get_exposures(impressions, exchanges=exchanges)
    saved_basis = state.basis()
    previous_run = RunInstant(saved_basis["run"]) if saved_basis else run
    if previous_run > run:
        raise ValueError(f"the state is at {previous_run} and cannot go back to {run}")
    if saved_basis != build_basis(previous_run):
        logger.info(
            "no saved state fits the source; counting the window of %s in full", run
        )
        recomputed = count_impressions(
            exposures.filter(run.covers() & _is_closed_partition(run))
        )
        state.save(exclude_opt_outs(recomputed), build_basis(run))
    elif previous_run < run:
        state.save(
            exclude_opt_outs(
                _advance_counts(state.counts(), exposures, previous_run, run)
            ),
            build_basis(run),
        )
    open_deltas = _to_count_deltas(
        exposures.filter(run.covers() & ~_is_closed_partition(run)), +1
    )
    return with_device_ttl(
        exclude_opt_outs(_merge_counts(state.counts(), open_deltas)), run.unixtime
    )


def publish_incremental(
    outputs: FeatureOutputs,
    impressions: DataFrame,
    run: RunInstant,
    state_folder: str,
    opt_outs: OptOuts | None = None,
) -> None:
    """Publish the same two outputs as the full job, computing the counts incrementally."""
    outputs.check()
    counts = advance_window(impressions, run, state_folder, outputs.exchanges, opt_outs)
    outputs.counts.publish(counts, [run])
    outputs.publish_documents([run])


def _get_day_fingerprints(impressions: DataFrame) -> dict[str, list]:
    """Return each arrival day's row count and, for direct file scans, latest modification time.

    If the table is partitioned by arrival day, both come from the file listing and footers.
    """
    try:
        modified_at = unix_millis(
            impressions.metadataColumn("_metadata")["file_modification_time"]
        )
    except AnalysisException:
        modified_at = lit(0)
    by_day = impressions.select("partition_date", modified_at.alias("written")).groupBy(
        "partition_date"
    )
    return {
        day: fingerprint
        for day, *fingerprint in by_day.agg(count("*"), F.max("written")).collect()
    }


def _last_closed_date(run: RunInstant) -> str:
    return run.shifted(-DAY).date


def _is_closed_partition(run: RunInstant) -> Column:
    return col("partition_date") <= _last_closed_date(run)


def _advance_counts(
    counts: DataFrame, exposures: DataFrame, old_run: RunInstant, new_run: RunInstant
) -> DataFrame:
    # Use three range scans, because combining the predicates with OR would prevent pruning.
    time = col("request_unixtime")
    expired = exposures.filter(
        _is_closed_partition(old_run) & old_run.covers() & (time < new_run.window_start)
    )
    added = exposures.filter(
        _is_closed_partition(old_run) & new_run.covers() & (time > old_run.unixtime)
    )
    newly_closed = exposures.filter(
        ~_is_closed_partition(old_run)
        & _is_closed_partition(new_run)
        & new_run.covers()
    )
    return _merge_counts(
        counts,
        _to_count_deltas(expired, -1),
        _to_count_deltas(added, +1),
        _to_count_deltas(newly_closed, +1),
    )


def _to_count_deltas(df: DataFrame, sign: int) -> DataFrame:
    return df.select(
        *COUNT_KEYS,
        lit(sign).cast("long").alias("impressions"),
        col("request_unixtime").alias("max_request_unixtime"),
    )


def _merge_counts(*counts: DataFrame) -> DataFrame:
    # Rows expire oldest first, so an expired row never sets the max time of a remaining group.
    return (
        union_all(counts)
        .groupBy(*COUNT_KEYS)
        .agg(
            F.sum("impressions").alias("impressions"),
            F.max("max_request_unixtime").alias("max_request_unixtime"),
        )
        .filter(col("impressions") > 0)
    )
