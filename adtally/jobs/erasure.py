"""Erase opted-out devices from all published data."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from adtally.features.eligibility import OptOuts
from adtally.jobs.incremental import WindowState
from adtally.jobs.publish import FeatureOutputs
from adtally.jobs.store import FeatureStore
from adtally.schedule import RunInstant
from adtally.sinks import files
from adtally.sinks.run_table import RunTable, split_into_passes

logger = logging.getLogger(__name__)


class IncompleteErasureError(RuntimeError):
    """Raised when opted-out devices remain in folders the job is not allowed to rewrite."""


def erase_devices(
    outputs: FeatureOutputs,
    opt_outs_df: DataFrame,
    stores: Sequence[FeatureStore | WindowState] = (),
) -> int:
    """Erase opted-out devices by normalized id and return the number of partitions rewritten.

    Partitions are discovered from storage, so unregistered ones are included. The initial scan
    reads only the id column, and partitions with no match are left untouched. Each affected
    feature store or window state in ``stores`` gets a new version without the devices.

    Orphaned folders (belonging to no run) and partitions registered outside the output locations
    are checked last. Raises ``IncompleteErasureError`` listing any that hold an opted-out device.
    """
    opt_outs = OptOuts(opt_outs_df)
    tables = (outputs.counts, outputs.documents)
    num_rewritten = 0
    for table in tables:
        table.finish_rewrites()
        for runs in split_into_passes(table.list_storage()[0]):
            num_rewritten += _erase_from_table(table, runs, opt_outs)
    for store in stores:
        store.erase(opt_outs)

    unerased_folders = [
        folder
        for table in tables
        for folder in _find_external_folders(table)
        if not opt_outs.among(table.read_column("ifa", folder)).isEmpty()
    ]
    if unerased_folders:
        raise IncompleteErasureError(f"erased devices are still in {unerased_folders}")
    return num_rewritten


def _find_external_folders(table: RunTable) -> list[str]:
    stored_runs, orphaned = table.list_storage()
    registered = set(map(table.registered_folder, table.registered_runs()))
    external = sorted(registered.difference(map(table.folder, stored_runs)))
    folders = [*(f"{table.location}/{path}" for path in orphaned), *external]
    return [folder for folder in folders if files.exists(table.spark, folder)]


def _erase_from_table(
    table: RunTable, runs: list[RunInstant], opt_outs: OptOuts
) -> int:
    devices = table.read_files(runs).select("ifa", "run_unixtime")
    matches = opt_outs.among(devices).select("run_unixtime").distinct().collect()
    affected_runs = [RunInstant(unixtime) for (unixtime,) in matches]
    if affected_runs:
        table.rewrite(affected_runs, opt_outs.remove_from)
        logger.info(
            "erased devices from %d partitions of %s", len(affected_runs), table.name
        )
    return len(affected_runs)
