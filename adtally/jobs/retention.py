"""Expire old runs to limit the number of retained 15-minute snapshots."""

from __future__ import annotations

from collections.abc import Callable

from adtally.jobs.publish import FeatureOutputs
from adtally.schedule import DAY, RunInstant

RECENT = "recent"
DAILY = "daily"
REMOVED = "removed"


def apply_retention(
    outputs: FeatureOutputs,
    now: RunInstant,
    cleanup: Callable[[str], None],
    recent: int = DAY,
) -> dict[RunInstant, str]:
    """Retain runs from the last ``recent`` seconds and the latest run of each earlier UTC day.

    Returns the retention status of every run in the catalog or storage. A run supersedes earlier
    runs on the same day only if it is registered in both tables.

    The job never deletes files. It unregisters expired runs first, then calls ``cleanup`` with
    each of their folders so the storage owner can delete or expire them. Registered partitions
    therefore never point to missing files, and expired folders left under the output locations
    after a failure are passed to ``cleanup`` again on retry.
    """
    tables = (outputs.counts, outputs.documents)
    registered = [table.registered_runs() for table in tables]
    stored = [set(table.list_storage()[0]) for table in tables]
    latest_by_date = {run.date: run for run in sorted(set.intersection(*registered))}

    def classify_run(run: RunInstant) -> str:
        if run >= now.shifted(-recent):
            return RECENT
        return REMOVED if run < latest_by_date.get(run.date, run) else DAILY

    statuses = {
        run: classify_run(run) for run in sorted(set.union(*registered, *stored))
    }
    expired = {run for run, status in statuses.items() if status == REMOVED}
    for table, in_catalog, in_storage in zip(tables, registered, stored):
        table.finish_rewrites(of=expired)
        folders = {*map(table.registered_folder, expired & in_catalog)}
        table.unregister(sorted(expired & in_catalog))
        for folder in sorted(folders.union(map(table.folder, expired & in_storage))):
            cleanup(folder)
    return statuses
