"""A keyed, versioned Parquet table with atomic writes."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, desc, lit, pmod, rank

from adtally.operators.joins import lookup_join
from adtally.sinks import files

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_NUM_BUCKETS = 4096


class VersionedTable:
    """A merge-on-read table of version folders, each holding a full snapshot or a delta.

    A version is committed once Spark writes its ``_SUCCESS`` marker, and is then immutable.
    An interrupted write leaves the previous version readable. Writes are idempotent per version,
    so replaying a micro-batch is a no-op. Concurrent writers are not supported.

    An upsert normally writes only a delta. Once ``compact_every`` folders are live, it also runs
    size-tiered compaction on the most recent ones. The full table is rewritten only when the
    deltas reach half its size, after which versions older than the new snapshot may be expired.

    Files are sorted by a hash bucket of the first key, so selective lookups skip most pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        compact_every: int = 16,
    ) -> None:
        self.spark = spark
        self.location = location
        self.keys = list(keys)
        self.compact_every = compact_every

    def latest_version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return max(self._live_folders(), default=None)

    def has_reached(self, version: int) -> bool:
        """Return whether ``version`` or a later version has been committed."""
        latest = self.latest_version()
        return latest is not None and latest >= version

    def read(
        self, only: DataFrame | None = None, pending: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``only`` on the leading key columns.

        ``pending`` holds rows about to be upserted. All of them are returned, replacing stored
        rows with the same keys, so a writer does not have to read back its own batch.
        """
        folders = self._live_folders()
        if not folders:
            if pending is None:
                raise FileNotFoundError(f"{self.location} has no complete version")
            return pending
        df = self._read(folders)
        if only is not None:
            buckets = only.agg(array_join(collect_set(self._bucket()), ",")).first()[0]
            pruned_df = df.filter(f"_bucket IN ({buckets or 'NULL'})")
            df = lookup_join(pruned_df, only, only.columns, "left_semi")
        df = df.drop("_bucket")
        if pending is not None:
            updates_df = pending.withColumn("version", lit(max(folders) + 1))
            return self._newest_per_key(df.unionByName(updates_df))
        return self._newest_per_key(df) if len(folders) > 1 else df.drop("version")

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table by writing ``df`` as a full snapshot."""
        if not self.has_reached(version):
            self._write(df, version, _SNAPSHOT)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert the rows of ``df``, replacing all existing rows with matching keys."""
        if self.has_reached(version):
            return
        folders = self._live_folders()
        to_merge = (
            self._newest_of_like_size(folders)
            if len(folders) >= self.compact_every
            else {}
        )
        if to_merge:
            updates_df = df.withColumn("version", lit(version))
            df = self._newest_per_key(
                self._read(to_merge).drop("_bucket").unionByName(updates_df)
            )
        # A delta's folder name records its base version.
        base_version = max(folders.keys() - to_merge.keys(), default=None)
        self._write(
            df,
            version,
            _SNAPSHOT if base_version is None else f"{_CHANGES}-{base_version}",
        )

    def _live_folders(self) -> dict[int, str]:
        """Return the unsuperseded deltas and the latest snapshot by version, newest first."""
        names = files.list_children(self.spark, self.location)
        versions = [
            int(name.split("=")[1]) for name in names if name.startswith("version=")
        ]
        folders, base_version = {}, math.inf
        for version in sorted(versions, reverse=True):
            version_dir = f"{self.location}/version={version}"
            for attempt in (
                files.list_children(self.spark, version_dir)
                if version <= base_version
                else ()
            ):
                if files.exists(self.spark, f"{version_dir}/{attempt}/_SUCCESS"):
                    folders[version] = f"{version_dir}/{attempt}"
                    if attempt.startswith(f"content={_SNAPSHOT}"):
                        return folders
                    base_version = int(attempt.split("-")[1])
        return folders

    def _newest_of_like_size(self, folders: dict[int, str]) -> dict[int, str]:
        """Select the newest folders to compact, stopping at one over twice their combined size."""
        selected, total_size = {}, 0
        for version, folder in folders.items():
            size = files.folder_size(self.spark, folder)
            if len(selected) >= self.compact_every // 2 and size > 2 * total_size > 0:
                break
            selected[version] = folder
            total_size += size
        return selected

    def _bucket(self) -> Column:
        return pmod(F.hash(self.keys[0]), lit(_NUM_BUCKETS))

    def _read(self, folders: dict[int, str]) -> DataFrame:
        df = self.spark.read.option("basePath", self.location).parquet(
            *folders.values()
        )
        return df.withColumn("version", col("version").cast("long")).drop("content")

    def _newest_per_key(self, df: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self.keys).orderBy(desc("version"))
        ranked_df = df.withColumn("_age", rank().over(version_window))
        return ranked_df.filter(col("_age") == 1).drop("_age", "version")

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        sorted_df = df.withColumn("_bucket", self._bucket()).sortWithinPartitions(
            "_bucket"
        )
        writer = sorted_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        # Use a unique folder per attempt to isolate it from the partial output of failed attempts.
        writer.parquet(
            f"{self.location}/version={version}/content={kind}-{uuid.uuid4().hex}"
        )
