"""A catalog table with one Parquet partition per run."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    get,
    lit,
    spark_partition_id,
)

from adtally.functions.columns import as_column, quoted
from adtally.schedule import PARTITION_KEYS, RunInstant
from adtally.session import MAX_OPEN_FILES, direct_writes
from adtally.sinks import files

logger = logging.getLogger(__name__)

DEFAULT_MAX_FILES = 4

# Maximum runs per Spark job, to keep query plans small. Longer lists are split across jobs.
RUNS_PER_PASS = 96

# Prefixes for a rewrite's hidden staging folder, and for the name it is given after another job
# recovers the interrupted rewrite.
_REWRITE_PREFIX = "_rewrite-"
_LEFTOVER_PREFIX = "leftover-"

_NO_METADATA_FILES_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "parquet.summary.metadata.level": "NONE",
}


def split_into_passes(runs: Sequence[RunInstant]) -> Iterator[list[RunInstant]]:
    """Yield batches of consecutive runs, to maximize lookback window overlap within a batch."""
    runs = sorted(runs)
    for start in range(0, len(runs), RUNS_PER_PASS):
        yield runs[start : start + RUNS_PER_PASS]


def run_partition(runs: Sequence[RunInstant]) -> Column:
    """Return the partition path for each row's ``run_unixtime``, which must be one of ``runs``."""
    return _lookup_by_run({run: lit(run.partition) for run in runs}).cast("string")


def _lookup_by_run(values: Mapping[RunInstant, Column]) -> Column:
    return _case_when(
        col("run_unixtime"), {run.unixtime: value for run, value in values.items()}
    )


def _case_when(selector: Column, cases: Mapping[int | str, Column]) -> Column:
    """Look up ``selector`` in ``cases``. A single case is returned directly to skip the lookup."""
    if len(cases) <= 1:
        return next(iter(cases.values()), lit(None))
    return get(array(*cases.values()), array_position(lit(list(cases)), selector) - 1)


class RunTable:
    """An output table partitioned by the year, month, day, hour and minute of each run.

    In DataFrames, the ``run_unixtime`` column identifies a row's run; it is optional when writing
    a single run. Writing and registering are separate steps, and a new partition is visible
    through the catalog only after it is registered.

    Args:
        name: catalog table name, optionally qualified.
        location: root folder of the partitions.
        columns: SQL type of each data column.
        max_files: maximum data files per partition. This is also the number of write tasks per
            run, so increase it for large outputs, or pass ``None`` to let Spark size the files.
        stored_names: mapping from DataFrame column names to their names in the files and the
            catalog, where these differ.
        create: whether to create the table if it is missing. An existing table is never
            redefined, and may have a different location and an integer ``year`` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        columns: Mapping[str, str],
        max_files: int | None = DEFAULT_MAX_FILES,
        stored_names: Mapping[str, str] | None = None,
        create: bool = True,
    ) -> None:
        self.spark = spark
        self.name = ".".join(map(quoted, name.split(".")))
        self.location = files.qualify_path(spark, location)
        self.max_files = max_files
        self._may_create = create
        self._types = dict(columns)
        self._stored = {
            column: (stored_names or {}).get(column, column) for column in columns
        }

    def folder(self, run: RunInstant) -> str:
        """Return the full path of a run's partition folder."""
        return f"{self.location}/{run.partition}"

    def check(self) -> bool:
        """Validate the catalog table's schema and return whether the table exists.

        Raises ``ValueError`` on a schema mismatch, or if the table is missing and ``create`` is
        false.
        """
        if self.spark.catalog.tableExists(self.name):
            table = self.spark.table(self.name)
            self._require_own_columns(table, self.name)
            allowed_types = {
                (self._stored[column], dtype) for column, dtype in self._types.items()
            }
            allowed_types |= {
                ("year", "int"),
                *((key, "string") for key in PARTITION_KEYS),
            }
            if mismatches := sorted(set(table.dtypes) - allowed_types):
                raise ValueError(
                    f"{self.name} differs from this output in the types {mismatches}"
                )
            return True
        if not self._may_create:
            raise ValueError(f"the table {self.name} does not exist")
        return False

    def write(self, df: DataFrame, runs: Sequence[RunInstant]) -> None:
        """Overwrite only the partitions of ``runs`` with ``df``.

        Files are staged in a hidden folder and moved into place when all tasks have succeeded.
        Until then the old partition stays readable, so ``df`` may be derived from it.
        """
        if len({run.partition for run in runs}) < len(runs):
            raise ValueError("two runs in the same minute cannot be written together")
        self.finish_rewrites(of=runs)
        self._overwrite(df, runs)

    def _overwrite(self, df: DataFrame, runs: Sequence[RunInstant]) -> None:
        table_exists = self.check()
        partition = _lookup_by_run(
            {run: lit(list(run.partition_values.values())) for run in runs}
        )
        output_df = self._spread_over_files(df, runs).select(
            *(as_column(column).alias(name) for column, name in self._stored.items()),
            *(partition[index].alias(key) for index, key in enumerate(PARTITION_KEYS)),
        )
        previous_files = {run: self._files(run).keys() for run in runs}
        with direct_writes(df.sparkSession):
            output_df.write.options(
                partitionOverwriteMode="dynamic", **_NO_METADATA_FILES_OPTIONS
            ).parquet(self.location, mode="overwrite", partitionBy=list(PARTITION_KEYS))
        # Dynamic partition overwrite skips runs with no rows, leaving stale data. File names are
        # unique per write, so an unchanged listing identifies the partitions to truncate.
        empty_df = output_df.drop(*PARTITION_KEYS).limit(0)
        for run in runs:
            if self._files(run).keys() == previous_files[run]:
                empty_df.write.options(**_NO_METADATA_FILES_OPTIONS).parquet(
                    self.folder(run), "overwrite"
                )
        if table_exists:
            self.spark.catalog.refreshTable(self.name)

    def rewrite(
        self, runs: Sequence[RunInstant], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions of ``runs`` with ``transform``; fail if a column would be lost.

        The existing rows may be the only copy, so the result is first written to a staging folder.
        If the job stops while overwriting the partitions, ``finish_rewrites`` completes it.
        Rewrites must not run concurrently, but other runs may be written during a rewrite.
        """
        self.finish_rewrites()
        reader = self.spark.read.options(basePath=self.location, mergeSchema="true")
        self._require_own_columns(
            reader.parquet(*map(self.folder, runs)), self.location
        )
        staging = files.ManagedFolder(
            self.spark, f"{self.location}/{_REWRITE_PREFIX}{uuid.uuid4().hex}"
        )
        transform(self.read_files(runs)).write.parquet(f"{staging.path}/rows")
        for run in runs:
            files.make_folder(self.spark, f"{staging.path}/runs/{run.unixtime}")
        self._switch_to(staging.path, runs)
        staging.remove(staging.path)

    def finish_rewrites(self, of: Collection[RunInstant] | None = None) -> None:
        """Complete interrupted rewrites, optionally only those that affect a run in ``of``.

        Their staging folders are renamed and left for manual cleanup.
        """
        for name in files.list_children(self.spark, self.location):
            if not name.startswith(_REWRITE_PREFIX):
                continue
            staging_path = f"{self.location}/{name}"
            runs = [
                RunInstant(int(run))
                for run in files.list_children(self.spark, f"{staging_path}/runs")
            ]
            if of is None or {run.partition for run in runs} & {
                run.partition for run in of
            }:
                # Run markers are created only after the staged data is fully written.
                if runs:
                    self._switch_to(staging_path, runs)
                leftover_path = (
                    f"{self.location}/{name.replace(_REWRITE_PREFIX, _LEFTOVER_PREFIX)}"
                )
                files.move(self.spark, staging_path, leftover_path)
                logger.warning(
                    "%s is left from a stopped rewrite and no longer needed",
                    leftover_path,
                )

    def _switch_to(self, staging_path: str, runs: Sequence[RunInstant]) -> None:
        is_target_run = col("run_unixtime").isin([run.unixtime for run in runs])
        self._overwrite(
            self.spark.read.parquet(f"{staging_path}/rows").filter(is_target_run), runs
        )

    def register(self, runs: Sequence[RunInstant]) -> None:
        """Add the partitions to the catalog. Existing ones are skipped; other errors propagate."""
        if self._may_create:
            self._create()
        for batch in split_into_passes(runs):
            partition_specs = " ".join(
                f"PARTITION ({', '.join(_partition_spec_entries(run))}) LOCATION {_sql_string_literal(self.folder(run))}"
                for run in batch
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
            )

    def unregister(self, runs: Sequence[RunInstant]) -> None:
        """Drop the partitions from the catalog, skipping any that are not registered."""
        for batch in split_into_passes(runs):
            if self.spark.catalog.getTable(self.name).tableType == "MANAGED":
                raise ValueError(
                    f"{self.name} is managed, so the catalog would delete its files"
                )
            partition_specs = ", ".join(
                f"PARTITION ({', '.join(_partition_spec_entries(run))})"
                for run in batch
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_specs}")

    def publish(self, df: DataFrame, runs: Sequence[RunInstant]) -> None:
        """Write the partitions of ``runs``, then register them in the catalog."""
        self.write(df, runs)
        self.register(runs)

    def read(self, runs: Sequence[RunInstant]) -> DataFrame:
        """Read ``runs`` through the catalog table."""
        if not runs:
            return self._restore(self.spark.createDataFrame([], self._schema()), runs)
        predicate = " OR ".join(
            f"({' AND '.join(_partition_spec_entries(run))})" for run in runs
        )
        return self._restore(self.spark.table(self.name).filter(predicate), runs)

    def read_files(self, runs: Sequence[RunInstant]) -> DataFrame:
        """Read ``runs`` directly from storage, whether or not they are registered."""
        reader = self.spark.read.schema(self._schema()).option(
            "basePath", self.location
        )
        return self._restore(reader.parquet(*map(self.folder, runs)), runs)

    def registered_partitions(self) -> set[str]:
        """Return the paths of the partitions registered in the catalog."""
        if not self.spark.catalog.tableExists(self.name):
            return set()
        return {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def registered_runs(self) -> set[RunInstant]:
        """Return the runs registered in the catalog, truncated to the minute."""
        return set(map(RunInstant.from_partition, self.registered_partitions()))

    def registered_folder(self, run: RunInstant) -> str:
        """Return a run's partition location from the catalog. It may be outside ``location``."""
        spec = ", ".join(_partition_spec_entries(run))
        metadata = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} PARTITION ({spec})"
        ).collect()
        return files.qualify_path(
            self.spark, next(row[1] for row in metadata if row[0] == "Location")
        )

    def read_column(self, column: str, folder: str) -> DataFrame:
        """Read one column from the files under any folder. Files without it yield nulls."""
        schema = f"{quoted(self._stored[column])} {self._types[column]}"
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", "true")
        return reader.parquet(folder).toDF(column)

    def written_at(self, run: RunInstant) -> int:
        """Return a run's latest file modification time in epoch milliseconds, or 0 if no files."""
        return max(self._files(run).values(), default=0)

    def list_storage(self) -> tuple[list[RunInstant], list[str]]:
        """Return the runs with data files, and the data folders that are not valid partitions."""
        runs, invalid_folders = [], []
        for folder in sorted(files.list_data_folders(self.spark, self.location)):
            try:
                runs.append(RunInstant.from_partition(folder))
            except ValueError as error:
                logger.warning("stray folder in %s: %s", self.location, error)
                invalid_folders.append(folder)
        return runs, invalid_folders

    def repair(self) -> dict[str, str]:
        """Register partitions that are in storage but not in the catalog, without modifying files.

        Returns the status of each folder: ``kept``, ``added``, or ``refused`` if it is not a valid
        partition path.
        """
        runs, invalid_folders = self.list_storage()
        existing = self.registered_partitions()
        self.register([run for run in runs if run.partition not in existing])
        actions = {
            run.partition: "kept" if run.partition in existing else "added"
            for run in runs
        }
        return actions | dict.fromkeys(invalid_folders, "refused")

    def _require_own_columns(self, stored_df: DataFrame, source: str) -> None:
        mismatches = sorted(
            set(stored_df.columns) ^ {*self._stored.values(), *PARTITION_KEYS}
        )
        if mismatches:
            raise ValueError(
                f"{source} differs from this output in the columns {mismatches}"
            )

    def _files(self, run: RunInstant) -> dict[str, int]:
        return files.list_children(self.spark, self.folder(run))

    def _schema(self) -> str:
        fields = [
            f"{quoted(self._stored[column])} {dtype}"
            for column, dtype in self._types.items()
        ]
        return ", ".join(
            [*fields, *(f"{quoted(key)} string" for key in PARTITION_KEYS)]
        )

    def _create(self) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self._schema()}) USING parquet "
            f"PARTITIONED BY ({', '.join(map(quoted, PARTITION_KEYS))}) "
            f"LOCATION {_sql_string_literal(self.location)}"
        )

    def _spread_over_files(
        self, df: DataFrame, runs: Sequence[RunInstant]
    ) -> DataFrame:
        if not self.max_files and len(runs) < MAX_OPEN_FILES:
            return df
        num_slices = self.max_files or DEFAULT_MAX_FILES
        offset = _lookup_by_run(
            {run: lit(index * num_slices) for index, run in enumerate(runs)}
        )
        # Assign whole input partitions to slices, because rows kept adjacent compress much better.
        sliced_df = df.withColumn("_slice", offset + spark_partition_id() % num_slices)
        if self.max_files:
            return sliced_df.repartitionById(len(runs) * num_slices, "_slice")
        # Each task writes only a few runs, and AQE splits large slices further.
        return sliced_df.hint("rebalance", "_slice")

    def _restore(self, stored_df: DataFrame, runs: Sequence[RunInstant]) -> DataFrame:
        run_times = {
            "".join(run.partition_values.values()): lit(run.unixtime) for run in runs
        }
        return stored_df.select(
            _case_when(concat(*PARTITION_KEYS), run_times)
            .cast("long")
            .alias("run_unixtime"),
            *(as_column(name).alias(column) for column, name in self._stored.items()),
        )


def _partition_spec_entries(run: RunInstant) -> list[str]:
    return [f"{quoted(key)} = '{value}'" for key, value in run.partition_values.items()]


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
