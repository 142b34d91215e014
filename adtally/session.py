"""Spark session configuration and tuning. These settings never affect results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_STREAMING = "org.apache.spark.sql.execution.streaming"

DISK_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Parquet expands about 15x when decoded, so Spark's default 128 MB split means sorting 2 GB.
_SCAN_BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 16 * 1024 * 1024,
    "spark.sql.files.openCostInBytes": 512 * 1024,
}

# AQE coalesces shuffle partitions up to this compressed size, but never splits them for aggregates.
_SHUFFLE_BYTE_LIMITS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 1024 * 1024
}
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Maximum concurrent file writers per task. Each buffers a row group in memory.
MAX_OPEN_FILES = 32

_DIRECT_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES),
    "parquet.block.size": str(16 * 1024 * 1024),
}

_LOCAL_SETTINGS = {
    # Inputs are small: split them across cores and avoid zeroing a 64 MB page for every sort.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.buffer.pageSize": "4m",
    # Let later queries and restarted streams reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The local file system has its own checksums, and its default rename spawns a subprocess.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "adtally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and metastore are left to ``spark-submit``."""
    options = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=options).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    parallelism = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session(
        settings={**parallelism, **_LOCAL_SETTINGS, **(settings or {})}
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings to apply when starting a streaming query.

    On a cluster, state grows with traffic, so it is stored in RocksDB on executor disks instead of
    on the heap, unless the session overrides this. In local mode, state partitions are capped at
    the core count, because each writes files every micro-batch and idle ones cannot be coalesced.
    """
    if is_local(spark):
        key = "spark.sql.shuffle.partitions"
        return {
            key: str(
                min(int(spark.conf.get(key)), spark.sparkContext.defaultParallelism)
            )
        }
    return {
        key: spark.conf.get(key, value) for key, value in DISK_STATE_SETTINGS.items()
    }


def rebind_to_session(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Rebind a cached micro-batch to ``spark`` as a DataFrame that reads from the cache.

    AQE is disabled in the streaming query's session. Also, a plan that references the original
    batch twice hits the cache only once, so it would recompute the streaming aggregation.
    """
    rdd = batch.select("*")._jdf.queryExecution().toRdd()
    schema = batch._jdf.schema()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(rdd, schema, False), spark
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size, so larger inputs get more tasks, not larger ones.

    A task reads at most 16 MB, or one larger row group. Lower session limits are preserved.
    """
    with overridden(spark, _cap_byte_settings(spark, _SCAN_BYTE_LIMITS)):
        yield


@contextmanager
def small_tasks(scan: DataFrame, split: int = 1) -> Iterator[None]:
    """Apply ``small_scans`` and also cap shuffle partition sizes for a job that reads ``scan``.

    Shuffles get at least ``split`` partitions per scan task, so each reduce task receives about
    ``1 / split`` of a scan task's output. ``scan`` may contain filters, but no joins or
    aggregations.
    """
    spark = scan.sparkSession
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    min_partitions = int(spark.conf.get(_INITIAL_PARTITION_NUM_KEY, default_partitions))
    limits = {key: limit // split for key, limit in _SHUFFLE_BYTE_LIMITS.items()}
    with small_scans(spark):
        # Use a new DataFrame, because one that is already planned keeps its original splits.
        partitions = max(
            min_partitions, split * scan.select("*").rdd.getNumPartitions()
        )
        settings = _cap_byte_settings(spark, limits) | {
            _INITIAL_PARTITION_NUM_KEY: str(partitions)
        }
        with overridden(spark, settings):
            yield


@contextmanager
def sorted_groups(spark: SparkSession) -> Iterator[None]:
    """Temporarily use sort-based aggregation instead of object hash aggregation.

    Aggregations with the same leading keys then share one sort. Otherwise the partial and final
    phases of every ``collect_list`` each fall back to their own sort at 128 groups, and a task
    buffers its rows in each sort.
    """
    with overridden(spark, {"spark.sql.execution.useObjectHashAggregateExec": "false"}):
        yield


@contextmanager
def direct_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers so that partitioned writes skip the sort.

    A task that reaches ``MAX_OPEN_FILES`` output partitions falls back to sorting its remaining
    rows, so ``small_scans`` is applied too.
    """
    with small_scans(spark), overridden(spark, _DIRECT_WRITE_SETTINGS):
        yield


def _cap_byte_settings(
    spark: SparkSession, limits: Mapping[str, int]
) -> dict[str, str]:
    """Return the session's value for each byte-size setting in ``limits``, capped at its limit."""
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return {
        key: str(min(to_bytes(spark.conf.get(key)), limit))
        for key, limit in limits.items()
    }
