"""Input tables and their declared schemas. All ``*_unixtime`` columns are in epoch seconds."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from adtally.sinks import files

# Required columns for every impression table.
CORE_IMPRESSION_COLUMNS = {
    "ifa": "string",
    "exchange": "string",
    "ad_placement": "string",
    "ad_format_type": "string",
    "app_id": "string",
    "activity": "string",
    "traffic_type": "string",
    "request_unixtime": "bigint",
    "publisher_type": "string",
    "os": "string",
    "partition_date": "string",
}
IMPRESSION_COLUMNS = CORE_IMPRESSION_COLUMNS | {
    "request_id": "bigint",
    "price_micros": "bigint",
}

# Typical size of a Parquet row group, the smallest unit a scan task can read.
_SPLIT_BYTES = 128 * 1024 * 1024


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


SCHEMAS = {
    "impressions": to_ddl(IMPRESSION_COLUMNS),
    "exchange_lines": "line_id bigint, received_unixtime bigint, line string",
    "ad_responses": (
        "response_id bigint, request_id bigint, ifa string, kind string, response_unixtime bigint"
    ),
    "profile_links": "profile_id bigint, seen_unixtime bigint, ifa string, origin string",
    "store_records": (
        "ifa string, written_unixtime bigint, expires_unixtime bigint, imp_data string"
    ),
    "opt_outs": "ifa string, requested_unixtime bigint",
    "run_requests": "run_id bigint, execution_datetime string",
    "exchange_rules": (
        "rule_id bigint, exchange string, enabled boolean, valid_from_unixtime bigint"
    ),
    "metric_configs": (
        "metric_name string, agg_type string, agg_func string, "
        "group_cols array<string>, metric_cols array<string>"
    ),
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path to an input table's file or directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def register_table(
    spark: SparkSession, data_dir: str, table: str, catalog_name: str
) -> None:
    """Register an input table in the catalog as an external table."""
    location = files.qualify_path(spark, table_path(data_dir, table))
    spark.catalog.createTable(catalog_name, path=location, source="parquet")


def on_all_cores(df: DataFrame) -> DataFrame:
    """Repartition to parallelize expensive per-row work, only if the input is a few small files."""
    spark, paths = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        len(paths) >= cores
        or sum(files.size(spark, path) for path in paths) > cores * _SPLIT_BYTES
    ):
        return df
    return df.repartition(cores)


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``df``."""
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise ValueError(f"input lacks the columns {missing}")
