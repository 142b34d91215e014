"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, forall, lit, pmod, xxhash64

from adtally.operators.components import connected_components
from adtally.operators.joins import fits_broadcast, lookup_join
from adtally.sinks.scratch import materialize


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns of the same name."""
    temp_column = unique_column_name(df, "_fields")
    df = df.withColumn(temp_column, struct)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash ``keys`` uniformly into ``[0, n_buckets)``. Deterministic across task retries."""
    return pmod(xxhash64(*keys), lit(n_buckets))


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite elements."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count so AQE won't coalesce small, compute-heavy partitions."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *keys).groupBy(*keys)


def filter_by_id(df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Filter ``df`` by a null-safe semi or anti join to a materialized single-column table.

    The ids are broadcast if their measured size allows, which avoids shuffling the wide rows.
    """
    join_key = ids_df.columns[0]
    right_key = unique_column_name(df, "_listed")
    ids_df = ids_df.toDF(right_key)
    ids_df = broadcast(ids_df) if fits_broadcast(ids_df) else ids_df
    return df.join(ids_df, col(join_key).eqNullSafe(col(right_key)), how)


def find_min_reachable_ids(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to the minimum id in its connected component."""
    components_df = materialize(connected_components(edges_df))
    min_ids_df = components_df.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    return lookup_join(components_df, min_ids_df, ["component"]).select(
        "node", "component_id"
    )


def with_component(
    df: DataFrame, id_column: str, components_df: DataFrame
) -> DataFrame:
    """Add ``component_id`` from ``find_min_reachable_ids``; unlinked rows get their own id."""
    joined_df = lookup_join(
        df, components_df.withColumnRenamed("node", id_column), [id_column], "left"
    )
    return joined_df.withColumn("component_id", coalesce("component_id", id_column))
