"""Join helpers for data with skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    explode,
    expr,
    first,
    lit,
    octet_length,
    sequence,
    struct,
    to_json,
)
from pyspark.sql.types import AtomicType, FractionalType, VariantType

from adtally.functions.columns import as_column, zero_if_null

# One salt per bit of a bigint, so that the salts a group uses can be aggregated as a bit mask.
NUM_SALT_BUCKETS = 64

BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join of ``df`` to ``lookup_df``, which must have one row per join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides read directly from
    a shuffle, which is not the case for a table just aggregated on the join key. Null-safe
    equality requires a different partitioning, so it forces that shuffle on both sides.
    """
    aliases = {key: f"_lookup_{i}" for i, key in enumerate(join_keys)}
    conditions = [
        as_column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def row_salt(df: DataFrame) -> Column:
    """Return an evenly distributed salt in ``[0, NUM_SALT_BUCKETS)``, stable across task retries.

    Fractional and nested columns are excluded because floating-point sums and collected lists
    depend on input order.
    """
    stable_cols = [
        as_column(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, (FractionalType, VariantType))
    ]
    return F.hash(lit(0), *stable_cols).bitwiseAND(NUM_SALT_BUCKETS - 1)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    refine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add group-level aggregates to every row without shuffling a whole group to one task.

    Groups are aggregated with map-side combining and joined back on key and salt. Each aggregate
    row is replicated only to the salts its group uses, so small groups are not inflated. ``df``
    is used twice and must be deterministic. The salt makes both uses read the same columns, so
    Spark reuses the scan and shuffle when ``df`` is itself an aggregation.

    ``refine`` transforms the aggregates (one row per group) before the join. It must pass through
    any columns it does not use; filtering out a group also drops that group's rows from the result.
    """
    salted = df.withColumn("_salt", row_salt(df))
    aggregated = salted.groupBy(*map(as_column, keys)).agg(
        expr("bit_or(shiftleft(1L, _salt))").alias("_salts"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    replicated = (
        (refine(aggregated) if refine else aggregated)
        .withColumn("_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1))))
        .filter(bit_get("_salts", "_salt") == 1)
        .drop("_salts")
    )
    return lookup_join(salted, replicated, [*keys, "_salt"]).drop("_salt")


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether ``df`` is small enough to broadcast. Runs one small job to estimate its size."""
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    return df.agg(zero_if_null(F.sum(row_bytes))).first()[0] <= limit_bytes


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def merge_by_key(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Full outer join any number of DataFrames, each unique on ``key``, in a single shuffle.

    Null keys merge into one row. A column is null for keys missing from its source DataFrame.
    """
    value_cols = [name for df in dfs for name in df.columns if name != key]
    duplicate_cols = sorted({name for name in value_cols if value_cols.count(name) > 1})
    if duplicate_cols:
        raise ValueError(f"columns {duplicate_cols} occur in more than one table")
    if len(dfs) == 1:
        return dfs[0]
    agg_exprs = [
        first(as_column(name), ignorenulls=True).alias(name) for name in value_cols
    ]
    return union_all(dfs).groupBy(as_column(key)).agg(*agg_exprs)
