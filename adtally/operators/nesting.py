"""Aggregate flat rows into one nested JSON document per key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    map_from_arrays,
    map_keys,
    octet_length,
    raise_error,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import IntegralType, MapType, StructField

from adtally.functions.columns import as_column
from adtally.functions.json_text import json_string, json_value

# Number of outer levels used to partition a key's rows into branches that are serialized in parallel.
_BRANCH_LEVELS = 2


def nest_json(
    df: DataFrame,
    keys: Sequence[str],
    levels: Sequence[str],
    leaf_cols: Sequence[str],
    rollup_aggs: Mapping[str, Callable[[Column], Column]] | None = None,
    *,
    small: bool = False,
    alike: Sequence[str] = (),
) -> DataFrame:
    """Group by ``keys`` and aggregate each of ``leaf_cols`` into a JSON object nested by ``levels``.

    The output is deterministic: compact, minimally escaped, with members sorted by code point. A
    member with a null name is dropped along with its subtree; its parent remains, possibly as
    ``{}``. ``df`` must be unique on ``keys`` and ``levels``; a duplicate path fails the query.

    ``rollup_aggs`` maps additional columns to the aggregate functions that roll them up. Each
    function must support re-aggregating its own results, as ``F.max`` and ``F.sum`` do.

    The inner levels of a large document are serialized per branch in separate tasks, so the final
    task for a key only concatenates JSON fragments. Set ``small`` for documents known to be small
    to skip this step and save a shuffle.

    ``alike`` lists key columns, such as a version, across which documents differ little. Such
    documents are co-located in one partition so that their repeated text compresses in the shuffle.
    """
    rollup_exprs = [
        agg_func(as_column(name)).alias(name)
        for name, agg_func in (rollup_aggs or {}).items()
    ]

    def aggregate_level(
        level_df: DataFrame, parent_cols: list[Column], level: str
    ) -> DataFrame:
        members = {
            leaf: _json_member(_member_name(level), as_column(leaf))
            for leaf in leaf_cols
        }
        serialize = _object_with_unique_keys if level == levels[-1] else _json_object
        objects = [
            serialize(collect_list(as_column(leaf))).alias(leaf) for leaf in leaf_cols
        ]
        return (
            level_df.withColumns(members)
            .groupBy(*parent_cols)
            .agg(*objects, *rollup_exprs)
        )

    serialized = df.withColumns(
        {leaf: _leaf_json(df.schema[leaf]) for leaf in leaf_cols}
    )
    return _fold_levels(serialized, keys, levels, aggregate_level, small, alike)


def compute_nested_size(
    df: DataFrame, keys: Sequence[str], levels: Sequence[str], leaf_col: str
) -> DataFrame:
    """Compute the size in UTF-8 ``bytes`` of each key's ``nest_json`` document without building it."""

    def aggregate_level(
        level_df: DataFrame, parent_cols: list[Column], level: str
    ) -> DataFrame:
        # Each member takes its name and value plus 2 bytes: a colon, and a comma or closing brace.
        member_bytes = F.sum(
            octet_length(json_string(_member_name(level))) + col("bytes") + 2
        )
        return level_df.groupBy(*parent_cols).agg(
            coalesce(member_bytes + 1, lit(2)).alias("bytes")
        )

    leaf_sizes = df.withColumn("bytes", octet_length(_leaf_json(df.schema[leaf_col])))
    return _fold_levels(leaf_sizes, keys, levels, aggregate_level, small=False)


def _fold_levels(
    df: DataFrame,
    keys: Sequence[str],
    levels: Sequence[str],
    aggregate_level: Callable[[DataFrame, list[Column], str], DataFrame],
    small: bool,
    alike: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the levels from innermost to outermost: first within branches, then per key."""
    if not levels:
        raise ValueError("nesting needs at least one level")

    def get_parent_cols(depth: int, exclude: Sequence[str] = ()) -> list[Column]:
        return [
            as_column(name) for name in (*keys, *levels[:depth]) if name not in exclude
        ]

    branch_depth = 0 if small else min(_BRANCH_LEVELS, len(levels) - 1)
    for depths in (range(branch_depth, len(levels)), range(branch_depth)):
        if len(depths) > 1:
            # Repartition by the common parent columns so that these levels share a single shuffle.
            df = df.repartition(*get_parent_cols(depths.start, exclude=alike))
        for depth in reversed(depths):
            df = aggregate_level(df, get_parent_cols(depth), levels[depth])
    return df


def _member_name(level: str) -> Column:
    return as_column(level).cast("string")


def _leaf_json(field: StructField) -> Column:
    value = as_column(field.name)
    if isinstance(field.dataType, IntegralType):
        return coalesce(value.cast("string"), lit("null"))
    if isinstance(field.dataType, MapType):
        sorted_keys = sort_array(map_keys(value))
        return json_value(
            map_from_arrays(sorted_keys, transform(sorted_keys, lambda key: value[key]))
        )
    return json_value(value)


def _json_member(name: Column, value_json: Column) -> Column:
    """Return a struct of the raw name (the sort key) and ``"name":value``, or null if the name is null."""
    serialized = concat(json_string(name), lit(":"), value_json)
    return when(name.isNotNull(), struct(name.alias("name"), serialized.alias("text")))


def _json_object(members: Column) -> Column:
    return concat(lit("{"), array_join(sort_array(members)["text"], ","), lit("}"))


def _object_with_unique_keys(members: Column) -> Column:
    num_members = size(members)
    has_duplicates = (num_members > 1) & (
        size(array_distinct(members["name"])) < num_members
    )
    duplicate_key_error = raise_error("cannot nest rows that repeat a key")
    return when(has_duplicates, duplicate_key_error).otherwise(_json_object(members))
