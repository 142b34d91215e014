"""Decode feature documents back into flat counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    flatten,
    get,
    inline,
    map_entries,
    sort_array,
    struct,
    transform,
    when,
)

from adtally.features.documents import NESTING_LEVELS, METRIC_NAME
from adtally.functions.columns import evaluate_once
from adtally.functions.json_text import (
    as_integer,
    parse_entries,
    parse_map,
    parse_struct,
)

_DAY_DEPTH = len(NESTING_LEVELS) - 1


def decode_documents(records_df: DataFrame) -> DataFrame:
    """Parse ``imp_data`` into ``leaves`` and ``updated_at`` columns without a shuffle.

    Each nesting level may be an object or, in the legacy format, a JSON-encoded string.
    ``leaves`` is an array of flat counts, or null if any part of the document is invalid JSON
    or is not nested five levels deep with integer leaves. The last duplicate key takes
    precedence, including among day keys that parse to the same integer.
    """

    def decode_document(document: Column) -> Column:
        metric_json = document[METRIC_NAME]
        # Fast path: most documents contain only objects and need a single parse. Otherwise parse
        # each object separately; reading a field as a string yields its JSON in either encoding.
        fast_path = _extract_leaves(
            parse_map(metric_json, len(NESTING_LEVELS)), [], map_entries
        )
        return struct(
            coalesce(fast_path, _extract_leaves(metric_json, [], parse_entries)).alias(
                "leaves"
            ),
            as_integer(document["updated_at"]).alias("updated_at"),
        )

    root = parse_struct("imp_data", [METRIC_NAME, "updated_at"])
    # The generator blocks predicate pushdown, so downstream filters cannot re-parse the JSON.
    return records_df.select("*", inline(transform(array(root), decode_document)))


def flatten_counts(decoded_df: DataFrame) -> DataFrame:
    """Explode each valid document into one row per leaf."""
    return decoded_df.select("ifa", inline("leaves"), "updated_at")


def _extract_leaves(
    node: Column, path: list[Column], get_entries: Callable[[Column], Column]
) -> Column:
    """Recursively collect the leaves under ``path``. A null at any depth makes the result null."""
    entries = _deduplicate_keep_last(get_entries(node), "key")
    if len(path) < _DAY_DEPTH:
        child_leaves = transform(
            entries,
            lambda entry: _extract_leaves(
                entry["value"], [*path, entry["key"]], get_entries
            ),
        )
        return flatten(child_leaves)

    def parse_leaf(entry: Column) -> Column:
        day = entry["key"].try_cast("long")
        count = as_integer(entry["value"])
        is_valid = (
            entry["key"].rlike(r"\A-?\d+\z") & day.isNotNull() & count.isNotNull()
        )
        keys = [key.alias(name) for key, name in zip([*path, day], NESTING_LEVELS)]
        return when(is_valid, array(struct(*keys, count.alias("impressions"))))

    return _deduplicate_keep_last(
        flatten(transform(entries, parse_leaf)), NESTING_LEVELS[-1]
    )


def _deduplicate_keep_last(structs: Column, key: str) -> Column:
    """Deduplicate a struct array by ``key``, keeping the last occurrence and preserving order."""

    def get_last_indices(pairs: Column) -> Column:
        return F.filter(
            pairs, lambda pair, i: ~pair["key"].eqNullSafe(get(pairs, i + 1)["key"])
        )["at"]

    def deduplicate(entries: Column) -> Column:
        size = F.size(entries)
        is_unique = (size < 2) | (F.size(array_distinct(entries[key])) == size)
        key_index_pairs = transform(
            entries, lambda entry, i: struct(entry[key].alias("key"), i.alias("at"))
        )
        last_indices = sort_array(
            evaluate_once(sort_array(key_index_pairs), get_last_indices)
        )
        deduplicated = transform(last_indices, lambda i: get(entries, i))
        return when(is_unique, entries).otherwise(deduplicated)

    return evaluate_once(structs, deduplicate)
