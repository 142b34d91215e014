"""JSON serialization and strict parsing using Spark's built-in JSON functions."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    map_entries,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    to_json,
    transform,
    when,
)

from adtally.functions.columns import as_column, quoted, evaluate_once

# By default, Spark's parser accepts two non-standard JSON extensions, suppresses parse errors,
# and rejects deeply nested or very long values.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    "maxNestingDepth": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}

# Tags tokens injected for parsing. Random to avoid collisions with input; stripped from results.
_MARKER = f"#{uuid.uuid4().hex[-15:]}"

# JSON token patterns and the maximum member name length the parser accepts.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_MAX_NAME_LENGTH = 50_000

# (search, replacement) pairs that unescape string-encoded JSON, applied in order.
UNESCAPE_PASSES = (("\\", ""), ('"{', "{"), ('}"', "}"))


def json_string(text: Column) -> Column:
    """Encode ``text`` as a quoted, minimally escaped JSON string. Null input returns null."""
    return when(text.isNotNull(), btrim(to_json(array(text)), lit("[]")))


def json_value(value: Column) -> Column:
    """Serialize a value of any type as compact JSON. Null input becomes the literal ``null``."""
    array_json = to_json(array(value))
    return array_json.substr(lit(2), length(array_json) - 2)


def parse_struct(text: Column | str, members: Sequence[str]) -> Column:
    """Parse ``members`` into a struct, or return null unless ``text`` is one valid JSON object.

    Missing and null members are returned as null. Decode a member with ``as_integer`` or
    ``as_text``, or parse it again if it is an object or a string-encoded object. Unselected members
    have no size limit, but Spark returns null if a selected one is nested over 1,000 levels deep.
    """
    fields = ", ".join(f"{quoted(name)}: string" for name in (*members, _MARKER))
    return _parse_object(_split_long_names(as_column(text)), f"struct<{fields}>")


def parse_map(text: Column | str, depth: int = 1) -> Column:
    """Parse a JSON object into a map nested ``depth`` levels deep, keeping duplicate keys.

    Leaf values are encoded as in ``parse_struct``. Returns null for invalid input. This is the fast
    path, so it also returns null if a key exceeds 50,000 characters.
    """
    return _parse_object(
        as_column(text), "map<string, " * depth + "string" + ">" * depth
    )


def parse_entries(text: Column) -> Column:
    """Parse one valid JSON object into (``key``, ``value``) entries, with no key length limit."""

    def merge_split_entries(entries: Column) -> Column:
        def restore_key(entry: Column, i: Column) -> Column:
            long_name = when(
                entry["key"] == f"{_MARKER}value", get(entries, i - 1)["value"]
            )
            return entry.withField("key", coalesce(long_name, entry["key"]))

        return F.filter(
            transform(entries, restore_key),
            lambda entry: entry["key"] != f"{_MARKER}name",
        )

    return evaluate_once(
        map_entries(parse_map(_split_long_names(text))), merge_split_entries
    )


def as_integer(member: Column) -> Column:
    """Decode a member as a long, or return null if it is not a 64-bit integer literal."""
    return regexp_extract(member, rf"\A{_MARKER}(-?\d+)\z", 1).try_cast("long")


def as_text(member: Column) -> Column:
    """Decode a string member, or return other types as compact JSON with numbers kept verbatim."""
    marker_pattern = (
        rf'\A{_MARKER}|"{_MARKER}name":|,"{_MARKER}value"|"{_MARKER}([^"]+)"'
    )
    restored = regexp_replace(member, marker_pattern, "$1")
    return when(member.contains(_MARKER), restored).otherwise(member)


def _parse_object(text: Column, object_type: str) -> Column:
    # from_json ignores trailing content after the first value. To detect it, append a sentinel,
    # which is parsed as the second array element only if the text is exactly one value.
    wrapped = concat(
        lit('{"parts":['), _mark_numbers(text), lit(f',{{"{_MARKER}":{{}}}}]}}')
    )
    parsed = from_json(
        wrapped, f"parts array<{object_type}>, error string", _STRICT_JSON_OPTIONS
    )

    def extract_value(result: Column) -> Column:
        value, sentinel = (get(result["parts"], position) for position in range(2))
        is_well_formed = result["error"].isNull() & (size(result["parts"]) == 2)
        return when(is_well_formed & sentinel[_MARKER].isNotNull(), value)

    return evaluate_once(parsed, extract_value)


def _mark_numbers(text: Column) -> Column:
    """Convert numbers to marked strings to preserve precision and distinguish 7, 7.0 and "7"."""
    next_number = (
        rf'\G((?:{_STRING_PATTERN}|[^"\d-]++)*+)({_NUMBER_PATTERN})(?=\s*+[,}}\]])'
    )
    return regexp_replace(text, next_number, f'$1"{_MARKER}$2"')


def _split_long_names(text: Column) -> Column:
    """Split each member whose name exceeds the parser's limit into name and value members."""
    long_name = (
        rf'(?="(?:[^"]|(?<=\\)"){{{_MAX_NAME_LENGTH}}}+){_STRING_PATTERN}(?=\s*+:)'
    )
    next_name = rf'\G((?:(?!{long_name}){_STRING_PATTERN}|[^"]++)*+)({long_name})'
    rewritten = regexp_replace(
        text, next_name, f'$1"{_MARKER}name":$2,"{_MARKER}value"'
    )
    return when(octet_length(text) > _MAX_NAME_LENGTH, rewritten).otherwise(text)


def unescape_nested_json(text: Column | str) -> Column:
    """Unescape string-encoded JSON objects into plain nested objects.

    This is a string replacement for consumers that expect it. It corrupts keys containing quotes,
    backslashes or braces; ``sources.stored_documents`` decodes the same documents losslessly.
    """
    text = as_column(text)
    for old, new in UNESCAPE_PASSES:
        text = replace(text, lit(old), lit(new))
    return text
