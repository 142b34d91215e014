"""Shared DuckDB SQL fragments for the reference queries that cross-check the plans.

The queries favor readability over performance and hardcode their own constants, so that they do
not inherit bugs from the Spark code.
"""

from __future__ import annotations

from collections.abc import Sequence

RUN_UNIXTIME = 1736063400
METRIC = (
    "impressions__count_impression_7d_per_exch_adunit_activity_appid_impression_date"
)
LEVELS = ("exchange", "adunit", "activity", "app_id", "day_start")
COUNT_KEYS = ", ".join(["ifa", *LEVELS])

IN_APP = "coalesce(lower(publisher_type), 'app') = 'app'"
VALID_DEVICE = "length(ifa) = 32 AND replace(ifa, '0', '') <> ''"
ALLOWED_EXCHANGE = "exchange IN ('adx', 'applovin', 'chartboost', 'fyber', 'ironsource', 'unity', 'vungle')"
DAY_START = "floor(request_unixtime / 86400)::BIGINT * 86400"
CANONICAL_DEVICE = (
    "translate(ifa, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ -', 'abcdefghijklmnopqrstuvwxyz')"
)

HISTORY = f"""(
    SELECT * REPLACE (concat_ws('__', activity, traffic_type) AS activity),
        concat_ws('__', ad_placement, ad_format_type) AS adunit, {DAY_START} AS day_start
    FROM impressions
    WHERE request_unixtime IS NOT NULL AND {IN_APP} AND {VALID_DEVICE} AND {ALLOWED_EXCHANGE})"""


def in_window(run: int | str = RUN_UNIXTIME) -> str:
    """Build a predicate that matches requests within a run's window."""
    return f"request_unixtime BETWEEN {run} - 604800 AND {run}"


def week_impressions_sql(run: int = RUN_UNIXTIME, condition: str = "true") -> str:
    """Build a subquery for a run's eligible impressions that match ``condition``."""
    return f"(SELECT * FROM {HISTORY} WHERE {in_window(run)} AND {condition})"


def counts(relation: str, keys: str = COUNT_KEYS) -> str:
    """Build a subquery for the row count and latest request time per key."""
    return f"""(
        SELECT {keys}, count(*) AS impressions, max(request_unixtime) AS max_request_unixtime
        FROM {relation} GROUP BY {keys})"""


def nested_json_sql(
    relation: str, key: str, levels: Sequence[str], aggregate: str, name: str
) -> str:
    """Build a subquery that returns one JSON string per ``key`` in the column ``name``.

    The JSON is nested by ``levels``, with ``aggregate`` as the leaf values.
    """
    path = [key, *levels]
    group_keys = ", ".join(path)
    subquery = f"""(SELECT {group_keys}, coalesce(to_json({aggregate})::VARCHAR, 'null') AS {name}
        FROM {relation} GROUP BY {group_keys})"""
    while len(path) > 1:
        json_key = f"{path.pop()}::VARCHAR"
        group_keys = ", ".join(path)
        members = f"""string_agg(to_json({json_key})::VARCHAR || ':' || {name}, ',' ORDER BY {json_key})
            FILTER ({json_key} IS NOT NULL)"""
        subquery = f"""(SELECT {group_keys}, '{{' || coalesce({members}, '') || '}}' AS {name}
            FROM {subquery} GROUP BY {group_keys})"""
    return subquery


WEEK_IMPRESSIONS = week_impressions_sql()
IMP_DATA = f"""'{{"{METRIC}":' || body || ',"updated_at":{RUN_UNIXTIME}000}}'"""

DOCUMENTS = f"""
    SELECT ifa, ttl, {IMP_DATA} AS imp_data
    FROM {nested_json_sql(WEEK_IMPRESSIONS, "ifa", LEVELS, "count(*)", "body")}
    JOIN (SELECT ifa, 605820 - ({RUN_UNIXTIME} - max(request_unixtime)) AS ttl FROM {WEEK_IMPRESSIONS} GROUP BY ifa)
        USING (ifa)"""


def member(name: str) -> str:
    """Build an expression that extracts a top-level field of the JSON message as a string."""
    return f"json_extract_string(message, '$.{name}')"


def integer_member(name: str) -> str:
    """Build an expression for a top-level message field, or null if it is not a 64-bit integer."""
    return f"""CASE WHEN json_type(message, '$.{name}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast({member(name)} AS BIGINT) END"""


MESSAGES = """(
    SELECT *,
        (DATE '1970-01-01' + floor(received_unixtime / 86400)::INT)::VARCHAR AS partition_date,
        CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END
            AS message
    FROM exchange_lines)"""
