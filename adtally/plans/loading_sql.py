"""DuckDB reference queries for the loading plans, assuming lines have no duplicate JSON keys."""

from adtally.plans.shared_sql import MESSAGES, WEEK_IMPRESSIONS, integer_member, member

_INTEGER_FIELDS = ("request_unixtime", "request_id", "price_micros")
_MESSAGE_FIELDS = (
    "ifa exchange ad_placement ad_format_type app_id activity traffic_type request_unixtime "
    "publisher_type os request_id price_micros"
).split()

_HAS_TYPE_MISMATCH = " OR ".join(
    f"({member(name)} IS NOT NULL AND {integer_member(name)} IS NULL)"
    for name in _INTEGER_FIELDS
)
_FIELD_PROJECTIONS = ", ".join(
    f"if(status = 'ok', {(integer_member if name in _INTEGER_FIELDS else member)(name)}, NULL) AS {name}"
    for name in _MESSAGE_FIELDS
)

PARSED_LINES = f"""
    SELECT line_id, status, partition_date, {_FIELD_PROJECTIONS}
    FROM (
        SELECT *, CASE WHEN message IS NULL THEN 'malformed' WHEN {_HAS_TYPE_MISMATCH} THEN 'bad_type'
            WHEN {member("request_unixtime")} IS NULL THEN 'no_time' ELSE 'ok' END AS status
        FROM {MESSAGES})"""

MERGED_ARRIVAL_DAYS = f"""
    WITH inserted AS (
        SELECT partition_date, price_micros
        FROM ({PARSED_LINES}) JOIN exchange_lines USING (line_id)
        ANTI JOIN impressions USING (request_id)
        WHERE request_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_unixtime, line_id) = 1)
    SELECT partition_date, count(*) FILTER (NOT is_new) AS rows_before,
        count(*) FILTER (is_new) AS rows_inserted, count(*) AS rows_after,
        coalesce(sum(price_micros), 0)::BIGINT AS spend_after
    FROM (SELECT partition_date, price_micros, false AS is_new FROM impressions
        UNION ALL SELECT *, true FROM inserted)
    GROUP BY partition_date"""

STAGED_IMPRESSIONS = f"""
    SELECT ifa, exchange, adunit, activity, app_id, request_unixtime, day_start, publisher_type, os
    FROM {WEEK_IMPRESSIONS}"""
