"""DuckDB reference queries for the store plans."""

from adtally.plans.shared_sql import (
    DOCUMENTS,
    IMP_DATA,
    LEVELS,
    RUN_UNIXTIME,
    VALID_DEVICE,
    WEEK_IMPRESSIONS,
    counts,
    nested_json_sql,
)

_LOAD_UNIXTIME = 1736294400
_LIVE_RECORDS = f"(SELECT * FROM store_records WHERE coalesce(expires_unixtime > {RUN_UNIXTIME}, true))"


def _ttl_sql(
    keys: str, window_spec: str, interval: int, max_ttl: int, inactive_ttl: str
) -> str:
    traffic = f"(SELECT * FROM impressions WHERE {VALID_DEVICE})"
    return f"""
        SELECT * EXCLUDE (seen, remaining),
            CASE WHEN seen < {_LOAD_UNIXTIME} - {interval} THEN {inactive_ttl} ELSE remaining END AS ttl
        FROM (
            SELECT *, max(max_request_unixtime) OVER ({window_spec}) AS seen,
                {max_ttl} - ({_LOAD_UNIXTIME} - seen) AS remaining
            FROM {counts(traffic, keys)})
        WHERE seen <= {_LOAD_UNIXTIME} AND remaining > 0"""


TTLS_KEEPING_EXPIRY = _ttl_sql("ifa, exchange", "PARTITION BY ifa", 86400, 605820, "-2")

FULL_WINDOW_TTLS = _ttl_sql(
    "ifa, app_id", "PARTITION BY ifa", 86400, 605820, "remaining"
)

RUNNING_TTLS = _ttl_sql(
    "ifa, exchange, partition_date",
    "PARTITION BY ifa ORDER BY partition_date",
    86400,
    605820,
    "-2",
)

TTLS_PER_EXCHANGE = _ttl_sql(
    "ifa, exchange, app_id", "PARTITION BY ifa, exchange", 28800, 633720, "-2"
)

DOCUMENT_SIZES = f"SELECT ifa, strlen(imp_data) AS document_bytes FROM ({DOCUMENTS})"

CAPPED_DOCUMENTS = f"""
    WITH leaves AS (
        SELECT *, row_number() OVER (PARTITION BY ifa ORDER BY
            day_start DESC, impressions DESC, exchange, adunit, activity, app_id) > 50 AS cut
        FROM {counts(WEEK_IMPRESSIONS)} WHERE app_id IS NOT NULL
    ), kept AS (SELECT * FROM leaves WHERE NOT cut)
    SELECT ifa, {IMP_DATA} AS imp_data, dropped_leaves, dropped_impressions
    FROM {nested_json_sql("kept", "ifa", LEVELS, "max(impressions)", "body")}
    JOIN (
        SELECT ifa, count(*) FILTER (cut) AS dropped_leaves,
            sum(if(cut, impressions, 0))::BIGINT AS dropped_impressions
        FROM leaves GROUP BY ifa) USING (ifa)"""

UNESCAPED_DOCUMENTS = """
    SELECT ifa, plain AS imp_data, plain IS DISTINCT FROM stored AS changed
    FROM (
        SELECT ifa, imp_data AS stored,
            replace(replace(replace(imp_data, '\\', ''), '"{', '{'), '}"', '}') AS plain
        FROM store_records)"""

STORE_AFTER_RUN = f"""
    WITH written AS (
        SELECT ifa, {RUN_UNIXTIME}::BIGINT AS written_unixtime,
            CASE WHEN held.ifa IS NOT NULL AND ttl < 605820 - 900 THEN held.expires_unixtime
                ELSE {RUN_UNIXTIME} + ttl END AS expires_unixtime,
            document.imp_data
        FROM ({DOCUMENTS}) document LEFT JOIN {_LIVE_RECORDS} held USING (ifa)
        WHERE coalesce(held.written_unixtime <= {RUN_UNIXTIME}, true))
    SELECT * FROM written UNION ALL SELECT * FROM {_LIVE_RECORDS} ANTI JOIN written USING (ifa)"""

EXPIRY_FORECAST = f"""
    WITH hourly AS (
        SELECT ceil((expires_unixtime - {RUN_UNIXTIME}) / 3600)::BIGINT AS hours_ahead,
            count(*) AS expiring_records,
            coalesce(sum(strlen(imp_data)), 0)::BIGINT AS expiring_bytes
        FROM {_LIVE_RECORDS} GROUP BY 1)
    SELECT this.*, coalesce(sum(later.expiring_records), 0)::BIGINT AS remaining_records,
        coalesce(sum(later.expiring_bytes), 0)::BIGINT AS remaining_bytes
    FROM hourly this LEFT JOIN hourly later ON coalesce(later.hours_ahead > this.hours_ahead, true)
    WHERE this.hours_ahead IS NOT NULL GROUP BY ALL"""
