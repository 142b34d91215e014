"""DuckDB reference queries for the data quality plans."""

from adtally.plans.shared_sql import (
    ALLOWED_EXCHANGE,
    CANONICAL_DEVICE,
    DAY_START,
    HISTORY,
    IN_APP,
    RUN_UNIXTIME,
    VALID_DEVICE,
    WEEK_IMPRESSIONS,
    in_window,
)

FILTER_FUNNEL = f"""
    SELECT partition_date, exchange,
        CASE WHEN ({in_window()}) IS NOT TRUE THEN 'time' WHEN NOT {IN_APP} THEN 'publisher'
            WHEN ({VALID_DEVICE}) IS NOT TRUE THEN 'device'
            WHEN ({ALLOWED_EXCHANGE}) IS NOT TRUE THEN 'exchange' ELSE 'kept' END AS outcome,
        count(*) AS impressions, count(DISTINCT ifa) AS devices
    FROM impressions GROUP BY ALL"""

EXCHANGE_RULE_OUTCOMES = f"""
    SELECT exchange, {DAY_START} AS day_start, count(*) FILTER (ruling) AS allowed,
        count(*) FILTER (ruling IS NOT TRUE) AS blocked,
        count(DISTINCT ifa) FILTER (ruling) AS allowed_devices
    FROM (
        SELECT *, (
            SELECT enabled FROM exchange_rules rules
            WHERE rules.exchange = shown.exchange AND valid_from_unixtime <= request_unixtime
                AND enabled IS NOT NULL
            ORDER BY valid_from_unixtime DESC, rule_id DESC LIMIT 1) AS ruling
        FROM impressions shown WHERE {in_window()} AND {IN_APP} AND {VALID_DEVICE})
    GROUP BY ALL"""

DEVICE_ID_VARIANTS = f"""
    SELECT device, count(*) AS impressions, count(*) FILTER (length(ifa) <> 32) AS recovered,
        count(DISTINCT ifa) AS spellings
    FROM (SELECT *, {CANONICAL_DEVICE} AS device FROM impressions)
    WHERE {in_window()} AND {IN_APP} AND {ALLOWED_EXCHANGE}
        AND regexp_full_match(device, '[0-9a-f]{{32}}') AND device <> repeat('0', 32)
    GROUP BY device"""

DELIVERIES_AND_IMPRESSIONS = f"""
    SELECT ifa, exchange, {DAY_START} AS day_start, count(*) AS deliveries,
        count(DISTINCT (ad_placement, ad_format_type, app_id, activity, traffic_type,
            request_unixtime, publisher_type, os, request_id, price_micros)) AS impressions
    FROM impressions WHERE {in_window()} AND {IN_APP} AND {VALID_DEVICE} AND {ALLOWED_EXCHANGE}
    GROUP BY ALL"""

ARRIVAL_DELAYS = """
    WITH delays AS (
        SELECT exchange, CASE WHEN regexp_full_match(partition_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(partition_date AS DATE) - DATE '1970-01-01'
                - floor(request_unixtime / 86400) END AS delay
        FROM impressions
    ), histogram AS (
        SELECT exchange,
            CASE WHEN delay < 0 THEN -1 WHEN delay > 7 THEN 8 ELSE delay END::INT AS days_late,
            count(*) AS impressions
        FROM delays GROUP BY ALL)
    SELECT *, (
        SELECT sum(if(other.days_late <= this.days_late, other.impressions, NULL))
            / sum(other.impressions)
        FROM histogram other
        WHERE other.exchange IS NOT DISTINCT FROM this.exchange AND other.days_late >= 0
    ) AS arrived_share
    FROM histogram this"""

SUSPICIOUS_DEVICES = f"""
    SELECT ifa, count(*) AS impressions, count(DISTINCT app_id) AS apps,
        max(in_minute) AS peak_minute, count(*) / max(in_all) AS traffic_share
    FROM (
        SELECT *, count(*) OVER (PARTITION BY ifa, request_unixtime // 60) AS in_minute,
            count(*) OVER () AS in_all
        FROM {WEEK_IMPRESSIONS})
    GROUP BY ifa HAVING apps >= 20 OR peak_minute >= 12 OR traffic_share >= 0.05"""

WEEKLY_DRIFT = " UNION ALL ".join(
    f"""
    SELECT '{dimension}' AS dimension, sum(abs(share_now - share_was)) / 2 AS distance,
        count(*) FILTER (was = 0) AS new_values, count(*) FILTER (now = 0) AS lost_values
    FROM (
        SELECT *, now / nullif(sum(now) OVER (), 0) AS share_now,
            was / nullif(sum(was) OVER (), 0) AS share_was
        FROM (
            SELECT count(*) FILTER ({in_window()}) AS now, count(*) - now AS was
            FROM {HISTORY} WHERE request_unixtime BETWEEN {RUN_UNIXTIME} - 1209600 AND {RUN_UNIXTIME}
            GROUP BY {dimension}))"""
    for dimension in ("exchange", "adunit", "activity", "app_id")
)

SERVED_STALENESS = f"""
    WITH requests AS (
        SELECT ifa, exchange, day_start, request_unixtime,
            300 + 900 * floor((request_unixtime - 420) / 900)::BIGINT AS run,
            count(*) OVER (PARTITION BY ifa ORDER BY request_unixtime
                RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING) AS actual
        FROM {HISTORY}
    ), loaded AS (
        SELECT runs.ifa, runs.run, count(request_unixtime) AS served
        FROM (SELECT DISTINCT ifa, run FROM requests) runs
        LEFT JOIN requests ON requests.ifa = runs.ifa AND {in_window("runs.run")}
        GROUP BY ALL)
    SELECT day_start, exchange, count(*) AS impressions,
        count(*) FILTER (served <> actual) AS stale,
        count(*) FILTER (served = 0 AND actual > 0) AS unknown_device,
        sum(abs(served - actual))::BIGINT AS total_error
    FROM requests JOIN loaded USING (ifa, run) GROUP BY ALL"""
