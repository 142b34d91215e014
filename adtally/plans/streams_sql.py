"""DuckDB reference queries for the final results of the streaming plans."""

from adtally.plans.shared_sql import (
    HISTORY,
    MESSAGES,
    WEEK_IMPRESSIONS,
    counts,
    integer_member,
    member,
)

WINDOW_COUNTS = f"SELECT * FROM {counts(WEEK_IMPRESSIONS)}"

DEVICE_LIFETIMES = f"""
    WITH gaps AS (
        SELECT *, request_unixtime - lag(request_unixtime)
            OVER (PARTITION BY ifa ORDER BY request_unixtime) AS gap
        FROM {HISTORY}
    ), numbered AS (
        SELECT *, count(*) FILTER (gap > 605820)
            OVER (PARTITION BY ifa ORDER BY request_unixtime) AS lifetime
        FROM gaps)
    SELECT ifa, min(request_unixtime) AS first_seen, max(request_unixtime) AS last_seen,
        max(request_unixtime) + 605820 AS expires_unixtime, count(*) AS impressions
    FROM numbered GROUP BY ifa, lifetime"""

SLIDING_EXCHANGE_COUNTS = f"""
    SELECT run_unixtime, exchange, count(*) AS impressions,
        coalesce(sum(price_micros), 0)::BIGINT AS spend
    FROM generate_series(1734825900, 1736293800, 900) runs(run_unixtime)
    JOIN {HISTORY} ON request_unixtime BETWEEN run_unixtime - 604800 AND run_unixtime
    GROUP BY ALL"""

CLOSED_DAY_COUNTS = f"""
    WITH kept AS (
        SELECT *, (epoch(try_cast(partition_date AS DATE)) - day_start) / 86400 AS days_late
        FROM {HISTORY}
        WHERE regexp_full_match(partition_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            AND days_late >= 0)
    SELECT ifa, exchange, day_start, count(*) AS impressions FROM kept
    WHERE days_late <= 2 AND day_start + 3 * 86400 <= (SELECT max(request_unixtime) FROM kept)
    GROUP BY ALL"""

UNIQUE_LINES = f"""
    SELECT DISTINCT * FROM (
        SELECT {integer_member("request_id")} AS request_id,
            {integer_member("request_unixtime")} AS request_unixtime, {member("ifa")} AS ifa,
            {member("exchange")} AS exchange, {member("app_id")} AS app_id
        FROM {MESSAGES})
    WHERE request_id IS NOT NULL AND request_unixtime IS NOT NULL"""

CLICK_MATCHES = f"""
    SELECT DISTINCT response_id, request_id, shown.ifa, exchange,
        response_unixtime - request_unixtime AS delay_seconds
    FROM {HISTORY} shown JOIN ad_responses USING (request_id)
    WHERE kind = 'click' AND response_unixtime - request_unixtime BETWEEN 0 AND 3600"""
