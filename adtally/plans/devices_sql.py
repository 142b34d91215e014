"""DuckDB reference queries for the device plans."""

from adtally.plans.shared_sql import (
    HISTORY,
    RUN_UNIXTIME,
    VALID_DEVICE,
    WEEK_IMPRESSIONS,
    nested_json_sql,
)

LOOKBACK_COUNTS = f"""
    SELECT ifa, exchange,
        count(*) FILTER (request_unixtime >= {RUN_UNIXTIME} - 900) AS count_15m,
        count(*) FILTER (request_unixtime >= {RUN_UNIXTIME} - 3600) AS count_1h,
        count(*) FILTER (request_unixtime >= {RUN_UNIXTIME} - 86400) AS count_1d,
        count(*) AS count_7d, {RUN_UNIXTIME} - max(request_unixtime) AS seconds_since_last
    FROM {WEEK_IMPRESSIONS} GROUP BY ALL"""

ROLLING_DAILY_COUNTS = f"""
    SELECT ifa, day_start + age * 86400 AS day_start, count(*) FILTER (age = 0) AS count_1d,
        count(*) AS count_7d, count(DISTINCT age) AS active_days_7d,
        count(DISTINCT app_id) AS apps_7d
    FROM (SELECT *, unnest(range(7)) AS age FROM {HISTORY}) GROUP BY 1, 2"""

PRIOR_EXPOSURE = f"""
    SELECT ifa, request_id, request_unixtime,
        count(*) OVER (device RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING) AS prior_1h,
        count(*) OVER (device RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING) AS prior_1d,
        count(*) OVER (device RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING) AS prior_7d,
        request_unixtime - max(request_unixtime)
            OVER (device RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS seconds_since_previous
    FROM {HISTORY} WINDOW device AS (PARTITION BY ifa ORDER BY request_unixtime)"""

DECAYED_COUNTS = f"""
    SELECT *, exposure / sum(exposure) OVER (PARTITION BY ifa) AS exposure_share
    FROM (
        SELECT ifa, adunit, count(*) AS impressions,
            sum(pow(0.5, ({RUN_UNIXTIME} - request_unixtime) / 86400)) AS exposure
        FROM {WEEK_IMPRESSIONS} GROUP BY ALL)"""

SESSIONS = f"""
    WITH gaps AS (
        SELECT *, request_unixtime - lag(request_unixtime)
            OVER (PARTITION BY ifa ORDER BY request_unixtime) AS gap
        FROM {WEEK_IMPRESSIONS}
    ), numbered AS (
        SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800)
            OVER (PARTITION BY ifa ORDER BY request_unixtime) AS session_number
        FROM gaps)
    SELECT ifa, min(request_unixtime) AS session_start, max(request_unixtime) AS session_end,
        session_number, count(*) AS impressions, count(DISTINCT app_id) AS apps
    FROM numbered GROUP BY ALL"""

TOP_APPS = f"""
    SELECT ifa,
        row_number() OVER (PARTITION BY ifa ORDER BY impressions DESC, last_seen DESC, app_id)::INT
            AS app_rank,
        app_id, impressions, last_seen,
        impressions / sum(impressions) OVER (PARTITION BY ifa) AS share
    FROM (
        SELECT ifa, app_id, count(*) AS impressions, max(request_unixtime) AS last_seen
        FROM {WEEK_IMPRESSIONS} WHERE app_id IS NOT NULL GROUP BY ALL)
    QUALIFY app_rank <= 3"""

LATEST_DEVICES = """
    SELECT DISTINCT ON (profile_id) profile_id, ifa, seen_unixtime FROM profile_links
    ORDER BY seen_unixtime DESC NULLS LAST, ifa DESC NULLS LAST"""


def _owner_features_sql(owners_sql: str, owner_col: str) -> str:
    daily_counts_sql = nested_json_sql(
        "owned",
        owner_col,
        ["exchange", "day_start"],
        "count(*)",
        "count_per_exchange_day",
    )
    return f"""
        WITH owned AS (SELECT * FROM {WEEK_IMPRESSIONS} JOIN ({owners_sql}) USING (ifa))
        SELECT {owner_col}, count(DISTINCT ifa) AS devices, count(*) AS impressions,
            count_per_exchange_day, 605820 - ({RUN_UNIXTIME} - max(request_unixtime)) AS ttl
        FROM owned JOIN {daily_counts_sql} USING ({owner_col}) GROUP BY ALL"""


PROFILE_FEATURES = _owner_features_sql(
    f"""SELECT DISTINCT ON (ifa) ifa, profile_id FROM profile_links
    WHERE profile_id IS NOT NULL AND seen_unixtime <= {RUN_UNIXTIME}
    ORDER BY seen_unixtime DESC, profile_id DESC""",
    "profile_id",
)


def _device_clusters_sql(condition: str) -> str:
    return f"""
        WITH RECURSIVE links AS (
            SELECT DISTINCT profile_id, ifa FROM profile_links
            WHERE profile_id IS NOT NULL AND {VALID_DEVICE} AND {condition}
        ), ties AS (
            SELECT DISTINCT profile_id AS high, min(profile_id) OVER (PARTITION BY ifa) AS low
            FROM links
        ), reachable(root, profile_id) AS (
            SELECT high, high FROM ties GROUP BY high HAVING min(low) = high
            UNION SELECT root, low FROM reachable
            JOIN (SELECT high, low FROM ties UNION SELECT low, high FROM ties) ON high = profile_id
        ), members AS (
            SELECT * FROM links
            JOIN (SELECT profile_id, min(root) AS cluster_id FROM reachable GROUP BY profile_id)
                USING (profile_id))
        SELECT DISTINCT ifa, sizes.* FROM members JOIN (
            SELECT cluster_id, count(DISTINCT ifa) AS cluster_devices,
                count(DISTINCT profile_id) AS cluster_profiles
            FROM members GROUP BY cluster_id) sizes USING (cluster_id)"""


DEVICE_CLUSTERS = _device_clusters_sql("true")

CLUSTER_FEATURES = _owner_features_sql(
    _device_clusters_sql(f"seen_unixtime <= {RUN_UNIXTIME}"), "cluster_id"
)
