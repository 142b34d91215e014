"""DuckDB reference queries for the metric plans."""

from adtally.plans.shared_sql import VALID_DEVICE, WEEK_IMPRESSIONS, nested_json_sql


def _first_value_sql(value_col: str, time_col: str, direction: str) -> str:
    return f"first({value_col} ORDER BY {time_col} {direction} NULLS LAST, {value_col} DESC NULLS LAST)"


_LAST_ACTIVITY = _first_value_sql("activity", "request_unixtime", "DESC")

CONFIGURED_METRICS = f"""
    SELECT * FROM (
        SELECT ifa, sum(price_micros)::BIGINT AS spend, max(request_unixtime) AS last_seen
        FROM {WEEK_IMPRESSIONS} GROUP BY ifa)
    JOIN {nested_json_sql(WEEK_IMPRESSIONS, "ifa", ["exchange", "adunit"], "count(*)", "count_per_exchange_adunit")}
        USING (ifa)
    JOIN {nested_json_sql(WEEK_IMPRESSIONS, "ifa", ["exchange"], _LAST_ACTIVITY, "last_activity_per_exchange")}
        USING (ifa)"""

PLAIN_DEVICE_METRICS = f"""
    SELECT ifa, count(*) AS impressions, count(price_micros) AS priced,
        sum(price_micros)::BIGINT AS spend, avg(price_micros) AS mean_price,
        max(price_micros) AS max_price, min(request_unixtime) AS first_seen,
        max(request_unixtime) AS last_seen, count(DISTINCT app_id) AS apps
    FROM {WEEK_IMPRESSIONS} GROUP BY ifa"""

METRICS_ACROSS_SOURCES = """
    SELECT devices.ifa, shown.impressions, last_response, profiles
    FROM (SELECT ifa FROM impressions UNION SELECT ifa FROM ad_responses
        UNION SELECT ifa FROM profile_links) devices
    LEFT JOIN (SELECT ifa, count(*) AS impressions FROM impressions GROUP BY ifa) shown
        ON shown.ifa IS NOT DISTINCT FROM devices.ifa
    LEFT JOIN (SELECT ifa, max(response_unixtime) AS last_response FROM ad_responses GROUP BY ifa) r
        ON r.ifa IS NOT DISTINCT FROM devices.ifa
    LEFT JOIN (SELECT ifa, count(DISTINCT profile_id) AS profiles FROM profile_links GROUP BY ifa) l
        ON l.ifa IS NOT DISTINCT FROM devices.ifa"""

NESTED_SPEND = "SELECT * FROM " + nested_json_sql(
    "impressions",
    "ifa",
    ["exchange", "app_id"],
    "sum(price_micros)::BIGINT",
    "spend_per_exchange_app",
)

NESTED_DISTINCT_SLOTS = "SELECT * FROM " + nested_json_sql(
    WEEK_IMPRESSIONS,
    "ifa",
    ["exchange", "day_start"],
    "count(DISTINCT (app_id, ad_placement)) FILTER (app_id NOTNULL AND ad_placement NOTNULL)",
    "slots_per_exchange_day",
)

NESTED_LAST_APP = "SELECT * FROM " + nested_json_sql(
    f"(SELECT * FROM impressions WHERE {VALID_DEVICE})",
    "ifa",
    ["exchange", "ad_placement"],
    _first_value_sql("app_id", "request_unixtime", "DESC"),
    "last_app",
)

NESTED_FIRST_DEVICE = "SELECT * FROM " + nested_json_sql(
    "profile_links",
    "profile_id",
    ["origin"],
    _first_value_sql("ifa", "seen_unixtime", "ASC"),
    "first_device",
)

NESTED_APP_STATS = "SELECT * FROM " + nested_json_sql(
    WEEK_IMPRESSIONS,
    "ifa",
    ["exchange", "app_id"],
    "{'first': min(request_unixtime), 'impressions': count(*), 'last': max(request_unixtime)}",
    "app_stats",
)
