"""DuckDB reference queries for the audience plans that have exact results."""

from adtally.plans.shared_sql import HISTORY, WEEK_IMPRESSIONS

REACH_AND_FREQUENCY = f"""
    SELECT exchange, adunit, day_start, count(*) AS impressions, count(DISTINCT ifa) AS devices,
        count(*) / count(DISTINCT ifa) AS frequency
    FROM {WEEK_IMPRESSIONS} GROUP BY CUBE (exchange, adunit, day_start) HAVING count(*) > 0"""

EXCHANGE_OVERLAP = f"""
    WITH audiences AS (SELECT exchange, list(DISTINCT ifa) AS devices FROM {WEEK_IMPRESSIONS} GROUP BY exchange)
    SELECT a.exchange AS exchange_a, b.exchange AS exchange_b, len(a.devices) AS devices_a,
        len(b.devices) AS devices_b, len(list_intersect(a.devices, b.devices)) AS shared_devices,
        shared_devices / (devices_a + devices_b - shared_devices) AS jaccard
    FROM audiences a JOIN audiences b ON a.exchange < b.exchange"""

SPEND_OVER_CAP = f"""
    SELECT exchange, day_start, count(*) AS impressions, count(*) FILTER (place > 10) AS over_cap,
        count(DISTINCT ifa) FILTER (place > 10) AS over_cap_devices,
        coalesce(sum(price_micros) FILTER (place > 10), 0)::BIGINT AS over_cap_spend
    FROM (
        SELECT *, row_number() OVER (PARTITION BY ifa, day_start
            ORDER BY request_unixtime, exchange, coalesce(price_micros, 0)) AS place
        FROM {WEEK_IMPRESSIONS})
    GROUP BY ALL"""

AD_FATIGUE = f"""
    WITH judged AS (
        SELECT adunit,
            count(*) OVER (PARTITION BY ifa ORDER BY request_unixtime
                RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING) AS frequency,
            EXISTS (
                SELECT 1 FROM ad_responses click
                WHERE kind = 'click' AND click.request_id = shown.request_id
                    AND response_unixtime - request_unixtime BETWEEN 0 AND 3600) AS is_clicked
        FROM {HISTORY} shown)
    SELECT adunit, if(frequency = 0, 0, pow(2, floor(log2(frequency))))::BIGINT AS bucket,
        count(*) AS impressions, count(*) FILTER (is_clicked) AS clicked,
        avg(is_clicked::INT) AS click_rate
    FROM judged GROUP BY ALL"""

ATTRIBUTED_INSTALLS = f"""
    SELECT response_id, count(request_unixtime) OVER (PARTITION BY response_id) AS touches,
        exchange, app_id, response_unixtime - request_unixtime AS lag_seconds
    FROM (SELECT DISTINCT * FROM ad_responses WHERE kind = 'install') response
    LEFT JOIN {HISTORY} shown ON shown.ifa = response.ifa
        AND response_unixtime - request_unixtime BETWEEN 0 AND 604800
    QUALIFY row_number() OVER (PARTITION BY response_id
        ORDER BY request_unixtime DESC, exchange DESC, app_id DESC NULLS LAST) = 1"""
