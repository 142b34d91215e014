"""DuckDB reference queries for the publishing plans."""

from adtally.plans.shared_sql import (
    CANONICAL_DEVICE,
    COUNT_KEYS,
    DOCUMENTS,
    HISTORY,
    RUN_UNIXTIME,
    WEEK_IMPRESSIONS,
    counts,
    in_window,
    week_impressions_sql,
)
from adtally.schedule import RunInstant

_PARTITION_COLUMNS = (
    "'2025' AS year, '01' AS month, '05' AS day, '07' AS hour, '50' AS minute"
)


def _counts_with_ttl_sql(relation: str) -> str:
    return f"""SELECT *, 605820 - ({RUN_UNIXTIME} - max(max_request_unixtime) OVER (PARTITION BY ifa)) AS ttl
        FROM {counts(relation)}"""


def _two_daily_runs_sql(first_condition: str, second_condition: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT 'year=2025/month=01/day={day}/hour=07/minute=50' AS run_partition, ifa,
            count(*) AS impressions, 605820 - ({run} - max(request_unixtime)) AS ttl
        FROM {week_impressions_sql(run, condition)} GROUP BY ifa"""
        for day, run, condition in [
            ("04", RUN_UNIXTIME - 86400, first_condition),
            ("05", RUN_UNIXTIME, second_condition),
        ]
    )


WINDOW_COUNTS_WITH_TTL = _counts_with_ttl_sql(WEEK_IMPRESSIONS)

PUBLISHED_COUNTS = f"SELECT *, {_PARTITION_COLUMNS} FROM ({WINDOW_COUNTS_WITH_TTL})"

PUBLISHED_DOCUMENTS = f"SELECT *, {_PARTITION_COLUMNS} FROM ({DOCUMENTS})"

DOCUMENTS_WITH_TOTALS = f"""
    SELECT * FROM ({DOCUMENTS}) JOIN (
        SELECT ifa, count(*) AS count_rows, sum(impressions)::BIGINT AS impressions
        FROM {counts(WEEK_IMPRESSIONS)} GROUP BY ifa) USING (ifa)"""

COUNTS_OF_RECENT_ARRIVALS = _counts_with_ttl_sql(
    week_impressions_sql(
        RUN_UNIXTIME, "partition_date BETWEEN '2024-12-28' AND '2025-01-06'"
    )
)

TOTALS_AFTER_RERUN = _two_daily_runs_sql("partition_date <= '2025-01-04'", "true")

_NOT_ERASED = f"""{CANONICAL_DEVICE} NOT IN
    (SELECT {CANONICAL_DEVICE} FROM opt_outs WHERE ifa IS NOT NULL)"""

TOTALS_AFTER_ERASURE = _two_daily_runs_sql(_NOT_ERASED, _NOT_ERASED)

BACKFILL_REPORT = f"""
    WITH parsed AS (
        SELECT *, try_strptime(execution_datetime, '%Y-%m-%dT%H:%M:%S') AS moment FROM run_requests
    ), valid AS (
        SELECT run_id, epoch(moment)::BIGINT AS instant,
            strftime(moment, 'year=%Y/month=%m/day=%d/hour=%H/minute=%M') AS run_partition,
            run_id = max(run_id) OVER (PARTITION BY date_trunc('minute', moment)) AS wins
        FROM parsed WHERE strftime(moment, '%Y-%m-%dT%H:%M:%S') = execution_datetime
    ), sizes AS (
        SELECT run_id, count(DISTINCT ifa) AS devices, count(ifa) AS impressions
        FROM valid LEFT JOIN {HISTORY} ON {in_window("instant")} WHERE wins GROUP BY run_id
    )
    SELECT run_id,
        CASE WHEN wins THEN 'published' WHEN NOT wins THEN 'replaced' ELSE 'rejected' END AS status,
        run_partition, devices, impressions
    FROM run_requests LEFT JOIN valid USING (run_id) LEFT JOIN sizes USING (run_id)"""

RECONCILED_OUTPUTS = f"""
    SELECT ifa, count(*) AS flat_rows, sum(impressions)::BIGINT AS flat_impressions,
        count(app_id) AS document_leaves,
        sum(if(app_id IS NULL, 0, impressions))::BIGINT AS document_impressions,
        sum(if(app_id IS NULL, impressions, 0))::BIGINT AS lost_impressions
    FROM {counts(WEEK_IMPRESSIONS)} GROUP BY ifa"""

CHANGED_DEVICES = f"""
    SELECT ifa,
        CASE WHEN sum(was) = 0 THEN 'insert' WHEN sum(now) = 0 THEN 'delete' ELSE 'update' END
            AS change,
        sum(was)::BIGINT AS impressions_before, sum(now)::BIGINT AS impressions_after,
        count(*) FILTER (was <> now) AS changed_groups
    FROM (
        SELECT ifa, count(*) FILTER ({in_window(RUN_UNIXTIME - 900)}) AS was,
            count(*) FILTER ({in_window()}) AS now
        FROM {HISTORY} GROUP BY {COUNT_KEYS})
    GROUP BY ifa HAVING changed_groups > 0"""

_RETENTION_ACTIONS = {
    "2024-12-31T23:35:00": "removed",
    "2024-12-31T23:50:00": "daily",
    "2025-01-04T07:35:00": "removed",
    "2025-01-04T07:50:00": "recent",
    "2025-01-05T07:50:00": "recent",
}

RETAINED_RUNS = " UNION ALL ".join(
    f"""SELECT '{run.partition}' AS run_partition, '{action}' AS action,
        count(*) AS impressions_before,
        count(*) FILTER ('{action}' <> 'removed') AS impressions_after,
        count(DISTINCT ifa) FILTER ('{action}' <> 'removed') AS devices_after
    FROM {week_impressions_sql(run.unixtime)}"""
    for run, action in zip(
        map(RunInstant.parse, _RETENTION_ACTIONS), _RETENTION_ACTIONS.values()
    )
)
