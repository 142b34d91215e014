"""DuckDB reference query for lookalike scoring, the only learning plan with an exact result."""

from adtally.plans.shared_sql import RUN_UNIXTIME, WEEK_IMPRESSIONS

_PROPAGATION_CTES = "".join(f""", apps_{step} AS MATERIALIZED (
        SELECT app_id, sum(score * to_app) AS score
        FROM edges JOIN devices_{step} USING (ifa) GROUP BY app_id
    ), devices_{step + 1} AS MATERIALIZED (
        SELECT ifa, is_installer,
            0.15 * max(base.score) + 0.85 * sum(app.score * to_device) AS score
        FROM edges JOIN apps_{step} app USING (app_id) JOIN devices_0 base USING (ifa) GROUP BY ALL
    )""" for step in range(10))

LOOKALIKE_SCORES = f"""
    WITH edges AS MATERIALIZED (
        SELECT ifa, app_id, count(*) / sum(count(*)) OVER (PARTITION BY ifa) AS to_app,
            count(*) / sum(count(*)) OVER (PARTITION BY app_id) AS to_device
        FROM {WEEK_IMPRESSIONS} WHERE app_id IS NOT NULL GROUP BY ifa, app_id
    ), devices_0 AS MATERIALIZED (
        SELECT *, if(is_installer, 1 / count(*) FILTER (is_installer) OVER (), 0) AS score
        FROM (
            SELECT DISTINCT ifa, EXISTS (
                SELECT 1 FROM ad_responses response WHERE response.ifa = edges.ifa
                    AND kind = 'install' AND response_unixtime BETWEEN {RUN_UNIXTIME} - 604800 AND {RUN_UNIXTIME}
            ) AS is_installer FROM edges)
    ){_PROPAGATION_CTES}
    SELECT * FROM devices_10"""
