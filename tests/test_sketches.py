"""Compare sketch estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from adtally.features.eligibility import get_exposures
from adtally.plans import audience
from adtally.plans.shared_sql import HISTORY, WEEK_IMPRESSIONS
from adtally.reports import sketches
from adtally.schedule import DAY
from tests.support import (
    device,
    make_df,
    make_impression,
    collect_sorted,
    connect_duckdb,
)


@pytest.fixture(params=["awkward_tables", "large_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(tables, sql):
    with connect_duckdb(tables) as connection:
        return connection.sql(sql).fetchall()


def test_rolling_reach_is_within_five_percent(spark, tables):
    sql = f"""
        SELECT app_id, day_start + age * 86400, count(DISTINCT ifa) FILTER (age = 0) AS on_the_day,
            count(DISTINCT ifa)
        FROM (SELECT *, unnest(range(7)) AS age FROM {HISTORY} WHERE app_id IS NOT NULL)
        GROUP BY 1, 2 HAVING on_the_day > 0"""
    expected = {row[:2]: row for row in query_exact_rows(tables, sql)}
    estimates = audience.approx_rolling_reach(spark, tables).collect()
    assert sorted(row[:2] for row in estimates) == sorted(expected)
    for col_index in (2, 3):
        pairs = [(row[col_index], expected[row[:2]][col_index]) for row in estimates]
        errors = sorted(
            abs(estimate - exact) / max(0.05 * exact, 2) for estimate, exact in pairs
        )
        assert errors[len(errors) * 99 // 100] <= 1 and errors[-1] <= 3


def test_reach_sketches_merge_across_loads(spark):
    def build_sketches(*device_days):
        rows = [
            make_impression(ifa=device(device_id), request_unixtime=day * DAY)
            for device_id, day in device_days
        ]
        return sketches.daily_reach_sketches(
            get_exposures(make_df(spark, "impressions", rows))
        )

    combined_df = build_sketches((1, 0), (2, 0), (1, 6)).union(
        build_sketches((2, 0), (3, 0), (4, 7))
    )
    reach = collect_sorted(sketches.rolling_reach(combined_df).drop("app_id"))
    assert reach == [(0, 3, 3), (6 * DAY, 1, 3), (7 * DAY, 1, 2)]


def test_percentile_rank_error_is_within_tolerance(spark, tables):
    sql = f"""
        SELECT exchange, adunit, list(seen ORDER BY seen)
        FROM (SELECT exchange, adunit, ifa, count(*) AS seen FROM {WEEK_IMPRESSIONS} GROUP BY ALL)
        GROUP BY ALL"""
    expected = {
        (exchange, adunit): counts
        for exchange, adunit, counts in query_exact_rows(tables, sql)
    }
    estimates = audience.approx_frequency_quantiles(spark, tables).collect()
    assert len(estimates) == 3 * len(expected)
    for exchange, adunit, percentile, num_devices, frequency in estimates:
        counts = expected[exchange, adunit]
        assert num_devices == len(counts) and frequency in counts
        assert (
            bisect_left(counts, frequency) <= (percentile / 100 + 0.002) * num_devices
        )
        assert (
            bisect_right(counts, frequency) >= (percentile / 100 - 0.002) * num_devices
        )


def test_finds_all_heavy_hitters_and_excludes_infrequent_keys(spark, tables):
    sql = f"""SELECT 'ifa', ifa, count(*) FROM {WEEK_IMPRESSIONS} GROUP BY ALL
        UNION ALL SELECT 'app_id', app_id, count(*) FROM {WEEK_IMPRESSIONS} WHERE app_id NOTNULL GROUP BY ALL"""
    expected = {
        (dimension, value): count
        for dimension, value, count in query_exact_rows(tables, sql)
    }
    total = sum(
        count for (dimension, _), count in expected.items() if dimension == "ifa"
    )
    estimates = audience.approx_heavy_keys(spark, tables).collect()
    assert {row[:2] for row in estimates} >= {
        key for key, n in expected.items() if n >= 0.01 * total
    }
    for dimension, value, estimate, reported_total in estimates:
        assert reported_total == total and expected[dimension, value] >= 0.005 * total
        assert abs(estimate - expected[dimension, value]) <= 0.0025 * total


def test_finds_similar_apps(spark, tables):
    sql = f"""
        WITH audiences AS (
            SELECT *, count(*) OVER (PARTITION BY app_id) AS size
            FROM (SELECT DISTINCT app_id, ifa FROM {WEEK_IMPRESSIONS}) QUALIFY size >= 3)
        SELECT a.app_id, b.app_id, count(*) / (a.size + b.size - count(*))
        FROM audiences a JOIN audiences b ON a.ifa = b.ifa AND a.app_id < b.app_id
        GROUP BY a.app_id, b.app_id, a.size, b.size"""
    expected = {
        (a, b): similarity for a, b, similarity in query_exact_rows(tables, sql)
    }
    estimates = {
        (a, b): s for a, b, s in audience.approx_similar_apps(spark, tables).collect()
    }
    similar_pairs = {
        pair for pair, similarity in expected.items() if similarity >= 0.15
    }
    assert similar_pairs and len(similar_pairs & estimates.keys()) >= 0.98 * len(
        similar_pairs
    )
    assert all(
        expected[pair] >= 0.05 and abs(s - expected[pair]) <= 0.1
        for pair, s in estimates.items()
    )


@pytest.mark.parametrize(
    "report",
    [sketches.heavy_keys, sketches.frequency_percentiles, sketches.similar_apps],
)
def test_empty_input_returns_no_rows(spark, report):
    assert report(get_exposures(make_df(spark, "impressions", []))).collect() == []
