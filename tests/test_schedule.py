"""Run instants, partitions and calendar arithmetic."""

import pytest
from pyspark.sql.functions import col

from adtally.functions.times import day_number, day_start, period_number, utc_date
from adtally.schedule import RunInstant, Schedule
from tests.support import RUN, make_df, collect_sorted


def test_run_instant_derives_window_and_partition():
    assert (RUN.window_start, RUN.unixtime) == (1735458600, 1736063400)
    assert RUN.partition == "year=2025/month=01/day=05/hour=07/minute=50"
    assert RunInstant.from_partition(RUN.shifted(59).partition) == RUN
    assert RunInstant.parse(str(RUN)) == RUN


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "2025-01-05",
        "2025-01-05 07:50:00",
        "2025-01-05T07:50:00Z",
        "2025-01-05T07:50:00\n",
        "2025-1-5T7:50:00",
        "2025-02-30T07:50:00",
        "2025-01-04T24:00:00",
        "２０２５-01-05T07:50:00",
    ],
)
def test_parse_rejects_invalid_formats_and_timestamps(text):
    with pytest.raises(ValueError, match="run instant"):
        RunInstant.parse(text)


@pytest.mark.parametrize(
    ("path", "complaint"),
    [
        ("year=2025/month=01/day=05/hour=08", "minute"),
        ("month=01/year=2025/day=05/hour=08/minute=00", "not laid out"),
        ("year=2025/month=13/day=05/hour=08/minute=00", "not a real time"),
    ],
)
def test_from_partition_rejects_invalid_paths(path, complaint):
    with pytest.raises(ValueError, match=complaint):
        RunInstant.from_partition(path)


def test_period_number_is_exact_across_bigint_range(spark):
    times = [-(2**63), -86401, -1, 0, 86399, 86400, 2**63 - 1]
    periods_df = make_df(spark, "t bigint", zip(times)).select(
        "t", period_number("t", 86400)
    )
    assert collect_sorted(periods_df) == [(time, time // 86400) for time in times]


def test_day_boundaries_use_utc(spark):
    days_df = make_df(spark, "t bigint", [(-1,), (1736035200,)]).select(
        day_start("t"), utc_date("t")
    )
    assert collect_sorted(days_df) == [
        (-86400, "1969-12-31"),
        (1736035200, "2025-01-05"),
    ]


def test_day_number_is_null_for_invalid_or_malformed_dates(spark):
    date_strings = [
        "1970-01-02",
        "1970-1-2",
        "1970-02-30",
        "1970-01-02 ",
        "1970-01-02T00",
        "",
        None,
    ]
    day_numbers = (
        make_df(spark, "d string", zip(date_strings)).select(day_number("d")).collect()
    )
    assert [number for (number,) in day_numbers] == [1] + [None] * 6


def test_schedule_returns_latest_and_next_runs(spark):
    time_col, schedule = col("t"), Schedule()
    runs_df = make_df(spark, "t bigint", zip([-601, 299, 300, 301])).select(
        "t", schedule.latest_run(time_col), schedule.next_run(time_col)
    )
    assert collect_sorted(runs_df) == [
        (-601, -1500, -600),
        (299, -600, 300),
        (300, 300, 300),
        (301, 300, 1200),
    ]
