"""Tests for metrics defined in code or in a config table."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, max_by, median, min_by

from adtally.features.configured import (
    compute_configured_metrics,
    read_definitions,
    get_invalid_definitions,
)
from adtally.operators.metrics import (
    COLUMNAR,
    NESTED,
    Metric,
    MetricError,
    compute_metrics,
    parse_metrics,
)
from adtally.plans import shared_sql
from adtally.plans.metrics import (
    configured_metrics_by_device,
    metrics_from_config_table,
)
from adtally.session import overridden
from tests.costs import recorded_tasks, rows_read, write_padded_traffic
from tests.support import assert_matches_sql, make_df, make_impression, collect_sorted

SPEND = {
    "agg_type": COLUMNAR,
    "agg_func": "sum",
    "group_cols": ["ifa"],
    "metric_cols": ["price"],
}


@pytest.fixture(scope="module")
def purchases(spark):
    rows = [
        ("d", "x", 1, 10),
        ("d", "x", 2, 30),
        ("d", "y", 2, 20),
        (None, None, 3, None),
    ]
    return make_df(spark, "ifa string, app.id string, time bigint, price bigint", rows)


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"agg_type": "vector"}, "unknown kind"),
        ({"agg_func": "typical"}, "unknown aggregate"),
        ({"agg_func": None}, "needs an aggregate"),
        ({"agg_func": "latest"}, "order by"),
        ({"agg_type": NESTED}, "after the key"),
        ({"group_cols": ["ifa", "os"]}, "key only"),
        ({"agg_type": NESTED, "group_cols": ["ifa", "os", "os"]}, "repeated"),
        ({"group_cols": "ifa"}, "group_cols"),
        ({"metric_cols": [None]}, "metric_cols"),
    ],
)
def test_invalid_definition_raises_with_metric_name(changes, complaint):
    with pytest.raises(MetricError, match=f"'spend'.*{complaint}"):
        parse_metrics({"spend": SPEND | changes})


@pytest.mark.parametrize("setting", SPEND)
def test_missing_setting_raises_with_metric_name(setting):
    with pytest.raises(MetricError, match=f"'spend'.*{setting}"):
        parse_metrics(
            {"spend": {key: value for key, value in SPEND.items() if key != setting}}
        )


@pytest.mark.parametrize(
    ("configuration", "complaint"),
    [
        ({"spend": SPEND | {"metric_cols": ["cost"]}}, "unknown columns"),
        ({"spend": SPEND | {"group_cols": ["time"]}}, "first group column"),
        ({"ifa": SPEND}, "already in use"),
    ],
)
def test_metrics_are_validated_against_input_schema(
    purchases, configuration, complaint
):
    with pytest.raises(MetricError, match=complaint):
        compute_metrics(purchases, parse_metrics(configuration))


def test_supports_arbitrary_aggregates_and_names_in_any_order(purchases):
    metrics = [
        Metric("mid.price", COLUMNAR, median, ["ifa"], ["price"]),
        Metric(
            "price",
            COLUMNAR,
            lambda price: F.max(price) - F.min(price),
            ["ifa"],
            ["price"],
        ),
        Metric("last `app`", COLUMNAR, max_by, ["ifa"], ["app.id", "time"]),
        Metric("app.id", NESTED, min_by, ["ifa", "app.id"], ["price", "time"]),
        Metric("mean", NESTED, avg, ["ifa", "app.id"], ["price"]),
        Metric("top", NESTED, "max", ["ifa", "app.id"], ["price"]),
    ]
    expected = [
        (
            "d",
            20.0,
            20,
            "y",
            '{"x":10,"y":20}',
            '{"x":20.0,"y":20.0}',
            '{"x":30,"y":20}',
        ),
        (None, None, None, None, "{}", "{}", "{}"),
    ]
    assert collect_sorted(compute_metrics(purchases, metrics)) == expected
    reversed_result = collect_sorted(compute_metrics(purchases, metrics[::-1]))
    assert reversed_result == [(key, *values[::-1]) for key, *values in expected]


def test_reports_each_invalid_config_row(spark):
    configs_df = make_df(
        spark,
        "metric_configs",
        [
            ("by number", NESTED, "sum", ["ifa", "request_id"], ["price_micros"]),
            ("draft", None, None, None, None),
            ("mean", COLUMNAR, "avg", ["ifa"], ["price_micros"]),
            ("of text", COLUMNAR, "max", ["ifa"], ["os"]),
            ("per app", COLUMNAR, "max", ["app_id"], ["price_micros"]),
        ],
    )
    definitions = read_definitions(configs_df)
    reasons = collect_sorted(
        get_invalid_definitions(configs_df), "metric_name", "reason"
    )
    expected_errors = [
        "text column",
        "unknown kind",
        "aggregate",
        "value column",
        "first group column",
    ]
    assert all(
        error in reason
        for error, (_, reason) in zip(expected_errors, reasons, strict=True)
    )
    result_df = compute_configured_metrics(
        make_df(spark, "impressions", [make_impression()]), definitions
    )
    assert (result_df.columns, result_df.count()) == (
        ["metric_name", "ifa", "value"],
        0,
    )


def test_reads_valid_definition_among_many_invalid_rows(spark):
    invalid_rows = [
        (f"draft {i}", NESTED, "sum", ["ifa", None], []) for i in range(20_000)
    ]
    valid_row = ("spend", COLUMNAR, "sum", ["ifa"], ["price_micros"])
    assert read_definitions(
        make_df(spark, "metric_configs", [*invalid_rows, valid_row])
    ) == [Metric(*valid_row)]


def test_key_uniqueness_is_enforced_alongside_other_metrics(purchases):
    prices_metric = Metric("prices", NESTED, None, ["ifa", "app.id", "time"], ["price"])
    metrics = [prices_metric, Metric("spend", **SPEND)]
    expected_json = '{"x":{"1":10,"2":30},"y":{"2":20}}'
    assert collect_sorted(compute_metrics(purchases, metrics)) == [
        ("d", expected_json, 60),
        (None, "{}", None),
    ]
    with pytest.raises(Exception, match="repeat a key"):
        compute_metrics(purchases.union(purchases), metrics).collect()


def test_config_table_accepts_any_metric_name(spark):
    names = ["", "SPEND", "ifa", "spend", "value"]
    rows = [(name, COLUMNAR, "sum", ["ifa"], ["price_micros"]) for name in names]
    definitions = read_definitions(make_df(spark, "metric_configs", rows))
    result_df = compute_configured_metrics(
        make_df(spark, "impressions", [make_impression()]), definitions
    )
    assert collect_sorted(result_df, "metric_name", "value") == [
        (name, "100") for name in names
    ]


def test_valid_config_table_metrics_match_reference_sql(spark, awkward_tables):
    valid_metrics = {
        "first_seen": ("min(request_unixtime)", []),
        "priced.count": ("count(price_micros)", []),
        "spend": ("sum(price_micros)::BIGINT", []),
        "last_seen_per_os": ("max(request_unixtime)", ["os"]),
        "spend_per_app_format": (
            "sum(price_micros)::BIGINT",
            ["app_id", "ad_format_type"],
        ),
        "count_per_slot": (
            "count(request_unixtime)",
            ["exchange", "ad_placement", "traffic_type"],
        ),
    }
    predicates = [
        shared_sql.in_window(),
        shared_sql.IN_APP,
        shared_sql.VALID_DEVICE,
        shared_sql.ALLOWED_EXCHANGE,
    ]
    eligible_sql = f"(SELECT * FROM impressions WHERE {' AND '.join(predicates)})"
    sql = " UNION ALL ".join(
        f"SELECT '{name}' AS metric_name, ifa, nullif(body, 'null') AS value FROM "
        + shared_sql.nested_json_sql(eligible_sql, "ifa", levels, aggregate, "body")
        for name, (aggregate, levels) in valid_metrics.items()
    )
    assert_matches_sql(
        metrics_from_config_table(spark, awkward_tables), sql, awkward_tables
    )


def test_large_table_aggregation_limits_rows_per_task(spark, tmp_path):
    write_padded_traffic(tmp_path)
    min_partitions_conf = overridden(spark, {"spark.sql.files.minPartitionNum": "1"})
    with min_partitions_conf, recorded_tasks(spark, tmp_path) as tasks:
        result = collect_sorted(
            configured_metrics_by_device(spark, str(tmp_path)), "spend"
        )
    assert 0 < max(rows_read(tasks)) < 200 and result == [(40_000,)]
