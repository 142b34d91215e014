"""Tests that evaluate models against post-run outcomes and check for data leakage."""

import random
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, explode

from adtally.features.eligibility import get_exposures
from adtally.features.frequency import with_prior_exposure
from adtally.models import anomalies, clicks, lookalike
from adtally.models.affinity import compute_app_usage, recommend_apps, train_affinity
from adtally.models.segments import segment_devices
from adtally.plans import learning
from adtally.plans.inputs import read_history, read_week
from adtally.plans.shared_sql import HISTORY, WEEK_IMPRESSIONS
from adtally.reports.quality import suspicious_devices
from adtally.schedule import DAY, HOUR
from adtally.session import overridden
from tests.costs import recorded_tasks, total_shuffle_written, write_traffic
from tests.support import (
    NOW,
    RUN,
    make_arrow_table,
    assert_same_rows,
    device,
    make_df,
    make_impression,
    collect_sorted,
    connect_duckdb,
)

NEXT_TWO_DAYS = f"BETWEEN {NOW + 1} AND {NOW + 2 * DAY}"


def query_ground_truth(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def join_scores_to_outcomes(scores, outcomes, join_key):
    """Join scores to outcomes one-to-one, asserting that both have exactly the same keys."""
    scores = scores.toArrow().to_pandas()
    joined = scores.merge(outcomes, on=join_key, validate="one_to_one")
    assert len(joined) == len(scores) == len(outcomes)
    return joined


def roc_auc(scores, is_positive):
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_click_model_auc_and_calibration(spark, large_tables):
    outcomes = query_ground_truth(
        large_tables,
        f"""SELECT shown.request_id, count(response_id) > 0 AS clicked
        FROM {HISTORY} shown LEFT JOIN ad_responses click ON click.request_id = shown.request_id
            AND kind = 'click' AND response_unixtime - request_unixtime BETWEEN 0 AND 3600
        WHERE request_unixtime {NEXT_TWO_DAYS} AND shown.request_id IS NOT NULL GROUP BY ALL""",
    )
    joined = join_scores_to_outcomes(
        learning.click_model(spark, large_tables), outcomes, "request_id"
    )
    assert joined.probability.between(0, 1, inclusive="neither").all()
    assert roc_auc(joined.probability, joined.clicked) > 0.75
    assert joined.probability.mean() == pytest.approx(joined.clicked.mean(), rel=0.1)


def test_click_examples_shuffle_six_rows_per_impression(spark, tmp_path, monkeypatch):
    def stop_before_fitting(examples_df, _):
        raise InterruptedError(
            sorted(collect_sorted(examples_df, "frequency", "label", "weight"))
        )

    monkeypatch.setattr(clicks, "fit_logistic", stop_before_fitting)
    history_df = read_history(spark, write_traffic(tmp_path, 1000))
    responses_df = make_df(spark, "ad_responses", [(1, 0, None, "click", NOW - HOUR)])
    no_broadcast_conf = overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcast_conf, recorded_tasks(spark, tmp_path) as tasks:
        with pytest.raises(InterruptedError) as exc_info:
            clicks.train_click_model(
                history_df, responses_df, RUN, str(tmp_path / "model")
            )
    assert exc_info.value.args[0] == [(0, 0.0, 999.0), (0, 1.0, 1.0)]
    assert total_shuffle_written(tasks) < 6100


def test_frequency_counts_device_id_variants_separately(spark):
    # Synthetic IDs; the last is the hex-decoded form of the first.
    ids = ["6a" * 16, "6A" * 16, "6a" * 16 + "\n", "z" * 32, "", None, "j" * 16]
    rows = [
        make_impression(ifa=ifa, request_unixtime=ts) for ifa in ids for ts in (1, 2)
    ]
    exposures_df = with_prior_exposure(make_df(spark, "impressions", rows))
    assert (
        collect_sorted(exposures_df, "request_unixtime", "prior_1h")
        == [(1, 0)] * 7 + [(2, 1)] * 7
    )


def test_install_propensity_ranks_installers_first(spark, large_tables):
    outcomes = query_ground_truth(
        large_tables,
        f"""SELECT ifa, count(*) AS seen, ifa IN (SELECT ifa FROM ad_responses WHERE ifa NOTNULL
            AND kind = 'install' AND response_unixtime {NEXT_TWO_DAYS}) AS installed
        FROM {WEEK_IMPRESSIONS} GROUP BY ifa""",
    )
    joined = join_scores_to_outcomes(
        learning.install_propensity(spark, large_tables), outcomes, "ifa"
    )
    assert (joined.impressions_7d == joined.seen).all()
    assert roc_auc(joined.probability, joined.installed) > 0.7


def test_forecast_rank_correlation_and_calibration(spark, large_tables):
    outcomes = query_ground_truth(
        large_tables,
        f"""SELECT ifa, count(*) FILTER (request_unixtime BETWEEN {NOW + 1} AND {NOW + DAY}) AS seen
        FROM {HISTORY} WHERE ifa IN (SELECT ifa FROM {WEEK_IMPRESSIONS}) GROUP BY ifa""",
    )
    joined = join_scores_to_outcomes(
        learning.next_day_exposure_forecast(spark, large_tables), outcomes, "ifa"
    )
    assert (joined.forecast >= 0).all()
    assert joined.forecast.rank().corr(joined.seen.rank()) > 0.28
    assert joined.forecast.sum() == pytest.approx(joined.seen.sum(), rel=0.1)


def test_recommendations_outperform_popularity_baseline(spark, large_tables):
    def group_apps_by_device(df):
        return df.groupby("ifa").app_id.agg(set).to_dict()

    usage = query_ground_truth(
        large_tables,
        f"SELECT DISTINCT ifa, app_id FROM {WEEK_IMPRESSIONS} WHERE app_id NOTNULL",
    )
    future_sql = (
        f"SELECT ifa, app_id FROM {HISTORY} WHERE request_unixtime {NEXT_TWO_DAYS}"
    )
    seen_apps = group_apps_by_device(usage)
    future_apps = group_apps_by_device(query_ground_truth(large_tables, future_sql))
    popular_apps = usage.app_id.value_counts().index.tolist()
    baseline = {
        ifa: [app for app in popular_apps[: len(apps) + 5] if app not in apps][:5]
        for ifa, apps in seen_apps.items()
    }
    recommendations = group_apps_by_device(
        learning.app_affinity(spark, large_tables).toArrow().to_pandas()
    )
    assert recommendations.keys() == seen_apps.keys()
    assert all(
        len(apps) == 5 and not apps & seen_apps[ifa]
        for ifa, apps in recommendations.items()
    )

    def count_hits(predictions):
        return sum(
            not future_apps.get(ifa, set()).isdisjoint(apps)
            for ifa, apps in predictions.items()
        )

    assert count_hits(recommendations) > 2 * count_hits(baseline)


def test_recommendations_match_brute_force_scoring(spark, awkward_tables):
    rows = query_ground_truth(
        awkward_tables,
        f"SELECT ifa, app_id FROM {WEEK_IMPRESSIONS} WHERE app_id NOTNULL",
    )
    usage = Counter(rows.itertuples(index=False))
    devices = sorted(set(rows.ifa))
    apps = sorted(set(rows.app_id))
    weights = np.log1p([[usage[ifa, app] for app in apps] for ifa in devices])
    edges = weights > 0

    def l1_normalize(matrix):
        return matrix / matrix.sum(axis=1, keepdims=True).clip(1e-300)

    app_factors = np.eye(len(apps))[
        :, np.argsort(-edges.sum(axis=0), kind="stable")[:16]
    ]
    for _ in range(3):
        user_counts = edges.T @ (
            l1_normalize((weights @ app_factors) ** 2) + 20 / edges.sum()
        )
        app_factors = l1_normalize(user_counts / user_counts.sum(axis=0))
    scores = (user_counts.round(2) / user_counts.sum(axis=0)).T[
        (weights @ app_factors).argmax(axis=1)
    ]
    expected = [
        (ifa, *ranked_score)
        for ifa, device_scores, seen_mask in zip(devices, scores, edges)
        for ranked_score in enumerate(
            sorted(device_scores[~seen_mask].tolist(), reverse=True)[:5], 1
        )
    ]
    recommendations_df = learning.app_affinity(spark, awkward_tables)
    assert_same_rows(recommendations_df.drop("app_id").collect(), expected)


def test_affinity_uses_all_device_apps_not_only_top_apps(spark, tmp_path):
    edges = [
        (f"{category}{user}", f"{category}{app}", 1)
        for category in ("game", "news")
        for user in range(30)
        for app in range(8)
    ]
    edges += [("mixed", f"game{app}", 2) for app in range(3)]
    edges += [("mixed", f"news{app}", 1) for app in range(7)]
    usage_df = make_df(spark, "ifa string, app_id string, impressions bigint", edges)
    train_affinity(usage_df, str(tmp_path))
    assert (
        recommend_apps(usage_df, str(tmp_path), 1).where("ifa = 'mixed'").first().app_id
        == "news7"
    )


def test_recommendations_are_limited_by_available_unseen_apps(spark, tmp_path):
    apps = {"all": range(40), "nearly all": range(38), "one": [0], "another": [1]}
    rows = [
        make_impression(ifa=device(label), app_id=str(app))
        for label in apps
        for app in apps[label]
    ]
    usage_df = compute_app_usage(
        make_df(spark, "impressions", [*rows, make_impression(app_id=None)])
    )
    train_affinity(usage_df, str(tmp_path / "model"))
    recommendations = collect_sorted(recommend_apps(usage_df, str(tmp_path / "model")))
    assert {row[0] for row in recommendations} == {
        device("nearly all"),
        device("one"),
        device("another"),
    }
    assert {
        app for ifa, _, app, _ in recommendations if ifa == device("nearly all")
    } == {"38", "39"}
    ranks, scores = zip(
        *(
            (rank, score)
            for ifa, rank, _, score in recommendations
            if ifa == device("one")
        )
    )
    assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)


@pytest.mark.parametrize("tables", ["awkward_tables", "large_tables"])
def test_segments_are_compact_and_centroids_are_saved(spark, tables, request, tmp_path):
    tables = request.getfixturevalue(tables)
    centroids_dir = tmp_path / "centres"
    counts = query_ground_truth(
        tables,
        f"SELECT ifa, adunit, count(*) AS seen FROM {WEEK_IMPRESSIONS} GROUP BY ALL",
    )
    counts = counts.pivot(index="ifa", columns="adunit", values="seen").fillna(0)
    shares = counts.div(counts.sum(axis=1), axis=0)
    result = (
        segment_devices(read_week(spark, tables, RUN), str(centroids_dir))
        .toArrow()
        .to_pandas()
    )
    result = result.set_index("ifa").loc[shares.index]

    means = shares.groupby(result.segment).mean()
    centroid_rows = pq.read_table(centroids_dir).to_pandas()
    saved_centroids = centroid_rows.pivot(
        index="segment", columns="adunit", values="share"
    )
    assert list(means.index) == list(range(6)) and np.allclose(saved_centroids, means)
    distances = np.linalg.norm(shares.to_numpy()[:, None] - means.to_numpy(), axis=2)
    assigned_distances = distances[np.arange(len(shares)), result.segment]
    assert np.allclose(assigned_distances, result.distance)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 0.65 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


def test_segments_allow_any_number_of_ad_units(spark, tmp_path):
    unique_unit = col("id") + 6
    shared_unit = col("id") % 3000 % 6
    week_df = spark.range(20_000).select(
        (col("id") % 3000).cast("string").alias("ifa"),
        explode(array(unique_unit, shared_unit).cast("array<string>")).alias("adunit"),
    )
    assignments = segment_devices(week_df, str(tmp_path / "centres")).collect()
    assert len(assignments) == 3000 and {row.segment for row in assignments} == set(
        range(6)
    )
    # The mean squared distance is 0.245 with one segment and 0.038 with the optimal six.
    assert 0.037 < np.mean([row.distance**2 for row in assignments]) < 0.5 * 0.245


def test_low_volume_bot_below_thresholds_has_highest_anomaly_score(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        make_impression(
            ifa=device(user), request_unixtime=session_start + rng.randrange(600)
        )
        for user in range(400)
        for session_start in rng.sample(
            range(NOW - 6 * DAY, NOW - HOUR), rng.randint(1, 12)
        )
        for _ in range(rng.randint(1, 12))
    ]
    # Synthetic bot: impressions exactly one hour apart, with a lower total than many users.
    rows += [
        make_impression(ifa=device("robot"), request_unixtime=NOW - n * HOUR)
        for n in range(48)
    ]
    week_df = get_exposures(make_df(spark, "impressions", rows), RUN)
    assert suspicious_devices(week_df).count() == 0

    profiles_df = anomalies.build_behaviour_profiles(week_df)
    anomalies.train_anomaly_model(profiles_df, str(tmp_path / "model"))
    scored_rows = anomalies.score_anomalies(
        profiles_df, str(tmp_path / "model")
    ).collect()
    top_row = max(scored_rows, key=lambda row: row.score)
    assert (top_row.ifa, top_row.is_unusual) == (device("robot"), True)
    assert (top_row.impressions, top_row.hours_of_day, top_row.seconds_of_minute) == (
        48,
        24,
        1,
    )
    assert len(scored_rows) == 401 and sum(row.is_unusual for row in scored_rows) <= 5


def test_anomaly_signals_match_reference_sql(spark, awkward_tables):
    expected = query_ground_truth(
        awkward_tables,
        f"""SELECT ifa, count(*), count(DISTINCT app_id), count(DISTINCT exchange), max(in_minute),
            count(DISTINCT t // 60), count(DISTINCT t // 3600 % 24), count(DISTINCT t % 60)
        FROM (SELECT *, request_unixtime AS t,
            count(*) OVER (PARTITION BY ifa, request_unixtime // 60) AS in_minute FROM {WEEK_IMPRESSIONS})
        GROUP BY ifa""",
    )
    scored_df = learning.invalid_traffic_scores(spark, awkward_tables)
    assert_same_rows(
        collect_sorted(scored_df, "ifa", *anomalies.SIGNALS),
        expected.itertuples(index=False),
    )


def test_lookalike_scores_are_independent_of_broadcast_and_slice_size(
    spark, monkeypatch
):
    edges = [("a", "x", 1), ("b", "x", 3), ("b", "y", 1), ("c", "z", 1)]
    usage_df = make_df(spark, "ifa string, app_id string, impressions bigint", edges)
    responses_df = make_df(spark, "ad_responses", [(1, None, "a", "install", NOW)])
    monkeypatch.setattr(lookalike, "fits_broadcast", lambda _: False)
    monkeypatch.setattr(lookalike, "_EDGES_PER_SLICE", 1)
    scores = dict(
        collect_sorted(
            lookalike.score_lookalike_devices(usage_df, responses_df, RUN, 1),
            "ifa",
            "score",
        )
    )
    assert scores == pytest.approx({"a": 0.15 + 0.85 / 4, "b": 0.85 * 3 / 4, "c": 0})


PREDICTION_PLANS = [
    learning.click_model,
    learning.install_propensity,
    learning.next_day_exposure_forecast,
]


@pytest.mark.parametrize("plan", PREDICTION_PLANS, ids=lambda plan: plan.__name__)
def test_future_data_does_not_leak_into_predictions(
    spark, awkward_tables, tmp_path, plan
):
    request_cutoff = NOW + DAY if plan is learning.click_model else NOW
    for table, cutoff_filter in [
        ("impressions", pc.field("request_unixtime") <= request_cutoff),
        ("ad_responses", pc.field("response_unixtime") <= NOW),
    ]:
        rows = pq.read_table(f"{awkward_tables}/{table}.parquet", filters=cutoff_filter)
        pq.write_table(rows, tmp_path / f"{table}.parquet")
    cutoff_scores = {row[0]: row[-1] for row in plan(spark, str(tmp_path)).collect()}
    full_scores = {row[0]: row[-1] for row in plan(spark, awkward_tables).collect()}
    assert cutoff_scores and cutoff_scores == pytest.approx(
        {key: full_scores[key] for key in cutoff_scores}
    )


@pytest.mark.parametrize(
    "plan",
    [*PREDICTION_PLANS, learning.device_segments, learning.invalid_traffic_scores],
    ids=lambda plan: plan.__name__,
)
def test_cold_start_with_single_device_produces_finite_scores(spark, tmp_path, plan):
    rows = [make_impression(), make_impression(request_unixtime=NOW + 1, app_id=None)]
    pq.write_table(
        make_arrow_table("impressions", rows), tmp_path / "impressions.parquet"
    )
    pq.write_table(
        make_arrow_table("ad_responses", []), tmp_path / "ad_responses.parquet"
    )
    (scored_row,) = plan(spark, str(tmp_path)).collect()
    assert all(np.isfinite(value) for value in scored_row[1:])
