"""Compare each plan that has an exact result with its DuckDB query on sample and edge-case rows."""

import pytest

from adtally.plans import (
    audience,
    audience_sql,
    devices,
    devices_sql,
    learning,
    learning_sql,
    loading,
    loading_sql,
    metrics,
    metrics_sql,
    publishing,
    publishing_sql,
    quality,
    quality_sql,
    shared_sql,
    store,
    store_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    publishing.feature_run: publishing_sql.DOCUMENTS_WITH_TOTALS,
    publishing.published_window_counts: publishing_sql.PUBLISHED_COUNTS,
    publishing.device_feature_documents: publishing_sql.PUBLISHED_DOCUMENTS,
    publishing.rerun_after_late_rows: publishing_sql.TOTALS_AFTER_RERUN,
    publishing.backfill_requested_runs: publishing_sql.BACKFILL_REPORT,
    publishing.outputs_reconciliation: publishing_sql.RECONCILED_OUTPUTS,
    publishing.opt_out_erasure: publishing_sql.TOTALS_AFTER_ERASURE,
    publishing.run_retention: publishing_sql.RETAINED_RUNS,
    publishing.incremental_window_advance: publishing_sql.WINDOW_COUNTS_WITH_TTL,
    publishing.recent_partitions_counts: publishing_sql.COUNTS_OF_RECENT_ARRIVALS,
    publishing.run_change_feed: publishing_sql.CHANGED_DEVICES,
    metrics.configured_metrics_by_device: metrics_sql.CONFIGURED_METRICS,
    metrics.columnar_device_metrics: metrics_sql.PLAIN_DEVICE_METRICS,
    metrics.merge_metrics_across_sources: metrics_sql.METRICS_ACROSS_SOURCES,
    metrics.nested_sum_metric: metrics_sql.NESTED_SPEND,
    metrics.nested_distinct_metric: metrics_sql.NESTED_DISTINCT_SLOTS,
    metrics.nested_latest_metric: metrics_sql.NESTED_LAST_APP,
    metrics.nested_earliest_metric: metrics_sql.NESTED_FIRST_DEVICE,
    metrics.nested_map_values: metrics_sql.NESTED_APP_STATS,
    store.ttl_keep_existing: store_sql.TTLS_KEEPING_EXPIRY,
    store.ttl_full_window: store_sql.FULL_WINDOW_TTLS,
    store.ttl_running: store_sql.RUNNING_TTLS,
    store.ttl_by_device_and_exchange: store_sql.TTLS_PER_EXCHANGE,
    store.document_sizes: store_sql.DOCUMENT_SIZES,
    store.size_capped_documents: store_sql.CAPPED_DOCUMENTS,
    store.unescape_stored_documents: store_sql.UNESCAPED_DOCUMENTS,
    store.store_upsert: store_sql.STORE_AFTER_RUN,
    store.store_expiry_forecast: store_sql.EXPIRY_FORECAST,
    loading.exchange_lines_ingest: loading_sql.PARSED_LINES,
    loading.late_lines_merge: loading_sql.MERGED_ARRIVAL_DAYS,
    loading.eligible_impressions_staging: loading_sql.STAGED_IMPRESSIONS,
    quality.filter_funnel_audit: quality_sql.FILTER_FUNNEL,
    quality.exchange_rules_filter: quality_sql.EXCHANGE_RULE_OUTCOMES,
    quality.device_id_recovery: quality_sql.DEVICE_ID_VARIANTS,
    quality.redelivery_free_counts: quality_sql.DELIVERIES_AND_IMPRESSIONS,
    quality.late_arrival_profile: quality_sql.ARRIVAL_DELAYS,
    quality.abnormal_devices: quality_sql.SUSPICIOUS_DEVICES,
    quality.feature_drift: quality_sql.WEEKLY_DRIFT,
    quality.served_feature_staleness: quality_sql.SERVED_STALENESS,
    devices.multi_window_device_counts: devices_sql.LOOKBACK_COUNTS,
    devices.rolling_daily_device_counts: devices_sql.ROLLING_DAILY_COUNTS,
    devices.frequency_at_request_time: devices_sql.PRIOR_EXPOSURE,
    devices.decayed_exposure: devices_sql.DECAYED_COUNTS,
    devices.device_sessions: devices_sql.SESSIONS,
    devices.top_apps_per_device: devices_sql.TOP_APPS,
    devices.latest_device_per_profile: devices_sql.LATEST_DEVICES,
    devices.profile_level_features: devices_sql.PROFILE_FEATURES,
    devices.identity_clusters: devices_sql.DEVICE_CLUSTERS,
    devices.cluster_level_features: devices_sql.CLUSTER_FEATURES,
    audience.reach_frequency_rollup: audience_sql.REACH_AND_FREQUENCY,
    audience.exchange_audience_overlap: audience_sql.EXCHANGE_OVERLAP,
    audience.over_cap_spend: audience_sql.SPEND_OVER_CAP,
    audience.click_rate_by_frequency: audience_sql.AD_FATIGUE,
    audience.install_attribution: audience_sql.ATTRIBUTED_INSTALLS,
    learning.lookalike_scores: learning_sql.LOOKALIKE_SCORES,
    streams.stream_window_counts: streams_sql.WINDOW_COUNTS,
    streams.stream_document_upserts: shared_sql.DOCUMENTS,
    streams.stream_device_lifetimes: streams_sql.DEVICE_LIFETIMES,
    streams.stream_sliding_exchange_counts: streams_sql.SLIDING_EXCHANGE_COUNTS,
    streams.stream_closed_day_counts: streams_sql.CLOSED_DAY_COUNTS,
    streams.stream_lines_dedup: streams_sql.UNIQUE_LINES,
    streams.stream_click_join: streams_sql.CLICK_MATCHES,
}


@pytest.mark.parametrize("plan", REFERENCE_SQL, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, awkward_tables, plan):
    assert_matches_sql(plan(spark, awkward_tables), REFERENCE_SQL[plan], awkward_tables)
