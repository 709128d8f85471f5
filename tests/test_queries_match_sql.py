"""Every query expressible in SQL matches its reference SQL on sample, edge-case and empty tables."""

import pytest

from ledgerlens.queries import (
    access,
    access_sql,
    analytics,
    analytics_sql,
    deliveries,
    deliveries_sql,
    features,
    features_sql,
    protection,
    protection_sql,
    quality,
    quality_sql,
    scores,
    scores_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

STATEMENTS = {
    deliveries.csv_landing_job: deliveries_sql.TYPED_RECORDS,
    deliveries.csv_strict_load: deliveries_sql.STRICT_FILE_RESULTS,
    deliveries.csv_schema_inference: deliveries_sql.INFERRED_SCHEMAS,
    quality.quality_rule_suite: quality_sql.RULE_SUITE,
    quality.quality_daily_trend: quality_sql.DAILY_RULE_RESULTS,
    quality.quality_rule_catalog: quality_sql.CATALOG_RULE_RESULTS,
    quality.quarantine_invalid_transactions: quality_sql.QUARANTINED_ROWS,
    quality.duplicate_transaction_ids: quality_sql.DUPLICATE_IDS,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    analytics.fraud_rate_by_channel: analytics_sql.FRAUD_RATE_BY_CHANNEL,
    analytics.fraud_summary: analytics_sql.FRAUD_SUMMARY,
    analytics.fraud_rate_by_hour_band: analytics_sql.FRAUD_RATE_BY_HOUR_BAND,
    analytics.fraud_analysis_report: analytics_sql.FRAUD_ANALYSIS_REPORT,
    analytics.riskiest_segments: analytics_sql.RISKIEST_SEGMENTS,
    analytics.fraud_rate_cube: analytics_sql.FRAUD_RATE_CUBE,
    analytics.fraud_rate_weekday_hour: analytics_sql.FRAUD_RATE_WEEKDAY_HOUR,
    analytics.daily_fraud_trend: analytics_sql.DAILY_FRAUD_TREND,
    analytics.fraud_rate_by_decile: analytics_sql.FRAUD_RATE_BY_DECILE,
    analytics.customer_fraud_profile: analytics_sql.CUSTOMER_FRAUD_PROFILE,
    analytics.customer_velocity: analytics_sql.CUSTOMER_VELOCITY,
    analytics.feed_upsert: analytics_sql.MERGED_TRANSACTIONS,
    analytics.incremental_channel_rates: analytics_sql.CURRENT_CHANNEL_RATES,
    features.transaction_features: features_sql.TRANSACTION_FEATURES,
    features.feature_label_correlation: features_sql.LABEL_CORRELATIONS,
    features.feature_drift: features_sql.POPULATION_STABILITY,
    features.train_test_split: features_sql.SPLIT_ASSIGNMENTS,
    features.split_sizes: features_sql.SPLIT_SIZES,
    features.category_index: features_sql.CATEGORY_INDEXES,
    features.feature_vectors: features_sql.RAW_FEATURE_VECTORS,
    features.standard_scale: features_sql.STANDARDISED_FEED,
    features.prepared_features: features_sql.PREPARED_VECTORS,
    features.class_weights: features_sql.CLASS_WEIGHTS,
    scores.roc_auc_exact: scores_sql.EXACT_AUC,
    scores.auc_confidence_interval: scores_sql.AUC_INTERVAL,
    scores.fraud_value_detected: scores_sql.VALUE_DETECTED,
    scores.average_precision: scores_sql.AVERAGE_PRECISION,
    scores.detection_rate: scores_sql.CONFUSION,
    scores.threshold_sweep: scores_sql.THRESHOLD_SWEEP,
    scores.threshold_for_target_recall: scores_sql.THRESHOLD_FOR_RECALL,
    scores.score_calibration: scores_sql.CALIBRATION,
    scores.model_quality_by_channel: scores_sql.QUALITY_BY_CHANNEL,
    scores.daily_review_queue: scores_sql.REVIEW_QUEUE,
    scores.model_disagreement: scores_sql.DISAGREEMENT,
    scores.scoring_coverage: scores_sql.COVERAGE,
    scores.prediction_table_publish: scores_sql.CURRENT_PREDICTIONS,
    protection.encryption_audit: protection_sql.CELL_AUDIT,
    access.authorize_requests: access_sql.AUTHORIZED_REQUESTS,
    access.access_audit_job: access_sql.AUDIT_SUMMARY,
    access.role_at_request_time: access_sql.HELD_ROLES,
    access.denied_request_bursts: access_sql.DENIAL_BURSTS,
    access.permission_usage_review: access_sql.PERMISSION_USAGE,
    access.customer_access_report: access_sql.CUSTOMER_ACCESS,
    streams.stream_channel_fraud_rate: streams_sql.HOURLY_CHANNEL_RATES,
    streams.stream_quality_monitor: streams_sql.HOURLY_RULE_RESULTS,
    streams.stream_detection_rate: streams_sql.WEEKLY_DETECTION_RATES,
    streams.stream_feed_upsert: streams_sql.CURRENT_VERSIONS,
    streams.stream_customer_bursts: streams_sql.CUSTOMER_BURSTS,
    streams.stream_audit_log: streams_sql.DAILY_REQUEST_COUNTS,
    streams.stream_label_feedback: streams_sql.SCORE_OUTCOMES,
}

pytestmark = pytest.mark.parametrize(
    "query", STATEMENTS, ids=lambda query: query.__name__
)


def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), STATEMENTS[query], sample_dir)


def test_matches_sql_on_edge_case_tables_with_large_input_plans(
    spark, rough_dir, as_if_large, query
):
    assert_matches_sql(query(spark, rough_dir), STATEMENTS[query], rough_dir)


def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), STATEMENTS[query], empty_dir)
