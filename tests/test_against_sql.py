"""Every job with a fully determined result equals its equivalent SQL in DuckDB.

Run over the sf0.01 tables and over the small 'odd' copy (nulls, repeated
rows and keys).
"""

import pytest

from tenantflow import jobs
from tenantflow.functions import text
from tenantflow.operators import admission, analytics, batteries, merged, messages, outcomes, quality, records, runlog
from tenantflow.plans import replay, stored
from tenantflow import profiles
from tests.compare import diff, duck

CASES = {
    "tenant_profile_load": profiles.TENANT_PROFILE_LOAD_SQL,
    "route_by_prefix": admission.ROUTE_BY_PREFIX_SQL,
    "check_extension": admission.CHECK_EXTENSION_SQL,
    "check_header": admission.CHECK_HEADER_SQL,
    "check_size": admission.CHECK_SIZE_SQL,
    "admit_files": admission.ADMIT_FILES_VERDICT_SQL,
    "admission_summary": admission.ADMISSION_SUMMARY_SQL,
    "archive_name": admission.ARCHIVE_NAME_SQL,
    "archive_processed": admission.ARCHIVE_PROCESSED_SQL,
    "run_stamp": text.RUN_STAMP_SQL,
    "null_tokens": records.NULL_TOKENS_SQL,
    "drop_incomplete": records.DROP_INCOMPLETE_SQL,
    "composite_key": records.COMPOSITE_KEY_SQL,
    "drop_column": records.DROP_COLUMN_SQL,
    "rename_column": records.RENAME_COLUMN_SQL,
    "project_columns": records.PROJECT_COLUMNS_SQL,
    "batch_reviews": stored.BATCH_REVIEWS_SQL,
    "batch_sensors": stored.BATCH_SENSORS_SQL,
    "rows_per_file": stored.ROWS_PER_FILE_SQL,
    "running_progress": stored.RUNNING_PROGRESS_SQL,
    "row_quota": stored.ROW_QUOTA_SQL,
    "decode_payload": messages.DECODE_PAYLOAD_SQL,
    "route_by_topic": messages.ROUTE_BY_TOPIC_SQL,
    "flatten_struct": messages.FLATTEN_STRUCT_SQL,
    "json_parse": messages.JSON_PARSE_SQL,
    "topic_scan_batch": messages.TOPIC_SCAN_BATCH_SQL,
    "batch_topic_reviews": messages.BATCH_TOPIC_REVIEWS_SQL,
    "batch_topic_sensors": messages.BATCH_TOPIC_SENSORS_SQL,
    "stream_quota": messages.STREAM_QUOTA_SQL,
    "quota_usage": messages.QUOTA_USAGE_SQL,
    "message_size_stats": messages.MESSAGE_SIZE_STATS_SQL,
    "resend_report": messages.RESEND_REPORT_SQL,
    "late_messages": messages.LATE_MESSAGES_SQL,
    "periodic_report": messages.PERIODIC_REPORT_SQL,
    "threshold_alerts": messages.THRESHOLD_ALERTS_SQL,
    "run_throughput": runlog.RUN_THROUGHPUT_SQL,
    "run_log_normalize": runlog.RUN_LOG_NORMALIZE_SQL,
    "tenant_log_stats": runlog.TENANT_LOG_STATS_SQL,
    "run_rate_outliers": runlog.RUN_RATE_OUTLIERS_SQL,
    "key_skew": stored.KEY_SKEW_SQL,
    "hot_keys_topk": stored.HOT_KEYS_TOPK_SQL,
    "device_activity": stored.DEVICE_ACTIVITY_SQL,
    "listing_activity": stored.LISTING_ACTIVITY_SQL,
    "duplicate_rows_report": stored.DUPLICATE_ROWS_REPORT_SQL,
    "key_collisions": analytics.KEY_COLLISIONS_SQL,
    "tenant_usage_daily": analytics.TENANT_USAGE_DAILY_SQL,
    "quality_flags": quality.QUALITY_FLAGS_SQL,
    "quality_summary": quality.QUALITY_SUMMARY_SQL,
    "reject_quarantine": outcomes.REJECT_QUARANTINE_SQL,
    "ingest_reconciliation": outcomes.INGEST_RECONCILIATION_SQL,
    "stream_reviews": messages.STREAM_REVIEWS_SQL,
    "stream_sensors": messages.STREAM_SENSORS_SQL,
    "sink_fanout": messages.SINK_FANOUT_SQL,
    "topic_scan_stream": messages.TOPIC_SCAN_STREAM_SQL,
    "staging_discovery": messages.STAGING_DISCOVERY_SQL,
    "periodic_report_stream": messages.PERIODIC_REPORT_SQL,
    "stream_reviews_batch": messages.STREAM_REVIEWS_SQL,
    "stream_sensors_batch": messages.STREAM_SENSORS_SQL,
    "missing_field_profile": stored.MISSING_FIELD_PROFILE_SQL,
    "quarantine_replay": replay.QUARANTINE_REPLAY_SQL,
    "current_reviews": merged.CURRENT_REVIEWS_SQL,
    "sensor_climate_hourly": merged.SENSOR_CLIMATE_HOURLY_SQL,
    "device_outages": merged.DEVICE_OUTAGES_SQL,
    "battery_forecast": batteries.BATTERY_FORECAST_SQL,
    "stream_late_drops": messages.STREAM_LATE_DROPS_SQL,
    "topic_offset_audit": messages.TOPIC_OFFSET_AUDIT_SQL,
}


@pytest.fixture(scope="module")
def cons(sf, odd):
    return {"sf": duck(sf), "odd": duck(odd)}


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, sf, odd, cons, which, name):
    folder = sf if which == "sf" else odd
    df = getattr(jobs, name)(spark, folder)
    if "batch_id" in df.columns:
        df = df.drop("batch_id")
    problem = diff(df, cons[which], CASES[name])
    assert problem == "", problem
