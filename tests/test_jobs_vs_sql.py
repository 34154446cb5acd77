"""Every job that has DuckDB SQL beside it returns exactly the SQL's rows."""

import os

import pytest

from logweave.plans import eventlog, events, lines, maintenance, settings, users
from tests.compare import duck, rows, sql_rows

JOBS = [
    (eventlog.read_event_log_table, eventlog.READ_EVENT_LOG_SQL),
    (eventlog.scan_event_log_date_range, eventlog.SCAN_EVENT_LOG_DATE_RANGE_SQL),
    (eventlog.daily_counts_by_level_type, eventlog.DAILY_COUNTS_BY_LEVEL_TYPE_SQL),
    (eventlog.method_calls_per_day, eventlog.METHOD_CALLS_PER_DAY_SQL),
    (eventlog.top_methods_per_day, eventlog.TOP_METHODS_PER_DAY_SQL),
    (eventlog.error_share_by_method, eventlog.ERROR_SHARE_BY_METHOD_SQL),
    (eventlog.args_key_usage, eventlog.ARGS_KEY_USAGE_SQL),
    (eventlog.daily_active_users, eventlog.DAILY_ACTIVE_USERS_SQL),
    (eventlog.top_users_by_calls, eventlog.TOP_USERS_BY_CALLS_SQL),
    (eventlog.repeated_request_ids, eventlog.REPEATED_REQUEST_IDS_SQL),
    (eventlog.lookup_request, eventlog.LOOKUP_REQUEST_SQL),
    (eventlog.numeric_event_type_counts, eventlog.NUMERIC_EVENT_TYPE_COUNTS_SQL),
    (eventlog.call_volume_anomalies, eventlog.CALL_VOLUME_ANOMALIES_SQL),
    (eventlog.preview_event_log, eventlog.PREVIEW_EVENT_LOG_SQL),
    (eventlog.render_event_records, eventlog.RENDER_EVENT_RECORDS_SQL),
    (lines.valid_log_lines, lines.VALID_LOG_LINES_SQL),
    (lines.rejected_log_lines, lines.REJECTED_LOG_LINES_SQL),
    (lines.extract_log_header, lines.EXTRACT_LOG_HEADER_SQL),
    (lines.extract_log_call, lines.EXTRACT_LOG_CALL_SQL),
    (lines.log_stamp_timestamp, lines.LOG_STAMP_TIMESTAMP_SQL),
    (lines.log_stamp_date, lines.LOG_STAMP_DATE_SQL),
    (lines.arg_pairs_exploded, lines.ARG_PAIRS_EXPLODED_SQL),
    (lines.args_map, lines.ARGS_MAP_SQL),
    (lines.parse_log_lines, lines.PARSE_LOG_LINES_SQL),
    (lines.stamp_rollover_lines, lines.STAMP_ROLLOVER_LINES_SQL),
    (lines.rejects_by_file, lines.REJECTS_BY_FILE_SQL),
    (lines.late_lines_report, lines.LATE_LINES_REPORT_SQL),
    (lines.landing_lag_by_host_day, lines.LANDING_LAG_BY_HOST_DAY_SQL),
    (lines.repeated_lines_report, lines.REPEATED_LINES_REPORT_SQL),
    (lines.resent_files, lines.RESENT_FILES_SQL),
    (lines.hourly_error_share, lines.HOURLY_ERROR_SHARE_SQL),
    (lines.host_health_report, lines.HOST_HEALTH_REPORT_SQL),
    (lines.ingest_stream_latency, lines.INGEST_STREAM_LATENCY_SQL),
    (lines.merge_log_files_by_time, lines.MERGE_LOG_FILES_BY_TIME_SQL),
    (users.peak_hour_contacts_by_user, users.PEAK_HOUR_CONTACTS_BY_USER_SQL),
    (lines.error_stack_traces, lines.ERROR_STACK_TRACES_SQL),
    (lines.landing_completeness, lines.LANDING_COMPLETENESS_SQL),
    (eventlog.user_retention_by_cohort, eventlog.USER_RETENTION_BY_COHORT_SQL),
    (maintenance.pseudonymise_event_log, maintenance.PSEUDONYMISE_EVENT_LOG_SQL),
    (maintenance.recover_rejected_lines, maintenance.RECOVER_REJECTED_LINES_SQL),
    (users.method_transitions, users.METHOD_TRANSITIONS_SQL),
    (users.user_sessions, users.USER_SESSIONS_SQL),
    (events.redelivered_events, events.REDELIVERED_EVENTS_SQL),
    (settings.resolve_job_settings, settings.RESOLVE_JOB_SETTINGS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        pytest.skip(f"no {request.param} tables")
    return d


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, tables_dir, con, job, sql):
    assert rows(job(spark, tables_dir)) == sql_rows(con, sql)


def test_session_time_zone_changes_nothing(spark, tables_dir):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = rows(lines.parse_log_lines(spark, tables_dir))
        shifted_lag = rows(lines.late_lines_report(spark, tables_dir))
        shifted_sessions = rows(users.user_sessions(spark, tables_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert shifted == rows(lines.parse_log_lines(spark, tables_dir))
    assert shifted_lag == rows(lines.late_lines_report(spark, tables_dir))
    assert shifted_sessions == rows(users.user_sessions(spark, tables_dir))
