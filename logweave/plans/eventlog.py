"""Jobs over the stored ``event_log`` table."""

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import eventlog as E
from logweave.sources.tables import read_event_log

# The request id traced by default, one that recurs on many numeric-type lines.
TRACED_REQUEST_ID = "5eed0000-0000-4000-8000-00000000cafe"


def _event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_event_log(spark, f"{tables_dir.rstrip('/')}/event_log.parquet")


def read_event_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored record, unchanged, with the fixed six-column schema."""
    return _event_log(spark, tables_dir)


def scan_event_log_date_range(
    spark: SparkSession, tables_dir: str, first: str = "2026-03-10", last: str = "2026-03-12"
) -> DataFrame:
    """Records of a date range (both ends included); the filter reaches the scan."""
    return E.scan_date_range(_event_log(spark, tables_dir), first, last)


def daily_counts_by_level_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per day, log level and event type."""
    return E.daily_counts_by_level_type(_event_log(spark, tables_dir))


def method_calls_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and distinct requests per method per day."""
    return E.method_calls_per_day(_event_log(spark, tables_dir))


def top_methods_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most-called methods of each day."""
    return E.top_methods_per_day(_event_log(spark, tables_dir), 5)


def error_share_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error-level calls and their share per method."""
    return E.error_share_by_method(_event_log(spark, tables_dir))


def args_key_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Argument keys each method is called with, and how often."""
    return E.args_key_usage(_event_log(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and their calls per day."""
    return E.daily_active_users(_event_log(spark, tables_dir))


def top_users_by_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users with most calls."""
    return E.top_users_by_calls(_event_log(spark, tables_dir), 10)


def repeated_request_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request ids found on more than one record."""
    return E.repeated_request_ids(_event_log(spark, tables_dir))


def lookup_request(spark: SparkSession, tables_dir: str, request_id: str = TRACED_REQUEST_ID) -> DataFrame:
    """Every record of one request id."""
    return E.lookup_request(_event_log(spark, tables_dir), request_id)


def numeric_event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of each numeric event type per day."""
    return E.numeric_event_type_counts(_event_log(spark, tables_dir))


def approx_distinct_users_per_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and estimated distinct users per method."""
    return E.approx_distinct_users_per_method(_event_log(spark, tables_dir))


def approx_distinct_requests_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and estimated distinct request ids per day."""
    return E.approx_distinct_requests_per_day(_event_log(spark, tables_dir))


def approx_heavy_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Methods holding at least five percent of all calls."""
    return E.heavy_methods(_event_log(spark, tables_dir), 0.05)


def sample_event_log(spark: SparkSession, tables_dir: str, seed: int | None = None) -> DataFrame:
    """A one-percent Bernoulli sample of the records."""
    return E.sample_records(_event_log(spark, tables_dir), 0.01, seed)


def call_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a method's calls lie three standard deviations off its mean."""
    return E.call_volume_anomalies(_event_log(spark, tables_dir), 3.0)


def preview_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 records in a fixed order."""
    return E.preview(_event_log(spark, tables_dir), 20)


def render_event_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record as a multi-line trace text."""
    return E.render_records(_event_log(spark, tables_dir))


def user_retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who come back in the days after their first call, by the day of that call."""
    return E.user_retention_by_cohort(_event_log(spark, tables_dir))


# --- DuckDB SQL computing the same results ----------------------------------
_FLAT_ARGS = (
    "array_to_string(list_transform(list_sort(map_entries(args)), lambda e: e.key || '=' || coalesce(e.value, 'null')), ',')"
)
_USER = "element_at(args, 'userId')[1]"

USER_RETENTION_BY_COHORT_SQL = """
WITH days AS (SELECT DISTINCT args['userId'] AS user_id, date FROM event_log WHERE args['userId'] IS NOT NULL AND date IS NOT NULL),
first AS (SELECT user_id, min(date) AS cohort FROM days GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_users FROM first GROUP BY cohort)
SELECT cohort, CAST(date - cohort AS INT) AS days_after, count(*) AS users, any_value(cohort_users) AS cohort_users,
       count(*) / any_value(cohort_users) AS share
FROM days JOIN first USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, date
"""

READ_EVENT_LOG_SQL = "SELECT args, date, eventType, logLevel, methodName, requestId FROM event_log"

SCAN_EVENT_LOG_DATE_RANGE_SQL = (
    "SELECT args, date, eventType, logLevel, methodName, requestId FROM event_log "
    "WHERE date BETWEEN DATE '2026-03-10' AND DATE '2026-03-12'"
)

DAILY_COUNTS_BY_LEVEL_TYPE_SQL = (
    "SELECT date, logLevel, eventType, count(*) AS rows FROM event_log GROUP BY ALL"
)

METHOD_CALLS_PER_DAY_SQL = """
SELECT date, methodName, count(*) AS calls, count(DISTINCT requestId) AS requests
FROM event_log WHERE methodName IS NOT NULL GROUP BY ALL
"""

TOP_METHODS_PER_DAY_SQL = """
SELECT date, CAST(rank AS INT) AS rank, methodName, calls FROM (
  SELECT date, methodName, count(*) AS calls,
         row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, methodName) AS rank
  FROM event_log WHERE date IS NOT NULL AND methodName IS NOT NULL GROUP BY date, methodName)
WHERE rank <= 5
"""

ERROR_SHARE_BY_METHOD_SQL = """
SELECT methodName, count(*) AS calls, count(*) FILTER (WHERE lower(logLevel) = 'error') AS errors,
       (count(*) FILTER (WHERE lower(logLevel) = 'error')) / count(*) AS error_share
FROM event_log WHERE methodName IS NOT NULL GROUP BY methodName
"""

ARGS_KEY_USAGE_SQL = """
SELECT methodName, arg_key, count(*) AS rows
FROM (SELECT methodName, unnest(map_keys(args)) AS arg_key FROM event_log
      WHERE args IS NOT NULL AND cardinality(args) > 0)
GROUP BY ALL
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT date, count(DISTINCT u) AS users, count(*) AS calls
FROM (SELECT date, {_USER} AS u FROM event_log) WHERE u IS NOT NULL GROUP BY date
"""

TOP_USERS_BY_CALLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY calls DESC, user_id) AS INT) AS rank, user_id, calls FROM (
  SELECT u AS user_id, count(*) AS calls
  FROM (SELECT {_USER} AS u FROM event_log) WHERE u IS NOT NULL GROUP BY u)
ORDER BY calls DESC, user_id LIMIT 10
"""

REPEATED_REQUEST_IDS_SQL = """
SELECT requestId, count(*) AS rows,
       count(DISTINCT (list_sort(map_entries(args)), date, eventType, logLevel, methodName)) AS distinct_rows,
       min(date) AS first_date, max(date) AS last_date
FROM event_log WHERE requestId IS NOT NULL GROUP BY requestId HAVING count(*) >= 2
"""

LOOKUP_REQUEST_SQL = (
    "SELECT args, date, eventType, logLevel, methodName, requestId FROM event_log "
    f"WHERE requestId = '{TRACED_REQUEST_ID}'"
)

NUMERIC_EVENT_TYPE_COUNTS_SQL = """
SELECT date, eventType, count(*) AS rows, count(methodName) AS with_call
FROM event_log WHERE regexp_full_match(eventType, '[0-9]+') GROUP BY ALL
"""

CALL_VOLUME_ANOMALIES_SQL = """
SELECT methodName, date, calls, mean_calls, (calls - mean_calls) / sd AS z FROM (
  SELECT methodName, date, count(*) AS calls,
         avg(count(*)) OVER (PARTITION BY methodName) AS mean_calls,
         stddev_pop(count(*)) OVER (PARTITION BY methodName) AS sd
  FROM event_log WHERE date IS NOT NULL AND methodName IS NOT NULL GROUP BY methodName, date)
WHERE sd > 0 AND abs((calls - mean_calls) / sd) >= 3
"""

PREVIEW_EVENT_LOG_SQL = f"""
SELECT args, date, eventType, logLevel, methodName, requestId FROM event_log
ORDER BY requestId NULLS FIRST, date NULLS FIRST, logLevel NULLS FIRST, eventType NULLS FIRST,
         methodName NULLS FIRST, {_FLAT_ARGS} NULLS FIRST
LIMIT 20
"""

RENDER_EVENT_RECORDS_SQL = """
SELECT 'EventLog [' || chr(10)
    || ' date: ' || coalesce(CAST(date AS VARCHAR), 'null') || chr(10)
    || ' logLevel: ' || coalesce(logLevel, 'null') || chr(10)
    || ' eventType: ' || coalesce(eventType, 'null') || chr(10)
    || ' requestId: ' || coalesce(requestId, 'null') || chr(10)
    || ' methodName: ' || coalesce(methodName, 'null') || chr(10)
    || ' args: ' || coalesce('{' || array_to_string(list_transform(list_sort(map_entries(args)),
                                   lambda e: e.key || '=' || coalesce(e.value, 'null')), ', ') || '}', 'null') || chr(10)
    || ']' || chr(10) AS text
FROM event_log
"""
