"""Jobs over the raw ``log_lines`` table and the ``landed_files`` it came in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import lines as L
from logweave.operators import parse as P
from logweave.operators.arguments import with_full_arguments
from logweave.session import scratch_path
from logweave.sources.tables import read_table

POS = ["file_id", "line_no"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines", parallel=True)


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def valid_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that match the log grammar in full, unchanged."""
    return P.valid_lines(_lines(spark, tables_dir))


def rejected_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that does not match the grammar, unchanged."""
    return P.rejected_lines(_lines(spark, tables_dir))


def extract_log_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamp, level, event type and request id of each valid line."""
    return P.extract_header(_lines(spark, tables_dir)).drop("line")


def extract_log_call(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method name and raw payload of each valid line (NULL without a call)."""
    return P.extract_call(_lines(spark, tables_dir)).drop("line")


def log_stamp_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid line's stamp as a millisecond timestamp, rolled over leniently."""
    return P.parse_fields(_lines(spark, tables_dir)).select(*POS, "stamp", "ts")


def log_stamp_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar day of each valid line's stamp, after rollover."""
    return P.parse_fields(_lines(spark, tables_dir)).select(*POS, F.col("ts").cast("date").alias("date"))


def arg_pairs_exploded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key-value pair of each call payload, left to right, with position."""
    calls = P.extract_call(_lines(spark, tables_dir)).where(F.col("payload").isNotNull())
    return P.explode_arg_pairs(calls, keep=POS)


def args_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The argument map of each valid line with a call; later repeats win."""
    calls = P.extract_call(_lines(spark, tables_dir)).where(F.col("methodName").isNotNull())
    return P.with_args_map(calls, keep=POS)


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed event records of the valid lines, keyed by their position."""
    return P.parse_logs(_lines(spark, tables_dir), keep=POS)


def stamp_rollover_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines whose stamp has out-of-range fields, with the rolled timestamp."""
    return L.stamp_rollover_lines(_lines(spark, tables_dir))


def approx_payload_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile payload length per method."""
    return L.payload_length_quantiles(_lines(spark, tables_dir))


def rejects_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and rejected lines of every landed file."""
    return L.rejects_by_file(_lines(spark, tables_dir), _files(spark, tables_dir))


def late_lines_report(spark: SparkSession, tables_dir: str, threshold_s: float = 10800) -> DataFrame:
    """Valid lines that landed more than three hours after their stamp."""
    return L.late_lines(_lines(spark, tables_dir), _files(spark, tables_dir), threshold_s)


def landing_lag_by_host_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lag of valid lines per host and landing day."""
    return L.landing_lag_by_host_day(_lines(spark, tables_dir), _files(spark, tables_dir))


def repeated_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty line texts written more than once, with where they occur."""
    return L.repeated_lines(_lines(spark, tables_dir))


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that repeat an earlier landed file line for line."""
    return L.resent_files(_lines(spark, tables_dir), _files(spark, tables_dir))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per host and first grammar rule broken."""
    return L.reject_reason_counts(_lines(spark, tables_dir), _files(spark, tables_dir))


def quarantine_reasons_by_host_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per host, landing day and first grammar rule broken."""
    return L.reject_reasons_by_host_day(_lines(spark, tables_dir), _files(spark, tables_dir))


def log_template_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Templates of the rejected lines: what foreign output pollutes the logs."""
    return L.log_template_clusters(_lines(spark, tables_dir))


def hourly_error_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines, error-level lines and their share per hour of the stamp."""
    return L.hourly_error_share(_lines(spark, tables_dir))


def host_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shipping host: files, empty and resent files, rejected and late lines."""
    return L.host_health(_lines(spark, tables_dir), _files(spark, tables_dir))


def error_stack_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stack traces with the log record that raised them."""
    return L.error_stack_traces(_lines(spark, tables_dir))


def landing_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each file that the shippers announced has landed in full."""
    return L.landing_completeness(read_table(spark, tables_dir, "shipped_files"), _files(spark, tables_dir), _lines(spark, tables_dir))


def landing_lag_quantiles_by_host_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tail of the landing lag per host and landing day, which mean and maximum hide."""
    return L.landing_lag_quantiles(_lines(spark, tables_dir), _files(spark, tables_dir))


def ingest_stream_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from landing to storage per host and hour, to size the batch interval."""
    return L.ingest_latency(_files(spark, tables_dir), read_table(spark, tables_dir, "ingest_commits"))


def merge_log_files_by_time(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One chronological log of all hosts, also written as text files in order under ``out``."""
    staged = scratch_path(spark, "merged")
    L.merge_by_time(_lines(spark, tables_dir), _files(spark, tables_dir)).write.parquet(staged)
    merged = spark.read.parquet(staged)
    L.write_merged(merged, out or scratch_path(spark, "merged-log"))
    return merged


def store_full_call_arguments(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write every argument of every call in full, and the lines with an unreadable payload as text.

    They lie in ``arguments`` and ``unreadable_lines`` under ``out``.  Returns the arguments.
    """
    out = (out or scratch_path(spark, "call-arguments")).rstrip("/")
    calls = P.extract_call(_lines(spark, tables_dir)).where("methodName is not null").select(*POS, "line", "payload")
    staged = scratch_path(spark, "read-payloads")
    with_full_arguments(calls).write.parquet(staged)
    read = spark.read.parquet(staged)
    read.where("arguments is not null").select(*POS, F.inline("arguments")).write.parquet(f"{out}/arguments")
    read.where("arguments is null").select("line").write.option("lineSep", "\n").text(f"{out}/unreadable_lines")
    return spark.read.parquet(f"{out}/arguments")


# --- DuckDB SQL computing the same results ----------------------------------
# The grammar in RE2 syntax: RE2's \s lacks \v and its '.' only excludes \n,
# so whitespace and the payload's characters are spelled out.
_WS = r"[ \t\n\x0B\f\r]"
LINE_RE2 = (
    r"(\d{17})" + _WS + r"+(\w+)" + _WS + r"*-?" + _WS + r"*(R|\d+)" + _WS + r"+"
    r"([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})"
    r"(" + _WS + r"+(\w+)" + _WS + r"*-?" + _WS + r"*\{([^\n\r\x{85}\x{2028}\x{2029}]*?)\})?"
)
_PAIR_RE2 = r'"?(\w+)"?' + _WS + r"*:" + _WS + r'*"?(\w+)"?'
_STAMP_TS = (
    "(make_date(CAST(substr(stamp, 1, 4) AS INT), 1, 1)"
    " + to_months(CAST(substr(stamp, 5, 2) AS INT) - 1)"
    " + to_milliseconds(((CAST(substr(stamp, 7, 2) AS BIGINT) - 1) * 86400"
    " + CAST(substr(stamp, 9, 2) AS BIGINT) * 3600 + CAST(substr(stamp, 11, 2) AS BIGINT) * 60"
    " + CAST(substr(stamp, 13, 2) AS BIGINT)) * 1000 + CAST(substr(stamp, 15, 3) AS BIGINT)))"
)
def parsed_lines_cte(source: str, pattern: str) -> str:
    """Common table expressions that end in ``parsed``, the fields of the lines of ``source`` that match ``pattern``."""
    return f"""
WITH m AS (
  SELECT file_id, line_no, line,
         regexp_extract(line, '^{pattern}$',
                        ['stamp', 'level', 'etype', 'rid', 'call', 'method', 'payload']) AS g
  FROM {source}
  WHERE regexp_full_match(line, '{pattern}')
), f AS (
  SELECT file_id, line_no, line, g.stamp AS stamp, g.level AS logLevel, g.etype AS eventType,
         g.rid AS requestId, nullif(g.method, '') AS methodName,
         CASE WHEN g.method <> '' THEN g.payload END AS payload
  FROM m
), parsed AS (
  SELECT *, {_STAMP_TS} AS ts,
         regexp_extract_all(payload, '{_PAIR_RE2}', 1) AS k,
         regexp_extract_all(payload, '{_PAIR_RE2}', 2) AS v
  FROM f
)
"""


PARSED_LINES_CTE = parsed_lines_cte("log_lines", LINE_RE2)
ARGS_MAP_SQL_EXPR = (
    "CASE WHEN methodName IS NULL THEN NULL ELSE map_from_entries(list_transform("
    "list_filter(list_zip(k, v, generate_series(1, len(k))), lambda e: NOT list_contains(k[e[3] + 1:], e[1])),"
    " lambda e: {'key': e[1], 'value': e[2]})) END"
)

VALID_LOG_LINES_SQL = f"SELECT file_id, line_no, line FROM log_lines WHERE regexp_full_match(line, '{LINE_RE2}')"

REJECTED_LOG_LINES_SQL = (
    f"SELECT file_id, line_no, line FROM log_lines "
    f"WHERE NOT coalesce(regexp_full_match(line, '{LINE_RE2}'), false)"
)

EXTRACT_LOG_HEADER_SQL = PARSED_LINES_CTE + "SELECT file_id, line_no, stamp, logLevel, eventType, requestId FROM parsed"

EXTRACT_LOG_CALL_SQL = PARSED_LINES_CTE + "SELECT file_id, line_no, methodName, payload FROM parsed"

LOG_STAMP_TIMESTAMP_SQL = PARSED_LINES_CTE + "SELECT file_id, line_no, stamp, ts FROM parsed"

LOG_STAMP_DATE_SQL = PARSED_LINES_CTE + "SELECT file_id, line_no, CAST(ts AS DATE) AS date FROM parsed"

ARG_PAIRS_EXPLODED_SQL = PARSED_LINES_CTE + """
SELECT file_id, line_no, CAST(i - 1 AS INT) AS pos, k[i] AS key, v[i] AS value
FROM parsed, LATERAL (SELECT unnest(generate_series(1, len(k))) AS i)
WHERE payload IS NOT NULL
"""

ARGS_MAP_SQL = PARSED_LINES_CTE + f"SELECT file_id, line_no, {ARGS_MAP_SQL_EXPR} AS args FROM parsed WHERE methodName IS NOT NULL"

PARSE_LOG_LINES_SQL = PARSED_LINES_CTE + f"""
SELECT file_id, line_no, {ARGS_MAP_SQL_EXPR} AS args, CAST(ts AS DATE) AS date, eventType, logLevel,
       methodName, requestId
FROM parsed
"""

STAMP_ROLLOVER_LINES_SQL = PARSED_LINES_CTE + """
SELECT file_id, line_no, stamp, ts FROM (
  SELECT *, CAST(substr(stamp, 1, 4) AS INT) AS y, CAST(substr(stamp, 5, 2) AS INT) AS mo,
         CAST(substr(stamp, 7, 2) AS INT) AS d, CAST(substr(stamp, 9, 2) AS INT) AS h,
         CAST(substr(stamp, 11, 2) AS INT) AS mi, CAST(substr(stamp, 13, 2) AS INT) AS s
  FROM parsed)
WHERE mo NOT BETWEEN 1 AND 12 OR d = 0
   OR (mo BETWEEN 1 AND 12 AND d > day(last_day(make_date(y, CASE WHEN mo BETWEEN 1 AND 12 THEN mo ELSE 1 END, 1))))
   OR h > 23 OR mi > 59 OR s > 59
"""

REJECTS_BY_FILE_SQL = f"""
SELECT f.file_id, f.host, coalesce(c.lines, 0) AS lines, coalesce(c.rejected, 0) AS rejected,
       CASE WHEN coalesce(c.lines, 0) > 0 THEN c.rejected / c.lines END AS reject_share
FROM landed_files f
LEFT JOIN (
  SELECT file_id, count(*) AS lines,
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(line, '{LINE_RE2}'), false)) AS rejected
  FROM log_lines GROUP BY file_id) c
ON f.file_id = c.file_id
"""

_LAG = "(epoch_us(l.landed_at) - epoch_us(p.ts)) / 1e6"

LATE_LINES_REPORT_SQL = PARSED_LINES_CTE + f"""
SELECT p.file_id, p.line_no, l.host, p.ts, l.landed_at, {_LAG} AS lag_s
FROM parsed p JOIN landed_files l ON p.file_id = l.file_id
WHERE {_LAG} > 10800
"""

LANDING_LAG_BY_HOST_DAY_SQL = PARSED_LINES_CTE + f"""
SELECT l.host, CAST(l.landed_at AS DATE) AS day, count(*) AS lines, avg({_LAG}) AS avg_lag_s,
       max({_LAG}) AS max_lag_s
FROM parsed p JOIN landed_files l ON p.file_id = l.file_id
GROUP BY 1, 2
"""

REPEATED_LINES_REPORT_SQL = """
SELECT line, count(*) AS occurrences, count(DISTINCT file_id) AS files
FROM log_lines WHERE line <> ''
GROUP BY line HAVING count(*) >= 2
"""

RESENT_FILES_SQL = """
WITH content AS (
  SELECT file_id, string_agg(line_no || ':' || length(line) || ':' || line, chr(1) ORDER BY line_no) AS body
  FROM log_lines GROUP BY file_id
), ranked AS (
  SELECT c.file_id, first(c.file_id ORDER BY f.landed_at, c.file_id) OVER (PARTITION BY c.body) AS original_id
  FROM content c JOIN landed_files f USING (file_id)
)
SELECT file_id, original_id FROM ranked WHERE file_id <> original_id
"""

HOURLY_ERROR_SHARE_SQL = PARSED_LINES_CTE + """
SELECT date_trunc('hour', ts) AS hour, count(*) AS lines,
       count(*) FILTER (WHERE lower(logLevel) = 'error') AS errors,
       (count(*) FILTER (WHERE lower(logLevel) = 'error')) / count(*) AS error_share
FROM parsed GROUP BY 1
"""

HOST_HEALTH_REPORT_SQL = PARSED_LINES_CTE + f""", per_file AS (
  SELECT file_id, count(*) AS n,
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(line, '{LINE_RE2}'), false)) AS rej
  FROM log_lines GROUP BY file_id
), late AS (
  SELECT p.file_id, count(*) AS late FROM parsed p JOIN landed_files l ON p.file_id = l.file_id
  WHERE {_LAG} > 10800 GROUP BY p.file_id
), resent AS ({RESENT_FILES_SQL})
SELECT f.host, count(*) AS files, count(*) FILTER (WHERE coalesce(pf.n, 0) = 0) AS empty_files,
       count(r.file_id) AS resent_files, CAST(coalesce(sum(pf.n), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(pf.rej), 0) AS BIGINT) AS rejected, CAST(coalesce(sum(lt.late), 0) AS BIGINT) AS late_lines,
       CASE WHEN coalesce(sum(pf.n), 0) > 0 THEN sum(pf.rej) / sum(pf.n) END AS reject_share,
       CASE WHEN coalesce(sum(pf.n), 0) > 0 THEN coalesce(sum(lt.late), 0) / sum(pf.n) END AS late_share
FROM landed_files f
LEFT JOIN per_file pf ON f.file_id = pf.file_id
LEFT JOIN late lt ON f.file_id = lt.file_id
LEFT JOIN resent r ON f.file_id = r.file_id
GROUP BY f.host
"""

ERROR_STACK_TRACES_SQL = PARSED_LINES_CTE + """, marked AS (
  SELECT *, starts_with(line, chr(9)) OR starts_with(line, 'Caused by:') AS trace_line FROM log_lines
), owned AS (
  SELECT *, max(CASE WHEN NOT trace_line THEN line_no END) OVER (PARTITION BY file_id ORDER BY line_no) AS owner FROM marked
)
SELECT p.file_id, p.line_no, p.logLevel, p.requestId, p.methodName, count(*) AS trace_lines,
       string_agg(o.line, chr(10) ORDER BY o.line_no) AS trace
FROM owned o JOIN parsed p ON o.file_id = p.file_id AND o.owner = p.line_no
WHERE o.trace_line GROUP BY ALL
"""

LANDING_COMPLETENESS_SQL = """
WITH content AS (SELECT file_id, count(*) AS n, sum(octet_length(encode(line)) + 1) AS size FROM log_lines GROUP BY file_id),
landed AS (SELECT file_id, host, coalesce(n, 0) AS n, coalesce(size, 0) AS size FROM landed_files LEFT JOIN content USING (file_id))
SELECT coalesce(s.file_id, l.file_id) AS file_id, coalesce(s.host, l.host) AS host, s.line_count AS sent_lines, l.n AS landed_lines,
       CASE WHEN s.file_id IS NULL THEN 'unannounced' WHEN l.file_id IS NULL THEN 'missing'
            WHEN l.n < s.line_count OR l.size < s.byte_count THEN 'truncated'
            WHEN l.n > s.line_count OR l.size > s.byte_count THEN 'longer' ELSE 'complete' END AS status
FROM shipped_files s FULL JOIN landed l ON s.file_id = l.file_id
"""

INGEST_STREAM_LATENCY_SQL = """
WITH first AS (SELECT file_id, min(committed_at) AS stored_at FROM ingest_commits GROUP BY file_id),
waited AS (SELECT l.*, stored_at, (epoch_us(stored_at) - epoch_us(landed_at)) / 1e6 AS latency FROM landed_files l LEFT JOIN first USING (file_id))
SELECT host, date_trunc('hour', landed_at) AS hour, count(*) AS files, count(stored_at) AS stored,
       avg(latency) AS avg_latency_s, max(latency) AS max_latency_s
FROM waited GROUP BY ALL
"""

MERGE_LOG_FILES_BY_TIME_SQL = PARSED_LINES_CTE + """, own AS (
  SELECT l.*, p.ts AS own FROM log_lines l LEFT JOIN parsed p ON l.file_id = p.file_id AND l.line_no = p.line_no
), timed AS (
  SELECT *, coalesce(last_value(own IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY line_no ROWS UNBOUNDED PRECEDING),
                     first_value(own IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS ts
  FROM own
)
SELECT row_number() OVER (ORDER BY ts NULLS LAST, t.file_id, line_no) AS position, ts, host, t.file_id, line_no, line
FROM timed t LEFT JOIN landed_files f ON t.file_id = f.file_id
"""
