"""Table maintenance jobs: clean, compact, append and cap files of the event log.

Each writes a new folder (under the session's checkpoint folder unless a path
is given) and returns the written table read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.args import args_sort_key
from logweave.operators import eventlog as E
from logweave.plans.lines import ARGS_MAP_SQL_EXPR, LINE_RE2, PARSED_LINES_CTE, REJECTED_LOG_LINES_SQL, parsed_lines_cte
from logweave.sources.sinks import append_event_log, write_event_log
from logweave.operators.parse import is_recoverable, parse_logs, recover_lines, rejected_lines
from logweave.sources.tables import read_event_log, read_table, spread
from logweave.schema import EVENT_LOG_COLUMNS
from logweave.session import scratch_path


def _event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_event_log(spark, f"{tables_dir.rstrip('/')}/event_log.parquet")


def dedupe_event_log(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the event log without replayed duplicates and empty records."""
    out = out or scratch_path(spark, "deduped-event-log")
    write_event_log(E.dedupe_records(_event_log(spark, tables_dir)), out)
    return read_event_log(spark, out)


def compact_by_date(df: DataFrame, out: str, files_per_date: int = 1) -> None:
    """Rewrite records laid out by ``date`` with at most ``files_per_date`` files a day.

    Rows of one date are hashed to ``files_per_date`` writers, so a busy day is
    written by that many tasks; NULL dates get a folder of their own.  A filter
    on ``date`` then reads only that folder.  The hash is of the record itself
    (maps by their sorted entries, as Spark does not hash maps), so a retried
    task sends every row to the same writer again.
    """

    if files_per_date <= 1:
        spread = df.repartition("date")
    else:
        fields = [
            args_sort_key(F.col(c)) if isinstance(df.schema[c].dataType, T.MapType) else F.col(c)
            for c in df.columns
        ]
        salt = F.pmod(F.xxhash64(*fields), F.lit(files_per_date))
        spread = df.repartition("date", salt)
    write_event_log(spread, out, partition_by=["date"])


def compact_event_log_by_date(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Rewrite the event log as one folder per date, one file per folder."""
    out = out or scratch_path(spark, "event-log-by-date")
    compact_by_date(_event_log(spark, tables_dir), out)
    return read_event_log(spark, out)


def append_event_log_twice(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Append the whole event log twice to a new folder; nothing is deduplicated."""
    out = out or scratch_path(spark, "appended-event-log")
    batch = _event_log(spark, tables_dir)
    append_event_log(batch, out)
    append_event_log(batch, out)
    return read_event_log(spark, out)


def limit_output_files(spark: SparkSession, tables_dir: str, out: str | None = None, max_files: int = 1) -> DataFrame:
    """Write the event log with at most ``max_files`` files; rows unchanged."""
    out = out or scratch_path(spark, "capped-event-log")
    # Spread first so the cap is what gathers the rows, not the input layout.
    write_event_log(spread(_event_log(spark, tables_dir)), out, max_files=max_files)
    return read_event_log(spark, out)


def pseudonymise_event_log(
    spark: SparkSession, tables_dir: str, out: str | None = None, secret: str = "example-secret"
) -> DataFrame:
    """Write a copy of the event log in which people, phones, devices and tokens are pseudonyms.

    Keep ``secret`` to yourself and use the same one for copies that should match;
    the default is public and only good for trying the job out.
    """
    out = out or scratch_path(spark, "pseudonymous-event-log")
    write_event_log(E.pseudonymise(_event_log(spark, tables_dir), secret), out)
    return read_event_log(spark, out)


def recover_records(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Append the records of recoverable lines to an event log and keep the other rejected lines as text.

    ``lines`` has ``file_id``, ``line_no`` and ``line``; see
    :func:`logweave.operators.parse.recover_lines`.  Returns the recovered records
    with their positions.
    """
    staged = scratch_path(spark, "recovered")
    recover_lines(lines, keep=["file_id", "line_no"]).write.parquet(staged)
    recovered = spark.read.parquet(staged)
    append_event_log(recovered, table_path)
    still = rejected_lines(lines).where(~is_recoverable(F.col("line")))
    still.select("line").write.mode("append").option("lineSep", "\n").text(quarantine_path)
    return recovered


def recover_rejected_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Go through the rejected lines again: store what can be recovered, quarantine the rest.

    The table and the quarantine lie in ``event_log`` and ``rejected_lines`` under ``out``.
    """
    out = (out or scratch_path(spark, "recovery")).rstrip("/")
    lines = read_table(spark, tables_dir, "log_lines", parallel=True)
    return recover_records(spark, lines, f"{out}/event_log", f"{out}/rejected_lines")


def merge_new_records(spark: SparkSession, table_path: str, records: DataFrame) -> DataFrame:
    """Append to a stored event log only the records it does not hold yet.

    Existing files are never rewritten: the distinct incoming records that
    equal no stored record (all six columns, NULL equal to NULL, maps by their
    pairs) are appended as new files.  Merging the same records again adds
    nothing.  Returns the merged table read back.
    """
    # The stored files are listed here, so those that the append adds are never read.
    stored = read_event_log(spark, table_path)
    # Incoming records are read twice, for their days and to be compared; computing them may mean parsing.
    staged = scratch_path(spark, "merge-staging")
    records.select(*EVENT_LOG_COLUMNS).write.parquet(staged)
    append_event_log(E.new_records_only(stored, read_event_log(spark, staged)), table_path)
    return read_event_log(spark, table_path)


def merge_parsed_into_event_log(spark: SparkSession, tables_dir: str, table_path: str) -> DataFrame:
    """Merge the records parsed from ``log_lines`` into the event log at ``table_path``."""
    records = parse_logs(read_table(spark, tables_dir, "log_lines"))
    return merge_new_records(spark, table_path, records)


def repair_replayed_days(spark: SparkSession, table_path: str, lines: DataFrame, files: DataFrame, commits: DataFrame) -> DataFrame:
    """Rewrite the days of an event log that hold lines of files stored more than once.

    The table at ``table_path`` is laid out by date.  ``commits`` has a row for
    each time a batch took a file, with a NULL ``committed_at`` if it crashed.  An
    affected day is replaced as a whole by one record for each of its valid lines
    in all files stored so far; the data files of other days are not touched.
    Repairing again changes nothing.  Returns the repaired table.
    """
    stored = commits.where("committed_at is not null").groupBy("file_id").agg(F.count(F.lit(1)).alias("_times"))
    stored = stored.join(files.select("file_id"), "file_id", "left_semi")
    staged = scratch_path(spark, "replayed")
    parse_logs(lines, keep=["file_id"]).join(stored, "file_id").write.parquet(staged)
    records = spark.read.parquet(staged)
    days = records.where("_times > 1").select("date").distinct()
    repaired = records.join(days, "date", "left_semi").select(*EVENT_LOG_COLUMNS)
    repaired.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(table_path)
    return read_event_log(spark, table_path)


def repair_event_log_after_replay(spark: SparkSession, tables_dir: str, table_path: str) -> DataFrame:
    """Repair the event log at ``table_path`` after a restart made the job store files twice."""
    lines = read_table(spark, tables_dir, "log_lines", parallel=True)
    files, commits = (read_table(spark, tables_dir, name) for name in ("landed_files", "ingest_commits"))
    return repair_replayed_days(spark, table_path, lines, files, commits)


# --- DuckDB SQL computing the same results ----------------------------------
PSEUDONYMISE_EVENT_LOG_SQL = f"""
SELECT map_from_entries(list_transform(map_entries(args), lambda e: {{'key': e.key, 'value':
         CASE WHEN e.key IN {E.PERSONAL_KEYS} THEN sha256('example-secret' || e.value) ELSE e.value END}})) AS args,
       date, eventType, logLevel, methodName, requestId
FROM event_log
"""

RECOVER_REJECTED_LINES_SQL = parsed_lines_cte(
    f"(SELECT file_id, line_no, trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(65279)) AS line"
    f" FROM ({REJECTED_LOG_LINES_SQL}))",
    LINE_RE2.replace("[0-9a-f]", "[0-9a-fA-F]"),
) + f"""
SELECT file_id, line_no, {ARGS_MAP_SQL_EXPR} AS args, CAST(ts AS DATE) AS date, eventType, logLevel,
       methodName, lower(requestId) AS requestId
FROM parsed
"""

REPAIR_EVENT_LOG_AFTER_REPLAY_SQL = PARSED_LINES_CTE + f""", stored AS (
  SELECT file_id, count(*) AS times FROM ingest_commits JOIN landed_files USING (file_id) WHERE committed_at IS NOT NULL GROUP BY file_id
), records AS (
  SELECT {ARGS_MAP_SQL_EXPR} AS args, CAST(ts AS DATE) AS date, eventType, logLevel, methodName, requestId, times
  FROM parsed JOIN stored USING (file_id)
), days AS (SELECT DISTINCT date FROM records WHERE times > 1)
SELECT args, date, eventType, logLevel, methodName, requestId FROM records WHERE date IN (SELECT date FROM days)
UNION ALL
SELECT args, date, eventType, logLevel, methodName, requestId FROM event_log
WHERE date IS NULL OR date NOT IN (SELECT date FROM days)
"""
