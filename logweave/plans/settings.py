"""The job's settings entry point over the ``job_settings`` table."""

from pyspark.sql import DataFrame, SparkSession

from logweave.operators.settings import (
    DEFAULT_APP_NAME,
    DEFAULT_BATCH_INTERVAL_S,
    DEFAULT_CHECKPOINT_DIR,
    DEFAULT_OUTPUT_FILES,
    DEFAULT_OUTPUT_PATH,
)
from logweave.operators.settings import resolve_job_settings as resolve
from logweave.operators.events import decode_events
from logweave.session import scratch_path
from logweave.sources.tables import read_event_stream, read_table
from logweave.streaming.profiles import run_profiles

# A profile may ask for one file per batch, and one task then writes the whole batch.
EVENT_BATCH_BYTES = 256 << 20


def resolve_job_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective settings of every profile, with defaults and a validity flag."""
    return resolve(read_table(spark, tables_dir, "job_settings"))


def launch_ingest_profiles(
    spark: SparkSession, tables_dir: str, root: str | None = None, batch_bytes: int = EVENT_BATCH_BYTES
) -> DataFrame:
    """Ingest the pushed events once with each valid profile and count what every run stored.

    Tables and checkpoints lie under ``root``, a new folder under the session's
    checkpoint folder unless given, instead of where the profiles say.  A backlog is
    read in batches of about ``batch_bytes`` of event files, at least one file each.
    """
    # A stream can follow a folder but not a file, unless a pattern names it; the table may be either.
    events = read_event_stream(
        spark,
        f"{tables_dir.rstrip('/')}/agent_events.parque[t]",
        body_only=True,
        options={"maxBytesPerTrigger": str(batch_bytes)},
    )
    return run_profiles(read_table(spark, tables_dir, "job_settings"), decode_events(events), root or scratch_path(spark, "profiles"))


RESOLVE_JOB_SETTINGS_SQL = rf"""
WITH latest AS (
  SELECT profile, name, regexp_replace(arg_max(value, line_no), '^[ \t\f]+', '') AS value
  FROM job_settings WHERE value IS NOT NULL GROUP BY profile, name
), p AS (
  SELECT d.profile,
         max(value) FILTER (WHERE name = 'spark.appname') AS app,
         max(value) FILTER (WHERE name = 'spark.checkpoint.enabled') AS ck,
         max(value) FILTER (WHERE name = 'spark.checkpoint.dir') AS ckdir,
         max(value) FILTER (WHERE name = 'spark.stream.batch_interval') AS bi,
         max(value) FILTER (WHERE name = 'dataset.coalesce_partition') AS oc,
         max(value) FILTER (WHERE name = 'hdfs.path') AS outp
  FROM (SELECT DISTINCT profile FROM job_settings) d LEFT JOIN latest l ON d.profile = l.profile
  GROUP BY d.profile
), t AS (
  SELECT *,
    CASE WHEN bi IS NULL THEN {DEFAULT_BATCH_INTERVAL_S} WHEN regexp_full_match(bi, '[+-]?[0-9]+') THEN TRY_CAST(bi AS INT) END AS bis,
    CASE WHEN oc IS NULL THEN {DEFAULT_OUTPUT_FILES} WHEN regexp_full_match(oc, '[+-]?[0-9]+') THEN TRY_CAST(oc AS INT) END AS ocs
  FROM p
)
SELECT profile, coalesce(app, '{DEFAULT_APP_NAME}') AS app_name,
       CASE WHEN ck IS NULL THEN true ELSE lower(ck) = 'true' END AS checkpoint_enabled,
       coalesce(ckdir, '{DEFAULT_CHECKPOINT_DIR}') AS checkpoint_dir,
       bis AS batch_interval_s, ocs AS output_files,
       coalesce(outp, '{DEFAULT_OUTPUT_PATH}') AS output_path,
       coalesce(bis >= 1 AND ocs >= 1, false) AS valid
FROM t
"""
