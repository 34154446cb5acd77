"""Job settings: from properties-file entries to effective settings per profile."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Property names the ingestion job reads, and the defaults it ships with.
APP_NAME_KEY = "spark.appname"
CHECKPOINT_ENABLED_KEY = "spark.checkpoint.enabled"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BATCH_INTERVAL_KEY = "spark.stream.batch_interval"
OUTPUT_FILES_KEY = "dataset.coalesce_partition"
OUTPUT_PATH_KEY = "hdfs.path"

DEFAULT_APP_NAME = "SparkFlumeStreaming"
DEFAULT_CHECKPOINT_DIR = "hdfs://localhost:9000/user/flume-spark/checkpoint"
DEFAULT_OUTPUT_PATH = "hdfs://localhost:9000/user/flume-spark/eventlog"
DEFAULT_BATCH_INTERVAL_S = 10
DEFAULT_OUTPUT_FILES = 1

_KEYS = [
    APP_NAME_KEY,
    CHECKPOINT_ENABLED_KEY,
    CHECKPOINT_DIR_KEY,
    BATCH_INTERVAL_KEY,
    OUTPUT_FILES_KEY,
    OUTPUT_PATH_KEY,
]


def _integer(value: Column) -> Column:
    """A signed decimal integer, else NULL (also NULL when it overflows INT)."""
    return F.when(value.rlike(r"\A[+-]?[0-9]+\z"), value.try_cast("int"))


def resolve_job_settings(entries: DataFrame) -> DataFrame:
    """One row of effective settings per profile, and whether the job can start.

    ``entries`` has ``profile``, ``line_no``, ``name`` and ``value`` (NULL for a
    comment line).  The last entry of a name wins; leading blanks of a value are
    dropped as a properties file does, trailing ones are kept.  Absent names
    take the shipped defaults.  A profile is invalid when the batch interval or
    the output file count is not an integer of at least 1.
    """
    latest = (
        entries.where(F.col("value").isNotNull() & F.col("name").isin(_KEYS))
        .groupBy("profile", "name")
        .agg(F.max_by("value", "line_no").alias("value"))
        .withColumn("value", F.regexp_replace("value", r"\A[ \t\f]+", ""))
    )
    pivot = latest.groupBy("profile").agg(
        *[F.max(F.when(F.col("name") == k, F.col("value"))).alias(k) for k in _KEYS]
    )
    profiles = entries.select("profile").distinct()
    s = profiles.join(pivot, "profile", "left")
    enabled = F.col(f"`{CHECKPOINT_ENABLED_KEY}`")
    interval_raw = F.col(f"`{BATCH_INTERVAL_KEY}`")
    files_raw = F.col(f"`{OUTPUT_FILES_KEY}`")
    interval = F.when(interval_raw.isNull(), F.lit(DEFAULT_BATCH_INTERVAL_S)).otherwise(_integer(interval_raw))
    files = F.when(files_raw.isNull(), F.lit(DEFAULT_OUTPUT_FILES)).otherwise(_integer(files_raw))
    return s.select(
        "profile",
        F.coalesce(F.col(f"`{APP_NAME_KEY}`"), F.lit(DEFAULT_APP_NAME)).alias("app_name"),
        F.when(enabled.isNull(), F.lit(True))
        .otherwise(F.coalesce(enabled.rlike(r"(?i)\Atrue\z"), F.lit(False)))
        .alias("checkpoint_enabled"),
        F.coalesce(F.col(f"`{CHECKPOINT_DIR_KEY}`"), F.lit(DEFAULT_CHECKPOINT_DIR)).alias("checkpoint_dir"),
        interval.cast("int").alias("batch_interval_s"),
        files.cast("int").alias("output_files"),
        F.coalesce(F.col(f"`{OUTPUT_PATH_KEY}`"), F.lit(DEFAULT_OUTPUT_PATH)).alias("output_path"),
        F.coalesce((interval >= 1) & (files >= 1), F.lit(False)).alias("valid"),
    )


class InvalidSettings(ValueError):
    """A settings profile the ingestion job cannot start with."""


def ingest_arguments(profile) -> dict:
    """Keyword arguments for :func:`logweave.streaming.ingest.ingest_stream` from one resolved profile.

    ``profile`` is a row of :func:`resolve_job_settings`.  The output path
    becomes the table path, the checkpoint folder is used only when
    checkpointing is enabled (``None`` selects the per-batch mode), the batch
    interval and the output file cap carry over, and the app name names the
    query.  An invalid profile is refused.
    """
    if not profile["valid"]:
        raise InvalidSettings(f"profile {profile['profile']!r} cannot start the job")
    return {
        "path": profile["output_path"],
        "checkpoint": profile["checkpoint_dir"] if profile["checkpoint_enabled"] else None,
        "interval": profile["batch_interval_s"],
        "max_files": profile["output_files"],
        "name": profile["app_name"],
    }
