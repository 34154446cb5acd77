"""Reading tables, landed log files and event landing folders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources import fs
from logweave.schema import AGENT_EVENT, EVENT_LOG, EVENT_LOG_COLUMNS, LINE


def computed_once(df: DataFrame, keep: list[str], columns: list[Column]) -> DataFrame:
    """``keep`` columns plus ``columns``, computed once and fenced off from the optimizer.

    Catalyst pushes a filter through a projection by substituting each column's
    defining expression into the filter.  For an expensive expression (a regex
    parse, an argument map) that means computing it twice, and possibly below
    an exchange.  Emitting the computed values through a one-row ``inline``
    generator keeps them as plain attributes: filters on them stay above it.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Make sure a scan feeds at least ``min_partitions`` tasks.

    A Parquet row group is the smallest split, so a table written as one large
    row group is read by one task however many cores there are.  When the scan
    has fewer partitions than the cluster's default parallelism, rows are
    spread round-robin, behind a generator so that row filters run after the
    exchange, in parallel.  A large table already has many splits and is
    returned unchanged, with no extra shuffle.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return computed_once(df.repartition(want), [], [F.col(c) for c in df.columns])


def read_table(spark: SparkSession, tables_dir: str, name: str, parallel: bool = False) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``.

    ``parallel=True`` spreads an under-split scan (see :func:`spread`) for jobs
    with heavy per-row work such as parsing.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if parallel else df


def read_properties(spark: SparkSession, path: str, profile: str | None = None) -> DataFrame:
    """Settings of one properties file as ``profile``, ``line_no``, ``name`` and ``value`` rows.

    The profile is named after the file unless a name is given.  Comments, escapes
    and continued lines are read as Java reads them; of a repeated name only the
    last value is there.
    """
    properties = fs.read_properties(spark, path)
    profile = profile or path.rstrip("/").rsplit("/", 1)[-1].removesuffix(".properties")
    entries = [(profile, i, name, value) for i, (name, value) in enumerate(sorted(properties.items()), 1)]
    return spark.createDataFrame(entries or [(profile, 1, "", None)], "profile string, line_no int, name string, value string")


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Every appended batch of an event-log folder as one table.

    The fixed schema keeps the stored column order and types, and it also
    reads a folder laid out by ``date`` (the partition value fills the column).
    """
    # A partition column comes last in a scan; restore the stored order.
    return spark.read.schema(EVENT_LOG).parquet(path).select(*EVENT_LOG_COLUMNS)


def read_log_lines(
    spark: SparkSession,
    path: str,
    streaming: bool = True,
    max_files_per_trigger: int | None = None,
    with_file: bool = False,
    options: dict | None = None,
    whole_files: bool = False,
) -> DataFrame:
    """One row per line of the text files under ``path``.

    Lines are split on ``\\n`` only, so a carriage return stays in its line.
    The stream follows the folder: every complete file landed there is read
    once, oldest first.  ``with_file`` adds ``file_path``, the file a line came
    from.  Set ``max_files_per_trigger`` to bound the size of one micro-batch
    (a backlog is otherwise read in one batch).  ``options`` go to Spark's file
    source as they are, e.g. ``cleanSource``/``sourceArchiveDir`` to move
    processed files out of a landing folder that would otherwise grow without
    bound, or ``maxFileAge``.

    A byte-order mark at the start of a file is lost, as Spark's line reader skips
    it.  ``whole_files`` keeps it: each file is then read as one text and cut into
    lines afterwards, so it must fit in a task's memory, and ill-formed UTF-8 comes
    out as U+FFFD.  Use it for rotated logs of up to some hundred megabytes.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(LINE).option("lineSep", "\n")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.text(path, wholetext=whole_files)
    line = F.col("line")
    if whole_files:
        parts = F.split("line", "\n", -1)
        # What follows the last line feed is a line only if it is not empty.
        ended = F.endswith("line", F.lit("\n")) | (F.col("line") == "")
        line = F.explode(F.when(ended, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)).alias("line")
    return df.select(line, F.col("_metadata.file_path").alias("file_path")) if with_file else df.select(line)


def read_event_stream(
    spark: SparkSession,
    path: str,
    streaming: bool = True,
    max_files_per_trigger: int | None = None,
    body_only: bool = False,
    options: dict | None = None,
) -> DataFrame:
    """Pushed events landed as Parquet files under ``path``.

    The schema is fixed (``event_seq``, ``received_at``, ``headers``, ``body``)
    so a new folder needs no inference; ``body_only`` keeps just the bytes.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(AGENT_EVENT)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.parquet(path)
    return df.select("body") if body_only else df
