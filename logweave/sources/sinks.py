"""Writing event-log batches as Parquet."""

from pyspark.sql import DataFrame

from logweave.schema import EVENT_LOG_COLUMNS


def limit_output_files(df: DataFrame, max_files: int | None) -> DataFrame:
    """Cap the number of files a write produces; rows are unchanged.

    ``repartition`` rather than ``coalesce``: a coalesce would pull the whole
    upstream stage (parsing included) into ``max_files`` tasks, whereas a
    shuffle keeps the upstream work parallel and only the writers are capped.
    """
    return df if not max_files else df.repartition(int(max_files))


class StreamOwnedFolder(RuntimeError):
    """A batch write was aimed at a folder written by a streaming file sink."""


def _refuse_stream_folder(df: DataFrame, path: str) -> None:
    # Readers of a streaming sink folder trust its metadata log and would never
    # see files a batch job adds beside it.
    from logweave.sources import fs

    if fs.exists(df.sparkSession, f"{path.rstrip('/')}/_spark_metadata"):
        raise StreamOwnedFolder(f"{path} is written by a streaming query; append through that query")


def append_event_log(df: DataFrame, path: str, max_files: int | None = None, partition_by: list[str] | None = None) -> None:
    """Append records to a Parquet event-log folder; never overwrites or dedupes."""
    _refuse_stream_folder(df, path)
    writer = limit_output_files(df.select(*EVENT_LOG_COLUMNS), max_files).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_event_log(df: DataFrame, path: str, max_files: int | None = None, partition_by: list[str] | None = None) -> None:
    """Write records to a new Parquet folder; fails if it already exists."""
    writer = limit_output_files(df.select(*EVENT_LOG_COLUMNS), max_files).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
