"""Per-micro-batch actions and reports.

A report action writes its rows for batch ``N`` into ``<path>/batch=N`` with
overwrite, so a batch replayed after a failure replaces its own rows instead of
adding them twice.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.functions.grammar import is_valid_line
from logweave.operators.parse import parse_logs
from logweave.sources import fs
from logweave.streaming.triggers import with_trigger

BatchAction = Callable[[DataFrame, int], None]


def skip_empty(action: BatchAction) -> BatchAction:
    """Wrap a batch action so that a batch without rows does nothing."""

    def guarded(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        action(batch, batch_id)

    return guarded


def for_each_batch(
    stream: DataFrame,
    action: BatchAction,
    checkpoint: str | None = None,
    interval: float | None = 10,
    name: str | None = None,
    skip_empty_batches: bool = True,
) -> StreamingQuery:
    """Run a batch action on every micro-batch of a stream.

    ``action(batch_df, batch_id)`` sees each micro-batch as a plain DataFrame.
    Without a checkpoint a restart starts from scratch; with one, a batch that
    failed is replayed with the same id, so actions should be idempotent per id.
    """
    fn = skip_empty(action) if skip_empty_batches else action
    writer = stream.writeStream.foreachBatch(fn)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, interval).start()


def write_batch_report(report: DataFrame, path: str, batch_id: int) -> None:
    report.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
        f"{path.rstrip('/')}/batch={batch_id}"
    )


def start_report(
    stream: DataFrame,
    report: Callable[[DataFrame, int], DataFrame],
    path: str,
    checkpoint: str,
    interval: float | None = 10,
    name: str | None = None,
) -> StreamingQuery:
    """Run ``report`` on every non-empty batch and keep its rows under ``path``."""

    def action(batch: DataFrame, batch_id: int) -> None:
        write_batch_report(report(batch, batch_id), path, batch_id)

    return for_each_batch(stream, action, checkpoint, interval, name)


def read_reports(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All report rows written so far (``batch_id`` included)."""
    if not fs.list_data_files(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*[f.split()[0] for f in schema.split(",")])


def lines_read_per_file(batch: DataFrame, batch_id: int) -> DataFrame:
    """How many lines the batch read from each file (needs ``file_path``)."""
    return batch.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines_read"))


def parse_counts_per_file(batch: DataFrame, batch_id: int) -> DataFrame:
    """Parsed and rejected lines per file of the batch (needs ``file_path``)."""
    valid = is_valid_line(F.col("line"))
    return batch.groupBy("file_path").agg(
        F.count_if(valid).alias("parsed"), F.count_if(~valid).alias("rejected")
    )


def guarded_ingest_report(table_path: str) -> Callable[[DataFrame, int], DataFrame]:
    """Per batch: append its records under ``<table>/batch=N`` and report files written."""

    def report(batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        out = f"{table_path.rstrip('/')}/batch={batch_id}"
        parse_logs(batch).write.mode("overwrite").parquet(out)
        written = len(fs.list_data_files(spark, out))
        return (
            batch.select("file_path")
            .distinct()
            .withColumn("written_files", F.lit(written).cast("bigint"))
        )

    return report
