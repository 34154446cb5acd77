"""Pushed events without redeliveries, each with the number of its deliveries.

Two queries run side by side.  One stores the body of every event at its first
delivery and remembers event numbers only.  The other counts deliveries and
remembers a number, a time and a count for each event.  No body is kept in state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logweave.streaming.aggregates import read_latest, start_update_log
from logweave.streaming.ingest import checkpointed_append

BODIES = T.StructType([T.StructField("event_seq", T.LongType()), T.StructField("body", T.BinaryType())])
DELIVERIES = T.StructType(
    [
        T.StructField("event_seq", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("deliveries", T.LongType()),
    ]
)


def start_dedupe(events: DataFrame, path: str, checkpoint: str, interval: float | None = 10) -> list[StreamingQuery]:
    """Store each event of a stream once; events are the same if their ``event_seq`` is equal.

    Writes ``bodies`` and ``deliveries`` under ``path``; both queries resume from
    ``checkpoint``.  Read the result with :func:`read_deduped`.
    """
    path, checkpoint = path.rstrip("/"), checkpoint.rstrip("/")
    first = events.select("event_seq", "body").dropDuplicates(["event_seq"])
    deliveries = events.groupBy("event_seq").agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("deliveries"))
    return [
        checkpointed_append(first, f"{path}/bodies", f"{checkpoint}/bodies", interval=interval),
        start_update_log(deliveries, f"{path}/deliveries", f"{checkpoint}/deliveries", interval=interval),
    ]


def read_deduped(spark: SparkSession, path: str) -> DataFrame:
    """Every event stored so far with its earliest arrival, its body and its deliveries."""
    bodies = spark.read.schema(BODIES).parquet(f"{path.rstrip('/')}/bodies")
    deliveries = read_latest(spark, f"{path.rstrip('/')}/deliveries", ["event_seq"], DELIVERIES)
    # Bodies come from NULL numbers too, which a plain equality would lose.
    same = bodies["event_seq"].eqNullSafe(deliveries["event_seq"])
    return bodies.join(deliveries, same).select(deliveries["event_seq"], "received_at", "body", "deliveries")
