"""The skeleton job: consume and decode a stream, write nothing, count it."""

import threading
import time
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from logweave.streaming.triggers import with_trigger

_METRICS = "drained"


class _Counter(StreamingQueryListener):
    """Sums the rows observed per batch of every query from its progress events.

    All queries are counted, since events may arrive before the caller knows
    the id of the query it started.
    """

    def __init__(self):
        self.counts = defaultdict(lambda: {"events": 0, "batches": 0, "last": -1})
        self.lock = threading.Lock()

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        row = p.observedMetrics.get(_METRICS)
        with self.lock:
            count = self.counts[str(p.id)]
            count["last"] = max(count["last"], p.batchId)
            if row is not None and row["events"]:
                count["events"] += int(row["events"])
                count["batches"] += 1

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass


def drain_stream(lines: DataFrame, interval: float | None = 1, timeout_s: float = 60) -> DataFrame:
    """Run ``lines`` into the no-op sink until drained; return what passed through.

    The result is one row: ``events_seen`` (rows consumed) and ``batches``
    (non-empty micro-batches).  Rows are counted with ``observe``, which Spark
    computes inside the same pass that consumes them.  If the count of a batch
    does not arrive within ``timeout_s`` seconds, this raises ``TimeoutError``.
    """
    spark: SparkSession = lines.sparkSession
    counter = _Counter()
    spark.streams.addListener(counter)
    try:
        observed = lines.observe(_METRICS, F.count(F.lit(1)).alias("events"))
        writer = with_trigger(observed.writeStream.format("noop"), interval)
        query = writer.start()
        count = counter.counts[str(query.id)]
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        if query.exception() is not None:
            raise query.exception()
        last = query.lastProgress["batchId"] if query.lastProgress else -1
        deadline = time.time() + timeout_s
        while count["last"] < last:
            if time.time() > deadline:
                raise TimeoutError(f"batch {last} was drained but not reported within {timeout_s} seconds")
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(counter)
    return spark.createDataFrame(
        [(count["events"], count["batches"])], "events_seen bigint, batches bigint"
    )
