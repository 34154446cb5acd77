"""Micro-batch triggers and running a query until its input is drained."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, interval: float | None) -> DataStreamWriter:
    """Cut the stream into ``interval``-second batches; ``None`` drains what is there.

    ``None`` uses ``availableNow``: every file present at start is processed
    (respecting per-trigger limits) and the query then stops by itself.
    """
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{float(interval)} seconds")


def drain(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Block until every query has processed all available input, then stop them.

    A query knows that nothing is left only at its next trigger, so all are
    awaited at once: the wait is that of the longest interval, not of their sum.
    """
    if isinstance(queries, StreamingQuery):
        queries = [queries]
    try:
        with ThreadPoolExecutor(max(len(queries), 1)) as pool:
            list(pool.map(lambda q: q.processAllAvailable(), queries))
    finally:
        for q in queries:
            q.stop()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err
