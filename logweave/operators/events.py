"""Reports over pushed events (``event_seq``, ``received_at``, ``headers``, ``body``)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import bad_utf8_bytes, decode_utf8


def header_host(headers: Column | None = None) -> Column:
    """The shipper's ``host`` header; NULL when headers are NULL or lack it."""
    return F.try_element_at(F.col("headers") if headers is None else headers, F.lit("host"))


def decode_events(df: DataFrame, col: str = "body") -> DataFrame:
    """Replace the binary ``col`` of any event DataFrame by its decoded ``line``.

    Works on tables and streams; other columns are kept.
    """
    rest = [c for c in df.columns if c != col]
    return df.select(*rest, decode_utf8(F.col(col)).alias("line"))


def decode_bodies(events: DataFrame) -> DataFrame:
    """Each event's body as one text line (lossless where well-formed)."""
    return events.select("event_seq", "received_at", decode_utf8(F.col("body")).alias("line"))


def invalid_utf8_events(events: DataFrame) -> DataFrame:
    """Events whose body is not well-formed UTF-8, with the bytes replaced."""
    return events.where(~F.is_valid_utf8(F.col("body").cast("string"))).select(
        "event_seq",
        "received_at",
        header_host().alias("host"),
        bad_utf8_bytes(F.col("body")).alias("bad_bytes"),
    )


def redelivered_events(events: DataFrame) -> DataFrame:
    """Events delivered two or more times, with the spread of their arrivals.

    Bodies are compared by their SHA-256, so none is shuffled.
    """
    digest = F.sha2("body", 256)
    return (
        events.groupBy("event_seq")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            (F.min(digest) == F.max(digest)).alias("same_body"),
        )
        .where(F.col("deliveries") >= 2)
    )
