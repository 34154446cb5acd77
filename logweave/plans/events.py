"""Jobs over the pushed ``agent_events`` table."""

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import events as V
from logweave.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "agent_events")


def decode_event_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event body decoded as one UTF-8 text line, never failing."""
    return V.decode_bodies(_events(spark, tables_dir))


def invalid_utf8_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose body is not well-formed UTF-8, with their host and bad bytes."""
    return V.invalid_utf8_events(_events(spark, tables_dir))


def redelivered_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events delivered more than once, with the spread of their arrivals."""
    return V.redelivered_events(_events(spark, tables_dir))


REDELIVERED_EVENTS_SQL = """
SELECT event_seq, count(*) AS deliveries, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, count(DISTINCT body) = 1 AS same_body
FROM agent_events GROUP BY event_seq HAVING count(*) >= 2
"""
