"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

#: The stored event-log record.  Columns are kept in alphabetical order with
#: their camelCase names, which is how the table has always been laid out.
EVENT_LOG = T.StructType(
    [
        T.StructField("args", T.MapType(T.StringType(), T.StringType()), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("eventType", T.StringType(), True),
        T.StructField("logLevel", T.StringType(), True),
        T.StructField("methodName", T.StringType(), True),
        T.StructField("requestId", T.StringType(), True),
    ]
)

EVENT_LOG_COLUMNS = [f.name for f in EVENT_LOG.fields]

#: One row per line of a landed text file.
LINE = T.StructType([T.StructField("line", T.StringType(), True)])

#: Pushed events as a receiver gets them; only ``body`` carries log content.
AGENT_EVENT = T.StructType(
    [
        T.StructField("event_seq", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("headers", T.MapType(T.StringType(), T.StringType()), True),
        T.StructField("body", T.BinaryType(), True),
    ]
)

#: The event-stream source only needs the body.
EVENT_BODY = T.StructType([T.StructField("body", T.BinaryType(), True)])
