"""logweave: turn application request logs into queryable Spark tables.

Log lines (from landed text files or pushed binary events) are matched against
the request-log grammar, split into a six-column event record and appended to a
Parquet event-log table by Structured Streaming or batch jobs.  Everything is
expressed with DataFrame column expressions, so the same operators run on tables
and streams, on a laptop and on a cluster.
"""

__version__ = "0.1.0"
