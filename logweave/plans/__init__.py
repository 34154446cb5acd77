"""Ready-to-run jobs over a folder of Parquet tables (``<dir>/<table>.parquet``).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that write
put their output under the session's checkpoint folder unless given a path.
Where a job's result can be stated exactly in SQL, a DuckDB query computing it
sits beside the job as a ``*_SQL`` constant and the tests compare the two.
"""
