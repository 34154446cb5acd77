"""Plan shape: parsing stays narrow and JVM-side; filters and pruning reach the scan."""

import os

from logweave.operators.parse import parse_logs
from logweave.plans import eventlog, lines


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_parse_has_no_shuffle_and_no_python(spark, small_tables):
    scan = spark.read.parquet(os.path.join(small_tables, "log_lines.parquet"))
    plan = _physical(parse_logs(scan, keep=["file_id", "line_no"]))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_under_split_scans_are_spread_before_parsing(spark, small_tables):
    # One row group means one scan task; the grammar filter must run after the
    # round-robin exchange, not be pushed back into that single task.
    plan = _physical(lines.parse_log_lines(spark, small_tables))
    scan_side = plan.split("RoundRobinPartitioning")[1]
    assert "RLIKE" not in scan_side


def test_filters_on_parsed_fields_do_not_recompute_the_parse(spark, small_tables):
    from pyspark.sql import functions as F

    df = lines.parse_log_lines(spark, small_tables).where(F.col("methodName") == "ping")
    assert _optimized(df).count("regexp_replace") == 1


def test_each_regex_runs_once_per_line(spark, small_tables):
    opt = _optimized(lines.parse_log_lines(spark, small_tables))
    assert opt.count("regexp_replace") == 1
    assert opt.count("regexp_extract_all") == 2
    # The pair arrays are computed once and only then folded into the map.
    assert "map_from_arrays(_keys" in opt


def test_date_range_is_pushed_to_the_scan(spark, small_tables):
    plan = _physical(eventlog.scan_event_log_date_range(spark, small_tables))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2026-03-10), LessThanOrEqual(date,2026-03-12)]" in plan


def test_reports_read_only_the_columns_they_use(spark, small_tables):
    plan = _physical(eventlog.daily_counts_by_level_type(spark, small_tables))
    assert "ReadSchema: struct<date:date,eventType:string,logLevel:string>" in plan
    plan = _physical(lines.rejects_by_file(spark, small_tables))
    assert "ReadSchema: struct<file_id:bigint,host:string>" in plan


def test_aggregations_combine_before_the_shuffle(spark, small_tables):
    plan = _physical(eventlog.method_calls_per_day(spark, small_tables))
    assert "partial_count" in plan
