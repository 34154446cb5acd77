"""Event-log maintenance and preview: dedupe, compaction, capped writes, appends, merges."""

import datetime as dt
import os

from pyspark.sql import functions as F

from logweave.operators.eventlog import dedupe_records, new_records_only, preview
from logweave.operators.parse import parse_logs
from logweave.plans import maintenance as M
from logweave.schema import EVENT_LOG
from logweave.sources import fs
from logweave.sources.sinks import write_event_log
from logweave.sources.tables import read_event_log
from tests.compare import rows

D = dt.date(2026, 3, 10)
# Made-up records: replays, a map with the same pairs in another order, all-NULL rows.
RECORDS = [
    ({"a": "1", "b": "2"}, D, "R", "INFO", "m", "r1"),
    ({"b": "2", "a": "1"}, D, "R", "INFO", "m", "r1"),
    ({"a": "1", "b": "2"}, D, "R", "info", "m", "r1"),
    (None, D, "18", "INFO", None, "r2"),
    (None, D, "18", "INFO", None, "r2"),
    ({}, None, "R", "WARN", "m", "r3"),
    (None, None, None, None, None, None),
    (None, None, None, None, None, None),
]


def test_dedupe_keeps_each_record_once_and_is_idempotent(spark):
    df = spark.createDataFrame(RECORDS, EVENT_LOG)
    once = dedupe_records(df)
    assert once.count() == 4
    assert rows(dedupe_records(once)) == rows(once)


def test_compaction_writes_one_file_per_date(spark, scratch):
    df = spark.createDataFrame(RECORDS, EVENT_LOG).repartition(5)
    out = os.path.join(scratch, "by-date")
    M.compact_by_date(df, out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("date="))
    assert folders == ["date=2026-03-10", "date=__HIVE_DEFAULT_PARTITION__"]
    for d in folders:
        assert len(fs.list_data_files(spark, os.path.join(out, d))) == 1
    back = read_event_log(spark, out)
    assert rows(back) == rows(df)
    plan = back.where(F.col("date") == D)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_compaction_spreads_a_day_over_several_files(spark, scratch):
    df = spark.createDataFrame(RECORDS * 50, EVENT_LOG).repartition(5)
    out = os.path.join(scratch, "by-date-3")
    # Adaptive execution would merge this tiny day's partitions into one file.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        M.compact_by_date(df, out, files_per_date=3)
    finally:
        spark.conf.unset(key)
    files = fs.list_data_files(spark, os.path.join(out, "date=2026-03-10"))
    assert 1 < len(files) <= 3
    assert rows(read_event_log(spark, out)) == rows(df)


def test_capped_write_and_double_append(spark, small_tables, scratch):
    capped = M.limit_output_files(spark, small_tables, out=os.path.join(scratch, "capped"))
    assert len(fs.list_data_files(spark, os.path.join(scratch, "capped"))) == 1
    src = read_event_log(spark, os.path.join(small_tables, "event_log.parquet"))
    assert rows(capped) == rows(src)
    twice = M.append_event_log_twice(spark, small_tables, out=os.path.join(scratch, "twice"))
    assert rows(twice) == sorted(rows(src) + rows(src), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_merge_adds_only_new_records_and_is_idempotent(spark, scratch):
    table = os.path.join(scratch, "table")
    stored = spark.createDataFrame(RECORDS[:4], EVENT_LOG)
    write_event_log(stored, table)
    incoming = spark.createDataFrame(RECORDS, EVENT_LOG)
    fresh = new_records_only(stored, incoming)
    assert fresh.count() == 2
    first = M.merge_new_records(spark, table, incoming)
    assert first.count() == 4 + 2
    second = M.merge_new_records(spark, table, incoming)
    assert rows(second) == rows(first)


def test_merge_computes_incoming_records_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("date")
    def counted(date):
        computed.add(1)
        return date

    table = os.path.join(scratch, "computed-once")
    write_event_log(spark.createDataFrame(RECORDS[:4] * 2, EVENT_LOG), table)
    before = set(fs.list_data_files(spark, table))
    incoming = spark.createDataFrame(RECORDS * 2, EVENT_LOG).withColumn("date", counted("date"))
    merged = M.merge_new_records(spark, table, incoming)
    assert computed.value == 2 * len(RECORDS)
    assert before < set(fs.list_data_files(spark, table))
    assert rows(merged) == rows(spark.createDataFrame(RECORDS[:4] * 2 + RECORDS[5:7], EVENT_LOG))


def test_merge_collapses_repeated_stored_records_before_the_join(spark):
    # A replayed batch: the first stored record appears many times.
    stored = spark.createDataFrame(RECORDS[:1] * 200 + RECORDS[1:4], EVENT_LOG)
    incoming = spark.createDataFrame(RECORDS + RECORDS[:1], EVENT_LOG)
    fresh = new_records_only(stored, incoming)
    assert rows(fresh) == rows(spark.createDataFrame(RECORDS[5:7], EVENT_LOG))
    plan = fresh._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join LeftAnti")
    # Both join inputs are aggregates (the distinct records), not raw scans.
    assert plan.count("Aggregate", join_at) >= 2


def test_preview_orders(spark):
    df = spark.createDataFrame(RECORDS * 3, EVENT_LOG).repartition(4)
    assert preview(df, 5, order_by=[]).count() == 5
    by_level = [r.logLevel for r in preview(df, 30, order_by=[F.col("logLevel").desc_nulls_last()]).collect()]
    assert by_level == sorted([r[3] for r in RECORDS * 3 if r[3] is not None], reverse=True) + [None] * 6
    fixed = preview(df, 8).collect()
    assert fixed == preview(df.repartition(3), 8).collect()
    assert [r.requestId for r in fixed] == [None] * 6 + ["r1", "r1"]
    plan = preview(df, 5)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_merge_takes_stamps_of_any_year(spark, scratch):
    stamps = ["00000010101112345", "99991231250000000", "20260310101112345"]
    lines = [(f"{s} INFO - R 0a1b2c3d-0000-4000-8000-00000000abcd",) for s in stamps]
    records = parse_logs(spark.createDataFrame(lines, "line string"))
    table = os.path.join(scratch, "any-year")
    write_event_log(records.limit(0), table)
    assert M.merge_new_records(spark, table, records).count() == 3
    assert M.merge_new_records(spark, table, records).count() == 3


def test_repair_replaces_only_days_of_replayed_files(spark, scratch, small_tables):
    log, table = read_event_log(spark, f"{small_tables}/event_log.parquet"), os.path.join(scratch, "by-day")
    M.compact_by_date(log, table)
    tables = {t: spark.read.parquet(f"{small_tables}/{t}.parquet") for t in ("log_lines", "landed_files", "ingest_commits")}
    # Of all files, one was stored twice.
    one = tables["ingest_commits"].where("committed_at is not null").orderBy("file_id").limit(1)
    commits = tables["ingest_commits"].dropDuplicates(["file_id"]).withColumn("committed_at", F.lit(1)).union(one.withColumn("committed_at", F.lit(1)))
    before = set(fs.list_data_files(spark, table))
    repaired = M.repair_replayed_days(spark, table, tables["log_lines"], tables["landed_files"], commits)
    days = {r.date for r in parse_logs(tables["log_lines"].join(one, "file_id", "left_semi")).select("date").distinct().collect()}
    kept = {f for f in before if not any(f"date={d}/" in f for d in days)}
    assert kept and kept <= set(fs.list_data_files(spark, table)) and not (before - kept) & set(fs.list_data_files(spark, table))
    other = lambda df: df.where(~F.coalesce(F.col("date").isin(days), F.lit(False)))
    once = rows(repaired)
    assert rows(other(repaired)) == rows(other(log))
    assert rows(M.repair_replayed_days(spark, table, tables["log_lines"], tables["landed_files"], commits)) == once
