"""Stack traces, landing checks, recovery, pseudonyms and retention on made-up rows."""

import datetime as dt
import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from logweave.operators.eventlog import pseudonymise, user_retention_by_cohort
from logweave.operators.lines import error_stack_traces, landing_completeness, merge_by_time, write_merged
from logweave.operators.parse import parse_logs, recover_lines, valid_lines
from logweave.plans.maintenance import recover_records
from logweave.schema import EVENT_LOG
from logweave.sources.tables import read_event_log
from tests.compare import rows

U = "0a1b2c3d-0000-4000-8000-00000000abcd"
RECORD, BAD, AT, CAUSE = f"20260310101112345 ERROR - R {U} ping - {{a:1}}", "agent restarted", "\tat a.B(C.java:1)", "Caused by: x"


def _expected(files):
    out = []
    for file_id, lines in files.items():
        owner, run = None, []
        for no, line in [*lines, (None, BAD)]:
            if line.startswith(("\t", "Caused by:")):
                run.append(line)
                continue
            if run and owner and owner[1] == RECORD:
                out.append((file_id, owner[0], "ERROR", U, "ping", len(run), "\n".join(run)))
            owner, run = (no, line), []
    return sorted(out)


@pytest.mark.parametrize("span", [1, 7, 10_000])
def test_traces_equal_a_plain_loop_wherever_a_file_is_cut(spark, span):
    random.seed(3)
    files = {f: [(2 * i + 1, random.choice([RECORD, BAD, AT, AT, CAUSE])) for i in range(300)] for f in range(3)}
    files[9] = [(1, RECORD)] + [(i, AT) for i in range(2, 60)]  # one trace over many ranges
    files[10] = [(1, AT), (2, CAUSE), (3, "caused by: lower case"), (4, AT), (5, RECORD)]
    df = spark.createDataFrame([(f, no, line) for f, lines in files.items() for no, line in lines], "file_id long, line_no int, line string")
    assert sorted(tuple(r) for r in error_stack_traces(df, span).collect()) == _expected(files)


def test_every_landing_status(spark):
    shipped = [(1, "a", 2, 8), (2, "a", 1, 9), (3, "a", 1, 4), (4, None, 3, None), (5, None, 1, None), (6, "b", 2, 7), (7, "b", 0, 0), (10, "c", 2, None)]
    files = [(1, "z"), (2, "z"), (3, "z"), (4, "h"), (6, "z"), (7, "z"), (8, None), (9, "n"), (10, "z")]
    texts = {1: ["abc", "äb"], 2: ["abc"], 3: ["abc", "d"], 4: ["a", "b"], 6: ["ab", "é"], 9: ["x"], 10: ["a", "b"], 99: ["lost"]}
    got = landing_completeness(
        spark.createDataFrame(shipped, "file_id long, host string, line_count long, byte_count long"),
        spark.createDataFrame(files, "file_id long, host string"),
        spark.createDataFrame([(f, i, t) for f, lines in texts.items() for i, t in enumerate(lines)], "file_id long, line_no int, line string"),
    )
    assert {r.file_id: (r.host, r.sent_lines, r.landed_lines, r.status) for r in got.collect()} == {
        1: ("a", 2, 2, "complete"), 2: ("a", 1, 1, "truncated"), 3: ("a", 1, 2, "longer"), 4: ("h", 3, 2, "truncated"),
        5: (None, 1, None, "missing"), 6: ("b", 2, 2, "truncated"), 7: ("b", 0, 0, "complete"), 8: (None, None, 0, "unannounced"),
        9: ("n", None, 1, "unannounced"), 10: ("c", 2, 2, "complete"),
    }


def test_recovered_lines_were_never_valid(spark, scratch):
    upper = RECORD.replace(U, U.upper()).replace("a:1", "Key:ABC")
    lines = [RECORD, f" \t{RECORD}\r", f"﻿ {RECORD}﻿", upper, f"﻿{upper} ", BAD, "", f"x{RECORD}", RECORD.replace("2026", "026")]
    df = spark.createDataFrame([(1, i, line) for i, line in enumerate(lines)], "file_id long, line_no int, line string")
    table, rest = os.path.join(scratch, "table"), os.path.join(scratch, "rest")
    got = {r.line_no: r for r in recover_records(spark, df, table, rest).collect()}
    assert sorted(got) == [1, 2, 3, 4] and {r.requestId for r in got.values()} == {U}
    assert (got[1].args, got[3].args, got[1].date) == ({"a": "1"}, {"Key": "ABC"}, dt.date(2026, 3, 10))
    assert not set(got) & {r.line_no for r in valid_lines(df).collect()}
    assert rows(read_event_log(spark, table)) == rows(recover_lines(df))
    assert sorted(r.value for r in spark.read.option("lineSep", "\n").text(rest).collect()) == sorted(lines[5:])
    recover_records(spark, df, table, rest)
    assert read_event_log(spark, table).count() == 8


def test_pseudonyms(spark):
    day = dt.date(2026, 3, 10)
    args = [{"userId": "7", "targetId": "8", "n": "7"}, {"userId": "8", "phone": None, "token": ""}, {}, None]
    df = spark.createDataFrame([(a, day, "R", "INFO", "m", "r") for a in args], EVENT_LOG)
    name = lambda value: hashlib.sha256(f"sé{value}".encode()).hexdigest()
    got = pseudonymise(df, "sé")
    assert got.columns == df.columns
    assert [r.args for r in got.collect()] == [
        {"userId": name(7), "targetId": name(8), "n": "7"}, {"userId": name(8), "phone": None, "token": name("")}, {}, None
    ]


def test_retention(spark):
    calls = [("a", 1), ("a", 1), ("a", 3), ("b", 1), ("c", 2), ("c", 3), (None, 1), ("d", None)]
    df = spark.createDataFrame([({"userId": u} if u else {"x": "1"}, d and dt.date(2026, 3, d)) for u, d in calls], "args map<string,string>, date date")
    got = user_retention_by_cohort(df)
    assert rows(got) == rows(user_retention_by_cohort(df.union(df)))
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    assert sorted(tuple(r) for r in got.collect()) == [(first, 0, 2, 2, 1.0), (first, 2, 1, 2, 0.5), (second, 0, 1, 1, 1.0), (second, 1, 1, 1, 1.0)]


@pytest.mark.parametrize("span", [3, 10_000])
def test_merged_log_is_in_order_wherever_files_are_cut(spark, scratch, span):
    random.seed(4)
    at = lambda second: f"20260310101{second:03}000 INFO - R {U}"
    texts = {f: [random.choice([at(100 + random.randrange(60)), AT, BAD, ""]) for _ in range(40)] for f in (1, 2)} | {3: [BAD, AT], 4: [AT, AT, at(100)]}
    rows_ = [(f, i, line) for f, lines in texts.items() for i, line in enumerate(lines)]
    merged = merge_by_time(spark.createDataFrame(rows_, "file_id long, line_no int, line string"), spark.createDataFrame([(1, "h")], "file_id long, host string"), span)
    expected = []
    for f, lines in texts.items():
        stamps = [line[:17] if line.startswith("2026") else None for line in lines]
        for i, line in enumerate(lines):
            near = [s for s in stamps[i::-1] if s] or [s for s in stamps[i:] if s] or ["9"]
            expected.append((near[0], f, i, line))
    expected.sort()
    assert [(r.position, r.file_id, r.line_no, r.line) for r in merged.orderBy("position").collect()] == [(n, *e[1:]) for n, e in enumerate(expected, 1)]
    write_merged(merged, f"{scratch}/log")
    files = sorted(f for f in os.listdir(f"{scratch}/log") if f.startswith("part-"))
    assert "".join(open(f"{scratch}/log/{f}").read() for f in files) == "".join(e[3] + "\n" for e in expected)


def test_merging_by_time_reads_its_lines_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(line):
        read.add(1)
        return line

    lines = spark.createDataFrame([(f, i, AT if i % 3 else BAD) for f in (1, 2) for i in range(20)], "file_id long, line_no int, line string")
    files = spark.createDataFrame([(1, "h")], "file_id long, host string")
    assert merge_by_time(lines.withColumn("line", counted("line")), files, 5).count() == 40
    assert read.value == 40


def test_merged_log_with_nulls_and_repeated_rows(spark):
    at = lambda second: f"202603101012{second:02}000 INFO - R {U}"
    rows_ = [(1, 0, None), (1, 1, at(9)), (1, 1, at(9)), (1, 2, None), (1, None, at(1)), (2, 7, at(5)), (2, 8, ""), (3, 0, None), (3, 1, BAD)]
    lines = spark.createDataFrame(rows_, "file_id long, line_no int, line string")
    # A file listed twice gives each of its lines twice; a line without a number has no place.
    files = spark.createDataFrame([(1, None), (2, "h"), (2, "h")], "file_id long, host string")
    second = [5, 5, 5, 5, 9, 9, 9, 9, None, None]
    place = [(2, 7), (2, 7), (2, 8), (2, 8), (1, 0), (1, 1), (1, 1), (1, 2), (3, 0), (3, 1)]
    got = merge_by_time(lines, files, 2).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 11))
    assert [(r.ts and r.ts.second, r.file_id, r.line_no) for r in got] == [(s, *p) for s, p in zip(second, place, strict=True)]
    assert [r.host for r in got] == ["h"] * 4 + [None] * 6
    assert merge_by_time(lines.limit(0), files).count() == 0
