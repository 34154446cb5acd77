"""Streaming jobs on small landed files: restarts, empty and reject-only batches."""

import datetime as dt
import os

import pytest

from logweave.operators.parse import parse_logs, rejected_lines
from logweave.sources import fs
from logweave.sources.tables import read_event_stream, read_log_lines
from logweave.streaming import batches as B
from logweave.streaming.dedupe import read_deduped, start_dedupe
from logweave.streaming.drain import drain_stream

U = "0a1b2c3d-0000-4000-8000-00000000abcd"
# Made-up log files: valid lines, a duplicate, rejects, a late line and odd endings.
FILES = {
    "a": [
        f"20260310101112345 INFO - R {U} ping - {{\"userId\":7}}",
        f"20260310101112345 INFO - R {U} ping - {{\"userId\":7}}",
        f"20260310101113000 ERROR -18 {U}",
        "   at com.example.Foo(Foo.java:1)",
        f"20260310101114000 INFO - R {U}\r",
        "",
    ],
    "b": [],
    "c": ["not a log line", f"2026031010111400 INFO - R {U}"],
    "d": [
        f"20260307235959999 warn R {U} send{{a:1, a:2}}",
        f"20260311240000000 INFO -7 {U} late - {{}}",
    ],
}


def land(folder, names, first_ordinal=0):
    os.makedirs(folder, exist_ok=True)
    for i, name in enumerate(names):
        path = os.path.join(folder, f"{name}.log")
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in FILES[name]))
        t = 1_700_000_000 + first_ordinal + i
        os.utime(path, (t, t))


def all_lines(spark, names):
    return spark.createDataFrame([(l,) for n in names for l in FILES[n]], "line string")


def test_lines_read_back_exactly(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(landing, FILES)
    got = sorted(r.line for r in read_log_lines(spark, landing, streaming=False).collect())
    assert got == sorted(l for n in FILES for l in FILES[n])


def test_per_batch_reports(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(landing, FILES)
    stream = read_log_lines(spark, landing, max_files_per_trigger=1, with_file=True)
    counts, ck = os.path.join(scratch, "counts"), os.path.join(scratch, "ck")
    B.start_report(stream, B.parse_counts_per_file, counts, ck, interval=None).awaitTermination()
    got = B.read_reports(spark, counts, "file_path string, parsed bigint, rejected bigint, batch_id bigint").collect()
    by_file = {os.path.basename(r.file_path): (r.parsed, r.rejected) for r in got}
    assert by_file == {"a.log": (3, 3), "c.log": (0, 2), "d.log": (2, 0)}
    assert len({r.batch_id for r in got}) == 3

    table, reports = os.path.join(scratch, "guarded"), os.path.join(scratch, "written")
    B.start_report(
        read_log_lines(spark, landing, max_files_per_trigger=1, with_file=True),
        B.guarded_ingest_report(table), reports, os.path.join(scratch, "ck2"), interval=None,
    ).awaitTermination()
    written = B.read_reports(spark, reports, "file_path string, written_files bigint, batch_id bigint").collect()
    assert sorted(os.path.basename(r.file_path) for r in written) == ["a.log", "c.log", "d.log"]
    assert all(r.written_files >= 1 for r in written)


EVENT_SCHEMA = "event_seq bigint, received_at timestamp_ntz, headers map<string,string>, body binary"


def _land_events(spark, folder, rows_, name):
    spark.createDataFrame(rows_, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_event_dedupe_state_survives_restart(spark, scratch):
    landing, out, ck = (os.path.join(scratch, x) for x in ("events", "log", "ck"))
    t = dt.datetime(2026, 3, 2, 0, 0)
    first = [(1, t, {"host": "h"}, bytearray(b"x")), (2, t, None, bytearray(b"")), (1, t, {"host": "h"}, bytearray(b"x"))]
    second = [(1, t + dt.timedelta(hours=1), {"host": "h"}, bytearray(b"x")), (3, t, None, bytearray(b"y"))]

    def run():
        for q in start_dedupe(read_event_stream(spark, landing), out, ck, interval=None):
            q.awaitTermination()

    _land_events(spark, landing, first, "first")
    run()
    _land_events(spark, landing, second, "second")
    run()
    got = sorted((r.event_seq, r.received_at, bytes(r.body), r.deliveries) for r in read_deduped(spark, out).collect())
    assert got == [(1, t, b"x", 3), (2, t, b"", 1), (3, t, b"y", 1)]
    for query in ("bodies", "deliveries"):  # the state holds no body
        state = spark.read.format("statestore").load(f"{ck}/{query}")
        assert state.count() == 3 and "binary" not in state.select("key", "value").schema.simpleString()


def test_drain_counts_what_passed(spark, scratch):
    landing = os.path.join(scratch, "events")
    t = dt.datetime(2026, 3, 2)
    _land_events(spark, landing, [(i, t, None, bytearray(b"a\xff")) for i in range(5)], "a")
    _land_events(spark, landing, [(i, t, None, bytearray(b"b")) for i in range(3)], "b")
    got = drain_stream(read_event_stream(spark, landing, max_files_per_trigger=1, body_only=True), interval=None).collect()[0]
    assert got.events_seen == 8 and got.batches == 2


def test_a_byte_order_mark_stays_in_its_line(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    valid = f"20260310101112345 INFO - R {U}"
    # Made-up files: with a mark, without a last line feed, with empty lines, and empty ones.
    contents = {"a": f"﻿{valid}\n\n{valid}\r\n", "b": "﻿x", "c": "\n\n", "d": "", "e": "﻿", "f": f"{valid}\n"}
    for name, content in contents.items():
        with open(os.path.join(landing, name), "w", encoding="utf-8", newline="") as f:
            f.write(content)
    expected = sorted(["﻿" + valid, "", valid + "\r", "﻿x", "", "", "﻿", valid])
    assert sorted(r.line for r in read_log_lines(spark, landing, streaming=False, whole_files=True).collect()) == expected
    stream = read_log_lines(spark, landing, whole_files=True, with_file=True, max_files_per_trigger=2)
    stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start(out).awaitTermination()
    got = spark.read.parquet(out).collect()
    assert sorted(r.line for r in got) == expected and {r.file_path[-1] for r in got} == {"a", "b", "c", "e", "f"}
    assert parse_logs(read_log_lines(spark, landing, streaming=False, whole_files=True)).count() == 1
