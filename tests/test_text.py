"""UTF-8 decoding, bad-byte counts and the record trace format."""

import datetime as dt
import random

from pyspark.sql import functions as F

from logweave.functions.text import bad_utf8_bytes, decode_utf8, render_record
from logweave.operators.events import invalid_utf8_events

# Made-up byte strings: well-formed text, and deliberately corrupted bodies.
BODIES = [
    b"a\xffb",
    b"\xed\xa0\x80",
    b"\xc0\x80",
    b"\xef\xbb\xbfline\r\n",
    b"",
    "café �".encode(),
    b"\xe2\x82",
    b"\xf0\x9f\x98",
    b"\xf0\x9f\x98\x80 ok",
    b"\xe0\xef\xbf\xbd",
    b"two\nlines",
    b"\xf4\x90\x80\x80",
    b"\x80\x80\x80",
]


def _python_bad_bytes(b: bytes) -> int:
    # Count the bytes Python's maximal-subpart decoder replaces.
    bad, i = 0, 0
    while i < len(b):
        try:
            b[i:].decode("utf-8")
            break
        except UnicodeDecodeError as e:
            bad += e.end - e.start
            i += e.end
    return bad


def _random_bodies(n=300, seed=7):
    rnd = random.Random(seed)
    pool = [b"\xff", b"\xc3", b"\xa9", b"\xe2\x82\xac", b"\xed\xa0\x80", b"a", b" ", b"\xef\xbf\xbd", b"\xf0\x9f", b"\x80"]
    return [b"".join(rnd.choice(pool) for _ in range(rnd.randint(0, 12))) for _ in range(n)]


def test_decode_matches_maximal_subpart_replacement(spark):
    bodies = BODIES + _random_bodies()
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(bodies)], "i int, body binary")
    got = {r.i: (r.line, r.bad) for r in df.select("i", decode_utf8(F.col("body")).alias("line"), bad_utf8_bytes(F.col("body")).alias("bad")).collect()}
    for i, b in enumerate(bodies):
        assert got[i][0] == b.decode("utf-8", errors="replace"), b
        assert got[i][1] == _python_bad_bytes(b), b


def test_invalid_events_report(spark):
    rows = [
        (1, dt.datetime(2026, 3, 2), {"host": "h1"}, bytearray(b"ok")),
        (2, dt.datetime(2026, 3, 2), None, bytearray(b"a\xffb")),
        (3, dt.datetime(2026, 3, 2), {"source": "x"}, bytearray(b"\xed\xa0\x80")),
        (4, dt.datetime(2026, 3, 2), {"host": "h2"}, bytearray(b"\xef\xbb\xbf\x01")),
    ]
    df = spark.createDataFrame(rows, "event_seq bigint, received_at timestamp_ntz, headers map<string,string>, body binary")
    got = sorted((r.event_seq, r.host, r.bad_bytes) for r in invalid_utf8_events(df).collect())
    assert got == [(2, None, 1), (3, None, 3)]


def test_render_layout(spark):
    df = spark.createDataFrame(
        [
            (None, dt.date(2026, 3, 5), "21", "INFO", None, "5eed0000-0000-4000-8000-0000000000b2"),
            ({"b": "2", "a": "1"}, dt.date(2026, 3, 5), "R", "warn", "ping", "x"),
            ({}, None, None, None, None, None),
            ({"k": None, "a": "1"}, None, None, None, None, None),
        ],
        "args map<string,string>, date date, eventType string, logLevel string, methodName string, requestId string",
    )
    texts = [r.t for r in df.select(render_record(*[F.col(c) for c in df.columns]).alias("t")).collect()]
    assert texts[0] == (
        "EventLog [\n date: 2026-03-05\n logLevel: INFO\n eventType: 21\n"
        " requestId: 5eed0000-0000-4000-8000-0000000000b2\n methodName: null\n args: null\n]\n"
    )
    assert " args: {a=1, b=2}\n" in texts[1]
    assert texts[2].endswith(" methodName: null\n args: {}\n]\n") and " date: null\n" in texts[2]
    assert " args: {a=1, k=null}\n" in texts[3]
