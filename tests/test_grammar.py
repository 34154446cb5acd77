"""Line grammar, stamps and payload pairs on hand-written cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logweave.functions import log_timestamp, stamp_out_of_range
from logweave.functions.args import arg_pairs, args_map
from logweave.operators.parse import parse_logs, rejected_lines, valid_lines

T = "20240305101112345"
U = "0a1b2c3d-0000-4000-8000-00000000abcd"

# Each case: line -> (logLevel, eventType, methodName, args) or None when rejected.
CASES = [
    (f"{T} INFO - R {U}", ("INFO", "R", None, None)),
    (f"{T} INFO - R {U} ping - {{}}", ("INFO", "R", "ping", {})),
    (f"{T} warn R {U} ping{{a:1}}", ("warn", "R", "ping", {"a": "1"})),
    (f"{T} INFO -007 {U} ping - {{a:1}}", ("INFO", "007", "ping", {"a": "1"})),
    (f"{T} INFO18 {U}", ("INFO1", "8", None, None)),
    (f"{T} ERROR {U}", ("ERRO", "R", None, None)),
    (f"{T} INFO - R {U} ping - {{a:1}} b:2}}", ("INFO", "R", "ping", {"a": "1", "b": "2"})),
    (f"{T}\tINFO\t-\tR\t{U}", ("INFO", "R", None, None)),
    (f"{T} INFO {U}", None),
    (f"{T} INFO - X {U}", None),
    (f"{T} INFO - -18 {U}", None),
    (f"{T} INFO - R {U.upper()}", None),
    (f"2024030510111234 INFO - R {U}", None),
    (f"{T} INFO - R {U} ping", None),
    (f"{T} INFO - R {U} {{a:1}}", None),
    (f" {T} INFO - R {U}", None),
    (f"{T} INFO - R {U} ", None),
    (f"{T} INFO - R {U}\n", None),
    (f"{T} INFO - R {U}\r", None),
    (f"{T} INFO - R {U} ping - {{a:\n1}}", None),
    (f"{T} INFO - R {U} ping - {{a: 1\u2028}}", None),
    ("", None),
    (None, None),
]


def _lines(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "id int, line string")


def test_edge_cases(spark):
    df = _lines(spark, [c[0] for c in CASES])
    got = {r.id: r for r in parse_logs(df, keep=["id"]).collect()}
    for i, (_, expected) in enumerate(CASES):
        if expected is None:
            assert i not in got, CASES[i][0]
        else:
            r = got[i]
            assert (r.logLevel, r.eventType, r.methodName, r.args) == expected, CASES[i][0]
            assert r.date == dt.date(2024, 3, 5)
            assert r.requestId == U


def test_valid_and_rejected_partition_input(spark):
    df = _lines(spark, [c[0] for c in CASES])
    valid = {r.id for r in valid_lines(df).collect()}
    rejected = {r.id for r in rejected_lines(df).collect()}
    assert valid.isdisjoint(rejected)
    assert valid | rejected == set(range(len(CASES)))
    assert valid == {i for i, c in enumerate(CASES) if c[1] is not None}


PAYLOADS = [
    ('a : 1, "b":"x"', {"a": "1", "b": "x"}),
    ('"a":1,"b":2,"a":3', {"a": "3", "b": "2"}),
    ('"a":6.55', {"a": "6"}),
    ('"a":-5,"b":"+1"', {}),
    ('"a":"","b":1', {"b": "1"}),
    ('"ids":[1,2]', {}),
    ('"a":{"b":1}', {"b": "1"}),
    ('"a":"red fox"', {"a": "red"}),
    ('"a":"café"', {"a": "caf"}),
    ('"first-name":"x"', {"name": "x"}),
    ('"a":null,"b":true', {"a": "null", "b": "true"}),
    ('"t":"12:30:45"', {"t": "12", "30": "45"}),
    ("", {}),
    (None, None),
]


def test_payload_maps(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PAYLOADS)], "id int, p string")
    got = {r.id: r.m for r in df.select("id", args_map(F.col("p")).alias("m")).collect()}
    for i, (p, expected) in enumerate(PAYLOADS):
        assert got[i] == expected, p


def test_pairs_keep_order_and_repeats(spark):
    df = spark.createDataFrame([('"userId":"old","userId":42, x : y',)], "p string")
    pairs = df.select(F.inline(arg_pairs(F.col("p")))).collect()
    assert [(r.pos, r.key, r.value) for r in pairs] == [(0, "userId", "old"), (1, "userId", "42"), (2, "x", "y")]


STAMPS = [
    ("20240305101112345", dt.datetime(2024, 3, 5, 10, 11, 12, 345000), False),
    ("20230230101112345", dt.datetime(2023, 3, 2, 10, 11, 12, 345000), True),
    ("20231301000000000", dt.datetime(2024, 1, 1), True),
    ("20240300000000000", dt.datetime(2024, 2, 29), True),
    ("20231231240000000", dt.datetime(2024, 1, 1), True),
    ("20231231235960000", dt.datetime(2024, 1, 1), True),
    ("20260332000000000", dt.datetime(2026, 4, 1), True),
    ("20260000120000000", dt.datetime(2025, 11, 30, 12), True),
    ("20240229235959999", dt.datetime(2024, 2, 29, 23, 59, 59, 999000), False),
    ("20260308023000000", dt.datetime(2026, 3, 8, 2, 30), False),
    ("20261101013000000", dt.datetime(2026, 11, 1, 1, 30), False),
    ("20260329023000000", dt.datetime(2026, 3, 29, 2, 30), False),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "America/New_York", "Europe/Berlin", "Asia/Kolkata"])
def test_stamps_roll_over_in_any_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(s,) for s, _, _ in STAMPS], "s string")
        got = df.select("s", log_timestamp(F.col("s")).alias("ts"), stamp_out_of_range(F.col("s")).alias("odd")).collect()
        assert [(r.ts, r.odd) for r in got] == [(ts, odd) for _, ts, odd in STAMPS]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
