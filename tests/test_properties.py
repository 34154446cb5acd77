"""Generated lines: Spark's parse equals an independent Python reading of the grammar."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logweave.operators.parse import parse_logs, rejected_lines, valid_lines

WS = "[ \\t\\n\\x0b\\f\\r]"
LINE = re.compile(
    rf"(\d{{17}}){WS}+(\w+){WS}*-?{WS}*(R|\d+){WS}+"
    r"([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})"
    rf"({WS}+(\w+){WS}*-?{WS}*\{{([^\n\r\x85\u2028\u2029]*?)\}})?",
    re.ASCII,
)
PAIR = re.compile(rf'"?(\w+)"?{WS}*:{WS}*"?(\w+)"?', re.ASCII)


def python_record(line):
    m = LINE.fullmatch(line)
    if not m:
        return None
    stamp = m.group(1)
    y, mo, d = int(stamp[:4]), int(stamp[4:6]), int(stamp[6:8])
    h, mi, s, ms = int(stamp[8:10]), int(stamp[10:12]), int(stamp[12:14]), int(stamp[14:])
    months = y * 12 + (mo - 1)
    start = dt.datetime(months // 12, months % 12 + 1, 1)
    ts = start + dt.timedelta(days=d - 1, hours=h, minutes=mi, seconds=s, milliseconds=ms)
    args = None
    if m.group(6) is not None:
        args = {}
        for k, v in PAIR.findall(m.group(7)):
            args[k] = v
    return (args, ts.date(), m.group(3), m.group(2), m.group(6), m.group(4))


U = "0a1b2c3d-0000-4000-8000-00000000abcd"
stamps = st.one_of(
    st.from_regex(r"20[0-9]{15}", fullmatch=True),
    st.from_regex(r"20[0-9]{15}", fullmatch=True),
    st.sampled_from(["20260230101112345", "20261301000000000", "20260300000000000", "20261231240000000", "2026031010111234"]),
)
seps = st.sampled_from([" - ", " -", "-", " ", "\t", "", " -- ", "\n"])
levels = st.sampled_from(["INFO", "ERROR", "warn", "DEBUG1", "I", "INFO1", "ÉRR"])
types = st.sampled_from(["R"] * 4 + ["18", "007", "7"] * 2 + ["X", "-18", "r"])
ids = st.sampled_from([U] * 8 + [U.upper(), U[:-1], U + "f"])
payload_parts = st.sampled_from(
    ['"userId":42', 'a : 1', '"a":6.55', '"b":"+1"', '"ids":[1,2]', '"a":{"b":1}', '"t":"12:30:45"',
     '"x":"café"', '"first-name":"x"', '"a":null', ",", " ", "}", "{", " ", "\r"]
)
calls = st.one_of(
    st.just(""),
    st.builds(lambda m, parts: f" {m} - {{{''.join(parts)}}}", st.sampled_from(["ping", "getX"]), st.lists(payload_parts, max_size=6)),
    st.builds(lambda ws, m, sep, parts: f"{ws}{m}{sep}{{{''.join(parts)}}}",
              st.sampled_from([" ", "  ", "\t", ""]), st.sampled_from(["ping", "getX", "a_b"]), seps,
              st.lists(payload_parts, max_size=6)),
    st.sampled_from([" ping", " {a:1}", " ping - {a:1} ", " ping - {a:1}\n"]),
)
lines = st.builds(lambda a, b, c, d, e, f, g, h: f"{a}{b}{c}{d}{e}{f}{g}{h}",
                  st.sampled_from([""] * 8 + [" "]), stamps, st.sampled_from([" "] * 6 + ["\t", "  ", ""]), levels, seps, types,
                  st.sampled_from([" "] * 6 + ["\t", ""]), st.builds(lambda i, c: i + c, ids, calls))
noise = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=40)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(st.one_of(lines, noise), min_size=1, max_size=60))
def test_parse_matches_python(spark, batch):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(batch)], "i int, line string")
    got = {r.i: (r.args, r.date, r.eventType, r.logLevel, r.methodName, r.requestId) for r in parse_logs(df, keep=["i"]).collect()}
    expected = {i: python_record(l) for i, l in enumerate(batch)}
    assert got == {i: rec for i, rec in expected.items() if rec is not None}
    valid = {r.i for r in valid_lines(df).collect()}
    rejected = {r.i for r in rejected_lines(df).collect()}
    assert valid.isdisjoint(rejected) and valid | rejected == set(range(len(batch)))
