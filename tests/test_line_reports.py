"""Reject reasons, templates, repeated lines and resent files on made-up lines."""

import datetime as dt

from pyspark.sql import functions as F

from logweave.operators.lines import (
    log_template_clusters,
    reject_reason,
    reject_reason_counts,
    reject_reasons_by_host_day,
    repeated_lines,
    resent_files,
)

T = "20240305101112345"
U = "0a1b2c3d-0000-4000-8000-00000000abcd"
# Made-up rejected lines, each breaking a known rule first.
REASONS = [
    ("", "empty line"),
    (f" {T} INFO - R {U}", "leading whitespace"),
    (f"2024030510111234 INFO - R {U}", "no 17-digit stamp"),
    ("   at com.example.Foo.bar(Foo.java:42)", "leading whitespace"),
    ("Exception in thread main", "no 17-digit stamp"),
    (f"{T}INFO - R {U}", "no 17-digit stamp"),
    (f"{T} - R {U}", "no level word"),
    (f"{T} INFO - X {U}", "no event type"),
    (f"{T} INFO - -18 {U}", "no event type"),
    (f"{T} INFO - R {U.upper()}", "request id not lower-case"),
    (f"{T} INFO - R 0a1b2c3d-0000", "malformed request id"),
    (f"{T} INFO - R {U} ", "trailing whitespace"),
    (f"{T} INFO - R {U}\r", "trailing whitespace"),
    (f"{T} INFO - R {U} ping", "text after request id without a call"),
    (f"{T} INFO - R {U} {{a:1}}", "text after request id without a call"),
    (f"{T} INFO - R {U} ping - {{a:\u20281}}", "line break inside the payload"),
    (f"{T} INFO - R {U}", None),
]


def test_first_broken_rule(spark):
    df = spark.createDataFrame([(i, l) for i, (l, _) in enumerate(REASONS)], "i int, line string")
    got = {r.i: r.reason for r in df.select("i", reject_reason(F.col("line")).alias("reason")).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(REASONS)}


def test_reason_counts_per_host(spark):
    lines = spark.createDataFrame(
        [(1, 1, ""), (1, 2, ""), (2, 1, "junk"), (3, 1, f"{T} INFO - R {U}")], "file_id bigint, line_no int, line string"
    )
    files = spark.createDataFrame([(1, "h1"), (2, None), (3, "h1")], "file_id bigint, host string")
    got = sorted((r.host or "", r.reason, r.lines) for r in reject_reason_counts(lines, files).collect())
    assert got == [("", "no 17-digit stamp", 1), ("h1", "empty line", 2)]


def test_reasons_by_host_and_landing_day_match_a_plain_count(spark):
    lines = [(f, n, l) for f in (1, 2, 3, 4, 5) for n, (l, _) in enumerate(REASONS)]
    # File 5 is not in the files table; files 1 and 2 share a host and day.
    files = [
        (1, "h1", dt.datetime(2024, 3, 5, 23, 59, 59)),
        (2, "h1", dt.datetime(2024, 3, 5, 0, 0, 0)),
        (3, "h1", dt.datetime(2024, 3, 6, 0, 0, 0)),
        (4, None, dt.datetime(2024, 3, 6, 1, 0, 0)),
    ]
    landed = {f: (h, t.date()) for f, h, t in files}
    expected = {}
    for f, n, _ in lines:
        reason = REASONS[n][1]
        if reason is not None:
            key = (*landed.get(f, (None, None)), reason)
            expected[key] = expected.get(key, 0) + 1
    got = reject_reasons_by_host_day(
        spark.createDataFrame(lines, "file_id bigint, line_no int, line string"),
        spark.createDataFrame(files, "file_id bigint, host string, landed_at timestamp_ntz"),
    )
    assert got.columns == ["host", "day", "reason", "lines"]
    assert {(r.host, r.day, r.reason): r.lines for r in got.collect()} == expected


def test_repeated_lines_match_a_plain_count(spark):
    # Made-up lines: a hot line in every file, repeats inside one file, empty and NULL lines.
    data = []
    for f in range(1, 6):
        data += [(f, n, "heartbeat") for n in range(40)]
        data += [(f, 100 + n, f"{T} INFO - R {U} ping - {{id: {f}}}") for n in range(f)]
        data += [(f, 200, ""), (f, 201, None), (f, 202, f"only in file {f}")]
    got = repeated_lines(spark.createDataFrame(data, "file_id bigint, line_no int, line string"))
    expected = {}
    for f, _, line in data:
        if line:
            n, files = expected.get(line, (0, set()))
            expected[line] = (n + 1, files | {f})
    want = {line: (n, len(files)) for line, (n, files) in expected.items() if n >= 2}
    assert {r.line: (r.occurrences, r.files) for r in got.collect()} == want


def test_templates_group_lines_that_differ_in_variables(spark):
    lines = spark.createDataFrame(
        [
            (1, 1, "   at com.example.Svc.call(Svc.java:41)"),
            (2, 1, "   at com.example.Svc.call(Svc.java:97)"),
            (2, 2, f"worker 7 failed for {U} after 3.5s"),
            (3, 1, "worker 12 failed for 5eed0000-0000-4000-8000-0000000000a1 after 10s"),
            (3, 2, f"{T} INFO - R {U}"),
        ],
        "file_id bigint, line_no int, line string",
    )
    got = {r.template: (r.lines, r.files) for r in log_template_clusters(lines).collect()}
    assert got == {"at com.example.Svc.call(Svc.java:<NUM>)": (2, 2), "worker <NUM> failed for <ID> after <NUM>s": (2, 2)}


def test_resent_files_are_verified_copies(spark):
    rows = [(1, 1, "a"), (1, 2, "b"), (2, 1, "a"), (2, 2, "b"), (3, 1, "b"), (3, 2, "a"), (4, 1, "a"), (4, 2, "b"), (5, 1, "a")]
    lines = spark.createDataFrame(rows, "file_id bigint, line_no int, line string")
    t = dt.datetime(2026, 3, 2)
    files = spark.createDataFrame(
        [(1, t + dt.timedelta(hours=2)), (2, t), (3, t), (4, t + dt.timedelta(hours=2)), (5, t), (6, t)],
        "file_id bigint, landed_at timestamp_ntz",
    )
    got = sorted((r.file_id, r.original_id) for r in resent_files(lines, files).collect())
    assert got == [(1, 2), (4, 2)]
