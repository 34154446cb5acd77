"""Per-user operators against brute-force Python on made-up calls."""

import datetime as dt
import random
from collections import Counter

import pytest

from logweave.operators.graph import component_labels
from logweave.operators.lines import hourly_error_share
from logweave.operators.users import method_transitions, peak_contacts, user_sessions

SCHEMA = "user_id string, ts timestamp_ntz, file_id bigint, line_no int, methodName string"


def _calls(seed=3, n=600):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 8, 0, 0)
    users = ["hot"] * 6 + ["u1", "u2", "u3", "10", "9"]
    rows = []
    for i in range(n):
        # Gaps around the 30-minute border and across minute, hour and day buckets.
        minutes = rnd.choice([0, 1, 29, 30, 31, 59, 60, 61, 179, 1440]) + rnd.random()
        ts = base + dt.timedelta(minutes=rnd.randint(0, 3000) + minutes * rnd.randint(0, 1))
        rows.append((rnd.choice(users), ts, rnd.randint(1, 4), i, rnd.choice(["a", "b", "c"])))
    # Exact ties on ts, a gap of exactly 30 minutes and a lone call.
    t = dt.datetime(2026, 3, 9, 10, 59, 59, 999999)
    rows += [("tie", t, 2, 1, "x"), ("tie", t, 1, 5, "y"), ("tie", t + dt.timedelta(minutes=30), 1, 6, "z")]
    rows += [("lone", dt.datetime(2026, 3, 10), 1, 1, "q")]
    return rows


@pytest.mark.parametrize("bucket", [60, 3600])
def test_transitions_match_brute_force(spark, bucket):
    rows = _calls()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.from_method, r.to_method): r.transitions for r in method_transitions(df, bucket=bucket).collect()}
    expected = Counter()
    by_user = {}
    for u, ts, f, l, m in rows:
        by_user.setdefault(u, []).append((ts, f, l, m))
    for calls in by_user.values():
        calls.sort()
        for a, b in zip(calls, calls[1:]):
            expected[(a[3], b[3])] += 1
    assert got == dict(expected)


@pytest.mark.parametrize("bucket", [60, 3600])
def test_sessions_match_brute_force(spark, bucket):
    rows = _calls()
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(
        (r.user_id, r.session_start, r.session_end, r.calls) for r in user_sessions(df, bucket=bucket).collect()
    )
    expected = []
    by_user = {}
    for u, ts, *_ in rows:
        by_user.setdefault(u, []).append(ts)
    for u, times in by_user.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev >= dt.timedelta(minutes=30):
                expected.append((u, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        expected.append((u, start, prev, n))
    assert got == sorted(expected)


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    ids = [str(i) for i in range(60)] + ["hub", "a", "b"]
    edges = [(rnd.choice(ids), rnd.choice(ids)) for _ in range(70)]
    edges += [("hub", str(i)) for i in range(0, 60, 7)]
    edges += [("x", "x"), ("y1", "y2"), ("y2", "y1"), ("y2", "y1")]
    # A long chain, so labels must travel many hops.
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in {v for e in edges for v in e}:
        members.setdefault(find(v), []).append(v)
    expected = {v: min(vs) for vs in members.values() for v in vs}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.label for r in component_labels(df).collect()}
    assert got == expected


@pytest.mark.parametrize("shuffled", [False, True])
def test_components_of_a_long_path(spark, shuffled):
    """The smallest id lies at the far end, or anywhere."""
    ids = list(range(1000, 0, -1))
    if shuffled:
        random.Random(4).shuffle(ids)
    df = spark.createDataFrame(list(zip(ids, ids[1:])), "src int, dst int")
    assert {r.label for r in component_labels(df).collect()} == {1}


def test_results_do_not_depend_on_the_time_zone(spark):
    """Calls around the hour that New York skips on 8 March 2026."""
    calls = [("u", dt.datetime(2026, 3, 8, *hm), 1, i, m) for i, (hm, m) in enumerate([((2, 10), "a"), ((2, 30), "b"), ((3, 10), "c"), ((3, 30), "d")])]
    found = []
    for zone in ("America/New_York", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            df = spark.createDataFrame(calls, SCHEMA)
            lines = spark.createDataFrame(
                [(f"20260308{h:02}1000000 INFO - R 5eed0000-0000-4000-8000-00000000000{h}",) for h in (1, 2, 3)], "line string"
            )
            found.append(
                [
                    sorted(map(str, out.collect()))
                    for out in (method_transitions(df), user_sessions(df), hourly_error_share(lines).selectExpr("cast(hour as string)", "lines"))
                ]
            )
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]
    assert [len(x) for x in found[1]] == [3, 2, 3]


@pytest.mark.parametrize("bucket", [60, 100_000])
def test_peak_contacts_equal_a_count_of_every_window(spark, bucket):
    random.seed(5)
    start = dt.datetime(2026, 3, 10)
    calls = [(random.choice("aaab"), random.randrange(9), start + dt.timedelta(minutes=random.randrange(400))) for _ in range(300)]
    calls += [("c", 1, start), ("c", 2, start + dt.timedelta(hours=1))]  # the hour ends before the second
    got = {r.user_id: (r.peak_targets, r.peak_start) for r in peak_contacts(spark.createDataFrame(calls, "user_id string, target_id int, ts timestamp_ntz"), bucket=bucket).collect()}
    for user in "abc":
        own = [(at, target) for who, target, at in calls if who == user]
        hours = [(-len({t for when, t in own if at <= when < at + dt.timedelta(hours=1)}), at) for at, _ in own]
        assert got[user] == (-min(hours)[0], min(hours)[1])
