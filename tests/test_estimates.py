"""Estimating reports stay within their stated error against exact answers."""

import bisect
import math
import os

from pyspark.sql import functions as F

from logweave.operators.eventlog import user_id
from logweave.operators.lines import landing_lag_quantiles, late_lines
from logweave.operators.parse import extract_call
from logweave.plans import eventlog, lines


def test_payload_length_quantiles_hit_their_ranks(spark, small_tables):
    calls = extract_call(spark.read.parquet(os.path.join(small_tables, "log_lines.parquet")))
    lengths = {}
    for r in calls.where(F.col("methodName").isNotNull()).select("methodName", F.char_length("payload").alias("n")).collect():
        lengths.setdefault(r.methodName, []).append(r.n)
    got = {r.methodName: r for r in lines.approx_payload_length_quantiles(spark, small_tables).collect()}
    assert set(got) == set(lengths)
    for method, values in lengths.items():
        values.sort()
        n = len(values)
        assert got[method].lines == n
        for q, v in ((0.5, got[method].p50), (0.9, got[method].p90), (0.99, got[method].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1), (method, q)


def test_distinct_estimates_within_ten_percent(spark, small_tables):
    log = spark.read.parquet(os.path.join(small_tables, "event_log.parquet"))
    exact = {
        r.methodName: r.u
        for r in log.where(F.col("methodName").isNotNull() & user_id().isNotNull())
        .groupBy("methodName").agg(F.countDistinct(user_id()).alias("u")).collect()
    }
    for r in eventlog.approx_distinct_users_per_method(spark, small_tables).collect():
        e = exact[r.methodName]
        assert r.users_est == e if e <= 1 else abs(r.users_est - e) <= 0.1 * e
    exact_days = {
        r.date: r.n
        for r in log.where(F.col("date").isNotNull() & F.col("requestId").isNotNull())
        .groupBy("date").agg(F.countDistinct("requestId").alias("n")).collect()
    }
    for r in eventlog.approx_distinct_requests_per_day(spark, small_tables).collect():
        assert abs(r.requests_est - exact_days[r.date]) <= 0.1 * exact_days[r.date]


def test_heavy_methods_and_sample_size(spark, small_tables):
    log = spark.read.parquet(os.path.join(small_tables, "event_log.parquet"))
    calls = log.where(F.col("methodName").isNotNull())
    n = calls.count()
    exact = {r.methodName: r["count"] for r in calls.groupBy("methodName").count().collect()}
    heavy = {r.methodName: r.calls_est for r in eventlog.approx_heavy_methods(spark, small_tables).collect()}
    assert {m for m, c in exact.items() if c >= 0.05 * n} <= set(heavy)
    assert all(exact[m] >= 0.04 * n and abs(c - exact[m]) <= 0.01 * n for m, c in heavy.items())
    total = log.count()
    sample = eventlog.sample_event_log(spark, small_tables)
    k = sample.count()
    assert abs(k - 0.01 * total) <= 4 * math.sqrt(0.0099 * total)


def test_landing_lag_quantiles_stand_at_their_rank(spark, small_tables):
    lines, files = (spark.read.parquet(f"{small_tables}/{t}.parquet") for t in ("log_lines", "landed_files"))
    lags = {}
    for r in late_lines(lines, files, threshold_s=float("-inf")).collect():
        lags.setdefault((r.host, r.landed_at.date()), []).append(r.lag_s)
    got = landing_lag_quantiles(lines, files).collect()
    assert {(r.host, r.day): r.lines for r in got} == {group: len(all_) for group, all_ in lags.items()}
    for r in got:
        group = sorted(lags[r.host, r.day])
        for share, lag in ((0.5, r.p50_lag_s), (0.9, r.p90_lag_s), (0.99, r.p99_lag_s)):
            low, high = bisect.bisect_left(group, lag) + 1, bisect.bisect_right(group, lag)
            assert low <= high and low - 1 <= share * len(group) + 1e-9 and share * len(group) <= high + 1
