"""Per-user behaviour: call transitions, sessions and contact communities.

A user's calls are ordered in time, but one user may own a large share of all
calls, so no plan partitions by user alone.  Calls are split into
``(user, time bucket)`` partitions; order-dependent values are computed inside
each bucket and stitched across bucket boundaries with a small per-bucket
summary (one row per user and bucket).

Buckets are minutes by default: a month of one user's calls is split over up
to 43,200 keys instead of 720 hourly ones, while the summary a user's
stitching window reads stays at one row per busy minute.  ``bucket``
is their length in seconds; results depend neither on it nor on the session's
time zone.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.stamps import epoch_micros, micros_between

ORDER = ["ts", "file_id", "line_no"]


def _bucketed(calls: DataFrame, bucket: int) -> DataFrame:
    return calls.withColumn("_bucket", F.floor(epoch_micros(F.col("ts")) / (bucket * 1_000_000)))


def method_transitions(calls: DataFrame, bucket: int = 60) -> DataFrame:
    """Counts of each method followed by the next method of the same user.

    ``calls`` has ``user_id``, ``methodName``, ``ts``, ``file_id``, ``line_no``;
    a user's calls are ordered by ``ts``, then ``file_id`` and ``line_no``.
    """
    b = _bucketed(calls, bucket)
    inner_w = Window.partitionBy("user_id", "_bucket").orderBy(*ORDER)
    inner = b.select(
        F.lag("methodName").over(inner_w).alias("from_method"),
        F.col("methodName").alias("to_method"),
    ).where(F.col("from_method").isNotNull())
    order_key = F.struct(*[F.col(c) for c in ORDER])
    edges = b.groupBy("user_id", "_bucket").agg(
        F.min_by("methodName", order_key).alias("_first"),
        F.max_by("methodName", order_key).alias("_last"),
    )
    across_w = Window.partitionBy("user_id").orderBy("_bucket")
    across = edges.select(
        F.lag("_last").over(across_w).alias("from_method"), F.col("_first").alias("to_method")
    ).where(F.col("from_method").isNotNull())
    return (
        inner.unionByName(across)
        .groupBy("from_method", "to_method")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def user_sessions(calls: DataFrame, gap_minutes: int = 30, bucket: int = 60) -> DataFrame:
    """Activity sessions: a silence of ``gap_minutes`` or more starts a new one.

    ``calls`` has ``user_id`` and ``ts``.  Returns one row per session with its
    first and last timestamp and its number of calls.
    """
    gap_us = int(gap_minutes) * 60 * 1_000_000
    b = _bucketed(calls.select("user_id", "ts"), bucket)
    inner_w = Window.partitionBy("user_id", "_bucket").orderBy("ts")
    starts = b.withColumn(
        "_start",
        F.coalesce(
            (micros_between(F.lag("ts").over(inner_w), F.col("ts")) >= gap_us).cast("int"),
            F.lit(0),
        ),
    )
    # Per bucket: its time span and the session starts inside it.
    per_bucket = starts.groupBy("user_id", "_bucket").agg(
        F.min("ts").alias("_min_ts"), F.max("ts").alias("_max_ts"), F.sum("_start").alias("_inner")
    )
    across_w = Window.partitionBy("user_id").orderBy("_bucket")
    prev_max = F.lag("_max_ts").over(across_w)
    per_bucket = per_bucket.withColumn(
        "_opens",
        F.when(prev_max.isNull(), 1)
        .when(micros_between(prev_max, F.col("_min_ts")) >= gap_us, 1)
        .otherwise(0),
    )
    per_bucket = per_bucket.withColumn(
        "_before",
        F.coalesce(
            F.sum(F.col("_opens") + F.col("_inner")).over(
                across_w.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("user_id", "_bucket", "_opens", "_before")
    running = F.sum("_start").over(inner_w.rowsBetween(Window.unboundedPreceding, 0))
    numbered = starts.withColumn("_running", running).join(per_bucket, ["user_id", "_bucket"])
    session_no = F.col("_before") + F.col("_opens") + F.col("_running")
    return (
        numbered.groupBy("user_id", session_no.alias("_session"))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count(F.lit(1)).alias("calls"),
        )
        .select("user_id", "session_start", "session_end", "calls")
    )


def peak_contacts(contacts: DataFrame, minutes: int = 60, bucket: int = 3600) -> DataFrame:
    """For each user, the most different targets within ``minutes`` from any of their calls, and when that began.

    ``contacts`` has ``user_id``, ``target_id`` and ``ts``.  A window opens at
    every call.  A call counts in the windows that open after the same target's
    previous call, and not so early that they end before it; that is, between two
    moments.  So one running sum of such beginnings and ends over a user's time
    gives the targets of every window, and no pair of calls is ever formed.  The
    sum is taken within buckets of ``bucket`` seconds, then over them.
    """
    span = int(minutes) * 60_000_000
    calls = contacts.select("user_id", "target_id", epoch_micros(F.col("ts")).alias("_at"), "ts").distinct()
    previous = F.lag("_at").over(Window.partitionBy("user_id", "target_id").orderBy("_at"))
    opens = F.greatest(previous, F.col("_at") - span)
    changes = calls.withColumn("_opens", opens).select(
        "user_id",
        F.inline(F.array(
            F.struct(F.col("_opens").alias("_at"), F.lit(1).alias("_change"), F.lit(None).cast("timestamp_ntz").alias("ts")),
            F.struct("_at", F.lit(-1).alias("_change"), "ts"),
        )),
    )
    moments = changes.groupBy("user_id", "_at").agg(F.sum("_change").alias("_change"), F.max("ts").alias("ts"))
    moments = moments.withColumn("_bucket", F.floor(F.col("_at") / (bucket * 1_000_000)))
    earlier = Window.partitionBy("user_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = moments.groupBy("user_id", "_bucket").agg(F.sum("_change").alias("_sum"))
    sums = sums.select("user_id", "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("user_id", "_bucket").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    running = moments.withColumn("_within", F.coalesce(F.sum("_change").over(within), F.lit(0))).where("ts is not null")
    counted = running.join(sums, ["user_id", "_bucket"]).withColumn("_targets", F.col("_before") + F.col("_within"))
    best = F.max(F.struct("_targets", (-F.col("_at")).alias("_early"), "ts"))
    return counted.groupBy("user_id").agg(best.alias("_best")).select(
        "user_id", F.col("_best._targets").alias("peak_targets"), F.col("_best.ts").alias("peak_start")
    )
