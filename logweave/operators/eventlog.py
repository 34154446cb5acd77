"""Reports over the stored event-log table.

Each function takes the event-log DataFrame (six columns) and returns a report.
Aggregations group on low-cardinality keys and rely on Spark's partial
(map-side) aggregation, so a hot method, user or request id is pre-aggregated in
every task before the shuffle and never lands whole in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.args import args_sort_key, flatten_args
from logweave.functions.text import render_record
from logweave.schema import EVENT_LOG_COLUMNS

USER_KEY = "userId"


def user_id(args: Column | None = None) -> Column:
    """The ``userId`` argument of a record (exact key), NULL when absent."""
    return F.try_element_at(F.col("args") if args is None else args, F.lit(USER_KEY))


def is_error_level(level: Column) -> Column:
    """Level equals ERROR ignoring ASCII case; NULL level is not an error."""
    return F.coalesce(level.rlike(r"(?i)\Aerror\z"), F.lit(False))


def record_key(df: DataFrame) -> list[Column]:
    """Columns that identify a record for equality: the map as sorted pairs."""
    return [args_sort_key(F.col("args")).alias("_args_key")] + [
        F.col(c) for c in EVENT_LOG_COLUMNS if c != "args"
    ]


def scan_date_range(df: DataFrame, first: str, last: str) -> DataFrame:
    """Records whose date lies in ``[first, last]``; the filter reaches the scan."""
    return df.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def daily_counts_by_level_type(df: DataFrame) -> DataFrame:
    """Rows per (date, logLevel, eventType); NULL is a group of its own."""
    return df.groupBy("date", "logLevel", "eventType").agg(F.count(F.lit(1)).alias("rows"))


def method_calls_per_day(df: DataFrame) -> DataFrame:
    """Calls and distinct request ids per (date, methodName)."""
    return (
        df.where(F.col("methodName").isNotNull())
        .groupBy("date", "methodName")
        .agg(F.count(F.lit(1)).alias("calls"), F.countDistinct("requestId").alias("requests"))
    )


def top_methods_per_day(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most-called methods of each day, ties by name."""
    calls = (
        df.where(F.col("date").isNotNull() & F.col("methodName").isNotNull())
        .groupBy("date", "methodName")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    w = Window.partitionBy("date").orderBy(F.col("calls").desc(), F.col("methodName").asc())
    return (
        calls.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("date", F.col("rank").cast("int").alias("rank"), "methodName", "calls")
    )


def error_share_by_method(df: DataFrame) -> DataFrame:
    """Calls, error-level calls and their share per method."""
    return (
        df.where(F.col("methodName").isNotNull())
        .groupBy("methodName")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(is_error_level(F.col("logLevel"))).alias("errors"),
        )
        .withColumn("error_share", F.col("errors").cast("double") / F.col("calls"))
    )


def args_key_usage(df: DataFrame) -> DataFrame:
    """How many records of each method carry each argument key."""
    return (
        df.where(F.size("args") > 0)
        .select("methodName", F.explode(F.map_keys("args")).alias("arg_key"))
        .groupBy("methodName", "arg_key")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def daily_active_users(df: DataFrame) -> DataFrame:
    """Distinct users (``userId`` argument) and their calls per day."""
    return (
        df.select("date", user_id().alias("user_id"))
        .where(F.col("user_id").isNotNull())
        .groupBy("date")
        .agg(F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("calls"))
    )


def top_users_by_calls(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most calls; ties by user id as text."""
    top = (
        df.select(user_id().alias("user_id"))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("calls"))
        .orderBy(F.col("calls").desc(), F.col("user_id").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("calls").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "calls")


def repeated_request_ids(df: DataFrame) -> DataFrame:
    """Request ids on two or more records, with how many distinct records.

    Records are told apart by the SHA-256 of their JSON form, so only digests
    are shuffled.
    """
    record = F.to_json(F.struct(*[c.alias(f"c{i}") for i, c in enumerate(record_key(df))]))
    return (
        df.where(F.col("requestId").isNotNull())
        .groupBy("requestId", F.sha2(record, 256).alias("_record"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min("date").alias("_first"), F.max("date").alias("_last"))
        .groupBy("requestId")
        .agg(
            F.sum("_n").alias("rows"),
            F.count("_record").alias("distinct_rows"),
            F.min("_first").alias("first_date"),
            F.max("_last").alias("last_date"),
        )
        .where(F.col("rows") >= 2)
    )


def lookup_request(df: DataFrame, request_id: str) -> DataFrame:
    """Every record of one request id (exact match)."""
    return df.where(F.col("requestId") == F.lit(request_id))


def numeric_event_type_counts(df: DataFrame) -> DataFrame:
    """Records per (date, numeric eventType), and how many carry a call."""
    return (
        df.where(F.col("eventType").rlike(r"\A[0-9]+\z"))
        .groupBy("date", "eventType")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("methodName").alias("with_call"))
    )


def approx_distinct_users_per_method(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Calls and a HyperLogLog++ estimate of distinct users per method."""
    return (
        df.select("methodName", user_id().alias("user_id"))
        .where(F.col("methodName").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("methodName")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.approx_count_distinct("user_id", rsd).alias("users_est"),
        )
    )


def approx_distinct_requests_per_day(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct request ids per day."""
    return (
        df.where(F.col("date").isNotNull() & F.col("requestId").isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("requestId", rsd).alias("requests_est"),
        )
    )


def heavy_methods(df: DataFrame, share: float = 0.05) -> DataFrame:
    """Methods holding at least ``share`` of all calls, in one scan.

    Calls are pre-aggregated per method in every task; the grand total is a
    window sum over the (small) per-method result, so the table is read once.
    """
    per_method = (
        df.where(F.col("methodName").isNotNull())
        .groupBy("methodName")
        .agg(F.count(F.lit(1)).alias("calls_est"))
    )
    total = F.sum("calls_est").over(Window.partitionBy())
    return (
        per_method.withColumn("_total", total)
        .where(F.col("calls_est") >= F.lit(share) * F.col("_total"))
        .select("methodName", "calls_est")
    )


def sample_records(df: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Keep each record independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def call_volume_anomalies(df: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Days where a method's calls are ``threshold`` standard deviations off its mean."""
    daily = (
        df.where(F.col("date").isNotNull() & F.col("methodName").isNotNull())
        .groupBy("methodName", "date")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    w = Window.partitionBy("methodName")
    stats = daily.withColumn("mean_calls", F.avg("calls").over(w)).withColumn(
        "_std", F.stddev_pop("calls").over(w)
    )
    return (
        stats.where(F.col("_std") > 0)
        .withColumn("z", (F.col("calls") - F.col("mean_calls")) / F.col("_std"))
        .where(F.abs("z") >= threshold)
        .select("methodName", "date", "calls", "mean_calls", "z")
    )


def preview(df: DataFrame, n: int = 20, order_by: list | None = None) -> DataFrame:
    """The first ``n`` records, as a top-n (each task keeps ``n`` rows, no full sort).

    ``order_by=None`` orders by the whole record (request id first), so the
    preview is the same on every run; a list of column names or Columns gives
    another order; ``[]`` takes the first ``n`` rows the scan yields, in no
    defined order, which reads the least.
    """
    if order_by is None:
        order_by = [
            F.col("requestId").asc_nulls_first(),
            F.col("date").asc_nulls_first(),
            F.col("logLevel").asc_nulls_first(),
            F.col("eventType").asc_nulls_first(),
            F.col("methodName").asc_nulls_first(),
            flatten_args(F.col("args")).asc_nulls_first(),
        ]
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.limit(n).select(*EVENT_LOG_COLUMNS)


def render_records(df: DataFrame) -> DataFrame:
    """One multi-line trace text per record."""
    return df.select(
        render_record(
            F.col("args"),
            F.col("date"),
            F.col("eventType"),
            F.col("logLevel"),
            F.col("methodName"),
            F.col("requestId"),
        ).alias("text")
    )


def dedupe_records(df: DataFrame) -> DataFrame:
    """Drop the old writer's empty records and keep each distinct record once.

    Records compare on all six columns with NULL equal to NULL and maps equal
    when they hold the same pairs.  Running it on its own output changes nothing.
    """
    keyed = df.where(F.col("requestId").isNotNull()).withColumn("_args_key", args_sort_key(F.col("args")))
    subset = ["_args_key"] + [c for c in EVENT_LOG_COLUMNS if c != "args"]
    return keyed.dropDuplicates(subset).select(*EVENT_LOG_COLUMNS)


def new_records_only(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Distinct incoming records that equal no stored record (null-safe, maps by pairs).

    Both sides are made distinct before the anti join.  ``dropDuplicates`` is
    combined map-side, so a record the table holds many times (a replayed
    batch) reaches the join as one row instead of loading one join task.  Only
    stored records of the dates that occur in ``incoming`` are compared.
    """
    def keyed(df):
        return df.select(*EVENT_LOG_COLUMNS).withColumn("_args_key", args_sort_key(F.col("args")))

    cols = ["_args_key"] + [c for c in EVENT_LOG_COLUMNS if c != "args"]
    inc = keyed(incoming).dropDuplicates(cols)
    days = incoming.select(F.col("date").alias("_day")).distinct()
    stored = stored.join(days, F.col("date").eqNullSafe(F.col("_day")), "left_semi")
    old = keyed(stored).dropDuplicates(cols).select(*[F.col(c).alias(f"_old_{c}") for c in cols])
    cond = [inc[c].eqNullSafe(old[f"_old_{c}"]) for c in cols]
    return inc.join(old, cond, "left_anti").select(*EVENT_LOG_COLUMNS)


def user_retention_by_cohort(df: DataFrame) -> DataFrame:
    """How many users of each first day have calls again, by the number of days since.

    A user's calls are first reduced to the days they fall on, inside every task,
    so the busiest user is one row for each day afterwards.
    """
    days = df.select(user_id().alias("user_id"), "date").where("user_id is not null and date is not null").distinct()
    cohort = F.min("date").over(Window.partitionBy("user_id"))
    active = (
        days.withColumn("cohort", cohort)
        .groupBy("cohort", F.date_diff("date", "cohort").alias("days_after"))
        .agg(F.count(F.lit(1)).alias("users"))
    )
    # Every user of a cohort has a call on its first day.
    everyone = F.max(F.when(F.col("days_after") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_users", everyone).withColumn("share", F.col("users") / F.col("cohort_users"))


#: Arguments that name a person or what belongs to one.
PERSONAL_KEYS = ("userId", "targetId", "phone", "deviceId", "token")


def pseudonymise(df: DataFrame, secret: str, keys: tuple[str, ...] = PERSONAL_KEYS) -> DataFrame:
    """Records whose arguments ``keys`` hold pseudonyms instead of their values.

    A pseudonym is the SHA-256 of the secret followed by the value, so a value has
    the same one under every key and in every copy made with the secret, while
    nobody without it can look a value up.  NULL values and NULL or empty maps
    stay as they are.
    """
    def hide(key: Column, value: Column) -> Column:
        return F.when(key.isin(*keys), F.sha2(F.concat(F.lit(secret), value), 256)).otherwise(value)

    return df.withColumn("args", F.transform_values("args", hide))
