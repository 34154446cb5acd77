"""Reports over raw log lines and the files they landed in.

``lines`` is a DataFrame with ``file_id``, ``line_no`` and ``line``; ``files``
has ``file_id``, ``host``, ``path`` and ``landed_at``.  Joins between them are
on ``file_id`` (one row per file on the files side), so a hot host or method
never skews a join key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions import grammar as G
from logweave.functions.stamps import epoch_micros, log_timestamp, micros_between, stamp_out_of_range
from logweave.operators.parse import extract_call, parse_fields
from logweave.session import scratch_path
from logweave.sources.tables import computed_once

POS = ["file_id", "line_no"]


def lag_seconds(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microseconds, zone-free for NTZ values."""
    return micros_between(earlier, later).cast("double") / 1e6


def stamp_rollover_lines(lines: DataFrame) -> DataFrame:
    """Valid lines whose stamp has an out-of-range field, with the rolled timestamp."""
    return (
        parse_fields(lines)
        .where(stamp_out_of_range(F.col("stamp")))
        .select(*POS, "stamp", "ts")
    )


def payload_length_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile payload length (code points) per method.

    ``percentile_approx`` keeps a bounded sketch per method and task, so a hot
    method costs no more memory than a rare one; its rank error is at most
    ``1/accuracy`` of the group size.
    """
    q = F.percentile_approx(F.char_length("payload"), [0.5, 0.9, 0.99], accuracy)
    return (
        extract_call(lines)
        .where(F.col("methodName").isNotNull())
        .groupBy("methodName")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select(
            "methodName",
            "lines",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def rejects_by_file(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines and rejected lines per landed file; empty files get zeros."""
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~G.is_valid_line(F.col("line"))).alias("rejected"),
    )
    joined = files.select("file_id", "host").join(per_file, "file_id", "left")
    n = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    r = F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_id",
        "host",
        n.alias("lines"),
        r.alias("rejected"),
        F.when(n > 0, r.cast("double") / n).alias("reject_share"),
    )


def _valid_with_landing(lines: DataFrame, files: DataFrame) -> DataFrame:
    parsed = parse_fields(lines).select(*POS, "ts")
    return parsed.join(files.select("file_id", "host", "landed_at"), "file_id").withColumn(
        "lag_s", lag_seconds(F.col("landed_at"), F.col("ts"))
    )


def late_lines(lines: DataFrame, files: DataFrame, threshold_s: float = 10800) -> DataFrame:
    """Valid lines that landed more than ``threshold_s`` seconds after their stamp."""
    return (
        _valid_with_landing(lines, files)
        .where(F.col("lag_s") > threshold_s)
        .select(*POS, "host", "ts", "landed_at", "lag_s")
    )


def landing_lag_by_host_day(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Valid lines, mean and largest landing lag per host and landing day."""
    return (
        _valid_with_landing(lines, files)
        .groupBy("host", F.to_date("landed_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg("lag_s").alias("avg_lag_s"),
            F.max("lag_s").alias("max_lag_s"),
        )
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Non-empty line texts on two or more rows, with occurrences and files.

    Copies are counted per file inside each task first, so a line that is
    written very often crosses the shuffle once per task and file.
    """
    return (
        lines.where(F.col("line") != "")
        .groupBy("line", "file_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("line")
        .agg(F.sum("_n").alias("occurrences"), F.count("file_id").alias("files"))
        .where(F.col("occurrences") >= 2)
    )


def resent_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Files that repeat an earlier file line for line, with the file they copy.

    Each file gets an order-sensitive fingerprint (line count and two 64-bit
    XOR-folded hashes of ``(line_no, line)``), computed with partial
    aggregation, so no file's lines are ever gathered in one place.  Files that
    share a fingerprint are matched to the earliest landed one, and every
    candidate pair is then verified line by line with a join on
    ``(file, line_no)``, so a hash collision can never report a false copy.
    """
    prints = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("_h1"),
        F.bit_xor(F.xxhash64("line", "line_no", F.lit("logweave"))).alias("_h2"),
    )
    ordered = prints.join(files.select("file_id", "landed_at"), "file_id")
    group = Window.partitionBy("_n", "_h1", "_h2")
    first = F.min_by(F.col("file_id"), F.struct("landed_at", "file_id")).over(group)
    candidates = ordered.withColumn("original_id", first).where(
        F.col("file_id") != F.col("original_id")
    ).select("file_id", "original_id", "_n")
    copy_lines = candidates.join(lines, "file_id").select(
        "file_id", "original_id", "_n", "line_no", F.col("line").alias("_copy")
    )
    # Only the lines of files that some candidate copies are read back; the
    # semi join on their ids (one row per original) keeps the comparison from
    # shuffling every line of the table when copies are rare.
    originals = candidates.select(F.col("original_id").alias("file_id")).distinct()
    orig_lines = lines.join(originals, "file_id", "left_semi").select(
        F.col("file_id").alias("original_id"), "line_no", F.col("line").alias("_orig")
    )
    matched = (
        copy_lines.join(orig_lines, ["original_id", "line_no"])
        .where(F.col("_copy") == F.col("_orig"))
        .groupBy("file_id", "original_id", "_n")
        .agg(F.count(F.lit(1)).alias("_same"))
    )
    return matched.where(F.col("_same") == F.col("_n")).select("file_id", "original_id")


# Prefixes of the grammar, in the order a line is read.  The first prefix a
# rejected line fails to match names the rule it breaks.
_WS = r"\s+"
_SEP = r"\s*-?\s*"
_UUID = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
_UUID_ANY_CASE = r"(?i:" + _UUID + r")"
_HEAD = r"\A\d{17}" + _WS + r"\w+" + _SEP + r"(R|\d+)" + _WS + _UUID
_REASONS = [
    ("empty line", r"\A\z", True),
    ("leading whitespace", r"\A\s", True),
    ("no 17-digit stamp", r"\A\d{17}(\s|\z)", False),
    ("no whitespace after stamp", r"\A\d{17}\s", False),
    ("no level word", r"\A\d{17}" + _WS + r"\w", False),
    ("no event type", r"\A\d{17}" + _WS + r"\w+" + _SEP + r"(R|\d+)", False),
    ("no whitespace after event type", r"\A\d{17}" + _WS + r"\w+" + _SEP + r"(R|\d+)\s", False),
    (
        "request id not lower-case",
        r"\A\d{17}" + _WS + r"\w+" + _SEP + r"(R|\d+)" + _WS + _UUID_ANY_CASE,
        None,
    ),
    ("malformed request id", _HEAD, False),
    ("trailing whitespace", r"\s\z", True),
    ("text after request id without a call", _HEAD + r"(\s+\w+" + _SEP + r"\{|\z)", False),
    ("line break inside the payload", _HEAD + r"\s+\w+" + _SEP + r"\{[^\n\r\u0085\u2028\u2029]*\}\z", False),
]


def reject_reason(line: Column) -> Column:
    """The first grammar rule a rejected line breaks (NULL for a valid line).

    Rules are tested as ever longer prefixes of the grammar; a rule marked
    ``True`` fires when its pattern matches, ``False`` when it does not match.
    The lower-case rule fires when the id matches only when case is ignored.
    """
    expr = F.lit("other")
    for name, pattern, fires_on_match in reversed(_REASONS):
        hit = line.rlike(pattern)
        if fires_on_match is True:
            cond = hit
        elif fires_on_match is False:
            cond = ~hit
        else:
            cond = hit & ~line.rlike(_HEAD)
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return F.when(~G.is_valid_line(line), expr)


def _reasons_per_file(lines: DataFrame) -> DataFrame:
    # Counted per file first, so the join with the files sees one row per
    # file and reason, however many lines a hot file or host holds.
    rejected = lines.where(~G.is_valid_line(F.col("line"))).select(
        "file_id", reject_reason(F.col("line")).alias("reason")
    )
    return rejected.groupBy("file_id", "reason").agg(F.count(F.lit(1)).alias("lines"))


def reject_reason_counts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Rejected lines per landing host and first broken rule."""
    return (
        _reasons_per_file(lines)
        .join(files.select("file_id", "host"), "file_id", "left")
        .groupBy("host", "reason")
        .agg(F.sum("lines").cast("bigint").alias("lines"))
    )


def reject_reasons_by_host_day(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Rejected lines per landing host, landing day and first broken rule.

    A shipper that starts sending foreign output shows up as a reason that
    appears on its host from one landing day on.  Lines of a file missing from
    ``files`` count under a NULL host and day.
    """
    landed = files.select("file_id", "host", F.to_date("landed_at").alias("day"))
    return (
        _reasons_per_file(lines)
        .join(landed, "file_id", "left")
        .groupBy("host", "day", "reason")
        .agg(F.sum("lines").cast("bigint").alias("lines"))
    )


# Variable parts of foreign log output, replaced by placeholders in this order
# (specific forms first, so a UUID is not read as hex and digits).
_TEMPLATE_RULES = [
    (r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}", "<ID>"),
    (r"\"[^\"]*\"", "<STR>"),
    (r"\b0x[0-9a-fA-F]+\b", "<HEX>"),
    (r"\b[0-9a-fA-F]*[0-9][0-9a-fA-F]*[a-fA-F][0-9a-fA-F]*\b", "<HEX>"),
    (r"\b[0-9a-fA-F]*[a-fA-F][0-9a-fA-F]*[0-9][0-9a-fA-F]*\b", "<HEX>"),
    (r"[-+]?\d+(\.\d+)?", "<NUM>"),
    (r"[ \t]+", " "),
]


def line_template(line: Column) -> Column:
    """A line with its variable parts (ids, numbers, strings, hex) masked."""
    out = line
    for pattern, token in _TEMPLATE_RULES:
        out = F.regexp_replace(out, pattern, token)
    return F.trim(out)


def log_template_clusters(lines: DataFrame) -> DataFrame:
    """Group rejected lines by template: how many, in how many files, one example."""
    rejected = lines.where(~G.is_valid_line(F.col("line")))
    return (
        rejected.select("file_id", "line", line_template(F.col("line")).alias("template"))
        .groupBy("template")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("file_id").alias("files"),
            F.min("line").alias("example"),
        )
    )


def hourly_error_share(lines: DataFrame) -> DataFrame:
    """Valid lines and error-level lines per hour of their own stamp.

    An incident shows as hours whose error share stands far above the rest.
    """
    parsed = parse_fields(lines).select(F.window("ts", "1 hour")["start"].alias("hour"), "logLevel")
    return (
        parsed.groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.coalesce(F.col("logLevel").rlike(r"(?i)\Aerror\z"), F.lit(False))).alias("errors"),
        )
        .withColumn("error_share", F.col("errors").cast("double") / F.col("lines"))
    )


def host_health(lines: DataFrame, files: DataFrame, late_after_s: float = 10800) -> DataFrame:
    """One row per shipping host: what it landed and how clean it was.

    Files, empty files and resent copies; lines, rejected lines and lines that
    landed more than ``late_after_s`` seconds after their stamp, with shares.
    Everything is aggregated per file first, so the per-host step only sees one
    row per file.
    """
    # One regex rewrite per line gives both validity and the stamp; lines are
    # joined to their file's landing time (one row per file) and counted per
    # file in a single aggregate.
    rewritten = computed_once(lines, ["file_id"], [G.rewrite_groups(F.col("line")).alias("_rw"), F.col("line")])
    valid = F.coalesce(F.col("_rw") != F.col("line"), F.lit(False))
    stamped = computed_once(
        rewritten,
        ["file_id"],
        [valid.alias("_valid"), F.when(valid, log_timestamp(G.split_groups(F.col("_rw"))[G.STAMP])).alias("_ts")],
    )
    late = F.col("_valid") & (lag_seconds(F.col("landed_at"), F.col("_ts")) > late_after_s)
    per_file = (
        stamped.join(files.select("file_id", "landed_at"), "file_id", "left")
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.count_if(~F.col("_valid")).alias("_rejected"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("_late"),
        )
    )
    resent = resent_files(lines, files).select("file_id", F.lit(1).alias("_resent"))
    f = (
        files.select("file_id", "host")
        .join(per_file, "file_id", "left")
        .join(resent, "file_id", "left")
    )
    n = F.coalesce(F.col("_lines"), F.lit(0))
    return (
        f.groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(n == 0).alias("empty_files"),
            F.count(F.col("_resent")).alias("resent_files"),
            F.sum(n).cast("bigint").alias("lines"),
            F.sum(F.coalesce(F.col("_rejected"), F.lit(0))).cast("bigint").alias("rejected"),
            F.sum(F.coalesce(F.col("_late"), F.lit(0))).cast("bigint").alias("late_lines"),
        )
        .withColumn("reject_share", F.when(F.col("lines") > 0, F.col("rejected") / F.col("lines")))
        .withColumn("late_share", F.when(F.col("lines") > 0, F.col("late_lines") / F.col("lines")))
    )


def error_stack_traces(lines: DataFrame, span: int = 10_000) -> DataFrame:
    """Stack traces with the position and fields of the valid line that each follows.

    A trace line starts with a tab or with ``Caused by:``.  Consecutive ones
    belong to the line right before them in their file; a trace after a rejected
    line, or at the start of a file, has no record and is left out.

    A file is cut into ranges of ``span`` line numbers, each looked through by a
    task of its own.  A trace that begins a range finds its line in the summary
    of the ranges before it, which holds one line for each.
    """
    is_trace = F.col("line").startswith("\t") | F.col("line").startswith("Caused by:")
    ranges = lines.select(*POS, "line", is_trace.alias("_trace"), F.floor(F.col("line_no") / span).alias("_range"))
    other = F.when(~F.col("_trace"), F.struct("line_no", "line"))
    so_far = Window.partitionBy("file_id", "_range").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    traces = ranges.withColumn("_near", F.last(other, ignorenulls=True).over(so_far)).where("_trace")
    before = Window.partitionBy("file_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    last_lines = ranges.groupBy("file_id", "_range").agg(F.max(other).alias("_last"))
    earlier = last_lines.select("file_id", "_range", F.last("_last", ignorenulls=True).over(before).alias("_far"))
    owned = traces.join(earlier, ["file_id", "_range"]).select(
        "file_id", F.coalesce("_near", "_far").alias("_owner"), F.struct("line_no", "line").alias("_part")
    )
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("_part")), lambda part: part["line"]), "\n")
    runs = (
        owned.where(F.col("_owner").isNotNull())
        .groupBy("file_id", F.col("_owner.line_no").alias("line_no"))
        .agg(F.first("_owner.line").alias("line"), F.count(F.lit(1)).alias("trace_lines"), joined.alias("trace"))
    )
    return parse_fields(runs).select(*POS, "logLevel", "requestId", "methodName", "trace_lines", "trace")


def landing_completeness(shipped: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every file that was announced or has landed, and whether all of it arrived.

    ``shipped`` has ``file_id``, ``host``, ``line_count`` and ``byte_count``.  The
    status is the first that applies: ``unannounced``, ``missing`` (not landed),
    ``truncated`` (fewer lines or bytes than announced), ``longer`` (more of
    either) or ``complete``.  A landed line counts its UTF-8 bytes and its line
    feed; without an announced number of bytes only lines are compared.
    """
    content = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(F.octet_length("line") + F.lit(1)).alias("_bytes")
    )
    landed = files.select("file_id", F.col("host").alias("_host"), F.lit(True).alias("_landed")).join(content, "file_id", "left")
    both = shipped.select("file_id", "host", "line_count", "byte_count", F.lit(True).alias("_sent")).join(landed, "file_id", "full")
    n = F.coalesce("_lines", F.lit(0)).cast("bigint")
    size = F.coalesce("_bytes", F.lit(0))
    status = (
        F.when(F.col("_sent").isNull(), "unannounced")
        .when(F.col("_landed").isNull(), "missing")
        .when((n < F.col("line_count")) | (size < F.col("byte_count")), "truncated")
        .when((n > F.col("line_count")) | (size > F.col("byte_count")), "longer")
        .otherwise("complete")
    )
    return both.select(
        "file_id",
        F.coalesce("host", "_host").alias("host"),
        F.col("line_count").alias("sent_lines"),
        F.when(F.col("_landed"), n).alias("landed_lines"),
        status.alias("status"),
    )


def landing_lag_quantiles(lines: DataFrame, files: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile landing lag of valid lines per host and landing day.

    Each is a lag that occurs in the group, off by at most ``1/accuracy`` of its
    lines in rank.  Tasks keep a sketch of bounded size for each group.
    """
    lags = F.percentile_approx("lag_s", [0.5, 0.9, 0.99], accuracy)
    return (
        _valid_with_landing(lines, files)
        .groupBy("host", F.to_date("landed_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("lines"), lags.alias("_lags"))
        .select("host", "day", "lines", *[F.col("_lags")[i].alias(f"p{p}_lag_s") for i, p in enumerate((50, 90, 99))])
    )


def ingest_latency(files: DataFrame, commits: DataFrame) -> DataFrame:
    """How long landed files waited until their records were stored, per host and landing hour.

    ``commits`` has ``file_id`` and ``committed_at``, NULL for a batch that
    crashed; a file is stored at its first commit.  Files that are still waiting
    count among ``files`` but not among ``stored``.
    """
    first = commits.groupBy("file_id").agg(F.min("committed_at").alias("_stored_at"))
    latency = lag_seconds(F.col("_stored_at"), F.col("landed_at"))
    return (
        files.join(first, "file_id", "left")
        .groupBy("host", F.window("landed_at", "1 hour")["start"].alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count("_stored_at").alias("stored"),
            F.avg(latency).alias("avg_latency_s"),
            F.max(latency).alias("max_latency_s"),
        )
    )


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _minute(ts: Column) -> Column:
    return F.floor(epoch_micros(ts) / 60_000_000)


def merge_by_time(lines: DataFrame, files: DataFrame, span: int = 10_000) -> DataFrame:
    """All lines of all files in the order of their time, numbered from 1 as ``position``.

    A rejected line stands with the nearest valid line above it in its file, or
    below it if there is none above; lines of files without a valid line come
    last.  Equal times are ordered by file and line.

    Files are looked through in ranges of ``span`` line numbers, as in
    :func:`error_stack_traces`.  Lines are numbered within each minute, or each
    file where there is no time, after the count of all earlier ones.

    Parsing costs most, so it is done once: the lines are stored under the session's
    checkpoint folder with the time found for them in their range.  What is known of
    whole ranges and minutes then comes from one row for each minute of a range.
    """
    parsed = computed_once(lines, [*POS, "line"], [G.rewrite_groups(F.col("line")).alias("_rewritten")])
    own = F.when(F.col("_rewritten") != F.col("line"), log_timestamp(F.get(G.split_groups(F.col("_rewritten")), G.STAMP)))
    ranges = computed_once(parsed, [*POS, "line"], [own.alias("_own"), F.floor(F.col("line_no") / span).alias("_range")])
    so_far = Window.partitionBy("file_id", "_range").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    above = F.last("_own", ignorenulls=True).over(so_far)
    found = _stored(ranges.select(*POS, "line", "_range", above.alias("_above")), "lines-with-time")

    timed_no = F.when(F.col("_above").isNotNull(), F.col("line_no"))
    minutes = found.groupBy("file_id", "_range", _minute(F.col("_above")).alias("_minute")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(timed_no).alias("_from"),
        F.max(timed_no).alias("_to"),
        F.min_by("_above", timed_no).alias("_first"),
        F.max_by("_above", timed_no).alias("_last"),
    )
    minutes = _stored(minutes, "minutes-of-ranges")
    edges = minutes.groupBy("file_id", "_range").agg(
        F.min_by("_first", "_from").alias("_first"), F.max_by("_last", "_to").alias("_last")
    )
    in_file = Window.partitionBy("file_id").orderBy("_range")
    far_above = F.last("_last", ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    below = F.first("_first", ignorenulls=True).over(in_file.rowsBetween(0, Window.unboundedFollowing))
    # Stored, its true size is known, so that the lines need no shuffle to join it while it is small.
    edges = _stored(edges.select("file_id", "_range", F.coalesce(far_above, below).alias("_beyond")), "edges-of-ranges")

    def placed(df: DataFrame, time: str, *columns: str) -> DataFrame:
        """``df`` with ``ts`` and ``host``, and the minute or file to number its rows in."""
        df = df.join(edges, ["file_id", "_range"]).join(files.select("file_id", "host"), "file_id", "left")
        df = df.select(F.coalesce(time, "_beyond").alias("ts"), "host", "file_id", *columns)
        untimed_file = F.when(F.col("ts").isNull(), F.col("file_id")).otherwise(0)
        return df.select("*", F.coalesce(_minute(F.col("ts")), F.lit(1 << 62)).alias("_minute"), untimed_file.alias("_file"))

    sizes = placed(minutes, "_first", "_n").groupBy("_minute", "_file").agg(F.sum("_n").alias("_n"))
    # One row for each minute and each file without a time.
    before = F.sum("_n").over(Window.orderBy("_minute", "_file").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("_minute", "_file", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_minute", "_file").orderBy("ts", *POS))
    numbered = placed(found, "_above", "line_no", "line").withColumn("_place", place).join(sizes, ["_minute", "_file"])
    return numbered.select((F.col("_before") + F.col("_place")).alias("position"), "ts", "host", *POS, "line")


def write_merged(merged: DataFrame, path: str) -> None:
    """Write the lines of :func:`merge_by_time` as text files that are in order when read by name."""
    ordered = merged.repartitionByRange("position").sortWithinPartitions("position")
    ordered.select("line").write.mode("errorifexists").option("lineSep", "\n").text(path)
