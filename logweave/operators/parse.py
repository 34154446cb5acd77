"""Line parsing operators.

They take any DataFrame with a string column of log lines (a table or a stream)
and keep its other columns, so positions such as ``file_id``/``line_no`` travel
along.  Parsing is narrow: no shuffle and no Python.  Each line goes through
one regex rewrite that both validates it and carries its groups; the fields
derived from it are emitted through one-row generators (see
:func:`logweave.sources.tables.computed_once`) so later filters on them are not
rewritten into the scan, where they would repeat the parse.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions import grammar as G
from logweave.functions.args import arg_pairs, map_from_pairs, pair_keys, pair_values
from logweave.functions.stamps import log_date, log_timestamp
from logweave.schema import EVENT_LOG_COLUMNS
from logweave.sources.tables import computed_once

_PARTS = "_parts"


def valid_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Rows whose line matches the grammar in full."""
    return df.where(G.is_valid_line(F.col(line)))


def rejected_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """The complement of :func:`valid_lines`: NULL and empty lines included."""
    return df.where(~G.is_valid_line(F.col(line)))


def _with_parts(df: DataFrame, line: str, pattern: str = G.LOG_LINE_PATTERN) -> DataFrame:
    # One regex pass per line: the rewrite both decides validity and carries
    # the groups.  It is fenced off so the filter does not re-run it.
    rewritten = computed_once(df, df.columns, [G.rewrite_groups(F.col(line), pattern).alias("_rewritten")])
    return (
        rewritten.where(F.col("_rewritten") != F.col(line))
        .withColumn(_PARTS, G.split_groups(F.col("_rewritten")))
        .drop("_rewritten")
    )


def _part(i: int) -> Column:
    # get() yields NULL out of range: Catalyst may evaluate a pushed-down
    # predicate on these fields before the validity filter has run.
    return F.get(F.col(_PARTS), i)


def _method() -> Column:
    return F.nullif(_part(G.METHOD), F.lit(""))


def _payload() -> Column:
    return F.when(_method().isNotNull(), _part(G.PAYLOAD))


def extract_header(df: DataFrame, line: str = "line") -> DataFrame:
    """Valid lines with ``stamp``, ``logLevel``, ``eventType``, ``requestId`` added."""
    return computed_once(
        _with_parts(df, line),
        df.columns,
        [
            _part(G.STAMP).alias("stamp"),
            _part(G.LEVEL).alias("logLevel"),
            _part(G.TYPE).alias("eventType"),
            _part(G.REQUEST_ID).alias("requestId"),
        ],
    )


def extract_call(df: DataFrame, line: str = "line") -> DataFrame:
    """Valid lines with ``methodName`` and raw ``payload`` added.

    Both are NULL when the line has no call; ``{}`` gives an empty payload.
    """
    return computed_once(
        _with_parts(df, line), df.columns, [_method().alias("methodName"), _payload().alias("payload")]
    )


def parse_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Valid lines with every raw field: stamp, ts, level, type, id, method, payload."""
    return computed_once(
        _with_parts(df, line),
        df.columns,
        [
            _part(G.STAMP).alias("stamp"),
            log_timestamp(_part(G.STAMP)).alias("ts"),
            _part(G.LEVEL).alias("logLevel"),
            _part(G.TYPE).alias("eventType"),
            _part(G.REQUEST_ID).alias("requestId"),
            _method().alias("methodName"),
            _payload().alias("payload"),
        ],
    )


def parse_logs(
    df: DataFrame, line: str = "line", keep: list[str] | None = None, pattern: str = G.LOG_LINE_PATTERN
) -> DataFrame:
    """Typed event records from lines; lines that do not match are dropped.

    The result has ``keep`` columns (default none) followed by the six
    event-log columns in their stored order.  ``args`` is NULL without a call
    and otherwise the argument map (possibly empty).  ``pattern`` is the line
    grammar to match, with the groups of :data:`logweave.functions.grammar.LOG_LINE_PATTERN`.
    """
    keep = list(keep or [])
    fields = computed_once(
        _with_parts(df, line, pattern),
        keep,
        [
            F.when(_method().isNotNull(), pair_keys(_part(G.PAYLOAD))).alias("_keys"),
            F.when(_method().isNotNull(), pair_values(_part(G.PAYLOAD))).alias("_values"),
            log_date(_part(G.STAMP)).alias("date"),
            _part(G.TYPE).alias("eventType"),
            _part(G.LEVEL).alias("logLevel"),
            _method().alias("methodName"),
            _part(G.REQUEST_ID).alias("requestId"),
        ],
    )
    args = map_from_pairs(F.col("_keys"), F.col("_values")).alias("args")
    return computed_once(fields, keep, [args] + [F.col(c) for c in EVENT_LOG_COLUMNS[1:]])


def unwrapped(line: Column) -> Column:
    """A line without white space and byte-order marks around it."""
    return F.trim(line, F.lit(" \t\n\x0b\f\r\ufeff"))


def is_recoverable(line: Column) -> Column:
    """True for a rejected line that is spoilt only by what stands around it or by an upper-case request id."""
    return ~G.is_valid_line(line) & F.coalesce(unwrapped(line).rlike(G.ANY_CASE_LINE_PATTERN), F.lit(False))


def recover_lines(df: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Event records of the lines that :func:`is_recoverable` names, each with its request id in lower case.

    Valid lines give nothing here, so these records and those of :func:`parse_logs`
    never come from the same line.
    """
    spoilt = df.where(is_recoverable(F.col(line))).withColumn(line, unwrapped(F.col(line)))
    records = parse_logs(spoilt, line, keep, G.ANY_CASE_LINE_PATTERN)
    return records.withColumn("requestId", F.lower("requestId"))


def explode_arg_pairs(df: DataFrame, payload: str = "payload", keep: list[str] | None = None) -> DataFrame:
    """One row per key-value pair of each payload, with its 0-based position."""
    keep = list(keep or [])
    return df.select(*keep, F.inline(arg_pairs(F.col(payload))))


def with_args_map(df: DataFrame, payload: str = "payload", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns and the argument map of each payload (NULL payload, NULL map)."""
    keep = list(keep or [])
    pairs = computed_once(
        df, keep, [pair_keys(F.col(payload)).alias("_keys"), pair_values(F.col(payload)).alias("_values")]
    )
    return computed_once(pairs, keep, [map_from_pairs(F.col("_keys"), F.col("_values")).alias("args")])
