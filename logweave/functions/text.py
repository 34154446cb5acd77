"""Text helpers: UTF-8 decoding of event bodies and the record trace format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions.args import args_sort_key

_REPLACEMENT = "�"


def decode_utf8(body: Column) -> Column:
    """Decode binary as UTF-8 without ever failing.

    Each maximal ill-formed subsequence becomes one U+FFFD; nothing is trimmed,
    split or normalised (a byte-order mark stays as U+FEFF).  ``decode`` would
    throw on bad bytes, so the bytes are reinterpreted as a string and repaired.
    """
    return F.make_valid_utf8(body.cast("string"))


def _replacement_count(text: Column) -> Column:
    return F.floor(
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(_REPLACEMENT), F.lit("")))) / 3
    )


def bad_utf8_bytes(body: Column) -> Column:
    """How many bytes of ``body`` :func:`decode_utf8` replaces by U+FFFD.

    The decoded text keeps every well-formed byte and adds three bytes per
    replacement; U+FFFD characters already present in the body are well formed
    and are discounted.
    """
    raw = body.cast("string")
    decoded = F.make_valid_utf8(raw)
    replacements = _replacement_count(decoded) - _replacement_count(raw)
    kept = F.octet_length(decoded) - 3 * replacements
    return (F.octet_length(body) - kept).cast("int")


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f" {name}: "), F.coalesce(value, F.lit("null")), F.lit("\n"))


def render_record(
    args: Column,
    date: Column,
    event_type: Column,
    log_level: Column,
    method_name: Column,
    request_id: Column,
) -> Column:
    """A multi-line ``name: value`` trace block of one event record.

    ``EventLog [`` then one line per field in declaration order, then ``]``;
    every line ends with a newline, NULL prints as ``null`` and the map as
    ``{k=v, k=v}`` sorted by key.
    """
    args_text = F.concat(
        F.lit("{"),
        F.array_join(
            F.transform(
                args_sort_key(args),
                lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("null"))),
            ),
            ", ",
        ),
        F.lit("}"),
    )
    return F.concat(
        F.lit("EventLog [\n"),
        _field("date", date.cast("string")),
        _field("logLevel", log_level),
        _field("eventType", event_type),
        _field("requestId", request_id),
        _field("methodName", method_name),
        _field("args", args_text),
        F.lit("]\n"),
    )
