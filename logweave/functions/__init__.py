"""Column functions: the log grammar, stamps, call arguments and text helpers.

Every function here takes and returns :class:`pyspark.sql.Column` objects built
from built-in Spark expressions, so they run inside the JVM on tables and
streams alike.
"""

from logweave.functions.args import (
    arg_pairs,
    args_map,
    args_sort_key,
    flatten_args,
    map_from_pairs,
    pair_keys,
    pair_values,
)
from logweave.functions.grammar import (
    ARG_PAIR_PATTERN,
    LOG_LINE_PATTERN,
    is_valid_line,
    line_parts,
    rewrite_groups,
    split_groups,
)
from logweave.functions.stamps import (
    epoch_micros,
    instant_to_ntz,
    log_date,
    log_timestamp,
    micros_between,
    ntz_to_instant,
    stamp_out_of_range,
)
from logweave.functions.text import bad_utf8_bytes, decode_utf8, render_record

__all__ = [
    "ARG_PAIR_PATTERN",
    "LOG_LINE_PATTERN",
    "arg_pairs",
    "args_map",
    "args_sort_key",
    "bad_utf8_bytes",
    "decode_utf8",
    "epoch_micros",
    "flatten_args",
    "instant_to_ntz",
    "is_valid_line",
    "line_parts",
    "log_date",
    "log_timestamp",
    "map_from_pairs",
    "micros_between",
    "ntz_to_instant",
    "pair_keys",
    "pair_values",
    "render_record",
    "rewrite_groups",
    "split_groups",
    "stamp_out_of_range",
]
