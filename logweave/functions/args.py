"""Call arguments: payload text to key-value pairs and to the argument map."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions.grammar import ARG_PAIR_PATTERN


def arg_pairs(payload: Column) -> Column:
    """Every ``key: value`` pair of a payload, left to right.

    Returns ``array<struct<pos:int, key:string, value:string>>``; NULL for a
    NULL payload.  A value that starts with a non-word character loses its pair,
    a value ends at its first non-word character and a key keeps only the word
    right before its colon, as the pair pattern dictates.
    """
    keys = F.regexp_extract_all(payload, F.lit(ARG_PAIR_PATTERN), 1)
    values = F.regexp_extract_all(payload, F.lit(ARG_PAIR_PATTERN), 2)
    # zip_with evaluates each array once; both come from the same matches, so
    # they have equal length and line up pair by pair.
    pairs = F.zip_with(keys, values, lambda k, v: F.struct(k.alias("key"), v.alias("value")))
    return F.transform(
        pairs,
        lambda p, i: F.struct(i.alias("pos"), p["key"].alias("key"), p["value"].alias("value")),
    )


def args_map(payload: Column) -> Column:
    """The argument map of a payload: the last pair of a repeated key wins.

    NULL payload gives NULL; a payload without pairs gives an empty map.  Pairs
    are sorted by key and descending position and the first pair of each key is
    kept, which is O(n log n) per payload.  The sorted array is bound once to a
    lambda variable, so the neighbour lookup does not re-evaluate it.  Keys come
    out sorted.
    """
    sorted_pairs = F.sort_array(
        F.transform(
            arg_pairs(payload),
            lambda p: F.struct(
                p["key"].alias("key"), (-p["pos"]).alias("neg_pos"), p["value"].alias("value")
            ),
        )
    )
    winners = F.transform(
        F.array(sorted_pairs),
        lambda arr: F.filter(
            arr, lambda p, i: F.coalesce(F.get(arr, i - 1)["key"] != p["key"], F.lit(True))
        ),
    )[0]
    return F.map_from_entries(
        F.transform(winners, lambda p: F.struct(p["key"].alias("key"), p["value"].alias("value")))
    )


def pair_keys(payload: Column) -> Column:
    """Keys of the payload's pairs, left to right (NULL for a NULL payload)."""
    return F.regexp_extract_all(payload, F.lit(ARG_PAIR_PATTERN), 1)


def pair_values(payload: Column) -> Column:
    """Values of the payload's pairs, aligned with :func:`pair_keys`."""
    return F.regexp_extract_all(payload, F.lit(ARG_PAIR_PATTERN), 2)


def map_from_pairs(keys: Column, values: Column) -> Column:
    """The argument map from aligned key and value arrays; a later key wins.

    When no key repeats (the common case) the arrays become a map directly,
    inside generated code.  Only payloads with a repeated key take the fold of
    :func:`args_map`.  ``keys`` and ``values`` should be column references.
    """
    has_repeats = F.size(F.array_distinct(keys)) != F.size(keys)
    sorted_pairs = F.sort_array(
        F.zip_with(
            F.transform(keys, lambda k, i: F.struct(k.alias("key"), (-i).alias("neg_pos"))),
            values,
            lambda kp, v: F.struct(kp["key"].alias("key"), kp["neg_pos"].alias("neg_pos"), v.alias("value")),
        )
    )
    winners = F.transform(
        F.array(sorted_pairs),
        lambda arr: F.filter(
            arr, lambda p, i: F.coalesce(F.get(arr, i - 1)["key"] != p["key"], F.lit(True))
        ),
    )[0]
    folded = F.map_from_entries(
        F.transform(winners, lambda p: F.struct(p["key"].alias("key"), p["value"].alias("value")))
    )
    return F.when(has_repeats, folded).otherwise(F.map_from_arrays(keys, values))


def args_sort_key(args: Column) -> Column:
    """A comparable, order-free form of an argument map: its entries sorted.

    Spark cannot group or compare map values; two maps holding the same pairs
    give equal keys.  NULL stays NULL and an empty map gives an empty array.
    """
    return F.array_sort(F.map_entries(args))


def flatten_args(args: Column) -> Column:
    """``k=v`` pairs sorted by key and joined by commas; NULL stays NULL.

    A NULL value inside the map prints as ``null``.
    """
    return F.array_join(
        F.transform(
            args_sort_key(args),
            lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("null"))),
        ),
        ",",
    )
