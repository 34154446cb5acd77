"""Finding given runs of words in a corpus with DataFrame functions alone."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters, digits and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Size of the bitmap that stands for a set of keys; it bounds what is gathered for it.
_BITS = 1 << 18
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of a text as written; NULL has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _key(parts: list[Column]) -> Column:
    return F.xxhash64(*[F.lower(p) for p in parts])


def _bitmap(keys: DataFrame, key: str) -> Column:
    """False for most values of ``key`` that do not occur in ``keys``, true for all that do."""
    bit = F.pmod(F.col(key), F.lit(_BITS))
    longs = [0] * (_BITS // 64)
    for (at,) in keys.select(bit).distinct().collect():
        longs[at // 64] |= 1 << at % 64
    signed = ",".join(str(x - (1 << 64) if x >> 63 else x) for x in longs)
    return F.getbit(F.get(F.split(F.lit(signed), ",").cast("array<bigint>"), (bit / 64).cast("int")), (bit % 64).cast("int")) == 1


def count_grams(docs: DataFrame, grams: DataFrame, size: int, broadcast_rows: int = 1_000_000) -> DataFrame:
    """``gram`` and ``places``, how often it occurs in the ``text`` of ``docs``; grams that never do are left out.

    ``grams`` has distinct ``gram`` arrays of ``size`` lower-case words.  Runs of
    words are counted before they meet the grams, first inside every task, so a
    frequent gram costs no more than a rare one.  They are compared by a 64-bit
    hash; a small bitmap of the grams' hashes spares counting most other runs.
    """
    joined = lambda a, b: F.xxhash64(a, b)
    key = reduce(joined, [F.xxhash64(F.col("gram")[i]) for i in range(size)])
    wanted = grams.select("gram", key.alias("key")).checkpoint()
    hashes = docs.select(F.transform(words(F.lower("text")), lambda word: F.xxhash64(word)).alias("w"))
    runs = F.greatest(F.size("w") - size + 1, F.lit(0))
    keys = reduce(lambda a, b: F.zip_with(a, b, joined), [F.slice("w", i + 1, runs) for i in range(size)])
    keys = hashes.select(F.explode(keys).alias("key")).where(_bitmap(wanted, "key"))
    counted = keys.groupBy("key").agg(F.count(F.lit(1)).alias("places"))
    if wanted.count() <= broadcast_rows:
        wanted = F.broadcast(wanted)
    return counted.join(wanted, "key").select("gram", "places")


def find_grams(docs: DataFrame, grams: DataFrame, size: int, broadcast_rows: int = 1_000_000) -> DataFrame:
    """``id``, ``pos`` (word position from 0) and ``gram`` of each place where a gram occurs.

    ``docs`` has ``id`` and ``text``; ``grams`` has distinct ``gram`` arrays of
    ``size`` words with A-Z in lower case.  Words are compared by hash first and
    exactly afterwards.  Up to ``broadcast_rows`` grams go to every task, so that
    no word of the corpus is shuffled; more are joined by a shuffle.
    """
    wanted = grams.select("gram", _key([F.col("gram")[i] for i in range(size)]).alias("key"))
    if grams.count() <= broadcast_rows:
        wanted = F.broadcast(wanted)
    found = docs.select("id", words(F.col("text")).alias("w"))
    runs = F.arrays_zip(*[F.slice("w", i + 1, F.greatest(F.size("w") - size + 1, F.lit(0))).alias(f"w{i}") for i in range(size)])
    runs = found.select("id", F.posexplode(runs).alias("pos", "run"))
    parts = [F.col(f"run.w{i}") if size > 1 else F.col("run.w0") for i in range(size)]
    return (
        runs.withColumn("key", _key(parts))
        .join(wanted, "key")
        .where(F.array(*[lower_ascii(p) for p in parts]) == F.col("gram"))
        .select("id", "pos", "gram")
    )
