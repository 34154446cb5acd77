"""Placing records in weighted shards by rendezvous hashing, with DataFrame functions alone.

Every shard draws a waiting time for every key from their common hash; the
heavier the shard, the shorter its times.  The shard with the shortest one gets
the key.  A draw depends on the key and that shard only, so a new shard takes the
keys whose shortest time is now its own, and no key moves between the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import use_checkpoint_root


def _waiting_time(key: Column, shard: int, weight: float) -> Column:
    # 53 bits of the hash as a number above 0 and up to 1; its logarithm over the weight is an exponential draw.
    share = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 1) / float(1 << 53)
    return -F.ln(share) / float(weight)


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that ``key`` belongs to; shard ``i`` has the share ``weights[i]`` of all weight.

    Keys are compared as text, so an integer key has one shard whatever its
    width.  NULL is a key too.  A weight must be positive, except that a shard
    of weight 0 is empty: set it to close a shard without renumbering others.
    """
    if min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must not be negative, and one must be above 0")
    text = key.cast("string")
    times = [F.struct(_waiting_time(text, i, w).alias("time"), F.lit(i).alias("shard")) for i, w in enumerate(weights) if w]
    return (F.least(*times) if len(times) > 1 else times[0])["shard"]


def assign_shards(records: DataFrame, key_col: str, weights: Sequence[float], added: float | None = None) -> DataFrame:
    """Add ``shard`` and, with ``added``, ``grown_shard``: the shard once there is another one of that weight.

    All rows and other columns stay; columns that have these names are replaced.
    Rows that share a key share a shard.
    """
    placed = {"shard": shard_of(F.col(key_col), weights)}
    if added is not None:
        placed["grown_shard"] = shard_of(F.col(key_col), [*weights, added])
    return records.withColumns(placed)


def number_slots(placed: DataFrame, slices: int = 1024) -> DataFrame:
    """Add ``slot`` (or replace it), the place of each row in its ``shard``: 0, 1, 2 and so on without gaps.

    The rows of a shard are dealt over ``slices`` parts by a hash of all their
    columns, each part is numbered by a task of its own and continues where the
    part before it ends.  Pass only columns that tell rows apart, not long texts.
    Columns of types that have no order, such as maps, are not allowed.
    """
    use_checkpoint_root(placed.sparkSession)
    columns = [F.col(f"`{c}`") for c in placed.columns if c != "slot"]
    sliced = placed.withColumn("_slice", F.pmod(F.xxhash64(*columns), F.lit(slices)).cast("int")).checkpoint()
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy("shard", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    first = sizes.select("shard", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy("shard", "_slice").orderBy(*columns)) - 1
    # One row for each shard and slice at most.
    return (
        sliced.withColumn("_within", within)
        .join(F.broadcast(first), ["shard", "_slice"])
        .select(*columns, (F.col("_first") + F.col("_within")).alias("slot"))
    )


def write_shards(placed: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write records that have a ``shard`` as Parquet, one folder ``shard=N`` each, in files of bounded size."""
    placed.write.partitionBy("shard").option("maxRecordsPerFile", rows_per_file).mode("errorifexists").parquet(path)
