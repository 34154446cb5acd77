"""Bounded random samples for fitting models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LEVELS = 40
#: What a row costs besides its characters; it bounds the rows of a sample of short texts.
_ROW = 200


def bounded_sample(rows: DataFrame, id_col: str, group: str, size: Column, limit: int) -> DataFrame:
    """Rows of each ``group`` value drawn at random until ``size`` would sum to over ``limit``.

    A hash of the id gives each row a level; half of the rows reach level 1, a
    quarter level 2 and so on.  Per group, the sample is every row from the
    lowest level on at which the total still fits, so it holds the whole group
    if that fits and else at least about half of ``limit``.  The same rows are
    drawn whatever the order or partitioning.  NULL groups are left out.
    """
    share = (F.pmod(F.xxhash64(id_col), F.lit(1 << _LEVELS)) + 1) / float(1 << _LEVELS)
    levelled = rows.where(F.col(group).isNotNull()).withColumn("_level", F.floor(-F.log2(share)).cast("int"))
    sizes = levelled.groupBy(group, "_level").agg(F.sum(size).alias("size")).collect()
    totals: dict = {}
    for row in sizes:
        totals.setdefault(row[0], {})[row[1]] = row[2] or 0
    keep = F.lit(False)
    for value, by_level in totals.items():
        lowest, total = _LEVELS + 1, 0
        for level in sorted(by_level, reverse=True):
            total += by_level[level]
            if total > limit:
                break
            lowest = level
        keep = keep | ((F.col(group) == value) & (F.col("_level") >= lowest))
    return levelled.where(keep).drop("_level")


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, limit: int) -> DataFrame:
    """``id``, ``label`` and ``text`` of labelled documents drawn at random, of at most ``limit`` characters in all.

    Only ids and lengths are joined with the labels.  The ids drawn are few,
    since ``limit`` bounds them too, and go to the texts, which stay in place.
    Rows with a NULL id or label are left out; a NULL text is an empty one.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label is not null")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    sizes = texts.select("id", F.length("text").alias("size")).join(known, "id").withColumn("all", F.lit(0))
    drawn = bounded_sample(sizes, "id", "all", F.col("size") + _ROW, limit).select("id", "label").distinct()
    return texts.join(F.broadcast(drawn), "id").select("id", "label", "text")
