"""Finding benchmark passages in training documents by a prefix-filtered set join.

A window of consecutive item words occurs in a document only if all its shingles
do, so it is enough to look up the rarest one.  The few places that hold one are
then checked against the item word by word.  Everything runs as DataFrame
functions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.ngrams import find_grams, lower_ascii, words
from logweave.session import use_checkpoint_root


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    shingle: int = 3,
) -> DataFrame:
    """``id_col``, ``item_col``, ``first`` and ``last``: stretches of document words that hold item windows.

    A window is ``window`` consecutive words of an item; a shorter item is one
    window.  Overlapping windows of one item at the same alignment give one
    stretch; word positions start at 0.  A-Z equal a-z.  NULL and wordless texts
    and rows with a NULL id have no hits; repeated rows and other columns change
    nothing.
    """
    use_checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    worded = (
        items.select(F.col(item_col).alias("item"), words(lower_ascii(F.col(item_text_col))).alias("w"))
        .where("item is not null and size(w) > 0")
        .select("item", "w", F.least(F.size("w"), F.lit(shingle)).alias("size"))
    )
    grams = worded.select(
        "item",
        "size",
        # Shingles that must follow each other to fill a window.
        (F.least(F.size("w"), F.lit(window)) - F.col("size") + 1).alias("need"),
        F.posexplode(
            F.transform(F.sequence(F.lit(1), F.size("w") - F.col("size") + 1), lambda i: F.slice("w", i, F.col("size")))
        ).alias("at", "gram"),
    ).distinct().checkpoint()

    found = None
    for (size,) in grams.select("size").distinct().collect():
        part = find_grams(texts, grams.where(F.col("size") == size).select("gram").distinct(), size)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return texts.limit(0).select(
            F.col("id").alias(id_col), F.lit(None).cast(items.schema[item_col].dataType).alias(item_col), F.lit(0).alias("first"), F.lit(0).alias("last")
        )
    found = found.checkpoint()

    # The rarest shingle of each window; a window with one that never occurs cannot occur.
    rarity = grams.join(found.groupBy("gram").agg(F.count("*").alias("n")), "gram", "left")
    following = Window.partitionBy("item").orderBy("at").rowsBetween(Window.currentRow, window - 1)
    ahead = F.slice(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "gram")).over(following), 1, F.col("need"))
    prefix = (
        rarity.select("item", "need", ahead.alias("ahead"))
        .where("size(ahead) = need")
        .select("item", F.array_min("ahead").alias("rarest"))
        .where("rarest.n > 0")
        .select("item", "rarest.at", "rarest.gram")
        .distinct()
    )
    # An occurrence has one alignment: document position less item position.
    shift = (F.col("pos") - F.col("at")).alias("shift")
    likely = found.join(prefix, "gram").select("id", "item", shift).distinct()
    aligned = (
        found.join(grams, "gram")
        .select("id", "item", shift, "at", "need", "size")
        .join(likely, ["id", "item", "shift"], "left_semi")
        .distinct()
    )
    in_order = Window.partitionBy("id", "item", "shift").orderBy("at")
    return (
        aligned.withColumn("run", F.col("at") - F.row_number().over(in_order))
        .groupBy("id", "item", "shift", "run", "need", "size")
        .agg(F.min("at").alias("low"), F.max("at").alias("high"))
        .where("high - low + 1 >= need")
        .select(
            F.col("id").alias(id_col),
            F.col("item").alias(item_col),
            (F.col("shift") + F.col("low")).alias("first"),
            (F.col("shift") + F.col("high") + F.col("size") - 1).alias("last"),
        )
    )


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Per document its words, the words inside benchmark passages and the items they come from.

    Adds ``n_words``, ``n_hit``, ``items`` (item ids as strings, sorted as such)
    and ``contaminated`` to the id; options and odd rows as in ``benchmark_hits``.
    """
    hits = benchmark_hits(docs, items, id_col, text_col, **options)
    item_col = hits.columns[1]
    # Words covered by overlapping stretches count once: each adds what lies beyond all earlier ends.
    earlier = Window.partitionBy(id_col).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest(F.col("first"), F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)))
    per_doc = (
        hits.withColumn("_new", F.greatest(F.col("last") - begin + 1, F.lit(0)))
        .groupBy(id_col)
        .agg(
            F.sum("_new").cast("bigint").alias("n_hit"),
            F.array_sort(F.collect_set(F.col(item_col).cast("string"))).alias("items"),
        )
    )
    counted = docs.select(id_col, F.size(words(F.col(text_col))).cast("bigint").alias("n_words"))
    return counted.join(per_doc, id_col, "left").select(
        id_col,
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
