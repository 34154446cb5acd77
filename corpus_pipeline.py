"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps,
with the columns of ``docs``; the last one returns the packed pieces.  Stages are
joined by Parquet tables, so each starts from a finished input.  Documents have
``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``tables_dir`` also
holds the ``benchmark`` table.  An empty table passes through every stage.
Every row is treated by itself, also if its id is NULL or occurs again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.decontamination import benchmark_hits
from logweave.llm.language import identify_language, learn_languages
from logweave.llm.minhash import near_duplicates
from logweave.llm.packing import pack, tokenize
from logweave.llm.pii import personal_data, redact
from logweave.session import scratch_path, use_checkpoint_root
from logweave.sources.tables import read_table


_BROADCAST_ROWS = 1_000_000


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Add a value of its own to each row as ``_row``.

    That is ``doc_id`` if every row has one of its own.  Otherwise the rows are
    numbered, and stored so that the numbers stay the same each time they are read.
    """
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn("_row", F.col("doc_id"))
    path = scratch_path(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows whose ``_row`` is not in ``dropped``; texts are shuffled only if that is too large to go to every task."""
    dropped = dropped.checkpoint()
    if dropped.count() <= _BROADCAST_ROWS:
        dropped = F.broadcast(dropped)
    return rows.join(dropped, "_row", "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set the language by the text and drop documents that have none: NULL texts and those without a letter."""
    found = identify_language(docs, learn_languages(docs), lang_out="_lang", score_out="_score")
    return found.where("_lang != 'und'").withColumn("lang", F.col("_lang")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: one with the smallest id, or without an id if none has one."""
    use_checkpoint_root(spark)
    rows = _numbered(spark, docs)
    members = near_duplicates(rows, "_row").join(rows.select("_row", "doc_id"), "_row").drop("kept").checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "_row")
    groups = members.groupBy("cluster_id").agg(F.count("*").alias("n"), F.min(order)["_row"].alias("first")).where("n > 1")
    dropped = members.join(groups, "cluster_id").where("_row != first").select("_row")
    return _without(rows, dropped).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    use_checkpoint_root(spark)
    rows = _numbered(spark, docs)
    hits = benchmark_hits(rows, read_table(spark, tables_dir, "benchmark"), "_row").select("_row").distinct()
    return _without(rows, hits).select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the kind of each identifier in its place; ``n_chars`` follows the new text."""
    rows = _numbered(spark, docs)
    return redact(rows, personal_data(rows, "_row"), "_row").withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every piece with its place in sequences of 1024 tokens."""
    path = scratch_path(spark, "pieces")
    row = F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("key")
    tokenize(docs.select(row, "text"), "key").write.parquet(path)
    pieces = spark.read.parquet(path).select("key.*", "piece", "start", "ids")
    # Only lengths are packed; the ids stay where they are until each piece has its place.
    lengths = pieces.select("row", "piece", F.size("ids").cast("bigint").alias("length"))
    return pieces.join(pack(lengths, documents=docs.count()), ["row", "piece"]).select(
        "doc_id", "piece", "start", "ids", "length", "sequence_id", "offset"
    )


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the ``documents`` table through all stages; the tables between them lie under the checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
