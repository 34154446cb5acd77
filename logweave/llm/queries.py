"""Ready jobs over a folder of corpus tables: ``(spark, tables_dir) -> DataFrame``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.clustering import cluster_vectors
from logweave.llm.decontamination import contamination
from logweave.llm.embeddings import similar_vectors
from logweave.llm.language import identify_language, learn_languages
from logweave.llm.minhash import near_duplicates
from logweave.llm.pages import main_text
from logweave.llm.packing import checksum, pack, tokenize
from logweave.llm.pii import KINDS, personal_data, span_list
from logweave.llm.quality import learn_quality, score_quality
from logweave.llm.repeats import remove_repeats
from logweave.llm.sharding import assign_shards, number_slots
from logweave.llm.toxicity import learn_toxicity, score_toxicity
from logweave.sources.tables import read_table


def _held_out(folds: int, fold: int):
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    trees = learn_languages(docs.where(~_held_out(3, 1)))
    return identify_language(docs.select("doc_id", _held_out(3, 1).alias("held_out"), "text"), trees).drop("text")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicate documents that each document belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in each document."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 1024 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return pack(checksum(tokenize(docs)), documents=docs.count()).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def documents_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of the personal data in each document."""
    docs = read_table(spark, tables_dir, "documents")
    found = personal_data(docs)
    counts = [F.count_if((F.col("kind") == k) & F.col("by_format")).alias(f"n_{k}") for k in KINDS]
    per_doc = found.groupBy("doc_id").agg(
        *counts, span_list(found, "doc_id", True).alias("base"), span_list(found, "doc_id", False).alias("spans")
    )
    joined = docs.select("doc_id").join(per_doc, "doc_id", "left")
    return joined.select(
        "doc_id",
        *[F.coalesce(f"n_{k}", F.lit(0).cast("bigint")).alias(f"n_{k}") for k in KINDS],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings that are nearly the same."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur elsewhere too."""
    length = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        length.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _known_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels without those of the fifth of all documents that is held out."""
    return read_table(spark, tables_dir, "labels").where(~_held_out(5, 0))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    index = learn_toxicity(docs, _known_labels(spark, tables_dir))
    docs = docs.select("doc_id", _held_out(5, 0).alias("held_out"), "text")
    return score_toxicity(docs, index).drop("text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_quality(docs, _known_labels(spark, tables_dir))
    docs = docs.select("doc_id", _held_out(5, 0).alias("held_out"), "text")
    return score_quality(docs, model).drop("text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text of every web page."""
    pages = main_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Shard and place there of every document, and its shard once there is one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = number_slots(assign_shards(docs, "doc_id", [1.0] * shards, added=1.0))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, with a digest of its centroid."""
    found = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)).drop("centroid")
