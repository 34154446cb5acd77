"""Near-duplicate documents by weighted MinHash signatures thrown as darts.

Every element of a weighted set owns a strip of the plane: its weight across,
ranks upwards.  Darts hit the plane at hashed places that do not depend on any
document.  A document sees the darts inside its own strips; each dart belongs
to one coordinate of the signature, and the one of lowest rank wins it.  Two
documents agree on a coordinate with a probability equal to their weighted
Jaccard similarity.  The work is proportional to the number of elements plus the
number of darts, not to their product.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.links import roots
from logweave.llm.memory import releases_memory
from logweave.llm.text import mix, shingle_hashes, word_hashes
from logweave.operators.graph import component_labels
from logweave.session import use_checkpoint_root

#: Chance of at most 0, 1, 2, ... darts in a cell of area one.
_DARTS = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))
_U = np.uint64
#: Up to so many ids go to every task, so that texts need no shuffle; more are joined by one.
_BROADCAST_IDS = 1_000_000
#: Classes of one bucket that are compared with each other at once.
_BLOCK = 1000
#: Elements counted at a time when sets are compared.
_COLUMNS = 4096


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> _U(11)).astype(np.float64) / (1 << 53)


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Weighted MinHash signature of ``size`` coordinates; elements are distinct 64-bit hashes.

    Ranks are searched up to a height at which one signature in twenty has an
    empty coordinate; for those the height is doubled, which changes no winner.
    """
    height = size * (np.log(size) + 3) / weights.sum()
    while True:
        cells = []
        level = 0
        while (reach := weights > 2**level - 1).any():
            # At this level strips are 2**level wide, so cells of area one are 2**-level high.
            n = int(np.ceil(height * 2**level))
            base = mix(elements[reach] + _U(level * 0x9E3779B97F4A7C15 % 2**64))
            cell = mix(base[:, None] + np.arange(1, n + 1, dtype=_U) * _U(0xC2B2AE3D27D4EB4F)).ravel()
            count = np.searchsorted(_DARTS, _unit(cell))
            which = np.repeat(np.arange(len(cell)), count)
            nth = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
            dart = mix(cell[which] + (nth + 1).astype(_U) * _U(0x165667B19E3779F9))
            across = 2**level - 1 + 2**level * _unit(mix(dart + _U(1)))
            rank = (which % n + _unit(mix(dart + _U(2)))) / 2**level
            inside = (across < weights[reach][which // n]) & (rank < height)
            cells.append((dart[inside], rank[inside]))
            level += 1
        dart, rank = (np.concatenate(x) for x in zip(*cells))
        coordinate = (mix(dart + _U(3)) % _U(size)).astype(np.int64)
        order = np.argsort(-rank)
        winner = np.full(size, -1)
        winner[coordinate[order]] = order
        if (winner >= 0).all():
            return dart[winner]
        height *= 2


def _weighted(text: str | None, words: int, repeats: bool) -> tuple[np.ndarray, np.ndarray]:
    grams = shingle_hashes(word_hashes(text), words)
    if not len(grams) and text:
        grams = np.array([hash_text(text)], _U)
    found, count = np.unique(grams, return_counts=True)
    return found, count.astype(np.float64) if repeats else np.ones(len(found))


def hash_text(text: str) -> int:
    """Hash of a text that has no words, so that copies of it still meet."""
    data = np.frombuffer(text.encode(), np.uint8).astype(_U)
    return int(mix((data * mix(np.arange(len(data), dtype=_U) + _U(7))).sum(keepdims=True))[0])


def similar_sets(sets: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of every two sets whose Jaccard similarity is at least ``threshold``."""
    size = np.array([len(s) for s in sets], np.float32)
    found, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = np.repeat(np.arange(len(sets)), size.astype(int))[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, len(found), _COLUMNS):
        low, high = np.searchsorted(column, (at, at + _COLUMNS))
        holds = np.zeros((len(sets), min(_COLUMNS, len(found) - at)), np.float32)
        holds[owner[low:high], column[low:high] - at] = 1
        common += holds @ holds.T
    return np.nonzero(np.triu(common >= threshold * (size[:, None] + size - common), 1))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    words: int = 5,
    bands: int = 25,
    rows: int = 6,
    repeats: bool = False,
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are similar.

    Returns ``id_col``, ``cluster_id`` (smallest id of the group) and ``kept``
    (whether the row is that one).  Documents are linked when the Jaccard
    similarity of their shingle sets is at least ``threshold``; with
    ``repeats`` a shingle weighs as often as it occurs in the signature, which
    then favours texts that also repeat alike.  At 0.8 the default bands miss
    fewer than one pair in a thousand.

    Documents with equal shingle sets are one class from the start and travel
    as one row.  All classes that share a band bucket are compared exactly, in
    blocks of bounded size; no list of pairs leaves a task.  NULL and empty
    texts stand alone; texts without words match exact copies only; texts of
    fewer than ``words`` words count as one shingle.  Rows with a NULL id are
    left out; rows that share an id share a result.  Other columns are ignored.
    """

    @releases_memory
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(1):
                grams, weights = _weighted(text.as_py(), words, repeats)
                if not len(grams):
                    out.append((None, None, None))
                    continue
                band = mix(dart_signature(grams, weights, bands * rows)).reshape(bands, rows)
                band = mix((band * mix(np.arange(1, rows + 1, dtype=_U))).sum(1) + np.arange(bands, dtype=_U))
                key = (mix(grams).sum(), mix(grams ^ _U(0x5851F42D4C957F2D)).sum())
                out.append((int(key[0].view(np.int64)), int(key[1].view(np.int64)), band.view(np.int64)))
            k1, k2, band = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(k1, pa.int64()), pa.array(k2, pa.int64()), pa.array(band, pa.list_(pa.int64()))],
                ["id", "k1", "k2", "band"],
            )

    @releases_memory
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_weighted(t.as_py(), words, False)[0].astype(np.uint32).view(np.int32) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int32()))], ["id", "grams"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("bucket")
        ids, bucket = table["id"].combine_chunks(), table["bucket"].to_numpy()
        first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        src, dst = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, end in zip(first, [*first[1:], len(bucket)]):
            root = roots(end - start, *similar_sets([np.asarray(g.values) for g in table["grams"][start:end]], threshold))
            linked = np.flatnonzero(root != np.arange(len(root)))
            src.append(linked + start)
            dst.append(root[linked] + start)
        return pa.table({"src": ids.take(pa.array(np.concatenate(src))), "dst": ids.take(pa.array(np.concatenate(dst)))})

    use_checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    kind = texts.schema["id"].dataType.simpleString()
    signed = texts.mapInArrow(signatures, f"id {kind}, k1 bigint, k2 bigint, band array<bigint>").checkpoint()
    classes = (
        signed.where("band is not null")
        .groupBy("k1", "k2")
        .agg(F.min("id").alias("id"), F.first("band").alias("band"))
        .select("id", F.explode("band").alias("bucket"))
    )
    # Only buckets that hold more than one class matter, and of those with the same classes only one.
    bucket = Window.partitionBy("bucket")
    content = {"low": F.min("id"), "high": F.max("id"), "size": F.count("*"), "all": F.bit_xor(F.xxhash64("id"))}
    shared = classes.withColumns({name: what.over(bucket) for name, what in content.items()}).where("low != high").checkpoint()
    different = shared.groupBy(*content).agg(F.min("bucket").alias("bucket")).select("bucket")
    members = shared.join(different, "bucket", "left_semi").select("id", "bucket", F.ceil(F.col("size") / _BLOCK).alias("blocks")).checkpoint()
    wanted = members.select("id").distinct()
    if wanted.count() <= _BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    sets = texts.join(wanted, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(shingles, f"id {kind}, grams array<int>")

    # Small buckets are compared many to a task; of a large one, every two blocks meet in a task of their own.
    deals = 1 + members.count() // _BLOCK
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda x: (x != F.col("block")) | (F.col("blocks") == 1))
    dealt = members.withColumn("block", block).withColumn("other", F.explode(others))
    dealt = dealt.select(
        "id",
        "bucket",
        F.when(F.col("blocks") == 1, F.pmod("bucket", F.lit(deals))).otherwise(F.col("bucket")).alias("deal"),
        F.least("block", "other").alias("one"),
        F.greatest("block", "other").alias("two"),
    )
    links = dealt.join(sets, "id").groupBy("deal", "one", "two").applyInArrow(compare, f"src {kind}, dst {kind}").checkpoint()
    labels = component_labels(links).withColumnRenamed("id", "class_id")

    smallest = signed.where("k1 is not null").groupBy("k1", "k2").agg(F.min("id").alias("class_id"))
    smallest = smallest.join(labels, "class_id", "left").select("k1", "k2", F.coalesce("label", "class_id").alias("class_id"))
    cluster = F.coalesce("class_id", "id")
    return signed.join(smallest, ["k1", "k2"], "left").select(
        F.col("id").alias(id_col), cluster.alias("cluster_id"), (cluster == F.col("id")).alias("kept")
    )
