"""Near-duplicate embeddings by spherical-cap filters.

Filters are directions on the sphere; a vector passes those it points along
closely enough.  The directions are sums of code words, one per block of
dimensions, so the few that a vector passes are decoded from its products with
the code words alone.  Two close vectors share a filter almost surely, and only
vectors that share one are compared, exactly.
"""

from collections.abc import Iterator
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from logweave.llm.links import roots
from logweave.operators.graph import component_labels
from logweave.session import use_checkpoint_root

#: Vectors compared with each other at once.
BLOCK = 1000


class CapFilters:
    """Random product code of two blocks; a vector passes about ``passed`` of its directions."""

    def __init__(self, dimensions: int, directions: int, passed: float, least: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        words = self.words(directions)
        self.split = dimensions // 2
        self.left, self.right = (
            c / np.linalg.norm(c, axis=1, keepdims=True) / 2**0.5
            for c in (rng.normal(size=(words, max(1, n))) for n in (self.split, dimensions - self.split))
        )
        self.limit = NormalDist().inv_cdf(1 - min(0.5, passed / words**2)) / dimensions**0.5
        self.least = min(least, words**2)

    @staticmethod
    def words(directions: int) -> int:
        """Code words in each block for at least so many directions."""
        return max(2, int(np.ceil(directions**0.5)))

    def decode(self, vector: np.ndarray) -> np.ndarray:
        """Directions that ``vector`` exceeds the limit on, or the ``least`` best ones if they are fewer."""
        a = self.left @ vector[: self.split] if self.split else np.zeros(len(self.left))
        b = self.right @ vector[self.split :]
        limit = self.limit
        while True:
            i, j = np.flatnonzero(a >= limit - b.max()), np.flatnonzero(b >= limit - a.max())
            total = a[i, None] + b[j]
            x, y = np.nonzero(total >= limit)
            if len(x) >= self.least:
                if limit < self.limit:
                    best = np.argsort(-total[x, y], kind="stable")[: self.least]
                    x, y = x[best], y[best]
                return np.sort(i[x] * len(b) + j[y])
            limit -= 0.25 / len(vector) ** 0.5


def _unit(values: pa.Array) -> np.ndarray:
    v = np.asarray(values).astype(np.float64)
    v = v / np.abs(v).max()
    return v / np.linalg.norm(v)


def _compare(key: tuple, table: pa.Table, threshold: float) -> pa.Table:
    """Links between two blocks (or within one) of vectors that share the filter named by ``key``."""
    shared, one, other = (k.as_py() for k in key)
    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    x = np.stack([_unit(v.values) for v in table["vector"]])
    lists = [np.asarray(v.values) for v in table["filters"]]
    mine = table["block"].to_numpy()
    rows, columns = np.flatnonzero(mine == one), np.flatnonzero(mine == other)
    near = x[rows] @ x[columns].T >= threshold
    # A pair counts only at the first filter that both pass.
    owner = np.repeat(np.arange(len(lists)), [len(f) for f in lists])
    earlier, column = np.unique(np.concatenate(lists), return_inverse=True)
    passes = np.zeros((len(lists), len(earlier)), np.float32)
    passes[owner, column] = 1
    passes = passes[:, earlier < shared]
    near &= passes[rows] @ passes[columns].T == 0
    if one == other:
        near = np.triu(near, 1)
    a, b = np.nonzero(near)
    a, b = rows[a], columns[b]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    # A tree over the linked vectors is enough to connect them.
    root = roots(len(ids), a, b)
    found = np.flatnonzero(links)
    return pa.table({"id": ids[found], "links": links[found].astype(np.int64), "root": ids[root[found]]})


def similar_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    passed: float = 24.0,
    least: int = 12,
    bucket: int = 500,
) -> DataFrame:
    """Link all vectors of cosine ``threshold`` or more and group them.

    Returns ``id_col``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (whether the
    row is that one).  Vectors of each length have filters of their own, as only
    equally long ones are compared.  Their number grows with the table so that one
    holds about ``bucket`` vectors; fuller ones are compared block by block in
    separate tasks, and no list of pairs leaves a task.  Equal vectors travel as one.

    Vectors that are NULL, empty, all zero, or hold NULL or non-finite values link
    with nothing.  Rows with a NULL id are left out;
    rows that repeat count as further vectors.  Other columns are ignored.
    """
    use_checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where("id is not null")
    sound = (
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0)
    )
    members = rows.where(F.coalesce(sound, F.lit(False)))
    classes = members.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    # For each length, how many directions there are and the number of the first one.
    plan, first = {}, 0
    for length, count in rows.where("size(v) > 0").groupBy(F.size("v").alias("length")).count().orderBy("length").collect():
        directions = max(64, round(passed * count / bucket))
        plan[length] = directions, first
        first += CapFilters.words(directions) ** 2

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=16)
        def filters(length: int) -> CapFilters:
            return CapFilters(length, plan[length][0], passed, least)

        for batch in batches:
            units = [_unit(value.values) for value in batch.column(0)]
            found = [filters(len(unit)).decode(unit) + plan[len(unit)][1] for unit in units]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "copies", "vector", "filters"])

    passing = classes.mapInArrow(assign, "id bigint, copies bigint, vector array<double>, filters array<bigint>")
    if vectors.schema[vector_col].dataType == ArrayType(FloatType()):  # as exact in half the room
        passing = passing.withColumn("vector", F.col("vector").cast("array<float>"))
    passing = passing.checkpoint()
    listed = passing.select("*", F.explode("filters").alias("filter"))
    blocks = listed.groupBy("filter").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    dealt = listed.join(blocks.drop("n"), "filter").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = dealt.select("id", "copies", "vector", "filters", "filter", "block", partner.alias("partner"))
    dealt = dealt.withColumns({"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}).drop("partner")
    links = (
        dealt.groupBy("filter", "low", "high")
        .applyInArrow(lambda key, table: _compare(key, table, threshold), "id bigint, links bigint, root bigint")
        .checkpoint()
    )
    labels = component_labels(links.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    linked = links.groupBy("id").agg(F.sum("links").alias("links")).join(labels, "id")
    per_class = classes.join(linked, "id", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("label", "id").alias("component_id")
    )
    component = F.coalesce("component_id", "id")
    return rows.join(per_class, "v", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )
