"""Centroid clustering that scans all centroids only for vectors that may have changed sides.

Vectors are whole numbers, so distances, sums and centroids are exact.  Each
vector carries its centroid and a lower bound on the distance to every other one.
When centroids move, the bound is loosened by what the move can take off the
distance of *any* vector in the cluster's sphere, which the plane through the
sphere's centre and the moved centroid's path tells; that is less than the whole
path unless the move points straight at the sphere.  A vector whose own centroid
is nearer than its bound stays; the others are compared with all centroids.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import scratch_path

_STATE = "id bigint, v array<bigint>, before int, cluster int, distance bigint, bound double"
#: Room for rounding in comparisons of distances; closer calls are decided by whole numbers.
_MARGIN = 1e-6


def nearer_by(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray, steps: int = 16) -> float:
    """The most by which any point of a sphere can come nearer to a centroid that moves from ``old`` to ``new``.

    While the centroid moves, its distance to a point shrinks at the cosine of
    the angle between its path and the direction to the point.  Seen from the
    path, the sphere lies around the direction to its centre, within the angle
    whose sine is radius over distance.  The path is cut into ``steps`` parts,
    and each counts with the greatest cosine that any of its places can have.
    A negative result means that the centroid moves away from the whole sphere.
    """
    path = (new - old).astype(np.float64)
    length = float(np.linalg.norm(path))
    if not length:
        return 0.0
    to_centre = (centre - old).astype(np.float64)
    along = float(to_centre @ path) / length
    aside = math.sqrt(max(float(to_centre @ to_centre) - along * along, 0.0))
    total = 0.0
    for step in range(steps):
        start, end = length * step / steps, length * (step + 1) / steps
        # The angle to the centre only widens on the way, so it is least at the start of the part.
        angle = math.atan2(aside, along - start)
        nearest = math.hypot(aside, min(max(along, start), end) - along)
        spread = math.asin(radius / nearest) if nearest > radius else math.pi
        total += math.cos(max(angle - spread, 0.0)) * (end - start)
    return total


def _scan(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid (the smaller number of equally near ones), its squared distance and the distance of the next one."""
    squared = np.stack([((vectors - c) ** 2).sum(1) for c in centroids], 1)
    nearest = squared.argmin(1)
    rows = np.arange(len(vectors))
    distance = squared[rows, nearest]
    others = squared.astype(np.float64)
    others[rows, nearest] = np.inf
    return nearest, distance, np.sqrt(others.min(1))


def _assign(state: DataFrame, centroids: np.ndarray, loosen: np.ndarray | None) -> DataFrame:
    """The next state of all vectors; ``loosen`` has the bound's loss for each cluster, None scans every vector."""
    size = centroids.shape[1]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            flat = batch.column("v")
            vectors = flat.flatten().to_numpy().reshape(-1, size)
            if loosen is None:
                before = pa.nulls(len(batch), pa.int32())
                cluster, distance, bound = _scan(vectors, centroids)
            else:
                before = batch.column("cluster")
                cluster = before.to_numpy().astype(np.int64)
                distance = ((vectors - centroids[cluster]) ** 2).sum(1)
                bound = batch.column("bound").to_numpy() - loosen[cluster]
                unsure = np.flatnonzero(np.sqrt(distance) + _MARGIN >= bound)
                cluster[unsure], distance[unsure], bound[unsure] = _scan(vectors[unsure], centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), flat, before, pa.array(cluster, pa.int32()), pa.array(distance, pa.int64()), pa.array(bound)],
                ["id", "v", "before", "cluster", "distance", "bound"],
            )

    return state.mapInArrow(step, _STATE)


def _stored(spark: SparkSession, state: DataFrame) -> DataFrame:
    path = scratch_path(spark, "clusters")
    state.write.parquet(path)
    return spark.read.schema(_STATE).parquet(path)


def _moves(state: DataFrame, size: int) -> list:
    """What the vectors that changed sides add to and take from each cluster: their number and sums."""
    sides = F.inline(F.array(F.struct(F.col("cluster").alias("c"), F.lit(1).alias("sign")), F.struct(F.col("before").alias("c"), F.lit(-1).alias("sign"))))
    changed = state.where("not (cluster <=> before)").select("v", sides).where("c is not null")
    sums = [F.sum(F.col("v")[i] * F.col("sign")).alias(f"s{i}") for i in range(size)]
    return changed.groupBy("c").agg(F.sum("sign").alias("n"), *sums).collect()


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    size: int = 64,
    clusters: int = 16,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
) -> DataFrame:
    """Group vectors around ``clusters`` centroids that move ``rounds`` times.

    A component ``x`` counts as the whole number ``floor(scale * x)``.  The first
    centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``.  In
    each round every vector goes to its nearest centroid (the smaller number of
    equally near ones) and every centroid that has vectors moves to their mean,
    rounded down; then all vectors are assigned once more.

    Returns ``id_col``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid``.  Vectors that are NULL, of another length than ``size``, or hold
    NULL or non-finite components are left out; rows that repeat count each, and a
    NULL id may not start a centroid unless there are too few others.  With fewer
    vectors than ``clusters`` there are fewer centroids, and without any the
    result is empty.  Squared distances must fit a 64-bit number.  Only centroids
    and sums per cluster pass through the driver; the state of each round is a
    table in the checkpoint folder.
    """
    spark = vectors.sparkSession
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.where((F.size("v") == size) & finite)
    whole = rows.select(F.col("id").cast("bigint"), F.transform("v", lambda x: F.floor(x * scale).cast("bigint")).alias("v"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "v").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], f"`{id_col}` bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    centroids = np.array([row["v"] for row in first], np.int64)
    counts, sums = [0] * len(first), [[0] * size for _ in first]

    state = _stored(spark, _assign(whole, centroids, None))
    for _ in range(rounds):
        for row in _moves(state, size):
            counts[row["c"]] += row["n"]
            sums[row["c"]] = [a + row[f"s{i}"] for i, a in enumerate(sums[row["c"]])]
        moved = np.array([[s // n for s in total] if n else old for n, total, old in zip(counts, sums, centroids.tolist())], np.int64)
        loosen = np.zeros(len(first))
        for row in state.groupBy("cluster").agg(F.max("distance").alias("reach")).collect():
            own, radius = row["cluster"], math.sqrt(row["reach"]) + _MARGIN
            others = [nearer_by(centroids[own], radius, old, new) for i, (old, new) in enumerate(zip(centroids, moved)) if i != own]
            loosen[own] = max(others, default=0.0) + _MARGIN
        centroids = moved
        state = _stored(spark, _assign(state, centroids, loosen))

    inertia = {row["cluster"]: row["inertia"] for row in state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    report = [(c, n, sum(inertia.values()), centroids[c].tolist()) for c, n in inertia.items()]
    report = spark.createDataFrame(report, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return state.join(F.broadcast(report), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
