"""Exact k-means on integer vectors, with most centroids ruled out by their distances to
a few pivots.

A vector's distances to ``n`` pivots fix its place relative to them: as the apex over the
simplex that the pivots span, it has ``n`` coordinates. For two apexes, the distance of
the vectors lies between that of the apexes and that with one of them mirrored. Each
vector's apex is stored once. In every round it tells which centroids can be the nearest,
and only those are compared with the vector itself, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.session import new_run_folder

#: Components beyond this are cut off, so that squared distances fit 64 bits.
LARGEST = 1 << 26
#: Pivots that are nearly in the span of the others (by this share of the largest squared
#: distance) add nothing but rounding errors.
_FLAT = 1e-6
_ROUNDING = 1e-7
_BLOCK = 2048


class Simplex:
    """Apex coordinates over up to ``most`` pivots, chosen from ``points`` to lie apart."""

    def __init__(self, points: np.ndarray, most: int = 8):
        chosen, rest = [0], (points - points[0]).astype(float)
        size = (rest**2).sum(1).max()
        while len(chosen) < most:
            left = (rest**2).sum(1)
            far = int(left.argmax())
            if left[far] <= _FLAT * size:
                break
            chosen.append(far)
            axis = rest[far] / np.sqrt(left[far])
            rest = rest - np.outer(rest @ axis, axis)
        self.pivots = points[chosen]
        edges = (self.pivots[1:] - self.pivots[0]).astype(float)
        self._sides = (edges**2).sum(1)
        self._base = np.linalg.inv(np.linalg.cholesky(edges @ edges.T)) if len(edges) else edges @ edges.T

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of ``vectors`` from their squared distances to the pivots. The last
        one is the height over the pivots and never negative."""
        squares = np.stack([((vectors - p)**2).sum(1) for p in self.pivots], 1).astype(float)
        inner = (squares[:, :1] + self._sides - squares[:, 1:]) / 2
        flat = inner @ self._base.T
        height = np.sqrt(np.maximum(squares[:, 0] - (flat**2).sum(1), 0))
        return np.column_stack([flat, height])


def possible_nearest(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each apex (row), which centres may be the nearest: those whose lower bound does
    not exceed the smallest upper bound."""
    flat = ((apexes[:, None, :-1] - centres[None, :, :-1])**2).sum(2)
    lower = flat + (apexes[:, None, -1] - centres[None, :, -1])**2
    upper = flat + (apexes[:, None, -1] + centres[None, :, -1])**2
    slack = _ROUNDING * ((apexes**2).sum(1)[:, None] + (centres**2).sum(1) + 1)
    return lower - slack <= (upper + slack).min(1)[:, None]


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
            simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first one of equals, and the squared distance."""
    centres = simplex.apexes(centroids)
    cluster, distance = np.zeros(len(vectors), np.int32), np.zeros(len(vectors), np.int64)
    for low in range(0, len(vectors), _BLOCK):
        part = slice(low, low + _BLOCK)
        row, centre = np.nonzero(possible_nearest(apexes[part], centres))
        exact = np.full((len(vectors[part]), len(centroids)), np.iinfo(np.int64).max)
        exact[row, centre] = ((vectors[part][row] - centroids[centre])**2).sum(1)
        cluster[part] = exact.argmin(1)
        distance[part] = exact.min(1)
    return cluster, distance


@dataclass
class Clustering:
    """``assigned`` holds one row per vector: its id, ``cluster`` and squared ``distance``.
    ``centroids`` has one row of integers per cluster."""
    assigned: DataFrame
    centroids: np.ndarray


def integer_vectors(rows: DataFrame, dimensions: int, scale: int, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``, each component ``x`` as ``floor(scale * x)`` within
    ``LARGEST``. Vectors of another length, and those with a null, NaN or infinite
    component, are left out."""
    vector = F.col(vector_col)
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(
        F.lit(float(LARGEST)), x.cast("double") * scale)))
    return (rows.where((F.size(vector) == dimensions) & sound)
            .select(F.col(id_col).alias("vec_id"),
                    F.transform(whole, lambda x: F.floor(x).cast("int")).alias("vector")))


def _numbers(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def cluster_vectors(rows: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64,
                    scale: int = 64, seed: int = 1, pivots: int = 8, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> Clustering:
    """K-means over the integer form of all sound vectors (see ``integer_vectors``).

    The first centroids are the vectors whose ``seed:id`` has the smallest SHA-256. Each
    of ``rounds`` rounds assigns every vector to its nearest centroid and moves every
    centroid that has vectors to their mean, rounded down. Then all are assigned once
    more. Results are exact and do not depend on partitions or the order of rows.

    Repeated rows count as often as they occur. With fewer vectors than ``clusters`` there
    are as many clusters as vectors, and none for an empty table. Other columns are
    ignored. Vectors, apexes and the assignment are written below the session's shared
    folder. The driver sees ``clusters`` sums per round, each task adds up its own."""
    spark = rows.sparkSession
    folder = new_run_folder(spark, "clusters")
    kind = rows.schema[id_col].dataType.simpleString()
    vectors = integer_vectors(rows, dimensions, scale, id_col, vector_col)
    order = F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order, "vector").limit(clusters).collect()
    if not first:
        return Clustering(spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long"),
                          np.zeros((0, dimensions), np.int64))
    centroids = np.array([r.vector for r in first], np.int64)
    simplex = Simplex(centroids, pivots)
    width = len(simplex.pivots)

    def with_apexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_numbers(batch.column(1), dimensions).astype(np.int64))
            ends = pa.array(np.arange(0, apexes.size + 1, width), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(ends, pa.array(apexes.ravel()))],
                ["vec_id", "vector", "apex"])

    (vectors.mapInArrow(with_apexes, f"vec_id {kind}, vector array<int>, apex array<double>")
     .write.parquet(f"{folder}/vectors"))
    stored = spark.read.parquet(f"{folder}/vectors")

    def place(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = _numbers(batch.column("vector"), dimensions).astype(np.int64)
        return own, *nearest(own, _numbers(batch.column("apex"), width), centroids, simplex)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One more place per cluster counts its vectors.
        sums = np.zeros((len(centroids), dimensions + 1), np.int64)
        for batch in batches:
            own, cluster, _ = place(batch)
            np.add.at(sums, cluster, np.column_stack([own, np.ones(len(own), np.int64)]))
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(list(sums[used]), pa.list_(pa.int64()))],
            ["cluster", "sums"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = place(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster), pa.array(distance)],
                ["vec_id", "cluster", "distance"])

    for _ in range(rounds):
        sums = (stored.select("vector", "apex").mapInArrow(add_up, "cluster int, sums array<long>")
                .select("cluster", F.posexplode("sums").alias("place", "value"))
                .groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")))
        total = {(r.cluster, r.place): int(r.value) for r in sums.collect()}
        moved = centroids.copy()
        for c in {c for c, _ in total}:
            moved[c] = [total[c, i] // total[c, dimensions] for i in range(dimensions)]
        centroids = moved
    (stored.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long")
     .write.parquet(f"{folder}/assigned"))
    return Clustering(spark.read.parquet(f"{folder}/assigned"), centroids)
