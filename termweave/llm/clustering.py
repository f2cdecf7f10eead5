"""K-means in whole numbers, with most distances ruled out by n-simplex projection.

Every vector's distances to a few pivots are computed once and stored as the
apex of a simplex whose base the pivots form.  The Euclidean distances between
two apexes, one of them as it is and once mirrored at the base, bound the true
distance from below and above.  In every round a vector is compared exactly, in
whole numbers, only with the centroids that these bounds can't rule out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.storage import stored


#: Components up to this size keep squared distances and their sums in 64 bits.
LARGEST_COMPONENT = 1 << 20
#: A pivot nearer than this share of its distance to the base of those before it adds nothing.
FLAT = 1e-3
#: Apexes are computed in floating point; bounds give way by this share of the squared distances met.
ROUNDING = 1e-6


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances of whole-number vectors: one row per vector, one column per point."""
    return np.stack([np.square(vectors - p).sum(axis=1) for p in points], axis=1) if len(points) else np.zeros((len(vectors), 0), np.int64)


class SimplexProjection:
    """Maps distances to pivots onto apex coordinates; the last one is the height above the pivots' base."""

    def __init__(self, points: np.ndarray) -> None:
        """Take as pivots those of ``points`` that span a simplex, in their order."""
        self.pivots = points[:1]
        self.base = np.zeros((1, 0))
        for point in points[1:]:
            to_pivots = squared_distances(point[None], self.pivots)
            apex = self.apexes(to_pivots)[0]
            if apex[-1] > FLAT * np.sqrt(float(to_pivots.max())):
                self.base = np.vstack((np.pad(self.base, ((0, 0), (0, 1))), apex))
                self.pivots = np.vstack((self.pivots, point))

    def apexes(self, to_pivots: np.ndarray) -> np.ndarray:
        """Apex of every row of squared distances to the pivots."""
        d = to_pivots.astype(np.float64)
        inside = np.zeros((len(d), len(self.base) - 1))
        for i, corner in enumerate(self.base[1:]):  # every corner has one coordinate more than those before
            along = (np.square(corner).sum() + d[:, 0] - d[:, i + 1]) / 2 - (inside[:, :i] * corner[:i]).sum(axis=1)
            inside[:, i] = along / corner[i]
        height = np.sqrt(np.maximum(d[:, 0] - np.square(inside).sum(axis=1), 0))
        return np.column_stack((inside, height))

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.apexes(squared_distances(vectors, self.pivots))


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and exact squared distance of each vector's nearest centroid, ties to the smaller
    number; also how many exact distances that took."""
    inside, height = apexes[:, :-1], apexes[:, -1:]
    base = np.stack([np.square(inside - c[:-1]).sum(axis=1) for c in centroid_apexes], axis=1)
    above = centroid_apexes[:, -1]
    lower, upper = base + np.square(height - above), base + np.square(height + above)
    possible = lower <= upper.min(axis=1, keepdims=True) + ROUNDING * (1 + upper.max(axis=1, keepdims=True))
    cluster = np.zeros(len(vectors), np.int32)
    distance = np.full(len(vectors), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        exact = np.square(vectors[rows] - centroid).sum(axis=1)
        closer = exact < distance[rows]
        cluster[rows[closer]], distance[rows[closer]] = number, exact[closer]
    return cluster, distance, int(possible.sum())


@dataclass(frozen=True)
class Clustering:
    """``assigned`` holds key, cluster and squared distance of every vector; centroids are whole numbers."""

    assigned: DataFrame
    centroids: list[list[int]]


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def cluster_vectors(
    vectors: DataFrame, dimension: int, clusters: int = 16, rounds: int = 3, *, key: str = "vec_id", vector: str = "vector", seed: int = 1
) -> Clustering:
    """Cluster arrays of ``dimension`` whole numbers by k-means.

    Centroids 0, 1, ... start as the vectors whose ``<seed>:<key>`` has the
    smallest SHA-256, in that order.  A round assigns every vector to its
    nearest centroid (ties: smaller number) and moves each centroid to the floor
    of its vectors' mean; a centroid without vectors stays.  After the last round
    vectors are assigned once more.

    Null arrays, arrays holding nulls and arrays of another length take no part;
    a component beyond ``LARGEST_COMPONENT`` is an error.  Repeated rows are
    clustered each.  Rows without a key come last in the starting order.  Fewer
    vectors than ``clusters`` give fewer centroids, an empty table gives none.
    Other columns are ignored.
    """
    too_large = F.exists("x", lambda v: F.abs(v) > LARGEST_COMPONENT)
    kept = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<long>").alias("x")).where(
        (F.size("x") == dimension) & F.forall("x", lambda v: v.isNotNull())
    )
    checked = F.when(too_large, F.raise_error(F.lit(f"vector component beyond {LARGEST_COMPONENT}"))).otherwise(F.col("x"))
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    start = kept.select("id", checked.alias("x")).orderBy(first.asc_nulls_last(), "x").limit(clusters).collect()
    if not start:
        return Clustering(kept.selectExpr("id", "0 as cluster", "0L as distance").withColumnRenamed("id", key), [])
    centroids = np.array([r.x for r in start], np.int64)
    simplex = SimplexProjection(centroids)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.project(_rows(batch.column(1)))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(apexes.ravel()), apexes.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], names=["id", "x", "apex"])

    id_type = kept.schema["id"].dataType.simpleString()
    rows = stored(kept.select("id", checked.alias("x")).mapInArrow(project, f"id {id_type}, x array<long>, apex array<double>"), "vector-apexes")

    def sums_around(points: np.ndarray):
        ends = simplex.project(points)

        def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Column ``dimension`` counts the vectors.
            sums = np.zeros((len(points), dimension + 1), np.int64)
            for batch in batches:
                x = _rows(batch.column(0))
                cluster, _, _ = nearest(x, _rows(batch.column(1)), points, ends)
                order = np.argsort(cluster, kind="stable")
                found, at = np.unique(cluster[order], return_index=True)
                if len(found):
                    sums[found, :dimension] += np.add.reduceat(x[order], at, axis=0)
                    sums[:, dimension] += np.bincount(cluster, minlength=len(points))
            number, place = np.indices(sums.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(place), pa.array(sums.ravel())], names=["cluster", "place", "total"])

        return total

    for _ in range(rounds):
        parts = rows.select("x", "apex").mapInArrow(sums_around(centroids), "cluster long, place long, total long")
        sums = np.zeros((len(centroids), dimension + 1), np.int64)
        for r in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():  # clusters x dimension
            sums[r.cluster, r.place] = r.total
        counts = sums[:, dimension:]
        centroids = np.where(counts > 0, sums[:, :dimension] // np.maximum(counts, 1), centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = simplex.project(centroids)
        for batch in batches:
            cluster, distance, _ = nearest(_rows(batch.column(1)), _rows(batch.column(2)), centroids, ends)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster), pa.array(distance)], names=["id", "cluster", "distance"])

    assigned = rows.mapInArrow(assign, f"id {id_type}, cluster int, distance long")
    return Clustering(stored(assigned, "clusters").withColumnRenamed("id", key), centroids.tolist())
