"""K-means on integer-quantized vectors, using pairwise bisector tests to find the nearest centroid.

A point x is closer to centroid j than to centroid i if and only if it lies on j's side of their bisector::

    2 (c_j - c_i) . x  >  |c_j|^2 - |c_i|^2

The normal on the left and the threshold on the right are precomputed for each pair. The search starts at
centroid 0 and compares each remaining centroid with the best so far, so it takes k - 1 sign tests, and only
the distance to the nearest centroid is computed. Integer arithmetic makes results independent of row order,
partitioning and hardware. Each iteration shuffles k sums per task, and only the centroids reach the driver.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backspool.llm.columns import unwrap_rows, wrap_rows
from backspool.sources.scratch import materialize, scratch_scope

# Each task holds the bisector normals for all centroid pairs in memory.
MAX_BISECTOR_BYTES = 256 << 20
# Number of vector components per chunk, sized to stay in the CPU cache during the nearest-centroid search.
_CACHED_COMPONENTS = 1 << 15


@dataclass(frozen=True)
class Quantizer:
    """Quantizes the vectors in ``column`` to integer points: each component x becomes ``floor(scale * x)``."""

    dimensions: int = 64
    scale: int = 256
    column: str = "embedding"

    def __post_init__(self) -> None:
        if self.dimensions < 1 or self.scale < 1:
            raise ValueError("dimensions and scale must be positive")

    @property
    def reach(self) -> int:
        """The maximum absolute coordinate for which every squared distance fits in 64 bits."""
        return math.isqrt((2**63 - 1) // self.dimensions) // 2

    def admits(self) -> Column:
        """Return a predicate for valid vectors: the expected length and no null, infinite or NaN components."""
        all_finite = F.forall(self.column, lambda x: F.abs(x.cast("double")) < math.inf)
        return (F.size(self.column) == self.dimensions) & all_finite

    def point(self) -> Column:
        """Quantize a valid vector. Coordinates beyond ``reach`` raise an error to prevent distance overflow."""

        def quantize_component(x: Column) -> Column:
            scaled = x.cast("double") * self.scale
            range_error = F.raise_error(
                f"a component exceeds {self.reach / self.scale:g}; choose a smaller scale"
            )
            return F.when(
                F.abs(scaled) <= self.reach, F.floor(scaled).cast("int")
            ).otherwise(range_error)

        return F.transform(self.column, quantize_component)


@dataclass(frozen=True, eq=False)
class Centroids:
    """Quantized cluster centroids. Row i of ``points`` is the centroid of cluster i."""

    lattice: Quantizer
    points: np.ndarray

    @functools.cached_property
    def _bisectors(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The normals and thresholds of the bisectors between each centroid and all preceding centroids."""
        sq_norms = np.square(self.points).sum(axis=1)
        return [
            (2 * (center - self.points[:j]), sq_norms[j] - sq_norms[:j])
            for j, center in enumerate(self.points)
        ]

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid. Ties go to the lowest index."""
        clusters = np.zeros(len(points), np.intp)
        chunk_size = max(1, _CACHED_COMPONENTS // self.lattice.dimensions)
        for start in range(0, len(points), chunk_size):
            chunk = points[start : start + chunk_size]
            best_idx = clusters[start : start + chunk_size]
            for candidate_idx, (normals, thresholds) in enumerate(
                self._bisectors[1:], start=1
            ):
                is_closer = (
                    np.einsum("ij,ij->i", normals.take(best_idx, axis=0), chunk)
                    > thresholds[best_idx]
                )
                best_idx[is_closer] = candidate_idx
        return clusters


def fit_centroids(
    vectors: DataFrame,
    n_clusters: int = 40,
    *,
    n_rounds: int = 5,
    seed: int = 0,
    lattice: Quantizer = Quantizer(),
    id_column: str = "vec_id",
) -> Centroids:
    """Run Lloyd's algorithm on all vectors that are valid for ``lattice``, ignoring other rows and columns.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``seed:id``, in that order. Null IDs
    sort last, and ties are broken by the quantized vector. Each iteration updates a centroid to the floor of
    its cluster's mean, including duplicate rows; empty clusters keep their centroid. With fewer vectors than
    ``n_clusters``, the result has one centroid per vector and may be empty.
    """
    if n_clusters < 1 or n_rounds < 0:
        raise ValueError("n_clusters must be positive, and n_rounds cannot be negative")
    if 8 * math.comb(n_clusters, 2) * lattice.dimensions > MAX_BISECTOR_BYTES:
        raise ValueError(
            f"the bisectors of {n_clusters} centroids would take over {MAX_BISECTOR_BYTES} bytes"
        )
    sample_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    quantized = vectors.filter(lattice.admits()).select(
        F.col(id_column).alias("id"), lattice.point().alias("point")
    )
    with scratch_scope(vectors.sparkSession):
        points = materialize(quantized, "points").read()
        initial_points = (
            points.orderBy(sample_key.asc_nulls_last(), "point")
            .limit(n_clusters)
            .toArrow()
        )
        centers = _to_matrix(initial_points["point"].combine_chunks(), lattice)
        for _ in range(n_rounds):
            previous_centers, centers = centers, _update_centroids(
                points, Centroids(lattice, centers)
            )
            if np.array_equal(previous_centers, centers):
                break
    return Centroids(lattice, centers)


def assign_clusters(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Return rows with valid vectors, adding the nearest ``cluster`` and the squared ``distance`` to its centroid.

    Ties go to the lowest cluster ID. Duplicate rows, null IDs and input columns are preserved, except that
    existing ``cluster`` and ``distance`` columns are replaced. Both are null if there are no centroids.
    """
    lattice = centroids.lattice

    @F.arrow_udf("cluster int, distance long")
    def predict_cluster(batch: pa.Array) -> pa.Array:
        columns = [pa.nulls(len(batch), pa.int32()), pa.nulls(len(batch), pa.int64())]
        if len(centroids.points):
            points = _to_matrix(batch, lattice)
            clusters = centroids.nearest(points)
            columns = [
                clusters.astype(np.int32),
                np.square(points - centroids.points[clusters]).sum(axis=1),
            ]
        return pa.StructArray.from_arrays(columns, ["cluster", "distance"])

    assignments = wrap_rows(
        vectors.filter(lattice.admits()), placed=predict_cluster(lattice.point())
    )
    return unwrap_rows(assignments.select("row", "placed.*"), "cluster", "distance")


def describe_clusters(assignments: DataFrame, centroids: Centroids) -> DataFrame:
    """Return each ``cluster`` with its ``centroid``, ``size`` in rows and ``inertia`` (sum of squared distances)."""
    ids = pa.array(range(len(centroids.points)), pa.int32())
    clusters = pa.table(
        {
            "cluster": ids,
            "centroid": pa.array(centroids.points.tolist(), pa.list_(pa.int64())),
        }
    )
    totals = assignments.groupBy("cluster").agg(
        F.count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    return (
        assignments.sparkSession.createDataFrame(clusters)
        .join(F.broadcast(totals), "cluster", "left")
        .fillna(0)
    )


def _update_centroids(points: DataFrame, centroids: Centroids) -> np.ndarray:
    """Run one iteration of Lloyd's algorithm and return the updated centroids."""
    lattice, (n_clusters, dimensions) = centroids.lattice, centroids.points.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The last column holds each cluster's point count.
        totals = np.zeros((n_clusters, dimensions + 1), np.int64)
        for batch in batches:
            batch_points = _to_matrix(batch["point"], lattice)
            clusters = centroids.nearest(batch_points)
            for cluster in np.unique(clusters):
                members = batch_points[clusters == cluster]
                totals[cluster] += np.append(members.sum(axis=0), len(members))
        nonzero_idx = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_idx, "total": totals.ravel()[nonzero_idx]}
        )

    partial_sums = points.select("point").mapInArrow(
        compute_partial_sums, "cell long, total long"
    )
    aggregated = (
        partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros((n_clusters, dimensions + 1), np.int64)
    totals.flat[aggregated["cell"].to_numpy()] = aggregated["total"].to_numpy()
    sums, sizes = totals[:, :-1], totals[:, -1:]
    return np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids.points)


def _to_matrix(points: pa.ListArray, lattice: Quantizer) -> np.ndarray:
    return points.flatten().to_numpy().astype(np.int64).reshape(-1, lattice.dimensions)
