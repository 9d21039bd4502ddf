"""K-means over embeddings in exact integer arithmetic, using Orchard's algorithm for nearest-centroid search.

Each centroid has a list of all other centroids, sorted by distance. For each vector, the search scans the neighbor
list of the current best centroid and switches lists whenever it finds a closer one. By the triangle inequality, a
centroid more than twice as far from the best centroid as the vector is cannot be as close, so the scan stops there.
See Orchard, "A fast nearest-neighbor search algorithm", 1991.

Integer sums are order-independent, so results are deterministic across partitionings, machines and task retries.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterlake.errors import InputError
from platterlake.llm import arrays
from platterlake.sources import storage

# The neighbor lists use 12 bytes per centroid pair in every task, or 200 MB at this limit.
MAX_CLUSTERS = 4096

_MAX_CELLS_PER_BATCH = 1 << 18
_MAX_MARKS_PER_BATCH = 1 << 22


class Assignment(NamedTuple):
    """Each vector's nearest ``cluster``, its squared ``distance``, and how many centroids it was ``compared`` with."""

    cluster: np.ndarray
    distance: np.ndarray
    compared: np.ndarray


@dataclass(frozen=True)
class Codebook:
    """Cluster ``centroids`` as a matrix with one row per cluster."""

    centroids: np.ndarray

    @cached_property
    def _lists(self) -> tuple[np.ndarray, np.ndarray]:
        """Each centroid's neighbors, nearest first, and their squared distances. A final sentinel ends every scan."""
        k = len(self.centroids)
        neighbors = np.zeros((k, k), np.int32)
        neighbor_dists = np.full((k, k), np.iinfo(np.int64).max)
        for i, centroid in enumerate(self.centroids):
            sq_dists = _squared_norms(self.centroids - centroid)
            order = np.argsort(sq_dists, kind="stable")
            neighbors[i, :-1] = others = order[order != i]
            neighbor_dists[i, :-1] = sq_dists[others]
        return neighbors, neighbor_dists

    def nearest(self, vectors: np.ndarray) -> Assignment:
        """Find each vector's nearest centroid with a vectorized search. Ties go to the lowest cluster index."""
        (neighbors, neighbor_dists), active = self._lists, np.arange(len(vectors))
        best = self._first_guess(vectors)
        distance_fn = _make_distance_fn(vectors, self.centroids)
        best_dist = distance_fn(active, best)
        cursor = np.zeros(len(vectors), np.intp)
        visited = np.zeros((len(vectors), len(self.centroids)), bool)
        visited[active, best] = True
        # A centroid at exactly twice the distance can still tie. Distances are squared, hence the factor of 4.
        while len(
            active := active[
                neighbor_dists[best[active], cursor[active]] <= 4 * best_dist[active]
            ]
        ):
            candidates = neighbors[best[active], cursor[active]]
            cursor[active] += 1
            is_new = ~visited[active, candidates]
            rows = active[is_new]
            candidates = candidates[is_new]
            visited[rows, candidates] = True
            sq_dists = distance_fn(rows, candidates)
            is_better = (sq_dists < best_dist[rows]) | (sq_dists == best_dist[rows]) & (
                candidates < best[rows]
            )
            rows = rows[is_better]
            best[rows], best_dist[rows], cursor[rows] = (
                candidates[is_better],
                sq_dists[is_better],
                0,
            )
        return Assignment(best, best_dist, visited.sum(axis=1))

    def digests(self) -> list[str]:
        """Return the SHA-256 digest of each centroid, serialized as comma-separated decimal integers."""
        return [
            hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()
            for row in self.centroids.tolist()
        ]

    def _first_guess(self, vectors: np.ndarray) -> np.ndarray:
        """Pick each vector's starting centroid by binary search on the dimension with the widest centroid range."""
        axis = np.ptp(self.centroids, axis=0).argmax()
        order = np.argsort(self.centroids[:, axis], kind="stable")
        return order[
            np.searchsorted(self.centroids[order[:-1], axis], vectors[:, axis])
        ]

    def _assigned(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Assignment]]:
        k, dimensions = self.centroids.shape
        chunk_size = max(
            min(
                max(_MAX_CELLS_PER_BATCH // dimensions, 256),
                _MAX_MARKS_PER_BATCH // max(k, 1),
            ),
            1,
        )
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch[start : start + chunk_size]
                vectors = arrays.flatten_lists(chunk["vector"])[0].reshape(
                    -1, dimensions
                )
                yield chunk, vectors, self.nearest(vectors)

    def label(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, assignment in self._assigned(batches):
            cluster = assignment.cluster.astype(np.int32)
            yield pa.record_batch(
                {
                    "vec_id": chunk["vec_id"],
                    "cluster": cluster,
                    "distance": assignment.distance,
                }
            )

    def add_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the partial aggregates for one partition: each cluster's ``size`` and element-wise ``sums``."""
        sums = np.zeros_like(self.centroids)
        sizes = np.zeros(len(self.centroids), np.int64)
        for _, vectors, assignment in self._assigned(batches):
            order = np.argsort(assignment.cluster)
            clusters, starts, counts = np.unique(
                assignment.cluster[order], return_index=True, return_counts=True
            )
            sums[clusters] += np.add.reduceat(vectors[order], starts)
            sizes[clusters] += counts
        non_empty = np.flatnonzero(sizes)
        sums_array = arrays.to_list_array(
            sums[non_empty].ravel(), np.arange(len(non_empty) + 1) * sums.shape[1]
        )
        yield pa.record_batch(
            {"cluster": non_empty, "size": sizes[non_empty], "sums": sums_array}
        )


@dataclass(frozen=True)
class OrchardKMeans:
    """Groups rows with a ``vec_id`` and an ``embedding`` into ``clusters``, using a fixed number of ``rounds``.

    A vector is valid if it has exactly ``dimensions`` components, all non-null and finite; other rows are dropped.
    Each component ``x`` is quantized to ``floor(scale * x)``. Duplicate rows are each counted, and null ids are passed
    through. The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, with null ids last
    and ties broken by ascending vector. If there are fewer vectors than ``clusters``, each seeds its own cluster, and
    if there are none the result is empty. Each round updates every non-empty cluster's centroid to its floored mean.

    Each task emits only one partial sum per cluster, so vectors are never shuffled and cluster skew adds no cost.
    Raises ``InputError`` if a component is large enough for a squared distance to overflow 64 bits.
    """

    clusters: int
    dimensions: int
    rounds: int = 5
    scale: float = 256.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.clusters <= MAX_CLUSTERS or self.dimensions < 1:
            raise ValueError(
                f"There must be 1 to {MAX_CLUSTERS} clusters, and at least one dimension"
            )

    def fit(self, df: DataFrame) -> Codebook:
        """Fit the centroids on all rows. The quantized vectors are materialized once and reused in every round."""
        with storage.scratch_folder(df.sparkSession, "clusters") as scratch_dir:
            vectors_df = storage.materialize(
                self._integers(df), f"{scratch_dir}/vectors"
            )
            self._require_in_range(vectors_df)
            centroids = self._seeds(vectors_df)
            for _ in range(self.rounds):
                prev_centroids, centroids = centroids, _update_centroids(
                    centroids, vectors_df
                )
                # Converged: further rounds would produce the same centroids.
                if np.array_equal(prev_centroids, centroids):
                    break
        return Codebook(centroids)

    def assign(self, df: DataFrame, codebook: Codebook) -> DataFrame:
        """Return each row's ``vec_id``, nearest ``cluster`` and squared ``distance``. Ties go to the lowest index.

        ``cluster_inertia`` and ``inertia`` are the sums of the distances over the row's cluster and over all rows.
        """
        with storage.scratch_folder(df.sparkSession, "clusters") as scratch_dir:
            input_df = df if len(codebook.centroids) else df.limit(0)
            vectors_df = storage.materialize(
                self._integers(input_df), f"{scratch_dir}/vectors"
            )
            self._require_in_range(vectors_df)
            assigned_df = vectors_df.mapInArrow(
                codebook.label, "vec_id bigint, cluster int, distance bigint"
            )
            assigned_df = storage.materialize(assigned_df)
        inertia_df = storage.materialize(
            assigned_df.groupBy("cluster").agg(
                F.sum("distance").alias("cluster_inertia")
            )
        )
        inertia = inertia_df.agg(F.sum("cluster_inertia")).scalar().alias("inertia")
        joined_df = assigned_df.join(F.broadcast(inertia_df), "cluster")
        return joined_df.select(
            "vec_id", "cluster", "distance", "cluster_inertia", inertia
        )

    @property
    def _largest(self) -> int:
        """The maximum component magnitude for which four times any squared distance still fits in 64 bits."""
        return math.isqrt(2**63 // (16 * self.dimensions)) - 1

    def _integers(self, df: DataFrame) -> DataFrame:
        def quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                # Null components are converted to NaN.
                values = (
                    batch["embedding"]
                    .flatten()
                    .to_numpy(zero_copy_only=False)
                    .reshape(-1, self.dimensions)
                )
                is_valid = np.isfinite(values).all(axis=1)
                clip_limit = self._largest + 1
                vectors = (
                    np.floor(values[is_valid] * self.scale)
                    .clip(-clip_limit, clip_limit)
                    .astype(np.int64)
                )
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"].filter(is_valid),
                        "vector": arrays.to_list_array(
                            vectors.ravel(),
                            np.arange(len(vectors) + 1) * self.dimensions,
                        ),
                        "is_too_large": (np.abs(vectors) == clip_limit).any(axis=1),
                    }
                )

        typed_df = df.select(
            F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
        )
        filtered_df = typed_df.where(F.size("embedding") == self.dimensions)
        return filtered_df.mapInArrow(
            quantize, "vec_id bigint, vector array<bigint>, is_too_large boolean"
        )

    def _require_in_range(self, vectors_df: DataFrame) -> None:
        if invalid_row := vectors_df.where("is_too_large").select("vec_id").first():
            raise InputError(
                f"Vector {invalid_row.vec_id} has a component beyond {self._largest / self.scale}"
            )

    def _seeds(self, vectors_df: DataFrame) -> np.ndarray:
        digest = F.sha2(
            F.concat(F.lit(f"{self.seed}:"), F.col("vec_id").cast("string")), 256
        )
        sorted_df = vectors_df.select(digest.alias("digest"), "vector").orderBy(
            F.asc_nulls_last("digest"), "vector"
        )
        return np.array(
            [row.vector for row in sorted_df.take(self.clusters)], np.int64
        ).reshape(-1, self.dimensions)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _make_distance_fn(
    vectors: np.ndarray, centroids: np.ndarray
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes exact squared distances for pairs of vector and centroid indices.

    No partial sum of a dot product exceeds the largest squared norm, so dot products use the fastest dtype that
    represents every integer up to that bound exactly.
    """
    vector_sq_norms = _squared_norms(vectors)
    centroid_sq_norms = _squared_norms(centroids)
    max_sq_norm = max(vector_sq_norms.max(initial=0), centroid_sq_norms.max())
    dtype = (
        np.float32
        if max_sq_norm <= 1 << 24
        else np.float64 if max_sq_norm <= 1 << 53 else np.int64
    )
    vectors, centroids = vectors.astype(dtype), centroids.astype(dtype)

    def squared_distances(rows: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        dot_products = np.einsum(
            "ij,ij->i", vectors.take(rows, axis=0), centroids.take(clusters, axis=0)
        )
        return (
            vector_sq_norms[rows]
            + centroid_sq_norms[clusters]
            - 2 * dot_products.astype(np.int64)
        )

    return squared_distances


def _update_centroids(centroids: np.ndarray, df: DataFrame) -> np.ndarray:
    """Run one k-means round. The driver collects only the new centroids, regardless of the number of tasks."""
    partial_df = df.select("vector").mapInArrow(
        Codebook(centroids).add_up, "cluster long, size long, sums array<long>"
    )
    components_df = partial_df.select(
        "cluster", "size", F.posexplode("sums").alias("component", "sum")
    )
    total = F.sum(F.col("sum").cast("decimal(28, 0)"))
    size = F.sum("size")
    mean = F.call_function("div", total - F.pmod(total, size), size)
    means = (
        components_df.groupBy("cluster", "component").agg(mean.alias("mean")).toArrow()
    )
    new_centroids = centroids.copy()
    new_centroids[means["cluster"].to_numpy(), means["component"].to_numpy()] = means[
        "mean"
    ].to_numpy()
    return new_centroids
