"""K-means clustering of embeddings in exact integer arithmetic, using partial distance search for the nearest centroid.

The Walsh-Hadamard transform needs only additions and subtractions, and scales every squared distance by the padded
dimension. In sequency order its coefficients run from coarse to fine, and the squared differences of the first few are
a lower bound on the distance. A centroid is pruned as soon as that bound strictly exceeds a known distance. The rest
are evaluated over all coefficients, so the result matches an exhaustive search, including ties.

Each iteration of Lloyd's algorithm is one pass over the vectors, in which a task emits one partial sum per cluster and
component. Only the centroids are collected to the driver. A vector that would overflow 64-bit arithmetic falls back to
arbitrary-precision integers; neither it nor an outlier centroid that it produces slows down the other vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    forall,
    lit,
    posexplode,
    size,
    try_sum,
    when,
)

from rookwork.llm.batches import Batches, map_batches, run_starts
from rookwork.llm.corpus import seeded_digest
from rookwork.sources.storage import ScratchDir, materialize
from rookwork.sources.tables import create_summary_df

N_CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
SCALE = 1024
SEED = 3

_COARSEST_BAND = 8
_DIFFERENCES_AT_ONCE = 1 << 20
# Norm limit for transformed vectors on the int64 path: (5 * _SMALL_NORM) ** 2 still fits in 64 bits.
_SMALL_NORM = 1 << 29
_DIGIT_BITS = 32
_CLUSTERS = "cluster int, centroid array<bigint>, centroid_text string, n_vectors bigint, inertia bigint"


class Clustering(NamedTuple):
    """Cluster assignments and per-cluster statistics.

    `members` holds each `vec_id` with its `cluster` and its squared `distance` to the centroid. `clusters` holds each
    `cluster` with its integer `centroid`, `n_vectors` and `inertia` (the sum of those distances). Values that overflow
    64 bits are null, but `centroid_text` always holds the exact components, comma-separated.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    n_clusters: int = N_CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: int = SEED,
) -> Clustering:
    """Run k-means on the embeddings that pass `filter_valid_vectors`, multiplied by `scale` and floored.

    The initial centroids are the vectors with the smallest seeded digests. Each iteration moves a centroid to the
    floored mean of its vectors; an empty cluster keeps its centroid. Ties go to the lowest cluster ID. Duplicate rows
    are each counted, and a null `vec_id` is hashed as an empty string. The number of clusters is capped at the number
    of vectors.
    """
    if n_clusters < 1 or dimensions < 1:
        raise ValueError("There must be at least one cluster and one dimension.")
    spark = vectors.sparkSession
    with ScratchDir(spark) as scratch:
        valid_df = scratch.keep(filter_valid_vectors(vectors, dimensions, scale))
        seed_rows = (
            valid_df.orderBy(seeded_digest("vec_id", seed), "embedding")
            .limit(n_clusters)
            .collect()
        )
        centroids = _to_python_ints(
            np.floor(
                np.reshape([row.embedding for row in seed_rows], (-1, dimensions))
                * float(scale)
            )
        )
        for _ in range(rounds if len(centroids) else 0):
            previous_centroids, centroids = centroids, _update_centroids(
                valid_df, centroids, scale
            )
            if np.array_equal(previous_centroids, centroids):
                break
        members = materialize(_assign_to_centroids(valid_df, centroids, scale))
    return Clustering(members, _summarize_clusters(members, centroids))


def assign_clusters(
    vectors: DataFrame, clusters: DataFrame, scale: int = SCALE
) -> DataFrame:
    """Assign each valid vector to the nearest of the stored `clusters`, which must have been fitted at this `scale`.

    Returns the same columns as `Clustering.members`, in one pass with no shuffle. Ties go to the lowest cluster ID.
    """
    cluster_rows = sorted(clusters.select("cluster", "centroid_text").collect())
    if not cluster_rows:
        raise ValueError("There are no clusters to assign the vectors to.")
    centroids = np.array(
        [list(map(int, text.split(","))) for _, text in cluster_rows], object
    )
    assigned_df = _assign_to_centroids(
        filter_valid_vectors(vectors, centroids.shape[1], scale), centroids, scale
    )
    return assigned_df.withColumn(
        "cluster", lit([cluster_id for cluster_id, _ in cluster_rows])[col("cluster")]
    )


def filter_valid_vectors(
    vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE
) -> DataFrame:
    """Return `vec_id` and `embedding` for vectors with `dimensions` components, all non-null and finite when scaled."""
    all_finite = forall(
        "embedding",
        lambda component: F.abs(component.cast("double") * scale) < math.inf,
    )
    return vectors.where((size("embedding") == dimensions) & all_finite).select(
        col("vec_id").cast("long"), "embedding"
    )


def total_distance(column: str) -> Column:
    """Sum the distances, returning null if the sum or any single distance overflows 64 bits."""
    return when(count(column) == count("*"), try_sum(column))


def walsh_hadamard(vectors: np.ndarray) -> np.ndarray:
    """Return the unnormalized Walsh-Hadamard transform of each row, zero-padded to a power of two, in sequency order."""
    blocks = np.zeros(
        (_next_power_of_two(vectors.shape[1]), 1, len(vectors)), vectors.dtype
    )
    blocks[: vectors.shape[1], 0] = vectors.T
    while len(blocks) > 1:
        left, right = blocks[::2], blocks[1::2]
        # Negate the right half for odd-sequency basis functions so that the sum adds no sign change at the boundary.
        right[:, 1::2] *= -1
        blocks = np.stack([left + right, left - right], axis=2).reshape(
            len(left), 2 * left.shape[1], len(vectors)
        )
    return np.ascontiguousarray(blocks[0].T)


def find_nearest_centroids(
    spectra: np.ndarray, centroid_spectra: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centroid and the squared distance in the original space.

    Both inputs must be Walsh-Hadamard transformed. Ties go to the lowest index.
    """
    squared_norms = _squared_norms(centroid_spectra.astype(object))
    if (
        spectra.dtype == object
        or max(_squared_norms(spectra.astype(float)).max().item(), squared_norms.min())
        > _SMALL_NORM**2
    ):
        return _search_centroids(
            spectra.astype(object), centroid_spectra.astype(object)
        )
    # Safe to prune: every vector is within 2 * _SMALL_NORM of some centroid, and over 3 * _SMALL_NORM from those pruned.
    candidates = np.flatnonzero(squared_norms <= (4 * _SMALL_NORM) ** 2)
    nearest, distances = _search_centroids(
        spectra, centroid_spectra[candidates].astype(np.int64)
    )
    return candidates[nearest], distances


def _search_centroids(
    spectra: np.ndarray, centroid_spectra: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    n_coeffs = spectra.shape[1]
    band_edges = [
        min(_COARSEST_BAND << band, n_coeffs)
        for band in range(max(n_coeffs // _COARSEST_BAND, 1).bit_length())
    ]
    coarse_distances = _squared_norms(
        spectra[:, None, : band_edges[0]] - centroid_spectra[:, : band_edges[0]]
    )
    upper_bounds = _squared_norms(
        spectra - centroid_spectra[coarse_distances.argmin(axis=1)]
    )
    (vector_idx, centroid_idx), partial_distances = (
        np.divmod(np.arange(coarse_distances.size), len(centroid_spectra)),
        coarse_distances.ravel(),
    )
    for start, end in pairwise(band_edges):
        is_candidate = partial_distances <= upper_bounds[vector_idx]
        vector_idx = vector_idx[is_candidate]
        centroid_idx = centroid_idx[is_candidate]
        partial_distances = partial_distances[is_candidate] + _squared_norms(
            spectra[vector_idx, start:end] - centroid_spectra[centroid_idx, start:end]
        )
    min_distances = np.minimum.reduceat(partial_distances, run_starts(vector_idx))
    nearest_pairs = np.flatnonzero(partial_distances == min_distances[vector_idx])
    return (
        centroid_idx[nearest_pairs[run_starts(vector_idx[nearest_pairs])]],
        min_distances // n_coeffs,
    )


def _update_centroids(
    vectors: DataFrame, centroids: np.ndarray, scale: int
) -> np.ndarray:
    """Run one iteration of Lloyd's algorithm and return the updated centroids.

    Partial sums are shuffled as fixed-width digits to avoid overflow. The last column holds each cluster's vector count.
    """
    shape = len(centroids), centroids.shape[1] + 1

    def compute_partial_sums(batches: Batches) -> Iterator[tuple]:
        totals = np.zeros(shape, object)
        for _, points, cluster_ids, _ in _assign_batches(batches, centroids, scale):
            for cluster_id in np.unique(cluster_ids):
                cluster_points = points[cluster_ids == cluster_id]
                totals[cluster_id] += np.array(
                    [*cluster_points.sum(axis=0).tolist(), len(cluster_points)], object
                )
        cells = np.flatnonzero(totals)
        yield cells, list(map(_split_digits, totals.flat[cells]))

    partial_sums_df = map_batches(
        vectors, compute_partial_sums, "cell bigint, digits array<bigint>"
    ).select("cell", posexplode("digits"))
    totals = np.zeros(shape, object)
    new_centroids = centroids.copy()
    for cell, position, digit_sum in (
        partial_sums_df.groupBy("cell", "pos").agg(F.sum("col")).collect()
    ):
        totals[divmod(cell, shape[1])] += digit_sum << _DIGIT_BITS * position
    non_empty = np.flatnonzero(totals[:, -1])
    new_centroids[non_empty] = totals[non_empty, :-1] // totals[non_empty, -1:]
    return new_centroids


def _assign_to_centroids(
    vectors: DataFrame, centroids: np.ndarray, scale: int
) -> DataFrame:
    def assign_partition(batches: Batches) -> Iterator[tuple]:
        for vec_ids, _, cluster_ids, distances in _assign_batches(
            batches, centroids, scale
        ):
            overflows = distances >= 2**63
            yield vec_ids, cluster_ids, pa.array(
                np.where(overflows, 0, distances).astype(np.int64), mask=overflows
            )

    return map_batches(
        vectors, assign_partition, "vec_id bigint, cluster int, distance bigint"
    )


def _assign_batches(
    batches: Batches, centroids: np.ndarray, scale: int
) -> Iterator[tuple]:
    """Yield IDs, quantized vectors, clusters and distances, chunked so that all centroid differences fit in memory."""
    centroid_spectra = walsh_hadamard(centroids)
    chunk_size = max(_DIFFERENCES_AT_ONCE // max(centroid_spectra.size, 1), 1)
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        points = np.floor(
            chunk["embedding"].flatten().to_numpy().astype(float) * scale
        ).reshape(len(chunk), -1)
        fits_int64 = (
            np.abs(points).max(axis=1) <= _SMALL_NORM // centroid_spectra.shape[1]
        )
        for mask, int_points in (fits_int64, points[fits_int64].astype(np.int64)), (
            ~fits_int64,
            _to_python_ints(points[~fits_int64]),
        ):
            if len(int_points):
                yield chunk["vec_id"].filter(mask), int_points, *find_nearest_centroids(
                    walsh_hadamard(int_points), centroid_spectra
                )


def _summarize_clusters(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    totals = (
        members.groupBy("cluster").agg(count("*"), total_distance("distance")).collect()
    )
    stats_by_cluster = {cluster_id: stats for cluster_id, *stats in totals}
    rows = []
    for cluster_id, centroid in enumerate(centroids.tolist()):
        int64_centroid = [
            component if -(2**63) <= component < 2**63 else None
            for component in centroid
        ]
        rows.append(
            (
                cluster_id,
                int64_centroid,
                ",".join(map(str, centroid)),
                *stats_by_cluster.get(cluster_id, (0, 0)),
            )
        )
    return create_summary_df(members.sparkSession, rows, _CLUSTERS)


def _split_digits(number: int) -> list[int]:
    """Split an integer into digits of `_DIGIT_BITS` bits, least significant first, each with the integer's sign."""
    sign = -1 if number < 0 else 1
    shifts = range(0, number.bit_length(), _DIGIT_BITS)
    return [sign * (abs(number) >> shift & 2**_DIGIT_BITS - 1) for shift in shifts]


def _to_python_ints(values: np.ndarray) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(values)


def _next_power_of_two(dimensions: int) -> int:
    return 1 << (dimensions - 1).bit_length()


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)
