"""Tests for centroid clustering against a brute-force reference that uses arbitrary-precision integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from rookwork.llm import centroids, queries
from tests.llm.corpora import EMBEDDINGS_SCHEMA
from tests.support import assert_same_rows, frame, read_landed_rows


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_clustering(rows, n_clusters=8, dimensions=64):
    """Run brute-force k-means and return (vec_id, cluster, distance) for each valid vector, and the centroids."""
    finite_rows = [
        row
        for row in rows
        if len(row[1] or []) == dimensions
        and all(math.isfinite(x or 0) for x in row[1])
    ]
    quantized = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in finite_rows
        if None not in vector
    ]
    points = np.array([vector for _, vector in quantized], object)
    sorted_by_hash = sorted(
        quantized, key=lambda row: digest(f"3:{'' if row[0] is None else row[0]}")
    )
    centres = np.array([vector for _, vector in sorted_by_hash[:n_clusters]], object)
    for iteration in range(11):
        distances = ((points[:, None] - centres) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1).tolist()
        for cluster in set(labels) if iteration < 10 else ():
            centres[cluster] = points[np.equal(labels, cluster)].sum(
                axis=0
            ) // labels.count(cluster)
    return (
        list(zip([vec_id for vec_id, _ in quantized], labels, distances.min(axis=1))),
        centres.tolist(),
    )


def test_report_matches_brute_force_on_sample_vectors(spark, small_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_landed_rows(small_dir, "embeddings")
    ]
    members, centres = reference_clustering(rows)
    inertias = [
        sum(distance for _, label, distance in members if label == cluster)
        for cluster in range(8)
    ]
    expected = [
        (
            *row,
            inertias[row[1]],
            sum(inertias),
            digest(",".join(map(str, centres[row[1]]))),
        )
        for row in members
    ]
    report = queries.centroid_clusters(spark, small_dir)
    assert [dtype for _, dtype in report.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert_same_rows(report, expected)


@pytest.mark.parametrize(("n_clusters", "dimensions"), [(8, 64), (3, 5), (200, 1)])
def test_invalid_tied_duplicate_and_large_vectors_match_brute_force(
    spark, n_clusters, dimensions
):
    rng = random.Random(27)
    base_vectors = [
        [rng.randint(-3, 3) / 2048 for _ in range(dimensions)] for _ in range(9)
    ]
    rows = [(i, rng.choice(base_vectors)) for i in range(60)] + [
        (None, base_vectors[0]),
        *[(61, base_vectors[1])] * 2,
    ]
    rows += [
        (70 + i, [edge_value, *base_vectors[0][1:]])
        for i, edge_value in enumerate([None, math.nan, -math.inf, 2.0**20, -(2.0**40)])
    ]
    rows += [(80, None), (81, []), (82, [*base_vectors[0], 0.0])]
    with_conflicting_columns = frame(
        spark,
        f"{EMBEDDINGS_SCHEMA}, cluster string, scaled string, spectrum string",
        rows,
    ).repartition(3)
    result = centroids.cluster_vectors(
        with_conflicting_columns, n_clusters, dimensions=dimensions
    )
    members, centres = reference_clustering(rows, n_clusters, dimensions)
    assert_same_rows(
        result.members,
        [(*row, distance if distance < 2**63 else None) for *row, distance in members],
    )
    sizes = [
        sum(label == cluster for _, label, _ in members)
        for cluster in range(len(centres))
    ]
    assert_same_rows(
        result.clusters.drop("inertia", "centroid_text"),
        zip(range(n_clusters), centres, sizes),
    )


def test_clusters_largest_finite_vectors_exactly(spark):
    rng = random.Random(29)
    rows = [
        (
            i,
            [
                rng.randint(-99, 99) * 2.0 ** (120 if i % 5 == 0 else -7)
                for _ in range(64)
            ],
        )
        for i in range(50)
    ]
    result, (members, centres) = centroids.cluster_vectors(
        frame(spark, EMBEDDINGS_SCHEMA, rows)
    ), reference_clustering(rows)
    assert_same_rows(
        result.members,
        [(*row, distance if distance < 2**63 else None) for *row, distance in members],
    )
    assert_same_rows(
        result.clusters.select("centroid_text"),
        [(",".join(map(str, centre)),) for centre in centres],
    )


def test_assigns_new_vectors_to_stored_clusters(spark):
    stored_clusters = frame(
        spark,
        "cluster int, centroid_text string",
        [(7, "0,0"), (4, "2048,0"), (5, f"{2**100},0")],
    )
    rows = [
        (1, [0.5, 0.0]),
        (2, [1.0, 0.0]),
        (3, [2.0**90, 1.0]),
        (4, [1.0]),
        (5, None),
    ]
    assigned = centroids.assign_clusters(
        frame(spark, EMBEDDINGS_SCHEMA, rows), stored_clusters
    )
    assert_same_rows(assigned, [(1, 7, 512**2), (2, 4, 1024**2), (3, 5, 1024**2)])


def test_small_vectors_use_int64_despite_distant_centroid():
    centres = centroids.walsh_hadamard(np.array([[2**600, 0], [5, 5], [0, 1]], object))
    clusters, distances = centroids.find_nearest_centroids(
        centroids.walsh_hadamard(np.array([[0, 0], [4, 7]])), centres
    )
    assert (clusters.tolist(), distances.tolist(), distances.dtype) == (
        [2, 1],
        [1, 5],
        np.int64,
    )


def test_no_valid_vectors_yields_no_clusters(spark):
    vectors = frame(spark, EMBEDDINGS_SCHEMA, [(1, None), (2, [math.inf] * 64)])
    result = centroids.cluster_vectors(vectors)
    assert (result.members.count(), result.clusters.count()) == (0, 0)
    with pytest.raises(ValueError, match="no clusters"):
        centroids.assign_clusters(vectors, result.clusters)


def test_walsh_hadamard_is_sequency_ordered_and_orthogonal():
    basis = centroids.walsh_hadamard(np.eye(64, dtype=int))
    assert np.count_nonzero(np.diff(basis, axis=0), axis=0).tolist() == list(range(64))
    assert (centroids.walsh_hadamard(basis) == 64 * np.eye(64)).all()


def test_search_prunes_distant_centroids_before_comparing_all_coefficients(monkeypatch):
    rng = np.random.default_rng(28)
    comparison_counts = []
    squared_norms = centroids._squared_norms
    points = rng.integers(-9, 10, (500, 64)).cumsum(axis=1)
    monkeypatch.setattr(
        centroids,
        "_squared_norms",
        lambda block: comparison_counts.append(block.size) or squared_norms(block),
    )
    clusters, distances = centroids.find_nearest_centroids(
        centroids.walsh_hadamard(points), centroids.walsh_hadamard(points[:30])
    )
    all_distances = ((points[:, None] - points[:30]) ** 2).sum(axis=2)
    assert (clusters == all_distances.argmin(axis=1)).all() and (
        distances == all_distances.min(axis=1)
    ).all()
    assert sum(comparison_counts) < 0.3 * 500 * 30 * 64
