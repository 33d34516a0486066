"""Test lattice decoding against neighbouring points, and vector grouping against all-pairs cosine similarity."""

import numpy as np
import pyarrow as pa

from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import assert_rows, read_input_rows
from touchline.llm import queries
from touchline.llm.embedding_duplicates import group_similar_vectors
from touchline.llm.lattice import (
    NEIGHBOUR_STEPS,
    LatticeHash,
    Projections,
    find_nearest_lattice_points,
)


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """Generate a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_vector_groups(vectors):
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(degree), component_ids[vec_id])
        for vec_id, degree in enumerate(adjacency.sum(axis=1))
    ]


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = find_nearest_lattice_points(points)
    assert (
        NEIGHBOUR_STEPS.shape == (240, 8)
        and (find_nearest_lattice_points(NEIGHBOUR_STEPS) == NEIGHBOUR_STEPS).all()
    )
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    assert ((points - nearest) @ NEIGHBOUR_STEPS.T).max() <= 1


def test_lsh_tuned_for_large_corpus_maintains_recall_at_threshold():
    rng = np.random.default_rng(1)
    hash_family = LatticeHash.tuned(10**7, 0.9, recall=0.995, cell_rows=512, probes=3)
    projections = Projections(hash_family, 64)
    base_vectors = normalize_vectors(rng.normal(size=(1000, 64)))
    similar_vectors = make_vectors_at_cosine(base_vectors, 0.9, rng)
    collided = np.zeros(1000, bool)
    for table in range(hash_family.tables):
        left = projections.cells(base_vectors, table)
        right = projections.cells(similar_vectors, table)
        collided |= ((left[:, :1] == right) | (right[:, :1] == left)).any(axis=1)
    assert hash_family.blocks > 1 and collided.mean() >= 0.98


def test_links_only_pairs_above_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.normal(size=(800, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(base_vectors[:400], 0.9001, rng),
            make_vectors_at_cosine(base_vectors[400:], 0.8999, rng),
        ]
    )
    link_counts = dict(
        group_similar_vectors(embeddings(spark, enumerate(vectors)))
        .select("vec_id", "n_links")
        .collect()
    )
    assert 392 <= sum(link_counts[vec_id] == 1 for vec_id in range(400))
    assert not any(link_counts[vec_id] for vec_id in range(400, 800))


def test_counts_each_link_once_for_dense_cells_chains_and_duplicates(spark):
    rng = np.random.default_rng(3)
    cluster = make_vectors_at_cosine(
        np.repeat(normalize_vectors(rng.normal(size=(1, 64))), 150, axis=0), 0.99, rng
    )
    angles = np.arange(12)[:, None] * 0.25
    chain = np.cos(angles) * np.eye(64)[0] + np.sin(angles) * np.eye(64)[1]
    vectors = rng.permutation(
        np.vstack(
            [cluster, cluster[:20], 5 * cluster[:3], chain, rng.normal(size=(200, 64))]
        )
    )
    assert_rows(
        group_similar_vectors(embeddings(spark, enumerate(vectors)), tile_rows=40),
        brute_force_vector_groups(vectors),
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (23, [1.0, 1.0, 0.0]),
    ]
    result = group_similar_vectors(
        embeddings(spark, [*enumerate(invalid_vectors), *rows, (None, [1.0, 1.0])])
    )
    singletons = [
        (vec_id, 0, vec_id) for vec_id in (*range(len(invalid_vectors)), 23, None)
    ]
    assert_rows(
        result, [*singletons, (20, 2, 20), (20, 2, 20), (21, 2, 20), (22, 2, 20)]
    )


def test_handles_empty_input(spark):
    assert_rows(group_similar_vectors(embeddings(spark, [])), [])


def test_report_matches_brute_force_on_sample_data(spark, small_dir):
    rows = sorted(
        read_input_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    groups = brute_force_vector_groups(np.array([row["embedding"] for row in rows]))
    expected = [
        (rows[i]["vec_id"], n_links, rows[root]["vec_id"], i == root)
        for i, n_links, root in groups
    ]
    assert_rows(queries.embedding_groups(spark, small_dir), expected)
