import math
from collections import Counter

import numpy as np

from tailgauge.llm import embedding_dedup
from tailgauge.llm.embedding_dedup import PivotIndex, embedding_near_duplicates
from tests.llm.corpus import reference_connected_components, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_vectors_at_cosine(rng, vectors, cosine):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def get_actual_and_expected_duplicates(spark, vectors, labels, index=PivotIndex()):
    vectors = vectors.astype(np.float32).astype(float)
    embeddings = table(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        EMBEDDINGS_SCHEMA,
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    return (
        sorted(embedding_near_duplicates(embeddings, index=index).collect()),
        adjacency,
    )


def test_high_recall_just_above_threshold_and_no_links_below(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(1500, 64))
    vectors = np.vstack(
        [
            originals,
            make_vectors_at_cosine(rng, originals, 0.9301),
            make_vectors_at_cosine(rng, originals, 0.9299),
        ]
    )
    rows, adjacency = get_actual_and_expected_duplicates(
        spark, vectors, np.tile(rng.integers(3, size=1500), 3)
    )
    link_counts = np.array([row.n_links for row in rows])
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() / adjacency.sum() >= 0.95


def test_counts_each_link_once_with_dense_clusters_and_split_inverted_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_PART", 40)
    rng = np.random.default_rng(2)
    centre = np.tile(rng.normal(size=16), (300, 1))
    loose_cluster = make_vectors_at_cosine(rng, centre, rng.uniform(0.88, 1, (300, 1)))
    vectors = np.vstack(
        [
            centre[:50],
            make_vectors_at_cosine(rng, centre, 0.999),
            loose_cluster,
            rng.normal(size=(100, 16)),
        ]
    )
    rows, adjacency = get_actual_and_expected_duplicates(
        spark, vectors, rng.integers(2, size=len(vectors)), PivotIndex(24, 16, 1)
    )
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert rows == [
        (i, adjacency[i].sum(), components[i], components[i] == i)
        for i in range(len(vectors))
    ]


def test_finds_all_links_in_large_loose_cluster(spark):
    rng = np.random.default_rng(3)
    loose_cluster = make_vectors_at_cosine(
        rng, np.tile(rng.normal(size=64), (2000, 1)), 0.94
    )
    vectors = (
        np.vstack([loose_cluster, rng.normal(size=(1000, 64))])
        .astype(np.float32)
        .astype(float)
    )
    embeddings = table(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        EMBEDDINGS_SCHEMA,
    )
    rows = sorted(embedding_near_duplicates(embeddings).collect())
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert sum(row.n_links for row in rows) == adjacency.sum()
    assert rows == [
        (i, adjacency[i].sum(), components[i], components[i] == i)
        for i in range(len(vectors))
    ]


def test_tiled_search_is_exact_for_dense_clusters_and_at_threshold(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_TILE", 40)
    rng = np.random.default_rng(4)
    centre = np.tile(rng.normal(size=16), (200, 1))
    unclustered = rng.normal(size=(150, 16))
    clusters = [make_vectors_at_cosine(rng, centre, cosine) for cosine in (0.999, 0.95)]
    vectors = np.vstack(
        [*clusters, unclustered, make_vectors_at_cosine(rng, unclustered, 0.93)]
    )
    rows, adjacency = get_actual_and_expected_duplicates(
        spark, vectors, np.arange(len(vectors)) % 2, index=None
    )
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert rows == [
        (i, adjacency[i].sum(), components[i], components[i] == i)
        for i in range(len(vectors))
    ]


def test_handles_edge_case_vectors_labels_ids_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [3.0, 4.0], None),
        (2, [3.0, 4.0], None),
        (3, [3.0, 4.0, 0.0], 1),
        (4, [3.0, 4.0], 2),
    ]
    rows += [
        (5, [3e30, 4e30], 1),
        (6, [0.0, 1e-30], 1),
        (6, [0.0, 1e-30], 1),
        (None, [4.0, 3.0], 1),
    ]
    embeddings = table(
        spark,
        [(*row, "x", "y") for row in rows],
        f"{EMBEDDINGS_SCHEMA}, node string, group string",
    )
    assert Counter(
        map(tuple, embedding_near_duplicates(embeddings, min_cosine=0.8).collect())
    ) == {
        **{(vec_id, 0, vec_id, True): 1 for vec_id in (1, 2, 3, 4, *range(10, 22))},
        (5, 3, 5, True): 1,
        (6, 2, 5, False): 2,
        (None, 1, 5, False): 1,
    }


def test_handles_empty_input(spark):
    assert embedding_near_duplicates(
        table(spark, [], EMBEDDINGS_SCHEMA), within=None
    ).isEmpty()
