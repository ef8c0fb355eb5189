import math

import numpy as np
import pytest

from karyoflow.llm import embedding_dedup
from karyoflow.llm.cover_tree import (
    ROOT_RADIUS,
    CoverTree,
    chord_distance,
    find_similar_pairs,
)
from karyoflow.llm.embedding_dedup import find_similar_vectors, similar_vector_pairs
from tests.llm.support import to_multiset, find_connected_components, table

SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_embeddings(seed, n_vectors, dimensions, spread=0.25):
    rng = np.random.default_rng(seed)
    centers = np.random.default_rng(0).normal(size=(12, dimensions))
    noise = rng.normal(size=(n_vectors, dimensions)) * rng.uniform(
        0, spread, (n_vectors, 1)
    )
    points = centers[rng.integers(0, 12, n_vectors)] + noise
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("dimensions", [2, 5, 64])
@pytest.mark.parametrize("min_cosine", [0.3, 0.95, 0.999])
def test_dual_tree_traversal_matches_brute_force(dimensions, min_cosine):
    left, _ = CoverTree.build(generate_clustered_embeddings(1, 700, dimensions))
    right, _ = CoverTree.build(generate_clustered_embeddings(2, 90, dimensions))
    for other in (left, right):
        is_similar = left.points @ other.points.T >= min_cosine
        actual = [
            pair
            for rows, columns, _ in find_similar_pairs(left, other, min_cosine)
            for pair in np.c_[rows, columns]
        ]
        assert to_multiset(actual) == to_multiset(
            np.argwhere(np.triu(is_similar, 1) if other is left else is_similar)
        )


def test_cover_tree_satisfies_nesting_covering_and_separation():
    tree, order = CoverTree.build(points := generate_clustered_embeddings(3, 2000, 3))
    assert np.array_equal(tree.points, points[order]) and len(tree.offsets) > 3
    for level, (offsets, child_offsets) in enumerate(
        zip(tree.offsets, tree.offsets[1:], strict=False)
    ):
        assert (
            set(offsets) <= set(child_offsets)
            and tree.radii[level].max() <= ROOT_RADIUS / 2**level + 1e-9
        )
    root_centers = tree.points[tree.offsets[0][:-1]]
    assert (
        chord_distance(root_centers @ root_centers.T)[
            np.triu_indices(len(root_centers), 1)
        ].min()
        > ROOT_RADIUS
    )


def test_neighbor_counts_and_components_match_brute_force(spark):
    points = np.vstack(
        [
            generate_clustered_embeddings(4, 400, 16, spread=0.6),
            np.repeat(generate_clustered_embeddings(5, 1, 16), 150, axis=0),
        ]
    )
    is_similar = (points @ points.T >= 0.95) & ~np.eye(len(points), dtype=bool)
    roots = find_connected_components(
        range(len(points)), np.argwhere(is_similar).tolist()
    )
    expected = [(n, is_similar[n].sum(), root, n == root) for n, root in roots.items()]
    scales = {0: 1e200, 1: 1e-200, 2: 7.0}
    rows = [(n, (point * scales.get(n, 1)).tolist()) for n, point in enumerate(points)]

    edge_cases = [
        None,
        [],
        [0.0] * 16,
        [0.0] * 16,
        [math.nan] * 16,
        [math.inf, *points[0][1:]],
        [None, *points[0][1:]],
        [1.0],
    ]
    rows += [
        *enumerate(edge_cases, 1000),
        (None, rows[3][1]),
        (2000, [1.0, 2.0]),
        (2000, [1.0, 2.0]),
        (2001, [2.0, 4.1]),
    ]
    expected += [(n, 0, n, True) for n in range(1000, 1000 + len(edge_cases))]
    expected += [
        (None, 0, None, True),
        (2000, 2, 2000, True),
        (2000, 2, 2000, True),
        (2001, 2, 2000, False),
    ]
    assert to_multiset(
        find_similar_vectors(table(spark, rows, SCHEMA), shard_vectors=64).collect()
    ) == to_multiset(expected)


def test_pairs_match_brute_force_and_distant_shard_pairs_are_pruned(spark):
    points = generate_clustered_embeddings(6, 600, 8, spread=0.1)
    vectors_df = table(spark, enumerate(points.tolist()), SCHEMA)
    actual = (
        similar_vector_pairs(vectors_df, 0.999, shard_vectors=30)
        .select("id", "other_id")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        np.argwhere(np.triu(points @ points.T >= 0.999, 1))
    )

    _, tree_pairs = embedding_dedup._build_tree_pairs(
        embedding_dedup._prepare_vectors(vectors_df, "vec_id", "embedding"), 0.999, 30
    )
    shard_pairs = tree_pairs.count().collect()
    assert len(shard_pairs) < math.comb(len({row.low for row in shard_pairs}), 2) / 3


def test_empty_table(spark):
    assert find_similar_vectors(table(spark, [], SCHEMA)).collect() == []
