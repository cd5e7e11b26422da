"""Tests for near-duplicate embedding detection, against a brute-force all-pairs comparison."""

import math

import numpy as np

from blotter.llm.embedding_dedup import find_similar_vectors
from tests.llm.samples import find_connected_components, with_colliding_columns
from tests.support import assert_rows_equal, to_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_matches_pairs_just_above_threshold_but_not_just_below(frame):
    rng = np.random.default_rng(0)
    above, below = (l2_normalize(rng.normal(size=(1000, 48))) for _ in range(2))
    vectors = [
        above,
        rotate_to_cosine(above, 0.90001, rng),
        below,
        rotate_to_cosine(below, 0.89999, rng),
    ]
    df = frame(enumerate(np.vstack(vectors).tolist()), SCHEMA)
    result = find_similar_vectors(df, cell_rows=256)
    matches = {
        key: (degree, component)
        for key, degree, component, _ in to_sorted_tuples(result)
        if degree
    }
    assert all(
        key < 2000 and match == (1, key % 1000) for key, match in matches.items()
    )
    assert len(matches) / 2000 >= 0.99


def test_oversized_cell_with_duplicates_counts_each_edge_once(frame):
    rng = np.random.default_rng(1)
    background = l2_normalize(rng.normal(size=(200, 32)))
    cluster = rotate_to_cosine(background[[0] * 300], 0.95, rng)
    vectors = rng.permutation(
        np.vstack([background, cluster, cluster[[0] * 150], background[[5, 5]]])
    )
    adjacency = vectors @ vectors.T >= 0.9
    components = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    df = frame(enumerate(vectors.tolist()), SCHEMA)
    assert_rows_equal(
        find_similar_vectors(df, recall=1 - 1e-7, cell_rows=48),
        [
            (key, int(adjacency[key].sum()) - 1, root, key == root)
            for key, root in components.items()
        ],
    )


def test_invalid_vectors_have_no_matches(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300] * 2),
        (21, [1e-300] * 2),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [(None, [1.0, 1.0]), (23, [-1.0, 0.0]), (23, [-1.0, 0.0])]
    assert_rows_equal(
        find_similar_vectors(with_colliding_columns(frame(rows, SCHEMA))),
        [(key, 0, key, True) for key in [*range(len(invalid_vectors)), 22, None]]
        + [(20, 1, 20, True), (21, 1, 20, False), (23, 1, 23, True), (23, 1, 23, True)],
    )
