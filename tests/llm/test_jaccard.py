"""Tests for the Jaccard similarity join and connected components against brute-force references."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.errors import ConfigurationError
from blotter.llm import jaccard
from blotter.llm.components import connected_components
from blotter.llm.jaccard import JaccardJoin
from blotter.llm.kernels.shingles import shingle_sets
from tests.llm.samples import (
    TEXT_SCHEMA,
    find_connected_components,
    generate_words,
    shingles,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, get_executed_plan


def brute_force_similar_pairs(sets, threshold):
    return [
        (a, b, len(sets[a] & sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    ]


def make_near_duplicate_corpus():
    """Build a corpus with edit chains near the threshold, a widely shared passage, and edge cases."""
    rng, texts = random.Random(1), []
    for seed in range(12):
        versions = [generate_words(seed, rng.randint(15, 150), vocabulary=40)]
        for _ in range(14):
            words = list(rng.choice(versions))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 3)] = generate_words(
                rng.random(), rng.randint(0, 3), 40
            )
            versions.append(words)
        texts += map(" ".join, versions)
    texts += [
        " ".join(generate_words(99, 60) + generate_words(100 + suffix_len, suffix_len))
        for suffix_len in range(30)
    ]
    long_doc_words = generate_words(200, 30_000)
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[50:]),
        None,
        "",
        " \n",
        "A\tb",
        "a  B",
        "É",
        "é",
        "a",
    ]
    return [
        (index - 5, text) for index, text in enumerate(rng.sample(texts, len(texts)))
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAb \n\x00é\xa0", max_size=40), min_size=1),
    st.integers(1, 4),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashes, offsets = shingle_sets(pa.array(["skipped", *texts]).slice(1), width)
    hashed_sets = np.split(hashes, offsets[1:-1])
    for a, b in itertools.product(range(len(texts)), repeat=2):
        expected = shingles(texts[a], width) & shingles(texts[b], width)
        assert np.isin(hashed_sets[a], hashed_sets[b]).sum() == len(expected)


@pytest.mark.parametrize("width, threshold, fragments", [(3, 0.9, 16), (5, 0.8, 3)])
def test_edges_and_components_match_brute_force(frame, width, threshold, fragments):
    rows = make_near_duplicate_corpus()
    shingles_by_id = {doc_id: shingles(text, width) for doc_id, text in rows}
    edges = brute_force_similar_pairs(shingles_by_id, threshold)
    component_by_id = find_connected_components(
        shingles_by_id, [edge[:2] for edge in edges]
    )
    duplicate_rows = [row for row in rows if row[0] in edges[0][:2]]
    documents_df = with_colliding_columns(
        frame([*rows, *duplicate_rows, (None, "a b")], TEXT_SCHEMA)
    )

    join = JaccardJoin.of(documents_df.repartition(3), width, threshold, fragments)
    expected = [
        (doc_id, len(shingles_by_id[doc_id]), component_by_id[doc_id])
        for doc_id, _ in [*rows, *duplicate_rows]
    ]
    assert_rows_equal(join.components(), [*expected, (None, 1, None)])
    representative_ids = {row.representative_id for row in join.membership().collect()}
    assert_rows_equal(
        join.links().drop("jaccard"),
        [edge for edge in edges if representative_ids >= set(edge[:2])],
    )


def test_large_cluster_needs_about_one_comparison_per_member(frame, monkeypatch):
    pair_counts = []
    original_verified = JaccardJoin._verified

    def spy_verified(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verified(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verified)
    cluster_rows = [
        (doc_id, " ".join([*generate_words(0, 100), f"own{doc_id}"]))
        for doc_id in range(600)
    ]
    shared_passage_rows = [
        (doc_id, " ".join(generate_words(1, 60) + generate_words(doc_id, 40)))
        for doc_id in range(600, 1200)
    ]
    exactly_at_threshold = [
        (-1, " ".join(generate_words(2, 12))),
        (-2, " ".join(generate_words(2, 11))),
    ]
    documents_df = frame(
        cluster_rows + shared_passage_rows + exactly_at_threshold, TEXT_SCHEMA
    )
    components_df = JaccardJoin.of(documents_df, 3, 0.9).components()
    expected = [(doc_id, doc_id if doc_id >= 600 else 0) for doc_id in range(1200)] + [
        (-1, -2),
        (-2, -2),
    ]
    assert_rows_equal(components_df.drop("n_shingles"), expected)
    assert sum(pair_counts) == 600


def test_leader_pairing_uses_single_join(spark, monkeypatch):
    plans, original_settle = [], jaccard.settle

    def spy_settle(df):
        plans.append(get_executed_plan(df))
        return original_settle(df)

    monkeypatch.setattr(jaccard, "settle", spy_settle)
    prefixes_df = spark.range(500).selectExpr(
        "id div 400 AS rank", "id", "9L AS size", "10L AS reach"
    )
    expected = [(doc_id // 400 * 400, doc_id) for doc_id in range(500) if doc_id % 400]
    assert_rows_equal(jaccard._pairs_with_leaders(prefixes_df), expected)
    assert sum(plan.count("Join") for plan in plans) == 1


def test_rejects_invalid_threshold(frame):
    with pytest.raises(ConfigurationError):
        JaccardJoin.of(frame([], TEXT_SCHEMA), threshold=0)


def test_connected_components_on_path_and_star_graphs(frame):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *itertools.pairwise(path),
        *[(199, leaf) for leaf in range(100, 199)],
        (7, 7),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(frame(edges, "a long, b long"))
    assert_rows_equal(
        components_df, [item for item in expected.items() if item[0] != item[1]]
    )
