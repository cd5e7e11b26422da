"""Tests for mixing sources to target weights."""

from collections import Counter

import pytest

from blotter.errors import ConfigurationError
from blotter.llm.mixing import Mixture, word_count
from tests.llm.samples import (
    COLLIDING_COLUMNS,
    uses_python_worker,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, to_sorted_tuples

SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_budget_of_capped_sources_by_weight(frame):
    source_sizes = {"B": 10, "a": 1000, "b": 200, "é": 0, None: 290}
    rows = [
        (doc_id, "w " * size or None, source)
        for doc_id, (source, size) in enumerate(source_sizes.items())
    ]
    mixture = Mixture.fit(
        frame(rows, SCHEMA), word_count("text"), (3, 1, 2), 1.0, max_repeats=2
    )
    assert_rows_equal(
        mixture.rates.select("source", "weight", "target"),
        [("B", 3, 20), ("a", 1, 540), ("b", 2, 400), ("é", 3, 0), (None, 1, 540)],
    )


def test_samples_at_source_rate_with_either_join_strategy(frame, request):
    rows = [
        (doc_id, "one two", ["big", None, "unlisted"][doc_id % 3])
        for doc_id in range(6000)
    ]
    documents_df = with_colliding_columns(frame(rows, SCHEMA))
    mixture = Mixture.fit(documents_df, word_count("text"), {"big": 9, None: 1})
    mixed_df = mixture.transform(documents_df)
    assert mixed_df.columns == documents_df.columns and not uses_python_worker(
        get_executed_plan(mixed_df)
    )

    actual = to_sorted_tuples(mixed_df)
    assert {row[3:] for row in actual} == {tuple(COLLIDING_COLUMNS)}
    assert Counter(row[2] for row in actual) == pytest.approx(
        {"big": 5400, None: 600}, abs=70
    )
    repeat_counts = {
        (doc_id % 3, count)
        for doc_id, count in Counter(row[0] for row in actual).items()
    }
    assert repeat_counts == {(0, 2), (0, 3), (1, 1)}
    request.getfixturevalue("nothing_is_small")
    assert to_sorted_tuples(mixture.transform(documents_df.repartition(3))) == actual


def test_oversized_budget_upsamples_rows_to_max_repeats(frame):
    rows = [
        (1, "w " * 200_000, "s"),
        (2, "", "s"),
        (None, None, "s"),
        (3, "a", "t"),
        (3, "a", "t"),
    ]
    documents_df = frame([*rows, (4, " ", "wordless")], SCHEMA)
    mixture = Mixture.fit(
        documents_df, word_count("text"), [1], budget=9, max_repeats=2
    )
    assert_rows_equal(mixture.transform(documents_df), rows * 2)


def test_rejects_negative_weights(frame):
    with pytest.raises(ConfigurationError):
        Mixture.fit(frame([], SCHEMA), word_count("text"), [1, -1])
