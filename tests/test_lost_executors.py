"""Tests that results are deterministic when lost shuffle output is recomputed."""

import pytest

from blotter.queries import evaluation, feature_sets
from tests.support import assert_rows_equal, losing_shuffle_outputs, to_sorted_tuples


@pytest.mark.parametrize("query", [feature_sets.smote_oversample, evaluation.roc_auc])
def test_results_are_unchanged_by_shuffle_loss_and_repartitioning(
    spark, odd_dir, request, query
):
    expected = to_sorted_tuples(query(spark, odd_dir))
    request.getfixturevalue("many_ranges")
    request.getfixturevalue("nothing_is_small")
    with losing_shuffle_outputs(spark):
        assert_rows_equal(query(spark, odd_dir), expected)
