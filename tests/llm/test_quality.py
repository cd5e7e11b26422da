"""Tests for importance resampling."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import quality
from blotter.llm.kernels.ngrams import hashed_features, log_weights
from blotter.llm.quality import ImportanceResampler
from tests.llm.samples import (
    COLLIDING_COLUMNS,
    TEXT_SCHEMA,
    generate_words,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, to_sorted_tuples

LABEL_SCHEMA = "doc_id long, quality int"
NUM_BUCKETS = 512


def features(text):
    return hashed_features(pa.array([text], pa.string()), NUM_BUCKETS)[0].ravel()


def make_document_text(doc_id):
    """Generate a document's text, applying one of two synthetic corruptions to every fifth ID."""
    words = generate_words(doc_id, 80, vocabulary=300)
    if doc_id % 5:
        return " ".join(words)
    return " ".join(
        [f"{word.upper()}??" for word in words]
        if doc_id % 2
        else sorted(words[:4] * 20)
    )


def test_log_ratios_and_weights_match_reference_feature_counts(frame):
    rows = [
        (make_document_text(doc_id), [True, False, None][doc_id % 3])
        for doc_id in range(30)
    ] + [(None, True)]
    raw_counts, target_counts = (
        np.bincount(
            np.concatenate([features(text) for text in texts]), minlength=NUM_BUCKETS
        )
        for texts in (
            [text for text, _ in rows],
            [text for text, is_target in rows if is_target],
        )
    )
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed_counts = target_counts + NUM_BUCKETS * raw_probs
    labelled_df = frame(rows, "text string, is_target boolean").repartition(3)
    log_ratios = quality._compute_log_ratios(labelled_df, NUM_BUCKETS)
    assert log_ratios == pytest.approx(
        np.log(smoothed_counts / smoothed_counts.sum() / raw_probs)
    )

    texts = [None, "one", "", make_document_text(1), "word " * 100_000]
    scales = [1, 1, 1, 1, 128 / 100_000]
    expected = [
        log_ratios[features(text)].sum() * scale for text, scale in zip(texts, scales)
    ]
    assert log_weights(pa.array(texts), log_ratios, 128) == pytest.approx(expected)


def test_drops_only_low_quality_documents_including_unlabelled_ones(frame):
    edge_case_rows = [
        (-1, None),
        (-2, ""),
        (None, make_document_text(1)),
        (401, make_document_text(401)),
    ]
    edge_case_rows.append((-3, " ".join(generate_words(0, 100_000, vocabulary=300))))
    rows = [(doc_id, make_document_text(doc_id)) for doc_id in range(600)]
    documents_df = with_colliding_columns(frame(rows + edge_case_rows, TEXT_SCHEMA))
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(300)] + [
        (0, 1),
        (None, 1),
        (301, None),
    ]
    model = ImportanceResampler.fit(
        documents_df, frame(labels, LABEL_SCHEMA), max_labels=200
    )

    clean_rows = [row for row in rows if row[0] % 5] + edge_case_rows
    assert_rows_equal(
        model.transform(documents_df),
        [(*row, *COLLIDING_COLUMNS) for row in clean_rows],
    )
    scored_df = model.resample(documents_df.repartition(5))
    assert_rows_equal(
        scored_df.filter("kept").select("doc_id"), [row[:1] for row in clean_rows]
    )


def test_top_k_sampling_is_proportional_to_weight(spark):
    log_ratios = np.zeros(NUM_BUCKETS)
    log_ratios[features("heavy")[0]] = math.log(3)
    documents_df = spark.range(60_000).selectExpr(
        "id doc_id", "if(id % 2 = 0, 'heavy', 'light') text"
    )
    scored_rows = to_sorted_tuples(
        ImportanceResampler(log_ratios).resample(documents_df, k=2000)
    )
    selected_rows = [row for row in scored_rows if row[3]]
    assert set(selected_rows) == set(
        sorted(scored_rows, key=lambda row: row[2])[-2000:]
    )
    assert Counter(row[0] % 2 for row in selected_rows)[0] / 2000 == pytest.approx(
        0.75, abs=0.03
    )


def test_keeps_all_documents_without_negative_labels(frame):
    documents_df = frame(
        [(doc_id, make_document_text(doc_id)) for doc_id in range(20)], TEXT_SCHEMA
    )
    model = ImportanceResampler.fit(
        documents_df, frame([(doc_id, 1) for doc_id in range(1, 5)], LABEL_SCHEMA)
    )
    assert model.transform(documents_df).count() == 20
