"""Quality selection by importance resampling.

Two bag-of-n-grams models over hashed features are fitted, one to known high-quality text and one to
the whole raw corpus. A document's importance weight is the ratio of its likelihoods, and adding
Gumbel noise to the log weights and taking the top k samples k documents without replacement in
proportion to their weights. See Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.errors import ConfigurationError
from blotter.functions.draws import uniform
from blotter.llm.frames import settle, unique_column_name, with_kernel_columns
from blotter.llm.kernels.batches import iter_slices
from blotter.llm.kernels.ngrams import hashed_features, log_weights
from blotter.operators.ordering import values_at_ranks

_HOLDOUT_FRACTION = 0.3
_MIN_UNIFORM_DRAW = 2.0**-54


@dataclass(frozen=True)
class ImportanceResampler:
    """Per-bucket log ratios of the target and raw models, with a threshold (`cut`) fitted from labels.

    All words are scored, but the log weight of a text longer than `reference_words` is normalized to
    that length so that length does not dominate quality. A text that is null or has no words gets
    log weight 0. Rows with the same key and text, including null keys, get the same noise and are
    selected together. Empty input produces empty output.
    """

    log_ratios: np.ndarray
    cut: float = -math.inf
    reference_words: int = 128
    key: str = "doc_id"
    text: str = "text"
    seed: int = 0

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        num_buckets: int = 2**16,
        max_labels: int = 50_000,
        reference_words: int = 128,
        key: str = "doc_id",
        text: str = "text",
        seed: int = 0,
    ) -> "ImportanceResampler":
        """Fit the raw model to all documents and the target model to those labelled 1.

        Uses a seeded sample of at most `max_labels` labelled keys. Null labels and keys are ignored,
        and a key with multiple labels takes the minimum. 30% of the positive examples are held out,
        and `cut` is set to the log weight that best separates them from the negative examples. If
        either class is missing, no threshold applies and all documents are selected.
        """
        if not 0 < num_buckets <= 2**32 or max_labels < 1 or reference_words < 1:
            raise ConfigurationError(
                "buckets, max_labels and reference_words must be positive"
            )
        sample_df = _sample_labels(
            labels.select(key, label).toDF("id", "label"), max_labels, seed
        )
        texts_df = documents.select(key, text).toDF("id", "text")
        labelled_df = texts_df.join(F.broadcast(sample_df), "id", "left")
        model = cls(
            _compute_log_ratios(labelled_df, num_buckets),
            -math.inf,
            reference_words,
            key,
            text,
            seed,
        )

        holdout_df = labelled_df.filter("NOT is_target").select("good", "text")
        scores = model._weighed(holdout_df, "text", "log_weight").toArrow()
        threshold = _find_best_threshold(
            scores["log_weight"].to_numpy(), scores["good"].to_numpy()
        )
        return replace(model, cut=threshold)

    def resample(self, documents: DataFrame, k: int | None = None) -> DataFrame:
        """Return each row's key, `log_weight`, `gumbel_key` and a `kept` flag marking the top k.

        `k` defaults to the number of documents with a log weight of at least `cut`. The k-th largest
        Gumbel key is found by counting passes, which avoids a global sort or collect. Ties are kept.
        """
        scored_df = self._scores(documents)
        gumbel_key = self._gumbel_key("log_weight")
        is_selected = gumbel_key >= self._kth_key(scored_df, k)
        return scored_df.withColumns({"gumbel_key": gumbel_key, "kept": is_selected})

    def transform(self, documents: DataFrame, k: int | None = None) -> DataFrame:
        """Return the rows selected by `resample`, with all their input columns.

        Log weights are recomputed, which is cheaper than shuffling the texts to join them to the
        selection results.
        """
        min_gumbel_key = self._kth_key(self._scores(documents), k)
        weight_col = unique_column_name("log_weight", documents)
        scored_df = self._weighed(documents, self.text, weight_col, keep_text=True)
        return scored_df.filter(self._gumbel_key(weight_col) >= min_gumbel_key).drop(
            weight_col
        )

    def _weighed(
        self, df: DataFrame, text_col: str, output_col: str, keep_text: bool = False
    ) -> DataFrame:
        log_ratios = self.log_ratios
        reference_words = self.reference_words

        def score_batch(texts: pa.Array) -> list[pa.Array]:
            return [pa.array(log_weights(texts, log_ratios, reference_words))]

        return with_kernel_columns(
            df, text_col, score_batch, f"{output_col} double", keep_text
        )

    def _scores(self, documents: DataFrame) -> DataFrame:
        return settle(
            self._weighed(
                documents.select(self.key, self.text), self.text, "log_weight"
            )
        )

    def _gumbel_key(self, weight_col: str) -> Column:
        draw = F.greatest(
            uniform(self.seed, "gumbel", self.key), F.lit(_MIN_UNIFORM_DRAW)
        )
        return F.col(weight_col) - F.log(-F.log(draw))

    def _kth_key(self, scored_df: DataFrame, k: int | None) -> float:
        meets_threshold = F.col("log_weight") >= self.cut
        total_count, passing_count = scored_df.agg(
            F.count("*"), F.count_if(meets_threshold)
        ).first()
        k = passing_count if k is None else k
        if not 0 < k < total_count:
            return -math.inf if k > 0 else math.inf
        keys_df = scored_df.select(
            F.lit(0).alias("group"), self._gumbel_key("log_weight").alias("value")
        )
        return values_at_ranks(keys_df, lambda _: {0: [total_count - k + 1]})[0][0]


def _sample_labels(labels: DataFrame, max_labels: int, seed: int) -> DataFrame:
    """Sample at most `max_labels` labelled keys, returning `id`, `good` and `is_target`."""
    deduplicated_df = (
        labels.dropna()
        .groupBy("id")
        .agg((F.min("label").cast("int") > 0).alias("good"))
    )
    draw = uniform(seed, "label sample", "id")
    # Downsample first so that the top-k reads about 2 * max_labels rows regardless of table size.
    candidates_df = deduplicated_df.filter(
        draw * deduplicated_df.count() < 2 * max_labels
    )
    is_target = F.col("good") & (uniform(seed, "hold out", "id") >= _HOLDOUT_FRACTION)
    return settle(
        candidates_df.orderBy(draw, "id")
        .limit(max_labels)
        .withColumn("is_target", is_target)
    )


def _compute_log_ratios(labelled_df: DataFrame, num_buckets: int) -> np.ndarray:
    """Count raw and target features in one pass and return each bucket's log probability ratio."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros((2, num_buckets), np.int64)
        for batch in iter_slices(batches, "text"):
            features, word_counts = hashed_features(batch["text"], num_buckets)
            is_target = (
                batch["is_target"].fill_null(False).to_numpy(zero_copy_only=False)
            )
            raw_counts += np.bincount(features.ravel(), minlength=num_buckets)
            target_counts += np.bincount(
                features[:, is_target.repeat(word_counts)].ravel(),
                minlength=num_buckets,
            )
        buckets = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": buckets,
                "raw": raw_counts[buckets],
                "target": target_counts[buckets],
            }
        )

    totals = (
        labelled_df.select("text", "is_target")
        .mapInArrow(count_features, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw_counts, target_counts = np.zeros((2, num_buckets))
    buckets = totals["bucket"].to_numpy()
    raw_counts[buckets], target_counts[buckets] = (
        totals["raw"].to_numpy(),
        totals["target"].to_numpy(),
    )
    raw_model = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    # Smoothing towards the raw model keeps the ratio near 1 where target data is sparse.
    target_model = (target_counts + num_buckets * raw_model) / (
        target_counts.sum() + num_buckets
    )
    return np.log(target_model / raw_model)


def _find_best_threshold(scores: np.ndarray, is_positive: np.ndarray) -> float:
    """Return the midpoint between adjacent scores that minimizes errors, taking the lowest on ties.

    The threshold stays below 0, so a text that is at least as likely under the target model as under
    the raw model always passes.
    """
    unique_scores, score_indices = np.unique(np.minimum(scores, 0), return_inverse=True)
    gains = np.cumsum(np.bincount(score_indices, np.where(is_positive, -1, 1)))[:-1]
    if not is_positive.any() or gains.max(initial=0) <= 0:
        return -math.inf
    return float(unique_scores[gains.argmax() :][:2].mean())
