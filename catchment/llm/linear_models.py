"""Linear text classifiers over binary hashed n-gram features scaled by naive Bayes log-count ratios.

See Wang and Manning, "Baselines and bigrams" (ACL 2012). A model is fitted on a bounded sample of the labelled
documents: Spark counts the n-grams, and only discriminative features are passed to the solver. The model has a
fixed size and scores all documents without a shuffle.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    log,
    size,
    when,
    xxhash64,
)

from catchment.llm.batches import sorted_unique, counts_to_offsets, per_text
from catchment.llm.documents import sanitize_text
from catchment.operators.joins import repartition_across_cores
from catchment.sources.scratch import workspace

FEATURE_BITS = 22
# Per-class limits on the training sample: number of documents, and total selected features across those documents.
MAX_EXAMPLES = 5_000
MAX_FEATURES = 10_000_000

# Additive smoothing pseudo-count per feature, split between the two classes in proportion to their sizes.
_SMOOTHING_PRIOR = 1.0
# Minimum likelihood-ratio (G-test) statistic for selecting a feature, about p = 0.001. Without it, the model would
# overfit to the many n-grams that occur in a few documents by chance.
_MIN_EVIDENCE = 11.0
# Deduplicate the buffered n-grams of very long texts whenever more than this many have accumulated.
_MAX_BUFFERED_OCCURRENCES = 1 << 21
# Approximate distinct feature count of a page of prose, and the count at which the length feature is capped.
_FEATURES_PER_PAGE = 2_000
_LONG_TEXT_FEATURES = 10_000

# Yields the n-grams of a batch of texts in chunks, encoded with ``encode_occurrences``.
NGramExtractor = Callable[[pa.Array], Iterator[np.ndarray]]


@dataclass(frozen=True)
class SparseExamples:
    """Sparse training matrix: row i has ``values[i]`` at indices ``columns[i]`` and label ``signs[i]`` (-1 or +1)."""

    columns: list[np.ndarray]
    values: list[np.ndarray]
    signs: np.ndarray
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return each example's decision value. The last element of ``weights`` is the bias."""
        rows = zip(self.columns, self.values, strict=True)
        return (
            np.array([weights[columns] @ values for columns, values in rows])
            + weights[-1]
        )

    def weighted_sum(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the sum of the examples weighted by ``coefficients``, with a 1 appended to each for the bias."""
        total = np.append(np.zeros(self.width), coefficients.sum())
        for columns, values, coefficient in zip(
            self.columns, self.values, coefficients, strict=True
        ):
            total[columns] += coefficient * values
        return total


@dataclass(frozen=True)
class TextModel:
    """A fitted linear text classifier.

    The log-odds of label 1 are the sum of ``bias``, the ``weights`` of all features in the text, and
    ``length_weight`` times the text's ``length_feature``.
    """

    n_grams: NGramExtractor
    weights: np.ndarray
    bias: float
    length_weight: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score between 0 and 1 for each text."""
        text_idx, feature_ids = extract_binary_features(self.n_grams, texts)
        baseline = self.bias + self.length_weight * length_feature(
            np.bincount(text_idx, minlength=len(texts))
        )
        return sigmoid(
            np.bincount(text_idx, self.weights[feature_ids], len(texts)) + baseline
        )

    def score_column(self, spark: SparkSession) -> Column:
        """Broadcast the model and return a column that scores each document's full text."""
        broadcast_model = spark.sparkContext.broadcast(self)
        return per_text(
            spark, lambda texts: pa.array(broadcast_model.value.scores(texts)), "double"
        )


@dataclass(frozen=True)
class Learner:
    """Estimator that combines an n-gram extractor with ``solve``, which fits weights and a bias to scaled examples.

    Features with a log-count ratio below ``min_ratio`` are dropped. ``length_feature`` is an additional input,
    scaled by ``length_scale`` in the same way that the other features are scaled by their ratios.
    """

    n_grams: NGramExtractor
    solve: Callable[[SparseExamples], tuple[np.ndarray, float]]
    min_ratio: float = -np.inf
    length_scale: float = 0.0

    def fit(
        self, docs: DataFrame, labels: DataFrame, max_examples: int, max_features: int
    ) -> TextModel:
        """Fit a model on the documents that have a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

        Null ids and labels are ignored, as are ids and texts with conflicting labels. Duplicate texts count once,
        and if several texts share an id, the one that sorts first is used. With no examples all scores are 0.5, and
        with examples of only one class all scores are biased towards that class.
        """
        spark = docs.sparkSession
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        with workspace(spark) as store:
            sample_df = store(
                repartition_across_cores(
                    _sample_per_class(docs, labels, max_examples), "draw"
                )
            )
            totals = sample_df.agg(
                *(count_if(col("label") == label) for label in (0, 1))
            ).first()
            if not all(totals):
                return TextModel(
                    self.n_grams, weights, math.log1p(totals[1]) - math.log1p(totals[0])
                )

            selected = compute_log_count_ratios(self._with_features(sample_df), totals)
            selected = (
                selected.filter(col("ratio") >= self.min_ratio)
                .toArrow()
                .sort_by("feature")
            )
            features = selected["feature"].to_numpy()
            ratios = selected["ratio"].to_numpy().astype(np.float32)

            examples = store(self._with_features(sample_df, among=features))
            examples = (
                _limit_to_feature_budget(examples, max_features)
                .toArrow()
                .sort_by("draw")
            )

        columns = [
            np.searchsorted(features, row.values.to_numpy()).astype(np.int32)
            for row in examples["features"]
        ]
        lengths = (
            self.length_scale * length_feature(examples["n_features"].to_numpy())
        ).astype(np.float32)
        values = [
            np.append(ratios[row], length)
            for row, length in zip(columns, lengths, strict=True)
        ]
        columns = [np.append(row, np.int32(len(features))) for row in columns]
        coefs, bias = self.solve(
            SparseExamples(
                columns,
                values,
                2.0 * examples["label"].to_numpy() - 1,
                len(features) + 1,
            )
        )
        weights[features] = coefs[:-1] * ratios
        return TextModel(
            self.n_grams, weights, bias, float(coefs[-1]) * self.length_scale
        )

    def _with_features(
        self, sample_df: DataFrame, among: np.ndarray | None = None
    ) -> DataFrame:
        """Replace each text with its ``features``, filtered to ``among`` if given, and the unfiltered ``n_features``."""

        def featurize(texts: pa.Array) -> pa.Array:
            text_idx, feature_ids = extract_binary_features(self.n_grams, texts)
            mask = (
                slice(None)
                if among is None
                else np.isin(feature_ids, among, kind="table")
            )
            counts = np.bincount(text_idx[mask], minlength=len(texts))
            feature_lists = pa.ListArray.from_arrays(
                counts_to_offsets(counts), feature_ids[mask].astype(np.int32)
            )
            n_features = np.bincount(text_idx, minlength=len(texts))
            return pa.StructArray.from_arrays(
                [feature_lists, n_features], ["features", "n_features"]
            )

        features_col = per_text(
            sample_df.sparkSession,
            featurize,
            "struct<features: array<int>, n_features: long>",
        )
        return sample_df.select("draw", "label", features_col.alias("found")).select(
            "draw", "label", "found.*"
        )


def length_feature(n_features: np.ndarray) -> np.ndarray:
    """Return the log-scaled text length, 0 for an empty text. Capped so that padding cannot outweigh other features."""
    return np.log1p(np.minimum(n_features, _LONG_TEXT_FEATURES) / _FEATURES_PER_PAGE)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def encode_occurrences(text_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack each n-gram's text index and hashed feature id into a single integer."""
    return text_idx << FEATURE_BITS | (hashes >> np.uint64(64 - FEATURE_BITS)).view(
        np.int64
    )


def extract_binary_features(
    extract_ngrams: NGramExtractor, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature id) pairs as two parallel arrays."""
    buffer = [np.zeros(0, np.int64)]
    for chunk in extract_ngrams(texts):
        buffer.append(chunk)
        if sum(map(len, buffer[1:])) > _MAX_BUFFERED_OCCURRENCES:
            buffer = [sorted_unique(np.concatenate(buffer))]
    distinct_pairs = sorted_unique(np.concatenate(buffer))
    return distinct_pairs >> FEATURE_BITS, distinct_pairs & (1 << FEATURE_BITS) - 1


def compute_log_count_ratios(
    examples_df: DataFrame, totals: Sequence[int]
) -> DataFrame:
    """Return each statistically significant ``feature`` with its log-count ``ratio`` of class 1 to class 0.

    Each example has a ``label`` and its distinct ``features``. ``totals`` holds the number of examples per label.
    """
    present_counts = [count_if(col("label") == label) for label in (0, 1)]
    absent_counts = [
        total - count for total, count in zip(totals, present_counts, strict=True)
    ]
    g_statistic = 2 * sum(
        when(
            count > 0,
            count * log(count / (counts[0] + counts[1]) * (sum(totals) / total)),
        ).otherwise(0)
        for counts in (present_counts, absent_counts)
        for total, count in zip(totals, counts, strict=True)
    )
    rates = [
        count / total + _SMOOTHING_PRIOR / sum(totals)
        for total, count in zip(totals, present_counts, strict=True)
    ]
    return (
        examples_df.select("label", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(log(rates[1] / rates[0]).alias("ratio"), g_statistic.alias("evidence"))
        .filter(col("evidence") >= _MIN_EVIDENCE)
        .drop("evidence")
    )


def _sample_per_class(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Deterministically sample up to ``max_examples`` distinct texts per ``label``, adding ``draw`` as a sort key."""
    valid_df = _deduplicate_consistent_labels(
        labels.filter(isnotnull("doc_id") & col("label").isin(0, 1)), "doc_id"
    )
    class_dfs = [
        valid_df.filter(col("label") == label).orderBy(xxhash64("doc_id"))
        for label in (0, 1)
    ]
    sampled_df = (
        class_dfs[0].limit(max_examples).union(class_dfs[1].limit(max_examples))
    )
    labelled_df = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_df), "doc_id"
    )
    deduped_df = labelled_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return _deduplicate_consistent_labels(deduped_df, "text").withColumn(
        "draw", xxhash64("text")
    )


def _limit_to_feature_budget(examples_df: DataFrame, max_features: int) -> DataFrame:
    """Keep each class's examples in ``draw`` order while their cumulative feature count is within ``max_features``."""
    running_totals, cutoffs = [0, 0], [None, None]
    for sort_key, label, n_features in sorted(
        examples_df.select("draw", "label", size("features")).collect()
    ):
        running_totals[label] += n_features
        if running_totals[label] <= max_features:
            cutoffs[label] = sort_key
    return examples_df.filter(col("draw") <= lit(cutoffs)[col("label")])


def _deduplicate_consistent_labels(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key with its ``label``, dropping keys with conflicting labels."""
    label_range_df = df.groupBy(key).agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_range_df.filter(col("label") == col("highest")).drop("highest")
