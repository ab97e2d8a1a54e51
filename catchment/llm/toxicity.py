"""Toxicity classifier: logistic regression over character n-grams with naive Bayes scaling.

Character n-grams detect insults in any language, inside longer words and with altered spelling. Features are
binary, so a few insults carry the same weight in a long text as in a short one. Only n-grams associated with
toxicity are retained. Long texts contain some of these by chance, so the model also learns a length correction.
The correction is bounded, so padding with harmless words cannot offset clear insults.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from catchment.llm.batches import to_code_points, chunk_texts, hash_ngrams
from catchment.llm.linear_models import (
    MAX_EXAMPLES,
    MAX_FEATURES,
    SparseExamples,
    Learner,
    TextModel,
    sigmoid,
    encode_occurrences,
)

NGRAM_LENGTHS = range(5, 10)
MIN_LOG_RATIO = 1.0
L2_PENALTY = 30.0
LENGTH_SCALE = 3.0

_MAX_ITERATIONS = 50
_TOLERANCE = 0.01
# Non-alphanumeric ASCII characters are word separators; the last entry covers all non-ASCII characters.
_IS_SEPARATOR = np.array([not chr(code).isalnum() for code in range(128)] + [False])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> TextModel:
    """Fit a model that predicts ``labels.toxic`` from text, using a sample of the labelled documents.

    Each class is limited to ``max_examples`` documents and ``max_features`` features in total.
    See ``Learner.fit`` for how null, duplicate, conflicting and missing labels are handled.
    """
    learner = Learner(
        character_n_grams, logistic_regression, MIN_LOG_RATIO, LENGTH_SCALE
    )
    return learner.fit(
        docs,
        labels.select("doc_id", col("toxic").alias("label")),
        max_examples,
        max_features,
    )


def with_toxicity_scores(docs: DataFrame, model: TextModel) -> DataFrame:
    """Add a ``toxicity_score`` column with values from 0 to 1.

    Each row is scored independently on its full text, so ids may be null or duplicated. Null, empty and blank
    texts have no n-grams, so their score depends only on the model's bias.
    """
    return docs.withColumn("toxicity_score", model.score_column(docs.sparkSession))


def drop_toxic(docs: DataFrame, model: TextModel, threshold: float = 0.5) -> DataFrame:
    """Return the rows that score below ``threshold``, with the schema unchanged."""
    return docs.filter(model.score_column(docs.sparkSession) < threshold)


def character_n_grams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the character n-grams within each text's lowercased words, padded with a space on each side."""
    for text_indices, chunks in chunk_texts(pc.utf8_lower(texts).to_pylist()):
        padded_chunks = [f" {chunk} " for chunk in chunks]
        text_index_per_char = np.repeat(
            text_indices, [len(chunk) for chunk in padded_chunks]
        )
        code_points = to_code_points("".join(padded_chunks))
        is_separator = _IS_SEPARATOR[np.minimum(code_points, len(_IS_SEPARATOR) - 1)]
        code_points = np.where(is_separator, ord(" "), code_points).astype(np.uint64)
        separator_counts = np.cumsum(is_separator, dtype=np.int32)
        for length, ngram_hashes in enumerate(
            hash_ngrams(code_points, max(NGRAM_LENGTHS)), start=1
        ):
            if length in NGRAM_LENGTHS:
                within_word_idx = np.flatnonzero(
                    separator_counts[length - 2 : -1]
                    == separator_counts[: len(ngram_hashes)]
                )
                yield encode_occurrences(
                    text_index_per_char[within_word_idx], ngram_hashes[within_word_idx]
                )


def logistic_regression(
    examples: SparseExamples, penalty: float = L2_PENALTY
) -> tuple[np.ndarray, float]:
    """Fit a class-balanced, L2-regularized logistic regression with Newton-CG and return its weights and bias."""
    is_positive = examples.signs > 0
    sample_weights = (
        len(is_positive)
        / 2
        / np.where(is_positive, is_positive.sum(), (~is_positive).sum())
    )
    ridge = np.append(np.full(examples.width, penalty), 1.0)
    coefficients = np.zeros(examples.width + 1)
    for _ in range(_MAX_ITERATIONS):
        probabilities = sigmoid(examples.times(coefficients))
        gradient = (
            examples.weighted_sum(sample_weights * (probabilities - is_positive))
            + ridge * coefficients
        )
        if np.abs(gradient).max() < _TOLERANCE:
            break
        hessian_matvec = partial(
            _hessian_vector_product,
            examples,
            sample_weights * probabilities * (1 - probabilities),
            ridge,
        )
        coefficients -= _solve_conjugate_gradient(hessian_matvec, gradient)
    return coefficients[:-1], float(coefficients[-1])


def _hessian_vector_product(
    examples: SparseExamples,
    curvature: np.ndarray,
    ridge: np.ndarray,
    vector: np.ndarray,
) -> np.ndarray:
    return examples.weighted_sum(curvature * examples.times(vector)) + ridge * vector


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = rhs`` to a relative residual of 0.1."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_MAX_ITERATIONS):
        product = matvec(direction)
        residual_norm_sq = residual @ residual
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        if residual @ residual < 0.01 * (rhs @ rhs):
            break
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
