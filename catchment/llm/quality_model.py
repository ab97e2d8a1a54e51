"""Text quality classifier: a linear SVM over word n-grams with naive Bayes feature scaling.

Word-shape features, such as "uppercase with punctuation" or "repeats the previous word", help detect low-quality
text in any language. The hinge loss is minimised by dual coordinate descent; see Hsieh et al., "A dual
coordinate descent method for large-scale linear SVM" (ICML 2008).
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from catchment.llm.batches import (
    hash_ngrams,
    counts_to_group_ids,
    join_words,
    split_words,
    hash_words,
)
from catchment.llm.linear_models import (
    MAX_EXAMPLES,
    MAX_FEATURES,
    SparseExamples,
    Learner,
    TextModel,
    encode_occurrences,
)

MAX_WORD_NGRAM = 2
MAX_SHAPE_NGRAM = 5
SVM_COST = 0.1

# Character classes that define a word's shape. All other characters, including accented letters, count as lowercase.
CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)

_MAX_EPOCHS = 200
_TOLERANCE = 0.01
# Log-odds assigned to a text on the SVM margin, equivalent to a score of 0.95.
_MARGIN_TO_LOG_ODDS = 3.0


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> TextModel:
    """Train a model to predict ``labels.quality`` from text, using a sample of the labelled documents.

    For each class, the sample is capped at ``max_examples`` documents and ``max_features`` features in total.
    See ``Learner.fit`` for how null, duplicate, conflicting and missing labels are handled.
    """
    learner = Learner(word_n_grams, _fit_svm)
    return learner.fit(
        docs,
        labels.select("doc_id", col("quality").alias("label")),
        max_examples,
        max_features,
    )


def with_quality_scores(docs: DataFrame, model: TextModel) -> DataFrame:
    """Add a ``quality_score`` from 0 to 1. Scores of 0.5 or more are on the high-quality side of the decision boundary.

    Each score depends only on the row's full text. Null, empty or blank text is scored from the model's bias alone.
    """
    return docs.withColumn("quality_score", model.score_column(docs.sparkSession))


def word_n_grams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the encoded word n-grams and word-shape n-grams of each text."""
    words, counts = split_words(texts)
    text_ids = counts_to_group_ids(counts)
    hashes = hash_words(words)
    buffer, word_starts = join_words(words)
    shapes = (
        np.bitwise_or.reduceat(
            _CHAR_CLASS_BITS[np.frombuffer(buffer, np.uint8)], word_starts[:-1]
        ).astype(np.uint64)
        << 1
    )
    shapes[1:] |= (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    for tokens, max_n in ((hashes, MAX_WORD_NGRAM), (shapes, MAX_SHAPE_NGRAM)):
        for offset, ngrams in enumerate(hash_ngrams(tokens, max_n)):
            in_same_text = text_ids[: len(ngrams)] == text_ids[offset:]
            yield encode_occurrences(
                text_ids[offset:][in_same_text], ngrams[in_same_text]
            )


def dual_coordinate_descent(
    examples: SparseExamples, cost: float
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the weights w, bias b and dual variables that minimise (w·w + b²) / 2 + cost · Σ max(0, 1 - y (w·x + b))."""
    weights = np.zeros(examples.width)
    bias = 0.0
    duals = np.zeros(len(examples.signs))
    hessian_diag = [float(values @ values) + 1 for values in examples.values]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(duals)).tolist():
            columns, values, sign = (
                examples.columns[row],
                examples.values[row],
                examples.signs[row],
            )
            gradient = sign * (weights[columns] @ values + bias) - 1
            new_dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
            if step := (new_dual - duals[row]) * sign:
                duals[row], max_violation = new_dual, max(max_violation, abs(gradient))
                weights[columns] += step * values
                bias += step
        if max_violation < _TOLERANCE:
            break
    return weights, float(bias), duals


def _fit_svm(examples: SparseExamples) -> tuple[np.ndarray, float]:
    weights, bias, _ = dual_coordinate_descent(examples, SVM_COST)
    return weights * _MARGIN_TO_LOG_ODDS, bias * _MARGIN_TO_LOG_ODDS


def _build_char_class_bits() -> np.ndarray:
    bits = np.ones(256, np.uint8)
    bits[ord(" ")] = 0
    for bit, characters in enumerate(CHAR_CLASSES, start=1):
        bits[list(characters.encode())] = 1 << bit
    return bits


_CHAR_CLASS_BITS = _build_char_class_bits()
