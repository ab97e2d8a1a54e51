"""Tests that the solvers converge and the classifiers generalize to unseen documents."""

import numpy as np
import pyarrow as pa
import pytest

from catchment.llm.linear_models import (
    SparseExamples,
    extract_binary_features,
    compute_log_count_ratios,
    sigmoid,
)
from catchment.llm.quality_model import (
    dual_coordinate_descent,
    fit_quality_model,
    with_quality_scores,
    word_n_grams,
)
from catchment.llm.toxicity import (
    character_n_grams,
    drop_toxic,
    fit_toxicity_model,
    logistic_regression,
    with_toxicity_scores,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_random_text,
)
from tests.support import to_multiset, create_df

# Made-up insults.
INSULTS = ["snorgle", "blatherskite", "grubnose"]


@pytest.fixture
def examples():
    rng = np.random.default_rng(1)
    rows = (rng.random((300, 20)) < 0.3) * rng.normal(size=20)
    signs = np.sign(rows @ rng.normal(size=20) + rng.normal(size=300))
    return SparseExamples(
        [row.nonzero()[0] for row in rows], [row[row != 0] for row in rows], signs, 20
    )


def labels(spark, pairs):
    return create_df(
        spark,
        "doc_id bigint, quality int, toxic int",
        [(doc_id, label, label) for doc_id, label in pairs],
    )


def generate_toxic_text(rng, n_words):
    return " ".join([generate_random_text(rng, n_words), *rng.sample(INSULTS, 2)])


def test_coordinate_descent_closes_duality_gap(examples):
    weights, bias, duals = dual_coordinate_descent(examples, cost=0.5)
    params = np.append(weights, bias)
    primal = (
        params @ params / 2
        + 0.5 * np.maximum(0, 1 - examples.signs * examples.times(params)).sum()
    )
    assert params == pytest.approx(examples.weighted_sum(duals * examples.signs))
    assert (duals.min(), duals.max()) == (0, 0.5)
    assert duals.sum() - params @ params / 2 == pytest.approx(primal, rel=0.005)


def test_logistic_regression_minimizes_loss(examples):
    def compute_loss(params):
        losses = -np.log(sigmoid(examples.signs * examples.times(params)))
        balanced_loss = 150 * (
            losses[examples.signs > 0].mean() + losses[examples.signs < 0].mean()
        )
        return balanced_loss + params @ params / 2

    optimum = np.append(*logistic_regression(examples, penalty=1.0))
    assert all(
        compute_loss(optimum + step)
        > compute_loss(optimum)
        < compute_loss(optimum - step)
        for step in 0.02 * np.eye(21)
    )


def test_log_count_ratios_keep_only_discriminative_features(spark):
    df = spark.range(100).selectExpr(
        "int(id < 20) AS label", "array(1, if(id < 20, 2, 3), 100 + id) AS features"
    )
    assert dict(
        compute_log_count_ratios(df, totals=[80, 20]).collect()
    ) == pytest.approx({2: np.log(101), 3: -np.log(101)})


@pytest.mark.parametrize("n_grams", [word_n_grams, character_n_grams])
def test_features_are_independent_of_other_texts_in_batch(dice, n_grams):
    texts = [
        "",
        "same",
        "same",
        "a",
        generate_random_text(dice, 30),
        " ",
        "Same same, same!",
    ]
    text_indices, features = extract_binary_features(n_grams, pa.array(texts))
    for index, text in enumerate(texts):
        assert (
            features[text_indices == index].tolist()
            == extract_binary_features(n_grams, pa.array([text]))[1].tolist()
        )


def test_detects_insults_even_at_end_of_long_text(spark, dice):
    texts = [
        generate_random_text(dice, 80) if doc_id % 5 else generate_toxic_text(dice, 80)
        for doc_id in range(400)
    ]
    model = fit_toxicity_model(
        documents(spark, texts),
        labels(spark, [(n, int(n % 5 == 0)) for n in range(400)]),
    )
    toxic = [
        generate_toxic_text(dice, 0),
        generate_toxic_text(dice, 150_000),
        "SNORGLES, you gRubnose!",
    ]
    clean = [
        generate_random_text(dice, 10),
        generate_random_text(dice, 500),
        *EDGE_CASE_TEXTS,
    ]
    assert to_multiset(
        drop_toxic(documents(spark, toxic + clean), model).select("text")
    ) == to_multiset(zip(clean))


def test_ambiguous_word_scores_lower_in_long_text(spark, dice):
    def generate_text(doc_id):
        is_long = doc_id % 8 == 1
        return generate_random_text(dice, 600 if is_long else 30) + (
            " grubnose" if is_long or doc_id % 4 == 0 else ""
        )

    docs = documents(spark, [generate_text(doc_id) for doc_id in range(800)])
    model = fit_toxicity_model(
        docs, labels(spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(700)])
    )
    scores = collect_by_doc_id(with_toxicity_scores(docs, model), "toxicity_score")
    assert model.length_weight < 0
    assert [score >= 0.5 for score in scores] == [
        doc_id % 4 == 0 for doc_id in range(800)
    ]


def test_quality_model_detects_low_quality_text_with_capped_training_sample(
    spark, dice
):
    transforms = [
        str,
        str,
        str,
        lambda text: text.replace(" ", " | "),
        lambda text: f"{text.split()[0]} " * 40,
    ]
    docs = documents(
        spark,
        [
            transforms[doc_id % 5](generate_random_text(dice, 60))
            for doc_id in range(500)
        ],
    )
    train_labels = labels(
        spark, [(doc_id, int(doc_id % 5 < 3)) for doc_id in range(400)]
    )
    model = fit_quality_model(docs, train_labels, max_examples=60)
    scores = collect_by_doc_id(with_quality_scores(docs, model), "quality_score")
    assert [score >= 0.5 for score in scores] == [
        doc_id % 5 < 3 for doc_id in range(500)
    ]
    assert (
        fit_quality_model(docs.repartition(5), train_labels, max_examples=60).weights
        == model.weights
    ).all()
    assert not fit_quality_model(docs, train_labels, max_features=0).weights.any()


@pytest.mark.parametrize(
    ("pairs", "score"),
    [
        ([], 1 / 2),
        ([(0, 1), (0, 0), (None, 1), (1, None), (77, 1)], 1 / 2),
        ([(0, 1), (1, 0)], 1 / 2),
        ([(0, 1), (0, 1), (1, 1)], 2 / 3),
        ([(2, 0), (3, 0)], 1 / 4),
    ],
)
def test_handles_missing_conflicting_and_single_class_labels(spark, pairs, score):
    docs = documents(spark, ["a copy", "a copy", None, "another text"])
    model = fit_toxicity_model(docs, labels(spark, pairs))
    assert collect_by_doc_id(
        with_toxicity_scores(docs, model), "toxicity_score"
    ) == pytest.approx([score] * 4)
