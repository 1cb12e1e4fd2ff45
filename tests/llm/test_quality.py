"""Tests for the rule ensemble on held-out rows. The low-quality texts are synthetic and deliberately corrupted."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwarden.llm.logistic import sigmoid
from barwarden.llm.quality import QualityModel, text_statistics
from barwarden.llm.rule_ensemble import RuleEnsemble, RuleSettings
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    make_labels_df,
    generate_text,
)

TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text.split()[0]} " * 50,
]


def example(number):
    text = generate_text(number, 20 + number * 7 % 300)
    return number, TEXT_CORRUPTIONS[number % 3](text) if number % 4 == 0 else text


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((n, int(n % 4 > 0)) for n in range(300)),
        (-1, 0),
        (-4, None),
        (None, 1),
    ]
    return QualityModel.fit(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *map(example, range(300))]),
        make_labels_df(spark, labels),
    )


def test_text_statistics_match_hand_computed_values(spark):
    docs_df = make_documents_df(spark, [(1, "Né né né.\n#1\n#1")])
    (statistics,) = docs_df.select(text_statistics(F.col("text"))).first()
    assert tuple(statistics) == pytest.approx(
        (5, 11 / 5, 5 / 3, 1 / 5, 1 / 11, 2 / 11, 2 / 11, 1 / 5, 1 / 5, 0, 1 / 3)
    )


def test_learns_conjunction_and_compiles_it_to_spark_expression(spark):
    rng = np.random.default_rng(1)
    features = {name: rng.random(4000) for name in "wxyz"}
    true_labels = (features["x"] > 0.6) & (features["y"] <= 0.5)
    noisy_labels = (true_labels ^ (rng.random(4000) < 0.03)).astype(int)
    train_features = {name: values[:3000] for name, values in features.items()}
    ensemble = RuleEnsemble.fit(
        train_features, noisy_labels[:3000], RuleSettings(penalty=0.005)
    )
    assert len(ensemble.weights) <= 12 and "x >" in str(ensemble)

    def reference_probability(i):
        matched_rules = (
            rule
            for rule in ensemble.weights
            if all(
                (features[name][i] > threshold) == is_above
                for name, is_above, threshold in rule
            )
        )
        return sigmoid(
            ensemble.intercept + sum(ensemble.weights[rule] for rule in matched_rules)
        )

    spark_probs = (
        spark.createDataFrame(pd.DataFrame(features))
        .select(ensemble.probability())
        .toArrow()[0]
        .to_numpy()
    )
    assert np.allclose(spark_probs, list(map(reference_probability, range(4000))))
    assert np.mean((spark_probs >= 0.5)[3000:] == true_labels[3000:]) >= 0.99


def test_rejects_held_out_low_quality_docs_and_preserves_columns(spark, model):
    docs_df = make_documents_df(spark, list(map(example, range(300, 600))))
    assert sorted_rows(model.accepted(docs_df)) == sorted_rows(
        docs_df.where("doc_id % 4 > 0")
    )


def test_scores_edge_case_rows(spark, model):
    scores = model.score(
        make_documents_df(spark, EDGE_CASE_ROWS, partitions=len(EDGE_CASE_ROWS))
    ).collect()
    assert sorted_rows(row[:1] for row in scores) == sorted_rows(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert {row.score for row in scores if row.doc_id in (-1, -2, -3)} == {0}
    assert model.score(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(("n_rows", "score"), [(0, 1 / 2), (9, 4 / 5)])
def test_single_class_training_predicts_smoothed_prior_of_capped_sample(
    spark, n_rows, score
):
    docs_df = make_documents_df(spark, [(n, f"text {n}") for n in range(n_rows)])
    model = QualityModel.fit(
        docs_df, make_labels_df(spark, ((n, 1) for n in range(9))), max_rows=3
    )
    assert model.score(
        make_documents_df(spark, [(1, "any text")])
    ).first().score == pytest.approx(score)
