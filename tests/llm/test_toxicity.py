"""Gradient checks for the GRU, and toxicity classifier tests on held-out texts with synthetic insults."""

import random
import subprocess
import sys
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from barwarden.llm.logistic import sigmoid
from barwarden.llm.ragged import Ragged
from barwarden.llm.recurrent import AttentiveGru
from barwarden.llm.toxicity import ToxicityModel, ToxicitySettings
from barwarden.session import register_pickle_by_value
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    sorted_rows,
    make_labels_df,
    generate_text,
    random_words,
)

INSULTS = ["quab", "vupkid", *(f"gawf{syllable}" for syllable in SYLLABLES)]


def example(number):
    rng = random.Random(number)
    words = generate_text(number, rng.randint(5, 200)).split(" ")
    for _ in range(2 * (number % 5 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return number, " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((n, int(n % 5 == 0)) for n in range(400)),
        (-1, 0),
        (-4, None),
        (None, 1),
    ]
    return ToxicityModel.fit(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *map(example, range(400))]),
        make_labels_df(spark, labels),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: values.astype(float)
        for name, values in AttentiveGru.initial(3, 4, 2, rng).weights.items()
    }
    network = AttentiveGru(weights)
    sequences = rng.normal(size=(6, 3, 2))
    upstream_grad = rng.normal(size=(2, 2))
    gradients, d_sequences = network.backward(
        network.forward(sequences, for_training=True), upstream_grad
    )
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (sequences, d_sequences),
    ]:
        perturbation = 1e-7 * rng.normal(size=values.shape)
        baseline = network.forward(sequences).results
        values += perturbation
        delta = ((network.forward(sequences).results - baseline) * upstream_grad).sum()
        assert delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3, abs=0)


def test_forward_pass_matches_reference_implementation():
    rng = np.random.default_rng(2)
    network = AttentiveGru.initial(3, 4, 2, rng)
    sequence = rng.normal(size=(6, 3))
    weights = network.weights

    def hidden_states(direction, steps):
        state = np.zeros(4)
        for step in steps:
            input_proj = np.split(weights["input"][direction] @ step, 3)
            hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
            reset = sigmoid(input_proj[0] + hidden_proj[0])
            update = sigmoid(input_proj[1] + hidden_proj[1])
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    outputs = np.hstack(
        [list(hidden_states(0, sequence)), list(hidden_states(1, sequence[::-1]))[::-1]]
    )
    attention = np.exp(
        [weights["query"] @ np.tanh(weights["key"] @ output) for output in outputs]
    )
    expected = weights["output"] @ (attention @ outputs / attention.sum())
    assert network.forward(sequence[..., None]).results[:, 0] == pytest.approx(expected)


def score_texts(model, texts):
    return model.score_texts(Ragged.of_texts(pa.array(text.lower() for text in texts)))[
        0
    ]


def test_text_score_is_max_of_window_scores(model):
    words = random_words(random.Random(3), 150)
    words[40], words[140] = "quab", "vupkid"
    windows = [" ".join(words[start : start + 48]) for start in (0, 36, 72, 102)]
    assert score_texts(model, [" ".join(words)])[0] == pytest.approx(
        score_texts(model, windows).max(), rel=1e-4
    )


def test_scores_depend_on_embeddings_and_character_gru(model):
    texts = ["an er lo re", "an gawfish lo gawfy"]
    assert np.diff(score_texts(model, texts)) > 0.3
    assert np.diff(
        score_texts(replace(model, embeddings=0 * model.embeddings), texts)
    ) == pytest.approx(0, abs=1e-6)
    zeroed_gru = AttentiveGru(
        {name: 0 * values for name, values in model.over_characters.weights.items()}
    )
    assert np.diff(
        score_texts(replace(model, over_characters=zeroed_gru), texts)
    ) == pytest.approx(0, abs=0.01)


def test_training_sample_skips_only_oversized_texts(spark):
    docs = make_documents_df(
        spark, [(n, f"text {n}" + " long" * 99 * (n > 4)) for n in range(40)]
    )
    model = ToxicityModel.fit(
        docs,
        make_labels_df(spark, ((n, 0) for n in range(40))),
        ToxicitySettings(max_bytes=99),
    )
    assert score_texts(model, ["any text"]) == pytest.approx(1 / (5 + 2))


def test_classifies_held_out_texts_accurately(spark, model):
    scores = model.score(
        make_documents_df(spark, list(map(example, range(400, 700))))
    ).collect()
    assert (
        np.mean([(row.score >= 0.3) == (row.doc_id % 5 == 0) for row in scores]) >= 0.98
    )


def test_detects_insults_in_any_window_and_generalizes_to_unseen_words(spark, model):
    words = generate_text(1, 20_000).split(" ")
    texts = [
        " ".join([*words[:pos], "QUAB", "vupkid", *words[pos:]])
        for pos in (0, 47, 9000, len(words))
    ]
    scores = model.score(
        make_documents_df(spark, list(enumerate([*texts, "an er gawfish lo gawfy re"])))
    ).collect()
    assert all(row.score >= 0.3 for row in scores)


def test_model_unpickles_without_barwarden_installed(model):
    register_pickle_by_value()
    load_script = "import pickle, sys; sys.modules['barwarden'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script], input=cloudpickle.dumps(model), check=True
    )


def test_scores_edge_case_rows(spark, model):
    scores = model.score(
        make_documents_df(spark, EDGE_CASE_ROWS, partitions=len(EDGE_CASE_ROWS))
    ).collect()
    assert sorted_rows(row[:1] for row in scores) == sorted_rows(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score < 0.3 for row in scores)
    assert {row[1:] for row in scores if row.doc_id in (-1, -2, -3)} == {(0, 0)}
    assert model.score(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("n_rows", "max_rows", "max_bytes", "n_used"),
    [(0, 9, 99, 0), (9, 3, 99, 3), (9, 9, 13, 2)],
)
def test_single_class_model_predicts_smoothed_prior_of_capped_sample(
    spark, n_rows, max_rows, max_bytes, n_used
):
    docs = make_documents_df(spark, [(n, f"text {n}") for n in range(n_rows)])
    model = ToxicityModel.fit(
        docs,
        make_labels_df(spark, ((n, 0) for n in range(9))),
        ToxicitySettings(max_rows, max_bytes),
    )
    assert model.score(
        make_documents_df(spark, [(1, "any text")])
    ).first().score == pytest.approx(1 / (n_used + 2))
