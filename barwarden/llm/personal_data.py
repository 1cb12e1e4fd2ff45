"""Personal data (PII) detection by weak supervision, using only Spark SQL on the executors.

Broad patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. No manual labels are
needed. Expectation-maximisation estimates each labeler's confusion matrix from the whole corpus and jointly trains a
logistic classifier on the span features (Raykar et al., "Learning From Crowds", 2010). Span probabilities come
directly from the model; only the priors determine which latent class represents personal data.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.llm.logistic import sigmoid
from barwarden.llm.personal_data_labelers import (
    BASE_KINDS,
    IS_BASE,
    LABELERS,
    PATTERNS,
    SPAN_FEATURES,
)
from barwarden.llm.spans import find_matches, collect_spans, with_positions

KINDS = (*PATTERNS, *(f"likely_{kind}" for kind in BASE_KINDS))

# The priors assume that most candidates are not personal data and that most votes are correct.
_PRIOR_LOG_ODDS = -2.0
_PRIOR_RELIABILITY = 0.92
# Prior strength is a fixed pseudo-count plus a fraction of all spans, so regularisation scales with corpus size.
_PRIOR_SPANS = 20
_VOTE_PRIOR_SHARE = 0.03
_FEATURE_PRIOR_SHARE = 0.001
_VOTES = np.array([-1, 0, 1])
_TRAINING_ITERATIONS = 100


@dataclass(frozen=True)
class SpanClassifier:
    """Classifier for one span kind, with an intercept, feature weights and per-labeler confusion matrices.

    ``habits[true_class, labeler]`` holds the probabilities of a negative vote, an abstention and a positive vote.
    """

    weights: np.ndarray
    habits: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, votes: np.ndarray, counts: np.ndarray) -> Self:
        """Fit by expectation-maximisation on distinct rows of features and votes, weighted by ``counts``."""
        inputs = np.column_stack([np.ones(len(features)), features])
        one_hot_votes = votes[..., None] == _VOTES
        vote_prior = np.array([1 - _PRIOR_RELIABILITY, 1, _PRIOR_RELIABILITY])
        is_possible = one_hot_votes.any(axis=0) | (_VOTES == 0)
        prior_confusion = _normalise_counts(
            np.stack([vote_prior[::-1] * is_possible, vote_prior * is_possible])
        )
        model = prior = cls(
            np.append(_PRIOR_LOG_ODDS, np.zeros(features.shape[1])), prior_confusion
        )
        penalty = 1 + _FEATURE_PRIOR_SHARE * counts.sum()
        # Use an upper bound on the Hessian of the penalised logistic loss so that every step reduces the loss.
        hessian_bound = inputs.T * counts @ inputs / 4 + penalty * np.eye(
            inputs.shape[1]
        )
        for _ in range(_TRAINING_ITERATIONS):
            posteriors = model.probabilities(features, votes)
            class_counts = counts * np.stack([1 - posteriors, posteriors])
            pseudo_counts = _PRIOR_SPANS + _VOTE_PRIOR_SHARE * class_counts.sum(axis=1)
            confusion = _normalise_counts(
                np.tensordot(class_counts, one_hot_votes, 1)
                + pseudo_counts[:, None, None] * prior.habits
            )
            residuals = counts * (posteriors - sigmoid(inputs @ model.weights))
            gradient = residuals @ inputs - penalty * (model.weights - prior.weights)
            model = cls(
                model.weights + np.linalg.solve(hessian_bound, gradient), confusion
            )
        return model

    @property
    def reliabilities(self) -> np.ndarray:
        """Each labeler's accuracy, excluding abstentions and assuming balanced classes. 0.5 is chance level."""
        correct = self.habits[0, :, 0] + self.habits[1, :, 2]
        incorrect = self.habits[0, :, 2] + self.habits[1, :, 0]
        return np.divide(
            correct,
            correct + incorrect,
            out=np.full(len(correct), 0.5),
            where=correct > 0,
        )

    def probabilities(self, features: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each span is personal data, given its features and votes."""
        vote_log_ratios = np.tensordot(votes[..., None] == _VOTES, self._evidence(), 2)
        return sigmoid(self.weights[0] + features @ self.weights[1:] + vote_log_ratios)

    def log_odds(self) -> str:
        """Return the log odds as a SQL expression over the feature and vote columns."""
        vote_indicators = [
            f"int({name} = {vote})" for name in LABELERS for vote in _VOTES
        ]
        terms = zip(
            [*self.weights.tolist(), *self._evidence().ravel().tolist()],
            ["1", *SPAN_FEATURES, *vote_indicators],
            strict=True,
        )
        return " + ".join(f"{weight!r}D * {term}" for weight, term in terms if weight)

    def _evidence(self) -> np.ndarray:
        """Return each vote's log likelihood ratio, or 0 if the labeler never casts that vote."""
        log_p_negative, log_p_positive = np.log(
            np.where(self.habits > 0, self.habits, 1)
        )
        return log_p_positive - log_p_negative


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Detect personal data, returning ``doc_id`` and ``spans`` for every row.

    Each span has ``start``, ``end``, ``kind``, ``is_base`` and ``probability``. Base spans (valid email addresses, IP
    addresses, card numbers and international phone numbers) are always reported. Other candidates need at least one
    positive vote and a probability of at least ``threshold``. Invalid base matches that qualify are reported as
    ``likely_<kind>``.

    Texts are never truncated; null and empty texts have no spans. Duplicate rows and rows with a null ``doc_id`` each
    produce an output row. Other columns are ignored, and empty input produces empty output.
    """
    votes = apply_labelers(docs)
    cases = " ".join(
        f"WHEN '{kind}' THEN {model.log_odds()}"
        for kind, model in fit_classifiers(votes).items()
    )
    scored = with_positions(votes).selectExpr(
        "*", f"1 / (1 + exp(-CASE kind {cases} END)) AS probability"
    )
    is_invalid = F.col("kind").isin(*BASE_KINDS) & ~F.col("is_base")
    kind = F.when(is_invalid, F.concat(F.lit("likely_"), "kind")).otherwise(
        F.col("kind")
    )
    is_accepted = (F.greatest(*LABELERS) > 0) & (F.col("probability") >= threshold)
    classified = scored.withColumns({"is_accepted": is_accepted, "kind": kind})
    return collect_spans(classified, ["probability"])


def apply_labelers(docs: DataFrame) -> DataFrame:
    """Return every candidate span with one column per labeler and per feature."""
    features = {name: f"int({condition})" for name, condition in SPAN_FEATURES.items()}
    return find_matches(docs, PATTERNS, {"is_base": IS_BASE, **LABELERS, **features})


def fit_classifiers(votes: DataFrame) -> Mapping[str, SpanClassifier]:
    """Fit one classifier per span kind.

    Only counts per feature and vote combination are collected, so driver memory is bounded regardless of corpus size.
    """
    combinations = sorted(
        votes.where("kind IS NOT NULL")
        .groupBy("kind", *SPAN_FEATURES, *LABELERS)
        .count()
        .collect()
    )
    classifiers = {}
    for kind in PATTERNS:
        table = np.array([row[1:] for row in combinations if row.kind == kind], float)
        features, vote_matrix, counts = np.split(
            table.reshape(-1, len(SPAN_FEATURES) + len(LABELERS) + 1),
            [len(SPAN_FEATURES), -1],
            axis=1,
        )
        classifiers[kind] = SpanClassifier.fit(features, vote_matrix, counts.ravel())
    return classifiers


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)
