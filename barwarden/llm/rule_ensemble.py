"""Sparse rule ensembles (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008).

Shallow boosted trees generate candidate rules: each root-to-node path is a conjunction of split conditions. A logistic
regression with a lasso penalty then selects a sparse subset, which compiles to a single Spark column expression.
"""

import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from barwarden.llm.logistic import prior_log_odds, sigmoid

_SHRINKAGE = 0.3
_MIN_LEAF_ROWS = 2
_MAX_LASSO_ROUNDS = 60
_SWEEPS_PER_ROUND = 4
_NEW_RULES_PER_ROUND = 2


class SplitCondition(NamedTuple):
    """The condition ``feature > threshold`` if ``is_above``, otherwise ``feature <= threshold``."""

    feature: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


type Rule = tuple[SplitCondition, ...]
type Features = dict[str, np.ndarray]


@dataclass(frozen=True)
class RuleSettings:
    """Training hyperparameters. ``penalty`` is the L1 strength relative to the mean loss, scaled up for longer rules."""

    trees: int = 40
    depth: int = 4
    penalty: float = 5e-4
    seed: int = 0


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        features: Features,
        labels: np.ndarray,
        settings: RuleSettings = RuleSettings(),
    ) -> Self:
        """Fit to 0/1 labels. If either class is missing, return an intercept-only model using the smoothed prior."""
        if len(np.unique(labels)) < 2:
            return cls(prior_log_odds(labels), {})
        shortest_rule_by_mask = {}
        for rule in sorted(
            _generate_candidate_rules(features, labels, settings), key=len
        ):
            shortest_rule_by_mask.setdefault(
                np.packbits(evaluate_rule(rule, features.get)).tobytes(), rule
            )
        rules = list(shortest_rule_by_mask.values())
        penalties = settings.penalty * np.sqrt(list(map(len, rules)))
        intercept, weights = _fit_lasso(
            [evaluate_rule(rule, features.get) for rule in rules], labels, penalties
        )
        return cls(
            intercept,
            {
                rule: weight
                for rule, weight in zip(rules, weights, strict=True)
                if weight
            },
        )

    def probability(self, get_column: Callable[[str], Column] = F.col) -> Column:
        """Build a Spark expression for the probability of label 1. ``get_column`` maps feature names to columns."""
        terms = (
            F.when(evaluate_rule(rule, get_column), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def evaluate_rule[Values: (np.ndarray, Column)](
    rule: Rule, get_feature: Callable[[str], Values]
) -> Values:
    """Return the conjunction of the rule's conditions, evaluated on NumPy arrays or Spark columns."""
    predicates = (
        get_feature(name) > threshold if is_above else get_feature(name) <= threshold
        for name, is_above, threshold in rule
    )
    return reduce(operator.and_, predicates)


def _generate_candidate_rules(
    features: Features, labels: np.ndarray, settings: RuleSettings
) -> Iterator[Rule]:
    """Yield every root-to-node path of gradient-boosted trees trained with row and feature subsampling."""
    rng = np.random.default_rng(settings.seed)
    log_odds = np.full(len(labels), prior_log_odds(labels))
    for _ in range(settings.trees):
        probs = sigmoid(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        sampled_names = rng.choice(
            list(features), (2 * len(features) + 2) // 3, replace=False
        ).tolist()
        nodes = [((), np.flatnonzero(rng.random(len(labels)) < 0.7))]
        while nodes:
            path, rows = nodes.pop()
            node_features = (
                {name: features[name][rows] for name in sampled_names}
                if len(path) < settings.depth
                else {}
            )
            if split := _best_split(node_features, residuals[rows], hessians[rows]):
                name, threshold = split
                for is_above in (False, True):
                    other_conditions = (
                        cond
                        for cond in path
                        if (cond.feature, cond.is_above) != (name, is_above)
                    )
                    rule = (
                        *other_conditions,
                        SplitCondition(name, is_above, threshold),
                    )
                    nodes.append(
                        (rule, rows[(node_features[name] > threshold) == is_above])
                    )
                    yield rule
            elif path:
                log_odds[evaluate_rule(path, features.get)] += (
                    _SHRINKAGE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )


def _best_split(
    features: Features, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[str, float] | None:
    """Return the feature and midpoint threshold that reduce the loss the most, or None if no split reduces it."""
    total_resid = residuals.sum()
    total_hess = hessians.sum()
    best_split = None
    best_gain = total_resid**2 / (total_hess + 1) + 1e-6
    for name, values in features.items():
        order = np.argsort(values)
        values = values[order]
        left_resid = residuals[order].cumsum()
        left_hess = hessians[order].cumsum()
        candidates = np.arange(_MIN_LEAF_ROWS - 1, len(values) - _MIN_LEAF_ROWS)
        candidates = candidates[values[candidates] < values[candidates + 1]]
        gains = (
            left_resid**2 / (left_hess + 1)
            + (total_resid - left_resid) ** 2 / (total_hess - left_hess + 1)
        )[candidates]
        if gains.size and gains.max() > best_gain:
            split_index = candidates[gains.argmax()]
            best_split = (
                name,
                float(values[split_index] + values[split_index + 1]) / 2,
            )
            best_gain = gains.max()
    return best_split


def _fit_lasso(
    columns: Sequence[np.ndarray], labels: np.ndarray, penalties: np.ndarray
) -> tuple[float, list[float]]:
    """Fit a lasso logistic regression on boolean columns and return its intercept and weights.

    Uses active-set coordinate descent. Each round adds the columns whose gradients most exceed their penalties to the
    active set.
    """
    design = np.array([np.ones(len(labels)), *columns], np.float32)
    penalties = np.append(0, penalties * len(labels))
    weights = np.append(prior_log_odds(labels), np.zeros(len(columns)))
    log_odds = np.full(len(labels), weights[0], np.float32)
    labels = labels.astype(np.float32)
    for _ in range(_MAX_LASSO_ROUNDS):
        gradients = design @ (labels - sigmoid(log_odds))
        kkt_violations = np.where(
            weights == 0,
            np.abs(gradients) - penalties,
            np.abs(gradients - np.sign(weights) * penalties),
        )
        if kkt_violations.max() <= 0.01 * penalties.max():
            break
        newly_active = np.argsort(np.where(weights == 0, -kkt_violations, np.inf))[
            :_NEW_RULES_PER_ROUND
        ]
        for j in np.tile(
            np.union1d(np.flatnonzero(weights), newly_active), _SWEEPS_PER_ROUND
        ):
            probs = sigmoid(log_odds)
            hessian = design[j] @ (probs * (1 - probs)) + 1e-6
            unpenalised = weights[j] + design[j] @ (labels - probs) / hessian
            soft_thresholded = np.sign(unpenalised) * max(
                abs(unpenalised) - penalties[j] / hessian, 0
            )
            new_weight = np.clip(soft_thresholded, weights[j] - 1, weights[j] + 1)
            log_odds += np.float32(new_weight - weights[j]) * design[j]
            weights[j] = new_weight
    return float(weights[0]), weights[1:].tolist()
