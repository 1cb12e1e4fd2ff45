"""Classify large price moves as erroneous closes or genuine moves, using analyst reviews as labels.

An erroneous close deviates from the bars before and after it, often lies outside the day's high-low range, and lacks
the volume spike that accompanies real news. A logistic regression combines these features.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwarden.operators.deduplication import keep_last, replace_nan_with_null
from barwarden.operators.returns import filter_usable_closes
from barwarden.operators.selection import OLDEST_FIRST
from barwarden.schemas import KEY
from barwarden.storage.workspace import materialise

logger = logging.getLogger(__name__)

# Each feature has roughly unit scale and defaults to 0 when the bars it needs are missing.
_FEATURES = {
    "undone_next_day": "greatest(least((level - next_level) / move, 1), 0)",
    "undone_later": "greatest(least((level - level_after) / move, 1), 0)",
    "apart_from_past": "greatest(least((level - level_before) / move, 1), 0)",
    "apart_from_both": "greatest(least((level - level_before) / move, (level - level_after) / move, 1), 0)",
    "outside_range": "least(greatest(level - ln(high), ln(low) - level, 0) / abs(move) * 5, 1)",
    "traded_through": "IF(close BETWEEN low AND high, least(abs(level - ln(open)) / abs(move), 1), 0)",
    "volume_surge": "greatest(least(ln(volume) - usual_volume, 2), -1)",
    "size": "least(abs(move), 2)",
}
# Approximate strength of the heuristic prior, as a number of labelled examples.
_PRIOR_SAMPLE_SIZE = 20
# Round weights to this many decimals so scores do not depend on the order in which Spark sums partitions.
_WEIGHT_DECIMALS = 6
_SCORE_STEPS = 10_000


@dataclass(frozen=True)
class CloseModel:
    """Logistic regression intercept and feature weights."""

    intercept: float
    weights: dict[str, float]

    def log_odds(self) -> Column:
        """Return the intercept plus the weighted sum of a candidate's features."""
        terms = " + ".join(
            f"{weight}D * {feature}" for feature, weight in self.weights.items()
        )
        return F.expr(f"{self.intercept}D + {terms}")

    def score(self) -> Column:
        """Return the probability that a candidate's close is erroneous."""
        return 1 / (1 + F.exp(-self.log_odds()))


# Heuristic model, used as the prior for training and as the fallback until both classes have labels.
UNTRAINED_MODEL = CloseModel(
    -3, {"apart_from_both": 4, "outside_range": 3, "volume_surge": -1}
)


@dataclass(frozen=True)
class Classification:
    """The scored candidates, the model that scored them, and its ROC AUC on the held-out test set."""

    scores: DataFrame
    model: CloseModel
    test_auc: float | None


def classify_moves(
    bars: DataFrame, reviews: DataFrame, test_from: date, min_move: float = 0.15
) -> Classification:
    """Score every move above ``min_move`` with a model trained on the labelled bars before ``test_from``."""
    labels = keep_last(
        reviews.dropna(subset=["is_error", *KEY]), KEY, "review_id"
    ).drop("review_id")
    fold = f"CASE WHEN is_error IS NULL THEN 'unlabelled' WHEN date < DATE '{test_from}' THEN 'train' ELSE 'test' END"
    candidates = materialise(
        find_large_moves(bars, min_move)
        .join(labels, list(KEY), "left")
        .withColumn("fold", F.expr(fold)),
        "candidates",
    )
    model = fit(candidates.where("fold = 'train'"))
    scores = candidates.select(
        *KEY, "is_error", "fold", model.score().alias("error_score")
    )
    test_auc = area_under_roc(scores.where("fold = 'test'"))
    logger.info(
        "area under the ROC curve on verdicts from %s on: %s", test_from, test_auc
    )
    return Classification(scores, model, test_auc)


def find_large_moves(bars: DataFrame, min_move: float) -> DataFrame:
    """Return the bars that moved by more than ``min_move`` from the previous usable close, with their features."""

    def build_neighbours_expr(window_function: str) -> str:
        levels = ", ".join(
            f"{window_function}(level, {offset}) OVER ({OLDEST_FIRST})"
            for offset in range(1, 8)
        )
        return f"array({levels})"

    def build_median_expr(levels: str) -> str:
        return f"get(array_sort({levels}), size(array_compact({levels})) DIV 2)"

    return (
        replace_nan_with_null(filter_usable_closes(bars))
        .selectExpr("*", "ln(close) AS level")
        .selectExpr(
            "*",
            f"lag(close) OVER ({OLDEST_FIRST}) AS previous_close",
            f"{build_neighbours_expr('lag')} AS before",
            f"{build_neighbours_expr('lead')} AS after",
            f"avg(ln(volume)) OVER ({OLDEST_FIRST} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS usual_volume",
        )
        .where(F.expr("abs(close / previous_close - 1)") > min_move)
        .selectExpr(
            "*",
            "level - before[0] AS move",
            "after[0] AS next_level",
            f"{build_median_expr('before')} AS level_before",
            f"{build_median_expr('after')} AS level_after",
        )
        .selectExpr(
            *KEY,
            *(
                f"coalesce(CAST({formula} AS DOUBLE), 0) AS {name}"
                for name, formula in _FEATURES.items()
            ),
        )
    )


def fit(labelled: DataFrame) -> CloseModel:
    """Fit a logistic regression for ``is_error``. Fewer labels mean stronger regularisation towards the prior."""
    n_errors, n_labels = labelled.selectExpr("count_if(is_error)", "count(*)").first()
    if not 0 < n_errors < n_labels:
        return UNTRAINED_MODEL
    examples = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(
        labelled.withColumns(
            {
                "label": F.expr("CAST(is_error AS DOUBLE)"),
                "prior": UNTRAINED_MODEL.log_odds(),
            }
        )
    )
    penalty = _PRIOR_SAMPLE_SIZE / n_labels
    glm = GeneralizedLinearRegression(
        family="binomial", offsetCol="prior", regParam=penalty, tol=1e-3
    ).fit(examples)
    weights = {
        feature: round(
            UNTRAINED_MODEL.weights.get(feature, 0) + float(delta), _WEIGHT_DECIMALS
        )
        for feature, delta in zip(_FEATURES, glm.coefficients, strict=True)
    }
    return CloseModel(
        round(UNTRAINED_MODEL.intercept + glm.intercept, _WEIGHT_DECIMALS), weights
    )


def area_under_roc(scored: DataFrame) -> float | None:
    """Compute the ROC AUC from a histogram of error scores. Return None if either class is absent."""
    histogram = scored.groupBy(F.expr(f"floor(error_score * {_SCORE_STEPS})")).agg(
        F.expr("count_if(is_error)"), F.expr("count_if(NOT is_error)")
    )
    u_statistic = n_positives = n_negatives = 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        u_statistic += bin_positives * (n_negatives + bin_negatives / 2)
        n_positives += bin_positives
        n_negatives += bin_negatives
    return (
        u_statistic / (n_positives * n_negatives)
        if n_positives and n_negatives
        else None
    )
