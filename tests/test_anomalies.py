"""Test sequential anomaly rules and statistical estimates against pure-Python reference implementations."""

import math
import random
import statistics
from collections import defaultdict
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from barwarden.operators import anomalies
from barwarden.operators.close_classifier import UNTRAINED_MODEL, classify_moves
from barwarden.operators.statistics import (
    profile_deliveries,
    fit_market_model,
    compute_return_quantiles,
)
from barwarden.operators.triage import classify_extreme_moves
from barwarden.queries.anomalies import HOLDOUT_START_DATE
from barwarden.schemas import MOVE_REVIEWS
from barwarden.sources.dataset import Dataset
from tests.frames import column, make_df, history, make_raw_df, weekdays

INVALID_CLOSES = [None, math.nan, math.inf, 0, -1]


def generate_noisy_history(ticker, length, seed):
    """Generate bars from a heavy-tailed random walk, including some invalid closes."""
    rng = random.Random(seed)
    log_price = 0.0
    closes = []
    for _ in range(length):
        log_price += rng.gauss(0, rng.choice([0.01] * 60 + [0.08, 0.2, 1.0]))
        closes.append(
            rng.choice(INVALID_CLOSES) if rng.random() < 0.02 else math.exp(log_price)
        )
    return history(ticker, closes)


def filter_valid_closes(rows):
    return [
        row for row in rows if row["close"] is not None and 0 < row["close"] < math.inf
    ]


def log_returns(rows):
    return {
        curr["date"]: math.log(curr["close"] / prev["close"])
        for prev, curr in pairwise(filter_valid_closes(rows))
    }


def test_flat_runs_end_at_a_missing_close(spark):
    rows = history("A", [1] * 4 + [None] + [1] * 5 + [math.nan] * 5 + [0] * 6)
    runs = anomalies.find_flat_runs(make_df(spark, rows)).orderBy("start_date")
    assert runs.select("n_bars", "close", "ongoing").collect() == [
        (5, 1, False),
        (6, 0, True),
    ]


def test_spike_is_rejected_once_and_level_shift_is_eventually_accepted(spark):
    rows = history("SPIKE", [10, 100, 11]) + history("SPLIT", [10, 2, 2, 2, 2, 2])
    assert column(anomalies.find_rejected_closes(make_df(spark, rows)), "close") == [
        100,
        2,
        2,
        2,
    ]


@pytest.mark.parametrize("max_rejections", [1, 3])
def test_rejected_closes_match_reference_implementation(spark, max_rejections):
    rng = random.Random(max_rejections)
    rows = history(
        "A",
        rng.choices([1, 1.4, 1.5, 2, 3, 10, *INVALID_CLOSES], k=1500) + [1, 9] * 12_000,
    )
    last_accepted, *remaining_rows = filter_valid_closes(rows)
    expected, consecutive_rejections = [], 0
    for row in remaining_rows:
        if (
            consecutive_rejections < max_rejections
            and abs(row["close"] / last_accepted["close"] - 1) > 0.5
        ):
            expected.append(
                (
                    "A",
                    row["date"],
                    row["close"],
                    last_accepted["date"],
                    last_accepted["close"],
                )
            )
            consecutive_rejections += 1
        else:
            last_accepted, consecutive_rejections = row, 0
    assert (
        sorted(
            anomalies.find_rejected_closes(
                make_df(spark, rows), 0.5, max_rejections
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize(("length", "decay"), [(15_000, 0.94), (2_000, 0.3)])
def test_volatility_matches_ewma_recurrence_without_overflow(spark, length, decay):
    rows = generate_noisy_history("A", length, seed=3)
    returns = list(log_returns(rows).items())
    variance = statistics.fmean(value**2 for _, value in returns[:20])
    expected = {}
    for day, value in returns[20:]:
        expected[day] = value / max(math.sqrt(variance), 0.001)
        variance = decay * variance + (1 - decay) * value**2
    alerts = anomalies.find_volatility_alerts(
        make_df(spark, rows + generate_noisy_history("SHORT", 21, 4)),
        limit=0,
        decay=decay,
    )
    assert dict(alerts.select("date", "z_score").collect()) == pytest.approx(
        expected, rel=1e-10
    )


def test_sigma_clipping_matches_reference_implementation(spark):
    histories = [
        generate_noisy_history(f"T{length}", length, seed=length)
        for length in (1, 20, 22, 60, 400, 2000)
    ]
    histories += [history("FLAT", [5] * 30), history("ONE_STEP", [5] * 30 + [6] * 30)]
    expected = {}
    for rows in histories:
        remaining, round_no = log_returns(rows), 0
        while (
            len(remaining) >= 20
            and (stddev := statistics.stdev(remaining.values())) >= 1e-12
        ):
            mean, round_no = statistics.fmean(remaining.values()), round_no + 1
            clipped = [
                day
                for day, value in remaining.items()
                if abs(value - mean) > 4 * stddev
            ]
            if not clipped:
                break
            expected |= {
                (rows[0]["ticker"], day, round_no): (remaining.pop(day) - mean) / stddev
                for day in clipped
            }
    outliers = anomalies.find_sigma_clipped_outliers(
        make_df(spark, [row for rows in histories for row in rows])
    ).collect()
    assert {
        (row.ticker, row.date, row.round_no): row.z_score for row in outliers
    } == pytest.approx(expected)
    assert max(row.round_no for row in outliers) > 2


def test_extreme_moves_are_classified_by_first_matching_cause(spark):
    closes = {
        "A": [10, 0],
        "B": [100, 33],
        "C": [10, 30],
        "D": [10, 30, None, 11],
        "F": [10, 30],
    }
    stored = [
        bar for ticker, values in closes.items() for bar in history(ticker, values)
    ]
    stored += history("E", [10], date(2023, 1, 6)) + history("E", [30])
    raw = (
        history("B", [33], stock_splits=3)
        + history("C", [29, 30])
        + history("F", [10, 30], stock_splits=0)
    )
    causes = column(
        classify_extreme_moves(make_df(spark, stored), make_raw_df(spark, raw)), "cause"
    )
    assert causes == [
        "invalid_price",
        "split",
        "restated",
        "spike",
        "rebound",
        "long_gap",
        "unexplained",
    ]


def test_market_model_recovers_coefficients_from_noiseless_data(spark):
    rng = random.Random(5)
    market_returns = [rng.gauss(0, 0.01) for _ in range(40)]
    betas, rows = [0.5, 0.75, 1, 1.25, 1.5], []
    for beta in betas:
        rows += history(
            f"T{beta}",
            [
                math.prod(1 + beta * ret for ret in market_returns[:day])
                for day in range(41)
            ],
        )
    fits = fit_market_model(make_df(spark, rows)).orderBy("beta").collect()
    assert [fit.beta for fit in fits] == pytest.approx(betas)
    assert all(
        fit.n_obs == 40 and abs(fit.alpha) < 1e-14 and fit.residual_sd < 1e-14
        for fit in fits
    )


def test_quantile_rank_error_is_within_tolerance(spark):
    histories = [generate_noisy_history(f"T{i}", 40, seed=i) for i in range(3000)]
    moves_by_month = defaultdict(list)
    for rows in histories:
        for prev, curr in pairwise(filter_valid_closes(rows)):
            moves_by_month[curr["date"].replace(day=1)].append(
                abs(curr["close"] / prev["close"] - 1)
            )
    months = compute_return_quantiles(
        make_df(spark, [row for rows in histories for row in rows])
    ).collect()
    assert {month.month_start for month in months} == moves_by_month.keys()
    for month in months:
        ranked = sorted(moves_by_month[month.month_start])
        count = len(moves_by_month[month.month_start])
        assert (month.n_moves, month.max_move) == (count, ranked[-1])
        for q, estimate in [(0.5, month.p50), (0.95, month.p95), (0.99, month.p99)]:
            assert (
                ranked[int((q - 0.001) * count) - 1]
                <= estimate
                <= ranked[math.ceil((q + 0.001) * count)]
            )


def test_approximate_delivery_counts_are_within_five_percent(spark):
    rng = random.Random(6)
    days = [*weekdays(60), None]
    deliveries = {1: [(None, date(2024, 3, 8))]}
    for delivery_id, size in [(2, 1), (3, 2000), (7, 100), (9, 2500)]:
        tickers = (
            rng.choice([f"T{rng.randrange(size)}"] * 9 + [None])
            for _ in range(size * 20)
        )
        deliveries[delivery_id] = [(ticker, rng.choice(days)) for ticker in tickers]
    rows = [
        {"delivery_id": key, "ticker": ticker, "date": day}
        for key, bars in deliveries.items()
        for ticker, day in bars
    ]
    profiles = (
        profile_deliveries(make_raw_df(spark, rows)).orderBy("delivery_id").collect()
    )
    seen_keys = set()
    assert profiles[0] == (1, 1, 0, 0, 0)
    for profile, (delivery_id, bars) in zip(profiles, deliveries.items(), strict=True):
        keys = {key for key in bars if None not in key}
        seen_keys |= keys
        assert profile[:2] == (delivery_id, len(bars))
        assert profile[2:] == pytest.approx(
            (len({ticker for ticker, _ in keys}), len(keys), len(seen_keys)), rel=0.05
        )


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    data = Dataset(spark, str(data_root / "sf0.01"))
    return data["stored_bars"], data["move_reviews"]


@pytest.fixture(scope="module")
def classification(labelled):
    return classify_moves(*labelled, HOLDOUT_START_DATE)


def test_classifier_separates_held_out_errors_from_genuine_moves(classification):
    held_out = classification.scores.where("fold = 'test'").collect()
    positives, negatives = (
        [row.error_score for row in held_out if row.is_error == label]
        for label in (True, False)
    )
    auc = statistics.fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    assert auc >= 0.8
    assert classification.test_auc == pytest.approx(auc, abs=0.005)


def test_held_out_labels_and_partitioning_do_not_affect_scores(
    labelled, classification
):
    bars, reviews = labelled
    flipped_reviews = reviews.withColumn(
        "is_error", reviews.is_error != (reviews.date >= HOLDOUT_START_DATE)
    )
    result = classify_moves(bars.repartition(5), flipped_reviews, HOLDOUT_START_DATE)
    assert column(result.scores, "error_score") == column(
        classification.scores, "error_score"
    )


@pytest.mark.parametrize("verdict", [None, True])
def test_every_move_is_scored_with_null_or_single_class_labels(
    spark, awkward_dir, verdict
):
    data = Dataset(spark, awkward_dir)
    reviews = data["move_reviews"].withColumn(
        "is_error", F.lit(verdict).cast("boolean")
    )
    result = classify_moves(data["stored_bars"], reviews, date(2024, 3, 1))
    histories = defaultdict(list)
    for bar in data["stored_bars"].orderBy("date").collect():
        histories[bar.ticker].append(bar)
    expected = {
        (curr.ticker, curr.date)
        for rows in histories.values()
        for prev, curr in pairwise(filter_valid_closes(rows))
        if abs(curr.close / prev.close - 1) > 0.15
    }
    scores = result.scores.collect()
    assert (result.model, result.test_auc) == (UNTRAINED_MODEL, None)
    assert sorted(row[:2] for row in scores) == sorted(expected)
    assert all(0 <= row.error_score <= 1 for row in scores)


def test_classifier_trains_on_edge_case_bars(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    result = classify_moves(data["stored_bars"], data["move_reviews"], date(2024, 3, 5))
    assert result.model != UNTRAINED_MODEL
    assert all(0 <= score <= 1 for score in column(result.scores, "error_score"))


@pytest.mark.parametrize("genuine_closes", [[10, 20, 20], [10, 20, 10]])
def test_classifier_handles_one_example_per_class(spark, genuine_closes):
    bars = make_df(
        spark, history("WRONG", [10, 20, 10]) + history("GENUINE", genuine_closes)
    )
    reviews = [
        {
            "review_id": i,
            "ticker": ticker,
            "date": weekdays(2)[0],
            "is_error": ticker == "WRONG",
        }
        for i, ticker in enumerate(["WRONG", "GENUINE"])
    ]
    scores = classify_moves(
        bars, make_df(spark, reviews, MOVE_REVIEWS), date(2025, 1, 1)
    ).scores
    genuine_score, error_score = column(scores.where("fold = 'train'"), "error_score")
    assert 0 <= genuine_score <= error_score <= 1
