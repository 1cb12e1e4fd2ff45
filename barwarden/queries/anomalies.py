"""Detect anomalies using statistical methods instead of fixed thresholds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barwarden.operators import anomalies, statistics
from barwarden.operators.close_classifier import classify_moves
from barwarden.operators.mirrors import find_mirrored_groups
from barwarden.operators.triage import classify_extreme_moves
from barwarden.sources.dataset import Dataset

HOLDOUT_START_DATE = date(2023, 10, 1)


def flat_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive identical closes in the stored bars."""
    return anomalies.find_flat_runs(Dataset(spark, data_dir)["stored_bars"])


def sigma_clipped_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier returns for each ticker using sigma clipping."""
    return anomalies.find_sigma_clipped_outliers(
        Dataset(spark, data_dir)["stored_bars"]
    )


def last_good_close_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that differ by more than 50% from the last accepted close."""
    return anomalies.find_rejected_closes(Dataset(spark, data_dir)["stored_bars"])


def volatility_scaled_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns that are large relative to the ticker's recent volatility."""
    return anomalies.find_volatility_alerts(Dataset(spark, data_dir)["stored_bars"])


def extreme_move_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each extreme move in the stored closes by likely cause, such as a split or a one-day spike."""
    dataset = Dataset(spark, data_dir)
    return classify_extreme_moves(dataset["stored_bars"], dataset["raw_bars"])


def mirrored_ticker_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of tickers that duplicate the same instrument's bars."""
    return find_mirrored_groups(Dataset(spark, data_dir)["stored_bars"])


def bad_close_classifier(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the probability of a bad close for each large move, training on labels before ``holdout_start``."""
    dataset = Dataset(spark, data_dir)
    return classify_moves(
        dataset["stored_bars"], dataset["move_reviews"], holdout_start
    ).scores


def market_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each ticker's returns on the market return."""
    return statistics.fit_market_model(Dataset(spark, data_dir)["stored_bars"])


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of absolute returns per month across all tickers."""
    return statistics.compute_return_quantiles(Dataset(spark, data_dir)["stored_bars"])


def approx_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticker and bar counts per delivery, plus the cumulative distinct bar count."""
    return statistics.profile_deliveries(Dataset(spark, data_dir)["raw_bars"])
