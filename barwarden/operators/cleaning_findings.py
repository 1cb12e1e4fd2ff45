"""Data quality findings from cleaning.

The input comes from ``deduplication.deduplicate_by_first_arrival``: one bar per key, before imputation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwarden.functions.dates import business_day_count, is_weekday
from barwarden.operators.cleaning import fill_forward
from barwarden.operators.returns import with_daily_return
from barwarden.operators.selection import distinct_tickers
from barwarden.profiles import SHIPPED, CleaningRules
from barwarden.schemas import KEY, PRICES

FINDINGS = (
    "copies",
    *(f"{price}_missing" for price in PRICES),
    "is_outlier",
    "is_low_volume",
)


def _is_outlier(rules: CleaningRules) -> Column:
    return F.abs("daily_return") > rules.outlier_threshold


def _is_low_volume(rules: CleaningRules) -> Column:
    return F.col("volume") < rules.min_volume


def price_outliers(
    deduped_bars: DataFrame, rules: CleaningRules = SHIPPED.cleaning
) -> DataFrame:
    """Return bars whose forward-filled close moved by more than the threshold, with the previous date and close."""
    returns = with_daily_return(fill_forward(deduped_bars, ["close"]))
    return returns.where(_is_outlier(rules)).select(
        *KEY, "previous_date", "previous_close", "close", "daily_return"
    )


def find_low_volume_bars(
    deduped_bars: DataFrame, rules: CleaningRules = SHIPPED.cleaning
) -> DataFrame:
    """Return bars with volume below the minimum. Null volumes are not flagged."""
    return deduped_bars.where(_is_low_volume(rules)).select(*KEY, "volume")


def with_findings(
    deduped_bars: DataFrame, rules: CleaningRules = SHIPPED.cleaning
) -> DataFrame:
    """Flag each bar with its ``FINDINGS``, which are preserved through imputation. Also forward-fills the close."""
    missing_flags = {f"{price}_missing": F.expr(f"{price} IS NULL") for price in PRICES}
    flagged_bars = deduped_bars.withColumns(
        {**missing_flags, "is_low_volume": _is_low_volume(rules)}
    )
    return with_daily_return(fill_forward(flagged_bars, ["close"])).withColumn(
        "is_outlier", _is_outlier(rules)
    )


def count_findings(flagged_bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Count duplicates, missing weekdays, null prices, outliers and low-volume days per universe ticker.

    Tickers without bars get zero counts.
    """
    missing_days = business_day_count(F.min("date"), F.max("date")) - F.count_if(
        is_weekday("date")
    )
    counts = flagged_bars.groupBy("ticker").agg(
        F.expr("sum(copies) AS raw_rows"),
        F.expr("sum(copies) - count(*) AS dupes_removed"),
        missing_days.alias("missing_trading_days"),
        *(F.expr(f"count_if({price}_missing) AS {price}_imputed") for price in PRICES),
        F.expr("count_if(is_outlier) AS price_outliers"),
        F.expr("count_if(is_low_volume) AS low_volume_days"),
        F.expr("count(*) AS clean_rows"),
    )
    return distinct_tickers(universe).join(counts, "ticker", "left").fillna(0)


def cleaning_report(
    deduped_bars: DataFrame,
    universe: DataFrame,
    rules: CleaningRules = SHIPPED.cleaning,
) -> DataFrame:
    """Flag the bars and summarise the results per ticker with ``count_findings``."""
    return count_findings(with_findings(deduped_bars, rules), universe)


def find_imputed_cells(deduped_bars: DataFrame) -> DataFrame:
    """Return one row per missing price, with the source date of its imputed value. Leading nulls have no source."""
    source_dates = {
        f"{price}_date": F.expr(f"IF({price} IS NULL, NULL, date)") for price in PRICES
    }
    stack_args = ", ".join(f"'{price}', {price}_date, {price}" for price in PRICES)
    return (
        fill_forward(deduped_bars.withColumns(source_dates), [*PRICES, *source_dates])
        .selectExpr(
            *KEY,
            f"stack({len(PRICES)}, {stack_args}) AS (column_name, source_date, filled_value)",
        )
        .where("NOT source_date <=> date")
        .selectExpr("*", "CAST(datediff(date, source_date) AS BIGINT) AS age_days")
    )
