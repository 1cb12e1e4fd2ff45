"""Clean raw bars for storage: deduplicate, impute missing prices, apply defaults and add the load timestamp.

Cleaning never inserts missing dates or removes suspect values. ``cleaning_findings`` reports the data quality issues.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwarden.clock import Clock
from barwarden.functions.dates import utc_literal
from barwarden.functions.numbers import whole_number
from barwarden.operators.deduplication import deduplicate_by_first_arrival
from barwarden.profiles import SHIPPED, CleaningRules, Profile
from barwarden.schemas import PRICES


def fill_forward(
    bars: DataFrame,
    columns: Sequence[str] = PRICES,
    series: Sequence[str] = ("ticker",),
    restart: str | None = None,
) -> DataFrame:
    """Forward-fill nulls in each column, with no limit on gap length. Leading nulls remain null.

    A bar matching the ``restart`` condition is treated as the first of its series.
    """
    cumulative_window = (
        f"PARTITION BY {', '.join(series)} ORDER BY date ROWS UNBOUNDED PRECEDING"
    )

    def build_fill_expr(name: str) -> str:
        if restart is None:
            return f"last({name}, true) OVER ({cumulative_window})"
        return f"(last(IF({name} IS NOT NULL OR ({restart}), struct({name} AS sent), NULL), true) OVER ({cumulative_window})).sent"

    return bars.withColumns({name: F.expr(build_fill_expr(name)) for name in columns})


def fill_both_ways(
    bars: DataFrame,
    columns: Sequence[str] = PRICES,
    series: Sequence[str] = ("ticker",),
) -> DataFrame:
    """Apply ``fill_forward``, then backward-fill leading nulls with the column's first non-null value."""
    full_window = f"PARTITION BY {', '.join(series)} ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return fill_forward(bars, columns, series).withColumns(
        {
            name: F.expr(f"coalesce({name}, first({name}, true) OVER ({full_window}))")
            for name in columns
        }
    )


def drop_null_close(bars: DataFrame) -> DataFrame:
    """Drop bars with a null close."""
    return bars.where("close IS NOT NULL")


def fill_null_dividend(bars: DataFrame) -> DataFrame:
    """Default ``dividend`` to 0.0 where it is null or the column is absent."""
    return bars.withColumn(
        "dividend",
        F.expr("coalesce(dividend, 0D)" if "dividend" in bars.columns else "0D"),
    )


def truncate_volume(bars: DataFrame, default: int | None = 0) -> DataFrame:
    """Truncate the volume to whole shares, replacing missing or out-of-range values with ``default``."""
    return bars.withColumn(
        "volume", F.coalesce(whole_number(F.col("volume")), F.lit(default))
    )


def with_load_timestamp(bars: DataFrame, clock: Clock) -> DataFrame:
    """Set ``updated_at`` to the clock's time, truncated to seconds."""
    return bars.withColumn("updated_at", utc_literal(clock.now.replace(microsecond=0)))


def apply_storage_defaults(bars: DataFrame, clock: Clock) -> DataFrame:
    """Apply the volume and dividend defaults and add the load timestamp, without imputing missing prices."""
    return with_load_timestamp(fill_null_dividend(truncate_volume(bars)), clock)


def select_storage_columns(bars: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns in ``schema``, adding any missing from ``bars`` as nulls."""
    existing_columns = set(bars.columns)
    return bars.selectExpr(
        *(
            (
                field.name
                if field.name in existing_columns
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            )
            for field in schema
        )
    )


def impute_missing_values(
    deduped_bars: DataFrame,
    rules: CleaningRules = SHIPPED.cleaning,
    series: Sequence[str] = ("ticker",),
) -> DataFrame:
    """Fill missing values and apply defaults. The input must already be deduplicated by series and date."""
    fill = fill_both_ways if rules.fill_backward else fill_forward
    bars = fill(
        deduped_bars,
        [name for name in rules.filled_columns if name in deduped_bars.columns],
        series,
    )
    if rules.require_close:
        bars = drop_null_close(bars)
    return (
        fill_null_dividend(truncate_volume(bars))
        if rules.zero_defaults
        else truncate_volume(bars, default=None)
    )


def clean_bars(raw: DataFrame, clock: Clock, profile: Profile = SHIPPED) -> DataFrame:
    """Deduplicate by first arrival, impute nulls, add the load timestamp and conform to the profile's schema."""
    return select_storage_columns(
        with_load_timestamp(
            impute_missing_values(deduplicate_by_first_arrival(raw), profile.cleaning),
            clock,
        ),
        profile.schema,
    )
