"""Parse string-typed corrections, preview their effect, and report values lost to type coercion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.functions.dates import whole_seconds
from barwarden.functions.numbers import parse_decimal
from barwarden.functions.text import concat_matching_labels
from barwarden.operators.cleaning import truncate_volume
from barwarden.operators.deduplication import keep_last_packed, replace_nan_with_null
from barwarden.operators.selection import drop_null_keys
from barwarden.schemas import KEY, STORED_VALUES


def parse_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as doubles. Values that are not finite decimal numbers become null."""
    return df.withColumns({name: parse_decimal(F.col(name)) for name in columns})


def coerce_numeric(updates: DataFrame) -> DataFrame:
    """Cast the six value columns to their storage types. An unparseable volume becomes 0; other nulls are preserved."""
    return truncate_volume(parse_numbers(updates, STORED_VALUES))


def normalize_update_keys(updates: DataFrame) -> DataFrame:
    """Key updates by ticker and date, truncate ``updated_at`` to seconds, and drop rows with a null key."""
    return drop_null_keys(
        updates.select(
            "update_id",
            "ticker",
            F.expr("CAST(bar_time AS DATE) AS date"),
            *STORED_VALUES,
            whole_seconds(F.col("updated_at")).alias("updated_at"),
        )
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the update with the highest ``update_id`` per key, regardless of ``updated_at``, cast to storage types."""
    return coerce_numeric(
        keep_last_packed(normalize_update_keys(updates), KEY, "update_id")
    )


def compute_change_set(updates: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Preview the upsert action for each key: insert, update (with the changed columns) or unchanged."""
    old_values = replace_nan_with_null(stored_bars).select(
        *KEY, F.struct(*STORED_VALUES).alias("old")
    )
    changed_columns = concat_matching_labels(
        {name: F.expr(f"NOT {name} <=> old.{name}") for name in STORED_VALUES}
    )
    return (
        get_latest_updates(updates)
        .join(old_values, list(KEY), "left")
        .withColumn("changed", changed_columns)
        .selectExpr(
            *KEY,
            "update_id",
            "CASE WHEN old IS NULL THEN 'insert' WHEN changed = '' THEN 'unchanged' ELSE 'update' END AS action",
            "IF(old IS NULL, NULL, nullif(changed, '')) AS changed_columns",
            "old.close AS old_close",
            "close AS new_close",
        )
    )


def build_coercion_report(updates: DataFrame) -> DataFrame:
    """Count, per column, the occurrences of each string that would be silently coerced to null or zero."""
    cell_text = F.col("cell_text")
    return (
        updates.unpivot(
            ["update_id", "ticker"], list(STORED_VALUES), "column_name", "cell_text"
        )
        .where(cell_text.isNotNull() & parse_decimal(cell_text).isNull())
        .groupBy("column_name", "cell_text")
        .agg(
            F.expr("count(*) AS n_cells"),
            F.expr("count(DISTINCT ticker) AS n_tickers"),
            F.expr("min(update_id) AS first_update_id"),
        )
    )
