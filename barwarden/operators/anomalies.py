"""Detect anomalous closes that a fixed threshold misses or flags twice. The input has one row per ticker and date."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwarden.operators.returns import filter_usable_closes, compute_usable_returns
from barwarden.operators.selection import OLDEST_FIRST, with_row_number
from barwarden.schemas import KEY
from barwarden.session import register_pickle_by_value

_CUMULATIVE_WINDOW = f"{OLDEST_FIRST} ROWS UNBOUNDED PRECEDING"

# Below this standard deviation, a ticker's returns are treated as constant.
_MIN_DEVIATION = 1e-12
# Maximum range of the moving average weights within one block of rows, as a natural logarithm.
_BLOCK_LOG_RANGE = 200
_FOLD_ROWS = 256


def find_flat_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``min_bars`` identical closes, which indicate a stale feed. A missing close ends a run."""
    return (
        with_row_number(bars.selectExpr(*KEY, "nanvl(close, NULL) AS close"))
        .selectExpr(
            "*",
            f"NOT close <=> lag(close) OVER ({OLDEST_FIRST}) AS opens",
            f"NOT close <=> lead(close) OVER ({OLDEST_FIRST}) AS closes",
            f"lead(date) OVER ({OLDEST_FIRST}) IS NULL AS ongoing",
        )
        .where("close IS NOT NULL AND opens != closes")
        .selectExpr(
            "*",
            f"lag(date) OVER ({OLDEST_FIRST}) AS start_date",
            f"row_no - lag(row_no) OVER ({OLDEST_FIRST}) + 1 AS n_bars",
        )
        .where(f"closes AND n_bars >= {min_bars:d}")
        .selectExpr(
            "ticker", "start_date", "date AS end_date", "n_bars", "close", "ongoing"
        )
    )


def find_rejected_closes(
    bars: DataFrame, threshold: float = 0.5, max_rejections: int = 3
) -> DataFrame:
    """Find closes that jump from the last accepted close, flagging a spike but not its reversal.

    After ``max_rejections`` consecutive rejections, the next close is accepted as a new price level. The last accepted
    close is therefore always within that many rows, and a close within ``threshold`` of all of them is accepted
    regardless of earlier history. Only runs of the remaining closes, usually short, are evaluated sequentially.
    """
    lagged_bars = ", ".join(
        f"struct(lag(date, {lag}) OVER ({OLDEST_FIRST}) AS date, lag(close, {lag}) OVER ({OLDEST_FIRST}) AS close)"
        for lag in range(1, max_rejections + 1)
    )
    jump_checks = ", ".join(
        f"abs(close / earlier[{i}].close - 1) > {threshold}D"
        for i in range(max_rejections)
    )
    candidates = (
        with_row_number(filter_usable_closes(bars))
        .selectExpr(*KEY, "close", "row_no", f"array({lagged_bars}) AS earlier")
        .selectExpr("*", f"array({jump_checks}) AS jumps")
        .where("array_contains(jumps, true)")
        .selectExpr("*", f"row_no - row_number() OVER ({OLDEST_FIRST}) AS stretch")
    )
    return (
        candidates.groupBy("ticker", "stretch")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(date, close, earlier, jumps))) AS closes"
            )
        )
        .select(
            "ticker",
            F.inline(
                F.arrays_zip("closes", _count_consecutive_rejections(F.col("closes")))
            ).alias("bar", "streak"),
        )
        .where("get(bar.jumps, streak)")
        .selectExpr(
            "ticker",
            "bar.date",
            "bar.close",
            "bar.earlier[streak].date AS good_date",
            "bar.earlier[streak].close AS good_close",
        )
    )


def find_volatility_alerts(
    bars: DataFrame,
    limit: float = 6,
    decay: float = 0.94,
    warm_up: int = 20,
    min_volatility: float = 0.001,
) -> DataFrame:
    """Find log returns whose magnitude exceeds ``limit`` times the ticker's trailing volatility.

    The variance is initialised to the mean square of the first ``warm_up`` returns and then follows an exponentially
    weighted moving average (EWMA), computed as a running sum of squares scaled by powers of ``decay``. The exponent
    resets in each block of rows to avoid overflow; terms older than the previous block are negligible in double
    precision.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    block_rows = max(1, int(_BLOCK_LOG_RANGE / -math.log(decay)))
    current_block = "PARTITION BY ticker, block ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    previous_block = (
        "PARTITION BY ticker ORDER BY block RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    weight = f"IF(step = 0, 1 / {warm_up:d}, 1 - {decay}D)"
    variance = f"""pow({decay}D, step % {block_rows} - 1) * (
        coalesce(sum(term) OVER ({current_block}), 0)
        + pow({decay}D, {block_rows}) * coalesce(sum(term) OVER ({previous_block}), 0))"""
    return (
        compute_usable_returns(bars)
        .selectExpr(
            *KEY,
            "log_return",
            f"greatest(row_number() OVER ({OLDEST_FIRST}) - {warm_up:d}, 0) AS step",
        )
        .selectExpr(
            "*",
            f"step DIV {block_rows} AS block",
            f"{weight} * log_return * log_return * pow({decay}D, -(step % {block_rows})) AS term",
        )
        .selectExpr("*", f"greatest(sqrt({variance}), {min_volatility}D) AS volatility")
        .where("step > 0")
        .selectExpr(
            *KEY, "log_return", "volatility", "log_return / volatility AS z_score"
        )
        .where(F.abs("z_score") > limit)
    )


def find_sigma_clipped_outliers(
    bars: DataFrame, sigmas: float = 4, min_returns: int = 20
) -> DataFrame:
    """Find outlying log returns by iterative sigma clipping per ticker, so large errors cannot mask smaller ones.

    Each iteration removes all returns more than ``sigmas`` standard deviations from the mean of those remaining.
    Tickers are independent, so all iterations for a ticker run in one task, with no shuffle in between.
    """
    register_pickle_by_value()
    return (
        compute_usable_returns(bars)
        .groupBy("ticker")
        .agg(F.expr("collect_list(struct(date, log_return)) AS returns"))
        .mapInArrow(
            partial(_clip_histories, sigmas=sigmas, min_returns=min_returns),
            "ticker string, date date, log_return double, round_no int, z_score double",
        )
    )


def _count_consecutive_rejections(closes: Column) -> Column:
    """Count the consecutive rejections immediately before each close in a run.

    Appending copies the array, so the fold is chunked to stay cheap even for runs that span decades.
    """

    def append_streak(streaks: Column, bar: Column) -> Column:
        streak = F.element_at(streaks, -1)
        return F.array_append(
            streaks, F.when(F.get(bar["jumps"], streak), streak + 1).otherwise(0)
        )

    def fold_chunk(streaks: Column, start: Column) -> Column:
        chunk_streaks = F.aggregate(
            F.slice(closes, start, _FOLD_ROWS), F.slice(streaks, -1, 1), append_streak
        )
        return F.concat(streaks, F.slice(chunk_streaks, 2, _FOLD_ROWS))

    return F.aggregate(
        F.sequence(F.lit(1), F.size(closes), F.lit(_FOLD_ROWS)),
        F.array(F.lit(0)),
        fold_chunk,
    )


def _clip_histories(
    batches: Iterable[pa.RecordBatch], sigmas: float, min_returns: int
) -> Iterator[pa.RecordBatch]:
    """Run sigma clipping vectorised across a batch's tickers. A ticker converges once an iteration removes nothing."""
    for batch in batches:
        dates, returns = batch["returns"].flatten().flatten()
        parent_indices = batch["returns"].value_parent_indices().to_numpy()
        values = returns.to_numpy(zero_copy_only=False)
        remaining = np.flatnonzero(np.isfinite(values))
        iteration = 0
        while remaining.size:
            iteration += 1
            ticker_ids = parent_indices[remaining]
            count = np.bincount(ticker_ids)
            centred = (
                values[remaining]
                - (np.bincount(ticker_ids, values[remaining]) / np.maximum(count, 1))[
                    ticker_ids
                ]
            )
            stddev = np.sqrt(
                np.bincount(ticker_ids, centred**2) / np.maximum(count - 1, 1)
            )
            active = (count >= min_returns) & (stddev >= _MIN_DEVIATION)
            clipped = active[ticker_ids] & (
                np.abs(centred) > sigmas * stddev[ticker_ids]
            )
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"].take(ticker_ids[clipped]),
                    "date": dates.take(remaining[clipped]),
                    "log_return": values[remaining[clipped]],
                    "round_no": np.full(clipped.sum(), iteration, np.int32),
                    "z_score": centred[clipped] / stddev[ticker_ids[clipped]],
                }
            )
            remaining = remaining[
                ~clipped & (np.bincount(ticker_ids, clipped) > 0)[ticker_ids]
            ]
