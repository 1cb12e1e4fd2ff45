"""Views derived from quality grades for dashboards, alerting and rule tuning."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.clock import Clock
from barwarden.operators.quality import CHECKS, grade, grade_rule_sets, apply_row_checks
from barwarden.operators.selection import distinct_tickers, filter_to_universe
from barwarden.profiles import SHIPPED, Completeness, QualityRules

_FAILURE_COUNT_COLUMNS = dict(
    zip(
        CHECKS,
        ("not_fresh", "incomplete", "invalid_prices", "extreme_moves"),
        strict=True,
    )
)


def get_failed_tickers(grades: DataFrame) -> DataFrame:
    """Return the failed rows of ``quality.grade`` for alerting, with their latest violation dates."""
    return grades.where("NOT passed").select(
        "ticker", *CHECKS, "latest_date", "last_invalid_date", "last_extreme_date"
    )


def build_quality_matrix(report: DataFrame) -> DataFrame:
    """Encode the check columns present in ``report`` as 1 for a pass and 0 for a failure."""
    check_columns = [check for check in CHECKS if check in report.columns]
    return report.selectExpr(
        "ticker", *(f"CAST({check} AS INT) AS {check}" for check in check_columns)
    )


def summarize_quality(
    bars: DataFrame,
    universe: DataFrame,
    clock: Clock,
    rule_sets: Mapping[str, QualityRules],
) -> DataFrame:
    """For each rule set, count the tickers that pass, fail or have no data, and the failures per check."""

    def build_totals_sql(name: str) -> str:
        failure_exprs = (
            f"count_if(NOT `{name}`.{check}) AS {alias}"
            for check, alias in _FAILURE_COUNT_COLUMNS.items()
        )
        return f"""struct(
            count(*) AS n_tickers,
            count_if(`{name}`.passed) AS n_passed,
            count_if(NOT `{name}`.passed) AS n_failed,
            count_if(`{name}`.latest_date IS NULL) AS no_data,
            {", ".join(failure_exprs)}
        ) AS `{name}`"""

    return (
        grade_rule_sets(bars, universe, clock, rule_sets)
        .selectExpr(*map(build_totals_sql, rule_sets))
        .unpivot([], list(rule_sets), "profile", "totals")
        .select("profile", "totals.*")
    )


def compare_completeness_to_target(
    bars: DataFrame,
    universe: DataFrame,
    tickers: DataFrame,
    clock: Clock,
    rules: QualityRules = SHIPPED.quality,
) -> DataFrame:
    """Compare the weekday completeness of ``tickers`` with the target. Tickers outside the universe score 0.0."""
    weekday_rules = replace(rules, completeness=Completeness.WEEKDAYS)
    grades = grade(
        filter_to_universe(bars, universe),
        distinct_tickers(tickers),
        clock,
        weekday_rules,
    )
    target = F.lit(float(rules.completeness_target)).alias("target")
    return grades.select(
        "ticker", "completeness", target, F.expr("complete AS meets_target")
    )


def sweep_move_thresholds(
    bars: DataFrame,
    universe: DataFrame,
    rules: QualityRules = SHIPPED.quality,
    percents: Sequence[int] = range(5, 101, 5),
) -> DataFrame:
    """Count the bars and tickers with a move at or above each candidate threshold within the quality windows."""
    ticker_counts = (
        apply_row_checks(bars, universe, {"judged": rules})
        .groupBy("ticker")
        .agg(
            *(
                F.expr(f"count_if(judged.move >= {percent:d} / 100D) AS from_{percent}")
                for percent in percents
            )
        )
    )
    totals_sql = ", ".join(f"""struct(
            {percent} AS threshold_pct,
            coalesce(sum(from_{percent}), 0) AS bars_failing,
            count_if(from_{percent} > 0) AS tickers_failing
        )""" for percent in percents)
    return ticker_counts.selectExpr(f"inline(array({totals_sql}))")
