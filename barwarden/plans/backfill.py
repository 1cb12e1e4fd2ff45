"""Backfill gaps in the bar table without reloading existing data."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.functions.sessions import ExchangeCalendar
from barwarden.operators.gaps import explode_plan_sessions, build_refetch_plan
from barwarden.operators.selection import distinct_tickers
from barwarden.plans.daily import DailyJob
from barwarden.schemas import DAILY, KEY
from barwarden.storage.workspace import materialise


def backfill(job: DailyJob, calendar: ExchangeCalendar) -> DataFrame:
    """Load only the trading sessions whose close is missing from the table and available from the source.

    Only tickers with a gap are requested, no stored close is overwritten, and only the affected partitions are
    rewritten. Returns each gap with its number of recovered sessions.
    """
    if job.warehouse.interval != DAILY:
        raise ValueError("only a table of daily bars has sessions to fill")
    with job.warehouse.audit_trail.recording("backfill", job.clock) as run:
        with run.stage("plan"):
            gaps = materialise(
                build_refetch_plan(
                    job.table.read(), job.universe, calendar, job.load_dates
                ),
                "gaps",
            )
        with run.stage("load"):
            refetch_job = replace(job, universe=distinct_tickers(gaps))
            source_bars = refetch_job.kept_bars(refetch_job.extract()).selectExpr(
                "*", "close IS NOT NULL AS has_own_close"
            )
            backfill_bars = (
                job.repaired(source_bars)
                .where("has_own_close")
                .join(explode_plan_sessions(gaps, calendar), list(KEY))
            )
            upsert_result = job.table.upsert(backfill_bars, notes=["start_date"])
            run.counts["rows_loaded"] = upsert_result.n_rows
    recovered_counts = upsert_result.rows.groupBy("ticker", "start_date").agg(
        F.expr("count(*) AS n_recovered")
    )
    return gaps.join(
        recovered_counts.hint("merge"), ["ticker", "start_date"], "left"
    ).fillna(0)
