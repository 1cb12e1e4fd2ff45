"""Tests for the physical plan properties that scalability depends on."""

import re
from datetime import date

import pytest

from barwarden.operators.browsing import query_bars
from barwarden.plans.daily import DailyJob
from barwarden.queries import (
    anomalies,
    browsing,
    calendars,
    cleaning,
    integrity,
    quality,
)
from barwarden.sources.dataset import Dataset
from barwarden.sources.files import FileSource
from tests.frames import CLOCK


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Return a function that captures a query's physical plan, with auto-broadcast off to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def explain(query):
        query(session, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_bars,
        cleaning.cleaning_report,
        quality.quality_report,
        quality.quality_changes,
        calendars.market_wide_gaps,
        calendars.refetch_plan,
        integrity.reconcile_raw_stored,
        browsing.browse_bars,
        anomalies.last_good_close_filter,
        anomalies.volatility_scaled_alerts,
    ],
)
def test_plan_has_no_python_udf_cartesian_join_broadcast_or_single_partition(
    plan_of, query
):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|Broadcast|SinglePartition", plan_of(query)
    )


def test_duplicates_are_aggregated_before_first_shuffle(plan_of):
    plan = plan_of(cleaning.clean_bars)
    assert plan.count("Exchange") == 2
    assert "HashAggregate" in plan.rpartition("Exchange")[2]


def test_daily_job_deduplicates_before_universe_join(plan_of, warehouse):
    def build_query(spark, data_dir):
        dataset = Dataset(spark, data_dir)
        job = DailyJob(
            FileSource(dataset.path("raw_bars")), dataset["universe"], warehouse, CLOCK
        )
        return job.kept_bars(job.extract())

    plan_above_raw_scan = plan_of(build_query).partition("raw_bars.parquet")[0]
    assert "HashAggregate" in plan_above_raw_scan.rpartition("Exchange")[2]


def test_unused_columns_are_pruned(plan_of):
    assert "struct<ingest_seq:bigint,ticker:string,date:date,volume:double>" in plan_of(
        cleaning.flag_low_volume
    )
    assert "struct<ticker:string,date:date,close:double,volume:bigint>" in plan_of(
        quality.quality_report
    )


def test_latest_n_applies_window_group_limit_before_shuffle(plan_of):
    assert "WindowGroupLimit" in plan_of(browsing.latest_n).rpartition("Exchange")[2]


@pytest.mark.parametrize(
    ("query", "reduction"),
    [
        (browsing.price_series, "WindowGroupLimit"),
        (quality.quality_report, "WindowGroupLimit"),
        (quality.quality_report_notebook, "WindowGroupLimit"),
        (integrity.staleness_report, "HashAggregate"),
        (calendars.completeness_exchange_calendar, "HashAggregate"),
    ],
)
def test_stored_bars_are_reduced_before_universe_join(plan_of, query, reduction):
    assert (
        reduction
        in plan_of(query).partition("stored_bars.parquet")[0].rpartition("Exchange")[2]
    )


def test_quality_summary_evaluates_all_profiles_in_one_scan(plan_of):
    assert plan_of(quality.quality_summary).count("stored_bars.parquet") == 1


def test_browse_filters_are_pushed_down_to_scan(plan_of):
    def build_query(spark, data_dir):
        return query_bars(
            Dataset(spark, data_dir)["stored_bars"],
            ["A", "B"],
            date(2024, 1, 1),
            date(2024, 2, 1),
        )

    pushed_filters = plan_of(build_query).partition("PushedFilters")[2]
    assert all(
        expr in pushed_filters
        for expr in ("In(ticker", "GreaterThanOrEqual(date", "LessThanOrEqual(date")
    )


def test_browse_requests_filter_bars_before_row_number(plan_of):
    plan = plan_of(browsing.browse_bars)
    scans = [
        line.partition("PushedFilters")[2]
        for line in plan.splitlines()
        if "stored_bars.parquet" in line
    ]
    assert scans and all(
        "GreaterThanOrEqual(date" in scan and "LessThanOrEqual(date" in scan
        for scan in scans
    )
    assert (
        "LeftSemi"
        in plan.partition("row_number()")[2].partition("stored_bars.parquet")[0]
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.fresh_business_day,
        quality.freshness_hours,
        quality.fresh_max_age,
        quality.completeness_observed,
    ],
)
def test_latest_date_queries_use_no_window_functions(plan_of, query):
    assert "Window" not in plan_of(query)
