"""Tests that larger inputs increase task count, not task size, without changing results. All data is synthetic."""

import json
import math
import re
import uuid
from contextlib import contextmanager
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import NOON, write_input_tables, month, period_key, record, staged
from tests.support import assert_tables_equal, get_all_queries
from workgauge.datasets import CPI, UNEMPLOYMENT, VACANCIES, WAGES
from workgauge.operators.forecasts import forecast_rates
from workgauge.plans.catalog import Catalog
from workgauge.session import changed_setting
from workgauge.sources import sizes
from workgauge.sources.warehouse import Draft

MARKETS, MONTHS = range(1, 41), range(1, 37)
ROWS_PER_TASK = 100


def history(market):
    for month_num in MONTHS:
        period = month(2023, month_num)
        noise = (market * 7 + month_num * month_num) % 11
        if (market, month_num) != (1, 5):
            yield staged(
                UNEMPLOYMENT, period, 300.0 + noise, 4 + noise / 8, market=market
            )
        yield staged(
            WAGES,
            period,
            100.0 + month_num,
            noise / 2,
            market=market,
            status="draft" if market == 2 else "final",
        )
        yield staged(CPI, period, 100.0 + noise, 2.5, market=market)
        if month_num % 3 == 0 and market != 3:
            yield staged(
                VACANCIES,
                month(2023, month_num + 1) - timedelta(days=1),
                200.0 - noise,
                market=market,
            )


def snapshot(market):
    rate = 400.0 if market % 5 == 0 else 4.0
    records = [
        record(
            UNEMPLOYMENT, period_key(UNEMPLOYMENT, month(2023, month_num)), 300, rate
        )
        for month_num in MONTHS
    ]
    envelope = (
        market,
        market,
        UNEMPLOYMENT.name,
        "TypedDataSet",
        UNEMPLOYMENT.table_id,
        NOON,
        None,
        len(records),
    )
    return *envelope, list(map(json.dumps, records))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("markets"),
        *[row for market in [*MARKETS, 4] for row in history(market)],
        markets=[(market, 1, "C", "Industry", 10.0, None) for market in MARKETS],
        areas=[(1, None, "country", "NL", "Netherlands")],
        report_selections=[(market, market, [2024], None) for market in MARKETS],
        filled_jobs_quarterly=[
            (market, date(year, 3, 31), f"{year}KW01", 900.0, "T", NOON)
            for market in MARKETS
            for year in (2023, 2024, 2025)
        ],
        raw_snapshots=list(map(snapshot, MARKETS)),
        staging_files=[
            (
                1,
                1,
                "unemployment",
                NOON,
                "header\n2020-01-01,2020MM01,300,4,T,2026-01-01T00:00Z",
            ),
            (
                2,
                1,
                "wages",
                NOON,
                "header\n2020-01-01,2020MM01,99,4,final,Definitief,false,T,2026-01-01T00:00Z",
            ),
        ],
    )


@contextmanager
def tasks_per_stage(spark):
    """Yield a list that is populated on exit with the task count of each stage in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    task_counts.extend(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


@pytest.mark.parametrize(
    "name", ["fct_wages_prices", "fct_vacancies", "fct_labour_market_periodic"]
)
def test_large_model_partitions_are_not_skewed(spark, folder, monkeypatch, name):
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", ROWS_PER_TASK)
    by_partition = Catalog.of_deliveries(spark, folder)[name].groupBy(
        F.spark_partition_id()
    )
    assert (
        max(
            market_count
            for _, market_count in by_partition.agg(
                F.count_distinct("market_id")
            ).collect()
        )
        <= len(MARKETS) / 4
    )


@pytest.mark.parametrize(
    ("name", "monthly_sources"),
    [
        ("check_continuity", 3),
        ("check_single_row", 2),
        ("briefing_findings", 2),
        ("dashboard_monthly_trends", 3),
        ("monthly_measures", 3),
        ("load_unemployment", 1),
        ("mart_tests", 3),
        ("labour_market_regimes", 2),
        ("vacancy_tightness_annual_summary", 1),
        ("headline_cards", 2),
        ("labelled_quarter_series", 1),
        ("predict_tightening", 1),
        ("build_marts", 3),
        ("beveridge_curve_fit", 1),
        ("tightest_markets_by_area", 1),
        ("area_tightness_rollup", 1),
        ("check_accepted_values", 2),
        ("rejected_snapshots", 1),
        ("load_wages", 1),
    ],
)
def test_task_count_scales_with_row_count_without_changing_results(
    spark, folder, monkeypatch, name, monthly_sources
):
    query = get_all_queries()[name]
    expected = query(spark, folder).toArrow()
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", ROWS_PER_TASK)
    with tasks_per_stage(spark) as task_counts:
        actual = query(spark, folder).toArrow()
    assert max(task_counts) >= math.ceil(
        monthly_sources * len(MARKETS) * len(MONTHS) / ROWS_PER_TASK
    )
    assert expected.num_rows
    assert_tables_equal(actual, expected)


def max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    row_counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(row_counts) / sum(row_counts)


def test_delivery_selection_keeps_partitions_small_above_broadcast_limit(
    spark, folder, monkeypatch
):
    expected_df = Catalog.of_deliveries(spark, folder).as_delivered(WAGES.table)
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(sizes, "MOST_BROADCAST_KEYS", 0)
    actual_df = Catalog.of_deliveries(spark, folder).as_delivered(WAGES.table)
    assert max_partition_share(actual_df) <= 1 / 4
    assert_tables_equal(actual_df, expected_df)


def assert_explicit_join_partitions(
    spark, input_dir, monkeypatch, capsys, query_name, join_key
):
    """Assert that shuffles on market and `join_key` set a partition count, so Spark cannot coalesce them."""
    query = get_all_queries()[query_name]
    expected = query(spark, input_dir).toArrow()
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", ROWS_PER_TASK)
    actual_df = query(spark, input_dir)
    actual_df.explain()
    shuffle_pattern = (
        rf"Exchange hashpartitioning\(market_id#\w+, {join_key}#\w+, \d+\), (\w+)"
    )
    assert set(re.findall(shuffle_pattern, capsys.readouterr().out)) == {
        "REPARTITION_BY_NUM"
    }
    assert_tables_equal(actual_df, expected)


@pytest.mark.parametrize(
    "name",
    [
        "monthly_measures",
        "quarterly_measures",
        "real_wage_outcomes",
        "coverage_notes",
        "slice_report",
    ],
)
def test_selection_joins_to_large_charts_use_explicit_partition_count(
    spark, folder, monkeypatch, capsys, name
):
    assert_explicit_join_partitions(spark, folder, monkeypatch, capsys, name, "_slice")


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("labour_market_regimes", "period"),
        ("check_alignment", "period"),
        ("check_real_wage_formula", "period"),
        ("check_tightness_formula", "quarter_end"),
        ("list_missing_periods", "period"),
        ("vacancy_rate", "quarter_end"),
        ("wage_growth_regression", "period"),
    ],
)
def test_large_series_joins_use_explicit_partition_count(
    spark, folder, monkeypatch, capsys, name, key
):
    assert_explicit_join_partitions(spark, folder, monkeypatch, capsys, name, key)


def test_forecast_join_to_published_rates_keeps_partitions_small(
    spark, folder, monkeypatch
):
    unemployment_df = Catalog.of_deliveries(spark, folder)[UNEMPLOYMENT.table]
    expected_df = forecast_rates(unemployment_df, date(2025, 7, 1))
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", ROWS_PER_TASK)
    actual_df = forecast_rates(unemployment_df, date(2025, 7, 1))
    assert max_partition_share(actual_df) <= 1 / 4
    assert_tables_equal(actual_df, expected_df)


def test_load_selects_new_and_retained_rows_with_broadcast_joins(
    spark, folder, monkeypatch, capsys
):
    original_write = Draft.write

    def explain_and_write(draft, name, df):
        if name == WAGES.table:
            df.explain()
        return original_write(draft, name, df)

    query = get_all_queries()["load_wages"]
    expected_df = query(spark, folder)
    monkeypatch.setattr(Draft, "write", explain_and_write)
    with changed_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        actual_df = query(spark, folder)
    joins = re.findall(
        r"(\w+Join) \[(\w+)#\w+\].*Left(?:Semi|Anti)", capsys.readouterr().out
    )
    assert joins == [
        ("BroadcastHashJoin", "file_id"),
        ("BroadcastHashJoin", "market_id"),
    ]
    assert_tables_equal(actual_df, expected_df)
