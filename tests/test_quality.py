"""Test that data quality checks pass on valid tables and report exact failure counts on synthetic invalid data."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df, append_to_table, month, quarter_end, staged
from tests.support import to_sorted_rows
from workgauge.datasets import (
    CPI,
    INFLATION,
    OPEN_VACANCIES,
    REAL_WAGE_GROWTH,
    TIGHTNESS,
    UNEMPLOYED,
    UNEMPLOYMENT,
    VACANCIES,
    WAGE_GROWTH,
    WAGES,
)
from workgauge.errors import ChecksFailed, InvalidInput
from workgauge.operators import audits, data_tests, quality
from workgauge.plans.build import build_marts
from workgauge.plans.catalog import MODELS
from workgauge.plans.gate import require_passed
from workgauge.queries import quality as queries
from workgauge.sources.warehouse import Warehouse

VALID_ROWS = {
    UNEMPLOYMENT: [
        staged(UNEMPLOYMENT, month(2021, month_num), 760.0, 8.3)
        for month_num in range(1, 10)
    ],
    VACANCIES: [
        staged(VACANCIES, quarter_end(2021, quarter_num), 130.0 + quarter_num)
        for quarter_num in range(1, 4)
    ],
    WAGES: [
        staged(WAGES, month(2020, month_num), 99.1, 2.0 if month_num > 12 else None)
        for month_num in range(12, 17)
    ],
    CPI: [
        staged(CPI, month(2020, month_num), 88.2, 1.8) for month_num in range(12, 17)
    ],
}

INVALID_CASES = [
    (
        UNEMPLOYMENT,
        [
            staged(UNEMPLOYMENT, "2015-01-01", -1.0, 101.0),
            *[staged(UNEMPLOYMENT, "2015-03-01", None, 8.1, source_table_id="X")] * 3,
        ],
        {
            "missing_months": 1,
            "duplicate_periods": 2,
            "invalid_values": 1,
            "unexpected_source_ids": 3,
        },
    ),
    (
        VACANCIES,
        [
            staged(VACANCIES, "2015-03-31", 130.0, is_provisional=True),
            staged(VACANCIES, "2015-09-29", -1.0),
        ],
        {
            "missing_quarters": 1,
            "invalid_quarter_ends": 1,
            "invalid_values": 1,
            "invalid_status": 1,
        },
    ),
    (
        WAGES,
        [
            staged(WAGES, "2021-01-01", 99.1, None),
            staged(WAGES, "2021-03-02", 0.0, None, status="Final"),
        ],
        {
            "missing_months": 2,
            "unexpected_null_growth": 2,
            "invalid_month_starts": 1,
            "invalid_values": 1,
            "invalid_status": 1,
        },
    ),
    (
        CPI,
        [
            staged(CPI, "2020-01-01", None, None),
            staged(CPI, "2020-03-01", 88.4, -100.0),
        ],
        {"missing_months": 1, "unexpected_nulls": 1, "invalid_values": 1},
    ),
]


@pytest.fixture(scope="module")
def sound_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("sound")
    for dataset, rows in VALID_ROWS.items():
        append_to_table(folder, dataset.table, rows)
    staging = {
        dataset.table: spark.read.parquet(str(folder / f"{dataset.table}.parquet"))
        for dataset in VALID_ROWS
    }
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    build_marts(staging, warehouse, test=True)
    return {**staging, **warehouse.current()}


def test_valid_tables_pass_quality_gate(sound_tables):
    report_df = quality.build_combined_report(
        {dataset: sound_tables[dataset.table] for dataset in VALID_ROWS}
    )
    assert to_sorted_rows(quality.evaluate_quality_gate(report_df)) == [
        (1, 24, 0, 0, "", True)
    ]
    require_passed(quality.summarise_checks(report_df))


@pytest.mark.parametrize(
    ("dataset", "rows", "failures"),
    INVALID_CASES,
    ids=[case[0].name for case in INVALID_CASES],
)
def test_suites_report_expected_failure_counts(spark, dataset, rows, failures):
    df = create_df(spark, dataset.table, rows)
    report_df = quality.run_suite(df, dataset)
    assert {
        name: count
        for name, count in to_sorted_rows(report_df, "check_name", "failed_rows")
        if count
    } == failures
    assert {
        name
        for (name,) in to_sorted_rows(
            quality.find_offending_rows(df, dataset), "check_name"
        )
    } == set(failures)
    with pytest.raises(ChecksFailed, match=", ".join(sorted(failures))):
        require_passed(report_df)


def test_failure_details_reconcile_with_suite_counts(spark, samples):
    folder = str(samples / "sf0.01")
    detail_counts = Counter()
    for dataset, market, name, _, row_count in to_sorted_rows(
        queries.quality_failures(spark, folder)
    ):
        detail_counts[dataset, market, name] += (
            row_count - 1 if name.startswith("duplicate") else max(row_count, 1)
        )
    suite_counts = {
        (dataset.name, market, name): count
        for dataset in (UNEMPLOYMENT, VACANCIES, WAGES, CPI)
        for market, name, count, passed in to_sorted_rows(
            getattr(queries, f"check_quality_{dataset.name}")(spark, folder)
        )
        if not passed
    }
    assert detail_counts == suite_counts and suite_counts


@pytest.mark.parametrize(
    ("schema", "rows", "complaint"),
    [
        (
            "market_id bigint, check_name string, failures bigint",
            [(1, "a", 0)],
            "exactly the columns",
        ),
        (
            "market_id bigint, check_name string, failed_rows double",
            [(1, "a", 0.0)],
            "must be an integer",
        ),
        (
            "market_id bigint, check_name bigint, failed_rows bigint",
            [(1, 1, 0)],
            "must be text",
        ),
        (None, [], "no checks"),
        (None, [(1, "", 0)], "empty check name"),
        (None, [(1, None, 0)], "empty check name"),
        (None, [(1, "a", 0), (1, "a", 0)], "repeated check name"),
        (None, [(1, "a", -1)], "negative or missing count"),
        (None, [(1, "a", None)], "negative or missing count"),
        (None, [(None, "a", 0)], "without a market"),
    ],
)
def test_rejects_invalid_report(spark, schema, rows, complaint):
    with pytest.raises(InvalidInput, match=complaint):
        quality.require_valid_report(
            create_df(
                spark,
                schema or "market_id bigint, check_name string, failed_rows bigint",
                rows,
            )
        )


def test_quality_gate_accepts_external_report(spark):
    report_df = create_df(
        spark,
        "check_name string, failed_rows bigint, market_id bigint",
        [("b", 2, 1), ("B", 1, 1), ("b", 0, 2)],
    )
    assert to_sorted_rows(
        quality.evaluate_quality_gate(quality.require_valid_report(report_df))
    ) == [(1, 2, 2, 3, "B,b", False), (2, 1, 0, 0, "", True)]


def test_value_at_tolerance_boundary_passes(spark):
    tightness_schema = (
        f"{TIGHTNESS} double, {OPEN_VACANCIES} double, {UNEMPLOYED} double"
    )
    rows = [
        (25.01, 25.0, 100.0),
        (24.99, -25.0, -100.0),
        (25.01, 24.99999, 100.0),
        (25.0, 1.0, 0.0),
    ]
    assert create_df(spark, tightness_schema, rows).select(
        audits.tightness_deviates()
    ).collect() == [(False,), (False,), (True,), (None,)]
    rates_df = create_df(
        spark,
        f"{REAL_WAGE_GROWTH} double, {WAGE_GROWTH} double, {INFLATION} double",
        [(2.0001, 2.0, 0.0), (2.0002, 2.0, 0.0)],
    )
    assert rates_df.select(audits.real_growth_deviates()).collect() == [
        (False,),
        (True,),
    ]


def test_each_data_test_type_detects_violations(sound_tables):
    wages_prices_df, vacancies_df, kpis_df = (
        sound_tables[name]
        for name in ("fct_wages_prices", "fct_vacancies", "dashboard_kpis")
    )
    invalid_tables = {
        "fct_wages_prices": wages_prices_df.filter(
            F.col("period") != date(2021, 2, 1)
        ).withColumns({REAL_WAGE_GROWTH: F.lit(0.2), "cpi_status": F.lit("draft")}),
        "fct_vacancies": vacancies_df.filter("calendar_quarter != 2").withColumns(
            {TIGHTNESS: F.lit(1.0), "quarter_end": F.date_sub("quarter_end", 1)}
        ),
        "dashboard_kpis": kpis_df.union(kpis_df).withColumn(
            "vacancy_period", F.lit(None).cast("date")
        ),
        CPI.table: sound_tables[CPI.table].union(sound_tables[CPI.table]),
    }
    report_rows = to_sorted_rows(
        data_tests.report(sound_tables | invalid_tables),
        "table_name",
        "test_name",
        "failed_rows",
    )
    assert {
        f"{table}.{test}": count for table, test, count in report_rows if count
    } == {
        "cpi_monthly.unique.period": 5,
        "dashboard_kpis.not_null.vacancy_period": 2,
        "dashboard_kpis.single_row": 1,
        "fct_vacancies.continuity": 1,
        "fct_vacancies.quarter_ends": 2,
        "fct_vacancies.tightness_formula": 2,
        "fct_wages_prices.accepted_values.cpi_status": 3,
        "fct_wages_prices.aligned_with_staging": 1,
        "fct_wages_prices.no_missing_months": 1,
        "fct_wages_prices.real_wage_formula": 3,
    }


def test_all_63_data_tests_are_reported(spark, samples):
    report_rows = to_sorted_rows(
        queries.mart_tests(spark, str(samples / "sf0.001")),
        "table_name",
        "test_name",
        "passed",
    )
    counts_by_type = Counter(
        test.split(".")[0] if "." in test else "other" for _, test, _ in report_rows
    )
    assert counts_by_type == {
        "not_null": 36,
        "unique": 13,
        "accepted_values": 4,
        "other": 10,
    }
    assert {passed for *_, passed in report_rows} == {True, False}


def test_failing_data_test_aborts_build_before_publish(spark, sound_tables, warehouse):
    staging = {dataset.table: sound_tables[dataset.table] for dataset in VALID_ROWS}
    staging[CPI.table] = staging[CPI.table].filter(F.col("period") != date(2021, 2, 1))
    with pytest.raises(ChecksFailed, match="fct_wages_prices.no_missing_months"):
        build_marts(staging, warehouse, test=True)
    assert not set(MODELS) & set(warehouse.current())
