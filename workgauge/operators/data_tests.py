"""The 63 data quality tests declared for the staging tables and models."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workgauge.datasets import (
    CPI,
    DATASETS,
    INFLATION,
    MARKET_ID,
    OPEN_VACANCIES,
    REAL_WAGE_GROWTH,
    STATUSES,
    TIGHTNESS,
    UNEMPLOYED,
    UNEMPLOYMENT_RATE,
    WAGE_GROWTH,
    WAGES,
)
from workgauge.functions.indicators import LOOSER, NOT_AVAILABLE, TIGHTER, UNCHANGED
from workgauge.functions.periods import MONTH, QUARTER
from workgauge.operators import checks
from workgauge.operators.audits import real_growth_deviates, tightness_deviates
from workgauge.operators.frames import join_series, union_with_label, union_all
from workgauge.sources.sizes import repartition_if_large

Tables = Mapping[str, DataFrame]
Partitions = Mapping[str, int | None]

# Key columns: each must be non-null and unique within a market.
KEYS = {
    **{dataset.table: [dataset.date] for dataset in DATASETS},
    "dim_month": ["month_start"],
    "fct_wages_prices": ["period"],
    "fct_vacancies": ["quarter_end"],
    "fct_labour_market_periodic": ["period"],
    "agg_wages_prices_annual": ["calendar_year"],
    "dashboard_monthly_trends": ["period", "year_month"],
    "dashboard_quarterly_tightness": ["quarter_end", "quarter_month_start"],
}

# Measures that must not be null.
REQUIRED_MEASURES = {
    "unemployment_monthly": [UNEMPLOYED, UNEMPLOYMENT_RATE],
    "vacancies_quarterly": [OPEN_VACANCIES],
    "cpi_monthly": [INFLATION],
    "fct_wages_prices": [WAGE_GROWTH, INFLATION, REAL_WAGE_GROWTH],
    "fct_vacancies": [OPEN_VACANCIES, UNEMPLOYED, TIGHTNESS],
    "fct_labour_market_periodic": [UNEMPLOYED, UNEMPLOYMENT_RATE],
    "agg_wages_prices_annual": ["avg_real_wage_growth_pct"],
    "dashboard_quarterly_tightness": [TIGHTNESS],
    "dashboard_kpis": [UNEMPLOYMENT_RATE, TIGHTNESS, REAL_WAGE_GROWTH],
}

# Other columns that must not be null.
REQUIRED_ATTRIBUTES = {
    "dim_month": ["calendar_year", "calendar_quarter"],
    "agg_wages_prices_annual": ["months_observed"],
    "dashboard_kpis": ["unemployment_period", "vacancy_period", "wage_price_period"],
}

# Categorical columns and their accepted values.
_DIRECTIONS = [TIGHTER, LOOSER, UNCHANGED, NOT_AVAILABLE]
ACCEPTED_VALUES = {
    "fct_wages_prices": (["wage_status", "cpi_status"], list(STATUSES.values())),
    "fct_vacancies": (["tightness_direction_qoq"], _DIRECTIONS),
    "dashboard_quarterly_tightness": (["tightness_direction_qoq"], _DIRECTIONS),
}

# Models that must have one row for every period they span.
CONTINUOUS_MODELS = {
    "dim_month": ("month_start", MONTH),
    "fct_vacancies": ("quarter_end", QUARTER),
    "fct_labour_market_periodic": ("period", MONTH),
    "dashboard_monthly_trends": ("period", MONTH),
}


def find_null_measure_rows(tables: Tables) -> dict[str, DataFrame]:
    """Return each table's rows with a null required measure, once per `column_name`."""
    return {
        name: checks.null_rows(tables[name], columns)
        for name, columns in REQUIRED_MEASURES.items()
    }


def count_null_measures(tables: Tables) -> DataFrame:
    """Count the nulls in each required measure, per table and market."""
    # Rebalance the small aggregates; otherwise one task would process the same bucket of every table.
    null_counts = {
        name: df.groupBy("column_name", MARKET_ID)
        .agg(F.count("*").alias("null_rows"))
        .hint("rebalance")
        for name, df in find_null_measure_rows(tables).items()
    }
    return union_with_label(null_counts, "table_name")


def unaccepted_values(tables: Tables) -> DataFrame:
    """Return the statuses and directions in the models that are not among their accepted values."""
    violations = {
        name: checks.find_unaccepted_values(tables[name], *spec)
        for name, spec in ACCEPTED_VALUES.items()
    }
    return union_with_label(violations, "table_name")


def broken_continuity(tables: Tables) -> DataFrame:
    """Return the markets for which a continuous model has too few or too many rows."""
    return union_with_label(
        {
            name: checks.find_continuity_violations(tables[name], *spec)
            for name, spec in CONTINUOUS_MODELS.items()
        },
        "model",
    )


def failures(
    tables: Tables, partitions: Partitions | None = None
) -> tuple[list[tuple[str, str]], DataFrame]:
    """Return all (table, test) pairs and a DataFrame with the `table_name`, `test_name` and market of each failure.

    A table's row-level tests share a single scan, as do its uniqueness tests. Tests that compare rows
    first repartition the table if `partitions` specifies a partition count for it.
    """
    declared_tests = []
    failure_dfs = []
    partitions = partitions or {}

    def register_tests(
        table: str, tests: list[str], failed_rows: DataFrame, test_name: Column
    ) -> None:
        declared_tests.extend((table, test) for test in tests)
        failure_dfs.append(
            failed_rows.select(
                F.lit(table).alias("table_name"),
                test_name.alias("test_name"),
                MARKET_ID,
            )
        )

    for table in dict.fromkeys([*KEYS, *REQUIRED_MEASURES]):
        rules = _build_row_tests(table)
        register_tests(
            table,
            list(rules),
            checks.find_failing_rows(tables[table], rules, "test_name"),
            F.col("test_name"),
        )
    for table, columns in KEYS.items():
        duplicates = checks.find_duplicate_values(
            repartition_if_large(tables[table], partitions.get(table), MARKET_ID),
            columns,
        )
        register_tests(
            table,
            [f"unique.{name}" for name in columns],
            duplicates,
            F.concat(F.lit("unique."), "column_name"),
        )
    for (table, test), failed_rows in _build_table_tests(tables, partitions).items():
        register_tests(table, [test], failed_rows, F.lit(test))
    return declared_tests, union_all(failure_dfs)


def report(tables: Tables, partitions: Partitions | None = None) -> DataFrame:
    """Return one row per test, with its `failed_rows`, `failing_markets` and whether it `passed`."""
    declared_tests, failed_rows = failures(tables, partitions)
    test_keys = ["table_name", "test_name"]
    test_structs = F.array(
        *[
            F.struct(F.lit(table).alias(test_keys[0]), F.lit(name).alias(test_keys[1]))
            for table, name in declared_tests
        ]
    )
    all_tests = failed_rows.sparkSession.range(1, numPartitions=1).select(
        F.inline(test_structs), F.lit(0).alias("count")
    )
    return (
        union_all([failed_rows.groupBy(*test_keys, MARKET_ID).count(), all_tests])
        .groupBy(*test_keys)
        .agg(
            F.sum("count").alias("failed_rows"),
            F.count_if(F.col("count") > 0).alias("failing_markets"),
            (F.sum("count") == 0).alias("passed"),
        )
    )


def _build_row_tests(table: str) -> dict[str, Column]:
    required_cols = [
        name
        for spec in (KEYS, REQUIRED_ATTRIBUTES, REQUIRED_MEASURES)
        for name in spec.get(table, [])
    ]
    categorical_cols, accepted_values = ACCEPTED_VALUES.get(table, ([], []))
    tests = {f"not_null.{name}": F.isnull(name) for name in required_cols}
    tests |= {
        f"accepted_values.{name}": ~F.col(name).isin(accepted_values)
        for name in categorical_cols
    }
    if table == "fct_wages_prices":
        tests["real_wage_formula"] = real_growth_deviates()
    if table == "fct_vacancies":
        tests |= {
            "tightness_formula": tightness_deviates(),
            "quarter_ends": ~QUARTER.on_boundary("quarter_end"),
        }
    return tests


def _build_table_tests(
    tables: Tables, partitions: Partitions
) -> dict[tuple[str, str], DataFrame]:
    num_partitions = partitions.get("fct_wages_prices")

    def select_join_keys(name: str, df: DataFrame) -> DataFrame:
        # Use the same partition count so these DataFrames can be joined without another shuffle.
        return repartition_if_large(
            df.select(MARKET_ID, "period"),
            num_partitions if partitions.get(name) else None,
            MARKET_ID,
            "period",
        )

    wage_months = select_join_keys(
        WAGES.table, tables[WAGES.table].filter(F.isnotnull(WAGE_GROWTH))
    ).distinct()
    expected_months = join_series(
        wage_months, select_join_keys(CPI.table, tables[CPI.table]).distinct()
    )
    markets = union_all(tables[dataset.table].select(MARKET_ID) for dataset in DATASETS)
    wages_prices = repartition_if_large(
        tables["fct_wages_prices"], num_partitions, MARKET_ID
    )
    actual_months = select_join_keys("fct_wages_prices", tables["fct_wages_prices"])
    return {
        **{
            (name, "continuity"): checks.find_continuity_violations(tables[name], *spec)
            for name, spec in CONTINUOUS_MODELS.items()
        },
        ("fct_wages_prices", "no_missing_months"): checks.missing_periods(
            wages_prices, MONTH
        ),
        ("fct_wages_prices", "aligned_with_staging"): checks.find_misaligned_periods(
            expected_months, actual_months
        ),
        ("dashboard_kpis", "single_row"): checks.find_single_row_violations(
            tables["dashboard_kpis"], markets
        ),
    }
