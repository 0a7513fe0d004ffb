"""Data quality checks for the staging tables and models. Failures are returned, not raised."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from workgauge.datasets import (
    CPI,
    DATASETS,
    MARKET_ID,
    UNEMPLOYMENT,
    VACANCIES,
    WAGES,
    Dataset,
)
from workgauge.operators import audits, checks, data_tests, quality
from workgauge.operators.deliveries import latest_rows
from workgauge.operators.frames import union_with_label, union_all
from workgauge.plans.catalog import BASE_MODELS, DEPENDENT_MODELS, STAGING, Catalog
from workgauge.sources.tables import read_deliveries, read_table

# The audits simulate a stored model by building it as of this timestamp.
STORED_AT = datetime(2026, 4, 1, tzinfo=UTC)


def check_quality_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the unemployment suite per market, checking duplicates, gaps, values and source IDs."""
    return _run_suite(spark, data_dir, UNEMPLOYMENT)


def check_quality_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the vacancy suite per market, checking duplicates, gaps, quarter ends, values, status and source IDs."""
    return _run_suite(spark, data_dir, VACANCIES)


def check_quality_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the wage suite per market. Growth may be null only in the base year."""
    return _run_suite(spark, data_dir, WAGES)


def check_quality_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer price suite per market. All measures must be non-null."""
    return _run_suite(spark, data_dir, CPI)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one pass/fail result per market across all four suites."""
    return quality.evaluate_quality_gate(
        quality.build_combined_report(_read_latest_with_duplicates(spark, data_dir))
    )


def quality_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods that need fixing for each failed check in the four suites."""
    failures_by_dataset = {
        dataset.name: quality.find_offending_rows(df, dataset)
        .withColumnRenamed(dataset.date, "period")
        .select(MARKET_ID, "check_name", "period", "copies")
        for dataset, df in _read_latest_with_duplicates(spark, data_dir).items()
    }
    return union_with_label(failures_by_dataset, "dataset")


def mart_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and report the failures of each of the 63 declared data tests."""
    catalog = (
        Catalog.of_deliveries(spark, data_dir)
        .pinned()
        .materialize(BASE_MODELS)
        .materialize(DEPENDENT_MODELS)
    )
    delivered_tables = {name: catalog.as_delivered(name) for name in STAGING}
    return data_tests.report(
        {**catalog, **delivered_tables}, catalog.partitions_as_delivered()
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate dates and source periods in each market's latest delivery."""
    duplicates_by_table = {
        dataset.table: checks.find_duplicate_values(df, [dataset.date, "source_period"])
        for dataset, df in _read_latest_with_duplicates(spark, data_dir).items()
    }
    return union_with_label(duplicates_by_table, "table_name")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the required measures of the staging tables and models."""
    catalog = Catalog.of_deliveries(spark, data_dir).bucketed().materialize(STAGING)
    return data_tests.count_null_measures(
        catalog.materialize(["fct_wages_prices", "fct_vacancies"])
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses and directions in the models that are not among the accepted values."""
    return data_tests.unaccepted_values(Catalog.of_deliveries(spark, data_dir))


def check_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find markets whose row count in a model differs from the number of periods in their date range."""
    return data_tests.broken_continuity(Catalog.of_deliveries(spark, data_dir))


def list_missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months missing from each market's aligned wage and price series, with the reason for each."""
    catalog = Catalog.of_deliveries(spark, data_dir)
    return audits.find_missing_months(
        catalog[WAGES.table],
        catalog[CPI.table],
        catalog.partitions(WAGES.table, CPI.table),
    )


def check_alignment(
    spark: SparkSession, data_dir: str, stored_at: datetime = STORED_AT
) -> DataFrame:
    """Find months present in either the stored wage and price model or current staging, but not both."""
    current_catalog, stored_catalog = (
        Catalog.of_deliveries(spark, data_dir, as_of) for as_of in (None, stored_at)
    )
    model = "fct_wages_prices"
    return checks.find_misaligned_periods(
        current_catalog[model],
        stored_catalog[model],
        partitions=current_catalog.partitions(model),
    )


def check_real_wage_formula(
    spark: SparkSession, data_dir: str, stored_at: datetime = STORED_AT
) -> DataFrame:
    """Find stored real wage growth that differs from the value recomputed from the current published rates."""
    current_catalog, stored_catalog = (
        Catalog.of_deliveries(spark, data_dir, as_of) for as_of in (None, stored_at)
    )
    source_dfs = current_catalog.thinned(WAGES.table), current_catalog.thinned(
        CPI.table
    )
    return audits.find_stale_real_growth(
        stored_catalog["fct_wages_prices"],
        *source_dfs,
        current_catalog.partitions("fct_wages_prices")
    )


def check_tightness_formula(
    spark: SparkSession, data_dir: str, stored_at: datetime = STORED_AT
) -> DataFrame:
    """Find stored tightness that differs from the value recomputed from the current published counts."""
    current_catalog, stored_catalog = (
        Catalog.of_deliveries(spark, data_dir, as_of) for as_of in (None, stored_at)
    )
    source_dfs = current_catalog[VACANCIES.table], current_catalog.thinned(
        UNEMPLOYMENT.table
    )
    return audits.find_stale_tightness(
        stored_catalog["fct_vacancies"],
        *source_dfs,
        current_catalog.partitions("fct_vacancies")
    )


def check_single_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find markets in the `markets` table or any delivery that do not have exactly one KPI row."""
    catalog = Catalog.of_deliveries(spark, data_dir)
    table_names = ["markets", *[dataset.table for dataset in DATASETS]]
    return audits.find_markets_without_headline(
        catalog["dashboard_kpis"],
        union_all(
            read_table(spark, data_dir, name).select(MARKET_ID) for name in table_names
        ),
        catalog[UNEMPLOYMENT.table],
        catalog[VACANCIES.table],
        catalog["fct_wages_prices"],
    )


def check_equal_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find markets whose wage and price series have different row counts."""
    catalog = Catalog.of_deliveries(spark, data_dir)
    return checks.find_row_count_mismatches(
        {"wage_rows": catalog[WAGES.table], "cpi_rows": catalog[CPI.table]}
    )


def _run_suite(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    return quality.run_suite(
        latest_rows(read_table(spark, data_dir, dataset.table)), dataset
    )


def _read_latest_with_duplicates(
    spark: SparkSession, data_dir: str
) -> dict[Dataset, DataFrame]:
    return {
        dataset: latest_rows(df)
        for dataset, df in read_deliveries(spark, data_dir).items()
    }
