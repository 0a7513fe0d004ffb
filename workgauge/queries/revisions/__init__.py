"""Queries for delivery history and revisions to published values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from workgauge.datasets import CPI, INFLATION, PRICE_INDEX, UNEMPLOYMENT, WAGES
from workgauge.operators import revisions
from workgauge.sources.tables import read_deliveries, read_table


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size and date range of each stored delivery to help detect truncated history."""
    return revisions.summarise_deliveries(read_deliveries(spark, data_dir))


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes introduced by each consumer price delivery."""
    measures = {PRICE_INDEX: "index", INFLATION: "inflation_pct"}
    return revisions.delivery_changes(read_table(spark, data_dir, CPI.table), measures)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each unemployment observation with its validity interval."""
    return revisions.revision_history(
        read_table(spark, data_dir, UNEMPLOYMENT.table), UNEMPLOYMENT
    )


def first_release_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between provisional and final wage growth per sector and year."""
    wages, markets = (
        read_table(spark, data_dir, name) for name in (WAGES.table, "markets")
    )
    return revisions.compute_first_release_bias(wages, markets)


def real_wage_as_of(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 2, 1),
    end_date: date = date(2026, 10, 1),
) -> DataFrame:
    """Return each market's headline real wage growth as of the start of each month in the date range."""
    wages, cpi = (
        read_table(spark, data_dir, dataset.table) for dataset in (WAGES, CPI)
    )
    return revisions.real_wage_as_of(wages, cpi, start_date, end_date)
