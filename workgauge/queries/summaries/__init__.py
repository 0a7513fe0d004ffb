"""Annual summaries and basic metrics for each series."""

from pyspark.sql import DataFrame, SparkSession

from workgauge.datasets import CPI, DATASETS, UNEMPLOYMENT, VACANCIES, WAGES
from workgauge.operators import series, summaries
from workgauge.operators.deliveries import select_latest_deliveries
from workgauge.operators.frames import union_with_label
from workgauge.plans.catalog import Catalog
from workgauge.sources.tables import read_deliveries, read_table


def unemployment_annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise unemployment by market and year."""
    return summaries.unemployment_by_year(
        Catalog.of_deliveries(spark, data_dir)[UNEMPLOYMENT.table]
    )


def vacancy_annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stock of unfilled vacancies by market and year."""
    return summaries.vacancies_by_year(
        Catalog.of_deliveries(spark, data_dir)[VACANCIES.table]
    )


def wage_annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise negotiated wages by market and year."""
    return summaries.wages_by_year(Catalog.of_deliveries(spark, data_dir)[WAGES.table])


def cpi_annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise consumer prices and inflation by market and year."""
    return summaries.prices_by_year(Catalog.of_deliveries(spark, data_dir)[CPI.table])


def labour_market_annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise unemployment, inflation and wage growth by market and year, over months with unemployment data."""
    return summaries.labour_market_by_year(
        Catalog.of_deliveries(spark, data_dir)["fct_labour_market_periodic"]
    )


def vacancy_tightness_annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise vacancies, quarter-end unemployment and tightness by market and year."""
    return summaries.tightness_by_year(
        Catalog.of_deliveries(spark, data_dir)["fct_vacancies"]
    )


def latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation of each series and its lag relative to the source."""
    return series.get_latest_observations(read_deliveries(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's year-over-year change. Gaps yield null rather than shifting the comparison period."""
    catalog = Catalog.of_deliveries(spark, data_dir)
    changes = {
        dataset.name: series.compute_year_over_year(catalog[dataset.table], dataset)
        for dataset in DATASETS
    }
    return union_with_label(changes, "dataset")


def vacancy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open vacancies as a share of all jobs."""
    filled_jobs = select_latest_deliveries(
        read_table(spark, data_dir, "filled_jobs_quarterly")
    )
    catalog = Catalog.of_deliveries(spark, data_dir)
    num_partitions = catalog.partitions(
        VACANCIES.table, other_rows=filled_jobs.row_count
    )
    return series.compute_vacancy_rates(
        catalog[VACANCIES.table],
        filled_jobs.without_copies("quarter_end"),
        num_partitions,
    )
