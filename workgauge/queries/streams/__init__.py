"""Queries that run a streaming job until all available input is processed, then return its output table."""

from pyspark.sql import DataFrame, SparkSession

from workgauge.datasets import CPI, VACANCIES, WAGES
from workgauge.sources.tables import stream_table
from workgauge.sources.warehouse import Warehouse
from workgauge.streaming import deliveries, pages


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records ingested from valid API pages. Invalid pages are quarantined."""
    warehouse = Warehouse.scratch(spark)
    pages.ingest_pages(
        stream_table(spark, data_dir, "api_pages"), warehouse
    ).awaitTermination()
    return pages.read_raw_records(warehouse)


def stream_fetch_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page counts, data volume and malformed responses per source and hour."""
    warehouse = Warehouse.scratch(spark)
    pages.monitor_fetches(
        stream_table(spark, data_dir, "api_pages"), warehouse
    ).awaitTermination()
    return warehouse.read(pages.FETCH_MONITOR)


def stream_refresh_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the consumer price staging table with each market's latest delivery."""
    warehouse = Warehouse.scratch(spark)
    deliveries.refresh_staging(
        stream_table(spark, data_dir, CPI.table), CPI, warehouse
    ).awaitTermination()
    return warehouse.read(CPI.table)


def stream_real_wage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute real wage growth from the current wage and price values for each month."""
    warehouse = Warehouse.scratch(spark)
    wages, cpi = (
        stream_table(spark, data_dir, dataset.table) for dataset in (WAGES, CPI)
    )
    deliveries.track_real_wages(wages, cpi, warehouse).awaitTermination()
    return warehouse.read(deliveries.LIVE_REAL_WAGES)


def stream_final_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for vacancy values that were revised after being published as final."""
    warehouse = Warehouse.scratch(spark)
    deliveries.alert_on_revised_finals(
        stream_table(spark, data_dir, VACANCIES.table), warehouse
    ).awaitTermination()
    return warehouse.read(deliveries.REVISION_ALERTS)
