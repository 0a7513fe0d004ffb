"""Jobs that build, refresh, query and export the warehouse."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from workgauge.datasets import (
    CPI,
    INFLATION,
    MARKET_ID,
    REAL_WAGE_GROWTH,
    WAGE_GROWTH,
    WAGES,
)
from workgauge.operators.deliveries import retrieved_before, retrieved_from
from workgauge.operators.relationships import count_unmatched_rows
from workgauge.plans import build, export, incremental, rebuild, sql_report
from workgauge.plans.catalog import Catalog
from workgauge.sources.report_folder import ReportFolder
from workgauge.sources.scratch import new_scratch_path
from workgauge.sources.tables import read_table
from workgauge.sources.warehouse import Warehouse

# Cutoff for the incremental jobs: they load the deliveries retrieved before this time, then process the rest.
PREVIOUS_RUN = datetime(2026, 9, 10, tzinfo=UTC)


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight models and return each model's row count and date range per market."""
    return build.build_marts(
        Catalog.of_deliveries(spark, data_dir).pinned(), Warehouse.scratch(spark)
    )


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the raw snapshots and return each market's KPIs."""
    return rebuild.rebuild_warehouse(
        read_table(spark, data_dir, "raw_snapshots"), Warehouse.scratch(spark)
    )


def run_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bundled SQL report that shows in which years wage growth exceeded inflation."""
    query = sql_report.read_bundled_report("wages_against_inflation")
    return sql_report.run_sql(spark, query, Catalog.of_deliveries(spark, data_dir))


def export_dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four report datasets as CSV and return a summary of the export."""
    catalog = Catalog.of_deliveries(spark, data_dir).materialize(
        export.EXTRACTS.values()
    )
    return export.export_extracts(catalog, Warehouse.scratch(spark))


def import_report_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the extracts to fixed paths, import them as the report does, and count rows with no calendar match."""
    report_folder = ReportFolder(spark, new_scratch_path(spark, "report"))
    # Materialize the KPIs last so that they take their quarter from the materialized chart data.
    chart_models = [
        model for model in export.EXTRACTS.values() if model != "dashboard_kpis"
    ]
    catalog = (
        Catalog.of_deliveries(spark, data_dir)
        .pinned()
        .materialize(chart_models)
        .materialize(["dashboard_kpis"])
    )
    export.export_extracts(catalog, report_folder)
    return count_unmatched_rows(export.import_extracts(report_folder))


def refresh_changed_markets(
    spark: SparkSession, data_dir: str, previous_run: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Publish the wage and price mart as of the previous run, then refresh the markets with newer deliveries."""
    warehouse = Warehouse.scratch(spark)
    deliveries = [
        read_table(spark, data_dir, dataset.table) for dataset in (WAGES, CPI)
    ]
    incremental.refresh_wage_price_mart(
        *[retrieved_before(df, previous_run) for df in deliveries], warehouse
    )
    mart_df = incremental.refresh_wage_price_mart(*deliveries, warehouse)
    return mart_df.select(
        MARKET_ID,
        "period",
        WAGE_GROWTH,
        INFLATION,
        REAL_WAGE_GROWTH,
        "is_provisional",
        "refreshed",
    )


def upsert_wage_revisions(
    spark: SparkSession, data_dir: str, previous_run: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Upsert the wage deliveries in two batches, split at `previous_run`, and return the merged table."""
    warehouse = Warehouse.scratch(spark)
    wages_df = read_table(spark, data_dir, WAGES.table)
    incremental.merge_revisions(
        retrieved_before(wages_df, previous_run), WAGES, warehouse
    )
    return incremental.merge_revisions(
        retrieved_from(wages_df, previous_run), WAGES, warehouse
    )
