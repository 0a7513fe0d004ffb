"""Queries for the metrics and labels displayed in the report."""

from pyspark.sql import DataFrame, SparkSession

from workgauge.datasets import UNEMPLOYMENT
from workgauge.operators import report, selections
from workgauge.plans.catalog import STAGING, Catalog
from workgauge.sources.tables import read_table

_MONTHLY = "dashboard_monthly_trends"
_QUARTERLY = "dashboard_quarterly_tightness"
_KPIS = "dashboard_kpis"


def headline_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values and highlight conditions for each market's KPI cards."""
    return report.headline_cards(Catalog.of_deliveries(spark, data_dir)[_KPIS])


def headline_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period and status labels for each market's KPI cards."""
    return report.build_headline_labels(Catalog.of_deliveries(spark, data_dir)[_KPIS])


def labelled_quarter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's quarterly tightness, with chart labels in date order."""
    return report.label_quarters(Catalog.of_deliveries(spark, data_dir)[_QUARTERLY])


def briefing_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three findings for each market's briefing."""
    catalog = Catalog.of_deliveries(spark, data_dir)
    return report.briefing_findings(
        catalog[UNEMPLOYMENT.table], catalog[_QUARTERLY], catalog["fct_wages_prices"]
    )


def slice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows that match each saved selection."""
    saved_selections, catalog = _read_selections_and_tables(spark, data_dir)
    catalog.materialize(STAGING)
    num_partitions = _get_partition_count(saved_selections, catalog, _MONTHLY)
    return selections.slice_report(
        saved_selections,
        catalog[_MONTHLY],
        _get_selectable_quarters(catalog),
        catalog[_KPIS],
        num_partitions,
    )


def monthly_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly averages for each saved selection."""
    saved_selections, catalog = _read_selections_and_tables(spark, data_dir)
    return selections.monthly_measures(
        saved_selections,
        catalog[_MONTHLY],
        _get_partition_count(saved_selections, catalog, _MONTHLY),
    )


def quarterly_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tightness gauge value and other quarterly averages for each saved selection."""
    saved_selections, catalog = _read_selections_and_tables(spark, data_dir)
    return selections.quarterly_measures(
        saved_selections,
        _get_selectable_quarters(catalog),
        _get_partition_count(saved_selections, catalog, _QUARTERLY),
    )


def real_wage_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of months with non-negative and negative real wage growth for each saved selection."""
    saved_selections, catalog = _read_selections_and_tables(spark, data_dir)
    return selections.real_wage_outcomes(
        saved_selections,
        catalog[_MONTHLY],
        _get_partition_count(saved_selections, catalog, _MONTHLY),
    )


def coverage_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the wage and price data coverage of each saved selection."""
    saved_selections, catalog = _read_selections_and_tables(spark, data_dir)
    return selections.coverage_notes(
        saved_selections,
        catalog[_MONTHLY],
        _get_partition_count(saved_selections, catalog, _MONTHLY),
    )


def _get_selectable_quarters(tables: Catalog) -> DataFrame:
    return selections.get_selectable_quarters(
        tables[_QUARTERLY], tables[UNEMPLOYMENT.table]
    )


def _get_partition_count(
    saved_selections: DataFrame, tables: Catalog, table_name: str
) -> int | None:
    return tables.partitions(table_name, other_rows=saved_selections.count())


def _read_selections_and_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Catalog]:
    return read_table(spark, data_dir, "report_selections"), Catalog.of_deliveries(
        spark, data_dir
    )
