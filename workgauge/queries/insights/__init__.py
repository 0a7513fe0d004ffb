"""Comparisons across sectors, areas and time."""

from pyspark.sql import DataFrame, SparkSession

from workgauge.datasets import CPI, UNEMPLOYMENT, VACANCIES, WAGES
from workgauge.operators import hierarchy, insights
from workgauge.plans.catalog import Catalog
from workgauge.sources.tables import read_table


def sector_real_wage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors by real wage growth in each year, with the whole economy as a benchmark."""
    wages_prices = Catalog.of_deliveries(spark, data_dir)["fct_wages_prices"]
    return insights.rank_sectors_by_real_wage_growth(
        wages_prices, read_table(spark, data_dir, "markets")
    )


def tightest_markets_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three tightest markets per area and quarter."""
    vacancy_facts = Catalog.of_deliveries(spark, data_dir)["fct_vacancies"]
    return insights.find_tightest_markets(
        vacancy_facts, read_table(spark, data_dir, "markets")
    )


def labour_market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count markets per quarter by regime: tightening or loosening, with wage growth above or below inflation."""
    catalog = Catalog.of_deliveries(spark, data_dir)
    fact_tables = catalog["fct_vacancies"], catalog["fct_wages_prices"]
    return insights.count_markets_by_regime(
        *fact_tables, catalog.partitions(VACANCIES.table, WAGES.table)
    )


def real_wage_squeezes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each market's runs of consecutive months with negative real wage growth."""
    return insights.real_wage_squeezes(
        Catalog.of_deliveries(spark, data_dir)["fct_wages_prices"]
    )


def purchasing_power_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's cumulative purchasing power and compare it with its previous peak."""
    catalog = Catalog.of_deliveries(spark, data_dir)
    table_names = WAGES.table, CPI.table
    return insights.purchasing_power(
        *map(catalog.thinned, table_names), catalog.partitions(*table_names)
    )


def wage_inflation_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between wage growth and lagged inflation, per market and lag in months."""
    catalog = Catalog.of_deliveries(spark, data_dir)
    return insights.compute_wage_inflation_lag(catalog[WAGES.table], catalog[CPI.table])


def unemployment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in monthly unemployment rate changes, even where the rate is within its valid range."""
    return insights.find_unemployment_outliers(
        Catalog.of_deliveries(spark, data_dir)[UNEMPLOYMENT.table]
    )


def area_tightness_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled tightness for each area, including all its descendant areas."""
    markets, areas = (
        read_table(spark, data_dir, name) for name in ("markets", "areas")
    )
    return hierarchy.compute_area_tightness(
        Catalog.of_deliveries(spark, data_dir)["fct_vacancies"], markets, areas
    )


def resolve_series_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each discontinued series to its active successor."""
    return hierarchy.resolve_successors(read_table(spark, data_dir, "markets"))
