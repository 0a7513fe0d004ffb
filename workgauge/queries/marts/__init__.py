"""The eight data mart models, built from each market's latest deliveries."""

from pyspark.sql import DataFrame, SparkSession

from workgauge.plans.catalog import Catalog


def dim_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous monthly calendar for each market."""
    return Catalog.of_deliveries(spark, data_dir)["dim_month"]


def fct_wages_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly wages joined to consumer prices, with real wage growth."""
    return Catalog.of_deliveries(spark, data_dir)["fct_wages_prices"]


def fct_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly vacancies joined to unemployment, with the direction of change in tightness."""
    return Catalog.of_deliveries(spark, data_dir)["fct_vacancies"]


def fct_labour_market_periodic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly unemployment, with wages, prices and real wage growth where available."""
    return Catalog.of_deliveries(spark, data_dir)["fct_labour_market_periodic"]


def agg_wages_prices_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare wage growth with inflation per market and year."""
    return Catalog.of_deliveries(spark, data_dir)["agg_wages_prices_annual"]


def dashboard_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly chart data, with source coverage flags for each month."""
    return Catalog.of_deliveries(spark, data_dir)["dashboard_monthly_trends"]


def dashboard_quarterly_tightness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly chart data, keyed to the monthly calendar."""
    return Catalog.of_deliveries(spark, data_dir)["dashboard_quarterly_tightness"]


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest KPIs per market, each with its own reference date."""
    return Catalog.of_deliveries(spark, data_dir)["dashboard_kpis"]
