"""Statistical estimates: sketches, regressions, nearest neighbours, clustering and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from workgauge.datasets import CPI, UNEMPLOYMENT, WAGES
from workgauge.operators import clusters, fits, paths, peers, sketches, trend
from workgauge.plans import forecast
from workgauge.plans.catalog import Catalog
from workgauge.sources.tables import read_deliveries, read_table
from workgauge.sources.warehouse import Warehouse

# First and last month of the time series used to compare markets.
RECENT_DATE_RANGE = (date(2024, 1, 1), date(2025, 12, 1))


def approx_real_wage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly 10th, 50th and 90th percentiles of real wage growth across markets."""
    return sketches.estimate_real_wage_percentiles(
        Catalog.of_deliveries(spark, data_dir)["fct_wages_prices"]
    )


def approx_delivery_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct market and observation counts, per delivery month and cumulatively."""
    return sketches.estimate_delivery_coverage(read_deliveries(spark, data_dir))


def similar_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each market's five nearest neighbours by recent standardised unemployment series."""
    return peers.find_nearest_peers(
        paths.build_standardised_paths(
            _read_unemployment(spark, data_dir), *RECENT_DATE_RANGE
        )
    )


def cluster_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group markets into six clusters by their recent standardised unemployment series."""
    return clusters.cluster_paths(
        paths.build_standardised_paths(
            _read_unemployment(spark, data_dir), *RECENT_DATE_RANGE
        )
    )


def unemployment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's unemployment rate with its underlying trend."""
    return trend.compute_unemployment_trend(_read_unemployment(spark, data_dir))


def area_sector_wage_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit area, sector and year effects on wage growth, and return the observed and fitted values."""
    wages = Catalog.of_deliveries(spark, data_dir)[WAGES.table]
    return fits.fit_wage_effects(wages, read_table(spark, data_dir, "markets"))


def beveridge_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each market's Beveridge curve, which measures how vacancies fall as unemployment rises."""
    return fits.fit_beveridge_curves(
        Catalog.of_deliveries(spark, data_dir)["fct_vacancies"]
    )


def wage_growth_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress wage growth on unemployment and lagged inflation for each sector."""
    catalog = Catalog.of_deliveries(spark, data_dir)
    table_names = WAGES.table, CPI.table, UNEMPLOYMENT.table
    series = [catalog[name] for name in table_names]
    markets = read_table(spark, data_dir, "markets")
    return fits.wage_growth_regression(
        *series, markets, partitions=catalog.partitions(*table_names)
    )


def forecast_unemployment_rate(
    spark: SparkSession, data_dir: str, start_date: date = date(2026, 1, 1)
) -> DataFrame:
    """Return six months of unemployment forecasts per market, with the published actuals."""
    forecasts, _ = forecast.forecast_unemployment(
        _read_unemployment(spark, data_dir), start_date, Warehouse.scratch(spark)
    )
    return forecasts


def predict_tightening(
    spark: SparkSession, data_dir: str, start_date: date = date(2025, 1, 1)
) -> DataFrame:
    """Return each market's quarter-ahead probability of tightening, with the actual outcome."""
    vacancy_facts = Catalog.of_deliveries(spark, data_dir)["fct_vacancies"]
    predictions, _ = forecast.predict_tightening(
        vacancy_facts, start_date, Warehouse.scratch(spark)
    )
    return predictions


def _read_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog.of_deliveries(spark, data_dir)[UNEMPLOYMENT.table]
