"""Streaming queries over incoming deliveries.

Values may be revised years later, so no watermark is used. State is one fixed-size row per market
and period, regardless of how many deliveries include it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from workgauge.datasets import (
    FINAL,
    INFLATION,
    MARKET_ID,
    OPEN_VACANCIES,
    REAL_WAGE_GROWTH,
    RETRIEVED_AT,
    WAGE_GROWTH,
    Dataset,
)
from workgauge.functions.indicators import either_provisional, real_wage_growth
from workgauge.operators.deliveries import get_current_wages_and_prices
from workgauge.plans.incremental import replace_histories
from workgauge.sources.warehouse import REMOVED, Warehouse
from workgauge.streaming import sinks

LIVE_REAL_WAGES = "live_real_wage_growth"
REVISION_ALERTS = "final_revision_alerts"


def refresh_staging(
    deliveries: DataFrame,
    dataset: Dataset,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Keep a staging table in sync with each market's latest delivery."""
    return sinks.apply_batches(
        deliveries,
        lambda batch_df: replace_histories(batch_df, dataset, warehouse),
        warehouse,
        dataset.table,
        every,
    )


def track_real_wages(
    wages: DataFrame, cpi: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep `live_real_wage_growth` in sync with the current wage and CPI values for each month.

    A stream-stream join would keep every revision of both sides in state. A single aggregation over their
    union keeps only the current values, and re-emits a month whenever either side delivers it.
    """
    keys = [MARKET_ID, "period"]
    updates_df = get_current_wages_and_prices(wages, cpi).select(
        *keys,
        WAGE_GROWTH,
        INFLATION,
        real_wage_growth(WAGE_GROWTH, INFLATION).alias(REAL_WAGE_GROWTH),
        either_provisional(),
        f"wage_{RETRIEVED_AT}",
        f"cpi_{RETRIEVED_AT}",
        (F.isnull(WAGE_GROWTH) | F.isnull(f"cpi_{RETRIEVED_AT}")).alias(REMOVED),
    )
    return sinks.upsert_stream(updates_df, keys, warehouse, LIVE_REAL_WAGES, every)


def find_revised_finals(vacancies: DataFrame) -> DataFrame:
    """Return quarters published as final with more than one value. Accepts batch or streaming input."""
    return (
        vacancies.filter((F.col("status") == FINAL) & F.isnotnull(OPEN_VACANCIES))
        .groupBy(MARKET_ID, "quarter_end")
        .agg(
            F.min_by(OPEN_VACANCIES, RETRIEVED_AT).alias("first_thousands"),
            F.min(RETRIEVED_AT).alias(f"first_{RETRIEVED_AT}"),
            F.max_by(OPEN_VACANCIES, RETRIEVED_AT).alias("latest_thousands"),
            F.max(RETRIEVED_AT).alias(f"latest_{RETRIEVED_AT}"),
            F.min(OPEN_VACANCIES).alias("min_thousands"),
            F.max(OPEN_VACANCIES).alias("max_thousands"),
        )
        .filter(F.col("min_thousands") < F.col("max_thousands"))
    )


def alert_on_revised_finals(
    vacancies: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert alerts into `final_revision_alerts`. An alert persists even if the revision is later reverted."""
    return sinks.upsert_stream(
        find_revised_finals(vacancies),
        [MARKET_ID, "quarter_end"],
        warehouse,
        REVISION_ALERTS,
        every,
    )
