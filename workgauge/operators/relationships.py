"""Check referential integrity between the report's calendar dimension and its related extracts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workgauge.datasets import MARKET_ID
from workgauge.operators.frames import union_with_label


def count_unmatched_rows(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count each market's rows per extract and its unmatched rows, which a year filter would hide.

    The calendar is one-to-one with the monthly rows and one-to-many with the quarterly rows. The extracts are
    unioned and aggregated by month, so each is scanned once and no join is needed.
    """
    extract_keys = {
        "calendar_rows": extracts["dim_month"].select(
            MARKET_ID, F.col("month_start").alias("month")
        ),
        "monthly_rows": extracts["monthly_trends"].select(
            MARKET_ID, F.col("period").alias("month")
        ),
        "quarterly_rows": extracts["quarterly_tightness"].select(
            MARKET_ID, F.col("quarter_month_start").alias("month"), "quarter_end"
        ),
        "headline_rows": extracts["headline_kpis"].select(MARKET_ID),
    }
    per_month = (
        union_with_label(extract_keys, "extract")
        .groupBy(MARKET_ID, "month")
        .agg(
            *[
                F.count_if(F.col("extract") == name).alias(name)
                for name in extract_keys
            ],
            F.min("quarter_end").alias("first"),
            F.max("quarter_end").alias("last"),
        )
    )
    calendar_rows = F.col("calendar_rows")
    monthly_rows = F.col("monthly_rows")
    per_market = per_month.groupBy(MARKET_ID).agg(
        *[F.sum(name).alias(name) for name in extract_keys],
        F.sum(
            F.when(
                F.least(calendar_rows, monthly_rows) == 0, calendar_rows + monthly_rows
            ).otherwise(0)
        ).alias("unrelated_months"),
        F.sum(F.when(calendar_rows == 0, F.col("quarterly_rows")).otherwise(0)).alias(
            "unrelated_quarters"
        ),
        F.min(F.when(calendar_rows == 0, F.col("first"))).alias(
            "first_unrelated_quarter"
        ),
        F.max(F.when(calendar_rows == 0, F.col("last"))).alias(
            "last_unrelated_quarter"
        ),
    )
    return per_market.withColumn(
        "passed", F.col("unrelated_months") + F.col("unrelated_quarters") == 0
    )
