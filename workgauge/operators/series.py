"""Measures computed from the current staging tables, outside of any model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workgauge.datasets import (
    FILLED_JOBS,
    GROWTH_RANGE,
    MARKET_ID,
    OPEN_VACANCIES,
    RETRIEVED_AT,
    PERCENT_RANGE,
    UNEMPLOYMENT_RATE,
    Dataset,
)
from workgauge.functions.columns import first_matching_rule, is_true
from workgauge.functions.indicators import percent_change
from workgauge.functions.periods import MONTH
from workgauge.operators.deliveries import latest_rows
from workgauge.operators.frames import join_series, get_latest_per_key, union_with_label
from workgauge.sources.scratch import materialize


def filter_valid_rates(unemployment: DataFrame) -> DataFrame:
    """Keep in-range unemployment rates dated on a month boundary, and add the `month` ordinal."""
    valid_rates = unemployment.filter(
        MONTH.on_boundary("period") & PERCENT_RANGE.holds(UNEMPLOYMENT_RATE)
    )
    return valid_rates.select(
        MARKET_ID, "period", MONTH.ordinal("period").alias("month"), UNEMPLOYMENT_RATE
    )


def get_latest_observations(deliveries: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return the latest headline value of each series and its lag in months behind the dataset's latest period."""
    latest = union_with_label(
        {
            dataset.name: get_latest_per_key(
                latest_rows(df), [MARKET_ID], dataset.date
            ).select(
                MARKET_ID,
                F.col(dataset.date).alias("period"),
                F.col(dataset.measures[-1].column).alias("figure"),
                (
                    F.col("status")
                    if dataset.has_status
                    else F.lit(None).cast("string")
                ).alias("status"),
                RETRIEVED_AT,
            )
            for dataset, df in deliveries.items()
        },
        "dataset",
    )
    latest = materialize(latest)
    # Safe to broadcast: one row per dataset.
    max_periods = F.broadcast(
        latest.groupBy("dataset").agg(F.max("period").alias("front"))
    )
    return (
        latest.join(max_periods, "dataset")
        .withColumn("months_behind", MONTH.span("period", "front") - 1)
        .drop("front")
    )


def compute_year_over_year(series: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute the level's percent change from the same date a year earlier, alongside the published rate if any."""
    level_measure = dataset.measures[0]
    last_measure = dataset.measures[-1]
    published_yoy = (
        F.col(last_measure.column)
        if last_measure.range is GROWTH_RANGE
        else F.lit(None).cast("double")
    )
    # With a yyyymmdd date key, the same date a year earlier is always 10000 less, regardless of gaps or leap days.
    date_key = (
        F.year(dataset.date).cast("long") * 10000
        + F.month(dataset.date) * 100
        + F.dayofmonth(dataset.date)
    )
    prior_year_window = (
        Window.partitionBy(MARKET_ID).orderBy(date_key).rangeBetween(-10000, -10000)
    )
    current_value = F.col(level_measure.column)
    prior_value = F.col("prior_figure")
    return series.withColumn(
        "prior_figure", F.first(current_value).over(prior_year_window)
    ).select(
        MARKET_ID,
        F.col(dataset.date).alias("period"),
        current_value.alias("figure"),
        prior_value,
        percent_change(current_value, prior_value).alias("calculated_yoy_pct"),
        is_true(prior_value == 0).alias("zero_base"),
        published_yoy.alias("published_yoy_pct"),
    )


def compute_vacancy_rates(
    vacancies: DataFrame, filled_jobs: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Compute vacancies as a percentage of open plus filled jobs. Invalid rows get a null rate and a `violation`."""
    unfilled = F.col(OPEN_VACANCIES)
    filled = F.col(FILLED_JOBS)
    violation = first_matching_rule(
        {
            "missing_count": unfilled.isNull() | filled.isNull(),
            "negative_count": (unfilled < 0) | (filled < 0),
            "zero_total": unfilled + filled == 0,
        }
    )
    filled_counts = filled_jobs.select(MARKET_ID, "quarter_end", FILLED_JOBS)
    job_counts = join_series(
        vacancies, filled_counts, "quarter_end", partitions=partitions
    )
    return job_counts.select(
        MARKET_ID,
        "quarter_end",
        unfilled,
        filled,
        F.when(violation.isNull(), unfilled / (unfilled + filled) * 100).alias(
            "vacancy_rate_pct"
        ),
        violation.alias("violation"),
        "is_provisional",
    )
