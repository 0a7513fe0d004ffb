"""Data quality suites for the staging tables, and the quality gate that passes or fails each market.

A suite checks one delivery per market, including its duplicate rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from workgauge.datasets import (
    CPI,
    MARKET_ID,
    PROVISIONAL,
    STATUSES,
    UNEMPLOYMENT,
    WAGE_GROWTH,
    WAGES,
    Dataset,
)
from workgauge.errors import InvalidInput
from workgauge.functions.columns import any_of, is_true
from workgauge.functions.periods import MONTH, QUARTER
from workgauge.operators.checks import find_failing_rows, missing_periods
from workgauge.operators.frames import union_all

REPORT_COLUMNS = [MARKET_ID, "check_name", "failed_rows"]

# Wage growth is year-over-year, so none is published for the index's first year.
WAGE_BASE_YEAR = 2020

_DUPLICATE_CHECK_NAMES = {MONTH: "duplicate_periods", QUARTER: "duplicate_quarters"}
_GAP_CHECK_NAMES = {MONTH: "missing_months", QUARTER: "missing_quarters"}
_BOUNDARY_CHECK_NAMES = {MONTH: "invalid_month_starts", QUARTER: "invalid_quarter_ends"}


def build_row_checks(
    dataset: Dataset, base_year: int = WAGE_BASE_YEAR
) -> dict[str, Column]:
    """Return a dataset's row-level checks as a mapping from check name to failure condition."""
    checks = {
        "invalid_values": any_of(
            ~measure.range.holds(measure.column) for measure in dataset.measures
        ),
        "unexpected_source_ids": F.col("source_table_id") != dataset.table_id,
    }
    if dataset is not UNEMPLOYMENT:
        checks[_BOUNDARY_CHECK_NAMES[dataset.grain]] = ~dataset.grain.on_boundary(
            dataset.date
        )
    if dataset.has_status:
        status = F.col("status")
        flag_mismatch = F.col("is_provisional") != (status == PROVISIONAL)
        checks["invalid_status"] = ~status.isin(*STATUSES.values()) | flag_mismatch
    if dataset is WAGES:
        checks["unexpected_null_growth"] = F.isnull(WAGE_GROWTH) & (
            F.year("period") != base_year
        )
    if dataset is CPI:
        checks["unexpected_nulls"] = any_of(
            F.isnull(measure.column) for measure in dataset.measures
        )
    return checks


def run_suite(
    delivery: DataFrame, dataset: Dataset, base_year: int = WAGE_BASE_YEAR
) -> DataFrame:
    """Compute `failed_rows` and `passed` for every market and check in a single scan."""
    date_col = dataset.date
    grain = dataset.grain
    checks = build_row_checks(dataset, base_year)
    per_date = delivery.groupBy(MARKET_ID, date_col).agg(
        F.count("*").alias("copies"),
        *[F.count_if(condition).alias(name) for name, condition in checks.items()],
    )
    # A month is present only if a row is dated on its first day. Quarters are counted by distinct date.
    period_count = (
        F.count_if(grain.on_boundary(date_col)) if grain is MONTH else F.count("*")
    )
    per_market = per_date.groupBy(MARKET_ID).agg(
        F.sum(F.col("copies") - 1).alias(_DUPLICATE_CHECK_NAMES[grain]),
        F.greatest(
            grain.span(F.min(date_col), F.max(date_col)) - period_count, F.lit(0)
        ).alias(_GAP_CHECK_NAMES[grain]),
        *[F.sum(name).alias(name) for name in checks],
    )
    report = per_market.unpivot(MARKET_ID, None, "check_name", "failed_rows")
    return report.withColumn("passed", F.col("failed_rows") == 0)


def find_offending_rows(
    delivery: DataFrame, dataset: Dataset, base_year: int = WAGE_BASE_YEAR
) -> DataFrame:
    """Return the distinct rows that fail each `check_name` of `run_suite`, with their row count in `copies`.

    A missing period has no row, so it appears with only its market and date, and zero copies.
    """
    deduplicated = delivery.groupBy(*delivery.columns).agg(F.count("*").alias("copies"))
    checks = {
        **build_row_checks(dataset, base_year),
        _DUPLICATE_CHECK_NAMES[dataset.grain]: F.col("copies") > 1,
    }
    gaps = (
        missing_periods(deduplicated, MONTH)
        if dataset.grain is MONTH
        else _find_missing_quarters(deduplicated)
    )
    gaps = gaps.withColumns(
        {"check_name": F.lit(_GAP_CHECK_NAMES[dataset.grain]), "copies": F.lit(0)}
    )
    return union_all([find_failing_rows(deduplicated, checks, "check_name"), gaps])


def build_combined_report(deliveries: dict[Dataset, DataFrame]) -> DataFrame:
    """Run each dataset's suite and union the results, with check names like `wages.missing_months`."""
    return union_all(
        run_suite(delivery, dataset).select(
            MARKET_ID,
            F.concat(F.lit(f"{dataset.name}."), "check_name").alias("check_name"),
            "failed_rows",
        )
        for dataset, delivery in deliveries.items()
    )


def require_valid_report(report: DataFrame) -> DataFrame:
    """Validate and return an external report. Raises `InvalidInput` so a malformed one cannot count as a pass."""
    if sorted(report.columns) != sorted(REPORT_COLUMNS):
        raise InvalidInput(
            f"a quality report has exactly the columns {REPORT_COLUMNS}, not {report.columns}"
        )
    if not isinstance(report.schema["check_name"].dataType, StringType):
        raise InvalidInput("check_name must be text")
    for name in (MARKET_ID, "failed_rows"):
        if not isinstance(report.schema[name].dataType, IntegralType):
            raise InvalidInput(f"{name} must be an integer")
    per_check = report.groupBy(MARKET_ID, "check_name").agg(
        F.count("*").alias("rows"),
        F.bool_and(is_true(F.col("failed_rows") >= 0)).alias("counted"),
    )
    error_rules = {
        "no checks": F.count("*") == 0,
        "a check without a market": F.bool_or(F.isnull(MARKET_ID)),
        "an empty check name": F.bool_or(~is_true(F.col("check_name") != "")),
        "a repeated check name": F.bool_or(F.col("rows") > 1),
        "a negative or missing count": F.bool_or(~F.col("counted")),
    }
    errors = [
        error
        for error, failed in zip(
            error_rules, per_check.agg(*error_rules.values()).first()
        )
        if failed
    ]
    if errors:
        raise InvalidInput(f"the quality report has {' and '.join(errors)}")
    return report.select(*REPORT_COLUMNS)


def evaluate_quality_gate(report: DataFrame) -> DataFrame:
    """Aggregate the report to one result per market. A market passes only if all of its checks pass."""
    has_failures = F.col("failed_rows") > 0
    failed_names = F.sort_array(
        F.collect_list(F.when(has_failures, F.col("check_name")))
    )
    return report.groupBy(MARKET_ID).agg(
        F.count("*").alias("checks_run"),
        F.count_if(has_failures).alias("checks_failed"),
        F.sum("failed_rows").alias("failed_rows"),
        F.array_join(failed_names, ",").alias("failed_checks"),
        (F.count_if(has_failures) == 0).alias("passed"),
    )


def summarise_checks(report: DataFrame) -> DataFrame:
    """Aggregate the report to one result per check, across all markets."""
    return report.groupBy("check_name").agg(
        F.sum("failed_rows").alias("failed_rows"),
        F.count_if(F.col("failed_rows") > 0).alias("failing_markets"),
        (F.sum("failed_rows") == 0).alias("passed"),
    )


def _find_missing_quarters(df: DataFrame) -> DataFrame:
    """Return the quarters that have no rows.

    In `run_suite`, each extra date within a quarter offsets one gap, so that many of the latest gaps are omitted.
    """
    date_col = QUARTER.date_column
    quarters = df.groupBy(
        MARKET_ID, QUARTER.date_of(QUARTER.ordinal(date_col)).alias("quarter")
    ).agg((F.count_distinct(date_col) - 1).alias("extra"))
    extra_date_counts = quarters.groupBy(MARKET_ID).agg(F.sum("extra").alias("extra"))
    gaps = missing_periods(
        quarters.withColumnRenamed("quarter", date_col), QUARTER
    ).join(extra_date_counts, MARKET_ID)
    recency_rank = F.row_number().over(
        Window.partitionBy(MARKET_ID).orderBy(F.desc(date_col))
    )
    return (
        gaps.withColumn("from_last", recency_rank)
        .filter(F.col("from_last") > F.col("extra"))
        .select(MARKET_ID, date_col)
    )
