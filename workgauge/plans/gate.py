"""Publish data quality reports and abort a run when checks fail."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workgauge.datasets import MARKET_ID, Dataset
from workgauge.errors import ChecksFailed
from workgauge.operators import quality
from workgauge.sources.scratch import materialize
from workgauge.sources.warehouse import Warehouse

QUALITY_REPORT = "quality_report"
VERDICTS = "quality_verdicts"

_MAX_NAMES_IN_MESSAGE = 100


def check_quality(
    deliveries: dict[Dataset, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Run each dataset's quality checks on one delivery per market, and return one result per check.

    Publishes the full report, the quality gate result per market and each dataset's offending rows.
    """
    offending_rows = {
        f"{dataset.name}_offending_rows": quality.find_offending_rows(df, dataset)
        for dataset, df in deliveries.items()
    }
    return _publish(
        quality.build_combined_report(deliveries), offending_rows, warehouse
    )


def check_custom_report(report: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Like `check_quality`, for a user-supplied report. One without a market column covers entire tables, as market 0."""
    if MARKET_ID not in report.columns:
        report = report.withColumn(MARKET_ID, F.lit(0).cast("long"))
    return _publish(quality.require_valid_report(materialize(report)), {}, warehouse)


def require_passed(
    results: DataFrame, name_column: Column | str = "check_name"
) -> None:
    """Raise `ChecksFailed`, listing the failed checks, if `passed` is false for any row of `results`."""
    failed_checks = (
        results.filter(~F.col("passed"))
        .select(name_column)
        .toDF("name")
        .distinct()
        .orderBy("name")
    )
    names = [row.name for row in failed_checks.take(_MAX_NAMES_IN_MESSAGE)]
    if names:
        omitted_count = failed_checks.count() - len(names)
        raise ChecksFailed(
            f"failed checks: {', '.join(names)}"
            + (f" and {omitted_count} more" if omitted_count else "")
        )


def _publish(
    report: DataFrame, detail_tables: dict[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    draft = warehouse.draft()
    report = draft.write(QUALITY_REPORT, report)
    draft.write_all({VERDICTS: quality.evaluate_quality_gate(report), **detail_tables})
    draft.publish()
    return quality.summarise_checks(report)
