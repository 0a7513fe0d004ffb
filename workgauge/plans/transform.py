"""Transform raw snapshots into staging CSV and report rejected snapshots and records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workgauge.datasets import Dataset
from workgauge.errors import InvalidInput
from workgauge.operators import validation
from workgauge.session import run_concurrently
from workgauge.sources.scratch import materialize_with_metrics
from workgauge.sources.warehouse import Warehouse

QUARANTINE = "quarantined_records"


@dataclass(frozen=True)
class TransformResult:
    """Staging rows from accepted snapshots, and rejected snapshots with their first failing rule."""

    rows: DataFrame
    rejected: DataFrame
    row_count: int
    rejected_count: int


def get_csv_table_name(dataset: Dataset) -> str:
    """Return the table name used to publish a dataset's staging CSV."""
    return f"{dataset.name}_staging_csv"


def transform_snapshots(
    snapshots: DataFrame,
    dataset: Dataset,
    warehouse: Warehouse,
    start_period: str | None = None,
) -> TransformResult:
    """Validate a dataset's snapshots, then publish the accepted rows as CSV and the rejections as a table.

    If no snapshot is accepted, no CSV is published and any previously published CSV is retained.
    """
    start_key = dataset.grain.require_key(
        dataset.start_period if start_period is None else start_period
    )
    validation_results, counts = materialize_with_metrics(
        validation.validate_snapshots(snapshots, {dataset: start_key}),
        row_count=F.count_if(F.isnull("rule")),
        rejected_count=F.count("rule"),
    )
    result = TransformResult(
        validation.get_accepted_rows(validation_results, dataset),
        validation.get_rejections(validation_results),
        **counts,
    )

    draft = warehouse.draft()
    write_tasks = {
        "rejected": lambda: draft.write(
            f"{dataset.name}_rejected_snapshots", result.rejected
        )
    }
    if result.row_count:
        sorted_rows = result.rows.sortWithinPartitions("snapshot_id", dataset.date)
        write_tasks["rows"] = lambda: draft.write(
            get_csv_table_name(dataset), sorted_rows, "csv"
        )
    run_concurrently(warehouse.spark, write_tasks)
    draft.publish()
    return result


def quarantine_records(
    snapshots: DataFrame, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Publish each invalid record with its first failing rule. If `strict`, then raise for the first violation."""
    draft = warehouse.draft()
    violations = draft.write(
        QUARANTINE,
        validation.record_violations(snapshots, validation.get_default_start_periods()),
    )
    draft.publish()
    if strict and (
        first_row := violations.orderBy("snapshot_id", "record_number").first()
    ):
        raise InvalidInput(
            f"record {first_row.record_number} of snapshot {first_row.snapshot_id}: {first_row.violation}"
        )
    return violations
