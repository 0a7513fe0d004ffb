"""End-to-end rebuild of the warehouse, from raw snapshots to report extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workgauge.datasets import DATASETS, MARKET_ID, RETRIEVED_AT
from workgauge.operators import quality, validation
from workgauge.operators.frames import get_latest_per_key
from workgauge.plans.build import write_models
from workgauge.plans.export import EXTRACTS, write_extracts
from workgauge.plans.gate import QUALITY_REPORT
from workgauge.session import run_concurrently
from workgauge.sources.scratch import materialize
from workgauge.sources.warehouse import Draft, Warehouse

VERDICTS = "snapshot_verdicts"
REJECTED = "rejected_snapshots"


def rebuild_warehouse(
    snapshots: DataFrame, warehouse: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Transform, load, check, model and export the snapshots, and return each market's KPIs with `checks_failed`.

    All tables are published in a single release at the end. To resume an interrupted run, rerun it with the same
    snapshots and `run_id`; completed tables are not recomputed. Output directory names include a content hash of
    the snapshots, so reusing the ID with different snapshots starts a new run. Markets that fail quality checks
    remain in the models for analysts to inspect, but are excluded from the extracts.
    """
    draft = warehouse.draft(run_id and f"{run_id}-{_hash_rows(snapshots)}")
    staging = _write_staging(draft, snapshots)
    quality_report = quality.build_combined_report(
        {dataset: staging[dataset.table] for dataset in DATASETS}
    )
    outputs = run_concurrently(
        warehouse.spark,
        {
            "report": lambda: draft.write(QUALITY_REPORT, quality_report),
            "models": lambda: write_models(draft, staging),
        },
    )
    models = outputs["models"]
    gate_results = quality.evaluate_quality_gate(outputs["report"])
    failed_markets = gate_results.filter(~F.col("passed"))
    write_extracts(
        draft,
        {
            name: models[name].join(failed_markets, MARKET_ID, "left_anti")
            for name in EXTRACTS.values()
        },
    )
    draft.publish()
    return models["dashboard_kpis"].join(
        gate_results.select(MARKET_ID, "checks_failed"), MARKET_ID
    )


def _hash_rows(df: DataFrame) -> str:
    """Return an order-independent hash of the DataFrame's rows."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(20,0)")
    return f"{int(df.agg(F.sum(row_hash)).first()[0] or 0) % 2**64:016x}"


def _write_staging(draft: Draft, snapshots: DataFrame) -> dict[str, DataFrame]:
    """Write the staging tables from each market's latest accepted snapshot, plus a table of rejected snapshots."""
    validation_results = draft.write(
        VERDICTS,
        validation.validate_snapshots(
            snapshots, validation.get_default_start_periods()
        ),
    )
    accepted_rows = validation_results.filter(F.isnull("rule") & F.isnotnull(MARKET_ID))
    candidates = accepted_rows.select(
        "dataset", MARKET_ID, RETRIEVED_AT, "snapshot_id"
    ).distinct()
    # Materialize the snapshot IDs so Spark has size statistics and only uses a shuffle join if they are too large to broadcast.
    latest_snapshots = materialize(
        get_latest_per_key(
            candidates, ["dataset", MARKET_ID], RETRIEVED_AT, "snapshot_id"
        ).drop(MARKET_ID, RETRIEVED_AT)
    )
    tables = {REJECTED: validation.get_rejections(validation_results)}
    for dataset in DATASETS:
        dataset_snapshots = latest_snapshots.filter(F.col("dataset") == dataset.name)
        dataset_rows = validation.get_accepted_rows(validation_results, dataset)
        tables[dataset.table] = dataset_rows.join(
            dataset_snapshots, "snapshot_id", "left_semi"
        ).drop("snapshot_id")
    return draft.write_all(tables)
