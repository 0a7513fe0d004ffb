"""Refresh the four staging tables from the landed API pages of a new release."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workgauge.datasets import DATASETS, MARKET_ID, RETRIEVED_AT, Dataset
from workgauge.functions.columns import is_true
from workgauge.operators import validation
from workgauge.operators.frames import get_latest_per_key, union_with_label, union_all
from workgauge.operators.pages import TOTALS, WRITTEN, SeriesSlice
from workgauge.plans import fetch, load
from workgauge.session import run_concurrently
from workgauge.sources.scratch import materialize
from workgauge.sources.staging_csv import write_market_files
from workgauge.sources.warehouse import Warehouse

REJECTED = "refused_downloads"
LOADED = "loaded_downloads"


@dataclass(frozen=True)
class RefreshResult:
    """The staging tables, the size and date range of each loaded download, and the rejected downloads."""

    tables: dict[Dataset, DataFrame]
    loaded: DataFrame
    refused: DataFrame


def refresh_from_downloads(
    pages: DataFrame,
    warehouse: Warehouse,
    links: DataFrame | None = None,
    initial: Mapping[str, DataFrame] | None = None,
    slices: Sequence[SeriesSlice] = TOTALS,
) -> RefreshResult:
    """Archive and validate the downloads, then load each market's latest accepted download via staging CSV.

    A download overwrites its market's rows only if it is newer. Failed or rejected downloads leave existing rows
    unchanged, and repeated or resumed runs are idempotent. Tables that have not been published yet are seeded from
    `initial`. Loaded rows use their request ID as `file_id`. `links` maps downloads to their period metadata.
    """
    outcomes = fetch.fetch_snapshots(pages, warehouse, slices=slices)
    # Validation scans the snapshots several times, so materialize them to parse the archived JSON only once.
    snapshots = materialize(fetch.read_archived_snapshots(warehouse, links))
    validation_results = materialize(
        validation.validate_snapshots(snapshots, validation.get_default_start_periods())
    )
    load_results = run_concurrently(
        warehouse.spark,
        {
            dataset: partial(_load, validation_results, dataset, warehouse, initial)
            for dataset in DATASETS
        },
    )

    failed_requests = outcomes.filter(F.col("outcome") != WRITTEN).select(
        "request_id", "outcome"
    )
    rejected_dfs = [
        failed_requests,
        validation.get_rejections(validation_results).select("snapshot_id", "rule"),
    ]
    rejected_dfs += [
        result.rejected.select("file_id", "reason") for result in load_results.values()
    ]
    load_summary = union_with_label(
        {dataset.name: result.markets for dataset, result in load_results.items()},
        "dataset",
    )
    draft = warehouse.draft()
    reports = draft.write_all(
        {
            LOADED: load_summary.withColumnRenamed("file_id", "request_id"),
            REJECTED: union_all(df.toDF("request_id", "reason") for df in rejected_dfs),
        }
    )
    draft.publish()
    return RefreshResult(
        {dataset: result.table for dataset, result in load_results.items()},
        reports[LOADED],
        reports[REJECTED],
    )


def _load(
    validation_results: DataFrame,
    dataset: Dataset,
    warehouse: Warehouse,
    initial: Mapping[str, DataFrame] | None,
) -> load.LoadResult:
    existing_rows = warehouse.current().get(dataset.table)
    if existing_rows is None and initial is not None:
        existing_rows = initial[dataset.table]
    accepted_rows = validation.get_accepted_rows(
        validation_results, dataset
    ).withColumnRenamed("snapshot_id", "file_id")
    latest_files = get_latest_per_key(
        accepted_rows.select(MARKET_ID, RETRIEVED_AT, "file_id"),
        [MARKET_ID],
        RETRIEVED_AT,
        "file_id",
    )
    if existing_rows is not None:
        high_watermarks = existing_rows.groupBy(MARKET_ID).agg(
            F.max(RETRIEVED_AT).alias("stored_at")
        )
        latest_files = latest_files.join(high_watermarks, MARKET_ID, "left").filter(
            ~is_true(F.col("stored_at") >= F.col(RETRIEVED_AT))
        )
    output_dir = warehouse.path(f"{dataset.name}_market_files/{uuid.uuid4().hex}")
    lines = write_market_files(
        accepted_rows.join(latest_files, "file_id", "left_semi"), dataset, output_dir
    )
    return load.load_lines(lines, dataset, warehouse, existing_rows)
