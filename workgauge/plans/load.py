"""Full refresh of a staging table from CSV."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workgauge.datasets import MARKET_ID, Dataset
from workgauge.operators import loading
from workgauge.operators.frames import union_all
from workgauge.session import run_concurrently
from workgauge.sources import sizes
from workgauge.sources.scratch import materialize_with_metrics
from workgauge.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LoadResult:
    """The refreshed table, each loaded market's row count and date range, and the rejected files with reasons."""

    table: DataFrame
    markets: DataFrame
    rejected: DataFrame


def load_lines(
    lines: DataFrame,
    dataset: Dataset,
    warehouse: Warehouse,
    initial: DataFrame | None = None,
) -> LoadResult:
    """Replace each market's staging rows with those of its latest valid file.

    Sources revise historical values, so a file replaces its market's entire history. A market without a valid
    file keeps its previously published rows or, on the first load, those in `initial`. A validation report
    for every file is published with the table. The file loaded for each market is also recorded, so that an
    older file arriving in a later load is ignored.
    """
    draft = warehouse.draft()
    parsed_lines, line_metrics = materialize_with_metrics(
        loading.parse_lines(lines, dataset), lines=F.count("*")
    )
    partitions = sizes.estimate_partitions(line_metrics["lines"])
    parsed_lines = sizes.repartition_if_large(parsed_lines, partitions, "file_id")
    report = draft.write(
        f"{dataset.name}_file_report",
        loading.build_contract_report({dataset: parsed_lines}),
    )
    loaded_files_table = f"{dataset.name}_loaded_files"
    selected_files, file_metrics = materialize_with_metrics(
        loading.select_files_to_load(report, draft.base.get(loaded_files_table)),
        files=F.count("*"),
    )
    # Spark pushes the semi join below the shuffle of the lines, so a large file list must set the partition count.
    file_lookup = sizes.broadcast_if_small(
        sizes.repartition_if_large(selected_files, partitions, "file_id"),
        file_metrics["files"],
    )
    staging_rows = loading.get_staging_rows(parsed_lines, file_lookup, dataset)
    if dataset.table not in draft.base and initial is not None:
        staging_rows = union_all(
            [
                staging_rows,
                initial.join(
                    sizes.broadcast_if_small(selected_files, file_metrics["files"]),
                    MARKET_ID,
                    "left_anti",
                ),
            ]
        )
    changes = {
        dataset.table: staging_rows,
        loaded_files_table: selected_files.select(MARKET_ID, "landed_at", "file_id"),
    }
    run_concurrently(
        warehouse.spark,
        {
            name: partial(draft.merge, name, df, [MARKET_ID])
            for name, df in changes.items()
        },
    )
    return LoadResult(
        draft.publish()[dataset.table],
        selected_files.drop("landed_at"),
        loading.rejected_files(report),
    )


def load_files(
    files: DataFrame,
    dataset: Dataset,
    warehouse: Warehouse,
    initial: DataFrame | None = None,
) -> LoadResult:
    """Split a table of whole files, such as `staging_files`, into lines and load them with `load_lines`."""
    return load_lines(loading.data_lines(files), dataset, warehouse, initial)
