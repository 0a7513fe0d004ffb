"""Update published tables incrementally, processing only what changed."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workgauge.datasets import CPI, MARKET_ID, RETRIEVED_AT, WAGES, Dataset
from workgauge.operators.deliveries import (
    select_deliveries,
    deduplicate_latest_delivery,
    get_latest_retrieval_times,
    get_current_rows,
)
from workgauge.operators.frames import union_with_label, union_all
from workgauge.operators.marts import fct_wages_prices
from workgauge.session import run_concurrently
from workgauge.sources.scratch import materialize, materialize_with_metrics
from workgauge.sources.sizes import broadcast_if_small, estimate_partitions
from workgauge.sources.warehouse import REMOVED, Draft, Warehouse

WAGE_PRICE_MART = "wage_price_mart"
WAGE_PRICE_INPUTS = "wage_price_mart_inputs"
WAGE_PRICE_FILES = "wage_price_mart_files"


def refresh_wage_price_mart(
    wages: DataFrame, cpi: DataFrame, warehouse: Warehouse, track_files: bool = False
) -> DataFrame:
    """Incrementally refresh the published wage and price mart from the deliveries, and return it.

    The first run is a full build. Each market's row count and latest retrieval time per input table are stored
    alongside the mart. Later runs rebuild only markets where these differ, which also detects late-arriving
    rows of a delivery, and mark their rows as `refreshed`. Nothing is published if nothing changed.

    If both inputs are unfiltered Parquet tables with immutable files, `track_files` keeps the cost proportional to
    the change: only files added since the last run are scanned for changed markets.
    """
    draft = warehouse.draft()
    deliveries = {WAGES.name: wages, CPI.name: cpi}
    input_summary = materialize(
        _summarise_inputs_incrementally(draft, deliveries)
        if track_files
        else _summarise_inputs(deliveries)
    )
    if WAGE_PRICE_MART not in draft.base:
        draft.write_all(
            {
                WAGE_PRICE_MART: _build_mart(
                    wages, cpi, input_summary, refreshed=False
                ),
                WAGE_PRICE_INPUTS: input_summary,
            }
        )
        return draft.publish()[WAGE_PRICE_MART]

    summary_counts = (
        input_summary.unionByName(draft.base[WAGE_PRICE_INPUTS])
        .groupBy(*input_summary.columns)
        .count()
    )
    changed_markets, metrics = materialize_with_metrics(
        summary_counts.filter(F.col("count") == 1).select(MARKET_ID).distinct(),
        markets=F.count("*"),
    )
    if metrics["markets"]:
        rebuilt = _build_mart(
            wages,
            cpi,
            input_summary.join(changed_markets, MARKET_ID, "left_semi"),
            refreshed=True,
        )
        # A tombstone for every changed market also clears those whose new deliveries have no month in common.
        changes = union_all(
            [
                rebuilt.withColumn(REMOVED, F.lit(False)),
                changed_markets.withColumn(REMOVED, F.lit(True)),
            ]
        )
        run_concurrently(
            warehouse.spark,
            {
                WAGE_PRICE_MART: lambda: draft.merge(
                    WAGE_PRICE_MART, changes, [MARKET_ID]
                ),
                WAGE_PRICE_INPUTS: lambda: draft.write(
                    WAGE_PRICE_INPUTS, input_summary
                ),
            },
        )
    return draft.publish()[WAGE_PRICE_MART]


def get_merged_table_name(dataset: Dataset) -> str:
    """Return the table name under which a dataset's merged revisions are published."""
    return f"{dataset.name}_merged"


def merge_revisions(
    batch: DataFrame, dataset: Dataset, warehouse: Warehouse
) -> DataFrame:
    """Upsert deliveries into the table of current values, and return that table.

    Conflicts are resolved by retrieval time, not arrival order, so batches may be late, replayed or out of order.
    """
    return _merge_markets(
        batch,
        lambda df: get_current_rows(df, dataset.date),
        get_merged_table_name(dataset),
        warehouse,
    )


def replace_histories(
    batch: DataFrame, dataset: Dataset, warehouse: Warehouse
) -> DataFrame:
    """Replace each market's history in a staging table with its latest delivery, and return the table.

    Stored rows are deduplicated together with the batch, so parts of one delivery are combined and older ones ignored.
    """
    return _merge_markets(
        batch,
        lambda df: deduplicate_latest_delivery(df, dataset.date),
        dataset.table,
        warehouse,
    )


def _merge_markets(
    batch: DataFrame,
    resolve: Callable[[DataFrame], DataFrame],
    name: str,
    warehouse: Warehouse,
) -> DataFrame:
    """Replace each market in the batch with the result of applying `resolve` to its existing and new rows."""
    draft = warehouse.draft()
    if name in draft.base:
        markets, metrics = materialize_with_metrics(
            batch.select(MARKET_ID).distinct(), markets=F.count("*")
        )
        batch = union_all(
            [
                batch,
                draft.base[name].join(
                    broadcast_if_small(markets, metrics["markets"]),
                    MARKET_ID,
                    "left_semi",
                ),
            ]
        )
    draft.merge(name, resolve(batch), [MARKET_ID])
    return draft.publish()[name]


def _summarise_inputs(deliveries: dict[str, DataFrame]) -> DataFrame:
    return union_with_label(
        {name: get_latest_retrieval_times(df) for name, df in deliveries.items()},
        "dataset",
    )


def _summarise_inputs_incrementally(
    draft: Draft, deliveries: dict[str, DataFrame]
) -> DataFrame:
    """Update the previous run's input summary from newly added files. Fall back to a full scan if any file was removed."""
    files_by_dataset = {name: set(df.inputFiles()) for name, df in deliveries.items()}
    current_files = set().union(*files_by_dataset.values())
    processed_files = (
        set(draft.base[WAGE_PRICE_FILES].toArrow()["path"].to_pylist())
        if WAGE_PRICE_FILES in draft.base
        else None
    )
    if processed_files != current_files:
        file_listing = pa.table({"path": pa.array(sorted(current_files), pa.string())})
        draft.write(WAGE_PRICE_FILES, draft.spark.createDataFrame(file_listing))
    if processed_files is None or not processed_files <= current_files:
        return _summarise_inputs(deliveries)
    new_deliveries = {
        name: draft.spark.read.schema(df.schema).parquet(
            *sorted(files_by_dataset[name] - processed_files)
        )
        for name, df in deliveries.items()
    }
    grouped = (
        draft.base[WAGE_PRICE_INPUTS]
        .unionByName(_summarise_inputs(new_deliveries))
        .groupBy("dataset", MARKET_ID)
    )
    return grouped.agg(
        F.max(RETRIEVED_AT).alias(RETRIEVED_AT),
        F.sum("stored_rows").alias("stored_rows"),
    )


def _build_mart(
    wages: DataFrame, cpi: DataFrame, input_summary: DataFrame, refreshed: bool
) -> DataFrame:
    """Build the mart from the deliveries listed in `input_summary`."""
    selections = [
        select_deliveries(df, input_summary.filter(F.col("dataset") == dataset.name))
        for dataset, df in ((WAGES, wages), (CPI, cpi))
    ]
    partitions = estimate_partitions(
        sum(selection.row_count for selection in selections)
    )
    mart = fct_wages_prices(
        *[selection.thinned() for selection in selections], partitions
    )
    return mart.withColumn("refreshed", F.lit(refreshed))
