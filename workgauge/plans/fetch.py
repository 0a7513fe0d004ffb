"""Assemble landed pages into raw snapshots and archive them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workgauge.operators.pages import (
    EMPTY,
    WRITTEN,
    SeriesSlice,
    assemble_snapshots,
    download_outcomes,
    follow_pagination,
    narrow_pages,
)
from workgauge.session import run_concurrently
from workgauge.sources.scratch import materialize
from workgauge.sources.snapshots import from_json_lines, to_json_lines
from workgauge.sources.warehouse import Warehouse

SNAPSHOTS = "snapshots"
SNAPSHOT_INDEX = "snapshot_index"
OUTCOMES = "download_outcomes"


def fetch_snapshots(
    pages: DataFrame,
    warehouse: Warehouse,
    allow_empty: bool = False,
    slices: Sequence[SeriesSlice] = (),
) -> DataFrame:
    """Archive one JSON snapshot per complete download, and return the outcome of every request.

    An empty result usually means a wrong filter, so it is archived only with `allow_empty`. The archive
    is append-only: requests that already have a snapshot are skipped, which makes archiving idempotent.
    Pass `slices` to select specific series when entire multi-dimensional tables were downloaded.
    """
    if slices:
        pages = materialize(narrow_pages(pages, slices))
    draft = warehouse.draft()
    reachable_pages = follow_pagination(pages)
    outcomes = draft.write(OUTCOMES, download_outcomes(pages, reachable_pages))
    requests_to_archive = filter_archivable_requests(outcomes, allow_empty)
    if SNAPSHOT_INDEX in draft.base:
        requests_to_archive = requests_to_archive.join(
            draft.base[SNAPSHOT_INDEX], "request_id", "left_anti"
        )
    json_lines = to_json_lines(
        assemble_snapshots(
            pages, reachable_pages.join(requests_to_archive, "request_id", "left_semi")
        )
    )
    run_concurrently(
        warehouse.spark,
        {
            SNAPSHOTS: lambda: draft.append(SNAPSHOTS, json_lines, "text"),
            SNAPSHOT_INDEX: lambda: draft.append(SNAPSHOT_INDEX, requests_to_archive),
        },
    )
    draft.publish()
    return outcomes


def filter_archivable_requests(outcomes: DataFrame, allow_empty: bool) -> DataFrame:
    """Return the successful requests, including those with empty results if `allow_empty` is set."""
    return outcomes.filter(
        F.col("outcome").isin([WRITTEN, EMPTY] if allow_empty else [WRITTEN])
    )


def read_archived_snapshots(
    warehouse: Warehouse, links: DataFrame | None = None
) -> DataFrame:
    """Read the archive in the `raw_snapshots` format. `links` maps downloads to their period metadata."""
    return from_json_lines(warehouse.read(SNAPSHOTS), links=links)
