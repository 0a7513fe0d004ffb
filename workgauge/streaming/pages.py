"""Streaming queries over incoming API pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from workgauge.datasets import MARKET_ID
from workgauge.functions.periods import utc_hour
from workgauge.operators.pages import flatten_pages, parse_pages
from workgauge.sources.tables import SCHEMAS
from workgauge.sources.warehouse import Warehouse
from workgauge.streaming import sinks

INGESTED_PAGES = "ingested_pages"
FETCH_MONITOR = "fetch_monitor"

_PAGE_COLUMNS = ["request_id", MARKET_ID, "table_id", "resource_name", "fetched_at"]
_INGESTED_SCHEMA = f"{SCHEMAS['api_pages']}, fault string, entry_number bigint, source_period string, record_text string, kind string"


def ingest_pages(
    pages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append entries from valid pages as raw records and quarantine invalid pages.

    Both outputs are partitions of one file sink, so each page is parsed once and committed exactly once.
    """
    flat_df = flatten_pages(pages).withColumn(
        "kind", F.when(F.isnull("fault"), "record").otherwise("quarantined")
    )
    writer = (
        flat_df.writeStream.format("parquet")
        .partitionBy("kind")
        .option("path", warehouse.path(INGESTED_PAGES))
    )
    return sinks.start(writer, warehouse, INGESTED_PAGES, every)


def read_raw_records(warehouse: Warehouse) -> DataFrame:
    """Read the raw records committed by `ingest_pages`."""
    return _read_ingested(warehouse, "record").select(
        "page_id", "entry_number", *_PAGE_COLUMNS, "source_period", "record_text"
    )


def read_quarantined_pages(warehouse: Warehouse) -> DataFrame:
    """Read the pages quarantined by `ingest_pages`, with the rejection reason in `fault`."""
    return _read_ingested(warehouse, "quarantined").select(
        "page_id", *_PAGE_COLUMNS, "url", "fault", "body"
    )


def aggregate_hourly_fetches(pages: DataFrame) -> DataFrame:
    """Aggregate page counts, volume and unreadable responses by source table and UTC hour (batch or streaming)."""
    return (
        parse_pages(pages)
        .groupBy("table_id", utc_hour("fetched_at").alias("hour_start"))
        .agg(
            F.count("*").alias("page_count"),
            F.count_if("is_first").alias("first_pages"),
            F.count_if(F.isnull("entries")).alias("unreadable_pages"),
            F.sum(F.zeroifnull(F.array_size("entries"))).alias("entry_count"),
            F.sum(F.zeroifnull(F.octet_length("body"))).alias("body_bytes"),
        )
    )


def monitor_fetches(
    pages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert metrics into `fetch_monitor`. No watermark: state is one row per table and hour, and late pages count."""
    return sinks.upsert_stream(
        aggregate_hourly_fetches(pages),
        ["table_id", "hour_start"],
        warehouse,
        FETCH_MONITOR,
        every,
    )


def _read_ingested(warehouse: Warehouse, kind: str) -> DataFrame:
    committed_df = warehouse.spark.read.schema(_INGESTED_SCHEMA).parquet(
        warehouse.path(INGESTED_PAGES)
    )
    return committed_df.filter(F.col("kind") == kind)
