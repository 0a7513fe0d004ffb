"""Schemas and readers for the input tables, each stored as a `<name>.parquet` file or directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from workgauge.datasets import DATASETS, MARKET_ID, Dataset
from workgauge.sources import files


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and SQL types."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


SCHEMAS = {
    **{
        dataset.table: to_ddl({MARKET_ID: "bigint", **dataset.columns})
        for dataset in DATASETS
    },
    "filled_jobs_quarterly": (
        "market_id bigint, quarter_end date, source_period string, filled_jobs_thousands double, "
        "source_table_id string, retrieved_at_utc timestamp"
    ),
    "api_pages": (
        "page_id bigint, request_id bigint, market_id bigint, table_id string, resource_name string, "
        "url string, is_first boolean, fetched_at timestamp, body string"
    ),
    "request_links": "request_id bigint, periods_request_id bigint",
    "raw_snapshots": (
        "snapshot_id bigint, market_id bigint, dataset string, resource_name string, table_id string, "
        "retrieved_at_utc timestamp, periods_snapshot_id bigint, row_count bigint, records array<string>"
    ),
    "staging_files": "file_id bigint, market_id bigint, dataset string, landed_at timestamp, csv_text string",
    "markets": (
        "market_id bigint, area_id bigint, sector_code string, title string, "
        "employees_thousands double, successor_id bigint"
    ),
    "areas": "area_id bigint, parent_area_id bigint, area_level string, area_code string, area_name string",
    "report_selections": "selection_id bigint, market_id bigint, selected_years array<int>, direction string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.require_path(spark, f"{data_dir}/{name}.parquet")
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> dict[Dataset, DataFrame]:
    """Read all stored deliveries for each of the four datasets."""
    return {dataset: read_table(spark, data_dir, dataset.table) for dataset in DATASETS}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream that picks up new files as they arrive."""
    files.require_path(spark, f"{data_dir}/{name}.parquet")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches only that file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
