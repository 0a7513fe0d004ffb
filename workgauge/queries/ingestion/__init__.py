"""Ingest API pages into staging tables via raw snapshots and CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workgauge.datasets import (
    CPI,
    DATASETS,
    MARKET_ID,
    RETRIEVED_AT,
    UNEMPLOYMENT,
    VACANCIES,
    WAGES,
    Dataset,
)
from workgauge.operators import inventory, loading, metadata, pages, records, validation
from workgauge.operators.frames import union_with_label
from workgauge.plans import fetch, load, release, transform
from workgauge.plans.catalog import Catalog
from workgauge.sources.tables import read_table
from workgauge.sources.warehouse import Warehouse


def fetch_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive complete downloads as snapshots and return the outcome of each request."""
    return fetch.fetch_snapshots(
        read_table(spark, data_dir, "api_pages"), Warehouse.scratch(spark)
    )


def extract_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four total series from unfiltered API pages."""
    return pages.extract_series(read_table(spark, data_dir, "api_pages"), pages.TOTALS)


def download_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the total series of every complete download, then read the archive back and validate it.

    Return a summary of what each download would add to staging, or the failed rule that requires it to be refetched.
    """
    warehouse = Warehouse.scratch(spark)
    api_pages = read_table(spark, data_dir, "api_pages")
    outcomes = fetch.fetch_snapshots(
        api_pages, warehouse, allow_empty=True, slices=pages.TOTALS
    )
    snapshots = fetch.read_archived_snapshots(
        warehouse, read_table(spark, data_dir, "request_links")
    )
    summary = validation.summarise_snapshots(
        validation.validate_snapshots(snapshots, validation.get_default_start_periods())
    )
    return (
        summary.withColumnRenamed("snapshot_id", "request_id")
        .join(outcomes.select("request_id", "outcome"), "request_id")
        .withColumn(
            "rule",
            F.when(F.col("outcome") == pages.EMPTY, pages.EMPTY).otherwise(
                F.col("rule")
            ),
        )
        .drop("outcome")
    )


def audit_source_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all series in each complete download, including breakdowns, with their exact codes, date range and gaps."""
    return inventory.build_series_inventory(read_table(spark, data_dir, "api_pages"))


def refresh_from_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed downloads into the four staging tables and return their union in a common schema."""
    api_pages, links = (
        read_table(spark, data_dir, name) for name in ("api_pages", "request_links")
    )
    initial_tables = Catalog.of_deliveries(spark, data_dir)
    tables = release.refresh_from_downloads(
        api_pages, Warehouse.scratch(spark), links, initial_tables
    ).tables
    measure_columns = ["first_measure", "second_measure"]

    def to_common_schema(dataset: Dataset) -> DataFrame:
        column_mapping = dict(
            zip([measure.column for measure in dataset.measures], measure_columns)
        )
        return tables[dataset].withColumnsRenamed(
            {dataset.date: "period", "file_id": "request_id", **column_mapping}
        )

    provenance_columns = [
        "status",
        "source_status",
        "is_provisional",
        "source_table_id",
        RETRIEVED_AT,
        "request_id",
    ]
    combined_df = union_with_label(
        {dataset.name: to_common_schema(dataset) for dataset in DATASETS}, "dataset"
    )
    return combined_df.select(
        "dataset",
        MARKET_ID,
        "period",
        "source_period",
        *measure_columns,
        *provenance_columns
    )


def snapshot_envelope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all validation errors in snapshot envelopes and period metadata."""
    return metadata.audit_envelopes(read_table(spark, data_dir, "raw_snapshots"))


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of raw records."""
    return records.profile_fields(read_table(spark, data_dir, "raw_snapshots"))


def decode_period_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the period keys of raw observations into dates and flag invalid keys."""
    return records.extract_period_keys(read_table(spark, data_dir, "raw_snapshots"))


def record_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each invalid raw record with its first failing rule."""
    return transform.quarantine_records(
        read_table(spark, data_dir, "raw_snapshots"), Warehouse.scratch(spark)
    )


def rejected_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots that no transform accepts, each with its first failing rule and record."""
    snapshots = read_table(spark, data_dir, "raw_snapshots")
    return validation.get_rejections(
        validation.validate_snapshots(snapshots, validation.get_default_start_periods())
    )


def transform_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the accepted unemployment snapshots as monthly rows."""
    return _transform(spark, data_dir, UNEMPLOYMENT)


def transform_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the accepted vacancy snapshots as quarter-end rows with their publication status."""
    return _transform(spark, data_dir, VACANCIES)


def transform_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the accepted wage snapshots as monthly rows. Unpublished growth rates remain null."""
    return _transform(spark, data_dir, WAGES)


def transform_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the accepted consumer price snapshots as monthly rows with their publication status."""
    return _transform(spark, data_dir, CPI)


def enforce_table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines in each staging file that violate type, not-null, range or key constraints."""
    lines = loading.data_lines(read_table(spark, data_dir, "staging_files"))
    report = loading.build_contract_report(
        {dataset: loading.parse_lines(lines, dataset) for dataset in DATASETS}
    )
    return report.drop("landed_at", "first_period", "last_period", "reason")


def load_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the unemployment staging table from each market's latest valid file."""
    return _load(spark, data_dir, UNEMPLOYMENT)


def load_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the vacancy staging table from each market's latest valid file."""
    return _load(spark, data_dir, VACANCIES)


def load_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the wage staging table from each market's latest valid file."""
    return _load(spark, data_dir, WAGES)


def load_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the consumer price staging table from each market's latest valid file."""
    return _load(spark, data_dir, CPI)


def _transform(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    snapshots = read_table(spark, data_dir, "raw_snapshots")
    return transform.transform_snapshots(
        snapshots, dataset, Warehouse.scratch(spark)
    ).rows


def _load(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    initial_df = Catalog.of_deliveries(spark, data_dir)[dataset.table]
    staging_files = read_table(spark, data_dir, "staging_files")
    return load.load_files(
        staging_files, dataset, Warehouse.scratch(spark), initial=initial_df
    ).table
