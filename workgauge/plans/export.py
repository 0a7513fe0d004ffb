"""Export CSV extracts for the reporting tool."""

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from workgauge.datasets import MARKET_ID
from workgauge.errors import InvalidInput
from workgauge.plans.catalog import MODELS, STAGING, Catalog
from workgauge.sources.csv_format import read_csv
from workgauge.sources.report_folder import ReportFolder
from workgauge.sources.tables import SCHEMAS
from workgauge.sources.warehouse import Draft, Warehouse

# Maps each extract to its source model.
EXTRACTS = {
    "dim_month": "dim_month",
    "monthly_trends": "dashboard_monthly_trends",
    "quarterly_tightness": "dashboard_quarterly_tightness",
    "headline_kpis": "dashboard_kpis",
}


@dataclass(frozen=True)
class ExportResult:
    """The output folder, row count and column count of an export."""

    folder: str
    row_count: int
    column_count: int


def get_extract_table_name(extract: str) -> str:
    """Return the table name under which an extract is published."""
    return f"extract_{extract}"


def write_extracts(draft: Draft, tables: Mapping[str, DataFrame]) -> None:
    """Write the four extracts to a draft, sorted by market and date."""
    draft.write_all(
        {
            get_extract_table_name(name): _sort_for_export(tables, model)
            for name, model in EXTRACTS.items()
        },
        "csv",
    )


def export_extracts(
    tables: Mapping[str, DataFrame], target: Warehouse | ReportFolder
) -> DataFrame:
    """Publish the four extracts to a warehouse or to fixed paths, and return the metrics observed during the write."""
    observations = {name: Observation() for name in EXTRACTS}
    extracts = {
        name: _sort_for_export(tables, model, observations[name])
        for name, model in EXTRACTS.items()
    }
    _publish(extracts, target)
    metrics = [
        {"extract_name": name, **observation.get}
        for name, observation in observations.items()
    ]
    return target.spark.createDataFrame(pa.Table.from_pylist(metrics))


def export_result(
    df: DataFrame, name: str, target: Warehouse | ReportFolder
) -> ExportResult:
    """Publish any query result as an extract. It may be empty, but must have at least one column."""
    if not df.columns:
        raise InvalidInput("a result without columns cannot be exported")
    observation = Observation()
    _publish({name: df.observe(observation, F.count("*").alias("rows"))}, target)
    return ExportResult(
        get_extract_folder(name, target), observation.get["rows"], len(df.columns)
    )


def get_extract_folder(name: str, target: Warehouse | ReportFolder) -> str:
    """Return the folder containing a published extract's CSV files."""
    return (
        target.path(name)
        if isinstance(target, ReportFolder)
        else target.current().folders(get_extract_table_name(name))[0]
    )


def import_extracts(folder: ReportFolder) -> dict[str, DataFrame]:
    """Read the four extracts as the report does: from their fixed paths, using the models' schemas."""
    spark = folder.spark
    empty_catalog = Catalog(
        {name: spark.createDataFrame([], SCHEMAS[name]).limit(0) for name in STAGING}
    )
    return {
        name: read_csv(spark, folder.path(name), empty_catalog[model].schema)
        for name, model in EXTRACTS.items()
    }


def _publish(
    extracts: Mapping[str, DataFrame], target: Warehouse | ReportFolder
) -> None:
    if isinstance(target, ReportFolder):
        target.replace(extracts)
    else:
        draft = target.draft()
        draft.write_all(
            {get_extract_table_name(name): df for name, df in extracts.items()}, "csv"
        )
        draft.publish()


def _sort_for_export(
    tables: Mapping[str, DataFrame], model: str, observation: Observation | None = None
) -> DataFrame:
    """Sort a model by market and date. Each market stays in one file; its size is bounded by the number of dates."""
    date_column = MODELS[model].date
    sorted_df = (
        tables[model]
        .repartitionByRange(MARKET_ID)
        .sortWithinPartitions(MARKET_ID, date_column)
    )
    if observation is None:
        return sorted_df
    fields = [
        F.nullif(name, F.lit("")) if sql_type == "string" else name
        for name, sql_type in sorted_df.dtypes
    ]
    return (
        sorted_df.withColumn(
            "_first",
            F.row_number().over(Window.partitionBy(MARKET_ID).orderBy(date_column))
            == 1,
        )
        .observe(
            observation,
            F.count("*").alias("row_count"),
            F.lit(len(fields)).alias("column_count"),
            F.count_if("_first").alias("markets"),
            (F.count("*") * len(fields) - sum(map(F.count, fields))).alias(
                "empty_fields"
            ),
        )
        .drop("_first")
    )
