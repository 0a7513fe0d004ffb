"""Parse and validate staging CSV files for loading into staging tables.

Parquet has no keys or constraints, so each table's types, required columns, ranges and unique keys are enforced
here, per file, before anything is published. The operators work on data lines: rows with `file_id`,
`market_id`, `dataset`, `landed_at` and `line` columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workgauge.datasets import MARKET_ID, STATUSES, Dataset
from workgauge.functions.columns import (
    all_of,
    any_of,
    first_matching_rule,
    is_true,
    evaluate_once,
)
from workgauge.functions.csv_values import split_fields, split_lines, cast_field
from workgauge.operators.frames import get_latest_per_key, union_all

FILE = ["file_id", MARKET_ID, "dataset", "landed_at"]
VIOLATION_COLUMNS = [
    "malformed_lines",
    "null_lines",
    "check_lines",
    "duplicate_dates",
    "duplicate_source_periods",
]


def data_lines(files: DataFrame) -> DataFrame:
    """Explode each file into its non-empty lines after the header. A file with none yields one row with a null line."""
    lines = F.filter(
        split_lines("csv_text"), lambda line, index: (index > 0) & (line != "")
    )
    return files.select(*FILE, F.explode_outer(lines).alias("line"))


def parse_lines(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse a dataset's lines into typed staging columns.

    `well_formed` is true if the field count matches the schema and every non-empty field casts to its type.
    It is null in the placeholder row of a file with no data lines.
    """
    fields = {
        name: F.get("fields", index) for index, name in enumerate(dataset.columns)
    }
    parsed_lines = (
        lines.filter(F.col("dataset") == dataset.name)
        .withColumn("fields", evaluate_once(split_fields(F.col("line"))))
        .withColumns(
            {
                name: cast_field(fields[name], sql_type)
                for name, sql_type in dataset.columns.items()
            }
        )
    )
    field_count_matches = F.array_size("fields") == len(fields)
    types_match = all_of(
        F.isnotnull(name) | (field == "") for name, field in fields.items()
    )
    well_formed = F.when(
        F.isnotnull("line"), is_true(field_count_matches & types_match)
    )
    return parsed_lines.select(
        *FILE, well_formed.alias("well_formed"), *dataset.columns
    )


def lacks_required_value(dataset: Dataset) -> Column:
    """Check whether a staging row has a null in a required column."""
    nullable_cols = [
        measure.column for measure in dataset.measures if not measure.required
    ]
    return any_of(
        F.isnull(name) for name in dataset.columns if name not in nullable_cols
    )


def violates_check_constraint(dataset: Dataset) -> Column:
    """Check whether a staging row has an out-of-range measure or an unknown status. Nulls are not violations."""
    violations = [~measure.range.holds(measure.column) for measure in dataset.measures]
    if dataset.has_status:
        violations.append(~F.col("status").isin(*STATUSES.values()))
    return any_of(violations)


def build_contract_report(parsed_by_dataset: dict[Dataset, DataFrame]) -> DataFrame:
    """Count violations per file and rule in `parse_lines` output, with a `reason` for files that are not `loadable`."""
    well_formed = F.col("well_formed")
    lines = union_all(
        df.select(
            *FILE,
            "well_formed",
            (well_formed & lacks_required_value(dataset)).alias("has_null"),
            (well_formed & violates_check_constraint(dataset)).alias("fails_check"),
            F.when(well_formed, F.col(dataset.date)).alias("date"),
            F.when(well_formed, F.col("source_period")).alias("source_period"),
        )
        for dataset, df in parsed_by_dataset.items()
    )
    # Two distinct counts would triple the rows and shuffle them all. collect_set is safe: each set covers one file.
    counts = lines.groupBy(*FILE).agg(
        F.count("well_formed").alias("data_lines"),
        F.count_if(~well_formed).alias("malformed_lines"),
        F.count_if("has_null").alias("null_lines"),
        F.count_if("fails_check").alias("check_lines"),
        (F.count("date") - F.size(F.collect_set("date"))).alias("duplicate_dates"),
        (F.count("source_period") - F.size(F.collect_set("source_period"))).alias(
            "duplicate_source_periods"
        ),
        F.min("date").alias("first_period"),
        F.max("date").alias("last_period"),
    )
    rejection_rules = {
        "no_data_lines": F.col("data_lines") == 0,
        **{name: F.col(name) > 0 for name in VIOLATION_COLUMNS},
    }
    return counts.withColumn("reason", first_matching_rule(rejection_rules)).withColumn(
        "loadable", F.isnull("reason")
    )


def rejected_files(report: DataFrame) -> DataFrame:
    """Return the files rejected by `build_contract_report`, with the first failure `reason` and all counts."""
    return report.filter(~F.col("loadable")).select(
        *FILE, "reason", "data_lines", *VIOLATION_COLUMNS
    )


def select_files_to_load(
    report: DataFrame, loaded_files: DataFrame | None = None
) -> DataFrame:
    """Select the latest loadable file per market, with its row count and date range.

    A file is skipped if it is older than its market's file in `loaded_files`.
    """
    order_cols = ["landed_at", "file_id"]
    latest_files = get_latest_per_key(
        report.filter("loadable"), [MARKET_ID], *order_cols
    )
    if loaded_files is not None:
        last_loaded = loaded_files.select(
            MARKET_ID, F.struct(*order_cols).alias("loaded")
        )
        latest_files = latest_files.join(last_loaded, MARKET_ID, "left").filter(
            ~is_true(F.col("loaded") > F.struct(*order_cols))
        )
    return latest_files.select(
        MARKET_ID,
        *order_cols,
        F.col("data_lines").alias("row_count"),
        "first_period",
        "last_period",
    )


def get_staging_rows(
    parsed_lines: DataFrame, selected_files: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return the staging rows of `selected_files`, each with its source file id."""
    return parsed_lines.join(selected_files, "file_id", "left_semi").select(
        MARKET_ID, *dataset.columns, "file_id"
    )
