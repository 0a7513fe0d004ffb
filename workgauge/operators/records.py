"""Extract and profile the records in raw snapshots, without validating them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workgauge.datasets import DATASETS, DATA_RESOURCE, PERIOD_FIELD
from workgauge.functions.columns import any_of, first_matching_rule
from workgauge.functions.json_values import (
    as_text,
    parse_field_types,
    parse_object,
    untyped_schema,
)
from workgauge.functions.periods import MONTH, QUARTER

# Optional snapshot column: the offset of a row's first record within its snapshot.
# A very large snapshot spans several rows with the same envelope.
RECORDS_BEFORE = "records_before"
# Optional snapshot column: the reason the snapshot could not be fully read from its files, or null.
READ_FAULT = "read_fault"
# Fallback dataset name for a snapshot that specifies neither a dataset nor a known table.
UNKNOWN_DATASET = "unknown"


def explode_records(snapshots: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per record, with its snapshot's envelope, 1-based `record_number` and `record_text`.

    With `keep_empty`, a snapshot without records yields one row with a null `record_number`.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    offset = F.col(RECORDS_BEFORE) if RECORDS_BEFORE in snapshots.columns else F.lit(0)
    return (
        snapshots.select("*", explode("records").alias("index", "record_text"))
        .withColumn("record_number", (offset + F.col("index") + 1).cast("long"))
        .drop("records", RECORDS_BEFORE, "index")
    )


def extract_envelopes(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot, with a `record_count` in place of its records."""
    with_counts = snapshots.withColumn(
        "record_count", F.coalesce(F.array_size("records"), F.lit(0))
    ).drop("records")
    if RECORDS_BEFORE not in snapshots.columns:
        return with_counts
    envelope_cols = [
        name
        for name in with_counts.columns
        if name not in (RECORDS_BEFORE, "record_count")
    ]
    return with_counts.groupBy(*envelope_cols).agg(
        F.sum("record_count").alias("record_count")
    )


def profile_fields(snapshots: DataFrame) -> DataFrame:
    """Count occurrences of each top-level field by JSON type, to detect schema drift in the source."""
    schema_cols = F.col("fields.name").alias("names"), F.col("fields.type").alias(
        "types"
    )
    # Nearly all records in a snapshot share one schema, so aggregate by schema before exploding the fields.
    schema_counts = (
        explode_records(snapshots)
        .withColumn("fields", parse_field_types("record_text"))
        .groupBy("snapshot_id", "dataset", "resource_name", *schema_cols)
        .count()
    )
    fields = schema_counts.select(
        "*", F.posexplode("names").alias("index", "field_name")
    )
    # If a record has duplicate field names, keep the last occurrence.
    is_last = F.array_position(F.reverse("names"), F.col("field_name")) == F.size(
        "names"
    ) - F.col("index")
    typed_fields = fields.filter(is_last).withColumn(
        "json_type", F.get("types", "index")
    )
    return _count_occurrences(
        typed_fields,
        ["dataset", "resource_name", "field_name", "json_type"],
        F.sum("count"),
    )


def extract_period_keys(snapshots: DataFrame) -> DataFrame:
    """Return each period key in the data records, with its grain, date and whether it is in scope for its dataset."""
    data_snapshots = snapshots.filter(F.col("resource_name") == DATA_RESOURCE)
    records = (
        explode_records(data_snapshots)
        .withColumn(
            "record", parse_object("record_text", untyped_schema([PERIOD_FIELD]))
        )
        .withColumn("source_period", as_text(F.col("record")[PERIOD_FIELD]))
    )
    # Period keys have low cardinality, so aggregate first and decode each distinct key once.
    key_counts = _count_occurrences(
        records, ["dataset", "source_period"], F.count("*")
    ).filter(F.isnotnull("source_period"))
    key = F.col("source_period")
    dates = {grain.name: grain.decode(key) for grain in (MONTH, QUARTER)}
    grain = first_matching_rule(
        {
            **{name: date.isNotNull() for name, date in dates.items()},
            "invalid": F.lit(True),
        }
    )
    in_scope = any_of(
        (F.col("dataset") == dataset.name)
        & (F.col("grain") == dataset.grain.name)
        & (key >= dataset.start_period)
        for dataset in DATASETS
    )
    return key_counts.withColumn("grain", grain).select(
        "dataset",
        "source_period",
        "grain",
        F.coalesce(*dates.values()).alias("period"),
        in_scope.alias("in_scope"),
        "record_count",
        "snapshot_count",
    )


def _count_occurrences(
    records: DataFrame, keys: list[str], count_expr: Column
) -> DataFrame:
    per_snapshot = records.groupBy(*keys, "snapshot_id").agg(count_expr.alias("count"))
    return per_snapshot.groupBy(*keys).agg(
        F.sum("count").alias("record_count"),
        F.count("*").alias("snapshot_count"),
        F.min("snapshot_id").alias("first_snapshot_id"),
    )
