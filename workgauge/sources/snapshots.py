"""Read and serialize raw JSON snapshots, which wrap the `rows` of one download in a provenance envelope."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workgauge.datasets import (
    DATASETS,
    DATA_RESOURCE,
    MARKET_ID,
    METADATA_RESOURCE,
    RETRIEVED_AT,
    Dataset,
)
from workgauge.errors import InvalidInput
from workgauge.functions.columns import first_matching_rule, is_true, lookup
from workgauge.functions.csv_values import cast_field
from workgauge.functions.json_values import (
    as_text,
    to_json_with_array,
    parse_object,
    parse_object_inline,
)
from workgauge.operators.records import READ_FAULT, RECORDS_BEFORE, UNKNOWN_DATASET
from workgauge.sources import files
from workgauge.sources.scratch import materialize
from workgauge.sources.sizes import broadcast_if_small

# Only `table_id`, `retrieved_at_utc` and `rows` are required.
ENVELOPE_SCHEMA = (
    "struct<snapshot_id: bigint, market_id: bigint, dataset: string, table_id: variant, resource: string, "
    "retrieved_at_utc: variant, periods_snapshot_id: bigint, row_count: bigint, records_before: bigint, "
    "rows: array<string>>"
)


def to_json_lines(snapshots: DataFrame) -> DataFrame:
    """Serialize assembled snapshots to a `value` column of JSON text, one line each."""
    envelope = F.struct(
        "snapshot_id",
        "source",
        MARKET_ID,
        "table_id",
        F.col("resource_name").alias("resource"),
        RETRIEVED_AT,
        "row_count",
        "records_before",
    )
    return snapshots.select(
        to_json_with_array(envelope, "rows", "records").alias("value")
    )


def from_json_lines(
    documents: DataFrame,
    dataset: Dataset | None = None,
    market_id: int | None = None,
    links: DataFrame | None = None,
) -> DataFrame:
    """Parse a `value` column of JSON snapshots into a table like `raw_snapshots`, materialized to avoid reparsing.

    `dataset` and `market_id` are defaults for snapshots that specify neither them nor a known table id. No rows are
    dropped: `read_fault` flags an `unreadable` document, an `incomplete` snapshot whose parts do not match its row
    count, or a snapshot of an `unknown_table`, so that validation rejects them.

    Each data snapshot is linked to metadata in this order of precedence: its entry in `links` (`request_id`,
    `periods_request_id`), its own `periods_snapshot_id`, then the same table's metadata retrieved nearest in time.
    """
    parts = materialize(_parse_documents(documents, dataset, market_id))
    envelopes = materialize(_extract_envelopes(parts))
    with_metadata = envelopes.join(
        _find_nearest_metadata(envelopes), ["table_id", RETRIEVED_AT], "left"
    )
    candidate_ids = [
        "periods_snapshot_id",
        F.when(F.col("resource_name") == DATA_RESOURCE, F.col("nearest")),
    ]
    if links is not None:
        with_metadata = with_metadata.join(
            links.withColumnRenamed("request_id", "snapshot_id"), "snapshot_id", "left"
        )
        candidate_ids.insert(0, "periods_request_id")
    resolved = materialize(
        with_metadata.select(
            "snapshot_id",
            F.coalesce(*candidate_ids).alias("periods_snapshot_id"),
            READ_FAULT,
        )
    )
    output_parts = parts.drop(
        "periods_snapshot_id", "readable", "in_parts", "record_count"
    )
    return output_parts.join(
        broadcast_if_small(resolved, resolved.count()), "snapshot_id"
    )


def read_snapshot_files(
    spark: SparkSession,
    paths: list[str],
    dataset: Dataset | None = None,
    market_id: int | None = None,
    period_metadata: str | None = None,
) -> DataFrame:
    """Read snapshots from files or directories: one per `.json` file, and one per line of a `.jsonl` or `.txt` file.

    If `period_metadata` is given, the snapshot in that file overrides the metadata reference of every data snapshot.
    """
    snapshots = from_json_lines(_read_documents(spark, paths), dataset, market_id)
    if period_metadata is None:
        return snapshots
    metadata = from_json_lines(_read_documents(spark, [period_metadata]), dataset)
    metadata_rows = metadata.select("snapshot_id", READ_FAULT).distinct().take(2)
    if len(metadata_rows) != 1 or metadata_rows[0][READ_FAULT]:
        raise InvalidInput(
            f"{period_metadata} must hold exactly one whole snapshot of a known table"
        )
    metadata_id = F.lit(metadata_rows[0].snapshot_id).cast("long")
    data_snapshots = snapshots.filter(F.col("snapshot_id") != metadata_id).withColumn(
        "periods_snapshot_id", metadata_id
    )
    return data_snapshots.unionByName(
        metadata.withColumn("resource_name", F.lit(METADATA_RESOURCE))
    )


def _read_documents(spark: SparkSession, paths: list[str]) -> DataFrame:
    validated_paths = [files.require_path(spark, path) for path in paths]

    def read_matching_files(pattern: str, wholetext: bool) -> DataFrame:
        text_df = spark.read.text(
            validated_paths,
            wholetext=wholetext,
            recursiveFileLookup=True,
            pathGlobFilter=pattern,
        )
        return text_df.select("value", "_metadata.file_path")

    return read_matching_files("*.json", wholetext=True).union(
        read_matching_files("*.{jsonl,txt}", wholetext=False).filter(
            F.trim("value") != ""
        )
    )


def _parse_documents(
    documents: DataFrame, dataset: Dataset | None, market_id: int | None
) -> DataFrame:
    """Parse each document into one row. `rows` is never held as a single variant, which Spark limits to 128 MiB."""
    document = F.col("document")
    table_id = as_text(F.col("document.table_id"))
    inferred_dataset = lookup({ds.table_id: ds.name for ds in DATASETS}, table_id)
    # Parsing rows as text strips the quotes from JSON strings, so arrays with non-objects are reparsed as variants.
    has_only_objects = parse_object_inline(
        "value", "struct<rows: array<struct<_: string>>>"
    ).isNotNull()
    mixed_type_records = F.zip_with(
        parse_object_inline("value", "struct<rows: array<variant>>")["rows"],
        document["rows"],
        lambda row, text: F.when(row.try_cast("struct<>").isNotNull(), text).otherwise(
            F.to_json(row)
        ),
    )
    json_records = F.when(has_only_objects, document["rows"]).otherwise(
        mixed_type_records
    )
    return documents.withColumn(
        "document", parse_object("value", ENVELOPE_SCHEMA)
    ).select(
        F.coalesce(document["snapshot_id"], F.xxhash64(*documents.columns)).alias(
            "snapshot_id"
        ),
        F.coalesce(document[MARKET_ID], F.lit(market_id).cast("long")).alias(MARKET_ID),
        F.coalesce(
            document["dataset"],
            inferred_dataset,
            F.lit(dataset.name if dataset else UNKNOWN_DATASET),
        ).alias("dataset"),
        F.coalesce(document["resource"], F.lit(DATA_RESOURCE)).alias("resource_name"),
        table_id.alias("table_id"),
        cast_field(as_text(document[RETRIEVED_AT]), "timestamp").alias(RETRIEVED_AT),
        "document.periods_snapshot_id",
        "document.row_count",
        F.zeroifnull(document[RECORDS_BEFORE]).alias(RECORDS_BEFORE),
        F.transform(json_records, lambda text: F.coalesce(text, F.lit("null"))).alias(
            "records"
        ),
        document.isNotNull().alias("readable"),
        document[RECORDS_BEFORE].isNotNull().alias("in_parts"),
        F.zeroifnull(F.array_size(document["rows"])).alias("record_count"),
    )


def _extract_envelopes(parts: DataFrame) -> DataFrame:
    """Aggregate parts into one row per snapshot, omitting the records and adding `read_fault`."""
    record_count = F.col("record_count")
    declared_count = F.max("row_count")
    offset = F.when(record_count > 0, F.col(RECORDS_BEFORE))
    counts_match = (F.sum(record_count) == declared_count) & (
        F.max(F.col(RECORDS_BEFORE) + record_count) == declared_count
    )
    fault_rules = {
        "unreadable": ~F.bool_and("readable"),
        "incomplete": F.bool_or("in_parts")
        & ~is_true(counts_match & (F.count_distinct(offset) == F.count(offset))),
        "unknown_table": F.bool_or(F.col("dataset") == UNKNOWN_DATASET),
    }
    envelope_aggs = [
        F.max(name).alias(name)
        for name in ("resource_name", "table_id", RETRIEVED_AT, "periods_snapshot_id")
    ]
    return parts.groupBy("snapshot_id").agg(
        *envelope_aggs,
        F.sum(record_count).alias("record_count"),
        first_matching_rule(fault_rules).alias(READ_FAULT),
    )


def _find_nearest_metadata(envelopes: DataFrame) -> DataFrame:
    """Find the `nearest` complete, non-empty metadata snapshot per table and retrieval time; ties use the earlier one.

    Timestamps are sorted within one-minute buckets, so only one row per minute is sorted across the full time range.
    """
    is_valid_metadata = (
        (F.col("resource_name") == METADATA_RESOURCE)
        & F.isnull(READ_FAULT)
        & (F.col("record_count") > 0)
    )
    retrieved_micros = F.unix_micros(RETRIEVED_AT)
    timestamps = (
        envelopes.filter(F.isnotnull(RETRIEVED_AT))
        .groupBy(
            "table_id",
            RETRIEVED_AT,
            F.floor(retrieved_micros / 60_000_000).alias("minute"),
        )
        .agg(
            F.max(
                F.when(
                    is_valid_metadata,
                    F.struct(retrieved_micros.alias("at"), "snapshot_id"),
                )
            ).alias("own")
        )
    )
    table_window = Window.partitionBy("table_id")
    minute_window = Window.partitionBy("table_id", "minute")
    earlier_window, later_window = (
        table_window.orderBy(order("minute")).rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc, F.desc)
    )
    neighbors = timestamps.groupBy("table_id", "minute").agg(
        F.max(F.max("own")).over(earlier_window).alias("earlier"),
        F.min(F.min("own")).over(later_window).alias("later"),
    )
    preceding = F.coalesce(
        F.max("own").over(minute_window.orderBy(RETRIEVED_AT)), "earlier"
    )
    following = F.coalesce(
        F.min("own").over(minute_window.orderBy(F.desc(RETRIEVED_AT))), "later"
    )
    nearest = F.when(
        preceding.isNull()
        | (following["at"] - retrieved_micros < retrieved_micros - preceding["at"]),
        following,
    ).otherwise(preceding)
    with_neighbors = timestamps.join(neighbors, ["table_id", "minute"])
    return with_neighbors.select(
        "table_id", RETRIEVED_AT, nearest["snapshot_id"].alias("nearest")
    )
