"""Operators for snapshot envelopes and the period metadata that marks which observations are final.

A large share of data snapshots may reference the same metadata snapshot, so joins to it are salted to handle skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workgauge.datasets import (
    DATASETS,
    DATA_RESOURCE,
    METADATA_RESOURCE,
    RETRIEVED_AT,
    STATUSES,
    Dataset,
)
from workgauge.functions.columns import (
    all_matching_rules,
    first_matching_rule,
    is_true,
    lookup,
)
from workgauge.functions.json_values import as_text, parse_object, untyped_schema
from workgauge.functions.periods import MONTH, QUARTER
from workgauge.operators.frames import union_all
from workgauge.operators.records import extract_envelopes, explode_records
from workgauge.operators.skew import find_hot_keys, salted_join
from workgauge.sources.scratch import materialize
from workgauge.sources.sizes import repartition_by_keys

METADATA_ID = "periods_snapshot_id"
RECORD_FAULTS = ("bad_metadata_record", "duplicate_key", "unknown_status")
SNAPSHOTS_PER_SALT_BUCKET = 100_000


def needs_metadata(datasets: Sequence[Dataset] = DATASETS) -> Column:
    """Check whether a snapshot holds data for a dataset that has a publication status."""
    dataset_names = [dataset.name for dataset in datasets if dataset.has_status]
    return (F.col("resource_name") == DATA_RESOURCE) & F.col("dataset").isin(
        dataset_names
    )


def select_metadata_snapshots(
    snapshots: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    """Select the datasets' metadata snapshots, plus any others that their data snapshots reference as metadata.

    The extra snapshots are looked up by id first, so no further records are read in the common case of none.
    """
    dataset_names = [dataset.name for dataset in datasets]
    is_dataset_metadata = (F.col("resource_name") == METADATA_RESOURCE) & F.col(
        "dataset"
    ).isin(dataset_names)
    referenced_ids = (
        snapshots.filter(needs_metadata(datasets))
        .select(F.col(METADATA_ID).alias("snapshot_id"))
        .distinct()
    )
    extra_ids = (
        snapshots.filter(~is_dataset_metadata)
        .select("snapshot_id")
        .join(referenced_ids, "snapshot_id", "left_semi")
    )
    if extra_ids.isEmpty():
        return snapshots.filter(is_dataset_metadata)
    return snapshots.filter(is_dataset_metadata).unionByName(
        snapshots.join(materialize(extra_ids), "snapshot_id", "left_semi")
    )


def extract_period_statuses(metadata: DataFrame) -> DataFrame:
    """Extract the first record's `source_status` and the `RECORD_FAULTS` flags per metadata snapshot and period key.

    Records without a key and snapshots without records are grouped under a null key.
    """
    period_key = as_text(F.col("record.Key"))
    status = F.col("source_status")
    well_formed = is_true((F.col("source_period") != "") & (status != ""))
    return (
        explode_records(metadata, keep_empty=True)
        .withColumn(
            "record", parse_object("record_text", untyped_schema(["Key", "Status"]))
        )
        .withColumns(
            {
                "source_period": period_key,
                "source_status": as_text(F.col("record.Status")),
            }
        )
        .groupBy(*_aliased_metadata_columns(), "source_period")
        .agg(
            F.min_by(status, "record_number").alias("source_status"),
            F.bool_or(F.isnotnull("record_number") & ~well_formed).alias(
                "bad_metadata_record"
            ),
            (F.count_if(well_formed) > 1).alias("duplicate_key"),
            F.bool_or(well_formed & ~status.isin(*STATUSES)).alias("unknown_status"),
        )
    )


def find_metadata_faults(statuses: DataFrame) -> DataFrame:
    """Aggregate `extract_period_statuses` output into each snapshot's `metadata_table_id` and `RECORD_FAULTS` flags."""
    by_snapshot = statuses.groupBy(METADATA_ID, "metadata_found", "metadata_table_id")
    return by_snapshot.agg(*[F.bool_or(name).alias(name) for name in RECORD_FAULTS])


def join_metadata(
    df: DataFrame,
    metadata: DataFrame,
    snapshots: DataFrame,
    extra_keys: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Left-join rows derived from `snapshots` to their `metadata`, salting hot metadata snapshot ids."""
    hot_keys = find_hot_keys(snapshots, [METADATA_ID], SNAPSHOTS_PER_SALT_BUCKET)
    join_keys = [METADATA_ID, *extra_keys]
    return salted_join(
        df,
        metadata,
        join_keys,
        "left",
        hot=hot_keys,
        spread_by="snapshot_id",
        partitions=partitions,
    )


def build_status_intervals(statuses: DataFrame) -> DataFrame:
    """Merge consecutive periods with the same status into intervals, per metadata snapshot and `grain`.

    Takes `extract_period_statuses` output. Each interval runs from `date` to `spell_end`, inclusive. There are usually
    few intervals, because older observations are final and recent ones are not.
    """
    dates_by_grain = {
        grain: grain.decode(F.col("source_period")) for grain in (MONTH, QUARTER)
    }
    periods = statuses.select(
        METADATA_ID,
        first_matching_rule(
            {grain.name: F.isnotnull(date) for grain, date in dates_by_grain.items()}
        ).alias("grain"),
        F.col("source_status").alias("spell_status"),
        F.coalesce(*dates_by_grain.values()).alias("date"),
    ).filter(F.isnotnull("date"))
    group_keys = [METADATA_ID, "grain", "spell_status"]
    ordinal = F.when(F.col("grain") == MONTH.name, MONTH.ordinal("date")).otherwise(
        QUARTER.ordinal("date")
    )
    return (
        periods.withColumn(
            "spell",
            ordinal
            - F.dense_rank().over(Window.partitionBy(*group_keys).orderBy("date")),
        )
        .groupBy(*group_keys, "spell")
        .agg(F.min("date").alias("date"), F.max("date").alias("spell_end"))
        .drop("spell")
    )


def repartition_with_statuses(
    records: DataFrame,
    statuses: DataFrame,
    snapshots: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Repartition the records of `snapshots` by snapshot and add `source_status` and `metadata_found` for each date.

    A regular join would shuffle the records by period. Instead, this does an as-of join: each snapshot's intervals
    from `build_status_intervals` are unioned with its records and sorted by date, and each record takes the status
    of the latest interval starting on or before its date, unless that interval has ended.
    """
    snapshot_keys = ["snapshot_id", "dataset", METADATA_ID]
    grain = lookup(
        {dataset.name: dataset.grain.name for dataset in DATASETS}, F.col("dataset")
    )
    snapshot_refs = snapshots.select(*snapshot_keys, grain.alias("grain"))
    intervals = join_metadata(
        snapshot_refs, build_status_intervals(statuses), snapshots, ["grain"]
    ).filter(F.isnotnull("date"))
    unioned = repartition_by_keys(
        union_all([records, intervals.drop("grain")]), partitions, "snapshot_id"
    )

    is_interval = F.isnotnull("spell_end")
    time_window = Window.partitionBy(*snapshot_keys).orderBy(
        "date", F.asc_nulls_last("spell_end")
    )
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest_interval = F.last(
        F.when(is_interval, F.struct("spell_status", "spell_end")), ignorenulls=True
    ).over(running_window)
    in_interval = F.col("date") <= F.col("spell.spell_end")
    status_cols = {
        "source_status": F.when(in_interval, F.col("spell.spell_status")),
        "metadata_found": F.when(in_interval, True),
    }
    forward_filled = unioned.withColumn("spell", latest_interval).filter(~is_interval)
    return forward_filled.withColumns(status_cols).drop(
        "spell", "spell_status", "spell_end"
    )


def provenance_rules() -> dict[str, Column]:
    """Return the validation rules that flag envelopes with no source table id or retrieval time."""
    return {
        "no_table_id": ~is_true(F.col("table_id") != ""),
        "no_retrieval_time": F.isnull(RETRIEVED_AT),
    }


def pairing_rules() -> dict[str, Column]:
    """Return the validation rules that flag missing or mismatched metadata after envelopes are joined to it."""
    has_metadata = is_true("metadata_found")
    return {
        "no_metadata": needs_metadata() & ~has_metadata,
        "table_id_mismatch": needs_metadata()
        & has_metadata
        & ~F.col("table_id").eqNullSafe(F.col("metadata_table_id")),
    }


def audit_envelopes(snapshots: DataFrame) -> DataFrame:
    """Validate all envelopes and period metadata, returning one row per fault. Data records are not parsed."""
    statuses = extract_period_statuses(
        snapshots.filter(F.col("resource_name") == METADATA_RESOURCE)
    )
    metadata_faults = find_metadata_faults(statuses).select(
        F.col(METADATA_ID).alias("snapshot_id"), *RECORD_FAULTS
    )
    rules = {
        **provenance_rules(),
        "no_records": F.col("record_count") == 0,
        "count_mismatch": ~F.col("row_count").eqNullSafe(F.col("record_count")),
        **pairing_rules(),
        **{name: F.col(name) for name in RECORD_FAULTS},
    }
    return (
        join_metadata(
            extract_envelopes(snapshots),
            extract_envelopes(snapshots).select(*_aliased_metadata_columns()),
            snapshots,
        )
        .join(metadata_faults, "snapshot_id", "left")
        .select(
            "snapshot_id",
            F.explode(all_matching_rules(rules)).alias("fault"),
            "dataset",
            "resource_name",
        )
    )


def _aliased_metadata_columns() -> list[Column]:
    """Return a snapshot's envelope columns, aliased for the metadata side of a join with data snapshots."""
    return [
        F.col("snapshot_id").alias(METADATA_ID),
        F.lit(True).alias("metadata_found"),
        F.col("table_id").alias("metadata_table_id"),
    ]
