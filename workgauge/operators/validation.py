"""Validate raw snapshots and convert them to staging rows.

Each record is labelled with the first rule it violates, in this order:

    not_object, wrong_dimension, bad_period                       all records
    duplicate_period, bad_type, out_of_range,
    missing_metadata, unknown_status                              records from the start period on

A snapshot is accepted or rejected as a whole, because a partial history would overwrite a complete one.
Any number of datasets can be validated in a single scan.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workgauge.datasets import (
    DATASETS,
    DATA_RESOURCE,
    MARKET_ID,
    PERIOD_FIELD,
    PROVISIONAL,
    RETRIEVED_AT,
    STATUSES,
    Dataset,
    Measure,
)
from workgauge.functions.columns import any_of, first_matching_rule, is_true, lookup
from workgauge.functions.json_values import parse_data_record
from workgauge.operators import metadata
from workgauge.operators.frames import union_all
from workgauge.operators.records import (
    READ_FAULT,
    RECORDS_BEFORE,
    UNKNOWN_DATASET,
    extract_envelopes,
    explode_records,
)
from workgauge.sources import sizes
from workgauge.sources.scratch import materialize

StartPeriods = Mapping[Dataset, str]

RECORDS_PER_BLOCK = 100_000


def get_default_start_periods(
    datasets: Sequence[Dataset] = DATASETS,
) -> dict[Dataset, str]:
    """Map each dataset to its default start period."""
    return {dataset: dataset.start_period for dataset in datasets}


def record_violations(snapshots: DataFrame, start_periods: StartPeriods) -> DataFrame:
    """Return every invalid record of the datasets in `start_periods`, whether or not its envelope is valid.

    A snapshot that could not be fully read is also reported, as record 0.
    """
    partitions = sizes.estimate_partitions(_count_records(snapshots, start_periods))
    records = _apply_row_level_rules(
        snapshots,
        start_periods,
        _materialize_period_statuses(snapshots, start_periods, partitions),
        partitions,
    )
    if RECORDS_BEFORE in snapshots.columns:
        # A multi-row snapshot has no size limit, so flag duplicates per block first, then among the remaining records.
        block = F.floor(F.col("record_number") / RECORDS_PER_BLOCK)
        is_resolved = ~F.col("in_scope") | (F.col("violation") == "duplicate_period")
        records = flag_duplicate_periods(
            flag_duplicate_periods(records, block), F.when(is_resolved, block)
        )
    else:
        records = flag_duplicate_periods(
            sizes.repartition_if_large(records, partitions, "snapshot_id")
        )
    invalid_records = union_all(
        [
            records.filter(F.isnotnull("violation")),
            *_build_read_fault_records(snapshots, start_periods),
        ]
    )
    return invalid_records.select(
        "snapshot_id", "record_number", MARKET_ID, "dataset", "violation", "record_text"
    )


def validate_snapshots(snapshots: DataFrame, start_periods: StartPeriods) -> DataFrame:
    """Validate snapshots and return results to be split with `get_accepted_rows` and `get_rejections`.

    An accepted snapshot has one row per in-scope record. A rejected one has a single row with the first
    `rule` it violates and, if a record caused the violation, its `record_number`.
    """
    read_faults = _build_read_fault_records(snapshots, start_periods)
    snapshots = _filter_fully_read(snapshots)
    record_count = _count_records(snapshots, start_periods)
    partitions = sizes.estimate_partitions(record_count)
    statuses = _materialize_period_statuses(snapshots, start_periods, partitions)
    records = _apply_row_level_rules(snapshots, start_periods, statuses=None).drop(
        "record_text"
    )
    if RECORDS_BEFORE in snapshots.columns:
        records = _limit_records_for_verdict(records)
    # Add the envelope as record 0, so its violations take precedence and every snapshot has a row.
    with_envelopes = union_all(
        [records, _check_envelopes(snapshots, start_periods, statuses), *read_faults]
    )
    if statuses is None:
        partitioned = sizes.repartition_by_keys(
            with_envelopes, partitions, "snapshot_id"
        )
    else:
        # With statuses, each task sorts wider rows and sorts them twice, so give it a third as many.
        figure_snapshots = _filter_figure_snapshots(snapshots, list(start_periods))
        partitioned = attach_status(
            with_envelopes,
            statuses,
            figure_snapshots,
            sizes.estimate_partitions(3 * record_count),
            gather=True,
        )
    checked = flag_duplicate_periods(partitioned)

    snapshot_window = Window.partitionBy("snapshot_id")
    failed_record_number = F.when(F.isnotnull("violation"), F.col("record_number"))
    empty_scope_violation = F.when(
        F.count_if("in_scope").over(snapshot_window) == 0, "no_period_in_scope"
    )
    results = checked.withColumns(
        {
            "rule": F.coalesce(
                F.min_by("violation", failed_record_number).over(snapshot_window),
                empty_scope_violation,
            ),
            "failed_at": F.min(failed_record_number).over(snapshot_window),
        }
    )
    is_envelope = F.col("record_number") == 0
    return results.filter(
        F.when(F.isnull("rule"), F.col("in_scope")).otherwise(is_envelope)
    ).select(
        "snapshot_id",
        MARKET_ID,
        "dataset",
        "rule",
        F.nullifzero("failed_at").alias("record_number"),
        "date",
        "source_period",
        *[measure.column for dataset in start_periods for measure in dataset.measures],
        "source_status",
        F.col("table_id").alias("source_table_id"),
        RETRIEVED_AT,
    )


def get_accepted_rows(results: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the staging rows of a dataset's accepted snapshots, with snapshot and market ids as leading columns."""
    accepted = results.filter(F.isnull("rule") & (F.col("dataset") == dataset.name))
    return (
        map_status(accepted)
        .withColumnRenamed("date", dataset.date)
        .select("snapshot_id", MARKET_ID, *dataset.columns)
    )


def get_rejections(results: DataFrame) -> DataFrame:
    """Return the rejected snapshots with their rejection reasons."""
    return results.filter(F.isnotnull("rule")).select(
        "snapshot_id", MARKET_ID, "dataset", "rule", "record_number"
    )


def summarise_snapshots(results: DataFrame) -> DataFrame:
    """Return one row per snapshot with the `rule` that rejected it, or its staging row count and date range."""
    return results.groupBy("snapshot_id", MARKET_ID, "dataset", "rule").agg(
        F.count("date").alias("row_count"),
        F.min("date").alias("first_period"),
        F.max("date").alias("last_period"),
    )


def read_figures(snapshots: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Parse data records into `source_period`, `date` and measure columns. Measures of the wrong type become NaN."""
    code_fields = [
        PERIOD_FIELD,
        *[name for dataset in datasets for name in _get_expected_dimensions(dataset)],
    ]
    measure_fields = {
        measure.column: measure.field
        for dataset in datasets
        for measure in dataset.measures
    }
    column_to_field = {"source_period": PERIOD_FIELD, **measure_fields}
    return (
        explode_records(_filter_figure_snapshots(snapshots, datasets))
        .withColumn(
            "record",
            parse_data_record(
                "record_text", code_fields, list(measure_fields.values())
            ),
        )
        .withColumns(
            {
                column: F.col("record")[field]
                for column, field in column_to_field.items()
            }
        )
        .withColumn(
            "date",
            _case_by_dataset(
                datasets, lambda dataset: dataset.grain.decode(F.col("source_period"))
            ),
        )
    )


def check_identity(records: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Set `violation` for records that are not JSON objects, have unexpected dimensions or lack a valid period.

    Unexpected dimension codes mean the download was not filtered, so they are reported rather than ignored.
    """

    def has_wrong_dimension(dataset: Dataset) -> Column:
        expected_codes = _get_expected_dimensions(dataset).items()
        return any_of(
            ~F.col("record")[name].eqNullSafe(code) for name, code in expected_codes
        )

    rules = {
        "not_object": F.isnull("record"),
        "wrong_dimension": _case_by_dataset(datasets, has_wrong_dimension),
        "bad_period": F.isnull("date"),
    }
    return records.withColumn("violation", first_matching_rule(rules))


def apply_cutoff(records: DataFrame, start_periods: StartPeriods) -> DataFrame:
    """Mark records with no violation from the start period on as `in_scope`. Later rules skip all other records."""
    on_or_after_start = _case_by_dataset(
        start_periods,
        lambda dataset: F.col("source_period")
        >= dataset.grain.require_key(start_periods[dataset]),
    )
    return records.withColumn("in_scope", F.isnull("violation") & on_or_after_start)


def check_measures(records: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Set `violation` where a measure is not a JSON number or is out of range."""

    def has_bad_type(measure: Measure) -> Column:
        return F.isnan(measure.column) | (
            F.isnull(measure.column) & F.lit(measure.required)
        )

    def is_out_of_range(measure: Measure) -> Column:
        return ~measure.range.holds(measure.column)

    return _apply_in_scope(
        records,
        bad_type=_case_by_dataset(
            datasets, lambda dataset: any_of(map(has_bad_type, dataset.measures))
        ),
        out_of_range=_case_by_dataset(
            datasets, lambda dataset: any_of(map(is_out_of_range, dataset.measures))
        ),
    )


def attach_status(
    records: DataFrame,
    statuses: DataFrame,
    snapshots: DataFrame,
    partitions: int | None = None,
    gather: bool = False,
) -> DataFrame:
    """Add each period's `source_status`, and set `violation` where a required status is missing or unknown.

    With `gather`, the result stays partitioned by snapshot for downstream steps. Each snapshot must then fit in one task.
    """
    if gather:
        with_status = metadata.repartition_with_statuses(
            records, statuses, snapshots, partitions
        )
    else:
        status_lookup = statuses.select(
            metadata.METADATA_ID, "source_period", "source_status", "metadata_found"
        )
        with_status = metadata.join_metadata(
            records, status_lookup, snapshots, ["source_period"], partitions
        )
    return _apply_in_scope(
        with_status,
        missing_metadata=metadata.needs_metadata() & F.isnull("metadata_found"),
        unknown_status=metadata.needs_metadata()
        & ~is_true(F.col("source_status").isin(*STATUSES)),
    )


def flag_duplicate_periods(records: DataFrame, *extra_keys: Column) -> DataFrame:
    """Set `violation` for duplicate in-scope periods per snapshot and `extra_keys`, even if their values match."""
    period_window = Window.partitionBy(
        "snapshot_id", "in_scope", "date", *extra_keys
    ).orderBy("record_number")
    is_duplicate = F.col("in_scope") & (F.row_number().over(period_window) > 1)
    return records.withColumn(
        "violation",
        F.when(is_duplicate, "duplicate_period").otherwise(F.col("violation")),
    )


def map_status(rows: DataFrame) -> DataFrame:
    """Map `source_status` to `status` and `is_provisional`."""
    status = lookup(STATUSES, F.col("source_status"))
    return rows.withColumns({"status": status, "is_provisional": status == PROVISIONAL})


def _apply_row_level_rules(
    snapshots: DataFrame,
    start_periods: StartPeriods,
    statuses: DataFrame | None,
    partitions: int | None = None,
) -> DataFrame:
    """Apply all rules that check records independently. Status rules apply only if `statuses` is provided."""
    datasets = list(start_periods)
    identity_checked = check_identity(read_figures(snapshots, datasets), datasets)
    records = check_measures(
        apply_cutoff(identity_checked, start_periods), datasets
    ).drop("record")
    if statuses is None:
        return records.withColumn("source_status", F.lit(None).cast("string"))
    return attach_status(
        records, statuses, _filter_figure_snapshots(snapshots, datasets), partitions
    )


def _limit_records_for_verdict(records: DataFrame) -> DataFrame:
    """Keep the first two records per snapshot, date and violation, as later ones cannot change the result.

    A multi-row snapshot has no size limit, but the number of retained records is bounded by the number of dates.
    """
    group_window = Window.partitionBy("snapshot_id", "date", "violation").orderBy(
        "record_number"
    )
    return (
        records.withColumn("place", F.row_number().over(group_window))
        .filter(F.col("place") <= 2)
        .drop("place")
    )


def _check_envelopes(
    snapshots: DataFrame, start_periods: StartPeriods, statuses: DataFrame | None
) -> DataFrame:
    figure_snapshots = _filter_figure_snapshots(snapshots, list(start_periods))
    envelopes = extract_envelopes(figure_snapshots)
    rules = metadata.provenance_rules()
    if statuses is not None:
        envelopes = metadata.join_metadata(
            envelopes, metadata.find_metadata_faults(statuses), figure_snapshots
        )
        rules |= metadata.pairing_rules()
        rules |= {
            name: metadata.needs_metadata() & F.col(name)
            for name in ("bad_metadata_record", "duplicate_key")
        }
    violation = first_matching_rule(rules).alias("violation")
    return envelopes.select(
        "snapshot_id", MARKET_ID, "dataset", F.lit(0).alias("record_number"), violation
    )


def _filter_fully_read(snapshots: DataFrame) -> DataFrame:
    return (
        snapshots.filter(F.isnull(READ_FAULT))
        if READ_FAULT in snapshots.columns
        else snapshots
    )


def _build_read_fault_records(
    snapshots: DataFrame, start_periods: StartPeriods
) -> list[DataFrame]:
    """Build a record 0 for each snapshot that was not fully read and may belong to one of the datasets."""
    if READ_FAULT not in snapshots.columns:
        return []
    is_relevant = F.col("dataset").isin(
        UNKNOWN_DATASET, *[dataset.name for dataset in start_periods]
    )
    read_faults = snapshots.filter(
        is_relevant & F.isnotnull(READ_FAULT)
    ).withColumnRenamed(READ_FAULT, "violation")
    return [
        read_faults.select(
            "snapshot_id",
            MARKET_ID,
            "dataset",
            F.lit(0).alias("record_number"),
            "violation",
        ).distinct()
    ]


def _count_records(snapshots: DataFrame, start_periods: StartPeriods) -> int:
    relevant_snapshots = snapshots.filter(
        F.col("dataset").isin([dataset.name for dataset in start_periods])
    )
    return relevant_snapshots.agg(F.sum(F.array_size("records"))).first()[0] or 0


def _materialize_period_statuses(
    snapshots: DataFrame, start_periods: StartPeriods, partitions: int | None = None
) -> DataFrame | None:
    datasets_with_status = [dataset for dataset in start_periods if dataset.has_status]
    if not datasets_with_status:
        return None
    metadata_snapshots = metadata.select_metadata_snapshots(
        _filter_fully_read(snapshots), datasets_with_status
    )
    partition_keys = [
        name for name in ("snapshot_id", RECORDS_BEFORE) if name in snapshots.columns
    ]
    return materialize(
        metadata.extract_period_statuses(
            sizes.repartition_if_large(metadata_snapshots, partitions, *partition_keys)
        )
    )


def _filter_figure_snapshots(
    snapshots: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    names = [dataset.name for dataset in datasets]
    return snapshots.filter(
        (F.col("resource_name") == DATA_RESOURCE) & F.col("dataset").isin(names)
    )


def _get_expected_dimensions(dataset: Dataset) -> Mapping[str, str]:
    return dataset.dimensions if dataset.snapshots_keep_dimensions else {}


def _case_by_dataset(
    datasets: Sequence[Dataset] | StartPeriods, value: Callable[[Dataset], Column]
) -> Column:
    return F.coalesce(
        *[
            F.when(F.col("dataset") == dataset.name, value(dataset))
            for dataset in datasets
        ]
    )


def _apply_in_scope(records: DataFrame, **rules: Column) -> DataFrame:
    new_violation = F.when(F.col("in_scope"), first_matching_rule(rules))
    return records.withColumn("violation", F.coalesce("violation", new_violation))
