"""Track revisions between consecutive deliveries. These operators read the full delivery history."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workgauge.datasets import (
    FINAL,
    INFLATION,
    MARKET_ID,
    PROVISIONAL,
    REAL_WAGE_GROWTH,
    RETRIEVED_AT,
    WAGE_GROWTH,
    Dataset,
)
from workgauge.functions.columns import all_of, any_of, first_matching_rule
from workgauge.functions.exact import (
    decimal_sum,
    exact_difference,
    exact_sum,
    round_half_up,
    rounded_quotient,
)
from workgauge.functions.indicators import either_provisional, real_wage_growth
from workgauge.functions.periods import MONTH, calendar_year, utc_date, utc_hour
from workgauge.operators.deliveries import (
    BUSY_ROWS,
    get_current_wages_and_prices,
    deduplicate_oversized_deliveries,
)
from workgauge.operators.frames import union_with_label, union_all
from workgauge.operators.skew import find_hot_keys, with_adjacent_rows


def summarise_deliveries(deliveries: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return each delivery's size, date range and change in period count from the previous delivery."""
    delivery_periods = union_with_label(
        {
            dataset.name: df.select(
                MARKET_ID, RETRIEVED_AT, F.col(dataset.date).alias("period")
            )
            for dataset, df in deliveries.items()
        },
        "dataset",
    )
    delivery_keys = ["dataset", MARKET_ID, RETRIEVED_AT]
    delivery_stats = delivery_periods.groupBy(*delivery_keys).agg(
        F.count("*").alias("row_count"),
        # Distinct dates per delivery are bounded by the calendar, and one set is cheaper to shuffle than its rows.
        F.size(F.collect_set("period")).cast("long").alias("period_count"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )
    return with_adjacent_rows(
        delivery_stats, ["dataset", MARKET_ID], ["period_count"]
    ).select(
        *delivery_stats.columns,
        (F.col("period_count") - F.col("previous.period_count")).alias(
            "period_count_change"
        ),
        F.isnull("next").alias("is_latest"),
    )


def delivery_changes(
    deliveries: DataFrame, measures: Mapping[str, str], date_column: str = "period"
) -> DataFrame:
    """Return the periods that were added, removed, revised or changed status in each delivery.

    `measures` maps each compared column to its output name, which is prefixed with `old_` and `new_`.
    """
    delivery_times = with_adjacent_rows(
        deliveries.select(MARKET_ID, RETRIEVED_AT).distinct(), [MARKET_ID]
    )
    records = deliveries.select(
        MARKET_ID, RETRIEVED_AT, date_column, *measures, "status"
    ).withColumnsRenamed(dict(measures))
    joined = deduplicate_oversized_deliveries(records).join(
        delivery_times, [MARKET_ID, RETRIEVED_AT]
    )

    # Each row is the new side of one comparison and the old side of the next.
    value_columns = [*measures.values(), "status"]
    previous_ts = F.col("previous")[RETRIEVED_AT]
    current_ts = F.col(RETRIEVED_AT)
    next_ts = F.col("next")[RETRIEVED_AT]
    comparisons = F.array(
        F.struct(
            current_ts.alias("newer"),
            previous_ts.alias("older"),
            F.lit(True).alias("is_new"),
        ),
        F.struct(
            next_ts.alias("newer"),
            current_ts.alias("older"),
            F.lit(False).alias("is_new"),
        ),
    )
    exploded = joined.select(
        MARKET_ID, date_column, *value_columns, F.inline(comparisons)
    ).filter(F.isnotnull("newer") & F.isnotnull("older"))
    comparison_keys = [MARKET_ID, "newer", "older", date_column]
    # Drop records that are identical on both sides, so the next aggregation only pairs changed records.
    changed = (
        exploded.groupBy(*comparison_keys, *value_columns)
        .agg(
            F.bool_or("is_new").alias("in_new"),
            F.bool_or(~F.col("is_new")).alias("in_old"),
        )
        .filter(F.col("in_new") != F.col("in_old"))
    )
    paired = changed.groupBy(*comparison_keys).agg(
        *[
            F.max(F.when(F.col(f"in_{side}"), F.struct(*value_columns))).alias(side)
            for side in ("old", "new")
        ]
    )
    old, new = F.col("old"), F.col("new")
    change_type = first_matching_rule(
        {
            "added": old.isNull(),
            "removed": new.isNull(),
            "revised": any_of(
                ~old[name].eqNullSafe(new[name]) for name in measures.values()
            ),
            "status_changed": F.lit(True),
        }
    )
    return paired.select(
        MARKET_ID,
        F.col("newer").alias(RETRIEVED_AT),
        date_column,
        F.col("older").alias(f"previous_{RETRIEVED_AT}"),
        change_type.alias("change_type"),
        *[
            F.col(side)[name].alias(f"{side}_{name}")
            for name in value_columns
            for side in ("old", "new")
        ],
    )


def revision_history(
    deliveries: DataFrame, dataset: Dataset, hot_key_threshold: int = BUSY_ROWS
) -> DataFrame:
    """Build the SCD Type 2 history of each observation, with values, validity range and delivery count per version.

    To limit skew, markets with more than `hot_key_threshold` rows are compacted per hour and then merged.
    """
    keys = [MARKET_ID, dataset.date]
    measures = [measure.column for measure in dataset.measures]
    records = deliveries.select(*keys, RETRIEVED_AT, *measures)
    hot_keys = find_hot_keys(records, [MARKET_ID], hot_key_threshold)
    regular_records = records.join(hot_keys, MARKET_ID, "left_anti")
    hot_records = (
        records.join(hot_keys, MARKET_ID, "left_semi")
        .distinct()
        .withColumn("hour", utc_hour(RETRIEVED_AT))
    )
    versions = union_all(
        [
            _collapse_into_versions(regular_records, keys, measures),
            _merge_hourly_versions(
                _collapse_into_versions(hot_records, [*keys, "hour"], measures),
                keys,
                measures,
            ),
        ]
    )
    return versions.select(
        *keys, "version_number", *measures, "valid_from", "valid_to", "deliveries_seen"
    )


def compute_first_release_bias(wages: DataFrame, markets: DataFrame) -> DataFrame:
    """Summarise wage growth revisions from a provisional first release to the final value, by sector and year."""
    growth = F.col(WAGE_GROWTH)
    status = F.col("status")
    revision = F.col("revision")
    releases = wages.groupBy(MARKET_ID, "period").agg(
        F.min_by(F.when(status == PROVISIONAL, growth), RETRIEVED_AT).alias("first"),
        F.max_by(F.when(status == FINAL, growth), RETRIEVED_AT).alias("last"),
    )
    market_year_stats = (
        releases.filter(F.isnotnull("first") & F.isnotnull("last"))
        .withColumn("revision", exact_difference("last", "first"))
        .groupBy(MARKET_ID, calendar_year("period"))
        .agg(
            F.count("*").alias("figures"),
            F.count_if(revision > 0).alias("revised_up"),
            F.count_if(revision < 0).alias("revised_down"),
            exact_sum(revision).alias("net"),
            exact_sum(F.abs(revision)).alias("gross"),
            F.max(F.abs(revision)).alias("largest"),
        )
    )
    observation_count = F.sum("figures")
    mean_numerators = {"mean_revision_pp": "net", "mean_abs_revision_pp": "gross"}
    return (
        market_year_stats.join(
            markets.select(MARKET_ID, "sector_code"), MARKET_ID, "left"
        )
        .groupBy(
            F.coalesce("sector_code", F.lit("unknown")).alias("sector_code"),
            "calendar_year",
        )
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("figures", "revised_up", "revised_down")
            ],
            *[
                rounded_quotient(
                    F.sum(total) / observation_count,
                    decimal_sum(total),
                    observation_count,
                    4,
                ).alias(name)
                for name, total in mean_numerators.items()
            ],
            round_half_up(F.max("largest"), 4).alias("max_abs_revision_pp"),
        )
    )


def real_wage_as_of(
    wages: DataFrame, cpi: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each market's headline real wage growth as of each month start from `start_date` to `end_date`.

    Only the latest delivery before a month starts is visible in that month. Regardless of polling frequency,
    each market is therefore first reduced to one row per period and arrival month, and each snapshot is evaluated once.
    """
    start_month = MONTH.ordinal(F.lit(start_date))
    end_month = MONTH.ordinal(F.lit(end_date))
    shown_from = F.greatest(MONTH.ordinal(utc_date(RETRIEVED_AT)) + 1, start_month)
    monthly_updates = get_current_wages_and_prices(
        wages.withColumn("shown_from", shown_from),
        cpi.withColumn("shown_from", shown_from),
        also_by=["shown_from"],
    )

    # Forward-fill each period's wage and CPI values, then find the latest period common to each pair of deliveries.
    period_window = Window.partitionBy(MARKET_ID, "period").orderBy("shown_from")
    wage_ts_column, cpi_ts_column = ts_columns = (
        f"wage_{RETRIEVED_AT}",
        f"cpi_{RETRIEVED_AT}",
    )
    ts_column_by_field = {
        WAGE_GROWTH: wage_ts_column,
        "wage_is_provisional": wage_ts_column,
        INFLATION: cpi_ts_column,
        "cpi_is_provisional": cpi_ts_column,
    }
    forward_filled = monthly_updates.repartition(MARKET_ID).withColumns(
        {
            name: F.max_by(name, ts_column).over(period_window)
            for name, ts_column in ts_column_by_field.items()
        }
        | {ts_column: F.max(ts_column).over(period_window) for ts_column in ts_columns}
    )
    period_with_growth = F.when(F.isnotnull(WAGE_GROWTH), F.col("period"))
    delivery_pairs = forward_filled.groupBy(MARKET_ID, "shown_from", *ts_columns).agg(
        F.max(period_with_growth).alias("period"),
        *[
            F.max_by(name, period_with_growth).alias(name)
            for name in ts_column_by_field
        ],
    )

    # Keep the pair with the latest wage and CPI deliveries. It stays valid until the next delivery takes effect.
    market_window = Window.partitionBy(MARKET_ID).orderBy("shown_from")
    next_update_month = F.min("shown_from").over(
        market_window.rangeBetween(1, Window.unboundedFollowing)
    )
    snapshots = delivery_pairs.withColumns(
        {
            "is_latest": all_of(
                F.col(ts_column) == F.max(ts_column).over(market_window)
                for ts_column in ts_columns
            ),
            "shown_to": F.least(next_update_month - 1, end_month),
        }
    ).filter(
        F.col("is_latest")
        & F.isnotnull("period")
        & (F.col("shown_from") <= F.col("shown_to"))
    )
    return snapshots.withColumn(
        "month", F.explode(F.sequence("shown_from", "shown_to"))
    ).select(
        MARKET_ID,
        MONTH.date_of(F.col("month")).alias("as_of_date"),
        "period",
        WAGE_GROWTH,
        INFLATION,
        real_wage_growth(WAGE_GROWTH, INFLATION).alias(REAL_WAGE_GROWTH),
        either_provisional(),
    )


def _collapse_into_versions(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal measures into a single version."""
    key_window = Window.partitionBy(*keys).orderBy(RETRIEVED_AT)
    values = F.struct(*measures)
    ranked = df.withColumns(
        {
            "delivery": F.dense_rank().over(key_window),
            "opens": ~values.eqNullSafe(F.lag(values).over(key_window)),
        }
    ).withColumn("deliveries", F.max("delivery").over(Window.partitionBy(*keys)))
    next_version_start = F.coalesce(
        F.lead("delivery").over(key_window), F.col("deliveries") + 1
    )
    return ranked.filter("opens").select(
        *keys,
        F.row_number().over(key_window).cast("long").alias("version_number"),
        *measures,
        F.col(RETRIEVED_AT).alias("valid_from"),
        F.lead(RETRIEVED_AT).over(key_window).alias("valid_to"),
        (next_version_start - F.col("delivery")).cast("long").alias("deliveries_seen"),
    )


def _merge_hourly_versions(
    hourly_versions: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Merge versions across consecutive hours. Only each hour's first and last versions are shuffled to one task."""
    version_in_hour = F.col("version_number")
    values = F.struct(*measures)
    inner_hour = F.when((version_in_hour > 1) & F.isnotnull("valid_to"), F.col("hour"))
    boundary_window = Window.partitionBy(*keys, "inner_hour").orderBy("valid_from")
    # An hour's first version may continue the previous one. Its last version carries the count of all after the first.
    new_version_count = (
        F.when(version_in_hour > 1, version_in_hour - 1)
        .when(values.eqNullSafe(F.lag(values).over(boundary_window)), 0)
        .otherwise(1)
    )
    renumbered = (
        hourly_versions.withColumn("inner_hour", inner_hour)
        .withColumns(
            {
                "begun": new_version_count,
                "valid_to": F.coalesce(
                    "valid_to", F.lead("valid_from").over(boundary_window)
                ),
            }
        )
        .withColumn(
            "opening",
            F.when(version_in_hour == 1, F.sum("begun").over(boundary_window)),
        )
        .withColumn(
            "version_number",
            F.max("opening").over(Window.partitionBy(*keys, "hour"))
            + version_in_hour
            - 1,
        )
    )
    return renumbered.groupBy(*keys, "version_number", *measures).agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "valid_from").alias("valid_to"),
        F.sum("deliveries_seen").alias("deliveries_seen"),
    )
