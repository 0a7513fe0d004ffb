"""Generic data quality checks for market tables. Each returns its violations, so an empty result is a pass."""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workgauge.datasets import MARKET_ID
from workgauge.functions.columns import all_matching_rules, any_of
from workgauge.functions.exact import exact
from workgauge.functions.periods import Grain
from workgauge.operators.frames import join_series, union_with_label


def find_failing_rows(
    df: DataFrame, rules: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Return each row once per rule it matches, with the rule name in a leading `label_col` column."""
    return df.filter(any_of(rules.values())).select(
        F.explode(all_matching_rules(rules)).alias(label_col), "*"
    )


def null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with a null in a required column, once per `column_name`."""
    return find_failing_rows(
        df, {name: F.isnull(name) for name in columns}, "column_name"
    )


def find_duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the values duplicated within a market, checking each column independently."""
    # Unlike grouping sets, a generator preserves the input's partitioning by market.
    key_structs = [
        F.struct(
            *[F.when(F.lit(name == key), F.col(name)).alias(name) for name in columns]
        )
        for key in columns
    ]
    counts = (
        df.select(MARKET_ID, F.inline(F.array(*key_structs)))
        .groupBy(MARKET_ID, *columns)
        .count()
    )
    return _unpivot_columns(
        counts.filter(F.col("count") > 1), columns, "repeated_value", "count"
    ).select(
        "column_name", MARKET_ID, "repeated_value", F.col("count").alias("occurrences")
    )


def find_unaccepted_values(
    df: DataFrame, columns: Sequence[str], accepted_values: Sequence[str]
) -> DataFrame:
    """Return the column values outside `accepted_values`, with row and market counts for each."""
    invalid_values = _unpivot_columns(df, columns, "bad_value").filter(
        ~F.col("bad_value").isin(*accepted_values)
    )
    return invalid_values.groupBy("column_name", "bad_value").agg(
        F.count("*").alias("row_count"), F.count_distinct(MARKET_ID).alias("markets")
    )


def find_continuity_violations(df: DataFrame, date_col: str, grain: Grain) -> DataFrame:
    """Return the markets whose row count differs from the number of periods they span."""
    return (
        df.groupBy(MARKET_ID)
        .agg(
            grain.span(F.min(date_col), F.max(date_col)).alias("expected_periods"),
            F.count("*").alias("actual_periods"),
        )
        .filter(F.col("expected_periods") != F.col("actual_periods"))
    )


def missing_periods(df: DataFrame, grain: Grain) -> DataFrame:
    """Return the periods in each market's date range that have no row on the period boundary.

    Only the gaps between consecutive rows are generated, never the full calendar.
    """
    date_col = grain.date_column
    ordinal = grain.ordinal(date_col)
    prev_ordinal = F.lag(ordinal).over(Window.partitionBy(MARKET_ID).orderBy(date_col))
    period_window = Window.partitionBy(MARKET_ID, ordinal)
    gaps = df.select(
        MARKET_ID,
        F.coalesce(prev_ordinal + 1, ordinal).alias("first"),
        (
            ordinal
            - F.bool_or(grain.on_boundary(date_col)).over(period_window).cast("int")
        ).alias("last"),
    ).filter(F.col("first") <= F.col("last"))
    missing = gaps.select(
        MARKET_ID, F.explode(F.sequence("first", "last")).alias("ordinal")
    )
    return missing.select(MARKET_ID, grain.date_of(F.col("ordinal")).alias(date_col))


def find_misaligned_periods(
    expected: DataFrame,
    actual: DataFrame,
    date_col: str = "period",
    partitions: int | None = None,
) -> DataFrame:
    """Return the periods present in only one of `expected` and `actual`."""
    joined = join_series(
        expected.select(MARKET_ID, date_col, F.lit(True).alias("expected")),
        actual.select(MARKET_ID, date_col, F.lit(True).alias("stored")),
        date_col,
        "full",
        partitions,
    )
    finding = F.when(F.isnull("stored"), "missing_from_mart").when(
        F.isnull("expected"), "only_in_mart"
    )
    return joined.select(MARKET_ID, date_col, finding.alias("finding")).filter(
        F.isnotnull("finding")
    )


def exceeds_tolerance(
    ratio_col: str,
    ratio_terms: Callable[..., tuple[Column, Column]],
    *input_cols: str,
    tolerance: Decimal
) -> Column:
    """Check whether a stored ratio is more than `tolerance` from the exact ratio; null if either is missing."""
    abs_error = F.abs(
        F.col(ratio_col) - F.try_divide(*ratio_terms(*map(F.col, input_cols)))
    )
    # Doubles are too imprecise at the threshold, so borderline cases use decimal arithmetic without division.
    numerator, denominator = ratio_terms(*[exact(name, 19, 9) for name in input_cols])
    exceeds_exact = F.abs(exact(ratio_col, 16, 4) * denominator - numerator) > F.abs(
        denominator
    ) * F.lit(tolerance)
    is_borderline = F.abs(abs_error - float(tolerance)) < float(tolerance) / 100
    return F.coalesce(
        F.when(is_borderline, exceeds_exact), abs_error > float(tolerance)
    )


def count_rows_by_market(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of every market in any of the tables, with one count column per table."""
    tagged = union_with_label(
        {name: df.select(MARKET_ID) for name, df in tables.items()}, "table"
    )
    return tagged.groupBy(MARKET_ID).agg(
        *[F.count_if(F.col("table") == name).alias(name) for name in tables]
    )


def find_row_count_mismatches(series: Mapping[str, DataFrame]) -> DataFrame:
    """Return the markets whose row counts differ across series that should align."""
    return count_rows_by_market(series).filter(F.least(*series) != F.greatest(*series))


def find_single_row_violations(df: DataFrame, markets: DataFrame) -> DataFrame:
    """Return the markets from either input whose `row_count` in `df` is not exactly one."""
    return (
        count_rows_by_market({"row_count": df, "listed": markets})
        .filter(F.col("row_count") != 1)
        .drop("listed")
    )


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_col: str, *id_cols: str
) -> DataFrame:
    """Unpivot `columns` into `column_name` and `value_col`, casting values to strings and dropping nulls."""
    string_cols = [F.col(name).cast("string").alias(name) for name in columns]
    return df.unpivot(
        [MARKET_ID, *id_cols], string_cols, "column_name", value_col
    ).filter(F.isnotnull(value_col))
