"""Profile the series in each download so that the right dimension codes can be chosen before extraction."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workgauge.datasets import DATASETS, DATA_RESOURCE, MARKET_ID, PERIOD_FIELD, Dataset
from workgauge.functions.columns import first_matching_rule, lookup
from workgauge.functions.json_values import as_number, as_text
from workgauge.functions.periods import MONTH, QUARTER
from workgauge.operators.pages import (
    WRITTEN,
    download_outcomes,
    follow_pagination,
    parse_pages,
)

# Maps each frequency to its period key pattern and number of periods per year.
_FREQUENCIES = {
    "month": (MONTH.key_pattern, 12),
    "quarter": (QUARTER.key_pattern, 4),
    "year": ("(?!0000)[0-9]{4}JJ00", 1),
}


def build_series_inventory(pages: DataFrame) -> DataFrame:
    """Report observation counts, period range and gaps per complete data download, dimension codes and frequency.

    Each series is classified as the dataset's `total`, a `near_total` (its codes match the total's except for spaces)
    or a `breakdown`. Entries without a valid period key get frequency `invalid` and no period range.
    """
    download_cols = ["request_id", MARKET_ID, "table_id"]
    period_key = F.col("key")
    codes = F.col("dimension_codes")
    frequency = first_matching_rule(
        {
            name: period_key.rlike(rf"\A{pattern}\z")
            for name, (pattern, _) in _FREQUENCIES.items()
        }
    )
    periods = (
        _extract_figure_entries(pages)
        .groupBy(*download_cols, codes, period_key)
        .agg(F.count("*").alias("entries"), F.sum("missing").alias("missing"))
        .withColumn("frequency", F.coalesce(frequency, F.lit("invalid")))
        .withColumn("key", F.when(F.col("frequency") != "invalid", period_key))
    )
    periods_per_year = F.coalesce(
        *[
            F.when(F.col("frequency") == name, count)
            for name, (_, count) in _FREQUENCIES.items()
        ]
    )
    ordinal = period_key.substr(1, 4).cast(
        "long"
    ) * periods_per_year + period_key.substr(7, 2).cast("long")
    total_codes = lookup(
        {
            dataset.table_id: "|".join(dataset.dimensions.values())
            for dataset in DATASETS
        },
        F.col("table_id"),
    )
    kind_rules = {
        "total": codes == total_codes,
        "near_total": F.replace(codes, F.lit(" "))
        == F.replace(total_codes, F.lit(" ")),
    }
    return periods.groupBy("request_id", codes, "frequency", MARKET_ID, "table_id").agg(
        first_matching_rule(kind_rules).otherwise("breakdown").alias("series_kind"),
        F.sum("entries").alias("observations"),
        F.sum("missing").alias("missing_values"),
        F.min(period_key).alias("first_period"),
        F.max(period_key).alias("last_period"),
        F.nullifzero(F.count(period_key)).alias("distinct_periods"),
        (F.max(ordinal) - F.min(ordinal) + 1 - F.count(period_key)).alias(
            "missing_periods"
        ),
    )


def _extract_figure_entries(pages: DataFrame) -> DataFrame:
    """Extract each entry's dimension codes, period `key` and count of `missing` measures.

    The market, table and resource are taken from the download's first page.
    """
    reachable_pages = follow_pagination(pages)
    first_page = F.min_by(
        F.struct(MARKET_ID, "table_id", "resource_name"), "position"
    ).alias("first_page")
    is_known_table = F.col("table_id").isin([dataset.table_id for dataset in DATASETS])
    data_pages = (
        reachable_pages.groupBy("request_id")
        .agg(first_page)
        .select("request_id", "first_page.*")
        .filter((F.col("resource_name") == DATA_RESOURCE) & is_known_table)
        .join(
            download_outcomes(pages, reachable_pages).filter(
                F.col("outcome") == WRITTEN
            ),
            "request_id",
            "left_semi",
        )
        .join(reachable_pages.select("request_id", "page_id"), "request_id")
    )
    entry = F.col("entry")

    def dispatch_by_table(build_expr: Callable[[Dataset], Column]) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("table_id") == dataset.table_id, build_expr(dataset))
                for dataset in DATASETS
            ]
        )

    def concat_codes(dataset: Dataset) -> Column:
        return F.concat_ws(
            "|",
            *[
                F.coalesce(as_text(entry[name]), F.lit(""))
                for name in dataset.dimensions
            ],
        )

    def count_missing(dataset: Dataset) -> Column:
        return sum(
            as_number(entry[measure.field]).isNull().cast("int")
            for measure in dataset.measures
        )

    fields = [
        PERIOD_FIELD,
        *[name for dataset in DATASETS for name in dataset.dimensions],
    ]
    fields += [measure.field for dataset in DATASETS for measure in dataset.measures]
    page_bodies = pages.select("page_id", "body").join(
        data_pages.hint("shuffle_hash"), "page_id"
    )
    derived_cols = {
        "dimension_codes": dispatch_by_table(concat_codes),
        "key": as_text(entry[PERIOD_FIELD]),
        "missing": dispatch_by_table(count_missing),
    }
    return (
        parse_pages(page_bodies, fields)
        .withColumn("entry", F.explode("entries"))
        .withColumns(derived_cols)
    )
