"""Parse paginated statistics API responses, extract their entries and series, and assemble downloads."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workgauge.datasets import (
    DATASETS,
    DATA_RESOURCE,
    MARKET_ID,
    PERIOD_FIELD,
    RETRIEVED_AT,
    Dataset,
)
from workgauge.functions.columns import all_of, any_of, first_matching_rule
from workgauge.functions.json_values import (
    as_number,
    as_text,
    is_missing,
    to_json_with_array,
    parse_object_with_array,
    parse_object,
)
from workgauge.functions.periods import Grain
from workgauge.operators.chains import SMALL_GROUP_THRESHOLD, traverse_chains
from workgauge.operators.frames import get_latest_per_key
from workgauge.sources.scratch import materialize

# The two field names for the next-page link, in order of preference.
LINK_FIELDS = ("@odata.nextLink", "odata.nextLink")

WRITTEN, EMPTY = "written", "empty"
PAGES_PER_PART = 64
BYTES_PER_PART = 16 * 1024 * 1024

# Sentinel URL for a download's first page. No link can point to it, because empty links are treated as null.
_START = ""


@dataclass(frozen=True)
class SeriesSlice:
    """One series of a multi-dimensional table. `fields` maps output columns to their raw source fields.

    If `kept_fields` is set, `narrow_pages` projects entries to their period, dimension codes and those fields.
    """

    table_id: str
    fields: Mapping[str, str]
    codes: Mapping[str, str]
    grain: Grain
    periods: Sequence[str] | None = None
    kept_fields: Sequence[str] | None = None

    @classmethod
    def total_of(
        cls, dataset: Dataset, periods: Sequence[str] | None = None
    ) -> "SeriesSlice":
        """Return a dataset's total series, with its measures as `first_measure` and `second_measure`."""
        fields = dict(
            zip(
                ("first_measure", "second_measure"),
                (measure.field for measure in dataset.measures),
            )
        )
        return cls(dataset.table_id, fields, dataset.dimensions, dataset.grain, periods)

    def holds(self, entry: Column) -> Column:
        """Check whether a page entry belongs to the series. Codes must match exactly, including trailing spaces."""
        period = as_text(entry[PERIOD_FIELD])
        conditions = [F.col("table_id") == self.table_id]
        conditions += [
            as_text(entry[name]) == code for name, code in self.codes.items()
        ]
        conditions += [period.contains(self.grain.code)]
        if self.periods is not None:
            conditions += [period.isin(list(self.periods))]
        return all_of(conditions)

    def trimmed(self, entry: Column, text: Column) -> Column:
        """Return the projected entry as JSON, or its original `text` if `kept_fields` is not set."""
        if self.kept_fields is None:
            return text
        names = dict.fromkeys([*self.codes, PERIOD_FIELD, *self.kept_fields])
        return F.to_json(F.struct(*[entry[name].alias(name) for name in names]))


TOTALS = [SeriesSlice.total_of(dataset) for dataset in DATASETS]


def parse_pages(pages: DataFrame, fields: Sequence[str] = (PERIOD_FIELD,)) -> DataFrame:
    """Parse and validate each page's JSON body.

    `entries` holds the given fields of each entry (null for a non-object entry) and is itself null if the
    body has no `value` array. `link` is the next page's URL. `fault` is the reason a page is invalid.
    """
    links = [F.col("page")[name] for name in LINK_FIELDS]
    fault_rules = {
        "not_a_json_object": F.isnull("page"),
        "value_is_not_a_list": F.isnull("entries"),
        "entry_is_not_an_object": F.exists("entries", lambda entry: entry.isNull()),
        "link_is_not_text": any_of(
            ~is_missing(link) & as_text(link).isNull() for link in links
        ),
    }
    return (
        pages.withColumn(
            "page", parse_object_with_array("body", "value", fields, LINK_FIELDS)
        )
        .withColumn("entries", F.col("page.value"))
        .withColumn(
            "link", F.coalesce(*[F.nullif(as_text(link), F.lit("")) for link in links])
        )
        .withColumn("fault", first_matching_rule(fault_rules))
    )


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per entry. Each invalid page yields one row with its `fault` and `body`."""
    is_valid = F.isnull("fault")
    entries_with_json = F.arrays_zip(
        F.col("entries").alias("fields"), F.col("texts").alias("text")
    )
    exploded = _with_entry_json(parse_pages(pages)).select(
        *[name for name in pages.columns if name != "body"],
        "fault",
        F.when(~is_valid, F.col("body")).alias("body"),
        F.posexplode_outer(F.when(is_valid, entries_with_json)).alias("index", "entry"),
    )
    return (
        exploded.filter(~is_valid | F.isnotnull("index"))
        .withColumns(
            {
                "entry_number": (F.col("index") + 1).cast("long"),
                "source_period": as_text(F.col("entry.fields")[PERIOD_FIELD]),
                "record_text": F.col("entry.text"),
            }
        )
        .drop("index", "entry")
    )


def extract_series(pages: DataFrame, slices: Sequence[SeriesSlice]) -> DataFrame:
    """Return one row per data entry that matches one of the slices, with that slice's fields as numbers."""
    columns = dict.fromkeys(column for series in slices for column in series.fields)

    def build_record(series: SeriesSlice, entry: Column, index: Column) -> Column:
        measures = {
            column: as_number(entry[field]) for column, field in series.fields.items()
        }
        return F.struct(
            (index + 1).cast("long").alias("entry_number"),
            as_text(entry[PERIOD_FIELD]).alias("source_period"),
            *[
                measures.get(column, F.lit(None).cast("double")).alias(column)
                for column in columns
            ],
        )

    def match_entry(entry: Column, index: Column) -> Column:
        return F.coalesce(
            *[
                F.when(series.holds(entry), build_record(series, entry, index))
                for series in slices
            ]
        )

    parsed = parse_pages(
        pages.filter(_has_figures_of(slices)), _get_slice_fields(slices)
    )
    matched = parsed.select(
        "page_id",
        MARKET_ID,
        "table_id",
        F.inline(F.array_compact(F.transform("entries", match_entry))),
    )
    return matched.select(
        "page_id", "entry_number", MARKET_ID, "table_id", "source_period", *columns
    )


def narrow_pages(pages: DataFrame, slices: Sequence[SeriesSlice]) -> DataFrame:
    """Filter page bodies to the given slices, as if the API had applied the filter server-side.

    Invalid pages, period metadata and other tables pass through unchanged.
    """

    def project_matching_entry(entry: Column, text: Column) -> Column:
        return F.coalesce(
            *[
                F.when(series.holds(entry), series.trimmed(entry, text))
                for series in slices
            ]
        )

    matched_entries = F.array_compact(
        F.zip_with("entries", "texts", project_matching_entry)
    )
    filtered_body = to_json_with_array(
        F.struct(F.col("link").alias(LINK_FIELDS[0])), "value", matched_entries
    )
    body = F.when(_has_figures_of(slices) & F.isnull("fault"), filtered_body).otherwise(
        F.col("body")
    )
    return (
        _with_entry_json(parse_pages(pages, _get_slice_fields(slices)))
        .withColumn("body", body)
        .select(*pages.columns)
    )


def follow_pagination(
    pages: DataFrame, small_group_threshold: int = SMALL_GROUP_THRESHOLD
) -> DataFrame:
    """Return the pages reachable from each request's first page, without bodies, numbered by `position`.

    If a URL was fetched more than once, the latest attempt is used, even if it is invalid.
    """
    node_urls = F.array(
        F.nullif(F.col("url"), F.lit(_START)), F.when(F.col("is_first"), _START)
    )
    attempts = parse_pages(pages).select(
        "request_id",
        F.explode(F.array_compact(node_urls)).alias("node"),
        F.when(F.isnull("fault"), F.col("link")).alias("next_node"),
        "page_id",
        MARKET_ID,
        "table_id",
        "resource_name",
        "url",
        "fetched_at",
        "fault",
        F.array_size("entries").alias("entry_count"),
        F.octet_length("body").alias("body_bytes"),
    )
    latest_attempts = get_latest_per_key(
        attempts, ["request_id", "node"], "fetched_at", "page_id"
    )
    nodes = materialize(latest_attempts.withColumn("is_start", F.col("node") == _START))
    return materialize(
        traverse_chains(nodes, "request_id", small_group_threshold).drop(
            "origin", "node", "is_start"
        )
    )


def download_outcomes(pages: DataFrame, reachable_pages: DataFrame) -> DataFrame:
    """Classify each request's outcome from its `reachable_pages`. Counts are null for incomplete downloads."""
    request_stats = reachable_pages.groupBy("request_id").agg(
        F.count("*").alias("page_count"),
        F.sum("entry_count").alias("row_count"),
        F.bool_or(F.isnotnull("fault")).alias("unsound"),
        F.max_by("next_node", "position").alias("last_link"),
    )
    # If the last page still has a link, its target was either already visited (a cycle) or never fetched.
    fetched_urls = pages.select(
        "request_id", F.col("url").alias("last_link"), F.lit(True).alias("landed")
    ).distinct()
    request_status = request_stats.join(
        fetched_urls, ["request_id", "last_link"], "left"
    )
    outcome = first_matching_rule(
        {
            "bad_page": F.col("unsound"),
            "loop": F.col("landed"),
            "missing_page": F.isnull("page_count") | F.isnotnull("last_link"),
            EMPTY: F.col("row_count") == 0,
            WRITTEN: F.lit(True),
        }
    )
    is_complete = outcome.isin(WRITTEN, EMPTY)
    return (
        pages.select("request_id")
        .distinct()
        .join(request_status, "request_id", "left")
        .select(
            "request_id",
            outcome.alias("outcome"),
            F.when(is_complete, F.col("page_count")).alias("page_count"),
            F.when(is_complete, F.col("row_count")).alias("row_count"),
        )
    )


def assemble_snapshots(
    pages: DataFrame, reachable_pages: DataFrame, pages_per_part: int = PAGES_PER_PART
) -> DataFrame:
    """Build one snapshot per request in `reachable_pages`, with its `records` in page and entry order.

    A download exceeding `pages_per_part` pages or `BYTES_PER_PART` bytes is split across rows with the same
    envelope, so that no task has to hold all of it. `records_before` is each row's record offset in the download.
    """
    first_page = F.struct(
        F.col("url").alias("source"), MARKET_ID, "table_id", "resource_name"
    )
    block = F.floor(F.col("position") / pages_per_part)
    running_bytes = F.sum("body_bytes").over(
        Window.partitionBy("request_id", block).orderBy("position")
    )
    part_keys = {
        "snapshot_id": F.col("request_id"),
        "block": block,
        "part": F.floor(running_bytes / BYTES_PER_PART),
    }
    reachable_pages = reachable_pages.withColumns(part_keys)
    parts = reachable_pages.groupBy(*part_keys).agg(
        F.sum("entry_count").alias("entries"),
        F.max("fetched_at").alias("fetched_at"),
        F.min_by(first_page, "position").alias("first_page"),
    )
    running_window = Window.partitionBy("snapshot_id").orderBy("block", "part")
    snapshot_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    envelopes = parts.select(
        *part_keys,
        F.first("first_page").over(snapshot_window).alias("first_page"),
        F.max("fetched_at").over(snapshot_window).alias(RETRIEVED_AT),
        F.sum("entries").over(snapshot_window).alias("row_count"),
        (F.sum("entries").over(running_window) - F.col("entries")).alias(
            "records_before"
        ),
    ).select(*part_keys, "first_page.*", RETRIEVED_AT, "row_count", "records_before")

    page_metadata = reachable_pages.select(*part_keys, "page_id", "position").join(
        envelopes, list(part_keys)
    )
    ordered_records = F.flatten(
        F.sort_array(F.collect_list(F.struct("position", "texts")))["texts"]
    )
    # Bodies are many times larger in memory than on disk, so they must not be the build side of the join.
    joined = _with_entry_json(
        pages.select("page_id", "body").join(
            page_metadata.hint("shuffle_hash"), "page_id"
        )
    )
    return (
        joined.groupBy(*envelopes.columns)
        .agg(ordered_records.alias("records"))
        .drop("block", "part")
    )


def _has_figures_of(slices: Sequence[SeriesSlice]) -> Column:
    table_ids = [series.table_id for series in slices]
    return (F.col("resource_name") == DATA_RESOURCE) & F.col("table_id").isin(table_ids)


def _get_slice_fields(slices: Sequence[SeriesSlice]) -> list[str]:
    fields_per_slice = [
        (*series.codes, *series.fields.values(), *(series.kept_fields or ()))
        for series in slices
    ]
    return [PERIOD_FIELD, *[name for names in fields_per_slice for name in names]]


def _with_entry_json(pages: DataFrame) -> DataFrame:
    """Add a `texts` column with each valid page's entries as JSON strings, preserving the source field order.

    Re-parsing the body is five times faster than serialising the already parsed entries.
    """
    parsed = pages.withColumn(
        "texts", parse_object("body", "struct<value: array<string>>")
    )
    return parsed.withColumn("texts", F.col("texts.value"))
