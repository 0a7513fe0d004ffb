"""Column expressions on arrays of spans: structs with a zero-based `start` and an exclusive `end`.

All run in O(n log n) steps for n spans, regardless of text length. Pass plain column references, since arguments
are evaluated more than once.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workgauge.functions.columns import bind

MASK = "[REDACTED]"


def span(start: Column, end: Column) -> Column:
    """Build a span struct from its start and end offsets."""
    return F.struct(start.alias("start"), end.alias("end"))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan with an associative `combine`, doubling the stride in each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), x)
            ).otherwise(x),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")), values, scan_step
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after `spans`, which must be sorted by start and may overlap.

    The leading and trailing gaps are included even if they are empty.
    """
    starts = F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))
    gaps = F.zip_with(
        starts, F.concat(spans["start"], F.array(length.cast("int"))), span
    )
    return F.filter(
        gaps,
        lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == F.size(spans)),
    )


def merge_spans(spans: Column, length: Column) -> Column:
    """Merge overlapping or adjacent `spans`, which must be sorted by start."""

    def invert_gaps(gaps: Column) -> Column:
        n_merged = F.size(gaps) - 1
        return F.zip_with(
            F.slice(gaps["end"], 1, n_merged), F.slice(gaps["start"], 2, n_merged), span
        )

    return bind(complement_spans(spans, length), invert_gaps)


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def mask_spans(text: Column, spans: Column, mask: str = MASK) -> Column:
    """Replace each contiguous range of code points in `text` covered by the sorted `spans` with a single `mask`."""

    def extract_unmasked(utf32_bytes: Column) -> Column:
        def decode_gap(gap: Column) -> Column:
            code_points = F.substring(
                utf32_bytes, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
            )
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), code_points), "UTF-32")

        return F.transform(complement_spans(spans, F.length(text)), decode_gap)

    # UTF-32 uses four bytes per code point, so a range can be sliced without scanning the preceding text.
    return F.when(
        F.size(spans) > 0,
        F.array_join(bind(F.encode(text, "UTF-32"), extract_unmasked), mask),
    ).otherwise(text)


def redact_documents(docs: DataFrame, spans: Column, mask: str = MASK) -> DataFrame:
    """Apply `mask_spans` to the `text` column. `spans` may be expensive, so it is evaluated only once.

    If an `n_chars` column exists, it is updated for redacted rows.
    """
    temp_name = "_" * (1 + max(map(len, docs.columns)))
    span_col = F.col(temp_name)
    masked = docs.withColumn(temp_name, spans).withColumn(
        "text", mask_spans(F.col("text"), span_col, mask)
    )
    if "n_chars" in docs.columns:
        masked = masked.withColumn(
            "n_chars",
            F.when(F.size(span_col) > 0, F.length("text")).otherwise(F.col("n_chars")),
        )
    return masked.drop(temp_name)


def listed(spans: Column) -> Column:
    """Format spans that have a `kind` field as a comma-separated string of `kind:start:end` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )
