"""Tests for the tokenisation, sliding window and span utilities shared by all operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpora import collect_sorted
from workgauge.llm.batches import SMALL_BATCH_BYTES, slice_by_bytes, use_small_batches
from workgauge.llm.spans import mask_spans, merge_spans
from workgauge.llm.words import VERBATIM, Words


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\n\t\x00😀", max_size=60), max_size=6), st.integers(1, 4))
def test_windows_match_reference_and_map_one_to_one_to_hashes(texts, length):
    words = Words(pa.array(["cut off", *texts])[1:], VERBATIM)
    text_indices, starts = words.windows(length)
    phrases = words.phrases(starts, length).to_pylist()
    expected = [
        (i, window)
        for i, text in enumerate(texts)
        for window in plain.windows(plain.words(text), length)
    ]
    assert list(zip(text_indices, phrases)) == [
        (i, " ".join(window) + " ") for i, window in expected
    ]
    hashes = words.hashes(length)[starts]
    assert len(set(zip(hashes, phrases))) == len(set(hashes)) == len(set(phrases))


def test_slices_cover_batch_and_exceed_byte_limit_by_at_most_one_text():
    sizes = np.array([3, 0, 40, 5, 5, 0, 9, 1])
    slices = list(slice_by_bytes(pa.array(["x" * size for size in sizes]), 10))
    assert [
        i for row_slice in slices for i in range(row_slice.start, row_slice.stop)
    ] == list(range(len(sizes)))
    assert all(sizes[row_slice][1:].sum() <= 10 for row_slice in slices)
    assert not list(slice_by_bytes(pa.array([], pa.string())))


def test_small_batches_exceed_byte_limit_by_at_most_one_text(spark):
    def compute_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [[len(text) for text in batch["text"].to_pylist()]]}
            )

    sizes = [100_000] * 50 + [2 * SMALL_BATCH_BYTES] + [100_000] * 30
    sizes_df = spark.createDataFrame([(size,) for size in sizes], "size int").coalesce(
        1
    )
    with use_small_batches(spark):
        lengths_df = sizes_df.select(
            F.repeat(F.lit("x"), "size").alias("text")
        ).mapInArrow(compute_text_lengths, "lengths array<long>")
        batches = [row.lengths for row in lengths_df.collect()]
    assert sorted(size for batch in batches for size in batch) == sorted(sizes)
    assert all(sum(batch[:-1]) <= SMALL_BATCH_BYTES for batch in batches)


def test_merges_overlapping_nested_and_adjacent_spans(spark):
    cases = [
        (1, "😀bcdefgh", [(0, 5), (1, 2), (4, 6)], [(0, 6)], "#gh"),
        (2, "a😀c\ufeffefgh", [(1, 2), (2, 3), (5, 8)], [(1, 3), (5, 8)], "a#\ufeffe#"),
        (3, "abc", [], [], "abc"),
        (4, "abc", [(0, 3)], [(0, 3)], "#"),
    ]
    schema = "id int, t string, s array<struct<start: int, end: int>>"
    input_df = spark.createDataFrame([case[:3] for case in cases], schema)
    result_df = input_df.select(
        "id",
        merge_spans(F.col("s"), F.length("t")).alias("m"),
        mask_spans(F.col("t"), F.col("s"), "#"),
    )
    assert collect_sorted(result_df) == [(case[0], *case[3:]) for case in cases]
