"""Tests for substring deduplication, which removes passages already present in an earlier document."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.corpora import (
    collect_sorted,
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from workgauge.llm import queries, substrings
from workgauge.llm.substrings import PartitioningConfig, remove_repeated_passages
from workgauge.llm.words import VERBATIM, Words


def assert_matches_reference(spark, rows, window, partitioning):
    result = collect_sorted(
        remove_repeated_passages(
            with_conflicting_columns(documents(spark, rows)), window, partitioning
        )
    )
    assert all(
        n_words - n_removed == len(plain.words(text))
        for _, text, n_words, n_removed in result
    )
    actual = sort_rows(
        (doc_id, n_words, plain.words(text)) for doc_id, text, n_words, _ in result
    )
    assert actual == sort_rows(plain.remaining_words(rows, window))


@pytest.mark.parametrize(
    "partitioning",
    [
        PartitioningConfig(),
        PartitioningConfig(
            minimiser_words=2, sample_step=1, frequent_count=3, passes=3
        ),
    ],
)
def test_matches_reference_on_duplicates_shared_passages_and_edge_cases(
    spark, partitioning
):
    passage = generate_text("passage", 60)
    line = generate_text("line", 12)
    rows = [
        (
            i,
            f"{generate_text(i, i % 9)} {passage} {generate_text(-i, 4)} {line} {generate_text(i + 0.5, 3)}",
        )
        for i in range(5, 80)
    ]
    rows += [(i, generate_text("copy", 40)) for i in range(100, 140)]
    rows += [
        (-3, f"{generate_text('own', 20)} {generate_text('own', 20)}"),
        (200, "la " * 14),
        (201, passage.upper()),
        (None, passage),
    ]
    rows += [
        (5, generate_text("copy", 40)),
        (7, generate_text("other", 90)),
        (150, generate_text("copy", 13)),
        (151, generate_text("copy", 12)),
    ]
    assert_matches_reference(spark, rows + edge_case_rows(), 13, partitioning)


def test_handles_buckets_spanning_multiple_batches(spark, tiny_batches):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices("abc", k=rng.randint(0, 40)))) for i in range(120)]
    assert_matches_reference(
        spark,
        rows,
        7,
        PartitioningConfig(minimiser_words=1, frequent_count=10**6, passes=1),
    )


def test_hash_collisions_do_not_merge_distinct_windows(monkeypatch):
    words = Words(pa.array(["a b c", "b a b"]), VERBATIM)
    monkeypatch.setattr(words, "hashes", lambda length: np.zeros(6, np.uint64))
    assert substrings._first_occurrences(words, words.windows(2)[1], 2).tolist() == [
        0,
        1,
        2,
        0,
    ]


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, "Title\n\nx  a\tb\nc y.\n")])
    assert collect_sorted(remove_repeated_passages(docs_df, 3)) == [
        (1, "a b c", 3, 0),
        (2, "Title\n\nx  y.\n", 6, 3),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_repeated_passages_match_reference_on_sample_data(spark, samples):
    reference_rows = plain.remaining_words(
        sample_rows(samples, "documents", "doc_id", "text"), 13
    )
    expected = (
        (doc_id, n_words, n_words - len(words), plain.sha256(" ".join(words)))
        for doc_id, n_words, words in reference_rows
    )
    assert collect_sorted(
        queries.repeated_passages(spark, str(samples / "sf0.01"))
    ) == sort_rows(expected)
