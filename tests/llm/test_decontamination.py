"""Tests for benchmark decontamination."""

import random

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
from workgauge.llm import decontamination, queries
from workgauge.llm.decontamination import drop_contaminated, find_contamination
from workgauge.sources import sizes


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def assert_matches_reference(spark, rows, items, window=10, gram=5):
    contamination_df = find_contamination(
        with_conflicting_columns(documents(spark, rows)),
        benchmark(spark, items),
        window,
        gram,
    )
    result = collect_sorted(
        contamination_df, "doc_id", "n_words", "spans", "n_hit", "item_ids"
    )
    hits = [
        (doc_id, n_words, [pos for span in spans for pos in range(*span)], item_ids)
        for doc_id, n_words, spans, _, item_ids in result
    ]
    assert sort_rows(hits) == sort_rows(plain.find_overlaps(rows, items, window))
    assert [len(row[2]) for row in hits] == [row[3] for row in result]


@pytest.mark.parametrize("window, gram", [(10, 5), (10, 1), (6, 6)])
def test_finds_all_shared_windows_in_repetitive_text(spark, window, gram):
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for i in range(150)]
    items = [(i, " ".join(rng.choices("ab", k=rng.randint(5, 16)))) for i in range(12)]
    assert_matches_reference(spark, rows, items, window, gram)


@pytest.mark.parametrize("huge_benchmark", [False, True])
def test_handles_short_duplicate_and_null_items_with_edge_case_rows(
    spark, monkeypatch, huge_benchmark
):
    if huge_benchmark:
        monkeypatch.setattr(sizes, "MOST_BROADCAST_KEYS", 0)
        monkeypatch.setattr(decontamination, "_MOST_SIEVE_CELLS", 1)
        monkeypatch.setattr(decontamination, "_HITS_PER_SLICE", 2)
    item = generate_text("item", 30)
    items = [
        (1, item),
        (1, item),
        (2, generate_text("item", 10)),
        (3, "One!"),
        (4, None),
        (5, "?!"),
        (None, "Émile é 42"),
    ]
    rows = [
        (i, f"{generate_text(i, i)} {generate_text('item', i)} {generate_text(-i, 3)}")
        for i in range(1, 30)
    ]
    rows += [
        (50, item.upper().replace(" ", "_,\n")),
        (51, "émile é 42"),
        (52, "so Émile-é-42"),
        (None, item),
    ]
    assert_matches_reference(spark, rows + edge_case_rows(), [*items, (6, "la " * 11)])


def test_drops_only_contaminated_rows(spark):
    item = generate_text("item", 12)
    clean_rows = [(1, generate_text("item", 9)), (None, None), (3, ""), (3, "")]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, (1, item), (None, item), (2, item), (2, item)])
    )
    decontaminated_df = drop_contaminated(docs, benchmark(spark, [(1, item)]))
    assert collect_sorted(decontaminated_df) == collect_sorted(
        with_conflicting_columns(documents(spark, clean_rows))
    )


def test_handles_empty_inputs(spark):
    assert_matches_reference(spark, [(1, generate_text(1, 20))], [])
    assert_matches_reference(spark, [], [(1, generate_text(1, 20))])


def test_report_matches_reference_on_sample_data(spark, samples):
    rows = sample_rows(samples, "documents", "doc_id", "text")
    items = sample_rows(samples, "benchmark", "item_id", "text")
    expected = sort_rows(
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            plain.sha256(",".join(sorted(map(str, item_ids)))),
            bool(hits),
        )
        for doc_id, n_words, hits, item_ids in plain.find_overlaps(rows, items, 10)
    )
    assert (
        collect_sorted(queries.benchmark_overlap(spark, str(samples / "sf0.01")))
        == expected
    )
    assert any(row[-1] for row in expected)
