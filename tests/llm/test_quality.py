"""Tests for document quality rules and host-level rejection."""

import random
import re
from collections import Counter

import numpy as np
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
from workgauge.llm import queries
from workgauge.llm.quality import drop_low_quality, fit_beta_prior, evaluate_documents

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def measures(doc_id, text):
    words = plain.words(text)
    lines = [line for line in (text or "").split("\n") if plain.words(line)]
    windows = plain.windows(words, 8)
    counts = Counter(windows)
    repeated_positions = {
        i + offset
        for i, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(4)
    fragments = ["a ", "a ", "a\n", "😀# ", "\n", " \r\n"]
    rows = [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(150)
    ] + edge_case_rows()
    evaluated_df = evaluate_documents(with_conflicting_columns(documents(spark, rows)))
    assert collect_sorted(evaluated_df, *METRIC_COLUMNS) == sort_rows(
        measures(*row) for row in rows
    )


def test_each_rule_flags_only_its_own_violation(spark):
    clean_text = generate_text("clean", 60)
    violations = {
        "too_short": generate_text(1, 19),
        "repeated_passages": f"{generate_text(2, 20)} {clean_text} {generate_text(2, 20)}",
        "repeated_lines": clean_text + "\nMenu" * 4,
        "stuttering": " ".join(f"{word} {word}" for word in clean_text.split()),
        "symbols": clean_text.replace(" ", "## "),
        "shouting": clean_text.upper(),
        "word_length": " ".join(word * 6 for word in clean_text.split()),
    }
    evaluated_df = evaluate_documents(
        documents(
            spark, enumerate([*violations.values(), clean_text, generate_text(1, 20)])
        )
    )
    expected = [(i, [rule], False) for i, rule in enumerate(violations)] + [
        (7, [], True),
        (8, [], True),
    ]
    assert collect_sorted(evaluated_df, "doc_id", "failed_rules", "kept") == expected


def test_host_rejection_requires_enough_failures_and_drops_all_host_documents(spark):
    host_counts = {f"good{i}": (2, 18) for i in range(12)} | {
        "spam": (38, 2),
        "small": (2, 1),
        None: (30, 1),
    }
    sources = [host for host, counts in host_counts.items() for _ in range(sum(counts))]
    lengths = [
        length
        for n_failing, n_passing in host_counts.values()
        for length in [3] * n_failing + [25] * n_passing
    ]
    rows = [(i, generate_text(i, length)) for i, length in enumerate(lengths)]
    docs_df = with_conflicting_columns(documents(spark, rows, source=sources))

    verdicts = collect_sorted(
        evaluate_documents(docs_df)
        .select("source", "host_rejected", "host_failure_rate")
        .distinct()
    )
    assert [host for host, rejected, _ in verdicts if rejected] == ["spam"]
    assert 0.2 < {host: rate for host, _, rate in verdicts}["small"] < 0.6
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(host for (host,) in collect_sorted(filtered_df, "source")) == {
        host: n_passing
        for host, (_, n_passing) in host_counts.items()
        if host != "spam"
    }


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(5)
    doc_counts = rng.integers(1, 80, 4000)
    failures = rng.binomial(doc_counts, rng.beta(3, 12, len(doc_counts)))
    prior = fit_beta_prior(
        spark.createDataFrame(
            zip(doc_counts.tolist(), failures.tolist()), "documents int, failures int"
        )
    )
    assert prior.mean == pytest.approx(
        0.2, abs=0.01
    ) and prior.strength == pytest.approx(15, rel=0.2)


def test_rows_with_duplicate_or_null_ids_are_filtered_by_text(spark):
    valid_rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(1, 30)),
        (None, generate_text(2, 30)),
    ]
    filtered_df = drop_low_quality(
        documents(spark, [*valid_rows, (1, "short"), (None, None), (2, "")])
    )
    assert collect_sorted(filtered_df, "doc_id", "text") == sort_rows(valid_rows)
    assert drop_low_quality(documents(spark, [])).isEmpty()


def test_quality_verdicts_match_labels_on_sample_data(spark, samples):
    verdicts = collect_sorted(
        queries.quality_verdicts(spark, str(samples / "sf0.01")),
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
    )
    expected = [
        measures(*row) for row in sample_rows(samples, "documents", "doc_id", "text")
    ]
    expected = [
        (*metrics, metrics[1] < 20 or 100 * metrics[5] > 30 * metrics[1])
        for metrics in expected
    ]
    assert [row[:-1] for row in verdicts] == sort_rows(expected)
    labels = dict(sample_rows(samples, "labels", "doc_id", "quality"))
    label_matches = [
        kept == labels[doc_id]
        for doc_id, *_, failed, kept in verdicts
        if doc_id in labels and not failed
    ]
    assert np.mean(label_matches) > 0.99 and not any(
        failed and kept for *_, failed, kept in verdicts
    )
