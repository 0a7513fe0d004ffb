"""Tests for secret detection and redaction. All keys, tokens and passwords here are fake."""

import math
import random
import string
from collections import Counter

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
from workgauge.llm.secret_scan import find_secrets, redact_secrets, window_entropies

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
RANDOM_KEY = "q8Zr3LxT0vNb7KpWm2Ys5HdC"


def detect_secret_kinds(spark, texts, **options):
    spans_by_doc_id = dict(
        collect_sorted(find_secrets(documents(spark, enumerate(texts)), **options))
    )
    return [[kind for _, kind, _ in spans_by_doc_id[i]] for i in range(len(texts))]


def test_known_patterns_match_reference_on_random_and_edge_case_texts(spark):
    fragments = [
        "token",
        "ToKen",
        "API_key",
        "apikey",
        "to\u212aen",
        "=",
        " = ",
        ":",
        "'",
        '"',
        " ",
        "\n",
        "😀",
    ]
    fragments += ["AKIA", "ZZ99ZZ", "0123abcd" * 2, "short", "long.enough"]
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices(fragments, k=40))) for i in range(600)]
    rows += [(600, "token=token = long.enough"), *edge_case_rows()]
    findings = collect_sorted(
        find_secrets(with_conflicting_columns(documents(spark, rows)))
    )
    pattern_findings = sort_rows(
        (doc_id, [span for span in spans if span[1] in REFERENCE_PATTERNS])
        for doc_id, spans in findings
    )
    assert pattern_findings == sort_rows(
        (doc_id, plain.spans(text, REFERENCE_PATTERNS)) for doc_id, text in rows
    )
    assert {kind for _, spans in pattern_findings for _, kind, _ in spans} == set(
        REFERENCE_PATTERNS
    )


@pytest.mark.parametrize("window", [1, 5, 20])
def test_incremental_entropy_matches_full_recomputation(window):
    text = "".join(random.Random(window).choices("aaabbcdefg012", k=300))
    expected = [
        -sum(
            count / window * math.log2(count / window)
            for count in Counter(ngram).values()
        )
        for ngram in plain.windows(text, window)
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ],
)
def test_detects_random_strings_in_every_character_class(spark, alphabet):
    rng = random.Random(2)
    texts = [
        f"{generate_text(i, 5)} {''.join(rng.choices(alphabet, k=32))}."
        for i in range(200)
    ]
    assert detect_secret_kinds(spark, texts).count(["entropy"]) >= 195


def test_sliding_window_detects_key_inside_low_entropy_string(spark):
    assert detect_secret_kinds(
        spark, ["z1" * 200 + RANDOM_KEY + "z1" * 200, "z1" * 400]
    ) == [["entropy"], []]


def test_allow_list_suppresses_only_entropy_findings(spark):
    non_secrets = [
        "3f2b8c1e-9d47-4a60-b5e3-7c08d1f96a24",
        "QuickBrownFoxJumpsOverLazyDog",
        "usr/local/share/applications/vim_gtk3",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert detect_secret_kinds(spark, [*non_secrets, "password=placeholder"]) == [
        []
    ] * len(non_secrets) + [["assign"]]
    assert detect_secret_kinds(spark, non_secrets, allow_list=[]) == [
        ["entropy"]
    ] * len(non_secrets)


def test_redaction_masks_overlapping_secrets_once_and_preserves_other_data(spark):
    rows = [(1, f'é😀 token = "{"5e" * 20}" and {RANDOM_KEY}.'), *edge_case_rows()]
    expected = [(1, 'é😀 [REDACTED]" and [REDACTED].')]
    # The long all-digit edge case matches the hex pattern, so it is redacted too.
    expected += [
        (doc_id, "[REDACTED]" if text and text.isdigit() else text)
        for doc_id, text in edge_case_rows()
    ]
    redacted_df = redact_secrets(with_conflicting_columns(documents(spark, rows)))
    assert collect_sorted(redacted_df) == collect_sorted(
        with_conflicting_columns(documents(spark, expected))
    )


def test_handles_empty_input(spark):
    assert (
        find_secrets(documents(spark, [])).isEmpty()
        and redact_secrets(documents(spark, [])).isEmpty()
    )


def test_secret_findings_match_reference_on_sample_data(spark, samples):
    report_df = queries.secret_findings(spark, str(samples / "sf0.01"))
    expected = (
        plain.span_report(*row, REFERENCE_PATTERNS)
        for row in sample_rows(samples, "documents", "doc_id", "text")
    )
    assert collect_sorted(report_df.drop("spans")) == sort_rows(expected)
