"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

from tests.llm import plain
from tests.llm.corpora import (
    collect_sorted,
    documents,
    sort_rows,
    edge_case_rows,
    sample_rows,
    with_conflicting_columns,
)
from workgauge.llm import queries
from workgauge.llm.pii import find_pii, redact_pii


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return 12 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def collect_findings(spark, *texts):
    spans_by_doc = dict(collect_sorted(find_pii(documents(spark, enumerate(texts)))))
    return [
        [
            (kind, text[start:end], score)
            for start, kind, end, score in spans_by_doc[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_base_recognizers_match_reference_on_random_text(spark):
    parts = [
        "a",
        "b.c",
        "_",
        "@",
        "@x.y",
        ".",
        "-",
        " ",
        "+",
        "+31 ",
        "(",
        ")",
        "😀",
        "\n",
        "1",
        "25",
        "256",
        "000",
    ]
    parts += ["1.2.", "4111 1111", "11111111", "0000000000007"]
    rng = random.Random(3)
    rows = [(doc_id, "".join(rng.choices(parts, k=50))) for doc_id in range(1500)]
    rows += [(1500, "a@b.c_d@e.f"), (1501, "999.1.2.3.4"), (1502, "1.2.3.4.5.6.7.8")]
    findings = collect_sorted(find_pii(documents(spark, rows)))
    base_findings = sort_rows(
        (doc_id, [span[:3] for span in spans if span[1] in REFERENCE_RECOGNIZERS])
        for doc_id, spans in findings
    )
    assert base_findings == sort_rows(
        (doc_id, plain.spans(text, REFERENCE_RECOGNIZERS)) for doc_id, text in rows
    )
    assert {kind for _, spans in base_findings for _, kind, _ in spans} == set(
        REFERENCE_RECOGNIZERS
    )


def test_edge_case_rows_have_no_spans(spark):
    rows = [*edge_case_rows(), (1, "1 " * 50_000), (2, "+1" + "(" * 50_000)]
    findings_df = find_pii(with_conflicting_columns(documents(spark, rows)))
    assert collect_sorted(findings_df) == sort_rows((doc_id, []) for doc_id, _ in rows)
    assert find_pii(documents(spark, [])).isEmpty()


def test_handles_many_spans_and_long_spans(spark):
    many_spans, long_spans = collect_findings(
        spark, "é a@b.cd" * 20_000, "a@b" + ".c" * 50_000
    )
    assert many_spans == [("email", "a@b.cd", 0.8)] * 20_000
    assert [len(text) for _, text, _ in long_spans] == [100_003]


def test_validates_card_and_iban_checksums(spark):
    texts = [
        "4111-1111-1111-1111",
        "4111-1111-1111-1112",
        "GB82 WEST 1234 5698 7654 32.",
        "GB83WEST12345698765432",
    ]
    assert collect_findings(spark, *texts) == [
        [("card", texts[0], 0.6)],
        [],
        [("iban", texts[2][:-1], 0.7)],
        [],
    ]


def test_context_adjusts_scores_but_filters_only_additional_pii_types(spark):
    distant_context = "SSN" + " and so on" * 5
    texts = [
        "My SSN is 219-09-9999",
        "219-09-9999",
        f"{distant_context} 219-09-9999",
        "SSN 666-09-9999",
        "call (202) 555-0143",
    ]
    assert collect_findings(
        spark,
        *texts,
        "Version 1.2.3.4",
        "1.2.3.4 is the server",
        "call +1 (202) 555-0143",
    ) == [
        [("ssn", "219-09-9999", 0.65)],
        [],
        [],
        [],
        [("local_phone", "(202) 555-0143", 0.65)],
        [("ip", "1.2.3.4", 0.3)],
        [("ip", "1.2.3.4", 0.95)],
        [("phone", "+1 (202) 555-0143", 0.95)],
    ]


def test_redaction(spark):
    docs = documents(
        spark, [(1, "😀 jo@example.org, 10.0.0.1"), (2, None), (3, "plain")]
    )
    expected = [(1, "😀 #, #"), (2, None), (3, "plain")]
    assert (
        collect_sorted(
            redact_pii(with_conflicting_columns(docs), "#"), "doc_id", "text"
        )
        == expected
    )


def test_report_matches_reference_on_sample_data(spark, samples):
    report_df = queries.personal_data_findings(spark, str(samples / "sf0.01"))
    expected = (
        plain.span_report(*row, REFERENCE_RECOGNIZERS)
        for row in sample_rows(samples, "documents", "doc_id", "text")
    )
    assert collect_sorted(report_df.drop("spans")) == sort_rows(expected)
    assert not re.search(
        "Python|Arrow|Exchange",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_redaction_updates_n_chars(spark):
    # The email address is fake test data.
    docs = with_conflicting_columns(
        documents(
            spark, [(1, "ask nobody.at.all@example.org"), (2, "plain"), (3, None)]
        )
    )
    redacted_df = redact_pii(docs, "#")
    assert redacted_df.dtypes == docs.dtypes
    assert collect_sorted(redacted_df, "doc_id", "text", "n_chars") == [
        (1, "ask #", 5),
        (2, "plain", 5),
        (3, None, None),
    ]
