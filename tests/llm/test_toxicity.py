"""Tests for toxicity scoring. The "insults" here are made-up nonsense words."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    collect_sorted,
    documents,
    edge_case_rows,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from workgauge.llm import queries
from workgauge.llm.toxicity import TrainingConfig, score_toxicity, train

INSULTS = [
    stem + suffix
    for stem in ("wyxquoch", "jhexcywq")
    for suffix in ("", "er", "ing", "ish")
]


def generate_toxic_text(seed, insults=INSULTS):
    rng = random.Random(seed)
    return " ".join(
        f"{generate_text((seed, i), 20)} {rng.choice(insults)}" for i in range(4)
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_toxic_text(i) if i % 4 == 0 else generate_text(i, 80))
        for i in range(400)
    ]
    near_duplicates = [
        (i, f"{generate_toxic_text(0)} {generate_text(i, 1)}")
        for i in range(1000, 1100)
    ]
    label_rows = [
        (doc_id, int(doc_id % 4 == 0 or doc_id >= 1000))
        for doc_id, _ in rows + near_duplicates
    ]
    label_rows += [(0, 0), (None, 1), (9000, 0), (1, None)]
    docs_df = with_conflicting_columns(
        documents(spark, rows + near_duplicates + edge_case_rows())
    )
    return train(docs_df, labels(spark, label_rows), TrainingConfig(max_documents=200))


def collect_scores(spark, model, *texts):
    return [
        score
        for _, score in sorted(
            collect_sorted(score_toxicity(documents(spark, enumerate(texts)), model))
        )
    ]


def test_detects_toxicity_in_unseen_texts_word_variants_and_at_end_of_long_text(
    spark, model
):
    long_text = generate_text("start", 3000) + " " + " ".join(INSULTS * 12)
    assert (
        min(
            collect_scores(
                spark,
                model,
                generate_toxic_text(-1),
                generate_toxic_text(-2).upper(),
                generate_toxic_text(-3, ["wyxquochly"]),
                long_text,
            )
        )
        > 0.7
    )


def test_does_not_overfit_to_neutral_words_in_duplicated_toxic_text(spark, model):
    without_insults = " ".join(
        word for word in generate_toxic_text(0).split() if word not in INSULTS
    )
    assert (
        max(collect_scores(spark, model, without_insults, generate_text("new", 500)))
        < 0.3
    )


def test_edge_case_rows_get_low_scores(spark, model):
    result = collect_sorted(
        score_toxicity(
            with_conflicting_columns(documents(spark, edge_case_rows())), model
        )
    )
    assert len(result) == len(edge_case_rows()) and all(
        0 < score < 0.3 for _, score in result
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "marks", [[], [(i, 0) for i in range(20)], [(i, i % 2) for i in range(20)]]
)
def test_uninformative_labels_produce_constant_score(spark, marks):
    constant_model = train(
        documents(spark, [(i, generate_text(i, 30)) for i in range(20)]),
        labels(spark, marks),
    )
    (score,) = set(
        collect_scores(
            spark, constant_model, None, generate_text(1, 30), generate_toxic_text(1)
        )
    )
    assert 0 < score < 1


def test_recall_and_false_positive_rate_on_held_out_samples(spark, samples):
    true_labels = dict(sample_rows(samples, "labels", "doc_id", "toxic", size="sf0.1"))
    result = collect_sorted(queries.toxicity_scores(spark, str(samples / "sf0.1")))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, _, _ in result
    )
    assert all(predicted == (score >= 0.7) for _, _, score, predicted in result)
    pairs = np.array(
        [
            (true_labels[doc_id], predicted)
            for doc_id, held_out, _, predicted in result
            if held_out and doc_id in true_labels
        ]
    )
    assert (
        pairs[pairs[:, 0] == 1, 1].mean() > 0.85
        and pairs[pairs[:, 0] == 0, 1].mean() < 0.01
    )
