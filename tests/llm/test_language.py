"""Tests for language identification."""

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_sorted,
    documents,
    edge_case_rows,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from workgauge.llm import queries
from workgauge.llm.language import (
    TrainingConfig,
    identify_languages,
    rejection_threshold,
    train,
)

CYRILLIC = str.maketrans("abdefgiklmnoprstuvz", "абдефгиклмнопрстувз")


def make_bilingual_docs(spark, unlabelled=()):
    rows = [
        (doc_id, generate_text(doc_id, 40).translate(CYRILLIC if doc_id % 2 else {}))
        for doc_id in range(100, 200)
    ]
    langs = ["cy" if doc_id % 2 else "la" for doc_id, _ in rows] + [None] * len(
        unlabelled
    )
    return documents(spark, [*rows, *unlabelled], lang=langs)


def test_classifies_full_text_and_handles_unknown_scripts_and_edge_cases(spark):
    mostly_cyrillic = (
        f"{generate_text(1, 100)} {generate_text(2, 2000).translate(CYRILLIC)}"
    )
    unlabelled = [
        (1, mostly_cyrillic),
        (2, generate_text(3, 9).translate(CYRILLIC).upper()),
        (3, "語"),
        (4, "12 + 3 😀"),
    ]
    unlabelled += edge_case_rows()
    result = collect_sorted(
        identify_languages(
            with_conflicting_columns(make_bilingual_docs(spark, unlabelled))
        )
    )
    predictions = {doc_id: prediction for doc_id, *prediction in result}
    assert len(result) == 100 + len(unlabelled) and all(
        0 <= score <= 1 for _, _, score, _ in result
    )
    assert [predictions[doc_id][0] for doc_id in (1, 2, None)] == ["cy", "cy", "la"]
    assert predictions[3][0] != "und" and predictions[3][1] < 0.7
    assert [predictions[doc_id] for doc_id in (4, 9000, 9001, 9002)] == [
        ["und", 0.0, True]
    ] * 4


def test_model_is_independent_of_partitioning(spark):
    model_a, model_b = (
        train(
            make_bilingual_docs(spark).repartition(num_partitions),
            TrainingConfig(max_documents=30),
        )
        for num_partitions in (1, 5)
    )
    assert model_a.languages == ["cy", "la"] and np.array_equal(
        model_a.embeddings, model_b.embeddings
    )


def test_handles_missing_training_data(spark):
    assert collect_sorted(identify_languages(documents(spark, [(1, "words")]))) == [
        (1, "und", 0.0, True)
    ]
    assert identify_languages(documents(spark, [])).isEmpty()


def test_rejection_threshold_increases_to_meet_target_precision(spark):
    rows = (
        [("a", "b", 0.6)] * 5
        + [("a", "b", 0.75)] * 2
        + [("a", "a", 0.9)] * 20
        + [(None, "a", 0.99)]
    )
    scored_df = spark.createDataFrame(
        rows, "lang string, lang_pred string, score double"
    )
    assert [
        rejection_threshold(scored_df, precision) for precision in (0.7, 0.9, 0.99)
    ] == [0.5, 0.601, 0.751]


def test_classifies_held_out_samples_without_label_leakage(spark, samples, tmp_path):
    result = collect_sorted(queries.document_languages(spark, str(samples / "sf0.01")))
    labels = dict(sample_rows(samples, "documents", "doc_id", "lang"))
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, is_held_out, lang, *_ in result
                if is_held_out
            ]
        )
        > 0.98
    )

    held_out = F.col("doc_id").isin(
        [doc_id for doc_id, is_held_out, *_ in result if is_held_out]
    )
    docs = spark.read.parquet(str(samples / "sf0.01" / "documents.parquet"))
    docs.withColumn("lang", F.when(held_out, "xx").otherwise(docs.lang)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted(queries.document_languages(spark, str(tmp_path))) == result
