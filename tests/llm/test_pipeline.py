"""Per-stage and end-to-end tests for the corpus pipeline."""

import corpus_pipeline
from tests.llm.corpora import (
    collect_sorted,
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import (
    PIECE_COLUMNS,
    expected_chunks,
    validate_and_collect_sequences,
)
from workgauge.sources.scratch import materialize

BENCHMARK_ITEM = generate_text("item", 15)


def write_corpus(spark, corpus_dir, docs):
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    long_text = generate_text("long", 2000)
    rows = [
        (1, long_text),
        (2, long_text + " more"),
        (3, long_text),
        (4, generate_text(4, 50).upper()),
        (5, f"{generate_text(5, 30)} {BENCHMARK_ITEM}"),
    ]
    # The password is fake test data.
    rows += [(6, f"{generate_text(6, 30)} password=hunter2hunter2"), *edge_case_rows()]
    docs = with_conflicting_columns(documents(spark, rows))
    corpus_dir = write_corpus(spark, tmp_path, docs)

    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_docs.dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted(docs, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [1, 2, 3, 5, 6, 8999, 8999, 8999, None, None],
        [1, 5, 6, 8999, 8999, None, None],
        [1, 6, 8999, 8999, None, None],
        [1, 6, 8999, 8999, None, None],
    ]
    final_rows = collect_sorted(docs, "doc_id", "text")
    assert dict(final_rows)[6] == f"{generate_text(6, 30)} [REDACTED]"

    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert collect_sorted(packed_df, *PIECE_COLUMNS) == sort_rows(
        chunk[:4] for chunk in expected_chunks(final_rows)
    )
    validate_and_collect_sequences(packed_df)


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents(spark, []))
    ).isEmpty()
