"""Compare the corpus queries that can be expressed in SQL against their reference SQL."""

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_tables_equal, connect_duckdb
from workgauge.llm import queries
from workgauge.llm.definitions import get_reference_sql


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, spark, samples, tmp_path_factory):
    if request.param == "sample":
        return samples / "sf0.01"
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        f"{generate_text(i, i % 3)} {generate_text('passage', i)}" for i in range(8, 17)
    ] + EDGE_CASE_TEXTS * 2
    documents(spark, enumerate(texts)).write.parquet(f"{corpus_dir}/documents.parquet")
    items = [
        (2, generate_text("passage", 12)),
        (10, generate_text("passage", 10).upper()),
        (3, "One!"),
        (4, None),
        (None, "z"),
    ]
    spark.createDataFrame(items * 2, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return corpus_dir


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.benchmark_overlap]
)
def test_query_matches_reference_sql(spark, folder, query):
    assert_tables_equal(
        query(spark, str(folder)),
        connect_duckdb(folder).sql(get_reference_sql(query)).to_arrow_table(),
    )
