"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of corpus tables, and processes the full
output of the previous stage. All stages except the last preserve the input schema, including any extra columns.
Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from workgauge.llm.batches import use_small_batches
from workgauge.llm.decontamination import drop_contaminated
from workgauge.llm.quality import drop_low_quality
from workgauge.llm.queries import packing_manifest
from workgauge.llm.secret_scan import redact_secrets
from workgauge.llm.simhash import drop_near_duplicates
from workgauge.llm.tables import read_corpus_table
from workgauge.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or whose host's documents mostly fail."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group. Identical rows collapse to one."""
    with use_small_batches(spark):
        return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    with use_small_batches(spark):
        return drop_contaminated(
            docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
        )


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars`. No rows are dropped, and null text stays null."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document and return a manifest of its chunks' positions in 1,024-token sequences."""
    with use_small_batches(spark):
        return packing_manifest(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
