"""Queries that run each operator with its production parameters on a full table from a corpus directory.

Results contain digests instead of texts, spans and token IDs, so that runs are cheap to store and compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workgauge.llm import toxicity
from workgauge.llm.decontamination import find_contamination
from workgauge.llm.joins import salted_left_join
from workgauge.llm.language import identify_languages
from workgauge.llm.packing import pack_sequences
from workgauge.llm.pii import RECOGNIZERS, find_pii
from workgauge.llm.quality import BASE_RULES, evaluate_documents
from workgauge.llm.secret_scan import KNOWN_PATTERNS, find_secrets
from workgauge.llm.simhash import near_duplicate_groups
from workgauge.llm.spans import listed
from workgauge.llm.substrings import remove_repeated_passages
from workgauge.llm.tables import read_corpus_table
from workgauge.llm.tokens import tokenize_and_chunk
from workgauge.llm.urls import Rule, classify_urls, extract_path
from workgauge.llm.words import split_words

TOXICITY_THRESHOLD = 0.7

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One third of the labels is excluded from training (`held_out`)."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, of=3)
    scored = toxicity.score_toxicity(
        docs, toxicity.train(docs, labels.filter(~held_out))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets detected in each document."""
    spans = find_secrets(read_corpus_table(spark, data_dir, "documents"))
    return _span_report(spans, [pattern.kind for pattern in KNOWN_PATTERNS])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents and report word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=13
    )
    digest = F.sha2(F.concat_ws(" ", split_words("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, failed rules, host failure rate and `kept` flag."""
    evaluated = evaluate_documents(read_corpus_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", F.lit(list(BASE_RULES))).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within packed 1,024-token training sequences."""
    return packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize, chunk and pack `docs`, replacing each chunk's token IDs with a checksum."""
    chunks = (
        tokenize_and_chunk(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return pack_sequences(chunks)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One quarter of the documents is excluded from training (`held_out`)."""
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        read_corpus_table(spark, data_dir, "documents"),
        F.when(~held_out, F.col("lang")),
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count, with the count and a digest of the matching benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document."""
    spans = find_pii(read_corpus_table(spark, data_dir, "documents"))
    return _span_report(
        spans, [recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain]
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using `URL_RULES`, falling back to its path template.

    Pages are unlabelled, so a numeric last path segment is used as the `doc_id` join key into the document labels.
    A page is marked as bad if the matching document is toxic or low quality.
    """
    pages, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("pages", "labels")
    )
    doc_id = (
        F.regexp_extract(extract_path("url"), r"/([0-9]++)(?:/|\.\w++)?$", 1)
        .try_cast("long")
        .alias("doc_id")
    )
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    flags = labels.groupBy("doc_id").agg(F.bool_or(is_bad).alias("is_bad"))
    labelled = salted_left_join(
        pages.select("page_id", "url", doc_id),
        flags,
        ["doc_id"],
        spread_by="page_id",
        rows=pages.count(),
    )
    return classify_urls(labelled, URL_RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and the minimum ID in its connected component.

    Fingerprints are connected if their Hamming distance is at most four.
    """
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Report each document's span count per base kind, a digest of those spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return findings.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(listed(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
