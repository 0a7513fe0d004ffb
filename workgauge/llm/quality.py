"""Rule-based quality filtering for documents and their source hosts. Uses only built-in Spark functions."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workgauge.functions.columns import all_matching_rules, bind, is_true, evaluate_once
from workgauge.llm.batches import sanitize_text
from workgauge.llm.joins import (
    salted_left_join,
    filter_by_list,
    materialize_and_count,
    text_hash,
)
from workgauge.llm.words import WHITESPACE, split_words
from workgauge.sources.scratch import materialize

REPEAT_WINDOW = 8
BASE_RULES = ("too_short", "repeated_passages")
MAX_HOST_FAILURE_RATE = 0.6

# Bounds on the prior strength, expressed as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


class BetaPrior(NamedTuple):
    """Beta prior over failure rates, parameterized by mean and strength (alpha + beta)."""

    mean: float
    strength: float


def default_rules() -> dict[str, Column]:
    """Return each rule's failure condition, expressed over the columns of `compute_quality_metrics`."""
    n_words = F.col("n_words")
    return {
        "too_short": n_words < 20,
        "repeated_passages": 100 * F.col("n_repeat_words") > 30 * n_words,
        "repeated_lines": 100 * F.col("n_dup_lines") > 50 * F.col("n_lines"),
        "stuttering": 100 * F.col("n_echo_words") > 30 * n_words,
        "symbols": 100 * F.col("n_symbols") > 25 * n_words,
        "shouting": 100 * F.col("n_capital_words") > 50 * n_words,
        "word_length": ~F.col("word_chars").between(2 * n_words, 20 * n_words),
    }


def evaluate_documents(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    max_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """Return quality metrics, `failed_rules`, host-level results and a `kept` flag for each row of `docs`.

    A document is kept if it passes every rule and its host (`source`) is not rejected. Null or empty text counts
    as too short. If `source` is null, only document-level rules apply. Duplicate rows are evaluated separately, and
    each counts towards its host's failure rate. Empty input produces an empty result.
    """
    failed_rules = all_matching_rules(rules or default_rules())
    metrics, row_count = materialize_and_count(
        compute_quality_metrics(docs).withColumn("failed_rules", failed_rules)
    )
    hosts = evaluate_hosts(metrics, max_failure_rate).select(
        "source", "host_failure_rate", "host_rejected"
    )
    evaluated = salted_left_join(
        metrics, hosts, ["source"], spread_by="doc_id", rows=row_count
    )
    is_rejected = is_true("host_rejected")
    return evaluated.withColumns(
        {
            "host_rejected": is_rejected,
            "kept": (F.size("failed_rules") == 0) & ~is_rejected,
        }
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_documents`, unchanged."""
    rejected = evaluate_documents(docs).filter(~F.col("kept"))
    rejected_keys = rejected.select(
        "doc_id", "text_hash", F.xxhash64("source").alias("source_hash")
    )
    return filter_by_list(docs, rejected_keys, "left_anti")


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Compute the metrics used by the quality rules over the full text of each document.

    `n_lines` counts non-blank lines and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts
    words covered by 8-grams that occur more than once, and `n_echo_words` those equal to the preceding word.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_echo_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_capital_words": F.regexp_count(text, F.lit(r"\p{Lu}{2,}")),
    }
    return (
        docs.select("doc_id", "source", text_hash(), sanitize_text().alias("text"))
        .withColumn("words", evaluate_once(split_words(text)))
        .withColumn(
            "lines",
            evaluate_once(
                F.filter(
                    F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]")
                )
            ),
        )
        .select(
            "doc_id",
            "source",
            "text_hash",
            *[expr.cast("long").alias(name) for name, expr in metrics.items()],
        )
    )


def evaluate_hosts(
    metrics: DataFrame, max_failure_rate: float = MAX_HOST_FAILURE_RATE
) -> DataFrame:
    """Compute the fraction of documents with `failed_rules` per `source`, with empirical Bayes smoothing.

    A host is rejected only if both its raw and smoothed rates exceed `max_failure_rate`. This avoids rejecting a
    small host because of a few failures, or because other hosts have high failure rates.
    """
    host_counts = materialize(
        metrics.filter(F.isnotnull("source"))
        .groupBy("source")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.size("failed_rules") > 0).alias("failures"),
        )
    )
    prior = fit_beta_prior(host_counts)
    documents = F.col("documents")
    failures = F.col("failures")
    smoothed_rate = (failures + prior.mean * prior.strength) / (
        documents + prior.strength
    )
    is_rejected = F.least(smoothed_rate, failures / documents) > max_failure_rate
    return host_counts.withColumns(
        {"host_failure_rate": smoothed_rate, "host_rejected": is_rejected}
    )


def fit_beta_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host `documents` and `failures` counts using the method of moments.

    Hosts are weighted equally so that a large host cannot dominate the prior. Sampling variance is subtracted
    first: the more variance remains, the more the true failure rates differ, and the weaker the prior.
    """
    rate = F.col("failures") / F.col("documents")
    moments = F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))
    mean, variance, mean_inverse_size = host_counts.agg(
        *[F.round(moment, 9) for moment in moments]
    ).first()
    if not mean or mean == 1 or mean_inverse_size == 1:
        return BetaPrior(mean or 0.0, _WEAKEST_PRIOR)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams so that duplicates are adjacent."""

    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *[F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            build_ngram(start).alias("window"), start.alias("start")
        ),
    )
    count = bind(bind(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
    return F.when(_has_duplicate_window_hash(words), count).otherwise(0)


def _has_duplicate_window_hash(words: Column) -> Column:
    """Check whether any two n-grams share a rolling hash. This lets most texts skip building n-gram strings."""

    def double_window(hashes: Column, width: int) -> Column:
        def combine(half_hashes: Column) -> Column:
            next_hashes = F.slice(half_hashes, width + 1, F.size(half_hashes))
            return F.zip_with(
                half_hashes,
                next_hashes,
                lambda left, right: F.shiftleft(left, width).bitwiseXOR(right),
            )

        return bind(hashes, combine)

    n_windows = F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    hashes = reduce(
        double_window, (1, 2, 4), F.transform(words, lambda word: F.xxhash64(word))
    )
    return F.size(F.array_distinct(F.slice(hashes, 1, n_windows))) < n_windows
