"""Detect benchmark contamination in training documents using winnowing.

The fingerprint of a window is the minimum hash of its word n-grams (Schleimer, Wilkerson and Aiken, 2003). A window
shared by a document and a benchmark item has the same fingerprint in both, so joining on fingerprints produces no
false negatives. Each candidate match is then expanded to its surrounding windows, which are compared word for word.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workgauge.functions.columns import evaluate_once
from workgauge.llm.batches import map_texts, lengths_to_offsets
from workgauge.llm.joins import filter_by_list, materialize_and_count, text_hash
from workgauge.llm.spans import merge_spans, span, total_length
from workgauge.llm.words import ALPHANUMERIC, Words, sliding_minimum
from workgauge.operators.skew import find_hot_keys, salted_join
from workgauge.sources.scratch import materialize
from workgauge.sources.sizes import broadcast_if_small

WINDOW_WORDS = 10
NGRAM_WORDS = 5

# The bitmap filter uses 256 bits per benchmark fingerprint, capped at 32 MB.
_SIEVE_CELLS_PER_PRINT = 4
_MOST_SIEVE_CELLS = 2**22
_HITS_PER_SLICE = 2_000

_WINNOW_SCHEMA = "struct<n_words: long, prints: array<struct<fingerprint: long, window: int, start: int, passage: string>>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_words`, `spans`, `n_hit` and `item_ids` for each row of `docs`.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    `window` consecutive words of an item in `benchmark` (`item_id`, `text`); a shorter item is a single window.
    `spans` are the maximal ranges of a document's words covered by matching windows, `n_hit` is their total
    length, and `item_ids` lists the matched items. The n-gram size `gram` only affects performance.

    Null texts have no words in either input. Duplicate rows and null ids are processed like any other row. A
    duplicate item is listed once, and an item with a null id matches but is not listed. Either input may be empty.
    """
    benchmark_fingerprints = _benchmark_fingerprints(benchmark, window, gram)
    fingerprints, count = materialize_and_count(
        benchmark_fingerprints.select("fingerprint").distinct()
    )
    lengths = sorted(
        row["window"]
        for row in benchmark_fingerprints.select("window").distinct().collect()
    ) or [window]

    # Scan the corpus once. Tasks emit only the fingerprints that pass the bitmap filter, with their surrounding words.
    winnowed = _winnow_column(
        "text", lengths, gram, _build_bitmap_filter(fingerprints, count)
    ).alias("winnowed")
    indexed_docs = docs.select("doc_id", text_hash(), winnowed).withColumn(
        "row", F.monotonically_increasing_id()
    )
    scanned_docs = materialize(
        indexed_docs.select("row", "doc_id", "text_hash", "winnowed.*")
    )

    candidates = scanned_docs.select("row", F.inline("prints")).join(
        broadcast_if_small(fingerprints, count), "fingerprint", "left_semi"
    )
    benchmark_windows = (
        _expand_to_windows(benchmark_fingerprints)
        .groupBy("fingerprint", "words")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    hot_keys = find_hot_keys(candidates, ["fingerprint"], _HITS_PER_SLICE)
    matches = salted_join(
        _expand_to_windows(candidates),
        benchmark_windows,
        ["fingerprint", "words"],
        "inner",
        hot=hot_keys,
        spread_by="row",
    )
    matches_by_row = matches.groupBy("row").agg(
        F.sort_array(
            F.collect_set(span(F.col("start"), F.col("start") + F.col("window")))
        ).alias("windows"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    return (
        scanned_docs.join(matches_by_row, "row", "left")
        .withColumn(
            "spans",
            evaluate_once(
                merge_spans(F.coalesce("windows", F.array()), F.col("n_words"))
            ),
        )
        .withColumns(
            {
                "n_hit": total_length(F.col("spans")),
                "item_ids": F.coalesce("item_ids", F.array()),
            }
        )
        .select("doc_id", "text_hash", "n_words", "spans", "n_hit", "item_ids")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of `docs` for which `find_contamination` finds no match, unchanged."""
    contaminated = find_contamination(docs, benchmark, window).filter(
        F.col("n_hit") > 0
    )
    return filter_by_list(docs, contaminated.select("doc_id", "text_hash"), "left_anti")


def _benchmark_fingerprints(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Compute the window fingerprints of each item. An item shorter than `window` uses its own length."""
    winnowed = _winnow_column("text", range(1, window + 1), gram, longest_only=True)
    return materialize(benchmark.select("item_id", F.inline(winnowed["prints"])))


def _expand_to_windows(prints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per window that selected it, with that window's `words` and `start`."""
    passage = F.col("passage")
    window = F.col("window")
    windows = F.transform(
        F.sequence(F.lit(1), F.size(passage) - window + 1),
        lambda pos: F.concat_ws(" ", F.slice(passage, pos, window)),
    )
    return (
        prints.withColumn("passage", evaluate_once(F.split(F.rtrim(passage), " ")))
        .select("*", F.posexplode(windows).alias("shift", "words"))
        .withColumn("start", F.col("start") + F.col("shift"))
        .drop("passage", "shift")
    )


def _build_bitmap_filter(fingerprints: DataFrame, count: int) -> np.ndarray:
    """Build a size-capped bitmap with a bit set for each fingerprint. Saturation only adds false positives."""
    num_cells = min(_SIEVE_CELLS_PER_PRINT * count + 1, _MOST_SIEVE_CELLS)
    cell_index = (F.shiftrightunsigned("fingerprint", 6) % num_cells).alias("cell")
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.col("fingerprint").bitwiseAND(63).cast("int"),
    )
    nonzero_cells = (
        fingerprints.groupBy(cell_index).agg(F.bit_or(bit_mask).alias("bits")).toArrow()
    )
    bitmap = np.zeros(num_cells, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _winnow_column(
    text: str,
    lengths: Sequence[int],
    gram: int,
    sieve: np.ndarray | None = None,
    longest_only: bool = False,
) -> Column:
    """Compute a text's word count and its fingerprints for each window length, or only the longest that fits."""
    winnow = partial(
        _winnow_batch,
        lengths=lengths,
        gram=gram,
        sieve=sieve,
        longest_only=longest_only,
    )
    return map_texts(text, lambda: winnow, _WINNOW_SCHEMA)


def _winnow_batch(
    texts: pa.Array,
    lengths: Sequence[int],
    gram: int,
    sieve: np.ndarray | None,
    longest_only: bool,
) -> pa.Array:
    words = Words(texts, ALPHANUMERIC)
    text_index_chunks, fingerprint_chunks = [], []
    for window in lengths:
        ngram_size = min(gram, window)
        runs = words.runs(
            window, sliding_minimum(words.hashes(ngram_size), window - ngram_size + 1)
        )
        mask = np.ones(len(runs.value), bool)
        if sieve is not None:
            mask &= (
                sieve[(runs.value >> 6) % len(sieve)] >> (runs.value & 63)
            ) & 1 == 1
        if longest_only:
            mask &= np.minimum(words.counts, lengths[-1])[runs.text] == window
        text_indices, run_starts, run_lengths, fingerprints = (
            field[mask] for field in runs
        )
        fields = {
            "fingerprint": fingerprints.view(np.int64),
            "window": np.full(len(text_indices), window, np.int32),
            "start": (run_starts - words.bounds[text_indices]).astype(np.int32),
            "passage": words.phrases(run_starts, run_lengths).cast(pa.string()),
        }
        text_index_chunks.append(text_indices)
        fingerprint_chunks.append(pa.record_batch(fields).to_struct_array())
    all_text_indices = np.concatenate(text_index_chunks)
    offsets = lengths_to_offsets(np.bincount(all_text_indices, minlength=len(texts)))
    fingerprints_by_text = pa.ListArray.from_arrays(
        offsets,
        pa.concat_arrays(fingerprint_chunks).take(
            np.argsort(all_text_indices, kind="stable")
        ),
    )
    return pa.record_batch(
        {"n_words": words.counts, "prints": fingerprints_by_text}
    ).to_struct_array()
