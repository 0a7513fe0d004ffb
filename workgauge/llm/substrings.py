"""Exact substring deduplication across documents using super-k-mer partitioning.

A window's minimiser is the minimum hash of its word n-grams. Identical windows share a minimiser, and consecutive
windows usually do, so they are shuffled to that minimiser's bucket as one packed string. Each word is therefore
shuffled about three times instead of once per window. Hashes only group candidates; windows are compared byte by byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workgauge.errors import InvalidInput
from workgauge.functions.columns import evaluate_once
from workgauge.llm.batches import slice_by_bytes, run_starts, sanitize_text
from workgauge.llm.spans import span, total_length, complement_spans
from workgauge.llm.words import VERBATIM, WHITESPACE, Words, sliding_minimum
from workgauge.operators.frames import union_all
from workgauge.sources.scratch import materialize_and_release

_SLOT_BITS = 24
_MAX_FREQUENT_SLOTS = 2**18
_NO_MINIMISER = np.iinfo(np.uint64).max

_SPAN_SCHEMA = "doc_id long, checksum int, start int, end int"
_SPAN_COLUMNS = ["doc_id", "checksum", "start", "end"]


@dataclass(frozen=True)
class PartitioningConfig:
    """Tuning options for partitioning windows into buckets. They do not affect the result.

    Minimisers are n-grams of `minimiser_words` words. To avoid skew, an n-gram is excluded if it occurs at least
    `frequent_count` times in a sample of one in `sample_step` documents. Buckets are processed in `passes` passes;
    each rescans the corpus but needs only a fraction of the shuffle space.
    """

    minimiser_words: int = 3
    sample_step: int = 50
    frequent_count: int = 16
    passes: int = 2


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    partitioning: PartitioningConfig = PartitioningConfig(),
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `n_words` and `n_removed` for every row of `docs`.

    A word and its trailing whitespace are removed if it is part of `window` consecutive words that also occur in a
    document with a smaller id. Windows are matched against the original input. Leading whitespace is dropped.

    Null text is treated as empty. Duplicates within a document or between rows with the same id are kept, so
    duplicate rows get identical results. Rows with a null id are excluded from matching: they neither lose passages
    nor cause removals elsewhere. Empty input returns an empty result.
    """
    if not 1 <= partitioning.minimiser_words <= window or partitioning.passes < 1:
        raise InvalidInput(
            "a minimiser must fit in a window, and at least one pass is needed"
        )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.hash("text").alias("checksum"),
        sanitize_text().alias("text"),
    )
    spans = F.sort_array(F.collect_set(span(F.col("start"), F.col("end")))).alias(
        "spans"
    )
    duplicate_spans = _find_repeated_spans(
        texts.filter(F.isnotnull("doc_id")), window, partitioning
    )

    words, kept_spans = F.col("words"), F.col("kept")
    kept_words = F.flatten(
        F.transform(
            kept_spans, lambda s: F.slice(words, s["start"] + 1, s["end"] - s["start"])
        )
    )
    return (
        texts.join(
            duplicate_spans.groupBy("doc_id", "checksum").agg(spans),
            ["doc_id", "checksum"],
            "left",
        )
        .withColumn(
            "words",
            evaluate_once(
                F.regexp_extract_all(
                    "text", F.lit(f"[^{WHITESPACE}]+[{WHITESPACE}]*"), 0
                )
            ),
        )
        .withColumn(
            "kept",
            evaluate_once(
                complement_spans(F.coalesce("spans", F.array()), F.size(words))
            ),
        )
        .select(
            "doc_id",
            F.concat_ws("", kept_words).alias("text"),
            F.size(words).cast("long").alias("n_words"),
            (F.size(words) - total_length(kept_spans)).alias("n_removed"),
        )
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, partitioning: PartitioningConfig
) -> DataFrame:
    """Return possibly overlapping word spans that cover every window also found in an earlier document."""
    frequent = _find_frequent_slots(texts, partitioning)

    def run_pass(turn: int) -> DataFrame:
        pack = partial(
            _pack_into_buckets,
            window=window,
            partitioning=partitioning,
            frequent=frequent,
            turn=turn,
        )
        return materialize_and_release(
            texts.mapInArrow(pack, f"{_SPAN_SCHEMA}, bucket int, packed string")
            .repartition("bucket")
            .sortWithinPartitions("bucket", "doc_id")
            .mapInArrow(partial(_find_repeats_in_buckets, window=window), _SPAN_SCHEMA)
        )

    return union_all(map(run_pass, range(partitioning.passes)))


def _find_frequent_slots(
    texts: DataFrame, partitioning: PartitioningConfig
) -> np.ndarray:
    """Return the slots (leading hash bits) of the most frequent n-grams, up to `_MAX_FREQUENT_SLOTS`."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                words = Words(batch["text"][row_slice], VERBATIM)
                _, starts = words.windows(partitioning.minimiser_words)
                hashes, counts = np.unique(
                    words.hashes(partitioning.minimiser_words)[starts],
                    return_counts=True,
                )
                yield pa.record_batch({"hash": hashes.view(np.int64), "count": counts})

    sample = texts.filter(F.xxhash64("doc_id") % partitioning.sample_step == 0).select(
        "text"
    )
    counts = (
        sample.mapInArrow(count_ngrams, "hash long, count long")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
    )
    frequent = counts.filter(F.col("count") >= partitioning.frequent_count).orderBy(
        F.desc("count"), "hash"
    )
    return _hashes_to_slots(
        frequent.limit(_MAX_FREQUENT_SLOTS).toArrow()["hash"].to_numpy().view(np.uint64)
    )


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _SLOT_BITS).view(np.int64)


def _pack_into_buckets(
    batches: Iterator[pa.RecordBatch],
    window: int,
    partitioning: PartitioningConfig,
    frequent: np.ndarray,
    turn: int,
) -> Iterator[pa.RecordBatch]:
    """Split texts into packed strings for the buckets assigned to pass number `turn`.

    Identical strings in a batch slice are deduplicated map-side, so only the earliest document's copy is shuffled.
    The rest are known duplicates and are emitted as spans with a null payload, bucketed by document id.
    """
    is_frequent = np.zeros(2**_SLOT_BITS, bool)
    is_frequent[frequent] = True
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            rows = batch[row_slice]
            words = Words(rows["text"], VERBATIM)
            runs = words.runs(
                window,
                _minimisers(words, window, partitioning.minimiser_words, is_frequent),
            )
            text_idx, starts, lengths, minimisers = (
                field[(runs.value >> 32) % partitioning.passes == turn]
                for field in runs
            )
            spans = _make_span_batch(
                rows, text_idx, starts - words.bounds[text_idx], lengths
            )
            packed = words.phrases(starts, lengths).cast(pa.string())

            doc_ids = spans["doc_id"].to_numpy()
            string_codes = packed.dictionary_encode().indices.to_numpy()
            min_doc_ids = np.full(len(doc_ids), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, string_codes, doc_ids)
            is_duplicate = doc_ids > min_doc_ids[string_codes]

            yield _with_bucket_payload(spans, minimisers, packed).filter(~is_duplicate)
            duplicates = _merge_consecutive_spans(spans.filter(is_duplicate))
            yield _with_bucket_payload(
                duplicates,
                duplicates["doc_id"].to_numpy(),
                pa.nulls(len(duplicates), pa.string()),
            )


def _minimisers(
    words: Words, window: int, minimiser_words: int, is_frequent: np.ndarray
) -> np.ndarray:
    """Return the minimiser of the window starting at each word.

    A window with only frequent n-grams falls back to the sum of the minimum and maximum hash of its longer n-grams.
    Few other windows share both, but those of a continuously repeated phrase do, so they are still packed together.
    """
    hashes = words.hashes(minimiser_words)
    hashes[is_frequent[_hashes_to_slots(hashes)]] = _NO_MINIMISER
    minima = sliding_minimum(hashes, window - minimiser_words + 1)
    fallback_words = (window + minimiser_words) // 2
    hashes = words.hashes(fallback_words)
    width = window - fallback_words + 1
    return np.where(
        minima == _NO_MINIMISER,
        sliding_minimum(hashes, width) + ~sliding_minimum(~hashes, width),
        minima,
    )


def _find_repeats_in_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in a partition sorted by bucket and document id.

    When a bucket spans several batch slices, only strings containing a window's first occurrence are carried over,
    so memory does not grow with the number of duplicates.
    """
    carryover = []
    for batch in batches:
        yield batch.filter(batch["packed"].is_null()).select(_SPAN_COLUMNS)
        batch = batch.drop_null()
        for row_slice in slice_by_bytes(batch["packed"]):
            rows = pa.concat_batches([*carryover, batch[row_slice]])
            words = Words(rows["packed"], VERBATIM)
            row_idx, window_starts = words.windows(window)
            first_occurrence = _first_occurrences(words, window_starts, window)
            doc_ids = rows["doc_id"].to_numpy()[row_idx]
            buckets = rows["bucket"].to_numpy()
            is_duplicate = doc_ids > doc_ids[first_occurrence]
            span_starts = (
                rows["start"].to_numpy()[row_idx]
                + window_starts
                - words.bounds[row_idx]
            )
            yield _merge_consecutive_spans(
                _make_span_batch(
                    rows, row_idx[is_duplicate], span_starts[is_duplicate], window
                )
            )
            carryover = [
                rows.take(
                    np.unique(
                        row_idx[first_occurrence[buckets[row_idx] == buckets[-1]]]
                    )
                )
            ]


def _first_occurrences(words: Words, starts: np.ndarray, window: int) -> np.ndarray:
    """Return the index of each window's first occurrence. Bytes are compared only for windows that share a hash."""
    _, hash_group, counts = np.unique(
        words.hashes(window)[starts], return_inverse=True, return_counts=True
    )
    candidates = np.flatnonzero(counts[hash_group] > 1)
    ranks = pc.rank(
        words.phrases(starts[candidates], window), tiebreaker="dense"
    ).to_numpy()
    _, first_in_group, exact_group = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    first_occurrence = np.arange(len(starts))
    first_occurrence[candidates] = candidates[first_in_group[exact_group]]
    return first_occurrence


def _make_span_batch(
    rows: pa.RecordBatch,
    row_idx: np.ndarray,
    start: np.ndarray,
    length: np.ndarray | int,
) -> pa.RecordBatch:
    key_columns = rows.select(["doc_id", "checksum"]).take(row_idx).columns
    return pa.record_batch(
        [*key_columns, start.astype(np.int32), (start + length).astype(np.int32)],
        names=_SPAN_COLUMNS,
    )


def _with_bucket_payload(
    spans: pa.RecordBatch, bucket: np.ndarray, packed: pa.Array
) -> pa.RecordBatch:
    return spans.append_column(
        "bucket", pa.array(bucket.astype(np.int32))
    ).append_column("packed", packed)


def _merge_consecutive_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each span into the previous one if it starts within that span and belongs to the same text."""
    doc_ids, checksums, starts, ends = (column.to_numpy() for column in spans.columns)
    group_ids = np.cumsum((starts < np.roll(starts, 1)) | (starts > np.roll(ends, 1)))
    first_idx = run_starts(doc_ids, checksums, group_ids)
    return _make_span_batch(
        spans,
        first_idx,
        starts[first_idx],
        np.maximum.reduceat(ends, first_idx) - starts[first_idx],
    )
