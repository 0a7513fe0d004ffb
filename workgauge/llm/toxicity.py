"""Score toxicity by comparing how well two zstandard dictionaries compress each window of text.

Labels are document-level, and even a toxic document is mostly non-toxic text, so dictionaries trained on whole
documents would differ mainly by noise. Instead, the toxic dictionary is trained on windows characteristic of toxic
documents, and the non-toxic one on non-toxic windows, prioritising hard negatives. A window's gain is the number
of bytes the toxic dictionary saves over the non-toxic one. Matches can cover part of a word, so this generalises
to unseen word forms. A holdout set is then used to calibrate the gain threshold and to map a document's hit rate
(the fraction of windows reaching that threshold) to a probability.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workgauge.llm.batches import Kernel, map_texts, lengths_to_offsets
from workgauge.llm.joins import materialize_and_count
from workgauge.llm.words import ALPHANUMERIC, Words
from workgauge.operators.frames import get_latest_per_key
from workgauge.sources.scratch import materialize
from workgauge.sources.sizes import broadcast_if_small

_GAIN_THRESHOLDS = range(1, 11)
_CALIBRATION_FOLDS = 4
# Pseudo-count added to each text's window count, so one hit in a very short text does not give a high hit rate.
_SHRINKAGE_WINDOWS = 40
_MIN_HIT_RATE = 0.001
_NON_TOXIC_CANDIDATES = 100_000
_CHUNK_BYTES = 8 << 20

# The compressor finds no matches near the end of its input, and stores barely compressible input uncompressed.
_PADDING = bytes(32)


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for dictionary training.

    Windows of `window_words` words are counted in Spark, over at most `max_documents` documents per label. A window
    is characteristic of toxic documents if its likelihood-ratio statistic is at least `min_evidence`.
    Each dictionary is trained on at most `max_windows` windows.
    """

    window_words: int = 1
    max_documents: int = 10_000
    min_evidence: float = 16.0
    max_windows: int = 4_000


class CompressionDictionaries(NamedTuple):
    """The toxic and non-toxic dictionaries, and the window size in words they were trained with."""

    toxic: bytes
    ordinary: bytes
    window_words: int


class ToxicityModel(NamedTuple):
    """Logistic model on the log hit rate, where a hit is a window with a gain of at least `min_gain` bytes."""

    dictionaries: CompressionDictionaries
    min_gain: int
    intercept: float
    slope: float


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability that the document is toxic, for every row of `docs`.

    The score depends only on the text, so duplicate rows and null ids need no special handling. Null or empty text
    scores the same as any text with no hits. Empty input returns an empty result.
    """
    log_hit_rate = F.get(
        _hit_rate_features("text", model.dictionaries),
        _GAIN_THRESHOLDS.index(model.min_gain),
    )
    return docs.select(
        "doc_id",
        (1 / (1 + F.exp(-model.intercept - model.slope * log_hit_rate))).alias("score"),
    )


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to the documents whose `doc_id` has `toxic` 0 or 1 in `labels`.

    A quarter is held out and used in full for calibration; the dictionaries are trained on a sample of the rest.
    Null ids and labels are ignored, and a document with conflicting labels is treated as toxic. If either class is
    missing, every text gets the same score: the smoothed fraction of toxic labels.
    """
    labels, label_count = materialize_and_count(
        labels.filter(F.isnotnull("doc_id") & F.col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    )
    texts = docs.select("doc_id", "text")
    is_holdout = F.hash(F.col("doc_id").cast("long")) % _CALIBRATION_FOLDS == 0
    class_samples = [
        labels.filter(~is_holdout & (F.col("toxic") == label))
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.max_documents)
        for label in (0, 1)
    ]
    dictionaries = train_dictionaries(
        texts.join(F.broadcast(class_samples[0].union(class_samples[1])), "doc_id"),
        config,
    )
    return calibrate(
        texts.filter(is_holdout).join(
            broadcast_if_small(labels, label_count), "doc_id"
        ),
        dictionaries,
    )


def train_dictionaries(
    sample: DataFrame, config: TrainingConfig = TrainingConfig()
) -> CompressionDictionaries:
    """Train both dictionaries on a sample with `text` and `toxic` columns."""
    counts = _count_windows(sample, config.window_words)
    toxic = F.col("toxic")
    non_toxic = F.col("ordinary")
    total_toxic, total_non_toxic = counts.agg(F.sum(toxic), F.sum(non_toxic)).first()
    if not total_toxic or not total_non_toxic:
        return CompressionDictionaries(b"", b"", config.window_words)

    def g_test_term(count: Column, total: int) -> Column:
        expected = (toxic + non_toxic) * (total / (total_toxic + total_non_toxic))
        return F.when(count > 0, 2 * count * F.log(count / expected)).otherwise(0.0)

    def get_top_windows(condition: Column, score: Column, limit: int) -> list[bytes]:
        top_windows = (
            counts.filter(condition).orderBy(score.desc(), "window").limit(limit)
        )
        return (
            top_windows.select(F.col("window").cast("binary"))
            .toArrow()["window"]
            .to_pylist()
        )

    g_stat = g_test_term(toxic, total_toxic) + g_test_term(non_toxic, total_non_toxic)
    lift = (toxic / total_toxic) / ((non_toxic + 0.5) / total_non_toxic)
    toxic_dictionary = _train_dictionary(
        get_top_windows(
            (g_stat >= config.min_evidence) & (lift > 5), g_stat, config.max_windows
        )
    )

    negatives = get_top_windows(lift < 2, non_toxic, _NON_TOXIC_CANDIDATES)
    is_hard_negative = (
        _make_compressed_length_fn(b"")(negatives)
        - _make_compressed_length_fn(toxic_dictionary)(negatives)
        >= 2
    )
    selected_idx = np.argsort(~is_hard_negative, kind="stable")[: config.max_windows]
    return CompressionDictionaries(
        toxic_dictionary,
        _train_dictionary([negatives[i] for i in selected_idx]),
        config.window_words,
    )


def calibrate(
    labelled_docs: DataFrame, dictionaries: CompressionDictionaries
) -> ToxicityModel:
    """Select the gain threshold and logistic fit that best predict `toxic`, using a histogram over all rows."""
    features = labelled_docs.select(
        "toxic",
        F.posexplode(_hit_rate_features("text", dictionaries)).alias(
            "gain", "evidence"
        ),
    )
    bin_counts = (
        features.groupBy("gain", F.round("evidence", 2))
        .agg(F.count("*"), F.sum("toxic"))
        .collect()
    )
    histogram = np.array(sorted(bin_counts), float).reshape(-1, 4)
    fits = [
        (*_fit_logistic(*histogram[histogram[:, 0] == i, 1:].T), gain)
        for i, gain in enumerate(_GAIN_THRESHOLDS)
    ]
    _, intercept, slope, gain = min(fits)
    return ToxicityModel(dictionaries, gain, intercept, slope)


def _count_windows(sample: DataFrame, window_words: int) -> DataFrame:
    """Count the `toxic` and `ordinary` documents that contain each `window`.

    Documents with the same MinHash over word trigrams are deduplicated first. Otherwise every rare word in a
    heavily duplicated text would look characteristic of its label.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        words, windows, offsets = _extract_windows(texts, window_words)
        text_idx, starts = words.windows(3)
        signature = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(signature, text_idx, words.hashes(3)[starts].view(np.int64))
        windows_by_text = pa.ListArray.from_arrays(offsets, windows.cast(pa.string()))
        return pa.record_batch(
            {"signature": signature, "windows": windows_by_text}
        ).to_struct_array()

    features = map_texts(
        "text", lambda: featurize, "struct<signature: long, windows: array<string>>"
    )
    df = sample.select(
        "toxic", F.xxhash64("text").alias("tie"), features.alias("text")
    ).select("*", "text.*")
    signature = (
        F.when(F.size("windows") < 3, F.col("tie"))
        .otherwise(F.col("signature"))
        .alias("signature")
    )
    df = df.select(
        "toxic", "tie", signature, F.array_distinct("windows").alias("windows")
    )
    return materialize(
        get_latest_per_key(df, ["toxic", "signature"], "tie")
        .select("toxic", F.explode("windows").alias("window"))
        .groupBy("window")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
    )


def _extract_windows(
    texts: pa.Array, window_words: int
) -> tuple[Words, pa.Array, np.ndarray]:
    """Return the lowercased words, all their windows, and the offset of each text's first window."""
    words = Words(pc.utf8_lower(texts), ALPHANUMERIC)
    text_idx, starts = words.windows(window_words)
    return (
        words,
        words.phrases(starts, window_words),
        lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))),
    )


def _pad_window(window: bytes) -> bytes:
    """Pad to two spaces on each side so that short words and stems reach the minimum match length."""
    return b"  " + window + b" "


def _train_dictionary(windows: Sequence[bytes]) -> bytes:
    """Train a dictionary on windows in descending order of importance. Its end is the cheapest to reference."""
    if not windows:
        return b""
    samples = [_pad_window(window[:200]) + b"\n" for window in reversed(windows)]
    size = max(sum(map(len, samples)), 64)
    # The trainer needs several times the dictionary size in sample data.
    samples *= max(4, 64 // len(samples))
    return zstandard.train_dictionary(
        size + 1024, samples, k=size, d=8, level=3, split_point=1.0
    ).as_bytes()


def _make_compressed_length_fn(
    dictionary: bytes,
) -> Callable[[Sequence[bytes]], np.ndarray]:
    """Return a function that maps windows to their compressed lengths.

    Only the dictionary's raw content is used, because its entropy tables would add noise to every window.
    """
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=6,
        search_log=5,
        hash_log=17,
        chain_log=17,
        window_log=18,
    )
    content = zstandard.ZstdCompressionDict(
        b"\n" + dictionary + b"\n" * 8, zstandard.DICT_TYPE_RAWCONTENT
    )
    content.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=content, compression_params=parameters
    ).compress
    return lambda windows: np.array(
        [len(compress(_pad_window(window) + _PADDING)) for window in windows], np.int64
    )


def _hit_rate_features(text_col: str, dictionaries: CompressionDictionaries) -> Column:
    """Return a text's log hit rate for each of `_GAIN_THRESHOLDS`, or zero where there are no hits."""

    def make_kernel() -> Kernel:
        length_fns = _make_compressed_length_fn(
            dictionaries.toxic
        ), _make_compressed_length_fn(dictionaries.ordinary)
        return partial(_compute_log_hit_rates, dictionaries.window_words, *length_fns)

    return map_texts(text_col, make_kernel, "array<double>", _CHUNK_BYTES)


def _compute_log_hit_rates(
    window_words: int,
    toxic_len_fn: Callable,
    non_toxic_len_fn: Callable,
    texts: pa.Array,
) -> pa.Array:
    _, windows, offsets = _extract_windows(texts, window_words)
    encoded = windows.cast(pa.large_binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    gains = (non_toxic_len_fn(distinct) - toxic_len_fn(distinct))[
        encoded.indices.to_numpy()
    ]
    hits = np.column_stack(
        [
            np.diff(np.searchsorted(np.flatnonzero(gains >= gain), offsets))
            for gain in _GAIN_THRESHOLDS
        ]
    )
    hit_rates = hits / (np.diff(offsets) + _SHRINKAGE_WINDOWS)[:, None]
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(_GAIN_THRESHOLDS),
        np.log1p(hit_rates / _MIN_HIT_RATE).ravel(),
    )


def _fit_logistic(
    feature: np.ndarray, counts: np.ndarray, toxic_counts: np.ndarray
) -> tuple[float, float, float]:
    """Fit a ridge logistic regression by Newton's method with step halving. Return the loss, intercept and slope."""
    design = np.column_stack([np.ones_like(feature), feature])
    ridge = 0.05

    def loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        return float(
            counts @ np.logaddexp(0, logits)
            - toxic_counts @ logits
            + ridge / 2 * coefs @ coefs
        )

    coefs = np.zeros(2)
    while True:
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T * (counts * probs * (1 - probs)) @ design + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (toxic_counts - counts * probs) - ridge * coefs
        )
        while loss(coefs + step) >= loss(coefs):
            if np.abs(step).max() < 1e-9:
                return loss(coefs), *coefs.tolist()
            step /= 2
        coefs += step
