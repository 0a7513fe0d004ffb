"""Language identification using averaged embeddings of hashed subwords and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). It is trained on a
bounded sample and has a fixed size. Each text is then scored in full, without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workgauge.errors import InvalidInput
from workgauge.llm.batches import Kernel, map_texts, sanitize_text
from workgauge.llm.words import ALPHABETIC, SPACE, Words
from workgauge.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_SUBWORD_BYTES = (2, 3, 4)
_BUCKET_BITS = 17
# Knuth's multiplier for hashing 32-bit values.
_HASH_MULTIPLIER = np.uint32(2654435761)
_SCORE_STEPS = 1000
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training.

    The sample is one passage of up to `passage_characters` from each of at most `max_documents` documents, with an
    equal quota per language. No other text is collected to the driver.
    """

    max_documents: int = 12_000
    passage_characters: int = 240
    dimensions: int = 16
    epochs: int = 4
    learning_rate: float = 0.2
    seed: int = 0


class LanguageModel(NamedTuple):
    """An embedding per subword hash bucket, and the weights that map their average to one logit per language."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray


def identify_languages(
    docs: DataFrame,
    label: Column | str = "lang",
    config: TrainingConfig = TrainingConfig(),
    precision: float = 0.99,
) -> DataFrame:
    """Train on the rows with a `label`, and return `doc_id`, `lang_pred`, `score` and `rejected` for every row.

    A fifth of the labelled texts is held out to calibrate the `rejection_threshold`. A rejected row keeps its most
    likely language. A text that is null or has no letters is rejected as `und` with score 0, as is every text when
    there is no training data. Ties are broken by language name. Predictions depend only on the text, so duplicate
    rows and null ids need no special handling. Empty input gives an empty result.
    """
    texts = docs.select("doc_id", "text", label).toDF("doc_id", "text", "lang")
    is_holdout = F.hash("text") % _CALIBRATION_FOLDS == 0
    prediction = predict("text", train(texts, config, is_holdout)).alias("prediction")
    scored = texts.select(
        "doc_id", F.when(is_holdout, F.col("lang")).alias("lang"), prediction
    )
    scored = materialize(scored.select("doc_id", "lang", "prediction.*"))
    is_rejected = F.col("score") < rejection_threshold(scored, precision)
    return scored.select("doc_id", "lang_pred", "score", is_rejected.alias("rejected"))


def train(
    labelled: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    is_holdout: Column | None = None,
) -> LanguageModel:
    """Fit a model to `text` and non-null `lang`. Rows matching `is_holdout` are used only for rare languages."""
    labelled = labelled.filter(F.isnotnull("lang"))
    counts = dict(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise InvalidInput(
            f"there are more than {MAX_LANGUAGES} different language labels"
        )
    sample = (
        _sample_passages(
            labelled, counts, config, F.lit(False) if is_holdout is None else is_holdout
        )
        if counts
        else []
    )
    languages = sorted({row["lang"] for row in sample})
    examples = [
        (*_bag_of_subwords(row["passage"]), languages.index(row["lang"]))
        for row in sample
    ]
    return LanguageModel(languages, *_fit_sgd(examples, len(languages), config))


def predict(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct with the full text's most likely language (`lang_pred`) and its probability (`score`)."""
    return map_texts(
        text,
        lambda: _make_predict_kernel(model),
        "struct<lang_pred: string, score: double>",
    )


def rejection_threshold(scored: DataFrame, precision: float) -> float:
    """Return the lowest `score` threshold, at least 0.5, at which accepted predictions reach the target `precision`.

    Uses all rows with both a `lang` and a prediction. If no score is high enough, the result exceeds 1.
    """
    score_bin = F.floor(F.col("score") * _SCORE_STEPS).alias("step")
    eligible = scored.filter(F.isnotnull("lang") & (F.col("score") >= 0.5))
    histogram = (
        eligible.groupBy(score_bin)
        .agg(F.count("*"), F.count_if(F.col("lang_pred") == F.col("lang")))
        .collect()
    )
    total = sum(row[1] for row in histogram)
    correct = sum(row[2] for row in histogram)
    threshold = 0.5
    for bin_index, bin_total, bin_correct in sorted(histogram):
        if correct >= precision * total:
            break
        threshold = (bin_index + 1) / _SCORE_STEPS
        total = total - bin_total
        correct = correct - bin_correct
    return threshold


def _sample_passages(
    labelled: DataFrame,
    counts: dict[str, int],
    config: TrainingConfig,
    is_holdout: Column,
) -> list:
    """Sample passages by text hash, so the selection is independent of row order, partitioning and duplicates."""
    quota = config.max_documents / len(counts)
    lang_count = F.create_map(
        *[F.lit(part) for entry in counts.items() for part in entry]
    )[F.col("lang")]
    sample_hash = F.shiftrightunsigned(F.xxhash64("text"), 11)
    # Vary the passage length so that the model learns to be less confident on short texts.
    length = (config.passage_characters * (1 + sample_hash % 8) / 8).cast("int")
    start = (
        sample_hash % F.greatest(F.length("text") - length + 1, F.lit(1)) + 1
    ).cast("int")
    return (
        labelled.filter(
            (sample_hash / 2**53 < quota / lang_count)
            & (~is_holdout | (lang_count < 10 * _CALIBRATION_FOLDS))
        )
        .select("lang", F.substring(sanitize_text(), start, length).alias("passage"))
        .filter(F.col("passage").rlike(r"\p{L}"))
        .distinct()
        .orderBy(F.xxhash64("passage"), "lang")
        .limit(config.max_documents)
        .collect()
    )


def _hash_subwords(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket of the subword ending at each byte, per subword length, and each text's start offset."""
    words = Words(pc.utf8_lower(texts), ALPHABETIC)
    starts = words.offsets[words.bounds]
    padded = np.append(np.full(3, SPACE, np.uint8), words.data)
    four_grams = np.ndarray(len(words.data), "<u4", padded, strides=1).copy()
    # Mask out bytes from the previous text so they don't leak into a text's first subwords.
    nonempty_starts = starts[:-1][words.counts > 0]
    four_grams[nonempty_starts] &= 0xFFFF0000
    four_grams[nonempty_starts + 1] &= 0xFFFFFF00
    hashes = [
        ((four_grams >> 8 * (4 - size)) + size) * _HASH_MULTIPLIER
        for size in _SUBWORD_BYTES
    ]
    return [(values >> 32 - _BUCKET_BITS).astype(np.intp) for values in hashes], starts


def _bag_of_subwords(passage: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a passage's distinct subword buckets and their relative frequencies."""
    buckets, counts = np.unique(
        np.concatenate(_hash_subwords(pa.array([passage]))[0]), return_counts=True
    )
    return buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)


def _fit_sgd(
    examples: Sequence[tuple], classes: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy by stochastic gradient descent, decaying the learning rate linearly to zero.

    Embeddings are initialized to zero, so unseen subwords favour no language. Embedding updates are scaled so that
    the mean embedding moves by the same amount regardless of passage length.
    """
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**_BUCKET_BITS, config.dimensions), np.float32)
    weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, classes)
    ).astype(np.float32)
    order = [
        index for _ in range(config.epochs) for index in rng.permutation(len(examples))
    ]
    for step, index in enumerate(order):
        buckets, frequencies, label = examples[index]
        vectors = embeddings[buckets]
        mean_embedding = frequencies @ vectors
        error = _softmax(mean_embedding @ weights)
        error[label] -= 1
        error *= config.learning_rate * (1 - step / len(order))
        embeddings[buckets] = vectors - np.outer(
            frequencies / (frequencies @ frequencies), weights @ error
        )
        weights -= np.outer(mean_embedding, error)
    return embeddings, weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _make_predict_kernel(model: LanguageModel) -> Kernel:
    """Build the prediction kernel.

    Both layers are linear, so with few languages it is cheaper to apply the weights before averaging.
    """
    languages, embeddings, weights = model
    if len(languages) < len(weights):
        embeddings = embeddings @ weights
        weights = np.eye(len(languages))
    return partial(
        _predict_batch,
        languages=languages,
        columns=np.ascontiguousarray(embeddings.T, np.float64),
        weights=weights,
    )


def _predict_batch(
    texts: pa.Array, languages: list[str], columns: np.ndarray, weights: np.ndarray
) -> pa.Array:
    class_ids = np.full(len(texts), len(languages))
    scores = np.zeros(len(texts))
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if languages and has_letters.any():
        subwords, starts = _hash_subwords(texts.filter(has_letters))
        sums = [
            sum(
                np.add.reduceat(column.take(buckets), starts[:-1])
                for buckets in subwords
            )
            for column in columns
        ]
        mean_embeddings = (
            np.column_stack(sums) / (len(subwords) * np.diff(starts))[:, None]
        )
        probabilities = _softmax(mean_embeddings @ weights)
        class_ids[has_letters], scores[has_letters] = probabilities.argmax(
            axis=1
        ), probabilities.max(axis=1)
    labels = pa.array([*languages, UNDETERMINED]).take(class_ids)
    return pa.record_batch({"lang_pred": labels, "score": scores}).to_struct_array()
