"""Tokenize documents and split them into chunks that fit a training sequence."""

import codecs
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from workgauge.errors import InvalidInput
from workgauge.llm.batches import (
    strings_to_buffers,
    lengths_to_offsets,
    slice_by_bytes,
    concat_ranges,
    buffers_to_strings,
    sanitize_text,
)
from workgauge.llm.words import SPACE
from workgauge.sources import files

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SLICE_BYTES = 4 << 20
_MOST_REMEMBERED_BYTES = 24 << 20
_TEXTS_PER_CALL = 256
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and split it into chunks of at most `sequence_length` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (packed little-endian uint32). Only a document's first
    chunk can be shorter than `sequence_length`. Null or empty text produces one chunk containing only `end_id`.
    Every row is processed, including duplicates and null ids. No shuffle is needed.

    `tokenizer_path` is a `tokenizers` JSON file at any path Spark can read. It defaults to the byte-level BPE in
    the local folder `$TOKENIZER_DIR`. Its content is sent to the executors, so they do not need access to the file.
    """
    definition = files.read_text(
        docs.sparkSession, tokenizer_path or _default_tokenizer_path()
    )
    chunk_batches = partial(
        _pack_sequences,
        definition=definition,
        sequence_length=sequence_length,
        end_id=end_id,
    )
    texts = docs.select(docs["doc_id"].cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word, producing identical output several times faster.

    A byte-level tokenizer never merges across the space before a word, or between an ASCII letter and a following
    ASCII non-letter, so texts can be split safely at those boundaries. Other tokenizers receive unsplit texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content for token in added_tokens]
        self._by_word = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        # Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
        unprintable = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
        byte_to_codepoint = {byte: 256 + i for i, byte in enumerate(unprintable)}
        self._alphabet = "".join(
            chr(byte_to_codepoint.get(byte, byte)) for byte in range(256)
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset. The last offset is the total length."""
        if self._known.nbytes + self._known_ids.nbytes > _MOST_REMEMBERED_BYTES:
            self._forget()
        data, offsets = strings_to_buffers(texts)
        boundaries = np.flatnonzero(self._safe_cuts(texts, data, offsets))
        words = buffers_to_strings(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _safe_cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
            is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
            spaces = np.flatnonzero(data[:-1] == SPACE)
            is_boundary[
                spaces[~np.isin(data[spaces + 1], list(_WHITESPACE_LEAD_BYTES))]
            ] = True
            for token in self._added:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return is_boundary

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and caching any cache misses."""
        matches = pc.index_in(self._known, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_idx < 0)
        is_plain = pc.match_substring_regex(words.take(misses), r"^ ?\pL+$").to_numpy(
            zero_copy_only=False
        )
        is_plain &= self._by_word and not any(
            token.strip().isalpha() for token in self._added
        )
        for indices, encode in (
            (misses[is_plain], self._encode_plain_words),
            (misses[~is_plain], self._encode_texts),
        ):
            cache_idx[indices] = len(self._known) + np.arange(len(indices))
            new_words = words.take(indices)
            batches = (
                new_words[i : i + _TEXTS_PER_CALL]
                for i in range(0, len(new_words), _TEXTS_PER_CALL)
            )
            ids = [
                pa.array(
                    encode(batch.to_numpy(zero_copy_only=False).tolist()),
                    _TOKEN_IDS_TYPE,
                )
                for batch in batches
            ]
            self._known = pa.concat_arrays([self._known, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, *ids])
        return self._known_ids.take(cache_idx)

    def _encode_plain_words(self, words: list[str]) -> list[list[int]]:
        """Encode alphabetic words directly with the tokenizer's model, since they need no pre-tokenization."""
        tokenize = self._tokenizer.model.tokenize
        byte_level_text, _ = codecs.charmap_decode(
            ",".join(words).encode(), "strict", self._alphabet
        )
        return [
            [token.id for token in tokenize(word)]
            for word in byte_level_text.split(",")
        ]

    def _encode_texts(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def _default_tokenizer_path() -> str:
    if not (folder := os.environ.get("TOKENIZER_DIR")):
        raise InvalidInput("name a tokenizer file, or set TOKENIZER_DIR")
    return f"file://{os.path.abspath(folder)}/{DEFAULT_TOKENIZER}"


def _pack_sequences(
    batches: Iterator[pa.RecordBatch],
    definition: str,
    sequence_length: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for batch in batches:
        encoder = encoder or CachingEncoder(definition)
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"][row_slice])
            # The encoder's cache arrays are copied as they grow, and Arrow would otherwise retain the freed memory.
            pa.default_memory_pool().release_unused()
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // sequence_length)
            text_idx = np.repeat(np.arange(len(token_counts)), chunk_counts)
            chunk_idx = concat_ranges(0, chunk_counts)
            end = (
                token_counts[text_idx]
                - (chunk_counts[text_idx] - 1 - chunk_idx) * sequence_length
            )
            length = np.minimum(end, sequence_length)
            buffers = [
                None,
                pa.py_buffer((4 * lengths_to_offsets(length)).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(text_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": pa.Array.from_buffers(pa.binary(), len(length), buffers),
                }
            )
