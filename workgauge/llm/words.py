"""Word splitting and sliding word windows, for Spark columns and for in-memory arrays within a task."""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from workgauge.llm.batches import (
    strings_to_buffers,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    buffers_to_strings,
)

WHITESPACE = r"\x20\x09-\x0D"
SPACE = 0x20

# The multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def _build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a `bytes.translate` table that maps separators to spaces and optionally lowercases ASCII letters."""
    upper, lower = (
        (ascii_uppercase.encode(), ascii_lowercase.encode())
        if lower_case
        else (b"", b"")
    )
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


# Word normalization modes. Non-ASCII characters are always treated as word characters and left unchanged.
VERBATIM = _build_translation_table(b" \t\n\v\f\r", lower_case=False)
LOWER_CASE = _build_translation_table(b" \t\n\v\f\r", lower_case=True)
ALPHANUMERIC = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower_case=True
)
ALPHABETIC = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalpha()), lower_case=True
)


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE}]+"), 0)


class Runs(NamedTuple):
    """Runs of consecutive windows with the same value: text index, first word index, length in words and value."""

    text: np.ndarray
    first: np.ndarray
    length: np.ndarray
    value: np.ndarray


class Words:
    """The words of a batch of texts, indexed globally and stored in one buffer with a space after each word.

    Word `i` and its trailing space are `data[offsets[i]:offsets[i + 1]]`. Text `t` covers the word indices from
    `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        raw, text_offsets = strings_to_buffers(texts)
        normalized = np.frombuffer(
            np.insert(raw, text_offsets[1:], SPACE)
            .tobytes()
            .translate(translation_table),
            np.uint8,
        )
        keep_mask = normalized != SPACE
        word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
        keep_mask[word_ends] = True
        self.data = normalized[keep_mask]
        self.offsets = np.concatenate([[0], np.flatnonzero(self.data == SPACE) + 1])
        self.bounds = np.searchsorted(
            word_ends, text_offsets + np.arange(len(text_offsets))
        )
        self.counts = np.diff(self.bounds)
        self._word_hashes = None

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every `length`-word window that fits within one text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def phrases(self, starts: np.ndarray, length: np.ndarray | int) -> pa.Array:
        """Return a string of `length` words for each index in `starts`, with a space after every word."""
        lengths = np.broadcast_to(length, starts.shape)
        data, offsets = strings_to_buffers(
            buffers_to_strings(self.data, self.offsets).take(
                concat_ranges(starts, lengths)
            )
        )
        return buffers_to_strings(data, offsets[lengths_to_offsets(lengths)])

    def hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of the `length`-word window at each word. Undefined for windows past a text's end."""
        if self._word_hashes is None:
            self._word_hashes = self._hash_words()
        word_hashes = np.append(self._word_hashes, np.zeros(length, np.uint64))
        combined = word_hashes[:-length].copy()
        for step in range(1, length):
            combined *= _GOLDEN
            combined += word_hashes[step : step - length]
        return _mix_hash(combined)

    def runs(self, length: int, values: np.ndarray) -> Runs:
        """Merge consecutive `length`-word windows with equal `values`, which are indexed by each window's first word."""
        text_idx, starts = self.windows(length)
        run_idx = run_starts(text_idx, values[starts])
        return Runs(
            text_idx[run_idx],
            starts[run_idx],
            np.diff(run_idx, append=len(starts)) + length - 1,
            values[starts[run_idx]],
        )

    def _hash_words(self) -> np.ndarray:
        """Hash each word by summing the hashes of its 8-byte blocks."""
        sizes = np.diff(self.offsets) - 1
        block_counts = (sizes + 7) >> 3
        block_offsets = concat_ranges(0, block_counts) << 3
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        remaining = (np.repeat(sizes, block_counts) - block_offsets).view(np.uint64)
        values = uint64_view[
            np.repeat(self.offsets[:-1], block_counts) + block_offsets
        ] << (64 - 8 * np.minimum(remaining, 8))
        prefix_sums = np.append(
            np.uint64(0), np.cumsum(_mix_hash(values + remaining * _GOLDEN))
        )
        return np.diff(prefix_sums[lengths_to_offsets(block_counts)])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of the `width` values starting at each position."""
    minima = values.copy()
    for step in range(1, width):
        np.minimum(minima[:-step], values[step:], out=minima[:-step])
    return minima


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)
