"""Fuzzy keys for 64-bit fingerprints: any two within a small Hamming distance are guaranteed to share a key.

A fingerprint is split into two 23-bit segments and an 18-bit tail. The binary Golay code is perfect: every 23-bit
word lies within three bits of exactly one of its 4,096 codewords, and within four bits of at most six. Two words
that differ in two bits are both one bit from a third, so both lie within four bits of that word's codeword. The
indices of the nearby codewords are therefore keys that tolerate two bit errors in a segment.

For any distribution of up to five errors over three segments, two segments have at most two errors each. There is
one key table for each such case.
"""

from collections.abc import Sequence
from itertools import combinations, product

import numpy as np

MAX_DISTANCE = 5

_WORD_BITS, _CHECK_BITS = 23, 11
# The generator polynomial of the code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_TAIL_MASKS = (0o77, 0o7700, 0o770000)
_TAIL_BITS = 18
_ABSENT = -1

# Number of bit errors a table's keys tolerate in each segment; None if the segment is excluded from the keys.
KeyTable = tuple[int | None, int | None, int | None]


def key_tables(max_distance: int, wide: bool = False) -> list[KeyTable]:
    """Return key tables that together cover every distribution of `max_distance` bit errors over the segments.

    Keys exclude the segment with the most errors. `wide` keys include it if it has at most two. For four errors, that
    gives 210 keys instead of 45, with twenty times fewer false-positive bucket collisions.
    """
    excluded_marker = max(max_distance, 3)
    candidates = set()
    for errors in product(range(max_distance + 1), repeat=3):
        if sum(errors) == max_distance:
            worst = max(range(3), key=lambda segment: (errors[segment], segment))
            include_worst = max_distance == 0 or (wide and errors[worst] <= 2)
            candidates.add(
                errors
                if include_worst
                else (*errors[:worst], excluded_marker, *errors[worst + 1 :])
            )
    maximal = [
        table
        for table in candidates
        if not any(
            other != table and min(np.subtract(other, table)) >= 0
            for other in candidates
        )
    ]
    return [
        tuple(None if limit == excluded_marker else limit for limit in table)
        for table in sorted(maximal)
    ]


def fuzzy_keys(
    fingerprints: np.ndarray, tables: Sequence[KeyTable]
) -> tuple[np.ndarray, np.ndarray]:
    """Generate all keys for the 64-bit `fingerprints`, as parallel arrays of fingerprint indices and keys."""
    bits = fingerprints.view(np.uint64)
    segments = [
        ((bits >> _WORD_BITS * i) & (2**_WORD_BITS - 1)).view(np.int64)
        for i in range(3)
    ]
    index_arrays, key_arrays = [], []
    for table_index, table in enumerate(tables):
        indices = np.arange(len(bits))
        keys = np.zeros(len(bits), np.int64)
        for segment, errors, key_fn in zip(
            segments, table, (segment_keys, segment_keys, _tail_keys)
        ):
            if errors is not None:
                subkeys = key_fn(segment[indices], errors)
                row, column = np.nonzero(subkeys != _ABSENT)
                indices = indices[row]
                keys = keys[row] * (2**_WORD_BITS + 1) + subkeys[row, column]
        index_arrays.append(indices)
        key_arrays.append(keys * len(tables) + table_index)
    return np.concatenate(index_arrays), np.concatenate(key_arrays)


def segment_keys(words: np.ndarray, errors: int) -> np.ndarray:
    """Return a row of keys per 23-bit word, padded with -1. Words within `errors` bits (0 to 2) share a key."""
    if errors == 0:
        return words[:, None]
    error_patterns = _SYNDROME_TABLE[_syndrome(words)]
    indices = np.where(
        error_patterns == _ABSENT,
        _ABSENT,
        (words[:, None] ^ error_patterns) >> _CHECK_BITS,
    )
    # Words one bit apart are each within four bits of the other's nearest codeword, so the larger index is enough.
    return (
        np.where(indices >= indices[:, :1], indices, _ABSENT)
        if errors == 1
        else indices
    )


def _tail_keys(tails: np.ndarray, errors: int) -> np.ndarray:
    """Build keys by masking each combination of `errors` of the tail's three parts, as it is too short to decode."""
    masks = enumerate(map(sum, combinations(_TAIL_MASKS, errors)))
    return np.column_stack(
        [mask_index << _TAIL_BITS | tails & ~mask for mask_index, mask in masks]
    )


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial, which is zero for a codeword."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit) * (_GENERATOR_POLYNOMIAL << bit - _CHECK_BITS)
    return words


def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits, in ascending order of Hamming weight."""
    single_bits = [1 << bit for bit in range(_WORD_BITS)]
    error_patterns = np.array(
        [sum(bits) for weight in range(5) for bits in combinations(single_bits, weight)]
    )
    error_patterns = error_patterns[
        np.argsort(_syndrome(error_patterns), kind="stable")
    ]
    syndromes = _syndrome(error_patterns)
    table = np.full((2**_CHECK_BITS, 6), _ABSENT, np.int32)
    table[
        syndromes,
        np.arange(len(error_patterns)) - np.searchsorted(syndromes, syndromes),
    ] = error_patterns
    return table


_SYNDROME_TABLE = _build_syndrome_table()
