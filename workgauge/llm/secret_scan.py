"""Secret detection using known patterns and entropy thresholds per character class. Requires no shuffle."""

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workgauge.llm.batches import map_texts
from workgauge.llm.spans import MASK, redact_documents


class KnownPattern(NamedTuple):
    """A known secret format. A match of `pattern` counts if its capture `group` has `least` or more characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


class CharacterClass(NamedTuple):
    """An entropy threshold. A match of `run` is flagged if any sliding `window` reaches `bits` per character."""

    run: str
    window: int
    bits: float


KNOWN_PATTERNS = (
    KnownPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    KnownPattern("access", "AKIA[A-Z0-9]{12,}"),
    KnownPattern("hex", "[0-9a-f]{32,}"),
)

CANDIDATE = "[A-Za-z0-9+/_-]{20,}"

# Each threshold is about 2.5 standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("[A-Za-z0-9+/_-]+", window=20, bits=3.7),
    CharacterClass("[A-Z0-9]+", window=20, bits=3.4),
    CharacterClass("[a-z0-9]+", window=20, bits=3.4),
    CharacterClass("[0-9A-Fa-f]+", window=24, bits=3.0),
)

_NAME = "[A-Z]*+[a-z]*+(?:[A-Z][a-z]{2,}+)*+[0-9]*+"

# High-entropy false positives: identifiers and paths, UUIDs, integrity digests, placeholders and alphabets.
ALLOW_LIST = (
    f"^{_NAME}(?:[+/_-]{_NAME})*+$",
    "(?i)(?:^|/)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    "^sha(?:1|256|384|512)-",
    "(?i)example|placeholder|changeme|xxxxxx",
    "(?i)abcdefgh|12345678",
)

_SPANS_TYPE = pa.list_(
    pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])
)


def find_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Return `doc_id` and `spans` (see `secret_spans`) for every row of `docs`, including duplicates.

    Null or empty text has no spans, null IDs are preserved, and empty input produces an empty result.
    """
    return docs.select("doc_id", secret_spans("text", allow_list).alias("spans"))


def redact_secrets(
    docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST, mask: str = MASK
) -> DataFrame:
    """Replace every secret in the `text` column with `mask`. Null text stays null.

    If an `n_chars` column exists, it is updated for redacted rows.
    """
    return redact_documents(docs, secret_spans("text", allow_list), mask)


def secret_spans(
    text: Column | str,
    allow_list: Sequence[str] = ALLOW_LIST,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
) -> Column:
    """Return an array of (start, kind, end) spans, sorted by start and then by `KNOWN_PATTERNS` order.

    Offsets are in code points. Each known pattern yields its leftmost non-overlapping matches. Any other candidate
    yields an `entropy` span if it meets the threshold of one of the `classes` and contains no `allow_list` match.
    """
    scan = partial(
        _scan_batch,
        allow_list=[re.compile(pattern) for pattern in allow_list],
        classes=classes,
    )
    return map_texts(
        text, lambda: scan, "array<struct<start: int, kind: string, end: int>>"
    )


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each sliding window over `text`, updating the counts incrementally."""
    terms = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    counts, total = Counter(), 0.0
    for i, char_in in enumerate(text):
        if i >= window:
            char_out = text[i - window]
            counts[char_out] -= 1
            total += terms[counts[char_out]] - terms[counts[char_out] + 1]
        counts[char_in] += 1
        total += terms[counts[char_in]] - terms[counts[char_in] - 1]
        if i >= window - 1:
            yield (terms[window] - total) / window


def _scan_batch(
    texts: pa.Array, allow_list: Sequence[re.Pattern], classes: Sequence[CharacterClass]
) -> pa.Array:
    known = defaultdict(list)
    high_entropy = defaultdict(list)
    for kind, pattern, group, min_length in KNOWN_PATTERNS:
        for row, match in _iter_matches(texts, pattern):
            if len(match[group]) >= min_length:
                known[row].append((match.start(), kind, match.end()))
    for row, match in _iter_matches(texts, CANDIDATE):
        if not any(
            allowed.search(match[0]) for allowed in allow_list
        ) and _is_high_entropy(match[0], classes):
            high_entropy[row].append((match.start(), "entropy", match.end()))
    spans = {
        row: _combine_spans(known[row], high_entropy[row])
        for row in known.keys() | high_entropy.keys()
    }
    return pa.array([spans.get(row, []) for row in range(len(texts))], _SPANS_TYPE)


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs. Prefilter with Arrow's regex engine so Python only scans matching rows."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in compiled.finditer(texts[row].as_py()):
            yield row, match


def _is_high_entropy(candidate: str, classes: Sequence[CharacterClass]) -> bool:
    return any(
        entropy >= threshold
        for pattern, window, threshold in classes
        for run in re.findall(pattern, candidate)
        if len(run) >= window
        for entropy in window_entropies(run, window)
    )


def _combine_spans(known: list[tuple], high_entropy: list[tuple]) -> list[tuple]:
    """Combine and sort the spans, dropping high-entropy spans contained in a known-pattern match."""
    known = sorted(known, key=lambda span: span[0])
    starts = [start for start, _, _ in known]
    max_ends = [0, *accumulate((end for _, _, end in known), max)]
    uncovered = [
        (start, kind, end)
        for start, kind, end in high_entropy
        if max_ends[bisect_right(starts, start)] < end
    ]
    return sorted(known + uncovered, key=lambda span: span[0])
