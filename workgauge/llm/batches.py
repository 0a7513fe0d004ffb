"""Process Arrow batches with NumPy in slices, so task memory scales with the longest text, not the batch size."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from workgauge.session import changed_setting

SLICE_BYTES = 1 << 20
SMALL_BATCH_BYTES = 2 << 20

Kernel = Callable[[pa.Array], pa.Array]


def sanitize_text(text: Column | str = "text") -> Column:
    """Normalize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to about `SMALL_BATCH_BYTES` for jobs run in this context. Texts are never split.

    Each batch is held twice in executor off-heap memory and once in Python, so it uses three times its size.
    """
    return changed_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(SMALL_BATCH_BYTES)
    )


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split `texts` into consecutive slices, each holding at most `slice_bytes` bytes plus one text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    return (
        slice(start, stop)
        for start, stop in pairwise(
            [*run_starts(ends // slice_bytes).tolist(), len(texts)]
        )
    )


def map_texts(
    text: Column | str,
    make_kernel: Callable[[], Kernel],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Map each text to a `return_type` value with an Arrow UDF. The kernel is built once per task and run per slice."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for texts in batches:
            kernel = kernel or make_kernel()
            for batch_slice in slice_by_bytes(texts, slice_bytes):
                yield kernel(texts[batch_slice])

    return F.arrow_udf(apply_kernel, return_type)(sanitize_text(text))


def strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their start offsets. The last offset is the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array; the inverse of `strings_to_buffers`. Offsets must be on character boundaries."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets. The last offset is the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
