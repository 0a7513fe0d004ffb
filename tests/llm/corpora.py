"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "words spans score row key size count kept fingerprint text_hash component_id start end length window offset "
    "toxic checksum bucket sequence_id host path template _slice _slices"
).split()

LONG_TEXTS = ["x" * 50_000, "7" * 30_000, "la " * 20_000]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "\u00a0",
    "😀 \u2028 İ É\x00z",
    *LONG_TEXTS,
]


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic pseudo-random words. Different seeds produce different text."""
    rng = random.Random(str(seed))
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], **extra_columns: list
) -> DataFrame:
    """Build a multi-partition documents DataFrame from (doc_id, text) rows. `lang` and `source` default to null."""
    rows = list(rows)
    nulls = [None] * len(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array(extra_columns.get("lang", nulls), pa.string()),
        "source": pa.array(extra_columns.get("source", nulls), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for _, text in rows], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns or contain a dot."""
    return df.withColumns(
        {name: F.lit("clash") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, empty, blank and very long text, a duplicate row, a duplicate id and two null ids."""
    duplicate = (first_id - 1, generate_text("twice", 30))
    id_edge_cases = [
        duplicate,
        duplicate,
        (duplicate[0], generate_text("same id", 30)),
        (None, generate_text("no id", 30)),
        (None, generate_text("nor", 30)),
    ]
    return [*enumerate(EDGE_CASE_TEXTS, first_id), *id_edge_cases]


def sample_rows(
    samples: Path, table: str, *columns: str, size: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(samples / size / f"{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by `repr` so that nulls and nested values are comparable."""
    return sorted(rows, key=repr)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default), convert structs to tuples and sort with `sort_rows`."""

    def structs_to_tuples(value: object) -> object:
        if isinstance(value, dict):
            return tuple(map(structs_to_tuples, value.values()))
        return list(map(structs_to_tuples, value)) if isinstance(value, list) else value

    return sort_rows(
        map(
            structs_to_tuples,
            (df.select(*columns) if columns else df).toArrow().to_pylist(),
        )
    )
