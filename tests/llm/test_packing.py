"""Tests for tokenization, chunking and sequence packing."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm import plain
from tests.llm.corpora import (
    collect_sorted,
    documents,
    sort_rows,
    edge_case_rows,
    sample_rows,
    with_conflicting_columns,
)
from workgauge.errors import InvalidInput
from workgauge.llm import queries, tokens
from workgauge.llm.packing import assemble_sequences, pack_sequences
from workgauge.llm.tokens import DEFAULT_TOKENIZER, CachingEncoder, tokenize_and_chunk

PIECE_COLUMNS = ("doc_id", "piece", "start", "length")


def read_tokenizer_json(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def expected_chunks(rows):
    tokenizer = Tokenizer.from_str(read_tokenizer_json())
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = list(range(len(ids), 0, -1024))[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def validate_and_collect_sequences(packed_df, capacity=1024):
    """Assert that chunks fit their sequences without overlaps or gaps, and return the document ids per sequence."""
    doc_ids_by_sequence = defaultdict(list)
    next_offsets = defaultdict(int)
    placements = collect_sorted(packed_df, "sequence_id", "offset", "length", "doc_id")
    for sequence_id, offset, length, doc_id in sorted(
        placements, key=lambda placement: placement[:2]
    ):
        assert offset == next_offsets[sequence_id] and offset + length <= capacity
        next_offsets[sequence_id] += length
        doc_ids_by_sequence[sequence_id].append(doc_id)
    return sort_rows(doc_ids_by_sequence.values())


def make_chunks_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id long, piece int, length int")


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "_MOST_REMEMBERED_BYTES", 100_000)
    parts = [*" \n\t\r\x1c\x85\u00a0\u2003\u3000", *"  aZ9'.,_`{@[é—я語😀\x00"]
    parts += ["'s", "'ll", "the", "e\u0301", "\n\n"]
    rng = random.Random(13)
    encoder = CachingEncoder(read_tokenizer_json(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_json(name))
    for _ in range(12):
        texts = [
            "".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(500)
        ] + ["a\n <|endoftext|> b"]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [
        *((count, " a" * count) for count in (1022, 1023, 1024, 2047, 2048)),
        *edge_case_rows(),
    ]
    packed_df = pack_sequences(
        tokenize_and_chunk(with_conflicting_columns(documents(spark, rows)))
    )
    validate_and_collect_sequences(packed_df)
    ids_by_sequence = dict(
        collect_sorted(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    restored_chunks = [
        (*chunk, ids_by_sequence[sequence_id][4 * offset : 4 * (offset + chunk[-1])])
        for *chunk, sequence_id, offset in collect_sorted(
            packed_df, *PIECE_COLUMNS, "sequence_id", "offset"
        )
    ]
    assert sort_rows(restored_chunks) == sort_rows(expected_chunks(rows))


@pytest.mark.parametrize(
    "lengths",
    [
        pytest.param(
            np.random.default_rng(14).integers(1, 1025, 3000).tolist(), id="uniform"
        ),
        pytest.param(
            np.random.default_rng(15).integers(5, 60, 3000).tolist(), id="short"
        ),
        pytest.param([520] * 20 + [1] * 10_000, id="one common length"),
        pytest.param([1024] * 3, id="all full"),
    ],
)
def test_sequence_count_is_within_tolerance_of_sequential_best_fit(spark, lengths):
    sequences = validate_and_collect_sequences(
        pack_sequences(make_chunks_df(spark, lengths))
    )
    assert sorted(doc_id for doc_ids in sequences for doc_id in doc_ids) == list(
        range(len(lengths))
    )
    assert len(sequences) <= 1.005 * plain.best_fit_decreasing(lengths, 1024)


def test_assigns_chunk_to_best_fitting_sequence(spark):
    assert validate_and_collect_sequences(
        pack_sequences(make_chunks_df(spark, [6, 7, 8, 3, 2]), capacity=10), 10
    ) == [[0], [1, 3], [2, 4]]


def test_tie_breaking_is_independent_of_partitioning(spark):
    chunks_df = make_chunks_df(spark, [6] * 10 + [4] * 20)
    assert validate_and_collect_sequences(
        pack_sequences(chunks_df.coalesce(1), 10), 10
    ) == validate_and_collect_sequences(
        pack_sequences(chunks_df.repartition(5), 10), 10
    )


@pytest.mark.parametrize("length", [None, 0, 1025])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(InvalidInput):
        pack_sequences(make_chunks_df(spark, [5, length]))


def test_handles_empty_input(spark):
    assert queries.packing_manifest(documents(spark, [])).isEmpty()


def test_manifest_matches_reference_on_sample_data(spark, samples):
    manifest_df = queries.packed_pieces(spark, str(samples / "sf0.01"))
    chunks = list(expected_chunks(sample_rows(samples, "documents", "doc_id", "text")))
    assert collect_sorted(manifest_df, *PIECE_COLUMNS, "ids_crc32") == sort_rows(
        (*chunk, zlib.crc32(ids)) for *chunk, ids in chunks
    )
    assert len(
        validate_and_collect_sequences(manifest_df)
    ) <= 1.005 * plain.best_fit_decreasing([chunk[3] for chunk in chunks], 1024)
