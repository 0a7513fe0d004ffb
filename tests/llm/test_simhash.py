"""Tests for SimHash fingerprints, Golay keys, connected components and near-duplicate groups."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.corpora import (
    collect_sorted,
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from workgauge.errors import InvalidInput
from workgauge.llm import golay, queries, simhash
from workgauge.llm.components import connected_components
from workgauge.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def expected_components(fingerprints, max_distance=4):
    return plain.find_components(
        fingerprints,
        (
            pair
            for pair in combinations(set(fingerprints), 2)
            if hamming_distance(*pair) <= max_distance
        ),
    )


def expected_groups(rows):
    doc_fingerprints = [(doc_id, plain.simhash(text)) for doc_id, text in rows]
    roots = expected_components([fingerprint for _, fingerprint in doc_fingerprints])
    min_id_by_root = {}
    for doc_id, fingerprint in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        min_id_by_root.setdefault(roots[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_id_by_root.get(roots[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize("errors", [1, 2])
def test_segment_keys_tolerate_every_error_pattern_in_every_coset(errors):
    segments = np.arange(2**11) | np.random.default_rng(8).integers(2**12) << 11
    keys = golay.segment_keys(segments, errors)
    for flipped_bits in (
        bits for count in range(errors + 1) for bits in combinations(range(23), count)
    ):
        perturbed_keys = golay.segment_keys(
            segments ^ sum(1 << bit for bit in flipped_bits), errors
        )
        assert (
            ((keys[:, :, None] == perturbed_keys[:, None, :]) & (keys[:, :, None] >= 0))
            .any(axis=(1, 2))
            .all()
        )


@pytest.mark.parametrize("wide", [False, True])
@pytest.mark.parametrize("most", range(golay.MAX_DISTANCE + 1))
def test_fingerprints_within_max_distance_always_share_a_key(most, wide):
    rng = random.Random(9)
    fingerprints = np.array([rng.getrandbits(64) for _ in range(3000)], np.uint64)
    flipped_bits = [
        rng.sample(range(64), most if i % 4 else rng.randint(0, most))
        for i in range(len(fingerprints))
    ]
    perturbed = fingerprints ^ np.array(
        [sum(1 << bit for bit in bits) for bits in flipped_bits], np.uint64
    )
    indexed_keys = (
        golay.fuzzy_keys(values, golay.key_tables(most, wide))
        for values in (fingerprints, perturbed)
    )
    original_keys, perturbed_keys = (
        set(zip(indices.tolist(), keys.tolist())) for indices, keys in indexed_keys
    )
    assert {index for index, _ in original_keys & perturbed_keys} == set(
        range(len(fingerprints))
    )


@pytest.mark.parametrize(
    "wide, keys_each, share_of_pairs", [(False, 50, 2**-16), (True, 220, 2**-20)]
)
def test_random_fingerprints_have_low_key_collision_rate(
    wide, keys_each, share_of_pairs
):
    fingerprints = np.random.default_rng(10).integers(
        2**64, size=30_000, dtype=np.uint64
    )
    _, bucket_sizes = np.unique(
        golay.fuzzy_keys(fingerprints, golay.key_tables(4, wide))[1], return_counts=True
    )
    assert bucket_sizes.sum() < keys_each * len(fingerprints)
    assert (bucket_sizes * (bucket_sizes - 1)).sum() < share_of_pairs * len(
        fingerprints
    ) ** 2


@pytest.mark.parametrize("block_rows", [32_768, 16])
def test_edges_yield_exact_components_for_dense_cluster_and_long_chains(
    spark, block_rows
):
    rng = random.Random(11)
    centre = rng.getrandbits(64)
    fingerprints = [rng.getrandbits(64)]
    for _ in range(300):
        fingerprints.append(
            fingerprints[-1]
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([3, 4, 4, 4, 5]))
            )
        )
    fingerprints += [
        centre ^ sum(1 << 3 * bit for bit in rng.sample(range(21), rng.randint(0, 6)))
        for _ in range(400)
    ]
    signed_fingerprints = np.unique(np.array(fingerprints, np.uint64)).view(np.int64)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": signed_fingerprints})
    )
    edges = collect_sorted(
        find_near_duplicate_edges(fingerprints_df, block_rows=block_rows).distinct()
    )
    assert all(0 < hamming_distance(*edge) <= 4 for edge in edges)
    assert plain.find_components(
        signed_fingerprints.tolist(), edges
    ) == expected_components(signed_fingerprints.tolist())
    with pytest.raises(InvalidInput):
        find_near_duplicate_edges(fingerprints_df, max_distance=6)


def test_connected_components_handles_chain_star_and_duplicate_edges(spark):
    chain = random.Random(12).sample(range(-30, 30), 60)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(1000, 1400)),
        (100, 101),
        (101, 100),
        (100, 101),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(collect_sorted(components_df)) == plain.find_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("wide_keys_from", [simhash.WIDE_KEYS_FROM, 0])
def test_groups_match_reference_on_near_duplicates_and_edge_cases(
    spark, tiny_batches, monkeypatch, wide_keys_from
):
    monkeypatch.setattr(simhash, "WIDE_KEYS_FROM", wide_keys_from)
    base_text = generate_text("base", 900)
    rows = [(i, f"{base_text} {generate_text(i, i % 5)}") for i in range(10, 25)] + [
        (None, base_text),
        (3, base_text.upper()),
    ]
    rows += [(30, "É a"), (31, "é A"), (32, "a b c d e"), *edge_case_rows()]
    groups_df = near_duplicate_groups(with_conflicting_columns(documents(spark, rows)))
    result = collect_sorted(groups_df, "doc_id", "fingerprint", "component_id")
    assert sort_rows(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in result
    ) == sort_rows(expected_groups(rows))
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in result
                if component_id == 3
            }
        )
        > 1
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    base_text = generate_text("base", 2000)
    duplicate_text = generate_text("twice", 30)
    null_id_text = generate_text("nameless", 30)
    expected = [
        (2, base_text),
        (5, duplicate_text),
        (5, generate_text("same id", 30)),
        (None, null_id_text),
        (7, None),
    ]
    duplicates = [
        (3, base_text + " more"),
        (None, base_text),
        (5, duplicate_text),
        (None, null_id_text),
        (8, ""),
    ]
    duplicates += [(i, base_text) for i in range(9, 300)]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, duplicates + expected))
    )
    assert collect_sorted(deduplicated_df) == collect_sorted(
        with_conflicting_columns(documents(spark, expected))
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_near_duplicates_match_reference_on_sample_data(spark, samples):
    expected = expected_groups(sample_rows(samples, "documents", "doc_id", "text"))
    report = collect_sorted(queries.near_duplicates(spark, str(samples / "sf0.01")))
    assert report == sort_rows(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
