"""Tests for SimHash near-duplicate grouping, compared against a brute-force all-pairs reference."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from liftboard.llm import hamming, jobs, simhash
from tests.llm.corpus import (
    make_edge_case_rows,
    create_documents_df,
    lower,
    generate_text,
    read_parquet_rows,
    to_sorted_tuples,
    split_words,
)
from tests.support import LARGE_SCALE_CONF, settings


def reference_simhash(text):
    words = split_words(lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in itertools.combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def reference_duplicate_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    rows_with_id = sorted(
        (doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
        if doc_id is not None
    )
    canonical_ids = {
        fingerprint: next(
            (
                doc_id
                for doc_id, other in rows_with_id
                if other in components[fingerprint]
            ),
            None,
        )
        for fingerprint in components
    }
    return [
        (doc_id, fingerprint, canonical_ids[fingerprint])
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def create_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(
        pa.table(
            {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
        )
    )


def test_job_matches_all_pairs_reference(spark, typical_source):
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in reference_duplicate_groups(
            read_parquet_rows(typical_source)
        )
    ]
    assert to_sorted_tuples(
        jobs.simhash_groups(spark, typical_source).collect()
    ) == to_sorted_tuples(expected)


def test_handles_edge_cases_and_skewed_group(spark):
    hot_text = generate_text("popular", 900)
    rows = make_edge_case_rows() + [
        (n, hot_text if n % 2 else f"{hot_text} {n}") for n in range(300)
    ]
    with settings(spark, LARGE_SCALE_CONF):
        actual = simhash.near_duplicate_groups(
            create_documents_df(spark, rows)
        ).collect()
    assert to_sorted_tuples(
        (doc_id, fingerprint % 2**64, canonical_id)
        for doc_id, fingerprint, canonical_id in actual
    ) == to_sorted_tuples(reference_duplicate_groups(rows))


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_edge_case_rows() + [(None, "nameless words here")] * 2
    docs = create_documents_df(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    expected = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, canonical_id in reference_duplicate_groups(rows)
        if doc_id == canonical_id
    }
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_tuples(
        (row.doc_id, reference_simhash(row.text)) for row in deduplicated_df.collect()
    ) == to_sorted_tuples(expected)


def test_handles_empty_input(spark):
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "distance, parts, crowded", [(2, None, 10_000), (2, 2, 4), (3, 3, 40), (1, None, 1)]
)
def test_edges_yield_same_connected_components_as_all_pairs(
    spark, distance, parts, crowded
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(60):
        fingerprint = rng.getrandbits(64) & rng.choice([2**64 - 1, 2**64 - 2**30])
        for _ in range(8):
            fingerprints.add(
                fingerprint := fingerprint
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    edges_df = hamming.find_near_duplicate_edges(
        create_fingerprints_df(spark, fingerprints), distance, parts, crowded
    )
    edges = [(a % 2**64, b % 2**64) for a, b in edges_df.collect()]
    assert all((a ^ b).bit_count() <= distance for a, b in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_correlated_bits_are_assigned_to_same_partition(spark):
    rng = random.Random(0)
    correlated_bits = range(1, 64, 7)
    mask = sum(1 << bit for bit in correlated_bits)
    fingerprints = [
        rng.getrandbits(64) & ~mask | mask * rng.getrandbits(1) for _ in range(500)
    ]
    bit_partitions = hamming.partition_bits_by_correlation(
        create_fingerprints_df(spark, fingerprints), len(fingerprints), 3
    )
    assert sorted(sum(bit_partitions, [])) == list(range(64))
    assert any(set(correlated_bits) <= set(partition) for partition in bit_partitions)


def test_min_cost_allocation_matches_brute_force():
    costs = np.random.default_rng(0).random((200, 4, 5)).cumsum(axis=2)
    candidates = [
        allocation
        for allocation in itertools.product(range(5), repeat=4)
        if sum(allocation) == 4
    ]
    for cost_matrix, actual in zip(costs, hamming.min_cost_allocation(costs)):
        assert tuple(actual) == min(
            candidates, key=lambda allocation: cost_matrix[range(4), allocation].sum()
        )
