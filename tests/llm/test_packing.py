"""Tests that sequence packing includes every token exactly once and uses a near-minimal number of sequences."""

import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from liftboard.llm import bin_plan, jobs, packing
from tests.llm.corpus import (
    make_edge_case_rows,
    create_documents_df,
    read_parquet_rows,
    to_sorted_tuples,
)


def reference_document_chunks(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, stop in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            chunk = token_ids[max(stop - capacity, 0) : stop]
            yield doc_id, chunk_index, stop - len(chunk), len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def count_contiguous_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def count_planned_bins(histogram, capacity, groups):
    plan = bin_plan.plan_bins(histogram, capacity, groups, small_share=1 / 16)
    packed_counts = Counter()
    for bin_count, contents in plan:
        assert 0 < sum(length * copies for length, copies in contents) <= capacity
        for length, copies in contents:
            packed_counts[length] += bin_count * copies
    assert packed_counts == histogram
    return sum(bins.count for bins in plan)


def test_job_packs_all_tokens_with_little_padding(spark, typical_source, tokenizer_dir):
    actual = jobs.packed_pieces(spark, typical_source).collect()
    expected_chunks = reference_document_chunks(
        read_parquet_rows(typical_source), tokenizer_dir / "byte_bpe_50k.json", 1024
    )
    assert to_sorted_tuples(row[:5] for row in actual) == to_sorted_tuples(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks
    )
    assert (
        count_contiguous_sequences(actual, 1024)
        <= 1.01 * sum(row.length for row in actual) / 1024
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_cases_round_trip_through_packed_sequences(spark, tokenizer_dir, name):
    rows = make_edge_case_rows()
    tokenizer_path = tokenizer_dir / name
    packed_df = packing.pack_pieces(
        packing.tokenise_and_split(
            create_documents_df(spark, rows), tokenizer_path, 2, 128
        ),
        128,
    )
    packed_rows = packed_df.collect()
    sequences = dict(
        packing.build_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert count_contiguous_sequences(packed_rows, 128) == len(sequences)
    unpacked_chunks = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in packed_rows
    ]
    assert to_sorted_tuples(unpacked_chunks) == to_sorted_tuples(
        reference_document_chunks(rows, tokenizer_path, 128)
    )


def test_duplicate_rows_get_distinct_positions_and_preserve_columns(spark):
    duplicates_df = spark.range(900).selectExpr(
        "30 AS length", "'x' AS rank", "1 AS bucket", "2 AS copies", "-1 AS offset"
    )
    actual = packing.pack_pieces(duplicates_df, 100).collect()
    assert count_contiguous_sequences(actual, 100) == 300 and {
        row[:4] for row in actual
    } == {(30, "x", 1, 2)}


def test_handles_empty_input(spark, tokenizer_dir):
    assert (
        packing.pack_pieces(
            jobs.token_pieces(create_documents_df(spark, []), str(tokenizer_dir))
        ).collect()
        == []
    )


def test_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 rows"):
        packing.pack_pieces(
            spark.createDataFrame([(0,), (None,), (5,), (11,)], "length int"), 10
        )


@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 10**9) | st.integers(1, 5)),
    st.integers(1, 40),
)
@hypothesis_settings(deadline=None, database=None)
def test_plan_packs_all_items_of_any_histogram(histogram, groups):
    count_planned_bins(histogram, 64, groups)


def test_bin_configurations_use_nine_bins_where_best_fit_needs_eleven():
    million = 10**6
    histogram = {
        510: 6 * million,
        270: 6 * million,
        260: 6 * million,
        230: 12 * million,
    }
    assert count_planned_bins(histogram, 1000, groups=5) == 9 * million


def test_linear_groups_have_equal_item_counts_and_round_lengths_up():
    lengths = np.random.default_rng(0).permutation(1000)[:600] + 1
    groups = bin_plan.linear_groups(dict.fromkeys(lengths.tolist(), 3), 20)
    assert [sum(count for _, count in members) for members in groups.values()] == [
        90
    ] * 20
    assert all(
        rounded_length == max(members)[0] for rounded_length, members in groups.items()
    )
