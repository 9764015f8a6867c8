"""Tests for exact substring deduplication, compared against a brute-force sliding-window reference."""

import hashlib
import random
import re
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from liftboard.llm import jobs, repeats
from liftboard.llm.run_index import RunLengthIndex
from liftboard.operators import bounds
from tests.llm.corpus import (
    make_edge_case_rows,
    create_documents_df,
    deduplicate_by_id,
    generate_text,
    read_parquet_rows,
    to_sorted_tuples,
)
from tests.support import LARGE_SCALE_CONF, settings

BYTE_STRINGS_STRATEGY = st.lists(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40).map(bytes),
    min_size=1,
    max_size=4,
)


def reference_remove_repeats(rows, window=50):
    rows_with_id, null_id_texts = deduplicate_by_id(rows)
    seen = set()
    for doc_id, text in rows_with_id:
        data = text.encode()
        substrings, duplicate_mask = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ], bytearray(len(data))
        for start, substring in enumerate(substrings):
            if substring in seen:
                duplicate_mask[start : start + window] = b"x" * window
        seen.update(substrings)
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            run.span() for run in re.finditer(b"x+", duplicate_mask)
        ], retained_bytes
    yield from ((None, len(text.encode()), [], text.encode()) for text in null_id_texts)


def assert_matches_reference(spark, rows, window=50):
    actual = repeats.remove_repeats(create_documents_df(spark, rows), window).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(retained_bytes))
        for doc_id, size, spans, retained_bytes in actual
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_remove_repeats(rows, window)
    )


@given(BYTE_STRINGS_STRATEGY, BYTE_STRINGS_STRATEGY, st.integers(1, 30))
@hypothesis_settings(max_examples=300, deadline=None, database=None)
def test_matching_statistics_return_longest_match_lengths(texts, queries, limit):
    queries = [*queries, texts[0][3:] + b"c" + texts[-1]]
    expected = [
        max(
            n
            for n in range(min(limit, len(query) - start) + 1)
            if any(query[start : start + n] in t for t in texts)
        )
        for query in queries
        for start in range(len(query))
    ]
    assert (
        RunLengthIndex(pa.array(texts))
        .matching_statistics(pa.array(queries), limit)
        .tolist()
        == expected
    )


def test_duplicate_texts_add_at_most_two_runs():
    text = generate_text(0, 200).encode()
    assert (
        RunLengthIndex(pa.array([text] * 50)).run_count
        <= RunLengthIndex(pa.array([text])).run_count + 2
    )


def test_shared_line_is_not_queried_once_per_document(monkeypatch):
    line = generate_text("line", 20).encode()
    recorded_queries = []
    original_matching_statistics = RunLengthIndex.matching_statistics

    def spy_matching_statistics(index, queries, limit):
        recorded_queries.extend(queries.to_pylist())
        return original_matching_statistics(index, queries, limit)

    monkeypatch.setattr(RunLengthIndex, "matching_statistics", spy_matching_statistics)
    rows = [
        {
            "doc_id": n,
            "start": 0,
            "data": b"%03d%s%03d" % (n, line, n),
            "originals": [line],
        }
        for n in range(1000)
    ]
    actual = pa.Table.from_batches(
        repeats._match_ranges(50, [pa.RecordBatch.from_pylist(rows)])
    ).to_pylist()
    matched_ranges = [
        (row["doc_id"], row["start"], row["stop"])
        for row in actual
        if row["data"] is None
    ]
    assert matched_ranges == [(n, 3, 3 + len(line)) for n in range(1000)]
    assert sum(map(len, recorded_queries)) < len(rows) * len(line) / 5


def test_job_matches_reference(spark, typical_source):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_remove_repeats(
            read_parquet_rows(typical_source)
        )
    ]
    assert to_sorted_tuples(
        jobs.repeated_bytes(spark, typical_source).collect()
    ) == to_sorted_tuples(expected)


def test_handles_edge_cases_and_window_and_chunk_boundaries(spark):
    long_bytes = generate_text("long", 70_000).encode()
    cross_chunk_text = long_bytes[
        repeats.PIECE_BYTES - 30 : repeats.PIECE_BYTES + 30
    ].decode(errors="ignore")
    window_text = "".join(random.Random(0).choices("xyz", k=50))
    rows = [
        (1, window_text[:25]),
        (2, window_text[25:]),
        (3, f"<{window_text}>"),
        (4, window_text[:49]),
        (5, window_text),
        (5000, cross_chunk_text),
    ]
    assert_matches_reference(
        spark,
        [
            *make_edge_case_rows(),
            *rows,
            (6, f"{window_text}é"),
            (7, f"{window_text}è"),
            (5001, "a" * 70),
        ],
    )


@pytest.mark.parametrize("window", [5, 14])
def test_finds_dense_repeats_absent_from_first_document_with_same_minimizer(
    spark, window
):
    rng = random.Random(window)
    rows = [
        (
            n,
            "".join(
                rng.choices("abcdefg" if window < 8 else "ab", k=rng.randrange(700))
            ),
        )
        for n in range(40)
    ]
    rows += [(n, f"{n}{rows[7][1]}") for n in range(40, 200)]
    with settings(spark, LARGE_SCALE_CONF), mock.patch.object(
        bounds, "MAX_BROADCAST_ROWS", 0
    ):
        assert_matches_reference(spark, rows, window)


def test_handles_empty_input(spark):
    assert_matches_reference(spark, [])
