"""Tests for near-duplicate passage removal, using synthetic duplicates and brute-force comparisons."""

import numpy as np
import pytest

from liftboard.llm import jobs, passages
from tests.llm.corpus import (
    make_edge_case_rows,
    create_documents_df,
    lower,
    deduplicate_by_id,
    generate_text,
    read_parquet_rows,
    split_words,
)
from tests.support import LARGE_SCALE_CONF, settings


def build_shingle_sets(words):
    shingles = list(zip(*(words[offset:] for offset in range(5))))
    return [
        set(shingles[max(start, 0) : start + 46])
        for start in range(-9, len(shingles) - 36)
    ]


def get_removed_word_indices(row):
    return {
        word_index for start, stop in row.spans for word_index in range(start, stop)
    }


@pytest.mark.parametrize("width", [1, 4, 30])
def test_ranges_of_at_least_width_fall_only_in_window_rooted_at_their_minimum(width):
    values = np.random.default_rng(width).integers(50, size=120).astype(
        np.uint64
    ) << np.uint64(32)
    text_bounds = [(0, 70), (70, 70), (70, 73), (73, 120)]
    windows = passages.compact_windows(values, *np.array(text_bounds).T, width).tolist()
    for begin, end in text_bounds:
        for first in range(begin, end):
            for last in range(first + width - 1, end):
                roots = [
                    root
                    for start, root, stop in windows
                    if start <= first <= root <= last < stop
                ]
                assert roots == [first + values[first : last + 1].argmin()]


def test_job_finds_all_exact_duplicates_and_removes_only_similar_passages(
    spark, typical_source
):
    words_by_id = {
        doc_id: split_words(lower(text))
        for doc_id, text in read_parquet_rows(typical_source)
    }
    seen_hashes = set()
    n_duplicate_words = 0
    n_detected_words = 0
    for row in sorted(jobs.repeated_passages(spark, typical_source).collect()):
        passage_hashes = [
            hash(tuple(words_by_id[row.doc_id][start : start + 50]))
            for start in range(len(words_by_id[row.doc_id]) - 49)
        ]
        expected = {
            start + offset
            for start, passage_hash in enumerate(passage_hashes)
            if passage_hash in seen_hashes
            for offset in range(50)
        }
        seen_hashes.update(passage_hashes)
        assert row.n_removed_words == len(get_removed_word_indices(row)) and (
            row.spans or not expected
        )
        n_duplicate_words = n_duplicate_words + len(expected)
        n_detected_words = n_detected_words + len(
            expected & get_removed_word_indices(row)
        )
        assert all(source_id < row.doc_id for source_id in row.source_ids)
        source_sets = [
            shingle_set
            for source_id in row.source_ids
            for shingle_set in build_shingle_sets(words_by_id[source_id])
        ]
        for start, _ in row.spans:
            nearby_sets = build_shingle_sets(
                words_by_id[row.doc_id][max(start - 9, 0) : start + 59]
            )
            assert any(
                len(a & b) >= 0.8 * len(a | b)
                for b in source_sets
                if nearby_sets[len(nearby_sets) // 2] & b
                for a in nearby_sets
            )
    assert n_detected_words == n_duplicate_words > 10_000


def test_removes_near_duplicates_and_keeps_first_occurrence(spark):
    passage = generate_text("passage", 120).split()
    rows = [(0, f"{generate_text(0, 30)} {' '.join(passage)}")]
    for n in range(1, 200):
        edited = [*passage[:60], f"changed{n}", *passage[60 + n % 2 :]]
        rows.append((n, f"  first{n}\n{' '.join(edited)}\tlast{n} "))
    too_short = passage[:49]
    too_different = [word if i % 12 else "other" for i, word in enumerate(passage)]
    rows += [
        (200, f"{generate_text(200, 60)} {' '.join(too_short)}"),
        (201, " ".join(too_different)),
    ]
    with settings(spark, LARGE_SCALE_CONF):
        actual = sorted(
            passages.remove_passages(create_documents_df(spark, rows)).collect()
        )
    assert all(
        (actual[n].text, actual[n].spans) == (rows[n][1], []) for n in (0, 200, 201)
    )
    for n, row in enumerate(actual[1:200], start=1):
        assert (
            row.text.replace(f"changed{n} ", "") == f"  first{n}\nlast{n} "
            and row.source_ids[0] == 0
        )


def test_earlier_partial_match_does_not_mask_exact_duplicates(spark):
    rows, expected = [], {}
    for case in range(60):
        passage, base_id = (
            generate_text(f"passage{case}", 50 + case % 6).split(),
            10 * case,
        )
        rows.append(
            (
                base_id,
                f"{' '.join(passage[: 45 + case % 5])} {generate_text(f'rest{case}', 20)}",
            )
        )
        rows += [
            (base_id + n, f"first{n} {' '.join(passage)} last{n}") for n in (1, 2, 3)
        ]
        expected |= {base_id + n: (f"first{n} last{n}", [base_id + 1]) for n in (2, 3)}
    actual = passages.remove_passages(create_documents_df(spark, rows)).collect()
    assert {
        row.doc_id: (row.text, row.source_ids) for row in actual if row.spans
    } == expected


@pytest.mark.parametrize("small_tiles", [False, True])
def test_finds_near_duplicates_when_many_earlier_documents_share_their_lines(
    spark, monkeypatch, small_tiles
):
    if small_tiles:
        monkeypatch.setattr(passages, "_TILE_SIDE", 16)
    rng = np.random.default_rng(0)
    lines = [generate_text(f"line{n}", 10) for n in range(30)]
    rows = [(n, " ".join(rng.choice(lines, 7, replace=False))) for n in range(300)]
    for n, text in rows[-30:]:
        words = text.split()
        rows.append((1000 + n, " ".join([*words[:35], f"changed{n}", *words[36:]])))
    with settings(spark, LARGE_SCALE_CONF):
        actual = sorted(
            passages.remove_passages(create_documents_df(spark, rows)).collect()
        )
    assert [row.text for row in actual[300:]] == [""] * 30
    assert all(row.doc_id - 1000 in row.source_ids for row in actual[300:])
    assert not any(row.spans for row in actual[:300])


def test_hot_passage_or_repeated_line_avoids_pairwise_comparison(spark, monkeypatch):
    passage, line, rows, expected = (
        generate_text("popular", 60),
        generate_text("refrain", 7),
        [],
        {},
    )
    for n in range(400):
        rows.append((n, f"own{n} before{n % 5} {passage} after{n % 7} end{n}"))
        rows.append(
            (1000 + n, f"head{n} {' '.join([line] * (30 if n else 6))} tail{n}")
        )
        expected |= (
            {n: f"own{n} end{n}", 1000 + n: f"head{n} tail{n}"} if n >= 7 else {}
        )
    materialized_dfs = []
    original_materialize = passages.materialize
    monkeypatch.setattr(passages, "_TILE_SIDE", 64)
    monkeypatch.setattr(
        passages,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    actual = passages.remove_passages(create_documents_df(spark, rows)).collect()
    assert {
        row.doc_id: row.text for row in actual if row.doc_id in expected
    } == expected
    assert sum(df.count() for df in materialized_dfs if "tile" in df.columns) < len(
        rows
    )


def test_handles_edge_cases(spark):
    rows_with_id, null_id_texts = deduplicate_by_id(make_edge_case_rows())
    actual = passages.remove_passages(
        create_documents_df(spark, make_edge_case_rows())
    ).collect()
    assert sorted(row.text for row in actual if row.doc_id is None) == sorted(
        null_id_texts
    )
    text_by_id = {row.doc_id: row.text for row in actual if row.doc_id is not None}
    shorter_duplicate_id, duplicate_id = 1036, 2**62
    assert text_by_id == dict(rows_with_id) | {
        shorter_duplicate_id: "",
        duplicate_id: "",
    } and len(actual) == len(rows_with_id) + len(null_id_texts)


def test_handles_empty_input(spark):
    assert passages.remove_passages(create_documents_df(spark, [])).collect() == []
