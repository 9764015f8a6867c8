"""Tests for the Bloom filter's error bounds and for language model scores, compared against exact counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from liftboard.llm import bloom, jobs, language_model
from tests.llm.corpus import (
    make_edge_case_rows,
    create_documents_df,
    lower,
    generate_text,
    read_parquet_rows,
    split_words,
)
from tests.support import LARGE_SCALE_CONF, settings


def tokenize(text):
    return [*split_words(lower(text)), None]


def reference_baseline_scores(rows, training_rows):
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), smoothed_total - len(counts) - 1, score


def assert_scores_close(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: (repr(row[:4]), row[4]))
        for rows in (actual, expected)
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4:] for row in actual] == [
        pytest.approx(row[4:], rel=1e-10) for row in expected
    ]


def test_job_matches_reference_baseline_and_trains_only_on_training_split(
    spark, typical_source
):
    rows = read_parquet_rows(typical_source)
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    actual = jobs.language_model_scores(spark, typical_source).collect()
    assert {row.doc_id for row in actual if row.held_out} == held_out_ids
    training_rows = [
        (doc_id, text) for doc_id, text in rows if doc_id not in held_out_ids
    ]
    assert_scores_close(
        [(row[0], *row[2:6]) for row in actual],
        reference_baseline_scores(rows, training_rows),
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_broadcast_and_shuffle_scores_match_on_edge_cases(spark):
    rows = make_edge_case_rows()
    model = language_model.train(create_documents_df(spark, rows[::2]))
    broadcast_scores = language_model.score_documents(
        create_documents_df(spark, rows), model
    ).collect()
    with settings(spark, LARGE_SCALE_CONF):
        shuffle_scores = language_model.score_documents(
            create_documents_df(spark, rows), model, 0, max_common_words=3
        ).collect()
    assert_scores_close(
        [row[:5] for row in broadcast_scores],
        reference_baseline_scores(rows, rows[::2]),
    )
    assert_scores_close(shuffle_scores, broadcast_scores)


def test_broadcast_and_shuffle_scores_match_when_blocks_span_batches_and_files(
    spark, monkeypatch
):
    docs = create_documents_df(
        spark, [(n, generate_text(n % 40, 30, vocabulary=50)) for n in range(300)]
    ).coalesce(2)
    model = language_model.train(docs)
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_BLOCK", 2000)
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.files.maxRecordsPerFile": "37",
    }
    with settings(spark, small_batch_conf):
        shuffle_scores = language_model.score_documents(
            docs, model, max_broadcast_bytes=0
        ).collect()
    assert_scores_close(
        shuffle_scores, language_model.score_documents(docs, model).collect()
    )


def test_scores_match_quantised_counts_and_penalise_shuffled_words(spark):
    rng = random.Random(0)
    phrases = [generate_text(n, 4, vocabulary=300) for n in range(150)]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(220)]
    shuffled_texts = [" ".join(rng.sample(text.split(), 80)) for text in texts[200:]]
    model = language_model.train(
        create_documents_df(spark, list(enumerate(texts[:200])))
    )
    held_out_df = create_documents_df(
        spark, list(enumerate(texts[200:] + shuffled_texts))
    )
    actual = sorted(language_model.score_documents(held_out_df, model).collect())

    def extract_ngrams(text):
        tokens = (None, *tokenize(text))
        return [
            [tokens[end - n : end] for n in (1, 2, 3) if n <= end]
            for end in range(2, len(tokens) + 1)
        ]

    def get_quantised_count(ngram):
        return bloom.LEVEL_COUNTS[max(counts[ngram] - (len(ngram) > 1), 0).bit_length()]

    def compute_probability(unigram, *higher_order_ngrams):
        probability = (get_quantised_count(unigram) + 1) / model.smoothing.add_one_total
        for ngram, exponent in zip(higher_order_ngrams, model.smoothing.exponents):
            context_count = max(get_quantised_count(ngram[:-1]) + (len(ngram) > 2), 1)
            probability = min(
                (get_quantised_count(ngram) + context_count**exponent * probability)
                / context_count,
                1,
            )
        return probability

    counts = Counter(
        ngram
        for text in texts[:200]
        for token_ngrams in extract_ngrams(text)
        for ngram in token_ngrams
    )
    expected = [
        sum(
            math.log10(compute_probability(*token_ngrams))
            for token_ngrams in extract_ngrams(text)
        )
        for text in texts[200:] + shuffled_texts
    ]
    assert [row.score for row in actual] == pytest.approx(expected, rel=0.04)
    assert all(row.score > row.base_score / 2 for row in actual[:20])
    assert all(row.score < row.base_score for row in actual[20:])


def test_handles_empty_input(spark):
    model = language_model.train(create_documents_df(spark, []))
    assert (
        language_model.score_documents(create_documents_df(spark, []), model).collect()
        == []
    )
    assert language_model.score_documents(
        create_documents_df(spark, [(1, "a b")]), model
    ).collect() == [(1, 3, 0, 0, 0.0, 0.0)]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=100_000, dtype=np.uint64)
    counts = rng.zipf(1.5, 100_000) - 1
    levels = bloom.quantise(counts)
    shard = np.frombuffer(bloom.build_shard(keys, levels), np.uint8)
    estimated_levels = bloom.LogFrequencyFilter(
        shard, np.array([0, len(shard)])
    ).levels(keys)
    assert levels.tolist() == [count.bit_length() for count in counts.tolist()]
    assert (estimated_levels >= levels).all() and (
        estimated_levels > levels
    ).mean() < 0.01
