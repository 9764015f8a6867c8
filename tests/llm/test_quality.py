"""Test the heuristic quality rules against a Python reference, and the classifier on held-out documents."""

from collections import Counter

import numpy as np
import pytest

from liftboard.llm import classifier, jobs, quality
from tests.llm.corpus import (
    make_edge_case_rows,
    create_documents_df,
    generate_text,
    read_parquet_rows,
    to_sorted_tuples,
    split_words,
)


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_job_matches_reference_metrics_and_keeps_high_quality_documents(
    spark, typical_source
):
    actual = jobs.quality_verdicts(spark, typical_source).collect()
    assert to_sorted_tuples(row[:7] for row in actual) == to_sorted_tuples(
        reference_quality_metrics(*row) for row in read_parquet_rows(typical_source)
    )
    labels = dict(read_parquet_rows(typical_source, "labels", ("doc_id", "quality")))
    assert all(
        row.kept == (labels[row.doc_id] and not row.base_failed)
        for row in actual
        if row.doc_id in labels
    )


def test_handles_edge_cases_and_labels_without_negative_examples(spark):
    half_repeated = (
        f"{generate_text(1, 20)} {generate_text(2, 40)} {generate_text(1, 20)}"
    )
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(1, 49)),
        (2, generate_text(2, 50)),
        (3, half_repeated),
    ]
    docs = create_documents_df(spark, rows)
    labels = [(2, 1), (2, 1), (3, None), (None, 0), (404, 0), (1000, 0)]
    model = quality.train(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    actual = quality.assess(docs, model).collect()
    assert to_sorted_tuples(row[:7] for row in actual) == to_sorted_tuples(
        reference_quality_metrics(*row) for row in rows
    )
    assert all(row.kept != row.base_failed and row.probability == 0.5 for row in actual)
    filtered_df = quality.filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert {row.doc_id for row in filtered_df.collect()} & {1, 2, 3} == {2, 3}


def test_handles_empty_input(spark):
    docs = create_documents_df(spark, [])
    model = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.assess(docs, model).collect() == []


def test_classifier_is_accurate_and_calibrated_on_held_out_documents(
    spark, large_source
):
    docs, labels = (
        jobs.read_table(spark, large_source, table_name)
        for table_name in ("documents", "labels")
    )
    model = quality.train(docs, labels.filter("doc_id % 2 = 0"), max_rows=1000)
    held_out_df = labels.filter("doc_id % 2 = 1")
    predictions_df = (
        quality.assess(docs.join(held_out_df, "doc_id"), model)
        .filter("NOT base_failed")
        .join(held_out_df, "doc_id")
    )
    y_pred, y_prob, y_true = np.array(
        predictions_df.select("kept", "probability", "quality").collect(), float
    ).T
    assert y_pred[y_true == 1].mean() > 0.995 and y_pred[y_true == 0].mean() < 0.02
    assert np.mean((y_prob - y_true) ** 2) < 0.005


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(-(0.4 * margins - 1)))
    assert classifier.platt_scaling(margins, labels) == pytest.approx(
        (0.4, -1), abs=0.05
    )
