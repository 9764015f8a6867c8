"""End-to-end tests for the corpus pipeline stages. All personal data is synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from liftboard.llm import jobs
from liftboard.sources.scratch import materialize
from tests.llm.corpus import (
    make_edge_case_rows,
    create_documents_df,
    lower,
    read_parquet_rows,
)
from tests.llm.test_packing import count_contiguous_sequences, reference_document_chunks
from tests.llm.test_quality import reference_quality_metrics
from tests.llm.test_simhash import reference_duplicate_groups


@pytest.fixture(scope="module")
def results(spark, typical_source):
    """Return the input rows followed by the output rows of each stage."""
    rows = read_parquet_rows(typical_source)
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_parquet_rows(
            typical_source, "labels", ("doc_id", "quality")
        )
        if quality
    }
    text = max(
        (
            text
            for doc_id, text in rows
            if doc_id in high_quality_ids
            and not reference_quality_metrics(doc_id, text)[-1]
        ),
        key=len,
    )
    injected_rows = [(-2, f"{text} jo@example.org")] * 2 + [
        (-1, f"{text} end"),
        (None, f"{text} nameless"),
    ]
    docs = create_documents_df(spark, rows + injected_rows + make_edge_case_rows()[:14])
    snapshots = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, typical_source))
        snapshots.append(docs.collect())
    return snapshots


def test_all_stages_except_last_preserve_columns(results):
    assert len({tuple(rows[0].asDict()) for rows in results[:-1]}) == 1
    assert set(results[0]) > set(results[1]) > set(results[2]) > set(results[3])


def test_quality_stage_keeps_only_high_quality_documents(results, typical_source):
    labels = dict(read_parquet_rows(typical_source, "labels", ("doc_id", "quality")))
    retained_rows = set(results[1])
    for row in results[0]:
        if reference_quality_metrics(*row[:2])[-1] or row.doc_id in labels:
            assert (row in retained_rows) == bool(
                not reference_quality_metrics(*row[:2])[-1] and labels[row.doc_id]
            )


def test_removes_exact_duplicates_then_near_duplicates(results):
    max_id_by_text = {
        lower(row.text): row.doc_id
        for row in sorted(results[1], key=lambda row: row.doc_id or 0)
    }
    assert {
        lower(row.text): row.doc_id for row in results[2]
    } == max_id_by_text and len(results[2]) == len(max_id_by_text)
    canonical_ids = {
        canonical_id
        for _, _, canonical_id in reference_duplicate_groups(
            [row[:2] for row in results[2]]
        )
    }
    assert (
        sorted(row.doc_id for row in results[3]) == sorted(canonical_ids)
        and -1 not in canonical_ids
    )


def test_packing_stage_uses_pseudonymised_text(results, tokenizer_dir):
    original_texts, pseudonymised_texts = (
        dict(row[:2] for row in rows) for rows in results[3:5]
    )
    assert (
        original_texts.keys() == pseudonymised_texts.keys()
        and "jo@example" in original_texts[-2]
        and "jo@example" not in pseudonymised_texts[-2]
    )
    expected_chunks = reference_document_chunks(
        pseudonymised_texts.items(), tokenizer_dir / "byte_bpe_50k.json", 1024
    )
    assert sorted((*row[:4], row.ids) for row in results[5]) == sorted(expected_chunks)
    assert count_contiguous_sequences(results[5], 1024)


def test_handles_empty_source(spark, typical_source, tmp_path):
    for table_name in ("documents", "labels"):
        pq.write_table(
            jobs.read_table(spark, typical_source, table_name).limit(0).toArrow(),
            tmp_path / f"{table_name}.parquet",
        )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
