"""Shared helpers for operators that remove spans from documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftboard.llm.workers import select_id_and_text
from liftboard.operators.bounds import broadcast_if_few
from liftboard.sources.scratch import materialize


def prepare_documents(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return ``doc_id`` and non-null ``text``, deduplicated by id, and the approximate text size in bytes.

    For duplicate ids, the lexicographically greatest text is kept. All rows with a null id are kept.
    """
    docs = select_id_and_text(docs)
    n_ids, n_unique, size = docs.agg(
        F.count("doc_id"), F.count_distinct("doc_id"), F.sum(F.octet_length("text"))
    ).first()
    if n_ids > n_unique:
        deduplicated = docs.dropna().groupBy("doc_id").agg(F.max("text").alias("text"))
        docs = materialize(deduplicated.unionByName(docs.filter(F.isnull("doc_id"))))
    return docs, size or 0


def with_merged_spans(
    docs: DataFrame, intervals: DataFrame, *array_aggs: Column
) -> DataFrame:
    """Add ``spans``: each document's sorted intervals (doc_id, start, stop), merged where overlapping or adjacent.

    ``array_aggs`` are additional array-valued aggregations over each document's intervals.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prev_stop = intervals.withColumn(
        "reached", F.coalesce(prev_max_stop, F.lit(-1))
    )
    # An interval that starts after all earlier ones end begins a new span; `reached` is the previous span's end.
    is_new_span = F.col("start") > F.col("reached")
    starts = F.sort_array(F.collect_list(F.when(is_new_span, F.col("start"))))
    stops = F.sort_array(
        F.collect_list(F.when(is_new_span & (F.col("reached") >= 0), F.col("reached")))
    )
    spans = F.arrays_zip(
        starts.alias("start"), F.array_append(stops, F.max("stop")).alias("stop")
    )
    spans_type = "array<struct<start:int,stop:int>>"
    doc_spans = materialize(
        with_prev_stop.groupBy("doc_id").agg(
            spans.cast(spans_type).alias("spans"), *array_aggs
        )
    )
    n_elements = (
        doc_spans.agg(F.sum(sum(map(F.size, doc_spans.columns[1:])))).first()[0] or 0
    )
    joined = docs.join(broadcast_if_few(doc_spans, n_elements), "doc_id", "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array().cast(spans_type)))


def total_span_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def between(
    spans: Column, end: Column, extract: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``extract(position, length)`` to each gap before, between and after the spans. Positions are 1-based."""
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.array_append(spans["start"], end)
    return F.zip_with(
        starts, stops, lambda start, stop: extract(start + 1, stop - start)
    )
