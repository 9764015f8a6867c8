"""Helpers for running NumPy code on executors in size-bounded batches."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard.llm.arrays import run_starts
from liftboard.operators.skew import get_shuffle_partitions
from liftboard.sources import files
from liftboard.sources.scratch import new_scratch_path

# Intermediate arrays are many times larger than the input text, so Spark's batches are sliced to about this size.
SLICE_BYTES = 2**20

_applications_with_package: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors through the shared scratch folder, once per application."""
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    is_zip_import = not package_dir.is_dir()
    if is_zip_import or context.applicationId in _applications_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = files.qualify_path(spark, f"{new_scratch_path(spark)}.zip")
    files.create(spark, path, buffer.getvalue())
    context.addPyFile(path)
    _applications_with_package.add(context.applicationId)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def task_count(rows: DataFrame, total_size: float, max_task_size: float) -> int:
    """Return the session's shuffle partition count, increased if tasks would exceed ``max_task_size`` on average."""
    return max(get_shuffle_partitions(rows), math.ceil(total_size / max_task_size))


def byte_sizes(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def slice_by_size(
    rows: pa.RecordBatch | pa.Array, sizes: np.ndarray, limit: int = SLICE_BYTES
) -> Iterator:
    """Yield consecutive slices with a total size of at most ``limit`` plus one row. Rows are never split."""
    for start, stop in pairwise([*run_starts(np.cumsum(sizes) // limit), len(sizes)]):
        yield rows.slice(start, stop - start)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from slice_by_size(batch, byte_sizes(batch[column]), limit)


def coalesce_batches(
    batches: Iterable, min_rows: int, concat: Callable = np.concatenate
) -> Iterator:
    """Concatenate consecutive batches until they reach ``min_rows``. The last may be smaller, but is never empty."""

    def flush():
        combined = concat(buffer)
        buffer.clear()
        return combined

    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            n_rows = 0
            yield flush()
    if n_rows:
        yield flush()


def map_batches(rows: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, making this package importable on the executors first."""
    ship_package(rows.sparkSession)

    def run_with_cleanup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Arrow's memory pool retains freed memory that NumPy cannot reuse, and Python workers are reused across tasks.
        pa.default_memory_pool().release_unused()
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run_with_cleanup, schema)


def map_text(
    text: Column | str,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` to slices of a text column as an Arrow UDF, treating nulls as empty strings."""
    ship_package(SparkSession.active())

    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(batch)
                for batch in slice_by_size(texts, byte_sizes(texts), limit)
            ]
        )

    return F.arrow_udf(map_slices, return_type)(F.coalesce(text, F.lit("")))
