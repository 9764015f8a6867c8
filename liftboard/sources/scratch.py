"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession


@cache
def _get_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="liftboard-")


def _get_shared_scratch_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.conf.get("spark.master").startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_scratch_dir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{_get_shared_scratch_dir(spark)}/liftboard/{uuid.uuid4().hex}"


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given Spark settings, skipping any that the session has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write the DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, Parquet also gives the
    optimiser accurate size statistics and enables column pruning. Eager shuffle file cleanup is requested for
    the write, so a multi-step job needs only as much disk as its largest step rather than all steps combined.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark)
    with session_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(scratch_path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(scratch_path)
