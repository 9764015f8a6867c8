"""Size guards for broadcasting data or collecting it to the driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 16 * 2**20
MAX_REGISTRY_ROWS = 500_000
MAX_BROADCAST_ROWS = 1_000_000
MAX_COLLECTED_VALUES = 100_000


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a query's input tables. Spark treats inputs of unknown size as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def is_below_broadcast_threshold(df: DataFrame) -> bool:
    """Whether all that a query reads is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        _estimate_input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_if_small(registry: DataFrame, copies: int = 1) -> DataFrame:
    """Add a broadcast hint to a small registry. If its input is large or of unknown size, Spark picks the strategy.

    ``copies`` is the query's maximum fan-out per stored row. Spark's estimates ignore fan-out, so if the result
    could be too large, the rows are counted and a sort-merge join hint is added above ``MAX_REGISTRY_ROWS``.
    """
    input_bytes = _estimate_input_bytes(registry)
    if input_bytes > MAX_BROADCAST_BYTES:
        return registry
    if (
        input_bytes * copies <= MAX_BROADCAST_BYTES
        or registry.count() <= MAX_REGISTRY_ROWS
    ):
        return F.broadcast(registry)
    return registry.hint("merge")


def broadcast_if_few(df: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised DataFrame if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    return (
        F.broadcast(df)
        if (df.count() if count is None else count) <= MAX_BROADCAST_ROWS
        else df
    )


def collect_distinct_values(
    df: DataFrame, column: Column | str, limit: int = MAX_COLLECTED_VALUES
) -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as load numbers or dates.

    Raises ``ValueError`` if there are more than ``limit`` values.
    """
    rows = (
        df.select(column)
        .toDF("value")
        .distinct()
        .orderBy("value")
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} distinct values of {column}")
    return [row.value for row in rows]
