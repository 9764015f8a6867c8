"""Reshaping helpers shared by several reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftboard.vocabulary import ARMS


def dimension_level_array(dimensions: Sequence[str]) -> Column:
    """Build an array with one ``(dimension, level)`` struct per column, where ``level`` is the value as a string."""
    pairs = (
        f"struct('{name}' AS dimension, CAST(`{name}` AS STRING) AS level)"
        for name in dimensions
    )
    return F.expr(f"array({', '.join(pairs)})")


def pivot_arms(per_arm: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pivot per-arm rows into one row per group with ``<column>_control`` and ``<column>_treatment`` columns."""
    value_columns = [
        name for name in per_arm.columns if name not in (*by, "experiment_group")
    ]
    return per_arm.groupBy(*by).agg(
        *(
            F.expr(
                f"max({name}) FILTER (WHERE experiment_group = '{arm}') AS {name}_{arm}"
            )
            for name in value_columns
            for arm in ARMS
        )
    )


def fill_missing_dates(
    totals: DataFrame, date_column: str, step_days: int = 1
) -> DataFrame:
    """Add zero-filled rows for missing dates between the first and last date in a table of counts.

    ``totals`` has one row per date, so the unpartitioned window is bounded by the date range.
    """
    next_date = F.lead(date_column).over(Window.orderBy(date_column))
    spans = totals.withColumn(
        "_until", F.coalesce(F.date_sub(next_date, step_days), F.col(date_column))
    )
    offsets = F.sequence(F.lit(0), F.datediff("_until", date_column), F.lit(step_days))
    return spans.withColumn("_offset", F.explode(offsets)).selectExpr(
        f"date_add({date_column}, _offset) AS {date_column}",
        *(
            f"IF(_offset = 0, {name}, 0) AS {name}"
            for name in totals.columns
            if name != date_column
        ),
    )
