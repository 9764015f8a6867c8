"""Exact percentiles of integer values without sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 4096


def compute_exact_percentiles(
    histogram: DataFrame,
    by: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles per group, with one column per ``name: percent`` in ``percentiles``.

    ``histogram`` has one row per group and value, with its ``count``. Group keys must be non-null; null
    values are ignored. Cumulative counts over value buckets locate the bucket containing each percentile,
    and only that bucket's rows (at most ``BUCKET_WIDTH``) are sorted.
    """
    bucketed = histogram.dropna(subset=[value_column]).withColumn(
        "band", F.floor(F.col(value_column) / BUCKET_WIDTH)
    )
    group_window = Window.partitionBy(*by)
    buckets = (
        bucketed.groupBy(*by, "band")
        .agg(F.sum("count").alias("in_band"))
        .withColumns(
            {
                "below": F.sum("in_band").over(group_window.orderBy("band"))
                - F.col("in_band"),
                "total": F.sum("in_band").over(group_window),
            }
        )
    )
    target_buckets = (
        buckets.withColumn(
            "percent", F.explode(F.lit(sorted(set(percentiles.values()))))
        )
        .withColumn("rank_in_band", F.expr("(percent * total + 99) DIV 100 - below"))
        .filter("rank_in_band BETWEEN 1 AND in_band")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*by, "percent").orderBy(value_column)
    )
    ranked = (
        bucketed.join(target_buckets, [*by, "band"])
        .withColumn("reached", cumulative_count)
        .filter("reached >= rank_in_band")
    )
    return ranked.groupBy(*by).agg(
        *(
            F.expr(f"min({value_column}) FILTER (WHERE percent = {percent}) AS {name}")
            for name, percent in percentiles.items()
        )
    )
