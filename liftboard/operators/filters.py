"""Filtered dashboard metrics, with distinct users recomputed for each filter combination."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftboard.functions.dates import GRAINS, event_date, period_start, period_starts
from liftboard.functions.ids import tracked_user_id
from liftboard.functions.measures import DASHBOARD_COUNTS, merge, take
from liftboard.operators.bounds import broadcast_if_small
from liftboard.sources.schemas import DIMENSIONS
from liftboard.sources.scratch import materialize

MAX_COMPARED_SLICES = 16

_FILTER_JOIN_CONDITION = """
    visit.grain = saved.grain
    AND (saved.date_from IS NULL OR visit.event_date >= saved.date_from)
    AND (saved.date_to IS NULL OR visit.event_date <= saved.date_to)
    AND (coalesce(array_size(saved.categories), 0) = 0 OR array_contains(saved.categories, visit.category))
    AND (coalesce(array_size(saved.regions), 0) = 0 OR array_contains(saved.regions, visit.region))
    AND (saved.device_type IS NULL OR visit.device_type = saved.device_type)
    AND (saved.user_type IS NULL OR visit.user_type = saved.user_type)
"""


def compute_saved_filter_metrics(events: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute distinct users and event counts per saved filter and period, at the filter's time grain.

    A null condition or an empty list matches all rows. A filter with an unknown grain produces no rows.
    """
    keys = [
        event_date().alias("event_date"),
        *DIMENSIONS,
        tracked_user_id().alias("user"),
    ]
    visits = (
        events.groupBy(*keys)
        .agg(*take(DASHBOARD_COUNTS))
        .select("*", F.inline(period_starts("event_date", GRAINS)))
    )
    matched_visits = visits.alias("visit").join(
        broadcast_if_small(filters).alias("saved"), F.expr(_FILTER_JOIN_CONDITION)
    )
    unique_users = F.count_distinct("user").alias("n_unique_users")
    return matched_visits.groupBy("filter_id", "period_start").agg(
        unique_users, *merge(DASHBOARD_COUNTS)
    )


def _collapse_equivalent_users(
    visits: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Collapse users who visited the same slices in a month into one representative, weighted by ``n_alike``.

    These users fall into the same cube cells in every grouping set. Users with more than ``MAX_COMPARED_SLICES``
    slices are not collapsed, which bounds the size of the collected arrays without affecting the counts.
    """
    slice_struct = F.struct(*dimensions)
    exceeds_slice_limit = (
        F.count("*").over(Window.partitionBy("user", "month")) > MAX_COMPARED_SLICES
    )
    return (
        visits.withColumn("busy_user", F.when(exceeds_slice_limit, F.col("user")))
        .groupBy(
            "user", "month", "busy_user", F.when(F.isnotnull("busy_user"), slice_struct)
        )
        .agg(F.sort_array(F.collect_list(slice_struct)).alias("slices"))
        .groupBy("month", "slices", "busy_user")
        .agg(F.count("*").alias("n_alike"), F.min("user").alias("user"))
        .select("month", "user", "n_alike", F.inline("slices"))
    )


def build_monthly_cube(
    events: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute monthly distinct users and event counts for every subset of the dimensions.

    ``total_mask`` is the grouping id: a bit is set for each rolled-up dimension, with the first dimension as the
    most significant bit. It distinguishes subtotal rows from actual null values.
    """
    keys = [
        tracked_user_id().alias("user"),
        period_start(event_date(), "month").alias("month"),
        *dimensions,
    ]
    visits = materialize(events.groupBy(*keys).agg(*take(DASHBOARD_COUNTS)))
    event_counts = visits.groupBy("month", *dimensions).agg(*merge(DASHBOARD_COUNTS))
    users = _collapse_equivalent_users(visits.filter("user IS NOT NULL"), dimensions)
    base_keys = ["month", "user", "n_alike"]
    grouping_sets = [
        [*base_keys, *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    return (
        users.unionByName(event_counts, allowMissingColumns=True)
        .groupingSets(grouping_sets, *base_keys, *dimensions)
        .agg(F.grouping_id().cast("int").alias("total_mask"), *merge(DASHBOARD_COUNTS))
        .groupBy("month", "total_mask", *dimensions)
        .agg(
            F.expr("coalesce(sum(n_alike), 0) AS n_unique_users"),
            *merge(DASHBOARD_COUNTS)
        )
    )
