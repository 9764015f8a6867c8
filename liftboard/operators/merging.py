"""Incremental merge operators that apply a new batch to a stored table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftboard.functions.ids import nullable_analysis_id
from liftboard.functions.measures import DASHBOARD_COUNTS, max_measure, merge
from liftboard.operators import marts
from liftboard.operators.bounds import collect_distinct_values
from liftboard.operators.skew import get_shuffle_partitions
from liftboard.sources.schemas import DIMENSIONS, EVENT_COLUMNS
from liftboard.vocabulary import ARMS


def filter_by_changed_values(
    stored: DataFrame, changes: DataFrame, column: str
) -> DataFrame:
    """Return the stored rows whose ``column`` value appears in ``changes``, using a filter that prunes the scan."""
    return stored.filter(F.col(column).isin(collect_distinct_values(changes, column)))


def repartition_for_write(df: DataFrame, column: str) -> DataFrame:
    """Repartition aggregated rows so that table partitions are written in parallel, one file each."""
    return df.repartition(get_shuffle_partitions(df), column)


def upsert(
    stored: DataFrame, changes: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` into ``stored``, matching ``key_columns`` with null-safe equality."""
    join_condition = [
        F.expr(f"stored.{name} <=> changes.{name}") for name in key_columns
    ]
    unchanged = stored.alias("stored").join(
        changes.alias("changes"), join_condition, "left_anti"
    )
    return unchanged.unionByName(changes)


def exclude_existing_keys(
    df: DataFrame, stored: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    return df.join(stored.select(*key_columns), list(key_columns), "left_anti")


def with_delivery_metadata(batch: DataFrame) -> DataFrame:
    """Add delivery metadata, counting each row as a single delivery of its event."""
    metadata_exprs = (
        "load_batch AS first_batch",
        "load_batch AS last_batch",
        "1L AS n_deliveries",
    )
    return batch.selectExpr(*EVENT_COLUMNS, *metadata_exprs)


def merge_first_assignments(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Keep the earliest assignment per experiment and user. Idempotent and independent of batch order."""
    incoming = batch.withColumns(
        {"analysis_id": nullable_analysis_id(), "conflicting": F.lit(False)}
    )
    valid = incoming.filter(
        F.col("experiment_group").isin(*ARMS) & F.col("analysis_id").isNotNull()
    )
    in_both_arms = F.min("experiment_group") != F.max("experiment_group")
    candidates = stored.unionByName(valid.select(*stored.columns))
    merged = candidates.groupBy("analysis_id", "experiment_id").agg(
        F.min(F.struct("assigned_at", "assignment_id", "experiment_group")).alias(
            "earliest"
        ),
        (F.bool_or("conflicting") | in_both_arms).alias("conflicting"),
    )
    return merged.select("experiment_id", "analysis_id", "earliest.*", "conflicting")


def reaggregate_slices(user_slices: DataFrame) -> DataFrame:
    """Rebuild full days of the dashboard mart from per-user counts, where a user may appear in several batches."""
    slices = user_slices.groupBy("event_date", *DIMENSIONS).agg(
        F.count_distinct("analysis_id").alias("n_unique_users"),
        *merge([*DASHBOARD_COUNTS, max_measure("load_batch")]),
    )
    latest_batch = F.max("load_batch").over(Window.partitionBy("event_date"))
    daily_slices = repartition_for_write(slices, "event_date").withColumn(
        "refreshed_batch", latest_batch
    )
    return marts.with_weekday(daily_slices.drop("load_batch"))


def _cohort_cells(dates_column: str, weight: int) -> Column:
    cohort_date = F.get(dates_column, 0)
    return F.transform(
        dates_column,
        lambda day: F.struct(
            cohort_date.alias("cohort_date"),
            F.datediff(day, cohort_date).alias("days_since_cohort"),
            F.lit(weight).alias("n_active_users"),
        ),
    )


def collect_active_dates(events: DataFrame) -> DataFrame:
    """Return one row per trackable user with a sorted array of their distinct event dates."""
    dates = F.sort_array(F.collect_set("event_date")).alias("active_dates")
    return marts.get_user_activity_days(events).groupBy("analysis_id").agg(dates)


def merge_retention(
    stored: DataFrame, existing_dates: DataFrame, new_dates: DataFrame
) -> DataFrame:
    """Incrementally update the cohort mart for the users in one batch.

    ``existing_dates`` and ``new_dates`` are :func:`collect_active_dates` results for earlier batches and this one.
    Each user is subtracted from the cohort cells for their existing dates and added to the cells for all their
    dates. This also reassigns the cohort of a user whose first visit arrives late. Empty cells are dropped.
    """
    existing = existing_dates.withColumnRenamed("active_dates", "known")
    users = new_dates.join(existing, "analysis_id", "left").selectExpr(
        "coalesce(known, array()) AS days_before",
        "sort_array(array_union(days_before, active_dates)) AS days_now",
    )
    deltas = users.select(
        F.inline(
            F.concat(_cohort_cells("days_before", -1), _cohort_cells("days_now", 1))
        )
    )
    cells = (
        stored.select(*deltas.columns)
        .unionByName(deltas)
        .groupBy("cohort_date", "days_since_cohort")
        .agg(F.sum("n_active_users").alias("n_active_users"))
    )
    return marts.with_retention_rate(cells.filter(F.col("n_active_users") > 0))
