"""Build the three data marts: A/B test users, daily dashboard traffic and cohort retention.

Each is split into steps that the incremental and streaming jobs reuse.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftboard.functions.dates import event_date, is_weekend, iso_weekday
from liftboard.functions.ids import analysis_id, is_trackable, nullable_analysis_id
from liftboard.functions.measures import (
    DASHBOARD_COUNTS,
    FUNNEL_COUNTS,
    merge,
    names,
    smallest,
    take,
)
from liftboard.operators.staging import BROWSER_ID_COLUMNS, build_arm_lookups, join_arms
from liftboard.operators.windows import filter_test_events, filter_test_window
from liftboard.settings import Experiment
from liftboard.sources.schemas import ATTRIBUTES, DIMENSIONS
from liftboard.vocabulary import ARMS

# User attributes rarely change; when they do, taking the minimum keeps reruns deterministic.
AB_MART_MEASURES = (
    smallest("experiment_group"),
    *map(smallest, ATTRIBUTES),
    *FUNNEL_COUNTS,
)


def with_outcome_flags(units: DataFrame) -> DataFrame:
    """Insert the 0/1 flags ``had_click`` and ``had_contact`` before the count columns they are derived from."""
    insert_index = units.columns.index("n_page_views")
    return units.select(
        *units.columns[:insert_index],
        F.expr("CAST(n_clicks > 0 AS INT) AS had_click"),
        F.expr("CAST(n_contacts > 0 AS INT) AS had_contact"),
        *units.columns[insert_index:],
    )


def ab_mart(staged: DataFrame, test: Experiment) -> DataFrame:
    """Build one row per control or treatment user with a staged event in the test window.

    Events are pre-aggregated by attribute, because ``min`` on a string column would force a sort-based aggregation
    over all events.
    """
    enrolled = filter_test_window(staged, test).filter(
        F.col("experiment_group").isin(*ARMS)
    )
    grouped_events = enrolled.groupBy(
        analysis_id().alias("analysis_id"), "experiment_group", *ATTRIBUTES
    )
    return with_outcome_flags(
        grouped_events.agg(*take(FUNNEL_COUNTS))
        .groupBy("analysis_id")
        .agg(*merge(AB_MART_MEASURES))
    )


def build_ab_mart_from_raw(
    events: DataFrame, assignments: DataFrame, test: Experiment
) -> DataFrame:
    """Build the same rows as :func:`ab_mart` without staging every event.

    Events are pre-aggregated per browser before the join to assignments, so a crawler is a single row in the join.
    Counts are multiplied by the number of matches to reproduce the fan-out of an event-level join.
    """
    return build_ab_mart_from_lookups(
        filter_test_events(events, test), build_arm_lookups(assignments)
    )


def build_ab_mart_from_lookups(
    events: DataFrame, lookups: Sequence[DataFrame]
) -> DataFrame:
    """Like :func:`build_ab_mart_from_raw`, for events already filtered to the test and pre-aggregated assignments."""
    browsers = events.groupBy(*BROWSER_ID_COLUMNS, *ATTRIBUTES).agg(
        *take(FUNNEL_COUNTS)
    )
    enrolled = join_arms(browsers, lookups).filter(
        F.col("experiment_group").isin(*ARMS)
    )
    weighted = enrolled.withColumns(
        {name: F.col(name) * F.col("n_matches") for name in names(FUNNEL_COUNTS)}
    )
    return with_outcome_flags(
        weighted.groupBy(analysis_id().alias("analysis_id")).agg(
            *merge(AB_MART_MEASURES)
        )
    )


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows ordered by a unique key, each with its row number and the total row count."""
    first_rows = df.orderBy(key).limit(n)
    return first_rows.select(
        F.row_number().over(Window.orderBy(key)).alias("row_no"),
        *df.columns,
        df.groupBy().count().scalar().alias("n_rows_total"),
    )


def aggregate_user_slices(
    events: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    count_anonymous: bool = True,
) -> DataFrame:
    """Aggregate event counts per day, slice and user."""
    user_key = analysis_id() if count_anonymous else nullable_analysis_id()
    keys = [
        event_date().alias("event_date"),
        *dimensions,
        user_key.alias("analysis_id"),
    ]
    return events.groupBy(*keys).agg(*take(DASHBOARD_COUNTS))


def with_weekday(slices: DataFrame) -> DataFrame:
    return slices.select(
        "event_date",
        iso_weekday("event_date").alias("day_of_week"),
        is_weekend("event_date").cast("int").alias("is_weekend"),
        *(name for name in slices.columns if name != "event_date"),
    )


def aggregate_slice_totals(
    user_slices: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Roll up the output of :func:`aggregate_user_slices` to one row per day and slice."""
    unique_users = F.count("analysis_id").alias("n_unique_users")
    return with_weekday(
        user_slices.groupBy("event_date", *dimensions).agg(
            unique_users, *merge(DASHBOARD_COUNTS)
        )
    )


def dashboard_mart(
    events: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    count_anonymous: bool = True,
) -> DataFrame:
    """Compute exact distinct users and event counts per day and slice.

    Anonymous visitors share one id, so they count as one user per slice. They are excluded from the user count if
    ``count_anonymous`` is false.
    """
    return aggregate_slice_totals(
        aggregate_user_slices(events, dimensions, count_anonymous), dimensions
    )


def get_user_activity_days(events: DataFrame) -> DataFrame:
    """Return one row per trackable user and active day."""
    trackable_events = events.filter(is_trackable())
    return trackable_events.select(
        analysis_id().alias("analysis_id"), event_date().alias("event_date")
    ).distinct()


def with_retention_rate(cohort_counts: DataFrame) -> DataFrame:
    """Add ``cohort_size`` and ``retention_rate``. Every user is active on day 0, so that count is the cohort size."""
    day_zero_users = F.when(F.col("days_since_cohort") == 0, F.col("n_active_users"))
    with_cohort_size = cohort_counts.withColumn(
        "cohort_size", F.max(day_zero_users).over(Window.partitionBy("cohort_date"))
    )
    return with_cohort_size.withColumn(
        "retention_rate", F.try_divide("n_active_users", "cohort_size")
    )


def retention_mart(events: DataFrame) -> DataFrame:
    """Count active users by first-visit date and days since that date. Days with no active users are omitted."""
    # Each user's window partition has at most one row per calendar day, regardless of their event count.
    cohort_date = F.min("event_date").over(Window.partitionBy("analysis_id"))
    cohort_counts = (
        get_user_activity_days(events)
        .withColumn("cohort_date", cohort_date)
        .groupBy(
            "cohort_date",
            F.datediff("event_date", "cohort_date").alias("days_since_cohort"),
        )
        .agg(F.count("*").alias("n_active_users"))
    )
    return with_retention_rate(cohort_counts)
