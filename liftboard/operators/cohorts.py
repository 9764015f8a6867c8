"""Cohort retention metrics. Retention is exact-day (day N) and only includes cohorts at least N days old.

Unpartitioned windows in this module run over one row per cohort date and segment, not over user-level data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftboard.functions.dates import period_start, seconds_between
from liftboard.functions.measures import (
    FIRST_EVENT,
    event_flag_measure,
    first_timestamp_measure,
    names,
    smallest,
    take,
)
from liftboard.operators.audience import get_identified_events
from liftboard.operators.quantiles import compute_exact_percentiles
from liftboard.sources.scratch import materialize
from liftboard.vocabulary import CLICK, CONTACT

HEADLINE_DAYS = (7, 30)


def _with_cohort_age(cohorts: DataFrame) -> DataFrame:
    """Add ``age``: the number of days from ``cohort_date`` to the latest ``last_date`` across all cohorts."""
    return cohorts.withColumn(
        "age", F.datediff(F.max("last_date").over(Window.partitionBy()), "cohort_date")
    )


def _build_cohort_curves(retention: DataFrame) -> DataFrame:
    """Aggregate the retention mart to one row per cohort, with its ``age`` and a map of day to active users."""
    return _with_cohort_age(
        retention.groupBy("cohort_date", "cohort_size").agg(
            F.map_from_entries(
                F.collect_list(F.struct("days_since_cohort", "n_active_users"))
            ).alias("active"),
            F.max(F.date_add("cohort_date", "days_since_cohort")).alias("last_date"),
        )
    )


def _active_users() -> Column:
    return F.expr("coalesce(try_element_at(active, days_since_cohort), 0)")


def compute_retention_at(
    retention: DataFrame, days: Sequence[int] = HEADLINE_DAYS, by: Sequence[Column] = ()
) -> DataFrame:
    """Compute retention on the given days across cohorts that have reached them, weighted by cohort size.

    ``by`` groups cohorts by expressions of ``cohort_date``. Days that no cohort has reached are omitted.
    """
    return (
        _build_cohort_curves(retention)
        .withColumn("days_since_cohort", F.explode(F.lit(list(days))))
        .filter("days_since_cohort <= age")
        .groupBy(*by, "days_since_cohort")
        .agg(
            F.count("*").alias("n_cohorts"),
            F.sum("cohort_size").alias("n_users"),
            F.sum(_active_users()).alias("n_retained"),
        )
        .withColumn("retention_rate", F.try_divide("n_retained", "n_users"))
    )


def compute_headline_retention(
    retention: DataFrame, days: Sequence[int] = HEADLINE_DAYS
) -> DataFrame:
    """Run :func:`compute_retention_at` over all cohorts, with zero counts for days that no cohort has reached."""
    requested_days = retention.sparkSession.range(1).select(
        F.explode(F.lit(list(days))).alias("days_since_cohort")
    )
    retention_by_day = requested_days.join(
        compute_retention_at(retention, days), "days_since_cohort", "left"
    )
    return retention_by_day.fillna(0, ["n_cohorts", "n_users", "n_retained"])


def churn_curve(retention: DataFrame) -> DataFrame:
    """Compute each cohort's inactive share for every day up to its age, including days with no active users."""
    return (
        _build_cohort_curves(retention)
        .withColumn("days_since_cohort", F.explode(F.sequence(F.lit(0), "age")))
        .select(
            "cohort_date",
            "days_since_cohort",
            "cohort_size",
            _active_users().alias("n_active_users"),
        )
        .withColumn("churn_rate", F.expr("1 - n_active_users / cohort_size"))
    )


def build_user_cohorts(
    events: DataFrame, days: Sequence[int] = HEADLINE_DAYS
) -> DataFrame:
    """Build each user's cohort date and retention flags. Supports streaming: state is a set of dates per user."""
    users = get_identified_events(events).groupBy(F.col("user").alias("analysis_id"))
    return users.agg(F.collect_set("event_date").alias("dates")).selectExpr(
        "analysis_id",
        "array_min(dates) AS cohort_date",
        "array_max(dates) AS last_active_date",
        "size(dates) AS n_active_days",
        *(
            f"array_contains(dates, date_add(array_min(dates), {day})) AS returned_d{day}"
            for day in days
        ),
    )


def compute_segment_retention(
    events: DataFrame, days: Sequence[int] = HEADLINE_DAYS
) -> DataFrame:
    """Compute retention by first-day user type and device type, and by whether the user clicked that day."""
    segment_measures = [
        smallest("user_type"),
        smallest("device_type"),
        event_flag_measure("clicked_first_day", CLICK),
    ]
    segment_cols = names(segment_measures)
    visits = (
        get_identified_events(events)
        .groupBy("user", "event_date")
        .agg(*take(segment_measures))
    )
    first_visit = F.first(
        F.struct(F.col("event_date").alias("cohort_date"), *segment_cols)
    )
    cohort_visits = visits.select(
        "event_date",
        first_visit.over(Window.partitionBy("user").orderBy("event_date")).alias(
            "first_visit"
        ),
    ).select("event_date", "first_visit.*")
    cohorts = cohort_visits.groupBy(*segment_cols, "cohort_date").agg(
        F.max("event_date").alias("last_date"),
        *(
            F.expr(
                f"count_if(datediff(event_date, cohort_date) = {day}) AS on_day_{day}"
            )
            for day in {0, *days}
        ),
    )
    aggregates = [F.expr("sum(on_day_0) AS n_users")]
    for day in days:
        eligible = F.expr(f"sum(IF(age >= {day}, on_day_0, 0))")
        rate = F.try_divide(F.sum(f"on_day_{day}"), eligible)
        aggregates += [
            eligible.alias(f"eligible_d{day}"),
            rate.alias(f"retention_d{day}"),
        ]
    return _with_cohort_age(cohorts).groupBy(*segment_cols).agg(*aggregates)


def compute_time_to_first_contact(events: DataFrame) -> DataFrame:
    """Compute the seller contact rate and exact median and p90 time to contact per section and weekly cohort."""
    timestamp_measures = [
        FIRST_EVENT,
        first_timestamp_measure("first_contact_at", CONTACT),
    ]
    users = (
        get_identified_events(events)
        .groupBy("section", "user")
        .agg(*take(timestamp_measures))
    )
    first_event_at = F.col("first_event_at")
    week = period_start(first_event_at.cast("date"), "week").alias("cohort_week")
    wait_seconds = seconds_between(first_event_at, F.col("first_contact_at")).alias(
        "wait"
    )
    wait_histogram = materialize(users.groupBy("section", week, wait_seconds).count())
    cohort_keys = ["section", "cohort_week"]
    cohort_sizes = wait_histogram.groupBy(*cohort_keys).agg(
        F.expr("sum(count) AS n_users"),
        F.expr("sum(IF(wait IS NULL, 0, count)) AS n_contacted"),
    )
    percentiles = compute_exact_percentiles(
        wait_histogram, cohort_keys, "wait", {"median_seconds": 50, "p90_seconds": 90}
    )
    return cohort_sizes.withColumn(
        "contacted_share", F.expr("n_contacted / n_users")
    ).join(percentiles, cohort_keys, "left")
