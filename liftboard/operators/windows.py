"""Filter events to a test window or its pre-period.

Spark cannot push ``timestamp_ntz`` filters down to Parquet. If events are partitioned by ``event_date``, or by
``event_week`` as the stored event tables are, that column is also filtered to enable partition pruning.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftboard.functions.dates import (
    SECONDS_PER_DAY,
    add_seconds,
    event_date,
    utc_literal,
    week_number,
)
from liftboard.operators.bounds import broadcast_if_small
from liftboard.settings import DESIGN, Design, Experiment

_WINDOW_COLUMNS = ("experiment_id", "section", "starts_at", "ends_at")
# Week numbers wrap around after about ten years, which caps the number of weeks even for an open-ended test.
WEEKS_PER_CYCLE = 512


def event_date_column(events: DataFrame) -> Column:
    """Return the ``event_date`` partition column if present, otherwise derive the date from the timestamp."""
    return F.col("event_date") if "event_date" in events.columns else event_date()


def _filter_date_range(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    if "event_week" in events.columns:
        events = events.filter(
            F.col("event_week").between(
                start.date() - timedelta(start.weekday()), end.date()
            )
        )
    return events.filter(event_date_column(events).between(start.date(), end.date()))


def is_in_test_window(test: Experiment) -> Column:
    """Check the window by timestamp, not date: a test that ends at midnight excludes the rest of its end date."""
    return F.col("event_timestamp").between(
        utc_literal(test.starts_at), utc_literal(test.ends_at)
    )


def filter_test_window(events: DataFrame, test: Experiment) -> DataFrame:
    return _filter_date_range(events, test.starts_at, test.ends_at).filter(
        is_in_test_window(test)
    )


def filter_test_events(events: DataFrame, test: Experiment) -> DataFrame:
    return filter_test_window(events.filter(F.col("section") == test.section), test)


def filter_baseline_events(
    events: DataFrame, test: Experiment, design: Design = DESIGN
) -> DataFrame:
    """Return events from all sections in the baseline period before a test."""
    timestamp = F.col("event_timestamp")
    baseline_start = test.baseline_start(design)
    return _filter_date_range(events, baseline_start, test.starts_at).filter(
        (timestamp >= utc_literal(baseline_start))
        & (timestamp < utc_literal(test.starts_at))
    )


def join_experiments_by_section(events: DataFrame, experiments: DataFrame) -> DataFrame:
    """Join each event to every experiment in its section, adding the experiment's id and window."""
    return events.join(
        broadcast_if_small(experiments.select(*_WINDOW_COLUMNS)), "section"
    )


def _join_experiments_by_week(
    events: DataFrame, experiments: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Like :func:`join_experiments_by_section`, but limited to each experiment's weeks from ``start`` to ``end``.

    Adding the week to the join key limits fan-out to the experiments in an event's week, regardless of registry
    size, and enables dynamic partition pruning. The caller must still filter on the exact timestamps.
    """
    start_week, end_week = (
        week_number(timestamp.cast("date")) for timestamp in (start, end)
    )
    week_range = F.sequence(
        start_week, F.least(end_week, start_week + WEEKS_PER_CYCLE - 1)
    )
    week_in_cycle = F.pmod("week", F.lit(WEEKS_PER_CYCLE))
    # Besides dropping invalid windows, this filter is required for Spark to consider dynamic partition pruning.
    experiment_weeks = experiments.filter(start <= end).select(
        *_WINDOW_COLUMNS, F.explode(week_range).alias("week")
    )
    lookup_df = broadcast_if_small(
        experiment_weeks.withColumn("week", week_in_cycle), copies=WEEKS_PER_CYCLE
    )
    events_with_week = events.withColumn(
        "week", week_number(event_date_column(events))
    ).withColumn("week", week_in_cycle)
    return events_with_week.join(lookup_df, ["section", "week"]).drop("week")


def get_experiment_events(events: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return the events in each experiment's section and window, with both bounds inclusive."""
    start, end = F.col("starts_at"), F.col("ends_at")
    return _join_experiments_by_week(events, experiments, start, end).filter(
        F.col("event_timestamp").between(start, end)
    )


def get_pre_period_events(
    events: DataFrame, experiments: DataFrame, days: int
) -> DataFrame:
    """The events of the ``days`` that lead up to each experiment, its first instant excluded."""
    timestamp = F.col("event_timestamp")
    start = F.col("starts_at")
    pre_period_start = add_seconds(start, -days * SECONDS_PER_DAY)
    return _join_experiments_by_week(
        events, experiments, pre_period_start, start
    ).filter((timestamp >= pre_period_start) & (timestamp < start))
