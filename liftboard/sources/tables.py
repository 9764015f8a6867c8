"""Output table definitions."""

from pyspark.sql.types import IntegerType

from liftboard.functions.measures import (
    DASHBOARD_COUNTS,
    FUNNEL_COUNTS,
    SESSION_FLAGS,
    names,
)
from liftboard.sources.schemas import (
    ASSIGNMENT_COLUMNS,
    ATTRIBUTES,
    DIMENSIONS,
    EVENT_COLUMNS,
    STAGED_COLUMNS,
    build_schema,
)
from liftboard.sources.warehouse import TableSpec

_EVENT_SORT_COLUMNS = ("section", "event_timestamp", "event_type")
_UNIT_COLUMNS = (
    "analysis_id",
    "experiment_group",
    *ATTRIBUTES,
    "had_click",
    "had_contact",
    *names(FUNNEL_COUNTS),
)
# Per-user marts store outcomes as 0 or 1, so that they can be summed and averaged.
_NUMERIC_OUTCOME_TYPES = {"had_click": IntegerType(), "had_contact": IntegerType()}
_SLICE_KEY = ("event_date", *DIMENSIONS)
_DASHBOARD_COLUMNS = (
    "event_date",
    "day_of_week",
    "is_weekend",
    *DIMENSIONS,
    "n_unique_users",
    *names(DASHBOARD_COUNTS),
)
_COHORT_DAY_KEY = ("cohort_date", "days_since_cohort")
_RETENTION_COLUMNS = (
    *_COHORT_DAY_KEY,
    "n_active_users",
    "cohort_size",
    "retention_rate",
)
_EVENT_PAYLOAD_COLUMNS = tuple(name for name in EVENT_COLUMNS if name != "event_id")


def _build_merge_expressions(**columns_by_function: list[str]) -> dict[str, str]:
    """Map each column to its SQL merge expression, given the columns for each aggregate function."""
    return {
        name: f"{function}({name})"
        for function, columns in columns_by_function.items()
        for name in columns
    }


# Raw layer

RAW_EVENTS = TableSpec(
    "raw_events",
    "The clickstream as it was delivered. Arms are kept apart, in experiment_assignments",
    build_schema(*EVENT_COLUMNS),
    order_by=_EVENT_SORT_COLUMNS,
    by_week=True,
)
ASSIGNMENTS = TableSpec(
    "experiment_assignments",
    "Log of which visitor was put into which arm",
    build_schema(*ASSIGNMENT_COLUMNS),
    order_by=("experiment_id", "assigned_at"),
)
SESSION_EVENTS = TableSpec(
    "session_events",
    "Events unfolded from wide session rows",
    build_schema(*EVENT_COLUMNS),
    key=("event_id",),
    sort_files_by=_EVENT_SORT_COLUMNS,
    by_week=True,
)
COLLECTED_EVENTS = TableSpec(
    "collected_events",
    "Valid events from the collector, with the line that each came from",
    build_schema("line_id", "file_name", *EVENT_COLUMNS),
    key=("line_id", "file_name"),
    sort_files_by=_EVENT_SORT_COLUMNS,
    by_week=True,
)
QUARANTINED_LINES = TableSpec(
    "quarantined_lines",
    "Collector lines that hold no valid event",
    build_schema("line_id", "file_name", "received_at", "payload", "reason"),
    key=("line_id", "file_name"),
)
UNIQUE_EVENTS = TableSpec(
    "unique_events",
    "The latest delivery of every event",
    build_schema(*EVENT_COLUMNS, "first_batch", "last_batch", "n_deliveries"),
    key=("event_id",),
    # Take all payload columns from one row of the latest batch, breaking ties by the greatest payload.
    merged_by={
        name: f"max(struct(last_batch, {', '.join(_EVENT_PAYLOAD_COLUMNS)})).{name}"
        for name in _EVENT_PAYLOAD_COLUMNS
    }
    | _build_merge_expressions(
        min=["first_batch"], max=["last_batch"], sum=["n_deliveries"]
    ),
)
FIRST_ASSIGNMENTS = TableSpec(
    "first_assignments",
    "The earliest assignment of every user in every experiment",
    build_schema(
        "experiment_id",
        "analysis_id",
        "assignment_id",
        "experiment_group",
        "assigned_at",
        "conflicting",
        "experiment_hash",
    ),
    key=("analysis_id", "experiment_id"),
    partition_by="experiment_hash",
)

# Staging layer

CLEAN_EVENTS = TableSpec(
    "clean_events",
    "Events with normalised text and without exact repeats",
    build_schema(*EVENT_COLUMNS),
)
REJECTED_EVENTS = TableSpec(
    "rejected_events",
    "Events of an unknown section, visitor type or event type, as they were delivered",
    build_schema(*EVENT_COLUMNS, "load_batch", "reason"),
)
STG_AUTOPARTS = TableSpec(
    "stg_autoparts_events",
    "Autoparts events with the arm of their account or cookie",
    build_schema(*STAGED_COLUMNS, "experiment_group", "experiment_id"),
    by_week=True,
)
STG_REALTY = TableSpec(
    "stg_realty_events", "Realty events", build_schema(*STAGED_COLUMNS), by_week=True
)

# Full-refresh marts

MART_AB_TEST = TableSpec(
    "mart_ab_test",
    "One row per assigned user who was active during the layout test",
    build_schema(*_UNIT_COLUMNS, **_NUMERIC_OUTCOME_TYPES),
    order_by=("analysis_id",),
)
MART_DASHBOARD = TableSpec(
    "mart_realty_dashboard",
    "Realty users and events per day, category, region, device and user type",
    build_schema(*_DASHBOARD_COLUMNS),
    order_by=_SLICE_KEY,
)
MART_RETENTION = TableSpec(
    "mart_realty_retention",
    "Realty users per day of first visit and days since",
    build_schema(*_RETENTION_COLUMNS),
    order_by=_COHORT_DAY_KEY,
)
EXPERIMENT_UNITS = TableSpec(
    "experiment_units",
    "One row per registered experiment and assigned user who was active during it",
    build_schema("experiment_id", *_UNIT_COLUMNS, **_NUMERIC_OUTCOME_TYPES),
)
DAILY_USER_SKETCHES = TableSpec(
    "daily_user_sketches",
    "Combinable summaries of the realty audience per day and category",
    build_schema("event_date", "category", "n_events", "user_sketch"),
)

# Incremental marts and their state tables

REFRESHED_AB_TEST = TableSpec(
    "refreshed_ab_test",
    MART_AB_TEST.comment,
    build_schema(*_UNIT_COLUMNS, "last_batch", **_NUMERIC_OUTCOME_TYPES),
    key=("analysis_id",),
    merged_by=_build_merge_expressions(
        min=["experiment_group", *ATTRIBUTES],
        max=[*_NUMERIC_OUTCOME_TYPES, "last_batch"],
        sum=names(FUNNEL_COUNTS),
    ),
)
USER_SLICES = TableSpec(
    "realty_user_slices",
    "Event counts per load, dashboard slice and user, from which users are recounted",
    build_schema(*_SLICE_KEY, "analysis_id", *names(DASHBOARD_COUNTS), "load_batch"),
    # Sorting enables Parquet data skipping for dates that a later batch does not affect.
    sort_files_by=("event_date",),
    partition_by="load_batch",
)
REFRESHED_DASHBOARD = TableSpec(
    "refreshed_realty_dashboard",
    MART_DASHBOARD.comment,
    build_schema(*_DASHBOARD_COLUMNS, "refreshed_batch"),
    partition_by="event_date",
)
USER_DAYS = TableSpec(
    "realty_user_days",
    "The days on which each realty user was active",
    build_schema("analysis_id", "active_dates"),
    key=("analysis_id",),
    merged_by={
        "active_dates": "sort_array(array_distinct(flatten(collect_list(active_dates))))"
    },
)
REFRESHED_RETENTION = TableSpec(
    "refreshed_realty_retention", MART_RETENTION.comment, MART_RETENTION.schema
)
RETENTION_SNAPSHOTS = TableSpec(
    "realty_retention_snapshots",
    "The cohort mart as it stood after each load",
    build_schema("load_batch", *_RETENTION_COLUMNS),
    partition_by="load_batch",
)

# Streaming sink tables

STREAMED_EVENTS = TableSpec("streamed_events", RAW_EVENTS.comment, RAW_EVENTS.schema)
CLICK_CONTACTS = TableSpec(
    "click_contacts",
    "Clicks with the seller contacts that belong to them",
    build_schema(
        "section",
        "session_id",
        "listing_id",
        "click_event_id",
        "clicked_at",
        "contact_event_id",
        "contacted_at",
    ),
)
LIVE_DASHBOARD = TableSpec(
    "live_realty_dashboard",
    MART_DASHBOARD.comment,
    MART_DASHBOARD.schema,
    _SLICE_KEY,
    partition_by="event_date",
)
LIVE_HOURLY_FUNNEL = TableSpec(
    "live_hourly_funnel",
    "Views, clicks and contacts per section and hour, without redeliveries",
    build_schema(
        "section",
        "hour_start",
        "n_events",
        *names(FUNNEL_COUNTS),
        "ctr",
        "contact_rate",
        "event_date",
    ),
    key=("event_date", "section", "hour_start"),
    partition_by="event_date",
)
LIVE_SESSIONS = TableSpec(
    "live_sessions",
    "One row per session with its span and the steps it reached",
    build_schema(
        "section",
        "session_id",
        "started_at",
        "ended_at",
        "n_events",
        *names(SESSION_FLAGS),
    ),
    key=("session_id", "section"),
    merged_by=_build_merge_expressions(
        min=["started_at"], max=["ended_at", "n_events", *names(SESSION_FLAGS)]
    ),
)
LIVE_USER_COHORTS = TableSpec(
    "live_user_cohorts",
    "One row per realty user with cohort and returns",
    build_schema(
        "analysis_id",
        "cohort_date",
        "last_active_date",
        "n_active_days",
        "returned_d7",
        "returned_d30",
    ),
    key=("analysis_id",),
    # A user's n_active_days never decreases, so the row with the highest value is the latest.
    merged_by={
        name: f"max_by({name}, n_active_days)"
        for name in ("returned_d7", "returned_d30")
    }
    | _build_merge_expressions(
        min=["cohort_date"], max=["last_active_date", "n_active_days"]
    ),
)
LIVE_UNITS = TableSpec(
    "live_experiment_units",
    "Arm and outcomes so far of every user in every experiment",
    build_schema(
        "experiment_id",
        "analysis_id",
        "experiment_group",
        "had_click",
        "had_contact",
        "experiment_hash",
    ),
    key=("analysis_id", "experiment_id"),
    partition_by="experiment_hash",
)
LIVE_ARMS = TableSpec(
    "live_experiment_arms",
    "Size, click rate and guardrail so far of every arm",
    build_schema(
        "experiment_id",
        "experiment_group",
        "n_units",
        "n_clickers",
        "n_contacting_clickers",
        "ctr",
        "contact_rate",
    ),
)

# Event tables populated by the ingestion jobs and available as staging inputs

LOADED_EVENT_TABLES = {
    spec.name: spec
    for spec in (
        RAW_EVENTS,
        SESSION_EVENTS,
        COLLECTED_EVENTS,
        STREAMED_EVENTS,
        UNIQUE_EVENTS,
        CLEAN_EVENTS,
    )
}
