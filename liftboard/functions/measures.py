"""Mergeable aggregates that are computed over events and then rolled up across levels or incremental loads."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftboard.vocabulary import (
    CLICK,
    CONTACT,
    FAVORITE,
    FILTER,
    PAGE_VIEW,
    PUBLISH,
    SEARCH,
)


@dataclass(frozen=True)
class Measure:
    """A named aggregate: ``over_events`` is its SQL expression, ``merged_by`` the function merging partial results."""

    name: str
    over_events: str
    merged_by: str


def event_count_measure(name: str, event_type: str) -> Measure:
    return Measure(name, f"count_if(event_type = '{event_type}')", "sum")


def event_flag_measure(name: str, event_type: str) -> Measure:
    return Measure(name, f"bool_or(event_type = '{event_type}')", "bool_or")


def smallest(name: str, value: str | None = None) -> Measure:
    return Measure(name, f"min({value or name})", "min")


def max_measure(name: str, value: str | None = None) -> Measure:
    return Measure(name, f"max({value or name})", "max")


def first_timestamp_measure(name: str, event_type: str) -> Measure:
    return smallest(
        name, f"CASE WHEN event_type = '{event_type}' THEN event_timestamp END"
    )


def last_timestamp_measure(name: str, event_type: str) -> Measure:
    return max_measure(
        name, f"CASE WHEN event_type = '{event_type}' THEN event_timestamp END"
    )


def take(measures: Iterable[Measure]) -> list[Column]:
    """Return aggregate expressions that compute the measures from raw events."""
    return [F.expr(f"{measure.over_events} AS {measure.name}") for measure in measures]


def merge(measures: Iterable[Measure]) -> list[Column]:
    """Return aggregate expressions that merge the measures across pre-aggregated rows."""
    return [
        F.expr(f"{measure.merged_by}({measure.name}) AS {measure.name}")
        for measure in measures
    ]


def to_rollup_measures(measures: Iterable[Measure]) -> list[Measure]:
    """Adapt the measures for an operator whose input is pre-aggregated rows instead of raw events."""
    return [
        Measure(measure.name, f"{measure.merged_by}({measure.name})", measure.merged_by)
        for measure in measures
    ]


def names(measures: Iterable[Measure]) -> list[str]:
    return [measure.name for measure in measures]


FUNNEL_COUNTS = (
    event_count_measure("n_page_views", PAGE_VIEW),
    event_count_measure("n_clicks", CLICK),
    event_count_measure("n_contacts", CONTACT),
)

DASHBOARD_COUNTS = (
    event_count_measure("n_page_views", PAGE_VIEW),
    event_count_measure("n_listing_clicks", CLICK),
    event_count_measure("n_contacts", CONTACT),
    event_count_measure("n_favorites", FAVORITE),
    event_count_measure("n_searches", SEARCH),
    event_count_measure("n_filters", FILTER),
    event_count_measure("n_publishes", PUBLISH),
)

# Maps each session flag column to the event type it records. These events can follow the session's page view.
FOLLOW_UP_EVENTS = {
    "had_click": CLICK,
    "had_contact": CONTACT,
    "had_favorite": FAVORITE,
    "had_search": SEARCH,
    "had_filter": FILTER,
    "had_publish": PUBLISH,
}
SESSION_FLAGS = tuple(
    event_flag_measure(flag, event_type)
    for flag, event_type in FOLLOW_UP_EVENTS.items()
)

EVENT_COUNT = Measure("n_events", "count(*)", "sum")
CLICKED = event_flag_measure("clicked", CLICK)
FIRST_EVENT = smallest("first_event_at", "event_timestamp")
LAST_EVENT = max_measure("last_event_at", "event_timestamp")
EVENT_SPAN = (FIRST_EVENT, LAST_EVENT)
