"""Convert wide session rows to flat events and aggregate them. Sessions come from the tracker and are never inferred."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftboard.functions.dates import add_seconds
from liftboard.functions.ids import null_to_sentinel, stable_uuid
from liftboard.functions.measures import (
    FOLLOW_UP_EVENTS,
    SESSION_FLAGS,
    event_flag_measure,
    take,
)
from liftboard.sources.schemas import EVENT_COLUMNS
from liftboard.vocabulary import EVENTS_WITHOUT_LISTING, NIL_UUID, PAGE_VIEW, PUBLISH

# Offsets of follow-up events from the page view, in seconds.
FOLLOW_UP_DELAYS = range(5, 300)
PUBLISH_DELAYS = range(60, 600)


def sessions_to_events(sessions: DataFrame) -> DataFrame:
    """Explode each distinct session into a page view plus one event for each flag that is true.

    Event ids and delays are hashed from the session id and event type, so the output is deterministic.
    """
    follow_up_types = (
        F.when(F.col(flag), event_type) for flag, event_type in FOLLOW_UP_EVENTS.items()
    )
    event_types = F.explode(F.array(F.lit(PAGE_VIEW), *follow_up_types))
    events = (
        sessions.distinct()
        .withColumn("event_type", event_types)
        .filter("event_type IS NOT NULL")
    )

    event_type = F.col("event_type")
    event_hash = F.xxhash64("session_id", "event_type")
    publish_delay, follow_up_delay = (
        F.pmod(event_hash, F.lit(len(delays))) + delays.start
        for delays in (PUBLISH_DELAYS, FOLLOW_UP_DELAYS)
    )
    delay = (
        F.when(event_type == PAGE_VIEW, 0)
        .when(event_type == PUBLISH, publish_delay)
        .otherwise(follow_up_delay)
    )
    listing_id = F.when(event_type == PUBLISH, F.col("publish_listing_id")).when(
        ~event_type.isin(*EVENTS_WITHOUT_LISTING), F.col("listing_id")
    )
    return events.withColumns(
        {
            "event_id": stable_uuid(F.col("session_id"), event_type),
            "event_timestamp": add_seconds(F.col("event_timestamp"), delay),
            "listing_id": null_to_sentinel(listing_id),
        }
    ).select(*EVENT_COLUMNS)


def filter_session_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("session_id") != NIL_UUID)


def compute_session_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions that reach each funnel step, grouped by search and filter usage.

    A step requires the earlier steps to be present in any order, because trackers do not preserve event order.
    """
    sessions = (
        filter_session_events(events)
        .groupBy("session_id")
        .agg(*take([event_flag_measure("viewed", PAGE_VIEW), *SESSION_FLAGS]))
    )
    step_counts = sessions.groupBy(
        F.expr("had_search AS used_search"), F.expr("had_filter AS used_filter")
    ).agg(
        F.expr("count(*) AS n_sessions"),
        F.expr("count_if(viewed) AS n_viewed"),
        F.expr("count_if(viewed AND had_click) AS n_clicked"),
        F.expr("count_if(viewed AND had_click AND had_favorite) AS n_favorited"),
        F.expr("count_if(viewed AND had_click AND had_contact) AS n_contacted"),
    )
    return step_counts.withColumns(
        {
            "click_rate": F.try_divide("n_clicked", "n_viewed"),
            "contact_rate": F.try_divide("n_contacted", "n_clicked"),
        }
    )
