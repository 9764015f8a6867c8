"""Streaming queries over events.

Events can arrive weeks late and must still be counted, so these queries use no watermark and state never expires.
No single state entry grows with traffic: distinct counts store one small entry per value rather than one large set.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftboard.functions.dates import (
    EPOCH,
    add_seconds,
    event_date,
    hour_start,
    seconds_between,
    utc_literal,
)
from liftboard.functions.ids import analysis_id
from liftboard.functions.measures import (
    DASHBOARD_COUNTS,
    FUNNEL_COUNTS,
    SESSION_FLAGS,
    max_measure,
    smallest,
    take,
)
from liftboard.operators.marts import with_weekday
from liftboard.operators.sessions import filter_session_events
from liftboard.sources.schemas import DIMENSIONS
from liftboard.vocabulary import CLICK, CONTACT, NIL_UUID

SESSION_BOUNDS_AGGS = (
    smallest("started_at", "event_timestamp"),
    max_measure("ended_at", "event_timestamp"),
)
BURST_SALT_BUCKETS = 4


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, keeping the first occurrence of each row.

    Streaming deduplication has no map-side step. Rows with an event id rarely repeat, but without one all of a
    crawler's events are identical and would skew a single task. Such rows are also deduplicated before the shuffle.
    """
    if any(name.endswith("event_id") for name in df.columns):
        return df.dropDuplicates()

    # Nested so that Spark serializes it by value and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


def _with_first_seen_markers(events: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Union the events with one ``first_sighting`` marker row per distinct key.

    Streaming aggregations do not support distinct counts. Counting the markers gives an exact one in the same aggregation.
    """
    markers = _deduplicate_stream(events.select(*key_cols)).withColumn(
        "first_sighting", F.lit(True)
    )
    return events.unionByName(markers, allowMissingColumns=True)


def aggregate_dashboard_mart(events: DataFrame) -> DataFrame:
    """Aggregate events by date and dimensions for the daily dashboard mart."""
    enriched = events.withColumns(
        {"event_date": event_date(), "analysis_id": analysis_id()}
    )
    grouped = _with_first_seen_markers(
        enriched, ["event_date", *DIMENSIONS, "analysis_id"]
    ).groupBy("event_date", *DIMENSIONS)
    return with_weekday(
        grouped.agg(
            F.count("first_sighting").alias("n_unique_users"), *take(DASHBOARD_COUNTS)
        )
    )


def aggregate_hourly_funnel(events: DataFrame) -> DataFrame:
    """Count views, clicks and contacts per section and hour, deduplicating redelivered events."""
    dedup_cols = ["event_id", "event_timestamp", "section", "event_type"]
    grouped = _deduplicate_stream(events.select(*dedup_cols)).groupBy(
        "section", hour_start(F.col("event_timestamp")).alias("hour_start")
    )
    return grouped.agg(
        F.count("*").alias("n_events"), *take(FUNNEL_COUNTS)
    ).withColumns(
        {
            "ctr": F.try_divide("n_clicks", "n_page_views"),
            "contact_rate": F.try_divide("n_contacts", "n_clicks"),
        }
    )


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its start and end times, distinct event count and funnel steps reached."""
    session_key = ["section", "session_id"]
    return (
        _with_first_seen_markers(
            filter_session_events(events), [*session_key, "event_id"]
        )
        .groupBy(*session_key)
        .agg(
            *take(SESSION_BOUNDS_AGGS),
            F.count("first_sighting").alias("n_events"),
            *take(SESSION_FLAGS),
        )
    )


def join_clicks_to_contacts(
    events: DataFrame,
    max_gap_seconds: int = 300,
    salt_buckets: int = BURST_SALT_BUCKETS,
) -> DataFrame:
    """Join clicks to contacts on the same listing and session, at most ``max_gap_seconds`` apart in either order.

    The join key includes a time bucket, so a very long session is spread across tasks and each click is compared
    only with nearby contacts. To limit skew from bursts within a time bucket, clicks are salted across ``salt_buckets``
    keys and the far fewer contacts are replicated to each. ``salt_buckets`` must not change for an existing checkpoint.
    """
    join_keys = ["section", "session_id", "listing_id"]
    listing_events = filter_session_events(events).filter(
        F.col("listing_id") != NIL_UUID
    )

    def build_join_side(event_type: str, id_alias: str, time_alias: str) -> DataFrame:
        filtered = listing_events.filter(F.col("event_type") == event_type)
        return _deduplicate_stream(
            filtered.selectExpr(
                *join_keys,
                f"event_id AS {id_alias}",
                f"event_timestamp AS {time_alias}",
            )
        )

    def time_bucket(timestamp: Column) -> Column:
        return F.floor(
            seconds_between(utc_literal(EPOCH), timestamp) / (2 * max_gap_seconds + 1)
        )

    clicked_at = F.col("clicked_at")
    earliest, latest = (
        add_seconds(F.col("contacted_at"), sign * max_gap_seconds) for sign in (-1, 1)
    )
    clicks = build_join_side(CLICK, "click_event_id", "clicked_at").withColumn(
        "slot", time_bucket(clicked_at)
    )
    contacts = build_join_side(CONTACT, "contact_event_id", "contacted_at").withColumn(
        "slot", F.explode(F.sequence(time_bucket(earliest), time_bucket(latest)))
    )
    clicks = clicks.withColumn(
        "lane", F.pmod(F.hash("click_event_id", clicked_at), F.lit(salt_buckets))
    )
    contacts = contacts.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
    )
    pairs = clicks.join(contacts, [*join_keys, "slot", "lane"]).filter(
        clicked_at.between(earliest, latest)
    )
    return pairs.drop("slot", "lane")
