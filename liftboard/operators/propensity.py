"""Contact propensity scoring for sessions with a click."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftboard.functions.dates import utc_literal
from liftboard.functions.measures import (
    SESSION_FLAGS,
    event_count_measure,
    smallest,
    take,
)
from liftboard.operators.learning import ProbabilityModel
from liftboard.operators.sessions import filter_session_events
from liftboard.sources.scratch import materialize
from liftboard.vocabulary import CONTACT, PAGE_VIEW

_ATTRIBUTES = ("user_type", "device_type", "category")
_FEATURES = (*_ATTRIBUTES, "had_favorite", "had_search", "had_filter", "view_doublings")


def predict_contacts(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the contact probability of each session that has a click and started at or after ``cutoff``.

    The model is trained on earlier sessions. Features exclude contact events to avoid target leakage.
    """
    attributes = (
        smallest(name, f"IF(event_type = '{CONTACT}', NULL, {name})")
        for name in _ATTRIBUTES
    )
    measures = [
        smallest("started_at", "event_timestamp"),
        event_count_measure("n_views", PAGE_VIEW),
        *SESSION_FLAGS,
        *attributes,
    ]
    sessions = (
        filter_session_events(events)
        .groupBy("session_id")
        .agg(*take(measures))
        .filter("had_click")
    )
    # Real users view one or two pages per session; this feature separates out crawlers, which view dozens.
    sessions = materialize(
        sessions.withColumn(
            "view_doublings", F.expr("floor(log2(greatest(n_views / 2, 1)))")
        )
    )

    is_training = F.col("started_at") < utc_literal(cutoff)
    model = ProbabilityModel.fit(sessions.filter(is_training), "had_contact", _FEATURES)
    scored = model.score(sessions.filter(~is_training), "contact_probability")
    return scored.select("session_id", "had_contact", "contact_probability")
