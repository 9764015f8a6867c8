"""Normalise event strings and reject events with an unknown section, user type or event type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftboard.functions.text import blank_to_null, to_nfc
from liftboard.sources.schemas import EVENT_COLUMNS, EVENT_ID_COLUMNS
from liftboard.vocabulary import EVENT_TYPES, SECTIONS, USER_TYPES

_ALLOWED_VALUES = {
    "section": SECTIONS,
    "user_type": USER_TYPES,
    "event_type": EVENT_TYPES,
}
_LABEL_COLUMNS = ("category", "os", "region")


def _normalize_code(name: str) -> Column:
    return F.lower(F.trim(name))


def _rejection_reason() -> Column:
    """Return the reason for an event's first failed check, or null if the event is valid."""
    return F.coalesce(
        *(
            F.when(~_normalize_code(name).isin(*values), f"unknown_{name}")
            for name, values in _ALLOWED_VALUES.items()
        )
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Return valid, deduplicated events with strings trimmed, codes and ids lowercased, and labels in Unicode NFC.

    Empty labels become null. Only exact duplicates are dropped: rows that share an event id but still differ are kept.
    """
    normalised = {
        **{
            name: _normalize_code(name)
            for name in (*_ALLOWED_VALUES, *EVENT_ID_COLUMNS)
        },
        **{name: to_nfc(blank_to_null(F.trim(name))) for name in _LABEL_COLUMNS},
        "device_type": blank_to_null(_normalize_code("device_type")),
    }
    return (
        events.filter(_rejection_reason().isNull())
        .withColumns(normalised)
        .select(*EVENT_COLUMNS)
        .distinct()
    )


def get_rejected_events(events: DataFrame) -> DataFrame:
    """Return the rows that :func:`clean_events` rejects, unchanged except for an added ``reason`` column."""
    return events.withColumn("reason", _rejection_reason()).filter("reason IS NOT NULL")
