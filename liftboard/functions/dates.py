"""Date and time arithmetic on ``timestamp_ntz`` columns that store UTC.

Spark's ``date_trunc`` and ``timestamp_diff`` convert such columns through the session time zone, which gives
incorrect results around daylight-saving transitions. These helpers are independent of the session time zone.
"""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_DAY = 86_400
DAYS_PER_MASK = 64
GRAINS = ("day", "week", "month")


def utc_literal(timestamp: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def event_date() -> Column:
    return F.expr("CAST(event_timestamp AS DATE)")


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def is_weekend(date_col: Column | str) -> Column:
    return F.weekday(date_col) >= 5


def weekday_name(date_col: Column | str) -> Column:
    return F.date_format(date_col, "EEEE")


def week_number(date_col: Column) -> Column:
    """Return the Monday-based week index, where week 0 contains the Unix epoch (Thursday, 1 January 1970)."""
    return F.floor((F.unix_date(date_col) + 3) / 7)


def period_start(date_col: Column, grain: str) -> Column:
    """Truncate a date to the start of its day, week (Monday) or month."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}")
    return date_col if grain == "day" else F.trunc(date_col, grain)


def period_starts(date_col: str, grains: Sequence[str]) -> Column:
    """Return an array of ``(grain, period_start)`` structs for a date column, one per grain."""
    starts = {
        grain: period_start(F.col(date_col), grain).alias("period_start")
        for grain in grains
    }
    return F.array(
        *(
            F.struct(F.lit(grain).alias("grain"), start)
            for grain, start in starts.items()
        )
    )


def hour_start(timestamp: Column) -> Column:
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated towards zero."""
    return (end - start).cast("long")


def _mask_indices(span_days: int) -> range:
    return range(math.ceil(span_days / DAYS_PER_MASK))


def date_bitmap_agg(date_col: Column, span_days: int) -> Column:
    """Aggregate dates into an exact bitmap with one bit per day.

    The dates must fall within ``span_days`` consecutive days. This avoids the second shuffle of a distinct count.
    """
    mask_indices = _mask_indices(span_days)
    position = F.pmod(F.unix_date(date_col), F.lit(len(mask_indices) * DAYS_PER_MASK))
    bit = F.call_function("shiftleft", F.expr("1L"), position % DAYS_PER_MASK)
    return F.array(
        *(
            F.bit_or(F.when(F.floor(position / DAYS_PER_MASK) == i, bit).otherwise(0))
            for i in mask_indices
        )
    )


def date_bitmap_union_agg(bitmap: Column, span_days: int) -> Column:
    """Aggregate bitmaps from :func:`date_bitmap_agg` into their union."""
    return F.array(*(F.bit_or(bitmap[i]) for i in _mask_indices(span_days)))


def date_bitmap_count(bitmap: Column, span_days: int) -> Column:
    return sum(F.bit_count(bitmap[i]) for i in _mask_indices(span_days))
