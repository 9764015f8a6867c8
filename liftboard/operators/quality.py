"""Data quality checks: key constraints, tracking rules, late arrivals and crawlers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftboard.functions.dates import event_date, period_start
from liftboard.functions.measures import FUNNEL_COUNTS, take
from liftboard.operators.reshape import dimension_level_array
from liftboard.settings import LOAD_SCHEDULE, LoadSchedule
from liftboard.sources.scratch import materialize
from liftboard.vocabulary import (
    ANONYMOUS,
    EVENTS_WITHOUT_LISTING,
    FUNNEL_EVENTS,
    NIL_UUID,
    REALTY,
    REALTY_EVENTS,
    REGISTERED,
    SECTIONS,
    USER_TYPES,
)

HEAVY_HITTER_ONE_IN = 500


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicate values in ``column`` with their ``n_rows``. For nulls, use :func:`find_null_rows`."""
    counts = df.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count("*").alias("n_rows")
    )
    return counts.filter("value IS NOT NULL AND n_rows > 1").select(
        F.lit(column).alias("column_name"), "*"
    )


def find_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row as JSON, once for each of ``columns`` that is null. All columns are checked in one scan."""
    null_rows = df.filter(" OR ".join(f"`{name}` IS NULL" for name in columns))
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in columns))
    )
    row_json = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    return null_rows.select(
        F.explode(null_columns).alias("column_name"), row_json.alias("row")
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and share of each column's values (as strings, nulls included), most frequent first."""
    combinations = materialize(df.groupBy(*columns).agg(F.count("*").alias("n_rows")))
    return (
        combinations.select("n_rows", F.inline(dimension_level_array(columns)))
        .groupBy(F.col("dimension").alias("column_name"), F.col("level").alias("value"))
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn(
            "share", F.try_divide("n_rows", combinations.agg(F.sum("n_rows")).scalar())
        )
        .orderBy("column_name", F.desc("n_rows"), "value")
    )


def _tracking_rules() -> dict[str, Column]:
    """Return the conditions every event must satisfy, keyed by the rule name used to report violations."""
    section = F.col("section")
    event_type = F.col("event_type")
    user_type = F.col("user_type")
    registered = user_type == REGISTERED
    return {
        "section": section.isin(*SECTIONS),
        "event_type": event_type.isin(*FUNNEL_EVENTS)
        | ((section == REALTY) & event_type.isin(*REALTY_EVENTS)),
        "user_type": user_type.isin(*USER_TYPES),
        "account": (F.col("is_registered") == registered.cast("int"))
        & ((F.col("user_id") != NIL_UUID) == registered),
        "cookie": (F.col("cookie_id") == NIL_UUID) == (user_type == ANONYMOUS),
        "listing": (F.col("listing_id") == NIL_UUID)
        == event_type.isin(*EVENTS_WITHOUT_LISTING),
    }


def count_rule_violations(events: DataFrame) -> DataFrame:
    """Count violating rows per batch and tracking rule."""
    rules = _tracking_rules()
    counts = events.groupBy("load_batch").agg(
        F.count("*").alias("n_rows"),
        *(F.count_if(~condition).alias(name) for name, condition in rules.items()),
    )
    per_rule = counts.unpivot(
        ["load_batch", "n_rows"], list(rules), "rule_name", "n_violations"
    )
    return per_rule.selectExpr(
        "load_batch",
        "rule_name",
        "n_rows",
        "n_violations",
        "n_violations / n_rows AS violation_share",
    )


def count_late_arrivals(
    events: DataFrame, schedule: LoadSchedule = LOAD_SCHEDULE
) -> DataFrame:
    """Count the events per day that first arrived after their scheduled batch. Redeliveries do not count as late."""
    due_batch = (
        F.floor(
            F.datediff("event_date", F.lit(schedule.first_day)) / schedule.days_per_load
        )
        + 1
    )
    return (
        events.groupBy(event_date().alias("event_date"), "event_id")
        .agg(F.min("load_batch").alias("arrived"), F.count("*").alias("n_rows"))
        .withColumn("due_batch", due_batch.cast("int"))
        .groupBy("event_date", "due_batch")
        .agg(
            F.expr("count(*) AS n_events"),
            F.expr("count_if(arrived > due_batch) AS n_late"),
            F.expr("count_if(arrived > due_batch) / count(*) AS late_share"),
            F.expr("greatest(max(arrived) - due_batch, 0) AS max_batches_late"),
            F.expr("sum(n_rows) - count(*) AS n_redelivered_rows"),
        )
    )


def _filter_heavy_hitters(per_cookie: DataFrame, one_in: int) -> DataFrame:
    """Select heavy hitters (at most ``one_in`` per section) from materialized ``n_events`` by section and cookie."""
    grouped = per_cookie.filter(F.col("cookie_id") != NIL_UUID).groupBy(
        "section", "cookie_id"
    )
    totals = per_cookie.groupBy("section").agg(
        F.sum("n_events").alias("n_section_rows")
    )
    # Safe to broadcast: the totals have one row per requested section.
    cookie_counts = grouped.agg(F.sum("n_events").alias("approx_rows")).join(
        F.broadcast(totals), "section"
    )
    return cookie_counts.filter(
        F.col("approx_rows") * one_in >= F.col("n_section_rows")
    )


def heavy_cookies(
    events: DataFrame,
    sections: Sequence[str] = SECTIONS,
    one_in: int = HEAVY_HITTER_ONE_IN,
) -> DataFrame:
    """Return the cookies that account for at least ``1 / one_in`` of a section's events. Counts are exact."""
    per_cookie = events.filter(F.col("section").isin(*sections)).groupBy(
        "section", "cookie_id"
    )
    return _filter_heavy_hitters(
        materialize(per_cookie.agg(F.count("*").alias("n_events"))), one_in
    )


def flag_heavy_hitters(df: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    """Flag rows whose cookie is in the result of :func:`heavy_cookies`.

    The share threshold bounds the number of heavy hitters, so they are safe to broadcast.
    """
    flags = F.broadcast(
        heavy_hitters.selectExpr("section", "cookie_id", "true AS heavy")
    )
    return df.join(flags, ["section", "cookie_id"], "left").fillna(False, ["heavy"])


def crawler_impact(
    events: DataFrame,
    sections: Sequence[str] = SECTIONS,
    one_in: int = HEAVY_HITTER_ONE_IN,
) -> DataFrame:
    """Compute heavy hitters' share of events, and conversion rates with and without them, per section and week."""
    per_cookie = materialize(
        events.filter(F.col("section").isin(*sections))
        .groupBy(
            "section",
            "cookie_id",
            period_start(event_date(), "week").alias("week_start"),
        )
        .agg(F.count("*").alias("n_events"), *take(FUNNEL_COUNTS))
    )
    weekly = flag_heavy_hitters(per_cookie, _filter_heavy_hitters(per_cookie, one_in))
    rates = {
        "ctr": ("n_clicks", "n_page_views"),
        "contact_rate": ("n_contacts", "n_clicks"),
    }
    return weekly.groupBy("section", "week_start").agg(
        F.expr("sum(n_events) AS n_events"),
        F.expr("sum(IF(heavy, n_events, 0)) / sum(n_events) AS heavy_share"),
        *(
            F.expr(
                f"try_divide(sum({numerator}) {filter_clause}, sum({denominator}) {filter_clause}) AS {name}{suffix}"
            )
            for name, (numerator, denominator) in rates.items()
            for suffix, filter_clause in {
                "": "",
                "_without_heavy": "FILTER (WHERE NOT heavy)",
            }.items()
        ),
    )
