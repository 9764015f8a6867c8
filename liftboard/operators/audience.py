"""Active user metrics. Distinct user counts are not additive, so they are always recomputed from events.

A user is identified by a trackable visitor's account, falling back to their cookie. Anonymous visitors are not counted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftboard.functions.dates import (
    date_bitmap_agg,
    event_date,
    period_start,
    period_starts,
)
from liftboard.functions.ids import tracked_user_id
from liftboard.operators.reshape import fill_missing_dates, dimension_level_array
from liftboard.operators.windows import event_date_column
from liftboard.sources.schemas import DIMENSIONS

ROLLING_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}
ACTIVITY_QUANTILES = {"p50_events": 0.5, "p90_events": 0.9, "p99_events": 0.99}
# 2**14 registers: a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14


def get_identified_events(events: DataFrame) -> DataFrame:
    """Return events from trackable users, with ``user`` and ``event_date`` columns added."""
    return events.withColumns(
        {"user": tracked_user_id(), "event_date": event_date_column(events)}
    ).filter("user IS NOT NULL")


def count_daily_users(
    events: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Count distinct users per day, overall (dimension ``all``) and for each level of each dimension."""
    visits = (
        get_identified_events(events)
        .select("event_date", "user", *dimensions)
        .distinct()
    )
    # Partition by user and date so that the rows exploded per dimension are deduplicated without another shuffle.
    return (
        visits.repartition("user", "event_date")
        .withColumn("all", F.lit("all"))
        .select(
            "event_date", "user", F.inline(dimension_level_array(["all", *dimensions]))
        )
        .distinct()
        .groupBy("event_date", "dimension", "level")
        .agg(F.count("*").alias("dau"))
    )


def count_monthly_users(events: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute MAU, mean DAU and stickiness (mean DAU / MAU). Segments with only anonymous traffic have 0 users.

    The mean is taken over the month's dates that have any event, so a partial month is not understated.
    """
    month = period_start(event_date(), "month").alias("month")
    users = events.groupBy(month, *group_cols, tracked_user_id().alias("user")).agg(
        date_bitmap_agg(event_date(), span_days=31)[0].alias("dates")
    )
    segments = users.groupBy("month", *group_cols).agg(
        F.count("user").alias("mau"),
        F.expr("sum(IF(user IS NULL, 0, bit_count(dates))) AS user_days"),
        F.bit_or("dates").alias("dates"),
    )
    n_days = F.bit_count(F.bit_or("dates").over(Window.partitionBy("month")))
    return segments.withColumn("n_days", n_days).selectExpr(
        "month",
        *group_cols,
        "mau",
        "n_days",
        "user_days / n_days AS mean_dau",
        "try_divide(user_days / n_days, mau) AS stickiness",
    )


def count_rolling_users(
    events: DataFrame, windows: Mapping[str, int] = ROLLING_WINDOWS
) -> DataFrame:
    """Count exact distinct users in trailing windows, given as ``name: days``, for every date in the history.

    Each visit counts its user until it falls out of the window or is superseded by the user's next visit. A running
    sum of these entries and exits avoids exploding each visit into every window that contains it.
    """
    next_visit = F.lead("event_date").over(
        Window.partitionBy("user").orderBy("event_date")
    )
    visits = (
        get_identified_events(events)
        .select("user", "event_date")
        .distinct()
        .withColumn("following", next_visit)
    )
    gap = F.least(F.datediff("following", "event_date"), F.lit(max(windows.values())))
    gap_counts = visits.groupBy("event_date", gap.alias("gap")).count()

    def delta(kind: str, offset_days: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.date_add("event_date", offset_days).alias("event_date"),
        )

    deltas = [
        delta("entries", F.lit(0)),
        *(delta(name, F.least("gap", F.lit(days))) for name, days in windows.items()),
    ]
    daily_deltas = (
        gap_counts.select("count", F.inline(F.array(*deltas)))
        .groupBy("event_date")
        .agg(
            *(
                F.expr(f"sum(IF(kind = '{kind}', count, 0)) AS {kind}")
                for kind in ("entries", *windows)
            )
        )
    )
    cumulative_window = Window.orderBy("event_date")
    running_totals = fill_missing_dates(daily_deltas, "event_date").select(
        "event_date",
        *(
            F.expr(f"sum(entries - {exits_col})")
            .over(cumulative_window)
            .alias(exits_col)
            for exits_col in windows
        ),
        F.expr("max(IF(entries > 0, event_date, NULL))")
        .over(Window.partitionBy())
        .alias("last_visit"),
    )
    return running_totals.filter("event_date <= last_visit").drop("last_visit")


def compute_weekly_growth_accounting(events: DataFrame) -> DataFrame:
    """Count active, new, retained, returned and churned users for each week, relative to the previous week."""
    week = period_start(F.col("event_date"), "week").alias("week_start")
    prev_active_week = F.lag("week_start").over(
        Window.partitionBy("user").orderBy("week_start")
    )
    weekly = (
        get_identified_events(events)
        .select("user", week)
        .distinct()
        .withColumn("days_away", F.datediff("week_start", prev_active_week))
        .groupBy("week_start")
        .agg(
            F.expr("count(*) AS n_active"),
            F.expr("count_if(days_away IS NULL) AS n_new"),
            F.expr("count_if(days_away = 7) AS n_retained"),
            F.expr("count_if(days_away > 7) AS n_returned"),
        )
    )
    prev_n_active = F.lag("n_active", default=0).over(Window.orderBy("week_start"))
    return fill_missing_dates(weekly, "week_start", 7).withColumn(
        "n_churned", prev_n_active - F.col("n_retained")
    )


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of users per day and category."""
    sketch = F.hll_sketch_agg(F.xxhash64("user"), SKETCH_PRECISION)
    grouped = get_identified_events(events).groupBy("event_date", "category")
    return grouped.agg(F.count("*").alias("n_events"), sketch.alias("user_sketch"))


def estimate_users_from_sketches(
    sketches: DataFrame, grains: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Estimate distinct users per period, by category and overall, by merging :func:`build_daily_sketches` output."""
    period_cols = ["grain", "period_start"]
    merged = (
        sketches.select("*", F.inline(period_starts("event_date", grains)))
        .groupingSets(
            [period_cols, [*period_cols, "category"]], *period_cols, "category"
        )
        .agg(
            (F.grouping("category") == 1).alias("all_categories"),
            F.sum("n_events").alias("n_events"),
            F.hll_sketch_estimate(F.hll_union_agg("user_sketch")).alias("approx_users"),
        )
    )
    return merged.select(
        *period_cols, "all_categories", "category", "n_events", "approx_users"
    )


def compute_activity_quantiles(
    events: DataFrame, quantiles: Mapping[str, float] = ACTIVITY_QUANTILES
) -> DataFrame:
    """Compute quantiles (0.01% rank error) and the exact maximum of events per user, by section and month."""
    month = period_start(F.col("event_date"), "month").alias("month")
    activity = get_identified_events(events).groupBy("section", month, "user").count()
    estimates = F.percentile_approx("count", list(quantiles.values()), accuracy=10_000)
    return activity.groupBy("section", "month").agg(
        F.count("*").alias("n_users"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        F.max("count").alias("max_events"),
    )
