"""Forecast daily users per section and category.

Individual categories are too noisy to model separately, so the forecast is top-down: weekly seasonality and trend
are fitted on the section total, which is then allocated by each category's recent share. The full history is
used, with exponentially decaying weights.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from liftboard.operators.audience import get_identified_events
from liftboard.sources.scratch import materialize

# Days whose relative deviation from the rolling same-weekday median exceeds this are dropped as tracking errors.
OUTLIER_TOLERANCE = 0.4
OUTLIER_WINDOW_WEEKS = 4
# Growth tends to level off, so only this fraction of the trend is extrapolated.
TREND_DAMPING = 0.5


def _fit_section_models(daily_users: DataFrame) -> DataFrame:
    """Fit the weighted mean ``level``, its reference day and the daily growth rate for each section and weekday."""
    weekday_window = Window.partitionBy("section", "weekday")
    section_window = Window.partitionBy("section")

    def weighted_mean(expr: str, window: WindowSpec) -> Column:
        return F.try_divide(
            F.expr(f"sum(weight * {expr})").over(window), F.sum("weight").over(window)
        )

    totals = (
        daily_users.filter("day < 0")
        .groupBy("section", "day", "weight")
        .agg(F.sum("users").alias("total"))
    )
    rolling_window = weekday_window.orderBy("day").rowsBetween(
        -OUTLIER_WINDOW_WEEKS, OUTLIER_WINDOW_WEEKS
    )
    inliers = (
        totals.withColumn("weekday", F.expr("pmod(day, 7)"))
        .withColumn("usual", F.percentile_approx("total", 0.5).over(rolling_window))
        .filter(F.abs(F.col("total") / F.col("usual") - 1) <= OUTLIER_TOLERANCE)
        .withColumns(
            {
                "level": weighted_mean("total", weekday_window),
                "level_day": F.round(weighted_mean("day", weekday_window), 6),
            }
        )
    )
    covariance = weighted_mean(
        "(total / level - 1) * (day - level_day)", section_window
    )
    growth = F.try_divide(
        covariance, weighted_mean("pow(day - level_day, 2)", section_window)
    )
    return inliers.select(
        "section", "weekday", "level", "level_day", growth.alias("growth")
    ).distinct()


def forecast_daily_users(
    events: DataFrame,
    start_date: date,
    horizon_days: int = 14,
    half_life_days: float = 28,
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start_date``, training only on earlier events.

    For evaluation, ``actual_users`` is the observed count and ``naive_users`` is a baseline repeating the last week.
    """
    day_offset = F.datediff("event_date", F.lit(start_date))
    daily_users = materialize(
        get_identified_events(events)
        .filter(day_offset < horizon_days)
        .groupBy("section", "category", day_offset.alias("day"))
        .agg(F.count_distinct("user").alias("users"))
        .withColumn(
            "weight", F.when(F.col("day") < 0, F.pow(2, F.col("day") / half_life_days))
        )
    )
    series = daily_users.groupBy("section", "category").agg(
        F.expr("min(day) AS first_seen"),
        F.expr("sum(weight * users) AS recent_users"),
        F.expr(
            "map_from_entries(collect_list(struct(day, users)) FILTER (WHERE day >= -7)) AS users_on"
        ),
    )
    category_share = F.try_divide(
        "recent_users", F.sum("recent_users").over(Window.partitionBy("section"))
    )
    forecast_grid = (
        series.filter("first_seen < 0")
        .withColumn("share", category_share)
        .withColumn("day", F.explode(F.lit(list(range(horizon_days)))))
        .withColumn("weekday", F.expr("day % 7"))
    )
    forecast_expr = f"share * level * (1 + coalesce(growth, 0) * ({TREND_DAMPING}D * day - level_day))"
    return forecast_grid.join(
        _fit_section_models(daily_users), ["section", "weekday"], "left"
    ).select(
        "section",
        "category",
        F.date_add(F.lit(start_date), "day").alias("event_date"),
        F.expr("coalesce(try_element_at(users_on, day), 0) AS actual_users"),
        F.expr("coalesce(try_element_at(users_on, weekday - 7), 0) AS naive_users"),
        F.expr(f"round(greatest({forecast_expr}, 0), 3) AS forecast_users"),
    )
