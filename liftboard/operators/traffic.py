"""Traffic volume and conversion metrics. Event counts include anonymous visitors and duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftboard.functions.dates import (
    event_date,
    iso_weekday,
    period_start,
    weekday_name,
)
from liftboard.functions.ids import tracked_user_id
from liftboard.functions.measures import (
    DASHBOARD_COUNTS,
    FUNNEL_COUNTS,
    event_flag_measure,
    event_count_measure,
    take,
)
from liftboard.operators.audience import count_monthly_users, get_identified_events
from liftboard.operators.cohorts import HEADLINE_DAYS, compute_retention_at
from liftboard.operators.reshape import fill_missing_dates, dimension_level_array
from liftboard.sources.schemas import DIMENSIONS
from liftboard.vocabulary import CLICK, CONTACT, FAVORITE, NIL_UUID, PAGE_VIEW


def compute_daily_counts(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the additive measures of the dashboard mart, for reports that do not need distinct user counts."""
    return events.groupBy(event_date().alias("event_date"), *by).agg(
        *take(DASHBOARD_COUNTS)
    )


def conversion_rates(
    daily_counts: DataFrame, grain: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute view-to-click and click-to-contact conversion rates per ``<grain>_start``, as ratios of totals."""
    period = period_start(F.col("event_date"), grain).alias(f"{grain}_start")
    counts = (
        F.sum(name).alias(name)
        for name in ("n_page_views", "n_listing_clicks", "n_contacts")
    )
    return (
        daily_counts.groupBy(period, *by)
        .agg(*counts)
        .withColumns(
            {
                "click_conversion": F.try_divide("n_listing_clicks", "n_page_views"),
                "contact_conversion": F.try_divide("n_contacts", "n_listing_clicks"),
            }
        )
    )


def visit_distribution(
    daily_counts: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute the share of page views for each level of each dimension and for each day of the week."""
    views = (
        daily_counts.withColumn("day_of_week", iso_weekday("event_date"))
        .select(
            "n_page_views",
            F.inline(dimension_level_array([*dimensions, "day_of_week"])),
        )
        .groupBy("dimension", "level")
        .agg(F.sum("n_page_views").alias("n_page_views"))
        .filter("n_page_views > 0")
    )
    total_views = F.sum("n_page_views").over(Window.partitionBy("dimension"))
    return views.withColumn("share", F.col("n_page_views") / total_views)


def compute_daily_detail(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count distinct users and events per day and segment."""
    unique_users = F.count_distinct(tracked_user_id()).alias("n_unique_users")
    return events.groupBy(event_date().alias("event_date"), *by).agg(
        unique_users, *take(DASHBOARD_COUNTS)
    )


def compute_monthly_kpis(
    events: DataFrame, daily_counts: DataFrame, retention: DataFrame
) -> DataFrame:
    """Compute monthly active users, conversion rates, and retention of the cohorts that started in each month."""
    active_users = count_monthly_users(events).select("month", "mau", "mean_dau")
    conversion = conversion_rates(daily_counts, "month").selectExpr(
        "month_start AS month", "click_conversion", "contact_conversion"
    )
    cohort_month = period_start(F.col("cohort_date"), "month").alias("month")
    monthly_retention = (
        compute_retention_at(retention, by=[cohort_month])
        .groupBy("month")
        .agg(
            *(
                F.expr(
                    f"max(retention_rate) FILTER (WHERE days_since_cohort = {day}) AS retention_d{day}"
                )
                for day in HEADLINE_DAYS
            )
        )
    )
    return active_users.join(conversion, "month", "left").join(
        monthly_retention, "month", "left"
    )


def top_listings(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top listings per category, ranked by users who made contact, then by users who clicked."""
    engagement_metrics = {
        "n_contacting": CONTACT,
        "n_clicking": CLICK,
        "n_favoriting": FAVORITE,
    }
    listings = (
        get_identified_events(events)
        .filter(
            F.col("event_type").isin(*engagement_metrics.values())
            & (F.col("listing_id") != NIL_UUID)
        )
        .groupBy("category", "listing_id", "user")
        .agg(
            *take(
                event_flag_measure(name, event_type)
                for name, event_type in engagement_metrics.items()
            )
        )
        .groupBy("category", "listing_id")
        .agg(*(F.count_if(name).alias(name) for name in engagement_metrics))
    )
    # Filtering on row_number lets Spark keep only each task's top N rows per category before the shuffle.
    rank_window = Window.partitionBy("category").orderBy(
        F.desc("n_contacting"), F.desc("n_clicking"), "listing_id"
    )
    ranked_listings = listings.select(
        "category",
        F.row_number().over(rank_window).alias("place"),
        "listing_id",
        *engagement_metrics,
    )
    return ranked_listings.filter(F.col("place") <= top_n)


def compute_seasonality(events: DataFrame) -> DataFrame:
    """Compute views per day and click rate by section, month, weekday and hour."""
    hourly_counts = (
        events.groupBy(
            "section",
            event_date().alias("event_date"),
            F.hour("event_timestamp").alias("hour_of_day"),
        )
        .agg(*take(FUNNEL_COUNTS))
        .withColumns(
            {
                "month_no": F.month("event_date"),
                "weekday_name": weekday_name("event_date"),
            }
        )
    )
    group_columns = ["section", "month_no", "weekday_name"]
    n_days = F.size(
        F.collect_set("event_date").over(Window.partitionBy(*group_columns))
    )
    return (
        hourly_counts.withColumn("n_days", n_days)
        .groupBy(*group_columns, "hour_of_day", "n_days")
        .agg(
            F.expr("sum(n_page_views) AS n_page_views"),
            F.expr("sum(n_clicks) AS n_clicks"),
            F.expr("sum(n_page_views) / n_days AS views_per_day"),
            F.expr("try_divide(sum(n_clicks), sum(n_page_views)) AS ctr"),
        )
    )


def detect_kpi_anomalies(
    events: DataFrame, lookback_weeks: int = 4, tolerance: float = 0.5
) -> DataFrame:
    """Flag days whose relative deviation from the trailing same-weekday median exceeds ``tolerance``."""
    count_measures = [
        event_count_measure("page_views", PAGE_VIEW),
        event_count_measure("clicks", CLICK),
        event_count_measure("contacts", CONTACT),
    ]
    daily_kpis = events.groupBy(event_date().alias("event_date")).agg(
        F.count_distinct(tracked_user_id()).alias("users"), *take(count_measures)
    )
    time_series = fill_missing_dates(daily_kpis, "event_date").unpivot(
        "event_date", None, "metric", "observed"
    )
    weekday_window = Window.partitionBy("metric", F.weekday("event_date")).orderBy(
        "event_date"
    )
    trailing_values = F.sort_array(
        F.collect_list("observed").over(weekday_window.rowsBetween(-lookback_weeks, -1))
    )
    median = (
        F.get("earlier", (lookback_weeks - 1) // 2)
        + F.get("earlier", lookback_weeks // 2)
    ) / 2
    baseline = F.when(F.size("earlier") == lookback_weeks, median)
    observed = F.col("observed")
    alert = (
        F.when(observed < baseline * (1 - tolerance), "drop")
        .when(observed > baseline * (1 + tolerance), "spike")
        .otherwise("none")
    )
    return (
        time_series.withColumn("earlier", trailing_values)
        .withColumns({"baseline": baseline, "alert": alert})
        .drop("earlier")
    )
