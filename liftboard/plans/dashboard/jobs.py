"""Jobs for the product-health dashboard. Unless noted otherwise, each covers one section (realty by default)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard.operators import (
    audience,
    cohorts,
    filters,
    marts,
    sessions,
    staging,
    traffic,
)
from liftboard.plans.models import lineage
from liftboard.sources import tables
from liftboard.sources.inputs import Sources
from liftboard.sources.schemas import DIMENSIONS
from liftboard.sources.warehouse import ReportSpec, Warehouse
from liftboard.vocabulary import REALTY


def _stage_events(spark: SparkSession, source: str, section: str) -> DataFrame:
    return staging.stage_section(Sources(spark, source).events, section)


def _load_retention_mart(
    spark: SparkSession, source: str, section: str, stored_in: str | None
) -> DataFrame:
    if not stored_in:
        return marts.retention_mart(_stage_events(spark, source, section))
    if section != REALTY:
        raise ValueError(
            f"only the cohorts of {REALTY} are stored, not those of {section}"
        )
    return lineage.read_current(
        Sources(spark, source), Warehouse(spark, stored_in), tables.MART_RETENTION
    )


def realty_dashboard_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the realty marts and the report tables for the three dashboard tabs; return the monthly KPIs."""
    warehouse = Warehouse(spark, target)
    events, daily_mart, retention_mart = lineage.build(
        Sources(spark, source),
        warehouse,
        lineage.REALTY_EVENTS,
        lineage.DASHBOARD,
        lineage.RETENTION,
    )
    kpis, _, _ = warehouse.store_reports(
        ReportSpec(
            "dashboard_kpis",
            "Monthly KPIs",
            traffic.compute_monthly_kpis(events, daily_mart, retention_mart),
        ),
        ReportSpec(
            "dashboard_visits",
            "Page views by dimension",
            traffic.visit_distribution(daily_mart),
        ),
        ReportSpec(
            "dashboard_detail",
            "Users and events per day and category",
            traffic.compute_daily_detail(events, ["category"]),
        ),
    )
    return kpis


def daily_active_users(
    spark: SparkSession, source: str, section: str = REALTY
) -> DataFrame:
    """Count daily active users in total and by category, region, device and user type."""
    return audience.count_daily_users(_stage_events(spark, source, section))


def mau_stickiness(
    spark: SparkSession, source: str, section: str = REALTY
) -> DataFrame:
    """Compute monthly active users and stickiness (average DAU / MAU) per region."""
    return audience.count_monthly_users(
        _stage_events(spark, source, section), ["region"]
    ).filter("mau > 0")


def rolling_active_users(
    spark: SparkSession, source: str, section: str = REALTY
) -> DataFrame:
    """Count active users for each day over rolling 1-, 7- and 30-day windows."""
    active_users = audience.count_rolling_users(_stage_events(spark, source, section))
    return active_users.withColumn("stickiness", F.try_divide("dau", "mau"))


def weekly_user_flows(
    spark: SparkSession, source: str, section: str = REALTY
) -> DataFrame:
    """Compute weekly growth accounting: new, retained, resurrected and churned users."""
    return audience.compute_weekly_growth_accounting(
        _stage_events(spark, source, section)
    )


def approx_active_users(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store a distinct-count sketch per day and category, and estimate WAU and MAU from the sketches alone."""
    sketches = audience.build_daily_sketches(_stage_events(spark, source, REALTY))
    return audience.estimate_users_from_sketches(
        Warehouse(spark, target).store(tables.DAILY_USER_SKETCHES, sketches)
    )


def approx_activity_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate quantiles of monthly activity per user for every section."""
    return audience.compute_activity_quantiles(Sources(spark, source).events)


def retention_d7_d30(
    spark: SparkSession,
    source: str,
    section: str = REALTY,
    stored_in: str | None = None,
) -> DataFrame:
    """Compute overall day-7 and day-30 retention, using only cohorts old enough to have reached that day."""
    return cohorts.compute_headline_retention(
        _load_retention_mart(spark, source, section, stored_in)
    )


def churn_curve(
    spark: SparkSession,
    source: str,
    section: str = REALTY,
    stored_in: str | None = None,
) -> DataFrame:
    """Compute each cohort's churn curve: the share of users inactive on each subsequent day, with no gaps."""
    return cohorts.churn_curve(_load_retention_mart(spark, source, section, stored_in))


def segment_retention(
    spark: SparkSession, source: str, section: str = REALTY
) -> DataFrame:
    """Compare day-7 and day-30 retention by first-visit segment and whether the user clicked that day."""
    return cohorts.compute_segment_retention(_stage_events(spark, source, section))


def time_to_first_contact(spark: SparkSession, source: str) -> DataFrame:
    """Measure seller contact conversion and time to first contact per weekly cohort, for every section."""
    return cohorts.compute_time_to_first_contact(Sources(spark, source).events)


def conversion_rates(
    spark: SparkSession, source: str, section: str = REALTY
) -> DataFrame:
    """Compute weekly view-to-click and click-to-contact conversion rates for each category."""
    daily_counts = traffic.compute_daily_counts(
        _stage_events(spark, source, section), ["category"]
    )
    return traffic.conversion_rates(daily_counts, "week", ["category"])


def visit_distribution(
    spark: SparkSession, source: str, section: str = REALTY
) -> DataFrame:
    """Compute the distribution of page views by category, region, device, user type and weekday."""
    return traffic.visit_distribution(
        traffic.compute_daily_counts(_stage_events(spark, source, section), DIMENSIONS)
    )


def session_funnel(
    spark: SparkSession, source: str, section: str = REALTY
) -> DataFrame:
    """Compute the view-click-contact session funnel, segmented by search and filter usage."""
    return sessions.compute_session_funnel(_stage_events(spark, source, section))


def top_listings(spark: SparkSession, source: str, section: str = REALTY) -> DataFrame:
    """Return the top ten listings per category, ranked by the number of users who contacted the seller."""
    return traffic.top_listings(_stage_events(spark, source, section))


def period_metrics(
    spark: SparkSession, source: str, section: str = REALTY
) -> DataFrame:
    """Compute the dashboard metrics for every saved filter at its own grain."""
    saved_filters = Sources(spark, source).read("dashboard_filters")
    return filters.compute_saved_filter_metrics(
        _stage_events(spark, source, section), saved_filters
    )


def dashboard_filter_totals(
    spark: SparkSession, source: str, section: str = REALTY
) -> DataFrame:
    """Precompute monthly totals for every combination of the dashboard's four filters."""
    return filters.build_monthly_cube(_stage_events(spark, source, section))


def traffic_seasonality(spark: SparkSession, source: str) -> DataFrame:
    """Profile every section's traffic and click rate by month, weekday and hour."""
    return traffic.compute_seasonality(Sources(spark, source).events)


def kpi_alerts(spark: SparkSession, source: str, section: str = REALTY) -> DataFrame:
    """Flag anomalies in daily users, views, clicks or contacts relative to the baseline for that weekday."""
    return traffic.detect_kpi_anomalies(_stage_events(spark, source, section))
