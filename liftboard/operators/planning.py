"""Experiment planning from observed traffic: sample size, duration, payback, window audits and A/A tests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftboard.functions import inference
from liftboard.functions.dates import (
    SECONDS_PER_DAY,
    date_bitmap_count,
    date_bitmap_agg,
    date_bitmap_union_agg,
    event_date,
    seconds_between,
    weekday_name,
)
from liftboard.functions.distributions import normal_p_value
from liftboard.functions.ids import tracked_user_id
from liftboard.functions.inference import Proportion
from liftboard.functions.measures import (
    CLICKED,
    EVENT_SPAN,
    FUNNEL_COUNTS,
    event_count_measure,
    merge,
    take,
)
from liftboard.operators.windows import filter_baseline_events, get_pre_period_events
from liftboard.settings import DESIGN, ECONOMICS, Design, Economics, Experiment
from liftboard.vocabulary import CONTACT


def _aggregate_user_clicks(
    events: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Flag whether each user clicked. Events with no tracked user are grouped under a null ``user``."""
    return events.groupBy(*by, tracked_user_id().alias("user")).agg(
        *take([CLICKED]), *extra_aggs
    )


def _baseline_aggregates() -> list[Column]:
    return [
        F.count("user").alias("n_users"),
        F.expr(
            "try_divide(count_if(clicked AND user IS NOT NULL), count(user)) AS baseline_rate"
        ),
    ]


def _with_sample_size(
    df: DataFrame, mde_relative: Column | float, design: Design
) -> DataFrame:
    n_per_arm = inference.sample_size_per_arm(
        F.col("baseline_rate"), mde_relative, design
    )
    return df.withColumns({"n_per_arm": n_per_arm, "n_total": n_per_arm * 2})


def _with_duration(df: DataFrame, design: Design) -> DataFrame:
    days = F.try_divide("n_per_arm", F.col("mean_daily_users") * design.arm_share)
    return df.withColumns(
        {"days_needed": days, "planned_days": inference.planned_days(days, design)}
    )


def _payback_columns(
    extra_contacts_per_day: Column, economics: Economics
) -> dict[str, Column]:
    revenue = extra_contacts_per_day * economics.value_per_contact
    return {
        "extra_revenue_per_day": revenue,
        "payback_days": F.try_divide(F.lit(economics.cost), revenue),
    }


def plan_test(
    events: DataFrame,
    test: Experiment,
    design: Design = DESIGN,
    economics: Economics = ECONOMICS,
) -> DataFrame:
    """Return one row with a test's baseline, sample size, duration and payback at the minimum detectable effect."""
    history = filter_baseline_events(events, test, design).filter(
        F.col("section") == test.section
    )
    span_days = design.baseline_days + 1
    date_bitmap = date_bitmap_agg(event_date(), span_days).alias("dates")
    active_days = date_bitmap_count(F.col("dates"), span_days)
    traffic = _aggregate_user_clicks(
        history, [], date_bitmap, *take([event_count_measure("n_contacts", CONTACT)])
    ).agg(
        *_baseline_aggregates(),
        F.zeroifnull(F.sum(F.when(F.isnotnull("user"), active_days))).alias(
            "user_days"
        ),
        F.expr("coalesce(sum(n_contacts), 0) AS n_contacts"),
    )
    sample_size = _with_sample_size(traffic, test.mde_relative, design)
    plan = _with_duration(
        sample_size.withColumn(
            "mean_daily_users", F.col("user_days") / design.baseline_days
        ),
        design,
    )
    extra_contacts = F.col("n_contacts") / design.baseline_days * test.mde_relative
    return plan.withColumns(_payback_columns(extra_contacts, economics)).drop(
        "user_days", "n_contacts"
    )


def compute_sample_sizes(
    events: DataFrame,
    by: Sequence[str],
    mde_percents: Sequence[int] = (1, 2, 5, 10),
    design: Design = DESIGN,
) -> DataFrame:
    """Compute the sample size per arm for each segment and relative lift, using the segment's observed click rate."""
    segments = (
        _aggregate_user_clicks(events, by)
        .filter("user IS NOT NULL")
        .groupBy(*by)
        .agg(*_baseline_aggregates())
    )
    percent = F.explode(F.lit(list(mde_percents))).alias("mde_percent")
    return _with_sample_size(
        segments.select(*by, percent, "n_users", "baseline_rate"),
        F.col("mde_percent") / 100,
        design,
    )


def estimate_experiment_durations(
    events: DataFrame, experiments: DataFrame, design: Design = DESIGN
) -> DataFrame:
    """Estimate each experiment's required duration from pre-period traffic and check that its window is long enough."""
    history = get_pre_period_events(events, experiments, design.baseline_days)
    span_days = design.baseline_days + 1
    date_bitmap = date_bitmap_agg(event_date(), span_days).alias("dates")
    active_days = date_bitmap_count(F.col("dates"), span_days)
    days_with_users = date_bitmap_count(
        date_bitmap_union_agg(F.col("dates"), span_days), span_days
    )
    traffic = (
        _aggregate_user_clicks(history, ["experiment_id"], date_bitmap)
        .filter("user IS NOT NULL")
        .groupBy("experiment_id")
        .agg(
            *_baseline_aggregates(),
            (F.sum(active_days) / days_with_users).alias("mean_daily_users"),
        )
    )
    sample_sizes = _with_sample_size(
        experiments.join(traffic, "experiment_id", "left"),
        F.col("mde_relative"),
        design,
    )
    window_days = (
        seconds_between(F.col("starts_at"), F.col("ends_at")) / SECONDS_PER_DAY
    )
    return _with_duration(sample_sizes, design).select(
        "experiment_id",
        "baseline_rate",
        "mean_daily_users",
        "n_per_arm",
        "days_needed",
        "planned_days",
        (window_days >= F.col("planned_days")).alias("long_enough"),
    )


def estimate_payback(
    events: DataFrame,
    mde_relative: float,
    by: Sequence[str] = (),
    economics: Economics = ECONOMICS,
) -> DataFrame:
    """Estimate a redesign's payback period in days per section and segment, given a relative lift in clicks."""
    daily = events.groupBy("section", *by, event_date().alias("event_date")).agg(
        *take(FUNNEL_COUNTS)
    )
    section_days = F.size(
        F.collect_set("event_date").over(Window.partitionBy("section"))
    )
    rates = (
        daily.withColumn("n_days", section_days)
        .groupBy("section", *by, "n_days")
        .agg(*merge(FUNNEL_COUNTS))
        .selectExpr(
            "section",
            *by,
            "n_page_views / n_days AS views_per_day",
            "try_divide(n_clicks, n_page_views) AS ctr",
            "try_divide(n_contacts, n_clicks) AS contact_rate",
        )
    )
    clicks = F.col("views_per_day") * F.col("ctr") * mde_relative
    contacts = clicks * F.col("contact_rate")
    return rates.withColumns(
        {
            "extra_clicks_per_day": clicks,
            "extra_contacts_per_day": contacts,
            **_payback_columns(contacts, economics),
        }
    )


def audit_windows(windows: DataFrame, events: DataFrame) -> DataFrame:
    """Report the start and end weekdays, length and data coverage of each candidate window (end date exclusive)."""
    group_columns = [
        F.col("section").alias("event_section"),
        event_date().alias("event_date"),
    ]
    daily = events.groupBy(*group_columns).agg(
        F.count("*").alias("n_events"), *take(EVENT_SPAN)
    )
    in_window = F.expr(
        "section = event_section AND event_date >= start_date AND event_date < end_date"
    )
    coverage = (
        windows.join(daily, in_window, "left")
        .groupBy("window_id", "start_date", "end_date")
        .agg(
            F.expr("coalesce(sum(n_events), 0) AS n_events"),
            F.count("event_date").cast("int").alias("days_covered"),
            *merge(EVENT_SPAN),
        )
    )
    return coverage.withColumn("n_days", F.datediff("end_date", "start_date")).select(
        "window_id",
        weekday_name("start_date").alias("start_weekday"),
        weekday_name("end_date").alias("end_weekday"),
        "n_days",
        F.expr("n_days > 0 AND n_days % 7 = 0 AS whole_weeks"),
        "n_events",
        "days_covered",
        "first_event_at",
        "last_event_at",
        F.expr("n_days > 0 AND n_days = days_covered AS fully_covered"),
    )


def run_aa_tests(
    events: DataFrame, n_splits: int = 100, design: Design = DESIGN
) -> DataFrame:
    """Run A/A tests on salted hash splits of untreated users. The false positive rate should be about ``alpha``."""
    salts = F.explode(F.sequence(F.lit(1), F.lit(n_splits))).alias("salt")
    # The exploded user rows are aggregated map-side, so only counts per salt are shuffled.
    counts = (
        _aggregate_user_clicks(events, [])
        .filter("user IS NOT NULL")
        .select("user", "clicked", salts)
        .groupBy(
            "salt", "clicked", F.expr("md5(concat(salt, ':', user)) < '8' AS in_a")
        )
        .count()
    )
    conditions = {
        "n_a": "in_a",
        "n_b": "NOT in_a",
        "clickers_a": "clicked AND in_a",
        "clickers_b": "clicked AND NOT in_a",
    }
    all_splits = events.sparkSession.range(1).select(salts).join(counts, "salt", "left")
    totals = all_splits.groupBy("salt").agg(
        *(
            F.expr(f"sum(IF({condition}, count, 0)) AS {name}")
            for name, condition in conditions.items()
        )
    )
    z = inference.pooled_z(
        Proportion.of("clickers_a", "n_a"), Proportion.of("clickers_b", "n_b")
    )
    results = totals.withColumns({"z": z, "p_value": normal_p_value(z)})
    return results.withColumn(
        "significant", inference.is_significant(F.col("p_value"), design)
    )
