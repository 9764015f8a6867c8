"""Analyze an experiment's treatment effect over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftboard.functions.dates import SECONDS_PER_DAY, seconds_between
from liftboard.functions.inference import (
    is_significant,
    pooled_rate,
    pooled_variance,
    pooled_z,
)
from liftboard.functions.measures import (
    CLICKED,
    EVENT_COUNT,
    FIRST_EVENT,
    LAST_EVENT,
    first_timestamp_measure,
    max_measure,
    last_timestamp_measure,
    merge,
    to_rollup_measures,
    take,
)
from liftboard.operators import units
from liftboard.operators.bounds import broadcast_if_small
from liftboard.operators.readout import (
    click_rate_test,
    click_proportions,
    count_per_arm,
)
from liftboard.operators.skew import find_hot_keys, salted_join
from liftboard.operators.staging import BROWSER_ID_COLUMNS
from liftboard.operators.units import BROWSER_KEY, UNIT_KEY
from liftboard.operators.windows import (
    get_experiment_events,
    join_experiments_by_section,
)
from liftboard.settings import DESIGN, Design
from liftboard.sources.scratch import materialize
from liftboard.vocabulary import ARMS, CLICK

_RATE_COLUMNS = ("n_control", "n_treatment", "ctr_control", "ctr_treatment")
_PERIODS = ("before", "during", "after")
_AFTER_PERIOD_CONDITION = "{0} >= starts_at AND {0} > ends_at"


def compare_arms_by_period(
    events: DataFrame, assignments: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Compare the arms before, during and after the test, using the units active in each period.

    A difference before the test indicates assignment bias; a difference after it indicates a carryover effect.
    """
    # One column per period keeps the joins at one row per browser: null if inactive, otherwise whether it clicked.
    # Activity outside a window is derived from a browser's first and last timestamps, so only those join every experiment.
    boundary_measures = [
        FIRST_EVENT,
        LAST_EVENT,
        first_timestamp_measure("first_click_at", CLICK),
        last_timestamp_measure("last_click_at", CLICK),
    ]
    out_of_window_df = join_experiments_by_section(
        events.groupBy("section", *BROWSER_ID_COLUMNS).agg(*take(boundary_measures)),
        experiments,
    ).selectExpr(
        *BROWSER_KEY,
        "IF(first_event_at < starts_at, (first_click_at < starts_at) IS TRUE, NULL) AS before",
        f"IF({_AFTER_PERIOD_CONDITION.format('last_event_at')}, ({_AFTER_PERIOD_CONDITION.format('last_click_at')}) IS TRUE, NULL) AS after",
    )
    in_window_df = get_experiment_events(events, experiments).selectExpr(
        *BROWSER_KEY, f"event_type = '{CLICK}' AS during"
    )
    activity_df = out_of_window_df.unionByName(in_window_df, allowMissingColumns=True)
    period_outcomes = (
        F.struct(
            F.lit(name).alias("period"),
            units.arm_name(
                F.expr(f"bool_and(treated) FILTER (WHERE {name} IS NOT NULL)")
            ),
            F.max(name).alias("clicked"),
        )
        for name in _PERIODS
    )
    group_columns = ["experiment_id", "period"]
    counts = (
        units.aggregate_enrolled_browsers(
            activity_df, assignments, [max_measure(name) for name in _PERIODS]
        )
        .groupBy(*UNIT_KEY)
        .agg(F.array(*period_outcomes).alias("periods"))
        .select("experiment_id", F.inline("periods"))
        .filter("clicked IS NOT NULL")
        .groupBy(*group_columns)
        .agg(*count_per_arm(n="true", clickers="clicked"))
    )
    return click_rate_test(counts, group_columns).select(
        *group_columns, *_RATE_COLUMNS, "z", "p_value"
    )


def compute_weekly_lift(
    events: DataFrame, assignments: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Compute the lift for each week of the test and its change from week 1, to detect novelty effects."""
    # Clamp events at exactly ends_at into the last week so they do not start an extra one.
    clamped_timestamp = F.expr(
        "least(event_timestamp, ends_at - INTERVAL 1 MICROSECOND)"
    )
    week_no = (
        F.floor(
            seconds_between(F.col("starts_at"), clamped_timestamp)
            / (7 * SECONDS_PER_DAY)
        ).cast("int")
        + 1
    )
    events_with_week = get_experiment_events(events, experiments).withColumn(
        "week_no", week_no
    )
    unit_weeks = (
        units.aggregate_enrolled_browsers(
            events_with_week, assignments, [CLICKED], ["week_no"]
        )
        .groupBy(*UNIT_KEY, "week_no")
        .agg(F.bool_and("treated").alias("treated"), *merge([CLICKED]))
    )
    final_arm = units.arm_name(
        F.bool_and("treated").over(Window.partitionBy(*UNIT_KEY))
    )
    group_columns = ["experiment_id", "week_no"]
    counts = (
        unit_weeks.select("*", final_arm)
        .groupBy(*group_columns)
        .agg(*count_per_arm(n="true", clickers="clicked"))
    )
    first_week_lift = F.expr("max(IF(week_no = 1, lift_pct, NULL))").over(
        Window.partitionBy("experiment_id")
    )
    weekly_lift = click_rate_test(counts, group_columns).select(
        *group_columns, *_RATE_COLUMNS, "lift_pct"
    )
    return weekly_lift.withColumn("lift_change", F.col("lift_pct") - first_week_lift)


def compute_cumulative_readout(
    events: DataFrame, assignments: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Compute the cumulative sample size and z statistic as of the end of each day of the test.

    Units are counted on the dates of their first event and first click, then accumulated with running sums.
    """
    first_timestamp_measures = [
        FIRST_EVENT,
        first_timestamp_measure("first_click_at", CLICK),
    ]
    unit_first_dates = units.aggregate_units(
        get_experiment_events(events, experiments),
        assignments,
        first_timestamp_measures,
    ).selectExpr(
        "experiment_id",
        "experiment_group",
        "stack(2, false, date(first_event_at), true, date(first_click_at)) AS (is_click, as_of_date)",
    )
    daily_key = ["experiment_id", "as_of_date"]
    daily_counts = unit_first_dates.groupBy(*daily_key).agg(
        *count_per_arm(n="NOT is_click", clickers="is_click")
    )
    date_spine = experiments.selectExpr(
        "experiment_id",
        "explode(sequence(date(starts_at), date(ends_at))) AS as_of_date",
    )
    count_columns = [f"{name}_{arm}" for name in ("n", "clickers") for arm in ARMS]
    experiment_window = Window.partitionBy("experiment_id")
    running_totals = (
        date_spine.join(daily_counts, daily_key, "left")
        .fillna(0, count_columns)
        .select(
            *daily_key,
            *(
                F.sum(name).over(experiment_window.orderBy("as_of_date")).alias(name)
                for name in count_columns
            ),
            F.expr("sum(n_control + n_treatment)")
            .over(experiment_window)
            .alias("n_units"),
        )
    )
    return running_totals.filter("n_units > 0").select(
        *daily_key, *count_columns, pooled_z(*click_proportions()).alias("z")
    )


def sequential_test(
    cumulative_readout: DataFrame, experiments: DataFrame, design: Design = DESIGN
) -> DataFrame:
    """Compute always-valid p-values from :func:`compute_cumulative_readout`, so a test can be stopped on any day.

    Stopping at the first fixed-horizon p-value below ``alpha`` inflates the false positive rate severalfold. This
    uses the mixture sequential probability ratio test (Johari et al., 2017), tuned to the experiment's
    minimum detectable effect.
    """
    control, treatment = click_proportions()
    absolute_mde = F.col("mde_relative") * pooled_rate(control, treatment)
    variance_ratio = F.try_divide(
        F.pow(absolute_mde, 2), pooled_variance(control, treatment)
    )
    log_likelihood_ratio = (
        F.pow("z", 2) * variance_ratio / (variance_ratio + 1) - F.log1p(variance_ratio)
    ) / 2
    running_max_llr = F.max(log_likelihood_ratio).over(
        Window.partitionBy("experiment_id").orderBy("as_of_date")
    )
    p_values = cumulative_readout.join(
        broadcast_if_small(experiments), "experiment_id"
    ).select(
        "experiment_id",
        "as_of_date",
        F.expr("n_control + n_treatment AS n_units"),
        "z",
        F.exp(-F.greatest(running_max_llr, F.lit(0.0))).alias("anytime_p_value"),
    )
    return p_values.withColumn(
        "may_stop", is_significant(F.col("anytime_p_value"), design)
    )


def compute_post_exposure_rates(
    events: DataFrame, assignments: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Compute the click rate from each unit's first logged exposure onward, and count pre-exposure events."""
    experiment_events = get_experiment_events(events, experiments)
    last_timestamp_measures = [
        LAST_EVENT,
        last_timestamp_measure("last_click_at", CLICK),
    ]
    browser_activity = materialize(
        experiment_events.groupBy(*BROWSER_KEY).agg(
            *take([EVENT_COUNT, FIRST_EVENT, *last_timestamp_measures])
        )
    )
    browsers = materialize(
        units.aggregate_enrolled_browsers(
            browser_activity,
            assignments,
            to_rollup_measures([FIRST_EVENT, *last_timestamp_measures]),
        )
    )
    exposures = browsers.groupBy(*UNIT_KEY).agg(
        units.unit_arm(),
        F.min("assigned_at").alias("exposed_at"),
        *merge(last_timestamp_measures),
    )
    arm_key = ["experiment_id", "experiment_group"]
    totals = exposures.groupBy(*arm_key).agg(
        F.expr("count(*) AS n_units"),
        F.expr("count_if(last_event_at >= exposed_at) AS n_exposed"),
        F.expr("count_if(last_click_at >= exposed_at) AS n_exposed_clickers"),
    )
    hot_browser_keys = find_hot_keys(browser_activity, BROWSER_KEY, weight="n_events")
    pre_exposure_counts = (
        _get_pre_exposure_events(
            experiment_events, hot_browser_keys, browsers, exposures
        )
        .groupBy(*arm_key)
        .agg(F.count("*").alias("n_early_events"))
    )
    rates = totals.withColumn(
        "exposed_ctr", F.try_divide("n_exposed_clickers", "n_exposed")
    )
    return rates.join(pre_exposure_counts, arm_key, "left").fillna(
        0, ["n_early_events"]
    )


def _get_pre_exposure_events(
    events: DataFrame,
    hot_browser_keys: DataFrame | None,
    browsers: DataFrame,
    exposures: DataFrame,
) -> DataFrame:
    """Return events that precede their unit's exposure. The join is at event level, so hot keys need salting."""
    hot_unit_keys = find_hot_keys(browsers, UNIT_KEY)
    browser_exposures = salted_join(
        browsers, exposures, UNIT_KEY, BROWSER_KEY, hot_unit_keys, "inner"
    )
    pre_exposure_browsers = browser_exposures.filter("first_event_at < exposed_at")
    joined_df = salted_join(
        events,
        pre_exposure_browsers,
        BROWSER_KEY,
        ["event_timestamp"],
        hot_browser_keys,
        "inner",
    )
    return joined_df.filter("event_timestamp < exposed_at")
