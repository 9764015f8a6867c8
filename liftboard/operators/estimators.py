"""A/B test estimators beyond the user click rate: ratio metrics, bucketing, winsorization and CUPED."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftboard.functions.dates import date_bitmap_count, date_bitmap_agg, event_date
from liftboard.functions.distributions import normal_p_value, t_p_value
from liftboard.functions.ids import analysis_id, md5_uint32
from liftboard.functions.inference import SampleStats, welch_t_test
from liftboard.functions.measures import FUNNEL_COUNTS, merge
from liftboard.operators.reshape import pivot_arms
from liftboard.operators.units import UNIT_KEY
from liftboard.operators.windows import get_pre_period_events
from liftboard.vocabulary import ARMS, CLICK


def _compute_arm_moments(
    histogram: DataFrame, by: Sequence[str], *value_cols: str
) -> DataFrame:
    """Compute ``n``, and ``mean_<value>`` and ``variance_<value>`` for each value column, pivoted by arm.

    ``histogram`` is a small frequency table with a ``count`` column. Values are shifted by the arm's minimum
    so that a constant column has a variance of exactly zero, with no floating-point error.
    """
    arm_window = Window.partitionBy(*by, "experiment_group")
    shifted = histogram.withColumns(
        {
            f"{name}_excess": F.col(name) - F.min(name).over(arm_window)
            for name in value_cols
        }
    )
    aggregates = [F.sum("count").alias("n")]
    for name in value_cols:
        sum_of_squares = f"sum(count * pow({name}_excess, 2)) - pow(sum(count * {name}_excess), 2) / sum(count)"
        aggregates += [
            F.expr(f"sum(count * {name}) / sum(count) AS mean_{name}"),
            F.expr(
                f"try_divide(greatest({sum_of_squares}, 0), sum(count) - 1) AS variance_{name}"
            ),
        ]
    return pivot_arms(shifted.groupBy(*by, "experiment_group").agg(*aggregates), by)


def _get_arm_samples(value_col: str) -> list[SampleStats]:
    return [
        SampleStats(
            *(
                F.col(f"{stat}_{arm}")
                for stat in ("n", f"mean_{value_col}", f"variance_{value_col}")
            )
        )
        for arm in ARMS
    ]


def _welch_test_columns(value_col: str) -> list[Column]:
    control, treatment = _get_arm_samples(value_col)
    t, dof = welch_t_test(control, treatment)
    return [
        control.mean.alias("mean_control"),
        treatment.mean.alias("mean_treatment"),
        t.alias("t"),
        dof.alias("dof"),
        t_p_value(t, dof).alias("p_value"),
    ]


def compute_event_ratios(units: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute clicks per view and contacts per click for each arm, as ratios of event totals."""
    totals = units.groupBy(*by, "experiment_group").agg(
        F.count("*").alias("n_units"), *merge(FUNNEL_COUNTS)
    )
    return totals.withColumns(
        {
            "clicks_per_view": F.try_divide("n_clicks", "n_page_views"),
            "contacts_per_click": F.try_divide("n_contacts", "n_clicks"),
        }
    )


def ratio_test(
    units: DataFrame,
    by: Sequence[str] = (),
    numerator: str = "n_clicks",
    denominator: str = "n_page_views",
) -> DataFrame:
    """Test a ratio of event totals with the delta method, since the randomisation unit is the user, not the event."""
    arm_keys = [*by, "experiment_group"]
    histogram = units.groupBy(
        *arm_keys, F.col(numerator).alias("c"), F.col(denominator).alias("v")
    ).count()
    totals = histogram.groupBy(*arm_keys).agg(
        F.expr("sum(count) AS n"),
        F.expr("double(sum(count * c)) AS total_c"),
        F.expr("double(sum(count * v)) AS total_v"),
    )
    # Sum squared residuals directly: the expanded form suffers catastrophic cancellation if the arm contains a crawler.
    residuals = (
        histogram.join(totals, arm_keys)
        .groupBy(*totals.columns)
        .agg(
            F.expr(
                "sum(count * pow(try_divide(c * total_v - v * total_c, total_v), 2)) AS squares"
            )
        )
    )
    per_arm = residuals.selectExpr(
        *arm_keys,
        "try_divide(total_c, total_v) AS ratio",
        "try_divide(n * squares, (n - 1) * pow(total_v, 2)) AS variance",
    )
    std_error = F.expr("sqrt(variance_control + variance_treatment)")
    z = F.try_divide(F.expr("ratio_treatment - ratio_control"), std_error)
    result_cols = {"std_error": std_error, "z": z, "p_value": normal_p_value(z)}
    comparison = pivot_arms(per_arm, by).withColumns(result_cols)
    return comparison.select(*by, "ratio_control", "ratio_treatment", *result_cols)


def bucketed_test(
    units: DataFrame, by: Sequence[str] = (), num_buckets: int = 100
) -> DataFrame:
    """Hash units into buckets and compare bucket-level click rates with Welch's t-test."""
    bucket = (md5_uint32(F.col("analysis_id")) % num_buckets).alias("bucket")
    rates = units.groupBy(*by, "experiment_group", bucket).agg(
        F.avg("had_click").alias("rate")
    )
    return _compute_arm_moments(rates.withColumn("count", F.lit(1)), by, "rate").select(
        *by,
        *(F.expr(f"int(coalesce(n_{arm}, 0)) AS buckets_{arm}") for arm in ARMS),
        *_welch_test_columns("rate"),
    )


def winsorized_clicks_test(
    units: DataFrame, by: Sequence[str] = (), percentile: int = 99
) -> DataFrame:
    """Compare clicks per unit with Welch's t-test, after capping counts at a percentile pooled across both arms."""
    cap_col = f"p{percentile}_clicks"
    # N clicks yield at most about sqrt(2N) distinct counts, so the window partitions below stay small.
    histogram = units.groupBy(*by, "experiment_group", "n_clicks").count()
    group_window = Window.partitionBy(*by)
    reaches_percentile = (
        F.sum("count").over(group_window.orderBy("n_clicks")) * 100
        >= F.sum("count").over(group_window) * percentile
    )
    winsorized = (
        histogram.withColumn("reached", reaches_percentile)
        .withColumn(
            cap_col, F.expr("min(IF(reached, n_clicks, NULL))").over(group_window)
        )
        .withColumn(
            "n_lowered",
            F.expr(f"sum(IF(n_clicks > {cap_col}, count, 0))").over(group_window),
        )
        .withColumn("clicks", F.least("n_clicks", cap_col))
    )
    keys = [*by, cap_col, "n_lowered"]
    return _compute_arm_moments(winsorized, keys, "clicks").select(
        *keys, *_welch_test_columns("clicks")
    )


def count_pre_period_click_days(
    events: DataFrame, experiments: DataFrame, days: int
) -> DataFrame:
    """Count distinct click dates in the ``days`` before each experiment, per experiment and user, as ``x``."""
    clicks = get_pre_period_events(
        events.filter(F.col("event_type") == CLICK), experiments, days
    )
    click_days = date_bitmap_count(date_bitmap_agg(event_date(), days + 1), days + 1)
    return clicks.groupBy(analysis_id().alias("analysis_id"), "experiment_id").agg(
        click_days.alias("x")
    )


def estimate_cuped_effect(units: DataFrame, covariate: DataFrame) -> DataFrame:
    """Estimate the effect on the click rate with and without variance reduction from pre-period behaviour.

    Uses CUPED (Deng et al., 2013). ``covariate`` is the output of :func:`count_pre_period_click_days`.
    """
    histogram = (
        units.join(covariate, list(UNIT_KEY), "left")
        .groupBy(
            "experiment_id",
            "experiment_group",
            F.expr("coalesce(x, 0) AS x"),
            F.expr("had_click AS raw"),
        )
        .count()
    )
    experiment_window = Window.partitionBy("experiment_id")

    def weighted_sum(expr: str) -> Column:
        return F.expr(f"sum(count * {expr})").over(experiment_window)

    adjusted = (
        histogram.withColumn(
            "centred_x", F.col("x") - weighted_sum("x") / weighted_sum("1")
        )
        .withColumn(
            "theta",
            F.try_divide(
                weighted_sum("centred_x * raw"), weighted_sum("centred_x * centred_x")
            ),
        )
        .fillna(0.0, ["theta"])
        .withColumn("adjusted", F.expr("raw - theta * x"))
    )
    result_cols = {}
    for outcome in ("raw", "adjusted"):
        control, treatment = _get_arm_samples(outcome)
        result_cols[f"{outcome}_effect"] = treatment.mean - control.mean
        result_cols[f"{outcome}_std_error"] = F.sqrt(
            control.variance_of_mean + treatment.variance_of_mean
        )
    keys = ["experiment_id", "theta"]
    return (
        _compute_arm_moments(adjusted, keys, "raw", "adjusted")
        .withColumns(result_cols)
        .select(*keys, *result_cols)
    )


def compare_session_and_user_rates(
    session_units: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare the observed user click rate with the rate expected if sessions were independent.

    A user with ``m`` sessions clicks at least once with probability ``1 - (1 - p)**m``. This saturates
    as ``p`` grows, which is why user-level lift is smaller than the corresponding session-level lift.
    """
    arm_keys = [*by, "experiment_group"]
    # N sessions yield at most about sqrt(2N) distinct per-user counts, so the window partitions stay small.
    histogram = session_units.groupBy(*arm_keys, F.col("n_sessions").alias("m")).agg(
        F.count("*").alias("units"),
        F.expr("count_if(n_clicked_sessions > 0) AS clickers"),
        F.sum("n_clicked_sessions").alias("clicked_sessions"),
    )
    arm_window = Window.partitionBy(*arm_keys)
    p = F.sum("clicked_sessions").over(arm_window) / F.expr("sum(units * m)").over(
        arm_window
    )
    return (
        histogram.withColumn("p", p)
        .groupBy(*arm_keys)
        .agg(
            F.expr("sum(units) AS n_units"),
            F.expr("sum(units * m) AS n_sessions"),
            F.expr("max(p) AS session_rate"),
            F.expr("sum(clickers) / sum(units) AS user_rate"),
            F.expr(
                "greatest(sum(units * (1 - pow(1 - p, m))) / sum(units), max(p)) AS expected_user_rate"
            ),
        )
    )
