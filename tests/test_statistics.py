"""Test statistical results against independently calculated reference values."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from liftboard.functions import distributions, inference
from liftboard.operators import estimators, readout, segments, timeline
from liftboard.settings import DESIGN, Design
from tests.support import make_experiment, create_source_df


def approx_abs(value):
    return pytest.approx(value, abs=1e-6)


def evaluate_expression(spark, expression):
    return spark.range(1).select(expression).first()[0]


def units(spark, columns, *row_specs):
    """Build a units DataFrame from ``(count, arm, *values)`` tuples, where ``values`` correspond to ``columns``."""
    values_sql = ", ".join(map(repr, row_specs))
    return (
        spark.sql(
            f"FROM VALUES {values_sql} kinds(size, experiment_group, {columns}) SELECT *"
        )
        .selectExpr("*", "explode(array_repeat(1, size))")
        .withColumn("analysis_id", F.monotonically_increasing_id().cast("string"))
    )


def create_outcomes_df(spark, control, treatment):
    """Build a units DataFrame from each arm's ``(units, clickers, clickers with a contact)`` counts."""
    row_specs = []
    for arm, (n_units, n_clickers, n_contacters) in {
        "control": control,
        "treatment": treatment,
    }.items():
        row_specs += [
            (n_units - n_clickers, arm, 0, 0),
            (n_clickers - n_contacters, arm, 1, 0),
            (n_contacters, arm, 1, 1),
        ]
    return units(spark, "had_click, had_contact", *row_specs)


def create_arm_counts_df(spark, control, treatment):
    return readout.compute_arm_counts(create_outcomes_df(spark, control, treatment))


@pytest.mark.parametrize(
    "function, arguments, expected",
    [
        (distributions.normal_p_value, [-1.959964], 0.05),
        (distributions.normal_p_value, [0], 1.0),
        (distributions.normal_p_value, [1e6], 0.0),
        (distributions.normal_cdf, [1.281552], 0.9),
        (distributions.chi2_p_value, [3.841459, 1], 0.05),
        (distributions.chi2_p_value, [23.209251, 10], 0.01),
        (distributions.chi2_p_value, [1e12, 1], 0.0),
        (distributions.t_p_value, [1, 1], 0.5),
        (distributions.t_p_value, [-2.228139, 10], 0.05),
        (distributions.t_p_value, [0, 2.5], 1.0),
        (distributions.t_p_value, [1.959964, 1e8], 0.05),
    ],
)
def test_tail_probabilities(spark, function, arguments, expected):
    assert evaluate_expression(spark, function(*map(F.lit, arguments))) == approx_abs(
        expected
    )


def test_sample_size_and_duration(spark):
    assert (
        evaluate_expression(
            spark, inference.sample_size_per_arm(F.lit(0.35), 0.05, DESIGN)
        )
        == 15_612
    )
    assert (
        evaluate_expression(
            spark, inference.sample_size_per_arm(F.lit(0.35), 0.05, Design(power=0.8))
        )
        == 11_662
    )
    assert (
        evaluate_expression(
            spark, inference.sample_size_per_arm(F.lit(0.0), 0.05, DESIGN)
        )
        is None
    )
    durations = [
        evaluate_expression(spark, inference.planned_days(F.lit(days), DESIGN))
        for days in (1.3, 35.0, 35.1, None)
    ]
    assert durations == [28, 35, 42, None]


@pytest.mark.parametrize(
    "sizes, chi2, p_value, mismatch",
    [((530, 470), 3.6, 0.057780, False), ((540, 460), 6.4, 0.011412, True)],
)
def test_sample_ratio_mismatch(spark, sizes, chi2, p_value, mismatch):
    row = readout.srm_test(
        create_arm_counts_df(spark, *((n, 0, 0) for n in sizes))
    ).first()
    assert (row.chi2, row.p_value, row.mismatch) == (
        approx_abs(chi2),
        approx_abs(p_value),
        mismatch,
    )


def test_click_rate_z_test_matches_reference_and_is_symmetric(spark):
    row = readout.click_rate_test(
        create_arm_counts_df(spark, (1000, 350, 0), (1000, 392, 0))
    ).first()
    assert (row.z, row.p_value, row.lift_pct) == approx_abs((1.944115, 0.051882, 12))
    assert (row.ci_low, row.ci_high) == approx_abs((-0.000302, 0.084302))
    assert not row.significant

    swapped_row = readout.click_rate_test(
        create_arm_counts_df(spark, (1000, 392, 0), (1000, 350, 0))
    ).first()
    assert (swapped_row.z, swapped_row.p_value) == approx_abs((-row.z, row.p_value))


def test_guardrail_is_violated_only_by_decrease(spark):
    decrease = readout.guardrail_test(
        create_arm_counts_df(spark, (1000, 350, 63), (1000, 392, 45))
    ).first()
    increase = readout.guardrail_test(
        create_arm_counts_df(spark, (1000, 392, 45), (1000, 350, 63))
    ).first()
    assert (decrease.z, decrease.p_value, increase.p_value) == approx_abs(
        (-2.514185, 0.011931, 0.011931)
    )
    assert (decrease.violated, increase.violated) == (True, False)


def test_wilson_intervals(spark):
    intervals_df = readout.compute_wilson_intervals(
        create_outcomes_df(spark, (1000, 350, 350), (10, 0, 0))
    )
    bounds = {
        (row.experiment_group, row.metric): (row.ci_low, row.ci_high)
        for row in intervals_df.collect()
    }
    assert bounds["control", "ctr"] == approx_abs((0.321063, 0.380085))
    assert bounds["treatment", "ctr"] == (0.0, approx_abs(0.277533))
    assert bounds["control", "contact_rate"][1] == 1.0
    assert bounds["treatment", "contact_rate"] == (None, None)


@pytest.mark.parametrize(
    "control, treatment, dof, chi2, p_value",
    [
        ([30, 20], [20, 30], 1, 3.24, 0.071861),
        ([10, 20, 30], [20, 20, 20], 2, 5.333333, 0.069483),
        ([30], [20], 0, 0, 1),
        ([30, 20], [0, 0], 0, 0, 1),
    ],
)
def test_covariate_balance(spark, control, treatment, dof, chi2, p_value):
    contingency_table = {"control": control, "treatment": treatment}
    row_specs = [
        (n, arm, level)
        for arm, sizes in contingency_table.items()
        for level, n in enumerate(sizes)
    ]
    row = segments.balance_test(
        units(spark, "region", *row_specs), dimensions=["region"]
    ).first()
    assert (row.dof, row.chi2, row.p_value, row.balanced) == (
        dof,
        approx_abs(chi2),
        approx_abs(p_value),
        True,
    )


def test_shares_use_half_even_rounding(spark):
    row_specs = [(5, "control", "a"), (7, "control", "b"), (1988, "control", "c")]
    shares_df = segments.compute_arm_composition(
        units(spark, "region", *row_specs), dimensions=["region"]
    )
    assert {row.level: row.share for row in shares_df.collect()} == {
        "a": 0.002,
        "b": 0.004,
        "c": 0.994,
    }


@pytest.mark.parametrize(
    "control, treatment, reason, decision",
    [
        ((0, 0, 0), (0, 0, 0), "no_units", "hold"),
        ((1000, 300, 60), (1200, 600, 120), "split_mismatch", "invalid"),
        ((1000, 300, 90), (1000, 400, 40), "guardrail", "hold"),
        ((1000, 300, 60), (1000, 320, 64), "not_significant", "hold"),
        ((1000, 0, 0), (1000, 0, 0), "not_significant", "hold"),
        ((1000, 400, 80), (1000, 300, 60), "negative", "hold"),
        ((9000, 8000, 800), (9000, 8200, 820), "below_mde", "hold"),
        ((1000, 0, 0), (1000, 50, 5), "below_mde", "hold"),
        ((1000, 300, 60), (1000, 400, 80), "win", "ship"),
    ],
)
def test_experiment_decisions(spark, control, treatment, reason, decision):
    row = readout.evaluate_experiments(
        create_arm_counts_df(spark, control, treatment), mde_relative=0.05
    ).first()
    assert (row.reason, row.decision) == (reason, decision)


def test_welch_after_winsorizing_outlier(spark):
    row_specs = [
        (50, "control", 0),
        (50, "control", 2),
        (25, "treatment", 0),
        (74, "treatment", 2),
        (1, "treatment", 9999),
    ]
    row = estimators.winsorized_clicks_test(
        units(spark, "n_clicks", *row_specs)
    ).first()
    assert (row.p99_clicks, row.n_lowered, row.mean_control, row.mean_treatment) == (
        2,
        1,
        1.0,
        1.5,
    )
    assert (row.t, row.dof) == approx_abs(
        (0.5 / (1.75 / 99) ** 0.5, 99 * 1.75**2 / 1.5625)
    )


def test_welch_is_undefined_for_zero_variance(spark):
    row = estimators.winsorized_clicks_test(
        units(spark, "n_clicks", (7, "control", 3), (9, "treatment", 5))
    ).first()
    assert (row.t, row.dof, row.p_value) == (None, None, None)


def test_ratio_test_is_undefined_when_clicks_are_proportional_to_views(spark):
    row_specs = [
        (3, arm, clicks, 49 * clicks)
        for arm in ("control", "treatment")
        for clicks in (1, 7)
    ]
    row = estimators.ratio_test(
        units(spark, "n_clicks, n_page_views", *row_specs)
    ).first()
    assert (row.std_error, row.z) == (0.0, None)


def test_daily_peeking_inflates_false_positive_rate_without_sequential_testing(spark):
    n_experiments, n_days, daily_users = 400, 28, 500
    cumulative_clickers = (
        np.random.default_rng(0)
        .binomial(daily_users, 0.35, (n_experiments, n_days, 2))
        .cumsum(axis=1)
    )
    daily_records = [
        {
            "experiment_id": str(experiment_id),
            "as_of_date": day,
            "n": (day + 1) * daily_users,
            "a": a,
            "b": b,
        }
        for experiment_id in range(n_experiments)
        for day, (a, b) in enumerate(cumulative_clickers[experiment_id])
    ]
    cumulative_df = (
        spark.createDataFrame(pa.Table.from_pylist(daily_records))
        .selectExpr(
            "*",
            "n AS n_control",
            "n AS n_treatment",
            "a AS clickers_control",
            "b AS clickers_treatment",
        )
        .withColumn("z", inference.pooled_z(*readout.click_proportions()))
    )
    experiments_df = create_source_df(
        spark, "experiments", [make_experiment(str(i)) for i in range(n_experiments)]
    )
    rows = timeline.sequential_test(cumulative_df, experiments_df).collect()
    assert (
        len({row.experiment_id for row in rows if abs(row.z) > DESIGN.z_alpha})
        > 0.2 * n_experiments
    )
    assert (
        len({row.experiment_id for row in rows if row.may_stop})
        < DESIGN.alpha * n_experiments
    )
