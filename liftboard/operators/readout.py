"""Core experiment readout: sample ratio mismatch (SRM) check, primary metric, guardrail and decision.

:func:`compute_arm_counts` aggregates units to six counts per group, from which every test is derived.
``by`` lists the grouping columns, such as ``["experiment_id"]``, and is empty for a single experiment.

The click rate is the share of *users* who click, and the contact rate is the share of clickers who also
contact a seller, regardless of event order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftboard.functions import inference
from liftboard.functions.distributions import chi2_p_value, normal_cdf, normal_p_value
from liftboard.functions.inference import Proportion
from liftboard.settings import DESIGN, Design
from liftboard.vocabulary import ARMS

_COUNT_CONDITIONS = {
    "n": "true",
    "clickers": "had_click = 1",
    "contacters": "had_click = 1 AND had_contact = 1",
}


def count_per_arm(**conditions: str) -> list[Column]:
    """Build the conditional counts ``name_control`` and ``name_treatment`` for each ``name=condition``."""
    return [
        F.expr(f"count_if(experiment_group = '{arm}' AND {condition}) AS {name}_{arm}")
        for name, condition in conditions.items()
        for arm in ARMS
    ]


def compute_arm_counts(units: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count units, clickers and clickers who made contact, with separate columns for each arm."""
    return units.groupBy(*by).agg(*count_per_arm(**_COUNT_CONDITIONS))


def compute_experiment_counts(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return arm counts and ``mde_relative`` for every registered experiment, including those without units."""
    combined = units.unionByName(
        experiments.select("experiment_id", "mde_relative"), allowMissingColumns=True
    )
    return combined.groupBy("experiment_id").agg(
        F.max("mde_relative").alias("mde_relative"), *count_per_arm(**_COUNT_CONDITIONS)
    )


def click_proportions() -> list[Proportion]:
    """Return the click proportions for control and treatment, in that order."""
    return [Proportion.of(f"clickers_{arm}", f"n_{arm}") for arm in ARMS]


def _srm_test_columns() -> dict[str, Column]:
    chi2 = inference.even_split_chi2(F.col("n_control"), F.col("n_treatment"))
    return {"chi2": chi2, "p_value": chi2_p_value(chi2, 1)}


def _click_test_columns(design: Design) -> dict[str, Column]:
    control, treatment = click_proportions()
    z = inference.pooled_z(control, treatment)
    low, high = inference.wald_interval(control, treatment, design)
    return {
        "ctr_control": control.rate,
        "ctr_treatment": treatment.rate,
        "lift_pct": inference.lift_pct(control, treatment),
        "z": z,
        "p_value": normal_p_value(z),
        "ci_low": low,
        "ci_high": high,
    }


def _contact_test_columns() -> dict[str, Column]:
    control, treatment = (
        Proportion.of(f"contacters_{arm}", f"clickers_{arm}") for arm in ARMS
    )
    z = inference.pooled_z(control, treatment)
    return {
        "contact_rate_control": control.rate,
        "contact_rate_treatment": treatment.rate,
        "z": z,
        "p_value": normal_p_value(z),
    }


def _is_guardrail_violated(p_value_column: str, design: Design) -> Column:
    rate_decreased = F.expr("contact_rate_treatment < contact_rate_control")
    return inference.is_significant(F.col(p_value_column), design) & rate_decreased


def srm_test(
    counts: DataFrame, by: Sequence[str] = (), design: Design = DESIGN
) -> DataFrame:
    """Test for sample ratio mismatch. A significant deviation from an even split indicates broken randomization."""
    results = counts.select(*by, "n_control", "n_treatment").withColumns(
        _srm_test_columns()
    )
    return results.withColumn(
        "mismatch", inference.is_significant(F.col("p_value"), design)
    )


def click_rate_test(
    counts: DataFrame, by: Sequence[str] = (), design: Design = DESIGN
) -> DataFrame:
    """Run a two-sided z-test on the primary metric, with its lift and a confidence interval for the difference."""
    test_columns = _click_test_columns(design)
    results = counts.withColumns(test_columns).select(
        *by, "n_control", "n_treatment", *test_columns
    )
    return results.withColumn(
        "significant", inference.is_significant(F.col("p_value"), design)
    )


def guardrail_test(
    counts: DataFrame, by: Sequence[str] = (), design: Design = DESIGN
) -> DataFrame:
    """Test whether extra clicks fail to convert. Only a significant *decrease* in contact rate is a violation."""
    test_columns = _contact_test_columns()
    results = counts.withColumns(test_columns).select(
        *by, "clickers_control", "clickers_treatment", *test_columns
    )
    return results.withColumn("violated", _is_guardrail_violated("p_value", design))


def evaluate_experiments(
    counts: DataFrame, mde_relative: Column | float, design: Design = DESIGN
) -> DataFrame:
    """Add the SRM, click rate and guardrail tests, and a ``decision`` (ship, hold or invalid) with its ``reason``.

    To ship, the SRM and guardrail checks must pass, and the lift must be both significant and
    at least ``mde_relative``.
    """
    contact_columns = _contact_test_columns()
    results = counts.withColumns(
        {
            "srm_p_value": _srm_test_columns()["p_value"],
            **_click_test_columns(design),
            "contact_rate_control": contact_columns["contact_rate_control"],
            "contact_rate_treatment": contact_columns["contact_rate_treatment"],
            "guardrail_p_value": contact_columns["p_value"],
        }
    )
    reason = (
        F.when(F.expr("n_control + n_treatment = 0"), "no_units")
        .when(inference.is_significant(F.col("srm_p_value"), design), "split_mismatch")
        .when(_is_guardrail_violated("guardrail_p_value", design), "guardrail")
        .when(~inference.is_significant(F.col("p_value"), design), "not_significant")
        .when(F.col("z") < 0, "negative")
        .when(F.col("lift_pct") >= F.lit(mde_relative) * 100, "win")
        .otherwise("below_mde")
    )
    decision = F.expr(
        "CASE reason WHEN 'win' THEN 'ship' WHEN 'split_mismatch' THEN 'invalid' ELSE 'hold' END"
    )
    return results.withColumn("reason", reason).withColumn("decision", decision)


def power_and_mde(
    counts: DataFrame,
    mde_relative: Column | float,
    by: Sequence[str] = (),
    design: Design = DESIGN,
) -> DataFrame:
    """Compute the minimum detectable lift and the power for the planned lift, using the smaller arm's size."""
    n = F.least("n_control", "n_treatment")
    p = click_proportions()[0].rate
    std_error = F.nullif(F.sqrt(F.try_divide(p * (1 - p) * 2, n)), F.lit(0.0))
    return counts.select(
        *by,
        n.alias("n_per_arm"),
        p.alias("baseline_rate"),
        F.try_divide(std_error * design.z_detectable, p).alias("detectable_lift"),
        normal_cdf(F.try_divide(p * mde_relative, std_error) - design.z_alpha).alias(
            "power"
        ),
    )


def compute_arm_totals(units: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row of counts and rates per non-empty arm. Outcome columns may be boolean or 0/1."""
    clicked = F.col("had_click").cast("boolean")
    contacted = F.col("had_contact").cast("boolean")
    totals = units.groupBy(*by, "experiment_group").agg(
        F.count("*").alias("n_units"),
        F.count_if(clicked).alias("n_clickers"),
        F.count_if(clicked & contacted).alias("n_contacting_clickers"),
    )
    return totals.withColumns(
        {
            "ctr": F.try_divide("n_clickers", "n_units"),
            "contact_rate": F.try_divide("n_contacting_clickers", "n_clickers"),
        }
    )


def compute_wilson_intervals(
    units: DataFrame, by: Sequence[str] = (), design: Design = DESIGN
) -> DataFrame:
    """Return each arm's click and contact rates with Wilson intervals and error bar lengths for plotting."""
    metrics = compute_arm_totals(units, by).selectExpr(
        *by,
        "experiment_group",
        "stack(2, 'ctr', n_units, n_clickers, 'contact_rate', n_clickers, n_contacting_clickers)"
        " AS (metric, n, k)",
    )
    proportion = Proportion.of("k", "n")
    low, high = inference.wilson_interval(proportion, design)
    intervals = metrics.withColumns(
        {"rate": proportion.rate, "ci_low": low, "ci_high": high}
    )
    return intervals.selectExpr(
        "*", "rate - ci_low AS error_below", "ci_high - rate AS error_above"
    )
