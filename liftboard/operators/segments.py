"""Segment analysis by unit attributes: covariate balance checks and post-hoc exploration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftboard.functions.distributions import chi2_p_value, normal_p_value
from liftboard.functions.inference import Proportion, is_significant, chi2_term
from liftboard.operators.readout import (
    compute_arm_counts,
    click_rate_test,
    count_per_arm,
)
from liftboard.operators.reshape import dimension_level_array
from liftboard.settings import DESIGN, Design
from liftboard.vocabulary import ARMS

BALANCE_DIMENSIONS = ("device_type", "region", "is_registered", "user_type")
EXPLORED_DIMENSIONS = ("is_registered", "device_type")
TESTED_DIMENSIONS = (*EXPLORED_DIMENSIONS, "region")


def _explode_dimensions(units: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Explode each unit into one row per non-null dimension."""
    return units.select("*", F.inline(dimension_level_array(dimensions))).filter(
        "level IS NOT NULL"
    )


def crosstab(
    units: DataFrame, dimensions: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count units per level as ``n_<arm>``, adding ``total_<arm>`` and ``n_levels`` for the whole dimension."""
    cells = (
        _explode_dimensions(units, dimensions)
        .groupBy(*by, "dimension", "level")
        .agg(*count_per_arm(n="true"))
    )
    dimension_window = Window.partitionBy(*by, "dimension")
    totals = {f"total_{arm}": F.sum(f"n_{arm}").over(dimension_window) for arm in ARMS}
    return cells.withColumns(
        {**totals, "n_levels": F.count("*").over(dimension_window)}
    )


def compute_arm_composition(
    units: DataFrame,
    by: Sequence[str] = (),
    dimensions: Sequence[str] = BALANCE_DIMENSIONS,
) -> DataFrame:
    """Compute each level's share of each arm, to three decimals. A level found only in the other arm gets 0."""
    stack_args = ", ".join(f"'{arm}', n_{arm}, total_{arm}" for arm in ARMS)
    cells = crosstab(units, dimensions, by).selectExpr(
        *by,
        "dimension",
        "level",
        f"stack({len(ARMS)}, {stack_args}) AS (experiment_group, n_units, total)",
    )
    share = F.bround(F.try_divide("n_units", "total"), 3)
    return cells.filter("total > 0").withColumn("share", share).drop("total")


def balance_test(
    units: DataFrame,
    by: Sequence[str] = (),
    dimensions: Sequence[str] = BALANCE_DIMENSIONS,
    design: Design = DESIGN,
) -> DataFrame:
    """Run a chi-square test of independence between arm and each dimension.

    Yates' correction is applied to 2x2 tables. A dimension with a single arm or level is reported as balanced.
    """
    has_both_arms = F.least(*(f"total_{arm}" for arm in ARMS)) > 0
    cells = crosstab(units, dimensions, by).withColumns(
        {
            "n_units": F.expr("total_control + total_treatment"),
            "dof": F.when(has_both_arms, F.col("n_levels") - 1)
            .otherwise(0)
            .cast("int"),
        }
    )
    level_share = F.expr("(n_control + n_treatment) / n_units")
    use_yates = F.expr("dof = 1")
    control, treatment = (
        chi2_term(F.col(f"n_{arm}"), level_share * F.col(f"total_{arm}"), use_yates)
        for arm in ARMS
    )
    is_testable = F.expr("dof > 0")
    results = cells.groupBy(*by, "dimension", "n_units", "dof").agg(
        F.sum(F.when(is_testable, control + treatment).otherwise(0.0)).alias("chi2")
    )
    p_value = F.when(is_testable, chi2_p_value(F.col("chi2"), F.col("dof"))).otherwise(
        1.0
    )
    return results.withColumn("p_value", p_value).withColumn(
        "balanced", F.col("p_value") > design.alpha
    )


def compute_segment_click_rates(
    units: DataFrame,
    by: Sequence[str] = (),
    dimensions: Sequence[str] = EXPLORED_DIMENSIONS,
) -> DataFrame:
    """Compute the click rate per level and arm, to four decimals. Exploratory only; do not use for ship decisions."""
    return (
        _explode_dimensions(units, dimensions)
        .groupBy(*by, "dimension", "level", "experiment_group")
        .agg(F.count("*").alias("n"), F.bround(F.avg("had_click"), 4).alias("ctr"))
    )


def segment_lift_tests(
    units: DataFrame,
    by: Sequence[str] = (),
    dimensions: Sequence[str] = TESTED_DIMENSIONS,
    design: Design = DESIGN,
) -> DataFrame:
    """Run the click rate test in each segment and add a Benjamini-Hochberg (1995) adjusted ``q_value``.

    The false discovery rate among an experiment's ``significant`` segments is controlled at ``alpha``.
    """
    segment_columns = [*by, "dimension", "level"]
    results = click_rate_test(
        compute_arm_counts(_explode_dimensions(units, dimensions), segment_columns),
        segment_columns,
        design,
    )
    family_window = Window.partitionBy(*by)
    rank = F.count("p_value").over(family_window.orderBy("p_value"))
    scaled_p_value = F.try_divide(
        F.col("p_value") * F.count("p_value").over(family_window), rank
    )
    return (
        results.select(
            *segment_columns,
            "n_control",
            "n_treatment",
            "lift_pct",
            "p_value",
            scaled_p_value.alias("q_value"),
        )
        .withColumn(
            "q_value",
            F.min("q_value").over(family_window.orderBy(F.desc_nulls_first("p_value"))),
        )
        .withColumn("significant", is_significant(F.col("q_value"), design))
    )


def registration_interaction_test(
    units: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Test whether the treatment effect on click rate differs between unregistered and registered users."""
    segments = {"registered": "is_registered = 1", "unregistered": "is_registered != 1"}
    count_conditions = {f"n_{name}": condition for name, condition in segments.items()}
    count_conditions |= {
        f"k_{name}": f"{condition} AND had_click = 1"
        for name, condition in segments.items()
    }
    counts = units.groupBy(*by).agg(*count_per_arm(**count_conditions))

    effects, variance = {}, F.lit(0.0)
    for name in segments:
        control, treatment = (
            Proportion.of(f"k_{name}_{arm}", f"n_{name}_{arm}") for arm in ARMS
        )
        effects[f"effect_{name}"] = treatment.rate - control.rate
        variance += control.variance + treatment.variance
    effect_diff = effects["effect_unregistered"] - effects["effect_registered"]
    std_error = F.sqrt(variance)
    z = F.try_divide(effect_diff, std_error)
    test_columns = {
        **effects,
        "effect_gap": effect_diff,
        "std_error": std_error,
        "z": z,
        "p_value": normal_p_value(z),
    }
    return counts.withColumns(test_columns).select(*by, *test_columns)
