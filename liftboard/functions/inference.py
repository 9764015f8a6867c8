"""Statistical formulas for A/B test planning and evaluation, as column expressions over aggregated counts.

Undefined results, such as the rate of an empty arm, are null.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftboard.settings import Design


@dataclass
class Proportion:
    """A binomial proportion: ``k`` successes out of ``n`` units."""

    k: Column
    n: Column

    @classmethod
    def of(cls, k: str, n: str) -> "Proportion":
        return cls(F.col(k), F.col(n))

    @cached_property
    def rate(self) -> Column:
        return F.try_divide(self.k, self.n)

    @cached_property
    def variance(self) -> Column:
        """The sampling variance of the rate."""
        return F.try_divide(self.rate * (1 - self.rate), self.n)


@dataclass
class SampleStats:
    """The size, mean and variance of a sample."""

    n: Column
    mean: Column
    variance: Column

    @cached_property
    def variance_of_mean(self) -> Column:
        return F.try_divide(self.variance, self.n)


def lift_pct(control: Proportion, treatment: Proportion) -> Column:
    return (F.try_divide(treatment.rate, control.rate) - 1) * 100


def pooled_rate(control: Proportion, treatment: Proportion) -> Column:
    return F.try_divide(control.k + treatment.k, control.n + treatment.n)


def pooled_variance(control: Proportion, treatment: Proportion) -> Column:
    """Return the variance of the difference in rates under the null hypothesis of equal rates."""
    rate = pooled_rate(control, treatment)
    bernoulli_variance = rate * (1 - rate)
    return F.try_divide(bernoulli_variance, control.n) + F.try_divide(
        bernoulli_variance, treatment.n
    )


def pooled_z(control: Proportion, treatment: Proportion) -> Column:
    """Return the two-proportion z statistic for treatment minus control, without continuity correction."""
    return F.try_divide(
        treatment.rate - control.rate, F.sqrt(pooled_variance(control, treatment))
    )


def wald_interval(
    control: Proportion, treatment: Proportion, design: Design
) -> tuple[Column, Column]:
    """Return the Wald interval for the difference in rates. Unlike :func:`pooled_z`, this uses unpooled variance."""
    difference = treatment.rate - control.rate
    margin = F.sqrt(control.variance + treatment.variance) * design.z_alpha
    return difference - margin, difference + margin


def wilson_interval(proportion: Proportion, design: Design) -> tuple[Column, Column]:
    """Return the Wilson score interval for a rate.

    The lower bound is exactly 0 when there are no successes, and the upper bound exactly 1 when there are no failures.
    """
    z = design.z_alpha
    centre = proportion.k + z * z / 2
    margin = F.sqrt(proportion.k * (1 - proportion.rate) + z * z / 4) * z
    denominator = proportion.n + z * z
    return (
        F.when(proportion.rate == 0, 0.0).otherwise((centre - margin) / denominator),
        F.when(proportion.rate == 1, 1.0).otherwise((centre + margin) / denominator),
    )


def even_split_chi2(n_control: Column, n_treatment: Column) -> Column:
    """Return the chi-square goodness-of-fit statistic of arm sizes against a 50/50 split (one degree of freedom)."""
    return F.try_divide(F.pow(n_control - n_treatment, 2), n_control + n_treatment)


def chi2_term(observed: Column, expected: Column, corrected: Column) -> Column:
    """Return one cell's contribution to a chi-square statistic, with Yates' correction where ``corrected`` is true."""
    deviation = F.greatest(
        F.abs(observed - expected) - F.when(corrected, 0.5).otherwise(0.0), F.lit(0.0)
    )
    return F.coalesce(F.try_divide(F.pow(deviation, 2), expected), F.lit(0.0))


def welch_t_test(control: SampleStats, treatment: SampleStats) -> tuple[Column, Column]:
    """Return Welch's t statistic for treatment minus control, and its degrees of freedom."""
    var_c = control.variance_of_mean
    var_t = treatment.variance_of_mean
    t = F.try_divide(treatment.mean - control.mean, F.sqrt(var_c + var_t))
    dof_denominator = F.try_divide(var_c * var_c, control.n - 1) + F.try_divide(
        var_t * var_t, treatment.n - 1
    )
    return t, F.try_divide(F.pow(var_c + var_t, 2), dof_denominator)


def is_significant(p_value: Column, design: Design) -> Column:
    """Return whether the p-value is below alpha. Never null: an undefined test counts as not significant."""
    return F.coalesce(p_value < design.alpha, F.lit(False))


def sample_size_per_arm(
    baseline: Column, mde_relative: Column | float, design: Design
) -> Column:
    """Return the sample size per arm needed to detect a relative lift, using the baseline variance for both arms."""
    numerator = baseline * (1 - baseline) * (2 * design.z_detectable**2)
    return F.ceil(F.try_divide(numerator, F.pow(baseline * mde_relative, 2)))


def planned_days(days_needed: Column, design: Design) -> Column:
    """Round a duration in days up to whole weeks, at least ``design.min_weeks``, to balance day-of-week effects."""
    weeks = F.ceil(days_needed / 7)
    return F.when(weeks < design.min_weeks, design.min_weeks).otherwise(weeks) * 7
