"""Tail probabilities. Spark SQL has no built-ins for these, so they call the Commons Math library bundled with Spark.

Reflection has a high per-call cost and blocks filter pushdown, so apply these after aggregation. Nulls propagate.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    double_args = (arg.cast("double") for arg in args)
    return F.try_reflect(java_class, F.lit(method), *double_args).cast("double")


def normal_cdf(z: Column) -> Column:
    return _call_special_function("Erf", "erfc", z / -math.sqrt(2)) / 2


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value of a z statistic."""
    return _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))


def chi2_p_value(chi2: Column, dof: Column | int) -> Column:
    """Return the upper-tail p-value of a chi-square statistic."""
    return _call_special_function(
        "Gamma", "regularizedGammaQ", F.lit(dof) / 2, chi2 / 2
    )


def t_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a t statistic. ``dof`` may be fractional."""
    return _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, F.lit(0.5)
    )
