"""Data quality checks for assignment log issues that could bias an experiment."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftboard.functions.distributions import chi2_p_value
from liftboard.functions.ids import nullable_analysis_id
from liftboard.functions.inference import chi2_term
from liftboard.operators.bounds import broadcast_if_small
from liftboard.operators.units import UNIT_KEY, get_first_events
from liftboard.vocabulary import ARMS, CONTROL, TREATMENT


def audit_assignment_log(
    assignments: DataFrame, events: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Count invalid-group and out-of-window rows, and duplicate, conflicting and inactive units, per experiment.

    Rows without any id count as rows but not as units. Window-dependent counts are null for unregistered experiments.
    """
    windows = broadcast_if_small(experiments).select(
        "experiment_id", "starts_at", "ends_at"
    )
    group = F.col("experiment_group")
    units = (
        assignments.join(windows, "experiment_id", "left")
        .groupBy(nullable_analysis_id().alias("analysis_id"), "experiment_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(~group.isin(*ARMS)).alias("bad_rows"),
            F.expr(
                "count_if(assigned_at NOT BETWEEN starts_at AND ends_at) AS mistimed_rows"
            ),
            (F.bool_or(group == CONTROL) & F.bool_or(group == TREATMENT)).alias(
                "conflicting"
            ),
            F.expr("bool_or(starts_at IS NOT NULL) AS registered"),
        )
        .join(get_first_events(events, experiments), list(UNIT_KEY), "left")
    )
    return units.groupBy("experiment_id").agg(
        F.expr("sum(rows) AS n_rows"),
        F.expr("sum(bad_rows) AS n_bad_group"),
        F.expr("count(analysis_id) AS n_units"),
        F.expr("count(analysis_id) FILTER (WHERE rows > 1) AS n_repeated_units"),
        F.expr("count(analysis_id) FILTER (WHERE conflicting) AS n_conflicting_units"),
        F.expr("bool_or(registered) AS in_registry"),
        F.expr("IF(bool_or(registered), sum(mistimed_rows), NULL) AS n_outside_window"),
        F.expr(
            "IF(bool_or(registered), count(analysis_id) - count(first_event_at), NULL) AS n_inactive_units"
        ),
    )


def _count_shared_units(assignments: DataFrame) -> DataFrame:
    """Return partial unit counts for pairs of memberships ``a`` and ``b``, each an experiment and an arm (c or t).

    Units with identical memberships are pre-aggregated before the pairs are exploded, so the cost of pairing
    scales with the number of experiments rather than the number of users.
    """
    membership_counts = (
        assignments.filter(F.col("experiment_group").isin(*ARMS))
        .groupBy(nullable_analysis_id().alias("analysis_id"), "experiment_id")
        .agg(F.expr(f"IF(bool_and(experiment_group = '{TREATMENT}'), 't', 'c') AS arm"))
        .filter("analysis_id IS NOT NULL")
        .groupBy("analysis_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("experiment_id", "arm"))).alias(
                "memberships"
            )
        )
        .filter("size(memberships) > 1")
        .groupBy("memberships")
        .count()
    )
    exploded = membership_counts.selectExpr(
        "*", "posexplode(memberships) AS (position, a)"
    )
    return exploded.selectExpr(
        "count",
        "a",
        "explode(slice(memberships, position + 2, size(memberships))) AS b",
    )


def overlap_tests(assignments: DataFrame) -> DataFrame:
    """Run a chi-squared test of independent assignment for each pair of experiments that share units.

    ``n_ct`` counts the units that are control in the first experiment and treatment in the second, and so on.
    """
    cells = list(product("ct", repeat=2))
    contingency_tables = (
        _count_shared_units(assignments)
        .groupBy(
            F.expr("a.experiment_id AS experiment_a"),
            F.expr("b.experiment_id AS experiment_b"),
        )
        .agg(
            *(
                F.expr(
                    f"sum(IF(a.arm = '{a}' AND b.arm = '{b}', count, 0)) AS n_{a}{b}"
                )
                for a, b in cells
            )
        )
    )
    chi2 = F.lit(0.0)
    for a, b in cells:
        expected = F.expr(
            f"(n_{a}c + n_{a}t) / (n_cc + n_ct + n_tc + n_tt) * (n_c{b} + n_t{b})"
        )
        chi2 += chi2_term(F.col(f"n_{a}{b}"), expected, corrected=F.lit(True))
    return contingency_tables.withColumn("chi2", chi2).withColumn(
        "p_value", chi2_p_value(F.col("chi2"), 1)
    )
