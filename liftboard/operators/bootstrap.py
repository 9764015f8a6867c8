"""Bootstrap confidence intervals for the lift in click rate per session, resampled at the user level."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftboard.functions.inference import Proportion, lift_pct
from liftboard.settings import DESIGN, Design
from liftboard.sources.scratch import materialize
from liftboard.vocabulary import ARMS


def _sum_per_arm(*names: str) -> list[Column]:
    return [
        F.expr(f"sum(IF(experiment_group = '{arm}', {name}, 0)) AS {name}_{arm}")
        for name in names
        for arm in ARMS
    ]


def _compute_partial_replicate_sums(cells: DataFrame, n_replicates: int) -> DataFrame:
    """Compute per-batch partial sums of sessions and clicked sessions for each experiment, arm and replicate."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (experiment_id, arm), group in batch.groupby(
                ["experiment_id", "experiment_group"]
            ):
                sessions, clicked = np.zeros((2, n_replicates), np.int64)
                for cell in group.itertuples():
                    weights = np.random.default_rng(cell.seed).poisson(
                        cell.units, n_replicates
                    )
                    sessions += weights * cell.n_sessions
                    clicked += weights * cell.n_clicked_sessions
                yield pd.DataFrame(
                    {
                        "experiment_id": experiment_id,
                        "experiment_group": arm,
                        "replicate": np.arange(n_replicates),
                        "sessions": sessions,
                        "clicked": clicked,
                    }
                )

    schema = "experiment_id string, experiment_group string, replicate long, sessions long, clicked long"
    return cells.mapInPandas(resample, schema)


def bootstrap_session_lift(
    session_units: DataFrame,
    n_replicates: int = 4000,
    min_clickers: int = 30,
    design: Design = DESIGN,
) -> DataFrame:
    """Return the observed lift and its percentile interval for experiments with at least ``min_clickers`` per arm.

    Uses the Poisson bootstrap (Chamandy et al., 2012), which gives every unit a Poisson(1) weight. Units with
    the same session and clicked-session counts are interchangeable, so each cell of n such units needs only one
    Poisson(n) draw and the resampling cost does not grow with the number of users. Each cell is seeded from
    its key, so results are deterministic across reruns and independent of partitioning.
    """
    cell_key = ["experiment_id", "experiment_group", "n_sessions", "n_clicked_sessions"]
    seed = F.shiftrightunsigned(F.xxhash64(*cell_key), 1).alias("seed")
    cells = materialize(
        session_units.groupBy(*cell_key).agg(F.count("*").alias("units"), seed)
    )
    lift = lift_pct(
        *(Proportion.of(f"clicked_{arm}", f"sessions_{arm}") for arm in ARMS)
    )

    observed = (
        cells.selectExpr(
            "experiment_id",
            "experiment_group",
            "units * n_sessions AS sessions",
            "units * n_clicked_sessions AS clicked",
            "IF(n_clicked_sessions > 0, units, 0) AS clickers",
        )
        .groupBy("experiment_id")
        .agg(*_sum_per_arm("sessions", "clicked", "clickers"))
        .where(F.least(*(f"clickers_{arm}" for arm in ARMS)) >= min_clickers)
        .select("experiment_id", lift.alias("lift_pct"))
    )
    intervals = (
        _compute_partial_replicate_sums(cells, n_replicates)
        .groupBy("experiment_id", "replicate")
        .agg(*_sum_per_arm("sessions", "clicked"))
        .groupBy("experiment_id")
        .agg(
            F.percentile(lift, design.alpha / 2).alias("ci_low"),
            F.percentile(lift, 1 - design.alpha / 2).alias("ci_high"),
        )
    )
    return observed.join(intervals, "experiment_id")
