"""Test approximate and fitted results against exact or brute-force references."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from liftboard.catalog import load_sql
from liftboard.operators.odds import fit_adjusted_odds_ratios
from liftboard.operators.quantiles import BUCKET_WIDTH, compute_exact_percentiles
from liftboard.plans.dashboard import jobs as dashboard
from liftboard.plans.readout import jobs as readout
from tests.support import (
    LARGE_SCALE_CONF,
    index_by_key,
    to_dicts,
    run_duckdb_sql,
    settings,
)


@pytest.fixture(params=["awkward_source", "large_source"])
def source(request):
    return request.getfixturevalue(request.param)


def test_approx_active_users_are_within_tolerance(spark, source):
    exact = run_duckdb_sql(
        source,
        f"""SELECT grain, date_trunc(grain, event_date)::DATE AS period_start, grouping(category) = 1 AS all_categories,
                category, count(*) AS n_events, count(DISTINCT tracked_user) AS users
            FROM ({load_sql("realty_visits")}), (VALUES ('week'), ('month')) grains(grain)
            GROUP BY grain, period_start, ROLLUP (category)""",
    )
    key_cols = ("grain", "period_start", "all_categories", "category")
    estimated = index_by_key(dashboard.approx_active_users(spark, source), *key_cols)
    exact = index_by_key(exact, *key_cols)
    assert estimated.keys() == exact.keys()
    for key, row in exact.items():
        assert estimated[key]["n_events"] == row["n_events"]
        assert estimated[key]["approx_users"] == pytest.approx(
            row["users"], rel=0.05, abs=2
        )


def test_approx_activity_quantiles_are_within_rank_tolerance(spark, source):
    activity = run_duckdb_sql(
        source,
        f"""SELECT section, month, list(n ORDER BY n) AS ordered FROM (
                SELECT section, date_trunc('month', event_date)::DATE AS month, tracked_user, count(*) AS n
                FROM ({load_sql("dated_events")}) WHERE tracked_user IS NOT NULL GROUP BY ALL
            ) GROUP BY ALL""",
    )
    estimated = index_by_key(
        dashboard.approx_activity_quantiles(spark, source), "section", "month"
    )
    exact = index_by_key(activity, "section", "month")
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        sorted_counts = exact[key]["ordered"]
        n = len(sorted_counts)
        assert (row["n_users"], row["max_events"]) == (n, sorted_counts[-1])
        for percent in (50, 90, 99):
            allowed_values = [
                value
                for rank, value in enumerate(sorted_counts, 1)
                if abs(rank - n * percent / 100) <= 0.002 * n + 1
            ]
            assert row[f"p{percent}_events"] in allowed_values


def test_exact_percentiles_across_buckets(spark):
    rng = random.Random(2)
    groups = {
        "spread": [
            rng.randrange(-5 * BUCKET_WIDTH, 50 * BUCKET_WIDTH) for _ in range(1000)
        ],
        "on band edges": [0, BUCKET_WIDTH - 1, BUCKET_WIDTH, 2 * BUCKET_WIDTH] * 5,
        "single": [7, None],
        "only nulls": [None],
    }
    rows = [
        {"g": group, "v": value} for group, values in groups.items() for value in values
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    percentiles = {f"p{percent}": percent for percent in (1, 50, 51, 90, 100)}
    result = index_by_key(
        compute_exact_percentiles(
            df.groupBy("g", "v").count(), ["g"], "v", percentiles
        ),
        "g",
    )
    assert result.keys() == groups.keys() - {"only nulls"}
    for group, row in result.items():
        sorted_values = sorted(value for value in groups[group] if value is not None)
        for name, percent in percentiles.items():
            assert (
                row[name]
                == sorted_values[math.ceil(percent * len(sorted_values) / 100) - 1]
            )


def assert_gradient_is_zero(row, units):
    """Assert the fit is optimal: the penalised log-likelihood is strictly concave, so zero gradient is the maximum."""
    features = {
        "experiment_group": "treatment",
        "is_registered": 1,
        "device_type": "mobile",
    }
    x = np.array(
        [
            [1, *(unit[name] == value for name, value in features.items())]
            for unit in units
        ]
    )
    odds = [
        row["base_odds"],
        row["odds_ratio_treatment"],
        row["odds_ratio_registered"],
        row["odds_ratio_mobile"],
    ]
    beta = np.log(odds)
    gradient = (
        x.T @ ([unit["had_click"] for unit in units] - 1 / (1 + np.exp(-x @ beta)))
        - beta
    )
    assert row["n_units"] == len(units)
    assert np.abs(gradient).max() < 1e-7


def test_odds_ratios_stay_finite_under_perfect_separation(spark):
    units = [
        {
            "experiment_id": "x",
            "experiment_group": arm,
            "is_registered": 1,
            "device_type": device,
            "had_click": click,
        }
        for arm, click in [("control", 0), ("treatment", 1)]
        for device in ["mobile", None] * 5000
    ]
    (row,) = to_dicts(
        fit_adjusted_odds_ratios(spark.createDataFrame(pa.Table.from_pylist(units)))
    )
    assert_gradient_is_zero(row, units)


def bootstrap_click_rates(units, rng, replicates=4000):
    sessions, clicked_sessions = np.array(units).T
    sample_indices = rng.integers(len(units), size=(replicates, len(units)))
    return clicked_sessions[sample_indices].sum(axis=1) / sessions[sample_indices].sum(
        axis=1
    )


def test_bootstrap_interval_matches_user_level_resampling(spark, source):
    session_counts = run_duckdb_sql(
        source,
        f"""SELECT experiment_id, experiment_group, analysis_id, count(DISTINCT session_id) AS sessions,
                count(DISTINCT session_id) FILTER (event_type = 'listing_click') AS clicked
            FROM ({load_sql("unit_events")}) GROUP BY ALL ORDER BY ALL""",
    )
    arms_by_experiment = defaultdict(lambda: {"control": [], "treatment": []})
    for unit in to_dicts(session_counts):
        arms_by_experiment[unit["experiment_id"]][unit["experiment_group"]].append(
            (unit["sessions"], unit["clicked"])
        )
    intervals = index_by_key(
        readout.bootstrap_lift_interval(spark, source), "experiment_id"
    )
    assert intervals.keys() == {
        key
        for key, arms in arms_by_experiment.items()
        if all(sum(k > 0 for _, k in units) >= 30 for units in arms.values())
    }

    rng = np.random.default_rng(0)
    for experiment_id, row in intervals.items():
        control, treatment = arms_by_experiment[experiment_id].values()
        rate_control, rate_treatment = (
            sum(k for _, k in arm) / sum(m for m, _ in arm)
            for arm in (control, treatment)
        )
        lifts = (
            bootstrap_click_rates(treatment, rng) / bootstrap_click_rates(control, rng)
            - 1
        ) * 100
        assert row["lift_pct"] == pytest.approx(
            (rate_treatment / rate_control - 1) * 100
        )
        assert np.quantile(lifts, 0.007) <= row["ci_low"] <= np.quantile(lifts, 0.055)
        assert np.quantile(lifts, 0.945) <= row["ci_high"] <= np.quantile(lifts, 0.993)
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            index_by_key(
                readout.bootstrap_lift_interval(spark, source), "experiment_id"
            )
            == intervals
        )
