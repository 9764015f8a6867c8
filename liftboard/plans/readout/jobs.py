"""Experiment readout jobs. All except :func:`ab_test_evaluation` process every registered experiment in one run.

If ``stored_in`` is set, a readout loads the units table that :func:`experiment_units` or :func:`experiment_report`
wrote to that warehouse instead of scanning events.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard.operators import (
    bootstrap,
    estimators,
    odds,
    readout,
    rollout,
    segments,
    timeline,
    units,
)
from liftboard.plans.models import lineage
from liftboard.settings import (
    DESIGN,
    ECONOMICS,
    LAYOUT_TEST,
    Design,
    Economics,
    Experiment,
)
from liftboard.sources import tables
from liftboard.sources.inputs import Sources
from liftboard.sources.warehouse import ReportSpec, Warehouse

PER_EXPERIMENT = ["experiment_id"]
_SCORECARD_COLUMNS = (
    "n_control",
    "n_treatment",
    "srm_p_value",
    "ctr_control",
    "ctr_treatment",
    "lift_pct",
    "z",
    "p_value",
    "ci_low",
    "ci_high",
    "contact_rate_control",
    "contact_rate_treatment",
    "guardrail_p_value",
)


def _read_inputs(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    sources = Sources(spark, source)
    return sources.events, sources.assignments, sources.experiments


def _load_units(
    spark: SparkSession,
    source: str,
    stored_in: str | None,
    attributes: Sequence[str] = (),
) -> DataFrame:
    if stored_in:
        return lineage.read_current(
            Sources(spark, source), Warehouse(spark, stored_in), tables.EXPERIMENT_UNITS
        )
    return units.build_experiment_units(*_read_inputs(spark, source), attributes)


def _store_units(source: str, warehouse: Warehouse) -> DataFrame:
    fingerprint = lineage.get_source_fingerprint(Sources(warehouse.spark, source))
    return warehouse.store(
        tables.EXPERIMENT_UNITS,
        units.build_experiment_units(*_read_inputs(warehouse.spark, source)),
        fingerprint,
    )


def _load_arm_counts(
    spark: SparkSession, source: str, stored_in: str | None
) -> DataFrame:
    return readout.compute_experiment_counts(
        _load_units(spark, source, stored_in), Sources(spark, source).experiments
    )


def _build_scorecard(
    mart: DataFrame, experiments: DataFrame, design: Design
) -> DataFrame:
    evaluated = readout.evaluate_experiments(
        readout.compute_experiment_counts(mart, experiments),
        F.col("mde_relative"),
        design,
    )
    return evaluated.select("experiment_id", *_SCORECARD_COLUMNS, "reason", "decision")


def _build_diagnostic_reports(
    prefix: str, mart: DataFrame, by: list[str], design: Design
) -> list[ReportSpec]:
    """Build the balance, interval and segment reports. They are informational and do not affect the decision."""
    balance = segments.balance_test(mart, by, design=design)
    intervals = readout.compute_wilson_intervals(mart, by, design)
    return [
        ReportSpec(
            f"{prefix}_balance", "Independence of arm and user attributes", balance
        ),
        ReportSpec(
            f"{prefix}_intervals", "Rates per arm with Wilson intervals", intervals
        ),
        ReportSpec(
            f"{prefix}_segments",
            "Exploratory click rates by segment",
            segments.compute_segment_click_rates(mart, by),
        ),
    ]


def ab_test_evaluation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    test: Experiment = LAYOUT_TEST,
    design: Design = DESIGN,
) -> DataFrame:
    """Evaluate the layout test from raw events, write its diagnostic reports and return its scorecard."""
    warehouse = Warehouse(spark, target)
    _, mart = lineage.build(
        Sources(spark, source),
        warehouse,
        lineage.AUTOPARTS_EVENTS,
        lineage.make_ab_test_model(test),
    )
    warehouse.store_reports(*_build_diagnostic_reports("ab_test", mart, [], design))
    return readout.evaluate_experiments(
        readout.compute_arm_counts(mart), test.mde_relative, design
    ).select(*_SCORECARD_COLUMNS, "decision")


def experiment_report(
    spark: SparkSession, source: str, target: str | None = None, design: Design = DESIGN
) -> DataFrame:
    """Materialize the units of all experiments once, write the standard reports from them and return the scorecard."""
    warehouse = Warehouse(spark, target)
    mart = _store_units(source, warehouse)
    experiments = Sources(spark, source).experiments
    scorecard, *_ = warehouse.store_reports(
        ReportSpec(
            "experiment_scorecard",
            "Tests and decision",
            _build_scorecard(mart, experiments, design),
        ),
        *_build_diagnostic_reports("experiment", mart, PER_EXPERIMENT, design),
    )
    return scorecard


def registered_only_readout(
    spark: SparkSession, source: str, design: Design = DESIGN
) -> DataFrame:
    """Return the scorecard for registered users only, whose assignment is unaffected by cookie resets."""
    return _build_scorecard(
        units.build_account_units(*_read_inputs(spark, source)),
        Sources(spark, source).experiments,
        design,
    )


def experiment_units(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the per-user mart for all experiments, using each one's section, time window and assignments."""
    return _store_units(source, Warehouse(spark, target))


def srm_test(
    spark: SparkSession,
    source: str,
    design: Design = DESIGN,
    stored_in: str | None = None,
) -> DataFrame:
    """Test arm sizes against an even split to detect sample ratio mismatch (SRM), a sign of broken randomisation."""
    return readout.srm_test(
        _load_arm_counts(spark, source, stored_in), PER_EXPERIMENT, design
    )


def click_rate_ztest(
    spark: SparkSession,
    source: str,
    design: Design = DESIGN,
    stored_in: str | None = None,
) -> DataFrame:
    """Run a z-test on the primary metric (share of users who click) and return the lift and confidence interval."""
    return readout.click_rate_test(
        _load_arm_counts(spark, source, stored_in), PER_EXPERIMENT, design
    )


def guardrail_test(
    spark: SparkSession,
    source: str,
    design: Design = DESIGN,
    stored_in: str | None = None,
) -> DataFrame:
    """Test the guardrail metric (share of clickers who contact a seller) for a significant drop."""
    return readout.guardrail_test(
        _load_arm_counts(spark, source, stored_in), PER_EXPERIMENT, design
    )


def experiment_decisions(
    spark: SparkSession,
    source: str,
    design: Design = DESIGN,
    stored_in: str | None = None,
) -> DataFrame:
    """Return the decision (ship, hold or invalid) and its reason for each experiment."""
    return readout.evaluate_experiments(
        _load_arm_counts(spark, source, stored_in), F.col("mde_relative"), design
    ).selectExpr(
        "experiment_id",
        "n_control + n_treatment AS n_units",
        "lift_pct",
        "reason",
        "decision",
    )


def power_and_mde(
    spark: SparkSession,
    source: str,
    design: Design = DESIGN,
    stored_in: str | None = None,
) -> DataFrame:
    """Compute the minimum detectable effect (MDE) and power for the planned lift at each experiment's sample size."""
    return readout.power_and_mde(
        _load_arm_counts(spark, source, stored_in),
        F.col("mde_relative"),
        PER_EXPERIMENT,
        design,
    )


def wilson_intervals(
    spark: SparkSession,
    source: str,
    design: Design = DESIGN,
    stored_in: str | None = None,
) -> DataFrame:
    """Return each arm's click and contact rates with Wilson intervals (95% by default) and error-bar lengths."""
    return readout.compute_wilson_intervals(
        _load_units(spark, source, stored_in), PER_EXPERIMENT, design
    )


def arm_composition(
    spark: SparkSession, source: str, stored_in: str | None = None
) -> DataFrame:
    """Return each arm's user distribution by device, region, registration status and user type."""
    return segments.compute_arm_composition(
        _load_units(spark, source, stored_in, segments.BALANCE_DIMENSIONS),
        PER_EXPERIMENT,
    )


def balance_test(
    spark: SparkSession,
    source: str,
    design: Design = DESIGN,
    stored_in: str | None = None,
) -> DataFrame:
    """Test whether arm assignment is independent of device, region, registration status and user type."""
    mart = _load_units(spark, source, stored_in, segments.BALANCE_DIMENSIONS)
    return segments.balance_test(mart, PER_EXPERIMENT, design=design)


def segment_ctr_table(
    spark: SparkSession, source: str, stored_in: str | None = None
) -> DataFrame:
    """Return each arm's click rate by registration status and by device, for exploratory post-hoc analysis."""
    return segments.compute_segment_click_rates(
        _load_units(spark, source, stored_in, segments.EXPLORED_DIMENSIONS),
        PER_EXPERIMENT,
    )


def segment_lift_tests(
    spark: SparkSession,
    source: str,
    design: Design = DESIGN,
    stored_in: str | None = None,
) -> DataFrame:
    """Test the lift within each segment, correcting for multiple comparisons."""
    mart = _load_units(spark, source, stored_in, segments.TESTED_DIMENSIONS)
    return segments.segment_lift_tests(mart, PER_EXPERIMENT, design=design)


def segment_effect_test(
    spark: SparkSession, source: str, stored_in: str | None = None
) -> DataFrame:
    """Test whether the treatment effect is larger for unregistered than for registered users."""
    return segments.registration_interaction_test(
        _load_units(spark, source, stored_in, ["is_registered"]), PER_EXPERIMENT
    )


def event_ratio_metrics(
    spark: SparkSession, source: str, stored_in: str | None = None
) -> DataFrame:
    """Compute event-level ratio metrics for each arm: clicks per page view and contacts per click."""
    return estimators.compute_event_ratios(
        _load_units(spark, source, stored_in), PER_EXPERIMENT
    )


def ratio_metric_test(
    spark: SparkSession, source: str, stored_in: str | None = None
) -> DataFrame:
    """Compare clicks per page view between arms, with standard errors that account for user-level randomisation."""
    return estimators.ratio_test(_load_units(spark, source, stored_in), PER_EXPERIMENT)


def bucketed_ttest(
    spark: SparkSession, source: str, stored_in: str | None = None
) -> DataFrame:
    """Compare the arms with a t-test on the click rates of 100 user buckets."""
    return estimators.bucketed_test(
        _load_units(spark, source, stored_in), PER_EXPERIMENT
    )


def winsorized_clicks_test(
    spark: SparkSession, source: str, stored_in: str | None = None
) -> DataFrame:
    """Compare clicks per user between arms, winsorized to limit the influence of crawlers and other outliers."""
    return estimators.winsorized_clicks_test(
        _load_units(spark, source, stored_in), PER_EXPERIMENT
    )


def pre_period_adjusted_effect(
    spark: SparkSession,
    source: str,
    design: Design = DESIGN,
    stored_in: str | None = None,
) -> DataFrame:
    """Estimate each effect with CUPED variance reduction, using pre-experiment click days as the covariate."""
    sources = Sources(spark, source)
    covariate = estimators.count_pre_period_click_days(
        sources.events, sources.experiments, design.baseline_days
    )
    return estimators.estimate_cuped_effect(
        _load_units(spark, source, stored_in), covariate
    )


def adjusted_odds_ratio(
    spark: SparkSession, source: str, stored_in: str | None = None
) -> DataFrame:
    """Estimate the treatment odds ratio for clicking, adjusted for imbalance in registration status and device."""
    return odds.fit_adjusted_odds_ratios(
        _load_units(spark, source, stored_in, ["is_registered", "device_type"])
    )


def session_vs_user_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compare user-level and session-level rates to explain why their lifts differ."""
    return estimators.compare_session_and_user_rates(
        units.build_session_units(*_read_inputs(spark, source)), PER_EXPERIMENT
    )


def bootstrap_lift_interval(
    spark: SparkSession, source: str, design: Design = DESIGN
) -> DataFrame:
    """Bootstrap a confidence interval (95% by default) for the lift in per-session click rate, resampling by user."""
    return bootstrap.bootstrap_session_lift(
        units.build_session_units(*_read_inputs(spark, source)), design=design
    )


def before_after_check(spark: SparkSession, source: str) -> DataFrame:
    """Compare the arms before, during and after each experiment to detect pre-existing bias or carryover effects."""
    return timeline.compare_arms_by_period(*_read_inputs(spark, source))


def novelty_check(spark: SparkSession, source: str) -> DataFrame:
    """Compute the weekly lift to detect a novelty effect that decays over time."""
    return timeline.compute_weekly_lift(*_read_inputs(spark, source))


def cumulative_daily_readout(spark: SparkSession, source: str) -> DataFrame:
    """Return each experiment's cumulative sample size and test results by day."""
    return timeline.compute_cumulative_readout(*_read_inputs(spark, source))


def sequential_readout(
    spark: SparkSession, source: str, design: Design = DESIGN
) -> DataFrame:
    """Compute daily always-valid p-values, which allow repeated peeking, and flag when an experiment can stop."""
    events, assignments, experiments = _read_inputs(spark, source)
    return timeline.sequential_test(
        timeline.compute_cumulative_readout(events, assignments, experiments),
        experiments,
        design,
    )


def post_exposure_effect(spark: SparkSession, source: str) -> DataFrame:
    """Compute click rates from each user's first logged exposure onward, and report pre-exposure activity."""
    return timeline.compute_post_exposure_rates(*_read_inputs(spark, source))


def experiment_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report the share of its section's traffic that each experiment covers, and why the rest was excluded."""
    return rollout.compute_assignment_coverage(*_read_inputs(spark, source))


def rollout_payback(
    spark: SparkSession,
    source: str,
    design: Design = DESIGN,
    economics: Economics = ECONOMICS,
) -> DataFrame:
    """Estimate daily revenue and the payback period from each experiment's measured effect on seller contacts."""
    return rollout.estimate_rollout_payback(
        *_read_inputs(spark, source), design, economics
    )
