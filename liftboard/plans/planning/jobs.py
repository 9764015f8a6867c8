"""Jobs that determine sample size, duration, schedule and variant assignment before a test starts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard.operators import assignment, planning, windows
from liftboard.settings import (
    DESIGN,
    ECONOMICS,
    LAYOUT_TEST,
    Design,
    Economics,
    Experiment,
)
from liftboard.sources.inputs import Sources


def ab_test_design(
    spark: SparkSession,
    source: str,
    test: Experiment = LAYOUT_TEST,
    design: Design = DESIGN,
    economics: Economics = ECONOMICS,
) -> DataFrame:
    """Plan the layout test from the preceding four weeks: baseline, sample size, duration and payback."""
    return planning.plan_test(Sources(spark, source).events, test, design, economics)


def segment_sample_sizes(
    spark: SparkSession,
    source: str,
    test: Experiment = LAYOUT_TEST,
    design: Design = DESIGN,
) -> DataFrame:
    """Compute the required sample size per arm in each category for lifts of 1, 2, 5 and 10%."""
    baseline_events = windows.filter_baseline_events(
        Sources(spark, source).events, test, design
    )
    return planning.compute_sample_sizes(
        baseline_events, ["section", "category"], design=design
    )


def experiment_duration(
    spark: SparkSession, source: str, design: Design = DESIGN
) -> DataFrame:
    """Estimate the required duration of each registered experiment and check that its window is long enough."""
    sources = Sources(spark, source)
    return planning.estimate_experiment_durations(
        sources.events, sources.experiments, design
    )


def redesign_payback(
    spark: SparkSession,
    source: str,
    mde_relative: float = LAYOUT_TEST.mde_relative,
    economics: Economics = ECONOMICS,
) -> DataFrame:
    """Estimate a redesign's payback period per section and device for a given lift in clicks (5% by default)."""
    return planning.estimate_payback(
        Sources(spark, source).events, mde_relative, ["device_type"], economics
    )


def test_window_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit candidate test windows: weekdays, length in whole weeks and event data coverage."""
    sources = Sources(spark, source)
    return planning.audit_windows(sources.read("test_windows"), sources.events)


def aa_test(
    spark: SparkSession,
    source: str,
    test: Experiment = LAYOUT_TEST,
    design: Design = DESIGN,
) -> DataFrame:
    """Run 100 A/A tests on the layout test's baseline users to check that the false positive rate is near 5%."""
    baseline_events = windows.filter_baseline_events(
        Sources(spark, source).events, test, design
    )
    return planning.run_aa_tests(
        baseline_events.filter(F.col("section") == test.section), design=design
    )


def assign_variants(spark: SparkSession, source: str) -> DataFrame:
    """Assign trackable visitors evenly to permanent arms for every registered experiment."""
    sources = Sources(spark, source)
    return assignment.assign_variants(sources.read("visitors"), sources.experiments)
