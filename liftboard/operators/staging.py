"""The staging layer: one table per section, including the experiment arm for sections that have a test."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftboard.functions.ids import analysis_id, null_to_sentinel, sentinel_to_null
from liftboard.operators.bounds import is_below_broadcast_threshold
from liftboard.operators.skew import find_hot_keys, salted_join
from liftboard.operators.windows import is_in_test_window
from liftboard.settings import Experiment
from liftboard.sources.schemas import STAGED_COLUMNS
from liftboard.sources.scratch import materialize
from liftboard.vocabulary import TREATMENT, UNASSIGNED

# Join keys between events and assignments. Spark sorts by a prefix of the first key column, so the
# higher-cardinality column goes first.
BROWSER_ID_COLUMNS = ("cookie_id", "user_id")


def stage_section(events: DataFrame, section: str) -> DataFrame:
    """Select one section's events without cleaning them."""
    return events.filter(F.col("section") == section).select(*STAGED_COLUMNS)


def build_arm_lookups(assignments: DataFrame) -> list[DataFrame]:
    """Aggregate the assignment log into cookie and account lookup tables for :func:`join_arms`."""
    arm = F.when(
        F.col("experiment_group") != "", F.struct("experiment_group", "experiment_id")
    )
    grouped_by_id = {
        name: assignments.groupBy(
            sentinel_to_null(name).alias("match_id"), arm.alias(f"by_{name}")
        )
        for name in BROWSER_ID_COLUMNS
    }
    return [
        grouped.agg(F.count("*").alias(f"n_by_{name}"))
        for name, grouped in grouped_by_id.items()
    ]


def join_arms(
    df: DataFrame, lookups: Sequence[DataFrame], hot_keys: DataFrame | None = None
) -> DataFrame:
    """Add ``experiment_group`` and ``experiment_id`` from the account's assignment, falling back to the cookie's.

    All input rows are kept; the group is ``none`` if no assignment specifies one. Each input row produces one
    output row per distinct combination of account match and cookie match. Duplicate combinations are
    collapsed and counted in ``n_matches``.
    """
    joined_df = df
    for name, lookup_df in zip(BROWSER_ID_COLUMNS, lookups):
        joined_df = salted_join(
            joined_df.withColumn("match_id", sentinel_to_null(name)),
            lookup_df,
            ["match_id"],
            BROWSER_ID_COLUMNS,
            hot_keys,
        )
    resolved_arm = F.coalesce("by_user_id", "by_cookie_id")
    return joined_df.select(
        *df.columns,
        F.coalesce(resolved_arm["experiment_group"], F.lit(UNASSIGNED)).alias(
            "experiment_group"
        ),
        null_to_sentinel(resolved_arm["experiment_id"]).alias("experiment_id"),
        F.expr("coalesce(n_by_user_id, 1) * coalesce(n_by_cookie_id, 1) AS n_matches"),
    )


def stage_experiment_events(
    events: DataFrame,
    assignments: DataFrame,
    section: str,
    experiment_id: str | None = None,
) -> DataFrame:
    """Return a section's events, regardless of time, with one row per combination of account and cookie match.

    All assignments are joined unless ``experiment_id`` filters the log to one experiment. If the log is too
    large to broadcast, it is joined per browser first, so that the wide event rows are shuffled only once.
    """
    if experiment_id is not None:
        assignments = assignments.filter(F.col("experiment_id") == experiment_id)
    staged_events = stage_section(events, section)
    lookups = build_arm_lookups(assignments)
    if is_below_broadcast_threshold(assignments):
        joined_df = join_arms(staged_events, lookups)
    else:
        browser_counts = materialize(staged_events.groupBy(*BROWSER_ID_COLUMNS).count())
        hot_keys = find_hot_keys(
            browser_counts,
            BROWSER_ID_COLUMNS,
            *([sentinel_to_null(name)] for name in BROWSER_ID_COLUMNS),
            weight="count",
        )
        browser_arms = join_arms(browser_counts.drop("count"), lookups, hot_keys)
        joined_df = salted_join(
            staged_events, browser_arms, BROWSER_ID_COLUMNS, ["event_id"], hot_keys
        )
    exploded_df = joined_df.withColumn(
        "repeat", F.expr("explode(array_repeat(true, int(n_matches)))")
    )
    return exploded_df.select(*STAGED_COLUMNS, "experiment_group", "experiment_id")


def flag_exposure(staged_events: DataFrame, test: Experiment) -> DataFrame:
    """Flag events where the visitor was exposed to the treatment variant."""
    in_window = is_in_test_window(test)
    return staged_events.select(
        "event_id",
        "event_timestamp",
        analysis_id().alias("analysis_id"),
        "experiment_group",
        in_window.alias("in_window"),
        (in_window & (F.col("experiment_group") == TREATMENT)).alias("exposed"),
    )
