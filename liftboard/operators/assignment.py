"""Assign visitors to experiment arms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftboard.functions.ids import (
    composite_key,
    md5_uint32,
    null_to_sentinel,
    sentinel_to_null,
    stable_uuid,
)
from liftboard.operators.units import get_first_events
from liftboard.vocabulary import CONTROL, COOKIE, REGISTERED, TREATMENT, UNASSIGNED


def _randomisation_unit_id() -> Column:
    """Return the id used to randomise a visitor, or null if the visitor is not trackable."""
    user_type = F.col("user_type")
    unit_id = F.when(user_type == REGISTERED, sentinel_to_null("user_id")).when(
        user_type == COOKIE, sentinel_to_null("cookie_id")
    )
    return unit_id.alias("analysis_id")


def _assign_arm(treatment_share: float) -> Column:
    """Assign an arm by hashing experiment and unit ids: deterministic, stateless and independent across experiments."""
    uniform_hash = (
        md5_uint32(composite_key(F.col("experiment_id"), F.col("analysis_id"))) / 2**32
    )
    arm = F.when(F.col("analysis_id").isNull(), UNASSIGNED).when(
        uniform_hash < treatment_share, TREATMENT
    )
    return arm.otherwise(CONTROL).alias("experiment_group")


def assign_variants(
    visitors: DataFrame, experiments: DataFrame, treatment_share: float = 0.5
) -> DataFrame:
    """Assign every visitor an arm in every experiment. Untrackable visitors get ``none``."""
    with_ids = visitors.withColumn(
        "experiment_ids", experiments.agg(F.collect_set("experiment_id")).scalar()
    )
    candidates = with_ids.select(
        F.explode("experiment_ids").alias("experiment_id"),
        "visitor_no",
        _randomisation_unit_id(),
    )
    return candidates.select("*", _assign_arm(treatment_share))


def build_assignment_log(
    visitors: DataFrame,
    events: DataFrame,
    experiments: DataFrame,
    treatment_share: float = 0.5,
) -> DataFrame:
    """Enrol each trackable visitor in the experiments they were exposed to, at the time of their first event."""
    units = visitors.groupBy(_randomisation_unit_id()).agg(
        F.bool_or(F.col("user_type") == REGISTERED).alias("registered"),
        F.min(sentinel_to_null("cookie_id")).alias("first_cookie"),
    )
    enrolled = get_first_events(events, experiments).join(units, "analysis_id")
    return enrolled.select(
        stable_uuid(
            F.lit("assignment"), F.col("experiment_id"), F.col("analysis_id")
        ).alias("assignment_id"),
        "experiment_id",
        "analysis_id",
        null_to_sentinel(F.when(F.col("registered"), F.col("analysis_id"))).alias(
            "user_id"
        ),
        null_to_sentinel(F.col("first_cookie")).alias("cookie_id"),
        _assign_arm(treatment_share),
        F.col("first_event_at").alias("assigned_at"),
    )
