"""Rollout analysis: an experiment's assignment coverage and projected revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftboard.functions.dates import SECONDS_PER_DAY, seconds_between
from liftboard.functions.distributions import chi2_p_value
from liftboard.functions.ids import nullable_analysis_id
from liftboard.functions.inference import SampleStats, even_split_chi2, is_significant
from liftboard.functions.measures import (
    EVENT_COUNT,
    EVENT_SPAN,
    max_measure,
    merge,
    to_rollup_measures,
    take,
)
from liftboard.operators.quality import (
    HEAVY_HITTER_ONE_IN,
    flag_heavy_hitters,
    heavy_cookies,
)
from liftboard.operators.units import (
    BROWSER_KEY,
    UNIT_KEY,
    aggregate_enrolled_browsers,
    find_hot_ids,
    aggregate_units,
    unit_arm,
)
from liftboard.operators.windows import get_experiment_events
from liftboard.settings import DESIGN, ECONOMICS, Design, Economics
from liftboard.sources.scratch import materialize
from liftboard.vocabulary import ARMS, CONTACT


def compute_assignment_coverage(
    events: DataFrame, assignments: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Count enrolled, anonymous (no ID) and unassigned (ID but no assignment) events per experiment with traffic.

    Visitors without an ID can never be enrolled. A high unassigned count suggests an enrollment bug.
    """
    browsers = materialize(
        get_experiment_events(events, experiments)
        .groupBy(*BROWSER_KEY)
        .agg(*take([EVENT_COUNT]))
    )
    anonymous_count = F.when(
        nullable_analysis_id().isNull(), F.col("n_events")
    ).otherwise(0)
    traffic = browsers.groupBy("experiment_id").agg(
        *merge([EVENT_COUNT]), F.sum(anonymous_count).alias("n_anonymous")
    )
    units = aggregate_units(browsers, assignments, to_rollup_measures([EVENT_COUNT]))
    enrolled = units.groupBy("experiment_id").agg(F.sum("n_events").alias("n_enrolled"))
    return (
        traffic.join(enrolled, "experiment_id", "left")
        .fillna(0, ["n_enrolled"])
        .selectExpr(
            "*",
            "n_events - n_anonymous - n_enrolled AS n_unassigned",
            "n_enrolled / n_events AS enrolled_share",
        )
    )


def _aggregate_unit_contacts(
    events: DataFrame, assignments: DataFrame, experiments: DataFrame, heavy_one_in: int
) -> DataFrame:
    """Return each unit's arm, distinct contact count, first and last event times, and heavy-hitter flag."""
    contact_id = F.when(F.col("event_type") == CONTACT, F.col("event_id"))
    experiment_events = get_experiment_events(events, experiments).withColumn(
        "contact_id", contact_id
    )
    flagged = flag_heavy_hitters(
        experiment_events, heavy_cookies(events, one_in=heavy_one_in)
    )
    measures = [*EVENT_SPAN, max_measure("heavy")]
    hot_ids = find_hot_ids(experiment_events.filter(contact_id.isNotNull()))
    units = aggregate_enrolled_browsers(
        flagged, assignments, measures, ["contact_id"], hot_ids
    ).groupBy(*UNIT_KEY)
    return units.agg(
        unit_arm(), F.count_distinct("contact_id").alias("contacts"), *merge(measures)
    )


def _contact_samples(condition: Column) -> list[SampleStats]:
    contacts = (
        F.when(condition & (F.col("experiment_group") == arm), F.col("contacts"))
        for arm in ARMS
    )
    return [
        SampleStats(F.count(values), F.avg(values), F.var_samp(values))
        for values in contacts
    ]


def estimate_rollout_payback(
    events: DataFrame,
    assignments: DataFrame,
    experiments: DataFrame,
    design: Design = DESIGN,
    economics: Economics = ECONOMICS,
    heavy_one_in: int = HEAVY_HITTER_ONE_IN,
) -> DataFrame:
    """Estimate the extra daily revenue from treating all units versus none, with a confidence interval.

    Returns one row per experiment with units. ``contact_effect`` is the change in contacts per unit, with
    redelivered contacts deduplicated. Crawlers can dominate it, so ``revenue_without_heavy`` excludes units with
    a heavy-hitter cookie. ``slowest_payback_days`` uses the interval's lower bound. Payback is null when the
    revenue gain is not positive or there is a sample ratio mismatch.
    """
    control, treatment = _contact_samples(F.lit(True))
    non_heavy_control, non_heavy_treatment = _contact_samples(~F.col("heavy"))
    # Use the observed event span rather than the planned window, so a running experiment is not underestimated.
    days = (
        seconds_between(F.min("first_event_at"), F.max("last_event_at"))
        / SECONDS_PER_DAY
    )

    def daily_revenue(
        contacts_per_unit: Column, n_units: Column = control.n + treatment.n
    ) -> Column:
        return F.try_divide(
            contacts_per_unit * n_units * economics.value_per_contact, days
        )

    def payback_days(revenue_column: str) -> Column:
        return F.when(
            (F.col(revenue_column) > 0) & ~F.col("split_mismatch"),
            F.try_divide(F.lit(economics.cost), revenue_column),
        )

    effect = treatment.mean - control.mean
    non_heavy_effect = non_heavy_treatment.mean - non_heavy_control.mean
    margin = (
        F.sqrt(control.variance_of_mean + treatment.variance_of_mean) * design.z_alpha
    )
    effects = (
        _aggregate_unit_contacts(events, assignments, experiments, heavy_one_in)
        .groupBy("experiment_id")
        .agg(
            days.alias("days_observed"),
            effect.alias("contact_effect"),
            daily_revenue(effect).alias("extra_revenue_per_day"),
            daily_revenue(effect - margin).alias("revenue_low"),
            daily_revenue(effect + margin).alias("revenue_high"),
            daily_revenue(
                non_heavy_effect, non_heavy_control.n + non_heavy_treatment.n
            ).alias("revenue_without_heavy"),
            is_significant(
                chi2_p_value(even_split_chi2(control.n, treatment.n), 1), design
            ).alias("split_mismatch"),
        )
    )
    estimates = effects.withColumns(
        {
            "payback_days": payback_days("extra_revenue_per_day"),
            "slowest_payback_days": payback_days("revenue_low"),
        }
    )
    return estimates.withColumn(
        "pays_back",
        F.coalesce(F.col("payback_days") <= economics.max_payback_days, F.lit(False)),
    )
