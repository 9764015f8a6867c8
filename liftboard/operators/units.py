"""Aggregate events into the analysis units of every registered experiment, which are the input to all readouts.

A unit is a user, identified by account, or by cookie if not signed in. An event gets its arms from the
experiment's assignments for its account, falling back to its cookie, and is dropped if neither is assigned.
Multiple assignments never duplicate an event. A unit that appears in both arms counts as control.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftboard.functions.ids import (
    nullable_analysis_id,
    null_to_sentinel,
    sentinel_to_null,
)
from liftboard.functions.measures import (
    CLICKED,
    FIRST_EVENT,
    FUNNEL_COUNTS,
    Measure,
    merge,
    names,
    smallest,
    take,
)
from liftboard.operators.marts import with_outcome_flags
from liftboard.operators.skew import find_hot_keys, salted_join
from liftboard.operators.staging import BROWSER_ID_COLUMNS
from liftboard.operators.windows import get_experiment_events
from liftboard.sources.schemas import ATTRIBUTES
from liftboard.vocabulary import ARMS, CONTROL, NIL_UUID, TREATMENT

UNIT_KEY = ("analysis_id", "experiment_id")
BROWSER_KEY = (*BROWSER_ID_COLUMNS, "experiment_id")


def get_first_events(events: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return each user's first event time in each experiment's section and window, including unassigned users."""
    grouped_by_user = get_experiment_events(events, experiments).groupBy(
        nullable_analysis_id().alias("analysis_id"), "experiment_id"
    )
    return grouped_by_user.agg(*take([FIRST_EVENT]))


def _deduplicate_assignments(assignments: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate the assignment log to one row per experiment and ``id_column`` (account or cookie)."""
    valid_assignments = assignments.filter(F.col("experiment_group").isin(*ARMS))
    return valid_assignments.groupBy(
        sentinel_to_null(id_column).alias(id_column), "experiment_id"
    ).agg(
        F.expr(f"bool_and(experiment_group = '{TREATMENT}') AS treated_by_{id_column}"),
        F.expr(f"min(assigned_at) AS assigned_by_{id_column}"),
    )


def find_hot_ids(events: DataFrame) -> DataFrame | None:
    """Find the hot account and cookie keys of each experiment, for :func:`aggregate_enrolled_browsers`."""
    return find_hot_keys(
        events,
        *([sentinel_to_null(name), "experiment_id"] for name in BROWSER_ID_COLUMNS),
    )


def _join_assignments(
    df: DataFrame,
    assignments: DataFrame,
    id_column: str,
    by: Sequence[str],
    hot_keys: DataFrame | None,
) -> DataFrame:
    return salted_join(
        df,
        _deduplicate_assignments(assignments, id_column),
        [id_column, "experiment_id"],
        [*BROWSER_ID_COLUMNS, *by],
        hot_keys,
    )


def _aggregate_candidate_browsers(
    events: DataFrame,
    assignments: DataFrame,
    measures: Sequence[Measure],
    by: Sequence[str],
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Aggregate measures per browser and join the cookie's arm. Browsers without one are kept only if signed in."""
    normalized_events = events.withColumns(
        {name: sentinel_to_null(name) for name in BROWSER_ID_COLUMNS}
    )
    browsers = normalized_events.groupBy(*BROWSER_KEY, *by).agg(*take(measures))
    joined_df = _join_assignments(browsers, assignments, "cookie_id", by, hot_keys)
    return joined_df.filter("treated_by_cookie_id IS NOT NULL OR user_id IS NOT NULL")


def aggregate_enrolled_browsers(
    events: DataFrame,
    assignments: DataFrame,
    measures: Sequence[Measure],
    by: Sequence[str] = (),
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Aggregate per experiment, account, cookie and ``by``, adding ``analysis_id``, ``treated`` and ``assigned_at``.

    Aggregating before the joins reduces a crawler's events to one row per value of ``by``. If ``by`` has high
    cardinality, pass ``hot_keys`` from :func:`find_hot_ids`. AQE skew joins handle ids shared by many browsers.
    """
    candidates = _aggregate_candidate_browsers(
        events, assignments, measures, by, hot_keys
    )
    joined_df = _join_assignments(
        candidates, assignments, "user_id", by, hot_keys
    ).select(
        "experiment_id",
        *(null_to_sentinel(F.col(name)).alias(name) for name in BROWSER_ID_COLUMNS),
        *by,
        *names(measures),
        F.expr("coalesce(user_id, cookie_id) AS analysis_id"),
        F.expr("coalesce(treated_by_user_id, treated_by_cookie_id) AS treated"),
        F.expr("coalesce(assigned_by_user_id, assigned_by_cookie_id) AS assigned_at"),
    )
    return joined_df.filter("treated IS NOT NULL")


def arm_name(is_treated: Column) -> Column:
    return F.when(is_treated, TREATMENT).otherwise(CONTROL).alias("experiment_group")


def unit_arm() -> Column:
    """Return an aggregate expression that resolves a unit's arm from its enrolled rows."""
    return arm_name(F.bool_and("treated"))


def aggregate_units(
    events: DataFrame,
    assignments: DataFrame,
    measures: Sequence[Measure],
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Return one row per unit with its arm, the minimum of each attribute, and its measures.

    ``events`` must come from :func:`get_experiment_events`. They are grouped by the attributes first, because
    taking the minimum of a string column would force a sort-based aggregation over all events.

    Account assignments already have the unit key, so they are unioned and aggregated with the browser rows
    instead of joined to them. Each task therefore reduces an account to one row, regardless of its cookie count.
    """
    unit_measures = [*map(smallest, attributes), *measures]
    browsers = _aggregate_candidate_browsers(
        events, assignments, measures, attributes
    ).selectExpr(
        "coalesce(user_id, cookie_id) AS analysis_id",
        "experiment_id",
        "user_id IS NOT NULL AS signed_in",
        "treated_by_cookie_id",
        *names(unit_measures),
    )
    account_assignments = assignments.filter(
        F.col("experiment_group").isin(*ARMS) & (F.col("user_id") != NIL_UUID)
    ).selectExpr(
        "user_id AS analysis_id",
        "experiment_id",
        f"experiment_group = '{TREATMENT}' AS treated_by_user_id",
    )

    def resolve_by_assignment(name: str, account_expr: str, cookie_expr: str) -> Column:
        return F.expr(
            f"IF(bool_or(signed_in) AND count(treated_by_user_id) > 0, {account_expr}, {cookie_expr}) AS {name}"
        )

    # An account assignment overrides the cookie assignments of its signed-in browsers, and all of them are included.
    # Otherwise a unit includes only the browsers that have a cookie assignment.
    treated_expr = (
        "coalesce(treated_by_user_id, IF(signed_in, NULL, treated_by_cookie_id))"
    )
    agg_exprs = {
        measure.name: f"{measure.merged_by}({measure.name})"
        for measure in unit_measures
    }
    resolved_units = (
        browsers.unionByName(account_assignments, allowMissingColumns=True)
        .groupBy(*UNIT_KEY)
        .agg(
            resolve_by_assignment(
                "treated", f"bool_and({treated_expr})", "bool_and(treated_by_cookie_id)"
            ),
            *(
                resolve_by_assignment(
                    name,
                    agg_expr,
                    f"{agg_expr} FILTER (WHERE treated_by_cookie_id IS NOT NULL)",
                )
                for name, agg_expr in agg_exprs.items()
            ),
        )
    )
    return resolved_units.filter("treated IS NOT NULL").select(
        *UNIT_KEY, arm_name(F.col("treated")), *agg_exprs
    )


def build_experiment_units(
    events: DataFrame,
    assignments: DataFrame,
    experiments: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Build the per-user mart for all experiments."""
    return with_outcome_flags(
        aggregate_units(
            get_experiment_events(events, experiments),
            assignments,
            FUNNEL_COUNTS,
            attributes,
        )
    )


def build_account_units(
    events: DataFrame, assignments: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Build account-level units from signed-in events and account assignments, ignoring cookies."""
    signed_in_events = get_experiment_events(
        events.filter(F.col("user_id") != NIL_UUID), experiments
    )
    account_key = ["user_id", "experiment_id"]
    accounts = (
        signed_in_events.groupBy(*account_key)
        .agg(*take(FUNNEL_COUNTS))
        .join(_deduplicate_assignments(assignments, "user_id"), account_key)
    )
    unit_id = F.col("user_id").alias("analysis_id")
    arm = arm_name(F.col("treated_by_user_id"))
    return with_outcome_flags(
        accounts.select(unit_id, "experiment_id", arm, *names(FUNNEL_COUNTS))
    )


def build_session_units(
    events: DataFrame, assignments: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Return one row per unit with its arm, ``n_sessions`` and ``n_clicked_sessions``."""
    experiment_events = get_experiment_events(events, experiments)
    # A crawler can open a session per request, so aggregating per session does not remove the skew. Salt the joins.
    sessions = (
        aggregate_enrolled_browsers(
            experiment_events,
            assignments,
            [CLICKED],
            ["session_id"],
            find_hot_ids(experiment_events),
        )
        .groupBy(*UNIT_KEY, "session_id")
        .agg(F.bool_and("treated").alias("treated"), *merge([CLICKED]))
    )
    return sessions.groupBy(*UNIT_KEY).agg(
        unit_arm(),
        F.count("*").alias("n_sessions"),
        F.count_if("clicked").alias("n_clicked_sessions"),
    )
