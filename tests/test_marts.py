"""Tests for staging and marts on small, hand-checked datasets."""

from datetime import date

import pytest

from liftboard.operators import marts, staging, units
from liftboard.settings import LAYOUT_TEST
from liftboard.vocabulary import NIL_UUID
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    make_assignment,
    index_by_key,
    event,
    make_experiment,
    create_source_df,
    settings,
)

ASSIGNMENTS = [
    make_assignment("control", "u1", "c1"),
    make_assignment("treatment", cookie="c2"),
    make_assignment("control", cookie="c3"),
]

AUTOPARTS_CASES = {
    "before the window": (
        "control",
        event("2026-03-29 23:59:59", "listing_click", "u1", "c1"),
    ),
    "first instant": ("control", event("2026-03-30", "page_view", "u1", "c1")),
    "account beats cookie": (
        "control",
        event("2026-04-01 10:00", "page_view", "u1", "c2"),
    ),
    "cookie only": ("treatment", event("2026-04-02 10:00", cookie="c2")),
    "contact first": (
        "treatment",
        event("2026-04-02 10:00:30", "contact_seller", cookie="c2"),
    ),
    "click later": (
        "treatment",
        event("2026-04-02 10:02", "listing_click", cookie="c2"),
    ),
    "anonymous": ("none", event("2026-04-03 12:00")),
    "unassigned": ("none", event("2026-04-03 13:00", cookie="c9")),
    "last instant": ("control", event("2026-04-27", cookie="c3")),
    "after the window": (
        "control",
        event("2026-04-27 00:00:05", "listing_click", cookie="c3"),
    ),
}
AUTOPARTS_EVENT_ROWS = [
    {**row, "event_id": case, "section": "autoparts"}
    for case, (_, row) in AUTOPARTS_CASES.items()
]

REALTY_EVENT_ROWS = [
    event("2026-03-07 09:00", cookie="c5"),
    event("2026-03-07 09:01", "listing_click", cookie="c5"),
    event("2026-03-07 10:00", cookie="c6"),
    event("2026-03-07 11:00"),
    event("2026-03-07 12:00"),
    event("2026-03-09 08:00", cookie="c5"),
    event("2026-03-14 08:00", cookie="c6"),
    event("2026-04-06 08:00", cookie="c5"),
]


@pytest.fixture(params=[{}, LARGE_SCALE_CONF], ids=["small log", "large log"])
def stage(spark, request):
    def run_staging(events, assignments, **options):
        assignments_df = create_source_df(spark, "experiment_assignments", assignments)
        return staging.stage_experiment_events(
            create_source_df(spark, "raw_events", events),
            assignments_df,
            "autoparts",
            **options
        )

    with settings(spark, request.param):
        yield run_staging


def collect_sorted_tuples(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_staging_resolves_experiment_group(stage):
    staged_df = stage(AUTOPARTS_EVENT_ROWS + REALTY_EVENT_ROWS, ASSIGNMENTS)
    expected = [
        (case, arm, NIL_UUID if arm == "none" else "x1")
        for case, (arm, _) in AUTOPARTS_CASES.items()
    ]
    assert collect_sorted_tuples(
        staged_df, "event_id", "experiment_group", "experiment_id"
    ) == sorted(expected)


def test_staging_fans_out_to_one_row_per_user_and_cookie_match_pair(stage):
    assignments = [
        make_assignment("control", user="u1"),
        make_assignment("", user="u1", experiment="x2"),
        *[make_assignment("treatment", cookie="c1", experiment="x3")] * 3,
    ]
    events = [event(user="u1", cookie="c1", section="autoparts")]
    arm_cols = ("experiment_group", "experiment_id")
    assert (
        collect_sorted_tuples(stage(events, assignments), *arm_cols)
        == [("control", "x1")] * 3 + [("treatment", "x3")] * 3
    )
    assert collect_sorted_tuples(
        stage(events, assignments, experiment_id="x1"), *arm_cols
    ) == [("control", "x1")]


def test_ab_mart_with_and_without_staging(spark, stage):
    mart_df = marts.ab_mart(stage(AUTOPARTS_EVENT_ROWS, ASSIGNMENTS), LAYOUT_TEST)
    assert collect_sorted_tuples(
        mart_df,
        "analysis_id",
        "experiment_group",
        "had_click",
        "had_contact",
        "n_page_views",
        "n_clicks",
    ) == [
        ("c2", "treatment", 1, 1, 1, 1),
        ("c3", "control", 0, 0, 1, 0),
        ("u1", "control", 0, 0, 2, 0),
    ]
    raw_dfs = create_source_df(
        spark, "raw_events", AUTOPARTS_EVENT_ROWS
    ), create_source_df(spark, "experiment_assignments", ASSIGNMENTS)
    assert_same_rows(marts.build_ab_mart_from_raw(*raw_dfs, LAYOUT_TEST), mart_df)


def test_experiment_units_do_not_fan_out_and_conflicting_arms_resolve_to_control(spark):
    assignments = [
        *[make_assignment("treatment", cookie="c1")] * 3,
        make_assignment("control", cookie="c2"),
    ]
    events = [
        event(cookie="c1"),
        *(event(user="u1", cookie=cookie) for cookie in ("c1", "c2", "unassigned")),
    ]
    units_df = units.build_experiment_units(
        create_source_df(spark, "raw_events", events),
        create_source_df(spark, "experiment_assignments", assignments),
        create_source_df(spark, "experiments", [make_experiment()]),
    )
    assert collect_sorted_tuples(
        units_df, "analysis_id", "experiment_group", "n_page_views"
    ) == [
        ("c1", "treatment", 1),
        ("u1", "control", 2),
    ]


def test_dashboard_mart(spark):
    mart_df = marts.dashboard_mart(
        create_source_df(spark, "raw_events", REALTY_EVENT_ROWS)
    )
    assert collect_sorted_tuples(
        mart_df,
        "event_date",
        "day_of_week",
        "is_weekend",
        "user_type",
        "n_unique_users",
        "n_page_views",
    ) == [
        (date(2026, 3, 7), 6, 1, "anonymous", 1, 2),
        (date(2026, 3, 7), 6, 1, "cookie", 2, 2),
        (date(2026, 3, 9), 1, 0, "cookie", 1, 1),
        (date(2026, 3, 14), 6, 1, "cookie", 1, 1),
        (date(2026, 4, 6), 1, 0, "cookie", 1, 1),
    ]


def test_dashboard_mart_can_exclude_anonymous_visitors_from_user_count(spark):
    mart_df = marts.dashboard_mart(
        create_source_df(spark, "raw_events", REALTY_EVENT_ROWS),
        ["user_type"],
        count_anonymous=False,
    )
    anonymous_row = index_by_key(mart_df, "event_date", "user_type")[
        date(2026, 3, 7), "anonymous"
    ]
    assert (anonymous_row["n_unique_users"], anonymous_row["n_page_views"]) == (0, 2)


def test_retention_mart(spark):
    mart_df = marts.retention_mart(
        create_source_df(spark, "raw_events", REALTY_EVENT_ROWS)
    )
    assert collect_sorted_tuples(mart_df, *mart_df.columns) == [
        (date(2026, 3, 7), 0, 2, 2, 1.0),
        (date(2026, 3, 7), 2, 1, 2, 0.5),
        (date(2026, 3, 7), 7, 1, 2, 0.5),
        (date(2026, 3, 7), 30, 1, 2, 0.5),
    ]
