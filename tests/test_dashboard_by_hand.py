"""Test traffic reports on eleven events against hand-calculated expected values."""

from datetime import date, timedelta

import pytest

from liftboard.catalog import JOBS
from liftboard.operators import quality
from liftboard.settings import Design
from liftboard.vocabulary import NIL_UUID
from tests.support import (
    parse_timestamp,
    event,
    make_experiment,
    create_source_df,
    write_sources,
)


def make_dashboard_event(when, kind="page_view", **overrides):
    return event(f"2026-{when}", kind, **{"category": "A", "region": "N", **overrides})


# Four users: cookies a, b and c, plus registered user u, who initially shares cookie a.
EVENTS = [
    *[make_dashboard_event("03-02 10:00", cookie="a")] * 2,
    make_dashboard_event("03-02 10:00", user="u", cookie="a", category="B"),
    make_dashboard_event("03-02 10:00"),
    make_dashboard_event(
        "03-02 11:00", "listing_click", cookie="a", category="B", region="S"
    ),
    make_dashboard_event("03-03 10:00", cookie="b", category=None, fingerprint_id="f"),
    make_dashboard_event("03-04 10:00"),
    make_dashboard_event("03-09 10:00", cookie="a"),
    make_dashboard_event("03-09 10:00", "contact_seller", cookie="a"),
    make_dashboard_event("03-09 10:00", cookie="c", fingerprint_id="f"),
    make_dashboard_event("04-01 10:00", user="u", cookie="z", fingerprint_id="f"),
]
FILTERS = [
    {
        "filter_id": 1,
        "grain": "week",
        "date_from": date(2026, 3, 3),
        "date_to": date(2026, 3, 9),
        "categories": [],
    },
    {"filter_id": 2, "grain": "month", "categories": ["B", "B", None]},
    {"filter_id": 3, "grain": "year"},
]
WINDOWS = [
    {
        "window_id": 1,
        "section": "realty",
        "start_date": date(2026, 3, 2),
        "end_date": date(2026, 3, 9),
    },
    {
        "window_id": 2,
        "section": "realty",
        "start_date": date(2026, 3, 3),
        "end_date": date(2026, 3, 5),
    },
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    source = write_sources(
        tmp_path_factory.mktemp("by_hand"),
        raw_events=EVENTS,
        dashboard_filters=FILTERS,
        test_windows=WINDOWS,
    )
    return lambda job_name: JOBS[job_name](spark, source).collect()


def test_dau_counts_distinct_users_per_level_and_excludes_anonymous(run):
    actual = {
        (day.day, dimension, level): dau
        for day, dimension, level, dau in run("daily_active_users")
    }
    assert {
        day: dau for (day, dimension, _), dau in actual.items() if dimension == "all"
    } == {2: 2, 3: 1, 9: 2, 1: 1}
    assert (
        actual[2, "category", "A"],
        actual[2, "category", "B"],
        actual[3, "category", None],
    ) == (1, 2, 1)


def test_stickiness_averages_dau_over_days_with_any_traffic(run):
    march, april = date(2026, 3, 1), date(2026, 4, 1)
    expected = [
        (march, "N", 4, 4, 5 / 4, 5 / 16),
        (march, "S", 1, 4, 1 / 4, 1 / 4),
        (april, "N", 1, 1, 1, 1),
    ]
    assert sorted(run("mau_stickiness")) == expected


def test_retention_is_weighted_over_mature_cohorts(run):
    assert sorted(run("retention_d7_d30")) == [
        (7, 3, 4, 1, 1 / 4),
        (30, 1, 2, 1, 1 / 2),
    ]


def test_churn_curve_fills_inactive_days_through_last_event_date(run):
    curves = {}
    for row in sorted(run("churn_curve")):
        curves.setdefault(row.cohort_date.day, []).append(row.churn_rate)
    assert curves == {
        2: [0, *[1] * 6, 0.5, *[1] * 22, 0.5],
        3: [0, *[1] * 29],
        9: [0, *[1] * 23],
    }


def test_saved_filters_count_distinct_users_per_period(run):
    assert sorted(row[:6] for row in run("period_metrics")) == [
        (1, date(2026, 3, 2), 1, 2, 0, 0),
        (1, date(2026, 3, 9), 2, 2, 0, 1),
        (2, date(2026, 3, 1), 2, 1, 1, 0),
    ]


def test_visit_distribution_includes_duplicate_and_anonymous_views(run):
    shares = {
        (dimension, level): share
        for dimension, level, _, share in run("visit_distribution")
    }
    assert [shares["category", level] for level in ("A", "B", None)] == [
        7 / 9,
        1 / 9,
        1 / 9,
    ]
    assert [shares["day_of_week", level] for level in "123"] == [
        6 / 9,
        1 / 9,
        2 / 9,
    ] and ("region", "S") not in shares


def test_seasonality_averages_over_all_occurrences_of_weekday(run):
    mondays = sorted(
        row[3:] for row in run("traffic_seasonality") if row.weekday_name == "Monday"
    )
    assert mondays == [(10, 2, 6, 0, 3, 0), (11, 2, 0, 1, 0, None)]


def test_candidate_window_end_date_is_exclusive(run):
    last_event_at = parse_timestamp("2026-03-04 10:00")
    assert sorted(run("test_window_audit")) == [
        (
            1,
            "Monday",
            "Monday",
            7,
            True,
            7,
            3,
            parse_timestamp("2026-03-02 10:00"),
            last_event_at,
            False,
        ),
        (
            2,
            "Tuesday",
            "Thursday",
            2,
            False,
            2,
            2,
            parse_timestamp("2026-03-03 10:00"),
            last_event_at,
            True,
        ),
    ]


def test_redesign_payback_assumes_five_percent_click_lift(run):
    (row,) = run("redesign_payback")
    assert row[2:] == pytest.approx((9 / 5, 1 / 9, 1, 0.01, 0.01, 0.1, 6_000_000))


def test_fingerprint_resolves_to_min_cookie_unless_user_is_registered(run):
    actual = {
        (row.user_id, row.cookie_id): row.resolved_id
        for row in run("fingerprint_identity")
    }
    expected_unregistered = {
        (NIL_UUID, "a"): "a",
        (NIL_UUID, "b"): "b",
        (NIL_UUID, "c"): "b",
        (NIL_UUID, NIL_UUID): NIL_UUID,
    }
    assert actual == expected_unregistered | {("u", "a"): "u", ("u", "z"): "u"}


def test_value_counts_sort_by_descending_frequency_and_include_nulls(run):
    categories = [
        row[1:] for row in run("event_value_counts") if row.column_name == "category"
    ]
    assert categories == [("A", 8, 8 / 11), ("B", 2, 2 / 11), (None, 1, 1 / 11)]


def test_crawler_impact_compares_conversion_with_and_without_most_active_cookie(spark):
    weekly_df = quality.crawler_impact(
        create_source_df(spark, "raw_events", EVENTS), one_in=2
    )
    assert [row[2:] for row in sorted(weekly_df.collect())] == [
        (7, 4 / 7, 1 / 6, 0, 0, None),
        (3, 2 / 3, 0, 0, None, None),
        (1, 0, 0, 0, None, None),
    ]


def test_masking_keeps_only_ids_allowed_for_user_type(spark, tmp_path):
    ids = {"user_id": "u", "cookie_id": "c", "fingerprint_id": None, "is_registered": 1}
    user_types = ["registered", "cookie", "Cookie"]
    visitors = [
        {"visitor_no": n, "user_type": user_type, **ids}
        for n, user_type in enumerate(user_types)
    ]
    masked_df = JOBS["mask_visitor_ids"](
        spark, write_sources(tmp_path, visitors=visitors)
    )
    expected = [
        (1, True, "u", "c", NIL_UUID),
        (0, True, NIL_UUID, "c", NIL_UUID),
        (0, False, NIL_UUID, NIL_UUID, NIL_UUID),
    ]
    assert [row[2:] for row in sorted(masked_df.collect())] == expected


def test_ninety_day_baseline_includes_every_day(spark, tmp_path):
    days = [
        parse_timestamp("2026-03-30") - timedelta(days=offset)
        for offset in range(1, 121)
    ]
    events = [event(day, cookie="daily", section="autoparts") for day in days]
    events += [
        event(day, "listing_click", cookie="alternate", section="autoparts")
        for day in days[::2]
    ]
    source = write_sources(
        tmp_path, raw_events=events, experiments=[make_experiment(section="autoparts")]
    )
    for job_name in ("ab_test_design", "experiment_duration"):
        assert (
            JOBS[job_name](spark, source, design=Design(baseline_days=90))
            .first()
            .mean_daily_users
            == 1.5
        )
