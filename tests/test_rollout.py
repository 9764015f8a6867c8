"""Tests for assignment coverage and rollout payback, using hand-computed expected values."""

import pytest

from liftboard.operators import rollout
from liftboard.plans.readout.jobs import registered_only_readout
from liftboard.settings import Economics
from tests.support import (
    make_assignment,
    event,
    make_experiment,
    create_source_df,
    write_sources,
)


def inputs(spark, events, assignments):
    tables = {
        "raw_events": events,
        "experiment_assignments": assignments,
        "experiments": [make_experiment()],
    }
    return [create_source_df(spark, name, rows) for name, rows in tables.items()]


def test_coverage_classifies_in_window_events_as_enrolled_anonymous_or_unassigned(
    spark,
):
    events = [
        event(),
        event(cookie="in"),
        event(user="u", cookie="in"),
        event(cookie="out"),
        event("2026-03-02"),
    ]
    assignments = [make_assignment("control", cookie="in")] * 2 + [
        make_assignment("holdout", cookie="out")
    ]
    assert rollout.compute_assignment_coverage(
        *inputs(spark, events, assignments)
    ).collect() == [("x1", 4, 1, 2, 1, 0.5)]


def make_ten_day_experiment(contacts, treated_users=100):
    """Return the events and assignments for a ten-day experiment with 100 control users.

    ``contacts`` holds one ``(contacting users, contacts per user)`` pair per arm, control first.
    Every contact event is emitted twice to simulate duplicate delivery.
    """
    events, assignments = [], []
    for arm, arm_size, (n_users, contacts_per_user) in zip(
        ("control", "treatment"), (100, treated_users), contacts
    ):
        assignments += [
            make_assignment(arm, cookie=f"{arm}{n}") for n in range(arm_size)
        ]
        events += [event("2026-04-01", cookie=f"{arm}{n}") for n in range(arm_size)]
        events += [
            event(
                "2026-04-11", "contact_seller", cookie=f"{arm}{n // contacts_per_user}"
            )
            for n in range(n_users * contacts_per_user)
        ] * 2
    return events, assignments


def compute_payback_row(spark, events, assignments):
    (row,) = rollout.estimate_rollout_payback(
        *inputs(spark, events, assignments), economics=Economics(1000), heavy_one_in=5
    ).collect()
    return row


@pytest.mark.parametrize(
    "contacts, revenue, variances, payback",
    [
        ([(20, 1), (40, 1)], 40, (16 + 24) / 99, 25),
        ([(20, 1), (10, 1)], -20, (16 + 9) / 99, None),
        ([(20, 5), (30, 1)], -140, (400 + 21) / 99, None),
    ],
    ids=["gain", "loss", "more users but fewer contacts"],
)
def test_payback_is_computed_from_observed_contacts(
    spark, contacts, revenue, variances, payback
):
    row = compute_payback_row(spark, *make_ten_day_experiment(contacts))
    assert (
        row.days_observed,
        row.extra_revenue_per_day,
        row.payback_days,
    ) == pytest.approx((10, revenue, payback))
    margin = 1.959964 * (variances / 100) ** 0.5 * 200
    assert (row.revenue_low, row.revenue_high) == pytest.approx(
        (revenue - margin, revenue + margin), abs=1e-4
    )
    assert (
        row.pays_back == (payback is not None) == (row.slowest_payback_days is not None)
    )


def test_sample_ratio_mismatch_suppresses_payback(spark):
    row = compute_payback_row(
        spark, *make_ten_day_experiment([(20, 1), (150, 1)], treated_users=200)
    )
    assert row.extra_revenue_per_day == pytest.approx((0.75 - 0.2) * 300)
    assert (row.split_mismatch, row.payback_days, row.pays_back) == (True, None, False)


def test_revenue_is_reported_with_and_without_heavy_hitters(spark):
    events, assignments = make_ten_day_experiment(
        [(20, 1), (1, 120)], treated_users=101
    )
    row = compute_payback_row(spark, events, assignments)
    assert (row.extra_revenue_per_day, row.revenue_without_heavy) == pytest.approx(
        ((120 / 101 - 0.2) * 201, -40)
    )


def test_registered_only_readout_ignores_cookie_assignments(spark, tmp_path):
    events = [
        event(user="assigned", cookie="old"),
        event(kind="listing_click", user="assigned", cookie="new"),
        event(user="unassigned", cookie="new"),
        event(cookie="new", is_registered=1),
    ]
    assignments = [
        make_assignment("treatment", user="assigned", cookie="old"),
        make_assignment("control", cookie="new"),
    ]
    source = write_sources(
        tmp_path,
        raw_events=events,
        experiment_assignments=assignments,
        experiments=[make_experiment()],
    )
    (row,) = registered_only_readout(spark, source).collect()
    assert (row.n_control, row.n_treatment, row.ctr_treatment) == (0, 1, 1.0)
