"""Readout tests for one experiment with 100 users per arm, using independently computed expected values."""

import hashlib
import math
from statistics import NormalDist, mean, variance

import pytest

from liftboard.catalog import JOBS
from tests.support import make_assignment, event, make_experiment, write_sources

CLICKERS_PER_ARM = {"control": 20, "treatment": 50}
STANDARD_NORMAL = NormalDist()


def make_user_events(arm, n):
    """Yield the events for user ``n`` of ``arm``.

    Every user has a pre-experiment event and a session in week 1, in which the first
    ``CLICKERS_PER_ARM[arm]`` users click twice. The first ten users have a second
    session exactly at the experiment's end timestamp.
    """
    user_fields = {
        "cookie": f"{arm}{n:02}",
        "section": "autoparts",
        "device_type": "desktop" if n % 4 else "mobile",
    }
    yield event("2026-03-10", "page_view" if n % 5 else "listing_click", **user_fields)
    yield event("2026-03-30", **user_fields)
    if n < CLICKERS_PER_ARM[arm]:
        yield from (
            event("2026-04-01", "listing_click", **user_fields) for _ in range(2)
        )
    if n < 10:
        yield event(
            "2026-04-27",
            "listing_click" if n < 5 else "page_view",
            session_id="s2",
            **user_fields,
        )


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    users = [(arm, n) for arm in CLICKERS_PER_ARM for n in range(100)]
    source = write_sources(
        tmp_path_factory.mktemp("by_hand"),
        raw_events=[row for user in users for row in make_user_events(*user)],
        experiment_assignments=[
            make_assignment(arm, cookie=f"{arm}{n:02}") for arm, n in users
        ],
        experiments=[make_experiment(section="autoparts", mde=0.5)],
    )
    return lambda job_name: sorted(JOBS[job_name](spark, source).collect())


def two_proportion_z_score(k_a, n_a, k_b, n_b):
    pooled_rate = (k_a + k_b) / (n_a + n_b)
    return (k_b / n_b - k_a / n_a) / math.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / n_a + 1 / n_b)
    )


def test_report_recommends_shipping_on_significant_lift(run):
    (row,) = run("experiment_report")
    assert row[1:8] == pytest.approx((100, 100, 1, 0.2, 0.5, 150, 4.447496))
    assert (row.ci_low, row.ci_high) == pytest.approx((0.174501, 0.425499), abs=1e-6)
    assert (row.reason, row.decision) == ("win", "ship")


def test_power_and_minimum_detectable_effect(run):
    (row,) = run("power_and_mde")
    std_error = math.sqrt(2 * 0.2 * 0.8 / 100)
    assert row[1:] == pytest.approx(
        (
            100,
            0.2,
            3.2415156 * std_error / 0.2,
            STANDARD_NORMAL.cdf(0.1 / std_error - 1.959964),
        )
    )


def test_event_ratios_count_every_click(run):
    assert [row[2:] for row in run("event_ratio_metrics")] == [
        (100, 105, 45, 0, 45 / 105, 0),
        (100, 105, 105, 0, 1, 0),
    ]


def test_novelty_check_shows_lift_decay_and_includes_end_timestamp_in_last_week(run):
    first_week, last_week = run("novelty_check")
    assert first_week[1:] == pytest.approx((1, 100, 100, 0.2, 0.5, 150, 0))
    assert last_week[1:] == pytest.approx((4, 10, 10, 0.5, 0.5, 0, -150))


def test_session_and_user_rates(run):
    for row, n_clickers in zip(
        run("session_vs_user_rate"), CLICKERS_PER_ARM.values(), strict=True
    ):
        session_rate = (n_clickers + 5) / 110
        assert row[2:] == pytest.approx(
            (
                100,
                110,
                session_rate,
                n_clickers / 100,
                0.9 * session_rate + 0.1 * (1 - (1 - session_rate) ** 2),
            )
        )


def test_bucketed_ttest_matches_welch_ttest(run):
    bucket_rates = []
    for arm, n_clickers in CLICKERS_PER_ARM.items():
        buckets = {}
        for n in range(100):
            bucket = int(hashlib.md5(f"{arm}{n:02}".encode()).hexdigest()[:8], 16) % 100
            buckets.setdefault(bucket, []).append(n < n_clickers)
        bucket_rates.append([mean(click_flags) for click_flags in buckets.values()])
    (se2_a, se2_b), (n_a, n_b) = (
        variance(rates) / len(rates) for rates in bucket_rates
    ), map(len, bucket_rates)
    t_stat = (mean(bucket_rates[1]) - mean(bucket_rates[0])) / math.sqrt(se2_a + se2_b)
    dof = (se2_a + se2_b) ** 2 / (se2_a * se2_a / (n_a - 1) + se2_b * se2_b / (n_b - 1))
    (row,) = run("bucketed_ttest")
    assert row[1:7] == pytest.approx((n_a, n_b, *map(mean, bucket_rates), t_stat, dof))


def test_aa_test_splits_pre_experiment_users(run):
    rows = run("aa_test")
    assert [row.salt for row in rows] == list(range(1, 101))
    for row in rows:
        group_a, group_b = [], []
        for arm, n in ((arm, n) for arm in CLICKERS_PER_ARM for n in range(100)):
            (
                group_a
                if hashlib.md5(f"{row.salt}:{arm}{n:02}".encode()).digest()[0] < 128
                else group_b
            ).append(n % 5 == 0)
        z = two_proportion_z_score(
            sum(group_a), len(group_a), sum(group_b), len(group_b)
        )
        assert row[1:] == pytest.approx(
            (
                len(group_a),
                len(group_b),
                sum(group_a),
                sum(group_b),
                z,
                2 * STANDARD_NORMAL.cdf(-abs(z)),
                abs(z) > 1.959964,
            )
        )


def test_segment_rates_are_rounded_to_four_places(run):
    device_rows = [
        row[2:] for row in run("segment_ctr_table") if row.dimension == "device_type"
    ]
    assert device_rows == [
        ("desktop", "control", 75, 0.2),
        ("desktop", "treatment", 75, 0.4933),
        ("mobile", "control", 25, 0.2),
        ("mobile", "treatment", 25, 0.52),
    ]


def test_segment_p_values_use_benjamini_hochberg_correction(run):
    rows = {row.level: row for row in run("segment_lift_tests")}
    p_desktop, p_mobile = (
        2 * STANDARD_NORMAL.cdf(-z)
        for z in (
            two_proportion_z_score(15, 75, 37, 75),
            two_proportion_z_score(5, 25, 13, 25),
        )
    )
    assert (rows["mobile"].p_value, rows["mobile"].q_value) == pytest.approx(
        (p_mobile, p_mobile)
    )
    assert rows["desktop"].q_value == pytest.approx(
        p_desktop * len(rows) / (len(rows) - 1)
    )


def test_sequential_readout_allows_stopping_from_first_significant_day(run):
    rows = run("sequential_readout")
    variance_ratio = (0.5 * 0.35) ** 2 / (0.35 * 0.65 * 2 / 100)
    z = two_proportion_z_score(20, 100, 50, 100)
    likelihood_ratio = math.exp(
        z * z / 2 * variance_ratio / (1 + variance_ratio)
    ) / math.sqrt(1 + variance_ratio)
    assert [row.may_stop for row in rows] == [False] * 2 + [True] * 27
    assert rows[2].anytime_p_value == pytest.approx(1 / likelihood_ratio)


def test_only_in_window_treatment_events_are_flagged_as_exposed(run):
    rows = run("flag_exposure")
    assert (
        len(rows),
        sum(row.in_window for row in rows),
        sum(row.exposed for row in rows),
    ) == (560, 360, 210)


def test_preview_returns_first_five_users_and_total_row_count(run):
    actual = [
        (row.row_no, row.analysis_id, row.n_clicks, row.n_rows_total)
        for row in run("preview_ab_mart")
    ]
    assert actual == [(n + 1, f"control0{n}", 3, 200) for n in range(5)]
