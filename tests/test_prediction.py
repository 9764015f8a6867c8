"""Tests for the prediction jobs: row coverage, holdout accuracy and absence of data leakage."""

import random
from datetime import timedelta

import pandas as pd
import pyarrow as pa
import pytest

from liftboard.catalog import load_sql
from liftboard.operators.learning import ProbabilityModel
from liftboard.plans.prediction import jobs
from tests.awkward import awkward_tables
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    make_assignment,
    parse_timestamp,
    event,
    to_dicts,
    run_duckdb_sql,
    settings,
    write_sources,
)

EXPECTED_COLUMNS_SQL = {
    jobs.churn_prediction: f"""
        SELECT analysis_id,
            (DATE '2026-05-03' - max(event_date) FILTER (event_date < '2026-05-03'))::INT AS days_inactive,
            max(event_date) < '2026-05-03' AS churned
        FROM ({load_sql("realty_visits")})
        WHERE event_date BETWEEN '2026-04-05' AND '2026-05-30'
        GROUP BY analysis_id HAVING days_inactive IS NOT NULL""",
    jobs.contact_propensity: f"""
        SELECT session_id, had_contact FROM ({load_sql("stream_session_summaries")})
        WHERE section = 'realty' AND had_click AND started_at >= '2026-05-01'""",
    jobs.dau_forecast: f"""
        SELECT section, category, DATE '2026-05-17' + n::INT AS event_date,
            count(DISTINCT tracked_user) FILTER (day = n) AS actual_users,
            count(DISTINCT tracked_user) FILTER (day = n % 7 - 7) AS naive_users
        FROM (
            SELECT section, category, tracked_user, event_date - DATE '2026-05-17' AS day
            FROM ({load_sql("dated_events")}) WHERE section IN ('autoparts', 'realty') AND tracked_user IS NOT NULL
        ), range(14) days(n)
        GROUP BY section, category, n HAVING min(day) < 0""",
}


def table(df):
    return df.toArrow().to_pandas()


def compute_auc(scores, labels):
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


@pytest.mark.parametrize("job", EXPECTED_COLUMNS_SQL, ids=lambda job: job.__name__)
def test_every_eligible_row_gets_a_valid_score(spark, awkward_source, job):
    result = job(spark, awkward_source).toArrow()
    score_col = result.column_names[-1]
    assert_same_rows(
        result.drop_columns(score_col),
        run_duckdb_sql(awkward_source, EXPECTED_COLUMNS_SQL[job]),
    )
    upper_bound = 1 if score_col.endswith("probability") else float("inf")
    assert result.num_rows and all(
        0 <= value <= upper_bound for value in result[score_col].to_pylist()
    )


@pytest.mark.parametrize(
    "job, cut_off, outcome",
    [
        (jobs.churn_prediction, "2026-05-03", "churned"),
        (jobs.dau_forecast, "2026-05-17", "actual_users"),
    ],
    ids=["churn", "forecast"],
)
def test_scores_are_independent_of_post_cutoff_events_and_partitioning(
    spark, awkward_source, tmp_path, job, cut_off, outcome
):
    pre_cutoff_events = [
        row
        for row in awkward_tables()["raw_events"]
        if row["event_timestamp"] < parse_timestamp(cut_off)
    ]
    with settings(spark, LARGE_SCALE_CONF):
        expected = to_dicts(
            job(
                spark, write_sources(tmp_path, raw_events=pre_cutoff_events[::-1])
            ).drop(outcome)
        )
    assert_same_rows(job(spark, awkward_source).drop(outcome), expected)


def test_contact_events_do_not_leak_into_session_scores(
    spark, awkward_source, tmp_path
):
    scores = to_dicts(
        jobs.contact_propensity(spark, awkward_source).drop("had_contact")
    )
    sentinel_features = {"category": "", "device_type": "", "user_type": ""}
    contacts = [
        event(
            "2026-05-30",
            "contact_seller",
            session_id=row["session_id"],
            **sentinel_features,
        )
        for row in scores
    ]
    source = write_sources(
        tmp_path, raw_events=awkward_tables()["raw_events"] + contacts
    )
    assert_same_rows(jobs.contact_propensity(spark, source).drop("had_contact"), scores)


def test_churn_scores_beat_recency_baseline_and_are_calibrated(spark, large_source):
    users = table(jobs.churn_prediction(spark, large_source))
    assert compute_auc(users.churn_probability, users.churned) > compute_auc(
        users.days_inactive, users.churned
    )
    assert users.churn_probability.mean() == pytest.approx(
        users.churned.mean(), abs=0.1
    )


def test_contact_scores_beat_favorite_baseline_and_are_calibrated(spark, large_source):
    summaries = (
        run_duckdb_sql(large_source, load_sql("stream_session_summaries"))
        .to_pandas()
        .query("section == 'realty'")
    )
    sessions = table(jobs.contact_propensity(spark, large_source)).merge(summaries)
    assert compute_auc(
        sessions.contact_probability, sessions.had_contact
    ) > compute_auc(sessions.had_favorite, sessions.had_contact)
    assert sessions.contact_probability.mean() == pytest.approx(
        sessions.had_contact.mean(), abs=0.05
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_source):
    forecast = table(jobs.dau_forecast(spark, large_source))
    assert (forecast.forecast_users - forecast.actual_users).abs().sum() < (
        forecast.naive_users - forecast.actual_users
    ).abs().sum()


def test_forecast_captures_weekly_seasonality_and_ignores_tracking_outage(
    spark, tmp_path
):
    days = [
        parse_timestamp("2026-03-02") + timedelta(days=offset) for offset in range(90)
    ]
    dau_by_day = {day: 30 if day.weekday() >= 5 else 20 for day in days} | {
        parse_timestamp("2026-05-14"): 2
    }
    events = [
        event(day, cookie=f"c{n}")
        for day, count in dau_by_day.items()
        for n in range(count)
    ]
    forecast = table(
        jobs.dau_forecast(spark, write_sources(tmp_path, raw_events=events))
    )
    assert forecast.forecast_users.tolist() == pytest.approx(
        forecast.actual_users.tolist()
    )


def test_forecast_includes_category_inactive_for_ten_weeks(spark, tmp_path):
    steady_events = [
        event(parse_timestamp("2026-03-02") + timedelta(days=day), cookie=f"c{n}")
        for day in range(76)
        for n in range(20)
    ]
    old_events = [
        event("2026-03-02", cookie=f"old{n}", category="old") for n in range(6)
    ]
    forecast = table(
        jobs.dau_forecast(
            spark, write_sources(tmp_path, raw_events=steady_events + old_events)
        )
    )
    assert (forecast[forecast.category == "old"].forecast_users > 0).all()
    sunday, monday, tuesday = (
        forecast.groupby("event_date").forecast_users.sum().iloc[:3]
    )
    assert sunday < monday > tuesday


def test_contact_scores_capture_effect_in_600th_most_frequent_category(spark, tmp_path):
    def make_session(session_id, category, timestamp, contacted=False):
        event_types = ["listing_click", "contact_seller"][: 1 + contacted]
        return [
            event(timestamp, event_type, session_id=session_id, category=f"k{category}")
            for event_type in event_types
        ]

    common_sessions = [
        make_session(f"{k}-{n}", k, "2026-04-01", n < 4)
        for k in range(599)
        for n in range(20)
    ]
    rare_sessions = [
        make_session(f"599-{n}", 599, "2026-04-01", True) for n in range(19)
    ]
    holdout_sessions = [
        make_session("usual", 0, "2026-05-02"),
        make_session("planted", 599, "2026-05-02"),
    ]
    source = write_sources(
        tmp_path,
        raw_events=[
            row
            for rows in common_sessions + rare_sessions + holdout_sessions
            for row in rows
        ],
    )
    scores = (
        table(jobs.contact_propensity(spark, source))
        .set_index("session_id")
        .contact_probability
    )
    assert scores["usual"] == pytest.approx(0.2, abs=0.01) and scores["planted"] > 0.5


def test_uplift_recovers_simulated_heterogeneous_treatment_effect(spark, tmp_path):
    rng = random.Random(4)
    events = []
    assignments = []
    device_by_cookie = {}
    for n in range(8000):
        cookie = f"c{n}"
        arm = rng.choice(["control", "treatment"])
        device_by_cookie[cookie] = rng.choice(["mobile", "desktop", None])
        clicked = rng.random() < (
            0.6 if (arm, device_by_cookie[cookie]) == ("treatment", "mobile") else 0.3
        )
        event_type = "listing_click" if clicked else "page_view"
        events.append(
            event(
                kind=event_type,
                cookie=cookie,
                section="autoparts",
                device_type=device_by_cookie[cookie],
            )
        )
        assignments.append(make_assignment(arm, cookie=cookie))
    source = write_sources(
        tmp_path, raw_events=events, experiment_assignments=assignments
    )

    users = table(jobs.uplift_scores(spark, source)).set_index("analysis_id")
    assert sorted(users.index) == sorted(device_by_cookie)
    is_mobile = pd.Series(device_by_cookie)[users.index] == "mobile"
    assert users.uplift[is_mobile].mean() == pytest.approx(0.3, abs=0.06)
    assert users.uplift[~is_mobile].mean() == pytest.approx(0.0, abs=0.04)
    targeted_ctr = (
        users.nlargest(2000, "uplift").groupby("experiment_group").had_click.mean()
    )
    assert targeted_ctr["treatment"] - targeted_ctr["control"] > 0.2


@pytest.mark.parametrize(
    "labels", [[], [True] * 50, [False], [True, False, False]], ids=len
)
def test_constant_features_predict_smoothed_base_rate(spark, labels):
    columns = {
        "y": pa.array(labels, pa.bool_()),
        "x": pa.array([1.0] * len(labels), pa.float64()),
    }
    train_df = spark.createDataFrame(pa.table(columns)).selectExpr(
        "*", "string(NULL) AS kind"
    )
    model = ProbabilityModel.fit(train_df, "y", ["x", "kind"])
    score = (
        model.score(spark.sql("SELECT 1.0 AS x, 'new' AS kind"), "score").first().score
    )
    assert score == pytest.approx((sum(labels) + 0.5) / (len(labels) + 1), abs=1e-6)
