"""Churn prediction for recently active users."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftboard.functions.dates import date_bitmap_count, date_bitmap_agg
from liftboard.operators.audience import get_identified_events
from liftboard.operators.learning import ProbabilityModel
from liftboard.vocabulary import CLICK, CONTACT, REGISTERED

_FLAG_CONDITIONS = {
    "registered": f"user_type = '{REGISTERED}'",
    "clicked": f"event_type = '{CLICK}'",
    "contacted": f"event_type = '{CONTACT}'",
}
_FEATURES = (
    "days_inactive",
    "log_days_inactive",
    "log_active_days",
    "active_span",
    *_FLAG_CONDITIONS,
)


def _build_churn_features(
    events: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Build per-user features from the horizon before ``as_of`` and a ``churned`` label from the next horizon."""
    window_events = (
        get_identified_events(events)
        .withColumn("days_ago", F.datediff(F.lit(as_of), "event_date"))
        .filter(F.col("days_ago").between(1 - horizon_days, horizon_days))
    )
    past_dates = date_bitmap_agg(
        F.when(F.col("days_ago") > 0, F.col("event_date")), horizon_days
    )
    users = window_events.groupBy(F.col("user").alias("analysis_id")).agg(
        F.expr("min(days_ago) FILTER (WHERE days_ago > 0) AS days_inactive"),
        F.expr("max(days_ago) AS first_seen_days_ago"),
        F.expr("min(days_ago) > 0 AS churned"),
        F.log(date_bitmap_count(past_dates, horizon_days)).alias("log_active_days"),
        *(
            F.expr(f"bool_or(days_ago > 0 AND {condition}) AS {name}")
            for name, condition in _FLAG_CONDITIONS.items()
        ),
    )
    return users.filter("days_inactive IS NOT NULL").selectExpr(
        "*",
        "ln(days_inactive) AS log_days_inactive",
        "first_seen_days_ago - days_inactive AS active_span",
    )


def predict_churn(events: DataFrame, as_of: date, horizon_days: int = 28) -> DataFrame:
    """Predict whether each user active in the ``horizon_days`` before ``as_of`` has no events in the next horizon.

    The model is trained on a snapshot from one horizon earlier, whose labels were known by ``as_of``.
    ``churned`` is the actual outcome, included for evaluation; it does not affect the score.
    """
    training_data = _build_churn_features(
        events, as_of - timedelta(days=horizon_days), horizon_days
    )
    model = ProbabilityModel.fit(training_data, "churned", _FEATURES)
    scored = model.score(
        _build_churn_features(events, as_of, horizon_days), "churn_probability"
    )
    return scored.select("analysis_id", "days_inactive", "churned", "churn_probability")
