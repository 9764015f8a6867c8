"""Jobs that train models on historical data. The default cutoff dates hold out later events for evaluation."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard.operators import churn, forecast, marts, propensity, uplift, windows
from liftboard.settings import LAYOUT_TEST, Experiment
from liftboard.sources.inputs import Sources
from liftboard.vocabulary import REALTY, SECTIONS


def _events(spark: SparkSession, source: str, *sections: str) -> DataFrame:
    return Sources(spark, source).events.filter(F.col("section").isin(*sections))


def churn_prediction(
    spark: SparkSession,
    source: str,
    as_of: date = date(2026, 5, 3),
    section: str = REALTY,
) -> DataFrame:
    """Predict which realty users active in the last four weeks will be inactive for the next four."""
    return churn.predict_churn(_events(spark, source, section), as_of)


def contact_propensity(
    spark: SparkSession,
    source: str,
    as_of: date = date(2026, 5, 1),
    section: str = REALTY,
) -> DataFrame:
    """Predict which realty sessions with a click convert to a seller contact."""
    events = _events(spark, source, section)
    return propensity.predict_contacts(
        events, datetime(as_of.year, as_of.month, as_of.day)
    )


def dau_forecast(
    spark: SparkSession, source: str, as_of: date = date(2026, 5, 17)
) -> DataFrame:
    """Forecast two weeks of daily active users per section and category, with weekly seasonality."""
    return forecast.forecast_daily_users(_events(spark, source, *SECTIONS), as_of)


def uplift_scores(
    spark: SparkSession, source: str, test: Experiment = LAYOUT_TEST
) -> DataFrame:
    """Predict the new layout's uplift for each user in the layout test, to support a targeted rollout."""
    sources = Sources(spark, source)
    ab_mart = marts.build_ab_mart_from_raw(sources.events, sources.assignments, test)
    baseline_events = windows.filter_baseline_events(
        _events(spark, source, test.section), test
    )
    return uplift.predict_uplift(ab_mart, baseline_events)
