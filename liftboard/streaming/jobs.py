"""Streaming jobs. Each processes the event files that have arrived since its last run and returns its output table.

Results do not depend on how events are ordered or split across files, and late events are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard.functions.ids import experiment_hash
from liftboard.functions.measures import event_flag_measure, merge, smallest
from liftboard.operators import cohorts, merging, readout, staging, units, windows
from liftboard.operators.bounds import collect_distinct_values
from liftboard.sources import tables
from liftboard.sources.inputs import Sources
from liftboard.sources.warehouse import TableSpec, Warehouse
from liftboard.streaming import queries
from liftboard.streaming.runner import append_exactly_once, apply_micro_batches
from liftboard.vocabulary import CLICK, CONTACT, REALTY


def _events(spark: SparkSession, source: str) -> DataFrame:
    return Sources(spark, source).stream("raw_events")


def _upsert_days(
    warehouse: Warehouse, spec: TableSpec, stream_df: DataFrame
) -> DataFrame:
    """Upsert the stream's updated rows into the table, rewriting only the affected date partitions."""
    table = warehouse.table(spec)

    def upsert_batch(changes: DataFrame, label: str) -> None:
        upserted = merging.upsert(
            merging.filter_by_changed_values(table.read(), changes, spec.partition_by),
            changes,
            spec.key,
        )
        table.replace(merging.repartition_for_write(upserted, spec.partition_by), label)

    return apply_micro_batches(table, stream_df, upsert_batch)


def stream_load_events(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append each new event file to the event table exactly once."""
    return append_exactly_once(
        Warehouse(spark, target), tables.STREAMED_EVENTS, _events(spark, source)
    )


def stream_click_contacts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Join clicks to their matching contacts, regardless of arrival order."""
    pairs = queries.join_clicks_to_contacts(_events(spark, source))
    return append_exactly_once(Warehouse(spark, target), tables.CLICK_CONTACTS, pairs)


def stream_dashboard_mart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the daily realty mart, with exact distinct user counts."""
    mart = queries.aggregate_dashboard_mart(
        staging.stage_section(_events(spark, source), REALTY)
    )
    return _upsert_days(Warehouse(spark, target), tables.LIVE_DASHBOARD, mart)


def stream_hourly_funnel(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count views, clicks and contacts per section and hour, deduplicating redelivered events."""
    funnel = queries.aggregate_hourly_funnel(_events(spark, source)).withColumn(
        "event_date", F.col("hour_start").cast("date")
    )
    return _upsert_days(
        Warehouse(spark, target), tables.LIVE_HOURLY_FUNNEL, funnel
    ).drop("event_date")


def stream_user_cohorts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update each realty user's cohort and day-7 and day-30 retention, even if the first visit arrives late."""
    table = Warehouse(spark, target).table(tables.LIVE_USER_COHORTS)
    user_cohorts = cohorts.build_user_cohorts(
        staging.stage_section(_events(spark, source), REALTY)
    )
    return apply_micro_batches(table, user_cohorts, table.merge)


def stream_session_summaries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Aggregate events to one row per session, with its start and end times and the funnel steps reached."""
    table = Warehouse(spark, target).table(tables.LIVE_SESSIONS)
    return apply_micro_batches(
        table, queries.summarize_sessions(_events(spark, source)), table.merge
    )


def stream_experiment_monitor(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally update each experiment's arm sizes, click rate and guardrail metric.

    A micro-batch aggregates assignments and rewrites units only for the experiments it has events for.
    """
    sources = Sources(spark, source)
    warehouse = Warehouse(spark, target)
    units_table = warehouse.table(tables.LIVE_UNITS)
    arms_table = warehouse.table(tables.LIVE_ARMS)
    partition_col = units_table.spec.partition_by
    outcomes = [
        event_flag_measure("had_click", CLICK),
        event_flag_measure("had_contact", CONTACT),
    ]

    def process_batch(events: DataFrame, label: str) -> None:
        experiment_events = windows.get_experiment_events(events, sources.experiments)
        hash_by_id = dict(
            collect_distinct_values(
                experiment_events, F.struct("experiment_id", experiment_hash())
            )
        )
        batch_hashes = list(hash_by_id.values())
        assignments = sources.assignments.filter(
            F.col("experiment_id").isin(*hash_by_id)
        )
        is_affected = F.col(partition_col).isin(batch_hashes)
        batch_units = units.aggregate_units(
            experiment_events, assignments, outcomes
        ).withColumn(partition_col, experiment_hash())
        # "control" sorts first, so a later event in that arm reassigns the unit to control.
        grouped = (
            units_table.read()
            .filter(is_affected)
            .unionByName(batch_units)
            .groupBy(*units_table.spec.key, partition_col)
        )
        units_table.replace(
            grouped.agg(*merge([smallest("experiment_group"), *outcomes])), label
        )

        totals = readout.compute_arm_totals(
            units_table.read().filter(is_affected), ["experiment_id"]
        )
        arms_table.replace(
            arms_table.read()
            .filter(~experiment_hash().isin(batch_hashes))
            .unionByName(totals),
            label,
        )

    required_cols = ("section", "event_timestamp", "event_type", "user_id", "cookie_id")
    return apply_micro_batches(
        arms_table, _events(spark, source).select(*required_cols), process_batch
    )
