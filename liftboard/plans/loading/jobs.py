"""Jobs that ingest events and assignments into the warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard.functions.dates import period_start
from liftboard.functions.ids import analysis_id, experiment_hash
from liftboard.functions.measures import EVENT_SPAN, take
from liftboard.operators import assignment, collector, merging, sessions
from liftboard.operators.bounds import collect_distinct_values
from liftboard.plans.loads import get_pending_loads_for_table, get_pending_loads
from liftboard.sources import tables
from liftboard.sources.inputs import Sources
from liftboard.sources.schemas import (
    EVENT_COLUMNS,
    create_local_dataframe,
    build_schema,
)
from liftboard.sources.scratch import materialize
from liftboard.sources.warehouse import StoredTable, Warehouse

_LOG = logging.getLogger(__name__)


def _append_new_rows(table: StoredTable, df: DataFrame) -> None:
    """Append rows whose key is not already in the table, so a rerun also completes an interrupted append."""
    table.append(merging.exclude_existing_keys(df, table.read(), table.spec.key))


def load_raw_events(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Recreate the event table and append the clickstream one load at a time; return per-load statistics."""
    events = Sources(spark, source).events
    table = Warehouse(spark, target).table(tables.RAW_EVENTS)
    loads = get_pending_loads(events)
    table.recreate()
    load_stats, previous_count = [], 0
    for load in loads:
        table.append(load.rows)
        row_count = table.read().count()
        _LOG.info(
            "Load %s: %s rows appended, %s stored",
            load.number,
            row_count - previous_count,
            row_count,
        )
        load_stats.append(
            {
                "load_batch": load.number,
                "n_rows": row_count - previous_count,
                "n_rows_total": row_count,
            }
        )
        previous_count = row_count
    time_ranges = events.groupBy("load_batch").agg(*take(EVENT_SPAN))
    return create_local_dataframe(
        spark, load_stats, build_schema("load_batch", "n_rows", "n_rows_total")
    ).join(time_ranges, "load_batch")


def load_session_events(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Explode wide session rows into events and append the new ones to an event table; return that table."""
    table = Warehouse(spark, target).table(tables.SESSION_EVENTS)
    _append_new_rows(
        table,
        sessions.sessions_to_events(Sources(spark, source).read("pending_sessions")),
    )
    return table.read()


def load_assignment_log(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Enrol trackable visitors in the experiments they triggered and rebuild the assignment table."""
    sources = Sources(spark, source)
    assignment_log = assignment.build_assignment_log(
        sources.read("visitors"), sources.events, sources.experiments
    )
    stored_log = Warehouse(spark, target).store(tables.ASSIGNMENTS, assignment_log)
    return stored_log.withColumn("analysis_id", analysis_id()).select(
        *assignment_log.columns
    )


def ingest_collector_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse the tracker's JSON lines, load the valid ones and quarantine the rest; return each line's status.

    Both tables record the source file and line, so reruns are idempotent and still pick up late-arriving lines.
    """
    warehouse = Warehouse(spark, target)
    parsed = collector.parse_lines(Sources(spark, source).read("collector_lines"))
    is_valid = F.col("status") == collector.STATUS_OK
    # Parsing is expensive, so materialize the result once for both tables. Only quarantined rows need the payload.
    lines = materialize(
        parsed.withColumn("payload", F.when(~is_valid, F.col("payload")))
    )
    _append_new_rows(warehouse.table(tables.COLLECTED_EVENTS), lines.filter(is_valid))
    _append_new_rows(
        warehouse.table(tables.QUARANTINED_LINES),
        lines.filter(~is_valid).withColumnRenamed("status", "reason"),
    )
    return lines.select("line_id", "status", *EVENT_COLUMNS)


def upsert_events(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert each load into a table with one row per event, deduplicating redeliveries and applying corrections.

    The table is merge-on-read: a load writes only its own rows and does not scan existing ones. Deliveries of the
    same event are merged at read time, and permanently when the table's layers are compacted.
    """
    table = Warehouse(spark, target).table(tables.UNIQUE_EVENTS)
    for load in get_pending_loads_for_table(table, Sources(spark, source).events):
        table.merge(merging.with_delivery_metadata(load.rows), load.label)
    return table.read()


def upsert_first_assignments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the assignment log, keeping the earliest assignment as the permanent arm per experiment and user.

    The log is merged one month at a time, rewriting only the partitions for that month's experiments. A month is
    reprocessed if its data has changed since it was merged.
    """
    table = Warehouse(spark, target).table(tables.FIRST_ASSIGNMENTS)
    partition_col = table.spec.partition_by
    month = period_start(F.col("assigned_at").cast("date"), "month")
    assignment_log = Sources(spark, source).assignments.withColumn("month", month)
    month_labels = assignment_log.groupBy("month").agg(
        F.expr("concat_ws('.', month, count(*), sum(hash(*))) AS label")
    )
    pending_months = [
        row
        for row in collect_distinct_values(month_labels, F.struct("month", "label"))
        if row.label not in table.labels
    ]
    if pending_months:
        assignment_log = materialize(
            assignment_log.filter(
                F.col("month").isin([row.month for row in pending_months])
            ),
            partition_by="month",
        )
    for month_start, label in pending_months:
        updates = assignment_log.filter(F.col("month") == month_start).withColumn(
            partition_col, experiment_hash()
        )
        merged = merging.merge_first_assignments(
            merging.filter_by_changed_values(table.read(), updates, partition_col),
            updates,
        )
        table.replace(merged.withColumn(partition_col, experiment_hash()), label)
    return table.read().drop(partition_col)
