"""Jobs that refresh the marts incrementally, one load at a time, without rereading events from earlier loads.

When a job writes several tables, a load counts as applied once it is committed to the last one. Earlier writes are
either idempotent or skipped based on their label, so a run can safely be interrupted at any point.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard.operators import marts, merging, staging, windows
from liftboard.plans.loads import Load, get_pending_loads_for_table
from liftboard.settings import LAYOUT_TEST
from liftboard.sources import tables
from liftboard.sources.inputs import Sources
from liftboard.sources.schemas import ATTRIBUTES, DIMENSIONS
from liftboard.sources.scratch import materialize
from liftboard.sources.warehouse import Warehouse
from liftboard.vocabulary import REALTY

_VISIT_COLUMNS = ("load_batch", "section", "event_timestamp", "user_id", "cookie_id")


def _filter_realty_events(load: Load) -> DataFrame:
    return load.rows.filter(F.col("section") == REALTY)


def refresh_dashboard_mart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the daily realty mart, overwriting only the dates affected by a load's new or late-arriving rows."""
    warehouse = Warehouse(spark, target)
    user_slices = warehouse.table(tables.USER_SLICES)
    mart = warehouse.table(tables.REFRESHED_DASHBOARD)
    for load in get_pending_loads_for_table(
        mart,
        Sources(spark, source).events.select(
            *_VISIT_COLUMNS, "event_type", *DIMENSIONS
        ),
    ):
        new_slices = marts.aggregate_user_slices(
            _filter_realty_events(load)
        ).withColumn("load_batch", F.lit(load.number))
        user_slices.replace(new_slices, load.label)
        all_slices = user_slices.read()
        affected_slices = merging.filter_by_changed_values(
            all_slices,
            all_slices.filter(F.col("load_batch") == load.number),
            "event_date",
        )
        mart.replace(merging.reaggregate_slices(affected_slices), load.label)
    return mart.read()


def refresh_retention_mart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the retention mart, where late rows can move users to earlier cohorts; return a snapshot per load."""
    warehouse = Warehouse(spark, target)
    snapshots, mart, active_dates = map(
        warehouse.table,
        (tables.RETENTION_SNAPSHOTS, tables.REFRESHED_RETENTION, tables.USER_DAYS),
    )
    for load in get_pending_loads_for_table(
        active_dates, Sources(spark, source).events.select(*_VISIT_COLUMNS, "user_type")
    ):
        new_active_dates = merging.collect_active_dates(_filter_realty_events(load))
        if load.label not in snapshots.labels:
            updated_retention = merging.merge_retention(
                mart.read(), active_dates.read(), new_active_dates
            )
            snapshots.replace(
                updated_retention.withColumn("load_batch", F.lit(load.number)),
                load.label,
            )
        mart.replace(
            snapshots.read().filter(F.col("load_batch") == load.number), load.label
        )
        active_dates.merge(new_active_dates, load.label)
    return snapshots.read()


def refresh_ab_mart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the layout test's per-user mart by merging in each load's outcomes."""
    sources = Sources(spark, source)
    mart = Warehouse(spark, target).table(tables.REFRESHED_AB_TEST)
    loads = get_pending_loads_for_table(
        mart, sources.events.select(*_VISIT_COLUMNS, "event_type", *ATTRIBUTES)
    )
    arm_lookups = (
        [
            materialize(lookup)
            for lookup in staging.build_arm_lookups(sources.assignments)
        ]
        if loads
        else []
    )
    for load in loads:
        updates = marts.build_ab_mart_from_lookups(
            windows.filter_test_events(load.rows, LAYOUT_TEST), arm_lookups
        )
        mart.merge(updates.withColumn("last_batch", F.lit(load.number)), load.label)
    return mart.read()
