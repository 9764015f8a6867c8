"""Jobs that fully rebuild staging tables and marts. Each mart job first brings its staging table up to date.

``events_from`` is a comma-separated list of tables in the target warehouse populated by the loading jobs. When set,
events are staged from those tables instead of the source.
"""

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard.operators import cleaning, marts, staging
from liftboard.plans.models import lineage
from liftboard.settings import LAYOUT_TEST, Experiment
from liftboard.sources import tables
from liftboard.sources.inputs import Sources
from liftboard.sources.schemas import EVENT_COLUMNS
from liftboard.sources.scratch import materialize
from liftboard.sources.warehouse import TableSpec, Warehouse
from liftboard.vocabulary import AUTOPARTS, PAGE_VIEW, REALTY


def _build_models(
    spark: SparkSession,
    source: str,
    target: str | None,
    events_from: str | None,
    *models: lineage.Model,
) -> DataFrame:
    sources = Sources(spark, source)
    warehouse = Warehouse(spark, target)
    if events_from:
        table_names = events_from.split(",")
        if not set(table_names) <= set(tables.LOADED_EVENT_TABLES):
            raise ValueError(
                f"events can come from {', '.join(tables.LOADED_EVENT_TABLES)}, not from {events_from}"
            )
        sources = lineage.LoadedSources(
            spark,
            source,
            warehouse,
            tuple(map(tables.LOADED_EVENT_TABLES.get, table_names)),
        )
    return lineage.build(sources, warehouse, *models)[-1]


def stg_autoparts_events(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    events_from: str | None = None,
) -> DataFrame:
    """Stage the autoparts events with their experiment arm, looked up by account with a fallback to cookie."""
    return _build_models(spark, source, target, events_from, lineage.AUTOPARTS_EVENTS)


def stg_realty_events(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    events_from: str | None = None,
) -> DataFrame:
    """Stage the realty events that feed the dashboard marts."""
    return _build_models(spark, source, target, events_from, lineage.REALTY_EVENTS)


def mart_ab_test(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    test: Experiment = LAYOUT_TEST,
    events_from: str | None = None,
) -> DataFrame:
    """Build the layout test's per-user mart: arm, attributes, outcomes and counts within the test window."""
    return _build_models(
        spark,
        source,
        target,
        events_from,
        lineage.AUTOPARTS_EVENTS,
        lineage.make_ab_test_model(test),
    )


def mart_realty_dashboard(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    events_from: str | None = None,
) -> DataFrame:
    """Build the daily realty mart of users and events by category, region, device and user type."""
    return _build_models(
        spark, source, target, events_from, lineage.REALTY_EVENTS, lineage.DASHBOARD
    )


def mart_realty_retention(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    events_from: str | None = None,
) -> DataFrame:
    """Build the retention mart: active realty users by cohort date and days since first visit."""
    return _build_models(
        spark, source, target, events_from, lineage.REALTY_EVENTS, lineage.RETENTION
    )


def clean_events(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store the events with normalised text and exact duplicates removed, and quarantine unknown types."""
    events = Sources(spark, source).events
    warehouse = Warehouse(spark, target)
    warehouse.store(tables.REJECTED_EVENTS, cleaning.get_rejected_events(events))
    return warehouse.store(tables.CLEAN_EVENTS, cleaning.clean_events(events))


def staged_events_view(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build both staging tables and expose their union as the non-materialized view ``staged_events``."""
    warehouse = Warehouse(spark, target)
    lineage.build(Sources(spark, source), warehouse, *lineage.STAGING_MODELS)

    def build_select(section: str, spec: TableSpec) -> str:
        column_exprs = {name: name for name in spec.schema.names} | {
            "section": f"'{section}'"
        }
        column_names = (*EVENT_COLUMNS, "experiment_group", "experiment_id")
        select_list = ", ".join(
            f"{column_exprs.get(name, 'NULL')} AS {name}" for name in column_names
        )
        return f"SELECT {select_list} FROM {warehouse.table(spec).name}"

    query = f"{build_select(AUTOPARTS, tables.STG_AUTOPARTS)} UNION ALL {build_select(REALTY, tables.STG_REALTY)}"
    return warehouse.define_view(
        "staged_events", "The staged events of all sections", query
    )


def flag_exposure(
    spark: SparkSession, source: str, test: Experiment = LAYOUT_TEST
) -> DataFrame:
    """Flag the staged autoparts events where the visitor was exposed to the new layout."""
    sources = Sources(spark, source)
    staged_events = staging.stage_experiment_events(
        sources.events, sources.assignments, test.section
    )
    return staging.flag_exposure(staged_events, test)


def preview_ab_mart(
    spark: SparkSession, source: str, test: Experiment = LAYOUT_TEST
) -> DataFrame:
    """Return the first five rows of the layout test's mart together with its size."""
    sources = Sources(spark, source)
    mart = marts.build_ab_mart_from_raw(sources.events, sources.assignments, test)
    return marts.preview(materialize(mart), "analysis_id")


def _resolve_build_label(sources: Sources, warehouse: Warehouse) -> str:
    """Return the label of an interrupted rebuild with the same source fingerprint, or generate a new one."""
    fingerprint = lineage.get_source_fingerprint(sources)
    last_started = warehouse.table(lineage.RAW_TABLES[0]).labels[-1:]
    completed_labels = warehouse.table(lineage.MART_MODELS[-1].table).labels
    if (
        last_started
        and last_started[0].startswith(fingerprint)
        and last_started[0] not in completed_labels
    ):
        return last_started[0]
    return f"{fingerprint}.{uuid.uuid4().hex[:8]}"


def _compute_table_stats(
    warehouse: Warehouse, spec: TableSpec, layer: str
) -> DataFrame:
    if "event_type" in spec.schema.names:
        page_views = F.count_if(F.col("event_type") == PAGE_VIEW)
    elif "n_page_views" in spec.schema.names:
        page_views = F.expr("coalesce(sum(n_page_views), 0)")
    else:
        page_views = F.lit(None).cast("long")
    return warehouse.read(spec).select(
        F.lit(spec.name).alias("table_name"),
        F.lit(layer).alias("layer"),
        F.count("*").alias("n_rows"),
        page_views.alias("n_page_views"),
    )


def warehouse_rebuild(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the raw, staging and mart layers, each from the stored upstream layer; return per-table statistics.

    After an interruption, the next run resumes with the unfinished tables, unless the sources have changed.
    """
    sources = Sources(spark, source)
    warehouse = Warehouse(spark, target)
    for spec in lineage.RAW_TABLES:
        sources.check(spec.name)
    build_label = _resolve_build_label(sources, warehouse)
    layers = {
        "raw": [
            lineage.Model(spec, (), partial(sources.read, spec.name))
            for spec in lineage.RAW_TABLES
        ],
        "staging": lineage.STAGING_MODELS,
        "mart": lineage.MART_MODELS,
    }
    steps = [(layer, model) for layer, models in layers.items() for model in models]
    for _, model in steps:
        if warehouse.table(model.table).labels[-1:] != [build_label]:
            warehouse.store(
                model.table,
                model.query(*map(warehouse.scan, model.inputs)),
                build_label,
            )
    return reduce(
        DataFrame.unionByName,
        (_compute_table_stats(warehouse, model.table, layer) for layer, model in steps),
    )
