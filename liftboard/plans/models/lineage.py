"""Staging and mart model definitions and their upstream dependencies, in build order."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from liftboard.operators import marts, staging
from liftboard.settings import LAYOUT_TEST, Experiment
from liftboard.sources import tables
from liftboard.sources.inputs import Sources
from liftboard.sources.schemas import EVENT_COLUMNS
from liftboard.sources.warehouse import TableSpec, Warehouse
from liftboard.vocabulary import AUTOPARTS, REALTY


class Model(NamedTuple):
    table: TableSpec
    inputs: tuple[TableSpec, ...]
    query: Callable[..., DataFrame]


def make_ab_test_model(test: Experiment) -> Model:
    """Create the model for a test's per-user mart. It reads the autoparts staging table, the only one with arms."""
    if test.section != AUTOPARTS:
        raise ValueError(
            f"only {AUTOPARTS} is staged with arms; experiment_report reads out tests in {test.section}"
        )
    return Model(
        tables.MART_AB_TEST, (tables.STG_AUTOPARTS,), partial(marts.ab_mart, test=test)
    )


RAW_TABLES = (tables.RAW_EVENTS, tables.ASSIGNMENTS)

AUTOPARTS_EVENTS = Model(
    tables.STG_AUTOPARTS,
    RAW_TABLES,
    partial(staging.stage_experiment_events, section=AUTOPARTS),
)
REALTY_EVENTS = Model(
    tables.STG_REALTY,
    (tables.RAW_EVENTS,),
    partial(staging.stage_section, section=REALTY),
)
STAGING_MODELS = (AUTOPARTS_EVENTS, REALTY_EVENTS)

AB_TEST = make_ab_test_model(LAYOUT_TEST)
DASHBOARD = Model(tables.MART_DASHBOARD, (tables.STG_REALTY,), marts.dashboard_mart)
RETENTION = Model(tables.MART_RETENTION, (tables.STG_REALTY,), marts.retention_mart)
MART_MODELS = (AB_TEST, DASHBOARD, RETENTION)


class StaleTableError(LookupError):
    """Raised when a stored table was not built from the current source data."""


@dataclass(frozen=True)
class LoadedSources(Sources):
    """Sources that read events from warehouse tables populated by the loading jobs."""

    warehouse: Warehouse
    event_tables: tuple[TableSpec, ...]

    def read(self, name: str) -> DataFrame:
        if name != tables.RAW_EVENTS.name:
            return super().read(name)
        event_dfs = (
            self.warehouse.read(spec).select(*EVENT_COLUMNS)
            for spec in self.event_tables
        )
        return reduce(DataFrame.unionByName, event_dfs)

    def _listing(self, name: str) -> list:
        return (
            sorted(self.read(name).inputFiles())
            if name == tables.RAW_EVENTS.name
            else super()._listing(name)
        )


def get_source_fingerprint(sources: Sources) -> str:
    """Return the fingerprint of the current source data, used to label the tables built from it."""
    return sources.fingerprint(*(spec.name for spec in RAW_TABLES), "experiments")


def _is_current(warehouse: Warehouse, spec: TableSpec, fingerprint: str) -> bool:
    return any(
        label.startswith(fingerprint) for label in warehouse.table(spec).labels[-1:]
    )


def read_current(sources: Sources, warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Read a stored table, raising ``StaleTableError`` if it is stale. Source files are listed, not scanned."""
    df = warehouse.read(spec)
    if not _is_current(warehouse, spec, get_source_fingerprint(sources)):
        raise StaleTableError(
            f"{spec.name} in {warehouse.root} was not built from what {sources.folder} holds now"
        )
    return df


def build(sources: Sources, warehouse: Warehouse, *models: Model) -> list[DataFrame]:
    """Build the models in the given order and return the stored tables.

    A model that is upstream of a later one is skipped if it is up to date. Raw tables are read directly from the
    sources; all other inputs are read from the warehouse.
    """

    def read_input(spec: TableSpec) -> DataFrame:
        return sources.read(spec.name) if spec in RAW_TABLES else warehouse.scan(spec)

    fingerprint = get_source_fingerprint(sources)
    upstream_tables = [spec for model in models for spec in model.inputs]
    for model in models:
        if not (
            model.table in upstream_tables
            and _is_current(warehouse, model.table, fingerprint)
        ):
            warehouse.table(model.table).replace(
                model.query(*map(read_input, model.inputs)), fingerprint
            )
    return [warehouse.read(model.table) for model in models]
