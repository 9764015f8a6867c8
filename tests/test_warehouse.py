"""Test table specs, table versioning, and the full warehouse rebuild."""

import json
import re
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from liftboard.catalog import JOBS
from liftboard.plans.models import jobs as models
from liftboard.plans.models import lineage
from liftboard.plans.quality.jobs import model_tests
from liftboard.plans.readout.jobs import ab_test_evaluation
from liftboard.sources import scratch, tables
from liftboard.sources.inputs import SchemaMismatchError
from liftboard.sources.schemas import build_schema
from liftboard.sources.warehouse import TableSpec, Warehouse
from tests.awkward import awkward_tables
from tests.support import (
    LARGE_SCALE_CONF,
    SimulatedCrash,
    add_source_file,
    assert_matches_sql,
    get_parquet_mtimes,
    event,
    to_local_path,
    to_dicts,
    settings,
    stop_before_write,
    write_sources,
)

UNPARTITIONED_SPEC = TableSpec(
    "whole", "It's a \\ test", build_schema("load_batch", "n_events")
)
PARTITIONED_SPEC = TableSpec(
    "partitioned", "By load", UNPARTITIONED_SPEC.schema, partition_by="load_batch"
)


def rows(spark, *pairs):
    return spark.sql(
        f"SELECT n_events, load_batch FROM VALUES {', '.join(map(str, pairs))} t(load_batch, n_events)"
    )


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "it's a 100% ordinary folder")


def test_table_applies_schema_and_comments_and_resolves_columns_by_name(spark, root):
    table = Warehouse(spark, root).table(UNPARTITIONED_SPEC)
    table.replace(rows(spark, (1, 10)))
    table.append(rows(spark, (2, 20)))
    assert collect_sorted_tuples(spark.table(table.name)) == [(1, 10), (2, 20)]
    assert spark.catalog.getTable(table.name).description == UNPARTITIONED_SPEC.comment
    assert [
        (column.name, column.dataType, column.description)
        for column in spark.catalog.listColumns(table.name)
    ] == [
        ("load_batch", "int", "Number of the load"),
        ("n_events", "bigint", "Events of any type"),
    ]


def test_replace_preserves_catalog_entry(spark, root):
    table = Warehouse(spark, root).table(UNPARTITIONED_SPEC)
    table.replace(rows(spark, (1, 10)))
    assert collect_sorted_tuples(table.read()) == [(1, 10)]
    with mock.patch.object(Warehouse, "register") as mock_register:
        table.replace(rows(spark, (2, 20)))
    mock_register.assert_not_called()
    table.append(rows(spark, (3, 30)))
    assert (
        collect_sorted_tuples(spark.table(table.name))
        == collect_sorted_tuples(Warehouse(spark, root).read(UNPARTITIONED_SPEC))
        == [(2, 20), (3, 30)]
    )


def test_missing_column_or_table_raises(spark, root):
    warehouse = Warehouse(spark, root)
    with pytest.raises(AnalysisException):
        warehouse.store(UNPARTITIONED_SPEC, rows(spark, (1, 10)).drop("n_events"))
    with pytest.raises(LookupError):
        warehouse.read(UNPARTITIONED_SPEC)


@pytest.mark.parametrize(
    "spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_failed_write_leaves_table_unchanged(spark, root, spec):
    table = Warehouse(spark, root).table(spec)
    table.replace(rows(spark, (1, 10)), "good")
    failing_df = spark.range(8).selectExpr(
        "1 AS load_batch", "IF(id = 7, raise_error('lost'), id) AS n_events"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, "bad")
    assert collect_sorted_tuples(table.read()) == [(1, 10)]
    reopened_table = Warehouse(spark, root).table(spec)
    assert (reopened_table.labels, collect_sorted_tuples(reopened_table.read())) == (
        ["good"],
        [(1, 10)],
    )


@pytest.mark.parametrize(
    "spec, expected",
    [
        (UNPARTITIONED_SPEC, [(2, 21), (3, 30)]),
        (PARTITIONED_SPEC, [(1, 10), (2, 21), (3, 30)]),
    ],
    ids=["whole", "partitioned"],
)
def test_replaced_table_is_readable_without_superseded_files_or_catalog_entry(
    spark, root, spec, expected
):
    warehouse = Warehouse(spark, root)
    table = warehouse.table(spec)
    table.replace(rows(spark, (1, 10), (2, 20)), "first")
    table.replace(rows(spark, (2, 21), (3, 30)), "second")
    assert collect_sorted_tuples(table.read()) == expected

    superseded_paths = [Path(to_local_path(path)) for path in table.superseded()]
    assert superseded_paths
    for path in get_parquet_mtimes(root):
        if any(
            path.is_relative_to(superseded_path) for superseded_path in superseded_paths
        ):
            path.write_text("expired")
    spark.sql(f"DROP TABLE {table.name}")
    reopened_table = Warehouse(spark, root).table(spec)
    assert (reopened_table.labels, collect_sorted_tuples(reopened_table.read())) == (
        ["first", "second"],
        expected,
    )


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert scratch.new_scratch_path(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = mock.Mock(conf={"spark.master": "yarn"})
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session)


def test_marts_are_globally_sorted_across_files(spark, typical_source, tmp_path):
    with settings(spark, LARGE_SCALE_CONF):
        models.mart_ab_test(spark, typical_source, str(tmp_path))
    files = get_parquet_mtimes(tmp_path / tables.MART_AB_TEST.name)
    ids = [
        row["analysis_id"] for path in files for row in to_dicts(pq.read_table(path))
    ]
    assert len(files) > 1 and ids == sorted(ids)


def get_catalog_table_types(spark, root):
    return {
        table.name: table.tableType
        for table in spark.catalog.listTables(Warehouse(spark, root).database)
    }


def test_staged_events_view_is_not_materialized(spark, awkward_source, root):
    models.staged_events_view(spark, awkward_source, root)
    assert get_catalog_table_types(spark, root)["staged_events"] == "VIEW"
    assert {path.name for path in Path(root).iterdir()} == {
        "stg_autoparts_events",
        "stg_realty_events",
    }


def test_evaluation_writes_report_tables(spark, awkward_source, root):
    ab_test_evaluation(spark, awkward_source, root)
    for name in (
        "mart_ab_test",
        "ab_test_balance",
        "ab_test_intervals",
        "ab_test_segments",
    ):
        assert not spark.table(f"{Warehouse(spark, root).database}.{name}").isEmpty()


def test_model_tests_store_failing_rows(spark, tmp_path, root):
    events = [
        event(event_id="twice"),
        event(event_id="twice"),
        event(event_id="bare", os=None, region=None),
    ]
    model_tests(spark, write_sources(tmp_path / "source", raw_events=events), root)
    database = Warehouse(spark, root).database
    assert collect_sorted_tuples(spark.table(f"{database}.failed_unique")) == [
        ("raw_events", "event_id", "twice", 2),
        ("stg_realty_events", "event_id", "twice", 2),
    ]
    not_null_failures = collect_sorted_tuples(
        spark.table(f"{database}.failed_not_null")
    )
    assert [
        (column, json.loads(row)["event_id"]) for _, column, row in not_null_failures
    ] == [("os", "bare"), ("region", "bare")]


def test_rebuild_rejects_source_schema_mismatch(spark, tmp_path, root):
    pq.write_table(pa.table({"event_id": [1]}), tmp_path / "raw_events.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="event_id should be string, is bigint.*region .* is missing",
    ):
        models.warehouse_rebuild(spark, str(tmp_path), root)
    assert not get_parquet_mtimes(root)


def count_committed_versions(root):
    return len(list(Path(root).glob("*/*/_SUCCESS")))


def test_repeatedly_interrupted_rebuild_writes_each_table_once(
    spark, awkward_source, root
):
    for n_completed in range(1, 7):
        with stop_before_write(2), pytest.raises(SimulatedCrash):
            models.warehouse_rebuild(spark, awkward_source, root)
        assert count_committed_versions(root) == n_completed
    for expected_versions in (7, 14):
        assert_matches_sql(
            models.warehouse_rebuild(spark, awkward_source, root),
            "warehouse_rebuild",
            awkward_source,
        )
        assert count_committed_versions(root) == expected_versions


def test_interrupted_rebuild_restarts_when_sources_change(spark, tmp_path, root):
    source = write_sources(tmp_path / "source", **awkward_tables())
    with stop_before_write(4), pytest.raises(SimulatedCrash):
        models.warehouse_rebuild(spark, source, root)
    add_source_file(source, "raw_events", [event(cookie="new")])
    assert_matches_sql(
        models.warehouse_rebuild(spark, source, root), "warehouse_rebuild", source
    )


@pytest.mark.parametrize(
    "spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_catalog_entry_is_recreated_only_when_stale(spark, root, spec):
    table = Warehouse(spark, root).table(spec)
    table.replace(rows(spark, (1, 10)))
    with mock.patch.object(Warehouse, "register") as mock_register:
        table.replace(rows(spark, (1, 11), (2, 20)))
        assert collect_sorted_tuples(Warehouse(spark, root).read(spec)) == [
            (1, 11),
            (2, 20),
        ]
    mock_register.assert_not_called()
    with mock.patch.object(Warehouse, "relocate"):
        table.replace(rows(spark, (1, 12), (2, 22)))
    assert collect_sorted_tuples(Warehouse(spark, root).read(spec)) == [
        (1, 12),
        (2, 22),
    ]


def test_merge_preserves_totals_and_compacts_files(spark, root):
    spec = TableSpec(
        "merged",
        "Sums",
        UNPARTITIONED_SPEC.schema,
        key=("load_batch",),
        merged_by={"n_events": "sum(n_events)"},
    )
    table = Warehouse(spark, root).table(spec)
    for load_id in range(12):
        table.merge(rows(spark, (load_id % 3, load_id)), f"load{load_id}")
    assert collect_sorted_tuples(spark.table(table.name)) == [(0, 18), (1, 22), (2, 26)]
    assert len(table.read().inputFiles()) <= 5 and table.superseded()
    spark.sql(f"DROP VIEW {table.name}")
    assert collect_sorted_tuples(Warehouse(spark, root).read(spec)) == [
        (0, 18),
        (1, 22),
        (2, 26),
    ]


def test_merge_keeps_one_partition_per_load_until_full_compaction(spark, root):
    spec = TableSpec(
        "merged",
        "Sums",
        UNPARTITIONED_SPEC.schema,
        key=("load_batch",),
        merged_by={"n_events": "sum(n_events)"},
    )
    table = Warehouse(spark, root).table(spec)
    labels = [f"load{load_id}" for load_id in range(9)]
    for label in labels:
        table.merge(rows(spark, (1, 1)), label)
    assert table.labels == labels and len(table.read().inputFiles()) == 9
    table.merge(rows(spark, (1, 1)), "last")
    reopened_table = Warehouse(spark, root).table(spec)
    assert len(reopened_table.read().inputFiles()) == 1
    reopened_table.merge(rows(spark, (1, 1)), "next")
    assert (
        collect_sorted_tuples(reopened_table.read()) == [(1, 11)]
        and len(reopened_table.read().inputFiles()) == 2
    )


def test_ab_test_mart_prunes_partitions_and_sorts_only_after_aggregation(
    spark, typical_source, tmp_path
):
    models.stg_autoparts_events(spark, typical_source, str(tmp_path))
    for path in get_parquet_mtimes(tmp_path):
        if not "event_week=2026-03-30" <= path.parent.name <= "event_week=2026-04-27":
            path.write_text("made up for the test: reading this file fails")
    assert_matches_sql(
        models.mart_ab_test(spark, typical_source, str(tmp_path)),
        "mart_ab_test",
        typical_source,
    )

    mart_df = lineage.AB_TEST.query(
        Warehouse(spark, str(tmp_path)).scan(tables.STG_AUTOPARTS)
    )
    plan = mart_df._jdf.queryExecution().executedPlan().toString()
    assert count_committed_versions(tmp_path) == 2 and re.search(
        r"PartitionFilters: \[[^\]]*event_week", plan
    )
    assert plan.rindex("Sort") < plan.index("HashAggregate")


def test_staging_reads_loader_output_tables(spark, typical_source, root):
    loaded_dfs = [
        JOBS[name](spark, typical_source, root)
        for name in ("stream_load_events", "load_session_events")
    ]
    assert (
        Warehouse(spark, root).read(tables.STREAMED_EVENTS).count()
        == loaded_dfs[0].count()
    )
    staged_df = models.stg_realty_events(
        spark, typical_source, root, events_from="streamed_events,session_events"
    )
    assert staged_df.count() == sum(
        events_df.filter("section = 'realty'").count() for events_df in loaded_dfs
    )
