"""Test helpers for building small input tables and comparing results."""

import itertools
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from liftboard.catalog import load_sql
from liftboard.sources.schemas import SOURCE_SCHEMAS, create_local_dataframe
from liftboard.sources.warehouse import StoredTable
from liftboard.vocabulary import NIL_UUID

_id_counter = itertools.count(1)


def parse_timestamp(text):
    return datetime.fromisoformat(text)


def event(
    when="2026-04-01 12:00",
    kind="page_view",
    user=NIL_UUID,
    cookie=NIL_UUID,
    **overrides,
):
    """Build an event row, deriving ``user_type`` from the given IDs."""
    user_type = (
        "registered"
        if user != NIL_UUID
        else "cookie" if cookie != NIL_UUID else "anonymous"
    )
    return {
        "event_id": f"e{next(_id_counter)}",
        "event_timestamp": parse_timestamp(when) if isinstance(when, str) else when,
        "section": "realty",
        "event_type": kind,
        "user_type": user_type,
        "is_registered": int(user != NIL_UUID),
        "user_id": user,
        "cookie_id": cookie,
        "fingerprint_id": NIL_UUID,
        "session_id": "s1",
        "category": "Студии",
        "listing_id": NIL_UUID,
        "device_type": "mobile",
        "os": "Pocketra",
        "region": "Север",
        "load_batch": 1,
        **overrides,
    }


def make_assignment(
    group,
    user=NIL_UUID,
    cookie=NIL_UUID,
    experiment="x1",
    when="2026-03-30",
    **overrides,
):
    return {
        "assignment_id": f"a{next(_id_counter)}",
        "experiment_id": experiment,
        "user_id": user,
        "cookie_id": cookie,
        "experiment_group": group,
        "assigned_at": parse_timestamp(when) if isinstance(when, str) else when,
        **overrides,
    }


def make_experiment(
    experiment_id="x1",
    section="realty",
    starts="2026-03-30",
    ends="2026-04-27",
    mde=0.05,
):
    return {
        "experiment_id": experiment_id,
        "experiment_name": f"test {experiment_id}",
        "section": section,
        "starts_at": parse_timestamp(starts),
        "ends_at": parse_timestamp(ends),
        "mde_relative": mde,
    }


def create_source_df(spark, table_name, rows):
    """Create a DataFrame from rows using the source table's schema."""
    return create_local_dataframe(spark, list(rows), SOURCE_SCHEMAS[table_name])


def add_source_file(source, table_name, rows):
    """Append a Parquet file to a source table and return its path."""
    table_dir = Path(source) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(SOURCE_SCHEMAS[table_name])
    )
    path = table_dir / f"part-{next(_id_counter)}.parquet"
    pq.write_table(table, path)
    return path


def write_sources(source_dir, **tables):
    """Write all source tables and return the directory. Omitted tables are written empty."""
    for table_name in SOURCE_SCHEMAS:
        add_source_file(source_dir, table_name, tables.get(table_name, []))
    return str(source_dir)


def read_source_rows(source, table_name):
    return pq.read_table(Path(source) / f"{table_name}.parquet").to_pylist()


def run_duckdb_sql(source, sql):
    """Run a DuckDB query against a source directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SOURCE_SCHEMAS:
            path = Path(source) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def to_dicts(result):
    """Convert a DataFrame or Arrow table to a list of dicts."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def index_by_key(result, *key_cols):
    """Index rows by the key columns, asserting that the key is unique."""
    rows = to_dicts(result)
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def _sort_key(row):
    return [repr(value) for value in row.values() if not isinstance(value, float)]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-8)
    return type(a) is type(b) and a == b


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else to_dicts(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"\n   got {actual_row}\nwanted {expected_row}"


def assert_matches_sql(result_df, query_name, source):
    actual = result_df.toArrow()
    expected = run_duckdb_sql(source, load_sql(query_name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_write(number):
    """Allow ``number - 1`` table writes, then crash on the next one, leaving partial output behind."""
    original_replace = StoredTable.replace
    call_counter = itertools.count(1)

    def failing_replace(table, rows, label="build"):
        if next(call_counter) == number:
            partial_dir = (
                Path(to_local_path(table.folder))
                / f"{table.next_version:08d}_{label}_0badf00d"
            )
            partial_dir.mkdir(parents=True, exist_ok=True)
            (partial_dir / "part-0.parquet").write_text("cut off")
            raise SimulatedCrash
        original_replace(table, rows, label)

    with mock.patch.object(StoredTable, "replace", failing_replace):
        yield


def to_local_path(uri):
    return uri.removeprefix("file:")


def get_parquet_mtimes(directory):
    """Map each Parquet file under a directory to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in sorted(Path(directory).rglob("*.parquet"))
    }


# Forces small datasets through the large-scale code paths: shuffle joins, salted keys and many partitions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.liftboard.hotKeyRows": "40",
}


@contextmanager
def rows_read(spark):
    """Yield a list that is filled on exit with the input record count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = f"measured{next(_id_counter)}"
    counts = []
    sc.setJobGroup(job_group, job_group)
    try:
        yield counts
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark quickly evicts skipped stages from the status store, so their info may be missing.
    counts.extend(
        store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
