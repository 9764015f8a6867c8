"""Test that incremental jobs match a full rebuild despite crashes, reruns and late-arriving data."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from liftboard.catalog import JOBS
from liftboard.plans.loads import get_pending_loads
from liftboard.plans.models import refresh
from liftboard.sources.inputs import Sources
from liftboard.sources.tables import (
    FIRST_ASSIGNMENTS,
    REFRESHED_RETENTION,
    RETENTION_SNAPSHOTS,
    USER_SLICES,
)
from liftboard.sources.warehouse import Warehouse
from tests.awkward import awkward_tables
from tests.support import (
    LARGE_SCALE_CONF,
    SimulatedCrash,
    add_source_file,
    assert_matches_sql,
    make_assignment,
    get_parquet_mtimes,
    event,
    to_local_path,
    rows_read,
    settings,
    stop_before_write,
    write_sources,
)

WRITES_PER_LOAD = {
    "upsert_events": 1,
    "upsert_first_assignments": 1,
    "refresh_ab_mart": 1,
    "refresh_dashboard_mart": 2,
    "refresh_retention_mart": 3,
}


@pytest.mark.parametrize("name", WRITES_PER_LOAD)
def test_job_recovers_from_crashes_and_is_idempotent(
    spark, awkward_source, tmp_path, name
):
    target = str(tmp_path)
    with stop_before_write(2 * WRITES_PER_LOAD[name]), pytest.raises(SimulatedCrash):
        JOBS[name](spark, awkward_source, target)
    with stop_before_write(WRITES_PER_LOAD[name] + 1), pytest.raises(SimulatedCrash):
        JOBS[name](spark, awkward_source, target)
    assert_matches_sql(JOBS[name](spark, awkward_source, target), name, awkward_source)

    mtimes_before = get_parquet_mtimes(target)
    assert_matches_sql(JOBS[name](spark, awkward_source, target), name, awkward_source)
    assert get_parquet_mtimes(target) == mtimes_before


@pytest.mark.parametrize(
    "name", [name for name in WRITES_PER_LOAD if name != "upsert_first_assignments"]
)
def test_incremental_load_does_not_require_earlier_events(
    spark, awkward_source, tmp_path, name
):
    tables = awkward_tables()
    for load_batch in sorted({row["load_batch"] for row in tables["raw_events"]}):
        batch_events = [
            row for row in tables["raw_events"] if row["load_batch"] == load_batch
        ]
        source = write_sources(
            tmp_path / f"load{load_batch}", **{**tables, "raw_events": batch_events}
        )
        result_df = JOBS[name](spark, source, str(tmp_path / "target"))
    assert_matches_sql(result_df, name, awkward_source)


def test_first_assignments_are_independent_of_batch_boundaries(
    spark, awkward_source, tmp_path
):
    assignments = awkward_tables()["experiment_assignments"]
    for i, batch in enumerate([assignments[600:], assignments[:700]]):
        source = write_sources(tmp_path / f"load{i}", experiment_assignments=batch)
        result_df = JOBS["upsert_first_assignments"](
            spark, source, str(tmp_path / "target")
        )
    assert_matches_sql(result_df, "upsert_first_assignments", awkward_source)


def test_late_event_overwrites_only_its_date_partition(spark, tmp_path):
    first_load = [event("2026-03-02", cookie="a"), event("2026-03-03", cookie="a")]
    source = write_sources(tmp_path / "source", raw_events=first_load)

    def refresh_and_index_by_day():
        mart_df = refresh.refresh_dashboard_mart(
            spark, source, str(tmp_path / "target")
        )
        return {
            row.event_date.day: row
            for row in mart_df.withColumn("file", F.input_file_name()).collect()
        }

    before = refresh_and_index_by_day()
    add_source_file(
        source,
        "raw_events",
        [event("2026-03-03", cookie=cookie, load_batch=2) for cookie in "ab"],
    )
    after = refresh_and_index_by_day()
    assert after[2] == before[2]
    assert (
        after[3].n_unique_users,
        after[3].n_page_views,
        after[3].refreshed_batch,
    ) == (2, 3, 2)


def test_late_first_visit_reassigns_user_and_removes_empty_cohort(spark, tmp_path):
    batch_by_day = {"2026-03-05": 1, "2026-03-06": 1, "2026-03-02": 2}
    events = [
        event(day, cookie="a", load_batch=load_batch)
        for day, load_batch in batch_by_day.items()
    ]
    snapshots_df = refresh.refresh_retention_mart(
        spark, write_sources(tmp_path, raw_events=events)
    )
    assert sorted(
        (row.load_batch, row.cohort_date, row.days_since_cohort)
        for row in snapshots_df.collect()
    ) == [
        (1, date(2026, 3, 5), 0),
        (1, date(2026, 3, 5), 1),
        (2, date(2026, 3, 2), 0),
        (2, date(2026, 3, 2), 3),
        (2, date(2026, 3, 2), 4),
    ]


def test_merges_new_assignment_log_with_same_month_and_row_count(spark, tmp_path):
    for arm, assigned_at in [("control", "2026-04-02"), ("treatment", "2026-04-01")]:
        source = write_sources(
            tmp_path / arm,
            experiment_assignments=[make_assignment(arm, cookie="a", when=assigned_at)],
        )
        merged_df = JOBS["upsert_first_assignments"](
            spark, source, str(tmp_path / "target")
        )
    assert merged_df.select("experiment_group", "conflicting").collect() == [
        ("treatment", True)
    ]


@pytest.mark.parametrize(
    "mixed", [False, True], ids=["a file per load", "loads mixed in one file"]
)
def test_loads_are_staged_separately_only_when_they_share_a_file(
    spark, tmp_path, mixed
):
    events = [
        event(load_batch=load_batch)
        for load_batch in range(7)
        for _ in range(load_batch + 1)
    ]
    for rows in (
        [events]
        if mixed
        else [[row for row in events if row["load_batch"] == n] for n in range(7)]
    ):
        add_source_file(tmp_path, "raw_events", rows)
    with settings(spark, {**LARGE_SCALE_CONF, "spark.sql.files.minPartitionNum": "8"}):
        loads = get_pending_loads(
            Sources(spark, str(tmp_path)).events, applied=["load2"]
        )
    assert [(load.number, load.rows.count()) for load in loads] == [
        (n, n + 1) for n in (0, 1, 3, 4, 5, 6)
    ]
    assert all(
        (str(tmp_path) not in path) == mixed for path in loads[0].rows.inputFiles()
    )


def test_user_slice_files_are_sorted_by_event_date(spark, awkward_source, tmp_path):
    refresh.refresh_dashboard_mart(spark, awkward_source, str(tmp_path))
    dates_per_file = [
        pq.read_table(path)["event_date"].to_pylist()
        for path in get_parquet_mtimes(tmp_path / USER_SLICES.name)
    ]
    assert dates_per_file and all(dates == sorted(dates) for dates in dates_per_file)


def test_monthly_assignment_batch_rewrites_only_affected_experiments(spark, tmp_path):
    assignments = [
        make_assignment("control", cookie="a", experiment=day, when=day)
        for day in ("2026-03-02", "2026-04-06")
    ]
    source = write_sources(tmp_path / "source", experiment_assignments=assignments)
    assert JOBS["upsert_first_assignments"](spark, source, str(tmp_path)).count() == 2
    rewritten_df = spark.read.parquet(
        str(max((tmp_path / FIRST_ASSIGNMENTS.name).iterdir()))
    )
    assert rewritten_df.select("experiment_id").collect() == [("2026-04-06",)]


@pytest.mark.parametrize(
    "name", [name for name in WRITES_PER_LOAD if name != "upsert_first_assignments"]
)
def test_rerun_reads_no_rows_from_applied_loads(spark, tmp_path, name):
    source = write_sources(
        tmp_path / "source",
        experiment_assignments=[make_assignment("control", cookie="a")],
    )
    for load_batch, section in {1: "autoparts", 2: "realty", 4: "other"}.items():
        add_source_file(
            source,
            "raw_events",
            [event(cookie="a", section=section, load_batch=load_batch)],
        )
    JOBS[name](spark, source, str(tmp_path))
    with rows_read(spark) as counts:
        JOBS[name](spark, source, str(tmp_path))
    assert counts and sum(counts) == 0


def test_warns_when_rows_arrive_for_applied_load(spark, tmp_path, caplog):
    source = write_sources(tmp_path / "source", raw_events=[event()])
    JOBS["upsert_events"](spark, source, str(tmp_path))
    add_source_file(source, "raw_events", [event(load_batch=2)])
    assert (
        JOBS["upsert_events"](spark, source, str(tmp_path)).count() == 2
        and "WARNING" not in caplog.text
    )
    add_source_file(source, "raw_events", [event(), event(load_batch=3)])
    assert (
        JOBS["upsert_events"](spark, source, str(tmp_path)).count() == 3
        and "loads [1]" in caplog.text
    )


def test_retention_snapshots_are_not_listed_as_superseded(spark, tmp_path):
    source = write_sources(
        tmp_path / "source",
        raw_events=[event(cookie="a", load_batch=n) for n in (1, 2)],
    )
    snapshots_df = refresh.refresh_retention_mart(spark, source, str(tmp_path))
    snapshot_files = [Path(to_local_path(path)) for path in snapshots_df.inputFiles()]
    tables = map(
        Warehouse(spark, str(tmp_path)).table,
        (RETENTION_SNAPSHOTS, REFRESHED_RETENTION),
    )
    superseded_paths = [
        to_local_path(path) for table in tables for path in table.superseded()
    ]
    assert len(snapshot_files) == 2 and superseded_paths
    assert not any(
        path.is_relative_to(old_path)
        for path in snapshot_files
        for old_path in superseded_paths
    )


@pytest.mark.parametrize(
    "name",
    [
        "upsert_events",
        "refresh_ab_mart",
        "stream_session_summaries",
        "stream_user_cohorts",
    ],
)
def test_single_row_load_writes_only_one_row(spark, tmp_path, name):
    section = "autoparts" if name == "refresh_ab_mart" else "realty"
    target = tmp_path / "target"
    events = [
        event(cookie=f"c{n}", session_id=f"s{n}", section=section) for n in range(2000)
    ]
    assignments = [make_assignment("control", cookie=f"c{n}") for n in range(2000)]
    source = write_sources(
        tmp_path / "source", raw_events=events, experiment_assignments=assignments
    )
    JOBS[name](spark, source, str(target))
    existing_files = get_parquet_mtimes(target)
    updated_event = event(
        "2026-03-31",
        "listing_click",
        cookie="c7",
        session_id="s7",
        section=section,
        load_batch=2,
    )
    add_source_file(
        source, "raw_events", [{**updated_event, "event_id": events[7]["event_id"]}]
    )
    assert_matches_sql(JOBS[name](spark, source, str(target)), name, source)
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in get_parquet_mtimes(target)
            if path not in existing_files
        )
        == 1
    )


def test_assignment_log_is_aggregated_once_regardless_of_load_count(spark, tmp_path):
    events = [
        event(cookie="a", section="autoparts", load_batch=load_batch)
        for load_batch in range(3)
    ]
    source = write_sources(
        tmp_path,
        raw_events=events,
        experiment_assignments=[make_assignment("control", "u", "a")] * 999,
    )
    with rows_read(spark) as counts:
        refresh.refresh_ab_mart(spark, source)
    expected_cookie_and_user_scans = 2
    assert counts.count(999) == expected_cookie_and_user_scans
