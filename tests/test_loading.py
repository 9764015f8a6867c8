"""Tests for the loading jobs and the tables they write."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from liftboard.operators import cleaning
from liftboard.plans.loading import jobs as loading
from liftboard.plans.models.jobs import clean_events
from liftboard.plans.planning.jobs import assign_variants
from liftboard.sources import tables
from liftboard.sources.warehouse import Warehouse
from liftboard.vocabulary import NIL_UUID
from tests.support import (
    LARGE_SCALE_CONF,
    add_source_file,
    assert_same_rows,
    parse_timestamp,
    index_by_key,
    get_parquet_mtimes,
    event,
    make_experiment,
    to_dicts,
    run_duckdb_sql,
    settings,
    read_source_rows,
    write_sources,
)

FOLLOW_UP_EVENT_SPECS = {
    "had_click": ("listing_click", "listing_id", range(5, 300)),
    "had_contact": ("contact_seller", "listing_id", range(5, 300)),
    "had_favorite": ("favorite_add", "listing_id", range(5, 300)),
    "had_search": ("search", None, range(5, 300)),
    "had_filter": ("filter_apply", None, range(5, 300)),
    "had_publish": ("listing_publish", "publish_listing_id", range(60, 600)),
}
EDGE_CASE_SESSIONS = [
    event(session_id="all flags null"),
    *[event(session_id="twice", had_click=True, had_contact=False, listing_id="l1")]
    * 2,
    event(
        "2026-03-08 01:59:58",
        session_id="",
        section="boats",
        listing_id=None,
        **dict.fromkeys(FOLLOW_UP_EVENT_SPECS, True),
    ),
    event(
        session_id=NIL_UUID,
        had_contact=True,
        had_publish=True,
        listing_id="l2",
        publish_listing_id="l3",
        os=None,
    ),
]


def assert_sessions_expanded_to_events(result, sessions):
    events = index_by_key(result, "session_id", "event_type")
    expected = {}
    for session in sessions:
        follow_ups = [
            spec for flag, spec in FOLLOW_UP_EVENT_SPECS.items() if session[flag]
        ]
        for event_type, listing_col, delay_range in [
            ("page_view", None, [0]),
            *follow_ups,
        ]:
            expected[session["session_id"], event_type] = (
                session,
                session.get(listing_col) or NIL_UUID,
                delay_range,
            )
    assert events.keys() == expected.keys()
    assert len({row["event_id"] for row in events.values()}) == len(events)
    for key, (session, listing_id, delay_range) in expected.items():
        row = events[key]
        assert re.fullmatch(
            r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", row.pop("event_id")
        )
        assert (
            row.pop("event_timestamp") - session["event_timestamp"]
        ).total_seconds() in delay_range
        assert (row.pop("listing_id"), row.pop("event_type")) == (listing_id, key[1])
        assert row.items() <= session.items()


def test_typical_sessions_are_expanded_to_events(spark, typical_source):
    assert_sessions_expanded_to_events(
        loading.load_session_events(spark, typical_source),
        read_source_rows(typical_source, "pending_sessions"),
    )


def test_edge_case_session_load_is_order_independent_and_idempotent(spark, tmp_path):
    source = write_sources(tmp_path / "forward", pending_sessions=EDGE_CASE_SESSIONS)
    reversed_source = write_sources(
        tmp_path / "backward", pending_sessions=EDGE_CASE_SESSIONS[::-1]
    )
    target = str(tmp_path / "target")
    first_load = loading.load_session_events(spark, source, target).toArrow()
    assert_sessions_expanded_to_events(
        first_load, read_source_rows(source, "pending_sessions")
    )
    assert_same_rows(loading.load_session_events(spark, reversed_source), first_load)
    assert_same_rows(
        loading.load_session_events(spark, reversed_source, target), first_load
    )


def test_raw_event_load_is_idempotent_and_writes_sorted_files(
    spark, awkward_source, tmp_path
):
    for _ in range(2):
        loading.load_raw_events(spark, awkward_source, str(tmp_path))
    stored_df = Warehouse(spark, str(tmp_path)).read(tables.RAW_EVENTS)
    assert_same_rows(
        stored_df,
        run_duckdb_sql(awkward_source, "SELECT * EXCLUDE (load_batch) FROM raw_events"),
    )
    for path in get_parquet_mtimes(tmp_path):
        sort_keys = [
            (row["section"], row["event_timestamp"], row["event_type"])
            for row in to_dicts(pq.read_table(path))
        ]
        assert sort_keys == sorted(sort_keys)


def test_multi_file_load_is_sorted_across_files_in_each_week_partition(spark, tmp_path):
    sections = "realty", "autoparts"
    events = [
        event(f"2026-04-{1 + n % 12:02} {n % 23:02}:00", section=sections[n % 5 % 2])
        for n in range(600)
    ]
    for offset in range(7):
        add_source_file(tmp_path / "source", "raw_events", events[offset::7])
    with settings(spark, LARGE_SCALE_CONF):
        loading.load_raw_events(
            spark, str(tmp_path / "source"), str(tmp_path / "target")
        )
    partition_files = [
        get_parquet_mtimes(partition_dir)
        for partition_dir in tmp_path.rglob("event_week=*")
    ]
    assert len(partition_files) == 2
    for files in partition_files:
        sort_keys = [
            (row["section"], row["event_timestamp"])
            for path in files
            for row in to_dicts(pq.read_table(path))
        ]
        assert len(files) > 1 and sort_keys == sorted(sort_keys)


def test_cleaning_quarantines_rows_unchanged_and_is_idempotent(spark, tmp_path):
    # The first region is deliberately written in decomposed Unicode form (NFD).
    valid_rows = [
        event(
            cookie=" AB ", section=" Realty", region="Краи\u0306", event_id="E1", os=" "
        )
    ]
    valid_rows.append(
        {
            **valid_rows[0],
            "cookie_id": "ab",
            "region": "Край",
            "os": None,
            "load_batch": 2,
        }
    )
    rejected_by_reason = {
        "unknown_section": event(section="boats", kind="?"),
        "unknown_user_type": event(user_type="guest "),
        "unknown_event_type": event(kind="\tpage_view"),
    }
    source = write_sources(
        tmp_path / "source", raw_events=[*valid_rows, *rejected_by_reason.values()]
    )
    cleaned_df = clean_events(spark, source, str(tmp_path / "target"))

    assert cleaned_df.select("event_id", "cookie_id", "region", "os").collect() == [
        ("e1", "ab", "Край", None)
    ]
    assert_same_rows(cleaning.clean_events(cleaned_df), cleaned_df)
    quarantine_df = Warehouse(spark, str(tmp_path / "target")).read(
        tables.REJECTED_EVENTS
    )
    assert_same_rows(
        quarantine_df,
        [{**row, "reason": reason} for reason, row in rejected_by_reason.items()],
    )


def test_assignments_are_balanced_and_independent_across_experiments(
    spark, large_source
):
    def assert_balanced(outcomes):
        counts = Counter(outcomes)
        assert counts[True] == pytest.approx(
            counts.total() / 2, abs=2.5 * math.sqrt(counts.total())
        )

    flags_by_experiment = defaultdict(dict)
    for row in to_dicts(assign_variants(spark, large_source).dropna()):
        flags_by_experiment[row["experiment_id"]][row["analysis_id"]] = (
            row["experiment_group"] == "treatment"
        )
    assert len(flags_by_experiment) > 1
    for treatment_flags in flags_by_experiment.values():
        assert_balanced(treatment_flags.values())
    for flags_a, flags_b in combinations(flags_by_experiment.values(), 2):
        assert_balanced(flags_a[unit_id] == flags_b[unit_id] for unit_id in flags_a)


def test_visitors_are_enrolled_at_their_first_event_in_the_window(spark, tmp_path):
    visitor_pool = [
        ("registered", "u1", "c2"),
        ("registered", "u1", "c1"),
        ("registered", "u1", NIL_UUID),
        ("registered", "u2", None),
        ("cookie", "left over", "c3"),
        ("cookie", NIL_UUID, "too late"),
        ("cookie", NIL_UUID, "elsewhere"),
        ("cookie", NIL_UUID, NIL_UUID),
        ("anonymous", NIL_UUID, "c4"),
    ]
    events = [
        event("2026-03-29 23:59:59", user="u1", cookie="c2"),
        event("2026-04-03", user="u1", cookie="c2"),
        event("2026-04-02", user="u1", cookie="c3"),
        event("2026-03-30", user="u2"),
        event("2026-04-27", cookie="c3"),
        event("2026-04-27 00:00:01", cookie="too late"),
        event(cookie="elsewhere", section="autoparts"),
        event(cookie="c4"),
        event(cookie="not in the pool"),
        event(),
    ]
    visitors = [
        dict(zip(("user_type", "user_id", "cookie_id"), visitor))
        for visitor in visitor_pool
    ]
    source = write_sources(
        tmp_path, visitors=visitors, raw_events=events, experiments=[make_experiment()]
    )
    assignments = index_by_key(
        loading.load_assignment_log(spark, source), "analysis_id"
    )
    assert {
        unit_id: (row["user_id"], row["cookie_id"], row["assigned_at"])
        for unit_id, row in assignments.items()
    } == {
        "u1": ("u1", "c1", parse_timestamp("2026-04-02")),
        "u2": ("u2", NIL_UUID, parse_timestamp("2026-03-30")),
        "c3": (NIL_UUID, "c3", parse_timestamp("2026-04-27")),
    }
    assert len({row["assignment_id"] for row in assignments.values()}) == 3
