"""Scalability tests for query plans: pruning, join strategy, data skew and executor loss."""

import inspect
import re
from datetime import timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from liftboard.catalog import JOBS
from liftboard.functions.measures import CLICKED
from liftboard.operators import bounds, skew, staging, units, windows
from liftboard.sources.inputs import Sources
from tests.awkward import awkward_tables
from tests.support import (
    LARGE_SCALE_CONF,
    add_source_file,
    assert_matches_sql,
    assert_same_rows,
    make_assignment,
    parse_timestamp,
    event,
    make_experiment,
    create_source_df,
    rows_read,
    run_duckdb_sql,
    settings,
    write_sources,
)

REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if "target" not in inspect.signature(job).parameters
]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_cartesian_joins_and_row_wise_python_udfs(
    spark, typical_source, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(JOBS[name](spark, typical_source))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_readout_prunes_columns_and_broadcasts_only_the_registry(spark, typical_source):
    with settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = get_executed_plan(JOBS["srm_test"](spark, typical_source))
    assert (
        "ReadSchema: struct<event_timestamp:timestamp_ntz,section:string,user_id:string,cookie_id:string>"
        in plan
    )
    assert plan.count("BroadcastExchange") == 1
    assert "SortAggregate" not in plan


def test_section_filter_is_pushed_down_and_rank_limit_is_applied_before_shuffle(
    spark, typical_source
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(JOBS["top_listings"](spark, typical_source))
    assert "EqualTo(section,realty)" in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.fixture(scope="module")
def source_with_an_unreadable_old_day(awkward_source, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("partitioned")
    for name in ("experiments", "experiment_assignments"):
        add_source_file(source_dir, name, awkward_tables()[name])
    events = run_duckdb_sql(
        awkward_source, "SELECT *, event_timestamp::DATE AS event_date FROM raw_events"
    )
    pq.write_to_dataset(events, source_dir / "raw_events.parquet", ["event_date"])
    corrupt_partition = source_dir / "raw_events.parquet" / "event_date=2020-01-01"
    corrupt_partition.mkdir()
    (corrupt_partition / "part-0.parquet").write_text(
        "made up for the test: reading this file fails"
    )
    return str(source_dir)


@pytest.mark.parametrize(
    "name, scans",
    [
        ("stg_autoparts_events", 2),
        ("post_exposure_effect", 2),
        ("crawler_impact", 1),
        ("heavy_cookies", 1),
        ("event_value_counts", 1),
        ("experiment_coverage", 1),
        ("dashboard_filter_totals", 1),
    ],
)
def test_events_are_not_rescanned_for_totals_or_hot_keys(spark, tmp_path, name, scans):
    source = write_sources(
        tmp_path,
        raw_events=[
            event(cookie=f"c{n % 7}", section="autoparts" if n else "realty")
            for n in range(999)
        ],
        experiment_assignments=[
            make_assignment("control", cookie="c1", when="2026-04-02")
        ],
        experiments=[make_experiment(section="autoparts")],
    )
    with settings(spark, LARGE_SCALE_CONF), rows_read(spark) as scan_row_counts:
        result_df = JOBS[name](spark, source)
        if name in REPORT_JOBS:
            result_df.collect()
    assert scan_row_counts.count(999) == scans


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, how):
    skewed_df = spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(8000).selectExpr(
        "nullif(id DIV 2, 0) AS key", "id AS value"
    )
    with settings(spark, LARGE_SCALE_CONF):
        hot_keys = skew.find_hot_keys(skewed_df, ["key"])
        joined_df = skew.salted_join(
            skewed_df, lookup_df, ["key"], ["id"], hot_keys, how
        )
        assert hot_keys.count() == 1
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
        assert (
            get_largest_partition_share(joined_df)
            < 0.22
            < 0.33
            < get_largest_partition_share(skewed_df.join(lookup_df, "key", how))
        )


def test_all_600_hot_keys_are_salted(spark):
    df = spark.range(600 * 50).selectExpr("id % 600 AS key", "id")
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = skew.skew_aware_join(
            df, spark.range(600).toDF("key"), ["key"], ["id"]
        )
        partitions_per_key = (
            joined_df.select("key", F.spark_partition_id())
            .distinct()
            .groupBy("key")
            .count()
        )
        assert partitions_per_key.filter("count > 3").count() == 600


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(6400, numPartitions=64).selectExpr(
        "id DIV 6400 AS key", "'same' AS content"
    )
    with settings(spark, LARGE_SCALE_CONF):
        hot_keys = skew.find_hot_keys(duplicates_df, ["key"])
        joined_df = skew.salted_join(
            duplicates_df, spark.range(5).toDF("key"), ["key"], ["content"], hot_keys
        )
        assert get_largest_partition_share(joined_df) < 0.3


def test_staging_distributes_crawler_and_anonymous_events_across_partitions(
    spark, tmp_path
):
    visitors = (
        [{"cookie": "crawler"}] * 2000
        + [{}] * 2000
        + [{"cookie": f"c{n}"} for n in range(2000)]
    )
    source = write_sources(
        tmp_path,
        raw_events=[event(**ids) for ids in visitors],
        experiment_assignments=[make_assignment("control", cookie="crawler")],
    )
    sources = Sources(spark, source)
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            get_largest_partition_share(
                staging.stage_experiment_events(
                    sources.events, sources.assignments, "realty"
                )
            )
            < 0.22
        )


def test_crawler_sessions_are_distributed_across_partitions(spark, tmp_path):
    events = [
        event(user="bot", cookie="crawler", session_id=f"s{n}") for n in range(3000)
    ]
    assignments = [make_assignment("control", cookie="crawler")]
    source = write_sources(
        tmp_path,
        raw_events=events,
        experiment_assignments=assignments,
        experiments=[make_experiment()],
    )
    sources = Sources(spark, source)
    with settings(spark, LARGE_SCALE_CONF):
        experiment_events_df = windows.get_experiment_events(
            sources.events, sources.experiments
        )
        hot_ids = units.find_hot_ids(experiment_events_df)
        sessions_df = units.aggregate_enrolled_browsers(
            experiment_events_df,
            sources.assignments,
            [CLICKED],
            ["session_id"],
            hot_ids,
        )
        assert get_largest_partition_share(sessions_df) < 0.3


@pytest.fixture
def shared_ids(spark, tmp_path):
    """Yield skewed sources: one cookie with thousands of user IDs and one user ID with thousands of cookies."""
    events = [event(user=f"u{n}", cookie="kiosk") for n in range(5000)]
    events += [event(user="bot", cookie=f"c{n}") for n in range(5000)]
    assignments = [
        make_assignment("control", cookie="kiosk"),
        make_assignment("treatment", user="bot"),
    ]
    source = write_sources(
        tmp_path,
        raw_events=events,
        experiment_assignments=assignments,
        experiments=[make_experiment()],
    )
    aqe_skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, {**LARGE_SCALE_CONF, **aqe_skew_conf}):
        yield Sources(spark, source)


def find_shuffle_joins(df):
    """Return the sort-merge joins in the final adaptive query plan."""
    return re.findall(
        r"SortMergeJoin\S*", get_executed_plan(df).partition("== Initial Plan ==")[0]
    )


def test_aqe_splits_skewed_joins_on_ids_shared_by_many_browsers(shared_ids):
    experiment_events_df = windows.get_experiment_events(
        shared_ids.events, shared_ids.experiments
    )
    browsers_df = units.aggregate_enrolled_browsers(
        experiment_events_df, shared_ids.assignments, [CLICKED]
    )
    assert len(browsers_df.collect()) == 10_000
    assert find_shuffle_joins(browsers_df) == ["SortMergeJoin(skew=true)"] * 2


def test_units_avoid_user_id_join_and_aqe_splits_skewed_cookie_join(shared_ids):
    units_df = units.build_experiment_units(
        shared_ids.events, shared_ids.assignments, shared_ids.experiments
    )
    actual = {
        row.analysis_id: (row.experiment_group, row.n_page_views)
        for row in units_df.collect()
    }
    assert actual == {
        "bot": ("treatment", 5000),
        **{f"u{n}": ("control", 1) for n in range(5000)},
    }
    assert find_shuffle_joins(units_df) == ["SortMergeJoin(skew=true)"]


def test_hot_keys_are_detected_and_salted_join_preserves_row_counts(spark):
    skewed_df = spark.range(900_000).selectExpr(
        "IF(id % 3 = 0, -1, IF(id % 6 = 1, -2, id)) AS key", "id"
    )
    with settings(spark, {**LARGE_SCALE_CONF, skew.HOT_KEY_ROWS_CONF: "100000"}):
        hot_keys = skew.find_hot_keys(skewed_df, ["key"])
        assert set(hot_keys.collect()) == set(
            spark.range(-2, 0).select(F.xxhash64("id")).collect()
        )
        joined_df = skew.salted_join(
            skewed_df,
            spark.range(-2, 3).toDF("key"),
            ["key"],
            ["id"],
            hot_keys,
            "inner",
        )
        assert dict(joined_df.groupBy("key").count().collect()) == {
            -1: 300_000,
            -2: 150_000,
            2: 1,
        }


def test_open_ended_experiment_matches_all_events_with_bounded_broadcast_size(spark):
    cycle = timedelta(weeks=windows.WEEKS_PER_CYCLE)
    timestamps = [
        parse_timestamp("1969-12-28"),
        *(
            parse_timestamp("2026-04-01") + n_cycles * cycle
            for n_cycles in (-1, 0, 1, 7)
        ),
    ]
    events_df = create_source_df(spark, "raw_events", map(event, timestamps))
    open_ended_experiment = make_experiment(
        "endless", starts="1960-01-01", ends="9999-12-31"
    )
    experiments_df = create_source_df(
        spark, "experiments", [open_ended_experiment, make_experiment()]
    )
    with mock.patch.object(
        windows, "broadcast_if_small", wraps=bounds.broadcast_if_small
    ) as broadcast_spy:
        experiment_events_df = windows.get_experiment_events(events_df, experiments_df)
    actual = sorted(
        (row.experiment_id, row.event_timestamp)
        for row in experiment_events_df.collect()
    )
    assert actual == [
        *(("endless", timestamp) for timestamp in timestamps),
        ("x1", parse_timestamp("2026-04-01")),
    ]
    assert broadcast_spy.call_args.args[0].count() == windows.WEEKS_PER_CYCLE + 5


@pytest.mark.parametrize(
    "name", ["identity_graph", "post_exposure_effect", "stream_user_cohorts"]
)
def test_results_survive_loss_of_shuffle_output_and_cached_blocks(
    spark, awkward_source, name
):
    result_df = JOBS[name](spark, awkward_source)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_matches_sql(result_df, name, awkward_source)


def test_large_registry_is_not_broadcast(spark):
    def has_broadcast_hint(df, copies=1):
        return (
            "broadcast"
            in bounds.broadcast_if_small(df, copies)
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )

    assert has_broadcast_hint(spark.range(10)) and not has_broadcast_hint(
        spark.range(10**9)
    )
    small_df, large_df = (
        spark.range(10**4).selectExpr(f"explode(sequence(1, {length}))")
        for length in (5, 500)
    )
    assert has_broadcast_hint(small_df, copies=500) and not has_broadcast_hint(
        large_df, copies=500
    )


def test_collect_distinct_values_raises_over_limit_instead_of_truncating(spark):
    assert bounds.collect_distinct_values(spark.range(9), F.col("id") % 3, limit=3) == [
        0,
        1,
        2,
    ]
    with pytest.raises(ValueError, match="at most 3"):
        bounds.collect_distinct_values(spark.range(4), "id", limit=3)
