"""Test that streaming results match batch results regardless of file arrival order or interruptions."""

import os
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from liftboard.catalog import JOBS
from liftboard.sources.inputs import MAX_BYTES_PER_TRIGGER_CONF
from liftboard.sources.tables import LIVE_UNITS
from liftboard.streaming import jobs, queries
from liftboard.streaming.runner import TRIGGER_INTERVAL
from tests.awkward import awkward_tables
from tests.support import (
    LARGE_SCALE_CONF,
    add_source_file,
    assert_matches_sql,
    event,
    create_source_df,
    settings,
    write_sources,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
ONE_FILE_PER_BATCH = {MAX_BYTES_PER_TRIGGER_CONF: "1"}


def split_shuffled_events(num_splits):
    events = random.Random(1).sample(
        awkward_tables()["raw_events"], len(awkward_tables()["raw_events"])
    )
    return [events[start::num_splits] for start in range(num_splits)]


def delete_last_checkpoint_commit(target):
    """Delete the last checkpoint commit to simulate a crash between a micro-batch's write and its commit."""
    commits = sorted(target.glob("*/_checkpoint/commits/[0-9]*"))
    commits[-1].with_name(f".{commits[-1].name}.crc").unlink()
    commits[-1].unlink()
    return len(commits)


def test_loads_new_file_with_old_modification_time(spark, tmp_path):
    source = write_sources(tmp_path / "source", raw_events=[event()])
    target = str(tmp_path / "target")
    jobs.stream_load_events(spark, source, target)
    os.utime(add_source_file(source, "raw_events", [event()]), (0, 0))
    assert jobs.stream_load_events(spark, source, target).count() == 2


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    source = write_sources(tmp_path, raw_events=[event(cookie="a")])
    with settings(
        spark, {TRIGGER_INTERVAL: "100 milliseconds"}
    ), ThreadPoolExecutor() as pool:
        future = pool.submit(jobs.stream_user_cohorts, spark, source)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            staged_file = add_source_file(
                tmp_path / "elsewhere", "raw_events", [event(cookie="b")]
            )
            staged_file.rename(tmp_path / "raw_events.parquet" / staged_file.name)
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), "stream_user_cohorts", source)


def test_click_contact_join_spreads_skewed_listing_across_partitions(spark):
    clicks = [
        event(kind="listing_click", listing_id="l1", event_id=f"click{i}")
        for i in range(400)
    ]
    contacts = [event(kind="contact_seller", listing_id="l1") for _ in range(2)]
    with settings(spark, {**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": "64"}):
        joined_df = queries.join_clicks_to_contacts(
            create_source_df(spark, "raw_events", clicks + contacts)
        )
        rows = joined_df.select(
            "click_event_id", "contact_event_id", F.spark_partition_id().alias("task")
        ).collect()
    assert len(rows) == len({row[:2] for row in rows}) == 800
    assert max(Counter(row.task for row in rows).values()) < 800 / 3


def test_stream_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    jobs.stream_user_cohorts(
        spark, write_sources(tmp_path, raw_events=[event(cookie="a")])
    )
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
