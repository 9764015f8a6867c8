"""Incremental processing of the clickstream by load batch. A load is assumed to be complete once it is visible."""

import logging
from collections.abc import Collection
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftboard.operators.bounds import (
    collect_distinct_values,
    is_below_broadcast_threshold,
)
from liftboard.sources.scratch import materialize
from liftboard.sources.warehouse import StoredTable

# Above this many scans, materialize the source once instead, so the cost does not grow with the number of loads.
MATERIALIZATION_COST_IN_SCANS = 4
_LOAD_LABEL_PREFIX = "load"
_LOG = logging.getLogger(__name__)


class Load(NamedTuple):
    number: int
    label: str
    rows: DataFrame


def _estimate_scan_count(events: DataFrame) -> float:
    """Estimate the average number of scans per input split if each load were read separately."""
    batch_split_pairs = events.select(
        "load_batch", F.spark_partition_id().alias("split")
    ).distinct()
    return batch_split_pairs.agg(F.count("*") / F.count_distinct("split")).first()[0]


def _is_not_applied(applied: Collection[str]) -> Column:
    """Build a predicate that excludes applied loads, using ranges so Parquet statistics enable data skipping."""
    applied_ids = sorted(
        {
            int(label.removeprefix(_LOAD_LABEL_PREFIX))
            for label in applied
            if label.startswith(_LOAD_LABEL_PREFIX)
        }
    )
    batch_col = F.col("load_batch")
    predicate = F.lit(True)
    for _, group in groupby(enumerate(applied_ids), lambda pair: pair[1] - pair[0]):
        consecutive_ids = [batch_id for _, batch_id in group]
        predicate &= (batch_col < consecutive_ids[0]) | (
            batch_col > consecutive_ids[-1]
        )
    return predicate


def get_pending_loads(events: DataFrame, applied: Collection[str] = ()) -> list[Load]:
    """Return the loads in ascending order, excluding those whose label is in ``applied``.

    When events are stored in arrival order, Parquet data skipping avoids reading the other loads. When loads are
    interleaved across files, they are first partitioned by load in a single pass. Pass only the required columns,
    but do not filter rows: a load with no relevant rows must still be applied, or every run would rescan it.
    """
    batch_col, events = F.col("load_batch"), events.filter(_is_not_applied(applied))
    pending_labels = {
        batch_id: f"{_LOAD_LABEL_PREFIX}{batch_id}"
        for batch_id in collect_distinct_values(events, batch_col)
    }
    if (
        len(pending_labels) > MATERIALIZATION_COST_IN_SCANS
        and not is_below_broadcast_threshold(events)
        and _estimate_scan_count(events) > MATERIALIZATION_COST_IN_SCANS
    ):
        events = materialize(events, partition_by="load_batch")
    return [
        Load(batch_id, label, events.filter(batch_col == batch_id))
        for batch_id, label in pending_labels.items()
    ]


def get_pending_loads_for_table(table: StoredTable, events: DataFrame) -> list[Load]:
    """Return the source loads that have not yet been applied to the table.

    A newer file with rows from an applied load is either a redelivery, which must be a no-op, or late-arriving
    data, which would be missed. The two are indistinguishable, so these rows are skipped with a warning.
    """
    if table.exists:
        file_modified_at = F.unix_millis(F.col("_metadata.file_modification_time"))
        late_batch_ids = collect_distinct_values(
            events.filter(
                (file_modified_at > table.written_at) & ~_is_not_applied(table.labels)
            ),
            "load_batch",
        )
        if late_batch_ids:
            _LOG.warning(
                "New files hold rows of loads %s, which %s has applied; they are left out",
                late_batch_ids,
                table.name,
            )
    return get_pending_loads(events, table.labels)
