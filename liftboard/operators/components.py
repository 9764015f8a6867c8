"""Connected components by randomised contraction (based on Bögeholz, Brand and Todor, 2020).

In each iteration, every task finds the components of its own edges, every node takes the lowest-ranked
representative proposed by any task, and the edges are relabelled to connect representatives. Fully contracted
components have no edges left and drop out. Nodes are ranked by a hash that is reseeded in each iteration, so even
a long chain shrinks by a constant factor and the number of iterations is logarithmic in its length.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftboard.operators.skew import find_hot_keys, salted_join, get_shuffle_partitions
from liftboard.sources.scratch import materialize

# The minimum amortises task startup overhead; the maximum bounds memory per task.
MIN_EDGES_PER_TASK = 25_000
MAX_EDGES_PER_TASK = 1_000_000


def _find_local_representatives(
    edges: DataFrame, num_tasks: int, max_edges: int, seed: int
) -> DataFrame:
    """Map each node in a partition to the lowest-ranked node reachable through that partition's edges."""

    # Nested so that Spark serialises these functions by value and executors do not need this package installed.
    def contract_edges(table: pa.Table) -> pa.RecordBatch:
        # Index the nodes in rank order.
        endpoints = pc.dictionary_encode(
            pa.concat_arrays(table["a"].chunks + table["b"].chunks)
        )
        codes = endpoints.indices.to_numpy()
        nodes = endpoints.dictionary
        ranks = np.empty(len(nodes), np.int64)
        ranks[codes] = np.concatenate(
            [table["rank_a"].to_numpy(), table["rank_b"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        nodes = nodes.take(rank_order)
        ranks = ranks[rank_order]
        a, b = np.split(np.argsort(rank_order)[codes], 2)

        # Union-find: link each root to its lowest-ranked neighbour and compress paths until no edge spans two trees.
        root = np.arange(len(nodes))
        while len(a):
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
            roots_differ = root[a] != root[b]
            a = root[a[roots_differ]]
            b = root[b[roots_differ]]
        return pa.record_batch(
            {"node": nodes, "rank": ranks[root], "label": nodes.take(root)}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = (
                pa.concat_tables([buffer, pa.table(batch)])
                if buffer
                else pa.table(batch)
            )
            while len(buffer) >= max_edges:
                yield contract_edges(buffer[:max_edges])
                buffer = buffer[max_edges:]
        if buffer:
            yield contract_edges(buffer)

    # The materialised edges are deduplicated, so they are evenly partitioned even if one node has most of them.
    ranked_edges = edges.coalesce(num_tasks).withColumns(
        {f"rank_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    node_type = dict(edges.dtypes)["a"]
    return ranked_edges.mapInArrow(
        contract_partition, f"node {node_type}, rank long, label {node_type}"
    )


def _relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their labels, leaving unlabelled nodes unchanged."""
    hot_keys = find_hot_keys(df, *([name] for name in columns))
    for name in columns:
        lookup = labels.select(
            F.col("node").alias(name), F.col("label").alias("_label")
        )
        joined = salted_join(df, lookup, [name], df.columns, hot_keys)
        df = joined.withColumn(name, F.coalesce("_label", name)).drop("_label")
    return df


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and its component ``label`` for each node in columns ``a`` and ``b``.

    The label is one of the component's nodes. Nodes that only have self-loops are omitted.
    """
    edges = materialize(_normalize_edges(edges))
    label_stack = []
    for seed in count():
        num_edges = edges.count()
        if not num_edges:
            break
        num_tasks = max(
            num_edges / max_edges_per_task,
            min(num_edges / MIN_EDGES_PER_TASK, get_shuffle_partitions(edges)),
        )
        candidates = _find_local_representatives(
            edges, math.ceil(num_tasks), max_edges_per_task, seed
        )
        min_rank_label = F.min(F.struct("rank", "label"))["label"].alias("label")
        label_stack.append(materialize(candidates.groupBy("node").agg(min_rank_label)))
        edges = materialize(
            _normalize_edges(_relabel(edges, label_stack[-1], "a", "b"))
        )

    if not label_stack:
        return edges.selectExpr("a AS node", "b AS label")
    # Resolve labels in reverse iteration order so that each table is joined once, against a smaller one.
    labels = label_stack.pop()
    while label_stack:
        labels = materialize(_relabel(label_stack.pop(), labels, "label"))
    return labels.select("node", "label")
