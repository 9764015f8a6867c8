"""Test connected components against an in-memory reference, using small tasks to force many iterations."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from liftboard.operators import identity
from liftboard.operators.components import connected_components
from tests.support import (
    LARGE_SCALE_CONF,
    index_by_key,
    event,
    create_source_df,
    to_dicts,
    settings,
)


def reference_connected_components(edges):
    components = {node: {node} for edge in edges if edge[0] != edge[1] for node in edge}
    for a, b in edges:
        if a != b and components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return set(map(frozenset, components.values()))


def make_mixed_graph():
    rng = random.Random(5)
    sorted_chain = [(f"chain{n:04d}", f"chain{n + 1:04d}") for n in range(500)]
    star_edges = [("hub", f"leaf{n}") for n in range(300)]
    random_edges = [
        (f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(220)
    ]
    corner_cases = [("alone", "alone"), ("", "😀"), ("😀", ""), ("", "😀")]
    return sorted_chain + star_edges + random_edges + corner_cases


@pytest.mark.parametrize("edges_per_task", [100, 10_000])
def test_components_match_reference_implementation(spark, edges_per_task):
    edges = make_mixed_graph()
    with settings(spark, LARGE_SCALE_CONF):
        edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
        rows_by_node = index_by_key(
            connected_components(edges_df, edges_per_task), "node"
        )
    nodes_by_label = defaultdict(set)
    for node, row in rows_by_node.items():
        nodes_by_label[row["label"]].add(node)
    assert set(
        map(frozenset, nodes_by_label.values())
    ) == reference_connected_components(edges)
    assert all(label in nodes for label, nodes in nodes_by_label.items())


def test_identity_resolution_ignores_common_fingerprints_and_cross_column_id_collisions(
    spark,
):
    events = [
        *(event(cookie=f"ten{n}", fingerprint_id="personal") for n in range(10)),
        *(event(cookie=f"eleven{n}", fingerprint_id="common") for n in range(11)),
        event(user="u1", cookie="ten9"),
        event(user="u1", cookie="other device"),
        event(user="personal", cookie="namesake"),
    ]
    resolved_rows = to_dicts(
        identity.resolve_person_ids(create_source_df(spark, "raw_events", events))
    )
    assert len(resolved_rows) == 23
    assert {
        (row["person_id"], row["n_cookies"])
        for row in resolved_rows
        if row["n_cookies"] > 1
    } == {("other device", 11)}
