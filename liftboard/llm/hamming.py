"""Hamming-distance similarity join on 64-bit fingerprints, using the general pigeonhole principle.

Based on Qin et al. (2018). Split the bits into m parts with thresholds t_i >= -1. If the sum of all t_i + 1 exceeds
the maximum distance, any two fingerprints within that distance differ by at most t_i bits in some part i. Each
fingerprint uses the thresholds that minimise its estimated candidate count, which avoids probing parts where its
value is common. Grouping correlated bits into the same part makes the other parts more selective.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftboard.llm.workers import map_batches
from liftboard.operators.bounds import broadcast_if_few
from liftboard.operators.skew import skew_aware_join
from liftboard.sources.scratch import materialize

FINGERPRINT_BITS = 64
# Maximum bit width of the exact histograms used to estimate candidate counts.
HISTOGRAM_BITS = 11
# Buckets with more fingerprints than this skip pairwise comparison; see _find_edges_via_midpoints.
HOT_BUCKET_THRESHOLD = 128
_BUCKET_COLUMNS = ["part", "key"]


def _unpack_bits(batch: pa.RecordBatch) -> np.ndarray:
    return np.unpackbits(
        batch["fingerprint"].to_numpy().view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _project(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _split_into_fields(part: list[int]) -> list[np.ndarray]:
    return np.array_split(part, math.ceil(len(part) / HISTOGRAM_BITS))


def _bitmask_array(bit_sets: list) -> Column:
    """Return an array literal with one bitmask per set of bit positions."""
    masks = np.array(
        [sum(1 << position for position in bit_set) for bit_set in bit_sets], np.uint64
    )
    return F.from_json(F.lit(str(masks.view(np.int64).tolist())), "array<long>")


def _enumerate_bit_flips(positions: list[int], radius: int) -> list[tuple[int, ...]]:
    """Return all subsets of at most ``radius`` positions, in ascending order of size."""
    return [
        subset for size in range(radius + 1) for subset in combinations(positions, size)
    ]


def _hamming_ball_sizes(width: int, radius: int) -> list[int]:
    return np.cumsum([math.comb(width, size) for size in range(radius + 1)]).tolist()


def _sum_counters(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    num_counters: int,
) -> np.ndarray:
    """Sum the fixed-length counter vectors returned by ``count_fn`` over all fingerprints."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (count_fn(_unpack_bits(batch)).astype(np.int64) for batch in batches),
            np.zeros(num_counters, np.int64),
        )
        yield pa.record_batch({"cell": np.flatnonzero(total), "n": total[total > 0]})

    totals = (
        map_batches(fingerprints, sum_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), num_counters)


def partition_bits_by_correlation(
    fingerprints: DataFrame, size: int, num_parts: int
) -> list[list[int]]:
    """Split the bit positions evenly into parts, greedily adding the most correlated unassigned bit to each part."""

    def count_cooccurrences(bits: np.ndarray) -> np.ndarray:
        return (bits.T.astype(float) @ bits.astype(float)).ravel()

    joint_probs = _sum_counters(
        fingerprints, count_cooccurrences, FINGERPRINT_BITS * FINGERPRINT_BITS
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS) / max(size, 1)
    bit_probs = joint_probs.diagonal()
    stddev = np.sqrt(np.maximum(bit_probs * (1 - bit_probs), 1e-12))
    abs_corr = np.abs(joint_probs - np.outer(bit_probs, bit_probs)) / np.outer(
        stddev, stddev
    )
    np.fill_diagonal(abs_corr, 0)

    unassigned = list(range(FINGERPRINT_BITS))
    layout = []
    for width in map(len, np.array_split(unassigned, num_parts)):
        part = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part) < width:
            part.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, part)].sum(axis=1).argmax())
            )
        layout.append(part)
    return layout


def _distance_distributions(
    fingerprints: DataFrame, fields: list[np.ndarray], max_distance: int
) -> np.ndarray:
    """Return the fraction of fingerprints whose field is exactly d bits from a value, indexed ``[field, value, d]``."""
    num_values = 2**HISTOGRAM_BITS

    def build_histograms(bits: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_project(bits, field), minlength=num_values)
                for field in fields
            ]
        )

    counts = _sum_counters(
        fingerprints, build_histograms, len(fields) * num_values
    ).reshape(len(fields), num_values)
    shares = np.zeros((*counts.shape, max_distance + 1))
    shares[:, :, 0] = counts / max(counts[0].sum(), 1)
    for bit in range(HISTOGRAM_BITS):
        shares[:, :, 1:] += shares[:, np.arange(num_values) ^ (1 << bit), :-1]
    return shares


def min_cost_allocation(costs: np.ndarray) -> np.ndarray:
    """For each row of ``costs[row, part, units]``, return the units per part that use the full budget at minimum cost."""
    num_rows, num_parts, num_options = costs.shape
    min_costs, backpointers = costs[:, 0], []
    for part in range(1, num_parts):
        # candidate_costs[:, total, units] allocates ``units`` to this part and the rest of the total to earlier parts.
        candidate_costs = np.full((num_rows, num_options, num_options), np.inf)
        for units in range(num_options):
            candidate_costs[:, units:, units] = (
                min_costs[:, : num_options - units] + costs[:, part, [units]]
            )
        min_costs = candidate_costs.min(axis=2)
        backpointers.append(candidate_costs.argmin(axis=2))
    remaining = np.full(num_rows, num_options - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[np.arange(num_rows), remaining])
        remaining = remaining - allocations[-1]
    return np.column_stack([remaining, *reversed(allocations)])


def _allocate_thresholds(
    layout: list[list[int]],
    shares: np.ndarray,
    size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the parts to probe for each fingerprint, with their thresholds. A threshold of t uses t + 1 budget units."""
    num_distances = shares.shape[2]
    for batch in batches:
        bits, field_tables = _unpack_bits(batch), iter(shares)
        costs = np.zeros((len(bits), len(layout), num_distances + 1))
        for part_idx, part in enumerate(layout):
            # Fields are assumed independent, so a part's distance distribution is the convolution of its fields' PMFs.
            pmf, *other_pmfs = (
                next(field_tables)[_project(bits, field)]
                for field in _split_into_fields(part)
            )
            for other_pmf in other_pmfs:
                pmf = np.column_stack(
                    [
                        (pmf[:, : d + 1] * other_pmf[:, d::-1]).sum(axis=1)
                        for d in range(num_distances)
                    ]
                )
            costs[:, part_idx, 1:] = size * pmf.cumsum(axis=1) + _hamming_ball_sizes(
                len(part), num_distances - 1
            )
        units = min_cost_allocation(costs)
        row, part = np.nonzero(units)
        threshold = pa.array(units[row, part] - 1, pa.int32())
        yield pa.record_batch(
            {
                "fingerprint": batch["fingerprint"].take(row),
                "part": pa.array(part, pa.int32()),
                "threshold": threshold,
            }
        )


def _find_edges_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges that connect a dense cluster of fingerprints, with work linear in the cluster size.

    Two fingerprints are within ``max_distance`` if and only if some midpoint is within half that distance (the inner
    radius) of one and within the remaining distance of the other. Every fingerprint that reaches a midpoint is thus
    within ``max_distance`` of those inside its inner radius, and gets an edge to the smallest of them.
    """
    flip_masks = _bitmask_array(
        _enumerate_bit_flips(
            list(range(FINGERPRINT_BITS)), max_distance - max_distance // 2
        )
    )
    exploded = fingerprints.select("fingerprint", F.explode(flip_masks).alias("flip"))
    inner_fingerprint = F.when(
        F.bit_count("flip") <= max_distance // 2, F.col("fingerprint")
    )
    representative = F.min(inner_fingerprint).over(
        Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    )
    return exploded.select(
        F.col("fingerprint").alias("a"), representative.alias("b")
    ).filter("a != b")


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_parts: int | None = None,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return edges (``a``, ``b``) within ``max_distance`` bits, with the same connected components as all such pairs.

    ``fingerprints`` must be a materialized DataFrame with distinct values in column ``fingerprint``. If ``num_parts``
    is omitted, parts are made wide enough that each bucket holds only a few fingerprints.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must lie between 0 and {FINGERPRINT_BITS - 1}")
    fingerprints = fingerprints.select("fingerprint")
    size = fingerprints.count()
    num_parts = num_parts or min(
        max_distance + 1, max(2, int(FINGERPRINT_BITS / math.log2(size / 8 + 2)))
    )
    layout = partition_bits_by_correlation(fingerprints, size, num_parts)
    shares = _distance_distributions(
        fingerprints,
        [field for part in layout for field in _split_into_fields(part)],
        max_distance,
    )
    schema = "fingerprint long, part int, threshold int"
    thresholds = materialize(
        map_batches(
            fingerprints, partial(_allocate_thresholds, layout, shares, size), schema
        )
    )

    part = F.col("part")
    bucket_key = F.col("fingerprint").bitwiseAND(_bitmask_array(layout)[part])
    flip_masks = F.array(
        *(
            _bitmask_array(_enumerate_bit_flips(positions, max_distance))
            for positions in layout
        )
    )[part]
    num_probes = F.array(
        *(
            F.lit(_hamming_ball_sizes(len(positions), max_distance))
            for positions in layout
        )
    )[part][F.col("threshold")]
    probes = thresholds.withColumn(
        "flip", F.explode(F.slice(flip_masks, 1, num_probes))
    )
    probes = probes.select(
        "fingerprint", "part", bucket_key.bitwiseXOR(F.col("flip")).alias("key")
    )
    index = fingerprints.withColumn(
        "part", F.explode(F.lit(list(range(num_parts))))
    ).withColumn("key", bucket_key)

    hot_buckets = materialize(
        index.groupBy(*_BUCKET_COLUMNS)
        .count()
        .filter(F.col("count") > hot_bucket_threshold)
        .select(*_BUCKET_COLUMNS)
    )
    hot_buckets = broadcast_if_few(hot_buckets)
    bucket_members = (
        index.join(hot_buckets, _BUCKET_COLUMNS, "left_anti")
        .groupBy(*_BUCKET_COLUMNS)
        .agg(F.collect_list("fingerprint").alias("all"))
    )
    matches_expr = f"explode(filter(all, b -> b < fingerprint AND bit_count(b ^ fingerprint) <= {max_distance})) AS b"
    edges = skew_aware_join(
        probes, bucket_members, _BUCKET_COLUMNS, ["fingerprint"], "inner"
    ).selectExpr("fingerprint AS a", matches_expr)
    hot_fingerprints = (
        probes.unionByName(index)
        .join(hot_buckets, _BUCKET_COLUMNS, "left_semi")
        .select("fingerprint")
        .distinct()
    )
    return edges.unionByName(_find_edges_via_midpoints(hot_fingerprints, max_distance))
