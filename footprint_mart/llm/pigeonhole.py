"""Match 64-bit fingerprints within a Hamming distance using the generalized pigeonhole principle.

Split the bits into m partitions and give partition i a threshold t_i >= -1, such that the t_i + 1
sum to the distance plus 1. Two fingerprints within the distance then differ by at most t_i bits in
some partition i (Qin et al., "GPH: Similarity Search in Hamming Space", 2018).

Any such allocation finds every match, so each fingerprint uses the thresholds that minimize its
estimated candidate count: it skips a partition where its value is common and probes a larger radius
in another. Grouping correlated bits confines skew to a few partitions, which can then be skipped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footprint_mart.llm.batches import (
    Columns,
    expand_run_lengths,
    flat_map_batches,
    map_batches,
    lengths_to_offsets,
    sum_arrays,
    unnest,
)
from footprint_mart.runtime import materialize

FINGERPRINT_BITS = 64
# Buckets with more entries or probes than this are split into independently verified tiles.
TILE_ROWS = 4_096

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 32
_HISTOGRAM_BITS = 16
_PAIRS_PER_BATCH = 2**20


def _get_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy()


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(fingerprints.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, distance) for distance in range(radius + 1))


def choose_partition_count(num_points: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer, wider partitions need more probes but keep buckets small in a large corpus.
    """

    def estimate_cost(parts: int) -> float:
        allocations = np.array_split(np.arange(max_distance + 1), parts)
        num_probes = sum(
            _hamming_ball_size(FINGERPRINT_BITS // parts, len(alloc) - 1)
            for alloc in allocations
        )
        return num_probes * (
            _PROBE_COST + num_points / 2 ** (FINGERPRINT_BITS // parts)
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_bits(
    cooccurrence: np.ndarray, num_points: int, parts: int
) -> list[list[int]]:
    """Build partitions of near-equal width by greedily adding the most correlated remaining bit.

    ``cooccurrence[i, j]`` is the number of fingerprints with both bits i and j set.
    """
    joint_probs = cooccurrence / max(num_points, 1)
    bit_probs = np.diag(joint_probs)
    stddev = np.sqrt(np.maximum(bit_probs * (1 - bit_probs), 1e-12))
    abs_corr = np.abs(joint_probs - np.outer(bit_probs, bit_probs)) / np.outer(
        stddev, stddev
    )
    remaining = list(range(FINGERPRINT_BITS))
    partitions = []
    for width in map(len, np.array_split(remaining, parts)):
        selected: list[int] = []
        for _ in range(width):
            selected.append(
                remaining.pop(
                    abs_corr[np.ix_(remaining, selected or remaining)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(selected)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds for each fingerprint using dynamic programming.

    ``costs[i, t + 1, n]`` is the cost of threshold t in partition i for fingerprint n.
    """
    parts, levels, num_points = costs.shape
    min_costs, choices = costs[0], [
        np.broadcast_to(np.arange(levels)[:, None], (levels, num_points))
    ]
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(levels)
        ]
        min_costs = np.array([option.min(axis=0) for option in options])
        choices.append(np.array([option.argmin(axis=0) for option in options]))
    allocations, budget = np.zeros((parts, num_points), np.int64), np.full(
        num_points, levels - 1
    )
    for part in reversed(range(parts)):
        allocations[part] = choices[part][budget, np.arange(num_points)]
        budget = budget - allocations[part]
    return allocations - 1


class ProbePlanner:
    """Plans probes over bit partitions, estimating candidate counts from fingerprint histograms.

    A partition too wide for one histogram uses several, which are assumed to be independent.
    """

    def __init__(self, points: DataFrame, count: int, max_distance: int, parts: int):
        def count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
            bits = _unpack_bits(_get_fingerprints(batch)).astype(float)
            return (bits.T @ bits).astype(np.int64)

        self._count = max(count, 1)
        self._max_distance = max_distance
        self.partitions = group_bits(
            sum_arrays(points, count_bit_pairs, (FINGERPRINT_BITS, FINGERPRINT_BITS)),
            count,
            parts,
        )
        self._fields = fields = [
            (part, field)
            for part, bits in enumerate(self.partitions)
            for field in np.array_split(bits, -(-len(bits) // _HISTOGRAM_BITS))
        ]

        def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
            bits = _unpack_bits(_get_fingerprints(batch))
            field_values = (_extract_bit_field(bits, field) for _, field in fields)
            return np.array(
                [np.bincount(v, minlength=2**_HISTOGRAM_BITS) for v in field_values]
            )

        histograms = sum_arrays(
            points, compute_histograms, (len(fields), 2**_HISTOGRAM_BITS)
        )
        self._rings = [_rings(histogram, max_distance) for histogram in histograms]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        bits = _unpack_bits(fingerprints)
        levels = self._max_distance + 1
        candidate_counts = np.zeros((len(self.partitions), levels, len(fingerprints)))
        candidate_counts[:, 0] = self._count
        for (part, field), neighbor_counts in zip(self._fields, self._rings):
            probs, prev_counts = (
                neighbor_counts[:, _extract_bit_field(bits, field)] / self._count,
                candidate_counts[part],
            )
            candidate_counts[part] = [
                sum(prev_counts[: d + 1] * probs[d::-1]) for d in range(levels)
            ]
        probe_counts = [
            [[comb(len(bits), d)] for d in range(levels)] for bits in self.partitions
        ]
        costs = np.cumsum(
            candidate_counts + _PROBE_COST * np.array(probe_counts, float), axis=1
        )
        return allocate_thresholds(np.pad(costs, ((0, 0), (1, 0), (0, 0))))

    def entries(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield each fingerprint's index entry and probe entries for every bit partition."""
        fingerprints = _get_fingerprints(batch)
        for part, thresholds in enumerate(self.thresholds(fingerprints)):
            bits = self.partitions[part]
            yield _build_index_entries(part, fingerprints, _mask(bits), [0], False)
            for radius in range(min(thresholds.max(), len(bits)) + 1):
                flip_masks = [
                    _mask(flipped_bits) for flipped_bits in combinations(bits, radius)
                ]
                queries = fingerprints[thresholds >= radius]
                num_chunks = len(queries) * len(flip_masks) // _PAIRS_PER_BATCH + 1
                for chunk in np.array_split(queries, num_chunks):
                    yield _build_index_entries(
                        part, chunk, _mask(bits), flip_masks, True
                    )


def _extract_bit_field(bits: np.ndarray, field: np.ndarray) -> np.ndarray:
    return bits[:, field] @ (1 << np.arange(len(field)))


def _mask(bits: Sequence[int]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).astype(np.int64)


def _rings(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Count the fingerprints whose value is at Hamming distance d from v, indexed as ``[d, v]``."""
    neighbor_counts = np.zeros((max_distance + 1, len(histogram)), np.float32)
    neighbor_counts[0] = histogram
    for bit in range(_HISTOGRAM_BITS):
        neighbor_counts[1:] += neighbor_counts[
            :-1, np.arange(len(histogram)) ^ (1 << bit)
        ]
    return neighbor_counts


def _build_index_entries(
    part: int,
    fingerprints: np.ndarray,
    mask: np.int64,
    flip_masks: Sequence[int],
    is_probe: bool,
) -> Columns:
    values = ((fingerprints & mask)[:, None] ^ np.array(flip_masks, np.int64)).ravel()
    source_fingerprints = np.repeat(fingerprints, len(flip_masks))
    return [
        np.full(len(values), part, np.int8),
        values,
        source_fingerprints,
        np.full(len(values), is_probe),
    ]


def _tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Tile each bucket's probe-member cross product into lists of up to about ``tile_rows``."""
    slice_counts = entries.groupBy("part", "value").agg(
        F.ceil(F.count_if(~F.col("is_probe")) / tile_rows).alias("member_slices"),
        F.ceil(F.count_if("is_probe") / tile_rows).alias("probe_slices"),
    )
    skewed_buckets = materialize(
        slice_counts.filter("greatest(member_slices, probe_slices) > 1")
    )
    with_slice_counts = entries.join(skewed_buckets, ["part", "value"], "left").fillna(
        1
    )
    replicated = with_slice_counts.filter(
        "member_slices > 0 AND probe_slices > 0"
    ).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), if(is_probe, probe_slices, member_slices)) AS own",
        "explode(sequence(0, if(is_probe, member_slices, probe_slices) - 1)) AS other",
    )
    tile_id = F.expr(
        "if(is_probe, other * probe_slices + own, own * probe_slices + other)"
    )
    tiles = replicated.groupBy("part", "value", tile_id).agg(
        F.expr("collect_list(fingerprint) FILTER (WHERE NOT is_probe) AS members"),
        F.expr("collect_list(fingerprint) FILTER (WHERE is_probe) AS probes"),
    )
    return tiles.filter("array_max(probes) > array_min(members)").select(
        "members", "probes"
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on the node pairs in place, pointing each node at the smallest in its set."""
    while len(left):
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _verify_candidates(tiles: pa.RecordBatch, max_distance: int) -> Columns:
    """Compare each tile's probes with its members and return a spanning forest of the matches."""
    (members, member_offsets), (probes, probe_offsets) = map(unnest, tiles.columns)
    nodes, node_ids = np.unique(np.concatenate([members, probes]), return_inverse=True)
    members, probes = node_ids[: len(members)], node_ids[len(members) :]
    tile_idx = expand_run_lengths(np.diff(probe_offsets))[0]
    candidate_counts = np.diff(member_offsets)[tile_idx]
    roots = np.arange(len(nodes))
    split_points = (
        np.flatnonzero(
            np.diff(lengths_to_offsets(candidate_counts)[:-1] // _PAIRS_PER_BATCH)
        )
        + 1
    )
    for chunk in np.split(np.arange(len(probes)), split_points):
        probe_idx, member_idx = expand_run_lengths(candidate_counts[chunk])
        left = probes[chunk][probe_idx]
        right = members[member_offsets[tile_idx[chunk]][probe_idx] + member_idx]
        distances = np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
        is_match = (distances <= max_distance) & (left > right)
        _union_sets(roots, left[is_match], right[is_match])
    has_parent = roots != np.arange(len(nodes))
    return [nodes[has_parent], nodes[roots[has_parent]]]


def find_spanning_edges(
    points: DataFrame,
    max_distance: int,
    *,
    parts: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (``high``, ``low``) with the same connected components as the full match graph.

    ``points`` must be materialized and unique on ``fingerprint``. A cluster of n matching
    fingerprints produces about n edges per tile rather than n squared.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError("the distance must be between 0 and 63 bits")
    count = points.count()
    parts = parts or choose_partition_count(count, max_distance)
    planner = ProbePlanner(points, count, max_distance, parts)
    broadcast_planner = points.sparkSession.sparkContext.broadcast(planner)
    schema = "part byte, value long, fingerprint long, is_probe boolean"
    entries = flat_map_batches(
        points, lambda batch: broadcast_planner.value.entries(batch), schema
    )
    tiles = _tiles(materialize(entries), tile_rows)
    return map_batches(
        tiles,
        lambda batch: _verify_candidates(batch, max_distance),
        "high long, low long",
    )
