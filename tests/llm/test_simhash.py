from __future__ import annotations

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from footprint_mart.llm.pigeonhole import (
    ProbePlanner,
    allocate_thresholds,
    group_bits,
    choose_partition_count,
    find_spanning_edges,
)
from footprint_mart.llm.queries import near_duplicates
from footprint_mart.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    compute_simhash,
)
from tests.building import make_df
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, stored


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_component_roots(nodes: list[int], edges) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_roots(nodes: list[int], max_distance: int) -> dict[int, int]:
    pairs = combinations(set(nodes), 2)
    return find_component_roots(
        nodes,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    roots = brute_force_roots([fingerprint for _, fingerprint in doc_fingerprints], 3)
    min_id_by_root = {}
    for doc_id, fingerprint in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        min_id_by_root.setdefault(roots[fingerprint], doc_id)
    return sort_rows(
        (doc_id, f"{fingerprint:016x}", min_id_by_root.get(roots[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    )


def generate_clustered_fingerprints() -> list[int]:
    """Generate random walks with steps near the Hamming threshold and a cluster sharing 40 bits."""
    rng, fingerprints = random.Random(3), []
    for _ in range(40):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(15):
            flipped_bits = rng.sample(range(64), rng.randint(1, 5))
            fingerprints.append(
                fingerprints[-1] ^ sum(1 << bit for bit in flipped_bits)
            )
    fingerprints += [fingerprints[0] ^ rng.getrandbits(24) << 20 for _ in range(1_200)]
    return sorted({fingerprint - 2**63 for fingerprint in fingerprints})


@given(st.text() | st.text("aAbÉ \n\v\u00a0\x1c"))
def test_simhash_is_bitwise_majority_of_shingle_hashes(text):
    assert compute_simhash(text.encode()) == reference_simhash(text)


@pytest.mark.parametrize("words", [256, 257, 258, 70_000])
def test_bit_counts_do_not_overflow_for_repeated_word(words):
    assert compute_simhash(b"la " * words) == xxh64_intdigest(b"la la la", 42)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 5, 50)).cumsum(axis=1)
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for point, thresholds in enumerate(allocate_thresholds(costs).T):
        best = min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, point].sum(),
        )
        assert tuple(thresholds + 1) == best


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    latent_bits = rng.integers(2, size=(900, 4))
    noise = rng.random((900, 64)) < 0.2
    bits = np.tile(latent_bits, 16) ^ noise
    partitions = group_bits(bits.T @ bits, len(bits), 4)
    assert sorted(map(sorted, partitions)) == [
        [*range(start, 64, 4)] for start in range(4)
    ]


def test_bit_partition_count_decreases_as_corpus_grows():
    assert [
        choose_partition_count(num_points, 3) for num_points in (10**6, 10**8, 10**10)
    ] == [4, 3, 2]


def test_planner_skips_bit_partitions_shared_by_dense_cluster(spark):
    fingerprints = generate_clustered_fingerprints()
    planner = ProbePlanner(
        make_df(spark, "fingerprint long", zip(fingerprints)),
        len(fingerprints),
        3,
        parts=4,
    )
    thresholds = planner.thresholds(np.array(fingerprints))
    assert ((thresholds + 1).sum(axis=0) == 4).all()
    assert 1_200 <= (thresholds.min(axis=0) == -1).sum() < 1_250


@pytest.mark.parametrize(
    ("distance", "options"),
    [(3, {}), (3, {"tile_rows": 4}), (3, {"parts": 2}), (5, {"parts": 3}), (0, {})],
)
def test_spanning_edge_components_match_brute_force(spark, distance, options):
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = make_df(spark, "fingerprint long", zip(fingerprints)).repartition(
        3
    )
    edges = collect_sorted_rows(
        find_spanning_edges(fingerprints_df, distance, **options)
    )
    assert find_component_roots(fingerprints, edges) == brute_force_roots(
        fingerprints, distance
    )


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    edges = collect_sorted_rows(
        find_spanning_edges(spark.range(2**11).toDF("fingerprint"), 3)
    )
    assert set(find_component_roots([*range(2**11)], edges).values()) == {0}
    assert len(edges) < 10 * 2**11


def test_corpus_duplicate_groups_match_brute_force(spark, corpus):
    expected = brute_force_dedup(stored(corpus, "documents", "doc_id", "text"))
    assert collect_sorted_rows(near_duplicates(spark, corpus)) == expected


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_edge_case_duplicate_groups_match_brute_force(spark, rows):
    groups_df = find_near_duplicates(documents(spark, rows))
    assert collect_sorted_rows(
        groups_df, "doc_id", "fingerprint", "component_id"
    ) == brute_force_dedup(rows)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = documents(
        spark,
        [*EDGE_CASE_DOCUMENTS, (20, EDGE_CASE_DOCUMENTS[-1][1].upper() + " the end")],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        None,
        -3,
        5,
        9,
        10,
        10,
        11,
        12,
        13,
        20,
    ]
