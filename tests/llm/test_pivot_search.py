from __future__ import annotations

from importlib import resources

import numpy as np
import pytest

from footprint_mart.llm import pivot_search
from footprint_mart.llm.pivot_search import PivotIndex, quantize_embedding
from footprint_mart.llm.queries import nearest_embeddings
from tests.building import make_df
from tests.comparing import assert_matches_sql, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    neighbours = []
    for query_id, query in sorted(queries):
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return neighbours


def generate_clustered_vectors(spread: int, size: int = 1_500) -> list[tuple]:
    rng = np.random.default_rng(spread)
    centroids = rng.integers(-100, 100, (12, 4))[rng.integers(12, size=size)]
    return list(
        enumerate((centroids + rng.integers(-spread, spread + 1, (size, 4))).tolist())
    )


def test_nearest_embeddings_match_reference_sql(spark, data_root):
    sql = (
        resources.files("footprint_mart.llm") / "sql/nearest_embeddings.sql"
    ).read_text()
    data_dir = str(data_root / "sf0.1")
    assert_matches_sql(nearest_embeddings(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("spread", [0, 3, 80], ids=["copies", "clusters", "scattered"])
def test_annulus_pruning_preserves_matches_and_ties(spark, spread):
    rows = generate_clustered_vectors(spread)
    index = PivotIndex.build(
        make_df(spark, VECTORS_SCHEMA, rows).repartition(3), annulus_rows=16
    )
    neighbours_df = index.search(make_df(spark, VECTORS_SCHEMA, rows[::20]), 7)
    assert collect_sorted_rows(neighbours_df) == brute_force_knn(rows, rows[::20], 7)


def test_skewed_cell_is_split_and_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "_BANDS_PER_LANE", 1)
    rows = [
        (vec_id, [5, 5] if vec_id % 3 else [vec_id % 17, 3]) for vec_id in range(25_000)
    ]
    index = PivotIndex.build(make_df(spark, VECTORS_SCHEMA, rows))
    assert index.cells[:, 2].max() > 1
    neighbours_df = index.search(make_df(spark, VECTORS_SCHEMA, rows[:4]), 5)
    assert collect_sorted_rows(neighbours_df) == brute_force_knn(rows, rows[:4], 5)


def test_search_stops_at_first_annulus_beyond_query_radius(monkeypatch):
    angles = np.linspace(0, np.pi, 1_000)
    vectors = np.rint(
        10**6 * np.column_stack([np.cos(angles), np.sin(angles)])
    ).astype(np.int64)
    distances = np.linalg.norm(vectors - vectors[0], axis=1)
    band = {
        "ids": np.arange(1_000),
        "vectors": vectors,
        "inners": distances[::10],
        "outers": distances[9::10],
        "query_ids": np.array([505]),
        "queries": vectors[505],
        "floors": np.array([-(2**63)]),
        "distances": distances[[505]],
    }
    scored_counts = []
    original_score_fn = pivot_search._scores
    monkeypatch.setattr(
        pivot_search,
        "_scores",
        lambda q, v: scored_counts.append(len(v)) or original_score_fn(q, v),
    )
    _, ids, _ = pivot_search._search_band(band, 2, 1.000002e12, skip_own_id=True)
    assert sorted(ids) == [504, 506] and sum(scored_counts) == 10


def test_search_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    large = 2**30 + 1
    valid_rows = [
        (-20, [3, 1]),
        (1, []),
        (2, [0, 0]),
        (3, [1, 2, 3]),
        (4, [7]),
        (4, [7]),
    ]
    valid_rows += [(5, [large, large - 2]), (6, [large - 2, large]), (7, [-large, 1])]
    rows = [
        *valid_rows,
        (None, [9, 9]),
        (8, None),
        (9, [1, None]),
        (10, [2**62, 2**62]),
    ]
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "0 AS score", "0 AS pivot", "0 AS floor"
    )
    neighbours_df = PivotIndex.build(vectors_df, annulus_rows=1).search(vectors_df, 20)
    assert collect_sorted_rows(neighbours_df) == brute_force_knn(
        valid_rows, [*dict(valid_rows).items()], 20
    )


def test_search_accepts_unindexed_and_higher_dimensional_queries(spark):
    rows = generate_clustered_vectors(10, 300)
    queries = [(-1, [5, 0, -5, 1, 900]), (-2, [0]), (-3, [10**6, 3])]
    index = PivotIndex.build(make_df(spark, VECTORS_SCHEMA, rows), annulus_rows=4)
    assert collect_sorted_rows(
        index.search(make_df(spark, VECTORS_SCHEMA, queries), 3)
    ) == brute_force_knn(rows, queries, 3)
    assert (
        collect_sorted_rows(index.search(make_df(spark, VECTORS_SCHEMA, []), 3)) == []
    )


def test_empty_index_returns_no_neighbours(spark):
    index = PivotIndex.build(make_df(spark, VECTORS_SCHEMA, []))
    assert (
        collect_sorted_rows(index.search(make_df(spark, VECTORS_SCHEMA, [(1, [1])]), 3))
        == []
    )


def test_quantize_embedding_rounds_down_and_returns_null_for_non_finite_values(spark):
    nan, inf = float("nan"), float("inf")
    rows = enumerate([[0.5, -0.01], [nan], [1.0, -inf], [None], None])
    embeddings_df = make_df(spark, "id int, embedding array<float>", rows).orderBy("id")
    actual = embeddings_df.select(quantize_embedding("embedding", 64)).collect()
    assert [row[0] for row in actual] == [[32, -1], None, None, None, None]
