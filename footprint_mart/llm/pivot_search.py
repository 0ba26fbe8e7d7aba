"""Exact top-k inner product search over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to that pivot, and stored in key order
(Jagadish et al., "iDistance", 2005). A query first searches its home cell (that of its nearest
pivot) one annulus at a time, starting at its own distance from the pivot. Its current k-th best
score defines a search radius, and by the triangle inequality any annulus or cell outside that
radius can be pruned.

Inner product search is reduced to nearest-neighbour search by appending a coordinate that gives all
indexed vectors the same norm M. Then ``distance(q, x)**2 = |q|**2 + M**2 - 2 * score(q, x)``.
Distances are only used for pruning; scores are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footprint_mart.llm.batches import (
    Columns,
    expand_run_lengths,
    flat_map_batches,
    map_batches,
    map_partitions,
    unnest,
)
from footprint_mart.operators.ordering import sort_balanced
from footprint_mart.runtime import materialize, write_measured

_NO_SCORE = np.iinfo(np.int64).min
_MAX_SQUARED_NORM = 2.0**62
_K_MEANS_ITERATIONS = 8
_VALUES_PER_BAND = 2**19
_VALUES_PER_BLOCK = 2**16
_MAX_BUFFERED_MATCHES = 2**19
# To handle skew, a large cell is salted into lanes: one search task per this many bands.
_BANDS_PER_LANE = 8
# Allows for floating-point error in distances, relative to the vector norms.
_TOLERANCE = 1e-6

_KEYED_VECTORS_SCHEMA = "pivot long, distance double, vec_id long, vector array<long>"
_BANDS_SCHEMA = (
    "pivot long, inners array<double>, outers array<double>, ids binary, vectors binary"
)
_PROBES_SCHEMA = (
    "pivot long, lane array<long>, low double, high double, "
    "query_ids binary, queries binary, floors binary, distances binary"
)
_MATCHES_SCHEMA = "query_id long, vec_id long, score long"


def quantize_embedding(embedding: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``; null if any is null, NaN or infinite."""
    values = F.transform(embedding, lambda x: x.cast("double"))
    is_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(values, lambda x: F.floor(x * scale)))


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to matrix rows, truncated or zero-padded to ``width``."""
    values, offsets = unnest(vectors)
    row, column = expand_run_lengths(np.diff(offsets))
    matrix = np.zeros((len(vectors), width), np.int64)
    in_bounds = column < width
    matrix[row[in_bounds], column[in_bounds]] = values.to_numpy()[in_bounds]
    return matrix


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.square(matrix, dtype=float).sum(axis=1)


def _augment_vectors(matrix: np.ndarray, squared_length: float = 0) -> np.ndarray:
    """Append the coordinate that gives each row the target squared norm; for queries it is 0."""
    extra_coordinate = np.sqrt(np.maximum(squared_length - _squared_norms(matrix), 0))
    return np.column_stack([matrix, extra_coordinate])


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        _squared_norms(points)[:, None] + _squared_norms(pivots) - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared, 0))


def _fit_k_means(points: np.ndarray, count: int) -> np.ndarray:
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    centroids = points[:count]
    for _ in range(_K_MEANS_ITERATIONS):
        labels = _pairwise_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids


def _search_radii(
    queries: np.ndarray, floors: np.ndarray, squared_length: float
) -> np.ndarray:
    """Convert each query's minimum score in ``floors`` to the maximum distance of a match."""
    squared_norm_sums = _squared_norms(queries) + squared_length
    return np.sqrt(
        np.maximum(squared_norm_sums - 2.0 * floors, 0)
    ) + _TOLERANCE * np.sqrt(squared_norm_sums)


def _distances_to_annuli(
    distances: np.ndarray, inner: np.ndarray, outer: np.ndarray
) -> np.ndarray:
    """Return lower bounds on point-to-annulus distances; all inputs are measured from one pivot."""
    return np.maximum(inner - distances, distances - outer)


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster float arithmetic when it is lossless."""
    bound = (
        float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1]
    )
    dtype = float if bound < 2**53 else np.int64
    return (queries.astype(dtype) @ vectors.astype(dtype).T).astype(np.int64)


class _TopKMatches:
    """The running top ``k`` matches and minimum qualifying score for each query in a block."""

    def __init__(self, floors: np.ndarray, k: int):
        self.floors, self._k = floors.copy(), k
        self.scores = np.full((len(floors), k), _NO_SCORE)
        self.ids = np.zeros((len(floors), k), np.int64)

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k, thresholds = self._k, self.floors[queries]
        if len(ids) > k:
            thresholds = np.maximum(thresholds, np.partition(scores, -k, axis=1)[:, -k])
        row, column = np.nonzero(scores >= thresholds[:, None])
        rows = np.concatenate([np.repeat(np.arange(len(queries)), k), row])
        scores = np.concatenate([self.scores[queries].ravel(), scores[row, column]])
        ids = np.concatenate([self.ids[queries].ravel(), ids[column]])
        order = np.lexsort((ids, ~scores, rows))
        top_k = order[
            np.searchsorted(rows[order], np.arange(len(queries)))[:, None]
            + np.arange(k)
        ]
        self.scores[queries], self.ids[queries] = scores[top_k], ids[top_k]
        self.floors[queries] = np.maximum(
            self.floors[queries], self.scores[queries, -1]
        )


def _search_band(
    pair: dict, k: int, squared_length: float, skip_own_id: bool
) -> Columns:
    """Search a band's annuli for each query in a block, nearest first, up to its search radius."""
    query_ids, ids = (
        np.frombuffer(pair[name], np.int64) for name in ("query_ids", "ids")
    )
    queries = np.frombuffer(pair["queries"], np.int64).reshape(len(query_ids), -1)
    vectors = np.frombuffer(pair["vectors"], np.int64).reshape(len(ids), -1)
    top_k = _TopKMatches(np.frombuffer(pair["floors"], np.int64), k)
    lower_bounds = _distances_to_annuli(
        np.frombuffer(pair["distances"])[:, None], pair["inners"], pair["outers"]
    )
    annuli = np.array_split(np.arange(len(ids)), len(pair["inners"]))
    for next_annulus, lower_bound in zip(
        lower_bounds.argsort(axis=1).T, np.sort(lower_bounds, axis=1).T
    ):
        in_range = lower_bound <= _search_radii(queries, top_k.floors, squared_length)
        if not in_range.any():
            break
        for annulus in np.unique(next_annulus[in_range]):
            query_rows = np.flatnonzero(in_range & (next_annulus == annulus))
            vector_rows = annuli[annulus]
            scores = _scores(queries[query_rows], vectors[vector_rows])
            if skip_own_id:
                scores[query_ids[query_rows, None] == ids[vector_rows]] = _NO_SCORE
            top_k.offer(query_rows, scores, ids[vector_rows])
    row, rank = np.nonzero(top_k.scores != _NO_SCORE)
    return [query_ids[row], top_k.ids[row, rank], top_k.scores[row, rank]]


def _merge_top_k(band_matches: Sequence[Columns], k: int) -> Columns:
    """Merge matches from several bands, keeping the top ``k`` per query."""
    query_ids, ids, scores = map(np.concatenate, zip(*band_matches))
    order = np.lexsort((ids, ~scores, query_ids))
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    return [column[order[ranks < k]] for column in (query_ids, ids, scores)]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop rows with a null id, vector or component, or a norm too large for 64-bit scores."""
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    squared_norm = F.expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    with_norms = rows.withColumn("squared_norm", squared_norm).filter(
        "vec_id IS NOT NULL"
    )
    return with_norms.filter(F.col("squared_norm") <= _MAX_SQUARED_NORM)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Rank and keep the top ``k`` per query. Spark also limits each task before the shuffle."""
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class PivotIndex:
    """A vector index materialized as ``bands``, each holding consecutive annuli of one cell.

    ``cells`` holds the inner radius, outer radius and number of lanes (salt buckets) of each
    pivot's cell.
    """

    bands: DataFrame
    pivots: Broadcast
    cells: np.ndarray
    width: int
    squared_length: float

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        annulus_rows: int = 512,
        max_pivots: int = 512,
        sample_rows: int = 16_384,
    ) -> PivotIndex:
        """Build an index from the ``vec_id`` and integer ``vector`` columns.

        Pivots are the k-means centroids of at most ``sample_rows`` rows; sampling affects
        performance but not results. Rows are dropped if the id, the vector or a component is null,
        or if the norm exceeds 2**31. Vectors with fewer dimensions are zero-padded, and duplicate
        rows are all indexed.
        """
        rows, (count, width, squared_length) = write_measured(
            _filter_valid_vectors(vectors),
            "struct(count(*), greatest(max(size(vector)), 1), nvl(max(squared_norm), 0))",
        )
        sample = rows.sample(min(1.0, sample_rows / (count + 1) * 2), seed=0).limit(
            sample_rows
        )
        points = _to_matrix(sample.toArrow()["vector"].combine_chunks(), width)
        points = _augment_vectors(
            points if len(points) else np.zeros((1, width)), squared_length
        )
        centroids = _fit_k_means(
            points, min(max_pivots, count // (4 * annulus_rows) + 1)
        )
        pivots = rows.sparkSession.sparkContext.broadcast(centroids)

        def key_by_pivot(batch: pa.RecordBatch) -> Columns:
            augmented = _augment_vectors(
                _to_matrix(batch["vector"], width), squared_length
            )
            distances = _pairwise_distances(augmented, pivots.value)
            return [distances.argmin(axis=1), distances.min(axis=1), *batch.columns]

        keyed = map_batches(
            rows.select("vec_id", "vector"), key_by_pivot, _KEYED_VECTORS_SCHEMA
        )
        ordered = sort_balanced(keyed, ["pivot", "distance", "vec_id"])
        build_bands = partial(_build_bands, width=width, annulus_rows=annulus_rows)
        bands = materialize(flat_map_batches(ordered, build_bands, _BANDS_SCHEMA))
        cell_stats = bands.groupBy("pivot").agg(
            F.min(F.array_min("inners")),
            F.max(F.array_max("outers")),
            F.ceil(F.count("*") / _BANDS_PER_LANE),
        )
        cells = np.zeros((len(centroids), 3))
        for pivot, *stats in cell_stats.collect():
            cells[pivot] = stats
        return cls(bands, pivots, cells, width, squared_length)

    def search(
        self, queries: DataFrame, k: int, *, skip_own_id: bool = True
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

        Ties are broken by the smaller ``vec_id``; a query with fewer than ``k`` candidates returns
        them all. ``queries`` has the same columns and validation rules as the indexed rows.
        Queries are deduplicated by id, keeping the lexicographically greatest vector.
        """
        pivots, width = self.pivots, self.width

        def assign_nearest_pivot(batch: pa.RecordBatch) -> Columns:
            distances = _pairwise_distances(
                _augment_vectors(_to_matrix(batch["vector"], width)), pivots.value
            )
            return [*batch.columns, distances.argmin(axis=1)]

        unique_queries = (
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.max("vector").alias("vector"))
        )
        assigned = map_batches(
            unique_queries,
            assign_nearest_pivot,
            "query_id long, vector array<long>, home long",
        )
        assigned, count = write_measured(assigned, "count(*)")
        num_blocks = count * width // _VALUES_PER_BLOCK + 1

        def find_matches(
            queries_with_floors: DataFrame, in_home_cell: bool
        ) -> DataFrame:
            floor = F.coalesce("floor", F.lit(int(_NO_SCORE)))
            probes = self._probes(
                queries_with_floors.withColumn("floor", floor).repartition(num_blocks),
                in_home_cell,
            )
            return self._scan(probes, k, skip_own_id)

        home_matches = materialize(
            _rank_top_k(
                find_matches(assigned.withColumn("floor", F.lit(None)), True), k
            )
        )
        floors = home_matches.filter(F.col("rank") == k).selectExpr(
            "query_id", "score AS floor"
        )
        other_matches = find_matches(assigned.join(floors, "query_id", "left"), False)
        top_k = _rank_top_k(home_matches.drop("rank").unionByName(other_matches), k)
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _probes(self, queries: DataFrame, in_home_cell: bool) -> DataFrame:
        """For each lane of a cell, build blocks of the queries whose radius overlaps the cell."""
        pivots = self.pivots
        width = self.width
        squared_length = self.squared_length
        inner, outer, lane_counts = self.cells.T

        def build_probes(batch: pa.RecordBatch) -> Iterator[Columns]:
            ids, home, floors = (
                batch[name].to_numpy() for name in ("query_id", "home", "floor")
            )
            matrix = _to_matrix(batch["vector"], width)
            distances = _pairwise_distances(_augment_vectors(matrix), pivots.value)
            radii = _search_radii(matrix, floors, squared_length)
            # Voronoi bound: a cell's vectors are closer to its pivot than to the query's pivot.
            voronoi_bounds = (distances - distances.min(axis=1, keepdims=True)) / 2
            should_probe = (
                np.maximum(
                    _distances_to_annuli(distances, inner, outer), voronoi_bounds
                )
                <= radii[:, None]
            )
            should_probe &= (
                home[:, None] == np.arange(len(lane_counts))
            ) == in_home_cell
            for pivot in np.flatnonzero(should_probe.any(axis=0)):
                mask = should_probe[:, pivot]
                distance = distances[mask, pivot]
                radius = radii[mask]
                block = (ids[mask], matrix[mask], floors[mask], distance)
                search_range = (distance - radius).min(), (distance + radius).max()
                row = [
                    pivot,
                    np.arange(int(lane_counts[pivot])),
                    *search_range,
                    *(a.tobytes() for a in block),
                ]
                yield [[value] for value in row]

        return flat_map_batches(queries, build_probes, _PROBES_SCHEMA).withColumn(
            "lane", F.explode("lane")
        )

    def _scan(self, probes: DataFrame, k: int, skip_own_id: bool) -> DataFrame:
        """Join each query block to the bands within its search range, and search them."""
        squared_length = self.squared_length
        lane_count = F.get(
            F.lit(self.cells[:, 2].astype(np.int64)), F.col("pivot").cast("int")
        )
        bands = self.bands.withColumn("lane", F.pmod(F.xxhash64("ids"), lane_count))
        # These partitions are compute-heavy for their size, so Spark must not coalesce them.
        num_partitions = int(
            probes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_partitions = min(num_partitions, int(self.cells[:, 2].sum()) + 1)
        bands, probes = (
            df.repartition(num_partitions, "pivot", "lane") for df in (bands, probes)
        )
        pairs = probes.join(bands.hint("merge"), ["pivot", "lane"])

        def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            """Search a partition's bands and merge their matches locally, as they share queries."""
            buffer, buffer_size = [], 0
            for pair in (pair for batch in batches for pair in batch.to_pylist()):
                buffer.append(_search_band(pair, k, squared_length, skip_own_id))
                if (
                    buffer_size := buffer_size + len(buffer[-1][0]) + k
                ) > _MAX_BUFFERED_MATCHES:
                    yield _merge_top_k(buffer, k)
                    buffer, buffer_size = [], 0
            if buffer:
                yield _merge_top_k(buffer, k)

        candidate_pairs = pairs.filter(
            "low <= array_max(outers) AND high >= array_min(inners)"
        )
        return map_partitions(candidate_pairs, scan_partition, _MATCHES_SCHEMA)


def _build_bands(
    keyed: pa.RecordBatch, width: int, annulus_rows: int
) -> Iterator[Columns]:
    """Split rows sorted by pivot and distance into bands, each with evenly sized annuli."""
    pivots, distances, ids = (
        keyed[name].to_numpy() for name in ("pivot", "distance", "vec_id")
    )
    matrix = _to_matrix(keyed["vector"], width)
    for cell in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(pivots)) + 1):
        for band in np.array_split(
            cell, min(len(cell), len(cell) * width // _VALUES_PER_BAND + 1)
        ):
            annuli = np.array_split(distances[band], -(-len(band) // annulus_rows))
            inner_radii, outer_radii = zip(
                *((annulus[0], annulus[-1]) for annulus in annuli)
            )
            row = [
                pivots[band[0]],
                inner_radii,
                outer_radii,
                ids[band].tobytes(),
                matrix[band].tobytes(),
            ]
            yield [[value] for value in row]
