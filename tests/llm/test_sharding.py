from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from footprint_mart.llm.queries import shuffled_shards
from footprint_mart.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    row_number_at,
    write_shards,
)
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, stored


def round_robin_assignments(num_rows: int, num_shards: int) -> list[tuple[int, int]]:
    return sorted(
        (position % num_shards, position // num_shards) for position in range(num_rows)
    )


@pytest.mark.parametrize("size", [1, 2, 3, 5, 17, 100, 1_025])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    permuted_df = spark.range(size).withColumn(
        "place", permutation.forward(F.col("id"))
    )
    rows = collect_sorted_rows(
        permuted_df.select(
            "place", "id", permutation.backward(F.col("place")).alias("back")
        )
    )
    assert [position for position, _, _ in rows] == list(range(size))
    assert all(row_id == restored_id for _, row_id, restored_id in rows)


def test_permutation_stays_in_range_at_trillion_row_scale(spark):
    permutation = FeistelPermutation(10**12 + 7)
    ids_df = spark.range(0, permutation.size, 10**9)
    permuted_df = ids_df.withColumn("place", permutation.forward(F.col("id")))
    rows = collect_sorted_rows(
        permuted_df.withColumn("back", permutation.backward(F.col("place")))
    )
    assert all(
        0 <= position < permutation.size and restored_id == row_id
        for row_id, position, restored_id in rows
    )


def test_corpus_is_shuffled_into_balanced_shards(spark, corpus):
    rows = collect_sorted_rows(shuffled_shards(spark, corpus))
    assert [row[:4] + row[6:] for row in rows] == sort_rows(
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in stored(corpus, "documents", "doc_id", "text")
    )
    assert sorted(row[4:6] for row in rows) == round_robin_assignments(len(rows), 24)
    positions = np.array([24 * slot + shard for *_, shard, slot, _ in rows])
    assert abs(np.corrcoef(positions, np.arange(len(rows)))[0, 1]) < 0.1
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.1


def test_shuffle_depends_on_seed_but_not_partitioning(spark):
    def shuffle_rows(rows: list, num_partitions: int, seed: int) -> list[tuple]:
        sharded_df = assign_shards(documents(spark, rows, num_partitions), 4, seed)
        return collect_sorted_rows(
            sharded_df, "shard", "slot", "doc_id", "text", "`a.b`", "row"
        )

    baseline = shuffle_rows(EDGE_CASE_DOCUMENTS, 1, seed=1)
    assert (
        baseline
        == shuffle_rows(EDGE_CASE_DOCUMENTS[::-1], 5, seed=1)
        != shuffle_rows(EDGE_CASE_DOCUMENTS, 1, seed=2)
    )
    assert [row[:2] for row in baseline] == round_robin_assignments(
        len(EDGE_CASE_DOCUMENTS), 4
    )
    expected_rows = [(*row, "extra", "extra") for row in EDGE_CASE_DOCUMENTS]
    assert Counter(row[2:] for row in baseline) == Counter(expected_rows)


def test_row_number_at_inverts_assignment_and_files_are_sorted_by_slot(spark, tmp_path):
    sharded_df = assign_shards(spark.range(500).toDF("doc_id"), 3, seed=9)
    row_number_col = row_number_at(
        F.col("shard"), F.col("slot"), rows=500, shards=3, seed=9
    )
    assert sharded_df.filter(row_number_col == F.col("doc_id")).count() == 500
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == [*range(167)]


def test_empty_input_produces_no_shards(spark):
    assert collect_sorted_rows(assign_shards(documents(spark, []), 24)) == []
