from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from importlib import resources

import pytest
from xxhash import xxh64_intdigest

from footprint_mart.llm.exact_dedup import (
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from footprint_mart.llm.queries import exact_duplicates
from tests.comparing import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, generate_text

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
SLOT_COLUMNS = ("slot", "local_depth", "bucket")
DUPLICATE_DOCUMENTS = [
    (20, "a b"),
    (21, "a\tb\n"),
    (22, " a\vb"),
    (23, "a\u00a0b"),
    (24, "A b"),
    (None, " ab "),
    (25, "é"),
    (26, "e\u0301"),
]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        normalized = re.sub("[ \t-\r]", "", text or "").encode()
        groups[normalized].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    return sort_rows(
        (
            member[-1],
            min(group)[-1],
            len(group),
            rank == 0,
            hashlib.sha256(normalized).hexdigest(),
        )
        for normalized, group in groups.items()
        for rank, member in enumerate(sorted(group))
    )


def test_corpus_duplicate_groups_match_reference_sql(spark, corpus):
    sql = (
        resources.files("footprint_mart.llm") / "sql/exact_duplicates.sql"
    ).read_text()
    assert_matches_sql(exact_duplicates(spark, corpus), sql, corpus)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_DOCUMENTS + DUPLICATE_DOCUMENTS, []], ids=["odd", "empty"]
)
def test_edge_case_duplicate_groups_match_brute_force(spark, rows):
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, rows)), *COLUMNS
    ) == brute_force_dedup(rows)


@pytest.mark.parametrize("bucket_bytes", [600, 10**9], ids=["in lanes", "in one lane"])
def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path, bucket_bytes):
    rows = [
        (doc_id, generate_text(doc_id % 40, 5) + " " * (doc_id % 3))
        for doc_id in range(150)
    ] + DUPLICATE_DOCUMENTS
    docs_df = documents(spark, rows)
    index = HashIndex.build(
        docs_df, str(tmp_path), key_bits=2, bucket_bytes=bucket_bytes
    )
    assert index.entries().filter("link > 1").count()
    assert collect_sorted_rows(index.duplicates(), *COLUMNS) == brute_force_dedup(rows)


def test_directory_matches_recursive_bucket_splitting(spark, tmp_path):
    texts = [f"{i:020d}" for i in range(400)]
    index = HashIndex.build(
        documents(spark, enumerate(texts)), str(tmp_path), bucket_bytes=1_200
    )

    def split_bucket(prefix: str, keys: list[str]) -> list[str]:
        bucket_keys = [key for key in keys if key.startswith(prefix)]
        if len(bucket_keys) <= 10:
            return [prefix]
        return split_bucket(f"{prefix}0", bucket_keys) + split_bucket(
            f"{prefix}1", bucket_keys
        )

    prefixes = split_bucket(
        "", [f"{xxh64_intdigest(text.encode(), 42):064b}" for text in texts]
    )
    depth = max(map(len, prefixes))
    assert index.global_depth == depth > min(map(len, prefixes))
    assert collect_sorted_rows(index.directory(), *SLOT_COLUMNS) == [
        (first_slot + offset, len(prefix), first_slot)
        for prefix in prefixes
        for first_slot in [int(prefix.ljust(depth, "0"), 2)]
        for offset in range(2 ** (depth - len(prefix)))
    ]


def test_hot_key_duplicates_are_spread_across_files(spark, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id if doc_id % 2 else 0)) for doc_id in range(4_000)
    ]
    index = HashIndex.build(documents(spark, rows), str(tmp_path), bucket_bytes=20_000)
    hot_key_df = index.entries().filter("lanes > 1")
    rows_per_file = Counter(collect_sorted_rows(hot_key_df, "_metadata.file_name"))
    assert rows_per_file.total() == 2_000 and max(rows_per_file.values()) < 400
    assert collect_sorted_rows(index.duplicates(), *COLUMNS) == brute_force_dedup(rows)


def test_persisted_index_filters_known_texts_from_new_batch(spark, tmp_path):
    HashIndex.build(documents(spark, DUPLICATE_DOCUMENTS), str(tmp_path), key_bits=1)
    new_docs_df = documents(spark, [(1, "ab"), (2, "ba"), (3, None), (4, "é\n")])
    unseen_df = HashIndex.open(spark, str(tmp_path)).unseen(new_docs_df)
    assert collect_sorted_rows(unseen_df, "doc_id") == [(2,), (3,)]


@pytest.mark.parametrize("key_bits", [2, 63], ids=["colliding keys", "whole keys"])
def test_incremental_inserts_match_full_rebuild(spark, tmp_path, key_bits):
    rows = [
        (doc_id, generate_text(doc_id % 90, 5) + " " * (doc_id % 7))
        for doc_id in range(150)
    ]
    batches = [rows[:10] + DUPLICATE_DOCUMENTS, [], rows[10:] + DUPLICATE_DOCUMENTS]
    options = {"key_bits": key_bits, "bucket_bytes": 1_200}
    initial_index = index = HashIndex.build(
        documents(spark, batches[0]), f"{tmp_path}/grown", **options
    )
    for i, batch in enumerate(batches[1:]):
        index = index.insert(documents(spark, batch), f"batch {i}")

    rebuilt_index = HashIndex.build(
        documents(spark, sum(batches, [])), f"{tmp_path}/whole", **options
    )
    assert HashIndex.open(spark, index.path) == index
    assert collect_sorted_rows(index.directory(), *SLOT_COLUMNS) == collect_sorted_rows(
        rebuilt_index.directory(), *SLOT_COLUMNS
    )
    assert key_bits == 2 or index.global_depth > initial_index.global_depth
    assert set(initial_index.entries().inputFiles()) < set(index.entries().inputFiles())
    assert collect_sorted_rows(index.duplicates(), *COLUMNS) == brute_force_dedup(
        sum(batches, [])
    )


def test_failed_replayed_or_conflicting_inserts_add_no_entries(spark, tmp_path):
    initial_index = HashIndex.build(documents(spark, []), str(tmp_path))
    docs_df = documents(spark, DUPLICATE_DOCUMENTS)
    with pytest.raises(Exception, match="executor lost"):
        initial_index.insert(
            docs_df.selectExpr("int(raise_error('executor lost')) AS doc_id", "text"),
            "a",
        )
    for _ in range(2):
        HashIndex.open(spark, str(tmp_path)).insert(docs_df, "a")
    with pytest.raises(FileExistsError):
        initial_index.insert(docs_df, "b")
    assert HashIndex.open(spark, str(tmp_path)).entries().count() == len(
        DUPLICATE_DOCUMENTS
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS + DUPLICATE_DOCUMENTS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        r[:1]
        for r in brute_force_dedup(EDGE_CASE_DOCUMENTS + DUPLICATE_DOCUMENTS)
        if r[3]
    ]
