from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from footprint_mart.llm.packing import pack_best_fit, list_pieces, pack_documents
from footprint_mart.llm.queries import packed_pieces
from tests.building import settings
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    WORD_TOKENIZER,
    documents,
    encode_with_reference_tokenizer,
    pack_token_ids,
    generate_text,
    stored,
    unpacked,
)


def assert_valid_packing(
    pieces: list[tuple], rows: list[tuple], window: int
) -> list[int]:
    """Assert each token of ``rows`` is packed once, without gaps, and return sequence lengths."""
    assert Counter(piece[:5] for piece in pieces) == Counter(
        (
            doc_id,
            start,
            len(chunk := ids[start : start + window]),
            zlib.crc32(pack_token_ids(chunk)),
            len(ids),
        )
        for doc_id, text in rows
        for ids in [[*encode_with_reference_tokenizer(text), 1]]
        for start in range(0, len(ids), window)
    )
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        (piece[5], piece[6], piece[2]) for piece in pieces
    ):
        assert offset == sequence_lengths[sequence_id] <= window - length
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@given(st.sampled_from([1, 7, 8, 100]), st.data())
def test_best_fit_picks_bin_with_smallest_sufficient_capacity(window, data):
    lengths = data.draw(st.lists(st.integers(1, window)))
    remaining_capacity = []
    for length, (bin_index, offset) in zip(
        lengths, pack_best_fit(lengths, window), strict=True
    ):
        if not (
            candidates := [
                capacity for capacity in remaining_capacity if capacity >= length
            ]
        ):
            remaining_capacity.append(window)
        assert (
            remaining_capacity[bin_index]
            == window - offset
            == min(candidates, default=window)
        )
        remaining_capacity[bin_index] -= length


def test_corpus_is_fully_packed_with_little_padding(spark, corpus):
    rows = stored(corpus, "documents", "doc_id", "text")
    lengths = assert_valid_packing(
        collect_sorted_rows(packed_pieces(spark, corpus)), rows, 2_048
    )
    assert sum(lengths) > 0.995 * 2_048 * len(lengths)


def test_edge_case_packing_is_independent_of_input_partitioning(spark):
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + num_words, generate_text(num_words, num_words))
        for num_words in range(60, 130)
    ]

    def collect_pieces(num_partitions: int) -> list[tuple]:
        docs_df = documents(spark, rows, num_partitions)
        options = {"end_id": 1, "window": 64, "group_bytes": 50_000}
        return collect_sorted_rows(
            list_pieces(pack_documents(docs_df, WORD_TOKENIZER, **options))
        )

    assert_valid_packing(pieces := collect_pieces(1), rows, 64)
    assert pieces == collect_pieces(4)


def test_groups_share_tasks_without_changing_sequences(spark):
    rows = [(doc_id, generate_text(doc_id, doc_id % 90)) for doc_id in range(600)]

    def pack_and_count_tasks(num_partitions: int) -> tuple[list[tuple], int]:
        small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
        with settings(
            spark, {"spark.sql.shuffle.partitions": num_partitions, **small_batch_conf}
        ):
            options = {"end_id": 1, "window": 64, "group_bytes": 1_500}
            sequences_df = pack_documents(
                documents(spark, rows), WORD_TOKENIZER, **options
            )
            num_tasks = (
                sequences_df.selectExpr("spark_partition_id()").distinct().count()
            )
            return collect_sorted_rows(list_pieces(sequences_df)), num_tasks

    pieces, num_tasks = pack_and_count_tasks(1)
    assert_valid_packing(pieces, rows, 64)
    assert num_tasks == 2
    assert pack_and_count_tasks(5) == (pieces, 5)


def test_packs_longest_first_and_pads_only_unaligned_sequences(spark):
    docs_df = documents(spark, [(1, "a"), (2, "a a a a a a a"), (3, "a a a a a a a a")])
    sequences_df = pack_documents(
        docs_df, WORD_TOKENIZER, end_id=1, window=12, pad_id=7
    )
    a_ids = encode_with_reference_tokenizer("a")
    assert [
        (n_tokens, unpacked(ids))
        for n_tokens, ids in collect_sorted_rows(sequences_df, "n_tokens", "ids")
    ] == [
        (8, [*a_ids * 7, 1]),
        (11, [*a_ids * 8, 1, *a_ids, 1, 7]),
    ]


def test_empty_input_produces_no_sequences(spark):
    sequences_df = pack_documents(documents(spark, []), WORD_TOKENIZER, end_id=1)
    assert collect_sorted_rows(list_pieces(sequences_df)) == []
