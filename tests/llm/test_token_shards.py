from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from footprint_mart.llm.queries import token_shard_contents
from footprint_mart.llm.token_shards import TokenShards, write_token_shards
from footprint_mart.llm.wavelet import WaveletMatrix
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    WORD_TOKENIZER,
    documents,
    encode_with_reference_tokenizer,
    pack_token_ids,
    generate_text,
    stored,
)


@pytest.mark.parametrize("size", [0, 1, 63, 64, 511, 512, 513, 5_000])
@pytest.mark.parametrize("alphabet", [1, 2, 300, 70_000])
def test_wavelet_matrix_queries_match_plain_array(size, alphabet):
    ids = np.random.default_rng(size).zipf(1.3, size) % alphabet
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    for token in {*ids[:20].tolist(), 0, alphabet, 2**40, -1}:
        positions = matrix.locate(token, np.arange(matrix.count(token)))
        assert positions.tolist() == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, size // 3, size // 2) == sum(
            ids[size // 3 : size // 2] == token
        )


def test_shards_contain_every_document_in_order(spark, corpus):
    expected, start = [], 0
    for doc_id, text in sorted(stored(corpus, "documents", "doc_id", "text")):
        ids = [*encode_with_reference_tokenizer(text), 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert collect_sorted_rows(token_shard_contents(spark, corpus)) == expected


def test_edge_case_rows_are_all_written_with_null_ids_last(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    shards = write_token_shards(
        docs_df, str(tmp_path), WORD_TOKENIZER, end_id=1, shard_tokens=8
    )
    rows = collect_sorted_rows(
        shards.with_position(shards.documents()), "position", "doc_id", "ids"
    )
    expected = [
        (doc_id, pack_token_ids([*encode_with_reference_tokenizer(text), 1]))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(row[1:] for row in rows) == Counter(expected)
    assert [row[1] for row in rows] == [
        -3,
        5,
        7,
        8,
        9,
        9,
        10,
        10,
        11,
        12,
        13,
        2**62,
        None,
        None,
    ]
    assert [row[0] for row in rows[1:]] == np.cumsum(
        [len(r[2]) // 4 for r in rows[:-1]]
    ).tolist()


def test_token_ranges_counts_and_occurrences_span_shards(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id)) for doc_id in range(30)]
    docs_df = documents(spark, rows)
    write_token_shards(
        docs_df, str(tmp_path), WORD_TOKENIZER, end_id=1, shard_tokens=200
    )
    shards = TokenShards(spark, str(tmp_path))
    token_doc_pairs = [
        (token, doc_id)
        for doc_id, text in rows
        for token in [*encode_with_reference_tokenizer(text), 1]
    ]
    token_stream = [(position, *pair) for position, pair in enumerate(token_doc_pairs)]
    (river_id,) = encode_with_reference_tokenizer("river")
    river_occurrences = [
        (position, doc_id)
        for position, token, doc_id in token_stream
        if token == river_id
    ]

    assert (
        len(list(tmp_path.glob("shards/*.parquet"))) == shards.manifest().count() == 6
    )
    assert collect_sorted_rows(shards.tokens(150, 700)) == token_stream[150:700]
    assert collect_sorted_rows(shards.tokens(1_200, 10**12)) == token_stream[1_200:]
    assert collect_sorted_rows(shards.occurrences(river_id)) == river_occurrences
    assert collect_sorted_rows(shards.counts([river_id, 1, 2])) == [
        (1, 30),
        (2, 0),
        (river_id, len(river_occurrences)),
    ]


def test_empty_input_produces_no_shards(spark, tmp_path):
    shards = write_token_shards(
        documents(spark, []), str(tmp_path), WORD_TOKENIZER, end_id=1
    )
    assert (
        collect_sorted_rows(shards.with_position(shards.documents()))
        == collect_sorted_rows(shards.tokens(0, 9))
        == []
    )
