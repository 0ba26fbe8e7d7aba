from __future__ import annotations

import base64
import hashlib
import random
import sys
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footprint_mart.llm.byte_bpe import (
    ByteDecoder,
    ByteEncoder,
    decode_documents,
    encode_documents,
)
from footprint_mart.llm.queries import byte_bpe_round_trip
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.samples import (
    MULTILINGUAL_RANKS,
    EDGE_CASE_DOCUMENTS,
    documents,
    pack_token_ids,
    stored,
    tiktoken_of,
    unpacked,
)


@pytest.fixture(scope="module")
def encoder() -> ByteEncoder:
    return ByteEncoder(Path(MULTILINGUAL_RANKS).read_bytes())


def expected_ids(text: str | None) -> list[int]:
    return tiktoken_of(MULTILINGUAL_RANKS).encode_ordinary(text or "")


def assert_encoding_matches_reference(encoder: ByteEncoder, texts: list[str]) -> None:
    actual = encoder.encode(pa.array(texts)).to_pylist()
    assert [*map(unpacked, actual)] == [*map(expected_ids, texts)]


@given(st.lists(st.text() | st.text(" \n\t\x1c\u00a0'estl1.é日"), min_size=1))
def test_encoding_matches_tiktoken_for_arbitrary_text(encoder, texts):
    assert_encoding_matches_reference(encoder, texts)


def test_encoding_matches_tiktoken_for_all_assigned_characters(encoder):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = [
        char
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    assert_encoding_matches_reference(
        encoder, ["".join(f"{char}'s " for char in assigned)]
    )


@pytest.mark.parametrize("length", [1, 4, 5, 33, 1_024, 1_025, 20_000])
def test_merges_leftmost_first_at_length_bucket_boundaries(encoder, length):
    random_text = "".join(random.Random(length).choices("aeinrst", k=length))
    assert_encoding_matches_reference(
        encoder, ["a" * length, " " * length, "." * length, random_text]
    )


def test_exact_vocabulary_match_is_one_token_even_if_unreachable_by_merges():
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    ranks = b"\n".join(
        b"%s %d" % (base64.b64encode(t), rank) for rank, t in enumerate(tokens)
    )
    actual = ByteEncoder(ranks).encode(pa.array(["abc", "abcd"])).to_pylist()
    assert [*map(unpacked, actual)] == [[256], [*b"abcd"]]


def test_decode_rejects_unknown_token_id():
    with pytest.raises(ValueError, match="not in the vocabulary"):
        ByteDecoder(Path(MULTILINGUAL_RANKS).read_bytes()).decode(
            pa.array([pack_token_ids([5, 10**6])])
        )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_DOCUMENTS, [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_edge_case_rows_round_trip(spark, rows):
    encoded_df = encode_documents(documents(spark, rows), MULTILINGUAL_RANKS)
    assert collect_sorted_rows(
        decode_documents(encoded_df, MULTILINGUAL_RANKS)
    ) == sort_rows(
        (doc_id, pack_token_ids(expected_ids(text)), (text or "").encode())
        for doc_id, text in rows
    )


def test_corpus_round_trips(spark, corpus):
    def sha256_hex(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    assert collect_sorted_rows(byte_bpe_round_trip(spark, corpus)) == sort_rows(
        (
            doc_id,
            len(ids := expected_ids(text)),
            sha256_hex(pack_token_ids(ids)),
            sha256_hex(text.encode()),
        )
        for doc_id, text in stored(corpus, "documents", "doc_id", "text")
    )
