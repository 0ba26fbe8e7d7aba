from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footprint_mart.llm.corpus import filter_documents, text_hash, select_texts
from footprint_mart.llm.tokenizing import TextEncoder
from footprint_mart.llm.word_cache import WordCache
from tests.building import make_df, settings
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    encode_with_reference_tokenizer,
)

_EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\v\f\x1c\x85\u00a0\u0301'sΣİa1.",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS)).map("".join), min_size=1
)


@pytest.mark.parametrize("path", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encoder_matches_reference_tokenizer(path):
    encoder = TextEncoder(Path(path).read_bytes())

    @given(TEXTS)
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:], end_id=1)
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            [*encode_with_reference_tokenizer(text, path), 1] for text in texts
        ]

    assert_matches_reference()


@given(st.lists(TEXTS))
def test_cache_returns_correct_values_under_frequent_eviction(batches):
    cache = WordCache(pc.utf8_reverse, max_bytes=60)
    for words in batches:
        assert cache(pa.array(words)).to_pylist() == [word[::-1] for word in words]


def test_cache_computes_each_word_once():
    computed_words = []
    cache = WordCache(lambda words: computed_words.extend(words.to_pylist()) or words)
    cache(pa.array(["a", "b", "a"]))
    cache(pa.array(["b", "c"]))
    assert computed_words == ["", "a", "b", "c"]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The text is deliberately corrupted for this test.
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.expr("string(x'61FF62') AS text")
    )
    assert collect_sorted_rows(select_texts(docs)) == [(0, "a\ufffdb")]


def test_filter_documents_deduplicates_by_id_and_text(spark):
    rows = [
        (1, "a", "fr"),
        (1, "a", "de"),
        (1, "b", "en"),
        (None, None, None),
        (2, "c", "es"),
    ]
    docs = make_df(spark, "doc_id long, text string, lang string", rows)
    selected_keys = docs.filter("text <=> NULL OR text = 'a'").select(
        "doc_id", text_hash()
    )
    assert collect_sorted_rows(filter_documents(docs, selected_keys)) == [
        (None, None, None),
        (1, "a", "de"),
    ]


def test_filter_documents_shuffles_texts_once(spark, capsys):
    docs = make_df(spark, "doc_id long, text string", [(1, "a"), (None, "b")])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        filter_documents(docs, docs.select("doc_id", text_hash())).explain()
    assert capsys.readouterr().out.count("Exchange") == len(["texts", "chosen keys"])
