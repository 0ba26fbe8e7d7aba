from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from footprint_mart.llm.token_counts import MEASURES, TokenLedger, count_tokens
from footprint_mart.sources.store import Run, TableStore
from tests.building import make_df
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.samples import (
    BYTE_TOKENIZER,
    EDGE_CASE_DOCUMENTS,
    WORD_TOKENIZER,
    encode_with_reference_tokenizer,
    stored,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, lang string"
FIRST_BATCH = [
    (1, "one two", "web", "en"),
    (2, "trois", "web", "fr"),
    (3, "four five six", None, "en"),
]


@pytest.fixture
def ledger(spark, tmp_path) -> TokenLedger:
    return TokenLedger(spark, str(tmp_path / "ledger"))


def build_token_counts(spark, rows: list[tuple], tokenizer_path: str = WORD_TOKENIZER):
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", "0 AS tokens", "0 AS tokenizer"
    )
    return count_tokens(docs_df, tokenizer_path)


def collect_totals(
    ledger: TokenLedger, tokenizer_prefix: str = "word_bpe"
) -> list[tuple]:
    return collect_sorted_rows(
        ledger.totals()
        .filter(F.col("tokenizer").startswith(tokenizer_prefix))
        .drop("tokenizer")
    )


def recount(rows: list[tuple], tokenizer_path: str = WORD_TOKENIZER) -> list[tuple]:
    totals = defaultdict(lambda: np.zeros(3, int))
    for _, text, *group_key in rows:
        totals[*group_key] += [
            1,
            len((text or "").encode()),
            len(encode_with_reference_tokenizer(text, tokenizer_path)),
        ]
    return sort_rows(
        (*group_key, *measures.tolist()) for group_key, measures in totals.items()
    )


def test_corpus_totals_match_recount(spark, ledger, corpus):
    rows = stored(corpus, "documents", "doc_id", "text", "source", "lang")
    ledger.commit("all", build_token_counts(spark, rows))
    assert collect_totals(ledger) == recount(rows)


def test_totals_match_recount_after_upserts_and_deletes(spark, ledger):
    ledger.commit("words", build_token_counts(spark, FIRST_BATCH))
    ledger.commit("bytes", build_token_counts(spark, FIRST_BATCH, BYTE_TOKENIZER))
    upserts = [(1, "now it is longer", "books", "en"), (4, "new", None, "en")]
    ledger.commit(
        "next",
        build_token_counts(spark, upserts),
        make_df(spark, "doc_id long", [[2], [2], [99]]),
    )
    assert collect_totals(ledger) == recount([*upserts, FIRST_BATCH[2]])
    assert collect_totals(ledger, "byte_bpe") == recount(
        FIRST_BATCH[::2], BYTE_TOKENIZER
    )
    assert [row[0] for row in collect_sorted_rows(ledger.current_counts())] == [
        1,
        1,
        3,
        3,
        4,
    ]


def test_batch_commit_is_idempotent_across_retries(spark, ledger, monkeypatch):
    def failing_publish(run):
        raise ConnectionError("lost before publishing")

    counts_df = build_token_counts(spark, FIRST_BATCH)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Run, "publish", failing_publish)
        ledger.commit_deltas("add", counts_df)
    assert collect_totals(ledger) == []
    assert [ledger.commit_deltas("add", counts_df) for _ in range(2)] == [True, False]

    retraction_df = counts_df.filter("doc_id = 1").withColumns(
        {name: -F.col(name) for name in MEASURES}
    )
    assert ledger.commit_deltas("remove", retraction_df) and not ledger.commit(
        "add", counts_df
    )
    assert collect_totals(ledger) == recount(FIRST_BATCH[1:])


def test_edge_case_rows_are_counted_and_can_all_be_deleted(spark, ledger):
    rows = [
        (*row, None, [None, "en"][n % 2]) for n, row in enumerate(EDGE_CASE_DOCUMENTS)
    ]
    ledger.commit("nothing", build_token_counts(spark, []))
    assert collect_totals(ledger) == []
    for batch_id in ("first", "unchanged"):
        ledger.commit(batch_id, build_token_counts(spark, rows))
        assert collect_totals(ledger) == recount(rows)
    ledger.commit("purge", deleted=make_df(spark, DOCUMENTS_SCHEMA, rows))
    assert collect_totals(ledger) == []


def test_stream_commits_each_file_once_and_upserts_later_rows(spark, ledger, tmp_path):
    input_dir = str(tmp_path / "inbox")
    updated_rows = [(1, "now it is longer", "books", "en")]
    for rows in (FIRST_BATCH, updated_rows):
        make_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(input_dir, mode="append")
        for _ in range(2):
            ledger.follow(
                spark.readStream.schema(DOCUMENTS_SCHEMA).parquet(input_dir),
                WORD_TOKENIZER,
            )
    assert collect_totals(ledger) == recount(updated_rows + FIRST_BATCH[1:])
    assert TableStore(spark, str(tmp_path / "ledger")).latest_version() == 2


def test_compaction_drops_obsolete_deltas_and_retains_batch_ids(
    spark, ledger, tmp_path
):
    ledger.commit("first", build_token_counts(spark, FIRST_BATCH))
    ledger.commit("second", deleted=make_df(spark, "doc_id long", [[1]]))
    ledger.compact()
    assert TableStore(spark, str(tmp_path / "ledger")).read("deltas").count() == 2
    assert not ledger.commit("first", build_token_counts(spark, FIRST_BATCH))
    ledger.commit("third", deleted=make_df(spark, "doc_id long", [[2]]))
    assert collect_totals(ledger) == recount(FIRST_BATCH[2:])
