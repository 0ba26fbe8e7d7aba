"""End-to-end tests for the corpus CLI commands. All texts and turns are synthetic."""

from __future__ import annotations

import pytest

from footprint_mart.llm.cli import main
from footprint_mart.llm.token_shards import TokenShards
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    RANKS,
    WORD_TOKENIZER,
    encode_with_reference_tokenizer,
    pack_token_ids,
    generate_text,
    tiktoken_of,
)

DOCUMENTS_SCHEMA = "doc_id long, text string"
TURNS_SCHEMA = "conv_id long, turn int, role string, text string"
TOKENIZER_ARGS = ("--tokenizer", WORD_TOKENIZER)


@pytest.fixture
def table(spark, tmp_path):
    def write_table(name: str, schema: str, rows: list[tuple]) -> str:
        make_df(spark, schema, rows).write.parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    return write_table


@pytest.fixture
def run(tmp_path):
    def run_command(name: str, input_path: str, *options: str) -> str:
        main([name, input_path, f"{tmp_path}/{name}", *options])
        return f"{tmp_path}/{name}"

    return run_command


def test_new_batch_is_filtered_and_deduplicated_with_saved_model_and_index(
    spark, table, run
):
    rows = [
        (n, f"{generate_text(n)}{' blockhead' * (n % 2)} {generate_text(-n)}")
        for n in range(40)
    ]
    known_path = table("known", DOCUMENTS_SCHEMA, rows)
    labels_path = table(
        "labels", "doc_id long, toxic int", [(n, n % 2) for n in range(40)]
    )
    model_path = run("train-toxicity", known_path, "--labels", labels_path)
    index_path = run("index", known_path, "--batch-id", "known")
    run("index", known_path, "--batch-id", "known")

    texts = [
        generate_text(99),
        generate_text(99),
        generate_text(99).upper(),
        rows[0][1],
        "you bl0ckh3ad",
    ]
    filtered_path = run(
        "drop-toxic",
        table("new", DOCUMENTS_SCHEMA, [*enumerate(texts, 100)]),
        "--model",
        model_path,
    )
    deduplicated_path = run(
        "drop-near-copies", run("drop-copies", filtered_path, "--index", index_path)
    )
    assert collect_sorted_rows(spark.read.parquet(deduplicated_path)) == [
        (100, generate_text(99))
    ]


def test_tokenization_commands_match_reference_tokenizers(spark, table, run, capsys):
    text = generate_text(1)
    ids = encode_with_reference_tokenizer(generate_text(1))
    docs_path = table(
        "docs",
        f"{DOCUMENTS_SCHEMA}, source string, lang string",
        [(1, text, "web", "en")],
    )

    sequences_path = run(
        "pack", docs_path, *TOKENIZER_ARGS, "--end-id", "1", "--window", "100"
    )
    shuffled_path = run(
        "shuffle", sequences_path, "--shards", "2", "--key", "sequence_id"
    )
    assert collect_sorted_rows(
        spark.read.parquet(shuffled_path), "n_tokens", "slot"
    ) == [(len(ids) + 1, 0)]
    shards = TokenShards(
        spark, run("token-shards", docs_path, *TOKENIZER_ARGS, "--end-id", "1")
    )
    assert collect_sorted_rows(shards.documents(), "ids") == [
        (pack_token_ids([*ids, 1]),)
    ]
    encoded_df = spark.read.parquet(run("encode", docs_path, "--ranks", RANKS))
    assert collect_sorted_rows(encoded_df) == [
        (1, pack_token_ids(tiktoken_of(RANKS).encode_ordinary(text)))
    ]
    run("count-tokens", docs_path, *TOKENIZER_ARGS, "--batch-id", "first")
    assert f": 1 documents, {len(ids)} tokens" in capsys.readouterr().out


def test_format_chats_writes_conversations_and_rejects_existing_output(
    spark, table, run
):
    turns_path = table("turns", TURNS_SCHEMA, [(1, 0, "user", "hi")])
    formatted_df = spark.read.parquet(run("format-chats", turns_path, "--ranks", RANKS))
    with pytest.raises(Exception, match="already exists"):
        run("format-chats", turns_path, "--ranks", RANKS)
    assert collect_sorted_rows(formatted_df, "text") == [("<turn>user<text>hi</turn>",)]


def test_search_returns_nearest_neighbours(spark, table, run):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.0, 1.0])]
    vectors_path = table("vectors", "vec_id long, embedding array<double>", rows)
    neighbours_df = spark.read.parquet(
        run("search", vectors_path, "--queries", vectors_path, "--neighbours", "1")
    )
    assert collect_sorted_rows(neighbours_df, "query_id", "vec_id") == [
        (1, 2),
        (2, 1),
        (3, 2),
    ]
