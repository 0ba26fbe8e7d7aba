"""Sample documents and reference tokenizers for the tests.

All text here is synthetic.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footprint_mart.llm.tokenizing import SPLIT_PATTERN, parse_ranks, tokenizer_path
from tests.building import make_df

WORD_TOKENIZER = tokenizer_path("word_bpe_49k.json")
BYTE_TOKENIZER = tokenizer_path("byte_bpe_50k.json")
RANKS = tokenizer_path("byte_bpe_50k.tiktoken")
MULTILINGUAL_RANKS = tokenizer_path("byte_bpe_multi_50k.tiktoken")

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key row others bytes ids start slot shard score kept fingerprint group part block number "
    "tokens text_hash _origin _block _metadata a.b"
).split()

_WORDS = (
    "the of and to in is that for it with as was on be by at this have from or river garden "
    "window paper summer market little yellow travel letter people morning station kitchen "
    "history quietly brought between nothing science picture weather"
).split()


def generate_text(seed: int, num_words: int = 40) -> str:
    return " ".join(random.Random(seed).choices(_WORDS, k=num_words))


EDGE_CASE_DOCUMENTS = [
    (5, "The quick brown fox, it's said, jumps 12345 times."),
    (-3, None),
    (7, ""),
    (8, " \t\r\n\v\f "),
    (None, "a document without an id"),
    (None, None),
    (9, "twice the same row"),
    (9, "twice the same row"),
    (10, "one id"),
    (10, "with two texts"),
    (
        11,
        "Ünïcödé ΟΔΟΣ 日本語のテキスト 🙂🙂 e\u0301 \u0301x İi\u00a0no\u2003break\x1c\x00\x85 end",
    ),
    (12, "before<|endoftext|>after <|startoftext|>"),
    (13, "x" * 3_000 + " " * 1_500 + "!?" * 900),
    (2**62, generate_text(1, 30_000)),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    docs = make_df(spark, "doc_id long, text string", rows).repartition(num_partitions)
    return docs.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def encode_with_reference_tokenizer(
    text: str | None, path: str = WORD_TOKENIZER
) -> list[int]:
    return _tokenizer(path).encode(text or "", add_special_tokens=False).ids


@cache
def tiktoken_of(path: str) -> tiktoken.Encoding:
    ranks = parse_ranks(Path(path).read_bytes())
    return tiktoken.Encoding(
        path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
