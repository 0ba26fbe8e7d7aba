"""Queries that run each operator on a full table in a data directory.

Large outputs are replaced with digests, so results can be compared row by row across runs or
against another tool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footprint_mart.llm.byte_bpe import decode_documents, encode_documents
from footprint_mart.llm.corpus import read_table
from footprint_mart.llm.exact_dedup import find_exact_duplicates
from footprint_mart.llm.packing import list_pieces, pack_documents
from footprint_mart.llm.pivot_search import PivotIndex, quantize_embedding
from footprint_mart.llm.sharding import assign_shards
from footprint_mart.llm.simhash import find_near_duplicates
from footprint_mart.llm.token_shards import write_token_shards
from footprint_mart.llm.tokenizing import tokenizer_path
from footprint_mart.llm.toxicity import (
    is_held_out,
    score_toxicity,
    train_without_holdout,
)
from footprint_mart.runtime import scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 1
WINDOW = 2048
SHARDS = 24
NEIGHBOURS = 20


def token_shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write wavelet-matrix shards and read back each document's start, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = scratch_dir(spark, "token-shards")
    shards = write_token_shards(
        docs, output_dir, tokenizer_path(WORD_TOKENIZER), end_id=END_ID
    )
    digests = shards.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return shards.with_position(digests).selectExpr(
        "doc_id", "position AS start", "n_tokens", "ids_crc32"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 24 shards whose row counts differ by at most one."""
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).selectExpr(
        "doc_id",
        "octet_length(nvl(text, '')) + 8L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens and return the location of each piece."""
    docs = read_table(spark, data_dir, "documents")
    sequences = pack_documents(
        docs, tokenizer_path(WORD_TOKENIZER), end_id=END_ID, window=WINDOW
    )
    return list_pieces(sequences).drop("ids")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    docs = read_table(spark, data_dir, "documents")
    ranks_path = tokenizer_path(MULTILINGUAL_RANKS)
    return decode_documents(encode_documents(docs, ranks_path), ranks_path).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "fingerprint", "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, train_without_holdout(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for each id divisible by 20.

    Embeddings are quantized in steps of 1/64.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_embedding("embedding", 64).alias("vector")
    )
    return PivotIndex.build(vectors).search(
        vectors.filter("vec_id % 20 = 0"), NEIGHBOURS
    )
