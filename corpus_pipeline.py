"""Pipeline that turns raw documents into packed training sequences.

Filters out toxic documents, removes exact and near duplicates, then tokenises and packs the rest.
Each stage's output is checkpointed to Parquet and read back by the next stage, so losing an
executor only recomputes tasks of the current stage.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from footprint_mart.llm.corpus import read_table
from footprint_mart.llm.exact_dedup import drop_exact_duplicates
from footprint_mart.llm.packing import list_pieces, pack_documents
from footprint_mart.llm.queries import END_ID, WINDOW, WORD_TOKENIZER
from footprint_mart.llm.simhash import drop_near_duplicates
from footprint_mart.llm.tokenizing import tokenizer_path
from footprint_mart.llm.toxicity import drop_toxic, train_without_holdout
from footprint_mart.runtime import scratch_dir, scratch_scope
from footprint_mart.session import build_session
from footprint_mart.sources import files


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the documents and labels in ``sf_dir``."""
    train_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, train_without_holdout(train_docs, labels))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by whitespace-normalised text, treating null as empty."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per SimHash cluster (3-word shingles, Hamming distance at most 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents and return one row per chunk, with its token ids, sequence and offset."""
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    return list_pieces(pack_documents(docs, tokenizer, end_id=END_ID, window=WINDOW))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes to a subdirectory of ``output_dir`` (a scratch directory by default). Stages
    whose output already exists are skipped, so an interrupted job resumes where it stopped.
    """
    output_dir = output_dir or scratch_dir(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not files.exists(spark, f"{output_dir}/{name}"):
            with scratch_scope(spark), files.replacing(
                spark, output_dir, name
            ) as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate and pack documents."
    )
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output_dir", help="gets one subfolder per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
