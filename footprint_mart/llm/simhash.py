"""Near-duplicate detection with SimHash (Charikar, 2002; Manku et al., 2007).

Documents are linked if their 64-bit fingerprints are within a small Hamming distance, and each
connected component is a duplicate group. Texts are read once and never shuffled. Fingerprints are
deduplicated before the search, so exact copies add nothing to its cost.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from footprint_mart.llm.batches import Columns, map_batches
from footprint_mart.llm.corpus import doc_id, filter_documents, text_hash
from footprint_mart.llm.pigeonhole import FINGERPRINT_BITS, find_spanning_edges
from footprint_mart.operators.components import find_connected_components
from footprint_mart.operators.joins import join_group_aggregates
from footprint_mart.runtime import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_HASHES_PER_BATCH = 2**16


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the bitwise strict majority of the XXH64 hashes of a text's word shingles.

    Repeated shingles count each time. Only A to Z are lowercased, and words are split on ASCII
    whitespace only. A text shorter than a shingle is treated as one shingle, and a text with no
    words has the fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.uint64)
    num_hashes = 0
    while len(batch := np.fromiter(islice(hashes, _HASHES_PER_BATCH), "<u8")):
        # With one byte per bit, a 64-bit addition updates eight counters, each holding up to 255.
        bits = (
            np.unpackbits(batch.view(np.uint8), bitorder="little")
            .view(np.uint64)
            .reshape(-1, 8)
        )
        sums = np.add.reduceat(bits, np.arange(0, len(batch), 255))
        bit_counts = bit_counts + sums.view(np.uint8).sum(axis=0)
        num_hashes = num_hashes + len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_hashes, bitorder="little"), "little"
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and ``fingerprint`` (as a signed long)."""

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        fingerprints = [
            compute_simhash(text or b"", shingle_words)
            for text in batch["text"].to_pylist()
        ]
        return [
            batch["doc_id"],
            batch["text_hash"],
            np.array(fingerprints, np.uint64).view(np.int64),
        ]

    texts = docs.select(
        doc_id(), text_hash(), F.col("text").cast("binary").alias("text")
    )
    return map_batches(
        texts, fingerprint_batch, "doc_id long, text_hash long, fingerprint long"
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id`` and ``kept`` to a materialized result of ``compute_fingerprints``."""
    sort_key = F.expr("struct(isnull(doc_id) AS is_null, doc_id, text_hash)")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = find_spanning_edges(nodes.select("fingerprint"), max_distance)
    components = find_connected_components(edges, "high", "low")
    with_roots = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_roots.selectExpr(
        "fingerprint", "nvl(parent, fingerprint) AS root", "first"
    )
    canonical_docs = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    groups = join_group_aggregates(with_roots.drop("first"), canonical_docs, ["root"])
    return fingerprints.join(groups, "fingerprint").select(
        *fingerprints.columns,
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns ``doc_id``, ``text_hash``, the hexadecimal ``fingerprint``, ``component_id`` (the
    smallest ``doc_id`` in the group) and ``kept`` (whether the row is that document).

    Null, empty and blank texts have the fingerprint 0 and are matched like any other. Null ids
    sort last, duplicate rows get identical results, and empty input produces empty output.
    """
    grouped = group_fingerprints(
        materialize(compute_fingerprints(docs, shingle_words)), max_distance
    )
    return grouped.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, preserving all columns."""
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    return filter_documents(docs, groups.filter("kept"))
