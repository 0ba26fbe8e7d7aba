"""Exact deduplication using an extendible hash index on shared storage.

Texts are duplicates if their bytes match after removing ASCII whitespace; null is treated as empty.
The index (Fagin et al., "Extendible Hashing", 1979) consists of three Parquet tables:

* ``directory`` has a slot for every key prefix of ``global_depth`` bits. Each slot points to a
  bucket, which is shared by all slots with the same prefix of ``local_depth`` bits.
* ``entries`` has one row per document. Distinct texts with the same key form a collision chain, and
  ``link`` is a text's position in it. The hash only locates the chain; equality is tested on bytes.
* ``sizes`` has the total bytes per key, used to detect bucket overflow.

Each task handles a range of buckets, and therefore of keys. A hot key that would fill a bucket by
itself is salted across partitions (``lane`` is the salt, ``lanes`` the salt count), and only one
copy of each text per salt is compared across salts.

Each batch of documents appends a segment to these tables, with its own salt range. Entries are
sorted by key, so splitting a bucket or doubling the directory never rewrites stored text. Only
built-in Spark functions are used.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footprint_mart.llm.corpus import doc_id, filter_documents, text_hash
from footprint_mart.operators.joins import join_group_aggregates
from footprint_mart.runtime import (
    materialize,
    scratch_dir,
    scratch_scope,
    union_by_name,
    with_computed_once,
    write_measured,
)
from footprint_mart.sources.listings import ManifestLog

_WHITE_SPACE = " \t\n\v\f\r"
_ENTRY_BYTES = 100
_MIN_BUCKET_BYTES = 2**18
_BUCKETS_AT_SCALE = 2**19
# Broadcast threshold for slots and hot keys combined, at roughly 30 bytes each.
_BROADCAST_ITEMS = 2**22
_SALTS_PER_SEGMENT = 2**32
_EXCLUDED_FIELDS = ("spark", "path")


def _hash_documents(docs: DataFrame, key_bits: int) -> DataFrame:
    """Compute each document's normalized ``bytes``, hash ``key`` and length in code points."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    normalized = text
    for character in _WHITE_SPACE:
        normalized = F.replace(normalized, F.lit(character))
    rows = with_computed_once(
        docs.select("doc_id", "text"), {"bytes": normalized.cast("binary")}
    )
    key = F.shiftrightunsigned(F.xxhash64("bytes"), 64 - key_bits)
    return rows.select(
        doc_id(), text_hash(), F.length(text).alias("chars"), "bytes", key.alias("key")
    )


def _directory_slot(key_bits: int, depth: int) -> Column:
    return F.shiftright("key", key_bits - depth).alias("slot")


def _load(bucket_bytes: int) -> Column:
    """Sum a bucket's load in bytes, capped per key because a split cannot divide one key's rows."""
    return F.sum(F.least("size", F.lit(max(bucket_bytes // 8, 1)))).alias("load")


def _compute_global_depth(sizes: DataFrame, key_bits: int, bucket_bytes: int) -> int:
    """Find the smallest depth at which no slot overflows, starting from a lower bound."""
    total_load = sizes.agg(_load(bucket_bytes)).first().load or 1
    depth = ((total_load - 1) // bucket_bytes).bit_length()
    while True:
        loads = sizes.groupBy(_directory_slot(key_bits, depth)).agg(_load(bucket_bytes))
        if (loads.agg(F.max("load")).first()[0] or 0) <= bucket_bytes:
            return depth
        depth += 1


def _build_directory(
    sizes: DataFrame, key_bits: int, depth: int, bucket_bytes: int
) -> DataFrame:
    """Split overflowing buckets at all levels at once, and record the salt count of each hot key.

    A slot's local depth is its number of overflowing ancestor buckets. A bucket is identified by
    its first slot.
    """
    num_salts = F.ceil(F.col("size") / bucket_bytes)
    hot_keys = F.map_from_entries(
        F.collect_list(F.when(num_salts > 1, F.struct("key", num_salts)))
    )
    slot_stats = sizes.groupBy(_directory_slot(key_bits, depth)).agg(
        _load(bucket_bytes), hot_keys.alias("lanes")
    )
    slots = (
        sizes.sparkSession.range(2**depth).toDF("slot").join(slot_stats, "slot", "left")
    )
    ancestors = slots.selectExpr(
        "slot", "load", f"explode(sequence(0, {depth})) AS level"
    )
    ancestors = ancestors.withColumn(
        "prefix", F.expr(f"shiftright(slot, {depth} - level)")
    )
    splits = ancestors.groupBy("level", "prefix").agg(
        (F.sum("load") > bucket_bytes).alias("split")
    )
    by_slot = join_group_aggregates(ancestors, splits, ["level", "prefix"]).groupBy(
        "slot"
    )
    return slots.join(
        by_slot.agg(F.expr("int(count_if(split)) AS local_depth")), "slot"
    ).selectExpr(
        "slot",
        "local_depth",
        f"slot - slot % shiftleft(1L, {depth} - local_depth) AS bucket",
        "lanes",
    )


@dataclass(frozen=True)
class HashIndex:
    """An immutable snapshot of the index stored at ``path``, unaffected by later inserts."""

    spark: SparkSession
    path: str
    key_bits: int
    bucket_bytes: int | None
    global_depth: int = 0
    total_bytes: int = 0
    # Maps each batch ID to its segment subdirectory, oldest first.
    segments: dict[str, str] = field(default_factory=dict)

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        *,
        batch_id: str = "first",
        bucket_bytes: int | None = None,
        key_bits: int = 63,
    ) -> HashIndex:
        """Build an index of all rows in ``docs`` at a new path, shuffling the texts once.

        By default the bucket size scales with the corpus to keep the directory below a few million
        slots. Neither ``bucket_bytes`` nor ``key_bits`` affects the results.
        """
        if not 1 <= key_bits <= 63:
            raise ValueError("keys have 1 to 63 bits")
        return cls(docs.sparkSession, path, key_bits, bucket_bytes).insert(
            docs, batch_id
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> HashIndex:
        """Open the latest committed version of the index."""
        manifest_log = ManifestLog(spark, path)
        if not (version := manifest_log.latest()):
            raise FileNotFoundError(f"{path} holds no index")
        return cls(spark, path, **manifest_log.read(version))

    def insert(self, docs: DataFrame, batch_id: str) -> HashIndex:
        """Insert all rows of ``docs`` and split overflowing buckets, without reading stored text.

        Returns the next version, which is committed atomically. Reinserting a ``batch_id`` is a
        no-op. If two inserts start from the same version, the second is rejected.
        """
        if batch_id in self.segments:
            return self
        updated = replace(self, segments={**self.segments, batch_id: uuid.uuid4().hex})
        segment_dir = updated._folders()[-1]
        hashed_docs = _hash_documents(docs, self.key_bits)
        size = F.sum(F.length("bytes").cast("long") + _ENTRY_BYTES).alias("size")
        _, added_bytes = write_measured(
            hashed_docs.groupBy("key").agg(size),
            "nvl(sum(size), 0)",
            lambda sizes: sizes.write.parquet(f"{segment_dir}/sizes"),
        )
        total_bytes = self.total_bytes + added_bytes
        bucket_bytes = self.bucket_bytes or max(
            _MIN_BUCKET_BYTES, total_bytes // _BUCKETS_AT_SCALE
        )
        depth = updated._write_directory(bucket_bytes)
        updated = replace(updated, global_depth=depth, total_bytes=total_bytes)
        can_broadcast = 2**depth + total_bytes // bucket_bytes <= _BROADCAST_ITEMS
        directory = (
            F.broadcast(updated.directory()) if can_broadcast else updated.directory()
        )
        updated._chained(hashed_docs, directory).write.parquet(
            f"{segment_dir}/entries", compression="zstd"
        )
        manifest = {
            name: value
            for name, value in vars(updated).items()
            if name not in _EXCLUDED_FIELDS
        }
        ManifestLog(self.spark, self.path).create(len(updated.segments), manifest)
        return updated

    def directory(self) -> DataFrame:
        return self.spark.read.parquet(f"{self._folders()[-1]}/directory")

    def entries(self) -> DataFrame:
        return self._read("entries")

    def duplicates(self) -> DataFrame:
        """Return one row per indexed row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the
        ``text_sha256`` of the normalized bytes, and the ``text_hash`` of the original text.

        Each duplicate group keeps the text with the most code points, breaking ties by smallest
        ``doc_id``, nulls last. Exactly one row per group is kept, even among identical rows.
        """
        members = self._members()
        best = F.expr(
            "min(struct(-chars, isnull(doc_id), doc_id, text_hash, lane)) AS best"
        )
        groups = members.groupBy("key", "link").agg(
            best, F.count("*").alias("group_size"), F.max("sha256").alias("text_sha256")
        )
        return join_group_aggregates(
            members, groups, ["key", "link"], "inner"
        ).selectExpr(
            "doc_id",
            "best.doc_id AS keep_id",
            "group_size",
            "is_head AND lane = best.lane AS kept",
            "text_sha256",
            "text_hash",
        )

    def unseen(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` whose text is not indexed; duplicate rows are returned once.

        Lookup keys are materialized first. If there are few, only the matching chains are shuffled.
        """
        hashed_docs = _hash_documents(docs, self.key_bits)
        lookup_keys = materialize(hashed_docs.select("key").distinct())
        heads = self.entries().filter("is_head").join(lookup_keys, "key", "left_semi")
        return filter_documents(
            docs, hashed_docs.join(heads, ["key", "bytes"], "left_anti")
        )

    def _folders(self) -> list[str]:
        return [f"{self.path}/{name}" for name in self.segments.values()]

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{folder}/{table}" for folder in self._folders())
        )

    def _write_directory(self, bucket_bytes: int) -> int:
        """Write a directory covering all keys to the latest segment and return its global depth."""
        with scratch_scope(self.spark):
            sizes = self._read("sizes")
            if len(self.segments) > 1:
                sizes = materialize(
                    sizes.groupBy("key").agg(F.sum("size").alias("size"))
                )
            depth = _compute_global_depth(sizes, self.key_bits, bucket_bytes)
            directory = _build_directory(sizes, self.key_bits, depth, bucket_bytes)
            writer = directory.repartition(1 + 2**depth // 2**20).write
            writer.parquet(f"{self._folders()[-1]}/directory")
        return depth

    def _chained(self, hashed_docs: DataFrame, directory: DataFrame) -> DataFrame:
        """Partition by bucket and salt, then build collision chains that store each text once."""
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        with_slots = hashed_docs.select(
            "*", _directory_slot(self.key_bits, self.global_depth)
        )
        base_partition = F.shiftright(
            F.col("bucket") * num_partitions, self.global_depth
        )
        partitioned = (
            with_slots.withColumn("origin", F.spark_partition_id())
            .join(directory, "slot")
            .withColumn("lanes", F.expr("nvl(try_element_at(lanes, key), 1)"))
            .withColumn("lane", F.pmod(F.xxhash64("doc_id", "origin"), "lanes"))
            .withColumn(
                "owner",
                F.pmod(base_partition + F.col("lane"), num_partitions).cast("int"),
            )
            .withColumn(
                "lane", F.col("lane") + (len(self.segments) - 1) * _SALTS_PER_SEGMENT
            )
            .repartitionById(num_partitions, "owner")
        )
        dedup_window = Window.partitionBy("owner", "bucket", "key", "lane").orderBy(
            "bytes", F.desc("chars"), F.asc_nulls_last("doc_id"), "text_hash"
        )
        running_window = dedup_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        is_head = ~F.col("bytes").eqNullSafe(F.lag("bytes").over(dedup_window))
        head_bytes = F.when(F.col("is_head"), F.col("bytes"))
        return partitioned.withColumn("is_head", is_head).select(
            "key",
            "lanes",
            "lane",
            F.count_if("is_head").over(running_window).alias("link"),
            "is_head",
            "doc_id",
            "text_hash",
            "chars",
            head_bytes.alias("bytes"),
            F.sha2(head_bytes, 256).alias("sha256"),
        )

    def _members(self) -> DataFrame:
        """Return entries with ``link`` renumbered consistently across salts and segments."""
        entries = self.entries()
        heads = entries.filter("lanes > 1 AND is_head")
        if len(self.segments) > 1:
            shared_keys = materialize(
                self._read("sizes").groupBy("key").count().filter("count > 1")
            )
            unsalted_heads = entries.filter("lanes = 1 AND is_head")
            heads = union_by_name(
                [heads, unsalted_heads.join(shared_keys, "key", "left_semi")]
            )
        heads = heads.select("key", "lane", "link", "bytes")
        chain_position = F.row_number().over(Window.partitionBy("key").orderBy("bytes"))
        chains = (
            heads.select("key", "bytes")
            .distinct()
            .withColumn("shared_link", chain_position)
        )
        link_mapping = join_group_aggregates(
            heads, chains, ["key", "bytes"], "inner"
        ).drop("bytes")
        members = entries.drop("bytes").join(
            materialize(link_mapping), ["key", "lane", "link"], "left"
        )
        return members.withColumn("link", F.coalesce("shared_link", "link"))


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``HashIndex.duplicates`` for a temporary index. Empty input produces no rows."""
    return HashIndex.build(
        docs, scratch_dir(docs.sparkSession, "hash-index")
    ).duplicates()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row from each group of duplicate texts, preserving all columns."""
    return filter_documents(docs, find_exact_duplicates(docs).filter("kept"))
