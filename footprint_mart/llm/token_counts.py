"""Token totals by source, language and tokenizer version, updated incrementally by signed deltas.

A ledger has two tables. In ``deltas``, an insert appends a document's counts, a delete appends the
negated counts, and an update appends the difference. ``totals`` is their sum, and a batch updates
it from its own deltas alone, so no stored text is ever tokenised again. Each batch commits to both
tables atomically, and its batch id makes retries idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footprint_mart.llm.batches import Columns, map_batches
from footprint_mart.llm.corpus import doc_id, sanitize_text
from footprint_mart.llm.tokenizing import TextEncoder, Vocabulary
from footprint_mart.runtime import materialize, scratch_scope, union_by_name
from footprint_mart.sources.store import Run, TableStore
from footprint_mart.streaming.batches import MicroBatch, process_available_batches

GROUP_KEYS = ("source", "lang", "tokenizer")
MEASURES = ("documents", "bytes", "tokens")

_TOTALS_SCHEMA = "source string, lang string, tokenizer string, documents long, bytes long, tokens long"
_SCHEMAS = {"totals": _TOTALS_SCHEMA, "deltas": f"doc_id long, {_TOTALS_SCHEMA}"}


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each row's ``doc_id``, ``GROUP_KEYS`` and ``MEASURES``; null text counts as empty.

    ``tokenizer`` is the file name plus a content digest, so editing the file creates a new version.
    """
    vocabulary = Vocabulary.read(docs.sparkSession, tokenizer_file)

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        _, offsets = vocabulary.load(TextEncoder).encode(batch["text"])
        return [*batch.columns[:-1], np.diff(offsets)]

    rows = docs.select(
        doc_id(),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.lit(vocabulary.version),
        F.lit(1).cast("long"),
        F.octet_length(sanitize_text()).cast("long"),
        sanitize_text().alias("text"),
    )
    return map_batches(rows, count_batch_tokens, _SCHEMAS["deltas"])


def _sum_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the deltas by ``keys``, dropping groups whose measures all net to zero."""
    sums = deltas.groupBy(*keys).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in MEASURES)
    )
    return sums.filter(" OR ".join(f"{name} != 0" for name in MEASURES))


class TokenLedger:
    """A token count ledger stored at ``path``, initially empty. One writer may commit at a time.

    A null source or language forms its own group. All rows in a batch that share a ``doc_id``,
    including a null one, are counted, and are later updated or deleted together.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path)

    def totals(self) -> DataFrame:
        """Return one row of totals for each group that has documents."""
        return self._begin().read("totals")

    def current_counts(self) -> DataFrame:
        """Return the current net counts for each document."""
        return _sum_deltas(self._begin().read("deltas"), ["doc_id", *GROUP_KEYS])

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if ``batch_id`` is already committed.

        ``counts``, from ``count_tokens``, are upserted by ``doc_id`` and tokenizer. Each ``doc_id``
        in ``deleted`` is first removed for all tokenizers; unknown ids are ignored. Existing counts
        are looked up in a single scan of ``deltas``.
        """
        run = self._begin(batch_id)
        if run.is_published:
            return False
        with scratch_scope(run.spark):
            history = run.read("deltas")
            upserts = (
                history.limit(0)
                if counts is None
                else materialize(counts[history.columns])
            )
            deletes = [] if deleted is None else [deleted.select(doc_id())]
            changed_keys = union_by_name(
                [upserts.select("doc_id", "tokenizer"), *deletes]
            ).toDF("id", "version")
            join_condition = F.expr(
                "doc_id <=> id AND (version IS NULL OR version = tokenizer)"
            )
            superseded = history.join(
                changed_keys.distinct(), join_condition, "left_semi"
            )
            _publish(
                run,
                union_by_name(
                    [upserts, superseded.withColumns({m: -F.col(m) for m in MEASURES})]
                ),
            )
        return True

    def commit_deltas(self, batch_id: str, deltas: DataFrame) -> bool:
        """Like ``commit``, but apply a change feed of signed counts without reading history."""
        run = self._begin(batch_id)
        if run.is_published:
            return False
        _publish(run, deltas)
        return True

    def follow(
        self, docs: DataFrame, tokenizer_file: str, name: str = "documents"
    ) -> None:
        """Commit token counts for the documents that arrived on a stream since the last call.

        A document that reappears in a later micro-batch is an update. Each ``name`` has its own
        checkpoint in the ledger's directory, and replaying a micro-batch is a no-op.
        """

        def commit_batch(batch: MicroBatch) -> None:
            self.commit(batch.run_id, count_tokens(batch.rows, tokenizer_file))

        process_available_batches(docs, self._store, name, commit_batch)

    def compact(self) -> None:
        """Compact the deltas to one row per document and group, so commits scan no stale rows."""
        run = self._begin()
        run.replace("deltas", _sum_deltas(run.read("deltas"), ["doc_id", *GROUP_KEYS]))
        run.publish()

    def _begin(self, batch_id: str | None = None) -> Run:
        run = self._store.begin(batch_id)
        for table, schema in _SCHEMAS.items():
            run.create(table, StructType.fromDDL(schema))
        return run


def _publish(run: Run, deltas: DataFrame) -> None:
    net_deltas = run.append("deltas", _sum_deltas(deltas, ["doc_id", *GROUP_KEYS]))
    run.replace(
        "totals",
        _sum_deltas(union_by_name([run.read("totals"), net_deltas]), GROUP_KEYS),
    )
    run.publish()
