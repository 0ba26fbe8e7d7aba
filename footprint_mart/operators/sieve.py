"""Use a Bloom filter to avoid shuffling rows that cannot affect a join or an aggregate.

The filter is stored as a table of at most ``_BLOOM_NUM_WORDS`` rows, so it can be broadcast
regardless of the number of keys. It allows false positives but no false negatives. An exact step
always follows, so a saturated filter affects performance but not correctness.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footprint_mart.operators.joins import join_on, skew_join
from footprint_mart.runtime import materialize, union_by_name

_BLOOM_NUM_WORDS = 2**19
_WORD = f"pmod(_hash, {_BLOOM_NUM_WORDS}) AS _word"
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
)


@dataclass(frozen=True)
class BloomFilter:
    """An approximate set of keys. Null is a valid key, and equal keys get the same result."""

    keys: StructType
    words: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], *, repeated: bool = False
    ) -> BloomFilter:
        """Build a filter from the keys of ``rows``, or only the duplicate keys if ``repeated``."""
        hashes_df = rows.select(F.xxhash64(*keys).alias("_hash"))
        if repeated:
            hashes_df = hashes_df.groupBy("_hash").count().filter("count > 1")
        words_df = hashes_df.groupBy(F.expr(_WORD)).agg(
            F.expr(f"bit_or({_BLOOM_MASK_SQL}) AS _bits")
        )
        return cls(rows.select(*keys).schema, F.broadcast(materialize(words_df)))

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column that is false when a row's key is definitely not in the set."""
        key_hash = F.xxhash64(
            *(F.col(key.name).try_cast(key.dataType) for key in self.keys)
        )
        hashed_df = rows.withColumn("_hash", key_hash).selectExpr("*", _WORD)
        might_contain = F.expr(f"(({_BLOOM_MASK_SQL}) & ~nvl(_bits, 0L)) = 0").alias(
            name
        )
        return join_on(hashed_df, self.words, ["_word"]).select(
            *rows.columns, might_contain
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches."""
        flagged_df = self.mark(rows, "_passes")
        return flagged_df.filter("_passes").drop("_passes"), flagged_df.filter(
            "NOT _passes"
        ).drop("_passes")

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the set."""
        return self.split(rows)[0]


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Keep one row per key, chosen by ``deduplicate``. Rows known to be unique skip the shuffle."""
    candidates_df, unique_df = BloomFilter.of(rows, keys, repeated=True).split(rows)
    deduplicated_df = deduplicate(candidates_df)
    return deduplicated_df.union(unique_df.select(*deduplicated_df.columns))


def join_sparse(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join when few rows are expected to match. Definite non-matches skip the shuffle."""
    candidates_df, unmatched_df = BloomFilter.of(other, keys).split(rows)
    return union_by_name(
        [skew_join(candidates_df, other.hint("merge"), keys), unmatched_df]
    )
