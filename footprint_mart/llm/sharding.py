"""Deterministic shuffling into shards, using a Feistel permutation of global row numbers.

Rows are numbered 0 to n - 1 in key order. A seeded permutation maps each row number to a position
in the shuffled order, and positions are assigned to shards round-robin. A row's shard and slot can
therefore be computed from its row number, and vice versa. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footprint_mart.operators.ordering import number_saved_rows, sort_balanced
from footprint_mart.runtime import materialize, with_computed_once

# Must be even, so that the two halves end up with their original moduli.
_FEISTEL_ROUNDS = 6


def _div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of 0 to ``size`` - 1 that depends only on ``size`` and ``seed``.

    The network permutes the cells of the smallest near-square grid with at least ``size`` cells
    (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). Out-of-range results are
    handled by cycle walking: the network is reapplied until the value is back in range.
    """

    size: int
    seed: int = 0

    def forward(self, value: Column) -> Column:
        return self._walk(self._encipher, value)

    def backward(self, value: Column) -> Column:
        return self._walk(self._decipher, value)

    def _grid(self) -> tuple[int, int]:
        height = isqrt(max(self.size - 1, 0)) + 1
        return height, max(-(-self.size // height), 1)

    def _mask(self, half: Column, round_index: int, modulus: int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("long"), F.lit(round_index), half), modulus
        )

    def _encipher(self, value: Column) -> Column:
        height, width = self._grid()
        left, right = _div(value, width), value % width
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, F.pmod(
                left + self._mask(right, round_index, height), height
            )
            height, width = width, height
        return left * width + right

    def _decipher(self, value: Column) -> Column:
        height, width = self._grid()
        left, right = _div(value, width), value % width
        for round_index in reversed(range(_FEISTEL_ROUNDS)):
            height, width = width, height
            left, right = (
                F.pmod(right - self._mask(left, round_index, height), height),
                left,
            )
        return left * width + right

    def _walk(self, permute: Callable[[Column], Column], value: Column) -> Column:
        """Apply ``permute`` with cycle walking until the result is in range.

        No out-of-range cell is visited twice, so their count, which is below sqrt(size), bounds
        the number of retries.
        """
        height, width = self._grid()
        retries = F.array_repeat(F.lit(0), height * width - self.size)
        initial = permute(value.cast("long"))
        cycle_walked = F.aggregate(
            retries,
            initial,
            lambda acc, _: F.when(acc < self.size, acc).otherwise(permute(acc)),
        )
        return F.when(initial < self.size, initial).otherwise(cycle_walked)


def assign_shards(
    rows: DataFrame, shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` (from 0), ``slot`` (consecutive from 0 in each shard) and ``row_number``.

    Shard row counts differ by at most one. The result depends on the rows and the seed, not on
    how the input is partitioned: null keys sort last, and ties are broken by a hash of the row's
    contents. Each duplicate row gets its own slot. Existing columns with any of the three names
    are overwritten, and empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    row_structs = rows.select(F.struct("*").alias("row"))
    sort_keys = [
        F.col("row")[key].asc_nulls_last(),
        F.xxhash64(F.col("row").cast("string")),
    ]
    ordered = materialize(sort_balanced(row_structs, sort_keys))
    numbered = number_saved_rows(ordered, "number", after=-1)
    shuffled_position = FeistelPermutation(ordered.count(), seed).forward(
        F.col("number")
    )
    output_row = (
        F.col("row")
        .withField("shard", (F.col("place") % shards).cast("int"))
        .withField("slot", _div(F.col("place"), shards))
        .withField("row_number", F.col("number"))
    )
    with_positions = with_computed_once(numbered, {"place": shuffled_position})
    return with_positions.select(output_row.alias("row")).select("row.*")


def row_number_at(
    shard: Column, slot: Column, rows: int, shards: int, seed: int = 0
) -> Column:
    """Compute the ``row_number`` that ``assign_shards`` maps to a slot, without reading data."""
    return FeistelPermutation(rows, seed).backward(slot.cast("long") * shards + shard)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard; files sorted by name are in slot order."""
    ordered = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
