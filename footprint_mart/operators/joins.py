"""Skew-aware equi-joins that let Spark split a hot key across tasks.

Lookup and dimension tables grow over time, so a side is broadcast only when its measured size
allows. Otherwise Spark shuffles and splits any skewed partitions at runtime.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footprint_mart.runtime import (
    materialize,
    union_by_name,
    run_concurrently,
    write_measured,
)

# Up to this many matches per row, join output is proportional to input size, which Spark uses to
# split skewed partitions. Above it, key frequencies are counted on both sides.
SKEW_THRESHOLD = 32
# A key that would produce more output rows than this is salted into tiles of about this size.
TILE_ROWS = 250_000
_TILE_COLUMNS = ["_grid", "_across", "_down"]
_MAX_TILE_TASKS = 20_000
_BROADCAST_BYTES = 32 * 2**20
# A nested-key join salts larger groups into slices of about this size, and sizes its partitions
# so that they can be sorted in memory.
SLICE_ROWS = 100_000
_FEWEST_TASK_ROWS = 20_000
_MOST_TASK_ROWS = 500_000


def join_on(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, keeping the left key columns; ``match_nulls`` makes it null-safe."""
    aliases = {key: f"_other_{key}" for key in keys}
    equality_op = "<=>" if match_nulls else "="
    condition = F.expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in aliases.items()
        )
    )
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def most_repeats(*sides: tuple[DataFrame, Sequence[str]]) -> list[int]:
    """Return the maximum key frequency of each table, using a single shuffle of key hashes."""
    key_hashes = union_by_name(
        df.select(F.lit(side_id).alias("side"), F.xxhash64(*keys).alias("key"))
        for side_id, (df, keys) in enumerate(sides)
    )
    max_key_counts = dict(
        key_hashes.groupBy("side", "key").count().groupBy("side").max("count").collect()
    )
    return [max_key_counts.get(side_id, 0) for side_id in range(len(sides))]


def _find_hot_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the keys that exceed one tile, with salt counts per side, and the total tile count."""
    all_keys = union_by_name(
        [rows.selectExpr(*keys, "true AS _is_left"), other.select(*keys)]
    )
    key_counts = all_keys.groupBy(*keys).agg(
        F.expr("double(greatest(count(_is_left), 1)) AS _left"),
        F.expr("count_if(_is_left IS NULL) AS _matches"),
    )
    tile_grids = (
        key_counts.withColumn(
            "_tiles", F.expr(f"ceil(_left * greatest(_matches, 1) / {TILE_ROWS})")
        )
        .filter("_tiles > 1")
        .withColumn(
            "_across", F.expr(f"least(ceil(_left / sqrt({TILE_ROWS})), _tiles)")
        )
        .selectExpr(*keys, "_matches", "_across", "ceil(_tiles / _across) AS _down")
        .withColumn("_grid", F.monotonically_increasing_id())
    )
    row_bytes_expr = f"octet_length(concat_ws('', {', '.join(keys)})) + 64"
    hot_keys, (num_tiles, size_bytes) = write_measured(
        tile_grids, f"struct(sum(_across * _down), sum({row_bytes_expr}))"
    )
    return (
        F.broadcast(hot_keys) if (size_bytes or 0) <= _BROADCAST_BYTES else hot_keys
    ), num_tiles or 0


def join_in_tiles(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], *, match_nulls: bool = False
) -> DataFrame:
    """Left join with hot keys salted on both sides to balance output across tasks.

    A key with l left rows and r right rows produces l * r rows, which Spark cannot predict from
    shuffle sizes. Both sides of such a key are split into salt buckets, and each pair of buckets
    (a tile) is joined independently.
    """
    join = partial(join_on, match_nulls=match_nulls)
    if not match_nulls:
        other = other.dropna(subset=list(keys))
    hot_keys, num_tiles = _find_hot_keys(rows, other, keys)
    if not num_tiles:
        return join(rows, other, keys)
    num_partitions = max(
        min(num_tiles, _MAX_TILE_TASKS),
        rows.sparkSession.sparkContext.defaultParallelism,
    )

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        # Duplicate rows differ only by position, so materialize their salts before the shuffle.
        hot_df = join_on(df, hot_keys, keys, "inner", match_nulls=True)
        salted_df = materialize(
            hot_df.withColumn(
                salt_col, F.monotonically_increasing_id() % F.col(salt_col)
            )
        )
        replicated_df = salted_df.withColumn(
            other_salt_col, F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1))
        )
        return replicated_df.repartition(num_partitions, *_TILE_COLUMNS)

    left, right = run_concurrently(
        partial(salt_and_replicate, rows, "_across", "_down"),
        partial(salt_and_replicate, other, "_down", "_across"),
    )
    # Force a sort-merge join: duplicates compress so well that file size could trigger a broadcast.
    right = (
        right.drop(*keys, "_matches").withColumn("_found", F.lit(True)).hint("merge")
    )
    skewed_joined = left.join(right, _TILE_COLUMNS, "left").filter(
        "_found OR _matches = 0"
    )
    unskewed_sides = (
        join_on(df, hot_keys, keys, "left_anti", match_nulls=True)
        for df in (rows, other)
    )
    unskewed_joined = join(*unskewed_sides, keys)
    return unskewed_joined.union(skewed_joined.select(*unskewed_joined.columns))


def multi_skew_join(
    rows: DataFrame, *sides: tuple[DataFrame, Sequence[str]], match_nulls: bool = False
) -> DataFrame:
    """Left join ``rows`` to several tables with unbounded key frequencies, each on its own keys.

    The table with the highest key frequency is joined last to avoid reshuffling its fan-out.
    """
    return _join_in_turn(rows, sides, most_repeats(*sides), match_nulls)


def _non_key_columns(other: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in other.columns if name not in keys]


def _join_in_turn(
    rows: DataFrame,
    sides: Sequence[tuple[DataFrame, Sequence[str]]],
    max_key_counts: Sequence[int],
    match_nulls: bool,
) -> DataFrame:
    joined = rows
    for max_key_count, side in sorted(zip(max_key_counts, sides), key=itemgetter(0)):
        join = join_in_tiles if max_key_count > SKEW_THRESHOLD else join_on
        joined = join(joined, *side, match_nulls=match_nulls)
    return joined.select(
        *rows.columns, *(name for side in sides for name in _non_key_columns(*side))
    )


def _find_large_groups(
    rows: DataFrame, group: Sequence[str]
) -> tuple[DataFrame | None, int]:
    """Return ``_slices`` per oversized group (None if there are none) and the total row count."""
    group_sizes = rows.groupBy(F.xxhash64(*group).alias("_group")).count()
    by_large_group = group_sizes.groupBy(
        F.expr(f"if(count > {SLICE_ROWS}, _group, NULL) AS _group")
    )
    row_counts, (num_large_groups, total_rows) = write_measured(
        by_large_group.agg(F.sum("count").alias("_rows")),
        "struct(count(_group), nvl(sum(_rows), 0))",
    )
    if not num_large_groups:
        return None, total_rows
    slice_counts = row_counts.selectExpr(
        "_group", f"ceil(_rows / {SLICE_ROWS}) AS _slices"
    )
    return (
        F.broadcast(slice_counts)
        if 64 * num_large_groups <= _BROADCAST_BYTES
        else slice_counts
    ), total_rows


def join_nested_keys(
    rows: DataFrame,
    fine_side: tuple[DataFrame, Sequence[str]],
    coarse_side: tuple[DataFrame, Sequence[str]],
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Single-shuffle ``multi_skew_join`` for when the coarse keys are a subset of the fine keys.

    All three tables are co-partitioned by the coarse keys, and each row collects its matches over
    a window. Large groups are salted by a hash of the fine keys, with coarse rows replicated to each
    slice. If keys are too skewed for that, fall back to sequential joins, which can split a single key.
    """
    sides = (fine_side, coarse_side)
    fine_keys = fine_side[1]
    coarse_keys = coarse_side[1]
    fine_df, coarse_df = (
        (other if match_nulls else other.dropna(subset=[*join_keys])).withColumn(
            "_side", F.lit(side_id)
        )
        for side_id, (other, join_keys) in enumerate(sides, 1)
    )
    combined_df = union_by_name([rows.withColumn("_side", F.lit(0)), fine_df])
    max_key_counts, (large_groups, total_rows) = run_concurrently(
        partial(most_repeats, *sides),
        partial(_find_large_groups, combined_df, coarse_keys),
    )
    if max(max_key_counts) > SKEW_THRESHOLD:
        return _join_in_turn(rows, sides, max_key_counts, match_nulls)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_slice_counts = join_on(
            df.withColumn("_group", F.xxhash64(*coarse_keys)), large_groups, ["_group"]
        )
        return with_slice_counts.fillna({"_slices": 1}).selectExpr(
            "*", f"{salt_expr} AS _slice"
        )

    partition_keys = [*coarse_keys]
    if large_groups is not None:
        partition_keys.append("_slice")
        combined_df = add_salt(
            combined_df, f"pmod(xxhash64({', '.join(fine_keys)}), _slices)"
        )
        coarse_df = add_salt(coarse_df, "explode(sequence(0L, _slices - 1))")
        slice_sizes = (
            combined_df.filter("_slices > 1").groupBy("_group", "_slice").count()
        )
        if not slice_sizes.filter(f"count > {2 * SLICE_ROWS}").isEmpty():
            return _join_in_turn(rows, sides, max_key_counts, match_nulls)

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        total_rows // _MOST_TASK_ROWS + 1,
        min(parallelism, total_rows // _FEWEST_TASK_ROWS),
    )
    partitioned_df = (
        union_by_name([combined_df, coarse_df])
        .drop("_group", "_slices")
        .repartition(num_partitions, *partition_keys)
    )
    # Both windows share one sort, and a leading hash column avoids most string comparisons.
    partitioned_df = partitioned_df.withColumn("_order", F.xxhash64(*partition_keys))
    for side_id, (other, join_keys) in enumerate(sides, 1):
        window = Window.partitionBy(
            "_order",
            *partition_keys,
            *(key for key in join_keys if key not in coarse_keys),
        )
        match = F.when(
            F.col("_side") == side_id, F.struct(*_non_key_columns(other, join_keys))
        )
        partitioned_df = partitioned_df.withColumn(
            f"_matches{side_id}", F.collect_list(match).over(window)
        )
        partitioned_df = partitioned_df.filter(F.col("_side") != side_id)
    joined = partitioned_df.select(
        *rows.columns, F.inline_outer("_matches1"), "_matches2"
    )
    return joined.select("*", F.inline_outer("_matches2")).drop("_matches2")


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], *, match_nulls: bool = False
) -> DataFrame:
    """Left join to a table with unbounded key frequencies, salting hot keys if needed."""
    return multi_skew_join(rows, (other, keys), match_nulls=match_nulls)


def join_group_aggregates(
    rows: DataFrame,
    aggregates: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join each row to its group's aggregates, supporting arbitrarily large groups.

    This replaces a window over ``keys``, which would process a whole group in one task. Spark
    splits a skewed join only if both sides come directly from a shuffle, and an aggregate already
    partitioned by ``keys`` does not. Rebalancing the aggregates, the small side, adds that shuffle.
    """
    return join_on(
        rows, aggregates.hint("rebalance"), keys, how, match_nulls=match_nulls
    )


def lookup_with_default(
    rows: DataFrame, lookup: DataFrame, key: str, default: str
) -> DataFrame:
    """Left join a lookup table on ``key``, filling its columns with ``default`` for unmatched rows."""
    joined = join_on(rows, lookup.withColumn("_listed", F.lit(True)), [key])
    filled_columns = {
        name: F.when(F.col("_listed"), F.col(name)).otherwise(default)
        for name in lookup.columns
        if name != key
    }
    return joined.withColumns(filled_columns).drop("_listed")


def lookup_known_only(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join a lookup table on ``key``, dropping unmatched rows."""
    return join_on(rows, lookup, [key], "inner")
