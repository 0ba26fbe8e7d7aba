"""Helpers for scratch tables on shared storage and for running Spark actions concurrently."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from footprint_mart.sources import files

_scoped_dirs: ContextVar[list[str] | None] = ContextVar("scope_folders", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _new_scratch_path(spark: SparkSession, label: str) -> str:
    return f"{_get_checkpoint_dir(spark)}/footprint-{label}-{uuid.uuid4().hex}"


def _register_cleanup(spark: SparkSession, path: str) -> None:
    scoped_paths = _scoped_dirs.get()
    if scoped_paths is None:
        fs, hadoop_path = files.resolve(spark, path)
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_paths.append(path)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Make a new, empty folder under ``spark.checkpoint.dir``.

    Like every working table, it lasts until the enclosing ``scratch_scope`` ends, or else until
    the application does.
    """
    path = _new_scratch_path(spark, label)
    files.make_dir(spark, path)
    _register_cleanup(spark, path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits."""
    scoped_paths: list[str] = []
    token = _scoped_dirs.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for path in scoped_paths:
            fs, hadoop_path = files.resolve(spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def outside_scratch_scope() -> Iterator[None]:
    """Retain the scratch directories created inside the block until the application exits."""
    token = _scoped_dirs.set(None)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)


def parquet_writer(rows: DataFrame, max_rows_per_file: int = 0) -> DataFrameWriter:
    """Return a Parquet writer that omits ``_SUCCESS``, for output only read once it is complete."""
    writer = rows.write.format("parquet").option("maxRecordsPerFile", max_rows_per_file)
    writer = writer.option("compression", "zstd").option(
        "parquet.compression.codec.zstd.level", 1
    )
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)


def materialize(rows: DataFrame, *folder_by: str) -> DataFrame:
    """Write ``rows`` to a scratch table, one file per partition, and read it back.

    The table survives executor loss and truncates the lineage. It also gives Spark accurate size
    statistics, so the table is broadcast only if it is actually small.
    """
    spark = rows.sparkSession
    path = _new_scratch_path(spark, "table")
    parquet_writer(rows).save(path, partitionBy=list(folder_by) or None)
    _register_cleanup(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def split(rows: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Materialize ``rows`` once; return the rows matching ``condition`` and the remaining rows."""
    tagged = materialize(
        rows.withColumn("side", F.when(condition, 0).otherwise(1)), "side"
    )
    return tagged.filter("side = 0").drop("side"), tagged.filter("side = 1").drop(
        "side"
    )


def write_measured(
    rows: DataFrame, aggregate: str, write: Callable[[DataFrame], Any] = materialize
) -> tuple[Any, Any]:
    """Run ``write`` on ``rows``; return its result and a SQL aggregate observed while writing."""
    observation = Observation()
    result = write(rows.observe(observation, F.expr(f"{aggregate} AS value")))
    return result, observation.get["value"]


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    If an action fails, its exception is raised only after all actions have finished.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        # Each thread inherits the caller's job group, so that cancelling the group stops them all.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_computed_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, such as parsed text, so that each is evaluated once per row.

    Spark inlines a projected expression into every downstream filter that uses it. It cannot inline
    generator output, so the columns are wrapped in a generator that yields exactly one row.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(struct_col)))


def with_codegen_barrier(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Apply ``with_computed_once`` and end the codegen stage, for use in multi-step parsers.

    Whole-stage codegen fuses consecutive steps into one method. The JVM does not JIT-compile
    methods over 8,000 bytes, making them several times slower. A no-op coalesce ends the method.
    """
    return with_computed_once(rows, columns).coalesce(2**31 - 1)
