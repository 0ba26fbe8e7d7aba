"""File and directory helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_ROWS_PER_GZIP_FILE = 500_000


def gzip_options(max_rows_per_file: int = 0) -> dict[str, str | int]:
    """Return gzip writer options, capping the rows per file because gzip is not splittable."""
    row_limit = min(max_rows_per_file or _ROWS_PER_GZIP_FILE, _ROWS_PER_GZIP_FILE)
    return {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": row_limit,
    }


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, independent of the working directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def without_wildcards(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a possibly compressed text file, stripping any byte order mark."""
    fs, hadoop_path = resolve(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        line = getattr(spark._jvm, "org.apache.hadoop.io.Text")()
        getattr(spark._jvm, "org.apache.hadoop.util.LineReader")(stream).readLine(line)
        return bytes(line.copyBytes()).decode("utf-8-sig", "replace")
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    fs, target_path = resolve(spark, target)
    if fs.exists(target_path) or not fs.rename(resolve(spark, source)[1], target_path):
        raise FileExistsError(f"cannot rename {source} to {target}")


def create_bytes(spark: SparkSession, path: str, contents: bytes) -> None:
    """Atomically create a small file, which must not already exist."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(contents))
    finally:
        stream.close()
    rename(spark, temp_path, path)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create_bytes(spark, path, text.encode())


@contextmanager
def replacing(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``parent/name`` once the write succeeds.

    Unlike Spark's overwrite mode, a failed write leaves the previous contents intact.
    After a successful write they are retained in ``parent`` as ``_<name>-superseded-<id>``.
    """
    write_id = uuid.uuid4().hex
    target_dir = f"{parent}/{name}"
    staging_dir = f"{parent}/_{name}-incoming-{write_id}"
    yield staging_dir
    if exists(spark, target_dir):
        rename(spark, target_dir, f"{parent}/_{name}-superseded-{write_id}")
    rename(spark, staging_dir, target_dir)


def list_stale_paths(spark: SparkSession, parent: str) -> list[str]:
    """List the superseded directories and failed writes that ``replacing`` left in ``parent``."""
    is_stale = re.compile(r"_.+-(incoming|superseded)-[0-9a-f]{32}").fullmatch
    return [f"{parent}/{name}" for name in list_names(spark, parent) if is_stale(name)]
