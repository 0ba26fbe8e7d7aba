"""Lossless writers and feed delivery readers for CSV files with headers.

Deliveries are read as text lines, so large files can be split across tasks, each file can have its
own header, and a malformed line does not affect other lines.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from footprint_mart.functions.text import parse_csv_fields
from footprint_mart.runtime import union_by_name, run_concurrently, write_measured
from footprint_mart.schemas import UNIFIED_FEED_SCHEMA, ENERGY, FEEDS, TEXT, Feed, Feeds
from footprint_mart.sources import files
from footprint_mart.sources.csv_lines import (
    AS_WRITTEN,
    Spelling,
    number_lines,
    parse_records,
    whole_records,
)

MAX_ROWS_PER_FILE = 1_000_000

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "enforceSchema": False,
    # Use a Unicode noncharacter so an unquoted empty field is null and "" stays an empty string.
    "nullValue": "\ufdd0",
}
_PARSED_SCHEMA = (
    StructType([StructField("feed", TEXT), *UNIFIED_FEED_SCHEMA])
    .add("reason", TEXT)
    .add("record", TEXT)
)
_HEADER_READ_CONCURRENCY = 16
# Up to this many files are accessed individually; above that, a bulk scan is used.
_FILE_COUNT_THRESHOLD = 256
_BROADCAST_HEADER_BYTES = 2**20
_WILDCARD = re.compile(r"[][{}*?\\]")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class Delivery:
    """Locations and format options for the feeds' CSV files.

    ``paths`` maps a feed to a file, directory or glob (absolute or relative to ``folder``), or to
    None if it is not delivered. A feed without an entry defaults to the subdirectory with its name,
    falling back to a glob like ``*sales*.csv``. All lines under an unknown feed name are rejected.
    """

    folder: str = "."
    paths: Mapping[str, str | None] = field(default_factory=dict)
    spelling: Spelling = Spelling(plain_numbers=False)
    # Feeds whose quoted values may contain line breaks; detecting those requires an extra pass.
    multiline: Collection[str] = (ENERGY.name,)

    @classmethod
    def of(cls, source: Delivery | str) -> Delivery:
        return source if isinstance(source, Delivery) else cls(source)

    def locate(self, spark: SparkSession) -> dict[str, str]:
        """Resolve the path or glob of each delivered feed."""
        paths = dict(self.paths)
        for name in {feed.name for feed in FEEDS} - paths.keys():
            paths[name] = (
                name
                if files.exists(spark, f"{self.folder}/{name}")
                else f"*{name}*.csv"
            )
        return {
            name: path if ":/" in path else posixpath.join(self.folder, path)
            for name, path in sorted(paths.items())
            if path
        }


def write_csv(
    rows: DataFrame,
    path: str,
    mode: str = "error",
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
    *,
    compressed: bool = False,
) -> None:
    """Write RFC 4180 files, preserving whitespace, line breaks, and null versus empty strings."""
    writer = rows.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=max_rows_per_file)
    if compressed:
        writer = writer.options(**files.gzip_options(max_rows_per_file))
    writer.mode(mode).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read files written by ``write_csv``. Without a schema, an extra scan infers one."""
    reader = spark.read.options(**_READ_OPTIONS, mode="FAILFAST")
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def write_feed(rows: DataFrame, feed: Feed, folder: str) -> bool:
    """Append gzipped rows to the feed's subdirectory; return whether any value has a line break."""
    string_cols = ", ".join(
        column.name for column in feed.schema if column.dataType == TEXT
    )
    write = partial(
        write_csv, path=f"{folder}/{feed.name}", mode="append", compressed=True
    )
    has_newline = rf"count_if(concat_ws('', {string_cols}) RLIKE '[\r\n]') > 0"
    return write_measured(rows.select(*feed.columns), has_newline, write)[1]


def write_feeds(feeds: Feeds, folder: str) -> Delivery:
    """Export archived feeds as a delivery that round-trips losslessly."""
    newline_flags = run_concurrently(
        *(partial(write_feed, *pair, folder) for pair in feeds.described())
    )
    multiline = [
        feed.name for feed, has_newline in zip(FEEDS, newline_flags) if has_newline
    ]
    return Delivery(folder, spelling=AS_WRITTEN, multiline=multiline)


def _scan_text(
    spark: SparkSession, path: str | list[str], line_sep: str | None
) -> DataFrame:
    """Read the files at ``path`` as text lines.

    Spark lists every glob match again, using up to 10,000 tasks. When there are many matches in a
    single flat directory, ``pathGlobFilter`` finds them with one listing instead.
    """
    if isinstance(path, str):
        folder, pattern = posixpath.split(path)
        if (
            _WILDCARD.search(pattern)
            and not _WILDCARD.search(folder)
            and files.count_matches(spark, path) > _FILE_COUNT_THRESHOLD
            and not files.count_matches(spark, posixpath.join(folder, "*/*"))
        ):
            return spark.read.text(
                folder or ".", lineSep=line_sep, pathGlobFilter=pattern
            )
    return spark.read.text(path, lineSep=line_sep)


def _scan_headers(text_dfs: Collection[DataFrame]) -> DataFrame:
    """Extract each file's header line with a distributed scan of its first split."""

    def extract_first_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_name = ""
        for batch in filter(len, batches):
            file_names = batch["file_name"]
            prev_names = pa.concat_arrays(
                [pa.array([last_name], file_names.type), file_names[:-1]]
            )
            last_name = file_names[-1].as_py()
            yield batch.filter(pc.not_equal(file_names, prev_names))

    first_lines = union_by_name(
        df.filter("_metadata.file_block_start = 0")
        .selectExpr("_metadata.file_path AS file_name", "value")
        .mapInArrow(extract_first_lines, "file_name string, value string")
        for df in text_dfs
    )
    headers = first_lines.selectExpr(
        "file_name", r"substring_index(value, '\r', 1) AS header_text"
    )
    saved, size = write_measured(
        headers.distinct(), "sum(octet_length(file_name || header_text))"
    )
    # Repeated headers compress well, so size on disk is a poor estimate of size in memory.
    return saved.hint(
        "broadcast" if (size or 0) <= _BROADCAST_HEADER_BYTES else "merge"
    )


def _read_headers_directly(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read each file's header on the driver, which is much cheaper than a scan for a few files."""
    with ThreadPoolExecutor(_HEADER_READ_CONCURRENCY) as pool:
        header_lines = list(
            pool.map(partial(files.first_line, spark), map(unquote, uris))
        )
    file_names = [uri.replace(":///", ":/", 1) for uri in uris]
    columns = [pa.array(file_names, pa.string()), pa.array(header_lines, pa.string())]
    return spark.createDataFrame(pa.table(columns, ["file_name", "header_text"]))


def _read_headers(spark: SparkSession, text_dfs: Collection[DataFrame]) -> DataFrame:
    # Count the files in the JVM, since fetching their names takes one Py4J call per file.
    if sum(len(df._jdf.inputFiles()) for df in text_dfs) > _FILE_COUNT_THRESHOLD:
        headers = _scan_headers(text_dfs)
    else:
        headers = _read_headers_directly(
            spark, sorted({uri for df in text_dfs for uri in df.inputFiles()})
        )
    return headers.withColumn("header", parse_csv_fields("header_text"))


def read_files(
    spark: SparkSession, paths: Mapping[str, str | list[str]], delivery: Delivery
) -> DataFrame:
    """Like ``read_delivery``, but read only the given feeds and paths."""
    text_dfs = {
        feed: _scan_text(spark, path, "\n" if feed in delivery.multiline else None)
        for feed, path in paths.items()
    }
    headers = _read_headers(spark, text_dfs.values())

    def parse_feed(name: str) -> DataFrame:
        lines = text_dfs[name].selectExpr(
            "_metadata.file_path AS file_name", "value AS line_text"
        )
        if name in delivery.multiline:
            lines = whole_records(number_lines(text_dfs[name]), headers)
        feeds = [feed for feed in FEEDS if feed.name == name] or FEEDS
        rows = parse_records(
            lines.withColumn("feed", F.lit(name)), headers, delivery.spelling, feeds
        )
        return rows.withColumn(
            "record", F.when(F.isnotnull("reason"), F.col("line_text"))
        )

    if not text_dfs:
        return spark.range(0).select().to(_PARSED_SCHEMA)
    return union_by_name(
        run_concurrently(*(partial(parse_feed, name) for name in text_dfs))
    ).select(*_PARSED_SCHEMA.names)


def read_delivery(spark: SparkSession, delivery: Delivery | str) -> DataFrame:
    """Read a delivery into a ``feed`` column plus the typed columns of ``UNIFIED_FEED_SCHEMA``.

    Fields are matched by name and unknown columns are ignored. A malformed record has a ``reason``,
    as in ``parse_records``, and its raw text in ``record``.
    """
    delivery = Delivery.of(delivery)
    return read_files(spark, delivery.locate(spark), delivery)


def stream_files(
    spark: SparkSession, delivery: Delivery, files_per_batch: int
) -> DataFrame:
    """Stream the ``feed`` and ``path`` of each arriving file without reading its contents."""
    reader = spark.readStream.format("binaryFile").option(
        "maxFilesPerTrigger", files_per_batch
    )
    return union_by_name(
        reader.load(path, schema=_BINARY_FILE_SCHEMA).select(
            F.lit(feed).alias("feed"), "path"
        )
        for feed, path in delivery.locate(spark).items()
    )
