"""Raw data lake with one collection of JSON documents per feed, using the source field names.

Neither files nor document databases can swap several collections atomically. Each load therefore
writes new collections, named like ``sales_<id>``, and then publishes a manifest pointing to them.
Before the first load, names have no suffix, so the lake can start from another tool's output.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footprint_mart.runtime import union_by_name, run_concurrently, write_measured
from footprint_mart.schemas import FEEDS
from footprint_mart.sources import files
from footprint_mart.sources.listings import ManifestLog

QUARANTINE = "quarantine"
COLLECTIONS = (*(feed.name for feed in FEEDS), QUARANTINE)

_LANDED_NAME_PATTERN = re.compile(r".+_[0-9a-f]{32}")


@dataclass(frozen=True)
class Lake:
    """JSON Lines directories under ``root``. ``names`` overrides the names in ``COLLECTIONS``.

    Set ``compressed`` to write gzip files. Reads always support both gzip and plain files.
    """

    spark: SparkSession
    root: str
    names: Mapping[str, str] = field(default_factory=dict)
    compressed: bool = False

    def __post_init__(self) -> None:
        if len({*map(self._name, COLLECTIONS)}) < len(COLLECTIONS):
            raise ValueError("every collection needs a name of its own")

    def current(self) -> dict[str, str]:
        """Return the current physical name of each collection."""
        manifest_log = ManifestLog(self.spark, self.root)
        manifest = manifest_log.read(manifest_log.latest())
        return {
            name: manifest.get(self._name(name), self._name(name))
            for name in COLLECTIONS
        }

    def replace(self, collections: Mapping[str, DataFrame]) -> dict[str, int]:
        """Atomically replace collections, writing one document per row, and return the counts."""
        manifest_log = ManifestLog(self.spark, self.root)
        version = manifest_log.latest()
        load_id = uuid.uuid4().hex
        new_names = {
            self._name(name): f"{self._name(name)}_{load_id}" for name in collections
        }
        writes = (
            partial(self._write, *pair)
            for pair in zip(new_names.values(), collections.values())
        )
        counts = run_concurrently(*writes)
        manifest_log.create(version + 1, manifest_log.read(version) | new_names)
        return dict(zip(collections, counts))

    def documents(self) -> DataFrame:
        """Return ``feed`` and ``body`` for all three feeds, read from one manifest version."""
        physical_names = self.current()
        return union_by_name(
            self._bodies(physical_names[feed.name]).select(
                F.lit(feed.name).alias("feed"), "body"
            )
            for feed in FEEDS
        )

    def read(self, collection: str, schema: StructType | str) -> DataFrame:
        """Read a collection with ``schema``, failing the job if a document does not conform."""
        fields = F.from_json("body", schema, {"mode": "FAILFAST"})
        return self._bodies(self.current()[collection]).select(
            F.inline(F.array(fields))
        )

    def unused_folders(self) -> list[str]:
        """List directories from failed or superseded loads, for a retention job to delete."""
        manifest_log = ManifestLog(self.spark, self.root)
        active_names = manifest_log.read(manifest_log.latest()).values()
        landed_names = filter(
            _LANDED_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.root)
        )
        return [
            f"{self.root}/{name}" for name in landed_names if name not in active_names
        ]

    def _name(self, collection: str) -> str:
        return self.names.get(collection, collection)

    def _write(self, name: str, df: DataFrame) -> int:
        def write_json(observed_df: DataFrame) -> None:
            options = files.gzip_options() if self.compressed else {}
            observed_df.write.options(**options).json(
                f"{self.root}/{name}", ignoreNullFields=False
            )

        return write_measured(df, "count(*)", write_json)[1]

    def _bodies(self, name: str) -> DataFrame:
        return (
            self.spark.read.text(f"{self.root}/{name}")
            .toDF("body")
            .filter("trim(body) != ''")
        )


@dataclass(frozen=True, kw_only=True)
class ConnectorLake(Lake):
    """A lake backed by a document database and accessed through its Spark connector.

    ``root`` holds only the manifest log. ``options`` are passed to the connector unchanged, and
    ``name_option`` is the option key for the collection name.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)
    name_option: str = "collection"

    def _options(self, name: str) -> dict[str, str]:
        return {**self.options, "format": self.format, self.name_option: name}

    def _write(self, name: str, df: DataFrame) -> int:
        df.write.save(mode="append", **self._options(name))
        return self.spark.read.load(**self._options(name)).count()

    def _bodies(self, name: str) -> DataFrame:
        return self.spark.read.load(**self._options(name)).selectExpr(
            "to_json(struct(*)) AS body"
        )
