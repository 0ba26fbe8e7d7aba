"""Versioned log of small JSON manifests, where the latest version defines what readers see.

Creating the next manifest atomically switches readers to the new data. Manifests are immutable,
and if two writers start from the same version, the second commit is rejected.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from footprint_mart.sources import files


@dataclass(frozen=True)
class ManifestLog:
    """Manifests stored in ``root/_published``. Version 0 is the initial, empty manifest."""

    spark: SparkSession
    root: str

    def latest(self) -> int:
        """Return the latest version. Versions are contiguous, which allows exponential search."""
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def read(self, version: int) -> dict:
        return (
            json.loads(files.read_text(self.spark, self._path(version)))
            if version
            else {}
        )

    def create(self, version: int, manifest: dict) -> None:
        files.create_text(self.spark, self._path(version), json.dumps(manifest))

    def _path(self, version: int) -> str:
        return f"{self.root}/_published/{version:010d}.json"
