"""Versioned tables updated by micro-batches, safe to replay after a restart.

Each micro-batch ``b`` reads the newest committed version older than ``b``, writes version
``b`` and then its commit marker. A batch that Structured Streaming replays after a failure
finds its marker and is skipped, or, if it failed before committing, is recomputed from the
same base version and overwrites its own partial output. The result therefore never counts a
batch twice and never loses one.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _version_path(self, version: int) -> str:
        return posixpath.join(self.path, "versions", f"v{version:012d}")

    def _commits(self) -> list[int]:
        try:
            rows = (self.spark.read.option("recursiveFileLookup", True)
                    .json(posixpath.join(self.path, "commits")).select("version").collect())
        except AnalysisException:
            return []
        return sorted(int(r["version"]) for r in rows)

    def latest_version(self, before: int | None = None) -> int | None:
        versions = [v for v in self._commits() if before is None or v < before]
        return versions[-1] if versions else None

    def is_committed(self, version: int) -> bool:
        return version in self._commits()

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(self._version_path(v))

    def commit(self, version: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as ``version`` and mark it committed; returns the written table.

        Every version is a whole table, so they are compressed more closely than Parquet is by default.
        """
        target = self._version_path(version)
        df.write.mode("overwrite").option("compression", "zstd").parquet(target)
        marker = posixpath.join(self.path, "commits", f"v{version:012d}")
        self.spark.range(1).select(F.lit(version).cast("long").alias("version")).coalesce(1).write.mode(
            "overwrite").json(marker)
        return self.spark.read.parquet(target)
