"""Spark session defaults and the shared work folder.

Jobs that cut lineage or save models write under the folder that the cluster names in
``spark.checkpoint.dir``. The folder must be on storage every executor can reach.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "lanecast", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, from ``spark.checkpoint.dir``.

    Raises when the session names none: a job must not fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the shared checkpoint folder; ``unique`` appends a fresh run id."""
    segments = [checkpoint_root(spark), "lanecast", *parts]
    if unique:
        segments.append(uuid.uuid4().hex)
    return posixpath.join(*segments)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside delete their shuffle files when they end.

    By default Spark keeps them until the garbage collection of its own objects, so a job of many
    steps would fill the disks with the shuffles of all of them.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and continue from it.

    Cuts the lineage in one job: later actions, scalar subqueries and lost executors read the
    stored rows instead of recomputing the plan. (An eager ``checkpoint()`` would run the plan
    twice, once to count and once to write.) Tables go to
    ``<spark.checkpoint.dir>/lanecast/stage/<name>-<run id>``.
    """
    path = work_path(df.sparkSession, "stage", f"{name}-{uuid.uuid4().hex}")
    with shuffles_removed(df.sparkSession):
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
