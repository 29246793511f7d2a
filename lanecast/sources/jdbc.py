"""Relational source with a file fallback."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("lanecast.sources.jdbc")


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a whole table; with a numeric partition column the read is split into parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


def load_shipments_with_fallback(spark: SparkSession, fallback_path: str, url: str | None = None,
                                 table: str = "shipments", properties: dict[str, str] | None = None,
                                 **partitioning) -> tuple[DataFrame, str]:
    """Shipment records from the database, or from ``fallback_path`` (Parquet) when no database
    is configured, the read fails, or it returns no rows. Returns the rows and their source."""
    if url:
        try:
            rows = read_jdbc_table(spark, url, table, properties, **partitioning)
            if not rows.isEmpty():
                return rows, "jdbc"
            log.warning("database table %s is empty; reading %s", table, fallback_path)
        except Exception as exc:  # any database failure falls back to the file
            log.warning("database read failed (%s); reading %s", exc, fallback_path)
    rows = spark.read.parquet(fallback_path)
    if rows.isEmpty():
        raise ValueError(f"no shipment rows in the database or in {fallback_path}")
    return rows, "file"
