"""Typed access to the shipment tables stored as Parquet under one folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHIPMENT_COLUMNS = (
    "shipment_id", "origin_warehouse", "destination", "carrier", "shipment_date", "delivery_date",
    "weight_kg", "cost", "status", "distance_miles", "transit_days",
)

SHIPMENT_SCHEMA = T.StructType([
    T.StructField("shipment_id", T.StringType()),
    T.StructField("origin_warehouse", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("shipment_date", T.DateType()),
    T.StructField("delivery_date", T.DateType()),
    T.StructField("weight_kg", T.DoubleType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("distance_miles", T.DoubleType()),
    T.StructField("transit_days", T.DoubleType()),
])

SHIPMENT_RECORD_SCHEMA = T.StructType(
    SHIPMENT_SCHEMA.fields + [T.StructField("recorded_at", T.TimestampNTZType())])


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_shipment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All shipment records as exported, copies and older versions included."""
    return read_table(spark, data_dir, "shipments")
