"""Streaming jobs: current-state ingestion, per-carrier daily delivery counts and hourly intake.

Sources are Structured Streaming file sources; sinks are ``foreachBatch`` upserts into
versioned tables (see ``snapshots``), so a restart from the checkpoint resumes without loss or
double counting. Every job accepts late records of any age: nothing is dropped by a watermark.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast import config
from lanecast.functions.dates import elapsed_days
from lanecast.functions.text import clean_label, strip_ws
from lanecast.operators.versions import merge_current, version_keys
from lanecast.sources.tables import SHIPMENT_COLUMNS, SHIPMENT_RECORD_SCHEMA
from lanecast.streaming.snapshots import SnapshotTable

STATE_COLUMNS = [*SHIPMENT_COLUMNS, "recorded_at", "versions", "first_recorded_at"]


def shipment_record_stream(spark: SparkSession, source_dir: str, file_glob: str = "shipments*.parquet",
                           max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """Shipment records arriving as Parquet in ``source_dir``.

    ``file_glob`` names single files or folders of part files directly in ``source_dir``; with
    ``recursive`` it names files anywhere below it.
    """
    reader = spark.readStream.schema(SHIPMENT_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if recursive:
        return reader.option("pathGlobFilter", file_glob).option("recursiveFileLookup", True).parquet(source_dir)
    return reader.parquet(posixpath.join(source_dir, file_glob))


# Current-state ingestion -----------------------------------------------------------------------

class ShipmentStateSink:
    """``foreachBatch`` sink that upserts records into the current-state table.

    Two versioned tables are kept: the current state (one row per shipment) and the distinct
    (shipment_id, recorded_at) versions, from which version counts are derived.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self.state = SnapshotTable(spark, posixpath.join(table_dir, "current"))
        self.versions = SnapshotTable(spark, posixpath.join(table_dir, "versions"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.state.is_committed(batch_id):
            return
        base = self.state.latest_version(before=batch_id)
        current = self.state.read(base) if base is not None else None
        versions = self.versions.read(base) if base is not None else None
        # Versions first: the state commit is the marker that the whole batch is applied.
        known = self.versions.commit(batch_id, version_keys(batch, versions))
        self.state.commit(batch_id, merge_current(batch, current, known).select(*STATE_COLUMNS))

    def result(self) -> DataFrame | None:
        return self.state.read()


def stream_ingest_shipments(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None,
                            file_glob: str = "shipments*.parquet", recursive: bool = False):
    """Start (and with ``available_now`` finish) the ingestion stream; returns the query."""
    sink = ShipmentStateSink(spark, table_dir)
    writer = (shipment_record_stream(spark, source_dir, file_glob, max_files_per_trigger, recursive)
              .writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Per-carrier daily delivery counts ---------------------------------------------------------------

DAILY_KEYS = ["carrier", "shipment_date"]
DAILY_COUNTS = ["shipments", "delivered", "with_both_dates", "on_time"]


def daily_contributions(rows: DataFrame, sign: int) -> DataFrame:
    """Each record's contribution (+1 or -1 per count) to its (carrier label, day)."""
    both = F.col("delivery_date").isNotNull()
    on_time = both & F.coalesce(elapsed_days("shipment_date", "delivery_date") <= F.col("transit_days"),
                                F.lit(False))
    delivered = F.lower(strip_ws("status")) == "delivered"
    s = F.lit(sign)
    return rows.where(F.col("shipment_date").isNotNull()).select(
        clean_label("carrier").alias("carrier"), "shipment_date",
        s.alias("shipments"), F.when(delivered, s).otherwise(0).alias("delivered"),
        F.when(both, s).otherwise(0).alias("with_both_dates"), F.when(on_time, s).otherwise(0).alias("on_time"))


class DailyPerformanceSink:
    """Keeps current state and per-(carrier, day) counts; a revised record's old version is
    subtracted and its new version added, so only the touched days change."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.states = ShipmentStateSink(spark, posixpath.join(table_dir, "state"))
        self.daily = SnapshotTable(spark, posixpath.join(table_dir, "daily"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.daily.is_committed(batch_id):
            return
        base = self.daily.latest_version(before=batch_id)
        prior = self.states.state.latest_version(before=batch_id)
        old_state = self.states.state.read(prior) if prior is not None else None
        if not self.states.state.is_committed(batch_id):
            self.states(batch, batch_id)
        new_state = self.states.state.read(batch_id)
        touched = batch.select("shipment_id").distinct()
        changes = [daily_contributions(new_state.join(touched, "shipment_id", "left_semi"), +1)]
        if old_state is not None:
            changes.append(daily_contributions(old_state.join(touched, "shipment_id", "left_semi"), -1))
        if base is not None:
            changes.append(self.daily.read(base).select(*DAILY_KEYS, *DAILY_COUNTS))
        merged = changes[0]
        for c in changes[1:]:
            merged = merged.unionByName(c)
        totals = merged.groupBy(*DAILY_KEYS).agg(*[F.sum(c).cast("bigint").alias(c) for c in DAILY_COUNTS])
        self.daily.commit(batch_id, totals.where(F.col("shipments") > 0))

    def result(self) -> DataFrame | None:
        return self.daily.read()


def stream_carrier_daily_performance(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                                     available_now: bool = True):
    sink = DailyPerformanceSink(spark, table_dir)
    writer = shipment_record_stream(spark, source_dir).writeStream.foreachBatch(sink).option(
        "checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Hourly intake -------------------------------------------------------------------------------------

INTAKE_KEYS = ["carrier", "window_start", "window_end"]


def hourly_intake(records: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Records per carrier label and arrival hour, with those arriving over a week after shipping.

    Works on a stream (Structured Streaming keeps the per-window counts in its state store) and
    on a table alike.
    """
    late = F.coalesce(F.col("recorded_at") > F.col("shipment_date").cast("timestamp_ntz")
                      + F.expr(f"INTERVAL {late_after_days} DAYS"), F.lit(False))
    w = F.window("recorded_at", "1 hour")
    return (records.groupBy(w.alias("w"), F.coalesce(F.col("carrier"), F.lit(config.UNKNOWN)).alias("carrier"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late_records"))
            .select("carrier", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "records", "late_records"))


class IntakeSink:
    """Upserts the windows updated by each micro-batch into the intake table."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.table = SnapshotTable(spark, table_dir)

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        if self.table.is_committed(batch_id):
            return
        base = self.table.latest_version(before=batch_id)
        fresh = updates.select(*INTAKE_KEYS, "records", "late_records")
        if base is not None:
            kept = self.table.read(base).join(fresh.select("carrier", "window_start"), ["carrier", "window_start"],
                                              "left_anti")
            fresh = kept.unionByName(fresh)
        self.table.commit(batch_id, fresh)

    def result(self) -> DataFrame | None:
        return self.table.read()


def stream_hourly_intake(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         available_now: bool = True):
    sink = IntakeSink(spark, table_dir)
    counts = hourly_intake(shipment_record_stream(spark, source_dir))
    writer = counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# DuckDB text of the final results, for checking a finished stream against the whole table.
CARRIER_DAILY_PERFORMANCE_SQL = """
WITH current AS (SELECT * FROM shipments
                 QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY recorded_at DESC) = 1)
SELECT CASE WHEN carrier IS NULL OR regexp_replace(carrier, '^\\s+|\\s+$', '', 'g') = '' THEN 'Unknown'
            ELSE regexp_replace(carrier, '^\\s+|\\s+$', '', 'g') END AS carrier,
       shipment_date, count(*) AS shipments,
       count_if(coalesce(lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'delivered', false)) AS delivered,
       count_if(delivery_date IS NOT NULL) AS with_both_dates,
       count_if(delivery_date IS NOT NULL AND coalesce(delivery_date - shipment_date <= transit_days, false)) AS on_time
FROM current WHERE shipment_date IS NOT NULL GROUP BY 1, 2
"""

HOURLY_INTAKE_SQL = """
SELECT coalesce(carrier, 'Unknown') AS carrier, date_trunc('hour', recorded_at) AS window_start,
       date_trunc('hour', recorded_at) + INTERVAL 1 HOUR AS window_end, count(*) AS records,
       count_if(coalesce(recorded_at > shipment_date::TIMESTAMP + INTERVAL 7 DAY, false)) AS late_records
FROM shipments GROUP BY 1, 2, 3
"""
