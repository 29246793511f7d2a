"""Current state of shipments from versioned records.

A shipment can arrive several times: an in-transit record is later replaced by a settled one,
and some records are re-sent or arrive late. The current state keeps, per ``shipment_id``, the
record with the greatest ``recorded_at``. Records with equal ``recorded_at`` are copies.

The latest record is ``row_number() = 1`` over the shipment's records by ``recorded_at``.
Spark plans this filter as a partial ``WindowGroupLimit`` before the shuffle, so every map task
keeps only its newest record per shipment: a shipment with very many records sends at most one
row per map task across the network, and no task ever sorts a whole hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanecast.sources.tables import SHIPMENT_COLUMNS

# DuckDB text of the current shipments, used as the leading CTE of the DuckDB check SQL of reports.
CURRENT_SHIPMENTS_SQL = """
SELECT * EXCLUDE (recorded_at) FROM shipments
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY recorded_at DESC) = 1
"""


def current_shipments(records: DataFrame, keep_recorded_at: bool = False) -> DataFrame:
    """One row per shipment_id: the record with the latest ``recorded_at``."""
    payload = [c for c in records.columns if c not in ("shipment_id", "recorded_at")]
    newest_first = Window.partitionBy("shipment_id").orderBy(F.col("recorded_at").desc())
    out = records.withColumn("_rn", F.row_number().over(newest_first)).where(F.col("_rn") == 1).drop("_rn")
    cols = list(SHIPMENT_COLUMNS) + [c for c in payload if c not in SHIPMENT_COLUMNS]
    if keep_recorded_at:
        cols.append("recorded_at")
    return out.select(*cols)


def version_keys(records: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Distinct (shipment_id, recorded_at) pairs: the versions seen so far, with those of ``versions``."""
    keys = records.select("shipment_id", "recorded_at")
    if versions is not None:
        keys = versions.select("shipment_id", "recorded_at").unionByName(keys)
    return keys.dropDuplicates()


def merge_current(batch: DataFrame, current: DataFrame | None, versions: DataFrame) -> DataFrame:
    """The current-state table with a batch of records upserted.

    ``versions`` holds the distinct pairs of ``version_keys``, those of the batch included. Where it is a
    stored table, the pairs are not shuffled again to make them distinct.
    """
    record_cols = list(SHIPMENT_COLUMNS) + ["recorded_at"]
    candidates = batch.select(*record_cols)
    if current is not None:
        candidates = current.select(*record_cols).unionByName(candidates)
    latest = current_shipments(candidates, keep_recorded_at=True)
    counts = versions.groupBy("shipment_id").agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.min("recorded_at").alias("first_recorded_at"))
    return latest.join(counts, "shipment_id", "inner").select(*record_cols, "versions", "first_recorded_at")


def merge_shipment_versions(batch: DataFrame, current: DataFrame | None = None,
                            versions: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch of records into the current-state table.

    ``current`` holds one row per shipment (all record columns plus ``versions`` and
    ``first_recorded_at``); ``versions`` holds the distinct (shipment_id, recorded_at) pairs
    already merged. Returns the new (current, versions). The result does not depend on the
    order or split of batches, and merging a batch again changes nothing, because versions are
    counted from the distinct pairs and the newest record wins by ``recorded_at``.
    """
    new_versions = version_keys(batch, versions)
    return merge_current(batch, current, new_versions), new_versions


def shipment_versions(records: DataFrame) -> DataFrame:
    """Current-state table built from all records in one pass."""
    merged, _ = merge_shipment_versions(records)
    return merged


MERGE_SHIPMENT_VERSIONS_SQL = """
WITH v AS (
  SELECT shipment_id, count(DISTINCT recorded_at)::INT AS versions, min(recorded_at) AS first_recorded_at
  FROM shipments GROUP BY shipment_id
), latest AS (
  SELECT * FROM shipments
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY recorded_at DESC) = 1
)
SELECT l.shipment_id, l.origin_warehouse, l.destination, l.carrier, l.shipment_date, l.delivery_date,
       l.weight_kg, l.cost, l.status, l.distance_miles, l.transit_days, l.recorded_at,
       v.versions, v.first_recorded_at
FROM latest l JOIN v USING (shipment_id)
"""


def over_current(body: str, extra_ctes: str = "") -> str:
    """DuckDB text: ``body`` evaluated with ``current`` bound to the current shipments."""
    ctes = f"current AS ({CURRENT_SHIPMENTS_SQL})"
    if extra_ctes:
        ctes += ",\n" + extra_ctes
    return f"WITH {ctes}\n{body}"
