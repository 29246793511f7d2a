"""How often deliveries fell inside the transit window that history would have given on their ship day.

Each record of a shipment counts from the day after it arrived until a newer one replaces it. So history is
kept as changes: on this day, one more or one less shipment took so many days. The running sums of the changes give
the history of any day. The work grows with the days and the different numbers of transit days, not with a copy
of all shipments for every day.

Slices and days repeat a lot, so their tables are far larger in memory than stored. They are joined by sorting, since
Spark goes by the stored size and would gather them whole on the driver to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast import config
from lanecast.functions.text import clean_label, strip_ws
from lanecast.operators.quantiles import group_percentiles
from lanecast.operators.transit import _RANGE_HI, _RANGE_LO, level_keys, transit_range
from lanecast.operators.versions import CURRENT_SHIPMENTS_SQL, current_shipments
from lanecast.session import materialize

LANE = ["carrier", "origin", "destination"]
SLICE = ["level", "k1", "k2", "k3"]


def _lane() -> list[Column]:
    """Carrier and destination are read without outer white space, the warehouse code as it is."""
    origin = F.when(strip_ws("origin_warehouse") != "", F.col("origin_warehouse")).otherwise(F.lit(config.UNKNOWN))
    return [clean_label("carrier").alias("carrier"), origin.alias("origin"), clean_label("destination").alias("destination")]


def _by_slice(lanes: DataFrame, *columns: str) -> DataFrame:
    """Every row once for each slice of history that its lane belongs to."""
    return lanes.select(F.explode(level_keys(*LANE)).alias("slice"), *columns).select("slice.*", *columns)


def history_changes(records: DataFrame) -> DataFrame:
    """By slice of history, transit days and day: how many more shipments of this kind are known on it."""
    known = records.select("shipment_id", "recorded_at", "transit_days", *_lane(),
                           F.date_add(F.to_date("recorded_at"), 1).alias("day"))
    newest = Window.partitionBy("shipment_id", "day").orderBy(F.col("recorded_at").desc())
    versions = known.withColumn("place", F.row_number().over(newest)).where("place = 1").withColumn(
        "replaced", F.lead("day").over(Window.partitionBy("shipment_id").orderBy("day")))
    change = F.explode(F.array(F.struct("day", F.lit(1).alias("change")),
                                F.struct(F.col("replaced").alias("day"), F.lit(-1).alias("change")))).alias("at")
    lanes = (versions.where("transit_days is not null").select(*LANE, "transit_days", change)
             .select(*LANE, "transit_days", "at.*").where("day is not null")
             .groupBy(*LANE, "transit_days", "day").agg(F.sum("change").alias("change")).where("change <> 0"))
    return _by_slice(lanes, "transit_days", "day", "change").groupBy(*SLICE, "transit_days", "day").agg(
        F.sum("change").alias("change"))


def _as_of(changes: DataFrame, asked: DataFrame, keys: list[str]) -> DataFrame:
    """``known``, the sum of all changes up to the day, for each of ``asked`` (``keys`` and ``day``)."""
    rows = changes.select(*keys, "day", "change", F.lit(False).alias("asked")).union(
        asked.select(*keys, "day", F.lit(0), F.lit(True)))
    until = Window.partitionBy(*keys).orderBy("day")  # a range: changes of the same day are included
    return rows.withColumn("known", F.sum("change").over(until)).where("asked").select(*keys, "day", "known")


def rolling_window_coverage(records: DataFrame, min_rows: int = config.MIN_BACKOFF_ROWS) -> DataFrame:
    """Deliveries before, within and after their quoted window, per carrier.

    The newest record of each shipment with both dates is judged. Its window comes from what had been recorded
    before its ship day, by the same slices of history and the same ranges as quotes. ``no_history`` counts
    shipments from before any record with transit days.
    """
    changes = materialize(history_changes(records), "history-changes")
    judged = materialize(current_shipments(records).where("shipment_date is not null and delivery_date is not null").select(
        *_lane(), F.col("shipment_date").alias("day"), F.date_diff("delivery_date", "shipment_date").alias("days"),
        F.col("distance_miles").alias("miles")), "judged-shipments")

    lane_days = judged.select(*LANE, "day").distinct()
    options = lane_days.select(*LANE, "day", F.explode(level_keys(*LANE)).alias("slice")).select(*LANE, "day", "slice.*")
    daily = changes.groupBy(*SLICE, "day").agg(F.sum("change").alias("change"))
    sizes = _as_of(daily, options.select(*SLICE, "day").distinct(), SLICE).where("known > 0")
    preference = F.when(F.col("known") >= min_rows, F.col("level")).otherwise(F.col("level") + 10)
    chosen = materialize(options.join(sizes.hint("merge"), [*SLICE, "day"]).groupBy(*LANE, "day").agg(
        F.min_by(F.struct(*SLICE, F.col("known").alias("sample_rows")), preference).alias("slice"))
        .select(*LANE, "day", "slice.*"), "chosen-slices")

    asked = chosen.select(*SLICE, "day").distinct()
    values = changes.select(*SLICE, "transit_days").distinct()
    counts = _as_of(changes, asked.join(values.hint("merge"), SLICE), [*SLICE, "transit_days"]).where("known > 0")
    quartiles = group_percentiles(counts, [*SLICE, "day"], "transit_days", [0.25, 0.5, 0.75], ["q25", "median", "q75"],
                                  weight="known")
    windows = chosen.join(quartiles.hint("merge"), [*SLICE, "day"]).select(*LANE, "day", "sample_rows", "q25", "median", "q75")
    quoted = transit_range(judged.join(windows.hint("merge"), [*LANE, "day"], "left").fillna(0, ["sample_rows"]), min_rows=min_rows)
    early, late = F.col("days") < F.col("transit_low"), F.col("days") > F.col("transit_high")
    return quoted.groupBy("carrier").agg(
        F.count("*").alias("shipments"), F.count_if(early).alias("early"), F.count_if(~early & ~late).alias("within"),
        F.count_if(late).alias("late"), F.count_if(F.col("sample_rows") == 0).alias("no_history")).withColumn(
        "within_pct", 100 * F.col("within") / F.col("shipments"))


def _sql_lane(columns: str) -> str:
    label = "coalesce(nullif(trim({0}, ' \t\n\r'), ''), 'Unknown') AS {0}"
    return (f"{label.format('carrier')}, CASE WHEN trim(origin_warehouse, ' \t\n\r') <> '' THEN origin_warehouse "
            f"ELSE 'Unknown' END AS origin, {label.format('destination')}, {columns}")


# Asks the plain way: a copy of history for every ship day.
ROLLING_WINDOW_COVERAGE_SQL = f"""
WITH judged AS (
  SELECT {_sql_lane('shipment_id, shipment_date AS day, delivery_date - shipment_date AS days, distance_miles')}
  FROM ({CURRENT_SHIPMENTS_SQL}) WHERE delivery_date - shipment_date IS NOT NULL
), known AS (
  SELECT d.day, {_sql_lane('transit_days')}
  FROM (SELECT DISTINCT day FROM judged) d JOIN shipments s ON s.recorded_at < d.day::TIMESTAMP
  QUALIFY row_number() OVER (PARTITION BY d.day, s.shipment_id ORDER BY s.recorded_at DESC) = 1
), slices AS (
  {' UNION ALL '.join(f'''SELECT day, {level} AS level, {k1} AS k1, {k2} AS k2, {k3} AS k3, count(*) AS n,
  quantile_cont(transit_days, [0.25, 0.5, 0.75]) AS q FROM known WHERE transit_days IS NOT NULL GROUP BY ALL'''
                      for level, k1, k2, k3 in ((1, 'carrier', 'origin', 'destination'), (2, 'carrier', 'origin', "''"),
                                                (3, "''", 'origin', 'destination'), (4, 'carrier', "''", "''"),
                                                (5, "''", "''", "''")))}
), best AS (
  SELECT j.shipment_id, min_by({{'n': n, 'q': q}}, CASE WHEN n >= 6 THEN level ELSE level + 10 END) AS b
  FROM judged j JOIN slices s ON s.day = j.day AND k1 IN (j.carrier, '') AND k2 IN (j.origin, '')
                             AND k3 IN (j.destination, '')
  GROUP BY 1
), backoff AS (
  SELECT carrier, days, distance_miles, coalesce(b.n, 0) AS sample_rows, b.q[1] AS q25, b.q[2] AS median, b.q[3] AS q75
  FROM judged LEFT JOIN best USING (shipment_id)
), ranges AS (
  SELECT carrier, days, sample_rows, greatest(1, {_RANGE_LO}) AS low, greatest(greatest(1, {_RANGE_LO}), {_RANGE_HI}) AS high
  FROM backoff
)
SELECT carrier, count(*) AS shipments, count_if(days < low) AS early, count_if(days BETWEEN low AND high) AS within,
       count_if(days > high) AS late, count_if(sample_rows = 0) AS no_history,
       100 * count_if(days BETWEEN low AND high) / count(*) AS within_pct
FROM ranges GROUP BY carrier
"""
