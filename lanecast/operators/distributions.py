"""Distribution charts: metrics capped at their 99th percentile and nice-step histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.operators.quantiles import group_percentiles
from lanecast.operators.versions import over_current

METRICS = ("transit_days", "weight_kg", "cost")


def _metric_rows(shipments: DataFrame) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("raw"))
                                for m in METRICS])).alias("p")
    return shipments.select("shipment_id", pairs).select("p.metric", "shipment_id", "p.raw").where(
        F.col("raw").isNotNull())


def winsorize_metric(shipments: DataFrame) -> DataFrame:
    """Each metric value, replaced by the metric's 99th percentile when it lies above it.

    The percentile table has one row per metric (three rows), so broadcasting it is safe.
    """
    rows = _metric_rows(shipments)
    p99 = group_percentiles(rows, ["metric"], "raw", [0.99], ["p99"])
    capped = F.col("raw") > F.col("p99") + F.lit(1e-9) * (F.abs(F.col("p99")) + F.lit(1.0))
    return rows.join(F.broadcast(p99), "metric").select(
        "metric", "shipment_id", F.when(capped, F.col("p99")).otherwise(F.col("raw")).alias("value"),
        capped.alias("capped"))


_WINSORIZED = """
SELECT r.metric, r.shipment_id,
       CASE WHEN r.raw > p.p99 + 1e-9 * (abs(p.p99) + 1) THEN p.p99 ELSE r.raw END AS value,
       r.raw > p.p99 + 1e-9 * (abs(p.p99) + 1) AS capped
FROM m r JOIN (SELECT metric, quantile_cont(raw, 0.99) AS p99 FROM m GROUP BY metric) p USING (metric)
"""

_METRIC_ROWS = """
SELECT 'transit_days' AS metric, shipment_id, transit_days AS raw FROM current WHERE transit_days IS NOT NULL
UNION ALL SELECT 'weight_kg', shipment_id, weight_kg FROM current WHERE weight_kg IS NOT NULL
UNION ALL SELECT 'cost', shipment_id, cost FROM current WHERE cost IS NOT NULL
"""

WINSORIZE_METRIC_SQL = over_current(_WINSORIZED, extra_ctes=f"m AS ({_METRIC_ROWS})")


def _nice_step(span: F.Column) -> F.Column:
    """Smallest 1, 2 or 5 x 10^k with span / step <= 40; 1 for an empty span."""
    k = F.floor(F.log10(span / F.lit(40.0)))
    candidates = []
    for j in (-1, 0, 1):
        for c in (1.0, 2.0, 5.0):
            step = F.lit(c) * F.pow(F.lit(10.0), k + F.lit(j))
            candidates.append(F.when(span / step <= F.lit(40.0), step))
    return F.when(span <= 0, F.lit(1.0)).otherwise(F.least(*candidates))


def metric_histogram(winsorized: DataFrame) -> DataFrame:
    """Histogram of capped values: step 1 for transit days, a nice step of at most 40 bins otherwise.

    The last bin is closed: the maximum, when it sits on a bin edge above the minimum, is
    counted in the bin below. Per-metric bounds are a three-row table.
    """
    bounds = winsorized.groupBy("metric").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    bounds = bounds.withColumn(
        "step", F.when(F.col("metric") == "transit_days", F.lit(1.0)).otherwise(_nice_step(F.col("hi") - F.col("lo"))))
    v, step = F.col("value"), F.col("step")
    start = step * F.floor(v / step)
    on_last_edge = (v == F.col("hi")) & (F.col("hi") > F.col("lo")) & (start == v)
    binned = winsorized.join(F.broadcast(bounds), "metric").select(
        "metric", "step", F.when(on_last_edge, start - step).otherwise(start).alias("bin_start"))
    return (binned.groupBy("metric", "bin_start", "step").agg(F.count(F.lit(1)).alias("shipments"))
            .select("metric", "bin_start", (F.col("bin_start") + F.col("step")).alias("bin_end"), "shipments"))


def _sql_nice_step(span: str) -> str:
    k = f"floor(log10(({span}) / 40.0))"
    cands = [f"CASE WHEN ({span}) / ({c} * pow(10.0, {k} + {j})) <= 40.0 THEN {c} * pow(10.0, {k} + {j}) END"
             for j in (-1, 0, 1) for c in ("1.0", "2.0", "5.0")]
    return f"(CASE WHEN ({span}) <= 0 THEN 1.0 ELSE least({', '.join(cands)}) END)"


METRIC_HISTOGRAM_SQL = over_current(f"""
SELECT metric, bin_start, bin_start + step AS bin_end, count(*) AS shipments
FROM (SELECT w.metric, b.step,
             CASE WHEN w.value = b.hi AND b.hi > b.lo AND b.step * floor(w.value / b.step) = w.value
                  THEN b.step * floor(w.value / b.step) - b.step
                  ELSE b.step * floor(w.value / b.step) END AS bin_start
      FROM w JOIN (SELECT metric, min(value) AS lo, max(value) AS hi,
                          CASE WHEN metric = 'transit_days' THEN 1.0
                               ELSE {_sql_nice_step('max(value) - min(value)')} END AS step
                   FROM w GROUP BY metric) b USING (metric))
GROUP BY metric, bin_start, step
""", extra_ctes=f"m AS ({_METRIC_ROWS}), w AS ({_WINSORIZED})")
