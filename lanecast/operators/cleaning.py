"""Cleaning of current shipments for model training, and the per-carrier quality profile.

Order of ``clean_training_rows``: drop rows without cost, fill distance and weight with the
carrier's median, fill origin and destination with the carrier's most frequent value, trim
global cost outliers at the Tukey fences, then cap DHL costs at DHL's own upper fence.
Carrier groups are labels exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast import config
from lanecast.operators.quantiles import global_percentiles, group_percentiles
from lanecast.operators.versions import over_current
from lanecast.session import materialize
from lanecast.sources.tables import SHIPMENT_COLUMNS


def with_cost(shipments: DataFrame) -> DataFrame:
    """Rows that carry the cost target."""
    return shipments.where(F.col("cost").isNotNull())


def impute_carrier_medians(shipments: DataFrame, columns=("distance_miles", "weight_kg")) -> DataFrame:
    """Fill NULLs of ``columns`` with the median of the same carrier's non-NULL values.

    All columns share one percentile pass over (carrier, column, value) rows. Rows without a
    carrier and groups without any value keep NULL. The median table has one row per carrier
    and column.
    """
    long = shipments.where(F.col("carrier").isNotNull()).select(
        "carrier", F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in columns]))
        .alias("p")).select("carrier", "p.column", "p.v")
    med = group_percentiles(long, ["carrier", "column"], "v", [0.5], ["median"])
    wide = med.groupBy("carrier").agg(*[F.max(F.when(F.col("column") == c, F.col("median"))).alias(f"_m_{c}")
                                        for c in columns])
    joined = shipments.join(wide, "carrier", "left")
    out = joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_m_{c}")) for c in columns})
    return out.select(*shipments.columns)


def impute_carrier_modes(shipments: DataFrame, columns=("origin_warehouse", "destination")) -> DataFrame:
    """Fill NULLs of ``columns`` with the carrier's most frequent value (ties to the smallest),
    then label remaining NULL carriers, origins and destinations 'Unknown'.

    Counting (carrier, column, value) triples aggregates map-side, and ``min_by`` over
    (-count, value) picks the mode per group without sorting a group in one task.
    """
    long = shipments.where(F.col("carrier").isNotNull()).select(
        "carrier", F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in columns]))
        .alias("p")).select("carrier", "p.column", "p.v").where(F.col("v").isNotNull())
    counts = long.groupBy("carrier", "column", "v").agg(F.count(F.lit(1)).alias("n"))
    modes = counts.groupBy("carrier", "column").agg(F.min_by("v", F.struct(-F.col("n"), F.col("v"))).alias("mode"))
    wide = modes.groupBy("carrier").agg(*[F.max(F.when(F.col("column") == c, F.col("mode"))).alias(f"_m_{c}")
                                          for c in columns])
    out = shipments.join(wide, "carrier", "left").withColumns(
        {c: F.coalesce(F.col(c), F.col(f"_m_{c}")) for c in columns})
    unknown = F.lit(config.UNKNOWN)
    out = out.withColumns({c: F.coalesce(F.col(c), unknown) for c in {"carrier", *columns}})
    return out.select(*shipments.columns)


def cost_fences(shipments: DataFrame, k: float = 1.5) -> DataFrame:
    """One-row table of Q1 - k·IQR and Q3 + k·IQR of all costs, attached to rows as scalars."""
    q = global_percentiles(shipments, "cost", [0.25, 0.75], ["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select((F.col("q1") - F.lit(k) * iqr).alias("lower_bound"),
                    (F.col("q3") + F.lit(k) * iqr).alias("upper_bound"))


def trim_cost_iqr(shipments: DataFrame, k: float = 1.5) -> DataFrame:
    """Rows whose cost lies within the global Tukey fences, with the fences attached."""
    fences = cost_fences(shipments, k)
    lower = fences.select("lower_bound").scalar()
    upper = fences.select("upper_bound").scalar()
    return (shipments.withColumns({"lower_bound": lower, "upper_bound": upper})
            .where((F.col("cost") >= F.col("lower_bound")) & (F.col("cost") <= F.col("upper_bound"))))


def cap_dhl_cost(shipments: DataFrame, k: float = 3.0, carrier: str = config.DHL) -> DataFrame:
    """Cap the segment's costs at its own Q3 + k·IQR; other rows and lower values are unchanged."""
    seg = shipments.where(F.col("carrier") == carrier)
    q = global_percentiles(seg, "cost", [0.25, 0.75], ["q1", "q3"])
    cap = q.select((F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias("_cap")).scalar()
    over = (F.col("carrier") == carrier) & F.col("_cap").isNotNull() & (F.col("cost") > F.col("_cap"))
    return (shipments.withColumn("_cap", cap)
            .withColumn("capped", F.coalesce(over, F.lit(False)))
            .withColumn("cost", F.when(F.col("capped"), F.col("_cap")).otherwise(F.col("cost")))
            .drop("_cap"))


def clean_training_rows(shipments: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Training rows from current shipments, in the documented cleaning order.

    Each statistic (medians, modes, fences, cap) reads the previous step's rows, but every step
    only adds small per-carrier or one-row tables to the priced rows. With ``checkpoint`` the
    priced rows are written once to the shared checkpoint folder and each statistic is a
    column-pruned scan of that table with the earlier small tables joined on; no copy is written
    between steps. The cleaned rows are written once more at the end, so jobs that read them
    several times never re-run the statistics.
    """
    keep = materialize if checkpoint else (lambda df: df)
    rows = keep(with_cost(shipments).select(*SHIPMENT_COLUMNS))
    rows = impute_carrier_modes(impute_carrier_medians(rows))
    rows = trim_cost_iqr(rows).drop("lower_bound", "upper_bound")
    rows = cap_dhl_cost(rows).drop("capped")
    return keep(rows.select(*SHIPMENT_COLUMNS))


def carrier_data_quality(shipments: DataFrame) -> DataFrame:
    """Per carrier label as stored: rows, missing counts and shares, and value ranges."""
    label = F.coalesce(F.col("carrier"), F.lit(config.UNKNOWN)).alias("carrier")
    n = F.count(F.lit(1))
    missing = {"distance": "distance_miles", "weight": "weight_kg", "origin": "origin_warehouse",
               "destination": "destination"}
    aggs = [n.alias("rows")]
    for short, c in missing.items():
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"missing_{short}"))
    for short, c in (("distance", "distance_miles"), ("weight", "weight_kg"), ("cost", "cost")):
        aggs += [F.min(c).alias(f"min_{short}"), F.max(c).alias(f"max_{short}")]
    agg = shipments.groupBy(label).agg(*aggs)
    cols = ["carrier", "rows"]
    for short in missing:
        cols += [f"missing_{short}",
                 (F.lit(100.0) * F.col(f"missing_{short}") / F.col("rows")).alias(f"pct_missing_{short}")]
    cols += [f"{b}_{s}" for s in ("distance", "weight", "cost") for b in ("min", "max")]
    return agg.select(*cols)


CARRIER_DATA_QUALITY_SQL = over_current("""
SELECT coalesce(carrier, 'Unknown') AS carrier, count(*) AS rows,
       count_if(distance_miles IS NULL) AS missing_distance,
       100.0 * count_if(distance_miles IS NULL) / count(*) AS pct_missing_distance,
       count_if(weight_kg IS NULL) AS missing_weight,
       100.0 * count_if(weight_kg IS NULL) / count(*) AS pct_missing_weight,
       count_if(origin_warehouse IS NULL) AS missing_origin,
       100.0 * count_if(origin_warehouse IS NULL) / count(*) AS pct_missing_origin,
       count_if(destination IS NULL) AS missing_destination,
       100.0 * count_if(destination IS NULL) / count(*) AS pct_missing_destination,
       min(distance_miles) AS min_distance, max(distance_miles) AS max_distance,
       min(weight_kg) AS min_weight, max(weight_kg) AS max_weight,
       min(cost) AS min_cost, max(cost) AS max_cost
FROM current GROUP BY 1
""")

# DuckDB text of each cleaning step, chained as CTEs over ``current``.
_SQL_STEP1 = "SELECT * FROM current WHERE cost IS NOT NULL"
_SQL_MEDIANS = """
SELECT carrier, quantile_cont(distance_miles, 0.5) AS md, quantile_cont(weight_kg, 0.5) AS mw
FROM s1 WHERE carrier IS NOT NULL GROUP BY carrier
"""
_SQL_STEP2 = """
SELECT s1.* REPLACE (coalesce(s1.distance_miles, m.md) AS distance_miles, coalesce(s1.weight_kg, m.mw) AS weight_kg)
FROM s1 LEFT JOIN med m ON s1.carrier = m.carrier
"""
_SQL_MODES = """
SELECT carrier, col, arg_min(v, (-n, v)) AS mode FROM (
  SELECT carrier, 'o' AS col, origin_warehouse AS v, count(*) AS n FROM s2
  WHERE carrier IS NOT NULL AND origin_warehouse IS NOT NULL GROUP BY 1, 3
  UNION ALL
  SELECT carrier, 'd', destination, count(*) FROM s2
  WHERE carrier IS NOT NULL AND destination IS NOT NULL GROUP BY 1, 3)
GROUP BY 1, 2
"""
_SQL_STEP3 = """
SELECT s2.* REPLACE (
  coalesce(s2.carrier, 'Unknown') AS carrier,
  coalesce(s2.origin_warehouse, mo.mode, 'Unknown') AS origin_warehouse,
  coalesce(s2.destination, md.mode, 'Unknown') AS destination)
FROM s2 LEFT JOIN modes mo ON mo.carrier = s2.carrier AND mo.col = 'o'
        LEFT JOIN modes md ON md.carrier = s2.carrier AND md.col = 'd'
"""
_SQL_FENCES = """
SELECT quantile_cont(cost, 0.25) - 1.5 * (quantile_cont(cost, 0.75) - quantile_cont(cost, 0.25)) AS lower_bound,
       quantile_cont(cost, 0.75) + 1.5 * (quantile_cont(cost, 0.75) - quantile_cont(cost, 0.25)) AS upper_bound
FROM s3
"""
_SQL_STEP4 = "SELECT s3.*, f.lower_bound, f.upper_bound FROM s3, fences f WHERE s3.cost BETWEEN f.lower_bound AND f.upper_bound"
_SQL_DHL_CAP = """
SELECT quantile_cont(cost, 0.75) + 3.0 * (quantile_cont(cost, 0.75) - quantile_cont(cost, 0.25)) AS cap
FROM s4 WHERE carrier = 'DHL'
"""
_SQL_STEP5 = f"""
SELECT shipment_id, origin_warehouse, destination, carrier, shipment_date, delivery_date, weight_kg,
       CASE WHEN carrier = 'DHL' AND cost > c.cap THEN c.cap ELSE cost END AS cost,
       status, distance_miles, transit_days
FROM s4, dhlcap c
"""

CLEAN_ROWS_CTES = (f"s1 AS ({_SQL_STEP1}), med AS ({_SQL_MEDIANS}), s2 AS ({_SQL_STEP2}), "
                   f"modes AS ({_SQL_MODES}), s3 AS ({_SQL_STEP3}), fences AS ({_SQL_FENCES}), "
                   f"s4 AS ({_SQL_STEP4}), dhlcap AS ({_SQL_DHL_CAP}), clean AS ({_SQL_STEP5})")

CLEAN_TRAINING_ROWS_SQL = over_current("SELECT * FROM clean", extra_ctes=CLEAN_ROWS_CTES)

IMPUTE_CARRIER_MEDIANS_SQL = over_current(
    "SELECT shipment_id, carrier, distance_miles, weight_kg FROM s2",
    extra_ctes=f"s1 AS ({_SQL_STEP1}), med AS ({_SQL_MEDIANS}), s2 AS ({_SQL_STEP2})")

IMPUTE_CARRIER_MODES_SQL = over_current(
    "SELECT shipment_id, carrier, origin_warehouse, destination FROM s3",
    extra_ctes=f"s2 AS ({_SQL_STEP1}), modes AS ({_SQL_MODES}), s3 AS ({_SQL_STEP3})")

TRIM_COST_IQR_SQL = over_current(
    "SELECT shipment_id, cost, lower_bound, upper_bound FROM s4",
    extra_ctes=f"s3 AS ({_SQL_STEP1}), fences AS ({_SQL_FENCES}), s4 AS ({_SQL_STEP4})")

CAP_DHL_COST_SQL = over_current("""
SELECT shipment_id, carrier, CASE WHEN carrier = 'DHL' AND cost > c.cap THEN c.cap ELSE cost END AS cost,
       coalesce(carrier = 'DHL' AND cost > c.cap, false) AS capped
FROM s4, dhlcap c
""", extra_ctes=f"s4 AS ({_SQL_STEP1}), dhlcap AS ({_SQL_DHL_CAP})")
