"""Unit cost and transit pace over the calendar: per-row measures, monthly and weekly medians,
robust display ranges and the continuous position of a day in its year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanecast import config
from lanecast.functions.dates import month_position, short_month_day, short_month_name, week_start_tuesday
from lanecast.functions.text import strip_ws
from lanecast.operators.quantiles import global_percentiles, group_percentiles
from lanecast.operators.sqlparts import sql_strip
from lanecast.operators.versions import over_current


def cost_per_kg_mile(shipments: DataFrame) -> DataFrame:
    """Dollars per kilogram-mile of dated rows with a cost and positive weight and distance."""
    valid = (F.col("shipment_date").isNotNull() & F.col("cost").isNotNull()
             & (F.col("weight_kg") > 0) & (F.col("distance_miles") > 0))
    return shipments.where(valid).select(
        "shipment_id", "shipment_date",
        (F.col("cost") / (F.col("weight_kg") * F.col("distance_miles"))).alias("cost_per_kg_mile"))


_UNIT_COST_ROWS = """
SELECT shipment_id, shipment_date, cost / (weight_kg * distance_miles) AS v FROM current
WHERE shipment_date IS NOT NULL AND cost IS NOT NULL AND weight_kg > 0 AND distance_miles > 0
"""

COST_PER_KG_MILE_SQL = over_current(
    "SELECT shipment_id, shipment_date, v AS cost_per_kg_mile FROM unit",
    extra_ctes=f"unit AS ({_UNIT_COST_ROWS})")


def cost_by_month(shipments: DataFrame) -> DataFrame:
    """Median unit cost by month of the year, years pooled; months without rows have no row."""
    unit = cost_per_kg_mile(shipments).withColumn("month", F.month("shipment_date"))
    med = group_percentiles(unit, ["month"], "cost_per_kg_mile", [0.5], ["median_cost_per_kg_mile"],
                            count_name="rows")
    return med.select("month", "median_cost_per_kg_mile", "rows")


COST_BY_MONTH_SQL = over_current("""
SELECT month(shipment_date)::INT AS month, quantile_cont(v, 0.5) AS median_cost_per_kg_mile, count(*) AS rows
FROM unit GROUP BY 1
""", extra_ctes=f"unit AS ({_UNIT_COST_ROWS})")


def cost_by_week(shipments: DataFrame) -> DataFrame:
    """Median unit cost per Tuesday-to-Monday week, observed weeks numbered from 1."""
    unit = cost_per_kg_mile(shipments).withColumn("week_start", week_start_tuesday("shipment_date"))
    weeks = group_percentiles(unit, ["week_start"], "cost_per_kg_mile", [0.5], ["median_cost_per_kg_mile"], count_name="rows")
    # One row per observed week, so the global window over weeks stays small.
    return weeks.select(
        "week_start",
        F.dense_rank().over(Window.orderBy("week_start")).alias("week_index"),
        short_month_day("week_start").alias("week_label"),
        "median_cost_per_kg_mile", "rows")


_WEEK_START_SQL = "(shipment_date - ((dayofweek(shipment_date) + 5) % 7)::INT)"

_COST_BY_WEEK_BODY = f"""
SELECT week_start, dense_rank() OVER (ORDER BY week_start)::INT AS week_index,
       strftime(week_start, '%b %d') AS week_label, median_cost_per_kg_mile, rows
FROM (SELECT {_WEEK_START_SQL} AS week_start, quantile_cont(v, 0.5) AS median_cost_per_kg_mile,
             count(*) AS rows FROM unit GROUP BY 1)
"""

COST_BY_WEEK_SQL = over_current(_COST_BY_WEEK_BODY, extra_ctes=f"unit AS ({_UNIT_COST_ROWS})")


def cost_seasonality(shipments: DataFrame,
                     weekly_span_days: int = config.WEEKLY_SPAN_DAYS) -> DataFrame:
    """Weekly unit-cost series for spans under ``weekly_span_days`` days, else by month of year.

    The span comes from the valid rows themselves. A one-row min/max aggregate decides which
    plan runs, so only one of the two series is computed.
    """
    unit = cost_per_kg_mile(shipments)
    bounds = unit.agg(F.min("shipment_date").alias("lo"), F.max("shipment_date").alias("hi")).first()
    if bounds["lo"] is None:
        return unit.sparkSession.createDataFrame(
            [], "grain string, period int, period_start date, median_cost_per_kg_mile double")
    span = (bounds["hi"] - bounds["lo"]).days
    if span < weekly_span_days:
        weeks = cost_by_week(shipments)
        return weeks.select(F.lit("week").alias("grain"), F.col("week_index").alias("period"),
                            F.col("week_start").alias("period_start"), "median_cost_per_kg_mile")
    months = cost_by_month(shipments)
    return months.select(F.lit("month").alias("grain"), F.col("month").alias("period"),
                         F.lit(None).cast("date").alias("period_start"), "median_cost_per_kg_mile")


COST_SEASONALITY_SQL = over_current(f"""
SELECT 'week' AS grain, week_index AS period, week_start AS period_start, median_cost_per_kg_mile
FROM ({_COST_BY_WEEK_BODY}) WHERE (SELECT max(shipment_date) - min(shipment_date) FROM unit) < 92
UNION ALL
SELECT 'month', month(shipment_date)::INT, NULL::DATE, quantile_cont(v, 0.5) FROM unit
WHERE (SELECT max(shipment_date) - min(shipment_date) FROM unit) >= 92
GROUP BY 2
""", extra_ctes=f"unit AS ({_UNIT_COST_ROWS})")


def transit_per_mile(shipments: DataFrame) -> DataFrame:
    """Planned transit days per mile of dated rows with transit days and positive distance."""
    valid = (F.col("shipment_date").isNotNull() & F.col("transit_days").isNotNull()
             & (F.col("distance_miles") > 0))
    return shipments.where(valid).select(
        "shipment_id", "shipment_date", (F.col("transit_days") / F.col("distance_miles")).alias("days_per_mile"))


_PACE_ROWS = """
SELECT shipment_id, shipment_date, transit_days / distance_miles AS v FROM current
WHERE shipment_date IS NOT NULL AND transit_days IS NOT NULL AND distance_miles > 0
"""

TRANSIT_PER_MILE_SQL = over_current("SELECT shipment_id, shipment_date, v AS days_per_mile FROM pace",
                                    extra_ctes=f"pace AS ({_PACE_ROWS})")


def transit_seasonality(shipments: DataFrame) -> DataFrame:
    """Median transit days per mile by month of the year, years pooled; never weekly."""
    pace = transit_per_mile(shipments).withColumn("month", F.month("shipment_date"))
    med = group_percentiles(pace, ["month"], "days_per_mile", [0.5], ["median_days_per_mile"],
                            count_name="rows")
    return med.select("month", "median_days_per_mile", "rows")


TRANSIT_SEASONALITY_SQL = over_current("""
SELECT month(shipment_date)::INT AS month, quantile_cont(v, 0.5) AS median_days_per_mile, count(*) AS rows
FROM pace GROUP BY 1
""", extra_ctes=f"pace AS ({_PACE_ROWS})")


def robust_range(shipments: DataFrame) -> DataFrame:
    """Display range [max(0, 0.9·p5), 1.1·p95] of unit cost and of transit days per mile."""
    unit = cost_per_kg_mile(shipments).select(F.lit("cost_per_kg_mile").alias("metric"),
                                              F.col("cost_per_kg_mile").alias("v"))
    pace = transit_per_mile(shipments).select(F.lit("days_per_mile").alias("metric"),
                                              F.col("days_per_mile").alias("v"))
    spark = shipments.sparkSession
    metrics = spark.createDataFrame([("cost_per_kg_mile",), ("days_per_mile",)], "metric string")
    pct = group_percentiles(unit.unionByName(pace), ["metric"], "v", [0.05, 0.95], ["p5", "p95"])
    ok = F.col("p5").isNotNull() & F.col("p95").isNotNull() & (F.col("p5") < F.col("p95"))
    return (metrics.join(pct, "metric", "left")
            .select("metric", "p5", "p95",
                    F.when(ok, F.greatest(F.lit(0.0), F.lit(0.9) * F.col("p5"))).alias("low"),
                    F.when(ok, F.lit(1.1) * F.col("p95")).alias("high")))


ROBUST_RANGE_SQL = over_current("""
SELECT metric, p5, p95,
       CASE WHEN p5 < p95 THEN greatest(0.0, 0.9 * p5) END AS low,
       CASE WHEN p5 < p95 THEN 1.1 * p95 END AS high
FROM (SELECT 'cost_per_kg_mile' AS metric, quantile_cont(v, 0.05) AS p5, quantile_cont(v, 0.95) AS p95 FROM unit
      UNION ALL
      SELECT 'days_per_mile', quantile_cont(v, 0.05), quantile_cont(v, 0.95) FROM pace)
""", extra_ctes=f"unit AS ({_UNIT_COST_ROWS}), pace AS ({_PACE_ROWS})")


def season_position(shipments: DataFrame) -> DataFrame:
    """Continuous month position in the year and the short month name of every dated row."""
    return shipments.where(F.col("shipment_date").isNotNull()).select(
        "shipment_id", month_position("shipment_date").alias("month_position"),
        short_month_name("shipment_date").alias("month_name"))


SEASON_POSITION_SQL = over_current("""
SELECT shipment_id,
       month(shipment_date) + (day(shipment_date) - 0.5) / day(last_day(shipment_date)) - 0.5 AS month_position,
       strftime(shipment_date, '%b') AS month_name
FROM current WHERE shipment_date IS NOT NULL
""")


def unit_cost_quantiles(shipments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of unit cost per carrier label and month of the year.

    For tables too large for exact quantiles: ``percentile_approx`` keeps a bounded sketch per
    group, merged map-side, and answers with values of the group whose rank error is at most
    n / ``accuracy``.
    """
    unit = (shipments.where(F.col("shipment_date").isNotNull() & F.col("cost").isNotNull()
                            & (F.col("weight_kg") > 0) & (F.col("distance_miles") > 0))
            .select(F.coalesce(F.col("carrier"), F.lit(config.UNKNOWN)).alias("carrier"),
                    F.month("shipment_date").alias("month"),
                    (F.col("cost") / (F.col("weight_kg") * F.col("distance_miles"))).alias("v")))
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    return unit.groupBy("carrier", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("v", probs, accuracy).alias("_q")).select(
        "carrier", "month", "rows",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(["p05", "p25", "p50", "p75", "p95"])])


_LANE_KEYS = ["origin_warehouse", "destination", "carrier"]


def lane_cost_index(shipments: DataFrame, min_shipments: int = config.LANE_INDEX_MIN_SHIPMENTS) -> DataFrame:
    """Monthly median unit cost per lane and carrier, indexed to the lane's base month.

    A lane is a warehouse and a trimmed destination; rows without either end or without a carrier
    have no lane. Only calendar months with at least ``min_shipments`` priced rows count, and the
    base month is the earliest of them, so ``cost_index`` is 100 on the base month and tracks
    price movements from there (NULL when the base median is 0). The medians are one grouped
    percentile pass; the base lookup is a window over the per-month rows, partitioned by lane.
    """
    dest = strip_ws("destination")
    valid = (F.col("shipment_date").isNotNull() & F.col("cost").isNotNull() & (F.col("weight_kg") > 0)
             & (F.col("distance_miles") > 0) & F.col("origin_warehouse").isNotNull() & F.col("carrier").isNotNull()
             & (dest != ""))
    unit = shipments.where(valid).select(
        "origin_warehouse", dest.alias("destination"), "carrier", F.trunc("shipment_date", "month").alias("month"),
        (F.col("cost") / (F.col("weight_kg") * F.col("distance_miles"))).alias("cost_per_kg_mile"))
    monthly = group_percentiles(unit, [*_LANE_KEYS, "month"],
                                "cost_per_kg_mile", [0.5], ["median_cost_per_kg_mile"],
                                count_name="shipments").where(F.col("shipments") >= min_shipments)
    lane = Window.partitionBy(*_LANE_KEYS)
    based = monthly.select(*_LANE_KEYS, "month", "shipments", "median_cost_per_kg_mile",
                           F.min("month").over(lane).alias("base_month"),
                           F.min_by("median_cost_per_kg_mile", "month").over(lane).alias("_base"))
    return based.select(
        *_LANE_KEYS, "month", "shipments", "median_cost_per_kg_mile", "base_month",
        F.when(F.col("_base") != 0, F.lit(100.0) * F.col("median_cost_per_kg_mile") / F.col("_base"))
        .alias("cost_index"))


LANE_COST_INDEX_SQL = over_current(f"""
SELECT origin_warehouse, destination, carrier, month, shipments, median_cost_per_kg_mile,
       min(month) OVER lane AS base_month,
       CASE WHEN arg_min(median_cost_per_kg_mile, month) OVER lane <> 0
            THEN 100.0 * median_cost_per_kg_mile / arg_min(median_cost_per_kg_mile, month) OVER lane END AS cost_index
FROM (SELECT origin_warehouse, destination, carrier, date_trunc('month', shipment_date)::DATE AS month,
             count(*) AS shipments, quantile_cont(v, 0.5) AS median_cost_per_kg_mile
      FROM unit GROUP BY ALL HAVING count(*) >= {config.LANE_INDEX_MIN_SHIPMENTS})
WINDOW lane AS (PARTITION BY origin_warehouse, destination, carrier)
""", extra_ctes=f"""unit AS (
SELECT origin_warehouse, {sql_strip('destination')} AS destination, carrier, shipment_date,
       cost / (weight_kg * distance_miles) AS v
FROM current
WHERE shipment_date IS NOT NULL AND cost IS NOT NULL AND weight_kg > 0 AND distance_miles > 0
  AND origin_warehouse IS NOT NULL AND carrier IS NOT NULL AND {sql_strip('destination')} <> '')""")
