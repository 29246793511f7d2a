"""Dashboard reports over current shipments: headline figures, filter domains, punctuality
per carrier, and the top-route tables.

Reports use current shipments uncleaned; a caller may first narrow them with
``filter_shipments``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanecast import config
from lanecast.functions.dates import elapsed_days
from lanecast.functions.numeric import round_even
from lanecast.functions.text import clean_label, display_route, strip_ws
from lanecast.operators.quantiles import group_percentiles
from lanecast.operators.sqlparts import sql_clean_label, sql_display_route, sql_round_even, sql_strip
from lanecast.operators.versions import over_current


def kpi_summary(shipments: DataFrame) -> DataFrame:
    """One row of headline figures: count, means, total cost, delivered share, date bounds."""
    delivered = F.lower(strip_ws("status")) == "delivered"
    n = F.count(F.lit(1))
    return shipments.agg(
        n.alias("shipments"),
        F.avg("cost").alias("avg_cost"),
        F.avg("weight_kg").alias("avg_weight_kg"),
        F.avg("transit_days").alias("avg_transit_days"),
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("total_cost"),
        F.when(n > 0, F.lit(100.0) * F.count_if(delivered) / n).alias("delivered_pct"),
        F.min("shipment_date").alias("first_date"),
        F.max("shipment_date").alias("last_date"),
    )


KPI_SUMMARY_SQL = over_current(f"""
SELECT count(*) AS shipments, avg(cost) AS avg_cost, avg(weight_kg) AS avg_weight_kg,
       avg(transit_days) AS avg_transit_days, coalesce(sum(cost), 0) AS total_cost,
       CASE WHEN count(*) > 0 THEN 100.0 * count_if(coalesce(lower({sql_strip('status')}) = 'delivered', false)) / count(*) END
         AS delivered_pct,
       min(shipment_date) AS first_date, max(shipment_date) AS last_date
FROM current
""")


def dimension_domains(shipments: DataFrame) -> DataFrame:
    """Distinct origins, trimmed destinations and carriers with their shipment counts.

    One pass: each row emits its three (dimension, value) pairs and a partially aggregated
    count runs over them.
    """
    pairs = F.explode(F.array(
        F.struct(F.lit("origin_warehouse").alias("dimension"), F.col("origin_warehouse").alias("value")),
        F.struct(F.lit("destination").alias("dimension"), strip_ws("destination").alias("value")),
        F.struct(F.lit("carrier").alias("dimension"), F.col("carrier").alias("value")),
    )).alias("p")
    return (shipments.select(pairs).select("p.*")
            .where(F.col("value").isNotNull() & ~((F.col("dimension") == "destination") & (F.col("value") == "")))
            .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("shipments")))


DIMENSION_DOMAINS_SQL = over_current(f"""
SELECT 'origin_warehouse' AS dimension, origin_warehouse AS value, count(*) AS shipments
FROM current WHERE origin_warehouse IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'destination', {sql_strip('destination')}, count(*) FROM current
WHERE destination IS NOT NULL AND {sql_strip('destination')} <> '' GROUP BY 2
UNION ALL
SELECT 'carrier', carrier, count(*) FROM current WHERE carrier IS NOT NULL GROUP BY 2
""")


def delivery_facts(shipments: DataFrame) -> DataFrame:
    """Actual transit days of rows with both dates and whether they met the planned days."""
    actual = elapsed_days("shipment_date", "delivery_date")
    return (shipments.where(F.col("shipment_date").isNotNull() & F.col("delivery_date").isNotNull())
            .select("shipment_id", "carrier", actual.alias("actual_days"),
                    F.coalesce(actual <= F.col("transit_days"), F.lit(False)).alias("on_time")))


DELIVERY_FACTS_SQL = over_current("""
SELECT shipment_id, carrier, (delivery_date - shipment_date)::INT AS actual_days,
       coalesce((delivery_date - shipment_date) <= transit_days, false) AS on_time
FROM current WHERE shipment_date IS NOT NULL AND delivery_date IS NOT NULL
""")


def carrier_performance(shipments: DataFrame) -> DataFrame:
    """On-time percentage, mean actual days, rows with both dates and total rows per carrier.

    The label is cleaned before grouping, so ' UPS' and 'UPS' are one carrier while 'dhl' and
    'DHL' stay apart. One aggregate with conditional counts replaces an outer join of the
    delivered rows to the totals.
    """
    both = F.col("shipment_date").isNotNull() & F.col("delivery_date").isNotNull()
    actual = elapsed_days("shipment_date", "delivery_date")
    on_time = both & F.coalesce(actual <= F.col("transit_days"), F.lit(False))
    agg = (shipments.groupBy(clean_label("carrier").alias("carrier"))
           .agg(F.count_if(both).alias("with_both_dates"),
                F.count_if(on_time).alias("_on_time"),
                F.sum(F.when(both, actual)).alias("_days"),
                F.count(F.lit(1)).alias("total_shipments")))
    has = F.col("with_both_dates") > 0
    return agg.select(
        "carrier",
        F.when(has, round_even(F.lit(100.0) * F.col("_on_time") / F.col("with_both_dates"), 1))
         .otherwise(F.lit(0.0)).alias("on_time_pct"),
        F.when(has, round_even(F.col("_days") / F.col("with_both_dates"), 2))
         .otherwise(F.lit(0.0)).alias("avg_actual_days"),
        "with_both_dates", "total_shipments")


CARRIER_PERFORMANCE_BODY = f"""
SELECT {sql_clean_label('carrier')} AS carrier,
       count_if(shipment_date IS NOT NULL AND delivery_date IS NOT NULL) AS with_both_dates,
       count_if(shipment_date IS NOT NULL AND delivery_date IS NOT NULL
                AND coalesce((delivery_date - shipment_date) <= transit_days, false)) AS on_time,
       sum(CASE WHEN shipment_date IS NOT NULL AND delivery_date IS NOT NULL
                THEN delivery_date - shipment_date END) AS days,
       count(*) AS total_shipments
FROM current GROUP BY 1
"""

CARRIER_PERFORMANCE_SQL = over_current(f"""
SELECT carrier,
       CASE WHEN with_both_dates > 0 THEN {sql_round_even('100.0 * on_time / with_both_dates', 1)} ELSE 0.0 END
         AS on_time_pct,
       CASE WHEN with_both_dates > 0 THEN {sql_round_even('days / with_both_dates', 2)} ELSE 0.0 END
         AS avg_actual_days,
       with_both_dates, total_shipments
FROM perf
""", extra_ctes=f"perf AS ({CARRIER_PERFORMANCE_BODY})")

# Sort column and direction of each ranking metric.
_RANK_ORDER = {
    "on_time": ("on_time_pct", False),
    "days": ("avg_actual_days", True),
    "volume": ("total_shipments", False),
}


def rank_carriers(performance: DataFrame, metric: str = "on_time") -> DataFrame:
    """Rank the rows of ``carrier_performance`` by on-time rate, mean days or volume.

    Ranks use the rounded values and break ties by carrier label, so they are distinct. The
    input has one row per carrier label, so the global window is small.
    """
    if metric not in _RANK_ORDER:
        raise ValueError(f"metric must be one of {sorted(_RANK_ORDER)}")
    column, ascending = _RANK_ORDER[metric]
    first = F.col(column).asc() if ascending else F.col(column).desc()
    w = Window.orderBy(first, F.col("carrier").asc())
    return performance.select(F.row_number().over(w).alias("rank"), "carrier", "on_time_pct",
                              "avg_actual_days", "with_both_dates", "total_shipments")


RANK_CARRIERS_SQL = over_current(f"""
SELECT row_number() OVER (ORDER BY on_time_pct DESC, carrier ASC)::INT AS rank, carrier, on_time_pct,
       avg_actual_days, with_both_dates, total_shipments
FROM (
  SELECT carrier,
         CASE WHEN with_both_dates > 0 THEN {sql_round_even('100.0 * on_time / with_both_dates', 1)} ELSE 0.0 END
           AS on_time_pct,
         CASE WHEN with_both_dates > 0 THEN {sql_round_even('days / with_both_dates', 2)} ELSE 0.0 END
           AS avg_actual_days,
         with_both_dates, total_shipments
  FROM perf)
""", extra_ctes=f"perf AS ({CARRIER_PERFORMANCE_BODY})")


def route_facts(shipments: DataFrame) -> DataFrame:
    """Display route label and delay flag of every shipment.

    The delay test lower-cases the status without trimming it, so 'Delayed ' is not delayed.
    """
    return shipments.select(
        "shipment_id",
        display_route("origin_warehouse", "destination").alias("route"),
        F.coalesce(F.lower(F.col("status")) == "delayed", F.lit(False)).alias("is_delayed"),
        "transit_days")


ROUTE_FACTS_SQL = over_current(f"""
SELECT shipment_id, {sql_display_route('origin_warehouse', 'destination')} AS route,
       coalesce(lower(status) = 'delayed', false) AS is_delayed, transit_days
FROM current
""")


def _ranked_top(df: DataFrame, order: list, n: int, columns: list[str]) -> DataFrame:
    """Top ``n`` rows by ``order`` with their rank; the limit runs as a distributed top-k."""
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *columns)


def _check_n(n: int) -> int:
    if not 5 <= n <= 50:
        raise ValueError("n must lie between 5 and 50")
    return n


def top_routes_by_volume(shipments: DataFrame, n: int = config.TOP_ROUTES_DEFAULT) -> DataFrame:
    """The ``n`` routes with the most shipments."""
    counts = route_facts(shipments).groupBy("route").agg(F.count(F.lit(1)).alias("shipments"))
    return _ranked_top(counts, [F.col("shipments").desc(), F.col("route").asc()], _check_n(n),
                       ["route", "shipments"])


TOP_ROUTES_BY_VOLUME_SQL = over_current(f"""
SELECT row_number() OVER (ORDER BY shipments DESC, route ASC)::INT AS rank, route, shipments
FROM (SELECT {sql_display_route('origin_warehouse', 'destination')} AS route, count(*) AS shipments
      FROM current GROUP BY 1)
ORDER BY shipments DESC, route ASC LIMIT 15
""")


def top_routes_by_delay(shipments: DataFrame, n: int = config.TOP_ROUTES_DEFAULT) -> DataFrame:
    """The ``n`` routes with the most delayed shipments, with their delay rate."""
    agg = (route_facts(shipments).groupBy("route")
           .agg(F.count_if("is_delayed").alias("delayed"), F.count(F.lit(1)).alias("shipments"))
           .withColumn("delay_rate", F.col("delayed") / F.col("shipments")))
    order = [F.col("delayed").desc(), F.col("delay_rate").desc(), F.col("route").asc()]
    return _ranked_top(agg, order, _check_n(n), ["route", "delayed", "shipments", "delay_rate"])


TOP_ROUTES_BY_DELAY_SQL = over_current(f"""
SELECT row_number() OVER (ORDER BY delayed DESC, delay_rate DESC, route ASC)::INT AS rank,
       route, delayed, shipments, delay_rate
FROM (SELECT route, count_if(d) AS delayed, count(*) AS shipments, count_if(d) / count(*) AS delay_rate
      FROM (SELECT {sql_display_route('origin_warehouse', 'destination')} AS route,
                   coalesce(lower(status) = 'delayed', false) AS d FROM current)
      GROUP BY route)
ORDER BY delayed DESC, delay_rate DESC, route ASC LIMIT 15
""")


def top_routes_by_transit(shipments: DataFrame, n: int = config.TOP_ROUTES_DEFAULT) -> DataFrame:
    """The ``n`` routes with the slowest median planned transit days; routes without any last."""
    facts = route_facts(shipments)
    routes = facts.select("route").distinct()
    med = group_percentiles(facts, ["route"], "transit_days", [0.5], ["median_transit_days"])
    agg = routes.join(med, "route", "left")
    order = [F.col("median_transit_days").desc_nulls_last(), F.col("route").asc()]
    return _ranked_top(agg, order, _check_n(n), ["route", "median_transit_days"])


TOP_ROUTES_BY_TRANSIT_SQL = over_current(f"""
SELECT row_number() OVER (ORDER BY median_transit_days DESC NULLS LAST, route ASC)::INT AS rank,
       route, median_transit_days
FROM (SELECT {sql_display_route('origin_warehouse', 'destination')} AS route,
             quantile_cont(transit_days, 0.5) AS median_transit_days
      FROM current GROUP BY 1)
ORDER BY median_transit_days DESC NULLS LAST, route ASC LIMIT 15
""")


def carrier_monthly_scorecard(shipments: DataFrame) -> DataFrame:
    """Per carrier label and calendar month: volume, on-time and delayed shares, median unit cost."""
    dated = (shipments.where(F.col("shipment_date").isNotNull())
             .withColumn("carrier", clean_label("carrier"))
             .withColumn("month_start", F.trunc("shipment_date", "month").cast("date")))
    both = F.col("delivery_date").isNotNull()
    actual = elapsed_days("shipment_date", "delivery_date")
    on_time = both & F.coalesce(actual <= F.col("transit_days"), F.lit(False))
    counts = dated.groupBy("carrier", "month_start").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(both).alias("_both"),
        F.count_if(on_time).alias("_on_time"),
        F.count_if(F.lower(F.col("status")) == "delayed").alias("_delayed"))
    valid = dated.where(F.col("cost").isNotNull() & (F.col("weight_kg") > 0) & (F.col("distance_miles") > 0))
    unit = valid.withColumn("_u", F.col("cost") / (F.col("weight_kg") * F.col("distance_miles")))
    med = group_percentiles(unit, ["carrier", "month_start"], "_u", [0.5], ["median_cost_per_kg_mile"])
    return (counts.join(med, ["carrier", "month_start"], "left")
            .select("carrier", "month_start", "shipments",
                    F.when(F.col("_both") > 0, F.lit(100.0) * F.col("_on_time") / F.col("_both")).alias("on_time_pct"),
                    (F.lit(100.0) * F.col("_delayed") / F.col("shipments")).alias("delayed_pct"),
                    "median_cost_per_kg_mile"))


CARRIER_MONTHLY_SCORECARD_SQL = over_current(f"""
SELECT {sql_clean_label('carrier')} AS carrier, date_trunc('month', shipment_date)::DATE AS month_start,
       count(*) AS shipments,
       CASE WHEN count_if(delivery_date IS NOT NULL) > 0 THEN
         100.0 * count_if(delivery_date IS NOT NULL
                          AND coalesce(delivery_date - shipment_date <= transit_days, false))
         / count_if(delivery_date IS NOT NULL) END AS on_time_pct,
       100.0 * count_if(coalesce(lower(status) = 'delayed', false)) / count(*) AS delayed_pct,
       quantile_cont(CASE WHEN cost IS NOT NULL AND weight_kg > 0 AND distance_miles > 0
                          THEN cost / (weight_kg * distance_miles) END, 0.5) AS median_cost_per_kg_mile
FROM current WHERE shipment_date IS NOT NULL GROUP BY 1, 2
""")
