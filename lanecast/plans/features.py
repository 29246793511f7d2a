"""Model features of shipment rows, shared by training and quoting.

Every feature is a built-in column expression, so a whole feature table is one projection
inside a single code-generated stage. Flags are 0/1 integers; a comparison with a missing
value gives 0, and products with a missing value stay missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast import config
from lanecast.functions.numeric import flag, right_closed_tier
from lanecast.functions.text import model_route

CALENDAR_CARRIER_COLUMNS = (
    "month", "day_of_week", "day_of_month", "is_weekend", "is_holiday_season", "is_dhl", "is_usps",
    "is_ups", "is_fedex", "dhl_distance", "usps_distance", "dhl_weight", "usps_weight", "dhl_weekend",
    "dhl_holiday")

DHL_TIER_COLUMNS = (
    "dhl_distance_tier", "dhl_weight_tier", "dhl_distance_tier_detailed", "dhl_weight_tier_detailed",
    "dhl_very_long_distance", "dhl_heavy_package", "dhl_very_heavy_package", "dhl_distance_squared",
    "dhl_weight_distance")

ROUTE_NUMERIC_COLUMNS = ("is_problem_route", "problem_route_distance", "is_long_distance_dhl", "dhl_long_distance")

# Numeric model inputs, in vector order: raw measures, route count, then the derived features.
BASE_NUMERIC_FEATURES = ("distance_miles", "weight_kg", "carrier_route_count",
                         *CALENDAR_CARRIER_COLUMNS, *DHL_TIER_COLUMNS, *ROUTE_NUMERIC_COLUMNS)
DAY_MEAN_FEATURES = ("days_mean_carrier", "days_mean_route", "days_mean_carrier_route")


def calendar_carrier_exprs() -> dict[str, F.Column]:
    d = F.col("shipment_date")
    has = d.isNotNull()
    month = F.when(has, F.month(d)).otherwise(F.lit(0))
    weekend = flag(has & (F.weekday(d) >= 5))
    holiday = flag(has & F.month(d).isin(11, 12))
    carrier = F.col("carrier")
    is_dhl, is_usps = flag(carrier == "DHL"), flag(carrier == "USPS")
    return {
        "month": month,
        "day_of_week": F.when(has, F.weekday(d)).otherwise(F.lit(0)),
        "day_of_month": F.when(has, F.dayofmonth(d)).otherwise(F.lit(0)),
        "is_weekend": weekend,
        "is_holiday_season": holiday,
        "is_dhl": is_dhl,
        "is_usps": is_usps,
        "is_ups": flag(carrier == "UPS"),
        "is_fedex": flag(carrier == "FedEx"),
        "dhl_distance": is_dhl * F.col("distance_miles"),
        "usps_distance": is_usps * F.col("distance_miles"),
        "dhl_weight": is_dhl * F.col("weight_kg"),
        "usps_weight": is_usps * F.col("weight_kg"),
        "dhl_weekend": is_dhl * weekend,
        "dhl_holiday": is_dhl * holiday,
    }


def dhl_tier_exprs(carrier: str = config.DHL) -> dict[str, F.Column]:
    is_dhl_cond = F.col("carrier") == carrier
    is_dhl = flag(is_dhl_cond)
    miles, kg = F.col("distance_miles"), F.col("weight_kg")
    return {
        "dhl_distance_tier": right_closed_tier(miles, config.DHL_DISTANCE_EDGES, is_dhl_cond),
        "dhl_weight_tier": right_closed_tier(kg, config.DHL_WEIGHT_EDGES, is_dhl_cond),
        "dhl_distance_tier_detailed": right_closed_tier(miles, config.DHL_DISTANCE_EDGES_DETAILED, is_dhl_cond),
        "dhl_weight_tier_detailed": right_closed_tier(kg, config.DHL_WEIGHT_EDGES_DETAILED, is_dhl_cond),
        "dhl_very_long_distance": flag(is_dhl_cond & (miles > config.DHL_VERY_LONG_MILES)),
        "dhl_heavy_package": flag(is_dhl_cond & (kg > config.DHL_HEAVY_KG)),
        "dhl_very_heavy_package": flag(is_dhl_cond & (kg > config.DHL_VERY_HEAVY_KG)),
        "dhl_distance_squared": is_dhl * miles * miles,
        "dhl_weight_distance": is_dhl * kg * miles,
    }


def calendar_carrier_features(rows: DataFrame) -> DataFrame:
    """Calendar parts of the shipment date and carrier indicator features."""
    return rows.select("shipment_id", *[e.alias(n) for n, e in calendar_carrier_exprs().items()])


def dhl_tier_features(rows: DataFrame) -> DataFrame:
    """DHL distance and weight tiers and the DHL long, heavy and squared-distance features."""
    return rows.select("shipment_id", *[e.alias(n) for n, e in dhl_tier_exprs().items()])


def with_route(rows: DataFrame, route_rules: DataFrame) -> DataFrame:
    """Attach the model route key and the problem-route flag (route_rules is a small dimension)."""
    rules = route_rules.select("route", F.lit(1).alias("_rule"))
    return (rows.withColumn("route", model_route("origin_warehouse", "destination"))
            .join(rules, "route", "left")
            .withColumn("is_problem_route", F.coalesce(F.col("_rule"), F.lit(0))).drop("_rule"))


def route_exprs(carrier: str = config.DHL) -> dict[str, F.Column]:
    long_dhl = flag((F.col("carrier") == carrier) & (F.col("distance_miles") > config.DHL_LONG_DISTANCE_MILES))
    return {
        "problem_route_distance": F.col("is_problem_route") * F.col("distance_miles"),
        "is_long_distance_dhl": long_dhl,
        "dhl_long_distance": long_dhl,
    }


def route_features(rows: DataFrame, route_rules: DataFrame) -> DataFrame:
    """Model route key, problem-route flag and distance, and the DHL long-distance flags."""
    routed = with_route(rows, route_rules)
    return routed.select("shipment_id", "route", "is_problem_route",
                         *[e.alias(n) for n, e in route_exprs().items()])


def model_features(rows: DataFrame, route_rules: DataFrame) -> DataFrame:
    """All derived features next to the row's own columns, in one projection after the rule join."""
    routed = with_route(rows, route_rules)
    exprs = {**calendar_carrier_exprs(), **dhl_tier_exprs(), **route_exprs()}
    return routed.withColumns(exprs)


def _sql_flag(cond: str) -> str:
    return f"(CASE WHEN {cond} THEN 1 ELSE 0 END)"


def _sql_tier(v: str, edges: tuple) -> str:
    arms = " ".join(f"WHEN {v} > {edges[i]} AND {v} <= {edges[i + 1]} THEN {i}" for i in range(len(edges) - 1))
    return f"(CASE WHEN carrier = 'DHL' AND {v} IS NOT NULL THEN (CASE {arms} ELSE 0 END) ELSE 0 END)"


# DuckDB text of every derived feature over a table with the cleaned shipment columns.
FEATURE_SELECT_SQL = f"""
  CASE WHEN shipment_date IS NULL THEN 0 ELSE month(shipment_date) END AS month,
  CASE WHEN shipment_date IS NULL THEN 0 ELSE isodow(shipment_date) - 1 END AS day_of_week,
  CASE WHEN shipment_date IS NULL THEN 0 ELSE day(shipment_date) END AS day_of_month,
  {_sql_flag("isodow(shipment_date) >= 6")} AS is_weekend,
  {_sql_flag("month(shipment_date) IN (11, 12)")} AS is_holiday_season,
  {_sql_flag("carrier = 'DHL'")} AS is_dhl, {_sql_flag("carrier = 'USPS'")} AS is_usps,
  {_sql_flag("carrier = 'UPS'")} AS is_ups, {_sql_flag("carrier = 'FedEx'")} AS is_fedex,
  {_sql_flag("carrier = 'DHL'")} * distance_miles AS dhl_distance,
  {_sql_flag("carrier = 'USPS'")} * distance_miles AS usps_distance,
  {_sql_flag("carrier = 'DHL'")} * weight_kg AS dhl_weight,
  {_sql_flag("carrier = 'USPS'")} * weight_kg AS usps_weight,
  {_sql_flag("carrier = 'DHL'")} * {_sql_flag("isodow(shipment_date) >= 6")} AS dhl_weekend,
  {_sql_flag("carrier = 'DHL'")} * {_sql_flag("month(shipment_date) IN (11, 12)")} AS dhl_holiday,
  {_sql_tier("distance_miles", config.DHL_DISTANCE_EDGES)} AS dhl_distance_tier,
  {_sql_tier("weight_kg", config.DHL_WEIGHT_EDGES)} AS dhl_weight_tier,
  {_sql_tier("distance_miles", config.DHL_DISTANCE_EDGES_DETAILED)} AS dhl_distance_tier_detailed,
  {_sql_tier("weight_kg", config.DHL_WEIGHT_EDGES_DETAILED)} AS dhl_weight_tier_detailed,
  {_sql_flag("carrier = 'DHL' AND distance_miles > 2000")} AS dhl_very_long_distance,
  {_sql_flag("carrier = 'DHL' AND weight_kg > 30")} AS dhl_heavy_package,
  {_sql_flag("carrier = 'DHL' AND weight_kg > 35")} AS dhl_very_heavy_package,
  {_sql_flag("carrier = 'DHL'")} * distance_miles * distance_miles AS dhl_distance_squared,
  {_sql_flag("carrier = 'DHL'")} * weight_kg * distance_miles AS dhl_weight_distance,
  origin_warehouse || '→' || destination AS route,
  {_sql_flag("(origin_warehouse || '→' || destination) IN (SELECT route FROM route_rules)")} AS is_problem_route,
  {_sql_flag("(origin_warehouse || '→' || destination) IN (SELECT route FROM route_rules)")} * distance_miles
    AS problem_route_distance,
  {_sql_flag("carrier = 'DHL' AND distance_miles > 1900")} AS is_long_distance_dhl,
  {_sql_flag("carrier = 'DHL' AND distance_miles > 1900")} AS dhl_long_distance
"""


def _over_clean(body: str) -> str:
    from lanecast.operators.cleaning import CLEAN_ROWS_CTES
    from lanecast.operators.versions import over_current
    return over_current(body, extra_ctes=CLEAN_ROWS_CTES)


CALENDAR_CARRIER_FEATURES_SQL = _over_clean(
    f"SELECT shipment_id, {', '.join(CALENDAR_CARRIER_COLUMNS)} FROM (SELECT shipment_id, {FEATURE_SELECT_SQL} FROM clean)")

DHL_TIER_FEATURES_SQL = _over_clean(
    f"SELECT shipment_id, {', '.join(DHL_TIER_COLUMNS)} FROM (SELECT shipment_id, {FEATURE_SELECT_SQL} FROM clean)")

ROUTE_FEATURES_SQL = _over_clean(
    f"SELECT shipment_id, route, {', '.join(ROUTE_NUMERIC_COLUMNS)} FROM (SELECT shipment_id, {FEATURE_SELECT_SQL} FROM clean)")
