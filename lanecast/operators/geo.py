"""Geography: the city gazetteer, geocoded origins and destinations, map volumes, requested
lane distances and the requests that cannot be placed on the map.

Dimension tables (warehouses, gazetteer) are joined without hints: Catalyst broadcasts them
when their measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a
shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanecast import config
from lanecast.functions.geo import haversine_miles
from lanecast.functions.text import city_key, gazetteer_key, strip_ws
from lanecast.operators.sqlparts import GAZETTEER_SQL, WAREHOUSE_COORDS_SQL, sql_city_key, sql_strip
from lanecast.operators.versions import over_current


def build_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """City coordinates per normalised key; a later line corrects an earlier one.

    Lines with a blank key or a missing coordinate are dropped; per key the line with the
    greatest ``line_no`` wins, whatever the storage order.
    """
    keyed = gazetteer.select(gazetteer_key("city").alias("city_key"), "lat", "lon", "line_no").where(
        (F.col("city_key") != "") & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    best = F.max_by(F.struct("lat", "lon", "line_no"), "line_no").alias("_g")
    return keyed.groupBy("city_key").agg(best).select("city_key", "_g.lat", "_g.lon", "_g.line_no")


BUILD_GAZETTEER_SQL = f"WITH g AS ({GAZETTEER_SQL}) SELECT city_key, lat, lon, line_no FROM g"


def warehouse_coords(warehouses: DataFrame, cities: DataFrame) -> DataFrame:
    """Warehouses whose city has coordinates: warehouse, city, lat, lon."""
    return (warehouses.select("warehouse", "city", city_key("city").alias("city_key"))
            .join(cities.select("city_key", "lat", "lon"), "city_key", "inner")
            .select("warehouse", "city", "lat", "lon"))


def geocode_origins(shipments: DataFrame, warehouses: DataFrame, cities: DataFrame) -> DataFrame:
    """Origin city and coordinates of every shipment whose warehouse can be placed."""
    coords = warehouse_coords(warehouses, cities).withColumnRenamed("warehouse", "origin_warehouse")
    return shipments.select("shipment_id", "origin_warehouse").join(coords, "origin_warehouse", "inner").select(
        "shipment_id", "origin_warehouse", "city", "lat", "lon")


_GEO_CTES = f"gaz AS ({GAZETTEER_SQL}), wc AS ({WAREHOUSE_COORDS_SQL})"

GEOCODE_ORIGINS_SQL = over_current("""
SELECT c.shipment_id, c.origin_warehouse, wc.city, wc.lat, wc.lon
FROM current c JOIN wc ON wc.warehouse = c.origin_warehouse
""", extra_ctes=_GEO_CTES)


def origin_volume(shipments: DataFrame, warehouses: DataFrame, cities: DataFrame) -> DataFrame:
    """Shipments (rows with a carrier) per placed origin warehouse, largest first."""
    coords = warehouse_coords(warehouses, cities).withColumnRenamed("warehouse", "origin_warehouse")
    agg = (shipments.select("origin_warehouse", "carrier").join(coords, "origin_warehouse", "inner")
           .groupBy("origin_warehouse", "city", "lat", "lon").agg(F.count("carrier").alias("shipments")))
    w = Window.orderBy(F.col("shipments").desc(), F.col("origin_warehouse").asc())
    return agg.select(F.row_number().over(w).alias("rank"), "origin_warehouse", "city", "lat", "lon", "shipments")


ORIGIN_VOLUME_SQL = over_current("""
SELECT row_number() OVER (ORDER BY count(c.carrier) DESC, c.origin_warehouse)::INT AS rank,
       c.origin_warehouse, wc.city, wc.lat, wc.lon, count(c.carrier) AS shipments
FROM current c JOIN wc ON wc.warehouse = c.origin_warehouse
GROUP BY c.origin_warehouse, wc.city, wc.lat, wc.lon
""", extra_ctes=_GEO_CTES)


def destination_volume(shipments: DataFrame, cities: DataFrame) -> DataFrame:
    """Shipments (rows with a carrier) and mean coordinates per trimmed destination label.

    Rows whose destination finds no coordinates are dropped.
    """
    placed = (shipments.select(strip_ws("destination").alias("destination"), "carrier",
                               city_key("destination").alias("city_key"))
              .join(cities.select("city_key", "lat", "lon"), "city_key", "inner"))
    return placed.groupBy("destination").agg(
        F.count("carrier").alias("shipments"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))


_DEST_VOLUME_BODY = f"""
SELECT {sql_strip('c.destination')} AS destination, count(c.carrier) AS shipments, avg(g.lat) AS lat, avg(g.lon) AS lon
FROM current c JOIN gaz g ON g.city_key = {sql_city_key('c.destination')}
GROUP BY 1
"""

DESTINATION_VOLUME_SQL = over_current(_DEST_VOLUME_BODY, extra_ctes=f"gaz AS ({GAZETTEER_SQL})")


def network_centroid(origins: DataFrame, destinations: DataFrame) -> DataFrame:
    """Plain mean of location coordinates per side, one vote per location."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
                      F.count(F.lit(1)).alias("locations")).select(F.lit(name).alias("side"), "lat", "lon", "locations")
    return side(origins, "origin").unionByName(side(destinations, "destination"))


NETWORK_CENTROID_SQL = over_current(f"""
SELECT 'origin' AS side, avg(lat) AS lat, avg(lon) AS lon, count(*) AS locations
FROM (SELECT DISTINCT c.origin_warehouse, wc.lat, wc.lon FROM current c JOIN wc ON wc.warehouse = c.origin_warehouse)
UNION ALL
SELECT 'destination', avg(lat), avg(lon), count(*) FROM ({_DEST_VOLUME_BODY})
""", extra_ctes=_GEO_CTES)


def top_destinations(volume: DataFrame, n: int = config.TOP_DESTINATIONS) -> DataFrame:
    """The ``n`` busiest destination labels and how many other labels there are."""
    order = [F.col("shipments").desc(), F.col("destination").asc()]
    total = volume.select(F.count(F.lit(1))).scalar()
    top = volume.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "destination", "shipments",
                      F.greatest(total - F.lit(n), F.lit(0)).cast("bigint").alias("other_destinations"))


TOP_DESTINATIONS_SQL = over_current(f"""
SELECT row_number() OVER (ORDER BY shipments DESC, destination)::INT AS rank, destination, shipments,
       greatest((SELECT count(*) FROM dv) - 15, 0) AS other_destinations
FROM dv ORDER BY shipments DESC, destination LIMIT 15
""", extra_ctes=f"gaz AS ({GAZETTEER_SQL}), dv AS ({_DEST_VOLUME_BODY})")


def _resolved_requests(requests: DataFrame, warehouses: DataFrame, cities: DataFrame) -> DataFrame:
    """Requests with the origin city coordinates (if any) and the destination coordinates (if any)."""
    wh = warehouses.select(F.col("warehouse").alias("origin_warehouse"), F.lit(True).alias("_known"),
                           city_key("city").alias("_okey"))
    ocoords = cities.select(F.col("city_key").alias("_okey"), F.col("lat").alias("origin_lat"),
                            F.col("lon").alias("origin_lon"))
    dcoords = cities.select(F.col("city_key").alias("_dkey"), F.col("lat").alias("dest_lat"),
                            F.col("lon").alias("dest_lon"))
    return (requests.join(wh, "origin_warehouse", "left")
            .join(ocoords, "_okey", "left")
            .withColumn("_dkey", city_key("destination"))
            .join(dcoords, "_dkey", "left")
            .drop("_okey", "_dkey"))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Requests submitted twice are identical copies; keep one per request_id."""
    return requests.dropDuplicates(["request_id"])


def lane_distances(requests: DataFrame, warehouses: DataFrame, cities: DataFrame) -> DataFrame:
    """Great-circle miles of every distinct requested lane whose two ends can be placed."""
    lanes = (requests.select("origin_warehouse", "destination")
             .where(F.col("origin_warehouse").isNotNull() & F.col("destination").isNotNull()).distinct())
    placed = _resolved_requests(lanes, warehouses, cities).where(
        F.col("_known") & F.col("origin_lat").isNotNull() & F.col("dest_lat").isNotNull())
    return placed.select(
        "origin_warehouse", "destination", "origin_lat", "origin_lon", "dest_lat", "dest_lon",
        haversine_miles(F.col("origin_lat"), F.col("origin_lon"), F.col("dest_lat"), F.col("dest_lon")).alias("miles"))


def _sql_haversine(lat1, lon1, lat2, lon2) -> str:
    return (f"(2 * {config.EARTH_RADIUS_MILES} * asin(sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))")


LANE_DISTANCES_SQL = f"""
WITH gaz AS ({GAZETTEER_SQL}), wc AS ({WAREHOUSE_COORDS_SQL}),
lanes AS (SELECT DISTINCT origin_warehouse, destination FROM quote_requests
          WHERE origin_warehouse IS NOT NULL AND destination IS NOT NULL)
SELECT l.origin_warehouse, l.destination, wc.lat AS origin_lat, wc.lon AS origin_lon,
       g.lat AS dest_lat, g.lon AS dest_lon, {_sql_haversine('wc.lat', 'wc.lon', 'g.lat', 'g.lon')} AS miles
FROM lanes l JOIN wc ON wc.warehouse = l.origin_warehouse JOIN gaz g ON g.city_key = {sql_city_key('l.destination')}
"""


def locate_requests(requests: DataFrame, warehouses: DataFrame, cities: DataFrame) -> DataFrame:
    """Distinct requests with the reason they cannot be priced (NULL when they can)."""
    r = _resolved_requests(distinct_requests(requests), warehouses, cities)
    o_ok, d_ok = F.col("origin_lat").isNotNull(), F.col("dest_lat").isNotNull()
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_warehouse"))
              .when(~o_ok & ~d_ok, F.lit("missing_both"))
              .when(~o_ok, F.lit("missing_origin"))
              .when(~d_ok, F.lit("missing_destination")))
    return r.withColumn("reason", reason).drop("_known")


def unresolved_locations(requests: DataFrame, warehouses: DataFrame, cities: DataFrame) -> DataFrame:
    """Requests that cannot be priced, with the first failing reason."""
    return (locate_requests(requests, warehouses, cities).where(F.col("reason").isNotNull())
            .select("request_id", "origin_warehouse", "destination", "reason"))


_LOCATED_SQL = f"""
SELECT r.*, w.warehouse IS NOT NULL AS known, wc.lat AS origin_lat, wc.lon AS origin_lon,
       g.lat AS dest_lat, g.lon AS dest_lon
FROM (SELECT * FROM quote_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY submitted_at) = 1) r
LEFT JOIN warehouses w ON w.warehouse = r.origin_warehouse
LEFT JOIN wc ON wc.warehouse = r.origin_warehouse
LEFT JOIN gaz g ON g.city_key = {sql_city_key('r.destination')}
"""

_REASON_SQL = """
CASE WHEN NOT known THEN 'unknown_warehouse'
     WHEN origin_lat IS NULL AND dest_lat IS NULL THEN 'missing_both'
     WHEN origin_lat IS NULL THEN 'missing_origin'
     WHEN dest_lat IS NULL THEN 'missing_destination' END
"""

REQUEST_CTES = f"gaz AS ({GAZETTEER_SQL}), wc AS ({WAREHOUSE_COORDS_SQL}), located AS ({_LOCATED_SQL})"

UNRESOLVED_LOCATIONS_SQL = f"""
WITH {REQUEST_CTES}
SELECT request_id, origin_warehouse, destination, {_REASON_SQL} AS reason FROM located
WHERE {_REASON_SQL} IS NOT NULL
"""


def location_match_rates(shipments: DataFrame, warehouses: DataFrame, cities: DataFrame) -> DataFrame:
    """Matched row counts per side, and the unmatched labels with their row counts."""
    coords = warehouse_coords(warehouses, cities).select(
        F.col("warehouse").alias("origin_warehouse"), F.lit(True).alias("_o"))
    dkeys = cities.select(F.col("city_key").alias("_dkey"), F.lit(True).alias("_d"))
    marked = (shipments.select("origin_warehouse", "destination")
              .join(coords, "origin_warehouse", "left")
              .withColumn("_dkey", city_key("destination"))
              .join(dkeys, "_dkey", "left"))
    pairs = F.explode(F.array(
        F.struct(F.lit("origin").alias("side"),
                 F.when(F.col("_o").isNull(), F.col("origin_warehouse")).alias("label"),
                 F.col("_o").isNotNull().alias("matched")),
        F.struct(F.lit("destination").alias("side"),
                 F.when(F.col("_d").isNull(), strip_ws("destination")).alias("label"),
                 F.col("_d").isNotNull().alias("matched")))).alias("p")
    rows = marked.select(pairs).select(
        "p.side", F.when(F.col("p.matched"), F.lit("*matched*")).otherwise(F.col("p.label")).alias("label"))
    counts = rows.groupBy("side", "label").agg(F.count(F.lit(1)).alias("shipments"))
    spark = shipments.sparkSession
    always = spark.createDataFrame([("origin", "*matched*"), ("destination", "*matched*")], "side string, label string")
    present = always.join(counts, ["side", "label"], "left").select(
        "side", "label", F.coalesce(F.col("shipments"), F.lit(0)).cast("bigint").alias("shipments"))
    misses = counts.where(F.col("label").isNull() | (F.col("label") != "*matched*"))
    return present.unionByName(misses)


LOCATION_MATCH_RATES_SQL = over_current(f"""
SELECT 'origin' AS side, '*matched*' AS label, count(wc.warehouse) AS shipments
FROM current c LEFT JOIN wc ON wc.warehouse = c.origin_warehouse
UNION ALL
SELECT 'origin', c.origin_warehouse, count(*) FROM current c LEFT JOIN wc ON wc.warehouse = c.origin_warehouse
WHERE wc.warehouse IS NULL GROUP BY 2
UNION ALL
SELECT 'destination', '*matched*', count(g.city_key)
FROM current c LEFT JOIN gaz g ON g.city_key = {sql_city_key('c.destination')}
UNION ALL
SELECT 'destination', {sql_strip('c.destination')}, count(*)
FROM current c LEFT JOIN gaz g ON g.city_key = {sql_city_key('c.destination')}
WHERE g.city_key IS NULL GROUP BY 2
""", extra_ctes=_GEO_CTES)
