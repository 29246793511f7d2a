"""The filtered shipment dashboard as one table of panels.

Every panel is a small aggregate computed in Spark from the filtered current shipments; the
result holds one JSON row per panel row, so a front end renders it without touching fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.operators import distributions, geo, reports, seasonality
from lanecast.operators.filters import filter_shipments
from lanecast.session import materialize


def _panel(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("row"))


def shipment_dashboard(shipments: DataFrame, warehouses: DataFrame, cities: DataFrame, top_n: int = 15,
                       **filters) -> DataFrame:
    """KPIs, seasonality, top routes, distributions, punctuality and maps for one filter set."""
    rows = materialize(filter_shipments(shipments, **filters), "dashboard_rows")
    origins = geo.origin_volume(rows, warehouses, cities)
    destinations = geo.destination_volume(rows, cities)
    winsorized = distributions.winsorize_metric(rows)
    panels = [
        _panel("kpi_summary", reports.kpi_summary(rows)),
        _panel("cost_seasonality", seasonality.cost_seasonality(rows)),
        _panel("transit_seasonality", seasonality.transit_seasonality(rows)),
        _panel("robust_range", seasonality.robust_range(rows)),
        _panel("top_routes_by_volume", reports.top_routes_by_volume(rows, top_n)),
        _panel("top_routes_by_delay", reports.top_routes_by_delay(rows, top_n)),
        _panel("top_routes_by_transit", reports.top_routes_by_transit(rows, top_n)),
        _panel("metric_histogram", distributions.metric_histogram(winsorized)),
        _panel("carrier_ranking", reports.rank_carriers(reports.carrier_performance(rows))),
        _panel("origin_volume", origins),
        _panel("top_destinations", geo.top_destinations(destinations)),
        _panel("network_centroid", geo.network_centroid(origins, destinations)),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out
