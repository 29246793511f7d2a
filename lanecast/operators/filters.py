"""Dashboard filters over current shipments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.functions.text import strip_ws
from lanecast.operators.versions import over_current
from lanecast.sources.tables import SHIPMENT_COLUMNS


def filter_shipments(shipments: DataFrame, start_date: dt.date | str | None = None,
                     end_date: dt.date | str | None = None, origin_warehouse: str | None = None,
                     destination: str | None = None, carrier: str | None = None) -> DataFrame:
    """Keep rows that pass every given filter; unset filters test nothing.

    Dates apply only when both bounds are given, inclusive at both ends, and then an undated row
    fails. Origin and carrier match exactly; the row's destination is trimmed before it is
    compared. All predicates are plain column comparisons, so they reach the Parquet scan.
    """
    cond = F.lit(True)
    if start_date is not None and end_date is not None:
        d = F.col("shipment_date")
        cond = cond & d.isNotNull() & (d >= F.lit(start_date).cast("date")) & (d <= F.lit(end_date).cast("date"))
    if origin_warehouse is not None:
        cond = cond & (F.col("origin_warehouse") == F.lit(origin_warehouse))
    if carrier is not None:
        cond = cond & (F.col("carrier") == F.lit(carrier))
    if destination is not None:
        cond = cond & (strip_ws("destination") == F.lit(destination))
    return shipments.where(cond)


# Filter values of the example query: second half of 2024 from Chicago with UPS.
EXAMPLE_FILTER = {"start_date": "2024-07-01", "end_date": "2024-12-31",
                  "origin_warehouse": "Warehouse_CHI", "carrier": "UPS"}

FILTER_SHIPMENTS_SQL = over_current(f"""
SELECT {", ".join(SHIPMENT_COLUMNS)} FROM current
WHERE shipment_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'
  AND origin_warehouse = 'Warehouse_CHI' AND carrier = 'UPS'
""")
