"""Small shipment tables built inside tests."""

from __future__ import annotations

import datetime as dt

from lanecast.sources.tables import SHIPMENT_RECORD_SCHEMA, SHIPMENT_SCHEMA

BASE = {"origin_warehouse": "Warehouse_CHI", "destination": "Houston", "carrier": "UPS",
        "shipment_date": dt.date(2024, 3, 4), "delivery_date": dt.date(2024, 3, 7), "weight_kg": 5.0,
        "cost": 20.0, "status": "Delivered", "distance_miles": 900.0, "transit_days": 3.0}


def shipments(spark, rows: list[dict], with_recorded_at: bool = False):
    """Build a shipments table; every row starts from BASE and gets a fresh id unless given."""
    out = []
    for i, r in enumerate(rows):
        rec = {**BASE, "shipment_id": f"S{i:05d}", **r}
        if with_recorded_at:
            rec.setdefault("recorded_at", dt.datetime(2024, 3, 4, 12, 0, 0) + dt.timedelta(minutes=i))
        out.append(rec)
    schema = SHIPMENT_RECORD_SCHEMA if with_recorded_at else SHIPMENT_SCHEMA
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in out], schema)
