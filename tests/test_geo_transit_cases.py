import datetime as dt

import pytest
from lanecast.operators import geo
from tests.helpers import shipments


def test_gazetteer_later_line_wins_and_blank_lines_drop(spark):
    gaz = spark.createDataFrame([(1, "Chicago", 1.0, 2.0), (2, "CHICAGO ", 3.0, 4.0), (3, "   ", 5.0, 6.0),
                                 (4, "Ogden", 7.0, None)], "line_no long, city string, lat double, lon double")
    got = {r["city_key"]: (r["lat"], r["line_no"]) for r in geo.build_gazetteer(gaz).collect()}
    assert got == {"chicago": (3.0, 2)}


def _history(spark, rows):
    return shipments(spark, rows)


def _pairs(spark, rows):
    return spark.createDataFrame(rows, "request_id string, carrier string, origin_warehouse string, "
                                       "destination string")


def _strip(s):
    return s.strip() if isinstance(s, str) else s


def _brute_force_coverage(history, judged):
    """Per carrier (shipments, within, early, late) of the judged rows, quoted from ``history``."""
    import numpy as np

    history, judged = history.copy(), judged.copy()
    for pdf in (history, judged):
        pdf["c"] = pdf["carrier"].map(_strip)
        pdf["d"] = pdf["destination"].map(_strip)
    hist = history[history["transit_days"].notna()]
    levels = [lambda h, r: h[(h.c == r.c) & (h.origin_warehouse == r.origin_warehouse) & (h.d == r.d)],
              lambda h, r: h[(h.c == r.c) & (h.origin_warehouse == r.origin_warehouse)],
              lambda h, r: h[(h.origin_warehouse == r.origin_warehouse) & (h.d == r.d)],
              lambda h, r: h[h.c == r.c],
              lambda h, r: h]
    want = {}
    rows = judged[judged.shipment_date.notna() & judged.delivery_date.notna() & judged.origin_warehouse.notna()
                  & judged.c.notna() & (judged.c != "") & judged.d.notna()]
    for r in rows.itertuples():
        samples = [f(hist, r).transit_days.to_numpy() for f in levels]
        pick = next((s for s in samples if len(s) >= 6), next((s for s in samples if len(s) >= 1), None))
        if pick is not None and len(pick) >= 6:
            lo, hi = np.floor(np.quantile(pick, 0.25)), np.ceil(np.quantile(pick, 0.75))
        elif pick is not None and len(pick) >= 1:
            m = np.quantile(pick, 0.5)
            lo, hi = np.floor(m - 1), np.ceil(m + 1)
        else:
            miles = 0 if r.distance_miles != r.distance_miles or r.distance_miles is None else r.distance_miles
            lo, hi = next(((a, b) for bound, a, b in ((250, 1, 2), (600, 2, 4), (1200, 3, 6), (2000, 4, 7))
                           if miles < bound), (5, 9))
        lo = max(1, int(lo))
        hi = max(lo, int(hi))
        actual = (r.delivery_date - r.shipment_date).days
        n, w, e, late = want.get(r.c, (0, 0, 0, 0))
        want[r.c] = (n + 1, w + (lo <= actual <= hi), e + (actual < lo), late + (actual > hi))
    return want


def _coverage_counts(df):
    return {r["carrier"]: (r["shipments"], r["within_window"], r["early"], r["late"]) for r in df.collect()}
