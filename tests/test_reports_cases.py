import datetime as dt

from lanecast.operators import filters, reports, seasonality
from tests.helpers import shipments


def test_on_time_uses_the_row_planned_days(spark):
    df = shipments(spark, [{"transit_days": 3.0}, {"transit_days": 2.0}, {"transit_days": None}])
    got = {r["shipment_id"]: r["on_time"] for r in reports.delivery_facts(df).collect()}
    assert got == {"S00000": True, "S00001": False, "S00002": False}


def test_carrier_without_delivery_dates_reports_zeros(spark):
    df = shipments(spark, [{"carrier": "OnTrac", "delivery_date": None}] * 2)
    r = reports.carrier_performance(df).first()
    assert (r["carrier"], r["on_time_pct"], r["avg_actual_days"], r["with_both_dates"], r["total_shipments"]) == \
        ("OnTrac", 0.0, 0.0, 0, 2)


def test_carrier_labels_are_trimmed_but_keep_case(spark):
    df = shipments(spark, [{"carrier": " UPS"}, {"carrier": "UPS"}, {"carrier": "dhl"}, {"carrier": "  "},
                           {"carrier": None}])
    got = {r["carrier"]: r["total_shipments"] for r in reports.carrier_performance(df).collect()}
    assert got == {"UPS": 2, "dhl": 1, "Unknown": 2}


def test_percentages_round_half_to_even(spark):
    # 1 of 16 on time is 6.25 %, which rounds to 6.2 with ties to even (not 6.3).
    rows = [{"transit_days": 3.0}] + [{"transit_days": 1.0}] * 15
    assert reports.carrier_performance(shipments(spark, rows)).first()["on_time_pct"] == 6.2


def test_route_label_uses_text_after_first_underscore(spark):
    df = shipments(spark, [{"origin_warehouse": "A_B_C", "destination": "X"},
                           {"origin_warehouse": "ABC", "destination": "X"},
                           {"origin_warehouse": None, "destination": " Y ", "status": "Delayed "}])
    got = {r["route"]: r["is_delayed"] for r in reports.route_facts(df).collect()}
    assert got == {"B_C → X": False, "ABC → X": False, "Unknown →  Y ": False}


def test_filters_combine_and_trim_only_destination(spark):
    df = shipments(spark, [{"destination": " Houston\t"}, {"destination": "Houston", "carrier": "DHL"},
                           {"shipment_date": None}])
    out = filters.filter_shipments(df, "2024-01-01", "2024-12-31", destination="Houston", carrier="UPS")
    assert [r["shipment_id"] for r in out.collect()] == ["S00000"]
    assert filters.filter_shipments(df, start_date="2024-01-01").count() == 3


def test_week_starts_on_tuesday(spark):
    df = shipments(spark, [{"shipment_date": dt.date(2024, 1, 1)}, {"shipment_date": dt.date(2024, 1, 2)}])
    weeks = sorted(r["week_start"] for r in seasonality.cost_by_week(df).collect())
    assert weeks == [dt.date(2023, 12, 26), dt.date(2024, 1, 2)]


def test_seasonality_grain_switches_at_92_days(spark):
    start = dt.date(2024, 1, 2)
    short = shipments(spark, [{"shipment_date": start}, {"shipment_date": start + dt.timedelta(days=91)}])
    long_ = shipments(spark, [{"shipment_date": start}, {"shipment_date": start + dt.timedelta(days=92)}])
    assert {r["grain"] for r in seasonality.cost_seasonality(short).collect()} == {"week"}
    assert {r["grain"] for r in seasonality.cost_seasonality(long_).collect()} == {"month"}


def test_top_routes_break_ties_by_route(spark):
    rows = [{"destination": d} for d in ("B", "A", "C", "C")]
    out = reports.top_routes_by_volume(shipments(spark, rows), n=5).collect()
    assert [(r["rank"], r["route"]) for r in out] == [(1, "CHI → C"), (2, "CHI → A"), (3, "CHI → B")]


def _lane_index_rows():
    # Unit cost is cost / (5 kg * 900 mi); base month March with costs 10..50 (median 30).
    march = [{"cost": c, "shipment_date": dt.date(2024, 3, d)} for d, c in zip(range(1, 6), [10.0, 20.0, 30.0, 40.0, 50.0])]
    # April: median 45 → index 150; rows that cannot be priced or have no lane are ignored.
    april = [{"cost": c, "shipment_date": dt.date(2024, 4, 2)} for c in [40.0, 45.0, 45.0, 50.0, 60.0]]
    odd = [{"cost": None, "shipment_date": dt.date(2024, 4, 3)}, {"weight_kg": 0.0, "shipment_date": dt.date(2024, 4, 3)},
           {"carrier": None}, {"destination": "   "}, {"origin_warehouse": None}]
    # February has too few rows to be the base month; the padded destination joins the same lane.
    feb = [{"cost": 99.0, "shipment_date": dt.date(2024, 2, 1), "destination": " Houston "}] * 4
    # A second carrier on the lane whose base median is 0: the index is undefined.
    zero = [{"carrier": "DHL", "cost": 0.0}] * 5
    return march + april + odd + feb + zero


def test_lane_cost_index_bases_on_first_full_month(spark):
    df = shipments(spark, _lane_index_rows())
    got = {(r["carrier"], str(r["month"])): (r["shipments"], round(r["median_cost_per_kg_mile"] * 4500, 9),
                                             str(r["base_month"]), r["cost_index"])
           for r in seasonality.lane_cost_index(df).collect()}
    assert got == {("UPS", "2024-03-01"): (5, 30.0, "2024-03-01", 100.0),
                   ("UPS", "2024-04-01"): (5, 45.0, "2024-03-01", 150.0),
                   ("DHL", "2024-03-01"): (5, 0.0, "2024-03-01", None)}
