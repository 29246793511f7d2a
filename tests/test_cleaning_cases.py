
from lanecast.operators import cleaning
from tests.helpers import shipments


def test_median_fill_per_carrier(spark):
    rows = [{"weight_kg": w} for w in (1.0, 2.0, 3.0, 10.0, None)] + [{"carrier": None, "weight_kg": None}]
    out = {r["shipment_id"]: r["weight_kg"] for r in cleaning.impute_carrier_medians(shipments(spark, rows)).collect()}
    assert out["S00004"] == 2.5
    assert out["S00005"] is None


def test_mode_fill_ties_to_smallest_then_unknown(spark):
    rows = [{"destination": d} for d in ("b", "a", "b", "a", None)] + [
        {"carrier": None, "destination": None, "origin_warehouse": None}]
    out = {r["shipment_id"]: r for r in cleaning.impute_carrier_modes(shipments(spark, rows)).collect()}
    assert out["S00004"]["destination"] == "a"
    assert (out["S00005"]["carrier"], out["S00005"]["destination"], out["S00005"]["origin_warehouse"]) == \
        ("Unknown", "Unknown", "Unknown")


def test_iqr_trim_bounds(spark):
    df = shipments(spark, [{"cost": c} for c in (10.0, 20.0, 30.0, 40.0, 1000.0)])
    out = cleaning.trim_cost_iqr(df).collect()
    assert sorted(r["cost"] for r in out) == [10.0, 20.0, 30.0, 40.0]
    assert (out[0]["lower_bound"], out[0]["upper_bound"]) == (-10.0, 70.0)


def test_dhl_cap_keeps_rows_and_never_raises(spark):
    rows = [{"carrier": "DHL", "cost": c} for c in (10.0, 20.0, 30.0, 40.0, 1000.0)] + [
        {"carrier": "dhl", "cost": 5000.0}]
    out = {r["shipment_id"]: (r["cost"], r["capped"]) for r in cleaning.cap_dhl_cost(shipments(spark, rows)).collect()}
    assert out["S00004"] == (100.0, True)
    assert out["S00000"] == (10.0, False)
    assert out["S00005"] == (5000.0, False)


def test_no_dhl_rows_change_nothing(spark):
    df = shipments(spark, [{"cost": 1.0}, {"cost": 1000.0}])
    assert {r["capped"] for r in cleaning.cap_dhl_cost(df).collect()} == {False}


def test_cleaning_is_the_same_without_stored_steps(spark):
    rows = [{"cost": float(c), "weight_kg": None if c % 5 == 0 else float(c % 7),
             "carrier": "DHL" if c % 3 == 0 else "UPS"} for c in range(1, 60)]
    df = shipments(spark, rows)
    a = sorted(cleaning.clean_training_rows(df).collect())
    b = sorted(cleaning.clean_training_rows(df, checkpoint=False).collect())
    assert a == b
