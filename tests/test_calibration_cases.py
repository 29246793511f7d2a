import pytest

from lanecast.operators import calibration as cal

RULES = ("route string, factor double", [("Warehouse_CHI→Houston", 0.7)])


def _scored(spark, rows):
    return spark.createDataFrame(rows, "shipment_id string, carrier string, origin_warehouse string, "
                                       "destination string, distance_miles double, cost double, "
                                       "transit_days double, pred_cost double, seg_cost double, pred_days double")


def test_route_rules_reach_every_carrier(spark):
    rules = spark.createDataFrame(RULES[1], RULES[0])
    rows = [("a", "DHL", "Warehouse_CHI", "Houston", 2000.0, 1.0, 1.0, 100.0, None, 1.0),
            ("b", "UPS", "Warehouse_CHI", "Houston", 2000.0, 1.0, 1.0, 100.0, None, 1.0)]
    got = {r["carrier"]: r["ruled_cost"] for r in cal.apply_route_rules(_scored(spark, rows), rules).collect()}
    assert got == pytest.approx({"DHL": 59.5, "UPS": 70.0})


def test_quote_rules_apply_to_dhl_only(spark):
    rules = spark.createDataFrame(RULES[1], RULES[0])
    factors = spark.createDataFrame([("UPS", float("nan"), 0.0), ("DHL", -1.0, 0.0)],
                                    "carrier string, multiplier double, additive double")
    rows = [("a", "DHL", "Warehouse_CHI", "Houston", 2000.0, 1.0, 1.0, 100.0, None, 1.0),
            ("b", "UPS", "Warehouse_CHI", "Houston", 2000.0, 1.0, 1.0, 100.0, None, 1.0),
            ("c", "UPS", "Warehouse_CHI", "Houston", 2000.0, 1.0, 1.0, -5.0, None, 1.0)]
    got = {r["shipment_id"]: r["quote_cost"] for r in
           cal.apply_quote_rules(_scored(spark, rows), factors, rules).collect()}
    assert got == pytest.approx({"a": 59.5, "b": 100.0, "c": 0.0})


def test_cost_calibration_needs_five_rows(spark):
    rows = [(f"a{i}", "A", "o", "d", 1.0, 2.0, 1.0, 1.0, None, 1.0) for i in range(4)]
    rows += [(f"b{i}", "B", "o", "d", 1.0, 3.0, 1.0, 1.0, None, 1.0) for i in range(5)]
    got = {r["carrier"]: r["multiplier"] for r in cal.fit_cost_calibration(_scored(spark, rows)).collect()}
    assert got == {"B": 3.0}


def test_blend_weights_from_inverse_rmse(spark):
    def rows_for(carrier, eg, es):
        import math
        # Actual chosen so that log errors are exactly eg and es: log1p(cost) - log1p(pred).
        out = []
        for i in range(5):
            cost = 100.0
            pg = math.expm1(math.log1p(cost) - eg)
            ps = math.expm1(math.log1p(cost) - es)
            out.append((f"{carrier}{i}", carrier, "o", "d", 1.0, cost, 1.0, pg, ps, 1.0))
        return out
    rows = rows_for("A", 10.0, 30.0) + rows_for("B", 0.0, 30.0) + rows_for("C", 0.0, 0.0)
    got = {r["carrier"]: r["global_weight"] for r in cal.fit_blend_weights(_scored(spark, rows)).collect()}
    assert got == pytest.approx({"A": 0.75, "B": 0.0, "C": 0.5})


def test_dhl_row_without_segment_price_keeps_the_global_one(spark):
    scored = spark.createDataFrame([("DHL", 10.0, None), ("DHL", 10.0, 8.0)], "carrier string, pred_cost double, seg_cost double")
    weights = spark.createDataFrame([("DHL", 0.5)], "carrier string, global_weight double")
    blended = cal.blend_predictions(scored, weights).collect()
    assert sorted(r.adaptive_cost for r in blended) == [8.0, 10.0]
