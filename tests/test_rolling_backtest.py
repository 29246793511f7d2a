"""Windows quoted from the history of each ship day."""

from __future__ import annotations

import datetime as dt

from lanecast.operators.rolling_backtest import ROLLING_WINDOW_COVERAGE_SQL, rolling_window_coverage
from lanecast.plans import jobs
from tests.conftest import sf_dir
from tests.helpers import shipments
from tests.oracle import assert_same_rows


def test_equals_a_copy_of_history_for_every_day(spark):
    """Only on the smallest tables: the statement copies all history for each of some 600 days."""
    folder = sf_dir("0.001")
    assert_same_rows(jobs.run_quote_window_rolling_backtest(spark, folder), ROLLING_WINDOW_COVERAGE_SQL, folder)


def test_only_earlier_records_count_and_newer_ones_replace_them(spark):
    at = lambda day, hour=12: dt.datetime(2024, 3, day, hour)
    known = {"carrier": " UPS\t", "delivery_date": None, "shipment_date": dt.date(2024, 2, 1)}
    rows = [
        {**known, "shipment_id": "a", "transit_days": 9.0, "recorded_at": at(1)},
        {**known, "shipment_id": "a", "transit_days": 2.0, "recorded_at": at(5)},
        {**known, "shipment_id": "a", "transit_days": None, "recorded_at": at(9, 0)},
        # Took 9 days each. On the 3rd the window is 8 to 10 days, on the 6th 1 to 3; on the 9th the last record
        # has only just arrived, and on the 10th no history is left, so 900 miles give 3 to 6.
        *({"carrier": "UPS", "shipment_id": f"judged {day}", "transit_days": 1.0, "shipment_date": dt.date(2024, 3, day),
           "delivery_date": dt.date(2024, 3, day + 9), "recorded_at": at(28)} for day in (3, 6, 9, 10)),
    ]
    result = rolling_window_coverage(shipments(spark, rows, with_recorded_at=True)).collect()
    assert [tuple(r) for r in result] == [("UPS", 4, 0, 1, 3, 1, 25.0)]


def test_history_is_not_gathered_for_broadcasts(spark):
    """The table of slices and days is hundreds of times larger in memory than stored."""
    result = rolling_window_coverage(shipments(spark, [{}, {}], with_recorded_at=True))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
