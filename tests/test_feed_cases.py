import pytest

from lanecast.sources import feed

COLS = ["source_file", "line_no", "Origin_Warehouse", "destination", "CARRIER", "Shipment_Date", "Delivery_Date",
        "Weight_kg", "Cost", "Status", "Distance_miles", "Transit_Days"]


def _feed(spark, rows, cols=COLS):
    return spark.createDataFrame(rows, ", ".join(f"`{c}` {'bigint' if c == 'line_no' else 'string'}" for c in cols))


def test_aliases_ignore_case_and_values_parse_strictly(spark):
    rows = [("f.csv", 1, "W", "D", "UPS", "2024-02-29 10:00:00", "2024-02-30", " 1.5 ", "1,234.5", "ok", "NaN", "3"),
            ("f.csv", 2, "W", "D", "UPS", "31/02/2024", "", "-2e1", "inf", "ok", ".5", "n/a")]
    out = {r["line_no"]: r for r in feed.ingest_shipment_feed(_feed(spark, rows)).collect()}
    a, b = out[1], out[2]
    assert str(a["shipment_date"]) == "2024-02-29" and a["delivery_date"] is None
    assert (a["weight_kg"], a["cost"], a["distance_miles"], a["transit_days"]) == (1.5, None, None, 3.0)
    assert a["bad_fields"] == 3
    assert (b["shipment_date"], b["weight_kg"], b["cost"], b["distance_miles"]) == (None, -20.0, None, 0.5)
    assert b["bad_fields"] == 4


def test_missing_required_column_fails(spark):
    cols = [c for c in COLS if c != "Cost"]
    rows = [tuple("x" if c != "line_no" else 1 for c in cols)]
    with pytest.raises(feed.FeedSchemaError):
        feed.ingest_shipment_feed(_feed(spark, rows, cols))


def test_empty_feed_fails(spark):
    with pytest.raises(feed.FeedSchemaError):
        feed.ingest_shipment_feed(_feed(spark, []))


def test_failures_report_smallest_example(spark):
    rows = [("f.csv", 1, "W", "D", "UPS", "x", None, "1", "1", "ok", "1", "1"),
            ("f.csv", 2, "W", "D", "UPS", "a", None, "1", "1", "ok", "1", "1")]
    out = feed.parse_failures(_feed(spark, rows)).collect()
    assert [(r["column_name"], r["failures"], r["lines"], r["example"]) for r in out] == [("shipment_date", 2, 2, "a")]


def _write_upload(path, header, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(header) + "\n")
        for line in lines:
            f.write(",".join(line) + "\n")


def test_csv_uploads_round_trip_with_line_numbers(spark, tmp_path):
    header = [" Origin_Warehouse", "Destination ", "Carrier", "Shipment_Date", "Delivery_Date", "Weight_kg",
              "Shipment_Cost", "Status", "Distance_miles", "Transit_Days"]
    # Made-up upload lines; the second file is long enough to be read as several splits.
    small = [["Warehouse_CHI", '"Portland, OR"', "UPS", "2024-01-02", "", "1.5", "12", "Delivered", "900", "3"],
             ["Warehouse_HOU", "Dallas", " dhl", "2024-01-03 10:00:00", "2024-01-05", "n/a", "7.25", "Lost", "", "2"]]
    big = [["Warehouse_ATL", f"City{i}", "FedEx", "2024-02-01", "2024-02-04", str(i), str(2 * i), "Delivered",
            "100", "3"] for i in range(1, 3001)]
    _write_upload(tmp_path / "a.csv", header, small)
    _write_upload(tmp_path / "b.csv", header, big)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert spark.read.option("header", True).csv(str(tmp_path)).rdd.getNumPartitions() > 2
        raw = feed.read_feed_csv(spark, str(tmp_path))
        rows = {(r["source_file"], r["line_no"]): r for r in feed.ingest_shipment_feed(raw).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 3002
    a1, a2 = rows[("a.csv", 1)], rows[("a.csv", 2)]
    assert (a1["destination"], a1["delivery_date"], a1["weight_kg"], a1["cost"], a1["bad_fields"]) == \
        ("Portland, OR", None, 1.5, 12.0, 0)
    assert (a2["carrier"], str(a2["shipment_date"]), a2["weight_kg"], a2["distance_miles"], a2["bad_fields"]) == \
        (" dhl", "2024-01-03", None, None, 1)
    assert all(rows[("b.csv", i)]["weight_kg"] == float(i) and rows[("b.csv", i)]["destination"] == f"City{i}"
               for i in range(1, 3001))


FIRST = """ LINE_NO ,Origin_Warehouse,destination,Carrier,Shipment_Date,Delivery_Date,Weight_kg,Cost,Status,Distance_miles,Transit_Days
7,Warehouse_CHI," Portland,\r\n""OR"" ",UPS,2024-01-02,,1.5,12,Delivered,,3
8,Warehouse_CHI," Portland,\r\n""OR"" ",UPS,2024-01-02,,1.5,12,Delivered,,3
9,,,,,,,,,,
"""
SECOND = """Transit_Days,Status,Shipment_Cost,Weight_kg,Carrier,Destination,Origin_Warehouse,Shipment_Date
3,Delivered,12,1.5,UPS," Portland,\r\n""OR"" ",Warehouse_CHI,2024-01-02
4,Delivered,12,1.5,UPS,Dallas,Warehouse_CHI,2024-01-02
"""


@pytest.mark.parametrize("names", [("a.csv", "b.csv"), ("b.csv", "a.csv")])
def test_uploads_are_read_by_their_own_headers_and_loaded_once(spark, tmp_path, names):
    """Made-up uploads: the second orders its columns differently and repeats a line of the first."""
    uploads = tmp_path / "uploads"
    uploads.mkdir()
    for name, text in zip(names, (FIRST, SECOND)):
        (uploads / name).write_bytes(text.encode())
    first, second = names
    loaded = [feed.load_csv_uploads(spark, str(uploads), str(tmp_path / out)).collect() for out in ("one", "two")]
    assert sorted(map(str, loaded[0])) == sorted(map(str, loaded[1]))
    rows = {(r["source_file"], r["line_no"]): r for r in loaded[0]}
    repeated = {(first, 7), (first, 8)} if first < second else {(second, 1)}
    assert set(rows) == repeated | {(first, 9), (second, 2)}
    assert {rows[key]["destination"] for key in repeated} == {' Portland,\r\n"OR" '}
    assert rows[second, 2]["transit_days"] == 4.0 and rows[second, 2]["distance_miles"] is None
    assert all(value is None for value in rows[first, 9][2:])


@pytest.mark.parametrize("text", [FIRST.replace("Carrier", "Courier"), FIRST.splitlines()[0] + "\n"])
def test_uploads_without_a_required_column_or_lines_fail(spark, tmp_path, text):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(feed.FeedSchemaError):
        feed.read_feed_csv(spark, str(tmp_path))


def test_failures_are_counted_for_every_typed_column(spark):
    rows = [("f.csv", 1, "W", "D", "UPS", "x", None, "1", "n/a", "ok", "1", "1")]
    assert dict(map(tuple, feed.failures_by_column(_feed(spark, rows)).collect())) == {
        "shipment_date": 1, "delivery_date": 0, "weight_kg": 0, "cost": 1, "distance_miles": 0, "transit_days": 0}
