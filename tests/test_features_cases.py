from pyspark.sql import functions as F

from lanecast.plans import encoding, features
from tests.helpers import shipments


def test_dhl_distance_tiers_are_right_closed(spark):
    miles = [0.0, 500.0, 501.0, 3000.0, 3001.0, None]
    df = shipments(spark, [{"carrier": "DHL", "distance_miles": m} for m in miles] + [{"distance_miles": 700.0}])
    got = [r["dhl_distance_tier"] for r in features.dhl_tier_features(df).orderBy("shipment_id").collect()]
    assert got == [0, 0, 1, 5, 0, 0, 0]


def test_calendar_features_without_a_date_are_zero(spark):
    df = shipments(spark, [{"shipment_date": None}])
    r = features.calendar_carrier_features(df).first()
    assert (r["month"], r["day_of_week"], r["day_of_month"], r["is_weekend"], r["is_holiday_season"]) == (0, 0, 0, 0, 0)


def test_problem_route_flag(spark):
    rules = spark.createDataFrame([("Warehouse_CHI→Houston", 0.7)], "route string, factor double")
    df = shipments(spark, [{}, {"destination": "Dallas"}])
    got = {r["route"]: r["is_problem_route"] for r in features.route_features(df, rules).collect()}
    assert got == {"Warehouse_CHI→Houston": 1, "Warehouse_CHI→Dallas": 0}


def test_route_hash_is_a_function_of_the_text(spark):
    routes = spark.createDataFrame([("a→b",), ("a→b",), ("A→b",)], "route string")
    one = {r["route"]: (r["slot"], r["sign"]) for r in encoding.hash_routes(routes).collect()}
    two = {r["route"]: (r["slot"], r["sign"]) for r in encoding.hash_routes(routes.repartition(3)).collect()}
    assert one == two
    assert all(0 <= s < 256 and g in (-1, 1) for s, g in one.values())


def test_split_takes_exact_share_per_carrier(spark):
    rows = [{"carrier": c} for c in ["UPS"] * 23 + ["DHL"] * 7 + ["USPS"] * 2]
    df = shipments(spark, rows)
    split = encoding.stratified_split(df, seed=3)
    counts = {r["carrier"]: r["n"] for r in split.where(F.col("split") == "validation").groupBy("carrier")
              .agg(F.count("*").alias("n")).collect()}
    assert counts == {"UPS": 5, "DHL": 2, "USPS": 1}
    again = encoding.stratified_split(df.repartition(5), seed=3)
    assert sorted(split.collect()) == sorted(again.select(*split.columns).collect())
    other = encoding.stratified_split(df, seed=4)
    assert sorted(split.collect()) != sorted(other.collect())


def test_split_ignores_carriers_when_one_has_a_single_row(spark):
    df = shipments(spark, [{"carrier": "UPS"}] * 9 + [{"carrier": "DHL"}])
    assert encoding.stratified_split(df, seed=1).where(F.col("split") == "validation").count() == 2


def test_folds_are_balanced_and_seeded(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("shipment_id"))
    folds = encoding.assign_folds(df, seed=42)
    shares = [r["n"] / 20000 for r in folds.groupBy("fold").agg(F.count("*").alias("n")).collect()]
    assert len(shares) == 5 and all(0.18 <= s <= 0.22 for s in shares)


def test_split_is_exact_on_real_cleaned_rows(spark):
    import math

    from lanecast.plans import jobs
    from tests.conftest import sf_dir

    clean = jobs.clean_rows(spark, sf_dir("0.01"))
    split = encoding.stratified_split(clean, seed=42)
    counts = split.groupBy("carrier").agg(F.count("*").alias("n"),
                                          F.count_if(F.col("split") == "validation").alias("v")).collect()
    assert counts and all(r["v"] == math.ceil(r["n"] / 5) for r in counts)
    assert split.select("shipment_id").distinct().count() == clean.count()


def test_standardization_fills_medians_before_moments(spark):
    # a: known 1, 2, 6 and one NULL filled with the median 2 → values 1, 2, 2, 6.
    # b: constant; c: never known, so every statistic is undefined.
    rows = spark.createDataFrame([(1.0, 5.0, None), (2.0, 5.0, None), (6.0, 5.0, None), (None, None, None)],
                                 "a double, b double, c double")
    got = {r["feature"]: r for r in encoding.standardization_table(rows, ["a", "b", "c"]).collect()}
    a = [1.0, 2.0, 2.0, 6.0]
    mean = sum(a) / 4
    std = (sum((x - mean) ** 2 for x in a) / 4) ** 0.5
    assert got["a"]["median"] == 2.0 and abs(got["a"]["mean"] - mean) < 1e-12
    assert abs(got["a"]["stddev"] - std) < 1e-12
    assert (got["b"]["median"], got["b"]["mean"], got["b"]["stddev"]) == (5.0, 5.0, 0.0)
    assert (got["c"]["median"], got["c"]["mean"], got["c"]["stddev"]) == (None, None, None)


def test_split_picks_the_first_hashes_of_each_carrier(spark):
    import math

    rows = [{"carrier": c} for c in ["UPS"] * 41 + ["DHL"] * 13 + ["USPS"] * 3]
    df = shipments(spark, rows)
    hashed = df.select("shipment_id", "carrier", encoding.seeded_hash("split", 7).alias("h")).collect()
    expected = set()
    for c in {r["carrier"] for r in hashed}:
        group = sorted((r["h"], r["shipment_id"]) for r in hashed if r["carrier"] == c)
        expected |= {sid for _, sid in group[:math.ceil(len(group) * 0.2 - 1e-9)]}
    got = {r["shipment_id"] for r in encoding.stratified_split(df, seed=7).where(F.col("split") == "validation")
           .collect()}
    assert got == expected


def test_java_compiles_the_code_that_standardizes_rows(spark):
    names = [f"x{i}" for i in range(40)]
    rows = spark.range(3).select(*[F.col("id").cast("double").alias(n) for n in names])
    stats = spark.createDataFrame([(n, 1.0, 1.0, 0.5) for n in names], "feature string, median double, mean double, stddev double")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan is final before it runs
    try:
        scaled = encoding.standardize(rows, stats, names).select(*[f"z_{n}" for n in names])
        stages = scaled._jdf.queryExecution().debug().codegenToSeq()
        sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sizes and max(sizes) < 8000  # bytes; Java interprets larger methods
    assert [r["z_x39"] for r in scaled.orderBy("z_x0").collect()] == [-2.0, 0.0, 2.0]
