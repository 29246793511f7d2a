import numpy as np
import pytest
from pyspark.sql import functions as F

from lanecast.operators.quantiles import global_percentiles, group_percentiles, rank_within_groups


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(7)
    # One hot group holding most rows, a few small groups, NULL values and a NULL key.
    rows = [("hot", float(v)) for v in rng.normal(10, 3, 3000)]
    rows += [("small", float(v)) for v in (1, 2, 3, 10)]
    rows += [("one", 5.0), ("nulls", None), (None, 4.0), (None, 8.0), ("hot", None)]
    return spark.createDataFrame(rows, "g string, v double")


def _expected(rows, probs):
    out = {}
    for key in {r[0] for r in rows}:
        vals = [r[1] for r in rows if r[0] == key and r[1] is not None]
        if vals:
            out[key] = [float(np.quantile(vals, p)) for p in probs]
    return out


def test_group_percentiles_match_numpy(spark, skewed):
    probs = [0.0, 0.25, 0.5, 0.99, 1.0]
    names = ["p0", "p25", "p50", "p99", "p100"]
    got = {r["g"]: [r[n] for n in names]
           for r in group_percentiles(skewed, ["g"], "v", probs, names).collect()}
    want = _expected(skewed.collect(), probs)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12, abs=1e-12)


def test_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert global_percentiles(df, "v", [0.5], ["m"]).first()["m"] == 2.5


def test_global_percentile_of_no_rows_is_null(spark):
    df = spark.createDataFrame([], "v double")
    assert global_percentiles(df, "v", [0.5], ["m"]).first()["m"] is None


def test_one_value_can_make_up_most_of_a_group(spark):
    rare = [-7.5, -0.001, 0.0, 1e-300, 2.0, 2.0000001, 3.5, 1e12]
    rows = spark.range(200_000).selectExpr("2.0D AS v", "'hot' AS g").union(spark.createDataFrame([(v, "hot") for v in rare], "v double, g string"))
    probs = [0.0, 0.00001, 0.00002, 0.5, 0.99998, 0.999995, 1.0]
    got = group_percentiles(rows, ["g"], "v", probs, [f"p{i}" for i in range(len(probs))], count_name="n").first()
    values = np.array([2.0] * 200_000 + rare)
    assert got["n"] == len(values)
    assert [got[f"p{i}"] for i in range(len(probs))] == pytest.approx([float(np.quantile(values, p)) for p in probs], rel=1e-9)


def test_rank_within_groups_is_a_row_number(spark, skewed):
    ranked = rank_within_groups(skewed.where(F.col("v").isNotNull()).withColumn("id", F.monotonically_increasing_id()),
                                ["g"], ["v", "id"], partitions=5).collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r["g"], []).append(r)
    for rows in by_group.values():
        rows.sort(key=lambda r: (r["v"], r["id"]))
        assert [r["_rank"] for r in rows] == list(range(len(rows)))
        assert {r["_n"] for r in rows} == {len(rows)}
