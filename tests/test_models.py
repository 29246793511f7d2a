"""Model quality and persistence on the smallest tables."""

import math

import pytest
from pyspark.sql import functions as F

from lanecast.plans import encoding, jobs, training
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def prepared(spark):
    d = sf_dir("0.001")
    rows = training.prepare_rows(jobs.current(spark, d), jobs.read_table(spark, d, "route_rules"))
    return training.encode(rows)


def _rmse(df, a, p):
    return df.agg(F.sqrt(F.avg(F.pow(F.col(a) - F.col(p), 2)))).first()[0]


def test_held_out_targets_have_no_part_in_the_features(spark, prepared):
    train = encoding.assign_folds(prepared.rows.where("not is_validation"))
    changed = train.withColumn("transit_days", F.when(F.col("fold") == 2, F.lit(500.0)).otherwise(F.col("transit_days")))
    fold = lambda rows: training.encode_fold(rows, 2, "days").select("shipment_id", "is_validation", "features")
    known = fold(train)
    both = known.join(fold(changed).withColumnRenamed("features", "other"), ["shipment_id", "is_validation"])
    assert both.where("is_validation").count() > 50 and both.where("features <> other").count() == 0
