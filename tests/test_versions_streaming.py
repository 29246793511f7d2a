import datetime as dt
import os
import re
import tempfile

from pyspark.sql import functions as F

from lanecast.operators.versions import merge_shipment_versions, shipment_versions
from lanecast.plans import jobs
from lanecast.session import work_path
from lanecast.streaming import jobs as streams
from lanecast.streaming.snapshots import SnapshotTable
from tests.conftest import sf_dir
from tests.helpers import shipments


def _records(spark):
    t = dt.datetime(2024, 3, 5, 8, 0, 0)
    rows = [
        {"shipment_id": "A", "status": "In Transit", "delivery_date": None, "cost": 10.0, "recorded_at": t},
        {"shipment_id": "A", "status": "Delivered", "cost": None, "recorded_at": t + dt.timedelta(days=2)},
        {"shipment_id": "A", "status": "Delivered", "cost": None, "recorded_at": t + dt.timedelta(days=2)},
        {"shipment_id": "B", "recorded_at": t + dt.timedelta(days=1)},
        {"shipment_id": "B", "status": "Lost", "recorded_at": t - dt.timedelta(days=30)},
    ]
    return shipments(spark, rows, with_recorded_at=True)


def _as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_newest_record_wins_and_nulls_replace(spark):
    cur = {r["shipment_id"]: r for r in shipment_versions(_records(spark)).collect()}
    assert cur["A"]["status"] == "Delivered" and cur["A"]["cost"] is None and cur["A"]["versions"] == 2
    assert cur["B"]["status"] == "Delivered" and cur["B"]["versions"] == 2
    assert cur["B"]["first_recorded_at"] == dt.datetime(2024, 2, 4, 8, 0, 0)


def test_merge_is_order_free_and_idempotent(spark):
    recs = _records(spark).withColumn("_n", F.monotonically_increasing_id())
    rows = recs.collect()
    first = recs.where(F.col("_n").isin([rows[1]["_n"], rows[4]["_n"]])).drop("_n")
    second = recs.where(~F.col("_n").isin([rows[1]["_n"], rows[4]["_n"]])).drop("_n")
    one_pass = shipment_versions(_records(spark))
    cur, ver = merge_shipment_versions(first)
    cur, ver = merge_shipment_versions(second, cur, ver)
    assert _as_set(cur) == _as_set(one_pass)
    cur2, ver2 = merge_shipment_versions(second, cur, ver)
    assert _as_set(cur2) == _as_set(one_pass)
    rev, rver = merge_shipment_versions(second)
    rev, rver = merge_shipment_versions(first, rev, rver)
    assert _as_set(rev) == _as_set(one_pass)


def test_stream_restart_replays_without_double_counting(spark):
    root = tempfile.mkdtemp(prefix="lanecast-stream-")
    src = os.path.join(root, "in")
    records = spark.read.parquet(os.path.join(sf_dir("0.001"), "shipments.parquet"))
    halves = records.randomSplit([0.5, 0.5], seed=1)
    halves[0].coalesce(1).write.parquet(os.path.join(src, "part1"))
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")
    streams.stream_ingest_shipments(spark, src, table, ckpt, file_glob="*.parquet", recursive=True).awaitTermination()
    # A batch applied again after a restart (same batch id) must change nothing.
    sink = streams.ShipmentStateSink(spark, table)
    sink(halves[0], 0)
    halves[1].coalesce(1).write.parquet(os.path.join(src, "part2"))
    streams.stream_ingest_shipments(spark, src, table, ckpt, file_glob="*.parquet", recursive=True).awaitTermination()
    got = sink.result()
    assert _as_set(got) == _as_set(shipment_versions(records).select(*got.columns))


def test_daily_stream_equals_batch_over_current_state(spark):
    root = tempfile.mkdtemp(prefix="lanecast-daily-")
    src = os.path.join(root, "in")
    records = spark.read.parquet(os.path.join(sf_dir("0.001"), "shipments.parquet"))
    parts = records.orderBy("recorded_at").randomSplit([0.3, 0.3, 0.4], seed=5)
    for i, p in enumerate(parts):
        p.coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")
    q = (streams.shipment_record_stream(spark, src, "*.parquet", max_files_per_trigger=1, recursive=True).writeStream
         .foreachBatch(streams.DailyPerformanceSink(spark, table)).option("checkpointLocation", ckpt)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = streams.DailyPerformanceSink(spark, table).result()
    want = streams.daily_contributions(shipment_versions(records), +1).groupBy("carrier", "shipment_date").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in streams.DAILY_COUNTS])
    assert _as_set(got.select(*want.columns)) == _as_set(want)


def test_streams_read_tables_stored_as_folders_of_part_files(spark):
    root = tempfile.mkdtemp(prefix="lanecast-folders-")
    records = spark.read.parquet(os.path.join(sf_dir("0.001"), "shipments.parquet"))
    records.repartition(3).write.parquet(os.path.join(root, "shipments.parquet"))
    got = jobs.run_stream_ingest_shipments(spark, root)
    assert _as_set(got) == _as_set(shipment_versions(records).select(*got.columns))
    one_file = jobs.run_stream_hourly_intake(spark, sf_dir("0.001"))
    assert _as_set(jobs.run_stream_hourly_intake(spark, root)) == _as_set(one_file)


def test_versions_are_made_distinct_once_for_each_batch(spark, monkeypatch):
    plans = []
    commit = SnapshotTable.commit

    def noted(table, version, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return commit(table, version, df)

    monkeypatch.setattr(SnapshotTable, "commit", noted)
    streams.ShipmentStateSink(spark, work_path(spark, "test-state", unique=True))(_records(spark), 0)
    by_version = [len(re.findall(r"hashpartitioning\(shipment_id#\d+, recorded_at#\d+", plan)) for plan in plans]
    assert by_version == [1, 0]
