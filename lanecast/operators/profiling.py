"""Arrival-lag profile of shipment records, for sizing waiting periods of incremental jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast import config
from lanecast.operators.quantiles import group_percentiles


def late_arrival_profile(records: DataFrame) -> DataFrame:
    """Per carrier label as stored: records, largest lag, records over 7 and 30 days, p99 lag.

    The lag is whole days from the shipment date to the date the record reached the system;
    every record counts, copies included.
    """
    lagged = records.where(F.col("shipment_date").isNotNull()).select(
        F.coalesce(F.col("carrier"), F.lit(config.UNKNOWN)).alias("carrier"),
        F.datediff(F.to_date("recorded_at"), F.col("shipment_date")).alias("lag_days"))
    counts = lagged.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("records"), F.max("lag_days").alias("max_lag_days"),
        F.count_if(F.col("lag_days") > 7).alias("over_7_days"),
        F.count_if(F.col("lag_days") > 30).alias("over_30_days"))
    p99 = group_percentiles(lagged, ["carrier"], "lag_days", [0.99], ["p99_lag_days"])
    return counts.join(p99, "carrier", "left").select(
        "carrier", "records", "max_lag_days", "over_7_days", "over_30_days", "p99_lag_days")


LATE_ARRIVAL_PROFILE_SQL = """
SELECT coalesce(carrier, 'Unknown') AS carrier, count(*) AS records,
       max(shipment_date_lag)::INT AS max_lag_days,
       count_if(shipment_date_lag > 7) AS over_7_days, count_if(shipment_date_lag > 30) AS over_30_days,
       quantile_cont(shipment_date_lag, 0.99) AS p99_lag_days
FROM (SELECT carrier, (recorded_at::DATE - shipment_date) AS shipment_date_lag FROM shipments
      WHERE shipment_date IS NOT NULL)
GROUP BY 1
"""
