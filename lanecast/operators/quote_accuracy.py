"""How close accepted quotes came to the shipments that followed them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.functions.text import clean_label
from lanecast.operators.versions import CURRENT_SHIPMENTS_SQL, current_shipments


def quote_accuracy(accepted: DataFrame, records: DataFrame) -> DataFrame:
    """Price error and delivery within the quoted days, per accepted carrier.

    Repeated acceptances count once. The newest record of each quoted shipment is judged; only the records of
    quoted shipments are ranked for it. Costs are compared where both are known, days where both dates and both
    ends of the quoted range are.
    """
    quotes = accepted.distinct()
    followed = current_shipments(records.join(quotes.select("shipment_id"), "shipment_id", "left_semi")).select(
        "shipment_id", "cost", F.date_diff("delivery_date", "shipment_date").alias("days"), F.lit(True).alias("shipped"))
    judged = quotes.withColumn("carrier", clean_label("carrier")).join(followed, "shipment_id", "left").withColumns({
        "error": F.col("cost") - F.col("quoted_cost"),
        "timed": F.col("days").isNotNull() & F.col("transit_low").isNotNull() & F.col("transit_high").isNotNull()})
    early, late = F.col("days") < F.col("transit_low"), F.col("days") > F.col("transit_high")
    counts = judged.groupBy("carrier").agg(
        F.count("*").alias("accepted"), F.count("shipped").alias("shipped"), F.count("error").alias("priced"),
        F.avg("error").alias("mean_cost_error"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse_cost"),
        F.count_if("timed").alias("delivered"), F.count_if(F.col("timed") & early).alias("early"),
        F.count_if(F.col("timed") & ~early & ~late).alias("within"),
        F.count_if(F.col("timed") & ~early & late).alias("late"))
    return counts.withColumn("within_pct", F.when(F.col("delivered") > 0, 100 * F.col("within") / F.col("delivered")))


QUOTE_ACCURACY_SQL = f"""
WITH current AS ({CURRENT_SHIPMENTS_SQL}), judged AS (
  SELECT coalesce(nullif(trim(q.carrier, ' \t\n\r'), ''), 'Unknown') AS carrier, c.shipment_id AS shipped,
         c.cost - q.quoted_cost AS error, c.delivery_date - c.shipment_date AS days, transit_low, transit_high,
         days + transit_low + transit_high IS NOT NULL AS timed
  FROM (SELECT DISTINCT * FROM accepted_quotes) q LEFT JOIN current c USING (shipment_id)
)
SELECT carrier, count(*) AS accepted, count(shipped) AS shipped, count(error) AS priced, avg(error) AS mean_cost_error,
       sqrt(avg(error * error)) AS rmse_cost, count_if(timed) AS delivered,
       count_if(timed AND days < transit_low) AS early,
       count_if(timed AND days >= transit_low AND days <= transit_high) AS within,
       count_if(timed AND days >= transit_low AND days > transit_high) AS late,
       CASE WHEN count_if(timed) > 0 THEN 100 * count_if(timed AND days >= transit_low AND days <= transit_high) / count_if(timed) END AS within_pct
FROM judged GROUP BY 1
"""
