"""Calibration, blending and evaluation of cost and transit-day predictions.

Operators take predictions as input columns of a scored table, so they work with any model:
``cost`` and ``transit_days`` are the actuals, ``pred_cost`` the global model's price,
``seg_cost`` the specialised model's price (NULL when none applies), ``pred_days`` the transit
model's days. Fitted factors are one row per carrier and are joined back by carrier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast import config
from lanecast.functions.numeric import is_finite
from lanecast.functions.text import label_or_unknown, model_route
from lanecast.operators.quantiles import group_percentiles


def fit_cost_calibration(scored: DataFrame, min_rows: int = config.MIN_CALIBRATION_ROWS) -> DataFrame:
    """Per carrier with at least ``min_rows`` rows: the median finite actual/predicted ratio."""
    counts = scored.groupBy("carrier").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= min_rows)
    ratio = F.try_divide(F.col("cost"), F.col("pred_cost"))
    ratios = scored.select("carrier", F.when(is_finite(ratio), ratio).alias("_r"))
    med = group_percentiles(ratios, ["carrier"], "_r", [0.5], ["multiplier"])
    return counts.join(med, "carrier", "left").select("carrier", "rows", "multiplier")


def fit_transit_calibration(scored: DataFrame, min_rows: int = config.MIN_CALIBRATION_ROWS) -> DataFrame:
    """Per carrier with at least ``min_rows`` rows with transit days: mean actual − predicted."""
    known = scored.where(F.col("transit_days").isNotNull())
    return (known.groupBy("carrier")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col("transit_days") - F.col("pred_days")).alias("additive"))
            .where(F.col("rows") >= min_rows))


def route_key(origin: str = "origin_warehouse", destination: str = "destination") -> Column:
    """Model route key with missing ends read as 'Unknown'."""
    return model_route(label_or_unknown(origin), label_or_unknown(destination))


def _route_factor(scored: DataFrame, route_rules: DataFrame) -> DataFrame:
    rules = route_rules.select(F.col("route").alias("_route"), F.col("factor").alias("_factor"))
    return (scored.withColumn("_route", route_key()).join(rules, "_route", "left")
            .withColumn("_factor", F.coalesce(F.col("_factor"), F.lit(1.0))).drop("_route"))


def _dhl_long(carrier: str = config.DHL) -> Column:
    return (F.col("carrier") == carrier) & F.coalesce(F.col("distance_miles") > config.DHL_LONG_DISTANCE_MILES,
                                                      F.lit(False))


def apply_route_rules(scored: DataFrame, route_rules: DataFrame, price: str = "pred_cost",
                      out: str = "ruled_cost") -> DataFrame:
    """Problem-route factors for every carrier, then the long-distance DHL discount."""
    with_factor = _route_factor(scored, route_rules)
    discount = F.when(_dhl_long(), F.lit(config.DHL_LONG_DISTANCE_FACTOR)).otherwise(F.lit(1.0))
    return with_factor.withColumn(out, F.col(price) * F.col("_factor") * discount).drop("_factor")


def apply_calibration(scored: DataFrame, cost_factors: DataFrame, day_offsets: DataFrame,
                      route_rules: DataFrame) -> DataFrame:
    """Calibrated cost (× carrier multiplier, then route rules) and days (+ carrier offset)."""
    mult = cost_factors.select("carrier", F.col("multiplier").alias("_mult"))
    add = day_offsets.select("carrier", F.col("additive").alias("_add"))
    joined = (scored.join(mult, "carrier", "left").join(add, "carrier", "left")
              .withColumn("_cal", F.col("pred_cost") * F.coalesce(F.col("_mult"), F.lit(1.0)))
              .withColumn("calibrated_days", F.col("pred_days") + F.coalesce(F.col("_add"), F.lit(0.0))))
    return apply_route_rules(joined, route_rules, price="_cal", out="calibrated_cost").drop("_mult", "_add", "_cal")


def apply_quote_rules(scored: DataFrame, carrier_factors: DataFrame, route_rules: DataFrame,
                      price: str = "pred_cost", out: str = "quote_cost", carrier: str = config.DHL) -> DataFrame:
    """Quoted price: saved multiplier when finite and positive, route and distance rules for
    DHL only, never below zero."""
    mult = carrier_factors.select("carrier", F.col("multiplier").alias("_mult"))
    usable = is_finite(F.col("_mult")) & (F.col("_mult") > 0)
    joined = _route_factor(scored.join(mult, "carrier", "left"), route_rules)
    is_dhl = F.col("carrier") == carrier
    factor = F.when(is_dhl, F.col("_factor")).otherwise(F.lit(1.0))
    discount = F.when(_dhl_long(carrier), F.lit(config.DHL_LONG_DISTANCE_FACTOR)).otherwise(F.lit(1.0))
    value = F.col(price) * F.when(usable, F.col("_mult")).otherwise(F.lit(1.0)) * factor * discount
    return joined.withColumn(out, F.greatest(F.lit(0.0), value)).drop("_mult", "_factor")


def _inverse(rmse: Column) -> Column:
    return F.when(is_finite(rmse) & (rmse > 0), F.lit(1.0) / rmse).otherwise(F.lit(0.0))


def fit_blend_weights(scored: DataFrame, min_rows: int = config.MIN_CALIBRATION_ROWS) -> DataFrame:
    """Per carrier, the global model's weight from inverse log-scale RMSEs of both models."""
    seg = F.coalesce(F.col("seg_cost"), F.col("pred_cost"))
    actual = F.log1p(F.col("cost"))
    agg = scored.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.pow(actual - F.log1p(F.col("pred_cost")), 2))).alias("rmse_global"),
        F.sqrt(F.avg(F.pow(actual - F.log1p(seg), 2))).alias("rmse_segment"))
    ig, is_ = _inverse(F.col("rmse_global")), _inverse(F.col("rmse_segment"))
    weight = F.when((F.col("rows") < min_rows) | ((ig == 0) & (is_ == 0)), F.lit(0.5)).otherwise(ig / (ig + is_))
    return agg.withColumn("global_weight", weight)


def blend_predictions(scored: DataFrame, weights: DataFrame, carrier: str = config.DHL) -> DataFrame:
    """Adaptive cost: DHL takes its segment price, others a weighted mean of both prices.

    Without a segment price every carrier keeps the global one.
    """
    w = weights.select("carrier", F.col("global_weight").alias("_w"))
    wt = F.coalesce(F.col("_w"), F.lit(0.5))
    seg = F.coalesce(F.col("seg_cost"), F.col("pred_cost"))
    blended = F.when(F.col("carrier") == carrier, seg).otherwise(
        wt * F.col("pred_cost") + (F.lit(1.0) - wt) * seg)
    return scored.join(w, "carrier", "left").withColumn("adaptive_cost", blended).drop("_w")


def _rmse(actual: str, pred: str) -> Column:
    return F.sqrt(F.avg(F.pow(F.col(actual) - F.col(pred), 2)))


def _error_aggs() -> list[Column]:
    days_err = F.when(F.col("transit_days").isNotNull(), F.col("transit_days") - F.col("calibrated_days"))
    return [F.count(F.lit(1)).alias("samples"),
            _rmse("cost", "calibrated_cost").alias("rmse_cost_calibrated"),
            _rmse("cost", "adaptive_cost").alias("rmse_cost_adaptive"),
            F.sqrt(F.avg(F.pow(days_err, 2))).alias("rmse_transit_days")]


def evaluate_by_carrier(evaluated: DataFrame) -> DataFrame:
    """Per carrier RMSE of calibrated cost, blended cost and calibrated days."""
    return evaluated.groupBy("carrier").agg(*_error_aggs())


def evaluate_overall(evaluated: DataFrame) -> DataFrame:
    """The same three RMSEs over all rows together."""
    return evaluated.agg(*_error_aggs())


def segment_errors(scored: DataFrame, carrier: str = config.DHL) -> DataFrame:
    """Mean, median and largest absolute error of uncalibrated cost and days on one carrier."""
    seg = scored.where(F.col("carrier") == carrier)
    errs = seg.select(F.explode(F.array(
        F.struct(F.lit("cost").alias("target"), F.abs(F.col("cost") - F.col("pred_cost")).alias("e")),
        F.struct(F.lit("days").alias("target"), F.abs(F.col("transit_days") - F.col("pred_days")).alias("e")))
    ).alias("p")).select("p.*").where(F.col("e").isNotNull())
    targets = scored.sparkSession.createDataFrame([("cost",), ("days",)], "target string")
    stats = errs.groupBy("target").agg(F.count(F.lit(1)).alias("rows"), F.avg("e").alias("mean_abs_error"),
                                       F.max("e").alias("max_abs_error"))
    med = group_percentiles(errs, ["target"], "e", [0.5], ["median_abs_error"])
    return (targets.join(stats, "target", "left").join(med, "target", "left")
            .select("target", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                    "mean_abs_error", "median_abs_error", "max_abs_error"))
