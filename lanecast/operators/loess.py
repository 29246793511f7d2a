"""Robust local linear smoothing (LOESS) of many short series at once.

Each series is one origin warehouse's monthly median unit cost, so a series holds at most
twelve points; ``applyInPandas`` fits each series in the task that holds it. Points: for each
x0 take the q = min(n, max(2, floor(span·n))) nearest points (ties to the smaller x), weight
them by the tricube of distance over the q-th distance, fit a weighted least-squares line and
read it at x0 (a singular fit uses the weighted mean). Two robustness passes then reweight
points by the bisquare of residual / (6 · median absolute residual).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.operators.quantiles import group_percentiles
from lanecast.operators.seasonality import cost_per_kg_mile


def _neighbour_weights(x: np.ndarray, i: int, q: int) -> np.ndarray:
    dist = np.abs(x - x[i])
    order = np.lexsort((x, dist))          # nearest first, ties to the smaller x
    chosen = order[:q]
    d = dist[chosen].max()
    w = np.zeros(len(x))
    if d <= 0:
        w[chosen] = 1.0
    else:
        w[chosen] = (1.0 - (dist[chosen] / d) ** 3) ** 3
    return w


def _local_fit(x: np.ndarray, y: np.ndarray, w: np.ndarray, x0: float) -> float:
    s0 = w.sum()
    if s0 <= 0:
        return float("nan")
    sx, sy = (w * x).sum(), (w * y).sum()
    sxx, sxy = (w * x * x).sum(), (w * x * y).sum()
    denom = s0 * sxx - sx * sx
    if abs(denom) <= 1e-12 * max(1.0, s0 * s0):
        return float(sy / s0)
    slope = (s0 * sxy - sx * sy) / denom
    intercept = (sy - slope * sx) / s0
    return float(intercept + slope * x0)


def loess_values(x: np.ndarray, y: np.ndarray, span: float = 0.6, robustness_passes: int = 2) -> np.ndarray:
    """LOESS trend of one series (x sorted or not); a one-point series is its own trend."""
    n = len(x)
    if n == 1:
        return y.astype(float).copy()
    q = min(n, max(2, int(math.floor(span * n))))
    local = [_neighbour_weights(x, i, q) for i in range(n)]
    fitted = np.array([_local_fit(x, y, local[i], x[i]) for i in range(n)])
    for _ in range(robustness_passes):
        r = y - fitted
        s = float(np.median(np.abs(r)))
        if not s > 1e-12:
            break
        u = r / (6.0 * s)
        robust = np.where(np.abs(r) < 6.0 * s, (1.0 - u ** 2) ** 2, 0.0)
        fitted = np.array([_local_fit(x, y, local[i] * robust, x[i]) for i in range(n)])
    return fitted


def _smooth_group(pdf: pd.DataFrame, span: float, key: str, x: str, y: str) -> pd.DataFrame:
    pdf = pdf.sort_values(x).reset_index(drop=True)
    trend = loess_values(pdf[x].to_numpy(dtype=float), pdf[y].to_numpy(dtype=float), span)
    return pd.DataFrame({key: pdf[key], x: pdf[x].astype("int32"), y: pdf[y].astype(float), "trend": trend})


def loess_by_series(points: DataFrame, key: str, x: str, y: str, span: float = 0.6) -> DataFrame:
    """Smooth every series of ``points`` (one row per key and x) independently."""
    schema = f"{key} string, {x} int, {y} double, trend double"
    return points.groupBy(key).applyInPandas(lambda pdf: _smooth_group(pdf, span, key, x, y), schema=schema)


def monthly_unit_cost_by_origin(shipments: DataFrame) -> DataFrame:
    """Median unit cost per origin warehouse and month of the year (origins without a code excluded)."""
    unit = (cost_per_kg_mile(shipments.where(F.col("origin_warehouse").isNotNull()))
            .join(shipments.select("shipment_id", "origin_warehouse"), "shipment_id")
            .withColumn("month", F.month("shipment_date")))
    return group_percentiles(unit, ["origin_warehouse", "month"], "cost_per_kg_mile", [0.5],
                             ["median_cost_per_kg_mile"])


def loess_trend(shipments: DataFrame, span: float = 0.6) -> DataFrame:
    """Robust LOESS trend of the monthly median unit cost of each origin warehouse."""
    points = monthly_unit_cost_by_origin(shipments)
    return loess_by_series(points, "origin_warehouse", "month", "median_cost_per_kg_mile", span)
