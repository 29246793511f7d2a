"""Numeric helpers that keep missing values missing and round like NumPy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanecast.functions.text import col_of


def is_finite(c: Column | str) -> Column:
    x = col_of(c)
    return x.isNotNull() & ~F.isnan(x) & (x != float("inf")) & (x != float("-inf"))


def round_even(c: Column | str, digits: int) -> Column:
    """Round half to even after scaling, as NumPy does: 0.125 -> 0.12, 1.015 -> 1.01."""
    scale = float(10 ** digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def flag(condition: Column) -> Column:
    """0/1 integer of a condition; a comparison with NULL gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def right_closed_tier(value: Column, edges: tuple[float, ...], applies: Column) -> Column:
    """Bin index i with edges[i] < value <= edges[i+1]; 0 outside the edges or when not applicable."""
    expr = F.lit(0)
    for i in range(len(edges) - 2, -1, -1):
        expr = F.when((value > F.lit(edges[i])) & (value <= F.lit(edges[i + 1])), F.lit(i)).otherwise(expr)
    return F.when(applies & value.isNotNull(), expr).otherwise(F.lit(0))
