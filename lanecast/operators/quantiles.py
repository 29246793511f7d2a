"""Exact percentiles per group, with linear interpolation, and ranks within groups.

Percentiles are read off a table of (group, value, count), so rows with equal values cost nothing after
the first aggregation, however many they are. To find a rank, the values of a group are cut into slices by
size. The rows per slice are a small table, whose running sums tell the slices that hold the wanted ranks. Only
these are sorted. So no task sorts a whole group, and the same plan serves groups of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.session import materialize

#: Slices from a value to its double: the values of a slice differ by about one per cent.
SLICES = 64
#: Above the base-2 logarithm of the smallest positive double, so that slices of small values keep their order.
LOG_OFFSET = 1100


def _slice(value: Column) -> Column:
    """Slice of a value: never smaller than that of a smaller value."""
    size = F.floor((F.log2(F.abs(value)) + LOG_OFFSET) * SLICES)
    beyond = F.lit(1_000_000)
    return (F.when(F.isnan(value) | (value == float("inf")), beyond).when(value == float("-inf"), -beyond)
            .when(value > 0, size).when(value < 0, -size).otherwise(F.lit(0)).cast("int"))


def group_percentiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                      names: Sequence[str], count_name: str | None = None, weight: str | None = None) -> DataFrame:
    """Percentiles of ``value`` per group of ``keys``; NULL values are ignored.

    Returns the key columns and one column per probability, plus the group's count of non-NULL values as
    ``count_name`` when given. Groups whose values are all NULL have no row; without keys there is always one
    row. With ``weight``, a whole number above 0, a row counts that many times. Interpolation is linear between closest ranks, as in NumPy's default and SQL ``percentile_cont``.
    """
    keys = list(keys)
    group = F.struct(*keys) if keys else F.lit(0)  # NULL keys of a struct are equal, so they can be joined on
    times = F.col(weight) if weight else F.lit(1)
    counted = (df.select(group.alias("_group"), F.col(value).cast("double").alias("_v"), times.alias("_times"))
               .where(F.col("_v").isNotNull()).groupBy("_group", "_v").agg(F.sum("_times").alias("_count")).withColumn("_slice", _slice(F.col("_v"))))
    whole = Window.partitionBy("_group")
    slices = (counted.groupBy("_group", "_slice").agg(F.sum("_count").alias("_count"))
              .withColumns({"_n": F.sum("_count").over(whole), "_end": F.sum("_count").over(whole.orderBy("_slice"))}))
    position = F.col("_n") - 1
    ranks = F.array(*[F.struct(F.lit(i).alias("i"), F.floor(position * float(p)).alias("low"), F.ceil(position * float(p)).alias("high"),
                               (position * float(p)).alias("at")) for i, p in enumerate(probs)])

    def holds(start: Column, end: Column):
        return lambda rank: ((rank["low"] >= start) & (rank["low"] < end)) | ((rank["high"] >= start) & (rank["high"] < end))

    start = F.col("_end") - F.col("_count")
    wanted = (slices.select("_group", "_slice", "_n", start.alias("_before"), F.filter(ranks, holds(start, F.col("_end"))).alias("_ranks"))
              .where(F.size("_ranks") > 0))
    inside = Window.partitionBy("_group", "_slice").orderBy("_v")
    # Counting within slices needs this order anyway, and with many groups ``wanted`` is too large to broadcast.
    placed = (counted.join(wanted.hint("merge"), ["_group", "_slice"])
              .withColumn("_end", F.col("_before") + F.sum("_count").over(inside)).withColumn("_start", F.col("_end") - F.col("_count"))
              .select("_group", "_v", "_n", "_start", "_end",
                      F.explode(F.filter("_ranks", holds(F.col("_start"), F.col("_end")))).alias("_rank")))

    def at(rank: str) -> Column:
        here = (F.col(f"_rank.{rank}") >= F.col("_start")) & (F.col(f"_rank.{rank}") < F.col("_end"))
        return F.when(here, F.col("_v"))

    picked = {}
    for i, name in enumerate(names):
        own = F.col("_rank.i") == i
        low, high = F.max(F.when(own, at("low"))), F.max(F.when(own, at("high")))
        share = F.max(F.when(own, F.col("_rank.at") - F.col("_rank.low")))
        picked[name] = F.when(low == high, low).otherwise(low + (high - low) * share)
    if count_name:
        picked[count_name] = F.max("_n")
    columns = [column.alias(name) for name, column in picked.items()]
    if not keys:
        return placed.agg(*columns)
    return placed.groupBy("_group").agg(*columns).select(*[F.col(f"_group.{k}").alias(k) for k in keys], *picked)


def global_percentiles(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One-row table of percentiles over all rows (NULLs when there are none)."""
    return group_percentiles(df, [], value, probs, names)


def rank_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       partitions: int | None = None) -> DataFrame:
    """Add ``_rank`` (0-based position by ``order`` within the group of ``keys``) and ``_n``
    (group size) without putting a group into one task.

    This is ``row_number() OVER (PARTITION BY keys ORDER BY order) - 1``, computed from a
    range partitioning on (keys, order): a row's rank is its position inside its partition plus
    the rows of its group held by earlier partitions. The (partition, group) table that carries
    those offsets has at most partitions + groups rows. Rows with equal (keys, order) get
    distinct ranks in an arbitrary but consistent order; make ``order`` unique to fix it.
    """
    keys, order = list(keys), list(order)
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [*keys, *order]
    ranked = materialize(df.repartitionByRange(n_parts, *cols).sortWithinPartitions(*cols)
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_idx", F.monotonically_increasing_id()), "ranked")
    pieces = ranked.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_c"), F.min("_idx").alias("_first"))
    by_group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    pieces = (pieces.withColumn("_start", F.sum("_c").over(by_group.orderBy("_pid")) - F.col("_c"))
              .withColumn("_n", F.sum("_c").over(by_group)).drop("_c"))
    renamed = pieces.select(F.col("_pid").alias("_ppid"), *[F.col(k).alias(f"_pk{i}") for i, k in enumerate(keys)],
                            "_first", "_start", "_n")
    join_on = [F.col("_pid") == F.col("_ppid")] + [F.col(k).eqNullSafe(F.col(f"_pk{i}")) for i, k in enumerate(keys)]
    out = ranked.join(renamed, join_on, "inner").select(
        *df.columns, (F.col("_start") + F.col("_idx") - F.col("_first")).alias("_rank"), "_n")
    return out
