"""Training-time encodings: the seeded split, cross-validation folds, route counts, target
means, standardization statistics, category vocabularies and hashed route slots.

Every fitted encoding is a small table computed from training rows only and joined to any
rows later, so validation and request rows never change what was learned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast import config
from lanecast.functions.text import label_or_unknown
from lanecast.operators.quantiles import group_percentiles, rank_within_groups
from lanecast.plans.features import BASE_NUMERIC_FEATURES


def seeded_hash(salt: str, seed: int, key: str = "shipment_id") -> Column:
    """Pseudo-random 64-bit value of the key, fixed by the salt and seed, independent of layout."""
    return F.xxhash64(F.lit(salt), F.lit(int(seed)), F.col(key))


def stratified_split(rows: DataFrame, seed: int = 42, fraction: float = 0.2,
                     stratum: str = "carrier") -> DataFrame:
    """Label each row 'train' or 'validation': exactly ceil(n·fraction) validation rows per
    carrier, those first in the order of a seeded hash of the shipment id (ids break ties).

    When there is only one carrier or some carrier has a single row the split ignores carriers.
    Only (carrier, hash, id) are ranked, by a range-partitioned sort, so a large carrier is
    spread over many tasks and the stored ranking holds three columns. Each carrier's last
    validation (hash, id) becomes a threshold table with one row per carrier; the rows are
    labelled against it without being sorted or shuffled themselves.
    """
    sizes = rows.groupBy(stratum).agg(F.count(F.lit(1)).alias("n")).agg(
        F.count(F.lit(1)).alias("groups"), F.min("n").alias("smallest")).first()
    stratified = sizes["groups"] is not None and sizes["groups"] > 1 and (sizes["smallest"] or 0) > 1
    keyed = rows.withColumn("_h", seeded_hash("split", seed))
    keys = [stratum] if stratified else []
    ranked = rank_within_groups(keyed.select(*keys, "_h", "shipment_id"), keys, ["_h", "shipment_id"])
    take = F.ceil(F.col("_n") * F.lit(float(fraction)) - F.lit(1e-9))
    last = ranked.where(F.col("_rank") == take - 1).select(
        *keys, F.struct(F.col("_h").alias("h"), F.col("shipment_id").alias("id")).alias("_last"))
    if keys:
        labelled = keyed.join(last, keys, "left")
    else:
        labelled = keyed.withColumn("_last", last.select("_last").scalar())
    own = F.struct(F.col("_h").alias("h"), F.col("shipment_id").alias("id"))
    split = F.when(F.col("_last").isNotNull() & (own <= F.col("_last")), F.lit("validation")).otherwise(F.lit("train"))
    return labelled.withColumn("split", split).select(*rows.columns, "split")


def assign_folds(train_rows: DataFrame, seed: int = 42, folds: int = 5) -> DataFrame:
    """Fold 0..folds-1 of each training row from a seeded hash, salted apart from the split."""
    return train_rows.withColumn("fold", F.pmod(seeded_hash("folds", seed), F.lit(folds)).cast("int"))


def carrier_route_count_table(train: DataFrame) -> DataFrame:
    """Training rows per (carrier, route)."""
    return train.groupBy("carrier", "route").agg(F.count(F.lit(1)).alias("carrier_route_count"))


def attach_carrier_route_counts(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Attach the training count of the row's (carrier, route); 0 when the pair is unseen."""
    return (rows.join(counts, ["carrier", "route"], "left")
            .withColumn("carrier_route_count", F.coalesce(F.col("carrier_route_count"), F.lit(0)).cast("bigint")))


def target_mean_tables(train: DataFrame, target: str = "transit_days") -> tuple[DataFrame, Column]:
    """Unsmoothed training means of the target by carrier, by route and by both, in one
    grouping-sets pass, and the global mean as a scalar column."""
    known = train.where(F.col(target).isNotNull())
    means = known.groupingSets([["carrier"], ["route"], ["carrier", "route"]], "carrier", "route").agg(
        F.avg(target).alias("mean"), F.grouping_id().alias("gid"))
    global_mean = known.agg(F.avg(target)).scalar()
    return means, global_mean


def attach_target_means(rows: DataFrame, means: DataFrame, global_mean: Column) -> DataFrame:
    """Attach the three day means; a key without training rows takes the global mean."""
    by_carrier = means.where(F.col("gid") == 1).select("carrier", F.col("mean").alias("_mc"))
    by_route = means.where(F.col("gid") == 2).select("route", F.col("mean").alias("_mr"))
    by_both = means.where(F.col("gid") == 0).select("carrier", "route", F.col("mean").alias("_mb"))
    out = (rows.join(by_carrier, "carrier", "left").join(by_route, "route", "left")
           .join(by_both, ["carrier", "route"], "left"))
    return out.withColumns({
        "days_mean_carrier": F.coalesce(F.col("_mc"), global_mean),
        "days_mean_route": F.coalesce(F.col("_mr"), global_mean),
        "days_mean_carrier_route": F.coalesce(F.col("_mb"), global_mean),
        "global_mean": global_mean,
    }).drop("_mc", "_mr", "_mb")


def standardization_table(train: DataFrame, features: Sequence[str] = BASE_NUMERIC_FEATURES) -> DataFrame:
    """Per feature: training median, then mean and population deviation after median filling.

    The features are unpivoted to (feature, value) rows. Filling a feature's m missing values
    with its median c changes its moments in closed form: with n known values of mean u and
    population variance v, the N = n + m filled values have mean u + (c - u)·m/N and squared
    deviation n·v + (c - u)²·n·m/N (the parallel-variance merge). So the rows are never joined back to
    the medians.
    """
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
        .alias("p")).select("p.*")
    medians = group_percentiles(long, ["feature"], "value", [0.5], ["median"])
    stats = long.groupBy("feature").agg(
        F.count("value").alias("n"), F.count(F.lit(1)).alias("rows"), F.avg("value").alias("u"),
        F.var_pop("value").alias("v")).join(medians, "feature", "left")
    n, rows, u, v, c = (F.col(x) for x in ("n", "rows", "u", "v", "median"))
    m = rows - n
    shift = c - u
    merged = stats.select(
        "feature", "median",
        F.when(n > 0, u + shift * m / rows).alias("mean"),
        F.when(n > 0, F.sqrt(F.greatest(F.lit(0.0), (n * v + shift * shift * n * m / rows) / rows))).alias("stddev"))
    names = train.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(merged, "feature", "left").select("feature", "median", "mean", "stddev")


def standardize(rows: DataFrame, stats: DataFrame, features: Sequence[str], prefix: str = "z_") -> DataFrame:
    """Add ``prefix + feature`` z-scores with the training statistics (0 for a constant column);
    the raw columns are kept.

    The statistics table has one row per feature. It is read once and its figures stand in the plan as
    constants. So the code that Spark generates for a row stays short enough for Java to compile it;
    beyond that limit it would be interpreted, several times slower.
    """
    known = {r["feature"]: (r["median"], r["mean"], r["stddev"]) for r in stats.collect()}
    exprs = {}
    for f in features:
        median, mean, stddev = (F.lit(v).cast("double") for v in known.get(f, (None, None, None)))
        filled = F.coalesce(F.col(f).cast("double"), median)
        z = F.when(stddev > 0, (filled - mean) / stddev).otherwise(F.lit(0.0))
        exprs[prefix + f] = F.coalesce(z, F.lit(0.0))
    return rows.withColumns(exprs)


CATEGORY_COLUMNS = ("carrier", "origin_warehouse", "destination")


def one_hot_vocabulary(train: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Distinct training values per category column with their 0-based byte-order position."""
    values = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), label_or_unknown(c).alias("value")) for c in columns]))
        .alias("p")).select("p.*").distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return values.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("position"))


def route_hash_slot(route: Column, slots: int = config.ROUTE_HASH_SLOTS) -> Column:
    return F.pmod(F.xxhash64(route), F.lit(slots)).cast("int")


def route_hash_sign(route: Column) -> Column:
    return F.when(F.pmod(F.shiftright(F.xxhash64(F.lit("sign"), route), 7), F.lit(2)) == 0, F.lit(1)).otherwise(F.lit(-1))


def hash_routes(routes: DataFrame, slots: int = config.ROUTE_HASH_SLOTS) -> DataFrame:
    """Slot in 0..slots-1 and sign ±1 of each distinct route text; a fixed function of the text."""
    r = routes.select("route").distinct()
    return r.select("route", route_hash_slot(F.col("route"), slots).alias("slot"),
                    route_hash_sign(F.col("route")).cast("int").alias("sign"))


# DuckDB text of the encodings whose result is fixed, over the cleaned rows ``clean``.
_FEATURED_SQL = "SELECT *, CASE WHEN shipment_date IS NULL OR shipment_date < DATE '2024-07-01' THEN 'train' ELSE 'validation' END AS split, origin_warehouse || '→' || destination AS route FROM clean"

CARRIER_ROUTE_COUNTS_BODY = f"""
SELECT f.shipment_id, f.carrier, f.route, coalesce(c.n, 0) AS carrier_route_count
FROM ({_FEATURED_SQL}) f
LEFT JOIN (SELECT carrier, route, count(*) AS n FROM ({_FEATURED_SQL}) WHERE split = 'train' GROUP BY 1, 2) c
  ON c.carrier = f.carrier AND c.route = f.route
"""

TRANSIT_TARGET_MEANS_BODY = f"""
WITH f AS ({_FEATURED_SQL}), t AS (SELECT * FROM f WHERE split = 'train' AND transit_days IS NOT NULL),
g AS (SELECT avg(transit_days) AS m FROM t)
SELECT f.shipment_id,
       coalesce(mc.m, g.m) AS days_mean_carrier, coalesce(mr.m, g.m) AS days_mean_route,
       coalesce(mb.m, g.m) AS days_mean_carrier_route, g.m AS global_mean
FROM f CROSS JOIN g
LEFT JOIN (SELECT carrier, avg(transit_days) AS m FROM t GROUP BY 1) mc ON mc.carrier = f.carrier
LEFT JOIN (SELECT route, avg(transit_days) AS m FROM t GROUP BY 1) mr ON mr.route = f.route
LEFT JOIN (SELECT carrier, route, avg(transit_days) AS m FROM t GROUP BY 1, 2) mb
  ON mb.carrier = f.carrier AND mb.route = f.route
"""

ONE_HOT_VOCABULARY_BODY = f"""
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS position
FROM (SELECT DISTINCT 'carrier' AS column_name, carrier AS value FROM ({_FEATURED_SQL}) WHERE split = 'train'
      UNION SELECT DISTINCT 'origin_warehouse', origin_warehouse FROM ({_FEATURED_SQL}) WHERE split = 'train'
      UNION SELECT DISTINCT 'destination', destination FROM ({_FEATURED_SQL}) WHERE split = 'train')
"""


def standardize_features_body(feature_select_sql: str) -> str:
    """DuckDB text of the standardization statistics over the checked training subset."""
    unpivot = " UNION ALL ".join(f"SELECT '{f}' AS feature, {f}::DOUBLE AS value FROM train"
                                 for f in BASE_NUMERIC_FEATURES)
    return f"""
WITH base AS (SELECT *, {feature_select_sql} FROM clean
              WHERE shipment_date IS NULL OR shipment_date < DATE '2024-07-01'),
train AS (SELECT b.*, count(*) OVER (PARTITION BY b.carrier, b.route) AS carrier_route_count FROM base b),
long AS ({unpivot}),
med AS (SELECT feature, quantile_cont(value, 0.5) AS median FROM long GROUP BY 1)
SELECT l.feature, any_value(m.median) AS median, avg(coalesce(l.value, m.median)) AS mean,
       stddev_pop(coalesce(l.value, m.median)) AS stddev
FROM long l JOIN med m USING (feature) GROUP BY l.feature
"""


def _over_clean(body: str) -> str:
    from lanecast.operators.cleaning import CLEAN_ROWS_CTES
    from lanecast.operators.versions import over_current
    return over_current(body, extra_ctes=CLEAN_ROWS_CTES)


def _standardize_sql() -> str:
    from lanecast.plans.features import FEATURE_SELECT_SQL
    body = standardize_features_body(FEATURE_SELECT_SQL)
    # The body starts with its own WITH; nest it as a subquery over the shared CTEs.
    return _over_clean(f"SELECT * FROM ({body})")


CARRIER_ROUTE_COUNTS_SQL = _over_clean(CARRIER_ROUTE_COUNTS_BODY)
TRANSIT_TARGET_MEANS_SQL = _over_clean(f"SELECT * FROM ({TRANSIT_TARGET_MEANS_BODY})")
ONE_HOT_VOCABULARY_SQL = _over_clean(ONE_HOT_VOCABULARY_BODY)
STANDARDIZE_FEATURES_SQL = _standardize_sql()
