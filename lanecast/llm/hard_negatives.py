"""Hard negatives for contrastive training: rows of other labels that score close below an anchor's positives.

The vectors are kept in a tree. Each branch has a few split vectors, and a vector goes to the nearest one. A branch
also stores how far the members of every subtree are from every split vector. All wanted scores of an anchor lie in
a window, which is a ring of distances around it. A subtree whose distances to some split vector can't meet that
ring is left out with all that is below it; the leaves that remain are compared exactly. So the result is exact,
and only the work depends on how well the vectors cluster.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.session import materialize

#: Split vectors of a branch, and most vectors in a leaf.
FAN_OUT, LEAF_ROWS = 16, 8000
#: Vectors, or searches, that are dealt with together.
PART_ROWS = 5000
#: Decimals of a distance can be wrong from here on; subtrees are left out only beyond this share of it.
SLACK = 1e-9

ASK = ["anchor", "goal", "kind", "vector", "low", "high"]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T, 0))


def _deal(items: pa.Table, splits: pa.Table) -> pa.Table:
    """The nearest split vector of each item. One more row per split vector tells the least and largest
    distances of its items from all split vectors, and their least and largest lengths."""
    splits = splits.sort_by("split")
    x = _matrix(items.column("vector"))
    far = _distances(x, _matrix(splits.column("point")))
    nearest, length = far.argmin(1), np.sqrt((x * x).sum(1))
    used = np.unique(nearest)
    groups = [nearest == split for split in used]
    dealt = pa.table({"path": items.column("path"), "item": items.column("item"), "kind": items.column("kind"),
                      "vector": items.column("vector"), "split": pa.array(nearest.astype(np.int32))})
    ranges = pa.table({"path": pa.array([items.column("path")[0].as_py()] * len(used), pa.string()),
                       "split": pa.array(used.astype(np.int32)),
                       "nearest": pa.array([far[g].min(0) for g in groups], pa.list_(pa.float64())),
                       "farthest": pa.array([far[g].max(0) for g in groups], pa.list_(pa.float64())),
                       "shortest": pa.array([length[g].min() for g in groups]),
                       "longest": pa.array([length[g].max() for g in groups])})
    wanted = ["path", "item", "kind", "vector", "split", "nearest", "farthest", "shortest", "longest"]
    table = pa.concat_tables([dealt, ranges], promote_options="default")
    return table.select(wanted)


def _eliminate(asks: pa.Table, branches: pa.Table) -> pa.Table:
    """The subtrees that can hold scores in each search's window."""
    branches = branches.sort_by("split")
    a, points = _matrix(asks.column("vector")), _matrix(branches.column("point"))
    low, high = (asks.column(c).to_numpy()[:, None] for c in ("low", "high"))
    shortest, longest = (branches.column(c).to_numpy(zero_copy_only=False) for c in ("shortest", "longest"))
    square = (a * a).sum(1)[:, None]
    inner = np.sqrt(np.maximum(square + shortest ** 2 - 2 * high, 0)) * (1 - SLACK)
    outer = np.sqrt(np.maximum(square + longest ** 2 - 2 * low, 0)) * (1 + SLACK)
    far = _distances(a, points)
    possible = np.zeros(inner.shape, bool)
    for child in range(len(points)):
        nearest, farthest = branches.column("nearest")[child].as_py(), branches.column("farthest")[child].as_py()
        if nearest is None:  # no item is nearest to this split vector
            continue
        nearest, farthest = np.array(nearest) * (1 - SLACK), np.array(farthest) * (1 + SLACK)
        ring_in, ring_out = inner[:, child, None], outer[:, child, None]
        apart = (nearest - far > ring_out) | (far - farthest > ring_out) | (far + farthest < ring_in)
        possible[:, child] = ~apart.any(1)
    ask, child = np.nonzero(possible)
    split = branches.column("split").to_numpy()[child]
    chosen = asks.select(ASK).take(pa.array(ask))
    return chosen.append_column("path", pa.array([f"{asks.column('path')[0].as_py()}/{s}" for s in split], pa.string()))


def _score_leaf(same_kind: bool, keep: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``keep`` items with the largest scores in each search's window, of the anchor's label or of others."""
    def score(asks: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("item")
        a, x = _matrix(asks.column("vector")), _matrix(items.column("vector"))
        kinds, kind = asks.column("kind").to_numpy(), items.column("kind").to_numpy()
        low, high = asks.column("low").to_numpy(), asks.column("high").to_numpy()
        found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for start in range(0, len(a), 500):
            part = slice(start, start + 500)
            scores = a[part] @ x.T
            fits = (scores >= low[part, None]) & (scores <= high[part, None]) & ((kinds[part, None] == kind) == same_kind)
            scores[~fits] = -np.inf
            least = np.partition(scores, -keep, 1)[:, -keep, None] if len(x) > keep else -np.inf
            row, item = np.nonzero((scores >= least) & fits)
            order = np.lexsort((item, -scores[row, item], row))
            row, item = row[order], item[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < keep
            found.append((row[first] + start, item[first], scores[row[first], item[first]]))
        row, item, value = (np.concatenate(part) for part in zip(*found))
        return pa.table({"anchor": asks.column("anchor").take(pa.array(row)), "goal": asks.column("goal").take(pa.array(row)),
                         "item": items.column("item").take(pa.array(item)), "score": value})
    return score


def _meet(rows: DataFrame, count: int, others: DataFrame, key: str, compare: Callable, schema: str) -> DataFrame:
    """Runs ``compare`` on the ``rows`` and ``others`` of each path, dealing the rows out in parts."""
    parts = F.lit(-(-max(count, 1) // PART_ROWS))
    rows = rows.withColumn("part", F.pmod(F.xxhash64(key), parts))
    wanted = rows.select("path", F.col("part").alias("other_part")).distinct()
    others = others.join(wanted, "path").withColumnRenamed("path", "other_path")
    return rows.groupBy("path", "part").cogroup(others.groupBy("other_path", "other_part")).applyInArrow(compare, schema)


def build_tree(items: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """``items`` (``item``, ``kind``, ``vector``) with the ``path`` of their leaf, and the branches of each level."""
    placed = materialize(items.withColumn("path", F.size("vector").cast("string")), "tree")
    leaves, levels = [], []
    while True:
        large = materialize(placed.groupBy("path").count().where(F.col("count") > LEAF_ROWS), "large-branches")
        leaves.append(placed.join(large, "path", "left_anti"))
        rows = large.agg(F.sum("count")).first()[0]
        if not rows:
            return reduce(DataFrame.union, leaves), levels
        open_rows = placed.join(large.select("path"), "path", "left_semi")
        splits = materialize(
            open_rows.withColumn("split", F.expr("row_number() over (partition by path order by xxhash64(item), item)"))
            .where(f"split <= {FAN_OUT}").select("path", F.col("split") - 1, F.col("vector").alias("point"))
            .toDF("path", "split", "point"), "split-vectors")
        dealt = materialize(_meet(open_rows.select("path", "item", "kind", "vector"), rows, splits, "item", _deal,
                                  "path string, item long, kind long, vector array<double>, split int, "
                                  "nearest array<double>, farthest array<double>, shortest double, longest double"), "tree")
        ranges = dealt.where("item is null")
        each = (ranges.select("path", "split", F.posexplode(F.arrays_zip("nearest", "farthest")).alias("place", "far"))
                .groupBy("path", "split", "place").agg(F.min("far.nearest").alias("nearest"), F.max("far.farthest").alias("farthest"))
                .groupBy("path", "split").agg(F.sort_array(F.collect_list(F.struct("place", "nearest", "farthest"))).alias("far")))
        lengths = ranges.groupBy("path", "split").agg(F.min("shortest").alias("shortest"), F.max("longest").alias("longest"))
        levels.append(materialize(splits.join(each, ["path", "split"], "left").join(lengths, ["path", "split"], "left").select(
            "path", "split", "point", F.col("far.nearest").alias("nearest"), F.col("far.farthest").alias("farthest"),
            F.coalesce("shortest", F.lit(0.0)).alias("shortest"), F.coalesce("longest", F.lit(0.0)).alias("longest")), "branches"))
        placed = dealt.where("item is not null").select(
            "item", "kind", "vector", F.concat_ws("/", "path", "split").alias("path"))


def reachable(levels: list[DataFrame], asks: DataFrame) -> DataFrame:
    """Each search of ``asks`` (``ASK``) once for every ``path`` of a leaf that can hold scores in its window."""
    count = asks.count()
    asks = asks.withColumn("path", F.size("vector").cast("string"))
    reached = []
    for branches in levels:
        paths = branches.select("path").distinct()
        reached.append(asks.join(paths, "path", "left_anti"))
        inside = asks.join(paths, "path", "left_semi")
        asks = materialize(_meet(inside, count, branches, "anchor", _eliminate,
                                 "anchor long, goal double, kind long, vector array<double>, low double, high double, path string"),
                           "searches")
    return reduce(DataFrame.unionByName, reached, asks)


def score_leaves(leaves: DataFrame, asks: DataFrame, count: int, same_kind: bool, keep: int) -> DataFrame:
    """The best items of each search, up to ``keep`` per leaf: ``anchor``, ``goal``, ``item`` and ``score``."""
    return _meet(asks, count, leaves, "anchor", _score_leaf(same_kind, keep),
                 "anchor long, goal double, item long, score double")


def _first_rows(found: DataFrame, ids: DataFrame, keep: int) -> DataFrame:
    """The first ``keep`` rows of each search: items stand for all rows with their vector and label."""
    rows = found.join(ids, "item").select("anchor", "goal", "score", F.explode("ids").alias("id")).where("id <> anchor")
    return (rows.withColumn("rank", F.expr("row_number() over (partition by anchor, goal order by score desc, id)"))
            .where(f"rank <= {keep}"))


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, steps: int = 256) -> DataFrame:
    """The best ``negatives`` rows of other labels for each anchor and positive.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Components are rounded down to whole ``steps``, so
    that scores, the inner products, are exact. An anchor's positives are the first ``positives`` other rows of its
    label, by score and then by id. Negatives score between ``low`` and ``high`` per cent of the positive.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``;
    a positive without negatives has no row.

    Rows without an id or label, and vectors that are null or hold a component that is null or not finite, take no
    part. Vectors meet only those of their own size. Repeated rows are one row.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = materialize(vectors.where(finite & (F.size("embedding") > 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
                       .select(F.col("vec_id").cast("long").alias("id"), F.xxhash64("label").alias("kind"),
                               F.transform("embedding", lambda x: F.floor(x.cast("double") * steps).cast("double")).alias("vector"),
                               F.coalesce(is_anchor, F.lit(False)).alias("asks"))
                       .withColumn("content", F.xxhash64("kind", "vector")).distinct(), "vectors")
    kept_ids = max(positives, negatives) + 1
    ranked = rows.withColumn("place", F.expr("row_number() over (partition by content order by id)")).where(f"place <= {kept_ids}")
    items = materialize(ranked.groupBy("content").agg(
        F.min("id").alias("item"), F.sort_array(F.collect_list("id")).alias("ids"), F.first("kind").alias("kind"),
        F.first("vector").alias("vector")), "distinct-vectors")
    leaves, levels = build_tree(items.select("item", "kind", "vector"))
    leaves = materialize(leaves.select("path", "item", "kind", "vector"), "leaves")
    ids = items.select("item", "ids")

    anchors = materialize(rows.where("asks").join(items.select("content", "item"), "content").select(
        F.col("id").alias("anchor"), F.lit(0.0).alias("goal"), "kind", "vector", "item"), "anchors")
    count = anchors.count()
    unbounded = anchors.withColumns({"low": F.lit(-np.inf), "high": F.lit(np.inf)})
    at_home = unbounded.join(leaves.select("item", "path"), "item").select(*ASK, "path")
    near = _first_rows(score_leaves(leaves, at_home, count, True, positives + 1), ids, positives)
    bounds = near.where(f"rank = {positives}").select("anchor", F.col("score").alias("bound"))
    asks = materialize(unbounded.join(bounds, "anchor", "left").withColumn("low", F.coalesce("bound", "low")).select(*ASK), "searches")
    chosen = materialize(
        _first_rows(score_leaves(leaves, reachable(levels, asks), count, True, positives + 1), ids, positives)
        .select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("goal")), "positives")

    windows = materialize(chosen.select("anchor", "goal").distinct().join(anchors.drop("goal"), "anchor").withColumns({
        "low": F.ceil(F.col("goal") * low / 100).cast("double"),
        "high": F.floor(F.col("goal") * high / 100).cast("double")}).where("low <= high").select(*ASK), "searches")
    found = _first_rows(score_leaves(leaves, reachable(levels, windows), windows.count(), False, negatives), ids, negatives)
    return chosen.join(found, ["anchor", "goal"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), F.col("goal").cast("long").alias("positive_score"),
        F.col("score").cast("long").alias("negative_score"))
