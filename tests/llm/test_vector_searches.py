"""Nearest vectors and hard negatives against searches over all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanecast.llm import hard_negatives, neighbour_graph

VECTORS = "vec_id long, embedding array<float>, label int, node string"
NOT_USED = [(9001, None, 1, ""), (9002, [], 1, ""), (9003, [1.0, None, 0.0, 0.0], 1, ""), (9004, [float("nan")] * 4, 1, ""),
            (9005, [float("inf")] * 4, 1, ""), (None, [1.0] * 4, 1, "")]


def clustered(count: int, copies: int = 40) -> list[tuple]:
    """Vectors of different lengths around a few centres, some of them equal."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(8, 4))[rng.integers(0, 8, count)] + 0.3 * rng.normal(size=(count, 4))
    x[:copies] = x[0]
    return [(i, [float(v) for v in row], int(i % 3), "") for i, row in enumerate(x.astype(np.float32))]


@pytest.fixture
def small_groups(monkeypatch):
    monkeypatch.setattr(neighbour_graph, "GROUP_ROWS", 60)
    monkeypatch.setattr(neighbour_graph, "QUERY_ROWS", 10)
    monkeypatch.setattr(neighbour_graph, "NEIGHBOURS", 16)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 30)
    monkeypatch.setattr(hard_negatives, "FAN_OUT", 4)
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 50)


def test_graph_search_finds_the_nearest(spark, small_groups):
    rows = clustered(400)
    table = spark.createDataFrame(rows + rows[:5] + NOT_USED + [(9006, [0.0] * 4, 1, "")], VECTORS)
    found = neighbour_graph.nearest_vectors(table, F.col("vec_id") % 10 == 0, 5).collect()
    x = np.array([r[1] for r in rows])
    hits = 0
    for query in range(0, 400, 10):
        scores = x @ x[query]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:5]
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert [r["score"] for r in own] == pytest.approx([scores[r["vec_id"]] for r in own], abs=1e-12)
        assert own == sorted(own, key=lambda r: (-r["score"], r["vec_id"]))
        hits += len(set(order) & {r["vec_id"] for r in own})
    assert len(found) == 200 and hits >= 190


def test_few_vectors_are_all_returned(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], 0, ""), (2, [1.0, 0.0], 0, ""), (3, [-3.0, 1.0], 0, ""), (4, [1.0], 0, "")], VECTORS)
    found = neighbour_graph.nearest_vectors(table, F.lit(True), 20).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 1.0), (1, 2, 3, -3.0), (2, 1, 1, 1.0), (2, 2, 3, -3.0),
                                         (3, 1, 1, -3.0), (3, 2, 2, -3.0)]


def test_hard_negatives_are_exact(spark, small_groups):
    rows = clustered(400)
    found = hard_negatives.mine_negatives(
        spark.createDataFrame(rows + rows[:5] + NOT_USED + [(9007, [1.0] * 4, None, "")], VECTORS), F.col("vec_id") % 10 == 0)
    x, label = np.floor(256 * np.array([r[1] for r in rows])), np.arange(400) % 3
    expected = set()
    for anchor in range(0, 400, 10):
        scores = x @ x[anchor]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != anchor]
        for positive in [i for i in order if label[i] == label[anchor]][:5]:
            fits = [i for i in order if label[i] != label[anchor]
                    and 30 * scores[positive] <= 100 * scores[i] <= 90 * scores[positive]][:10]
            expected |= {(anchor, positive, rank + 1, i, scores[positive], scores[i]) for rank, i in enumerate(fits)}
    assert len(expected) > 300 and {tuple(r) for r in found.collect()} == expected


def test_subtrees_without_wanted_scores_are_left_out(spark, small_groups):
    rows = [(i, r[1], r[2], "") for i, r in enumerate(clustered(400, copies=1))]
    items = spark.createDataFrame(rows, VECTORS).select(
        F.col("vec_id").alias("item"), F.lit(1).cast("long").alias("kind"), F.col("embedding").cast("array<double>").alias("vector"))
    leaves, levels = hard_negatives.build_tree(items)
    assert leaves.count() == leaves.select("item").distinct().count() == 400
    assert leaves.groupBy("path").count().agg(F.max("count")).first()[0] <= 30
    x = np.array([r[1] for r in rows])
    best = float(np.sort(x @ x[3])[-3])
    ask = items.where("item = 3").select(F.col("item").alias("anchor"), F.lit(0.0).alias("goal"), "kind", "vector",
                                         F.lit(best).alias("low"), F.lit(float("inf")).alias("high"))
    reached = {r["path"] for r in hard_negatives.reachable(levels, ask).collect()}
    wanted = {r["path"] for r in leaves.collect() if x[r["item"]] @ x[3] >= best}
    assert wanted <= reached and len(reached) < leaves.select("path").distinct().count() / 2


def test_empty_vector_tables(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert neighbour_graph.nearest_vectors(empty, F.lit(True), 3).count() == 0
    assert hard_negatives.mine_negatives(empty, F.lit(True)).count() == 0
