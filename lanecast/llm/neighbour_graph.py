"""Approximate nearest neighbours by inner product, from a neighbour graph built by NN-descent.

The graph starts with exact neighbours inside random groups of vectors. Then each round introduces the
neighbours of every vector to each other, since neighbours of neighbours are likely neighbours, until the lists
hardly change. A query walks the graph greedily: it looks at the neighbours of the best vectors found so far
until all of these have been looked at. The final scores are exact.

The comparing is dealt out in groups of list owners. A join brings each group the vectors that its lists name,
once per group, so the memory of a task depends on the group size and the list length only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.llm.vector_duplicates import usable
from lanecast.session import materialize
from lanecast.sources.tables import read_table

#: Length of the neighbour lists, and of a query's list of best vectors.
NEIGHBOURS, BEAM = 48, 64
#: Vectors compared at once for the first lists, and how often they are dealt into new groups.
GROUP_ROWS, DEALS = 8000, 4
#: Queries that are answered together.
QUERY_ROWS = 500
#: The graph is done when fewer than this share of its entries changed in a round.
SETTLED = 0.05
#: Scale of the 16-bit numbers that vectors are compared in; results are scored from the originals.
STEPS = 32767

LISTS = "node long, vector binary, near array<long>, close array<float>, fresh array<boolean>"


def _fixed_point(longest: float):
    """Vectors in 16-bit numbers, with one more component that gives all of them the same length.

    With equal lengths the largest inner product is also the smallest angle, which the graph needs.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for vector in batch.column("embedding"):
                x = np.asarray(vector.values, float) / longest
                x = np.append(x, np.sqrt(max(0.0, 1 - x @ x)))
                packed.append(np.rint(x * STEPS).astype(np.int16).tobytes())
            yield pa.record_batch({"node": batch.column("node"), "vector": pa.array(packed, pa.binary())})
    return convert


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.int16).reshape(len(values), len(values[0]) // 2 if values else 0).astype(np.float32) / STEPS


def _flat(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The entries of a list column, and the row of each."""
    column = table.column(name).combine_chunks()
    return (column.flatten().to_numpy(zero_copy_only=False),
            np.repeat(np.arange(len(column)), np.asarray(column.value_lengths().fill_null(0))))


def best_of(owner: np.ndarray, near: np.ndarray, close: np.ndarray, fresh: np.ndarray, keep: int) -> np.ndarray:
    """Positions of each owner's ``keep`` closest entries, by owner and closest first. An entry that
    occurs twice counts once, as not fresh if either is not."""
    order = np.lexsort((fresh, near, owner))
    first = np.ones(len(order), bool)
    first[1:] = (np.diff(owner[order]) != 0) | (np.diff(near[order]) != 0)
    order = order[first]
    order = order[np.lexsort((near[order], -close[order], owner[order]))]
    owner = owner[order]
    return order[np.arange(len(order)) - np.searchsorted(owner, owner) < keep]


def _lists(rows: int, owner: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """List columns of ``rows`` rows from entries that are sorted by owner."""
    offsets = pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32))
    return {name: pa.ListArray.from_arrays(offsets, pa.array(values)) for name, values in columns.items()}


def _compare_group(keep: int):
    """The closest vectors within a group, by vector."""
    def compare(table: pa.Table) -> pa.Table:
        ids, x = table.column("node").to_numpy(), _matrix(table.column("vector"))
        count = min(keep, len(ids) - 1)
        near, close = [np.zeros((0, count), np.int64)], [np.zeros((0, count), np.float32)]
        for start in range(0, len(ids), 1000):
            scores = x[start:start + 1000] @ x.T
            own = np.arange(len(scores))
            scores[own, own + start] = -np.inf
            best = np.argpartition(-scores, count - 1, 1)[:, :count] if count else np.zeros((len(scores), 0), int)
            near.append(ids[best])
            close.append(np.take_along_axis(scores, best, 1))
        owner = np.repeat(np.arange(len(ids)), count)
        lists = _lists(len(ids), owner, near=np.concatenate(near).ravel(), close=np.concatenate(close).ravel())
        return pa.table({"node": ids, **lists})
    return compare


def _merge(keep: int):
    """One list per node from its former list and the entries found since."""
    def merge(table: pa.Table) -> pa.Table:
        former = table.filter(table.column("vector").is_valid())
        ids = former.column("node").to_numpy()
        order = np.argsort(ids)
        near, row = _flat(table, "near")
        close, fresh = _flat(table, "close")[0], _flat(table, "fresh")[0].astype(bool)
        owner = order[np.searchsorted(ids, table.column("node").to_numpy()[row], sorter=order)]
        best = best_of(owner, near, close, fresh, keep)
        return pa.table({"node": ids, "vector": former.column("vector"),
                         **_lists(len(ids), owner[best], near=near[best], close=close[best], fresh=fresh[best])})
    return merge


def _introduce(keep: int):
    """Compares the members of each list with each other and the list's owner. Returns per vector those that
    are closer than its list's last entry; pairs that were compared in an earlier round are left out."""
    def introduce(lists: pa.Table, members: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        ids, x = members.column("node").to_numpy(), _matrix(members.column("vector"))
        worst = members.column("worst").to_numpy()
        near, row = _flat(lists, "near")
        places = np.full((len(lists), keep + 1), -1)
        fresh = np.zeros(places.shape, bool)
        column = np.arange(len(row)) - np.searchsorted(row, row)
        places[row, column], fresh[row, column] = np.searchsorted(ids, near), _flat(lists, "fresh")[0]
        places[:, keep] = np.searchsorted(ids, lists.column("node").to_numpy())
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
        for start in range(0, len(places), 250):
            p, f = places[start:start + 250], fresh[start:start + 250]
            scores = x[p] @ x[p].transpose(0, 2, 1)
            a, b, c = np.nonzero((scores > worst[p][:, :, None]) & (f[:, :, None] | f[:, None, :])
                                 & (p[:, :, None] != p[:, None, :]) & (p >= 0)[:, :, None] & (p >= 0)[:, None, :])
            found.append((p[a, b], p[a, c], scores[a, b, c]))
        owner, other, close = (np.concatenate(part) for part in zip(*found))
        best = best_of(owner, other, close, np.ones(len(owner), bool), keep)
        named, owner = np.unique(owner[best], return_inverse=True)
        return pa.table({"node": ids[named], **_lists(len(named), owner, near=ids[other[best]], close=close[best])})
    return introduce


def _look(keep: int):
    """Adds the neighbours that each query asked for to its list; ``fresh`` marks those to look at next."""
    merge = _merge(keep)

    def look(lists: pa.Table, members: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        ids, x = members.column("node").to_numpy(), _matrix(members.column("vector"))
        former = lists.filter(lists.column("vector").is_valid()).sort_by("node")
        queries, q = former.column("node").to_numpy(), _matrix(former.column("vector"))
        q[:, -1:] = 0  # the component that evens out the lengths is no part of the inner product
        asked = lists.filter(lists.column("vector").is_null())
        near, row = _flat(asked, "near")
        pairs = np.unique(np.stack([np.searchsorted(queries, asked.column("node").to_numpy()[row]),
                                    np.searchsorted(ids, near)]), axis=1)
        close = np.concatenate([np.einsum("ij,ij->i", q[a], x[b]) for a, b in
                                (pairs[:, i:i + 100_000] for i in range(0, pairs.shape[1], 100_000))]
                               or [np.zeros(0, np.float32)])
        found = pa.table({"node": queries, "vector": pa.nulls(len(queries), pa.binary()),
                          **_lists(len(queries), pairs[0], near=ids[pairs[1]], close=close, fresh=np.ones(len(close), bool))})
        former = former.set_column(former.column_names.index("fresh"), "fresh", _lists(
            len(former), _flat(former, "fresh")[1], fresh=np.zeros(len(_flat(former, "fresh")[0]), bool))["fresh"])
        return merge(pa.concat_tables([former.select(found.column_names), found], promote_options="permissive"))
    return look


def _dealt(rows: int, size: int, *turn: str) -> Column:
    """Number of a node's group among groups of about ``size``; other values of ``turn`` give other groups."""
    return F.pmod(F.xxhash64("node", *turn), F.lit(-(-max(rows, 1) // size)))


def _dealt_by_size(rows: int, size: int) -> Column:
    """The same for groups that are compared, in which all vectors must have the same size."""
    return F.octet_length("vector").cast("long") * (1 << 32) + _dealt(rows, size)


def _with_members(lists: DataFrame, asked: DataFrame, graph: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """Runs ``compare`` on each group of ``lists`` and the vectors that ``asked`` names for it."""
    worst = F.when(F.size("close") >= NEIGHBOURS, F.array_min("close")).otherwise(F.lit(-2.0)).cast("float")
    members = (asked.withColumnRenamed("group", "asking_group").distinct()
               .join(graph.select("node", "vector", worst.alias("worst")), "node"))
    return lists.groupBy("group").cogroup(members.groupBy("asking_group")).applyInArrow(compare, schema)


def _no_entries() -> list[Column]:
    return [F.array().cast(f"array<{kind}>").alias(name) for name, kind in
            (("near", "long"), ("close", "float"), ("fresh", "boolean"))]


def build_graph(nodes: DataFrame) -> DataFrame:
    """The neighbour lists of ``nodes`` (``node``, ``vector``), closest first. Vectors of different
    sizes are no neighbours."""
    count = nodes.count()
    dealt = nodes.withColumn("turn", F.explode(F.array(*map(F.lit, range(DEALS)))))
    found = (dealt.groupBy(F.octet_length("vector"), "turn", _dealt(count, GROUP_ROWS, "turn"))
             .applyInArrow(_compare_group(NEIGHBOURS // 2), "node long, near array<long>, close array<float>"))
    graph = nodes.select("node", "vector", *_no_entries())
    while True:
        news = found.select("node", F.lit(None).cast("binary").alias("vector"), "near", "close",
                            F.transform("close", lambda _: F.lit(True)).alias("fresh"))
        known = graph.withColumn("fresh", F.transform("fresh", lambda _: F.lit(False)))
        graph = materialize(known.union(news).groupBy(_dealt(count, GROUP_ROWS // 4)).applyInArrow(
            _merge(NEIGHBOURS), LISTS), "neighbour-graph")
        changed, entries = graph.agg(F.sum(F.size(F.filter("fresh", lambda f: f))), F.sum(F.size("near"))).first()
        if not changed or changed < SETTLED * entries:
            return graph
        lists = graph.select("node", "near", "fresh", _dealt_by_size(count, GROUP_ROWS).alias("group"))
        asked = lists.select("group", F.explode(F.array_append("near", F.col("node"))).alias("node"))
        found = _with_members(lists, asked, graph, _introduce(NEIGHBOURS), "node long, near array<long>, close array<float>")


def search_graph(graph: DataFrame, queries: DataFrame, entries: DataFrame) -> DataFrame:
    """The best vectors found for each of ``queries`` (``node``, a node of the graph), itself included.

    A search starts at its own neighbours and at the nodes that ``entries`` (``bytes``, ``nodes``) has for
    packed vectors of its size.
    """
    count = queries.count()
    group = _dealt_by_size(count, QUERY_ROWS).alias("group")
    start = graph.join(queries, "node", "left_semi")
    found = materialize(start.select("node", "vector", *_no_entries()), "found-vectors")
    asked = start.join(entries, F.octet_length("vector") == F.col("bytes")).select(
        group, "node", F.concat("near", F.array("node"), "nodes").alias("near"))
    while True:
        asked = materialize(asked, "asked-neighbours")
        lists = found.withColumn("group", group).unionByName(asked, allowMissingColumns=True)
        found = materialize(_with_members(
            lists, asked.select("group", F.explode("near").alias("node")), graph, _look(BEAM), LISTS), "found-vectors")
        open_entries = F.filter(F.arrays_zip("near", "fresh"), lambda e: e["fresh"])
        looking = found.select(group, F.col("node").alias("query"), F.explode(open_entries).alias("entry"))
        if looking.isEmpty():
            return found
        asked = (looking.select("group", "query", F.col("entry.near").alias("node")).join(graph.select("node", "near"), "node")
                 .select("group", F.col("query").alias("node"), "near"))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` rows with the largest inner products found for each row of ``vectors`` (``vec_id``,
    ``embedding``) that ``is_query`` names: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A row is no result of its own. Ties go to the smaller id, and equal vectors are compared as one. Fewer than
    ``k`` other rows are all returned. Rows without an id, and vectors that are null, zero or not finite, take no
    part; vectors meet only those of their own size. Repeated rows are one row.
    """
    rows = materialize(vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(is_query, F.lit(False)).alias("asks"), F.xxhash64("embedding").alias("content")).distinct(), "vectors")
    ranked = rows.withColumn("place", F.expr("row_number() over (partition by content order by id)")).where(f"place <= {k + 1}")
    nodes = materialize(ranked.groupBy("content").agg(
        F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids"), F.first("embedding").alias("embedding")), "nodes")
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    longest = nodes.agg(F.sqrt(F.max(square))).first()[0] or 1.0
    packed = materialize(nodes.select("node", "embedding").mapInArrow(
        _fixed_point(longest), "node long, vector binary"), "fixed-point-vectors")
    asking = materialize(rows.where("asks").join(nodes.select("content", "node"), "content").select("id", "node"), "queries")
    # Long vectors have large inner products with many others, also with those that are no neighbours.
    sized = nodes.select("node", (2 * F.size("embedding") + 2).alias("bytes"), square.alias("square"))
    entries = (sized.withColumn("place", F.expr("row_number() over (partition by bytes order by square desc, node)"))
               .where(f"place <= {BEAM}").groupBy("bytes").agg(F.collect_list("node").alias("nodes")))
    found = search_graph(build_graph(packed), asking.select("node").distinct(), entries)
    pairs = found.select(F.col("node").alias("query"), F.explode("near").alias("node"))
    pairs = pairs.join(nodes.select("node", "ids", "embedding"), "node").join(
        nodes.select(F.col("node").alias("query"), F.col("embedding").alias("wanted")), "query")
    score = F.aggregate(F.zip_with("wanted", "embedding", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    scored = pairs.select("query", "ids", score.alias("score"))
    results = (asking.select(F.col("id").alias("query_id"), F.col("node").alias("query")).join(scored, "query")
               .select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id"))
    return (results.withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, vec_id)"))
            .where(f"rank <= {k}").select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def run_nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every twentieth id."""
    return nearest_vectors(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)
