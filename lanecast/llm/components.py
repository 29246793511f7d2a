"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every end of ``links`` (long columns ``a`` and ``b``).

    In each round every node joins the neighbour with the smallest hash, if that is below its own,
    and the links are redrawn between the merged nodes. Hashes keep the chains of joins short, so
    a few rounds do for long paths and large stars alike. ``component`` is one of the nodes; null
    ends are ignored.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    merges: list[DataFrame] = []
    while not links.isEmpty():
        order = lambda column: F.xxhash64(F.lit(len(merges)), column)
        both = links.union(links.select("b", "a"))
        parents = (both.groupBy("a").agg(F.min_by("b", order("b")).alias("b"))
                   .select(F.col("a").alias("node"),
                           F.when(order("b") < order("a"), F.col("b")).otherwise(F.col("a")).alias("parent")))
        parents = materialize(parents, "parents")
        for _ in range(2):
            up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
            parents = parents.join(up, "parent").select("node", F.col("next").alias("parent"))
        parents = materialize(parents, "parents")
        merges.append(parents)
        for end in ("a", "b"):
            links = links.join(parents.select(F.col("node").alias(end), F.col("parent").alias(f"{end}_new")), end)
        links = materialize(links.select(F.col("a_new").alias("a"), F.col("b_new").alias("b"))
                            .where("a <> b").distinct(), "links")
    if not merges:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = merges[0].withColumnRenamed("parent", "component")
    for parents in merges[1:]:
        found = (found.join(parents.withColumnRenamed("node", "component"), "component", "left")
                 .select("node", F.coalesce("parent", "component").alias("component")))
    return found
