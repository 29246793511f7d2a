"""What each document filter removes, alone and in every order of the filters.

Each filter has a stored table with the rows that fail it. Left-semi and left-anti joins with these tables part
the documents into those that fail exactly the same filters. All figures of an order of filters are sums over
these parts, so the documents are joined once per filter, however many orders there are.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.session import materialize
from lanecast.sources.tables import read_table

WORD_BREAK = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The name of the filter that fails copies of earlier texts.
COPIES = "E"


def text_filters(text: Column) -> dict[str, Column]:
    """The conditions under which a text fails: A too few words, B too repetitive, C too many capitals,
    D marks of markup or code. A null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {"A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 3 * F.length(text),
            "D": text.rlike(r"[#$%&*|]")}


def failures(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """All documents (``row``, ``part``, ``good``, ``toxic``), and per filter the rows that fail it.

    Besides ``text_filters`` there is ``COPIES``: the text also belongs to a document with a smaller id.
    Rows are numbered, so that missing and repeated ids don't mix documents up.
    """
    text = F.coalesce("text", F.lit(""))
    filters = text_filters(F.col("text"))
    judged = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in filters.items()])).alias("fails")),
        "judged-documents")
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    rows = materialize(judged.select("row", "part", "doc_id").join(marks, "doc_id", "left").select(
        "row", "part", F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic")), "labelled-documents")
    first = (judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
             .where("copies > 1").select("digest", "first"))
    copies = judged.select("row", "digest", "doc_id").join(first, "digest").where("doc_id > first").select("row")
    return rows, ({name: materialize(judged.where(F.array_contains("fails", name)).select("row"), f"fails-{name}")
                   for name in filters} | {COPIES: materialize(copies, f"fails-{COPIES}")})


def _orders(spark: SparkSession, names: str) -> DataFrame:
    """One row per order of the filters and step, with the filter and the set of those before it, as bits."""
    bit = {name: 1 << i for i, name in enumerate(names)}
    return spark.createDataFrame(
        [("".join(order), step + 1, bit[order[step]], sum(bit[name] for name in order[:step]))
         for order in permutations(names) for step in range(len(order))],
        "filter_order string, step int, filter int, earlier int")


def audit_filters(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """Figures per part of the documents, order of the filters and step.

    ``rows`` has one line per document: ``row``, ``part``, ``good``, ``toxic``. ``failing`` maps each filter's
    one-letter name to the ``row``s that fail it. Every part gets every order and step: documents ``kept``
    after the step and ``removed`` in it, those failing its filter but removed earlier (``redundant``) or failing
    no other one (``unique_fails``), ``good_lost`` and ``toxic_lost`` among the removed ones, and ``shapley``, the
    removals by the filter summed over all orders. No documents give no rows.
    """
    names = "".join(failing)
    cells = rows.select("row", "part", "good", "toxic", F.lit(0).alias("fails"))
    for i, name in enumerate(names):
        fails = cells.join(failing[name], "row", "left_semi").withColumn("fails", F.col("fails") + F.lit(1 << i))
        cells = fails.union(cells.join(failing[name], "row", "left_anti"))
        if i % 2:  # each union doubles the plan
            cells = materialize(cells, "filter-cells")
    sizes = materialize(cells.groupBy("part", "fails").agg(
        F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")), "filter-parts")
    orders = _orders(rows.sparkSession, names)
    own, before = F.col("fails").bitwiseAND(F.col("filter")) > 0, F.col("fails").bitwiseAND(F.col("earlier")) > 0

    def docs(condition: Column, what: str = "docs") -> Column:
        return F.sum(F.when(condition, F.col(what)).otherwise(0))

    steps = orders.select("filter", "earlier").distinct()
    figures = (sizes.withColumn("case", F.explode(F.array(*[F.struct(F.lit(r[0]).alias("filter"), F.lit(r[1]).alias("earlier"))
                                                            for r in sorted(steps.collect())])))
               .select("*", "case.*").groupBy("part", "filter", "earlier").agg(
                   docs(~own & ~before).alias("kept"), docs(own & ~before).alias("removed"),
                   docs(own & before).alias("redundant"), docs(F.col("fails") == F.col("filter")).alias("unique_fails"),
                   docs(own & ~before, "good").alias("good_lost"), docs(own & ~before, "toxic").alias("toxic_lost")))
    table = figures.join(F.broadcast(orders), ["filter", "earlier"])
    shapley = table.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return table.join(shapley, ["part", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def run_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the five text filters overlap over ``documents``, by language."""
    return audit_filters(*failures(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")))
