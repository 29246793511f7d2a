"""Mixing a corpus to target shares of several attributes at once.

Token weights of the attribute combinations are raked (iterative proportional fitting) until
their sums agree with the target share of every source, language and topic. Documents are then
drawn with the probability that brings each combination to its weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from lanecast.session import materialize
from lanecast.sources.tables import read_table

ROUNDS = 12
#: Targets are the corpus shares to this power, which lifts small groups and damps large ones.
FLATTENING = 0.7
#: Tokens to draw, as a share of the corpus.
BUDGET = 0.8


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null, empty and blank texts."""
    words = F.size(F.split(F.trim(text), r"\s+"))
    return F.when(F.coalesce(F.trim(text), F.lit("")) == "", 0).otherwise(words).cast("long")


def text_topic(text: Column) -> Column:
    """Subject of a text by its telling marks: legal notices, contacts, tables, else general."""
    return (F.when(text.contains("icensed under") | text.contains("opyright"), "legal")
            .when(text.contains("@"), "contact")
            .when(text.contains(" | "), "table").otherwise("general"))


def flattened_targets(cells: DataFrame, margins: list[str], power: float = FLATTENING) -> dict[str, DataFrame]:
    """Target share per value of each margin: its share of all tokens to ``power``, normalised."""
    targets = {}
    for margin in margins:
        sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))
        total = sums.agg(F.sum("share").alias("total"))
        targets[margin] = sums.select(margin, (F.col("share") / total.scalar()).alias("share"))
    return targets


def rake(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = ROUNDS) -> DataFrame:
    """Adds ``weight`` to ``cells`` (margin columns, ``tokens``); weights sum to 1.

    Every round scales the weights to each margin's targets in turn. Values without a target get
    weight 0, and cells without tokens keep weight 0. The last margin is met exactly, the others
    as closely as the cells allow.
    """
    weighted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for margin, target in targets.items():
        weighted = weighted.join(target.withColumnRenamed("share", f"target_{margin}"), margin, "left")
    for _ in range(rounds):
        for margin in targets:
            total = F.sum("weight").over(Window.partitionBy(margin))
            weighted = weighted.withColumn("weight", F.when(
                total > 0, F.col("weight") * F.coalesce(f"target_{margin}", F.lit(0.0)) / total).otherwise(0.0))
    return weighted.select(*cells.columns, "weight")


def mix_documents(docs: DataFrame, margins: dict[str, Column], tokens: Column, budget: float = BUDGET,
                  power: float = FLATTENING, seed: int = 7) -> DataFrame:
    """Adds ``mix_rate`` and ``mix_copies`` to every row of ``docs``.

    ``mix_rate`` is how often the document should occur in a sample of ``budget`` times the
    corpus's tokens; ``mix_copies`` is that number drawn to a whole one (0: not in the sample) from
    a hash of id and text, so a rerun draws the same. Null margin values form a group of their own. Texts
    without tokens have rate 0. Repeated rows are drawn alike.
    """
    names = [f"mix_{name}" for name in margins]
    keyed = docs.withColumns({f"mix_{name}": F.coalesce(column.cast("string"), F.lit("(none)"))
                              for name, column in margins.items()})
    cells = materialize(keyed.groupBy(*names).agg(F.sum(tokens).alias("tokens")), "mix-cells")
    weights = materialize(rake(cells, flattened_targets(cells, names, power)), "mix-weights")
    total = weights.agg((F.sum("tokens") * budget).alias("total")).scalar()
    rates = weights.select(*names, F.when(F.col("tokens") > 0, F.col("weight") * total / F.col("tokens"))
                           .otherwise(0.0).alias("mix_rate"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) / float(1 << 52)
    return (keyed.join(rates, names)
            .withColumn("mix_rate", F.when(tokens > 0, F.col("mix_rate")).otherwise(0.0))
            .withColumn("mix_copies", (F.floor("mix_rate")
                                       + (draw < F.col("mix_rate") - F.floor("mix_rate")).cast("int")).cast("int")))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` with its rates for balanced sources, languages and topics."""
    return mix_documents(docs, {"source": docs["source"], "lang": docs["lang"], "topic": text_topic(docs["text"])},
                         word_count(docs["text"]))


def run_source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sampling rate and drawn copies of every document of ``documents``."""
    return mixed(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "source", "lang", F.col("mix_topic").alias("topic"), "mix_rate", "mix_copies")
