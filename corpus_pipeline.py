"""Preparation of a document table for language-model training, stage by stage.

Each stage takes the documents that the one before it kept, and its result is stored before the
next one starts. All stages but the last return the columns of ``documents``; the last one adds
how often each document goes into the training mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.llm import decontamination, jaccard_join, quality_model, secret_ownership, source_mixing
from lanecast.session import materialize
from lanecast.sources.tables import read_table

SECRET_MARK = "[secret]"


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts, learned from the labels of these documents."""
    machine = quality_model.fit_on_labels(spark, docs, sf_dir)
    scored = quality_model.score_quality(docs.select("text", F.struct("*").alias("row")), machine)
    return scored.where("quality_score >= 0.5").select("row.*")


def row_key() -> Column:
    """Tells documents apart by id and text: an id can be missing, or be carried by different texts."""
    return F.xxhash64(F.struct("doc_id", F.col("doc_id").isNull(), "text", F.col("text").isNull()))


def _keyed(docs: DataFrame) -> DataFrame:
    """``key`` and ``row``: whole documents in one column, so that no column of theirs can clash with others."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))


def _by_key(docs: DataFrame) -> DataFrame:
    """The documents as the operators take them, named by their key."""
    return docs.select(row_key().alias("doc_id"), "text")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, once if it is repeated.

    Documents without an id come last: one of them stays if no other of its group has an id.
    """
    groups = (jaccard_join.join_similar(_by_key(docs), width=5, percent=80).groupBy(F.col("doc_id").alias("key"))
              .agg(F.min("component_id").alias("component_id"), F.count("*").alias("rows")))
    named = docs.select(row_key().alias("key"), "doc_id").distinct()
    kept = materialize(groups.join(named, "key").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "rows")).alias("best"))
        .select("best.key", "best.rows"), "kept")
    keyed = _keyed(docs)
    repeated = keyed.join(kept.where("rows > 1"), "key", "left_semi").dropDuplicates(["key"])
    return keyed.join(kept.where("rows = 1"), "key", "left_semi").unionByName(repeated).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(_by_key(docs), read_table(spark, sf_dir, "benchmark"))
    leaked = materialize(leaks.select(F.col("doc_id").alias("key")).distinct(), "leaks")
    return _keyed(docs).join(leaked, "key", "left_anti").select("row.*")


def mask_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live-looking credentials masked; widely copied examples stay."""
    keyed = docs.select(row_key().alias("doc_id"), "text", "source", "lang")
    found = secret_ownership.find_secrets(keyed, **secret_ownership.source_of(keyed))
    live = F.filter("findings", lambda f: f["live"])
    secrets = materialize(
        found.where(F.size(live) > 0).select(F.col("doc_id").alias("key"), F.explode(live).alias("f"))
        .groupBy("key").agg(F.sort_array(F.collect_set(F.struct("f.size", "f.end")), False).alias("secrets")),
        "live-secrets")
    text = F.col("row.text")
    # Longest first, and wherever the value occurs in the text.
    values = F.array_distinct(F.transform("secrets", lambda s: F.substr(text, s["end"] - s["size"] + 1, s["size"])))
    masked = F.aggregate(values, text, lambda left, value: F.replace(left, value, F.lit(SECRET_MARK)))
    return (_keyed(docs).join(secrets, "key", "left")
            .withColumn("row", F.col("row").withField("text", F.when(F.col("secrets").isNull(), text).otherwise(masked)))
            .select("row.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn for the mix, with ``mix_copies``: how often each one occurs in it.

    A column of that name is replaced.
    """
    rows = docs.select("doc_id", "text", "source", "lang", F.struct(*docs.drop("mix_copies").columns).alias("row"))
    return source_mixing.mixed(rows).where("mix_copies > 0").select("row.*", "mix_copies")


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_live_secrets),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
