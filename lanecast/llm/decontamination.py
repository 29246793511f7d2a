"""Benchmark items that leaked into documents, found by SimHash windows of the items' own sizes.

A window that resembles an item holds most of its shingles, in any order. So windows are laid
wherever enough of an item's shingles lie close together, and compared with that item. Each gets a SimHash
fingerprint. Bits of the item that had a clear majority can't differ in a similar window, so a
window that differs there is left out and none that is similar gets lost. The others are verified
by the exact similarity of their counted shingles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.session import materialize
from lanecast.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BITS = 64
#: Items that are searched for at once. Larger benchmarks take one pass over the documents for each block.
BLOCK_ITEMS = 5000


def lower_words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")


def _shingles(words: str) -> Column:
    """Fingerprint of the words from each position on, up to the last full shingle."""
    at = lambda i: [F.get(words, i + k) for k in range(SHINGLE_WORDS)]
    return F.when(F.size(words) >= SHINGLE_WORDS, F.transform(
        F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS), lambda i: F.xxhash64(*at(i))))


def _bits(shingles: str, holds: Callable[[Column], Column]) -> Column:
    """A number with those bits set where ``holds`` is true for the count of shingles that have the bit."""
    def bit(b: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda n, h: n + F.call_function("getbit", h, b).cast("int"))
        return F.when(holds(ones), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(0)
    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), bit), F.lit(0).cast("long"),
                       lambda x, y: x.bitwiseOR(y))


def _fingerprint(shingles: str) -> Column:
    """SimHash: each bit is what most shingles have there."""
    return _bits(shingles, lambda ones: 2 * ones > F.size(shingles))


def _firm_bits(shingles: str, similarity: float) -> Column:
    """Bits of the fingerprint that are the same in every window similar to these shingles.

    Two sets of at most k shingles differ in 2k (1 - similarity) / (1 + similarity) shingles or fewer,
    and each of them moves the majority by one.
    """
    moved = 2 * (1 - similarity) / (1 + similarity) * F.size(shingles) + 1e-9
    return _bits(shingles, lambda ones: F.abs(2 * ones - F.size(shingles)) > moved)


def _telling_words(items: DataFrame, similarity: float) -> DataFrame:
    """Words of which every window similar to an item holds at least one.

    A missing word breaks the five shingles around it. So many long words are taken, at places that
    share no shingle, that without them too few shingles would be left. An item of fewer than five
    shingles has words that are in all of them.
    """
    k = F.size("shingles")
    parts = (F.floor(k * (1 - similarity) / SHINGLE_WORDS + 1e-9) + 1).cast("int")
    words = (items.select("item", k.alias("k"), parts.alias("parts"), F.posexplode("words").alias("at", "word"))
             .withColumn("part", F.least(F.floor(F.col("at") * F.col("parts") / F.col("k")), F.col("parts") - 1)))
    start = F.ceil(F.col("part") * F.col("k") / F.col("parts"))
    end = F.ceil((F.col("part") + 1) * F.col("k") / F.col("parts"))
    inner = F.when(F.col("k") < SHINGLE_WORDS, F.col("at").between(F.col("k") - 1, SHINGLE_WORDS - 1)).otherwise(
        (F.col("at") >= start + SHINGLE_WORDS - 1) & (F.col("at") < end))
    return (words.where(inner).groupBy("item", "part")
            .agg(F.max_by("word", F.struct(F.length("word"), "word")).alias("word")))


def _window_starts(similarity: float) -> Column:
    """Starts of the windows that hold enough of an item's ``k`` shingles, which occur at the places ``met``.

    A window that starts between two such places holds no more than the one from the next place on,
    so only windows from these places on are laid, and the last one of the text.
    """
    size = F.least("k", "n")
    needed = F.ceil(similarity * (size + F.col("k")) / (1 + similarity) - 1e-9).cast("int")
    firsts = F.slice("met", F.lit(1), F.size("met") - needed + 1)
    lasts = F.slice("met", needed, F.size("met") - needed + 1)
    starts = F.zip_with(firsts, lasts, lambda first, last: F.when(last - first < size, F.least(first, F.col("n") - size)))
    return F.when(F.size("met") >= needed, F.array_distinct(F.array_compact(starts)))


def _common(a: Column, b: Column) -> Column:
    """Shingles in common, each as often as both have it."""
    count = lambda array, value: F.size(F.filter(array, lambda x: x == value))
    return F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(count(a, h), count(b, h)))


def _leaks(docs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    telling = _telling_words(items, similarity).agg(F.collect_set("word")).scalar()
    worded = docs.select("doc_id", lower_words(F.col("text")).alias("words"))
    near = materialize(worded.where(F.arrays_overlap("words", telling)).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", _shingles("words").alias("shingles"))
        .where("shingles is not null"), "near-benchmark")
    held = items.select("item", F.size("shingles").alias("k"), F.explode(F.array_distinct("shingles")).alias("shingle"))
    met = (near.select("row", F.size("shingles").alias("n"), F.posexplode("shingles").alias("at", "shingle"))
           .join(held, "shingle").groupBy("row", "n", "item", "k").agg(F.array_sort(F.collect_list("at")).alias("met")))
    laid = materialize(met.select("row", "item", "k", F.explode(_window_starts(similarity)).alias("start")),
                       "benchmark-places")
    windows = laid.groupBy("row").agg(F.collect_set(F.struct("start", "k")).alias("windows"))
    cut = (near.join(windows, "row")
           .select("row", "doc_id", F.explode(F.transform("windows", lambda w: F.struct(
               w["start"].alias("start"), w["k"].alias("k"), F.slice("shingles", w["start"] + 1, w["k"]).alias("held"))))
               .alias("w")).select("row", "doc_id", "w.*"))
    printed = materialize(cut.withColumn("print", _fingerprint("held")), "benchmark-windows")
    indexed = materialize(items.select("item", "item_id", "shingles", _fingerprint("shingles").alias("item_print"),
                                       _firm_bits("shingles", similarity).alias("firm")), "benchmark-prints")
    common = _common(F.col("held"), F.col("shingles"))
    return (laid.join(indexed, "item").join(printed, ["row", "start", "k"])
            .where(F.col("print").bitwiseXOR(F.col("item_print")).bitwiseAND(F.col("firm")) == 0)
            .withColumn("similarity", common / (F.size("held") + F.size("shingles") - common))
            .where(F.col("similarity") >= similarity)
            .groupBy("row", "item_id").agg(
                F.max(F.struct("similarity", (-F.col("start")).alias("before"), "doc_id")).alias("best"))
            .select("best.doc_id", "item_id", (-F.col("best.before")).alias("word_offset"), "best.similarity"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``item_id``, ``word_offset`` and ``similarity`` of benchmark items held by documents.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. A document
    holds an item when a window of the item's size has a weighted Jaccard similarity of at least
    ``similarity`` with it, over five-word shingles in lower case; the best window is reported.

    Items and documents of fewer than five words, null and empty texts match nothing. Repeated rows
    are reported each; items that repeat an id count as one.
    """
    items = materialize(benchmark.select(F.monotonically_increasing_id().alias("item"), "item_id", lower_words(F.col("text")).alias("words"))
                        .withColumn("shingles", _shingles("words")).where("shingles is not null"), "benchmark-items")
    turns = max(1, -(-items.count() // BLOCK_ITEMS))
    turn = F.pmod(F.xxhash64("words"), F.lit(turns))
    found = _leaks(docs, items.where(turn == 0), similarity)
    for i in range(1, turns):
        found = found.union(_leaks(docs, items.where(turn == i), similarity))
    return found


def run_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items of ``benchmark`` that occur in ``documents``, whole or slightly changed."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
