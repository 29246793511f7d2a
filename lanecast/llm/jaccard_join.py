"""Near-duplicate documents by the Jaccard similarity of their word shingles, found exactly.

Two sets with a similarity of at least ``t`` share a shingle among the first ``(1 - t) * size + 1``
of each, in any order common to all sets. The order chosen here puts shingles that no other document
holds first and then rare ones, so prefixes of ordinary documents match nothing.

Documents with the same shingles form one group from the start, and groups with the same prefix and
size form one group, which is compared as its first member. First each group is compared with one
leader per shared shingle, and each member with the first of its group. What is not connected then is
described by how it differs from a common reference set. Near copies of one text differ from it in
few shingles of their own, so two of them meet only where they changed the same thing, and a large
group of copies makes no pairs of all its members. Every link is verified on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.llm.components import components
from lanecast.llm.repeated_windows import JOINS, mixed, run_starts, stretches, word_units
from lanecast.session import materialize
from lanecast.sources.tables import read_table

SHINGLE_WORDS = 4
PERCENT = 85
# Numbers of a sketch that are compared before the whole one: 1,024 slots.
FIRST_NUMBERS = 16
# Bits for each key in the bitmaps that tell which texts can be wanted.
BITS_PER_KEY = 16


def shingles(raw: bytes, width: int) -> np.ndarray:
    """Sorted fingerprints of the distinct shingles; a shorter text is one shingle."""
    words = word_units(raw.lower())
    if not len(words):
        return words
    size = min(width, len(words))
    return np.unique(mixed(stretches(words, (size, size))[0] + JOINS[40 + size]))


def identity(own: np.ndarray) -> int:
    """Fingerprint of a whole shingle set."""
    return int(mixed(np.array([mixed(own * JOINS[50]).sum(dtype=np.uint64) + np.uint64(len(own))],
                              np.uint64)).view(np.int64)[0])


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column("text"))


def _prefixes(width: int, percent: int):
    """Size, identity and first shingles of each set: those below a fixed fingerprint (a share of
    the shingles somewhat larger than the prefix), or the whole prefix if they are fewer."""
    bound = np.uint64(int((1.35 * (100 - percent) / 100) * (1 << 64)))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, firsts = [], [], []
            for raw in _texts(batch):
                own = shingles(raw, width)
                prefix = len(own) - -(-len(own) * percent // 100) + 1 if len(own) else 0
                sizes.append(len(own))
                ids.append(identity(own))
                firsts.append(own[:max(prefix, np.searchsorted(own, bound))].view(np.int64))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "key": batch.column("key"),
                                   "n": pa.array(sizes, pa.int64()),
                                   "set_id": pa.array(ids, pa.int64()),
                                   "first": pa.array(firsts, pa.list_(pa.int64()))})
    return emit


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by shingle and set, those whose shingle several sets hold."""
    shingle, set_id, told = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    for batch in batches:
        if not batch.num_rows:
            continue
        shingle = np.concatenate([shingle, batch.column("shingle").to_numpy()])
        set_id = np.concatenate([set_id, batch.column("set_id").to_numpy()])
        told = np.concatenate([told, np.zeros(len(shingle) - len(told), bool)])
        distinct = run_starts(shingle, set_id)
        shingle, set_id, told = shingle[distinct], set_id[distinct], told[distinct]
        with_next = np.append(shingle[1:] == shingle[:-1], False)
        shared = with_next | np.roll(with_next, 1) | told
        chosen = shared & ~told
        if chosen.any():
            yield pa.record_batch({"set_id": set_id[chosen], "shingle": shingle[chosen]})
        shingle, set_id, told = shingle[-1:], set_id[-1:], shared[-1:]


def parity_sketch(own: np.ndarray) -> np.ndarray:
    """Parity of the shingles per slot, with about as many slots as shingles, 64 to a number.

    Two sketches differ in no more slots than the sets differ in shingles.
    """
    slots = 1 << max(6, (len(own) - 1).bit_length())
    parity = np.bincount((own & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(parity.astype(np.uint8), bitorder="little").view(np.int64)


def _whole_sets(width: int):
    """The sets of the texts, without texts that only share their key with the one wanted."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(raw, width) for raw in _texts(batch)]
            lists = pa.list_(pa.int64())
            wanted = pa.array([identity(x) == i for x, i in zip(sets, batch.column("set_id").to_pylist())], pa.bool_())
            yield pa.record_batch({"set_id": batch.column("set_id"), "n": batch.column("n"),
                                   "shingles": pa.array([x.view(np.int64) for x in sets], lists),
                                   "sketch": pa.array(list(map(parity_sketch, sets)), lists)}).filter(wanted)
    return emit


def _rarest_first(candidates: DataFrame) -> DataFrame:
    """``prefix``: the first ``length`` of the ``shared`` shingles, those that fewest candidates hold first."""
    held = candidates.select("set_id", "n", "length", F.explode("shared").alias("shingle"))
    ranked = held.join(held.groupBy("shingle").agg(F.count("*").alias("holders")), "shingle")
    return (ranked.groupBy("set_id", "n", "length")
            .agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("ranked"))
            .select("set_id", "n", F.slice("ranked.shingle", 1, F.col("length")).alias("prefix")))


def _own_shingles(sets: DataFrame) -> DataFrame:
    """``set_id``, ``n``, ``sketch`` and ``own``: how many of its shingles no other of these sets holds."""
    single = (sets.select("set_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
              .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last")).where("set_id = last"))
    own = single.groupBy("set_id").agg(F.count("*").alias("own"))
    return (sets.select("set_id", "n", "sketch").dropDuplicates(["set_id"]).join(own, "set_id", "left")
            .select("set_id", "n", "sketch", F.coalesce("own", F.lit(0)).alias("own")))


def _linkable(sets: DataFrame, percent: int) -> DataFrame:
    """The sets that can have a similar one among the others, with their own shingles.

    A set that shares less than ``percent`` of its shingles is similar to none. Without it other sets
    own more, so the count is repeated while it removes a tenth of the sets or more. Stopping earlier
    or later changes only how many pairs are compared.
    """
    left = materialize(_own_shingles(sets).where((F.col("n") - F.col("own")) * 100 >= percent * F.col("n")), "linkable")
    before, now = sets.count(), left.count()
    while now and now <= 0.9 * before:
        held = sets.join(left.select("set_id"), "set_id", "left_semi")
        left = materialize(_own_shingles(held).where((F.col("n") - F.col("own")) * 100 >= percent * F.col("n")), "linkable")
        before, now = now, left.count()
    return left


def _sizes_allow(percent: int) -> Column:
    """Whether the sizes and own shingles of a pair leave room for the similarity."""
    return ((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            & ((100 + percent) * (F.col("own_a") + F.col("own_b")) <= (100 - percent) * (F.col("n_a") + F.col("n_b"))))


def _sketches_allow(percent: int) -> Column:
    """Whether the sketches of a pair leave room for the similarity."""
    both = F.col("n_a") + F.col("n_b")
    sizes = F.least(F.size("sketch_a"), F.size("sketch_b"))
    # The larger sketch is folded to the smaller one's slots; similar sizes differ by one fold at most.
    halves = [F.when(F.size(s) > sizes, F.zip_with(F.slice(s, 1, sizes), F.slice(s, sizes + 1, sizes),
                                                   lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(s))
              for s in ("sketch_a", "sketch_b")]
    differing = F.aggregate(F.zip_with(*halves, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    # The first numbers written out, as compiled code: they settle nearly all pairs of sets of usual size.
    first = sum(F.coalesce(F.bit_count(F.get("sketch_a", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i)))), F.lit(0))
                for i in range(FIRST_NUMBERS))
    return (((F.size("sketch_a") != F.size("sketch_b")) | ((100 + percent) * first <= (100 - percent) * both))
            & ((100 + percent) * differing <= (100 - percent) * both))


def _end(table: DataFrame, end: str, *keys: str) -> DataFrame:
    """``table`` as one end of a pair: all columns but ``keys`` get the suffix ``end``."""
    return table.select(*keys, *[F.col(c).alias(f"{c}_{end}") for c in table.columns if c not in keys])


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets are similar enough."""
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(end), F.col("n").alias(f"n_{end}"),
                                       F.col("shingles").alias(f"set_{end}")), end)
    common = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.where(common * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _sketched(pairs: DataFrame, linkable: DataFrame, percent: int) -> DataFrame:
    """The distinct ones of ``pairs`` (``a``, ``b``) that sketches don't rule out."""
    pairs = pairs.distinct()
    for end in ("a", "b"):
        pairs = pairs.join(linkable.select(F.col("set_id").alias(end), F.col("n").alias(f"n_{end}"),
                                           F.col("sketch").alias(f"sketch_{end}")), end)
    return pairs.where(_sketches_allow(percent)).select("a", "b")


def _differences(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """``apart`` (``set_id``, ``reference``, more) with the shingles that only one of the two sets has."""
    wanted = apart.select("set_id").union(apart.select("reference")).distinct()
    held = materialize(sets.select("set_id", "shingles").join(wanted, "set_id", "left_semi")
                       .dropDuplicates(["set_id"]), "sets-apart")
    base = held.select(F.col("set_id").alias("reference"), F.col("shingles").alias("base"))
    return materialize(
        apart.join(held, "set_id").join(base, "reference")
        .select(*apart.columns, F.size("base").alias("reference_n"),
                F.concat(F.array_except("shingles", "base"), F.array_except("base", "shingles")).alias("differs"))
        .withColumn("d", F.size("differs")), "differences")


def _pairs_by_difference(differences: DataFrame, percent: int) -> DataFrame:
    """Pairs of different parts that can be similar, found by what they both changed of a reference.

    Sets a and b differ in as many shingles as their differences from the reference do. If those are
    so few that they need nothing in common, both sets are similar to the reference itself. Otherwise
    they share a shingle among the first of both, the rarest first. The one with fewer differences
    needs only half as many of them.
    """
    each = differences.select("reference", "set_id", F.explode("differs").alias("shingle"))
    holders = each.groupBy("reference", "shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    ranked = (each.join(holders, ["reference", "shingle"]).groupBy("reference", "set_id")
              .agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("ranked")))
    # Differences that no other set has come first; they match nothing and only take places.
    rest = F.col("d") - F.size("ranked")
    allowed = F.floor(F.col("n") * (100 - percent) / percent)
    posted = materialize(
        differences.drop("differs").join(ranked, ["reference", "set_id"])
        .select("reference", "set_id", "n", "part", "d", allowed.alias("allowed"),
                (allowed + 1 - rest).cast("int").alias("taken"), rest.alias("rest"), "ranked")
        .where("taken > 0")
        .select("reference", "set_id", "n", "part", "d", "allowed", "rest",
                F.posexplode(F.slice("ranked.shingle", 1, F.col("taken"))).alias("at", "shingle"))
        .withColumn("at", F.col("at") + F.col("rest")).drop("rest"), "difference-postings")
    needed = (100 + percent) * (F.col("d_a") + F.col("d_b")) - (100 - percent) * (F.col("n_a") + F.col("n_b"))
    left = F.least(F.col("d_a") - F.col("at_a"), F.col("d_b") - F.col("at_b"))
    keys = ("reference", "shingle")
    return (_end(posted.where("2 * at <= allowed"), "a", *keys).join(_end(posted, "b", *keys), list(keys))
            .where((F.col("part_a") != F.col("part_b"))
                   & (F.struct("d_a", "set_id_a") < F.struct("d_b", "set_id_b"))
                   & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                   & (2 * (100 + percent) * left >= needed))
            .select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")))


def _connected(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of the ``candidates`` (``set_id``, ``n``, ``length``, ``shared``) that are linked."""
    linkable = _linkable(sets, percent)
    prefixes = _rarest_first(candidates.join(linkable.select("set_id"), "set_id", "left_semi"))
    members = materialize(prefixes.join(linkable.select("set_id", "own"), "set_id")
                          .withColumn("alike", F.xxhash64("prefix")), "prefix-members")
    groups = materialize(members.groupBy("n", "alike").agg(F.min(F.struct("own", "set_id", "prefix")).alias("first"))
                         .select("n", "alike", "first.*"), "prefix-groups")
    inside = (members.join(groups.select("n", "alike", F.col("set_id").alias("a")), ["n", "alike"])
              .where("a <> set_id").select("a", F.col("set_id").alias("b")))
    posted = groups.select("set_id", "n", "own", F.explode("prefix").alias("shingle"))
    # The set with the fewest own shingles is what its copies resemble most.
    leaders = (posted.groupBy("shingle").agg(F.min(F.struct(F.col("own") / F.col("n"), "set_id", "n", "own")).alias("best"))
               .select("shingle", "best.set_id", "best.n", "best.own"))
    pairs = (_end(leaders, "a", "shingle").join(_end(posted, "b", "shingle"), "shingle")
             .where((F.col("set_id_a") != F.col("set_id_b")) & _sizes_allow(percent))
             .select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")))
    links = materialize(_verified(_sketched(inside.union(pairs), linkable, percent), sets, percent), "links")

    connected = materialize(components(links), "connected")
    weights = connected.groupBy("component").agg(F.count("*").alias("weight"))
    placed = materialize(
        members.join(connected.join(weights, "component").withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("set_id", "n", F.coalesce("component", "set_id").alias("part"), F.coalesce("weight", F.lit(1)).alias("weight"),
                F.explode("prefix").alias("shingle")), "postings")
    # A part is named by one of its sets. That of the largest part is the reference of all that share the shingle.
    split = (placed.groupBy("shingle").agg(F.min("part").alias("least"), F.max("part").alias("most"),
                                           F.max(F.struct("weight", "part")).alias("largest"))
             .where("least < most").select("shingle", F.col("largest.part").alias("reference")))
    apart = materialize(placed.join(split, "shingle").select("set_id", "n", "part", "reference").distinct(), "apart")
    differences = _differences(apart, sets)
    close = (differences.where((F.col("set_id") != F.col("reference"))
                               & ((100 + percent) * F.col("d") <= (100 - percent) * (F.col("n") + F.col("reference_n"))))
             .select(F.col("reference").alias("a"), F.col("set_id").alias("b")))
    rest = _verified(_sketched(_pairs_by_difference(differences, percent), linkable, percent), sets, percent)
    # Only the parts are left to connect.
    more = close.union(rest)
    for end in ("a", "b"):
        more = (more.join(connected.select(F.col("node").alias(end), F.col("component").alias("part")), end, "left")
                .withColumn(end, F.coalesce("part", end)).drop("part"))
    merged = components(more)
    moved = connected.join(merged.select(F.col("node").alias("component"), F.col("component").alias("to")), "component", "left")
    return (moved.select("node", F.coalesce("to", "component").alias("component"))
            .union(merged.join(connected.select("node"), "node", "left_anti").select("node", "component")))


def _bit(key: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(bits))


def likely_members(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` can be in ``keys``: all that are, and about one in sixteen of the others.

    Only bitmaps are sent out, so that a join with many keys need not shuffle the texts that it drops.
    """
    bits = BITS_PER_KEY * max(keys.count(), 1)
    taken = (keys.select(_bit(F.col("key"), bits).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("_bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_taken")))
    bit = _bit(F.col("key"), bits)
    place = F.bitmap_bit_position(bit).cast("int")
    octet = F.conv(F.hex(F.substring("_taken", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(taken), "_bucket")
            .where(F.getbit(octet, place % 8) == 1).select(*rows.columns))


def join_similar(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when their sets of ``width``-word shingles (A-Z in lower case, words
    between ASCII white space) have a Jaccard similarity of at least ``percent`` / 100.
    ``component_id`` is the smallest id reachable over links, the document's own included.

    A text with fewer words is one shingle. Null, empty and blank texts have none and are linked
    with nothing. Repeated rows get equal results. Documents without an id link others like any document;
    their own id stays null and never names a component that has other ids.
    """
    doc_id = F.col("doc_id").cast("long")
    keyed = docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.xxhash64("text")).alias("key"), "text")
    scanned = materialize(keyed.mapInArrow(
        _prefixes(width, percent), "doc_id long, key long, n long, set_id long, first array<long>"), "shingle-sets")
    filled = scanned.where("n > 0")
    shared = (filled.select("set_id", F.explode("first").alias("shingle")).repartition("shingle")
              .sortWithinPartitions("shingle", "set_id").mapInArrow(_shared, "set_id long, shingle long"))
    sizes = filled.groupBy("set_id").agg(F.max("n").alias("n"), F.max(F.size("first")).alias("seen"),
                                         F.min("key").alias("key"))
    spare = F.col("seen") - (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)
    candidates = materialize(
        shared.groupBy("set_id").agg(F.collect_list("shingle").alias("shared")).join(sizes, "set_id")
        .withColumn("length", (F.size("shared") - spare).cast("int")).where("length > 0")
        .select("set_id", "key", "n", "length", "shared"), "candidates")
    texts = likely_members(keyed.select("key", "text"), candidates).join(candidates.select("key", "set_id", "n"), "key")
    sets = materialize(texts.select("set_id", "n", "text").mapInArrow(
        _whole_sets(width), "set_id long, n long, shingles array<long>, sketch array<long>"), "whole-sets")
    connected = _connected(candidates, sets, percent)
    parts = (scanned.select("doc_id", "n", "set_id")
             .join(connected.withColumnRenamed("node", "set_id"), "set_id", "left")
             .select("doc_id", "n", F.when(F.col("n") > 0, F.coalesce("component", "set_id")).alias("part")))
    parts = materialize(parts, "parts")
    least = parts.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("component_id"))
    return (parts.where("part is not null").join(least, "part").select("doc_id", "n", "component_id")
            .union(parts.where("part is null").select("doc_id", "n", "doc_id"))
            .select("doc_id", F.col("n").alias("n_shingles"), "component_id"))


def run_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: 4-word shingles, similarity 0.85 or more."""
    return join_similar(read_table(spark, sf_dir, "documents"))
