"""Near-duplicate vectors from binary codes that estimate inner products without bias.

A vector is rotated at random and reduced to the signs of its components. The inner product of a
rotated vector with another one's signs, divided by that one's stored correction factor, estimates
their cosine, and the factor also bounds the error. Pairs whose bound stays below the threshold are done;
the others are computed exactly, in double precision.

Vectors meet in buckets of equal sign bits, several times with different bits. The number of bits
follows the size of the largest label, the number of buckets per vector the recall asked for.
Large buckets are compared block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.llm.components import components
from lanecast.session import materialize
from lanecast.sources.tables import read_table

COSINE = 0.98
#: Share of the pairs exactly at the threshold that meet in a bucket; closer pairs meet more often.
RECALL = 0.998
#: Vectors that a bucket should hold on average, and most vectors compared with as many others at once.
BUCKET_ROWS, BLOCK_ROWS = 400, 1000
#: Standard errors between an estimate and its bound.
CONFIDENCE = 4.0

CODED = "id long, weight long, bands array<int>, signs binary, factor double, vector array<double>"


def rotation(size: int, turn: int) -> np.ndarray:
    """Random orthogonal matrix, the same wherever it is made."""
    q, r = np.linalg.qr(np.random.default_rng((turn, size)).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def band_layout(largest: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits per bucket and buckets per vector."""
    bits = min(max(2, round(math.log2(max(largest, 1) / BUCKET_ROWS))), 30)
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _coder(bits: int, bands: int):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            sizes = np.asarray(vectors.value_lengths())
            for size in np.unique(sizes):
                chosen = np.flatnonzero(sizes == size)
                x = vectors.take(pa.array(chosen)).flatten().to_numpy().reshape(-1, size).astype(float)
                x /= np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                turns = -(-bits * bands // size)
                signs = np.hstack([x @ rotation(size, t) > 0 for t in range(turns)])
                places = signs[:, :bits * bands].reshape(-1, bands, bits) @ (1 << np.arange(bits))
                factor = np.abs(x @ rotation(size, 0)).sum(1) / math.sqrt(size)
                packed = np.packbits(signs[:, :size], axis=1)
                yield pa.record_batch({
                    "id": batch.column("id").take(pa.array(chosen)), "weight": batch.column("weight").take(pa.array(chosen)),
                    "bands": pa.array(list(places.astype(np.int32)), pa.list_(pa.int32())),
                    "signs": pa.array([p.tobytes() for p in packed], pa.binary()), "factor": factor,
                    "vector": pa.array(list(x), pa.list_(pa.float64())),
                    "kind": batch.column("kind").take(pa.array(chosen))})
    return code


def _linked(left: slice, right: slice, vectors: np.ndarray, rotated: np.ndarray, codes: np.ndarray,
            factors: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs between two blocks that reach ``cosine``."""
    size = vectors.shape[1]
    f = factors[right]
    estimate = rotated[left] @ codes[right].T / (math.sqrt(size) * f)
    error = CONFIDENCE * np.sqrt(np.maximum(1 - f ** 2, 0)) / (f * math.sqrt(max(size - 1, 1)))
    a, b = np.nonzero(estimate + error >= cosine - 1e-6)
    a, b = a + left.start, b + right.start
    if left == right:
        a, b = a[a < b], b[a < b]
    exact = np.concatenate([np.einsum("ij,ij->i", vectors[a[i:i + 50_000]], vectors[b[i:i + 50_000]])
                            for i in range(0, len(a), 50_000)] or [np.zeros(0)])
    return a[exact >= cosine], b[exact >= cosine]


def _compare(cosine: float):
    """Links within a block, or between two. Each vector gets the weight of its partners and one
    link, to the smallest vector that it is connected with here."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("part", "ascending"), ("id", "ascending")])
        ids, weight, part, band = (table.column(c).to_numpy() for c in ("id", "weight", "part", "band"))
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        bands = table.column("bands").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        size = vectors.shape[1]
        packed = np.frombuffer(b"".join(table.column("signs").to_pylist()), np.uint8).reshape(len(ids), -1)
        codes = 2.0 * np.unpackbits(packed, axis=1, count=size) - 1
        half = int(np.searchsorted(part, part[0], "right"))
        left = slice(0, half)
        right = slice(half, len(ids)) if table.column("crossed")[0].as_py() else left
        a, b = _linked(left, right, vectors, vectors @ rotation(size, 0), codes, table.column("factor").to_numpy(), cosine)
        # A pair that met in an earlier band has been counted there.
        earlier = (bands[a, :band[0]] == bands[b, :band[0]]).any(1)
        a, b = a[~earlier], b[~earlier]
        partners = np.bincount(a, weight[b], len(ids)) + np.bincount(b, weight[a], len(ids))
        least = np.arange(len(ids))
        while True:
            before = least.copy()
            np.minimum.at(least, a, before[b])
            np.minimum.at(least, b, before[a])
            least = least[least]
            if (least == before).all():
                break
        found = np.flatnonzero(partners)
        return pa.table({"id": ids[found], "partners": partners[found].astype(np.int64), "link": ids[least[found]]})
    return compare


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: it is not null or zero, and all components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``
    (``vec_id``, ``embedding``, ``label``).

    Vectors of the same label are linked at a cosine of ``cosine`` or more. ``n_links`` counts the
    other vectors linked directly, ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the vectors that carry their component's id. Equal vectors are compared as one.

    Vectors without a direction or label, and of different lengths, are linked with nothing. Rows
    that repeat id and vector are one vector. A null id is counted as no vector and keeps no id.
    """
    rows = materialize(vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), "label",
        F.when(usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(),
               F.xxhash64("label", "embedding")).alias("content")), "vectors")
    distinct = materialize(rows.where("content is not null").groupBy("content").agg(
        F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("weight"), F.first("embedding").alias("embedding"),
        F.first(F.xxhash64("label", F.size("embedding"))).alias("kind")), "distinct-vectors")
    largest = distinct.groupBy("kind").count().agg(F.max("count")).first()[0] or 0
    bits, bands = band_layout(largest, cosine, recall)
    coded = materialize(distinct.select("id", "weight", "embedding", "kind")
                        .mapInArrow(_coder(bits, bands), f"{CODED}, kind long"), "codes")
    placed = coded.select("*", F.posexplode("bands").alias("band", "place"))
    blocks = (placed.groupBy("kind", "band", "place").count()
              .select("kind", "band", "place", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("parts"))
              .where("parts > 1"))
    part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))).cast("int")
    cells = (placed.join(blocks, ["kind", "band", "place"], "left").withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
             .withColumn("crossed", F.col("low") != F.col("high")))
    found = materialize(cells.groupBy("kind", "band", "place", "low", "high").applyInArrow(
        _compare(cosine), "id long, partners long, link long"), "vector-links")
    partners = found.groupBy("id").agg(F.sum("partners").alias("partners"))
    connected = components(found.select(F.col("id").alias("a"), F.col("link").alias("b")))
    least = connected.groupBy("component").agg(F.min("node").alias("least"))
    parts = connected.join(least, "component").select(F.col("node").alias("id"), "least")
    each = (distinct.select("content", "id", "weight").join(partners, "id", "left").join(parts, "id", "left")
            .select("content", (F.col("weight") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
                    F.coalesce("least", "id").alias("component_id")))
    return (rows.select("vec_id", "content").join(each, "content", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def run_vector_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicates among ``embeddings`` with the same label, at a cosine of 0.98 or more."""
    return link_vectors(read_table(spark, sf_dir, "embeddings"))
