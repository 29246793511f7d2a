"""Text quality classifier: a factorisation machine over hashed words and structure statistics.

Besides a weight per feature, every feature has a short vector; the dot products of these vectors
weigh pairs of features. All pairs of a document are summed in linear time, as half of the square
of the sum less the sum of the squares.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.sources.tables import read_table

WORD_FEATURES = 2048
#: Labelled documents that a model is fitted on at most, drawn by a hash of their ids.
TRAINING_ROWS = 6000
FACTORS = 8
STEPS = 250
#: Rows that a step of the fit looks at together, to keep its memory small.
BLOCK_ROWS = 1000
LEARNING_RATE = 0.03
DECAY = 1e-4

LETTERS_UPPER, DIGITS, SPACES = (np.zeros(256, bool) for _ in range(3))
LETTERS_UPPER[65:91] = DIGITS[48:58] = SPACES[[9, 10, 11, 12, 13, 32]] = True
SYMBOLS = [ord(c) for c in "!#$%&*|@<>{}=_.,;:?\"'()/\n"]


def structure_statistics(raw: bytes, words: list[bytes], counts: Counter) -> list[float]:
    """Shape of a text: its size, word lengths, repetition and shares of kinds of characters."""
    n, n_words = max(len(raw), 1), max(len(words), 1)
    histogram = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    lines = raw.split(b"\n")
    return [math.log1p(len(raw)), math.log1p(len(words)), len(raw) / n_words, len(counts) / n_words,
            max(counts.values(), default=0) / n_words, repeats / n_words, len(set(lines)) / len(lines),
            len(raw) / len(lines) / 1000, histogram[LETTERS_UPPER].sum() / n, histogram[DIGITS].sum() / n,
            histogram[SPACES].sum() / n, histogram[128:].sum() / n, *(histogram[SYMBOLS] / n)]


def text_features(raw: bytes) -> tuple[list[float], np.ndarray, np.ndarray]:
    """Structure statistics, and the hashed words with weights of unit length."""
    words = raw.split()
    counts = Counter(words)
    slots = np.fromiter((crc32(w) & (WORD_FEATURES - 1) for w in counts), np.int64, len(counts))
    weights = np.sqrt(np.fromiter(counts.values(), float, len(counts)))
    return structure_statistics(raw, words, counts), slots, weights / max(np.linalg.norm(weights), 1.0)


@dataclass
class FactorisationMachine:
    """``centre`` and ``scale`` standardise the statistics, which come before the hashed words."""

    centre: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def standardised(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip((statistics - self.centre) / self.scale, -4, 4)

    def score(self, raw: bytes) -> float:
        """Probability that the text is good."""
        statistics, slots, word_weights = text_features(raw)
        k = len(self.centre)
        hashed = np.bincount(slots, word_weights, WORD_FEATURES)
        used = np.flatnonzero(hashed)
        x = np.concatenate([self.standardised(np.array(statistics)), hashed[used]])
        at = np.concatenate([np.arange(k), used + k])
        scaled = self.factors[at] * x[:, None]
        pairs = 0.5 * (scaled.sum(0) ** 2 - (scaled ** 2).sum(0)).sum()
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at] @ x + pairs, -30, 30))))


def fit_machine(statistics: np.ndarray, x: np.ndarray, labels: np.ndarray, seed: int = 7) -> FactorisationMachine:
    """Minimise the log loss by Adam over all training rows at once.

    ``x`` has the hashed words after as many free columns as there are statistics. These are filled here, so
    that the words are in memory only once.
    """
    if not len(labels):
        raise ValueError("no labelled documents to learn from")
    centre, scale = statistics.mean(0), np.maximum(statistics.std(0), 1e-6)
    k = statistics.shape[1]
    x[:, :k] = np.clip((statistics - centre) / scale, -4, 4)
    rate = np.clip(labels.mean(), 0.01, 0.99)
    parts = [np.array([np.log(rate / (1 - rate))], np.float32), np.zeros(x.shape[1], np.float32),
             np.random.default_rng(seed).normal(0, 0.02, (x.shape[1], FACTORS)).astype(np.float32)]
    means, squares = ([np.zeros_like(p) for p in parts] for _ in range(2))
    for step in range(1, STEPS + 1):
        bias, weights, factors = parts
        gradients = [np.zeros_like(bias), DECAY * weights, DECAY * factors]
        for at in range(0, len(x), BLOCK_ROWS):
            rows, marked = x[at:at + BLOCK_ROWS], labels[at:at + BLOCK_ROWS]
            squared, sums = rows ** 2, rows @ factors
            logit = bias[0] + rows @ weights + 0.5 * ((sums ** 2).sum(1) - squared @ (factors ** 2).sum(1))
            error = ((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - marked) / len(labels)).astype(np.float32)
            gradients[0] += error.sum()
            gradients[1] += rows.T @ error
            gradients[2] += rows.T @ (error[:, None] * sums) - factors * (squared.T @ error)[:, None]
        for i, g in enumerate(gradients):
            means[i] = 0.9 * means[i] + 0.1 * g
            squares[i] = 0.999 * squares[i] + 0.001 * g ** 2
            parts[i] = parts[i] - LEARNING_RATE * (means[i] / (1 - 0.9 ** step)) / (
                np.sqrt(squares[i] / (1 - 0.999 ** step)) + 1e-8)
    return FactorisationMachine(centre, scale, float(parts[0][0]), parts[1], parts[2])


def merged_slots(slots: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each slot once, with the sum of its weights, in the precision that a model is fitted in."""
    hashed = np.zeros(WORD_FEATURES, np.float32)
    np.add.at(hashed, slots, weights)
    used = np.flatnonzero(hashed)
    return used.astype(np.int16), hashed[used]


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_features(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column("text")]
        words = [merged_slots(*r[1:]) for r in rows]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "label": batch.column("label"),
                               "statistics": pa.array([r[0] for r in rows], pa.list_(pa.float64())),
                               "slots": pa.array([w[0] for w in words], pa.list_(pa.int16())),
                               "weights": pa.array([w[1] for w in words], pa.list_(pa.float32()))})


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on at most ``max_rows`` labelled documents (``labels``: ``doc_id``, ``label`` 0 or 1).

    The bound is fixed, so the fit takes the same memory and time for any corpus. Null labels and
    labels without a document are left out; of several texts with one id the first in order is taken.
    Without any labelled document it raises ValueError.
    """
    drawn = (labels.where("label is not null and doc_id is not null")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    table = (docs.select("doc_id", "text").join(drawn.select("doc_id", F.col("label").cast("int")), "doc_id")
             .groupBy("doc_id", "label").agg(F.min("text").alias("text"))
             .select(F.col("doc_id").cast("string"), "label", "text").mapInArrow(
                 _featurise, "doc_id string, label int, statistics array<double>, slots array<short>, weights array<float>")
             .toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")]))
    if not len(table):
        raise ValueError("no labelled documents to learn from")
    flat = lambda name: table.column(name).combine_chunks().flatten().to_numpy()
    statistics = flat("statistics").reshape(len(table), -1)
    row = np.repeat(np.arange(len(table)), pc.list_value_length(table.column("slots")).to_numpy())
    x = np.zeros((len(table), statistics.shape[1] + WORD_FEATURES), np.float32)
    x[row, flat("slots") + statistics.shape[1]] = flat("weights")
    return fit_machine(statistics, x, table.column("label").to_numpy())


def score_quality(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """``docs`` with ``quality_score``, from 0 to 1; higher is better.

    Only ``text`` is looked at. Null and empty texts get the score of an empty text,
    and a column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = shared.value
        for texts in batches:
            yield pa.array([machine.score(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts],
                           pa.float64())

    return docs.withColumn("quality_score", score("text"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for evaluation and never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on_labels(spark: SparkSession, docs: DataFrame, sf_dir: str) -> FactorisationMachine:
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    return train_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))


def run_quality_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every text of ``documents``, learned from two thirds of ``labels``."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_on_labels(spark, docs, sf_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
