"""Token counts of whole documents, without tokenizing any word twice.

A pre-token is a run of characters between ASCII white space. The vocabularies served here drop
white space and never join text across it (lower-casing, composition and special strings stay
inside a run as well), so a document's token count is the sum of its pre-tokens' counts.
"""

from __future__ import annotations

import os
import posixpath
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lanecast.session import materialize
from lanecast.sources.tables import read_table

#: Pre-tokens whose piece counts every task holds in memory; the others are joined by a shuffle.
FREQUENT_WORDS = 250_000
#: Distinct pre-tokens that a task counts before it hands them on.
COUNTER_WORDS = 100_000
TOKEN_LIMIT = 2048


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def emit() -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(counts.keys(), pa.binary()),
                                "n": pa.array(counts.values(), pa.int64())})

    for batch in batches:
        for text in batch.column("text"):
            counts.update(text.as_buffer().to_pybytes().split() if text.is_valid else ())
            if len(counts) >= COUNTER_WORDS:
                yield emit()
                counts.clear()
    yield emit()


def _piece_counter(model: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side already
        tokenizer = Tokenizer.from_str(model)
        for batch in batches:
            words = [w.decode() for w in batch.column("word").to_pylist()]
            pieces = [len(e) for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            yield pa.record_batch({"word": batch.column("word"), "n": batch.column("n"),
                                   "pieces": pa.array(pieces, pa.int32())})
    return count


def _document_counter(frequent):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for batch in batches:
            rows, words, sizes, amounts = [], [], [], []
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                total = 0
                for word, n in Counter(raw.split()).items():
                    pieces = known.get(word)
                    if pieces is None:
                        rows.append(row)
                        words.append(word)
                        sizes.append(None)
                        amounts.append(n)
                    else:
                        total += n * pieces
                rows.append(row)
                words.append(b" %d" % row)
                sizes.append(len(raw))
                amounts.append(total)
            ids = dict(zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist()))
            yield pa.record_batch({
                "row": pa.array(rows, pa.int64()), "word": pa.array(words, pa.binary()),
                "doc_id": pa.array([None if s is None else ids[r] for r, s in zip(rows, sizes)], pa.int64()),
                "n_bytes": pa.array(sizes, pa.int64()), "n": pa.array(amounts, pa.int64())})
    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, token_limit: int = TOKEN_LIMIT,
                 frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Token count per row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Every distinct pre-token is tokenized once. Its piece count is then joined to the documents'
    pre-token frequencies; no token ids are kept. The ``frequent_words`` most frequent pre-tokens
    (a fixed number, whatever the input) are looked up in memory, which also keeps them from
    becoming hot join keys; all others are joined by a shuffle.

    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows and repeated or null ids give
    one result row each. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()
    words = (docs.select("text").mapInArrow(_word_counts, "word binary, n long")
             .groupBy("word").agg(F.sum("n").alias("n")))
    pieces = materialize(words.mapInArrow(_piece_counter(model), "word binary, n long, pieces int"), "pieces")
    top = pieces.orderBy(F.desc("n"), "word").limit(frequent_words).select("word", "pieces").toArrow()
    frequent = spark.sparkContext.broadcast(
        dict(zip(top.column("word").to_pylist(), top.column("pieces").to_pylist())))
    # One row per document and rare pre-token, and one per document with the rest already summed.
    # The latter's key holds a space, so it matches no pre-token and spreads over all partitions.
    parts = (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
             .mapInArrow(_document_counter(frequent), "row long, word binary, doc_id long, n_bytes long, n long"))
    return (parts.join(pieces.select("word", "pieces"), "word", "left")
            .groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"),
                 F.sum(F.col("n") * F.coalesce("pieces", F.lit(1))).alias("n_tokens"))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > token_limit).alias("over_limit")))


def run_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of ``documents`` in the lower-case word vocabulary of ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, sf_dir, "documents"),
                        posixpath.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
