"""Removal of passages that the corpus holds more than once, by parsing against reference blocks.

Every text is cut at content-chosen places into reference blocks, which are indexed by
fingerprint. A text is parsed from left to right into the longest factors that other places hold:
indexed blocks that occur elsewhere join into one factor, and where a factor begins or ends inside
a block its windows are compared one by one. Factors of ``PASSAGE_WORDS`` or more are duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lanecast.llm.repeated_windows import Windows, covered, original_id, repeated_windows, word_units
from lanecast.sources.tables import read_table

PASSAGE_WORDS = 35


def _cut(width: int, with_text: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, high, text, marks in zip(*(batch.column(c) for c in ("doc_id", "high", "text", "marks"))):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                removed = covered(marks, high.as_py(), len(words), width)
                kept = b" ".join(w for w, r in zip(words, removed.tolist()) if not r)
                starts = np.flatnonzero(np.diff(removed.astype(np.int8), prepend=0) == 1)
                rows.append({"doc_id": doc_id.as_py(), "n_words": len(words), "n_removed": int(removed.sum()),
                             "n_factors": len(starts), "kept_sha256": hashlib.sha256(kept).hexdigest(),
                             "kept": kept.decode() if with_text else None})
            yield pa.RecordBatch.from_pylist(rows, pa.schema({
                "doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "n_factors": pa.int64(),
                "kept_sha256": pa.string(), "kept": pa.string()}))
    return cut


def drop_repeated_passages(docs: DataFrame, min_words: int = PASSAGE_WORDS, with_text: bool = True) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without words of passages that start anywhere else too.

    All copies of a passage go, the first one included; matches may overlap. Words are separated
    by ASCII white space and compared as they are. Returns ``doc_id``, ``n_words``, ``n_removed``,
    ``n_factors`` (removed runs), ``kept_sha256`` and, if asked for, the remaining words as ``kept``.

    Null texts have no words. Repeated rows are one document, so they don't repeat each other.
    """
    windows = Windows(word_units, min_words, max(min_words // 4, 1), first_stays=False)
    return (repeated_windows(docs, windows)
            .mapInArrow(_cut(min_words, with_text), "doc_id long, n_words long, n_removed long, n_factors long, "
                                                    "kept_sha256 string, kept string")
            .withColumn("doc_id", original_id()))


def run_reference_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every text of ``documents`` without repeated passages of 35 words."""
    return drop_repeated_passages(read_table(spark, sf_dir, "documents"), with_text=False).drop("kept")
