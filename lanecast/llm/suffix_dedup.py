"""Removal of text that already occurred, keeping its first copy.

In suffix order, suffixes that begin alike are neighbours. The nearest ones with a smaller position
hold the longest previous factor of a suffix: the longest match that starts earlier. Only
factors of ``FACTOR_BYTES`` or more matter here, so suffixes are ordered by that many bytes, and
equal ones by position: the previous smaller position is then next to each suffix, if it has one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lanecast.llm.repeated_windows import Windows, byte_units, covered, original_id, repeated_windows
from lanecast.sources.tables import read_table

FACTOR_BYTES = 100


def _cut(width: int, with_text: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, high, text, marks in zip(*(batch.column(c) for c in ("doc_id", "high", "text", "marks"))):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                removed = covered(marks, high.as_py(), len(raw), width)
                kept = np.frombuffer(raw, np.uint8)[~removed].tobytes()
                starts = np.flatnonzero(np.diff(removed.astype(np.int8), prepend=0) == 1)
                rows.append({"doc_id": doc_id.as_py(), "n_bytes": len(raw), "n_removed": int(removed.sum()),
                             "n_spans": len(starts), "kept_sha256": hashlib.sha256(kept).hexdigest(),
                             "kept": kept if with_text else None})
            yield pa.RecordBatch.from_pylist(rows, pa.schema({
                "doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(),
                "kept_sha256": pa.string(), "kept": pa.binary()}))
    return cut


def drop_previous_factors(docs: DataFrame, min_bytes: int = FACTOR_BYTES, with_text: bool = True) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without bytes of factors that start earlier in the corpus.

    Earlier means a smaller ``doc_id``, or before in the same document; overlapping matches count.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` and,
    if asked for, the remaining bytes as ``kept`` (a cut may fall inside a character).

    Null and short texts stay as they are. Repeated rows are one document and get equal results.
    Different texts under one id follow each other in a fixed order. A null id comes first.
    """
    windows = Windows(byte_units, min_bytes, max(min_bytes // 3, 1), first_stays=True)
    return (repeated_windows(docs, windows)
            .mapInArrow(_cut(min_bytes, with_text), "doc_id long, n_bytes long, n_removed long, n_spans long, "
                                                    "kept_sha256 string, kept binary")
            .withColumn("doc_id", original_id()))


def run_suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every text of ``documents`` without matches of 100 bytes that start earlier."""
    return drop_previous_factors(read_table(spark, sf_dir, "documents"), with_text=False).drop("kept")
