"""Windows of a fixed width that occur at several places of a corpus, found exactly.

A text is a sequence of units (bytes or words). Comparing every window with every other one would
shuffle a row per unit. Instead each window elects the smallest of the short fingerprints inside
it. Equal windows elect equally, and neighbours mostly elect the same one, so a row per elected
place (its *block* of windows) is enough:

1. Blocks are sorted by elected fingerprint and content. Blocks that occur again whole settle most
   windows.
2. Where blocks share only the fingerprint, a match begins or ends inside them. Their windows, and
   only theirs, are then sorted one by one.

Rows travel as fingerprints of 128 bits. No group is gathered: tasks walk through sorted rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.session import materialize

#: Longer sequences are cut into pieces of this size, which overlap by a window less one unit.
PIECE = 1 << 20
PLACE = np.uint64(PIECE - 1)
#: Bits of a position that hold the offset. Those above tell texts of a repeated id apart.
OFFSET_BITS = 40

_random = np.random.default_rng(20240229)
BYTE_CODES = _random.integers(0, 1 << 64, 256, np.uint64, endpoint=False)
#: Multipliers for joining two halves of a window, by the level of the halves; all are 3 modulo 4.
JOINS = _random.integers(0, 1 << 64, 64, np.uint64, endpoint=False) | np.uint64(3)
RADIX = np.uint64(0x9E3779B97F4A7C15)
RADIX_INVERSE = np.uint64(pow(int(RADIX), -1, 1 << 64))

ROWS = "h long, u long, doc_id long, at long, n int, state byte"
MARKS = "doc_id long, at long, n int, open boolean"
#: States of a row: nothing known, known to be repeated, and settled without any comparison.
UNKNOWN, REPEATED, SETTLED = range(3)


@dataclass(frozen=True)
class Windows:
    """``width`` units per window, elected fingerprints of ``grain`` units.

    With ``first_stays`` a window counts as repeated only if it also starts earlier: at a smaller
    document id, or before in the same document. Otherwise all its places count.
    """

    units: Callable[[bytes], np.ndarray]
    width: int
    grain: int
    first_stays: bool


def byte_units(raw: bytes) -> np.ndarray:
    return BYTE_CODES[np.frombuffer(raw, np.uint8)]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_scales = [_powers(RADIX, 1 << 16), _powers(RADIX_INVERSE, 1 << 16)]


def word_units(raw: bytes) -> np.ndarray:
    """A fingerprint per word between ASCII white space."""
    if len(raw) >= len(_scales[0]):
        _scales[:] = _powers(RADIX, 2 * len(raw)), _powers(RADIX_INVERSE, 2 * len(raw))
    codes = np.frombuffer(raw, np.uint8)
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(BYTE_CODES[codes] * _scales[0][:len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _scales[1][starts])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def stretches(units: np.ndarray, lengths: tuple[int, int]) -> list[np.ndarray]:
    """Fingerprints of all stretches of each length, by joining stretches of powers of two."""
    found: list = [None, None]
    stretch, size, level = units, 1, 0
    while True:
        for i, length in enumerate(lengths):
            if length & size:
                done = length & (size - 1)
                found[i] = stretch if found[i] is None else (
                    found[i][:len(found[i]) - size] * JOINS[32 + level] + stretch[done:])
        size, level = 2 * size, level + 1
        if size > max(lengths):
            return found
        stretch = stretch[:-size // 2] * JOINS[level] + stretch[size // 2:]


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        x, size = np.minimum(x[:-size], x[size:]), 2 * size
    return np.minimum(x[:len(x) - width + size], x[width - size:])


def blocks(units: np.ndarray, windows: Windows) -> Iterator[tuple[np.ndarray, ...]]:
    """Per piece: its offset; first window, window count and elected place of each block; and the
    fingerprints of all places and of all windows."""
    for base in range(0, max(len(units) - windows.width + 1, 0), PIECE - windows.width + 1):
        piece = units[base:base + PIECE]
        grains, whole = stretches(piece, (windows.grain, windows.width))
        grains = mixed(grains)
        ranked = (grains & ~PLACE) | np.arange(len(grains), dtype=np.uint64)
        elected = (_sliding_min(ranked, windows.width - windows.grain + 1) & PLACE).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(elected[1:] != elected[:-1]) + 1])
        yield base, starts, np.diff(starts, append=len(elected)), elected[starts], grains, whole


def _rows(h, u, doc_ids, at, n, state) -> pa.RecordBatch:
    return pa.record_batch({"h": h.view(np.int64), "u": u.view(np.int64), "doc_id": doc_ids, "at": at,
                            "n": n.astype(np.int32), "state": state.astype(np.int8)})


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before in any of ``columns``."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _block_rows(windows: Windows):
    """A row per block. Within a batch, only the earliest of equal blocks is sent to be compared."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc_id, high, text in zip(batch.column("doc_id").to_pylist(), batch.column("high").to_pylist(),
                                          batch.column("text")):
                units = windows.units(text.as_buffer().to_pybytes()) if text.is_valid else np.zeros(0, np.uint64)
                for base, starts, n, places, grains, whole in blocks(units, windows):
                    content = mixed(whole[starts] * JOINS[30] + whole[starts + n - 1] * JOINS[31]
                                    + (n + ((places - starts) << 32)).astype(np.uint64))
                    parts.append((grains[places], content, np.full(len(n), doc_id), high + base + starts, n))
            if not parts:
                continue
            h, u, doc_ids, at, n = map(np.concatenate, zip(*parts))
            order = np.lexsort((at, doc_ids, u, h))
            h, u, doc_ids, at, n = (c[order] for c in (h, u, doc_ids, at, n))
            first = np.flatnonzero(run_starts(h, u))
            lead = np.repeat(first, np.diff(first, append=len(h)))
            elsewhere = (doc_ids != doc_ids[lead]) | (at != at[lead])
            state = np.full(len(h), UNKNOWN)
            if not windows.first_stays:
                state[first[np.logical_or.reduceat(elsewhere, first)]] = REPEATED
            sent = lead == np.arange(len(h))
            yield _rows(h[sent], u[sent], doc_ids[sent], at[sent], n[sent], state[sent])
            if elsewhere.any():
                yield _settled_rows(doc_ids[elsewhere], at[elsewhere], n[elsewhere])
    return emit


def _settled_rows(doc_ids: np.ndarray, at: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Adjoining blocks in one row, under keys of their own that spread over all partitions."""
    order = np.lexsort((at, doc_ids))
    doc_ids, at, n = doc_ids[order], at[order], n[order]
    new = run_starts(doc_ids, at - np.cumsum(n) + n)
    starts = np.flatnonzero(new)
    key = mixed(doc_ids[starts].astype(np.uint64) * RADIX + at[starts].astype(np.uint64))
    return _rows(key, key, doc_ids[starts], at[starts], np.add.reduceat(n, starts), np.full(len(starts), SETTLED))


def _walk(first_stays: bool):
    """Mark repeated rows in rows sorted by (h, u, doc_id, at).

    Rows with equal (h, u) are equal stretches of text. The first of them is marked ``open`` when
    its ``h`` has more than one ``u``: then parts of it may occur in the others. Between batches
    at most two rows are kept, the first of the last ``h`` and the first of its last ``u``.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = {name: np.zeros(0, np.int64) for name in ("h", "u", "doc_id", "at", "n", "state")}
        opened = told = np.zeros(0, bool)  # of the kept rows: whether they have been marked so
        for batch in batches:
            if not batch.num_rows:
                continue
            c = {name: np.concatenate([old, batch.column(name).to_numpy()]) for name, old in kept.items()}
            size = len(c["h"])
            opened, told = (np.concatenate([x, np.zeros(size - len(x), bool)]) for x in (opened, told))
            new_h, new_u = run_starts(c["h"]), run_starts(c["h"], c["u"])
            first = np.flatnonzero(new_u)
            lead = np.repeat(first, np.diff(first, append=size))
            elsewhere = (c["doc_id"] != c["doc_id"][lead]) | (c["at"] != c["at"][lead])
            repeated = elsewhere | (c["state"] == SETTLED)
            if not first_stays:
                group = np.logical_or.reduceat(elsewhere | (c["state"] == REPEATED), first)
                repeated |= np.repeat(group, np.diff(first, append=size))
            of_h = np.flatnonzero(new_h)
            contents = np.add.reduceat(new_u.astype(np.int64), of_h)
            mixed_h = np.repeat(contents > 1, np.diff(of_h, append=size))
            to_open = new_u & mixed_h
            for chosen, is_open in ((repeated & ~told, False), (to_open & ~opened, True)):
                if chosen.any():
                    yield pa.record_batch({"doc_id": c["doc_id"][chosen], "at": c["at"][chosen],
                                           "n": c["n"][chosen].astype(np.int32),
                                           "open": np.full(chosen.sum(), is_open)})
            keep = np.unique([of_h[-1], first[-1]])
            kept = {name: x[keep] for name, x in c.items()}
            opened, told = to_open[keep] | opened[keep], repeated[keep] | told[keep]
    return mark


def _window_rows(windows: Windows):
    """A row per window of the open blocks of each text."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, high, text, marks in zip(batch.column("doc_id").to_pylist(), batch.column("high").to_pylist(),
                                                 batch.column("text"), batch.column("marks")):
                units = windows.units(text.as_buffer().to_pybytes())
                wanted = covered(marks, high, len(units), 1)
                for base, starts, n, places, grains, whole in blocks(units, windows):
                    at = np.flatnonzero(wanted[base:base + len(whole)])
                    elected = grains[np.repeat(places, n)[at]]
                    yield _rows(elected, mixed(whole[at]), np.full(len(at), doc_id), high + base + at,
                                np.ones(len(at)), np.full(len(at), UNKNOWN))
    return emit


def covered(marks: pa.Scalar, high: int, size: int, width: int) -> np.ndarray:
    """Which of ``size`` units lie in a marked window of ``width`` units."""
    steps = np.zeros(size + 1, np.int64)
    if marks.is_valid:
        at = marks.values.field("at").to_numpy() - high
        np.add.at(steps, at, 1)
        np.add.at(steps, np.minimum(at + marks.values.field("n").to_numpy() + width - 1, size), -1)
    return np.cumsum(steps[:-1]) > 0


def _marked(rows: DataFrame, first_stays: bool, keys: tuple[str, ...] = ("h",)) -> DataFrame:
    return (rows.repartition(*keys).sortWithinPartitions("h", "u", "doc_id", "at")
            .mapInArrow(_walk(first_stays), MARKS))


def _with_marks(keyed: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    high = (F.shiftright("at", OFFSET_BITS) * (1 << OFFSET_BITS)).alias("high")
    by_text = marks.groupBy("doc_id", high).agg(F.collect_list(F.struct("at", "n")).alias("marks"))
    return keyed.join(by_text, ["doc_id", "high"], how)


def repeated_windows(docs: DataFrame, windows: Windows) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``high`` and ``marks``: the repeated windows of each text.

    ``covered`` turns ``marks`` into units. Texts that share an id are ordered by a hash; rows
    that repeat id and text are one document. A null id comes before all others.
    """
    high = F.pmod(F.xxhash64("text"), F.lit(1 << 16)) * (1 << OFFSET_BITS)
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"), "text",
                        high.alias("high"))
    marks = materialize(_marked(keyed.mapInArrow(_block_rows(windows), ROWS), windows.first_stays), "blocks")
    single = (_with_marks(keyed, marks.where("open"), "inner").mapInArrow(_window_rows(windows), ROWS))
    closer = materialize(_marked(single, windows.first_stays, ("h", "u")).where("not open"), "windows")
    return _with_marks(keyed, marks.where("not open").unionByName(closer), "left")


def original_id() -> Column:
    return F.when(F.col("doc_id") != -(1 << 63), F.col("doc_id")).alias("doc_id")
