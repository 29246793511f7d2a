"""Benchmark leaks, quality model, source mixing, vectors and web archives on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lanecast.llm import decontamination, quality_model, source_mixing, vector_duplicates, warc_archive


def test_leaked_items_are_found_and_clean_documents_left(spark):
    draw = random.Random(3)
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))
    items = [text(40), text(25), "too short"]
    changed = items[0].split()
    changed[20] = "other"
    docs = spark.createDataFrame([
        (1, text(50) + " " + items[0].upper() + "\n" + text(9)), (2, text(80)), (3, None), (4, items[1]),
        (5, "too short"), (6, text(30) + " " + " ".join(changed))], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.word_offset, r.similarity) for r in
             decontamination.find_leaks(docs, benchmark, similarity=0.7).collect()}
    assert found[1, 0] == (50, 1.0) and found[4, 1] == (0, 1.0)
    assert set(found) == {(1, 0), (4, 1), (6, 0)} and 0.7 <= found[6, 0][1] < 1


def test_no_leak_at_the_least_similarity_is_missed(spark):
    """One changed word leaves 40 of 45 shingles, or 8 of 9 at the end of a short item: similarity 0.8."""
    draw = random.Random(4)
    words = lambda n: ["".join(draw.choices("abcdefgh", k=6)) for _ in range(n)]
    items = [words(49) for _ in range(300)] + [["thelongestword", *words(12)]]
    copies = [[*item[:24], "other", *item[25:]] for item in items[:-1]] + [["other", *items[-1][1:]]]
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], f"{name} long, text string")
    found = decontamination.find_leaks(table(copies, "doc_id"), table(items, "item_id")).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in found) == [(i, i, 0.8) for i in range(len(items))]


def test_quality_is_learned_and_pairs_are_summed_exactly(spark):
    rows = [(i, "plain words in a row " * 5 if i % 2 else "BUY!! NOW!! " * 9, i % 2) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    machine = quality_model.train_quality(table.drop("label"), table.drop("text"))
    scored = quality_model.score_quality(table.union(spark.createDataFrame([(99, None, 1)], table.schema)), machine)
    scores = {r.doc_id: (r.quality_score, r.label) for r in scored.collect()}
    assert 0 <= scores.pop(99)[0] <= 1
    assert all((score >= 0.5) == bool(label) for score, label in scores.values())


def test_raked_weights_meet_their_targets(spark):
    cells = spark.createDataFrame([("a", "x", 90), ("a", "y", 10), ("b", "x", 50), ("b", "y", 50)],
                                  "source string, lang string, tokens long")
    share = lambda name, values: spark.createDataFrame(list(values.items()), f"{name} string, share double")
    rows = source_mixing.rake(cells, {"source": share("source", {"a": 0.3, "b": 0.7}),
                                      "lang": share("lang", {"x": 0.5, "y": 0.5})}).collect()
    total = lambda field, value: sum(r.weight for r in rows if r[field] == value)
    assert total("source", "a") == pytest.approx(0.3, abs=1e-3) and total("lang", "x") == pytest.approx(0.5)


def test_vectors_are_linked_as_by_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    vectors = np.vstack([centres + rng.normal(0, 0.05, centres.shape) for _ in range(6)] + [centres[:5], centres[:5]])
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [None, 1.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(len(rows))[:, None] % 2 == np.arange(len(rows)) % 2)
    found = {r.vec_id: r.n_links for r in vector_duplicates.link_vectors(table).collect()}
    assert all(found[v] == 0 for v, *_ in odd)
    assert [found[i] for i in range(len(rows))] == (near.sum(1) - 1).tolist()


def test_archives_give_back_every_page(spark, tmp_path):
    draw = random.Random(2)
    pages = [(1, "http://a/ é", "same"), (2, "http://b", "same"), (3, None, None), (4, "x\r\ny", ""),
             (5, "http://c", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb"),
             (6, "http://d", "".join(draw.choices("abcé\n", k=90_000)))]
    path = str(tmp_path / "archive")
    warc_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {r.page_id: r for r in warc_archive.read_archive(spark, path).collect()}
    assert all(r.complete for r in found.values()) and len(found) == len(pages)
    assert (found[1].record_type, found[1].refers_to, found[1].payload_bytes) == ("revisit", 2, 4)
    assert (found[3].record_type, found[3].refers_to) == ("revisit", 4)
    for page_id, url, html in pages[3:]:
        assert bytes(found[page_id].payload).decode() == html and found[page_id].target_uri == url


def test_archives_keep_rows_that_repeat_or_lack_an_id(spark, tmp_path):
    long = "".join(random.Random(6).choices("abcdefgh", k=90_000))
    pages = [(None, "http://a", long), (None, "http://b", long), (None, "http://b", long), (7, "http://c", "same"),
             (7, "http://c", "same"), (7, "http://d", "same"), (3, "http://e", "same"), (3, "http://e", "same")]
    path = str(tmp_path / "archive")
    warc_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = warc_archive.read_archive(spark, path).collect()
    assert all(r.complete for r in found)
    assert sorted((r.page_id or 0, r.target_uri, r.payload_bytes, r.refers_to or 0) for r in found) == sorted(
        (i or 0, url, len(html), 7 if i == 3 else 0) for i, url, html in pages)


def test_archives_keep_pages_that_quote_the_version_mark(spark, tmp_path):
    mark = "WARC/1.1"
    pages = [(1, f"http://a/{mark}", mark), (2, f"http://b/{mark}?x", f"{mark}\r\n{mark}"), (3, "http://c", f"{mark}\n{mark}\r"),
             (4, mark, "x" * (warc_archive.CHUNK_BYTES - len(mark)) + mark + "y" * warc_archive.SEGMENT_BYTES + mark)]
    path = str(tmp_path / "archive")
    warc_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = warc_archive.read_archive(spark, path).collect()
    assert sorted((r.page_id, r.target_uri, bytes(r.payload).decode()) for r in found) == pages


def test_words_that_share_a_slot_are_sent_as_one_entry():
    slots, weights = quality_model.merged_slots(np.array([5, 3, 5]), np.array([0.25, 0.5, 0.5]))
    assert slots.tolist() == [3, 5] and weights.tolist() == [0.5, 0.75]
    assert (slots.dtype, weights.dtype) == (np.int16, np.float32)
