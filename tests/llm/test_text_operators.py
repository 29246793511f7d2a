"""Operators on text against brute-force versions, over small made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lanecast.llm import decontamination, jaccard_join, reference_parse, secret_ownership, suffix_dedup, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Invented texts: shared passages, exact and near copies, periodic, empty, blank and null ones."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 7)))
    passage = " ".join(word() for _ in range(60))
    base = [word() for _ in range(200)]
    near = [*base[:90], "changed", *base[91:]]
    rows = [" ".join(base), " ".join(base), " ".join(near), None, "", " \n\t ", "one two", "ONE two", "aaaa " * 100,
            "x" * 500, passage]
    rows += [" ".join(word() for _ in range(30)) + " " + passage + "\n" + " ".join(word() for _ in range(40))
             for _ in range(12)]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "extra") for i, t in texts], "doc_id long, text string, high string")


def test_earlier_factors_are_removed(docs, texts):
    seen, expected = set(), {}
    for doc_id, text in texts:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            piece = raw[at:at + 100]
            if piece in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(piece)
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        expected[doc_id] = (len(raw), sum(gone), hashlib.sha256(kept).hexdigest(), kept)
    found = suffix_dedup.drop_previous_factors(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256, bytes(r.kept)) for r in found} == expected


def test_repeated_passages_are_removed(docs, texts):
    words = {i: WORD.findall(t or "") for i, t in texts}
    windows = [tuple(w[p:p + 35]) for w in words.values() for p in range(len(w) - 34)]
    twice = {w for w in set(windows) if windows.count(w) > 1}
    expected = {}
    for doc_id, own in words.items():
        gone = [False] * len(own)
        for at in range(len(own) - 34):
            if tuple(own[at:at + 35]) in twice:
                gone[at:at + 35] = [True] * 35
        expected[doc_id] = (len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g))
    found = reference_parse.drop_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected


def test_similar_documents_share_a_component(docs, texts):
    sets = {}
    for doc_id, text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[p:p + 4]) for p in range(max(1, len(words) - 3))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = jaccard_join.join_similar(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), component[i]) for i, s in sets.items()}


def test_a_large_group_of_near_copies_and_repeated_ids(spark):
    """Copies on both sides of the similarity, and an id that two different texts carry."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(90)]
    rows = []
    for i in range(80):
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(90)] = f"new{rng.randrange(12)}"
        rows.append((i + 10, " ".join(words)))
    other = " ".join(f"v{i}" for i in range(40))
    rows += [(5, other), (200, other + " end"), (200, " ".join(f"u{i}" for i in range(40)))]
    sets = [{tuple(text.split()[k:k + 4]) for k in range(len(text.split()) - 3)} for _, text in rows]
    component = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(a):
                if component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    found = jaccard_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(set(component)) > 4
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted(
        (i, len(s), c) for (i, _), s, c in zip(rows, sets, component))


def test_documents_without_an_id_link_their_neighbours(spark):
    """A chain of similar texts: its ends are connected only through the middle one."""
    words = [f"w{i}" for i in range(100)]
    chain = [(1, " ".join(words)), (None, " ".join([*words[6:], *(f"x{i}" for i in range(6))])),
             (3, " ".join([*words[12:], *(f"x{i}" for i in range(12))]))]
    found = jaccard_join.join_similar(spark.createDataFrame(chain, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 1), (1, 1), (3, 1)]


def test_token_counts_equal_the_tokenizer(docs, texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    expected = {i: len(tokenizer.encode(t or "", add_special_tokens=False)) for i, t in texts}
    # Few frequent words, so that both ways of looking pieces up are used.
    found = token_counts.count_tokens(docs, file, token_limit=100, frequent_words=20).collect()
    assert {r.doc_id: r.n_tokens for r in found} == expected
    assert all(r.over_limit == (r.n_tokens > 100) for r in found)


def test_copied_secrets_are_told_from_live_ones(spark):
    # All credentials here are invented.
    rows = [(i, f'é password = "copiedExample{"1" * 8}"', f"owner{i}") for i in range(5)]
    rows += [(5, "token: short api_key=liveValue12345 " + "0123456789abcdef", "owner5"), (6, None, None), (7, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, owner string")
    found = {r.doc_id: r.findings for r in secret_ownership.find_secrets(docs, docs["owner"], docs["owner"]).collect()}
    assert [(f.start, f.end, f.kind, f.live) for f in found[0]] == [(2, 35, "assign", False)]
    digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
    assert [(f.kind, f.hash, f.size, f.live) for f in found[5]] == [
        ("assign", digest("liveValue12345"), 14, True), ("hex", digest("0123456789abcdef"), 16, True)]
    assert found[6] == found[7] == []


def test_empty_tables_give_empty_results(docs):
    none = docs.where("false")
    assert suffix_dedup.drop_previous_factors(none).count() == 0
    assert reference_parse.drop_repeated_passages(none).count() == 0
    assert jaccard_join.join_similar(none).count() == 0


def test_leaks_are_found_in_any_order_of_their_parts(spark):
    """Every window of an item's size counts, not only those aligned with the item."""
    item = [f"q{i}" for i in range(160)]
    before, after = ([f"{mark}{i}" for i in range(70)] for mark in "xy")
    rows = {1: [*before, *item[80:], *item[:80], *after], 2: [*before, *item, *after], 3: [*before, *item[:80], *after],
            4: [*item[2:], "end"], 5: [*before, *item[::2], *after], 6: []}
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "too short")], "item_id long, text string")

    grams = lambda words: Counter(tuple(words[p:p + 5]) for p in range(len(words) - 4))
    wanted = grams(item)
    expected = {}
    for doc_id, words in rows.items():
        windows = [grams(words[p:p + len(item)]) for p in range(max(1, len(words) - len(item) + 1))]
        best = max((w & wanted).total() / (w | wanted).total() for w in windows)
        if best >= 0.8:
            expected[doc_id] = round(best, 9)
    assert set(expected) == {1, 2, 4}
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {r.doc_id: round(r.similarity, 9) for r in found} == expected
    assert {r.doc_id: r.word_offset for r in found}[2] == 70


def test_texts_that_no_key_asks_for_are_dropped_before_the_join(spark):
    rows = spark.range(-20_000, 20_000).select(F.col("id").alias("key"), F.col("id").cast("string").alias("text"))
    keys = rows.where("key % 10 = 0").select("key")
    left = jaccard_join.likely_members(rows, keys)
    assert left.columns == ["key", "text"]
    assert left.join(keys, "key", "left_semi").count() == keys.count() == 4_000
    assert left.count() < 4_000 + 36_000 / 10
    assert jaccard_join.likely_members(rows, keys.limit(0)).count() == 0
