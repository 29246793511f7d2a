"""The filter audit against counts over every document and order."""

from __future__ import annotations

import re
from itertools import permutations

from lanecast.llm import filter_audit

DOCS = "doc_id long, text string, lang string, row string"
LABELS = "doc_id long, quality int, toxic int"


def failing(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fails in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search(r"[#$%&*|]", text)}.items() if fails}


def test_every_order_and_step(spark):
    long, calm = " ".join(f"word{i}" for i in range(250)), " ".join(["again and again"] * 90)
    texts = [long, long + " #", calm, calm, "SHORT & LOUD", "SHORT & LOUD", None, "", " \t", "é" * 5000, long, "É À"]
    langs = ["en", "en", None, "", "fr", "en", "en", "fr", "en", "en", "en", "fr"]
    docs = [(i, text, lang, "clashing name") for i, (text, lang) in enumerate(zip(texts, langs))]
    labels = {0: (1, 0), 2: (1, 1), 3: (0, 1), 5: (None, 1), 10: (1, None)}
    result = filter_audit.audit_filters(*filter_audit.failures(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame([(i, *marks) for i, marks in labels.items()], LABELS)))
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in result.collect()}

    failed = {i: failing(text or "") | ({"E"} if (text or "") in [t or "" for t in texts[:i]] else set())
              for i, text in enumerate(texts)}
    expected, total = {}, {}
    for part in ("en", "fr", ""):
        ids = [i for i, lang in enumerate(langs) if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order):
                removed = {i for i in left if name in failed[i]}
                earlier = {i for i in ids if name in failed[i]} - removed
                left -= removed
                marks = [labels.get(i, (0, 0)) for i in removed]
                expected[part, "".join(order), step + 1] = (
                    len(left), len(removed), len(earlier), sum(failed[i] == {name} for i in ids),
                    sum(m[0] == 1 for m in marks), sum(m[1] == 1 for m in marks))
                total[part, name] = total.get((part, name), 0) + len(removed)
    assert got == {key: value + (total[key[0], key[1][key[2] - 1]],) for key, value in expected.items()}


def test_no_documents_give_no_rows(spark):
    empty = filter_audit.failures(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert filter_audit.audit_filters(*empty).count() == 0


def test_repeated_and_missing_ids_stay_apart(spark):
    docs = spark.createDataFrame([(1, "a", "en", ""), (1, "a", "en", ""), (None, "a", "en", ""), (None, "b", "en", "")], DOCS)
    rows, fails = filter_audit.failures(docs, spark.createDataFrame([(1, 1, 1), (1, 0, 0)], LABELS))
    assert rows.count() == 4 and rows.where("good and toxic").count() == 2
    assert fails["A"].count() == 4 and fails["E"].count() == 0
