"""Benchmark passages in documents against a plain Python search. All texts are made up for the test."""

import re

import numpy as np
import pytest

from ledgerspark.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def expected(documents, items, window):
    windows = {}
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - window + 1)) if own else []:
            windows.setdefault(tuple(own[k : k + window]), set()).update([] if item is None else [str(item)])
    rows = []
    for doc, text in documents:
        own, hit, found = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(own) - n + 1):
                if tuple(own[k : k + n]) in windows:
                    hit |= {*range(k, k + n)}
                    found |= windows[tuple(own[k : k + n])]
        rows.append((doc, len(own), len(hit), sorted(found)))
    return rows


@pytest.mark.parametrize("per_pass", [200_000, 7])
def test_equals_a_plain_search(spark, monkeypatch, per_pass):
    monkeypatch.setattr(contamination, "WINDOWS_PER_PASS", per_pass)
    rng = np.random.default_rng(3)
    some = lambda n: " ".join(rng.choice(["the", "The,", "of", "Über", "ÜBER", "x1", "日本", "rare", "quite", "a-b", "😀"], n))
    items = [(1, some(30)), (2, "the of The. of"), (3, "Über"), (4, None), (5, " .,! "), (None, some(12)), (6, "ab cd"), (6, "ab ef gh"), (10, "the of the OF")]
    documents = [(0, None), (1, ""), (2, "..."), (3, items[0][1]), (4, some(40) + " " + items[0][1][:90] + " " + some(20)), (5, "the of the of the of the of"),
                 (6, "xab cd ab CD, ab ef"), (6, "ab ef-gh"), (None, "über x"), (7, items[5][1]), (8, (some(3000) + "\n") * 3), (9, "THE OF"), (9, "THE OF")]
    frame = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, n_words int").repartition(3)
    sought = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, words string")
    key = lambda row: str(row)
    assert sorted(map(tuple, contamination.find(frame, sought).collect()), key=key) == sorted(expected(documents, items, 10), key=key)


def test_without_rows(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "a b c")], "doc_id long, item_id long, text string")
    assert contamination.find(none, one).count() == 0
    assert [tuple(r) for r in contamination.find(one, none).collect()] == [(1, 3, 0, [])]


def test_plan_has_no_python(spark):
    one = spark.createDataFrame([(1, 1, "a b c")], "doc_id long, item_id long, text string")
    plan = contamination.find(one, one)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
