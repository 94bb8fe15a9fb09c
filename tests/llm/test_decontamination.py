import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from settlewatch.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window):
    own, hit, names = words(text), set(), set()
    for name, item in items:
        w = words(item)
        if name is None or not w:
            continue
        n = min(window, len(w))
        for i in range(len(w) - n + 1):
            for j in range(len(own) - n + 1):
                if own[j : j + n] == w[i : i + n]:
                    hit |= set(range(j, j + n))
                    names.add(str(name))
    return len(own), len(hit), sorted(names)


def made_up(seed, window, n=60):
    """Texts over a tiny vocabulary, so that long runs repeat by chance."""
    r = random.Random(seed)
    text = lambda k: " ".join(r.choice(["a", "B", "é", "7", "x-y", "zz."]) for _ in range(k))
    items = [(i, text(r.randint(0, 3 * window))) for i in range(12)] + [(3, text(window)), (None, text(5)), (20, None), (21, "")]
    return [(i, text(r.randint(0, 60))) for i in range(n)] + [(n, None), (n, "again a b"), (n + 1, items[5][1])], items


@pytest.mark.parametrize("seed,window,shelf", [(1, 4, 10**6), (2, 10, 10**6), (3, 6, 25), (4, 1, 10**6)])
def test_hits_equal_a_search_for_every_window(spark, monkeypatch, seed, window, shelf):
    monkeypatch.setattr(d, "AUTOMATON_WORDS", shelf)
    docs, items = made_up(seed, window)
    frame = spark.createDataFrame([(i, t, "own") for i, t in docs], "doc_id long, text string, items string")
    found = d.benchmark_matches(frame, spark.createDataFrame(items, "item_id long, text string"), window)
    got = sorted((r["doc_id"], r["text"] or "", r["match"]["n_words"], r["n"], r["match"]["items"]) for r in found.withColumn("n", d.hit_words(F.col("match"))).collect())
    assert got == sorted((i, t or "", *brute(t, items, window)) for i, t in docs)


def test_passages_are_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    kept = "Clean words stand before, " + "and many more of them follow here to keep coverage low " * 2
    docs = spark.createDataFrame([(1, f"{kept}{item.upper()}! After.", 5), (2, kept, len(kept)), (3, item, 9), (4, None, 0), (5, "", 0)], "doc_id long, text string, n_chars long")
    got = {r["doc_id"]: r for r in d.decontaminate(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()}
    assert got[1]["text"] == f"{kept}! After." and got[1]["n_chars"] == len(got[1]["text"])
    assert got[2]["text"] == kept and 3 not in got and got[4]["text"] is None and got[5]["text"] == ""


def test_no_items(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    found = d.benchmark_matches(docs, spark.createDataFrame([], "item_id long, text string")).select("match.*").first()
    assert (found["n_words"], found["spans"], found["items"]) == (3, [], [])


def test_corpus_digest(spark, data_root):
    from settlewatch.llm.jobs import benchmark_contamination

    base = f"{data_root}/sf0.001"
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{base}/documents.parquet").collect()]
    items = [(r["item_id"], " " + " ".join(words(r["text"])) + " ") for r in spark.read.parquet(f"{base}/benchmark.parquet").collect()]
    windows = {}
    for name, text in items:
        w = text.split()
        for i in range(max(1, len(w) - 9)):
            windows.setdefault(" ".join(w[i : i + 10]), set()).add(str(name))
    got = {r["doc_id"]: r for r in benchmark_contamination(spark, base).collect()}
    assert len(got) == len(docs)
    for doc_id, text in docs:
        own = words(text)
        hit, names = set(), set()
        for j in range(len(own)):
            if found := windows.get(" ".join(own[j : j + 10])):
                hit |= set(range(j, min(len(own), j + 10)))
                names |= found
        r = got[doc_id]
        assert (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) == (len(own), len(hit), len(names), bool(hit))
        assert r["items_sha256"] == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
