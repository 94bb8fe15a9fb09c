import re
from collections import Counter

import numpy as np
import pytest

from settlewatch.llm import source_terms as st

WORD = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().translate(LOWER))


def brute(rows, min_docs: int = 10, top: int = 10) -> list[tuple]:
    """All rows of the audit from plain counters; rows: (lang, source, text)."""
    counts: dict = {}
    documents: dict = {}
    for lang, source, text in rows:
        own = words(text)
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(own)
        documents.setdefault(lang or "", Counter()).update(set(own))
    out = []
    difference = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, groups in counts.items():
        kept = [w for w, n in documents[lang].items() if n >= min_docs]
        share = lambda c: {w: 1 + 10**9 * (c[w] + 2) // (sum(c[x] for x in kept) + 2 * len(kept)) for w in kept}
        shares = {s: share(c) for s, c in groups.items()}
        whole = share(sum(groups.values(), Counter()))
        for s, p in shares.items():
            pairs = sorted((-sum(difference(p[w], q[w]) for w in kept), t.encode()) for t, q in shares.items() if t != s)
            terms = sorted((-difference(p[w], whole[w]), w) for w in kept if groups[s][w] and p[w] > whole[w])[:top]
            for part, found in (("pair", pairs), ("term", terms)):
                out += [(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)]
    return sorted(out)


def test_pointers_sort_like_words():
    texts = ["b a ab abcdefgh abcdefghi abcdefghij", "", "Straße STRASSE abcdefgh", "x" * 30 + " " + "x" * 29, "é", "a"]
    raw = np.frombuffer("".join(texts).encode(), np.uint8)
    borders = np.concatenate([[0], np.cumsum([len(t.encode()) for t in texts])])
    at, size = st.word_starts(raw, borders)
    low = st.LOWER[raw]
    order, new = st.sort_pointers(low, at, size)
    found = [low[at[i] : at[i] + size[i]].tobytes() for i in order]
    want = sorted(w for t in texts for w in words(t))
    assert found == want
    assert new.tolist() == [i == 0 or want[i] != want[i - 1] for i in range(len(want))]


@pytest.mark.parametrize("tile", [128, 2])
def test_audit_equals_plain_counts(spark, monkeypatch, tile):
    monkeypatch.setattr(st, "TILE", tile)
    monkeypatch.setattr(st, "WORDS_AT_ONCE", 5)
    monkeypatch.setattr(st, "PART", 900 * tile)
    rng = np.random.default_rng(3)
    vocabulary = np.array(["the", "The", "of", "wordy", "internationally", "internationals", "été", "日本語", "x1y", "zz"])
    rows = [(["en", "fr", None][i % 3], ["b", "a", "Ü", None, ""][int(rng.integers(5))], " ".join(rng.choice(vocabulary[: 4 + i % 7], rng.integers(0, 20)))) for i in range(160)]
    rows += [("en", "quiet", None), ("en", "a", ""), ("rare", "a", "single words"), ("rare", "b", None), ("alone", "a", "x")]
    docs = spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)], "doc_id long, lang string, source string, text string, item string, n int").repartition(3)
    assert sorted(map(tuple, st.source_divergence(docs).collect())) == brute(rows)


def test_corpus(spark, data_root):
    from settlewatch.llm.jobs import source_divergence

    for name in ("sf0.001", "odd"):
        rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{name}/documents.parquet").select("lang", "source", "text").collect()]
        assert sorted(map(tuple, source_divergence(spark, f"{data_root}/{name}").collect())) == brute(rows)


def test_no_documents(spark):
    assert st.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
