import random
import re

import numpy as np
import pytest
import xxhash

from settlewatch.llm import simhash


def brute_fingerprint(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, max_bits):
    """Smallest id reachable, by comparing all pairs."""
    first = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= max_bits and first[a] > first[b]:
                    first[a], changed = first[b], True
    return first


def test_fingerprints():
    for text in ["", None, " \n", "One", "one TWO", "a b c", "a b c a b c a b c", "Ärger à la carte mit\xa0Raum", "w " * 999 + "end"]:
        assert simhash.text_fingerprint(text, 3) == brute_fingerprint(text)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 4])
def test_trie_finds_all_near_pairs(max_bits):
    r = random.Random(max_bits)
    near = [r.getrandbits(64)]
    near += [near[0] ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 6))) for _ in range(150)]
    prints = np.array(sorted({*near, *(r.getrandbits(64) for _ in range(100))}), np.uint64)
    left, right = simhash.trie_pairs(prints, np.array([0, len(prints)]), (1 << 64) - 1, max_bits)
    want = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if (int(prints[i]) ^ int(prints[j])).bit_count() <= max_bits}
    got = [(min(p), max(p)) for p in zip(left.tolist(), right.tolist(), strict=True)]
    assert len(got) == len(want) and set(got) == want


def test_links_join_what_all_pairs_join(spark):
    r = random.Random(5)
    seeds = [r.getrandbits(64) for _ in range(20)]
    prints = {0, 1, (1 << 64) - 1, *seeds}
    for _ in range(6):
        prints |= {p ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) for p in r.sample(sorted(prints), 20)}
    rows = list(enumerate(sorted(prints, key=lambda p: p * 7919 % 1009)))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    links = simhash.near_links(spark.createDataFrame([(signed(p), i) for i, p in rows], "fingerprint long, node long"), 2)
    from settlewatch.functions.components import connected_components

    got = {i: i for i, _ in rows} | {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == groups(rows, 2)


def test_documents(spark):
    base = " ".join(f"w{i}" for i in range(300))
    texts = [base, base, base + " tail", base.upper(), "other text here", None, "", " ", "other text here", "x y"]
    rows = [(100 - i, t, "f") for i, t in enumerate(texts)] + [(None, base, "f"), (91, "other text here", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = simhash.near_duplicates(docs).collect()
    want = groups([(i, brute_fingerprint(t)) for i, t, _ in rows if i is not None], 2)
    # 91 is both "x y" and "other text here", so its two texts are linked.
    assert len(got) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == {i: (91 if want[i] in (91, 92, 96) else want[i]) for i in want}
    assert [r["component_id"] for r in got if r["doc_id"] is None] == [None]
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    copied, unnamed = " ".join(f"w{i}" for i in range(300)), "only without an id"
    rows = [(5, copied)] * 3 + [(8, copied.upper()), (None, copied), (None, copied)] + [(None, unnamed)] * 2 + [(9, "one text here"), (9, "quite another text"), (7, "single")]
    docs = spark.createDataFrame([(i, t, "f") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = sorted(((r["doc_id"] or 0, r["text"]) for r in simhash.one_of_each_group(docs).collect()))
    assert got == [(0, unnamed), (5, copied), (7, "single"), (9, "one text here"), (9, "quite another text")]


def test_corpus(spark, data_root):
    from settlewatch.llm.jobs import near_duplicate_groups

    base = f"{data_root}/sf0.001"
    docs = [(r["doc_id"], brute_fingerprint(r["text"])) for r in spark.read.parquet(f"{base}/documents.parquet").collect()]
    want = groups(docs, 2)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicate_groups(spark, base).collect()}
    assert got == {i: (f"{p:016x}", want[i]) for i, p in docs}
