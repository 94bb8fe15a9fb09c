import random

import numpy as np
import pytest

from settlewatch.llm import repeats

N = repeats.LENGTH


def brute(texts: list[bytes]) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Removed spans and kept bytes of each text, from a set of all strings seen so far."""
    seen, out = set(), []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - N + 1):
            if text[i : i + N] in seen:
                gone[i : i + N] = True
            seen.add(text[i : i + N])
        edge = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
        out.append((list(zip(edge[::2].tolist(), edge[1::2].tolist())), bytes(b for b, g in zip(text, gone) if not g)))
    return out


def made_up(seed: int) -> list[str]:
    """Texts with copies, near copies, shared and periodic passages."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéü ") for _ in range(rng.randint(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(30) for _ in range(4)]
    texts = ["", "short", "ab" * 150, "x" * 420, "x" * 99, shared[0][:100], "abc" * 100 + text(20) + "abc" * 90]
    for _ in range(40):
        parts = [text(rng.randint(1, 60)), *rng.sample(shared, rng.randint(0, 2)), text(rng.randint(0, 20))]
        texts.append("".join(parts))
        if rng.random() < 0.4:
            copy = list(texts[rng.randrange(len(texts))])
            for _ in range(rng.randint(0, 2)):
                if copy:
                    copy[rng.randrange(len(copy))] = "#"
            texts.append("".join(copy))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed,block,grams", [(1, 1 << 17, repeats.GRAMS), (2, 150, repeats.GRAMS), (3, 1 << 17, (12, N)), (4, 1 << 17, (N,))])
def test_removes_what_a_set_of_all_strings_finds(spark, monkeypatch, seed, block, grams):
    monkeypatch.setattr(repeats, "BLOCK", block)
    monkeypatch.setattr(repeats, "GRAMS", grams)
    texts = made_up(seed)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(5)
    got = {r["doc_id"]: ([(s["begin"], s["end"]) for s in r["spans"]], bytes(r["kept"])) for r in repeats.remove_repeats(docs).collect()}
    assert [got[i] for i in range(len(texts))] == brute([t.encode() for t in texts])


def test_ids_that_repeat_or_lack(spark):
    long = "".join(random.Random(5).choices("abcdefgh", k=250))
    rows = [(None, long), (4, long), (4, long), (4, None), (None, None), (2, "y" + long[:120])]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = sorted((r["doc_id"] is not None, r["doc_id"] or 0, r["n_bytes"], len(r["kept"])) for r in got)
    assert left == [(False, 0, 0, 0), (False, 0, 250, 250), (True, 2, 121, 1), (True, 4, 0, 0), (True, 4, 250, 0), (True, 4, 250, 0)]


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_digest_of_the_corpus(spark, data_root):
    import hashlib

    from settlewatch.llm.jobs import repeated_passages

    base = f"{data_root}/sf0.001"
    docs = sorted((r["doc_id"], (r["text"] or "").encode()) for r in spark.read.parquet(f"{base}/documents.parquet").collect())
    want = {i: (len(t), len(t) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()) for (i, t), (spans, kept) in zip(docs, brute([t for _, t in docs]))}
    assert {r[0]: tuple(r)[1:] for r in repeated_passages(spark, base).collect()} == want
