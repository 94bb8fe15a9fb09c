import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from settlewatch.llm import token_sections

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SAME = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_border_tokens_go_to_the_larger_part():
    count = lambda lengths, borders: token_sections.tokens_by_section(np.array(lengths), np.array(borders)).tolist()
    assert count([4, 4], [0, 3]) == [1, 1]  # three of four bytes are before the border
    assert count([4, 4], [0, 1]) == [0, 2]
    assert count([4], [0, 2]) == [1, 0]  # a tie
    assert count([9], [0, 2, 6]) == [0, 1, 0]
    assert count([1, 1, 1], [0, 1, 2]) == [1, 1, 1]


def brute(text, borders):
    """Tokens by the offsets of another library, on ASCII text, where bytes are characters."""
    tokenizer = Tokenizer.from_file(SAME)
    out = [0] * len(borders)
    ends = [*borders[1:], len(text)]
    for a, b in tokenizer.encode(text, add_special_tokens=False).offsets:
        shares = [max(0, min(b, y) - max(a, x)) for x, y in zip(borders, ends, strict=True)]
        out[shares.index(max(shares))] += 1
    return out


def test_sections_of_documents(spark):
    text = "First line here\n\n  indented, next line\nlast    words\n"
    rows = [(1, text, [0, 3, 9, 9, None, 500, -4]), (2, None, None), (3, "", [2]), (4, "é\nü🙂x", [1, 3]), (1, text, None)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, at array<long>, section int")
    got = token_sections.section_tokens(docs.limit(1), RANKS, F.col("at")).orderBy("section").collect()
    assert [(r["begin"], r["end"]) for r in got] == [(0, 3), (3, 9), (9, len(text))] and [r["n_tokens"] for r in got] == brute(text, [0, 3, 9])
    lines = token_sections.section_tokens(docs, RANKS).orderBy("doc_id", "section").collect()
    first = [r for r in lines if r["doc_id"] == 1][::2]
    borders = [0, 16, 17, 39]
    assert [r["begin"] for r in first] == borders and [r["n_tokens"] for r in first] == brute(text, borders)
    assert [(r["begin"], r["end"], r["n_tokens"]) for r in lines if r["doc_id"] in (2, 3)] == [(0, 0, 0)] * 2
    assert [(r["begin"], r["end"]) for r in lines if r["doc_id"] == 4] == [(0, 2), (2, 5)]


def test_counts_add_up_to_the_whole_text(spark, data_root):
    from settlewatch.llm.jobs import line_token_counts

    base = f"{data_root}/sf0.001"
    tokenizer = Tokenizer.from_file(SAME)
    want = {r["doc_id"]: len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    got = line_token_counts(spark, base).groupBy("doc_id").agg(F.sum("n_tokens"), F.max("end")).collect()
    assert {r[0]: r[1] for r in got} == want


def test_long_white_space_encodes_like_short():
    encoding, _ = token_sections._encoding(RANKS)
    for run in (" ", "\n", " \t\u3000"):
        for text in (f"a{run * 12_000}b", run * 12_000, f"{run * 12_000}! {run * 12_000}", f"1{run * 9}\x1c{run * 12_000}x"):
            assert token_sections.encode_text(encoding, text) == encoding.encode_ordinary(text)
    assert sum(token_sections._encoding(RANKS)[1][token_sections.encode_text(encoding, f"a{' ' * 1_000_000}b")]) == 1_000_002
