import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from settlewatch.llm import token_blocks
from settlewatch.llm.rans import FrequencyTable, decode, encode

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    "The cat's paw, it's 1,234 times!! Don't", None, "", "  \n\t ", "Straße ÉCOLE İstanbul ΣΑΣ naïve été", "x" * 3000, "%%% ### a|b $$$word &amp; <|endoftext|>. end", "a <|ENDOFTEXT|> b. E\u0301, I\u0307. x|y",
    "tab\x0bfeed\x0cnext\x1cfs\x85nel\xa0nbsp em", "日本語 テキスト 🙂🙂 ok.", "word, word. word! (word) 'word' 'll 's", "The the THE tHe.", "á ́b",
]


@pytest.mark.parametrize("n,lanes,every", [(1, 4096, 64), (257, 8, 2), (5000, 16, 3), (100_000, 64, 64), (4096, 16, 1000)])
def test_blocks_round_trip_from_every_checkpoint(n, lanes, every):
    symbols = np.minimum(np.random.default_rng(n).geometric(0.01, n), 999).astype(np.uint32)
    table = FrequencyTable.from_counts(np.bincount(symbols))
    assert table.freq.sum() == 1 << table.bits
    block = encode(symbols, table, lanes, every)
    slots = table.symbols()
    assert np.array_equal(decode(block, table, slots), symbols)
    for k in range(len(block.offsets)):
        part = decode(block, table, slots, k, k + 1)
        assert np.array_equal(part, symbols[k * every * block.lanes :][: len(part)])


def test_one_symbol_alone_and_damage():
    symbols = np.full(3000, 7, np.uint32)
    table = FrequencyTable.from_counts(np.bincount(symbols))
    assert np.array_equal(decode(encode(symbols, table), table, table.symbols()), symbols)
    symbols = np.arange(3000, dtype=np.uint32) % 50
    table = FrequencyTable.from_counts(np.bincount(symbols))
    block = encode(symbols, table)
    block.words = block.words.copy()
    block.words[5] ^= 1
    with pytest.raises(ValueError):
        decode(block, table, table.symbols())


@pytest.mark.parametrize("file", [WORDS, BYTES])
def test_words_encode_like_whole_texts(file):
    whole, ids_of = Tokenizer.from_file(file), token_blocks.text_encoder(file)
    for text in TEXTS:
        want = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids_of(text or ""), "<u4").tolist() == want, text


def test_letters_that_normalisation_takes_apart_keep_their_marks():
    whole, ids_of = Tokenizer.from_file(WORDS), token_blocks.text_encoder(WORDS)
    letters = [chr(c) for c in range(0x80, 0x3000) if chr(c).isalpha()]
    for text in ["ÖNCEKİ.", *(f"a{x}{mark} {x.upper()}{mark}{x}" for x in letters for mark in ".,|")]:
        assert np.frombuffer(ids_of(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("file,parts", [(WORDS, 3), (BYTES, 1)])
def test_documents_come_back(spark, tmp_path, monkeypatch, file, parts):
    monkeypatch.setattr(token_blocks, "BLOCK_IDS", 50)
    rows = [(i * 7 % 13, t, "x", 1) for i, t in enumerate(TEXTS)] + [(3, "again", "x", 2), (None, "no id", "x", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(4)
    token_blocks.write_token_blocks(docs, str(tmp_path / "t"), file, end_id=1, parts=parts)
    got = token_blocks.read_token_blocks(spark, str(tmp_path / "t")).orderBy("start").collect()
    whole = Tokenizer.from_file(file)
    want = sorted((-1 if i is None else i, tuple([*whole.encode(t or "", add_special_tokens=False).ids, 1])) for i, t, *_ in rows)
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in got) == want
    assert [r["doc_id"] or -1 for r in got] == sorted(r["doc_id"] or -1 for r in got)
    starts = np.cumsum([0, *(r["n_tokens"] for r in got)])
    assert [r["start"] for r in got] == starts[:-1].tolist()


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_blocks.write_token_blocks(docs, str(tmp_path / "t"), WORDS)
    assert token_blocks.read_token_blocks(spark, str(tmp_path / "t")).count() == 0


def test_corpus_ids_match_the_tokenizer(spark, data_root):
    from settlewatch.llm.jobs import token_id_blocks

    base = os.path.join(data_root, "sf0.001")
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    whole, start = Tokenizer.from_file(WORDS), 0
    for r in token_id_blocks(spark, base).orderBy("doc_id").collect():
        ids = np.array([*whole.encode(docs.pop(r["doc_id"]) or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not docs
