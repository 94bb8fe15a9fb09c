"""Token ids of a corpus in compressed blocks that can be decoded in parallel.

``write_token_blocks`` encodes every text, counts all ids, and writes

* ``frequencies``: the frequency table that all blocks share;
* ``blocks``: one row per block, in document order, with the ids as coded by
  :mod:`settlewatch.llm.rans`, lane checkpoints, a checksum, and the id and
  length of each document in it. A document never spans two blocks;
* ``parts``: how many ids the blocks of earlier parts hold.

Both tables are Parquet, so a task that is lost and run again leaves no trace.

Defined cases: a null or empty text has the end id alone; a null document id
sorts first; repeated rows are all written; an empty table gives empty tables.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlewatch.llm.common import cut, free_kept, kept, text_udf
from settlewatch.llm.rans import Block, FrequencyTable, decode, encode

#: A block is closed by the document that brings it to this many ids.
BLOCK_IDS = 1 << 20
#: Words whose ids a worker remembers, twice over (some 150 bytes each).
CACHED_WORDS = 300_000

#: Lower-case letters that no tokenizer's normalisation changes.
LETTERS = re.compile("[a-zßà-öø-ÿ]+")
MARKS = ".,;:!?%$&*#|"
#: Capitals with a combining mark; lower-cased beforehand, some would merge with it.
MARKED_CAPITAL = re.compile(rb"[A-Z][\xCC\xCD]")
IS_MARK = np.isin(np.arange(256), list(MARKS.encode()))
IS_PLAIN_LETTER = np.isin(np.arange(256), list(range(97, 123)))
LOWER = bytes(x + 32 if 65 <= x <= 90 else x for x in range(256))
#: Byte-level vocabularies write bytes without a visible character as the characters from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


def split_marks(raw: bytes) -> list[bytes]:
    """Words at white space, where a mark after a letter a-z begins a new one."""
    if not raw:
        return []
    each = np.frombuffer(raw, np.uint8)
    marks = np.flatnonzero(IS_PLAIN_LETTER[each[:-1]] & IS_MARK[each[1:]]) + 1
    return np.insert(each, marks, 32).tobytes().split()


class WordIds(dict):
    """The ids of each white-space separated word, as little-endian 32-bit integers.

    When the words are too many, they become the older half, which is forgotten
    when that happens again; words that are still in use come back from it.
    """

    def __init__(self, tokenizer) -> None:
        self.tokenizer, self.older = tokenizer, {}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word) or self._encode(word)
        self[word] = ids
        return ids

    def _encode(self, word: bytes) -> bytes:
        text = word.decode()
        core = text.rstrip(MARKS)
        if core != text and LETTERS.fullmatch(core[-1:].lower()):
            return self[core.encode()] + self[text[len(core) :].encode()]
        lower = text.lower()
        if not LETTERS.fullmatch(lower):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        elif lower != text:
            return self[lower.encode()]
        else:
            ids = [t.id for t in self.tokenizer.model.tokenize(byte_letters(word))]
        return np.array(ids, "<u4").tobytes()


def byte_letters(word: bytes) -> str:
    """The word as byte-level vocabularies spell it: one visible character for each byte."""
    return word.decode("latin-1").translate(BYTE_LETTERS)


def _separable(tokenizer) -> bool:
    """Whether the tokenizer ignores case and white space and never joins letters with marks or another word."""
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    words = ["the", "of", "éclairäß", "zq", "...", "!?", "%%%", "|", ","]
    return (
        all(ids(f"{a}{gap}{b}") == ids(a) + ids(b) for a in words for b in words for gap in (" ", "\n", " \t\r\n\x0b\x0c"))
        and all(ids(a + b) == ids(a) + ids(b) for a in words[:4] for b in words[4:])
        and all(ids(a.title()) == ids(a) == [t.id for t in tokenizer.model.tokenize(byte_letters(a.encode()))] for a in words[:4])
        and not any(t.content.isalpha() for t in tokenizer.get_added_tokens_decoder().values())
    )


def text_encoder(tokenizer_file: str):
    """A function from a text to its ids as bytes: each word once if the tokenizer allows it, else the whole text."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(tokenizer_file)
    whole = lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    if not _separable(tokenizer):
        return whole
    ids = WordIds(tokenizer)
    special = [t.content.encode().translate(LOWER) for t in tokenizer.get_added_tokens_decoder().values()]

    def by_word(text: str) -> bytes:
        raw = text.encode()
        capital = (b"\xCC" in raw or b"\xCD" in raw) and MARKED_CAPITAL.search(raw)
        raw = raw.translate(LOWER)
        if capital or any(token in raw for token in special):
            return whole(text)
        return b"".join(map(ids.__getitem__, split_marks(raw)))

    return by_word


def _encoded(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """doc_id and zstd-compressed 16- or 32-bit ids of each document."""

    def make():
        ids_of, end, pack = kept(tokenizer_file, lambda: text_encoder(tokenizer_file)), np.array([end_id], "<u4").tobytes(), zstandard.ZstdCompressor(level=1)

        def work(texts: pa.Array) -> pa.Array:
            return pa.array([pack.compress(_narrow(ids_of(t.as_py() or "") + end)) for t in texts], pa.binary())

        return work

    return docs.select("doc_id", text_udf("binary", make, keeps=True)(F.col("text")).alias("ids"))


def _narrow(ids: bytes) -> bytes:
    """A first byte with the width, then the ids: 16 bits each where all fit."""
    wide = np.frombuffer(ids, "<u4")
    return b"\2" + wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else b"\4" + ids


def _wide(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, "<u2" if packed[0] == 2 else "<u4", offset=1)


def _frequencies(encoded: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        unpack, total = zstandard.ZstdDecompressor(), np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                found = np.bincount(_wide(unpack.decompress(ids.as_py())), minlength=total.size)
                found[: total.size] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": used, "count": total[used]})

    return encoded.select("ids").mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


BLOCK_SCHEMA = (
    "part int, block int, first long, n_ids long, doc_ids array<long>, lengths array<long>, lanes int, every int, "
    "words binary, offsets array<long>, states binary, crc32 long"
)


def write_token_blocks(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, parts: int | None = None) -> None:
    """Write the ids of ``docs`` (doc_id, text) to ``path`` in ascending order of doc_id."""
    spark = docs.sparkSession
    encoded = cut(_encoded(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), tokenizer_file, end_id))
    # One row per id of the vocabulary, whatever the size of the corpus.
    counts = _frequencies(encoded).toPandas()
    full = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    full[counts["id"].to_numpy(np.int64)] = counts["count"]
    table = FrequencyTable.from_counts(full if len(counts) else np.ones(1))
    spark.createDataFrame([(table.bits, table.freq.tolist())], "bits int, freq array<long>").coalesce(1).write.parquet(f"{path}/frequencies")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        part, unpack = TaskContext.get().partitionId(), zstandard.ZstdDecompressor()
        names, held, size, first, k = [], [], 0, 0, 0

        def close() -> pa.RecordBatch:
            b = encode(np.concatenate(held), table)
            row = {
                "part": part, "block": k, "first": first, "n_ids": b.n, "doc_ids": names, "lengths": [len(x) for x in held], "lanes": b.lanes,
                "every": b.every, "words": b.words.tobytes(), "offsets": b.offsets.tolist(), "states": b.states.astype("<u8").tobytes(), "crc32": b.crc32,
            }
            return pa.RecordBatch.from_pylist([row], ARROW_BLOCK)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], batch["ids"], strict=True):
                names.append(doc_id.as_py())
                held.append(_wide(unpack.decompress(ids.as_py())))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield close()
                    names, held, size, first, k = [], [], 0, first + size, k + 1
        if held:
            yield close()

    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = encoded.repartitionByRange(parts, F.col("doc_id"), F.xxhash64("ids")).sortWithinPartitions("doc_id", F.xxhash64("ids"))
    ranged.mapInArrow(pack, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(f"{path}/blocks")
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # one row per part
    sizes.select("part", F.coalesce(before, F.lit(0)).alias("part_start")).coalesce(1).write.parquet(f"{path}/parts")


ARROW_BLOCK = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("lanes", pa.int32()), ("every", pa.int32()), ("words", pa.binary()), ("offsets", pa.list_(pa.int64())), ("states", pa.binary()), ("crc32", pa.int64()),
])


def stored_block(row: dict) -> Block:
    """The block of a row of the ``blocks`` table."""
    return Block(
        row["n_ids"], row["lanes"], row["every"], np.frombuffer(row["words"], "<u4"), np.array(row["offsets"], np.int64),
        np.frombuffer(row["states"], "<u8").reshape(-1, row["lanes"]), row["crc32"],
    )


def read_frequencies(spark: SparkSession, path: str) -> FrequencyTable:
    row = spark.read.parquet(f"{path}/frequencies").first()
    return FrequencyTable(row["bits"], np.array(row["freq"]))


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Every document: doc_id, start (ids of all documents before it), n_tokens, ids (little-endian 32-bit integers)."""
    table = read_frequencies(spark, path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        slots = table.symbols()
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = decode(stored_block(row), table, slots).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.record_batch({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(starts + row["first"] + row["part_start"]), "n_tokens": pa.array(row["lengths"], pa.int64()),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                })

    blocks = spark.read.parquet(f"{path}/blocks").join(F.broadcast(spark.read.parquet(f"{path}/parts")), "part")  # one row per part
    return blocks.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
