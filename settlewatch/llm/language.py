"""Language of a text from word frequencies, with shorter and shorter character n-grams for unknown words.

A word that the model knows counts with its log frequency in each language. Any
other word counts with the mean log frequency of its longest known n-grams: if
none of ``LONGEST`` characters is known, those one character shorter are tried,
and so on.

The model learns from at most ``MAX_DOCS`` documents and keeps every word and
n-gram of theirs, however rare: in languages written without spaces a word is a
whole clause, mostly seen once. Spark counts them, and the model holds the counts in
flat arrays of some 20 bytes an entry, found by hash.

Defined cases: a null text and one without letters are ``und`` with score 0, as is
every text when nothing could be learnt; rows with a null language are not learnt from.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewatch.llm.common import cut, learning_sample, text_udf

MAX_DOCS = 20_000
LONGEST = 4
UNKNOWN = "und"
#: Words, and n-grams, whose scores a worker remembers.
CACHED_WORDS = 500_000
CACHED_GRAMS = 200_000
#: Everything in ASCII but letters parts words.
NOT_LETTER = bytes(x if 97 <= x <= 122 or x > 127 else 32 for x in range(256))
LETTER = re.compile(r"[^\W\d_]")


def lower_words(text: str) -> list[bytes]:
    return text.lower().encode().translate(NOT_LETTER).split()


def grams(word: str, n: int) -> list[str]:
    """Runs of n characters of the word between its two edges."""
    edged = f" {word} "
    return [edged[i : i + n] for i in range(len(edged) - n + 1)]


def entry_hash(entry: bytes) -> int:
    """What Spark's ``xxhash64`` gives for the same bytes, unsigned."""
    return xxhash.xxh64_intdigest(entry, 42)


class Frequencies:
    """Log of each entry's share in each language, less the entry's mean over the languages.

    Made from the count of each (hash of the entry, language). Most entries occur in
    few languages, so only those are stored. To every share is added half an occurrence
    in the largest language: an entry speaks for the languages that have it, never for
    one that merely has less text.
    """

    def __init__(self, hashes: np.ndarray, langs: np.ndarray, counts: np.ndarray, languages: int) -> None:
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.langs, self.languages = hashes[order], langs[order].astype(np.int32), languages
        sizes = np.bincount(langs, counts, languages)
        self.gains = np.log(2 * counts * sizes.max(initial=0) / sizes[langs] + 1)[order].astype(np.float32)

    def get(self, entry: bytes) -> np.ndarray | None:
        wanted = np.uint64(entry_hash(entry))
        first = end = int(self.hashes.searchsorted(wanted))
        while end < len(self.hashes) and self.hashes[end] == wanted:
            end += 1
        if first == end:
            return None
        logs = np.zeros(self.languages)
        logs[self.langs[first:end]] = self.gains[first:end]
        return logs - logs.mean()


@dataclass
class GramFrequencies:
    """Frequencies of n-grams among those of the same length; remembers what was looked up."""

    by_length: dict[int, Frequencies]
    found: dict[str, np.ndarray | None] = field(default_factory=dict)

    def get(self, gram: str) -> np.ndarray | None:
        if gram not in self.found:
            if len(self.found) >= CACHED_GRAMS:
                self.found.clear()
            self.found[gram] = self.by_length[len(gram)].get(gram.encode())
        return self.found[gram]


@dataclass
class LanguageModel:
    languages: list[str]
    words: Mapping[bytes, np.ndarray] | Frequencies  # log frequency in each language
    grams: Mapping[str, np.ndarray] | GramFrequencies

    def word_score(self, word: bytes) -> np.ndarray:
        if (known := self.words.get(word)) is not None:
            return known
        text = word.decode(errors="replace")
        for n in range(LONGEST, 0, -1):
            if found := [s for g in grams(text, n) if (s := self.grams.get(g)) is not None]:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))


def _hashed_grams(words: pa.Array) -> pa.Array:
    """Length and hash of every n-gram of each word."""
    ends, lengths, hashes = [0], [], []
    for word in words:
        text = word.as_py().decode(errors="replace")
        for n in range(1, LONGEST + 1):
            found = grams(text, n)
            hashes.append(np.fromiter((entry_hash(g.encode()) for g in found), np.uint64, len(found)))
            lengths.append(np.full(len(found), n, np.int32))
        ends.append(ends[-1] + sum(map(len, hashes[-LONGEST:])))
    parts = [np.concatenate(lengths or [np.empty(0, np.int32)]), np.concatenate(hashes or [np.empty(0, np.uint64)]).view(np.int64)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(x) for x in parts], ["length", "entry"]))


def fit_language(docs: DataFrame, max_docs: int = MAX_DOCS) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang), leaving out the held-out quarter."""
    sample = F.broadcast(learning_sample(docs.select("doc_id").filter("lang is not null and text is not null"), "doc_id", max_docs))
    words = text_udf("array<binary>", lambda: lambda texts: pa.array([lower_words(t.as_py() or "") for t in texts], pa.list_(pa.binary())))
    counts = cut(
        docs.select("doc_id", "text", "lang").filter("lang is not null").join(sample, "doc_id", "left_semi")
        .select("lang", F.explode(words(F.col("text"))).alias("word")).groupBy("lang", "word").count()
    )
    # An n-gram counts once for each different word that has it. Length 0 stands for whole words.
    parts = text_udf("array<struct<length:int,entry:long>>", lambda: _hashed_grams)(F.col("word"))
    in_words = counts.select("lang", F.explode(parts).alias("part")).groupBy("lang", "part.length", "part.entry").count()
    whole = counts.select("lang", F.lit(0).alias("length"), F.xxhash64("word").alias("entry"), "count")
    found = whole.union(in_words).toArrow()
    languages = sorted(found["lang"].unique().to_pylist())
    langs = pc.index_in(found["lang"], pa.array(languages, pa.string())).to_numpy()
    lengths, hashes, n = (found[c].to_numpy() for c in ("length", "entry", "count"))
    of = [Frequencies(hashes[at].view(np.uint64), langs[at], n[at], len(languages)) for at in (lengths == x for x in range(LONGEST + 1))]
    return LanguageModel(languages, of[0], GramFrequencies(dict(enumerate(of[1:], 1))))


class _Rows(dict):
    """The row of each word in a growing table of scores."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.table = np.zeros((1024, len(model.languages)))

    def __missing__(self, word: bytes) -> int:
        row = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row] = self.model.word_score(word)
        self[word] = row
        return row


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """Struct of lang and score (0 to 1) for the whole text."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def make():
        model = shared.value
        rows = _Rows(model)

        def one(text: str | None) -> tuple[str, float]:
            if not model.languages or not text or not LETTER.search(text):
                return UNKNOWN, 0.0
            if len(rows) > CACHED_WORDS:
                rows.clear()
            words = lower_words(text)
            at = np.fromiter(map(rows.__getitem__, words), np.int64, len(words))
            total = rows.table[at].sum(axis=0)
            best = int(total.argmax())
            return model.languages[best], float(1 / np.exp(total - total[best]).sum())

        def work(texts: pa.Array) -> pa.Array:
            found = [one(t.as_py()) for t in texts]
            return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

        return work

    return text_udf("struct<lang:string,score:double>", make)(text)
