"""Find and remove passages of benchmark items in training texts.

The words of all items form one generalised suffix automaton. Each text is
streamed through it once; the automaton always knows the longest run of words,
up to the current one, that occurs in some item. Runs of ``window`` words or
more mark their words as hit; an item shorter than that is hit only as a whole.

Items are held in automata of at most ``AUTOMATON_WORDS`` words; a larger
benchmark takes several passes, each adding to the marks of the one before.

Defined cases: null and empty texts have no words and no hits; items without
words or id are ignored; repeated items count once per id; an empty benchmark hits nothing.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewatch.functions.ranking import running_sum
from settlewatch.llm.common import cut, free_name

#: Some 100 MB of memory for an automaton.
AUTOMATON_WORDS = 200_000
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
NORMAL = bytes(x + 32 if 65 <= x <= 90 else x if 97 <= x <= 122 or 48 <= x <= 57 or x > 127 else 32 for x in range(256))


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


class SuffixAutomaton:
    """All runs of words that occur in the items.

    State ``v`` stands for runs that end at the same places of the items, the
    longest of ``length[v]`` words; ``link[v]`` is the state of its longest
    shorter suffix that ends elsewhere too.
    """

    def __init__(self, items: Sequence[tuple[str, list[bytes]]], window: int) -> None:
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for name, words in items if words]
        self.shortest = min([window, *(len(words) for _, words in coded)])
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._name_items(coded)

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, source: int, word: int) -> int:
        """The state of source's longest run plus word; made from the present target where that has longer runs too."""
        target = self.next[source][word]
        if self.length[target] == self.length[source] + 1:
            return target
        part = self._state(self.length[source] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = part
            source = self.link[source]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _name_items(self, coded: list[tuple[str, list[int]]]) -> None:
        """holders[v]: items with the runs of v, where those have window words; whole[v]: short items that end a run of v."""
        self.holders: dict[int, set[str]] = {}
        self.whole: dict[int, list[tuple[int, str]]] = {}
        for name, words in coded:
            at, seen = 0, set()
            for word in words:
                at = up = self.next[at][word]
                while up > 0 and up not in seen and self.length[up] >= self.window:
                    seen.add(up)
                    self.holders.setdefault(up, set()).add(name)
                    up = self.link[up]
            if len(words) < self.window:
                self.whole.setdefault(at, []).append((len(words), name))
        # The nearest state up the links, itself included, that has runs of window words, and that ends a short item.
        self.window_state, self.item_end = [0] * len(self.next), [0] * len(self.next)
        for v in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            up = self.link[v]
            self.window_state[v] = self.window_state[up] if self.length[up] >= self.window else v
            self.item_end[v] = v if v in self.whole else self.item_end[up]

    def matches(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and the length of the longest run that ends there."""
        moves, link, length = self.next, self.link, self.length
        at = size = 0
        for word in words:
            while at and word not in moves[at]:
                at = link[at]
                size = length[at]
            if word in moves[at]:
                at = moves[at][word]
                size += 1
            yield at, size

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans [begin, end) of hit words, merged and in order, and the items that hit."""
        codes = np.fromiter(map(self.vocabulary.get, words, itertools.repeat(-1)), np.int64, len(words))
        known = np.diff(np.concatenate([[0], codes >= 0, [0]]).astype(np.int8))
        spans: list[tuple[int, int]] = []
        names: set[str] = set()
        # A word that no item has ends every run.
        for a, b in zip(np.flatnonzero(known == 1).tolist(), np.flatnonzero(known == -1).tolist(), strict=True):
            if b - a < self.shortest:
                continue
            for end, (state, size) in enumerate(self.matches(codes[a:b].tolist()), a + 1):
                if size >= self.window:
                    _add(spans, end - self.window, end)
                    names |= self.holders[self.window_state[state]]
                at = self.item_end[state]
                while at:
                    for n, name in self.whole[at]:
                        if n <= size:
                            _add(spans, end - n, end)
                            names.add(name)
                    at = self.item_end[self.link[at]]
        return spans, names


def _add(spans: list[tuple[int, int]], begin: int, end: int) -> None:
    while spans and spans[-1][1] >= begin:
        begin, end = min(begin, spans[-1][0]), max(end, spans[-1][1])
        spans.pop()
    spans.append((begin, end))


MATCH = "struct<n_words:long,spans:array<struct<begin:long,end:long>>,items:array<string>,rest:string>"
ARROW_MATCH = pa.struct([
    ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string())), ("rest", pa.string()),
])


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = 10, name: str = "match") -> DataFrame:
    """``docs`` with the column ``name``: n_words, spans of hit words (begin, end), items (sorted ids), rest (text without the spans, if any) of each text."""
    spark = docs.sparkSession
    count = lambda text: F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long")
    sized = items.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("item_id is not null").withColumn("words", count("text")).filter("words > 0")
    ordered = running_sum(sized, [], [F.col("item_id"), F.xxhash64("text")], "words", "before")
    shelves = cut(ordered.withColumn("shelf", F.floor(F.col("before") / AUTOMATON_WORDS)))
    out = docs.withColumn(name, F.lit(None).cast(MATCH))
    numbers = [r["shelf"] for r in shelves.select("shelf").distinct().orderBy("shelf").collect()] or [0]
    for k in numbers:
        rows = shelves.filter(F.col("shelf") == k).select("item_id", "text").collect()
        automaton = spark.sparkContext.broadcast(SuffixAutomaton([(r["item_id"], normal_words(r["text"])) for r in rows], window))
        if k != numbers[0]:
            out = cut(out)  # one automaton in memory at a time
        out = out.withColumn(name, _matched(automaton)(F.col("text"), F.col(name)))
    return out


def _matched(automaton):
    @F.arrow_udf(MATCH)
    def match(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known = automaton.value
        for texts, earlier in batches:
            rows = []
            for text, old in zip(texts, earlier, strict=True):
                text = text.as_py()
                words = normal_words(text)
                spans, names = known.hits(words)
                if old.is_valid:
                    merged: list[tuple[int, int]] = []
                    for a, b in sorted(spans + [(s["begin"], s["end"]) for s in old.as_py()["spans"]]):
                        _add(merged, a, b)
                    spans, names = merged, names | set(old.as_py()["items"])
                rest = without_spans(text, spans) if spans else None
                rows.append({"n_words": len(words), "spans": [{"begin": a, "end": b} for a, b in spans], "items": sorted(names), "rest": rest})
            yield pa.array(rows, ARROW_MATCH)

    return match.asNondeterministic()  # so that a filter on the result does not compute it twice


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    raw = text.encode()
    at = [m.span() for m in WORD.finditer(raw.translate(NORMAL))]
    kept, begin = [], 0
    for first, end in spans:
        kept.append(raw[begin : at[first][0]])
        begin = at[end - 1][1]
    return b"".join([*kept, raw[begin:]]).decode()


def hit_words(match: Column) -> Column:
    return F.aggregate(match["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without hit passages; documents of which more than ``max_coverage`` is hit go altogether.

    Columns stay as they are, but ``text``, and ``n_chars`` where there is one.
    """
    name = free_name(docs, "match")
    found = benchmark_matches(docs, items, window, name)
    kept = found.filter(hit_words(F.col(name)) <= F.col(f"{name}.n_words") * F.lit(max_coverage))
    kept = kept.withColumn("text", F.coalesce(f"{name}.rest", "text")).drop(name)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept
