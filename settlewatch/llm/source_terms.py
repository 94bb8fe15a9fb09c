"""How the sources of a language differ in their use of words.

Each task sorts pointers to the word starts of its texts, in the Arrow buffer
that holds them: by the first eight bytes of the words, then, where these are
equal and words go on, by the next eight, and so on. A run of equal words then
gives its count and its documents for each source, and no word is copied until
its run is known. Spark adds up the runs of all tasks; words in too few
documents of a language are left out.

A group is a source of one language. Its share of a word is
``p = 1 + floor(10**9 * (count + 2) / (N + 2 * V))``, with N words in all, of V
kinds; two shares differ by ``floor((p - q)**2 / (p + q))``. All of this is whole
numbers, so results do not depend on the order of additions.

* ``pair`` rows compare a group with each other source of its language, over all words;
* ``term`` rows name the words that a group uses more than its language does.

Words are runs of letters A-Z, in lower case, and characters beyond ASCII.

Defined cases: a null text, language or source is empty; a language without
frequent words has pairs of value 0 and no terms; a source alone in its language
has no pairs; repeated rows count again; no documents give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlewatch.llm.common import free_kept, stored

IS_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 or b > 127 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Bytes of text whose words are sorted at once, if no single text is longer (some 15 bytes of memory each).
PART = 12_000_000
#: Sources that are compared at once, and words.
TILE, WORDS_AT_ONCE = 128, 64


def word_starts(raw: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the texts between ``borders`` begins, and its length."""
    letter = np.concatenate([IS_LETTER[raw], [False]])
    begins = letter[:-1].copy()
    begins[1:] &= ~letter[:-2]
    ends = letter[:-1] & ~letter[1:]
    edges = borders[(borders > 0) & (borders < len(raw))]
    begins[edges] |= letter[edges]
    ends[edges - 1] |= letter[edges - 1]
    at = np.flatnonzero(begins)
    return at, np.flatnonzero(ends) + 1 - at


def sort_pointers(low: np.ndarray, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the words that start ``at``, equal ones as they come, and where in it a new word begins."""
    padded = np.concatenate([low, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(low) + 1, ">u8", padded, strides=(1,))

    def piece(which: np.ndarray, k: int) -> np.ndarray:
        left = np.clip(size[which] - k, 0, 8)
        key = eight[np.minimum(at[which] + k, len(low))].astype(np.uint64)
        return np.where(left > 0, key & ~np.uint64(0) << (8 * (8 - np.maximum(left, 1))).astype(np.uint64), np.uint64(0))

    first = piece(np.arange(len(at)), 0)
    order = np.argsort(first, kind="stable")
    first = first[order]
    new = np.concatenate([[True], first[1:] != first[:-1]])[: len(at)]
    k = 8
    open_ = np.arange(len(at))  # places in the order whose words may still differ
    while len(open_):
        run = np.cumsum(new)[open_]
        longer = np.bincount(run, size[order[open_]] > k) > 0
        open_, run = open_[longer[run]], run[longer[run]]
        if not len(open_):
            break
        key = piece(order[open_], k)
        by = np.lexsort((key, run))
        order[open_], key = order[open_][by], key[by]
        new[open_[1:]] |= key[1:] != key[:-1]
        k += 8
    return order, new


def _text_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, cut where the texts exceed ``PART`` bytes."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        begin = 0
        while begin < len(ends):
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + PART, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each word for each language and source of a part of a batch."""
    free_kept()
    for batch in _text_parts(batches):
        groups = sorted(set(pairs := list(zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True))))
        number = {g: i for i, g in enumerate(groups)}
        text = batch["text"]
        borders = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
        low = LOWER[np.frombuffer(text.buffers()[2] or b"", np.uint8)[borders[0] : borders[-1]]]
        at, size = word_starts(low, borders - borders[0])
        if not len(at):
            continue
        doc = np.searchsorted(borders - borders[0], at, "right") - 1
        group = np.array([number[p] for p in pairs], np.int32)[doc]
        # Words in the order of their groups stay so within each run of equal ones.
        by_group = np.argsort(group, kind="stable")
        at, size, doc, group = (x[by_group] for x in (at, size, doc, group))
        order, new = sort_pointers(low, at, size)
        at, size, doc, group = (x[order] for x in (at, size, doc, group))
        begins = new.copy()
        begins[1:] |= group[1:] != group[:-1]
        new_doc = begins.copy()
        new_doc[1:] |= doc[1:] != doc[:-1]
        first = np.flatnonzero(begins)
        n, docs = np.diff(np.append(first, len(at))), np.add.reduceat(new_doc.astype(np.int64), first)
        ends = np.cumsum(size[first])
        letters = low[np.repeat(at[first] - ends + size[first], size[first]) + np.arange(ends[-1])]
        terms = pa.StringArray.from_buffers(len(first), pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(letters))
        names = [pa.array([g[i] for g in groups], pa.string()).take(pa.array(group[first])) for i in (0, 1)]
        yield pa.record_batch({"lang": names[0], "source": names[1], "term": terms, "n": n, "docs": docs})


def term_counts(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """lang, source, term, n of all words in at least ``min_docs`` documents of their language."""
    runs = docs.select("lang", "source", "text").mapInArrow(_count_words, "lang string, source string, term string, n long, docs long")
    # Each task sends a word once for each source, so no word is too frequent for the task that adds it up.
    each = runs.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    in_all = F.sum("docs").over(Window.partitionBy("lang", "term"))
    return each.withColumn("in_all", in_all).filter(F.col("in_all") >= min_docs).select("lang", "source", "term", "n")


def _share(n: str, words: str, kinds: str):
    return F.expr(f"1 + (cast(1000000000 as decimal(19,0)) * cast({n} + 2 as decimal(19,0))) div ({words} + 2 * {kinds})")


def _difference(p: str, q: str):
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _compare(sources: dict[str, list[int]]):
    """Sums of the differences of each two sources; sources: what the sources of each language give a word they lack."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total = None, np.zeros((0, 0), np.int64)

        def result() -> pa.RecordBatch:
            a, b = np.nonzero(total)
            lang, i, j = now or ("", 0, 0)
            return pa.record_batch({"lang": pa.array([lang] * len(a), pa.string()), "a": a + i * TILE, "b": b + j * TILE, "value": total[a, b]})

        for batch in batches:
            keys = list(zip(batch["lang"].to_pylist(), batch["i"].to_pylist(), batch["j"].to_pylist(), strict=True))
            cuts = [k for k in range(len(keys)) if k == 0 or keys[k] != keys[k - 1]]
            for begin, end in zip(cuts, [*cuts[1:], len(keys)], strict=True):
                if keys[begin] != now:
                    yield result()
                    now = keys[begin]
                    base = np.array(sources[now[0]], np.int64)
                    total = np.zeros((len(base[now[1] * TILE :][:TILE]), len(base[now[2] * TILE :][:TILE])), np.int64)
                for k in range(begin, end, WORDS_AT_ONCE):
                    lists = batch["shares"].slice(k, min(WORDS_AT_ONCE, end - k))
                    word = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                    own, p = (lists.flatten().field(f).to_numpy() for f in (0, 1))
                    sides = []
                    for tile in now[1:]:
                        side = np.tile(base[tile * TILE :][:TILE], (len(lists), 1))
                        inside = own // TILE == tile
                        side[word[inside], own[inside] % TILE] = p[inside]
                        sides.append(side)
                    a, b = sides[0][:, :, None], sides[1][:, None, :]
                    total += ((a - b) ** 2 // (a + b)).sum(axis=0)
        yield result()

    return compare


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """lang, source, part, item, value, rank: see above. ``top``: how many terms a group names at most."""
    spark = docs.sparkSession
    filled = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(term_counts(filled, min_docs), "term-counts")

    by_term = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang")), "terms")
    languages = by_term.groupBy("lang").agg(F.count("term").alias("kinds"), F.sum("in_lang").alias("lang_words"))
    words = counts.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = filled.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(languages, "lang", "left").fillna(0, ["words", "kinds", "lang_words"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = stored(groups.withColumn("place", place), "groups")

    # A row for each two groups is part of the result, so one for each group is little.
    few = F.broadcast(groups)
    shares = counts.join(few, ["lang", "source"]).withColumn("p", _share("n", "words", "kinds"))
    bare = groups.filter("kinds > 0").withColumn("n", F.lit(0)).withColumn("p", _share("n", "words", "kinds"))
    sources: dict[str, list[int]] = {}
    for r in bare.select("lang", "p").orderBy("lang", "place").collect():
        sources.setdefault(r["lang"], []).append(r["p"])

    lists = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "p")).alias("shares"))
    tiles = spark.createDataFrame([(lang, i, j) for lang, p in sources.items() for i in range(0, -(-len(p) // TILE)) for j in range(0, -(-len(p) // TILE))], "lang string, i int, j int")
    spread = F.pmod(F.xxhash64("term"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    dealt = lists.join(F.broadcast(tiles), "lang").repartition("lang", "i", "j", spread).sortWithinPartitions("lang", "i", "j")
    sums = dealt.select("lang", "i", "j", "shares").mapInArrow(_compare(sources), "lang string, a long, b long, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))

    own = groups.select("lang", "source", F.col("place").alias("a"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    pairs = own.join(other, "lang").filter("a <> b").join(sums, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value")
    )

    in_lang = by_term.join(F.broadcast(languages), "lang").select("lang", "term", _share("in_lang", "lang_words", "kinds").alias("q"))
    more = shares.join(in_lang, ["lang", "term"]).filter("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference("p", "q").cast("long").alias("value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    return pairs.withColumn("rank", rank).union(more.withColumn("rank", rank).filter(F.col("rank") <= top))
