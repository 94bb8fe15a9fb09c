"""Remove passages that occur earlier in the corpus, by refining buckets of equal strings.

A string of ``LENGTH`` bytes is a repeat if the same bytes also start earlier:
in a document with a smaller id, or further up in the same one. Sorting all
suffixes would find them, but only their first ``LENGTH`` bytes matter, and
most strings differ from all others early on. So strings go into buckets that
are refined step by step:

1. The first buckets are short q-grams. Each string is filed under the smallest
   identifier of the q-grams in it, so neighbouring strings mostly share one
   q-gram and stay together as a *run*. Equal strings always meet in one bucket.
2. A run alone in its bucket holds no repeat. Runs that are equal as a whole are
   repeats of the first one. Only where a bucket holds different runs is it
   still open which of their strings are equal.
3. Open runs alone go on, with longer q-grams, until these are whole strings.

The identifier of a q-gram is made from the identifiers of its parts at later
offsets, those from shorter parts, and so on; no bucket is looked up anywhere.
Identifiers have 64 bits, and two runs count as equal only if two independent
ones agree.

Each task sends at most one run of a bucket to the others: of equal runs the
first, of different ones a single one that tells the rest to stay open. So a
passage that a third of all documents share needs no more room than others.

Defined cases: a null text is empty; an empty text has nothing removed; rows that
repeat an id, or lack one, are documents of their own (those without first, else
in an order that follows from their texts); an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch.functions.ranking import ordered_position
from settlewatch.llm.common import free_kept, stored

#: Bytes that must be equal.
LENGTH = 100
#: Length of the q-grams of each step; the last makes every string a run of its own.
GRAMS = (25, 70, 92, LENGTH)
#: Strings that are worked on at once.
BLOCK = 1 << 17

# What is known of a run: nothing, that it repeats an earlier one, that it is open, or that its whole bucket is.
ASKED, REPEAT, OPEN, MIXED = range(4)

_U = np.uint64
#: Two independent sets of identifiers of single bytes.
BYTES = np.random.default_rng(100).integers(1, 1 << 63, (2, 256), dtype=_U)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Identifiers of two parts in a row."""
    x = left * _U(0x9E3779B97F4A7C15) + right
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(29)
    return x


def gram_names(raw: np.ndarray, q: int, kind: int) -> np.ndarray:
    """The identifier of the q-gram at each offset, from those of 1, 2, 4, ... bytes."""
    part, size = BYTES[kind][raw], 1
    whole, done = None, 0
    while True:
        if q & size:
            if whole is None:
                whole = part
            else:
                n = len(raw) - done - size + 1
                whole = _joined(whole[:n], part[done : done + n])
            done += size
        if done == q:
            return whole
        part = _joined(part[:-size], part[size:])
        size *= 2


def _smallest(names: np.ndarray, w: int) -> np.ndarray:
    """The least of each ``w`` names in a row."""
    size = 1
    while 2 * size <= w:
        names = np.minimum(names[:-size], names[size:])
        size *= 2
    return np.minimum(names[: len(names) - (w - size)], names[w - size :]) if size < w else names


def find_runs(raw: np.ndarray, borders: np.ndarray, q: int) -> tuple[np.ndarray, ...]:
    """Bucket, identifier, first offset and number of strings of all runs in the pieces of ``raw`` between ``borders``."""
    found = []
    w = LENGTH - q + 1
    # Strings that reach over the end of a piece do not count.
    over = np.zeros(len(raw) + 1, np.int32)
    np.add.at(over, np.maximum(borders[1:] - LENGTH + 1, borders[:-1]), 1)
    np.add.at(over, borders[1:], -1)
    inside = np.cumsum(over[:-1]) == 0
    for begin in range(0, len(raw) - LENGTH + 1, BLOCK):
        part = raw[begin : begin + BLOCK + LENGTH - 1]
        at = np.flatnonzero(inside[begin : begin + len(part) - LENGTH + 1])
        if not len(at):
            continue
        names = gram_names(part, q, 0)
        least = _smallest(names, w)
        # The last of equal q-grams in a string owns it, so that equal strings never share a run.
        new = np.concatenate([[True], (least[1:] != least[:-1]) | (names[w:] == least[1:])])[at]
        new[1:] |= np.diff(at) > 1
        new[0] = True
        first, last = at[new], np.concatenate([at[np.flatnonzero(new)[1:] - 1], at[-1:]])
        whole = gram_names(part, LENGTH, 1)
        found.append((least[first], _joined(_joined(whole[first], whole[last]), (last - first).astype(_U)), first + begin, last - first + 1))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, _U), np.empty(0, _U), np.empty(0, np.int64), np.empty(0, np.int64))


RUNS = "bucket long, run long, doc long, piece long, at long, n int, state int"


def _send_runs(q: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        for batch in batches:
            text = batch["text"]
            borders = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
            data = text.buffers()[2]
            raw = np.frombuffer(data, np.uint8)[borders[0] : borders[-1]] if data else np.empty(0, np.uint8)
            borders -= borders[0]
            bucket, run, begin, n = find_runs(raw, borders, q)
            row = np.searchsorted(borders, begin, "right") - 1
            doc, piece = batch["doc"].to_numpy()[row], batch["piece"].to_numpy()[row]
            at = begin - borders[row] + piece
            order = np.lexsort((at, doc, run, bucket))
            bucket, run, doc, piece, at, n = (x[order] for x in (bucket, run, doc, piece, at, n))
            new_bucket = np.concatenate([[True], bucket[1:] != bucket[:-1]])[: len(bucket)]
            new_run = new_bucket | np.concatenate([[True], run[1:] != run[:-1]])[: len(bucket)]
            group = np.cumsum(new_bucket) - 1
            mixed = (np.bincount(group[new_run]) > 1)[group] if len(group) else new_run
            state = np.where(~new_run, REPEAT, np.where(~mixed, ASKED, np.where(new_bucket, MIXED, OPEN))).astype(np.int32)
            # What is settled here goes along under a name of its own.
            alone = (state == REPEAT) | (state == OPEN)
            bucket[alone] = _joined(_joined(doc[alone].astype(_U), at[alone].astype(_U)), run[alone])
            yield pa.record_batch({
                "bucket": bucket.view(np.int64), "run": run.view(np.int64), "doc": doc, "piece": piece, "at": at, "n": n.astype(np.int32), "state": state,
            })

    return send


def _judged(runs: DataFrame) -> DataFrame:
    """doc, piece, at, n, state of all runs that are repeats or open."""
    same = "partition by bucket, run order by doc, at"
    known = runs.repartition("bucket").selectExpr(
        "doc", "piece", "at", "n", "state", f"row_number() over ({same}) > 1 as later",
        f"max(state) over (partition by bucket) = {MIXED} or min(run) over (partition by bucket) <> max(run) over (partition by bucket) as mixed",
    )
    state = F.when(F.col("state").isin(REPEAT, OPEN), F.col("state")).when(F.col("later"), REPEAT).when(F.col("mixed"), OPEN)
    return known.select("doc", "piece", "at", "n", state.alias("state")).filter("state is not null")


PIECES = "array<struct<piece:long,text:binary>>"


def _open_pieces(texts: pa.Array, pieces: pa.Array, runs: pa.Array) -> pa.Array:
    """The parts of each text that its open runs cover; runs in a row form one."""
    out = []
    for text, piece, own in zip(texts, pieces.to_pylist(), runs, strict=True):
        text, begin, end, parts = text.as_buffer(), None, None, []
        for r in [*own.as_py(), {"at": None, "n": 0}]:
            if r["at"] != end:
                if end is not None:
                    parts.append({"piece": begin, "text": text[begin - piece : end - piece + LENGTH - 1].to_pybytes()})
                begin = r["at"]
            end = None if r["at"] is None else r["at"] + r["n"]
        out.append(parts)
    return pa.array(out, pa.list_(pa.struct([("piece", pa.int64()), ("text", pa.binary())])))


def repeated_runs(texts: DataFrame, grams: Sequence[int]) -> DataFrame:
    """doc, at, n: the strings that start at ``at`` and the ``n - 1`` bytes after it are repeats.

    ``texts``: doc, piece (where the text begins in the document), text (binary).
    """
    judged = stored(_judged(texts.mapInArrow(_send_runs(grams[0]), RUNS)), "repeats")
    repeats = judged.filter(F.col("state") == REPEAT).select("doc", "at", "n")
    if len(grams) == 1:
        return repeats
    undecided = judged.filter(F.col("state") == OPEN).groupBy("doc", "piece").agg(F.sort_array(F.collect_list(F.struct("at", "n"))).alias("runs"))
    parts = texts.join(undecided, ["doc", "piece"]).select("doc", F.explode(F.arrow_udf(_open_pieces, PIECES)("text", "piece", "runs")).alias("p"))
    return repeats.union(repeated_runs(stored(parts.select("doc", "p.piece", "p.text"), "open-runs"), grams[1:]))


KEPT = "struct<n_bytes:long,spans:array<struct<begin:long,end:long>>,kept:binary>"
ARROW_KEPT = pa.struct([("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])


def _without_repeats(texts: pa.Array, runs: pa.Array) -> pa.Array:
    out = []
    for text, own in zip(texts, runs, strict=True):
        text, spans = text.as_py() or b"", []
        for r in own.as_py() or ():
            begin, end = r["at"], r["at"] + r["n"] + LENGTH - 1
            if spans and begin <= spans[-1]["end"]:
                spans[-1]["end"] = max(end, spans[-1]["end"])
            else:
                spans.append({"begin": begin, "end": end})
        edges = [0, *(x for s in spans for x in (s["begin"], s["end"])), len(text)]
        out.append({"n_bytes": len(text), "spans": spans, "kept": b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))})
    return pa.array(out, ARROW_KEPT)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, spans (begin, end of each removed passage, in bytes), kept (the other bytes) of every row of ``docs`` (doc_id, text)."""
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    if own.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        rows = own.withColumn("doc", F.col("doc_id"))
    else:
        rows = stored(ordered_position(own, [], [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")], "doc"), "numbered-documents")
    long_enough = rows.filter(F.length("text") >= LENGTH).select("doc", F.lit(0).cast("long").alias("piece"), "text")
    runs = repeated_runs(long_enough, GRAMS).groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("at", "n"))).alias("runs"))
    return rows.join(runs, "doc", "left").select("doc_id", F.arrow_udf(_without_repeats, KEPT)("text", "runs").alias("r")).select("doc_id", "r.*")
