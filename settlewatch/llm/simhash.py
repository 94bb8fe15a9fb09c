"""Near-duplicate documents: SimHash fingerprints joined with themselves through binary tries.

Two documents are linked if their 64-bit fingerprints differ in at most
``max_bits`` bits; documents linked through others form one group.

The join works on distinct fingerprints, so copies never meet. Fingerprints
are cut into ``max_bits + BLOCKS_EQUAL`` blocks: two that differ in few bits
agree in at least ``BLOCKS_EQUAL`` whole blocks. For each choice of blocks,
Spark brings together the fingerprints that agree there, and a task walks
the binary trie of the other bits against itself: it follows pairs of nodes,
counts the bits in which they differ, and drops a pair once that exceeds
``max_bits``. With 4 of 6 blocks equal, at most 2**22 fingerprints can meet.

Defined cases: a null, empty or blank text has fingerprint zero and is linked
like any other; rows that repeat an id count as one document with several
fingerprints; rows without an id get a fingerprint and no component.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewatch.functions.components import connected_components
from settlewatch.llm.common import broadcast_if_small, cut, text_udf

BLOCKS_EQUAL = 4
LOWER = bytes(x + 32 if 65 <= x <= 90 else x for x in range(256))


def text_fingerprint(text: str | None, shingle: int) -> int:
    """Majority of the bits of all shingles' XXH64 (seed 42); words are separated by ASCII white space."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    parts = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.array([digest(b" ".join(x), 42) for x in parts], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The 64-bit fingerprint as a long."""

    def make():
        return lambda texts: pa.array(np.array([text_fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return text_udf("long", make)(text)


def _choices(max_bits: int) -> list[int]:
    """Bit masks of the blocks that must be equal, one for each choice of blocks."""
    n = max_bits + BLOCKS_EQUAL
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in itertools.pairwise(edges)]
    return [sum(x) for x in itertools.combinations(blocks, BLOCKS_EQUAL)]


def trie_pairs(prints: np.ndarray, groups: np.ndarray, free: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within a group that differ in at most ``max_bits`` bits.

    ``prints``: distinct fingerprints, ascending within each group; ``groups``:
    where each group begins, and the end; ``free``: mask of the bits that may
    differ within a group. A trie node is a range of ``prints``; its children
    part where the next free bit changes.
    """
    a0, a1 = groups[:-1], groups[1:]
    keep = a1 - a0 > 1
    a0, a1 = a0[keep], a1[keep]
    b0, b1, differ = a0, a1, np.zeros(len(a0), np.int64)
    left, right = [], []
    for bit in range(63, -1, -1):
        if not free >> bit & 1 or not len(a0):
            continue
        ones = np.concatenate([[0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a, b = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        own = a0 == b0
        # Children with equal bits, then with different ones; a node against itself gives the latter once.
        other = ~own
        a0, a1, b0, b1, differ = (
            np.concatenate(x)
            for x in (
                (a0, a, a0, a[other]), (a, a1, a, a1[other]), (b0, b, b, b0[other]), (b, b1, b1, b[other]),
                (differ, differ, differ + 1, differ[other] + 1),
            )
        )
        keep = (differ <= max_bits) & (a1 > a0) & (b1 > b0) & ((a0 != b0) | (a1 - a0 > 1))
        a0, a1, b0, b1, differ = a0[keep], a1[keep], b0[keep], b1[keep], differ[keep]
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():  # two leaves: their remaining bits are counted at once
            x, y = a0[single], b0[single]
            near = np.bitwise_count(prints[x] ^ prints[y]) <= max_bits
            left.append(x[near])
            right.append(y[near])
            a0, a1, b0, b1, differ = (v[~single] for v in (a0, a1, b0, b1, differ))
    return (np.concatenate(left), np.concatenate(right)) if left else (np.empty(0, np.int64), np.empty(0, np.int64))


def _linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n positions, the first position that it is linked with, directly or through others."""
    first = np.arange(n)
    while True:
        before = first.copy()
        low = np.minimum(first[left], first[right])
        np.minimum.at(first, left, low)
        np.minimum.at(first, right, low)
        first = first[first]
        if np.array_equal(first, before):
            return first


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between the nodes of ``prints`` (fingerprint, node) that join all near fingerprints.

    Fingerprints must be distinct. Of a chain or cluster found in one task,
    each member is linked once, not with every other.
    """
    masks = _choices(max_bits)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    options = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("same")) for i, m in enumerate(masks)])
    dealt = prints.select("fingerprint", "node", F.explode(options).alias("o")).select("o.choice", "o.same", "fingerprint", "node")
    # Flipping the sign bit sorts longs like unsigned numbers.
    together = dealt.repartition("choice", "same").sortWithinPartitions("choice", "same", F.col("fingerprint").bitwiseXOR(F.lit(-(1 << 63))))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in itertools.chain(batches, [None]):
            if batch is None:
                now, rest = rest, None
            else:
                table = pa.Table.from_batches([batch])
                table = table if rest is None else pa.concat_tables([rest, table])
                choice, same = table["choice"].to_numpy(), table["same"].to_numpy()
                # The last group may go on in the next batch.
                whole = int(np.flatnonzero((choice != choice[-1]) | (same != same[-1]))[-1]) + 1 if len(choice) and ((choice != choice[-1]) | (same != same[-1])).any() else 0
                now, rest = table.slice(0, whole), table.slice(whole)
            if now is None or not now.num_rows:
                continue
            choice, same, node = (now[c].to_numpy() for c in ("choice", "same", "node"))
            bits = now["fingerprint"].to_numpy().view(np.uint64)
            for c in np.unique(choice):
                a, b = np.searchsorted(choice, [c, c + 1])
                begins = np.concatenate([[0], np.flatnonzero(np.diff(same[a:b])) + 1, [b - a]])
                left, right = trie_pairs(bits[a:b], begins, ~masks[c] & (1 << 64) - 1, max_bits)
                first = _linked(b - a, left, right)
                linked = np.flatnonzero(first != np.arange(b - a))
                if len(linked):
                    yield pa.record_batch({"a": node[a:b][linked], "b": node[a:b][first[linked]]})

    return together.mapInArrow(join, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint, component_id (smallest doc_id of the group) of every row of ``docs`` (doc_id, text)."""
    marked = cut(docs.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprint(F.col("text"), shingle).alias("fingerprint")))
    known = marked.filter("doc_id is not null")
    prints = known.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    # A document with several rows also links its fingerprints.
    repeated = known.join(known.groupBy("doc_id").agg(F.count_distinct("fingerprint").alias("n")).filter("n > 1").select("doc_id"), "doc_id")
    own = repeated.join(prints, "fingerprint").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    groups = connected_components(near_links(prints, max_bits).union(own))
    whole = prints.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    joined = marked.join(whole, "fingerprint", "left")
    return joined.select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near-duplicate texts: one with the smallest id, or without an id if none has any.

    Only texts link rows here: different texts under one id are groups of their own, so none is lost.
    """
    rows = cut(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")))
    prints = cut(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    groups = connected_components(near_links(prints.select("fingerprint", F.col("fingerprint").alias("node")), max_bits))
    grouped = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fingerprint")).alias("first")
    chosen = cut(grouped.groupBy(F.coalesce("component", "fingerprint")).agg(first).select("first.doc_id", "first.fingerprint"))

    named = rows.filter("doc_id is not null")
    repeated = cut(named.groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    others = named.join(chosen, ["doc_id", "fingerprint"], "left_anti").select("doc_id")
    dropped = cut(others.union(repeated).distinct())
    single = docs.filter("doc_id is not null").join(broadcast_if_small(dropped), "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty() and rows.filter("doc_id is null").isEmpty():
        return single
    # An id does not tell these rows apart, so one is taken of each id and fingerprint.
    unclear = docs.filter("doc_id is null").union(docs.join(broadcast_if_small(repeated), "doc_id", "left_semi").select(docs.columns))
    marked = unclear.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), fingerprint(F.col("text"), shingle).alias("print"))
    one = marked.groupBy("id", "print").agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    kept = one.join(chosen, (F.col("print") == F.col("fingerprint")) & F.col("id").eqNullSafe(F.col("doc_id")), "left_semi")
    return single.union(kept.select("row.*"))
