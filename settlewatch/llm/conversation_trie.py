"""The tree of all beginnings that conversations share.

A node is a distinct sequence of first turns; the root is the empty one. The
tree shows how often each beginning occurs, where conversations part, and how
much text need not be processed again when its work is kept for reuse.

Identical conversations are collapsed first, into one *sequence* with a weight
and the list of conversations that end there. Sequences that longer ones begin
with are told from the leaves by an anti-join. Then all beginnings of the
weighted sequences are added up, in two passes:

* the first finds each node's conversations, and its smallest one. That
  conversation *owns* the node. It owns all later nodes on its way, too, so one
  number for each sequence says which nodes are its own;
* the second adds up what lies below each node: leaves, and turns. A turn below
  a node counts for each conversation in the first place, and is taken off once,
  by the owner of its node. So no node meets all nodes below it.

A conversation is held as one row of turns, as a digest and a length each.

Defined cases: a null role or text is empty; turns without a conversation id are
left out; turns with one number follow each other by role and text; repeated
rows are turns of their own; no conversations make no tree.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewatch.llm.common import stored


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, turns (digest of role and text, code points of the text) of each conversation of ``conversations`` (conv_id, turn, role, text)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    each = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    turn = F.struct(place.alias("place"), digest.alias("digest"), F.length("text").cast("long").alias("size"))
    in_order = F.sort_array(F.collect_list("turn"))
    turns = F.transform(in_order, lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size")))
    return each.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(turns.alias("turns"))


def with_other_beginnings(chats: DataFrame, origin: Column, taken: Column) -> DataFrame:
    """``chats`` (conv_id, turns), where the first ``taken`` turns are those of the conversation ``origin``.

    If that has fewer, or is absent, there are fewer turns instead.
    """
    origins = chats.select(F.col("conv_id").alias("origin"), F.col("turns").alias("first"))
    both = chats.withColumns({"origin": origin, "taken": taken}).join(origins, "origin", "left")
    begin = F.coalesce(F.slice("first", 1, F.col("taken")), F.slice("turns", 1, 0))
    return both.select("conv_id", F.concat(begin, F.slice("turns", F.col("taken") + 1, F.size("turns"))).alias("turns"))


def _sequence(turns: Column) -> Column:
    """Name of the node where a conversation ends."""
    return F.aggregate(turns, F.lit(""), lambda name, t: F.md5(F.concat(name, t["digest"])))


NODES = "array<struct<name:string,parent:string,size:long,rest:long>>"
ARROW_NODES = pa.list_(pa.struct([("name", pa.string()), ("parent", pa.string()), ("size", pa.int64()), ("rest", pa.int64())]))


def _beginnings(conversations: pa.Array) -> pa.Array:
    """The nodes on the way of each conversation, from the root; rest: length of a node's last turn and all later ones."""
    out = []
    for turns in conversations.to_pylist():
        rest, name = sum(t["size"] for t in turns), ""
        nodes = [{"name": "", "parent": None, "size": 0, "rest": rest}]
        for t in turns:
            parent, name = name, hashlib.md5((name + t["digest"]).encode()).hexdigest()
            nodes.append({"name": name, "parent": parent, "size": t["size"], "rest": rest})
            rest -= t["size"]
        out.append(nodes)
    return pa.array(out, ARROW_NODES)


def _all_nodes(sequences: DataFrame) -> DataFrame:
    """Each row of ``sequences`` once for each node on its way, with depth, name, parent, size and rest."""
    nodes = F.posexplode(F.arrow_udf(_beginnings, NODES)("turns")).alias("depth", "node")
    return sequences.select("*", nodes).drop("turns").select("*", "node.*").drop("node")


def _pieces_of_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of each sequence, comma-joined, in pieces of one batch at most."""
    for batch in batches:
        names, firsts, pieces = [], [], []
        for name, rows in itertools.groupby(zip(batch["sequence"].to_pylist(), batch["conv_id"].to_pylist(), strict=True), lambda r: r[0]):
            ids = [i for _, i in rows]
            names.append(name)
            firsts.append(ids[0])
            pieces.append(",".join(map(str, ids)))
        yield pa.record_batch({"sequence": pa.array(names, pa.string()), "first": pa.array(firsts, pa.int64()), "ids": pa.array(pieces, pa.string())})


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each sequence's whole list; only the running digest is held."""
    name = digest = None
    done: list[tuple[str, str]] = []
    for batch in batches:
        for sequence, ids in zip(batch["sequence"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if sequence != name:
                if digest:
                    done.append((name, digest.hexdigest()))
                name, digest = sequence, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.record_batch({"sequence": pa.array([n for n, _ in done], pa.string()), "ends_sha256": pa.array([d for _, d in done], pa.string())})
        done = []
    if digest:
        yield pa.record_batch({"sequence": [name], "ends_sha256": [digest.hexdigest()]})


def end_lists(ended: DataFrame) -> DataFrame:
    """sequence, ends_sha256: digest of the ascending, comma-joined conv_ids of each sequence of ``ended`` (sequence, conv_id).

    Tasks write ranges of the lists as text; one task then digests the pieces of a list in order.
    """
    pieces = ended.repartitionByRange("sequence", "conv_id").sortWithinPartitions("sequence", "conv_id").mapInArrow(_pieces_of_lists, "sequence string, first long, ids string")
    return pieces.repartition("sequence").sortWithinPartitions("sequence", "first").mapInArrow(_digest_lists, "sequence string, ends_sha256 string")


def prefix_tree(chats: DataFrame) -> DataFrame:
    """The nodes of the tree of ``chats`` (conv_id, turns as from ``ordered_turns``).

    conv_id (the smallest conversation that begins so), depth, parent_conv_id,
    n_convs, n_children, n_leaves (nodes without children from here on),
    saved_tokens (text that n_convs conversations have n_convs - 1 times too
    often, in code points, from here on), ends_sha256 (digest of the ids of the
    conversations that end here).
    """
    named = stored(chats.select("conv_id", "turns", _sequence(F.col("turns")).alias("sequence")), "conversations")
    collapsed = named.groupBy("sequence").agg(F.count("conv_id").alias("weight"), F.min("conv_id").alias("conv_id"))
    sequences = stored(collapsed.join(named.select("conv_id", "turns"), "conv_id"), "sequences")

    first_pass = _all_nodes(sequences.withColumn("turns_in_all", F.size("turns"))).groupBy("name").agg(
        F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.sum("weight").alias("n_convs"),
        F.min(F.struct("conv_id", "rest")).alias("owner"), F.max("turns_in_all").alias("deepest"),
    )
    nodes = stored(first_pass.select("name", "depth", "parent", "n_convs", "owner.conv_id", "owner.rest", "deepest"), "tree-nodes")

    inner = nodes.filter("deepest > depth").select(F.col("name").alias("sequence"))
    leaves = sequences.select("sequence", "conv_id").join(inner, "sequence", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    own = nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "rest")).alias("own"))
    marked = sequences.join(leaves, "conv_id", "left").join(own, "conv_id", "left")
    # Of the text from here on, the owner's part is needed once; a sequence without nodes of its own has none.
    once = F.when(F.col("depth") >= F.col("own.depth"), F.col("rest")).otherwise(F.coalesce("own.rest", F.lit(0)))
    below = _all_nodes(marked).groupBy("name").agg(
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.sum(F.col("weight") * F.col("rest") - F.when(F.col("own").isNotNull(), once).otherwise(0)).alias("saved_tokens")
    )

    children = nodes.filter("depth > 0").groupBy("parent").agg(F.count("name").alias("n_children")).withColumnRenamed("parent", "name")
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = end_lists(named.select("sequence", "conv_id")).withColumnRenamed("sequence", "name")
    whole = nodes.join(below, "name").join(children, "name", "left").join(ends, "name", "left").join(parents, "parent", "left")
    return whole.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
