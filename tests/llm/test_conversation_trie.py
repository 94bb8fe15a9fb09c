import hashlib
import random
import zlib

from settlewatch.llm import conversation_trie as trie
from settlewatch.llm.jobs import conversation_beginnings


def brute(rows) -> dict:
    """The tree from lists of whole conversations, node by node."""
    own: dict = {}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        own.setdefault(c, []).append((role or "", text or ""))
    rebuilt = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        rebuilt[c] = tuple(own.get(c - c % 100, [])[:h] + turns[h:])
    members: dict = {}
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        ends = ",".join(map(str, sorted(c for c in convs if len(rebuilt[c]) == len(node))))
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), len(children),
            sum(1 for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in below)),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return out


def made_up(seed: int):
    """Invented chat turns, with nulls, repeated rows, repeated numbers and ids without an origin."""
    rng = random.Random(seed)
    rows = []
    for c in [*range(40), *range(100, 130), *range(205, 220), 1000]:
        for turn in range(rng.randint(1, 8)):
            rows.append((c, turn, rng.choice(["user", "assistant", None]), rng.choice(["", "hé", "a long answer", "ok", None])))
    rows += [(3, None, "user", "first"), (3, 0, "user", "again"), (3, 0, "user", "again"), rows[7]]
    return rows


def test_tree_equals_one_built_node_by_node(spark, tmp_path):
    rows = made_up(1)
    table = spark.createDataFrame([(*r, 5, "x") for r in rows] + [(None, 1, "user", "lost", 5, "x")], "conv_id long, turn long, role string, text string, depth int, name string")
    table.repartition(3).write.parquet(str(tmp_path / "conversations.parquet"))
    got = conversation_beginnings(spark, str(tmp_path)).collect()
    assert {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in got} == brute(rows)
    assert len(got) == len(brute(rows))


def test_corpus_and_rows_with_gaps(spark, data_root):
    for name in ("sf0.001", "odd"):
        rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{name}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
        got = conversation_beginnings(spark, f"{data_root}/{name}").collect()
        assert {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in got} == brute(rows)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.prefix_tree(trie.ordered_turns(none)).collect() == []


def test_lists_longer_than_a_batch(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        ended = spark.range(100).selectExpr("if(id % 3 = 0, 'a', 'b') as sequence", "99 - id as conv_id")
        got = {r[0]: r[1] for r in trie.end_lists(ended).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    ids = {"a": [i for i in range(100) if (99 - i) % 3 == 0], "b": [i for i in range(100) if (99 - i) % 3]}
    assert got == {k: hashlib.sha256(",".join(map(str, v)).encode()).hexdigest() for k, v in ids.items()}
