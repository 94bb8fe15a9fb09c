import re

import pytest
from pyspark.sql import functions as F

from settlewatch.llm import source_mix


def filled(sizes: dict, weights, share, most) -> dict:
    """Targets by sharing the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in full]
        left = total - sum(full.values())
        targets = full | {s: left * w[s] / sum(w[x] for x in free) for s in free}
        over = [s for s in free if targets[s] > most * sizes[s] + 1e-9]
        if not over:
            return targets
        full |= {s: most * sizes[s] for s in over}


def corpus(spark, n=600):
    rows = [(i, ("word\t" * (i * i % 37)) if i % 11 else None, [None, "b", "a", "Ü", "big"][min(4, i % 9)], "x", i) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, target int")


def test_sources_meet_their_targets(spark):
    docs = corpus(spark)
    got = source_mix.mix_sources(docs).select("doc_id", "source", "text", "mix.*").collect()
    assert len(got) == docs.count()
    sizes, taken, longest = {}, {}, {}
    for r in got:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
        assert r["size"] == n and r["copies"] in (0, 1, 2)
        sizes[r["source"]] = sizes.get(r["source"], 0) + n
        taken[r["source"]] = taken.get(r["source"], 0) + n * r["copies"]
        longest[r["source"]] = max(longest.get(r["source"], 0), n)
    want = filled(sizes, (3, 1, 2), 1.5, 2.0)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
    for s, n in taken.items():
        assert abs(n - want[s]) <= longest[s] / 2 + 1
    again = source_mix.mix_sources(docs.repartition(7)).select("doc_id", "mix.copies").collect()
    assert {(r["doc_id"], r["copies"]) for r in again} == {(r["doc_id"], r["copies"]) for r in got}


def test_rows_are_repeated_with_their_own_columns(spark):
    docs = corpus(spark, 200)
    mixed = source_mix.mix_sources(docs)
    out = source_mix.repeated(mixed)
    assert out.columns == docs.columns
    assert out.count() == mixed.agg(F.sum("mix.copies")).first()[0]


def test_preference_changes_the_odds(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), F.lit("s").alias("source"))
    mixed = source_mix.mix_sources(docs, weights=(1,), share=0.5, preference=F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0))
    taken = {r[0]: r[1] for r in mixed.groupBy(F.col("doc_id") % 2).agg(F.sum("mix.copies")).collect()}
    assert sum(taken.values()) == 2000 and taken[0] > 1.5 * taken[1]


def test_no_documents_and_blank_ones(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert source_mix.mix_sources(docs).count() == 0
    blank = spark.createDataFrame([(1, "", "a"), (1, "", "a"), (2, None, None)], docs.schema)
    assert {r["size"] for r in source_mix.mix_sources(blank).select("mix.*").collect()} == {0}


def test_a_large_source_without_a_name_is_drawn_like_any_other(spark):
    source = F.when(F.col("id") % 3 == 0, "named")
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), source.alias("source"))
    mixed = source_mix.mix_sources(docs, weights=(1,), share=1.0)
    taken = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum(F.col("mix.copies") * F.col("mix.size"))).collect()}
    # Half of the 6000 words each: 1.5 times the named source, 0.75 times the other.
    assert taken == {"named": 3000, None: 3000}
