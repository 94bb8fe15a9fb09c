import math
import random

import pytest
from pyspark.sql import functions as F

from settlewatch.llm import inner_products


def brute(rows, asks, k):
    usable = [(i, v) for i, v in rows if i is not None and v is not None and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v in usable:
        if asks(i):
            scored = sorted((-sum(int(a) * int(b) for a, b in zip(v, w, strict=True)), j) for j, w in usable if j != i)
            out += [(i, n, j, -s) for n, (s, j) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("slab,parts,scale,head", [(1000, 1000, 50, 16), (30, 7, 50, 2), (25, 1000, 3, 3), (50, 1000, 10**9, 2)])
def test_results_equal_all_products(spark, monkeypatch, slab, parts, scale, head):
    monkeypatch.setattr(inner_products, "QUERIES", parts)
    monkeypatch.setattr(inner_products, "HEAD", head)
    r = random.Random(scale)
    rows = [(i, [float(int(r.gauss(0, scale) / (1 + d))) for d in range(6)]) for i in range(200)]
    rows += [(200 + i, rows[3][1]) for i in range(40)]  # ties
    rows += [(300, None), (301, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (302, [math.nan] * 6), (303, [math.inf] * 6), (304, [0.0] * 6), (305, [1.0]), (306, []), (None, [9.0] * 6)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, vector array<double>, score int")
    got = inner_products.top_inner_products(frame, F.col("vec_id") % 4 == 0, k=5, slab=slab).collect()
    assert sorted(map(tuple, got)) == brute(rows, lambda i: i % 4 == 0, 5)


def test_few_and_no_vectors(spark):
    schema = "vec_id long, vector array<double>"
    search = lambda rows: sorted(map(tuple, inner_products.top_inner_products(spark.createDataFrame(rows, schema), F.lit(True)).collect()))
    assert search([]) == [] and search([(1, None)]) == [] and search([(1, [1.0])]) == []
    assert search([(1, [2.0]), (2, [-3.0])]) == [(1, 1, 2, -6), (2, 1, 1, -6)]


def test_corpus(spark, data_root):
    from settlewatch.llm.jobs import top_vectors

    rows = [(r["vec_id"], [float(math.floor(256 * x)) for x in r["embedding"]]) for r in spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").collect()]
    got = sorted(map(tuple, top_vectors(spark, f"{data_root}/sf0.001").collect()))
    want = []
    for i, v in rows:
        if i % 50 == 0:
            scored = sorted((-sum(int(a * b) for a, b in zip(v, w, strict=True)), j) for j, w in rows if j != i)
            want += [(i, n, j, -s) for n, (s, j) in enumerate(scored[:5], 1)]
    assert got == sorted(want)
