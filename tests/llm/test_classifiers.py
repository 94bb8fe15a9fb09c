"""Held-out accuracy and odd rows of the quality, toxicity and language models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from settlewatch.llm import jobs, language, quality, toxicity
from settlewatch.llm.common import held_out


def test_trees_learn_what_one_line_cannot_part():
    r = np.random.default_rng(0)
    x = r.random((4000, len(quality.FEATURES)))
    y = ((x[:, 1] > 0.5) ^ (x[:, 4] > 0.3)).astype(float)
    trees = quality.fit_trees(x[:3000], y[:3000], trees=60)
    assert ((trees.predict(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    # The flattened trees agree with a walk down each tree.
    for row, p in zip(x[:20], trees.predict(x[:20]), strict=True):
        total = trees.base
        for feature, threshold, value in zip(trees.feature, trees.threshold, trees.value, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += value[node - len(feature)]
        assert p == pytest.approx(1 / (1 + np.exp(-total)))


def test_later_links_of_a_chain_see_earlier_ones():
    r = np.random.default_rng(1)
    n = 2000
    has = r.random((n, 3)) < 0.3
    row, term = np.nonzero(has)
    first = has[:, 0].astype(float)
    models = toxicity.fit_chain(row, term, np.column_stack([first, first * has[:, 1]]), 3)
    assert len(models[1].weights) == 4 and models[1].weights[3] > 0.5
    p0 = models[0].predict(row, term, np.zeros((n, 0)))
    assert ((p0 > 0.5) == (first > 0)).all()
    assert ((models[1].predict(row, term, p0[:, None]) > 0.5) == (first * has[:, 1] > 0)).mean() > 0.98


def test_marked_texts_are_parted_by_shared_terms():
    # Made-up texts over six terms: 0-2 stand together, 3-4 stand together, 5 is everywhere; text 9 has no term, 10 no mark.
    held = [[0, 1, 5], [1, 2], [0, 2, 5], [0, 1, 2], [0, 1], [3, 4], [3, 4, 5], [3], [4], [], [0, 1, 2]]
    row, term = np.array([(i, t) for i, h in enumerate(held) for t in h]).T
    kinds = toxicity.part_into_kinds(row, term, np.array([1] * 10 + [0]), 6, 2)
    assert kinds.T.tolist() == [[1] * 5 + [0] * 6, [0] * 5 + [1] * 4 + [0] * 2]
    assert toxicity.part_into_kinds(row, term, np.zeros(11), 6, 2).tolist() == [[0, 0]] * 11


def test_given_categories_form_the_chain(spark):
    # Made-up texts and labels: "vile" marks the first category, "vile" beside "grim" the second.
    words = [("vile",), ("vile", "grim"), ("grim",), ("calm",)]
    rows = [(i, " ".join((*words[i % 4], f"w{i}")), int("vile" in words[i % 4]), int(i % 4 == 1)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rude int, threat int")
    chain = toxicity.fit_toxicity(docs, docs, ["rude", "threat"])
    assert chain.categories == ["rude", "threat"] and len(chain.models[1].weights) == len(chain.terms) + 1
    for r in docs.select("rude", "threat", toxicity.toxicity(F.col("text"), chain).alias("p")).collect():
        assert (r["p"]["rude"] > 0.5, r["p"]["threat"] > 0.5) == (r["rude"] == 1, r["threat"] == 1)


def test_chain_equals_a_plain_sum_over_terms(spark):
    docs = spark.createDataFrame([(i, ("awful mess " if i % 3 else "fine day ") + f"x{i}", int(i % 3 > 0)) for i in range(90)], "doc_id long, text string, toxic int")
    chain = toxicity.fit_toxicity(docs, docs, kinds=1)
    for text, p in docs.select("text", toxicity.toxicity(F.col("text"), chain)["toxic"]).collect():
        seen = []
        for model in chain.models:
            margin = model.bias + sum(model.weights[i] for t, i in chain.terms.items() if t in toxicity.text_terms(text))
            margin += sum(w * x for w, x in zip(model.weights[len(chain.terms) :], seen, strict=True))
            seen.append(1 / (1 + np.exp(-margin)))
        assert p == pytest.approx(seen[-1])


def test_held_out_quality(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = jobs.document_quality(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").filter("held_out").toPandas()
    assert len(got) > 50 and (got["predicted"] == got["quality"]).mean() > 0.95 and got["score"].between(0, 1).all()


def test_held_out_toxicity(spark, data_root):
    base = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{base}/labels.parquet").withColumnRenamed("toxic", "label").filter(held_out(F.col("doc_id")))
    got = jobs.toxic_documents(spark, base).join(labels, "doc_id").toPandas()
    assert got[got["label"] == 1]["toxic"].mean() > 0.85 and got[got["label"] == 0]["toxic"].mean() < 0.01


def test_held_out_language(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = jobs.document_language(spark, base).join(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang"), "doc_id").filter("held_out").toPandas()
    assert len(got) > 200 and (got["lang"] == got["lang_pred"]).mean() > 0.97 and got["score"].between(0, 1).all()


def test_unknown_words_fall_back_to_shorter_grams():
    frequent = {"en": {b"the": 50, b"ring": 5}, "es": {b"que": 50, b"ni": 5}}
    by_gram = {g: np.array([1.0, -1.0]) for g in ("ring", "x")} | {"zo": np.array([-1.0, 1.0])}
    model = language.LanguageModel(list(frequent), {b"the": np.array([2.0, -2.0])}, by_gram)
    assert model.word_score(b"the").tolist() == [2, -2]
    assert model.word_score(b"string").tolist() == [1, -1]
    assert model.word_score(b"zox").tolist() == [-1, 1]  # two letters before one
    assert model.word_score("ж".encode()).tolist() == [0, 0]


def test_language_of_rare_long_words_is_learnt_beside_many_frequent_words(spark):
    # Made-up words: 210,000 Latin ones seen twice each, and clauses without spaces seen once.
    letters = lambda i: "".join(chr(97 + i // 26**k % 26) for k in range(4))
    latin = [(i, " ".join(letters(w) for w in range(i * 3000, i * 3000 + 3000)) + " ", "la") for i in range(70)]
    clauses = ["".join(chr(0x4E00 + (i * 7 + k * k) % 50) for k in range(20)) for i in range(40)]
    rows = [(4 * i + j, text * 2, lang) for i, text, lang in latin for j in range(4)] + [(1000 + i, c, "zh") for i, c in enumerate(clauses)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language(docs)
    assert model.languages == ["la", "zh"]
    unseen = spark.createDataFrame([("".join(chr(0x4E00 + k) for k in range(9)),), ("abcdefgh",)], "text string")
    assert [r[0] for r in unseen.select(language.predicted_language(F.col("text"), model)["lang"]).collect()] == ["zh", "la"]


def odd_texts(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "123 !? -", None), (4, "The of and the", "en"), (5, "für und", "de"), (None, "the", "en"), (4, "The of and the", "en"), (6, "— 日本", "ja")]
    return spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lang string, score string")


def test_odd_rows(spark):
    docs = odd_texts(spark)
    labels = spark.createDataFrame([(4, 1, 0), (4, 1, 0), (5, 0, 1), (99, 1, 1), (1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        model = quality.fit_quality(docs, known)
        assert all(0 <= r[0] <= 1 for r in docs.select(quality.quality_score(F.col("text"), model)).collect())
        chain = toxicity.fit_toxicity(docs, known)
        assert all(0 <= x <= 1 for r in docs.select(toxicity.toxicity(F.col("text"), chain).alias("p")).select("p.*").collect() for x in r)
    for known in (docs, docs.limit(0)):
        model = language.fit_language(known)
        got = {r[0]: r[1] for r in docs.select("doc_id", language.predicted_language(F.col("text"), model)["lang"]).collect()}
        assert got[1] == got[2] == got[3] == "und"
