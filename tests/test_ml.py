"""Model jobs: values are not fixed, so check ranges, shapes, agreement and saved artefacts."""

import datetime as dt
import os
import random

import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from settlewatch.functions.columns import parse_day
from settlewatch.operators import ml
from settlewatch.plans import ml_jobs


@pytest.fixture(scope="module")
def run(spark, data_root, tmp_path_factory):
    return ml_jobs.TrainingRun(spark, os.path.join(data_root, "sf0.001"), str(tmp_path_factory.mktemp("training")))


def test_split_and_preparation(run):
    counts = {r["split"]: r["count"] for r in run.prepared.groupBy("split").count().collect()}
    assert counts["train"] > 0 and counts["test"] > 0
    assert run.preparation.features[-1] == "settlement_type_XRVP"
    assert run.preparation.categories == ["XDVP", "XRVP"]
    assert all(s > 0 for s in run.preparation.stds.values())


def test_training_table_has_every_trade_and_only_needed_columns(run):
    assert not {"counterparty_id", "exchange_reference", "settlement_cycle"} & set(run.featured.columns)
    splits = {r["split"]: r["count"] for r in run.featured.groupBy("split").count().collect()}
    unused = run.featured.filter("trade_status = 'OPEN' OR day IS NULL").count()
    assert splits["unused"] == unused > 0
    assert run.prepared.count() == splits["train"] + splits["test"]
    assert not os.path.exists(os.path.join(run.run_dir, "prepared")) and not run.prepared.is_cached


@pytest.mark.parametrize("name", ml.MODEL_NAMES)
def test_models_give_probabilities_per_trade(run, name):
    scored = run.scored(name)
    rows = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("trade_reference").alias("keys"),
        F.min("probability").alias("lo"),
        F.max("probability").alias("hi"),
        F.count_if((F.col("probability") >= 0.5).cast("int") != F.col("predicted")).alias("disagree"),
    ).first()
    assert rows["n"] == rows["keys"] == run.prepared.count()
    assert 0.0 <= rows["lo"] <= rows["hi"] <= 1.0
    assert rows["disagree"] == 0
    assert os.path.isdir(os.path.join(run.run_dir, "models", name))


def test_measures_read_stored_scores(run):
    scores = ml_jobs._all_scores(run)
    assert scores.inputFiles() and all("model-scores" in f for f in scores.inputFiles())
    assert scores.count() == len(ml.MODEL_NAMES) * run.prepared.count()


def test_same_seed_same_forest(spark, run):
    again = ml.make_estimator("random_forest", run.negatives).fit(run.train())
    a = run.fit("random_forest").transform(run.test()).select("trade_reference", "probability").orderBy("trade_reference")
    b = again.transform(run.test()).select("trade_reference", "probability").orderBy("trade_reference")
    assert [tuple(r) for r in a.collect()] == [tuple(r) for r in b.collect()]


def test_early_stopping_rule():
    losses = [5, 4, 3, 3.5, 3.6] + [3.1] * 30
    assert ml.best_rounds(losses, patience=20) == 3
    assert ml.best_rounds([3, 2, 1], patience=20) == 3


def test_boosting_that_keeps_improving_is_fitted_twice_at_most(spark, monkeypatch):
    class Improving:
        def __init__(self, rounds):
            self.getNumTrees = rounds

        def evaluateEachIteration(self, rows):
            return [1 / (i + 1) for i in range(self.getNumTrees)]

    fits = []
    monkeypatch.setattr(ml.GBTClassifier, "fit", lambda self, rows: fits.append(self.getMaxIter()) or Improving(fits[-1]))
    train = spark.createDataFrame([(False,), (True,)], "is_validation boolean")
    assert ml.fit_classifier("gradient_boosted_trees", train, 1).getNumTrees == 300
    assert fits == [32, 300]


def test_cut_model_equals_a_model_of_fewer_rounds(spark, tmp_path):
    r = random.Random(1)
    rows = []
    for i in range(300):
        x = [r.random() for _ in range(4)]
        rows.append((Vectors.dense(x), int(x[0] + x[1] * x[2] > 0.8 + r.gauss(0, 0.1)), 1.0 + i % 2))
    train = spark.createDataFrame(rows, ["features", "fail_status", "weight"]).coalesce(1)
    fitted = {n: ml.make_estimator("gradient_boosted_trees", 150).setMaxIter(n).fit(train) for n in (3, 8)}
    cut = ml.first_trees(fitted[8], 3)
    cut.write().save(str(tmp_path / "model"))
    scores = lambda model: [tuple(x["probability"]) for x in model.transform(train).collect()]
    assert scores(cut) == scores(fitted[3]) == scores(GBTClassificationModel.load(str(tmp_path / "model"))) != scores(fitted[8])
    assert ml.first_trees(fitted[3], 5) is fitted[3]


def test_scoring_uses_saved_model(spark, data_root, run):
    run.fit(ml_jobs.SCORING_MODEL)
    preds = ml_jobs.score_trades(spark, ml_jobs.read_trades(spark, os.path.join(data_root, "sf0.001")), run.run_dir)
    r = preds.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("trade_reference").alias("keys"),
        F.count_if(F.col("suspension_probability").isNull()).alias("missing"),
        F.count_if((F.col("suspension_predicted") == 1) != (F.col("risk_label") == "HIGH RISK")).alias("label_mismatch"),
        F.count_distinct("trade_date").alias("days"),
    ).first()
    assert r["n"] == r["keys"] > 0 and r["missing"] == 0 and r["label_mismatch"] == 0
    assert r["days"] <= 5 + 1  # the last five valid days (an unparseable date text never enters the batch)


def test_scoring_from_a_stored_state_needs_no_older_trades(spark, data_root, run, tmp_path):
    run.fit(ml_jobs.SCORING_MODEL)
    trades = ml_jobs.read_trades(spark, os.path.join(data_root, "sf0.001")).filter(parse_day("trade_date").isNotNull())
    until = dt.date(2025, 12, 22)
    ml_jobs.save_feature_state(spark, trades, until, str(tmp_path / "state"))
    later = trades.filter(F.col("trade_date") >= "2025-12-22")
    got = ml_jobs.score_from_state(spark, later, str(tmp_path / "state"), run.run_dir)
    want = ml_jobs.score_trades(spark, trades, run.run_dir, start=until)
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(got) == rows(want) != []


def test_scoring_after_training_computes_features_once(spark, data_root, tmp_path, monkeypatch):
    base, computed, engineer = os.path.join(data_root, "sf0.001"), [], ml_jobs.fe.engineer_features
    monkeypatch.setattr(ml_jobs, "SCORING_MODEL", "decision_tree")
    monkeypatch.setattr(ml_jobs, "new_run_dir", lambda spark, name: str(tmp_path / name))
    monkeypatch.setattr(ml_jobs.fe, "engineer_features", lambda t: computed.append(1) or engineer(t))
    got = ml_jobs.score_new_trades(spark, base)
    assert len(computed) == 1
    want = ml_jobs.score_trades(spark, ml_jobs.read_trades(spark, base), str(tmp_path / "training"), "decision_tree")
    assert got.columns == want.columns and got.count() > 0
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
