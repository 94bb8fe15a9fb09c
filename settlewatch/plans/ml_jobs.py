"""Model jobs: preparation reports, training of the four classifiers, and batch scoring.

Training data is written once as a table (train and test sets) and read back, so
each fit starts from a short lineage. It is not cached: the iterative fits keep
their own compact form of it. Fitted
models and the preparation are saved under the run folder, which comes from
the session's shared folder unless a path is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlewatch.functions.columns import risk_label, round_half_up
from settlewatch.operators import backtest, drift
from settlewatch.operators import evaluation as ev
from settlewatch.operators import features as fe
from settlewatch.operators import ml
from settlewatch.operators.batches import RAW_COLUMNS, with_model_features
from settlewatch.operators.feature_state import FeatureState, features_after, next_state
from settlewatch.session import new_run_dir, stored
from settlewatch.sources.tables import EXACT_CSV, latest_trades, read_predictions, read_trades

MODEL_CLASSES = {
    "logistic_regression": LogisticRegressionModel,
    "decision_tree": DecisionTreeClassificationModel,
    "random_forest": RandomForestClassificationModel,
    "gradient_boosted_trees": GBTClassificationModel,
}
SCORING_MODEL = "gradient_boosted_trees"


def split_trades(spark: SparkSession, base_dir: str, test_ratio: float = ml.TEST_RATIO) -> DataFrame:
    """Labelled, featured, non-OPEN current trades with their split (features see OPEN trades)."""
    lt = ml.labelled(latest_trades(read_trades(spark, base_dir)).select(fe.INPUT_COLUMNS))
    return ml.temporal_split(ml.drop_open(fe.engineer_features(lt)), test_ratio)


def temporal_split(spark: SparkSession, base_dir: str, test_ratio: float = ml.TEST_RATIO) -> DataFrame:
    """Train or test assignment of every settled or failed trade by trade date."""
    lt = ml.labelled(latest_trades(read_trades(spark, base_dir)))
    return ml.temporal_split(ml.drop_open(lt), test_ratio).select("trade_reference", "split", "cutoff_day")


def _split_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    lt = ml.labelled(latest_trades(read_trades(spark, base_dir)))
    return ml.temporal_split(ml.drop_open(lt))


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label counts and rates per split."""
    return ml.class_balance(_split_labels(spark, base_dir))


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training weight per class."""
    return ml.class_weights(_split_labels(spark, base_dir).filter(F.col("split") == "train"))


def one_hot_settlement_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement type one-hot encoded with train categories, first dropped."""
    rows = _split_labels(spark, base_dir)
    cats = ml.one_hot_categories(rows.filter(F.col("split") == "train"))
    encoded = ml.one_hot(rows, cats)
    return encoded.select("trade_reference", "split", *[f"{ml.ONE_HOT_COLUMN}_{c}" for c in cats[1:]])


def standard_scaler_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train mean and population deviation of every scaled feature."""
    train = split_trades(spark, base_dir).filter(F.col("split") == "train")
    cats = ml.one_hot_categories(train)
    return ml.scaler_fit(ml.one_hot(train, cats), ml.scaled_columns(cats))


class TrainingRun:
    """Train and test sets of one run, written under ``run_dir``, and their prepared rows.

    The trades that belong to neither (still open, or without a valid date) are written
    beside them, so that ``featured`` has every trade without computing its features again.
    """

    def __init__(self, spark: SparkSession, base_dir: str, run_dir: str | None = None, test_ratio: float = ml.TEST_RATIO):
        self.spark = spark
        self.run_dir = run_dir or new_run_dir(spark, "training")
        trades = fe.engineer_features(ml.labelled(latest_trades(read_trades(spark, base_dir)).select(fe.INPUT_COLUMNS)))
        ml.with_split(trades, test_ratio).write.mode("overwrite").partitionBy("split").parquet(f"{self.run_dir}/train_test")
        self.featured = spark.read.parquet(f"{self.run_dir}/train_test")
        table = self.featured.filter(F.col("split").isin("train", "test"))
        train = table.filter(F.col("split") == "train")
        self.preparation = ml.fit_preparation(train)
        self.preparation.save(spark, f"{self.run_dir}/preparation")
        counts = train.agg(
            F.count_if(F.col("fail_status") == 0).alias("neg"), F.count_if(F.col("fail_status") == 1).alias("pos")
        ).first()
        self.negatives, self.positives = counts["neg"], counts["pos"]
        weight = self.negatives / self.positives if self.positives else 1.0
        validation_start = ml.validation_start(train)
        self.prepared = ml.with_weights(self.preparation.transform(table), weight).withColumn(
            "is_validation", (F.col("split") == "train") & (F.col("day") >= validation_start)
        ).select("trade_reference", "split", "day", "fail_status", "weight", "is_validation", "features")
        self.models: dict = {}

    def train(self) -> DataFrame:
        return self.prepared.filter(F.col("split") == "train")

    def test(self) -> DataFrame:
        return self.prepared.filter(F.col("split") == "test")

    def fit(self, name: str):
        if name not in self.models:
            model = ml.fit_classifier(name, self.train(), self.negatives)
            model.write().overwrite().save(f"{self.run_dir}/models/{name}")
            self.models[name] = model
        return self.models[name]

    def scored(self, name: str) -> DataFrame:
        """Probabilities of both splits for one model."""
        return ml.probabilities(self.fit(name), self.prepared).select(
            F.lit(name).alias("model"), "split", "trade_reference", "fail_status", "probability", "predicted"
        )


def _test_probabilities(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    run = TrainingRun(spark, base_dir)
    return run.scored(name).filter(F.col("split") == "test").select("trade_reference", "probability", "predicted")


def logistic_regression_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted L2 logistic regression; test-split probabilities per trade."""
    return _test_probabilities(spark, base_dir, "logistic_regression")


def decision_tree_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted gini decision tree of depth 5; test-split probabilities per trade."""
    return _test_probabilities(spark, base_dir, "decision_tree")


def random_forest_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted random forest of 200 trees; test-split probabilities per trade."""
    return _test_probabilities(spark, base_dir, "random_forest")


def gradient_boosted_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient-boosted trees with early stopping on the last train day; test probabilities."""
    return _test_probabilities(spark, base_dir, "gradient_boosted_trees")


def _all_scores(run: TrainingRun) -> DataFrame:
    """Scores of the four models, written once: the measures read them several times."""
    out = None
    for name in ml.MODEL_NAMES:
        s = run.scored(name)
        out = s if out is None else out.unionByName(s)
    return stored(out.select("model", "split", F.col("fail_status").alias("actual"), "probability", "predicted"), "model-scores")


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and test F1, recall, precision, hard AUC and probability AUC of the four models."""
    scores = _all_scores(TrainingRun(spark, base_dir))
    metrics = ev.classification_metrics(scores, ["model", "split"])
    auc = ev.probability_auc(scores, ["model", "split"]).select("model", "split", "auc")
    return metrics.join(auc, on=["model", "split"], how="left").select(
        "model", "split", "f1", "recall", "precision", "auc_hard", "auc"
    )


def train_suspension_models(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Train the four classifiers, save them, and report train and test quality."""
    scores = _all_scores(TrainingRun(spark, base_dir, run_dir))
    metrics = ev.classification_metrics(scores, ["model", "split"])
    rows = scores.groupBy("model", "split").agg(F.count(F.lit(1)).alias("rows"))
    return metrics.join(rows, on=["model", "split"]).select(
        "model", "split", "rows", "f1", "recall", "precision", F.col("auc_hard").alias("auc")
    )


def feature_importance_ranking(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Model features ranked by random-forest importance; the top k are selected."""
    run = TrainingRun(spark, base_dir)
    model = run.fit("random_forest")
    names = run.preparation.features
    imp = model.featureImportances.toArray().tolist()
    table = spark.createDataFrame(list(zip(names, [float(x) for x in imp])), "feature string, importance double")
    ranked = table.withColumn("rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), "feature")).cast("int"))
    return ranked.withColumn("selected", F.col("rank") <= k)


def feature_drift_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and spread of each model feature on the scored trades of each month, against the training rows."""
    features = list(RAW_COLUMNS)
    rows = with_model_features(latest_trades(read_trades(spark, base_dir)).select(fe.INPUT_COLUMNS))
    rows = stored(rows.select("trade_reference", "day", "trade_status", *features), "model-features")
    scores = read_predictions(spark, base_dir).filter(F.col("suspension_probability").isNotNull()).select("trade_reference")
    train = ml.temporal_split(ml.drop_open(rows)).filter(F.col("split") == "train")
    return drift.feature_drift(rows.join(scores, "trade_reference", "left_semi"), train, features)


def walk_forward_backtest(spark: SparkSession, base_dir: str, model: str = "logistic_regression") -> DataFrame:
    """Quality of ``model`` on each month after training on all earlier ones, with features as they were then.

    The training months differ by one month each, so there is one fit per month
    of the data, whatever its size. Measures are NULL if training had one class.
    """
    trades = latest_trades(read_trades(spark, base_dir)).select(fe.INPUT_COLUMNS)
    rows = stored(backtest.backward_features(ml.labelled(trades)), "backward-features")
    needed = ["month", "day", "fail_status", *dict.fromkeys([ml.ONE_HOT_COLUMN, *fe.MODEL_FEATURES])]
    usable = ml.drop_open(rows)
    per_month = {r["month"]: r for r in usable.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.sum("fail_status").alias("pos")).collect()}
    months = sorted(per_month)
    results, sizes = [], []
    for i, month in enumerate(months[1:], 1):
        total, positives = (sum(per_month[m][c] for m in months[:i]) for c in ("rows", "pos"))
        sizes.append((month, total, per_month[month]["rows"], per_month[month]["pos"]))
        if not 0 < positives < total:
            continue
        known = stored(ml.drop_open(backtest.features_until(rows, month)).select(needed), f"known-{month}")
        train, test = known.filter(F.col("month") < month), known.filter(F.col("month") == month)
        preparation = ml.fit_preparation(train)
        weighted = ml.with_weights(preparation.transform(train), (total - positives) / positives)
        ready = weighted.withColumn("is_validation", F.col("day") >= ml.validation_start(train)).select("fail_status", "weight", "is_validation", "features")
        fitted = ml.fit_classifier(model, ready, total - positives)
        scores = ml.probabilities(fitted, preparation.transform(test)).select(F.lit(month).alias("test_month"), F.col("fail_status").alias("actual"), "probability", "predicted")
        results.append(stored(scores, f"scores-{month}"))
    out = spark.createDataFrame(sizes, "test_month string, train_rows bigint, test_rows bigint, test_positives bigint")
    if not results:
        return out.withColumns({c: F.lit(None).cast("double") for c in ("f1", "recall", "precision", "auc")})
    scores = results[0]
    for more in results[1:]:
        scores = scores.union(more)
    quality = ev.classification_metrics(scores, "test_month").select("test_month", "f1", "recall", "precision")
    return out.join(quality, "test_month", "left").join(ev.probability_auc(scores, "test_month").select("test_month", "auc"), "test_month", "left")


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall, F1 and hard AUC of each model version's stored decisions."""
    rows = ev.outcome_rows(read_predictions(spark, base_dir), latest_trades(read_trades(spark, base_dir)))
    return ev.classification_metrics(rows)


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class report of each model version's stored decisions."""
    rows = ev.outcome_rows(read_predictions(spark, base_dir), latest_trades(read_trades(spark, base_dir)))
    return ev.classification_report(rows)


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-by-two counts per model version."""
    rows = ev.outcome_rows(read_predictions(spark, base_dir), latest_trades(read_trades(spark, base_dir)))
    return ev.confusion_matrix(rows)


def score_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC of each model version's stored probabilities."""
    rows = ev.outcome_rows(read_predictions(spark, base_dir), latest_trades(read_trades(spark, base_dir)))
    return ev.probability_auc(rows)


def batch_start(lt: DataFrame, days: int = 5):
    """Scalar: first of the last ``days`` distinct trade days (the default scoring batch)."""
    dated = lt.select("day").filter(F.col("day").isNotNull()).distinct()
    ranked = dated.withColumn("_r", F.row_number().over(Window.orderBy(F.col("day").desc())))
    return ranked.filter(F.col("_r") <= days).agg(F.min("day")).scalar()


def score_trades(
    spark: SparkSession,
    trades: DataFrame,
    model_dir: str,
    model_name: str = SCORING_MODEL,
    start=None,
    end=None,
    threshold: float = 0.5,
    model_version: str | None = None,
) -> DataFrame:
    """Score the current versions of trades whose day lies in [start, end] with a saved model.

    Label first, then features over every day (earlier days are history),
    then the batch filter. The trade key is carried through the plan.
    """
    lt = ml.labelled(latest_trades(trades).select(*fe.INPUT_COLUMNS, "counterparty_id"))
    batch = _in_batch(fe.engineer_features(lt), lt, start, end)
    return score_features(spark, batch, model_dir, model_name, threshold, model_version)


def _in_batch(features: DataFrame, trades: DataFrame, start=None, end=None) -> DataFrame:
    """Rows of ``features`` from ``start`` (by default the last days of ``trades``) to ``end``."""
    lo = F.lit(start).cast("date") if start is not None else batch_start(trades)
    batch = features.filter(F.col("day") >= lo)
    return batch if end is None else batch.filter(F.col("day") <= F.lit(end).cast("date"))


def score_features(
    spark: SparkSession, batch: DataFrame, model_dir: str, model_name: str = SCORING_MODEL, threshold: float = 0.5, model_version: str | None = None
) -> DataFrame:
    """Predictions of a saved model for trades that have their features."""
    prep = ml.Preparation.load(spark, f"{model_dir}/preparation")
    model = MODEL_CLASSES[model_name].load(f"{model_dir}/models/{model_name}")
    scored = ml.probabilities(model, prep.transform(batch), threshold)
    decision = F.col("predicted").cast("int")
    return scored.select(
        "trade_reference",
        "trade_date",
        "trader_id",
        "counterparty_id",
        "security_id",
        "trade_status",
        round_half_up("probability", 4).alias("suspension_probability"),
        decision.alias("suspension_predicted"),
        risk_label(decision).alias("risk_label"),
        F.lit(model_version or f"{model_name}").alias("model_version"),
    )


def save_feature_state(spark: SparkSession, trades: DataFrame, until: dt.date, state_dir: str, earlier_dir: str | None = None) -> None:
    """Write what features of trades from ``until`` on need to know of the trades before to ``state_dir``, a new folder.

    With ``earlier_dir``, a state of an earlier day, only the trades since that day are read.
    """
    state = FeatureState.load(spark, earlier_dir) if earlier_dir else FeatureState.empty(spark)
    next_state(_trades_since(trades, state.until()), state, until).save(state_dir)


def _trades_since(trades: DataFrame, day: dt.date) -> DataFrame:
    """Current versions of the trades dated ``day`` or later; the scan skips older ones, as their dates are ISO text."""
    return latest_trades(trades.filter(F.col("trade_date") >= day.isoformat()))


def score_from_state(spark: SparkSession, trades: DataFrame, state_dir: str, model_dir: str) -> DataFrame:
    """Score every trade since the day of a stored feature state, without reading older trades.

    A trade that was re-sent with a day before the state's still counts with its version since.
    """
    state = FeatureState.load(spark, state_dir)
    return score_features(spark, features_after(_trades_since(trades, state.until()), state), model_dir)


def score_from_stored_state(spark: SparkSession, base_dir: str, model_dir: str | None = None, state_dir: str | None = None) -> DataFrame:
    """Score the trades since a stored feature state; without one, the state before the last five days is made first."""
    trades = read_trades(spark, base_dir)
    if model_dir is None:
        run = TrainingRun(spark, base_dir)
        run.fit(SCORING_MODEL)
        model_dir = run.run_dir
    if state_dir is None:
        state_dir = new_run_dir(spark, "feature-state")
        until = spark.range(1).select(batch_start(latest_trades(trades))).first()[0]
        save_feature_state(spark, trades, until or dt.date.max, state_dir)
    return score_from_state(spark, trades, state_dir, model_dir)


def write_predictions(predictions: DataFrame, out_dir: str) -> str:
    """Write the predictions file (CSV with header)."""
    path = f"{out_dir.rstrip('/')}/predictions_csv"
    predictions.write.mode("overwrite").options(**EXACT_CSV).csv(path)
    return path


def score_new_trades(spark: SparkSession, base_dir: str, model_dir: str | None = None, start=None, end=None) -> DataFrame:
    """Score the latest trade days with the saved boosted-trees model and write the predictions file.

    Without ``model_dir`` the model is trained first (the training job's run folder), and
    the features that training has computed of all trades are scored.
    """
    trades = read_trades(spark, base_dir)
    if model_dir is None:
        run = TrainingRun(spark, base_dir)
        run.fit(SCORING_MODEL)
        model_dir = run.run_dir
        counterparties = latest_trades(trades).select("trade_reference", "counterparty_id")
        batch = _in_batch(run.featured, run.featured, start, end).join(counterparties, "trade_reference")
        preds = score_features(spark, batch, model_dir, SCORING_MODEL)
    else:
        preds = score_trades(spark, trades, model_dir, start=start, end=end)
    write_predictions(preds, f"{model_dir}/scoring")
    return spark.read.schema(preds.schema).options(**EXACT_CSV).csv(f"{model_dir}/scoring/predictions_csv")

