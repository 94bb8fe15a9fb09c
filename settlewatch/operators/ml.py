"""Model preparation, training and scoring with Spark ML.

Preparation follows the suspension model's recipe:

* label ``fail_status`` (1 for a failure status) on the current trade versions,
  features computed with OPEN trades present (they are history), then OPEN
  trades dropped;
* a time split: the sorted distinct trade days D, ``cutoff = D[floor(n·(1-r))]``,
  train ``day <= cutoff``, test ``day > cutoff``;
* only ``settlement_type`` is one-hot encoded, categories learned on train,
  first category dropped;
* numeric features scaled with the train mean and *population* standard
  deviation (0 replaced by 1); ``cutoff_depasse`` and ``day_of_week`` stay as
  they are; NULL values become 0 after scaling;
* positives weighted by negatives/positives.

The fitted preparation (categories, means, deviations, feature order) is a
small table saved next to the models, so scoring applies exactly the train
transformation. The encoder and scaler are plain aggregations because Spark's
``StandardScaler`` uses the sample deviation.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark import SparkContext
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlewatch.functions.columns import OPEN_STATUS, fail_status
from settlewatch.operators.features import MODEL_FEATURES
from settlewatch.operators.forest import Forest, failure_probability

TEST_RATIO = 0.2
UNSCALED = ("cutoff_depasse", "day_of_week")
ONE_HOT_COLUMN = "settlement_type"
MAX_CATEGORIES = 1000
SEED = 42
MODEL_NAMES = ("logistic_regression", "decision_tree", "random_forest", "gradient_boosted_trees")


def drop_open(df: DataFrame) -> DataFrame:
    """Remove trades whose current status is exactly OPEN (NULL status stays)."""
    return df.filter(~F.coalesce(F.col("trade_status") == OPEN_STATUS, F.lit(False)))


def split_cutoff(rows: DataFrame, test_ratio: float = TEST_RATIO) -> Column:
    """Scalar cutoff day: ``D[floor(n·(1-r))]`` over the sorted distinct non-NULL days.

    The window runs over the distinct-day table (one row per calendar day).
    """
    days = rows.select("day").filter(F.col("day").isNotNull()).distinct()
    w = Window.orderBy("day")
    ranked = days.withColumn("_i", F.row_number().over(w) - 1).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
    return ranked.filter(F.col("_i") == F.floor(F.col("_n") * (1.0 - test_ratio))).select("day").scalar()


def temporal_split(rows: DataFrame, test_ratio: float = TEST_RATIO) -> DataFrame:
    """Add ``split`` ('train'/'test') and ``cutoff_day``; rows with a NULL day are dropped."""
    cutoff = split_cutoff(rows, test_ratio)
    return (
        rows.filter(F.col("day").isNotNull())
        .withColumn("cutoff_day", cutoff)
        .withColumn("split", F.when(F.col("day") <= F.col("cutoff_day"), "train").otherwise("test"))
    )


def with_split(rows: DataFrame, test_ratio: float = TEST_RATIO) -> DataFrame:
    """All ``rows`` with the ``split`` that ``temporal_split`` gives the usable ones, 'unused' for OPEN or undated trades."""
    usable = F.col("day").isNotNull() & ~F.coalesce(F.col("trade_status") == OPEN_STATUS, F.lit(False))
    cutoff = split_cutoff(drop_open(rows), test_ratio)
    return rows.withColumn("cutoff_day", cutoff).withColumn(
        "split", F.when(~usable, "unused").when(F.col("day") <= F.col("cutoff_day"), "train").otherwise("test")
    )


VALIDATION_SHARE = 0.1


def validation_start(train_rows: DataFrame, share: float = VALIDATION_SHARE) -> Column:
    """Scalar: first of the last ``ceil(share·n)`` train days (at least one), used for early stopping."""
    days = train_rows.select("day").filter(F.col("day").isNotNull()).distinct()
    ranked = days.withColumn("_r", F.row_number().over(Window.orderBy(F.col("day").desc()))).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy())
    )
    keep = F.greatest(F.ceil(F.col("_n") * share), F.lit(1))
    return ranked.filter(F.col("_r") <= keep).agg(F.min("day")).scalar()


def labelled(lt: DataFrame) -> DataFrame:
    return lt.withColumn("fail_status", fail_status("trade_status"))


def class_balance(split_rows: DataFrame) -> DataFrame:
    """Per split: rows, positives, negatives, positive rate, negatives per positive."""
    return (
        split_rows.groupBy("split")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("fail_status").cast("bigint").alias("positives"))
        .withColumn("negatives", F.col("rows") - F.col("positives"))
        .withColumn("positive_rate", F.col("positives") / F.col("rows"))
        .withColumn("neg_pos_ratio", F.try_divide(F.col("negatives").cast("double"), F.col("positives")))
    )


def class_weights(train_rows: DataFrame) -> DataFrame:
    """One row per class: its train rows and its weight (1 for 0, negatives/positives for 1)."""
    agg = train_rows.agg(
        F.count_if(F.col("fail_status") == 0).alias("neg"), F.count_if(F.col("fail_status") == 1).alias("pos")
    )
    ratio = F.try_divide(F.col("neg").cast("double"), F.col("pos"))
    classes = F.array(
        F.struct(F.lit(0).alias("class"), F.col("neg").alias("rows"), F.lit(1.0).alias("weight")),
        F.struct(F.lit(1).alias("class"), F.col("pos").alias("rows"), ratio.alias("weight")),
    )
    return agg.select(F.explode(classes).alias("c")).select("c.class", "c.rows", "c.weight")


def one_hot_categories(train_rows: DataFrame, column: str = ONE_HOT_COLUMN) -> list[str]:
    """Sorted distinct non-NULL train values; a categorical column has few, checked here."""
    values = train_rows.select(column).filter(F.col(column).isNotNull()).distinct().limit(MAX_CATEGORIES + 1)
    cats = sorted(r[0] for r in values.collect())
    if len(cats) > MAX_CATEGORIES:
        raise ValueError(f"{column} has more than {MAX_CATEGORIES} categories")
    return cats


def one_hot(df: DataFrame, categories: list[str], column: str = ONE_HOT_COLUMN) -> DataFrame:
    """One 0/1 column per category except the first; NULL and unseen values give 0."""
    out = df
    for c in categories[1:]:
        out = out.withColumn(f"{column}_{c}", F.coalesce((F.col(column) == c).cast("int"), F.lit(0)))
    return out


def scaled_columns(categories: list[str], column: str = ONE_HOT_COLUMN) -> list[str]:
    dummies = [f"{column}_{c}" for c in categories[1:]]
    return [f for f in MODEL_FEATURES if f not in UNSCALED] + dummies


def scaler_fit(train_rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: non-NULL values, mean and population std (0 replaced by 1.0)."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n__{c}"), F.avg(x).alias(f"m__{c}"), F.stddev_pop(x).alias(f"s__{c}")]
    wide = train_rows.agg(*aggs)
    stats = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"n__{c}").alias("values"),
                F.col(f"m__{c}").alias("mean"),
                F.when(F.col(f"s__{c}") == 0, F.lit(1.0)).otherwise(F.col(f"s__{c}")).alias("std"),
            )
            for c in columns
        ]
    )
    return wide.select(F.explode(stats).alias("s")).select("s.feature", "s.values", "s.mean", "s.std")


@dataclass
class Preparation:
    """Fitted preparation: one-hot categories, scaling statistics, feature order."""

    categories: list[str]
    means: dict[str, float]
    stds: dict[str, float]
    features: list[str] = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps({"categories": self.categories, "means": self.means, "stds": self.stds, "features": self.features})

    @staticmethod
    def from_json(text: str) -> "Preparation":
        d = json.loads(text)
        return Preparation(d["categories"], d["means"], d["stds"], d["features"])

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "preparation string").coalesce(1).write.mode("overwrite").json(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Preparation":
        return Preparation.from_json(spark.read.json(path).first()["preparation"])

    def scaled(self, feature: str) -> Column:
        """``feature`` as the model takes it; NULL stays NULL. Unscaled features have no mean."""
        value = F.col(feature).cast("double")
        if feature not in self.means:
            return value
        mean, std = self.means[feature], self.stds[feature]
        mean = 0.0 if mean is None or math.isnan(mean) else mean
        std = 1.0 if std is None or math.isnan(std) or std == 0 else std
        return (value - F.lit(mean)) / F.lit(std)

    def transform(self, df: DataFrame) -> DataFrame:
        """Encode, scale, zero-fill and assemble ``features`` (a vector column)."""
        out = one_hot(df, self.categories)
        out = out.withColumns({c: F.coalesce(self.scaled(c), F.lit(0.0)) for c in self.features})
        return VectorAssembler(inputCols=self.features, outputCol="features").transform(out)


def fit_preparation(train_rows: DataFrame) -> Preparation:
    cats = one_hot_categories(train_rows)
    cols = scaled_columns(cats)
    stats = scaler_fit(one_hot(train_rows, cats), cols).collect()
    means = {r["feature"]: r["mean"] for r in stats}
    stds = {r["feature"]: r["std"] for r in stats}
    features = [f for f in MODEL_FEATURES] + [c for c in cols if c not in MODEL_FEATURES]
    return Preparation(cats, means, stds, features)


def with_weights(df: DataFrame, positive_weight: float) -> DataFrame:
    return df.withColumn("weight", F.when(F.col("fail_status") == 1, F.lit(positive_weight)).otherwise(F.lit(1.0)))


EARLY_STOPPING_ROUNDS = 20
FIRST_ROUNDS = 32


def best_rounds(losses: list[float], patience: int = EARLY_STOPPING_ROUNDS) -> int:
    """Number of rounds to keep: the best loss seen before ``patience`` rounds pass without improvement."""
    best_i, best = 0, float("inf")
    for i, loss in enumerate(losses):
        if loss < best:
            best_i, best = i, loss
        elif i - best_i >= patience:
            break
    return best_i + 1


def make_estimator(name: str, negatives: int, setting: float | None = None):
    """The four classifiers with the suspension model's settings.

    ``setting`` replaces the regression's inverse regularisation or the single tree's depth.
    """
    if name == "logistic_regression":
        # Inverse regularisation C (0.5) on the summed weighted loss: Spark's
        # penalty applies to the weight-averaged loss, so lambda = 1 / (C * total weight),
        # and total weight = 2 * negatives when positives weigh negatives/positives.
        reg = 1.0 / ((setting or 0.5) * max(2 * negatives, 1))
        return LogisticRegression(
            featuresCol="features", labelCol="fail_status", weightCol="weight", regParam=reg,
            elasticNetParam=0.0, standardization=False, maxIter=1000,
        )
    if name == "decision_tree":
        return DecisionTreeClassifier(
            featuresCol="features", labelCol="fail_status", weightCol="weight", impurity="gini",
            maxDepth=int(setting or 5), minInstancesPerNode=5, seed=SEED,
        )
    if name == "random_forest":
        return Forest(trees=200, depth=8, seed=SEED)
    if name == "gradient_boosted_trees":
        return GBTClassifier(
            featuresCol="features", labelCol="fail_status", weightCol="weight", maxIter=300, maxDepth=4,
            stepSize=0.05, subsamplingRate=0.8, featureSubsetStrategy="0.8", seed=SEED,
        )
    raise ValueError(name)


def fit_classifier(name: str, train: DataFrame, negatives: int):
    """Fit one of the four classifiers on prepared rows (features, fail_status, weight, is_validation)."""
    if name == "gradient_boosted_trees":
        return _fit_boosted(train, negatives)
    return make_estimator(name, negatives).fit(train)


def _fit_boosted(train: DataFrame, negatives: int):
    """Boosted trees with early stopping on the validation days of train.

    A short fit of ``FIRST_ROUNDS`` rounds shows whether the validation loss soon
    passes ``EARLY_STOPPING_ROUNDS`` rounds without improvement; if not, one more
    fit runs all rounds. The kept model has the first trees of the last fit, up to
    the best loss: those of a fit of fewer rounds are the same.
    """
    fit_rows = train.filter(~F.col("is_validation"))
    validation = train.filter(F.col("is_validation"))
    estimator = make_estimator("gradient_boosted_trees", negatives)
    limit = estimator.getMaxIter()
    if validation.isEmpty() or fit_rows.isEmpty():
        return estimator.fit(train)
    for rounds in (min(FIRST_ROUNDS, limit), limit):
        model = estimator.copy().setMaxIter(rounds).fit(fit_rows)
        losses = model.evaluateEachIteration(validation)
        best = best_rounds(losses, EARLY_STOPPING_ROUNDS)
        if rounds == limit or len(losses) - best >= EARLY_STOPPING_ROUNDS:
            break
    return first_trees(model, best)


def first_trees(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The boosted model as it was after ``rounds`` rounds, without fitting again."""
    if rounds >= model.getNumTrees:
        return model
    sc = SparkContext.getOrCreate()
    trees = sc._gateway.new_array(sc._jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, rounds)
    weights = sc._gateway.new_array(sc._jvm.double, rounds)
    for i, (tree, weight) in enumerate(zip(model.trees[:rounds], model.treeWeights[:rounds], strict=True)):
        trees[i], weights[i] = tree._java_obj, weight
    cut = GBTClassificationModel(sc._jvm.org.apache.spark.ml.classification.GBTClassificationModel(model.uid, trees, weights))
    cut._resetUid(model.uid)
    model._copyValues(cut)
    cut._transfer_params_to_java()
    return cut


def probabilities(model, prepared: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``probability`` of class 1 and ``predicted`` (probability >= threshold) per row."""
    if isinstance(model, RandomForestClassificationModel):
        scored = prepared.withColumn("_p1", failure_probability(prepared.sparkSession, model))
    else:
        scored = model.transform(prepared).withColumn("_p1", vector_to_array(F.col("probability")).getItem(1))
    return (
        scored.drop("probability", "rawPrediction", "prediction")
        .withColumnRenamed("_p1", "probability")
        .withColumn("predicted", (F.col("probability") >= threshold).cast("int"))
    )
