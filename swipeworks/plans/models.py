"""Amount regression and fraud classification with boosted trees.

A model object owns its fitted feature statistics and its learner, so
scoring never refits anything on the rows it scores.  Boosted trees come
from ``operators.boosting``, forests and linear models from Spark ML.  The
assembled training vectors are persisted for the many passes tree
learning makes, and released after fitting.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeworks.operators.boosting import Setting, TrainingSet, predict_boosted, train_boosted
from swipeworks.operators.lookup import kept
from swipeworks.operators.repair import REPAIR_KEYS, repair_predictions
from swipeworks.session import checkpoint_root
from swipeworks.plans.feature_sets import (
    AMOUNT_FEATURES,
    FRAUD_FEATURES,
    AmountFeatures,
    FraudFeatures,
    _prepared,
)

# Tree settings used by the shipped jobs, under Spark ML's parameter names.
# Trees grow level by level, so depth replaces a leaf cap.
AMOUNT_TREES = dict(maxIter=30, maxDepth=5, stepSize=0.1, subsamplingRate=0.85,
                    minInstancesPerNode=20, maxBins=64, seed=42)
FRAUD_TREES = dict(maxIter=30, maxDepth=5, stepSize=0.1, subsamplingRate=0.85,
                   minInstancesPerNode=20, maxBins=64, seed=42)
FOREST_TREES = dict(numTrees=40, maxDepth=10, subsamplingRate=0.8, maxBins=64, seed=42)

# Feature tables keep NULLs; trees get a value below every real one.
TREE_FILL = -999.0
LINEAR_FILL = 0.0

# Long texts that no feature reads; without them exact copies are removed with less to sort and to keep.
UNUSED_COLUMNS = ["first", "last", "street"]


class NotTrainedError(RuntimeError):
    """Scoring was asked of a model that has not been trained."""


def estimator(task: str, family: str, label: str, params: dict | None = None):
    """A Spark ML estimator for (task, family) reading ``features``."""
    p = dict(params or {})
    if task == "regression":
        if family == "random_forest":
            return RandomForestRegressor(featuresCol="features", labelCol=label, **{**FOREST_TREES, **p})
        return LinearRegression(featuresCol="features", labelCol=label, regParam=p.get("regParam", 0.01),
                                elasticNetParam=0.0, standardization=True)
    if family == "random_forest":
        return RandomForestClassifier(featuresCol="features", labelCol=label, **{**FOREST_TREES, **p})
    return LogisticRegression(featuresCol="features", labelCol=label, regParam=p.get("regParam", 0.01),
                              elasticNetParam=0.0, standardization=True, maxIter=100)


def boosted_setting(task: str, params: dict | None = None) -> tuple[Setting, dict]:
    """Boosted trees with Spark ML's parameters and update rule, and what else training takes.

    Leaves follow the mean slope of their rows, and the first tree, fitted to
    the labels themselves, counts in full.
    """
    p = {**(AMOUNT_TREES if task == "regression" else FRAUD_TREES), **(params or {})}
    loss, curvature = ("squared", 0.5) if task == "regression" else ("logistic", 0.125)
    size = Setting(p.pop("maxIter"), p.pop("maxDepth"), p.pop("stepSize"), loss, row_share=p.pop("subsamplingRate"),
                   least_rows=p.pop("minInstancesPerNode"), ridge=0.0, curvature=curvature, first_rate=0.5)
    rest = {"bins": p.pop("maxBins"), "seed": p.pop("seed"), "weight": p.pop("weightCol", None)}
    if p:
        raise ValueError(f"unknown tree settings: {', '.join(sorted(p))}")
    return size, rest


def vectors(df: DataFrame, features: list[str], fill: float, keep: list[str]) -> DataFrame:
    """Feature columns as doubles with NULLs filled, plus the ``keep`` columns."""
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(fill)).alias(c) for c in features]
    return df.select(*[k for k in keep if k not in features], *filled)


# Tree learning runs several Spark jobs per tree level.  Measured locally,
# partitions of about this many rows balance per-task overhead against
# parallel histogram work (one partition per 100k rows was twice as slow).
ROWS_PER_TRAINING_PARTITION = 12_000


def sized_for_training(data: DataFrame) -> DataFrame:
    """Persist training vectors in about one partition per 12k rows.

    The count never exceeds the larger of the current partitioning and the
    cluster's default parallelism, so big inputs keep their partitioning.
    """
    cached = data.persist(StorageLevel.MEMORY_AND_DISK)
    rows = cached.count()
    now = cached.rdd.getNumPartitions()
    cap = max(now, data.sparkSession.sparkContext.defaultParallelism)
    want = max(1, min(cap, -(-rows // ROWS_PER_TRAINING_PARTITION)))
    if want == now:
        return cached
    sized = cached.coalesce(want) if want < now else cached.repartition(want)
    sized = sized.persist(StorageLevel.MEMORY_AND_DISK)
    sized.count()
    cached.unpersist()
    return sized


class _TabularModel:
    task: str
    label: str
    features: list[str]
    feature_set: type

    def __init__(self, family: str = "boosted_trees", params: dict | None = None,
                 features: list[str] | None = None, label_transform=None):
        self.family = family
        self.params = params or {}
        if features is not None:
            self.features = list(features)
        self.label_transform = label_transform
        self.fitted_features = None
        self.model = None
        self.train_seconds = None
        self.train_rows = None

    @property
    def fill(self) -> float:
        return LINEAR_FILL if self.family == "linear" else TREE_FILL

    def training_table(self, train: DataFrame) -> DataFrame:
        """Fit the feature statistics and return the training feature table."""
        self.fitted_features = self.feature_set().fit(train)
        return self.fitted_features.transform_training(train, extra=(self.label,))

    def fit(self, train: DataFrame) -> "_TabularModel":
        # Feature fitting runs one aggregation per statistic over the same
        # rows; keep them for the duration of the fit.
        with kept(_prepared(train if train.is_cached else train.drop(*UNUSED_COLUMNS))) as train:
            table = self.training_table(train)
            data = self.training_vectors(table)
        self.fit_learner(data)
        data.unpersist()
        return self

    def training_vectors(self, table: DataFrame, features: list[str] | None = None) -> DataFrame:
        """Persisted (label, feature...) rows sized for tree learning."""
        label = F.col(self.label).cast("double")
        if self.label_transform == "log1p":
            label = F.log1p(label)
        data = vectors(table.withColumn("__label", label), features or self.features, self.fill, ["__label"])
        return sized_for_training(data.where(F.col("__label").isNotNull()))

    def fit_learner(self, data: DataFrame) -> "_TabularModel":
        """Fit only the learner on prepared training vectors."""
        self.train_rows = data.count()
        if self.family == "boosted_trees":
            size, rest = boosted_setting(self.task, self.params)
            start = time.time()
            found = train_boosted([TrainingSet(data, "__label", self.features, [size], rest["bins"], rest["weight"])], rest["seed"])
            self.model = found[0][0]
            self.train_seconds = time.time() - start
            return self
        pipeline = Pipeline(stages=[
            VectorAssembler(inputCols=self.features, outputCol="features", handleInvalid="keep"),
            estimator(self.task, self.family, "__label", self.params)])
        start = time.time()
        self.model = pipeline.fit(data)
        self.train_seconds = time.time() - start
        return self

    def _require(self):
        if self.model is None or self.fitted_features is None:
            raise NotTrainedError(f"the {self.task} model has not been trained")

    def raw_scores(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """The ``keep`` columns of ``df`` with ``prediction`` and, from classifiers, ``probability`` of fraud."""
        self._require()
        return self.scores_of(self.fitted_features.transform(df, extra=("trans_num", *keep)), keep)

    def scores_of(self, table: DataFrame, keep: list[str]) -> DataFrame:
        """As ``raw_scores``, from a feature table."""
        keep = ["trans_num", *keep]
        rows = vectors(table, self.features, self.fill, keep)
        if self.family == "boosted_trees":
            scored, margin = predict_boosted(rows, [self.model], keep), F.col("margins")[0]
            if self.task == "regression":
                return scored.select(*keep, margin.alias("prediction"))
            return scored.select(*keep, (margin > 0).cast("double").alias("prediction"), (1 / (1 + F.exp(-margin))).alias("probability"))
        scored = self.model.transform(rows)
        chance = [vector_to_array("probability")[1].alias("probability")] if self.task == "classification" else []
        return scored.select(*keep, "prediction", *chance)

    def estimator_model(self):
        self._require()
        return self.model if self.family == "boosted_trees" else self.model.stages[-1]

    def importances(self) -> list[tuple[str, float]]:
        """Feature names with the model's normalised split-gain importances."""
        m = self.estimator_model()
        if self.family == "boosted_trees":
            return m.importances()
        imp = m.featureImportances.toArray() if hasattr(m, "featureImportances") else None
        if imp is None:
            return [(f, 0.0) for f in self.features]
        return list(zip(self.features, [float(x) for x in imp]))


class AmountModel(_TabularModel):
    """Boosted trees (squared loss) on the amount from the 24 amount features."""

    task = "regression"
    label = "amt"
    features = AMOUNT_FEATURES
    feature_set = AmountFeatures

    def predict_raw(self, df: DataFrame) -> DataFrame:
        """Unrepaired predictions with the repair keys: (trans_num, keys..., pred)."""
        out = self.raw_scores(df, REPAIR_KEYS)
        pred = F.col("prediction")
        if self.label_transform == "log1p":
            pred = F.expm1(pred)
        return out.select("trans_num", *REPAIR_KEYS, pred.alias("pred"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Repaired amounts, at least 1: (trans_num, amt)."""
        # Repair reads the raw predictions several times; materialise them
        # once in the shared checkpoint folder instead of rescoring.
        checkpoint_root(df.sparkSession)
        raw = self.predict_raw(df).checkpoint(eager=True)
        repaired = repair_predictions(raw, "pred", REPAIR_KEYS, out="amt")
        return repaired.select("trans_num", "amt")


class FraudModel(_TabularModel):
    """Boosted trees (log loss, no class weights) on the fraud label from 44 features."""

    task = "classification"
    label = "is_fraud"
    features = FRAUD_FEATURES
    feature_set = FraudFeatures

    def predict(self, df: DataFrame) -> DataFrame:
        """The likelier class for every row: (trans_num, is_fraud)."""
        out = self.raw_scores(df, [])
        return out.select("trans_num", F.col("prediction").cast("int").alias("is_fraud"))

    def predict_proba(self, df: DataFrame) -> DataFrame:
        out = self.raw_scores(df, [])
        return out.select("trans_num", F.col("probability").alias("fraud_score"),
                          F.col("prediction").cast("int").alias("is_fraud"))
