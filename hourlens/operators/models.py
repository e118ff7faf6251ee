"""Model fitting and scoring on MLlib, plus label indexing and accuracy.

Examples are tables with ``label`` (bigint) and ``features`` (an integer or
double array).  ``vectorise`` turns the array into an MLlib vector with the
built-in ``array_to_vector`` (no Python UDF).  Labels that are not already
small non-negative integers - negative tide levels, or classes a model must
not renumber - go through ``LabelCodec``: an MLlib ``StringIndexer`` over
a zero-padded text of the label, so indices follow numeric label order, and
``IndexToString`` maps predictions back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       NaiveBayes, OneVsRest, RandomForestClassifier)
from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL_TEXT_OFFSET = 10 ** 11
MODEL_NAMES = ["logistic", "naive_bayes", "decision_tree", "random_forest", "svm_ovr"]


def vectorise(df: DataFrame, features: str = "features", out: str = "vec") -> DataFrame:
    """Add an MLlib dense vector of the feature array."""
    return df.withColumn(out, array_to_vector(F.col(features).cast("array<double>")))


def label_text(label) -> "F.Column":
    """Zero-padded label text whose string order is the numeric order."""
    return F.format_string("%012d", label + F.lit(LABEL_TEXT_OFFSET))


@dataclass
class LabelCodec:
    """Dense class indices for labels, in ascending numeric label order."""

    model: StringIndexerModel

    @classmethod
    def fit(cls, train: DataFrame, label: str = "label") -> "LabelCodec":
        indexer = StringIndexer(inputCol="_label_text", outputCol="label_idx",
                                stringOrderType="alphabetAsc")
        return cls(indexer.fit(train.select(label_text(F.col(label)).alias("_label_text"))))

    @property
    def labels(self) -> list[int]:
        return [int(t) - LABEL_TEXT_OFFSET for t in self.model.labels]

    def encode(self, df: DataFrame, label: str = "label") -> DataFrame:
        with_text = df.withColumn("_label_text", label_text(F.col(label)))
        return self.model.setHandleInvalid("keep").transform(with_text).drop("_label_text")

    def decode(self, df: DataFrame, column: str = "prediction", out: str = "prediction") -> DataFrame:
        back = IndexToString(inputCol=column, outputCol="_pred_text", labels=self.model.labels)
        decoded = back.transform(df)
        return decoded.withColumn(out, (F.col("_pred_text").cast("bigint")
                                        - F.lit(LABEL_TEXT_OFFSET))).drop("_pred_text")


def estimator(name: str, label_col: str = "label_d", features_col: str = "vec", **params):
    """An MLlib classifier by short name, with the job defaults."""
    common = {"labelCol": label_col, "featuresCol": features_col}
    if name == "logistic":
        return LogisticRegression(family="multinomial", maxIter=params.get("max_iter", 100),
                                  regParam=params.get("reg_param", 0.0),
                                  elasticNetParam=params.get("elastic_net", 0.0),
                                  standardization=True, **common)
    if name == "naive_bayes":
        return NaiveBayes(smoothing=1.0, modelType="multinomial", **common)
    if name == "decision_tree":
        return DecisionTreeClassifier(maxDepth=5, impurity="gini", seed=1, **common)
    if name == "random_forest":
        return RandomForestClassifier(numTrees=20, maxDepth=5, seed=1, **common)
    if name == "svm_ovr":
        # One machine at a time: each keeps a copy of the training rows in memory.
        return OneVsRest(classifier=LinearSVC(maxIter=100), **common)
    raise ValueError(f"unknown model {name}")


def fit_and_score(name: str, train: DataFrame, test: DataFrame, index_labels: bool = True,
                  **params) -> DataFrame:
    """Fit ``name`` on ``train`` (label, vec) and return ``test`` with predictions.

    With ``index_labels`` the model sees dense indices and predictions are
    mapped back to the original labels; otherwise labels go in as they are.
    Adds ``prediction`` (bigint) and, where the model has one,
    ``probability`` (``array<double>`` over the model's classes).
    """
    if index_labels:
        codec = LabelCodec.fit(train)
        tr = codec.encode(train).withColumn("label_d", F.col("label_idx"))
        te = codec.encode(test)
    else:
        codec = None
        tr = train.withColumn("label_d", F.col("label").cast("double"))
        te = test
    model = estimator(name, **params).fit(tr)
    scored = model.transform(te)
    if codec is not None:
        scored = codec.decode(scored)
    else:
        scored = scored.withColumn("prediction", F.col("prediction").cast("bigint"))
    if "probability" in scored.columns:
        scored = scored.withColumn("probability", vector_to_array("probability"))
    drop = [c for c in ("rawPrediction", "label_idx", "label_d") if c in scored.columns]
    return scored.drop(*drop)


def accuracy_row(scored: DataFrame, task: str, model: str, n_train: int | DataFrame) -> DataFrame:
    """One row ``task, model, n_train, n_test, accuracy`` from scored test rows."""
    acc = scored.agg(F.count(F.lit(1)).alias("n_test"),
                     F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    return acc.select(F.lit(task).alias("task"), F.lit(model).alias("model"),
                      F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "accuracy")


def fit_indexed_forest(train: DataFrame) -> PipelineModel:
    """Label indexing, categorical slots, a forest and the way back to labels, as one unit."""
    labels = StringIndexer(inputCol="_label_text", outputCol="label_idx",
                           stringOrderType="frequencyDesc", handleInvalid="keep").fit(train)
    return Pipeline(stages=[
        labels,
        VectorIndexer(inputCol="vec", outputCol="vec_idx", maxCategories=4, handleInvalid="keep"),
        RandomForestClassifier(labelCol="label_idx", featuresCol="vec_idx", numTrees=20,
                               maxDepth=5, seed=1),
        IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels.labels),
    ]).fit(train)


def with_plain_label_text(df: DataFrame) -> DataFrame:
    """Label text for frequency indexing: ties sort by the label's decimal text."""
    return df.withColumn("_label_text", F.col("label").cast("string"))


def original_labels(scored: DataFrame) -> DataFrame:
    """Predictions as the labels that the unit returns, not as their indices."""
    return scored.withColumn("prediction", F.col("predicted_label").cast("bigint")) \
        .drop("predicted_label")
