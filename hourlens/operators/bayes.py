"""Multinomial naive Bayes with exact class priors.

Per-class slot sums come from MLlib (``NaiveBayes`` with smoothing 1 gives
``theta[c][j] = log((sum_j + 1) / (sum_all + n_slots))``); the prior of a
class is its plain share of the training examples, without smoothing.  The
fitted model is a small ``classes x slots`` table, so scoring is an
expression per test row (one dot product per class) and needs no join.
Ties between classes go to the smaller label.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlens.operators.models import LabelCodec


def _dot(features: Column, weights: list[float]) -> Column:
    lit = F.array(*[F.lit(float(w)) for w in weights])
    return F.aggregate(F.zip_with(features, lit, lambda x, w: x * w), F.lit(0.0),
                       lambda acc, v: acc + v)


def fit_naive_bayes(train: DataFrame) -> tuple[list[int], list[float], list[list[float]]]:
    """Fit on ``label, vec`` rows; return labels, log priors and log slot probabilities."""
    codec = LabelCodec.fit(train)
    indexed = codec.encode(train).withColumn("label_d", F.col("label_idx"))
    model = NaiveBayes(smoothing=1.0, modelType="multinomial", labelCol="label_d",
                       featuresCol="vec").fit(indexed)
    counts = {int(r["label_idx"]): r["n"] for r in
              indexed.groupBy("label_idx").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    labels = codec.labels
    log_prior = [math.log(counts[i] / total) for i in range(len(labels))]
    theta = model.theta.toArray().tolist()
    return labels, log_prior, theta


def score_naive_bayes(test: DataFrame, labels: list[int], log_prior: list[float],
                      theta: list[list[float]], features: str = "vec") -> DataFrame:
    """Add ``prediction``: the label maximising log prior + sum of x log p."""
    scored = test.withColumn("_nb_x", vector_to_array(features)).withColumn("_nb_scores", F.array(
        *[F.lit(p) + _dot(F.col("_nb_x"), row) for p, row in zip(log_prior, theta)]))
    # Labels are in ascending order, so the first maximum is the smaller label.
    first_max = F.array_position(F.col("_nb_scores"), F.array_max(F.col("_nb_scores")))
    label_arr = F.array(*[F.lit(v).cast("bigint") for v in labels])
    return scored.withColumn("prediction", F.element_at(label_arr, first_max.cast("int"))) \
        .drop("_nb_x", "_nb_scores")
