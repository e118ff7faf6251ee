"""Classification jobs: examples, fitted models, held-out accuracy and diagnostics.

Examples pair a 16 x 12 prepared frame with every observation (or tide
label) of its station and hour.  The train/test side of an example comes from
a hash of its hour text, so all frames and stations of one hour fall on the
same side and the split never depends on partitioning.

Every job writes its examples once (cutting the lineage of the preparation
plan), fits on the training side and scores the test side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import PCA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourlens.functions.labels import N_WEATHER_CLASSES, weather_label
from hourlens.functions.pixels import byte_vector
from hourlens.functions.sensors import SENSOR_COLUMNS, append_sensors, sensor_array
from hourlens.functions.timekeys import fold_of, hash_bucket, hour_side
from hourlens.operators import bayes
from hourlens.operators import frames as fr
from hourlens.operators import models as ml
from hourlens.operators import stations as st
from hourlens.operators.tides import tide_readings
from hourlens.plans import frames as frame_jobs
from hourlens.plans import tides as tide_jobs
from hourlens.plans import weather as wx
from hourlens.session import work_dir
from hourlens.sources import files, tables

FRAME_WIDTH, FRAME_HEIGHT = 16, 12
N_HIST_SLOTS = 48
REG_PARAMS = [0.0, 0.01, 0.1]
N_FOLDS = 3
LEVEL_PENALTY = 1.0
FORECAST_HOURS = [1, 3, 6]
SAVED_PREDICTION = ("path string, file string, line_no int, obs_time string, label bigint, "
                    "prediction bigint, probability array<double>")


# ---------------------------------------------------------------- examples

def _small_frame_keys(spark: SparkSession, tables_dir: str,
                      observations: DataFrame) -> DataFrame:
    keys = frame_jobs.paired_keys(spark, tables_dir, observations)
    return keys.where((F.col("width") == FRAME_WIDTH) & (F.col("height") == FRAME_HEIGHT))


def build_weather_examples(spark: SparkSession, tables_dir: str, kind: str = "color",
                           observations: DataFrame | None = None,
                           with_sensors: bool = False) -> DataFrame:
    """Frame-observation pairs with weather class, pixel features and split side.

    ``kind`` says what the features are, as in ``attach_pixels``; measurements can't be
    added to packed ones.
    """
    extra = SENSOR_COLUMNS if with_sensors else []
    obs = observations if observations is not None else wx.observations(spark, tables_dir)
    obs = obs.select("climate_id", "obs_time", "file", "line_no", "weather", *extra)
    if observations is None:
        # They feed both the hour filter and the pairing: parse them once, and no field that isn't used.
        obs = obs.persist()
    keys = _small_frame_keys(spark, tables_dir, obs).select(
        "path", "climate_id", "obs_time", "src_file", "src_row")
    pairs = keys.join(obs.where(F.col("obs_time").isNotNull()), ["climate_id", "obs_time"], "inner")
    with_px = fr.attach_pixels(pairs, frame_jobs.frames_with_row_ids(spark, tables_dir), kind)
    features = F.col("pixels")
    if with_sensors:
        features = append_sensors(F.col("pixels"), sensor_array(SENSOR_COLUMNS))
    return with_px.select(
        "path", "file", "line_no", "obs_time",
        weather_label(F.col("weather")).alias("label"),
        features.alias("features"), hour_side(F.col("obs_time")).alias("side"))


def build_tide_examples(spark: SparkSession, tables_dir: str, kind: str = "color",
                        observations: DataFrame | None = None,
                        tide_labels: DataFrame | None = None) -> DataFrame:
    """Frame-tide-label pairs of coastal cameras with features and split side."""
    obs = observations if observations is not None else wx.observations(spark, tables_dir)
    labels = tide_labels if tide_labels is not None else tide_jobs.tide_labels(spark, tables_dir)
    keys = _small_frame_keys(spark, tables_dir, obs).select(
        "path", "obs_time", "tide_gauge", "src_file", "src_row")
    pairs = frame_jobs.frames_tide_pairs(keys, labels.where(F.col("label").isNotNull()))
    with_px = fr.attach_pixels(pairs, frame_jobs.frames_with_row_ids(spark, tables_dir), kind)
    return with_px.select("path", "station_id", "obs_time", "label",
                          F.col("pixels").alias("features"),
                          hour_side(F.col("obs_time")).alias("side"))


def stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return it read back, its ``features`` as the vector ``vec``.

    Features that are still packed as bytes are written like that and become vectors
    whenever they are read, which takes no longer than to read vectors.  Nothing is
    cached: the solvers keep the training rows in a form of their own, and a second
    copy would take the memory that they need.
    """
    if dict(df.dtypes).get("features") == "binary":
        kept = files.write_and_reload(spark, df, path)
        return kept.withColumn("vec", byte_vector("features")).drop("features")
    vec = df if "vec" in df.columns else ml.vectorise(df)
    return files.write_and_reload(spark, vec.drop("features"), path)


def weather_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled feature table the weather classifier trains and tests on."""
    return build_weather_examples(spark, tables_dir)


def tide_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled feature table the tide classifier trains and tests on."""
    return build_tide_examples(spark, tables_dir)


def sides(examples: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    vec = examples if "vec" in examples.columns else ml.vectorise(examples)
    train = vec.where(F.col("side") == "train")
    test = vec.where(F.col("side") == "test")
    return train, test, train.count()


def majority_row(spark: SparkSession, examples: DataFrame, task: str) -> DataFrame:
    """Accuracy of always predicting the most frequent training label."""
    train = examples.where(F.col("side") == "train")
    best = train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).agg(
        F.max_by("label", F.struct(F.col("n"), -F.col("label"))).alias("m"),
        F.sum("n").alias("n_train")).first()
    majority, n_train = best["m"], int(best["n_train"] or 0)
    test = examples.where(F.col("side") == "test").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("label") == F.lit(majority)).cast("double")).alias("accuracy")).first()
    return spark.createDataFrame(
        [(task, majority, n_train, int(test["n_test"]),
          test["accuracy"] if test["n_test"] else None)],
        "task string, majority_label bigint, n_train bigint, n_test bigint, accuracy double")


def majority_class_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accuracy of predicting the most frequent training label, per task."""
    root = work_dir(spark, "majority_class_baseline")
    weather = stored(spark, build_weather_examples(spark, tables_dir, "bytes"), f"{root}/weather")
    tide = stored(spark, build_tide_examples(spark, tables_dir, "bytes"), f"{root}/tide")
    return majority_row(spark, weather, "weather").unionByName(majority_row(spark, tide, "tide"))


# ---------------------------------------------------------------- fitting

def fit_task(examples: DataFrame, task: str, model: str, index_labels: bool = True,
             scored_dir: str | None = None, **params) -> tuple[DataFrame, DataFrame]:
    """Fit ``model`` on the training side; return the report row and scored test rows.

    With ``scored_dir`` the test rows are scored once and kept there, without their
    features, however often the report and the rows are used.
    """
    train, test, n_train = sides(examples)
    if model == "naive_bayes":
        labels, prior, theta = bayes.fit_naive_bayes(train)
        scored = bayes.score_naive_bayes(test, labels, prior, theta)
    else:
        scored = ml.fit_and_score(model, train, test, index_labels=index_labels, **params)
    scored = scored.drop("vec")
    if scored_dir:
        scored = files.write_and_reload(examples.sparkSession, scored.drop("features"), scored_dir)
    return ml.accuracy_row(scored, task, model, n_train), scored


def padded_probability(prob: str = "probability", n: int = N_WEATHER_CLASSES):
    """Class probabilities padded with zeros to ``n`` classes."""
    return F.concat(F.col(prob), F.array_repeat(F.lit(0.0), F.lit(n) - F.size(F.col(prob))))


def _write_outputs(report: DataFrame, scored: DataFrame, out_dir: str, keys: list[str]) -> None:
    cols = [c for c in keys + ["label", "prediction", "probability"] if c in scored.columns]
    files.write_json(scored.select(*cols), f"{out_dir}/predictions")
    files.write_accuracy(report, f"{out_dir}/report")


def classify(spark: SparkSession, examples: DataFrame, task: str, model: str, out_dir: str,
             keys: list[str], report_model: str | None = None, index_labels: bool = True,
             **params) -> DataFrame:
    report, scored = fit_task(examples, task, model, index_labels=index_labels,
                              scored_dir=f"{out_dir}/scored", **params)
    if report_model:
        report = report.withColumn("model", F.lit(report_model))
    if "probability" in scored.columns and task == "weather" and not index_labels:
        scored = scored.withColumn("probability", padded_probability())
    _write_outputs(report, scored, out_dir, keys)
    return report


WEATHER_KEYS = ["path", "file", "line_no", "obs_time"]
TIDE_KEYS = ["path", "station_id", "obs_time"]


def _weather_job(spark, tables_dir, out_dir, name, model, kind="bytes", with_sensors=False,
                 report_model=None, index_labels=True, **params) -> DataFrame:
    out_dir = out_dir or work_dir(spark, name)
    ex = stored(spark, build_weather_examples(spark, tables_dir, kind, with_sensors=with_sensors),
                f"{out_dir}/examples")
    return classify(spark, ex, "weather", model, out_dir, WEATHER_KEYS, report_model,
                    index_labels=index_labels, **params)


def classify_weather_pixels(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Logistic regression of the weather class on colour pixels (flagship)."""
    return _weather_job(spark, tables_dir, out_dir, "classify_weather_pixels", "logistic",
                        index_labels=False)


def classify_weather_grey(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Logistic regression of the weather class on grey pixels."""
    return _weather_job(spark, tables_dir, out_dir, "classify_weather_grey", "logistic",
                        kind="grey", report_model="logistic_grey", index_labels=False)


def classify_weather_sensors(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Logistic regression on colour pixels plus six station measurements."""
    return _weather_job(spark, tables_dir, out_dir, "classify_weather_sensors", "logistic",
                        kind="color", with_sensors=True, report_model="logistic_sensors", index_labels=False)


def elastic_net_weather(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Elastic-net logistic regression (20 iterations, penalty 0.05, 30% L1)."""
    return _weather_job(spark, tables_dir, out_dir, "elastic_net_weather", "logistic",
                        report_model="elastic_net", index_labels=False,
                        max_iter=20, reg_param=0.05, elastic_net=0.3)


def naive_bayes_weather(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Multinomial naive Bayes with smoothing 1 on colour pixels."""
    return _weather_job(spark, tables_dir, out_dir, "naive_bayes_weather", "naive_bayes")


def random_forest_weather(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Random forest of 20 trees (depth 5, seed 1) on colour pixels."""
    return _weather_job(spark, tables_dir, out_dir, "random_forest_weather", "random_forest")


def decision_tree_weather(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """One Gini classification tree of depth at most 5 on colour pixels."""
    return _weather_job(spark, tables_dir, out_dir, "decision_tree_weather", "decision_tree")


def svm_one_vs_rest_weather(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """One linear SVM per seen class against the rest; highest score wins."""
    return _weather_job(spark, tables_dir, out_dir, "svm_one_vs_rest_weather", "svm_ovr")


def classify_tide_pixels(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Logistic regression of the whole-number tide level on colour pixels."""
    out_dir = out_dir or work_dir(spark, "classify_tide_pixels")
    ex = stored(spark, build_tide_examples(spark, tables_dir, "bytes"), f"{out_dir}/examples")
    return classify(spark, ex, "tide", "logistic", out_dir, TIDE_KEYS)


def compare_models(spark: SparkSession, examples: DataFrame, task: str, out_dir: str,
                   keys: list[str]) -> DataFrame:
    """Fit every model type on the same examples and split; one row per model."""
    rows = []
    for model in ml.MODEL_NAMES:
        report, scored = fit_task(examples, task, model, scored_dir=f"{out_dir}/scored/{model}")
        files.write_json(scored.select(*[c for c in keys + ["label", "prediction"]]),
                         f"{out_dir}/predictions/{model}")
        rows.append(files.write_and_reload(spark, report, f"{out_dir}/rows/{model}"))
    result = rows[0]
    for row in rows[1:]:
        result = result.unionByName(row)
    files.write_report(result, f"{out_dir}/report", "%s %s: %s", "task", "model", "accuracy")
    return result


def compare_weather_models(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "compare_weather_models")
    ex = stored(spark, build_weather_examples(spark, tables_dir, "bytes"), f"{out_dir}/examples")
    return compare_models(spark, ex, "weather", out_dir, WEATHER_KEYS)


def compare_tide_models(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "compare_tide_models")
    ex = stored(spark, build_tide_examples(spark, tables_dir, "bytes"), f"{out_dir}/examples")
    return compare_models(spark, ex, "tide", out_dir, TIDE_KEYS)


def cross_validate_weather(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Pick the L2 penalty of the weather model by 3-fold CV on the training side.

    Folds come from a hash of the hour text, not a random split.
    """
    out_dir = out_dir or work_dir(spark, "cross_validate_weather")
    ex = stored(spark, build_weather_examples(spark, tables_dir, "bytes"), f"{out_dir}/examples")
    train = ex.where(F.col("side") == "train").select(
        "vec", F.col("label").cast("double").alias("label_d"), fold_of(F.col("obs_time")).alias("fold"))
    sizes = {row["fold"]: row["count"] for row in train.groupBy("fold").count().collect()}
    n = sum(sizes.values())
    if len(sizes) < N_FOLDS:
        raise ValueError("a fold has no examples")
    evaluator = MulticlassClassificationEvaluator(labelCol="label_d", predictionCol="prediction",
                                                  metricName="accuracy")

    # MLlib's CrossValidator would cache every fold beside the copy that the solver keeps of it.
    def accuracy(reg_param: float, fold: int) -> float:
        model = ml.estimator("logistic", reg_param=reg_param).fit(train.where(F.col("fold") != fold))
        return evaluator.evaluate(model.transform(train.where(F.col("fold") == fold)))

    means = [sum(accuracy(reg_param, fold) for fold in range(N_FOLDS)) / N_FOLDS for reg_param in REG_PARAMS]
    best = max(range(len(means)), key=lambda i: (means[i], -REG_PARAMS[i]))
    rows = [(REG_PARAMS[i], n, means[i], i == best) for i in range(len(means))]
    return spark.createDataFrame(
        rows, "reg_param double, n_examples bigint, mean_accuracy double, chosen boolean")


def indexed_forest_weather(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Indexing, categorical slots and a forest fitted, saved and reloaded as one unit."""
    out_dir = out_dir or work_dir(spark, "indexed_forest_weather")
    ex = stored(spark, build_weather_examples(spark, tables_dir, "bytes"), f"{out_dir}/examples")
    train, test, n_train = sides(ex)
    fitted = ml.fit_indexed_forest(ml.with_plain_label_text(train))
    fitted.write().overwrite().save(f"{out_dir}/model")
    reloaded = PipelineModel.load(f"{out_dir}/model")
    keys = WEATHER_KEYS
    before = ml.original_labels(fitted.transform(ml.with_plain_label_text(test)))
    after = ml.original_labels(reloaded.transform(ml.with_plain_label_text(test)))
    after = files.write_and_reload(spark, after.select(*keys, "label", "prediction"), f"{out_dir}/scored")
    changed = before.select(*keys, F.col("prediction").alias("p0")).join(
        after.select(*keys, F.col("prediction").alias("p1")), keys, "inner") \
        .where(~F.col("p0").eqNullSafe(F.col("p1"))).limit(1).count()
    if changed:
        raise RuntimeError("reloaded model predicts differently from the fitted one")
    report = ml.accuracy_row(after, "weather", "indexed_forest", n_train)
    _write_outputs(report, after, out_dir, keys)
    return report


# ---------------------------------------------------------------- flagship diagnostics

def flagship_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None):
    """The fitted flagship weather model (logistic regression on colour pixels)."""
    out_dir = out_dir or work_dir(spark, "weather_model")
    ex = stored(spark, build_weather_examples(spark, tables_dir, "bytes"), f"{out_dir}/examples")
    train, _, _ = sides(ex)
    train = train.withColumn("label_d", F.col("label").cast("double"))
    return ml.estimator("logistic").fit(train)


def flagship_predictions(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Scored test rows of the flagship weather model, written and read back."""
    out_dir = out_dir or work_dir(spark, "weather_predictions")
    ex = stored(spark, build_weather_examples(spark, tables_dir, "bytes"), f"{out_dir}/examples")
    _, scored = fit_task(ex, "weather", "logistic", index_labels=False)
    scored = scored.select(*WEATHER_KEYS, "label", "prediction",
                           padded_probability().alias("probability"))
    return files.write_and_reload(spark, scored, f"{out_dir}/scored")


def weather_test_predictions(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Scored test examples of the flagship model, also written as JSON lines."""
    out_dir = out_dir or work_dir(spark, "weather_test_predictions")
    scored = flagship_predictions(spark, tables_dir, out_dir)
    files.write_json(scored, f"{out_dir}/json")
    return scored


def weather_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out examples counted by true and predicted class."""
    scored = flagship_predictions(spark, tables_dir)
    return scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def weather_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class: support, predictions, precision, recall and F1 on held-out hours."""
    scored = flagship_predictions(spark, tables_dir)
    truth = scored.groupBy(F.col("label").alias("c")).agg(
        F.count(F.lit(1)).alias("support"),
        F.count(F.when(F.col("prediction") == F.col("label"), True)).alias("correct"))
    pred = scored.groupBy(F.col("prediction").alias("c")).agg(F.count(F.lit(1)).alias("predicted"))
    both = truth.join(pred, "c", "full_outer").select(
        F.col("c").alias("label"), F.coalesce("support", F.lit(0)).alias("support"),
        F.coalesce("predicted", F.lit(0)).alias("predicted"),
        F.coalesce("correct", F.lit(0)).alias("correct"))
    precision = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted"))
    recall = F.when(F.col("support") > 0, F.col("correct") / F.col("support"))
    out = both.withColumn("precision", precision).withColumn("recall", recall)
    f1 = (F.when(F.col("precision").isNull() | F.col("recall").isNull(), F.lit(None))
          .when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0))
          .otherwise(2 * F.col("precision") * F.col("recall")
                     / (F.col("precision") + F.col("recall"))))
    return out.select("label", "support", "predicted", "precision", "recall", f1.alias("f1"))


# ---------------------------------------------------------------- unsupervised

def _frame_points(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    frames = frame_jobs.frame_table(spark, tables_dir, kind)
    small = frames.where((F.col("width") == FRAME_WIDTH) & (F.col("height") == FRAME_HEIGHT))
    return ml.vectorise(small.select("path", F.col("pixels").alias("features")))


def frame_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Colour frames grouped into at most ``k`` clusters (k-means, seed 1).

    Runs until no centre moves, so every frame ends in its nearest cluster.
    """
    points = stored(spark, _frame_points(spark, tables_dir, "color"),
                    work_dir(spark, "frame_clusters")).select("path", "vec")
    model = KMeans(k=k, seed=1, maxIter=10_000, tol=0.0, featuresCol="vec",
                   predictionCol="cluster").fit(points)
    return model.transform(points).select("path", F.col("cluster").cast("int"))


def pixel_pca_variance(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Variance explained by the first ``k`` principal components of grey frames."""
    points = stored(spark, _frame_points(spark, tables_dir, "grey"),
                    work_dir(spark, "pixel_pca_variance"))
    model = PCA(k=k, inputCol="vec", outputCol="pca").fit(points)
    shares = [float(v) for v in model.explainedVariance.toArray()]
    # Trace of the sample covariance: the sum of the slots' sample variances.
    trace = points.select(Summarizer.variance(F.col("vec")).alias("v")).first()["v"].toArray().sum()
    rows = [(c + 1, share * float(trace), share) for c, share in enumerate(shares)]
    return spark.createDataFrame(rows, "component int, variance double, share double")


# ---------------------------------------------------------------- LIBSVM histograms

def parse_histograms(lines: DataFrame, n_slots: int = N_HIST_SLOTS) -> DataFrame:
    """LIBSVM lines to ``label`` and a dense ``features`` array of ``n_slots`` doubles."""
    text = F.trim(F.col("line"))
    rows = lines.where((text != "") & ~text.startswith("#")).withColumn(
        "tokens", F.split(F.trim(F.col("line")), r"\s+"))
    entries = F.transform(F.slice(F.col("tokens"), 2, F.size("tokens")), lambda t: F.struct(
        F.split(t, ":")[0].try_cast("int").alias("i"),
        F.split(t, ":")[1].try_cast("double").alias("v")))
    dense = F.aggregate(entries, F.array_repeat(F.lit(0.0), n_slots),
                        lambda acc, e: F.transform(acc, lambda x, j: F.when(
                            e["i"] == j + 1, e["v"]).otherwise(x)))
    return rows.select("file", "line_no", F.col("tokens")[0].try_cast("double").alias("label"),
                       dense.alias("features"))


def histogram_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LIBSVM histogram lines as labelled dense feature vectors."""
    return parse_histograms(tables.histogram_lines(spark, tables_dir))


def classify_histograms_naive_bayes(spark: SparkSession, tables_dir: str,
                                    out_dir: str | None = None) -> DataFrame:
    """Multinomial naive Bayes on LIBSVM colour histograms, held-out accuracy."""
    out_dir = out_dir or work_dir(spark, "classify_histograms_naive_bayes")
    hist = histogram_examples(spark, tables_dir)
    key = F.concat(F.lit("1234:"), F.col("file"), F.lit(":"), F.col("line_no").cast("string"))
    side = F.when(hash_bucket(key) < 60, F.lit("train")).otherwise(F.lit("test"))
    ex = hist.select("file", "line_no", F.col("label").cast("bigint").alias("label"),
                     "features", side.alias("side"))
    ex = stored(spark, ex, f"{out_dir}/examples")
    return classify(spark, ex, "histogram", "naive_bayes", out_dir, ["file", "line_no"])


# ---------------------------------------------------------------- uses of the models

def fill_unobserved_weather(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Weather class of station hours that have frames but no observation.

    The flagship model scores the frames; an hour takes the class with the
    largest mean probability, ties the smaller class.
    """
    out_dir = out_dir or work_dir(spark, "fill_unobserved_weather")
    model = flagship_model(spark, tables_dir, f"{out_dir}/model")
    usable = frame_jobs.candidates(spark, tables_dir, check_bytes=False).where(
        (F.col("width") == FRAME_WIDTH) & (F.col("height") == FRAME_HEIGHT)
        & F.col("climate_id").isNotNull())
    keys = fr.with_observation(usable, wx.observations(spark, tables_dir), keep=False).select(
        "climate_id", "obs_time", "src_file", "src_row")
    pixels = fr.attach_pixels(keys, frame_jobs.frames_with_row_ids(spark, tables_dir), "bytes")
    scored = (model.transform(pixels.withColumn("vec", byte_vector("pixels")))
              .withColumn("probability", vector_to_array("probability"))
              .withColumn("probability", padded_probability()))
    means = F.array(*(F.avg(F.col("probability")[i]) for i in range(N_WEATHER_CLASSES)))
    hours = scored.groupBy("climate_id", "obs_time").agg(
        F.count(F.lit(1)).alias("n_frames"), means.alias("probability"))
    best = F.array_position("probability", F.array_max("probability")) - 1
    return files.write_and_reload(spark, hours.select(
        "climate_id", "obs_time", "n_frames", best.cast("int").alias("prediction"), "probability"),
        f"{out_dir}/estimates")


def regress_tide_level(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Water level in metres from colour pixels: held-out error against the mean level's."""
    out_dir = out_dir or work_dir(spark, "regress_tide_level")
    levels = tide_readings(tables.gauge_rows(spark, tables_dir)).withColumnRenamed("level", "label")
    examples = stored(spark, build_tide_examples(spark, tables_dir, "bytes", tide_labels=levels),
                      f"{out_dir}/examples")
    train, test, n_train = sides(examples)
    model = LinearRegression(labelCol="label", featuresCol="vec", regParam=LEVEL_PENALTY).fit(train)
    files.write_json(model.transform(test).select(*TIDE_KEYS, F.col("label").alias("level"), "prediction"),
                     f"{out_dir}/predictions")
    scored = files.read_json(spark, f"{out_dir}/predictions", "level double, prediction double")
    usual = train.agg(F.avg("label").alias("usual"))
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col(guess) - F.col("level"), 2)))
    report = scored.join(F.broadcast(usual)).agg(
        F.count(F.lit(1)).alias("n_test"), error("prediction").alias("rmse"),
        error("usual").alias("baseline_rmse"))
    report = files.write_and_reload(spark, report.select(
        F.lit("tide_level").alias("task"), F.lit("linear").alias("model"),
        F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "rmse", "baseline_rmse"),
        f"{out_dir}/report")
    return report


def forecast_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames with their pixels, the weather class of their hour and those of later hours."""
    obs = wx.observations(spark, tables_dir)
    keys = _small_frame_keys(spark, tables_dir, obs).select("path", "climate_id", "obs_time", "src_file", "src_row")
    classes = st.classes_ahead(st.current_observations(obs), FORECAST_HOURS)
    with_px = fr.attach_pixels(keys.join(classes, ["climate_id", "obs_time"]),
                               frame_jobs.frames_with_row_ids(spark, tables_dir), "bytes")
    return with_px.select("path", "now", *[f"ahead_{n}" for n in FORECAST_HOURS],
                          F.col("pixels").alias("features"), hour_side(F.col("obs_time")).alias("side"))


def forecast_weather(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weather classes of later hours from colour pixels, against weather that stays as it is.

    One row per horizon.  Without test examples both accuracies are NULL; without
    training examples there is no model, and only that of staying weather is known.
    """
    out_dir = out_dir or work_dir(spark, "forecast_weather")
    frames = stored(spark, forecast_examples(spark, tables_dir), f"{out_dir}/examples")
    sizes, parts = [], []
    for hours in FORECAST_HOURS:
        examples = frames.withColumn("label", F.col(f"ahead_{hours}")).where("label IS NOT NULL")
        train, test, n_train = sides(examples)
        scored = (ml.fit_and_score("logistic", train, test, index_labels=False) if n_train
                  else test.withColumn("prediction", F.lit(None).cast("bigint")))
        sizes.append((hours, n_train))
        parts.append(scored.select("path", F.lit(hours).alias("horizon_hours"), "label", "prediction", "now"))
    forecasts = files.write_and_reload(spark, reduce(DataFrame.unionByName, parts), f"{out_dir}/forecasts")
    share = lambda guess: F.avg((F.col(guess) == F.col("label")).cast("double"))
    scores = forecasts.groupBy("horizon_hours").agg(
        F.count("*").alias("n_test"), share("prediction").alias("accuracy"), share("now").alias("persistence_accuracy"))
    report = (spark.createDataFrame(sizes, "horizon_hours int, n_train bigint").join(scores, "horizon_hours", "left")
              .select("horizon_hours", "n_train", F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
                      "accuracy", "persistence_accuracy"))
    report = files.write_and_reload(spark, report, f"{out_dir}/report")
    return report


def worst_errors(saved: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` wrong predictions of each label that the model was surest of.

    ``saved`` is read back from JSON lines; without any line it has no columns.
    """
    if "prediction" not in saved.columns:
        saved = saved.sparkSession.createDataFrame([], SAVED_PREDICTION)
    wrong = (saved.where("prediction <> label")
             .withColumn("confidence", F.get("probability", F.col("prediction").cast("int"))))
    order = Window.partitionBy("label").orderBy(F.desc("confidence"), "path", "file", "line_no")
    return (wrong.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("label", "rank", "path", "file", F.col("line_no").cast("int").alias("line_no"),
                    F.col("obs_time").cast("timestamp_ntz").alias("obs_time"), "prediction", "confidence"))


def review_saved_errors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saved test predictions read back: the surest errors of each weather class."""
    out_dir = out_dir or work_dir(spark, "review_saved_errors")
    weather_test_predictions(spark, tables_dir, out_dir)
    return worst_errors(files.read_json_inferred(spark, f"{out_dir}/json"))
