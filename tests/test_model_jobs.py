"""Model jobs: what they learn, what they report and the files they write."""

from __future__ import annotations

import hashlib
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourlens.operators import models as ml
from hourlens.plans import classify, report
from hourlens.session import work_dir
from tests.conftest import as_multiset

# Job: the model's name in its report, and whether it must beat the most frequent label.
WEATHER_JOBS = {
    classify.classify_weather_pixels: ("logistic", True),
    classify.classify_weather_grey: ("logistic_grey", True),
    classify.classify_weather_sensors: ("logistic_sensors", True),
    classify.elastic_net_weather: ("elastic_net", False),
    classify.naive_bayes_weather: ("naive_bayes", True),
    classify.random_forest_weather: ("random_forest", False),
    classify.decision_tree_weather: ("decision_tree", False),
    classify.svm_one_vs_rest_weather: ("svm_ovr", False),
    classify.indexed_forest_weather: ("indexed_forest", True),
}


@pytest.fixture(scope="module")
def weather_rows(spark, sf01):
    return classify.stored(spark, classify.weather_examples(spark, sf01), work_dir(spark, "weather-rows"))


@pytest.fixture(scope="module")
def tide_rows(spark, sf01):
    return classify.stored(spark, classify.tide_examples(spark, sf01), work_dir(spark, "tide-rows"))


def labels_by_side(examples) -> tuple[Counter, Counter]:
    rows = examples.select("side", "label").collect()
    return tuple(Counter(r["label"] for r in rows if r["side"] == side) for side in ("train", "test"))


def majority_share(train: Counter, test: Counter) -> float:
    most = min(train, key=lambda label: (-train[label], label))
    return test[most] / test.total()


def check_report(row, predictions, examples, task: str, model: str) -> None:
    """The reported row follows from the written predictions, and those cover the test side."""
    train, test = labels_by_side(examples)
    scored = predictions.select("label", "prediction").collect()
    assert Counter(r["label"] for r in scored) == test
    right = sum(r["label"] == r["prediction"] for r in scored)
    assert (row["task"], row["model"], row["n_train"], row["n_test"]) == (task, model, train.total(), test.total())
    assert row["accuracy"] == pytest.approx(right / test.total())
    assert {r["prediction"] for r in scored} <= set(train)


@pytest.mark.parametrize("model", ml.MODEL_NAMES)
def test_each_model_separates_clear_groups(spark, model):
    """Made-up groups with negative and distant labels, far apart in three features."""
    rng = np.random.default_rng(3)
    centre = {-2: (90, 5, 5), 0: (5, 90, 5), 7: (5, 5, 90)}
    rows = [(label, (np.array(c) + rng.integers(0, 6, 3)).tolist()) for label, c in centre.items() for _ in range(60)]
    examples = spark.createDataFrame([(*r, "test" if i % 3 == 0 else "train") for i, r in enumerate(rows)],
                                     "label bigint, features array<int>, side string")
    row, scored = classify.fit_task(examples, "groups", model)
    check_report(row.first(), scored, examples, "groups", model)
    assert row.first()["accuracy"] == 1.0


def test_scored_rows_are_kept_and_reported_from(spark):
    """Made-up examples: the report needs neither the model nor the examples again."""
    rows = [(i % 2, [90 * (i % 2), 5], "test" if i % 3 == 0 else "train") for i in range(30)]
    examples = classify.stored(spark, spark.createDataFrame(rows, "label bigint, features array<int>, side string"),
                               work_dir(spark, "clear"))
    kept = work_dir(spark, "scored")
    row, scored = classify.fit_task(examples, "groups", "naive_bayes", scored_dir=kept)
    assert set(scored.inputFiles()) == set(row.inputFiles()) == set(spark.read.parquet(kept).inputFiles())
    check_report(row.first(), scored, examples, "groups", "naive_bayes")


def test_examples_are_stored_with_one_copy_of_their_features(spark):
    rows = [(1, [90, 5], "train"), (2, [0, 255], "test")]
    examples = classify.stored(spark, spark.createDataFrame(rows, "label bigint, features array<int>, side string"),
                               work_dir(spark, "examples"))
    assert examples.columns == ["label", "side", "vec"]
    assert sorted((r["label"], r["vec"].toArray().tolist()) for r in examples.collect()) == [(1, [90, 5]), (2, [0, 255])]


def test_written_examples_hold_one_byte_for_each_value(spark, sf001):
    """As vectors, they take most of a model job's time to write."""
    out = work_dir(spark, "packed")
    examples = classify.stored(spark, classify.build_weather_examples(spark, sf001, "bytes"), out)
    assert dict(spark.read.parquet(out).dtypes)["features"] == "binary"
    keys = classify.WEATHER_KEYS
    want = ml.vectorise(classify.weather_examples(spark, sf001)).select(*keys, "label", "side", "vec")
    assert as_multiset(examples.select(want.columns).collect()) == as_multiset(want.collect()) != []


def test_cross_validation_keeps_no_copy_of_the_folds(spark, monkeypatch):
    """Made-up examples; the solver has a copy of its own, so caching them would take twice the memory."""
    start = datetime(2016, 1, 1)
    rows = [(start + timedelta(hours=i), i % 2, [90 * (i % 2) + i % 7, 5], "train") for i in range(60)]
    examples = spark.createDataFrame(rows, "obs_time timestamp_ntz, label bigint, features array<int>, side string")
    monkeypatch.setattr(classify, "build_weather_examples", lambda *_: examples)
    cached = []
    monkeypatch.setattr(type(examples), "cache", lambda df: cached.append(df) or df)
    found = classify.cross_validate_weather(spark, "made-up").collect()
    assert not cached
    assert [(r["reg_param"], r["n_examples"], r["mean_accuracy"], r["chosen"]) for r in found] == [
        (0.0, 60, 1.0, True), (0.01, 60, 1.0, False), (0.1, 60, 1.0, False)]


@pytest.mark.parametrize("job", WEATHER_JOBS, ids=lambda job: job.__name__)
def test_weather_job(spark, sf01, weather_rows, job):
    model, must_beat = WEATHER_JOBS[job]
    out = work_dir(spark, job.__name__)
    row = job(spark, sf01, out).first()
    predictions = spark.read.json(f"{out}/predictions")
    check_report(row, predictions, weather_rows, "weather", model)
    keys = ["path", "file", "line_no"]
    assert as_multiset(predictions.select(*keys).collect()) == as_multiset(
        weather_rows.where("side = 'test'").select(*keys).collect())
    if must_beat:
        assert row["accuracy"] > majority_share(*labels_by_side(weather_rows))
    text = spark.read.text(f"{out}/report").first()[0]
    assert model in text and f"{row['accuracy']:.6f}"[:6] in text


def test_comparisons(spark, sf01, weather_rows, tide_rows):
    for job, task, examples in ((classify.compare_weather_models, "weather", weather_rows),
                                (classify.compare_tide_models, "tide", tide_rows)):
        out = work_dir(spark, f"compare-{task}")
        rows = {r["model"]: r for r in job(spark, sf01, out).collect()}
        assert sorted(rows) == sorted(ml.MODEL_NAMES)
        for model, row in rows.items():
            check_report(row, spark.read.json(f"{out}/predictions/{model}"), examples, task, model)
        assert spark.read.text(f"{out}/report").count() == len(rows)
        for model in ("logistic", "naive_bayes") if task == "weather" else ("logistic",):
            assert rows[model]["accuracy"] > majority_share(*labels_by_side(examples))


def test_diagnostics_follow_from_the_predictions(spark, sf01, weather_rows, monkeypatch):
    out = work_dir(spark, "scored")
    scored = classify.weather_test_predictions(spark, sf01, out)
    rows = scored.collect()
    assert len(rows) == weather_rows.where("side = 'test'").count()
    for r in rows:
        p = r["probability"]
        assert len(p) == 10 and min(p) >= 0 and abs(sum(p) - 1) < 1e-9 and int(np.argmax(p)) == r["prediction"]
    assert as_multiset(spark.read.schema(scored.schema).json(f"{out}/json").collect()) == as_multiset(rows)

    monkeypatch.setattr(classify, "flagship_predictions", lambda *_: scored)
    pairs = Counter((r["label"], r["prediction"]) for r in rows)
    matrix = {(r["label"], r["prediction"]): r["n"] for r in classify.weather_confusion_matrix(spark, sf01).collect()}
    assert matrix == pairs
    truth, guess = (Counter(pair) for pair in zip(*pairs.elements()))
    metrics = {r["label"]: r for r in classify.weather_class_metrics(spark, sf01).collect()}
    assert metrics.keys() == truth.keys() | guess.keys()
    for label, r in metrics.items():
        right = pairs[label, label]
        precision = right / guess[label] if guess[label] else None
        recall = right / truth[label] if truth[label] else None
        f1 = None if None in (precision, recall) else 2 * right / (guess[label] + truth[label])
        assert (r["support"], r["predicted"]) == (truth[label], guess[label])
        assert (r["precision"], r["recall"]) == (precision, recall)
        assert r["f1"] == (None if f1 is None else pytest.approx(f1))


@pytest.mark.parametrize("job", [report.analysis_report, report.analysis_report_grey], ids=lambda job: job.__name__)
def test_whole_analysis(spark, sf01, weather_rows, tide_rows, job):
    out = work_dir(spark, "analysis")
    model = "logistic_grey" if job is report.analysis_report_grey else "logistic"
    rows = {r["task"]: r for r in job(spark, sf01, out).collect()}
    assert sorted(rows) == ["tide", "weather"]
    for task, examples in (("weather", weather_rows), ("tide", tide_rows)):
        check_report(rows[task], spark.read.json(f"{out}/predictions/{task}"), examples, task, model)
        assert rows[task]["accuracy"] > majority_share(*labels_by_side(examples))
    assert spark.read.text(f"{out}/report").count() == 2
    frames = spark.read.parquet(f"{out}/frames")
    values = 1 if model == "logistic_grey" else 3
    assert frames.where(F.size("pixels") != values * F.col("height") * F.col("width")).isEmpty()


def test_solvers_have_the_memory_for_their_own_copy(weather_rows):
    """Examples are read from their files, and machines are fitted one after the other."""
    assert not weather_rows.is_cached and "vec" in weather_rows.columns
    assert ml.estimator("svm_ovr").getParallelism() == 1
