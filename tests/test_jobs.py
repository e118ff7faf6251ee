"""Job-level checks: laws, brute-force restatements and exact round trips."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourlens.operators.similarity import near_duplicate_pairs
from hourlens.plans import classify, frames, tides, weather
from tests.conftest import as_multiset


def test_prepared_and_unpaired_frames_partition_the_candidates(spark, sf01):
    cands = {r.path for r in frames.candidates(spark, sf01).select("path").collect()}
    paired = [r.path for r in frames.prepare_color_frames(spark, sf01).select("path").collect()]
    unpaired = [r.path for r in frames.frames_without_observation(spark, sf01).collect()]
    assert len(paired) == len(set(paired))
    assert set(paired) | set(unpaired) == cands
    assert not set(paired) & set(unpaired)


def test_grey_frames_match_colour_frames(spark, sf01):
    colour = {r.path: r.pixels for r in frames.prepare_color_frames(spark, sf01).collect()}
    grey = {r.path: r.pixels for r in frames.prepare_grey_frames(spark, sf01).collect()}
    assert colour.keys() == grey.keys()
    for path, px in list(colour.items())[:200]:
        c = np.array(px).reshape(-1, 3)
        want = (299 * c[:, 2] + 587 * c[:, 1] + 114 * c[:, 0] + 500) // 1000
        if not np.array_equal(want, np.array(grey[path])):
            # One-channel frames repeat the grey byte three times.
            assert np.all(c[:, 0] == c[:, 1]) and np.array_equal(c[:, 0], grey[path])


def test_tide_labels_survive_the_json_round_trip(spark, sf01):
    labels = tides.tide_labels(spark, sf01)
    back = tides.tide_labels_json_roundtrip(spark, sf01)
    want = tides.as_tide_json(labels).collect()
    assert as_multiset(back.collect()) == as_multiset(want)


def test_frames_survive_the_json_round_trip(spark, sf01):
    table = frames.frame_table(spark, sf01, "color")
    want = table.select(F.substring(F.col("obs_time").cast("string"), 1, 16), "pixels").collect()
    back = frames.frames_json_roundtrip(spark, sf01).collect()
    assert as_multiset(back) == as_multiset(want)


def test_flagship_beats_the_majority_class(spark, sf01):
    report = classify.classify_weather_pixels(spark, sf01).first()
    base = classify.majority_class_baseline(spark, sf01).where("task = 'weather'").first()
    assert report.n_train == base.n_train and report.n_test == base.n_test
    assert report.accuracy > base.accuracy


def test_naive_bayes_matches_a_numpy_restatement(spark, sf01):
    hist = classify.histogram_examples(spark, sf01)
    key = F.concat(F.lit("1234:"), F.col("file"), F.lit(":"), F.col("line_no").cast("string"))
    from hourlens.functions.timekeys import hash_bucket
    rows = hist.select("label", "features", (hash_bucket(key) < 60).alias("train")).collect()
    train = [r for r in rows if r.train]
    test = [r for r in rows if not r.train]
    labels = sorted({int(r.label) for r in train})
    x = {c: np.array([r.features for r in train if int(r.label) == c]) for c in labels}
    prior = {c: len(x[c]) / len(train) for c in labels}
    logp = {c: np.log((x[c].sum(0) + 1) / (x[c].sum() + 48)) for c in labels}
    correct = 0
    for r in test:
        scores = [math.log(prior[c]) + float(np.dot(r.features, logp[c])) for c in labels]
        correct += labels[int(np.argmax(scores))] == int(r.label)
    want = correct / len(test)
    got = classify.classify_histograms_naive_bayes(spark, sf01).first()
    assert got.n_test == len(test) and got.n_train == len(train)
    assert got.accuracy == pytest.approx(want, abs=1e-12)


def test_pca_variance_matches_numpy(spark, sf01):
    got = classify.pixel_pca_variance(spark, sf01).orderBy("component").collect()
    grey = frames.frame_table(spark, sf01, "grey").where("width = 16 AND height = 12")
    x = np.array([r.pixels for r in grey.collect()], dtype=float)
    eig = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1]
    for row, want in zip(got, eig[:5]):
        assert row.variance == pytest.approx(want, rel=1e-6)
        assert row.share == pytest.approx(want / eig.sum(), rel=1e-6)


def test_clusters_obey_the_k_means_laws(spark, sf01):
    labels = {r.path: r.cluster for r in classify.frame_clusters(spark, sf01).collect()}
    pts = {r.path: np.array(r.pixels, dtype=float) for r in
           frames.frame_table(spark, sf01, "color").where("width = 16 AND height = 12").collect()}
    assert labels.keys() == pts.keys()
    used = sorted(set(labels.values()))
    assert len(used) <= 8
    cent = {c: np.mean([pts[p] for p in pts if labels[p] == c], axis=0) for c in used}
    for p, v in pts.items():
        own = np.sum((v - cent[labels[p]]) ** 2)
        assert all(own <= np.sum((v - cent[c]) ** 2) * (1 + 1e-6) + 1e-6 for c in used)


def test_near_duplicates_are_exact_and_found(spark):
    # Made-up frames: a few base images and noisy copies of them.
    rng = np.random.default_rng(7)
    rows = []
    for cam in range(3):
        for base in range(6):
            img = rng.integers(0, 256, 192)
            for copy in range(4):
                noise = rng.integers(-3, 4, 192) if copy else 0
                rows.append((f"p{cam}-{base}-{copy}", cam, np.clip(img + noise, 0, 255).tolist()))
    df = spark.createDataFrame(rows, "path string, camera_id bigint, pixels array<int>")
    got = {(r.path_a, r.path_b): r.distance for r in near_duplicate_pairs(df, 60.0).collect()}
    true = {}
    for a in rows:
        for b in rows:
            if a[1] == b[1] and a[0] < b[0]:
                d = float(np.linalg.norm(np.array(a[2]) - np.array(b[2])))
                if d <= 60.0:
                    true[(a[0], b[0])] = d
    assert set(got) <= set(true)
    assert len(got) >= 0.9 * len(true)
    for k, d in got.items():
        assert d == pytest.approx(true[k])


def test_near_duplicates_of_a_busy_camera_are_all_found(spark):
    # Made-up frames: pictures just within the radius of another, and a camera that showed one for long.
    rng = np.random.default_rng(3)
    rows = []
    for base in range(40):
        img = rng.integers(60, 190, 192) + rng.integers(-50, 50)
        for copy in range(3):
            rows.append((f"p{base}-{copy}", np.clip(img + copy * 4 * rng.choice([-1, 1]), 0, 255)))
    rows += [(f"still{n}", rows[0][1]) for n in range(50)]
    df = spark.createDataFrame([(path, 1, img.tolist()) for path, img in rows],
                               "path string, camera_id bigint, pixels array<int>")
    true = {}
    for a, one in rows:
        for b, other in rows:
            distance = float(np.linalg.norm(one - other))
            if a < b and distance <= 60.0:
                true[a, b] = distance
    for size in (20, 1000):  # frames of many blocks, and of one
        got = near_duplicate_pairs(df, 60.0, max_rows=size).collect()
        assert len(got) == len(true)
        assert {(r.path_a, r.path_b): r.distance for r in got} == pytest.approx(true)


def test_upsert_is_independent_of_batching(spark, sf01):
    one = weather.upsert_weather_exports(spark, sf01, n_batches=1).collect()
    many = weather.upsert_weather_exports(spark, sf01, n_batches=5).collect()
    assert as_multiset(one) == as_multiset(many)


def test_approximate_statistics_stay_within_bounds(spark, sf01):
    approx = {r.camera_id: r.n_hours_approx for r in frames.distinct_hours_approx(spark, sf01).collect()}
    keys = frames.frame_keys(spark, sf01)
    raw = spark.read.parquet(f"{sf01}/camera_frames.parquet").select("camera_id", "path")
    exact = {r.camera_id: r.n for r in raw.join(keys, "path").groupBy("camera_id")
             .agg(F.count_distinct("obs_time").alias("n")).collect()}
    assert approx.keys() >= {k for k in exact}
    for cam, n in exact.items():
        assert abs(approx[cam] - n) <= max(1, 0.05 * n)
