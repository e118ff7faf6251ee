"""Long fields, repeated upserts, scans without image bytes, and settled clusters."""

from __future__ import annotations

from pyspark.sql import functions as F

from hourlens.functions.text import field_values
from hourlens.plans import classify, frames, weather
from hourlens.session import work_dir


def test_long_quoted_fields(spark):
    line = 'a,"' + 'x""y,' * 20_000 + '",,"open'
    got = spark.createDataFrame([(line,)], "line string").select(field_values(F.col("line")).alias("v")).first()["v"]
    assert got == ["a", 'x"y,' * 20_000, "", "open"]


def test_later_files_reach_the_upserted_table(spark, sf001):
    store, some = work_dir(spark, "upsert-test"), work_dir(spark, "some-files")
    lines = spark.read.parquet(f"{sf001}/station_lines.parquet")
    lines.where(F.crc32("file") % 2 == 0).write.parquet(f"{some}/station_lines.parquet")
    first = weather.upsert_weather_exports(spark, some, store, n_batches=2).count()
    later = sorted(weather.upsert_weather_exports(spark, sf001, store, n_batches=2).collect(), key=repr)
    assert first < len(later)
    fresh = sorted(weather.upsert_weather_exports(spark, sf001, n_batches=2).collect(), key=repr)
    assert later == fresh
    assert sorted(weather.upsert_weather_exports(spark, sf001, store, n_batches=2).collect(), key=repr) == fresh


def test_choosing_deliveries_leaves_image_bytes_alone(spark, sf001):
    keys = frames.candidates(spark, sf001, check_bytes=False).select("path", "src_file", "src_row")
    for job in (keys, frames.late_frames(spark, sf001)):
        plan = job._jdf.queryExecution().executedPlan().toString()
        assert "ReadSchema" in plan and "data:binary" not in plan


def test_every_frame_is_in_its_nearest_cluster(spark, sf01):
    clusters = {r["path"]: r["cluster"] for r in classify.frame_clusters(spark, sf01).collect()}
    points = {r["path"]: r["pixels"] for r in frames.frame_table(spark, sf01, "color")
              .where("width = 16 and height = 12").select("path", "pixels").collect()}
    assert set(points) == set(clusters)
    import numpy as np
    paths = sorted(points)
    x = np.array([points[p] for p in paths], float)
    label = np.array([clusters[p] for p in paths])
    centres = np.array([x[label == c].mean(axis=0) for c in sorted(set(label))])
    apart = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
    own = apart[np.arange(len(x)), np.searchsorted(sorted(set(label)), label)]
    assert (own <= apart.min(axis=1) * (1 + 1e-9)).all()
