"""Images are read once and never shuffled, however many frames are chosen."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from hourlens.operators import frames as fr
from hourlens.plans import frames
from hourlens.session import work_dir
from tests.conftest import as_multiset


def _delivered(spark, sf001, n_files: int):
    """The frame table, stored as several files."""
    path = work_dir(spark, "frame-files")
    spark.read.parquet(f"{sf001}/camera_frames.parquet").repartition(n_files).write.parquet(path)
    return fr.with_row_ids(spark.read.parquet(path))


def test_many_chosen_rows_are_fetched_in_groups_of_files(spark, sf001):
    rows = _delivered(spark, sf001, 5)
    keys = fr.delivery_summary(rows).where("height > 0").select("path", "src_file", "src_row")
    images = rows.select("src_file", "src_row", "image")
    whole = fr.fetch_rows(keys, images)
    parts = fr.fetch_rows(keys, images, max_rows=keys.count() // 3)
    assert as_multiset(parts.select("path", F.sha2("image.data", 256)).collect()) == as_multiset(
        whole.select("path", F.sha2("image.data", 256)).collect())
    plan = parts._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "data:binary" in line]
    assert len(scans) == len(fr.file_groups(keys, max_rows=keys.count() // 3)) > 1
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    read = [f for group in fr.file_groups(keys, max_rows=keys.count() // 3) for f in group]
    assert len(read) == len(set(read)) == 5


def test_one_scan_with_image_bytes(spark, sf001):
    for job in (frames.color_pixels, frames.grey_pixels, frames.frame_brightness):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        scans = re.findall(r"FileScan parquet[^\n]*data:binary", plan)
        assert len(scans) == 1 and "SortMergeJoin" not in plan


def test_no_chosen_rows(spark, sf001):
    rows = _delivered(spark, sf001, 2)
    none = rows.select("path", "src_file", "src_row").limit(0)
    assert fr.attach_pixels(none, rows).count() == 0
