"""Tables partitioned by time: a batch replaces its own periods, and merging again changes nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from hourlens.operators.partitioned import PERIOD, merge_batch, month_of, read_partitioned
from hourlens.plans import weather
from hourlens.session import work_dir
from tests.conftest import as_multiset


def keep_latest(current, batch):
    rows = batch if current is None else current.unionByName(batch)
    return rows.groupBy("key", "at").agg(F.max("value").alias("value"))


def _files(table_dir: str) -> dict[str, set[str]]:
    path = table_dir.removeprefix("file:")
    return {d: set(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith(PERIOD)}


def test_a_batch_replaces_only_its_own_months(spark):
    table = work_dir(spark, "by-month")
    schema = "key int, at string, value int"
    merge = lambda rows: merge_batch(spark, table, spark.createDataFrame(rows, schema), keep_latest, month_of(F.col("at")))
    assert read_partitioned(spark, table) is None
    first = [(i, f"2017-{m:02}-05 10:00", i) for i in range(5) for m in range(1, 7)] + [(9, None, 9)]
    assert merge(first) == ["2017-01", "2017-02", "2017-03", "2017-04", "2017-05", "2017-06", "none"]
    before = _files(table)
    assert merge([(1, "2017-03-05 10:00", 100), (8, "2017-03-07 10:00", 8)]) == ["2017-03"]
    after = _files(table)
    assert {p for p in before if before[p] != after[p]} == {f"{PERIOD}=2017-03"}
    rows = as_multiset(read_partitioned(spark, table).collect())
    assert len(rows) == len(first) + 1 and (1, "2017-03-05 10:00", 100) in rows
    merge(first)
    assert as_multiset(read_partitioned(spark, table).collect()) == rows
    assert merge([]) == []


def test_a_batch_opens_only_its_own_months(spark):
    table, opened = work_dir(spark, "by-month"), []

    def merge(current, batch):
        opened.append(None if current is None else {f.split(f"{PERIOD}=")[1][:7] for f in current.inputFiles()})
        return keep_latest(current, batch)

    for months in (range(1, 7), [3, 4], [7], [7, 2]):
        rows = [(m, f"2017-{m:02}-05 10:00", m) for m in months]
        merge_batch(spark, table, spark.createDataFrame(rows, "key int, at string, value int"), merge, month_of(F.col("at")))
    assert opened == [None, {"2017-03", "2017-04"}, None, {"2017-07", "2017-02"}]
    assert read_partitioned(spark, table).count() == 7


def test_corrected_lines_replace_old_ones(spark, sf001):
    store, corrected = work_dir(spark, "observations"), work_dir(spark, "corrected")
    weather.upsert_weather_exports(spark, sf001, store)
    lines = spark.read.parquet(f"{sf001}/station_lines.parquet")
    lines.withColumn("line", F.regexp_replace("line", '"Cloudy"', '"Heavy Rain"')).write.parquet(
        f"{corrected}/station_lines.parquet")
    got = as_multiset(weather.upsert_weather_exports(spark, corrected, store).collect())
    assert got == as_multiset(weather.upsert_weather_exports(spark, corrected).collect())
    assert any("Heavy Rain" in row for row in got)
