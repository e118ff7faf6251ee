"""Archives against the pages they were written from, and index look-ups."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from hourlens.llm.web_archive import (archived_pages, look_up, read_captures, url_key,
                                      write_archives, write_index)
from hourlens.session import work_dir
from pyspark.sql import functions as F


def expected(pages):
    by_payload = defaultdict(list)
    for page, html in pages.items():
        by_payload[(html or "").encode()].append(page)
    rows = []
    for payload, ids in by_payload.items():
        for page in ids:
            revisit = len(payload) >= 1000 and page != max(ids)
            rows.append((page, len(payload), hashlib.sha1(payload).hexdigest(),
                         "revisit" if revisit else "response", max(ids) if revisit else None))
    return sorted(rows)


def test_archives_describe_every_page(spark, tables_dir):
    pages = {r["page_id"]: r["html"] for r in
             spark.read.parquet(f"{tables_dir}/pages.parquet").collect()}
    assert sorted(map(tuple, archived_pages(spark, tables_dir).collect())) == expected(pages)


def test_look_ups_and_odd_pages(spark):
    big = "é" * 700
    html = {1: big, 2: big, 3: None, 4: "", 5: "<p>\r\n\r\nWARC/1.1\r\n\r\n</p>", 6: big, 7: "x" * 999,
            8: "x" * 999, 9: "y" * 3_000_000}
    url = {1: "http://WWW.a.org/x#top", 2: "https://www.a.org/x", 3: None, 4: "no url", 5: "http://b.org",
           6: "http://www.a.org/x?q", 7: "http://b.org/\nz", 8: None, 9: "http://a.org/"}
    rows = [(i, url[i], html[i]) for i in html]
    pages = spark.createDataFrame([*rows, (None, "http://null.org/", "")],
                                  "page_id bigint, url string, html string").repartition(3)
    folder = work_dir(spark, "archive-test")
    manifest = write_index(write_archives(pages, folder), folder, block=2)
    found = {r["page_id"]: r for r in read_captures(manifest).collect()}
    assert found.pop(None)["payload_bytes"] == 0
    assert sorted((i, r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"])
                  for i, r in found.items()) == expected(html)
    assert found[5]["payload"].decode() == html[5] and found[9]["payload"].decode() == html[9]
    keys = pages.select("page_id", url_key(F.col("url")).alias("key")).collect()
    assert {r["key"] for r in keys if r["page_id"] in (1, 2)} == {"org,a,www)/x"}
    for key in {r["key"] for r in keys}:
        want = {r["page_id"] for r in keys if r["key"] == key}
        assert {r["page_id"] for r in look_up(manifest, key)} == want
    assert look_up(manifest, "org,zzz)/") == []
    empty = write_index(write_archives(pages.limit(0), folder), folder)
    assert read_captures(empty).count() == 0 and look_up(empty, "a") == []
