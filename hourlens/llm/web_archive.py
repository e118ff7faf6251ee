"""Web archives (WARC) of crawled pages, with a two-level capture index.

Pages are written as WARC records, one gzip member each.  Among pages with
equal payloads of some size, one is stored as a response and the others as
revisits that refer to it.

The index lists all captures sorted by URL key (the host reversed, then the
path).  It is cut into compressed blocks; each index file ends with a sparse
directory of its blocks, and a small manifest has one row per file.  A look-up
does a binary search in the manifest, in one directory and in one block, with a
range read for each, and one more for the record.

Tasks name their files themselves; only files of successful attempts are in the
stored tables, so lost executors leave nothing but unreferenced files.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlens.llm.tables import input_file, output_file, stored
from hourlens.session import work_dir
from hourlens.sources.tables import read_table

LEAST_REVISIT = 1000  # bytes of payload from which copies become revisits
BLOCK_CAPTURES = 3000
FILE_BYTES = 1 << 30
CAPTURED = "1970-01-01T00:00:00Z"
PLACE = "key string, page_id long, file string, at long, size long"
MANIFEST = "key string, page_id long, file string, at long, size long, captures long"


def url_key(url: Column) -> Column:
    """``com,example,www)/path?query``, so that a site's pages lie together; NULL is empty."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^#]*)", 1)
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.when(url.contains("://"), F.concat(reversed_host, F.lit(")"), rest)).otherwise(url)


def capture_roles(pages: DataFrame, least: int = LEAST_REVISIT) -> DataFrame:
    """``pages`` with the payload's ``digest`` and, for revisits, ``refers_to``."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    stored_once = (rows.where(F.octet_length("html") >= least).groupBy("digest")
                   .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1 AND response IS NOT NULL").select("digest", "response"))
    revisits = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))
    return (rows.join(stored(stored_once, "responses"), "digest", "left")
            .select("page_id", url_key(F.col("url")).alias("key"), "url", "html", "digest",
                    F.when(F.col("response").isNotNull(), revisits).alias("refers_to")))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str,
           refers_to: int | None) -> bytes:
    """One compressed WARC record; a revisit keeps the HTTP header only."""
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": CAPTURED,
        "WARC-Target-URI": "".join((url or "").splitlines()) or name(page_id)[1:-1],
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if refers_to is not None:
        head["WARC-Refers-To"] = name(refers_to)
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(lines.encode() + body + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> dict:
    """The page, type, payload, payload size and digest, and reference of one record.

    A response's size and digest come from its payload, a revisit's from its headers.
    """
    lines, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    head = dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(head["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(name[10:-1]) if name[10:-1] else None
    digest = base64.b32decode(head["WARC-Payload-Digest"][5:]).hex()
    size = int(http.rpartition(b": ")[2])
    if head["WARC-Type"] == "response":
        if (hashlib.sha1(payload).hexdigest(), len(payload)) != (digest, size):
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
    return {"page_id": page(head["WARC-Record-ID"]), "record_type": head["WARC-Type"],
            "payload": payload, "payload_bytes": size, "payload_digest": digest,
            "refers_to": page(head["WARC-Refers-To"]) if "WARC-Refers-To" in head else None}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html`` as archives below ``folder``; return each capture's place.

    NULL HTML is an empty payload; repeated rows are captures of their own.
    """
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, out, at = "", None, 0
        for frame in frames:
            places = []
            for row in frame.itertuples(index=False):
                if out is None or at >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    path, at = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                    out = output_file(path)
                page, refers_to = (None if pd.isna(v) else int(v) for v in (row.page_id, row.refers_to))
                data = record(page, row.url, row.html.encode(), row.digest, refers_to)
                out.write(data)
                places.append((row.key, page, path, at, len(data)))
                at += len(data)
            yield pd.DataFrame(places, columns=["key", "page_id", "file", "at", "size"]).astype(
                {"page_id": "Int64"})
        if out is not None:
            out.close()

    # Ids travel as text: pandas would turn a column with NULLs into floats.
    rows = (capture_roles(pages).withColumn("page_id", F.col("page_id").cast("string"))
            .withColumn("refers_to", F.col("refers_to").cast("string")))
    return stored(rows.mapInPandas(write, PLACE), "captures")


def write_index(captures: DataFrame, folder: str, block: int = BLOCK_CAPTURES) -> DataFrame:
    """Write the sorted capture index below ``folder``; return its manifest."""
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, out, at, total = f"{folder}/{uuid.uuid4().hex}.index", None, 0, 0
        lines, directory = [], []

        def flush(least: int) -> int:
            size = 0
            while len(lines) >= least and lines:
                part = lines[:block]
                del lines[:block]
                data = zlib.compress("\n".join(part).encode())
                directory.append([*json.loads(part[0])[:2], at + size, len(data)])
                size += out.write(data)
            return size

        for frame in frames:
            out = out or output_file(path)
            total += len(frame)
            lines += (json.dumps([k, None if i is None else int(i), f, int(a), int(s)])
                      for k, i, f, a, s in frame.itertuples(index=False))
            at += flush(block)
        if out is not None:
            at += flush(0)
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data)
            out.close()
            yield pd.DataFrame([(*directory[0][:2], path, at, len(data), total)], columns=[
                "key", "page_id", "file", "at", "size", "captures"]).astype({"page_id": "Int64"})

    ordered = (captures.repartitionByRange("key", "page_id", "file", "at")
               .sortWithinPartitions("key", "page_id", "file", "at")
               .select("key", F.col("page_id").cast("string").alias("page_id"), "file", "at", "size"))
    return stored(ordered.mapInPandas(write, MANIFEST), "capture-index")


def _read(path: str, at: int, size: int) -> list:
    """A compressed directory, or the captures of a compressed block."""
    with input_file(path) as file:
        data = zlib.decompress(file.read_at(size, at)).decode()
    return json.loads(data) if data.startswith("[[") else [json.loads(x) for x in data.split("\n")]


def look_up(manifest: DataFrame, key: str) -> list[dict]:
    """All records under one URL key.

    The manifest, one row per index file, is all that comes to the driver.
    """
    files = manifest.orderBy("key", "page_id").collect()
    found = []
    # Captures of one key may begin in the file or block before the first that starts with it.
    starts = [f["key"] for f in files]
    for f in files[max(0, bisect_left(starts, key) - 1):bisect_right(starts, key)]:
        blocks = _read(f["file"], f["at"], f["size"])
        firsts = [b[0] for b in blocks]
        for _, _, at, size in blocks[max(0, bisect_left(firsts, key) - 1):bisect_right(firsts, key)]:
            rows = _read(f["file"], at, size)
            keys = [r[0] for r in rows]
            found += rows[bisect_left(keys, key):bisect_right(keys, key)]
    records = []
    for _, _, path, at, size in found:
        with input_file(path) as file:
            records.append(parse_record(file.read_at(size, at)))
    return records


def read_captures(manifest: DataFrame) -> DataFrame:
    """Every record that the index lists, read from the archives in file order.

    ``page_id, record_type, payload, payload_bytes, payload_digest, refers_to``.
    """
    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, at, size in frame[["file", "at", "size"]].itertuples(index=False):
                for _, _, start, length in _read(path, at, size):
                    yield pd.DataFrame([r[2:] for r in _read(path, start, length)],
                                       columns=["file", "at", "size"])

    def records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, file = None, None
        for frame in frames:
            for begin in range(0, len(frame), 500):
                rows = []
                for name, at, size in frame[begin:begin + 500].itertuples(index=False):
                    if name != path:
                        if file is not None:
                            file.close()
                        path, file = name, input_file(name)
                    rows.append(parse_record(file.read_at(size, at)))
                yield pd.DataFrame(rows).astype({"page_id": "Int64", "refers_to": "Int64"})

    files = manifest.select("file", "at", "size")
    listed = stored(files.repartition(max(1, files.count()), "file")
                    .mapInPandas(places, "file string, at long, size long"), "listed")
    return (listed.repartitionByRange("file", "at").sortWithinPartitions("file", "at")
            .mapInPandas(records, "page_id long, record_type string, payload binary, "
                         "payload_bytes long, payload_digest string, refers_to long"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all crawled pages, index them, and describe what the archives hold."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    folder = work_dir(spark, "archives")
    manifest = write_index(write_archives(pages, folder), folder)
    return read_captures(manifest).select("page_id", "payload_bytes", "payload_digest",
                                          "record_type", "refers_to")
