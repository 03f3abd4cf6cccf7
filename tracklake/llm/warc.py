"""Web archives with a two-level index of captures.

``write_archives`` stores pages as WARC records, each gzipped on its own so
that one range read returns it.  A page whose payload equals that of a page
with a larger id becomes a short revisit record naming that page.

``build_index`` sorts the captures by URL key (the host reversed, so that a
site's pages are neighbours), writes them as compressed blocks, and keeps a
sparse directory with the first key of each block.  ``find_captures`` searches
the directory by bisection and reads only blocks that can hold a URL;
``read_records`` then fetches the records by their byte ranges.

Tasks write files under names of their own and report them with their results,
so files that a failed attempt leaves behind are never listed.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.tables import keep

RECORD = "key string, file string, offset long, length long"
FOUND = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def url_key(url: str | None) -> str:
    """Sort key of a URL: ``https://www.a.org/b?c`` gives ``org,a,www)/b?c``; an unusable URL is its own key."""
    try:
        parts = urlsplit(url or "")
    except ValueError:
        return url
    host = ",".join(reversed((parts.hostname or "").split(".")))
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def record(page_id: int, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzipped WARC record; a revisit keeps the HTTP header but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {target}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 5, mtime=0)


def parse(data: bytes) -> dict:
    """A record's fields, as ``read_records`` returns them."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(named["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    size = next(int(line[15:]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length:"))
    page = lambda name: int(named[name][10:-1]) if name in named and named[name] != "<urn:page:None>" else None
    revisit = named["WARC-Type"] == "revisit"
    return {
        "page_id": page("WARC-Record-ID"), "url": named["WARC-Target-URI"], "payload": None if revisit else payload,
        "payload_bytes": size, "payload_digest": named["WARC-Payload-Digest"][5:], "record_type": named["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
    }


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``); returns where each is.

    A null ``html`` is an empty payload, a null ``url`` an empty one.  Of equal
    payloads of at least ``min_revisit_bytes``, that with the largest
    ``page_id`` is stored, and so are its repeated rows; the others refer to it.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), payload.alias("html"))
    pages = pages.withColumn("sum", F.sha1(F.col("html").cast("binary")))
    equal = pages.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sum").agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
    rows = pages.join(equal.where("n > 1").drop("n"), "sum", "left")
    rows = rows.select("page_id", "url", "html", F.when(F.col("page_id") < F.col("last"), F.col("last")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _place(folder)
        store.create_dir(base)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                found = []
                for page_id, url, html, refers_to in zip(*batch.columns):
                    data = record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py(), date)
                    out.write(data)
                    found.append({"key": url_key(url.as_py()), "file": name, "offset": at, "length": len(data)})
                    at += len(data)
                yield pa.RecordBatch.from_pylist(found, pa.schema([("key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))

    return keep(rows.mapInArrow(write, RECORD), "captures")


def build_index(captures: DataFrame, folder: str, block: int = 3_000) -> DataFrame:
    """Write sorted, compressed blocks of ``block`` captures; returns the directory, one row per block."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _place(folder)
        store.create_dir(base)
        name, at, held = f"{uuid.uuid4().hex}.idx", 0, []
        schema = pa.schema([("first", pa.string()), ("last", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in (*batches, None):
                held += [] if batch is None else [list(row.values()) for row in batch.to_pylist()]
                found = []
                while len(held) >= block or batch is None and held:
                    lines, held = held[:block], held[block:]
                    data = gzip.compress("\n".join(map(json.dumps, lines)).encode(), 5, mtime=0)
                    out.write(data)
                    found.append({"first": lines[0][0], "last": lines[-1][0], "file": name, "offset": at, "length": len(data)})
                    at += len(data)
                yield pa.RecordBatch.from_pylist(found, schema)

    ordered = captures.orderBy("key", "file", "offset")
    return keep(ordered.mapInArrow(write, "first string, last string, file string, offset long, length long"), "capture_blocks")


def find_captures(urls: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """Captures of every distinct ``url``, found through the index.

    The directory has one entry for thousands of captures and goes to every task.
    """
    entries = sorted(map(tuple, directory.collect()))
    firsts, lasts = [e[0] for e in entries], [e[1] for e in entries]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _place(folder)
        open_block, lines, keys = None, [], []
        schema = pa.schema([("key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
        found: list[list] = []
        for key in (key for batch in batches for key in batch.column(0).to_pylist()):
            for k in range(bisect_left(lasts, key), bisect_right(firsts, key)):
                if k != open_block:
                    with store.open_input_file(f"{base}/{entries[k][2]}") as file:
                        data = file.read_at(entries[k][4], entries[k][3])
                    open_block, lines = k, [json.loads(line) for line in gzip.decompress(data).split(b"\n")]
                    keys = [line[0] for line in lines]
                found += lines[bisect_left(keys, key):bisect_right(keys, key)]
                if len(found) > 5_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
                    found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    def to_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([url_key(u) for u in batch.column(0).to_pylist()], pa.string())], ["key"])

    asked = urls.select("url").distinct().mapInArrow(to_keys, "key string").distinct()
    return asked.orderBy("key").mapInArrow(find, RECORD)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Fetch captures by byte range, each archive's in order; a revisit has no payload of its own."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _place(folder)
        name, file = None, None
        types = {"payload": pa.binary(), "url": pa.string(), "payload_digest": pa.string(), "record_type": pa.string()}
        schema = pa.schema([(c.split()[0], types.get(c.split()[0], pa.int64())) for c in FOUND.split(", ")])
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                found = []
                for row in batch.slice(at, 500).to_pylist():
                    if row["file"] != name:
                        name, file = row["file"], store.open_input_file(f"{base}/{row['file']}")
                    found.append(parse(file.read_at(row["length"], row["offset"])))
                yield pa.RecordBatch.from_pylist(found, schema)

    span = F.floor(F.col("offset") / (64 << 20))
    return captures.repartition("file", span).sortWithinPartitions("file", "offset").mapInArrow(read, FOUND)
