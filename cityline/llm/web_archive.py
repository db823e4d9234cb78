"""Write pages as a web archive (WARC) with a two-level capture index, and read them back through it.

Every task writes one archive, a gzip member for each record, and returns where each record lies.
These captures are sorted by host (its parts reversed), path, id and full address, and written as compressed blocks
of ``BLOCK_LINES`` lines; a sparse directory keeps the first key of each block. A lookup finds the block
in the directory by binary search, the line in the block likewise, and reads only that range of the archive.

Payloads of ``LEAST_SHARED`` bytes or more are stored once: the page with the largest id is the response and
its equals are revisits that refer to it. A null page counts as empty, a null address has an empty key, and
a null id is written as ``-``. Ids are text inside the archive, so that a null among them changes no other.
Every input row gives one record. Files of a task that was lost stay unread: only returned captures are indexed.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache, partial
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_LINES = 3000
TASK_BYTES = 8_000_000  # compressed records that one task reads back
LEAST_SHARED = 1000
CAPTURE = "key string, page string, address string, file string, offset long, length long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def url_key(url: str | None) -> str:
    """``http://www.example.com/a`` as ``com,example,www)/a``: pages of a host, and hosts of a domain, sort together."""
    rest = (url or "").split("://", 1)[-1].partition("#")[0]
    cut = min((rest.find(c) for c in "/?" if c in rest), default=len(rest))
    host = rest[:cut].rpartition("@")[2].lower()
    return quote(",".join(reversed(host.split("."))) + ")" + rest[cut:], safe="%/?&=,;:+!*'()@$~[]") if rest else ""


def _address(url: str | None) -> str:
    """The whole address in one word; no two addresses have the same."""
    return "-" if url is None else "=" + quote(url, safe="/?&=,;:+!*'()@$~[]#")


def _page() -> Column:
    return F.coalesce(F.col("page_id").cast("string"), F.lit("-"))


def _record(row, stamp: str) -> bytes:
    """One WARC record: headers, then the HTTP response, whose body a revisit leaves out."""
    payload = (row.html or "").encode("utf-8", "surrogatepass")
    revisit = row.refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{row.page}>",
        "WARC-Date": stamp,
        "WARC-Target-URI": quote(row.url or "", safe="%/?#&=,;:+!*'()@$~[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row.digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{row.refers_to}>"
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + body + b"\r\n\r\n"


def _write_archive(folder: str, stamp: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    store, path = fs.FileSystem.from_uri(folder)
    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        for rows in batches:
            found = []
            for row in rows.itertuples():
                data = gzip.compress(_record(row, stamp), 1)
                out.write(data)
                found.append((url_key(row.url), row.page, _address(row.url), name, at, len(data)))
                at += len(data)
            yield pd.DataFrame(found, columns=["key", "page", "address", "file", "offset", "length"])


def _write_index(folder: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    store, path = fs.FileSystem.from_uri(folder)
    name, at, held, found = f"{uuid.uuid4().hex}.cdx.gz", 0, [], []
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:

        def block() -> None:
            nonlocal at, held
            data = gzip.compress("\n".join(held[:BLOCK_LINES]).encode())
            out.write(data)
            found.append((held[0].rsplit(" ", 3)[0], name, at, len(data)))
            at, held = at + len(data), held[BLOCK_LINES:]

        for rows in batches:
            held += [f"{r.key} {r.page} {r.address} {r.file} {r.offset} {r.length}" for r in rows.itertuples()]
            while len(held) >= BLOCK_LINES:
                block()
        if held:
            block()
    yield pd.DataFrame(found, columns=["first", "file", "offset", "length"])


def write_archive(pages: DataFrame, folder: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` of every row to the new folder ``folder``, which all executors share."""
    spark = pages.sparkSession
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{path}/archive")
    store.create_dir(f"{path}/index")
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", "html", F.sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    shared = pages.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    shared.where("n > 1").drop("n").write.parquet(f"{folder}/shared")
    pages = pages.join(spark.read.parquet(f"{folder}/shared"), "digest", "left")
    pages = pages.withColumn("refers_to", F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")).cast("string"))
    stamp = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(_page().alias("page"), "url", "html", "digest", "refers_to")
    pages.mapInPandas(partial(_write_archive, f"{folder}/archive", stamp), CAPTURE).write.parquet(f"{folder}/captures")
    order = ["key", "page", "address"]
    captures = spark.read.parquet(f"{folder}/captures").repartitionByRange(*order).sortWithinPartitions(*order)
    directory = captures.mapInPandas(partial(_write_index, f"{folder}/index"), "first string, file string, offset long, length long")
    directory.write.parquet(f"{folder}/directory")


def _parsed(data: bytes, page: str, url: str | None) -> tuple:
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    original = fields.get("WARC-Refers-To")
    page_id = None if page == "-" else int(page)
    return page_id, url, size, digest, fields["WARC-Type"], original and int(original[len("<urn:page:") : -1]), None if original else payload


def _look_up(folder: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    store, path = fs.FileSystem.from_uri(folder)
    open_file = lru_cache(maxsize=64)(lambda file: store.open_input_file(f"{path}/{file}"))

    def read(file: str, offset: int, length: int) -> bytes:
        source = open_file(file)
        source.seek(offset)
        return source.read(length)

    @lru_cache(maxsize=8)
    def lines(number: int) -> list[str]:
        _, file, offset, length = directory[number]
        return gzip.decompress(read(f"index/{file}", offset, length)).decode().split("\n")

    import pyarrow.parquet as pq

    entries = pq.read_table(f"{path}/directory", filesystem=store).to_pandas().sort_values("first")
    directory = list(entries.itertuples(index=False, name=None))
    firsts = entries["first"].tolist()
    for wanted in batches:
        found = []
        for page, url in zip(wanted["page"], wanted["url"], strict=True):
            line = f"{url_key(url)} {page} {_address(url)}"
            number = max(0, bisect.bisect_left(firsts, line) - 1)
            while number < len(firsts) and firsts[number] <= line:
                block = lines(number)
                at = bisect.bisect_left(block, line)
                while at < len(block) and block[at].startswith(line + " "):
                    _, file, offset, length = block[at].rsplit(" ", 3)
                    found.append(_parsed(read(f"archive/{file}", int(offset), int(length)), page, url))
                    at += 1
                number += 1
            if len(found) >= 500:
                yield _frame(found)
                found = []
        yield _frame(found)


def _frame(found: list[tuple]) -> pd.DataFrame:
    made = pd.DataFrame(found, columns=[field.split()[0] for field in RECORD.split(", ")], dtype=object)
    return made.astype({"page_id": "Int64", "refers_to": "Int64"})


def read_captures(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """The records of the given ``url`` and ``page_id`` pairs; a pair that was captured twice gives two rows."""
    wanted = wanted.select(_page().alias("page"), "url").distinct()
    mean = spark.read.parquet(f"{folder}/captures").agg(F.avg("length")).first()[0] or 0
    parts = 1 + int(wanted.count() * mean / TASK_BYTES)
    ordered = wanted.repartitionByRange(parts, "url", "page").sortWithinPartitions("url", "page")
    return ordered.mapInPandas(partial(_look_up, folder), RECORD)
