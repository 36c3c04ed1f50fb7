"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed by itself, so a record can be read by its offset. The index sorts
the captures by URL key (host reversed, then path) and stores them in compressed blocks. A sparse directory holds the
first key and the place of each block. A lookup searches the directory, reads one block or a few, and then only the
records it needs.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.llm.shared_files import RangeReader, full_uri, locate
from veil.sources.store import new_run_dir, write_and_reread

CAPTURE = "url_key string, page_id long, file string, offset long, length long"
DIRECTORY = "first_key string, last_key string, file string, offset long, length long, captures long"
PAGE = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "digest_matches boolean"
)


def url_key(url: Column) -> Column:
    """The host's parts in reverse order, then the rest without its fragment: `com,example,m)/a?b`. Keys of one host
    and of its subdomains sort together. A NULL or empty URL has the key `)`."""
    text = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(text, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#]*)", 1))
    rest = F.regexp_extract(text, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?#]*([^#]*)", 1)
    return F.concat(F.concat_ws(",", F.reverse(F.split(host, r"\."))), F.lit(")"), rest)


def _record(page_id: int, url: str, payload: bytes, digest: str, response: int, date: str) -> bytes:
    """One WARC record. A revisit has the HTTP head only; its payload is that of the response it refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = response != page_id
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        head["WARC-Refers-To"] = f"<urn:page:{response}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    body = http if revisit else http + payload
    lines = "".join(f"{k}: {v}\r\n" for k, v in {**head, "Content-Length": len(body)}.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:] if ": " in line)


def _parse(record: bytes) -> tuple:
    """A PAGE row from the bytes of one record. The digest of a response is made anew and compared."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(warc[name].removeprefix("<urn:page:").removesuffix(">"))
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = warc["WARC-Type"] == "revisit"
    same = None if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest
    size = int(_headers(http)["Content-Length"])
    refers_to = page("WARC-Refers-To") if revisit else None
    return page("WARC-Record-ID"), warc["WARC-Target-URI"], size, digest, warc["WARC-Type"], refers_to, same


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write a record for every row of `pages` (page_id, url, html) below `folder`; return the captures.

    Of pages with equal payloads, the one with the largest page_id is written as response and the others as revisits
    of it. A NULL html is an empty payload; a NULL url is empty. Further columns aren't read. Each task attempt writes
    a file of its own, and only files of finished tasks are listed among the captures.
    """
    spark = pages.sparkSession
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        "page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("digest", F.sha1("html"))
    repeated = rows.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).filter("n > 1")
    # Stored first, so the join knows its size and needn't shuffle the pages when few payloads repeat.
    repeated = write_and_reread(repeated.drop("n"), f"{folder}/repeated_payloads")
    linked = rows.join(repeated, "digest", "left").withColumn("response", F.coalesce("response", "page_id"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = locate(f"{folder}/archives")
        files.create_dir(path, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        at = 0
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            for frame in frames:
                captures = []
                for page_id, url, html, digest, response, key in frame.itertuples(index=False):
                    digest = base64.b32encode(bytes.fromhex(digest)).decode()
                    payload = html.encode("utf-8", "surrogatepass")
                    member = gzip.compress(_record(page_id, url, payload, digest, response, date), 5)
                    out.write(member)
                    captures.append((key, page_id, f"{folder}/archives/{name}", at, len(member)))
                    at += len(member)
                yield pd.DataFrame(captures, columns=["url_key", "page_id", "file", "offset", "length"])

    columns = ["page_id", "url", "html", "digest", "response", url_key(F.col("url")).alias("url_key")]
    return write_and_reread(linked.select(*columns).mapInPandas(write, CAPTURE), f"{folder}/captures")


def write_index(captures: DataFrame, folder: str, block_captures: int = 1000) -> DataFrame:
    """Sort the captures by URL key into compressed blocks below `folder`; return and store the block directory.

    Keys are dealt out by range and, within a key, by page, so a URL or host with many captures spreads over blocks
    and tasks.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = locate(f"{folder}/index")
        files.create_dir(path, recursive=True)
        name = f"captures-{uuid.uuid4().hex}.json.gz"
        at, waiting = 0, []
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:

            def flush(rows: list[list]) -> tuple:
                nonlocal at
                block = gzip.compress("\n".join(map(json.dumps, rows)).encode())
                out.write(block)
                at += len(block)
                return rows[0][0], rows[-1][0], f"{folder}/index/{name}", at - len(block), len(block), len(rows)

            for frame in frames:
                waiting += frame.values.tolist()
                full = len(waiting) // block_captures * block_captures
                blocks = [flush(waiting[i : i + block_captures]) for i in range(0, full, block_captures)]
                waiting = waiting[full:]
                yield pd.DataFrame(blocks, columns=DIRECTORY_COLUMNS)
            if waiting:
                yield pd.DataFrame([flush(waiting)], columns=DIRECTORY_COLUMNS)

    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return write_and_reread(ordered.mapInPandas(write, DIRECTORY), f"{folder}/directory")


DIRECTORY_COLUMNS = [column.split()[0] for column in DIRECTORY.split(", ")]


def _read_block(reader: RangeReader, file: str, offset: int, length: int) -> list[list]:
    return [json.loads(line) for line in gzip.decompress(reader.read(file, offset, length)).splitlines()]


def _read_records(reader: RangeReader, captures: list[list]) -> pd.DataFrame:
    """The records of captures, file by file in the order of their offsets."""
    places = sorted((file, offset, length) for _, _, file, offset, length in captures)
    rows = [_parse(gzip.decompress(reader.read(*place))) for place in places]
    return pd.DataFrame(rows, columns=PAGE_COLUMNS).astype({"refers_to": "Int64", "digest_matches": "boolean"})


PAGE_COLUMNS = [column.split()[0] for column in PAGE.split(", ")]


def look_up(urls: DataFrame, folder: str, tasks: int | None = None) -> DataFrame:
    """The archived pages of the given URLs (a column `url`): a row per capture, none for a URL without captures.

    A binary search in the stored directory finds the blocks that may hold a URL. Each such block is then read once, in one
    of `tasks` tasks, so a URL with very many captures spreads over tasks. A searching task holds the sparse directory, one
    entry per block of captures. A NULL URL finds the pages without URL.
    """
    folder = full_uri(urls.sparkSession, folder)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = locate(f"{folder}/directory")
        blocks = pq.read_table(path, filesystem=files).to_pandas().sort_values(["first_key", "last_key"])
        first, last = (blocks[c].to_numpy(object) for c in ("first_key", "last_key"))
        places = blocks[["file", "offset", "length"]]
        for frame in frames:
            keys = frame["key"].to_numpy(object)
            start, end = np.searchsorted(last, keys), np.searchsorted(first, keys, side="right")
            for some in np.array_split(np.arange(len(keys)), len(keys) // 1000 + 1):
                n = np.maximum(end[some] - start[some], 0)
                block = np.repeat(start[some] - np.cumsum(n) + n, n) + np.arange(n.sum())
                yield places.iloc[block].assign(key=np.repeat(keys[some], n))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = RangeReader()
        place, captures = None, {}
        for frame in frames:
            for wanted, keys in frame.groupby(["file", "offset", "length"], sort=False)["key"]:
                if wanted != place:
                    place, captures = wanted, {}
                    for capture in _read_block(reader, *wanted):
                        captures.setdefault(capture[0], []).append(capture)
                yield _read_records(reader, [c for key in keys for c in captures.get(key, [])])
        reader.close()

    keys = urls.select(url_key(F.col("url")).alias("key")).distinct()
    found = keys.mapInPandas(search, "file string, offset long, length long, key string")
    # Blocks are a few rows that stand for much reading, so the caller may set the number of tasks.
    spread = found.repartition(tasks, "file", "offset") if tasks else found.repartition("file", "offset")
    return spread.sortWithinPartitions("file", "offset").mapInPandas(read, PAGE)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive and index all pages below `folder`, and return the block directory."""
    folder = full_uri(pages.sparkSession, folder)
    return write_index(write_archives(pages, folder), folder)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole pages table, then look every page up by its URL and read it back from the archives."""
    pages, archive = spark.read.parquet(f"{folder}/pages.parquet"), new_run_dir(spark, "warc")
    blocks = archive_pages(pages, archive).count()
    return look_up(pages, archive, tasks=blocks // 4 + 1)
