"""WARC archives of web pages, and a two-level index to find single captures.

Each page is one gzip member of a ``.warc.gz`` file.  Pages with the same payload
share one response record; the others are revisits of it.  The index sorts captures
by reversed-host URL key into compressed blocks.  A sparse directory holds the first
key of each block, so a lookup is a binary search in the directory, another in each
block that can hold the key (mostly one), and a range read of the record.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote, urlsplit

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.storage import join_narrow, stored
from trafficlens.session import work_dir

#: Captures in an index block, and the most blocks that a directory lists; beyond that blocks grow.
BLOCK_CAPTURES = 3000
MOST_BLOCKS = 50_000

CAPTURE = "key string, file string, offset long, length long"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CONTROL = re.compile(r"[\x00-\x1f\x7f]")


def url_key(url: str | None, page: str | None) -> str:
    """Sort key of a capture: reversed host, then path and query, then the page's id.

    Control characters are percent-encoded, as tabs and line breaks part the fields and lines of a block.
    """
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
        query = f"?{parts.query}" if parts.query else ""
        where = f"{host}{port}){parts.path or '/'}{query}"
    except ValueError:  # not a URL
        where = f"){url}"
    return "\t".join(CONTROL.sub(lambda m: quote(m[0]), part) for part in (where, page or ""))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record that keeps the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{quote(page or '')}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        lines += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <urn:page:{quote(refers_to)}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of a record; fails when the payload does not match its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and _digest(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(name: str) -> str | None:
        return unquote(fields[name].removeprefix("<urn:page:").removesuffix(">")) or None if name in fields else None

    return {
        "page": page("WARC-Record-ID"),
        "payload_bytes": int(http.rpartition(b": ")[2]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload": payload.decode() if response else None,
    }


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a shared folder given as a URI or a plain path."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_bytes: int = 0,
    date: str | None = None,
) -> DataFrame:
    """Write one record for each page and return its captures ``(key, file, offset, length)``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest id is the response and the others revisit it; pages with the same id as the
    response are responses too.  A NULL page is an empty payload; NULL ids never
    name a response that others revisit.  A task that is run again writes a new
    file, and only files named in the captures belong to the archive.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"), F.unhex(F.sha1(html)).alias("digest")
    )
    same = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest")
    shared = same.agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    other = ~F.col("id").eqNullSafe(F.col("first"))
    marked = join_narrow(rows, stored(shared, "shared-payloads"), "digest", "left").select(
        F.col("id").cast("string"), "url", "html", F.when(other, F.col("first").cast("string"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, path = _open(f"{folder}/part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz")
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        with system.open_output_stream(path, compression=None) as out:
            for batch in itertools.chain([first], batches):
                captures = []
                for page, url, text, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    packer = zlib.compressobj(wbits=31)
                    member = packer.compress(_record(page, url, text.encode(), refers_to, date)) + packer.flush()
                    captures.append((url_key(url, page), path, out.tell(), len(member)))
                    out.write(member)
                if captures:
                    columns = [pa.array(c) for c in zip(*captures)]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "file", "offset", "length"])

    return stored(marked.mapInArrow(write, CAPTURE), "captures")


def build_index(captures: DataFrame, block_captures: int = BLOCK_CAPTURES) -> DataFrame:
    """Blocks ``(number, first, block)`` of sorted captures; ``first`` is the directory's key.

    Numbers rise with the keys.  Captures that share a key may fill several blocks.
    """
    size = max(block_captures, -(-captures.count() // MOST_BLOCKS))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = pd.DataFrame()
        for batch in itertools.chain(batches, [None]):
            waiting = waiting if batch is None else pd.concat([waiting, batch])
            while len(waiting) >= size or batch is None and len(waiting):
                block, waiting = waiting[:size], waiting[size:]
                lines = "\n".join(f"{k}\t{f}\t{o}\t{n}" for k, f, o, n in block.itertuples(index=False))
                yield pd.DataFrame({"first": [block["key"].iloc[0]], "block": [zlib.compress(lines.encode())]})

    # File and offset part the captures of one key, so that no task has to take them all.
    order = ["key", "file", "offset"]
    blocks = captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(pack, "first string, block binary")
    return stored(blocks.select(F.monotonically_increasing_id().alias("number"), "first", "block"), "capture-index")


def find_captures(index: DataFrame, keys: DataFrame) -> DataFrame:
    """Captures of the given ``key`` values: directory first, then every block that can hold the key.

    Those are the last block that begins with a smaller key and all that begin with the key itself.
    """
    directory = sorted(map(tuple, index.select("first", "number").collect()))
    shared = index.sparkSession.sparkContext.broadcast(([f for f, _ in directory], [n for _, n in directory]))

    @F.pandas_udf("array<long>")
    def blocks_of(keys: pd.Series) -> pd.Series:
        firsts, numbers = shared.value
        return pd.Series([numbers[max(0, bisect_left(firsts, k) - 1) : bisect_right(firsts, k)] for k in keys], dtype=object)

    def search(wanted: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(blocks):
            lines = zlib.decompress(blocks["block"].iloc[0]).decode().split("\n")
            for key in wanted["key"]:
                at = bisect_left(lines, key + "\t")
                while at < len(lines) and lines[at].startswith(key + "\t"):
                    found.append((key, *lines[at][len(key) + 1 :].split("\t")))
                    at += 1
        table = pd.DataFrame(found, columns=["key", "file", "offset", "length"])
        return table.astype({"offset": "int64", "length": "int64"})

    wanted = keys.select("key").distinct().select("key", F.explode(blocks_of("key")).alias("number"))
    return wanted.groupBy("number").cogroup(index.groupBy("number")).applyInPandas(search, CAPTURE)


def read_captures(captures: DataFrame) -> DataFrame:
    """Records at the given places, read by range, each file from front to back."""
    schema = "page string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload string"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, places in batch.groupby("file", sort=False):
                system, _ = _open(path)
                with system.open_input_file(path) as file:
                    rows = [
                        parse_record(zlib.decompress(file.read_at(n, at), wbits=31))
                        for at, n in zip(places["offset"], places["length"])
                    ]
                yield pd.DataFrame(rows)

    return captures.repartition("file").sortWithinPartitions("file", "offset").mapInPandas(read, schema)


def archive_folder(spark: SparkSession) -> str:
    """A fresh folder for archives among the session's shared files."""
    folder = work_dir(spark, "archives")
    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    return folder
