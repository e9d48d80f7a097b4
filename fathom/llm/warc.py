"""Web archives (WARC, one gzip member a record): writing pages and splittable reading.

A gzip file of many members can be read from the middle: a task that owns a byte range looks
for the gzip magic number, accepts a candidate only if it inflates to a WARC header, and from
there on follows members end to end. A record belongs to the range in which it starts, so
each one is read once, whatever the ranges.

Files are opened with Arrow's file systems, in a folder that all executors share.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.session import Workspace

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 18
SPLIT_BYTES = 16 << 20
MOST_TASKS = 100_000
LEAST_REVISIT_BYTES = 100


def _record(page_id, url, payload: bytes, digest: str, refers_to, size: int, date: str) -> bytes:
    """One record: the page as an HTTP response, or for a revisit its HTTP header alone."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {size}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    target = "".join(c if " " < c < "\x7f" else "".join(f"%{b:02X}" for b in c.encode("utf-8", "replace"))
                     for c in url or "about:blank")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _writer(folder: str, date: str, most: int):
    """Write a task's rows to archives of its own; return the name and length of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, name, length = None, "", 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, length = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                record = _record(row["page_id"], row["url"], row["payload"] or b"", row["digest"],
                                 row["refers_to"], row["bytes"], date)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(record) + packer.flush()
                out.write(member)
                length += len(member)
                if length >= most:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "length": [length]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "length": [length]})
    return run


def write_archives(pages: DataFrame, folder: str, work: Workspace, archive_bytes: int = 1 << 30) -> DataFrame:
    """Write a record per row of `pages` (page_id, url, html); return (path, length) of the archives.

    Of rows with equal payloads of at least 100 bytes, the one with the smallest page_id is a
    response and the others revisit it, without the payload; smaller payloads are always
    responses. Rows that repeat the smallest page_id are responses too. A null html is an
    empty payload, a null url about:blank. Only archives of finished tasks are listed.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256)).withColumn("bytes", F.octet_length("html"))
    firsts = work.table(
        pages.where(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "firsts")
    decided = pages.join(firsts, "digest", "left").select(
        "page_id", "url", "digest", "bytes",
        F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to"),
        "html").withColumn("payload", F.when(F.col("refers_to").isNull(), F.encode("html", "utf-8")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return work.table(decided.drop("html").mapInArrow(_writer(folder, date, archive_bytes),
                                                      "path string, length long"), "archives")


def _member(read, position: int) -> tuple[bytes, int] | None:
    """Inflate the member at `position` if it is a WARC record: its bytes and where it ends."""
    unpack = zlib.decompressobj(31)
    parts, checked, at = [], False, position
    while not unpack.eof:
        data = read(at, READ_BYTES)
        if not data:
            return None
        try:
            parts.append(unpack.decompress(data))
        except zlib.error:
            return None
        at += len(data)
        if not checked and (found := b"".join(parts)):
            if not found.startswith(b"WARC/"[:len(found)]):
                return None
            checked = len(found) >= 5
    return (b"".join(parts), at - len(unpack.unused_data)) if checked else None


def _next_magic(read, position: int, end: int) -> int | None:
    """Where the next gzip magic number before `end` starts."""
    while position < end:
        data = read(position, READ_BYTES, len(MAGIC))
        if (k := data.find(MAGIC)) >= 0:
            return position + k if position + k < end else None
        if len(data) < len(MAGIC):
            return None
        position += len(data) - len(MAGIC) + 1
    return None


def records_in_range(file, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """(offset, bytes) of the records that start in start:end of an open archive."""
    kept: list = [0, b""]

    def read(at: int, size: int, least: int = 1) -> bytes:
        """Bytes from `at` on; fewer than `least` only at the end of the file."""
        if not kept[0] <= at <= kept[0] + len(kept[1]) - least:
            file.seek(at)
            kept[:] = at, file.read(size)
        return kept[1][at - kept[0]:]

    position: int | None = _next_magic(read, start, end)
    while position is not None and position < end:
        if (found := _member(read, position)) is None:
            position = _next_magic(read, position + 1, end)
        else:
            yield position, found[0]
            position = found[1]


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC fields, the HTTP fields (names in lower case) and the payload of a record."""
    def fields(head: bytes) -> dict[str, str]:
        pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        return {name.strip().lower(): value.strip() for name, _, value in pairs}
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = fields(head)
    block = rest[:int(warc.get("content-length", 0))]
    if not warc.get("content-type", "").startswith("application/http"):
        return warc, {}, block
    http, _, payload = block.partition(b"\r\n\r\n")
    return warc, fields(http), payload


def _reader(ranges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ranges:
        for path, start, end in zip(*(c.to_pylist() for c in batch.columns)):
            store, name = FileSystem.from_uri(path)
            rows, held = [], 0
            with store.open_input_file(name) as file:
                for offset, record in records_in_range(file, start, end):
                    warc, http, payload = parse_record(record)
                    rows.append((path, offset, list(warc.items()), list(http.items()), payload))
                    held += len(payload)
                    if held > 4 << 20 or len(rows) >= 2000:
                        yield _as_batch(rows)
                        rows, held = [], 0
            if rows:
                yield _as_batch(rows)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    pairs = pa.map_(pa.string(), pa.string())
    kinds = [pa.string(), pa.int64(), pairs, pairs, pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=["path", "offset", "warc", "http", "payload"])


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of `archives` (path, length): path, offset, warc and http fields, payload.

    Long archives are cut into byte ranges that tasks read on their own. Bytes that are no
    record, such as a damaged member, are passed over.
    """
    ranges = archives.select("path", "length", F.explode(F.sequence(
        F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))).alias("start"))
    ranges = ranges.select("path", "start", F.least(F.col("start") + split_bytes, "length").alias("end"))
    tasks = min(ranges.count(), MOST_TASKS)
    return ranges.repartition(max(1, tasks)).mapInArrow(
        _reader, "path string, offset long, warc map<string,string>, http map<string,string>, payload binary")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages, read the archives back and describe each record.

    Per row of `pages` (page_id, url, html): page_id, payload_bytes and payload_digest (SHA-256
    in hex) of the full payload, record_type (response or revisit) and refers_to, the page_id
    of the response that a revisit stands for. An empty table gives an empty result.
    """
    spark = pages.sparkSession
    with Workspace(spark, "warc") as work:
        archives = write_archives(pages, work.folder("archives"), work)
        name = lambda field: F.expr(f"try_cast(regexp_extract(warc['{field}'], '<urn:page:(-?[0-9]+)>', 1) as long)")
        response = F.col("warc")["warc-type"] == "response"
        records = read_archives(archives).select(
            name("warc-record-id").alias("page_id"),
            F.when(response, F.octet_length("payload").cast("long"))
            .otherwise(F.col("http")["content-length"].cast("long")).alias("payload_bytes"),
            F.when(response, F.sha2("payload", 256))
            .otherwise(F.substring_index(F.col("warc")["warc-payload-digest"], ":", -1)).alias("payload_digest"),
            F.col("warc")["warc-type"].alias("record_type"),
            name("warc-refers-to").alias("refers_to"))
        return work.table(records, "pages", keep=True)
