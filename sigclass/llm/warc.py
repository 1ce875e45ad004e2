"""Web archives: writing pages as WARC records, and reading damaged archives.

Every record is a gzip member of its own. A page whose payload an earlier page
has is written as a *revisit* that refers to it. The reader checks each member
and record; where a check fails it searches for the next place at which a valid
one starts, goes on from there, and reports the bytes it had to skip.
"""

from __future__ import annotations

import gzip
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from typing import NamedTuple

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigclass.llm.tables import written

#: An archive is closed once it has so many bytes, as readers hold it whole.
ARCHIVE_BYTES = 16 << 20
DATE = "2026-01-01T00:00:00Z"
VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
FOUND = (
    "archive string, position long, size long, status string, record_id string, record_type string, "
    "target string, refers_to string, payload_bytes long, payload_digest string, payload binary"
)


class Record(NamedTuple):
    end: int
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record_bytes(record_id: str, target: str, payload: bytes, refers_to: str | None = None, date: str = DATE) -> bytes:
    """One WARC record holding an HTTP response; a revisit, without the payload, if
    ``refers_to`` names the record that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (b"" if refers_to else payload)
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", target),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        headers |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least: int = 0) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to archives in ``folder``.

    Of rows with equal payloads of at least ``least`` bytes, the one with the
    smallest page_id becomes the response and the others revisits of it; of
    repeated rows, one. NULL html is an empty payload. Rows without page_id come
    last. The folder must be one that all executors
    can write to. A task that runs again replaces the archives it wrote before.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = written(
        pages.select("page_id", "url", html.alias("payload"), F.sha1(html).alias("sha1"), F.monotonically_increasing_id().alias("row")),
        "warc",
        compression="zstd",
    )
    place = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "row")
    # Written first: a join right on top of the aggregation could not split a frequent payload.
    firsts = written(rows.groupBy("sha1").agg(F.min(place).alias("first")), "warc")
    linked = rows.join(firsts, "sha1").select(
        "page_id", "url", "payload", "row", "first",
        ((F.col("first.row") != F.col("row")) & (F.length("payload") >= least)).alias("again"),
    )

    def save(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        held, size, count = [], 0, 0

        def close() -> None:
            name = f"{path}/pages-{task.partitionId():05d}-{count:05d}.warc.gz"
            own = f"{path}/_{task.taskAttemptId()}-{count}"
            with system.open_output_stream(own, compression=None) as out:
                out.write(b"".join(held))
            system.move(own, name)

        for batch in batches:
            for page_id, url, payload, row, first, again in batch.itertuples(index=False):
                name = _name(page_id, row)
                record = record_bytes(name, url or name, payload, _name(first["page_id"], first["row"]) if again else None)
                held.append(gzip.compress(record, 6, mtime=0))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    close()
                    held, size, count = [], 0, count + 1
        if held:
            close()
            count += 1
        yield pd.DataFrame({"archives": [count]})

    spark = pages.sparkSession
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs_path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(fs_path)
    linked.sortWithinPartitions("row").mapInPandas(save, "archives long").agg(F.sum("archives")).collect()


def _name(page_id, row: int) -> str:
    """A record's id: unique, as several rows may share a page_id or have none."""
    return f"urn:page:{'' if pd.isna(page_id) else int(page_id)}:{row}"


def parse_record(data: bytes, start: int) -> Record | None:
    """The record at ``start``, or None if any check fails: version line, headers,
    length, closing lines, and the digest of a payload that is there."""
    if not VERSION.match(data, start) or (split := data.find(b"\r\n\r\n", start)) < 0:
        return None
    lines = data[start:split].split(b"\r\n")[1:]
    names = [line.partition(b":")[0].lower() for line in lines if line.lower()[:18] != b"warc-concurrent-to"]
    if len(set(names)) < len(names) or not all(b":" in line for line in lines):
        return None  # the headers of two records run into each other
    headers = _fields(data[start:split])
    length = headers.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,18}", length):
        return None
    end = split + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    head, _, payload = data[split + 4 : end].partition(b"\r\n\r\n")
    claimed = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and claimed.startswith("sha1:") and claimed[5:] != digest(payload):
        return None
    return Record(end + 4, headers, _fields(head), payload)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n")[1:])
    return {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, _, v in pairs}


def salvage(data: bytes) -> Iterator[tuple[int, int, Record | None]]:
    """position, size and record of all that an archive holds, in order; None stands
    for a gap of bytes that belong to no valid record. Archives may be compressed by
    member, plain, or a mixture; the text of a member is searched in the same way."""
    gap, at = 0, 0
    while at < len(data):
        if data.startswith(b"\x1f\x8b\x08", at):
            text, end = _member(data, at)
            records = [r for _, _, r in salvage(text)] if text is not None else []
            found = [r for r in records if r] and records
        else:
            record = parse_record(data, at)
            found, end = ([record], record.end) if record else (None, 0)
        if found:
            if gap < at:
                yield gap, at - gap, None
            for record in found:
                yield at, end - at, record
            at = gap = end
        else:
            at = min((x for x in (data.find(b"\x1f\x8b\x08", at + 1), data.find(b"WARC/", at + 1)) if x >= 0), default=len(data))
    if gap < len(data):
        yield gap, len(data) - gap, None


def _member(data: bytes, start: int) -> tuple[bytes | None, int]:
    """The text of the gzip member at ``start`` and where it ends; None if it is damaged."""
    reader, view, parts, at = zlib.decompressobj(31), memoryview(data), [], start
    try:
        while not reader.eof and at < len(data):
            parts.append(reader.decompress(view[at : at + 65536]))
            at += 65536
    except zlib.error:
        return None, start
    return (b"".join(parts), min(at, len(data)) - len(reader.unused_data)) if reader.eof else (None, start)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in ``folder`` (status 'record') and every stretch of
    bytes that could not be read ('gap'), with archive, position and size. Sizes and
    digests are those of the whole payload, for revisits as their records give them."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split(" ")[0] for c in FOUND.split(", ")]
        for batch in batches:
            for archive, content in zip(batch.path, batch.content):
                rows = []
                for position, size, record in salvage(content):
                    if record is None:
                        rows.append((archive, position, size, "gap") + (None,) * 7)
                        continue
                    get = record.headers.get
                    revisit = get("warc-type") == "revisit"
                    rows.append((
                        archive, position, size, "record", get("warc-record-id", "").strip("<>"), get("warc-type"), get("warc-target-uri"),
                        get("warc-refers-to", "").strip("<>") or None,
                        int(record.http.get("content-length", 0)) if revisit else len(record.payload),
                        get("warc-payload-digest", "").removeprefix("sha1:") if revisit else digest(record.payload),
                        record.payload if with_payload and not revisit else None,
                    ))
                yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").load(folder)
    return files.select("path", "content").mapInPandas(read, FOUND)
