"""WARC archives of web pages: a deterministic writer, and a reader.

Records are sorted by page id over ranges, one range for each task.  A task writes gzip members to
a temporary file, closes it when it reaches the wanted compressed size, and renames it to a name
that depends on its range and number only.  A task that runs again therefore replaces its files by
equal ones.  The manifest, a table of all files, is written last: an archive without it is not
complete.  Pages whose payload equals that of an earlier page become revisit records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RANGE_ROWS = 20_000
FILES = "file string, records long, bytes long, sha256 string"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _header(lines: dict[str, object], first: bytes) -> bytes:
    """A header block; NULL values are left out, and line ends inside a value become spaces."""
    rows = [f"{k}: {' '.join(str(v).splitlines())}".encode() for k, v in lines.items() if v is not None]
    return b"\r\n".join([first, *rows, b"", b""])


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str, number: int) -> bytes:
    """One record: an HTTP response, or a revisit with the response's headers and no payload."""
    digest = hashlib.sha256(payload).hexdigest()
    http = _header({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}, b"HTTP/1.1 200 OK")
    block = http + (payload if refers_to is None else b"")
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {url} {digest} {number}")
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "Page-Id": page_id,
        "Refers-To-Page-Id": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _header(header, VERSION) + block + b"\r\n\r\n"


def write_warc(
    pages: DataFrame,
    folder: str,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    least_repeat: int = 100,
    file_bytes: int = 64 << 20,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write ``pages`` as WARC files to a new ``folder`` that all executors share; return its manifest.

    Payloads are the pages' HTML in UTF-8 (NULL: empty).  Among equal payloads of ``least_repeat``
    bytes or more, the page with the smallest id is the response and the others revisit it; of
    repeated rows with that id, the first written is the response.  Pages without an id are never
    revisited and are written last.  Files are closed at about ``file_bytes`` of compressed size.
    """
    rows = pages.select(
        F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"),
    )
    digests = rows.where(F.length("payload") >= least_repeat).select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    repeats = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    repeats = repeats.where("n > 1 AND first IS NOT NULL").select("digest", "first")
    # Small rows that tell the writer, just before a page, which payloads to answer by which page.
    links = digests.join(repeats, "digest").select("page_id", "digest", "first").distinct()
    tasks = pages.count() // RANGE_ROWS + 1
    ranged = rows.unionByName(links, allowMissingColumns=True).repartitionByRange(tasks, F.asc_nulls_last("page_id"))
    order = [F.asc_nulls_last("page_id"), F.asc_nulls_last("digest"), F.asc("url"), F.asc("payload")]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        context = TaskContext.get()
        part, attempt = context.partitionId(), context.taskAttemptId()
        buffer, files, records = io.BytesIO(), [], 0
        current: int | None = -1
        earlier: dict[bytes, int] = {}  # payload digests of the current page id, and the pages they repeat
        answered: set[bytes] = set()  # those of them that this page id has a response for

        def close() -> None:
            nonlocal buffer, records
            if records:
                name, data = f"part-{part:06d}-{len(files):04d}.warc.gz", buffer.getvalue()
                with store.open_output_stream(f"{root}/.{name}.{attempt}.tmp", compression=None) as out:
                    out.write(data)
                store.move(f"{root}/.{name}.{attempt}.tmp", f"{root}/{name}")
                files.append((name, records, len(data), hashlib.sha256(data).hexdigest()))
            buffer, records = io.BytesIO(), 0

        for batch in batches:
            ids, firsts = batch["page_id"].astype("Int64"), batch["first"].astype("Int64")
            for page, link, body, digest, first in zip(ids, batch["url"], batch["payload"], batch["digest"], firsts, strict=True):
                page = None if pd.isna(page) else int(page)
                if page != current:
                    current, earlier, answered = page, {}, set()
                if body is None:
                    earlier[bytes(digest)] = int(first)
                    continue
                own = hashlib.sha256(body).digest()
                refers_to = earlier.get(own)
                if refers_to is not None and refers_to == page and own not in answered:
                    answered.add(own)
                    refers_to = None
                record = warc_record(page, link, bytes(body), refers_to, date, records)
                buffer.write(gzip.compress(record, 6, mtime=0))
                records += 1
                if buffer.tell() >= file_bytes:
                    close()
        close()
        yield pd.DataFrame(files, columns=["file", "records", "bytes", "sha256"])

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    manifest = ranged.sortWithinPartitions(*order).mapInPandas(write, FILES)
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(FILES).parquet(f"{folder}/manifest")


def _records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in an uncompressed stream."""

    def headers() -> dict[str, str]:
        lines = {}
        while (line := stream.readline().strip()):
            key, _, value = line.decode().partition(": ")
            lines[key] = value
        return lines

    while (first := stream.readline()):
        if first.strip() != VERSION:
            raise ValueError(f"not a WARC record: {first[:40]!r}")
        found = headers()
        block = stream.read(int(found["Content-Length"]))
        stream.read(4)
        yield found, block


def read_warc(folder: str, manifest: DataFrame) -> DataFrame:
    """The records of all files in ``manifest``, one row each, with payloads checked by their digests.

    Files are read as streams, so memory holds a record and not a file.  A revisit's payload is
    NULL; its size and digest are those of the page it stands for.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["file"]:
                rows = []
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for header, block in _records(io.BufferedReader(stream)):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest, kind = header["WARC-Payload-Digest"].removeprefix("sha256:"), header["WARC-Type"]
                        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged payload in {name}")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        page, refers = header.get("Page-Id"), header.get("Refers-To-Page-Id")
                        rows.append((
                            page and int(page), header.get("WARC-Target-URI"), size, digest, kind, refers and int(refers),
                            payload if kind == "response" else None,
                        ))
                        if len(rows) == 500:
                            yield _frame(rows)
                            rows = []
                yield _frame(rows)

    files = manifest.select("file")
    return files.repartition(max(files.count(), 1), "file").mapInPandas(read, RECORDS)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [c.split()[0] for c in RECORDS.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
