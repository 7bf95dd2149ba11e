"""WARC archives of web pages with an index that comes first.

Every task writes its pages into one archive, each record compressed on its own, and reports where it
put them: file, offset, length, URL and digest.  That index is the table to work with.  Records are
chosen there, and their byte ranges are then sorted and read together where they are close, so a
selection costs about what it contains and not what the archives contain.

Pages with the same payload are stored once; the others are ``revisit`` records that name the first.
"""

from __future__ import annotations

import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.tables import stored
from tidelake.workspace import new_run_dir

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]
)
RECORD = pa.schema(
    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("html", pa.string())]
)


def record_id(page_id: int) -> str:
    """A URN that holds the page's id: a version 8 UUID of its 64 bits."""
    bits = page_id % 2**64
    return uuid.UUID(int=(bits >> 16) << 80 | 0x8 << 76 | 0x2 << 62 | bits & 0xFFFF).urn


def page_of(urn: str) -> int:
    value = uuid.UUID(urn).int
    bits = (value >> 80) << 16 | value & 0xFFFF
    return bits - 2**64 if bits >= 2**63 else bits


def header_value(text: str | None) -> str:
    """A value that cannot end its line: blanks and control characters are percent-encoded."""
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in text or "")


def record(page_id: int, url: str | None, digest: str, size: int, first: int | None, html: bytes | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that refers to page ``first``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (html or b"") if first is None else http
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <{record_id(page_id)}>",
        "WARC-Date: 1970-01-01T00:00:00Z",  # the table has no time of capture
        f"WARC-Target-URI: {header_value(url)}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first is not None:
        lines += [f"WARC-Refers-To: <{record_id(first)}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORD`` from one record's bytes; a revisit has no html."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(next(x for x in http.decode().split("\r\n") if x.startswith("Content-Length: ")).split(": ")[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and len(payload) != size:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": page_of(fields["WARC-Record-ID"].strip("<>")),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": page_of(fields["WARC-Refers-To"].strip("<>")) if revisit else None,
        "url": fields["WARC-Target-URI"],
        "html": None if revisit else payload.decode(),
    }


def _gzip(data: bytes) -> bytes:
    member = zlib.compressobj(4, zlib.DEFLATED, 31)
    return member.compress(data) + member.flush()


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pafs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        # A task that is tried again writes a file of its own; only the one that ends is indexed.
        task = TaskContext.get()
        name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{uuid.uuid4().hex[:8]}.warc.gz"
        offset, out = 0, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                digest = b32encode(bytes.fromhex(row["sha1"])).decode()
                html = row["html"].encode() if row["html"] is not None else None
                data = _gzip(record(row["page_id"], row["url"], digest, row["size"], row["first"], html))
                out.write(data)
                rows.append({"page_id": row["page_id"], "url": row["url"], "digest": digest, "file": name, "offset": offset, "length": len(data)})
                offset += len(data)
            yield pa.RecordBatch.from_pylist(rows, schema=INDEX)
        if out:
            out.close()

    return run


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write one record for each page into WARC files in ``folder`` and return their index.

    ``folder`` is a URI that all executors reach.  The index has page_id, url, digest (base32 SHA-1 of
    the payload), file, offset and length.  Of pages with equal payloads of at least ``min_bytes``
    bytes the one with the smallest page_id is stored whole.  A null html is an empty payload and a
    null url an empty one; a page_id that comes twice gives two records; an empty table writes nothing
    and other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    sized = pages.select("page_id", "url", F.sha1(payload).alias("sha1"), F.length(payload).cast("long").alias("size"))
    marks = stored(sized.select("page_id", "sha1", "size").distinct(), "payloads")
    firsts = stored(marks.where(F.col("size") >= min_bytes).groupBy("sha1", "size").agg(F.min("page_id").alias("first")), "first-payloads")
    revisits = marks.join(firsts, ["sha1", "size"]).where("page_id != first").select("page_id", "sha1", "first")
    named = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    named = named.withColumn("size", F.length(F.col("html").cast("binary")).cast("long"))
    rows = named.join(revisits, ["page_id", "sha1"], "left").withColumn("html", F.when(F.col("first").isNull(), F.col("html")))
    written = rows.select("page_id", "url", "sha1", "size", "first", "html").mapInArrow(_write(folder), "page_id long, url string, digest string, file string, offset long, length long")
    return stored(written, "warc-index")


def _read(folder: str, gap: int, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pafs.FileSystem.from_uri(folder)
        name, file = None, None

        def fetch(spans: list[tuple[int, int]]) -> pa.RecordBatch:
            start = spans[0][0]
            data = file.read_at(sum(spans[-1]) - start, start)
            records = [parse_record(zlib.decompress(data[at - start : at - start + length], 31)) for at, length in spans]
            return pa.RecordBatch.from_pylist(records, schema=RECORD)

        spans: list[tuple[int, int]] = []
        for batch in batches:
            for of, offset, length in zip(*(batch.column(k).to_pylist() for k in range(3))):
                far = spans and (of != name or offset > sum(spans[-1]) + gap or offset + length - spans[0][0] > most)
                if far:
                    yield fetch(spans)
                    spans = []
                if of != name:
                    if file:
                        file.close()
                    name, file = of, store.open_input_file(f"{path}/{of}")
                spans.append((offset, length))
        if spans:
            yield fetch(spans)
        if file:
            file.close()

    return run


def read_records(
    index: DataFrame, folder: str, gap: int = 1 << 16, most: int = 1 << 22, task_bytes: int = 1 << 26
) -> DataFrame:
    """Read the records that ``index`` names, whole or any selection of its rows.

    Ranges of one file are read in order; those up to ``gap`` bytes apart are one read, of at most
    ``most`` bytes unless a single record is longer.  A task reads about ``task_bytes``, or less while that
    would leave others idle.  Returns page_id, payload_bytes, payload_digest,
    record_type, refers_to, url and html (null for revisits, whose payload is that of refers_to).
    """
    # The index is small beside what it names, so the number of tasks follows the bytes to be read.
    total = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-total // task_bytes))
    spans = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, html string"
    return spans.mapInArrow(_read(folder, gap, most), schema)


def archive_folder(pages: DataFrame) -> str:
    """A fresh folder for archives in the cluster's shared storage, as a URI."""
    path = new_run_dir(pages.sparkSession, "warc")
    return path if "://" in path or path.startswith("file:") else f"file://{path}"
