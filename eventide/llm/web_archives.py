"""Web archives (WARC 1.1): pages written as compressed records, and read back by byte ranges.

In a ``.warc.gz`` file every record is a gzip member of its own, so a file can be read from the middle.  Files are
cut into ranges, and a task looks in its range for the bytes that open a member.  Such bytes can also turn up
inside one, so a candidate counts only if it unpacks to the start of a WARC record.  A record belongs to the
range in which it starts, however far it reaches.

A stored page can itself be an archive, whose members look as genuine as any.  So the ranges are walked once to see
how far their records reach, and only then read: each from where the last record of the ranges before it ends.

Archives are opened by ``pyarrow``, which knows local and mounted folders, S3, Google Cloud Storage and HDFS.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import scratch_path
from eventide.sources.tables import read_table

MAGIC = b"\x1f\x8b\x08"
#: Bytes of an archive that one task reads.
RANGE_BYTES = 64_000_000
#: Payloads from this size on are stored once; later copies only refer to them.
COPIED_FROM = 1000
PAGE_ID = "urn:page:"

RECORD = ("path string, offset long, record_id string, record_type string, url string, refers_to string, "
          "payload_bytes long, payload_digest string, payload binary")
RECORD_TYPES = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()),
                          ("url", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
                          ("payload_digest", pa.string()), ("payload", pa.binary())])


def pack_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One page as a gzip member; with ``refers_to`` it is a revisit, which keeps the headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": None if refers_to is None else f"<{PAGE_ID}{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` of every row as a record to the archives of a new folder.

    The payload is the html in UTF-8; a null one is empty.  Of equal payloads of ``COPIED_FROM`` bytes or more the
    page with the largest id is a response, the others are revisits of it.  Characters that an address cannot have
    are percent-encoded; a null one is left out.  Other columns are not read.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    copied = (
        payloads.where(F.octet_length("payload") >= COPIED_FROM).groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    records = payloads.join(copied, "digest", "left").withColumn("refers_to", F.expr("nullif(refers_to, page_id)"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to")]
            members = [pack_record(*(x.as_py() for x in row), date) for row in zip(*columns)]
            # The text writer ends each row with a zero byte, and so does a member of under 16 MB.  After longer
            # ones the zero is padding, which gzip allows.
            yield pa.RecordBatch.from_pydict({"member": pa.array([m.removesuffix(b"\0") for m in members], pa.binary())})

    packed = records.mapInArrow(pack, "member binary")
    packed.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(folder)


class _Bytes:
    """Random access to the bytes of a file, some at a time."""

    SIZE = 1 << 20

    def __init__(self, path: str):
        scheme, _, rest = path.partition(":")
        if scheme == "file":
            self.file = fs.LocalFileSystem().open_input_file("/" + rest.lstrip("/"))
        else:
            system, name = fs.FileSystem.from_uri(quote(path, safe=":/@"))
            self.file = system.open_input_file(name)
        self.begin, self.held = 0, b""

    def at(self, place: int, size: int) -> bytes:
        """Up to ``size`` bytes from a place on; fewer only at the end of the file."""
        if not self.begin <= place <= self.begin + len(self.held) - size:
            self.file.seek(place)
            self.begin, self.held = place, self.file.read(max(size, self.SIZE))
        return self.held[place - self.begin : place - self.begin + size]

    def find(self, place: int, end: int) -> int:
        """The next place before ``end`` where a member may start, or ``end``."""
        while place < end:
            some = self.at(place, min(self.SIZE, end - place + len(MAGIC) - 1))
            found = some.find(MAGIC)
            if found >= 0:
                return place + found
            place += max(1, len(some) - len(MAGIC) + 1)
        return end

    def unpack(self, place: int, keep: bool) -> tuple[bytes, int] | None:
        """The record in the member at a place, and where the member ends; None if there is none, or a damaged one."""
        unzip, out, at, checked = zlib.decompressobj(31), [], place, False
        try:
            while not unzip.eof:
                some = self.at(at, 1 << 14)
                if not some:
                    return None
                out.append(unzip.decompress(some))
                at += len(some)
                if not checked and (unzip.eof or sum(map(len, out)) >= 5):
                    if b"".join(out)[:5] != b"WARC/":
                        return None
                    checked = True
                if checked and not keep:
                    out = []
        except zlib.error:
            return None
        return b"".join(out), at - len(unzip.unused_data)


def _members(path: str, begin: int, end: int, keep: bool = True) -> Iterator[tuple[int, bytes, int]]:
    """Place, content and end of every record that starts in a range of a file."""
    source, at = _Bytes(path), begin
    while at < end:
        found = source.unpack(at, keep) if source.at(at, len(MAGIC)) == MAGIC else None
        if found:
            yield at, *found
            at = found[1]
        else:
            at = source.find(at + 1, end)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse_record(content: bytes) -> dict:
    """The columns of one record.  An HTTP message's payload is what follows its headers; a revisit has none."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = fields.get("content-length", "")
    payload, size = rest[: int(length)] if length.isdigit() else rest, None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = _fields(http).get("content-length", "")
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "")
    if kind == "revisit":
        sha1 = digest.removeprefix("sha1:")
        digest = base64.b32decode(sha1).hex() if digest.startswith("sha1:") and len(sha1) == 32 else digest or None
        payload, size = None, int(size) if size and size.isdigit() else None
    else:
        digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
    uri = lambda name: fields[name].strip("<>") if name in fields else None
    return {"record_id": uri("warc-record-id"), "record_type": kind, "url": uri("warc-target-uri"), "refers_to": uri("warc-refers-to"),
            "payload_bytes": size, "payload_digest": digest, "payload": payload}


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES, payloads: bool = True) -> DataFrame:
    """Every record of the gzip-compressed archives in a folder, whoever wrote them.

    Returns ``path`` and ``offset`` of the record, ``record_id``, ``record_type``, ``url``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` (SHA-1 in hexadecimal; a revisit's are those of the page it refers to,
    as its headers give them), and ``payload`` (null for revisits, or if not asked for).  Damaged records are
    passed over.  A folder without records gives an empty table.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "length")
    starts = F.explode(F.expr(f"sequence(0L, length - 1, {range_bytes}L)")).alias("begin")
    ranges = files.select("path", "length", starts).select("path", "begin", F.least("length", F.col("begin") + range_bytes).alias("end"))
    tasks = max(1, ranges.count())

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reach = [max((m[2] for m in _members(p.as_py(), b.as_py(), e.as_py(), keep=False)), default=b.as_py())
                     for p, b, e in zip(*(batch[c] for c in ("path", "begin", "end")))]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("path", "begin", "end")), pa.array(reach, pa.int64())],
                                             names=["path", "begin", "end", "reach"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, begin, end in zip(*(batch[c].to_pylist() for c in ("path", "begin", "end"))):
                held, size = [], 0
                for place, content, _ in _members(path, begin, end):
                    row = {"path": path, "offset": place, **parse_record(content)}
                    held.append(row if payloads else {**row, "payload": None})
                    size += len(content) if payloads else 1000
                    if size > 16_000_000:
                        yield pa.RecordBatch.from_pylist(held, RECORD_TYPES)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, RECORD_TYPES)

    walked = ranges.repartition(tasks).mapInArrow(walk, "path string, begin long, end long, reach long")
    earlier = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    owned = walked.select("path", F.greatest("begin", F.max("reach").over(earlier)).alias("begin"), "end").where("begin < end")
    return owned.repartition(tasks).mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record in the archives tells: size and digest of its html, and which page it is a copy of."""
    folder = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    page = lambda column: F.expr(f"try_cast(substr({column}, {len(PAGE_ID) + 1}) as long)")
    return read_archives(spark, folder, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
