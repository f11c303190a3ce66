"""WARC records in ZIP packages: written by Spark, read back by byte ranges.

Each task writes one package with two stored (uncompressed) members: the WARC records and an
index of their places. Spark's text writer stores the bytes, so files are committed as for any
table and can lie in any store. It ends each row with a line break, and the format leaves room
for that: records end in one, and so do the index lines, the extra fields of member headers
and the package's comment.

The reader never unpacks anything. It reads the end of each package, the ZIP64 and central
directories found from there, and the index, and then only the bytes of each record.
"""

from __future__ import annotations

import struct
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from itertools import groupby
from urllib.parse import quote, urlparse
from zlib import crc32

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import materialize

RECORDS, INDEX = "archive/data.warc", "indexes/index.txt"
#: Records are read in tasks of about this many bytes.
READ_BLOCK = 16 << 20
#: An extra field of a private kind that holds one line break.
LINE_END = struct.pack("<HH", 0x4E4C, 1) + b"\n"
FOUR_GB = 0xFFFFFFFF
FOUND = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit of the page ``first`` with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first is None else b"")
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: {name(page_id)}",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}"] if url else []),
        f"WARC-Payload-Digest: sha1:{b32encode(sha1(payload).digest()).decode()}",
        *([f"WARC-Refers-To: {name(first)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if first is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class Member:
    """Headers of a stored member whose size is known only at its end."""

    def __init__(self, name: str, offset: int):
        self.name, self.offset, self.size, self.crc = name.encode(), offset, 0, 0

    def begin(self) -> bytes:
        return struct.pack("<IHHHHHIIIHH", 0x04034B50, 45, 0x0808, 0, 0, 0x21, 0, 0, 0, len(self.name), len(LINE_END)) + self.name + LINE_END

    def add(self, data: bytes) -> bytes:
        self.size, self.crc = self.size + len(data), crc32(data, self.crc)
        return data

    def end(self) -> bytes:
        sizes = "QQ" if self.size >= FOUR_GB else "II"
        return struct.pack("<II" + sizes, 0x08074B50, self.crc, self.size, self.size)

    def entry(self) -> bytes:
        """Its row in the central directory, with sizes and offset in a ZIP64 field."""
        extra = struct.pack("<HHQQQ", 1, 24, self.size, self.size, self.offset)
        head = (0x02014B50, 45, 45, 0x0808, 0, 0, 0x21, self.crc, FOUR_GB, FOUR_GB, len(self.name), len(extra), 0, 0, 0, 0, FOUR_GB)
        return struct.pack("<IHHHHHHIIIHHHHHII", *head) + self.name + extra


def package(records: Iterator[tuple[int | None, bytes]]) -> Iterator[bytes]:
    """The bytes of a package, in pieces that end in a line break."""
    data = Member(RECORDS, 0)
    at = len(head := data.begin())
    yield head
    places = []
    for page_id, content in records:
        places.append(f"{data.size} {len(content)} {'' if page_id is None else page_id}\n")
        yield data.add(content)
    at += data.size
    ending = data.end()
    index = Member(INDEX, at + len(ending))
    yield ending + (head := index.begin())
    at += len(ending) + len(head)
    if places:
        yield index.add("".join(places).encode())
    at += index.size
    ending = index.end()
    directory = data.entry() + index.entry()
    start = at + len(ending)
    end64 = struct.pack("<IQHHIIQQQQ", 0x06064B50, 44, 45, 45, 0, 0, 2, 2, len(directory), start)
    locator = struct.pack("<IIQI", 0x07064B50, 0, start + len(directory), 1)
    closing = struct.pack("<IHHHHIIH", 0x06054B50, 0, 0, 0xFFFF, 0xFFFF, FOUR_GB, FOUR_GB, 1) + b"\n"
    yield ending + directory + end64 + locator + closing


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_from: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> None:
    """Write one WARC record per row of ``pages`` into packages in ``folder``.

    The payload is the text in UTF-8, a NULL being empty. Of equal payloads of at least
    ``revisit_from`` bytes, the page with the smallest id is the response and the others revisit
    it; rows that repeat this page are responses too. NULL ids never serve as the response of others.
    """
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    source = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    source = source.withColumn("digest", F.sha2("payload", 256))
    first = source.where(F.octet_length("payload") >= revisit_from).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("pages"))
    # Only payloads that occur again. Stored, so that Spark knows its size and moves no pages for a small one.
    again = materialize(first.where("pages > 1").select("digest", "first"), "repeated-payloads")
    marked = source.join(again, "digest", "left")
    marked = marked.select("id", "url", "payload", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("first"))

    def packages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (i, record(i, url, payload, first, date))
            for batch in batches
            for i, url, payload, first in zip(*(batch[c].to_pylist() for c in ("id", "url", "payload", "first")), strict=True)
        )
        for piece in package(rows):
            yield pa.record_batch([pa.array([piece[:-1]], pa.binary())], names=["value"])

    marked.mapInArrow(packages, "value binary").select(F.col("value").cast("string")).write.option("lineSep", "\n").text(folder)


def _open(path: str) -> pa.NativeFile:
    """A file in any store that Arrow knows, for reading at any place."""
    if urlparse(path).scheme in ("", "file"):
        return pa.fs.LocalFileSystem().open_input_file(urlparse(path).path)
    store, inside = pa.fs.FileSystem.from_uri(path)
    return store.open_input_file(inside)


def _read(file: pa.NativeFile, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Start and size of each stored member's data, from the directories alone."""
    size = file.size()
    tail = _read(file, max(0, size - 66_000), 66_000)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("no end of a ZIP directory")
    count, length, start = struct.unpack_from("<HII", tail, at + 10)
    if at >= 20 and tail[at - 20 : at - 16] == b"PK\x06\x07":
        end64 = _read(file, struct.unpack_from("<Q", tail, at - 12)[0], 56)
        count, length, start = struct.unpack_from("<QQQ", end64, 32)
    directory, found, at = _read(file, start, length), {}, 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, whole, name, extra, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        fields = directory[at + 46 + name : at + 46 + name + extra]
        while len(fields) >= 4:
            kind, width = struct.unpack_from("<HH", fields)
            if kind == 1:
                # Only the values that do not fit in 32 bits are given, in this order.
                values = iter(struct.unpack_from(f"<{width // 8}Q", fields, 4))
                whole, packed, offset = (next(values) if v == FOUR_GB else v for v in (whole, packed, offset))
            fields = fields[4 + width :]
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", _read(file, offset + 26, 4))
            found[directory[at + 46 : at + 46 + name].decode()] = offset + 30 + own_name + own_extra, packed
        at += 46 + name + extra + comment
    return found


def parse_record(data: bytes) -> tuple:
    """The fields of FOUND from one record; a response whose payload differs from its digest is an error."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    number = lambda name: int(i) if (i := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        payload = payload.removesuffix(b"\r\n\r\n")
        if len(payload) != length or b32encode(sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return number("WARC-Record-ID"), length, digest, fields["WARC-Type"], number("WARC-Refers-To"), fields.get("WARC-Target-URI")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record in the packages of ``folder``: the columns of FOUND."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with _open(path) as file:
                    members = stored_members(file)
                    start, lines = members[RECORDS][0], _read(file, *members[INDEX]).decode().splitlines()
                where = [tuple(map(int, line.split(" ")[:2])) for line in lines]
                columns = [[path] * len(where), [start + o for o, _ in where], [n for _, n in where]]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)], names=["path", "start", "size"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path, rows in groupby(batch.to_pylist(), key=lambda r: r["path"]):
                with _open(path) as file:
                    found += [parse_record(_read(file, r["start"], r["size"])) for r in rows]
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
            names = [field.split(" ")[0] for field in FOUND.split(", ")]
            columns = zip(*found, strict=True) if found else [()] * len(types)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    # Of the files, only their names are read here.
    files = spark.read.format("binaryFile").load(folder).select("path", "length")
    # The places are few bytes, but each stands for a record to read. So the tasks follow the packages' size.
    tasks = 1 + (files.agg(F.sum("length")).first()[0] or 0) // READ_BLOCK
    found = files.select("path").mapInArrow(places, "path string, start long, size long")
    blocks = found.repartition(tasks, "path", F.floor(F.col("start") / READ_BLOCK)).sortWithinPartitions("path", "start")
    return blocks.mapInArrow(records, FOUND)
