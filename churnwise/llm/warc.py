"""Web archives with a two-level capture index.

Pages are written as gzipped WARC records.  The index sorts all captures by
reversed-host URL key, compresses them in blocks, and keeps the first key of
every block in a sparse directory.  A look-up finds the block by binary
search, reads just that range, finds the capture in it, and then reads just
the record's range of the archive.

All files are reached through the file system that their folder's address
names, so the folder may be on any store that the executors share.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import materialise

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLOCK_LINES = 3_000
VOLUME_BYTES = 1 << 28
_GZIP = 31          # zlib's window setting for the gzip format


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so pages of a site and its subdomains sort together.

    Scheme, user, port and fragment are dropped, the host is lower-cased, and
    blanks and control characters are percent-encoded.  A missing URL gives an
    empty key.
    """
    if not url:
        return ""
    rest = url.partition("://")[2] or url
    rest = rest.partition("#")[0]
    host, path = re.match(r"([^/?]*)(.*)", rest, re.S).groups()
    host = host.rpartition("@")[2].partition(":")[0].lower()
    key = ",".join(reversed(host.split("."))) + ")" + (path or "/")
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", key)


def _deflate(data: bytes, level: int = 3) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, _GZIP)
    return packer.compress(data) + packer.flush()


def _header(fields: list[tuple[str, str | None]]) -> str:
    return "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in fields if value is not None)


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzipped WARC record of an HTTP response; a revisit leaves out the payload but keeps its size and digest."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = "WARC/1.1\r\n" + _header([
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page}>"),
        ("WARC-Date", date), ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", f"sha256:{hashlib.sha256(payload).hexdigest()}"),
        ("WARC-Refers-To", None if refers_to is None else f"<urn:page:{refers_to}>"),
        ("WARC-Profile", None if refers_to is None else REVISIT_PROFILE),
        ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]) + "\r\n"
    return _deflate(head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n")


def parse(member: bytes) -> dict:
    """Read one gzipped record back; raises ValueError if a stored payload does not match its digest."""
    data = zlib.decompress(member, _GZIP)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    number = lambda name: None if fields.get(name, "None>").endswith("None>") else int(fields[name][10:-1])
    if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload_bytes": size,
            "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "payload": payload if fields["WARC-Type"] == "response" else None}


def with_originals(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Add ``refers_to``: for a page whose payload an earlier page has, the smallest such ``page_id``; else null.

    Payloads under ``min_bytes`` are never shared.  Only groups of two or more
    pages take part in the join, and only their digests.  Returns ``page_id``,
    ``url``, ``html`` and ``refers_to``.
    """
    pages = pages.select("page_id", "url", "html")
    digest = F.sha2(F.col("html").cast("binary"), 256)
    shared = pages.where(F.octet_length("html") >= min_bytes).groupBy(digest.alias("_digest")) \
        .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return pages.withColumn("_own", F.when(F.octet_length("html") >= min_bytes, digest)) \
        .join(shared, F.col("_own") == F.col("_digest"), "left") \
        .withColumn("refers_to", F.when(F.col("_first") < F.col("page_id"), F.col("_first"))) \
        .drop("_own", "_digest", "_first")


class _Output:
    """A file that tells where each piece of it begins."""

    def __init__(self, folder: str, suffix: str):
        self.name = f"{uuid.uuid4().hex}{suffix}"
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        self._file, self.size = store.open_output_stream(f"{path}/{self.name}", compression=None), 0

    def add(self, data: bytes) -> int:
        self._file.write(data)
        self.size += len(data)
        return self.size - len(data)

    def close(self) -> None:
        self._file.close()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` and ``refers_to`` as WARC files; returns where every capture lies.

    Columns: ``key`` (URL key and page), ``file``, ``start``, ``size``.  File names
    are new for every attempt of a task, and only those of the attempt that
    finished are returned, so a lost executor leaves no wrong entry.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            rows = []
            for page, url, html, refers_to in zip(*batch.columns):
                page, url = page.as_py(), url.as_py()
                if out is None:
                    out = _Output(folder, ".warc.gz")
                data = record(page, url, (html.as_py() or "").encode("utf-8", "surrogatepass"), refers_to.as_py(), date)
                rows.append((f"{url_key(url)} {page}", out.name, out.add(data), len(data)))
                if out.size >= VOLUME_BYTES:
                    out.close()
                    out = None
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["key", "file", "start", "size"])
        if out:
            out.close()

    return materialise(pages.select("page_id", "url", "html", "refers_to").mapInArrow(
        run, "key string, file string, start long, size long"))


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the capture index: per key range one file of compressed blocks and one with their directory.

    Returns one small row per range: its first key and its file.
    """
    n = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = ("\t".join(map(str, row)) for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        blocks, directory = None, []
        for _, block in groupby(enumerate(lines), key=lambda x: x[0] // BLOCK_LINES):
            text = [line for _, line in block]
            blocks = blocks or _Output(folder, ".cdx.gz")
            data = _deflate("\n".join(text).encode("utf-8", "surrogatepass"))
            directory.append(f"{text[0].partition(chr(9))[0]}\t{blocks.add(data)}\t{len(data)}")
        if blocks:
            blocks.close()
            store, path = fs.FileSystem.from_uri(folder)
            with store.open_output_stream(f"{path}/{blocks.name}.directory", compression=None) as file:
                file.write("\n".join(directory).encode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_pydict({"first_key": [directory[0].partition("\t")[0]], "file": [blocks.name]})

    return materialise(captures.select("key", "file", "start", "size").repartitionByRange(n, "key")
                       .sortWithinPartitions("key", "file", "start").mapInArrow(run, "first_key string, file string"))


def _reader(folder: str) -> Callable[[str, int | None, int], bytes]:
    """A function that reads a range of a file of ``folder``; it keeps the last file open."""
    store, path = fs.FileSystem.from_uri(folder)
    last: list = [None, None]

    def read(name: str, start: int | None = None, size: int = 0) -> bytes:
        if last[0] != name:
            if last[1]:
                last[1].close()
            last[:] = name, store.open_input_file(f"{path}/{name}")
        return last[1].read() if start is None else last[1].read_at(size, start)

    return read


def find_captures(wanted: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Look up the distinct ``page_id`` and ``url`` of ``wanted``; returns ``file``, ``start`` and ``size`` of all their captures.

    ``index`` has one row per key range, at most as many as there were
    shuffle partitions.  Keys go to their range, where a task holds one block
    directory and one block at a time.
    """
    ranges = sorted(((r["first_key"].encode("utf-8", "surrogatepass"), r["file"]) for r in index.collect()))
    firsts, files = [r[0] for r in ranges], [r[1] for r in ranges]
    n = max(1, len(ranges))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [f"{url_key(u)} {p}" for p, u in zip(*(c.to_pylist() for c in batch.columns))]
            # Captures of one key may run over the end of a range, so every range that can hold it is asked.
            asked = [(k, r) for k in keys for b in [k.encode("utf-8", "surrogatepass")]
                     for r in range(max(0, bisect_left(firsts, b) - 1), bisect_right(firsts, b))]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in asked], pa.string()),
                                              pa.array([r for _, r in asked], pa.int32())], names=["key", "range"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _reader(folder)
        asked = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for number, keys in groupby(asked, key=lambda r: r[1]):
            directory = [line.split("\t") for line in
                         read(f"{files[number]}.directory").decode("utf-8", "surrogatepass").split("\n")]
            first = [line[0].encode("utf-8", "surrogatepass") for line in directory]
            found, held, lines, line_keys = [], None, [], []
            for key, _ in keys:
                raw = key.encode("utf-8", "surrogatepass")
                for block in range(max(0, bisect_left(first, raw) - 1), bisect_right(first, raw)):
                    if held != block:
                        data = zlib.decompress(read(files[number], int(directory[block][1]), int(directory[block][2])), _GZIP)
                        lines, held = data.split(b"\n"), block
                        line_keys = [line.partition(b"\t")[0] for line in lines]
                    for line in lines[bisect_left(line_keys, raw):bisect_right(line_keys, raw)]:
                        _, file, start, size = line.split(b"\t")
                        found.append((file.decode(), int(start), int(size)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["file", "start", "size"])

    return wanted.select("page_id", "url").distinct().mapInArrow(route, "key string, range int") \
        .repartition(n, "range").sortWithinPartitions("range", "key") \
        .mapInArrow(look_up, "file string, start long, size long")


def read_captures(places: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """Read the records at ``places``, each archive by one task and in the order of the file."""
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long" \
        + ", payload binary" * with_payload
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()] + [pa.binary()] * with_payload
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _reader(folder)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = [parse(read(*place)) for place in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns))]
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, kinds)],
                                                 names=names)

    n = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return places.repartition(n, "file").sortWithinPartitions("file", "start").mapInArrow(run, schema)
