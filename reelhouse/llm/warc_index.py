"""WARC archives with a two-level capture index.

``write_archives`` stores pages as WARC records, each compressed on its own so that it can be
read alone; pages with equal content are stored once and revisited. ``write_index`` sorts the
captures by reversed host and path into compressed blocks and keeps a directory with the first
key of each block. A lookup searches the directory, then one block, and reads only the bytes of
the records it wants.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import bound_batches, land, shuffle_width
from reelhouse.session import new_run_dir

CAPTURES = "key string, page_id long, file string, start long, size long"
#: Captures in one block of the index.
BLOCK = 3000


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def url_key(url: Column) -> Column:
    """The host's labels from the top domain down, then path and query: ``com,example)/a?b``."""
    host = F.lower(F.regexp_extract(url, "://([^/?#]*)", 1))
    rest = F.regexp_extract(url, "://[^/?#]*([^#]*)", 1)
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, "\\.")), ","), F.lit(")"), rest), F.lit(")"))


def page_keys(pages: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``key, page_id`` under which the pages are filed."""
    return pages.select(url_key(F.col(url_col)).alias("key"), F.col(id_col).cast("long").alias("page_id"))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed WARC record; a revisit has the HTTP headers but no payload."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {''.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
    ]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    packed = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packed.compress("\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n") + packed.flush()


def parse(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """WARC headers, stated payload length and stored payload of a compressed record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    return headers, length, payload


def write_archives(pages: DataFrame, folder: str, id_col: str, url_col: str, html_col: str, min_revisit: int) -> DataFrame:
    """Write a record for each page and return the captures: key, page, file, start and size."""
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), url_key(F.col(url_col)).alias("key"),
        F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    newest = rows.where(F.octet_length("payload") >= min_revisit).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
    rows = rows.join(newest.where("n > 1").drop("n"), "digest", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{folder}/{uuid.uuid4().hex}.warc.gz"  # a repeated task writes another file
        files, path = _open(name)
        files.create_dir(path.rpartition("/")[0])
        at = 0
        with files.open_output_stream(path, compression=None) as out:
            for batch in batches:
                found = []
                for row in batch.to_pylist():
                    first = row["kept"] is None or row["kept"] == row["page_id"] or row["page_id"] is None
                    data = record(row["page_id"], row["url"], row["payload"], row["digest"], None if first else row["kept"])
                    out.write(data)
                    found.append({"key": row["key"], "page_id": row["page_id"], "file": name, "start": at, "size": len(data)})
                    at += len(data)
                yield pa.RecordBatch.from_pylist(found, schema=CAPTURE_SCHEMA)

    return land(rows.select("page_id", "url", "key", "payload", "digest", "kept").mapInArrow(write, CAPTURES), "captures")


CAPTURE_SCHEMA = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("start", pa.int64()), ("size", pa.int64())])


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the sorted captures in compressed blocks; return the directory of blocks."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{folder}/{uuid.uuid4().hex}.idx"
        files, path = _open(name)
        files.create_dir(path.rpartition("/")[0])
        at, held = 0, []
        with files.open_output_stream(path, compression=None) as out:
            def flush(rows: list) -> pa.RecordBatch:
                nonlocal at
                data = zlib.compress("\n".join(json.dumps(list(r.values())) for r in rows).encode())
                out.write(data)
                entry = {"key": rows[0]["key"], "page_id": rows[0]["page_id"], "file": name, "start": at, "size": len(data)}
                at += len(data)
                return pa.RecordBatch.from_pylist([entry], schema=CAPTURE_SCHEMA)

            for batch in batches:
                held += batch.to_pylist()
                while len(held) >= BLOCK:
                    yield flush(held[:BLOCK])
                    held = held[BLOCK:]
            if held:
                yield flush(held)

    ordered = captures.repartitionByRange(shuffle_width(captures.sparkSession), "key", "page_id").sortWithinPartitions("key", "page_id")
    return land(ordered.mapInArrow(write, CAPTURES), "directory")


def read_range(file: str, start: int, size: int) -> bytes:
    """Some bytes of a file in the shared folder."""
    files, path = _open(file)
    with files.open_input_file(path) as source:
        return source.read_at(size, start)


def read_block(file: str, start: int, size: int) -> list[dict]:
    """The captures of one block of the index."""
    rows = zlib.decompress(read_range(file, start, size)).decode().split("\n")
    return [dict(zip(CAPTURE_SCHEMA.names, json.loads(row))) for row in rows]


def look_up(directory: DataFrame, key: str) -> list[dict]:
    """All captures of a key: a search of the directory, then of the blocks that can hold it."""
    before = directory.where(F.col("key") < key).orderBy(F.desc("key"), F.desc("page_id")).limit(1)
    found = []
    for block in [*before.collect(), *directory.where(F.col("key") == key).orderBy("page_id").collect()]:
        rows = read_block(block["file"], block["start"], block["size"])
        names = [r["key"] for r in rows]
        found += rows[bisect.bisect_left(names, key) : bisect.bisect_right(names, key)]
    return found


def _order(key: str, page_id: int | None) -> tuple[str, bool, int]:
    """Sorts captures as Spark has sorted them in the index: missing ids first."""
    return key, page_id is not None, page_id or 0


def find_captures(directory: DataFrame, wanted: DataFrame) -> DataFrame:
    """The captures of all ``key, page_id`` in ``wanted``, each found by binary search.

    The first entry of each index file says which file can hold a capture; their number is that
    of the shuffle partitions with which the index was written. A task gets the directory of its
    file and the sorted captures to look for. It searches the directory, reads only blocks that
    can hold one of them, each once, and searches these. What isn't in the index gives no row;
    a capture that is wanted twice is returned once.
    """
    firsts = directory.groupBy("file").agg(F.min(F.struct("key", "page_id")).alias("first")).collect()
    starts = sorted(_order(*r["first"]) for r in firsts)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = zip(batch.column("key").to_pylist(), batch.column("page_id").to_pylist())
            part = [max(bisect.bisect_right(starts, _order(*e)) - 1, 0) for e in entries]
            yield batch.append_column("part", pa.array(part, pa.int32()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, blocks, block_keys, last = None, [], [], None
        at, rows, keys = -1, [], []
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["part"] != part:
                    part, blocks, block_keys, last, at = row["part"], [], [], None, -1
                here = _order(row["key"], row["page_id"])
                if row["file"] is not None:
                    blocks.append(row)
                    block_keys.append(here)
                    continue
                if here == last:
                    continue
                last = here
                # Equal captures may begin at the end of the block before.
                for number in range(max(bisect.bisect_left(block_keys, here) - 1, 0), bisect.bisect_right(block_keys, here)):
                    if number != at:
                        at, rows = number, read_block(*[blocks[number][c] for c in ("file", "start", "size")])
                        keys = [_order(r["key"], r["page_id"]) for r in rows]
                    found += rows[bisect.bisect_left(keys, here) : bisect.bisect_right(keys, here)]
                    if len(found) >= BLOCK:
                        yield pa.RecordBatch.from_pylist(found, schema=CAPTURE_SCHEMA)
                        found = []
            yield pa.RecordBatch.from_pylist(found, schema=CAPTURE_SCHEMA)

    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("file", "string"), ("start", "long"), ("size", "long"))]
    entries = directory.unionByName(wanted.select("key", "page_id", *nothing)).mapInArrow(assign, f"{CAPTURES}, part int")
    dealt = entries.repartition(shuffle_width(directory.sparkSession), "part")
    return dealt.sortWithinPartitions("part", F.col("file").isNull(), "key", "page_id").mapInArrow(search, CAPTURES)


def list_captures(directory: DataFrame) -> DataFrame:
    """All captures of the index."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(read_block(row["file"], row["start"], row["size"]), schema=CAPTURE_SCHEMA)

    return directory.repartition(shuffle_width(directory.sparkSession)).mapInArrow(blocks, CAPTURES)


def read_captures(directory: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Read the records of the ``wanted`` captures (``key, page_id``), or of all that the index lists.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to, payload``; the
    payload of a revisit is null, its length and digest are those the record states. A payload
    that doesn't match its digest raises an error.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            out: list[list] = [[] for _ in range(6)]
            for row in batch.to_pylist():
                if row["file"] != name:
                    name = row["file"]
                    files, path = _open(name)
                    source = files.open_input_file(path)
                headers, length, payload = parse(source.read_at(row["size"], row["start"]))
                digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                refers = headers.get("WARC-Refers-To")
                if refers is None and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record at {row['start']} of {name}")
                values = (
                    row["page_id"], length, digest, headers["WARC-Type"],
                    None if refers is None else int(refers.removeprefix("<urn:page:").removesuffix(">")), payload if refers is None else None,
                )
                for column, value in zip(out, values):
                    column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(out, kinds)], ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    captures = list_captures(directory) if wanted is None else land(find_captures(directory, wanted), "found-captures")
    near = captures.repartitionByRange(shuffle_width(directory.sparkSession), "file", "start").sortWithinPartitions("file", "start")
    return near.mapInArrow(records, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_revisit: int = 1000) -> DataFrame:
    """Archive all pages in a new folder, index them, and return the directory of the index.

    Of pages with equal content of at least ``min_revisit`` bytes, the one with the largest id is
    stored and the others refer to it. A null page is empty; a null URL is filed under ``)``. A
    page without id is always stored. Repeated rows each get a record; other columns are ignored.
    """
    bound_batches(pages.sparkSession)
    folder = new_run_dir(pages.sparkSession, "archive")
    return write_index(write_archives(pages, folder, id_col, url_col, html_col, min_revisit), folder)
