"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed by itself, so that a record
can be read by its byte range.  The index sorts all captures by their URL with the
host name reversed, which keeps a site together, and stores them in compressed
blocks.  A sparse directory holds the first key of every block.  A lookup searches
the directory by bisection, reads the one block, and then the record.

Files are written and read through ``pyarrow.fs``, so the folder can be a mounted
path or any store it knows.  A task that is run again writes a new file; only the
files that its result names belong to the archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gradwell.llm.rows import text_or_empty, written

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = "url_key string, page_id long, file string, offset long, length long"
BLOCKS = "first_key string, file string, offset long, length long"
DIRECTORY = f"{BLOCKS}, key_range int"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
)


def _store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _gzip(raw: bytes) -> bytes:
    return zlib.compress(raw, level=4, wbits=31)


class _Writer:
    """A new file of compressed members; ``add`` returns the byte range of each."""

    def __init__(self, folder: str, suffix: str):
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}{suffix}"
        self.out = store.open_output_stream(f"{path}/{self.name}", compression=None)
        self.at = 0

    def add(self, raw: bytes) -> tuple[int, int]:
        packed = _gzip(raw)
        self.out.write(packed)
        self.at += len(packed)
        return self.at - len(packed), len(packed)


class _Reader:
    """Byte ranges of the files in a folder; keeps the last file open."""

    def __init__(self, folder: str):
        self.store, self.path = _store(folder)
        self.name, self.file = None, None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self.name:
            self.name, self.file = name, self.store.open_input_file(f"{self.path}/{name}")
        return zlib.decompress(self.file.read_at(length, offset), wbits=31)


def url_key(url: str | None) -> str:
    """The sort key of a URL: host name reversed, then the rest; "" for none."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:  # not a URL: it sorts by its own text
        return (url or "").lower()
    rest = parts.path + (f"?{parts.query}" if parts.query else "") + (f"#{parts.fragment}" if parts.fragment else "")
    return f"{host}{port}){rest}" if host else (url or "")


@F.arrow_udf(StringType())
def _keys(urls: pa.Array) -> pa.Array:
    # As the index stores them, a key to a line: URLs that differ only in this escaping share a key.
    keys = (url_key(u).replace("\n", "%0A").replace("\t", "%09") for u in urls.to_pylist())
    return pa.array(keys, pa.string())


def payload_digest(payload: bytes) -> str:
    """The base32 SHA-1 that WARC headers carry."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@F.arrow_udf(StringType())
def _digests(texts: pa.Array) -> pa.Array:
    return pa.array([payload_digest(t.encode()) for t in texts.to_pylist()], pa.string())


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of another record without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(body))),
    ]
    if url is not None:
        # a space or control character would end the header field; everything else stays as it is
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url)))
    if refers_to is not None:
        fields += [("WARC-Profile", REVISIT), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict:
    """The fields of ``RECORDS`` from one record; fails when a payload does not match its digest."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: int(n) if (n := fields.get(name, "")[len("<urn:page:") : -1]) else None
    response = fields["WARC-Type"] == "response"
    if response and payload_digest(payload) != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_digest": digest,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload": payload if response else None,
    }


def write_archive(
    pages: DataFrame,
    folder: str,
    date: str,
    block_captures: int = 3000,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write every page to WARC files below ``folder`` and index them; ``folder`` must be new.

    Of pages with equal payloads the one with the smallest id is stored as the
    response and the others as revisits of it.  ``date`` is the capture date of all
    pages, as in ``2026-01-31T00:00:00Z``.

    A null page is an empty payload.  Rows without an id are stored as responses;
    rows repeated with one id and payload are stored alike.  Other columns are
    ignored.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), text_or_empty(html_col).alias("page")
    ).withColumn("digest", _digests("page"))
    # Written, so that Spark knows its size, and can divide a payload that very many pages share.
    first = written(rows.groupBy("digest").agg(F.min("page_id").alias("first")), "payloads")
    decided = rows.join(first, "digest").select(
        "page_id", "url", "page", "digest", F.expr("if(page_id > first, first, null)").alias("refers_to"), _keys("url").alias("url_key")
    )

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            out = out or _Writer(f"{folder}/records", ".warc.gz")
            ranges = [
                out.add(record(x["page_id"], x["url"], x["page"].encode(), x["digest"], x["refers_to"], date))
                for x in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["url_key"],
                    batch["page_id"],
                    pa.array([out.name] * len(ranges), pa.string()),
                    pa.array([r[0] for r in ranges], pa.int64()),
                    pa.array([r[1] for r in ranges], pa.int64()),
                ],
                names=["url_key", "page_id", "file", "offset", "length"],
            )
        if out:
            out.out.close()

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        out, lines, first_key, blocks, key_range = None, [], "", [], TaskContext.get().partitionId()

        def end_block() -> None:
            blocks.append((first_key, out.name, *out.add("\n".join(lines).encode()), key_range))
            lines.clear()

        for batch in batches:
            out = out or _Writer(f"{folder}/index", ".gz")
            for x in batch.to_pylist():
                if not lines:
                    first_key = x["url_key"]
                lines.append(f"{x['url_key']}\t{x['file']}\t{x['offset']}\t{x['length']}")
                if len(lines) == block_captures:
                    end_block()
        if lines:
            end_block()
        if out:
            out.out.close()
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("first_key", "file", "offset", "length", "key_range"), b)) for b in blocks],
            pa.schema(
                [
                    ("first_key", pa.string()),
                    ("file", pa.string()),
                    ("offset", pa.int64()),
                    ("length", pa.int64()),
                    ("key_range", pa.int32()),
                ]
            ),
        )

    spark = pages.sparkSession
    decided.mapInArrow(write_records, CAPTURES).write.parquet(f"{folder}/captures")
    # The page id and place divide the captures of one URL among several ranges.
    order = ["url_key", "page_id", "file", "offset"]
    captures = spark.read.schema(CAPTURES).parquet(f"{folder}/captures").repartitionByRange(*order).sortWithinPartitions(*order)
    captures.mapInArrow(write_blocks, DIRECTORY).write.parquet(f"{folder}/directory")


def look_up(spark: SparkSession, folder: str, urls: DataFrame, url_col: str = "url", keys_per_task: int = 2000) -> DataFrame:
    """All records of the given URLs, as rows of ``RECORDS``; URLs without a capture give none.

    Each task holds the directory, one row for every few thousand captures.  The
    blocks found are then read by different tasks, about ``keys_per_task`` URLs each, so
    one URL with very many captures is shared out.  A revisit has the digest and length of its payload,
    which ``refers_to`` holds, and a null ``payload``.
    """

    def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.dataset

        store, path = _store(f"{folder}/directory")
        files = [f.path for f in store.get_file_info(pyarrow.fs.FileSelector(path)) if f.path.endswith(".parquet")]
        # Blocks of one first key follow each other by range: only the last of them can hold later keys.
        directory = pyarrow.dataset.dataset(files, filesystem=store).to_table().sort_by(
            [("first_key", "ascending"), ("key_range", "ascending"), ("offset", "ascending")]
        ).drop_columns("key_range")
        first_keys = directory["first_key"].to_pylist()
        for batch in batches:
            keys, places = [], []
            for key in batch["url_key"].to_pylist():
                # the key's captures begin in the last block before its first possible one
                at = max(0, bisect_left(first_keys, key) - 1)
                while at < len(first_keys) and first_keys[at] <= key:
                    keys.append(key)
                    places.append(at)
                    at += 1
            found = directory.take(pa.array(places, pa.int64())).set_column(0, "url_key", pa.array(keys, pa.string()))
            yield from found.to_batches()

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, archive, place, lines = _Reader(f"{folder}/index"), _Reader(f"{folder}/records"), None, {}
        for batch in batches:
            out, size = [], 0
            for x in batch.to_pylist():
                if place != (here := (x["file"], x["offset"])):
                    place, lines = here, {}
                    for line in index.read(x["file"], x["offset"], x["length"]).decode().split("\n"):
                        key, *where = line.split("\t")
                        lines.setdefault(key, []).append(where)
                for file, offset, length in sorted(lines.get(x["url_key"], [])):
                    out.append(parse_record(archive.read(file, int(offset), int(length))))
                    size += out[-1]["payload_bytes"]
                    if size > 16 << 20:
                        yield _record_batch(out)
                        out, size = [], 0
            yield _record_batch(out)

    keys = urls.select(_keys(F.col(url_col).cast("string")).alias("url_key")).distinct()
    blocks = written(keys.mapInArrow(find_blocks, BLOCKS.replace("first_key", "url_key")), "blocks")
    # These rows are tiny beside the records that they stand for, so their number decides on the tasks.
    tasks = max(spark.sparkContext.defaultParallelism, blocks.count() // keys_per_task)
    place = ["file", "offset"]
    return blocks.repartition(tasks, *place).sortWithinPartitions(*place).mapInArrow(read_records, RECORDS)


def _record_batch(records: list[dict]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.RecordBatch.from_pylist(records, pa.schema([(n, kinds[k]) for n, k in map(str.split, RECORDS.split(", "))]))
