"""Web pages written as WARC archives, in order of their ids, and read back.

Pages are cut into shards by id.  A task writes the records of its shards in
order, one gzip member each, and starts a new file when one has reached its size.
A file is written under a temporary name and renamed when complete.  The manifest,
a table written last and as a whole, lists the files that count; names and
contents depend on the pages alone, so a repeated task replaces its own files.

Pages with equal contents are stored once, with the largest id.  The others
become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of compressed records after which a file is full, and of pages in a shard: enough for several files.
FILE_BYTES = 64 << 20
SHARD_BYTES = 16 * FILE_BYTES
# Ids from which the borders between shards are drawn.
BORDER_IDS = 10_000
# The table has no crawl times; records carry this date unless given another.
DATE = "1970-01-01T00:00:00Z"

_MANIFEST = pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])
_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                      ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                      ("payload", pa.binary())])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def _header_text(value: str) -> str:
    """A header value on one line: control characters and spaces percent-encoded."""
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in value)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool,
           date: str = DATE) -> bytes:
    """One WARC record; a revisit has the HTTP header only."""
    digest = payload_digest(payload)
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else _header_text(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": _record_id(refers_to, digest) if revisit else None,
        "X-Page-ID": page_id,
        "X-Refers-To-Page-ID": refers_to if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


class _ShardFiles:
    """The files of one shard, each complete before it gets its name."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.shard, self.file_bytes, self.number = shard, file_bytes, 0
        self.out, self.records = None, 0

    def add(self, data: bytes) -> Iterator[dict]:
        if self.out is None:
            self.name = f"{self.shard:06d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.root}/.{self.name}.{uuid.uuid4().hex}"
            self.out = self.store.open_output_stream(self.temporary, compression=None)
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        self.out.write(packer.compress(data) + packer.flush())
        self.records += 1
        if self.out.tell() >= self.file_bytes:
            yield from self.close()

    def close(self) -> Iterator[dict]:
        if self.out is not None:
            size = self.out.tell()
            self.out.close()
            self.store.move(self.temporary, f"{self.root}/{self.name}")
            yield {"file": self.name, "records": self.records, "bytes": size}
            self.out, self.records, self.number = None, 0, self.number + 1


def _written(folder: str, file_bytes: int, date: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, page, refers, seen = None, object(), {}, set()
        done: list[dict] = []
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                for row in batch.slice(start, 100).to_pylist():
                    if files is None or files.shard != row["shard"]:
                        if files:
                            done += files.close()
                        files, page = _ShardFiles(folder, row["shard"], file_bytes), object()
                    if row["page_id"] != page:
                        page, refers, seen = row["page_id"], {}, set()
                    if row["digest"] is not None:  # not a page: where copies of this content refer to
                        refers[row["digest"]] = row["refers_to"]
                        continue
                    payload = (row["html"] or "").encode()
                    digest = hashlib.sha1(payload, usedforsecurity=False).hexdigest()
                    revisit = digest in refers or digest in seen
                    seen.add(digest)
                    done += files.add(record(page, row["url"], payload, refers.get(digest, page), revisit, date))
        if files:
            done += files.close()
        yield pa.RecordBatch.from_pylist(done, schema=_MANIFEST)
    return rows


def _borders(index: DataFrame, count: int, rows: int) -> list[float]:
    """Ids that cut the pages into up to ``count`` shards of about as many bytes.

    They are drawn from ids with a small hash, about ``BORDER_IDS`` of them however
    many pages there are.
    """
    share = min(1.0, BORDER_IDS / max(rows, 1))
    drawn = index.where(F.col("page_id").isNotNull() & (F.pmod(F.xxhash64("page_id"), F.lit(1 << 40)) <= int(share * (1 << 40))))
    ids = sorted(drawn.groupBy("page_id").agg(F.sum("bytes") + 1).collect())
    every, so_far, borders = sum(size for _, size in ids), 0, []
    for page_id, size in ids:
        if so_far * count >= (len(borders) + 1) * every:
            borders.append(float(page_id))
        so_far += size
    return sorted(set(borders))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, shards: int | None = None,
                   file_bytes: int = FILE_BYTES, date: str = DATE) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) below ``folder``; return the manifest.

    Pages with equal contents of ``least_bytes`` or more share one response.  A NULL
    page is empty; rows that repeat an id with equal contents revisit the first of
    them.  Pages without an id share a shard, and an empty table gives an empty
    manifest.  Other columns are ignored.  ``shards`` defaults to one for every ``SHARD_BYTES``, and no fewer than
    the session's shuffle partitions.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    index = pages.select("page_id", F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("bytes"))
    total, rows = index.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.count(F.lit(1))).first()
    count = shards or max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // SHARD_BYTES)
    borders = _borders(index, count, rows)

    copies = index.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1 and refers_to is not null")
    revisits = index.join(copies, "digest").where("not page_id <=> refers_to").select(
        "page_id", "digest", "refers_to").distinct()
    none = F.lit(None)
    rows = revisits.select("page_id", "digest", "refers_to", none.cast("string").alias("url"),
                           none.cast("string").alias("html")).unionByName(
        pages.select("page_id", none.cast("string").alias("digest"), none.cast("long").alias("refers_to"), "url", "html"))
    placed = rows.withColumn("_id", F.coalesce("page_id", F.lit(0)).cast("double"))
    if borders:
        placed = Bucketizer(splits=[-float("inf"), *borders, float("inf")], inputCol="_id", outputCol="shard").transform(placed)
    else:
        placed = placed.withColumn("shard", F.lit(0))
    placed = placed.withColumn("shard", F.col("shard").cast("int")).drop("_id")
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    ordered = placed.repartitionById(count, "shard").sortWithinPartitions(
        "shard", "page_id", F.desc_nulls_last("digest"), "url", "html")
    ordered.mapInArrow(_written(folder, file_bytes, date), "file string, records long, bytes long").write.parquet(
        f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one archive file, with digests taken anew from the payloads."""
    while stream.readline():
        headers = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, revisit = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"] == "revisit"
        if not revisit and payload_digest(payload) != digest:
            raise ValueError(f"payload of record {headers['WARC-Record-ID']} does not match its digest")
        yield {"page_id": int(headers["X-Page-ID"]) if "X-Page-ID" in headers else None,
               "url": headers.get("WARC-Target-URI"),
               "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": digest,
               "record_type": headers["WARC-Type"],
               "refers_to": int(headers["X-Refers-To-Page-ID"]) if "X-Refers-To-Page-ID" in headers else None,
               "payload": None if revisit else payload}


def read_archives(manifest: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the files that ``manifest`` lists; a revisit's payload is NULL."""
    schema = _RECORDS if payloads else _RECORDS.remove(_RECORDS.get_field_index("payload"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["file"].to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw:
                    some = []
                    for row in read_records(io.BufferedReader(gzip.GzipFile(fileobj=raw))):
                        some.append(row)
                        if len(some) == 200:
                            yield pa.RecordBatch.from_pylist(some, schema=schema)
                            some = []
                    yield pa.RecordBatch.from_pylist(some, schema=schema)

    kinds = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
             "refers_to long") + (", payload binary" if payloads else "")
    files = manifest.select("file").repartition(int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return files.mapInArrow(rows, kinds)
