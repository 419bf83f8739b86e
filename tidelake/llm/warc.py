"""Writing pages to WARC archives in sorted shards, and reading them back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.files import open_folder
from tidelake.llm.tables import stored

# Payloads shorter than this are always written out; a reference would save too little.
LEAST_REVISIT_BYTES = 1000
# Ids drawn to find where to divide the pages; more would only even out the shards further.
DRAWN_IDS = 20_000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records bigint, bytes bigint"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None, repeat: int) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}{f':{repeat}' if repeat else ''}>"


def _page_id(record_id: str) -> int | None:
    number = record_id.strip("<>").split(":")[2]
    return None if number == "none" else int(number)


def _record(page_id: int | None, repeat: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as its own gzip member, with headers and digests made from the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    if not revisit:
        block += payload
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _record_id(page_id, repeat), "WARC-Date": date}
    if url:
        # Line breaks and blanks would end the header or the address.
        head["WARC-Target-URI"] = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url)
    if revisit:
        head |= {"WARC-Refers-To": _record_id(refers_to, 0), "WARC-Profile": _PROFILE}
    head |= {"WARC-Payload-Digest": _digest(payload), "WARC-Block-Digest": _digest(block),
             "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(text.encode() + block + b"\r\n\r\n") + member.flush()


class _Shard:
    """The files of one shard; each gets its final name once it is whole."""

    def __init__(self, folder: str, shard: int, file_bytes: int) -> None:
        self.store, self.path = open_folder(folder)
        self.store.create_dir(self.path, recursive=True)
        self.shard, self.file_bytes, self.number, self.stream = shard, file_bytes, 0, None
        self.done: list[tuple[str, int, int]] = []

    def write(self, record: bytes) -> None:
        if self.stream is None:
            self.temporary = f"{self.path}/_{uuid.uuid4().hex}"
            self.stream, self.records, self.size = self.store.open_output_stream(self.temporary), 0, 0
        self.stream.write(record)
        self.records, self.size = self.records + 1, self.size + len(record)
        if self.size >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            name = f"pages-{self.shard:06d}-{self.number:04d}.warc.gz"
            self.store.move(self.temporary, f"{self.path}/{name}")
            self.done.append((name, self.records, self.size))
            self.number, self.stream = self.number + 1, None


def _write(folder: str, file_bytes: int, date: str):
    """Write sorted rows; a row with ``refers_to`` comes before the pages that it is about."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, out, about, original, written, last, repeat = None, None, None, None, False, (), 0
        done: list[tuple[str, int, int]] = []
        for batch in batches:
            for i in range(batch.num_rows):
                number, page_id, digest, original_id, url, html = (c[i].as_py() for c in batch.columns)
                if number != shard:
                    if out:
                        out.close()
                        done += out.done
                    shard, out = number, _Shard(folder, number, file_bytes)
                if original_id is not None:
                    about, original, written = (page_id, digest), original_id, original_id != page_id
                    continue
                repeat = repeat + 1 if last == (page_id,) else 0
                last = (page_id,)
                refers_to = None
                if about == (page_id, digest):
                    # The original itself is written out once; a repeat of its row refers to it.
                    refers_to, written = original if written else None, True
                out.write(_record(page_id, repeat, url, (html or "").encode(), refers_to, date))
        if out:
            out.close()
            done += out.done
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], ["file", "records", "bytes"])

    return run


def write_archives(pages: DataFrame, folder: str, file_bytes: int = 1 << 30, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) and return the manifest (file, records, bytes).

    Records are sorted by page id and divided into as many ranges as
    ``spark.sql.shuffle.partitions``; a range begins a new file once one holds
    ``file_bytes`` compressed.  The same pages and settings give the same
    files, so a task that runs again replaces its own.  Files not in the
    manifest are no part of the archive.

    The payload is the html in UTF-8, a null one being empty.  Of equal
    payloads of at least 1000 bytes, that with the largest page id is written
    out and the others refer to it.  Pages with a null id are written out.
    Repeated rows each get a record.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html")
    named = rows.select("page_id", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"), F.octet_length("html").alias("size"))
    large = named.where(F.col("size") >= LEAST_REVISIT_BYTES).where("page_id is not null")
    original = large.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    decided = large.join(original, "digest").select("page_id", "digest", "original").distinct()

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    step = rows.count() // DRAWN_IDS + 1
    drawn = np.sort(rows.where(F.pmod(F.xxhash64("page_id"), F.lit(step)) == 0).where("page_id is not null").select("page_id").toPandas()["page_id"].to_numpy(np.int64))
    bounds = drawn[np.arange(1, shards) * len(drawn) // shards] if len(drawn) else drawn

    @F.arrow_udf("int")
    def shard(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False), "right").astype(np.int32))

    both = decided.select("page_id", "digest", "original", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html")).unionByName(
        rows.select("page_id", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"), F.lit(None).cast("bigint").alias("original"), "url", "html"))
    ordered = (both.select(shard("page_id").alias("shard"), "page_id", "digest", "original", "url", "html")
               .repartitionById(shards, F.col("shard"))
               .sortWithinPartitions("shard", "page_id", "digest", F.col("original").desc_nulls_last(), "url"))
    return stored(ordered.mapInArrow(_write(folder, file_bytes, date), MANIFEST), "warc-manifest")


def _headers(source: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := source.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(source: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of an uncompressed archive stream, in the columns of ``RECORDS``; digests are verified."""
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        head = _headers(source)
        block = source.read(int(head["content-length"]))
        source.read(4)
        if _digest(block) != head["warc-block-digest"]:
            raise ValueError(f"damaged record {head['warc-record-id']}")
        inner = io.BytesIO(block)
        inner.readline()
        size = int(_headers(inner)["content-length"])
        revisit = head["warc-type"] == "revisit"
        payload = None if revisit else inner.read()
        if not revisit and (len(payload) != size or _digest(payload) != head["warc-payload-digest"]):
            raise ValueError(f"damaged payload in {head['warc-record-id']}")
        yield (_page_id(head["warc-record-id"]), head.get("warc-target-uri"), head["warc-type"], _page_id(head["warc-refers-to"]) if revisit else None,
               size, base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex(), payload)


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Read the records of all files in a manifest; a revisit has no payload but its original's digest and size."""
    names = RECORDS.replace(",", "").split()[::2]
    schema = pa.schema(zip(names, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()], strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for file in batch.column("file").to_pylist():
                held, size = [], 0
                with store.open_input_stream(f"{path}/{file}", compression=None) as raw, gzip.open(io.BufferedReader(raw)) as source:
                    for record in read_records(source):
                        held.append(record)
                        size += len(record[-1] or b"")
                        if size > 8 << 20 or len(held) == 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)

    return manifest.select("file").repartition("file").mapInArrow(run, RECORDS)
