"""Web pages as WARC archives, written and read back in parallel.

Payloads are stored with chunked transfer framing.  A record longer than the
segment limit is cut: its first part and its continuation records carry segment
numbers, and the last one the total length.  Reading groups the parts by the
record they belong to, orders them, checks the length and removes the framing.
A page whose payload another page already holds is a revisit record without one.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .token_files import qualified

LEAST_REVISIT_BYTES = 1000
SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4096
PAGE = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = ("record_id string, page_id long, url string, record_type string, refers_to long, "
          "digest string, segment int, total_bytes long, block binary")


def with_originals(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, payload_bytes, digest, refers_to, shared).

    Of equal payloads of at least ``LEAST_REVISIT_BYTES``, the page with the
    largest id keeps its own and is ``shared``; the others refer to that page.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"),
                        F.sha1(payload).alias("digest"))
    kept = rows.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    other = F.coalesce(F.col("page_id") < F.col("original"), F.col("original").isNotNull())
    return rows.join(kept, "digest", "left").select(
        "page_id", "url", "payload", "payload_bytes", "digest",
        F.when(other, F.col("original")).alias("refers_to"), F.col("original").isNotNull().alias("shared"))


def add_chunks(payload: bytes) -> bytes:
    parts = [payload[n:n + CHUNK_BYTES] for n in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def remove_chunks(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        line_end = body.index(b"\r\n", at)
        size = int(body[at:line_end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line_end + 2
        if body[at + size:at + size + 2] != b"\r\n":
            raise ValueError("a chunk doesn't end where its size says")
        parts.append(body[at:at + size])
        at += size + 2


def header_url(url: str) -> str:
    """The URL as it is, but for blanks and control characters, which would end or break the field."""
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)


def page_records(page: dict, record_id: str, date: str):
    """The header fields and the block of each record of a page.

    A page with ``target``, the name of the record that has its payload, is a revisit.
    """
    revisit = page.get("target") is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if revisit:
        block = http + b"Content-Length: %d\r\n\r\n" % page["payload_bytes"]
    else:
        block = http + b"Transfer-Encoding: chunked\r\n\r\n" + add_chunks(page["payload"])
    parts = [block[n:n + SEGMENT_BYTES] for n in range(0, len(block), SEGMENT_BYTES)]
    for number, part in enumerate(parts, 1):
        first = number == 1
        fields = {"WARC-Type": "continuation" if not first else "revisit" if revisit else "response",
                  "WARC-Record-ID": f"<{record_id}>" if first else f"<{record_id}.{number}>",
                  "WARC-Date": date}
        if page["url"] is not None:
            fields["WARC-Target-URI"] = header_url(page["url"])
        if first:
            fields["WARC-Payload-Digest"] = f"sha1:{page['digest']}"
        if revisit:
            fields["WARC-Profile"] = SAME_PAYLOAD
            fields["WARC-Refers-To"] = f"<{page['target']}>"
        if len(parts) > 1:
            fields["WARC-Segment-Number"] = str(number)
        if not first:
            fields["WARC-Segment-Origin-ID"] = f"<{record_id}>"
            if number == len(parts):
                fields["WARC-Segment-Total-Length"] = str(len(block))
        fields["Content-Type"] = "application/http;msgtype=response"
        fields["Content-Length"] = str(len(part))
        yield fields, part


def _write_records(pages: DataFrame, root: str, mark: str) -> DataFrame:
    """Write ``pages`` as archives: a row (file, records) for each, and (digest, name) of shared records.

    ``mark`` sets the record names of this call apart from those of others.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def rows_of(files=(), records=(), digests=(), names=()):
        size = len(files) or len(digests)
        columns = [list(c) or [None] * size for c in (files, records, digests, names)]
        kinds = (pa.string(), pa.int64(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["file", "records", "digest", "name"])

    def write(batches):
        store, folder = fs.FileSystem.from_uri(root)
        store.create_dir(folder, recursive=True)
        shard, count = TaskContext.get().partitionId(), 0
        name = f"{mark}{shard:06d}-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{folder}/{name}", compression=None) as file:
            for batch in batches:
                shared = {}
                for n in range(batch.num_rows):
                    page = {c: batch.column(c)[n].as_py() for c in batch.schema.names}
                    # The fragment sets repeated rows of a page apart.
                    own = "" if page["page_id"] is None else page["page_id"]
                    record_id = f"{PAGE}{own}#{mark}{shard}.{count}"
                    for fields, block in page_records(page, record_id, date):
                        head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
                        record = b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"
                        packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                        file.write(packer.compress(record) + packer.flush())
                    if page.get("shared"):
                        shared[page["digest"]] = record_id
                    count += 1
                if shared:
                    yield rows_of(digests=shared.keys(), names=shared.values())
        if count:
            yield rows_of(files=[name], records=[count])

    return materialize(pages.mapInArrow(write, "file string, records long, digest string, name string"))


def write_archives(pages: DataFrame, path: str) -> DataFrame:
    """Write all ``pages`` (page_id, url, html) under ``path``; returns the (file, records) written.

    Pages with a payload come first; revisits then name the record that holds
    theirs.  Null html is an empty payload; repeated and null ids have records
    like any other.  Only files of task attempts that succeeded are listed.
    """
    root = qualified(pages.sparkSession, path)
    rows = with_originals(pages)
    responses = _write_records(rows.where("refers_to is null").drop("refers_to"), root, "p")
    targets = responses.where("digest is not null").groupBy("digest").agg(F.min("name").alias("target"))
    revisits = _write_records(rows.where("refers_to is not null").select(
        "page_id", "url", "payload_bytes", "digest").join(targets, "digest"), root, "r")
    return responses.unionByName(revisits).where("file is not null").select("file", "records")


def parse_records(file):
    """(header fields with lower-case names, block) of each record of an open archive."""
    while True:
        line = file.readline()
        if not line:
            return
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record doesn't begin with its version")
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip(" \r\n")
        size = int(fields["content-length"])
        block = file.read(size)
        if len(block) != size:
            raise ValueError("an archive ends within a record")
        yield fields, block


def _page_number(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(PAGE).partition("#")[0]
    return int(number) if number else None


def read_records(files: DataFrame, path: str, segmented: bool) -> DataFrame:
    """The records of the listed archives that are cut into segments, or those that are not."""
    root = qualified(files.sparkSession, path)
    columns = [c.split()[0] for c in RECORD.split(", ")]
    kinds = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int32(),
             pa.int64(), pa.binary())

    def batch_of(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], columns)

    def read(batches):
        store, folder = fs.FileSystem.from_uri(root)
        for name in (n for b in batches for n in b.column("file").to_pylist()):
            with store.open_input_stream(f"{folder}/{name}", compression=None) as raw, \
                    gzip.GzipFile(fileobj=raw) as file:
                rows, size = [], 0
                for fields, block in parse_records(file):
                    number = fields.get("warc-segment-number")
                    if (number is not None) != segmented:
                        continue
                    origin = fields.get("warc-segment-origin-id", fields["warc-record-id"])
                    total = fields.get("warc-segment-total-length")
                    digest = fields.get("warc-payload-digest")
                    rows.append((origin, _page_number(origin), fields.get("warc-target-uri"),
                                 fields["warc-type"], _page_number(fields.get("warc-refers-to")),
                                 digest and digest.removeprefix("sha1:"), number and int(number),
                                 total and int(total), block))
                    size += len(block)
                    if size > 4_000_000:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return files.repartition(max(1, files.count()), "file").mapInArrow(read, RECORD)


def _payload(block: bytes) -> tuple[int, bytes | None]:
    """(bytes of the payload, payload); a revisit only tells the length."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:])
    if fields.get(b"transfer-encoding") == b"chunked":
        body = remove_chunks(body)
        return len(body), body
    return int(fields[b"content-length"]), None


def read_archives(files: DataFrame, path: str) -> DataFrame:
    """(page_id, url, record_type, refers_to, digest, payload_bytes, payload) of every page.

    ``payload`` is null for revisits.  A record with a missing segment or a
    wrong total length fails the job.
    """
    names = ["page_id", "url", "record_type", "refers_to", "digest"]

    def decode(batches):
        for batch in batches:
            sizes, payloads = [], []
            for n in range(batch.num_rows):
                parts = sorted(batch.column("parts")[n].as_py(), key=lambda p: p["segment"] or 1)
                block = b"".join(p["block"] for p in parts)
                total = batch.column("total_bytes")[n].as_py()
                if len(parts) > 1 and total != len(block) or parts[0]["segment"] and len(parts) == 1:
                    raise ValueError("segments of a record are missing")
                size, payload = _payload(block)
                sizes.append(size)
                payloads.append(payload)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(sizes, pa.int64()),
                 pa.array(payloads, pa.binary())], [*names, "payload_bytes", "payload"])

    part = F.struct("segment", "block")
    whole = read_records(files, path, segmented=False).select(
        *names, "total_bytes", F.array(part).alias("parts"))
    first = F.col("segment") == 1
    joined = read_records(files, path, segmented=True).groupBy("record_id").agg(
        *[F.max(F.when(first, F.col(c))).alias(c) for c in names],
        F.max("total_bytes").alias("total_bytes"), F.collect_list(part).alias("parts"))
    return whole.unionByName(joined.drop("record_id")).mapInArrow(
        decode, "page_id long, url string, record_type string, refers_to long, digest string, "
                "payload_bytes long, payload binary")
