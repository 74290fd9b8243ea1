"""Deterministic WARC archives, written in shards and read back.

Records are sorted by a key and divided into shards of nearly equal bytes.  Each
shard is written by one task as a run of gzip members, one for each record, and
a new file starts when the compressed size passes a limit.  Files get temporary
names; once all tasks have ended, the files that the successful attempts report
are renamed and a manifest is written last, so a lost executor or a repeated
task leaves nothing half-written under a final name.  The same records give the
same bytes in every run.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.sharding import range_of, splitters
from riskfold.llm.tables import Workspace

#: Bytes of payload in a shard, and the compressed size at which a file is full.
SHARD_BYTES = 32 << 20
FILE_BYTES = 64 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Header fields of records, and the column that each is read into.
FIELDS = {
    "WARC-Type": "record_type", "WARC-Target-URI": "url", "X-Page-ID": "page_id", "X-Payload-Length": "payload_bytes",
    "WARC-Payload-Digest": "payload_digest", "X-Refers-To-Page-ID": "refers_to",
}


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the path in it; a plain path is a local one."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts)))}>"


def record(page_id: int | None, url: str | None, payload: bytes | None, length: int, sha1: bytes, refers_to: int | None, date: str) -> bytes:
    """One record, uncompressed.  ``payload`` is null for a revisit, whose block holds only the HTTP header."""
    name = base64.b32encode(sha1).decode()
    revisit = payload is None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode() + (payload or b"")
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _record_id(page_id, name, target), "WARC-Date": date,
        "WARC-Target-URI": target, "Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": f"sha1:{name}",
        "WARC-Block-Digest": f"sha1:{digest(block)}", "X-Payload-Length": length, "Content-Length": len(block),
    }
    if page_id is not None:
        head["X-Page-ID"] = page_id
    if revisit:
        head |= {"WARC-Profile": REVISIT_PROFILE}
        if refers_to is not None:
            head |= {"X-Refers-To-Page-ID": refers_to}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    """The data as a gzip member without a time stamp."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def with_first_pages(pages: DataFrame, space: Workspace, min_bytes: int = 0) -> DataFrame:
    """Pages with the digest of their payload and, if an equal one has a smaller id, ``refers_to`` that page.

    Columns: ``page_id``, ``url``, ``payload`` (null for revisits), ``length``,
    ``sha1``, ``refers_to`` and ``revisit``.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.unhex(F.sha1("payload"))).withColumn(
        "length", F.octet_length("payload").cast("long"))
    # Only payloads that occur again matter, so what is joined is small unless copies abound.
    repeated = space.store(rows.where(F.col("length") >= min_bytes).groupBy(F.col("sha1").alias("same"))
                           .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated")
    later = F.coalesce(F.col("first") < F.col("page_id"), F.col("page_id").isNull() & F.col("first").isNotNull())
    return (rows.join(repeated, F.col("sha1") == F.col("same"), "left").withColumn("revisit", later)
            .select("page_id", "url", F.when(~F.col("revisit"), F.col("payload")).alias("payload"), "length", "sha1",
                    F.when(F.col("revisit"), F.col("first")).alias("refers_to"), "revisit"))


def write(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", shard_bytes: int = SHARD_BYTES,
          file_bytes: int = FILE_BYTES, min_bytes: int = 0) -> list[dict]:
    """Archive ``(page_id, url, html)`` rows below ``folder`` and return the manifest, one entry for each file.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the smallest id is a response record and the others are revisits of it.
    Null html is an empty payload; a null id sorts last; rows that repeat id and
    payload are all responses.  ``date`` is the capture time put in all records.
    """
    space = Workspace(pages.sparkSession, "warc")
    # Ids as fixed-length hexadecimal keys that sort as the numbers do; null comes last.
    key = F.coalesce(F.lower(F.lpad(F.hex(F.col("page_id").cast("long").bitwiseXOR(F.lit(-(2**63)))), 16, "0")), F.lit("f" * 16))
    rows = with_first_pages(pages, space, min_bytes).withColumn("key", key)
    sizes = space.store(pages.select(key.alias("key"), (F.coalesce(F.octet_length("html"), F.lit(0)) + 500).cast("long").alias("size")), "sizes")
    shards = int((sizes.agg(F.sum("size")).first()[0] or 0) // shard_bytes) + 1
    sorted_rows = (rows.withColumn("shard", range_of("key", splitters(sizes, "key", "size", shards, 0.01)))
                   .repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "key", "url", "sha1"))
    attempt_folder = f"{folder.rstrip('/')}/.writing-{uuid.uuid4().hex}"

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = storage(attempt_folder)
        system.create_dir(base, recursive=True)
        out, entry = None, {}

        def close() -> Iterator[pa.RecordBatch]:
            if out:
                out.close()
                yield pa.RecordBatch.from_pylist([entry | {"sha256": entry["sha256"].hexdigest()}])

        for batch in batches:
            for row in batch.to_pylist():
                if out is None or entry["shard"] != row["shard"] or entry["bytes"] >= file_bytes:
                    yield from close()
                    part = entry["part"] + 1 if entry.get("shard") == row["shard"] else 0
                    entry = {"shard": row["shard"], "part": part, "written": f"{uuid.uuid4().hex}.warc.gz", "records": 0, "bytes": 0, "sha256": hashlib.sha256()}
                    out = system.open_output_stream(f"{base}/{entry['written']}", compression=None)
                payload = None if row["revisit"] else row["payload"]
                member = gzip_member(record(row["page_id"], row["url"], payload, row["length"], row["sha1"], row["refers_to"], date))
                out.write(member)
                entry["sha256"].update(member)
                entry |= {"records": entry["records"] + 1, "bytes": entry["bytes"] + len(member)}
        yield from close()

    written = sorted_rows.drop("key").mapInArrow(archive, "shard long, part long, written string, records long, bytes long, sha256 string").collect()
    return commit(folder, attempt_folder, [r.asDict() for r in written])


def commit(folder: str, written_to: str, files: list[dict]) -> list[dict]:
    """Give the reported files their final names, then write the manifest that makes them an archive."""
    system, base = storage(folder.rstrip("/"))
    source = storage(written_to)[1]
    system.create_dir(base, recursive=True)
    manifest = []
    for entry in sorted(files, key=lambda f: (f["shard"], f["part"])):
        name = f"pages-{entry['shard']:06d}-{entry['part']:04d}.warc.gz"
        system.move(f"{source}/{entry['written']}", f"{base}/{name}")
        manifest.append({"file": name} | {k: entry[k] for k in ("records", "bytes", "sha256")})
    with system.open_output_stream(f"{base}/.manifest.json") as out:
        out.write(json.dumps(manifest, indent=1).encode())
    system.move(f"{base}/.manifest.json", f"{base}/manifest.json")
    return manifest


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a decompressed archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        head = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            head[name] = value
        block = stream.read(int(head["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a record is cut off")
        yield head, block


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive's files as rows; ``payload`` is null for revisits.

    Every payload is checked against its stated digest.
    """
    system, base = storage(folder.rstrip("/"))
    with system.open_input_stream(f"{base}/manifest.json") as file:
        names = [(entry["file"],) for entry in json.loads(file.read())]
    files = spark.createDataFrame(names, "file string").repartition(max(1, len(names)))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import gzip

        here, path = storage(folder.rstrip("/"))
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, held = [], 0
                with here.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for head, block in records(stream):
                        row = {column: head.get(field) for field, column in FIELDS.items()}
                        for column in ("page_id", "payload_bytes", "refers_to"):
                            row[column] = row[column] and int(row[column])
                        row["payload_digest"] = row["payload_digest"].removeprefix("sha1:")
                        payload = block.partition(b"\r\n\r\n")[2]
                        row["payload"] = payload if row["record_type"] == "response" else None
                        if row["payload"] is not None and digest(payload) != row["payload_digest"]:
                            raise ValueError(f"{name}: a payload doesn't match its digest")
                        rows.append(row)
                        held += len(block)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=ROW)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=ROW)

    return files.mapInArrow(parse, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


ROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                 ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
