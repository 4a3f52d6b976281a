"""Web archives: WARC records in Zstandard frames, written and read on the executors.

An archive starts with a skippable frame that holds a dictionary; after it,
every record is a frame of its own, compressed with that dictionary. Archives
can so be cut, joined and read from any record on.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateview.llm.arrow import slices
from plateview.session import broadcast_if_small, path_exists

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 1 << 15
ARCHIVE_BYTES = 32 << 20
READ_BYTES = 1 << 16
MANIFEST = "_written"
VERSION = b"WARC/1.1"
ID_PREFIX = "urn:record:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary, problem string"


def mark_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int = 100) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to``: the smallest key among rows with an equal payload.

    ``refers_to`` is null for the row that the others refer to, for payloads
    under ``least_bytes``, and where every key is null. Of repeated rows one
    is the first and the others refer to it.
    """
    rows = pages.withColumn("payload_digest", F.sha2(payload, 256)).withColumn("_row", F.monotonically_increasing_id())
    own = F.struct(F.col(key).alias("key"), F.col("_row").alias("row"))
    firsts = (
        rows.where((F.length(payload) >= least_bytes) & F.col(key).isNotNull())
        .groupBy(F.col("payload_digest").alias("_digest"))
        .agg(F.min(own).alias("_first"), F.count("*").alias("_copies"))
        .where("_copies > 1 or _first.key is not null")
    )
    joined = rows.join(firsts, (F.col("payload_digest") == F.col("_digest")) & (F.length(payload) >= least_bytes), "left")
    refers = F.when(F.col("_row") != F.col("_first.row"), F.col("_first.key"))
    return joined.withColumn("refers_to", refers).drop("_row", "_digest", "_first", "_copies")


def record(key: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record; a revisit has the digest and length of its payload but not the payload."""
    body = b"" if refers_to is not None else HTTP_HEAD + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID_PREFIX}{'' if key is None else key}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<{ID_PREFIX}{refers_to}>",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "X-Payload-Length": len(payload),
        "Content-Length": len(body),
    }
    lines = [VERSION, *(f"{name}: {value}".encode() for name, value in fields.items() if value is not None)]
    return b"\r\n".join(lines) + b"\r\n\r\n" + body + b"\r\n\r\n"


def archives(records: Iterable[bytes]) -> Iterator[bytes]:
    """Pack records into archives of about ARCHIVE_BYTES, each with a dictionary from its first record."""
    out, packer = bytearray(), None
    for one in records:
        if packer is None:
            sample = one[:DICTIONARY_BYTES]
            dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            packer = zstandard.ZstdCompressor(dict_data=dictionary)
            out = bytearray(struct.pack("<II", DICTIONARY_FRAME, len(sample)) + sample)
        out += packer.compress(one)
        if len(out) >= ARCHIVE_BYTES:
            yield bytes(out)
            packer = None
    if packer is not None:
        yield bytes(out)


def write_archives(pages: DataFrame, folder: str, key: str, url: str, payload: str,
                   date: str = "1970-01-01T00:00:00Z") -> int:
    """Write rows from ``mark_revisits`` as archives into ``folder`` and return how many records there are.

    ``folder`` is a URI that every executor can write to. Every attempt of a task
    writes files with names of its own, and the table MANIFEST in the folder
    lists those of the attempts that counted. ``read_archives`` reads no others,
    so lost executors leave no record missing or twice. A null payload is empty.
    """
    rows = pages.select(
        F.col(key).cast("string").alias("key"), F.col(url).alias("url"), F.col(payload).cast("binary").alias("payload"),
        "payload_digest", F.col("refers_to").cast("string").alias("refers_to"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
        store.create_dir(path, recursive=True)
        part, attempt, written, listed = TaskContext.get().partitionId(), uuid.uuid4().hex, 0, []

        def records() -> Iterator[bytes]:
            nonlocal written
            for batch in slices(batches):
                for row in batch.to_pylist():
                    body = row["payload"] or b""
                    digest = row["payload_digest"] or hashlib.sha256(body).hexdigest()
                    written += 1
                    yield record(row["key"], row["url"], body, digest, row["refers_to"], date)

        for number, data in enumerate(archives(records())):
            name, before = f"part-{part:06d}-{number:06d}-{attempt}.warc.zst", sum(n for _, n in listed)
            with store.open_output_stream(f"{path}/{name}", compression=None) as out:
                out.write(data)
            listed.append((name, written - before))
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in listed], pa.string()), pa.array([n for _, n in listed], pa.int64())], ["name", "records"])

    rows.mapInArrow(run, "name string, records long").write.parquet(f"{folder}/{MANIFEST}")
    written = pages.sparkSession.read.parquet(f"{folder}/{MANIFEST}")
    return written.agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]


def frames(data: memoryview) -> Iterator[bytes]:
    """The content of each frame of an archive, in order; ValueError where the data are damaged."""
    at, dictionary = 0, None
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == DICTIONARY_FRAME:
        at = 8 + struct.unpack_from("<I", data, 4)[0]
        content = bytes(data[8:at])
        if content[:4] == zstandard.FRAME_HEADER:
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while at < len(data):
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            piece = data[at : at + READ_BYTES]
            if not len(piece):
                raise ValueError("the last frame is cut off")
            try:
                parts.append(frame.decompress(piece))
            except zstandard.ZstdError as error:
                raise ValueError(f"damaged frame: {error}") from error
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def parse(content: bytes) -> dict:
    """The fields of one record; ValueError if its head or lengths are wrong."""
    head, blank, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not blank or not version.startswith(b"WARC/1."):
        raise ValueError("no WARC head")
    fields = {}
    for line in lines:
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if not colon:
            raise ValueError("a header line has no colon")
        fields[name.strip().lower()] = value.strip()
    if not {"warc-type", "warc-record-id", "warc-date", "content-length"} <= fields.keys():
        raise ValueError("a mandatory header is missing")
    length = fields["content-length"]
    if not length.isascii() or not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError("the content isn't as long as stated")
    payload = None if fields["warc-type"] == "revisit" else rest[:-4]
    if payload is not None and fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    stated = fields.get("x-payload-length")
    if payload is not None and stated is not None and stated != str(len(payload)):
        raise ValueError("the payload isn't as long as stated")
    name = lambda field: fields.get(field, "").strip("<>").removeprefix(ID_PREFIX) or None
    return {
        "record_id": name("warc-record-id"), "record_type": fields["warc-type"], "url": fields.get("warc-target-uri"),
        "refers_to": name("warc-refers-to"), "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
        "payload_bytes": len(payload) if payload is not None else int(stated) if stated and stated.isdigit() else None,
        "payload": payload, "problem": None,
    }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the archives in ``folder``; if it has a manifest, of those listed there.

    A record that breaks the format gives a row with only ``problem`` set; so
    does a damaged frame, after which the rest of that archive can't be read.
    A revisit has no ``payload``.
    """
    names = [part.split()[0] for part in RECORD.split(", ")]
    kinds = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string()) for n in names])

    def rows(data: memoryview) -> Iterator[dict]:
        try:
            for content in frames(data):
                try:
                    yield parse(content)
                except ValueError as error:
                    yield {"problem": str(error)}
        except ValueError as error:
            yield {"problem": str(error)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            waiting, size = [], 0
            for row in rows(memoryview(batch.column(0)[0].as_buffer())):
                waiting.append({n: row.get(n) for n in names})
                size += len(row.get("payload") or b"") + 500
                if size > READ_BYTES * 64:
                    yield pa.RecordBatch.from_pylist(waiting, kinds)
                    waiting, size = [], 0
            yield pa.RecordBatch.from_pylist(waiting, kinds)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    if path_exists(spark, f"{folder}/{MANIFEST}"):
        listed = spark.read.parquet(f"{folder}/{MANIFEST}").select("name")
        files = files.withColumn("name", F.substring_index("path", "/", -1)).join(broadcast_if_small(listed), "name", "left_semi")
    return files.select("content").mapInArrow(run, RECORD)
