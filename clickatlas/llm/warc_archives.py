"""Web archives in Zstandard form: a dictionary up front, then one frame per record.

An archive opens with a skippable frame that holds the compression dictionary.
Every record is a frame of its own, so a reader can start at any of them. Pages
whose payload equals a newer page's are written as revisits without the payload.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import struct
import urllib.parse
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickatlas.llm.tables import stored
from clickatlas.operators.joins import fits_broadcast

# Payload bytes in one archive, on average. A task holds one archive in memory.
ARCHIVE_BYTES = 16_000_000
DICTIONARY_BYTES, DICTIONARY_SAMPLES = 32_768, 256
COMPRESSION_LEVEL = 3
# Most repeated payloads whose digests are sent to every executor; beyond it the payloads are shuffled to them.
REPEATED_PAYLOADS = 500_000
# The skippable frame of the dictionary, and an ordinary frame.
_DICTIONARY_MAGIC, _FRAME_MAGIC = 0x184D2A5D, 0xFD2FB528
_RECORD_ID = "<urn:page:{}>"
_FEED_BYTES = 65_536

RECORD_SCHEMA = ("record_id bigint, record_type string, target_uri string, refers_to bigint, "
                 "payload_bytes bigint, payload_digest string, payload string")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(record_id: int | None, uri: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit if it refers to another record."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": _RECORD_ID.format("" if record_id is None else record_id), "WARC-Date": date}
    if uri is not None:
        fields["WARC-Target-URI"] = urllib.parse.quote(uri, safe="!#$%&'()*+,/:;=?@[]~")
    fields["WARC-Payload-Digest"] = "sha1:" + payload_digest(payload)
    if refers_to is not None:
        fields["WARC-Refers-To"] = _RECORD_ID.format(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return header.encode() + block + b"\r\n\r\n"


def compress_archive(records: list[bytes]) -> bytes:
    """The records as frames after their dictionary; too few or too small records get an empty dictionary frame."""
    step = max(1, len(records) // DICTIONARY_SAMPLES)
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:DICTIONARY_BYTES] for r in records[::step]])
        content = dictionary.as_bytes()
    except zstandard.ZstdError:
        dictionary, content = None, b""
    compressor = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL, dict_data=dictionary)
    return b"".join([struct.pack("<II", _DICTIONARY_MAGIC, len(content)), content, *map(compressor.compress, records)])


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, one frame after the other."""
    at, dictionary = 0, None
    if len(archive) >= 8 and struct.unpack_from("<I", archive)[0] == _DICTIONARY_MAGIC:
        at = 8 + struct.unpack_from("<I", archive, 4)[0]
        content = archive[8:at]
        if len(content) != at - 8:
            raise ValueError("the archive ends inside its dictionary")
        if content[:4] == struct.pack("<I", _FRAME_MAGIC):
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content) if content else None
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    view = memoryview(archive)
    while at < len(archive):
        frame, parts, begin = decompressor.decompressobj(), [], at
        while not frame.eof:
            fed = view[at:at + _FEED_BYTES]
            if not fed:
                raise ValueError(f"the frame at byte {begin} is cut off")
            parts.append(frame.decompress(fed))
            at += len(fed)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def _fields(header: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in header.decode().split("\r\n")[1:])}


def parse_record(record: bytes) -> dict:
    """The fields of a record. A wrong version, a missing field, a wrong length or digest is an error."""
    header, found, rest = record.partition(b"\r\n\r\n")
    if not found or not header.startswith(b"WARC/1."):
        raise ValueError(f"not a WARC record: {record[:40]!r}")
    fields = _fields(header)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"record without {sorted(missing)}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: Content-Length is {length}, the block has {len(rest) - 4} bytes")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(_fields(http)["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload does not match its length or digest")

    def number(name: str) -> int | None:
        digits = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    return {"record_id": number("warc-record-id"), "record_type": fields["warc-type"],
            "target_uri": urllib.parse.unquote(fields["warc-target-uri"]) if "warc-target-uri" in fields else None,
            "refers_to": number("warc-refers-to"), "payload_bytes": size, "payload_digest": digest,
            "payload": None if revisit else payload.decode()}


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add refers_to: of pages with equal payloads of at least ``min_bytes``, the largest id that others repeat.

    ``pages`` has id, uri and payload. Null ids never are referred to, and rows
    with the largest id are responses even if they repeat.
    """
    keyed = pages.withColumn("_digest", F.sha1(F.col("payload").cast("binary")))
    repeated = stored(keyed.where(F.octet_length("payload") >= min_bytes).groupBy("_digest")
                      .agg(F.max("id").alias("_newest"), F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
                      .select("_digest", "_newest"), "repeated-payloads")
    if fits_broadcast(repeated, REPEATED_PAYLOADS):
        # Payloads then stay where they are until they are dealt to archives.
        repeated = F.broadcast(repeated)
    refers = F.when(~F.col("id").eqNullSafe(F.col("_newest")), F.col("_newest"))
    return keyed.join(repeated, "_digest", "left").select("id", "uri", "payload", refers.alias("refers_to"))


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write records (id, uri, payload, refers_to) to archives in a new folder that all machines share.

    Returns one row per archive with its path and number of records. A task that
    runs again writes the same records under the same name, by renaming a finished file.
    """
    # An empty table leaves an empty folder.
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    total = records.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        system, root = fs.FileSystem.from_uri(folder)
        path = f"{root}/{int(key[0]):06d}.warc.zst"
        ordered = rows.sort_values(["id", "uri"], kind="stable")
        archive = compress_archive([
            write_record(None if pd.isna(i) else int(i), u, p.encode(), None if pd.isna(r) else int(r), date)
            for i, u, p, r in ordered[["id", "uri", "payload", "refers_to"]].astype(object).itertuples(index=False)])
        system.create_dir(root, recursive=True)
        partial = f"{root}/_{uuid.uuid4().hex}"
        with system.open_output_stream(partial) as out:
            out.write(archive)
        system.move(partial, path)
        return pd.DataFrame({"path": [path], "records": [len(rows)]})

    archive = F.pmod(F.xxhash64("id", "uri"), F.lit(total // ARCHIVE_BYTES + 1))
    return stored(records.withColumn("archive", archive).groupBy("archive").applyInPandas(
        write, "path string, records bigint"), "archives-written")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of all archives in a folder, as in :data:`RECORD_SCHEMA`; revisits have no payload."""
    schema = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()), ("target_uri", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                found, size = [], 0
                for frame in read_frames(archive.as_py()):
                    found.append(parse_record(frame))
                    size += len(frame)
                    if size > ARCHIVE_BYTES // 4:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select("content").mapInArrow(read, RECORD_SCHEMA)
