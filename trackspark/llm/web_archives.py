"""Conversion of legacy ARC archives to WARC, and reading of WARC archives.

ARC files name the fields of their record lines in a version block; each line
declares the length of what follows. The converter reads both versions, gives
every record a WARC identifier, timestamp, type and digest, and writes payloads
that occur several times once: the other records become revisits of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.llm.common import stored

#: Bytes of records that a task hands to Spark at a time.
OUT_BYTES = 8 << 20
#: Names under which ARC version blocks list the fields that are used here.
ARC_FIELDS = {"URL": "url", "IP-address": "ip", "Archive-date": "date", "Content-type": "mime", "Archive-length": "length"}
#: Settings of archive files: one gzip stream each, records end with two line breaks.
ARCHIVE_FORMAT = {"lineSep": "\r\n\r\n", "compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

#: What ends an HTTP head.
BLANK_LINE = re.compile(rb"\r?\n\r?\n")

_ARC_ROW = "url string, ip string, date string, mime string, http_head string, payload binary, payload_bytes long, payload_digest string, record_id string"
_WARC_ROW = "record_id string, record_type string, target_uri string, date string, refers_to string, http_head string, payload binary, payload_bytes long, payload_digest string"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head and body of a block; blocks of other protocols have no head. Old archives end head lines with a line feed alone."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = BLANK_LINE.search(block)
    return (block[: end.start()], block[end.end() :]) if end else (block, b"")


def arc_records(content: bytes) -> Iterator[tuple]:
    """Records of one ARC file, versions 1 and 2, in the order of its version block's fields."""
    file, names = _opened(content), []
    while line := file.readline():
        if not line.strip():
            continue
        if line.startswith(b"filedesc:"):
            block = file.read(int(line.rsplit(b" ", 1)[1]))
            names = [ARC_FIELDS.get(name, name) for name in block.split(b"\n")[1].decode().split()]
            continue
        if not names:
            raise ValueError("an ARC file must begin with its version block")
        found = dict(zip(names, line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1)))
        length = int(found["length"])
        block = file.read(length)
        if len(block) < length:
            raise ValueError(f"the record of {found['url']} ends before its declared length")
        head, payload = _split_http(block)
        name = "\n".join([found["url"], found["date"], found["ip"], head.decode("latin-1"), digest := payload_digest(payload)])
        date = found["date"].ljust(14, "0")
        stamp = f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"
        yield found["url"], found["ip"], stamp, found["mime"], head.decode("latin-1"), payload, len(payload), digest, f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}"


def warc_records(content: bytes) -> Iterator[tuple]:
    """Records of one WARC file; a whole payload must match its SHA-1 digest, if it has one.

    Records about the archive itself come along, without an address if they have none.
    """
    file = _opened(content)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a WARC record must begin with its version")
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        head, payload = _split_http(file.read(int(fields["content-length"])))
        own = payload_digest(payload)
        kind, _, digest = fields.get("warc-payload-digest", f"sha1:{own}").partition(":")
        if fields["warc-type"] != "revisit" and kind == "sha1" and digest != own:
            raise ValueError(f"record {fields['warc-record-id']} doesn't match its digest")
        refers = fields.get("warc-refers-to", "").strip("<>") or None
        yield fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"), fields["warc-date"], refers, head.decode("latin-1"), payload, len(payload), digest


def _read(spark: SparkSession, path: str, records: Callable[[bytes], Iterable[tuple]], schema: str, payloads: bool) -> DataFrame:
    names = [part.split()[0] for part in schema.split(", ")]
    arrow = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    types = [arrow[part.split()[1]] for part in schema.split(", ")]
    at = names.index("payload")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for record in records(content.as_py()):
                    rows.append(record if payloads else (*record[:at], None, *record[at + 1 :]))
                    held += 500 + (len(record[at]) if payloads else 0)
                    if held > OUT_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, schema)


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all ARC files in a folder; without ``payloads`` that column is null."""
    return _read(spark, path, arc_records, _ARC_ROW, payloads)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all WARC files in a folder; without ``payloads`` that column is null."""
    return _read(spark, path, warc_records, _WARC_ROW, payloads)


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, order: Column) -> None:
    """Convert all ARC files of a folder to WARC files in a new folder.

    Of records with equal payloads, empty ones included, the one with the
    largest ``order`` (an expression over the records' columns) is written as a
    response, or a resource if it wasn't sent by HTTP, the others as revisits that refer to it and keep only their HTTP
    head. Identical records (same address, time, head and payload) are one.
    """
    seen = stored(read_arc(spark, arc_path, payloads=False).select("record_id", "payload_digest", F.struct(order, "record_id").alias("_order")), "arc-records")
    first = stored(
        seen.groupBy("payload_digest").agg(F.max("_order")["record_id"].alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "arc-responses",
    )
    revisits = seen.join(first, "payload_digest").where("record_id <> refers_to").select("record_id", "refers_to").distinct()
    records = read_arc(spark, arc_path).join(revisits, "record_id", "left")
    known = F.col("refers_to").isNotNull()
    head = F.when(F.col("http_head") != "", F.concat(F.encode("http_head", "ISO-8859-1"), F.lit(b"\r\n\r\n"))).otherwise(F.lit(b""))
    block = F.concat(head, F.when(known, F.lit(b"")).otherwise(F.col("payload")))
    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(known, "revisit").when(F.col("http_head") == "", "resource").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <"), "record_id", F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(known, F.concat(F.lit("WARC-Refers-To: <"), "refers_to", F.lit(">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        F.concat(F.lit("Content-Type: "), F.when(F.col("http_head") != "", "application/http; msgtype=response").otherwise(F.col("mime"))),
        F.concat(F.lit("Content-Length: "), F.octet_length("_block").cast("string")),
        F.lit("\r\n"),
    )
    records.withColumn("_block", block).select(F.concat(F.encode(lines, "UTF-8"), "_block").cast("string")).write.options(**ARCHIVE_FORMAT).text(warc_path)


def resolved_records(records: DataFrame, key: Column) -> DataFrame:
    """WARC records with what revisits refer to.

    Columns: key, payload_bytes and payload_digest (both of the full payload,
    also for revisits), record_type, refers_to (the key of the response that a
    revisit refers to, else null). ``key`` is an expression over the records.
    """
    rows = stored(records.select(key.alias("key"), "record_id", "record_type", "refers_to", "payload_bytes", "payload_digest"), "warc-records")
    revisits = rows.where("record_type = 'revisit'")
    responses = rows.where("record_type <> 'revisit'")
    # An archive may hold a record twice; its revisits still refer to one.
    referred = responses.dropDuplicates(["record_id"]).select(F.col("record_id").alias("refers_to"), F.col("key").alias("_key"), F.col("payload_bytes").alias("_bytes"))
    return responses.select("key", "payload_bytes", "payload_digest", "record_type", F.lit(None).cast(rows.schema["key"].dataType).alias("refers_to")).unionByName(
        revisits.join(referred, "refers_to").select("key", F.col("_bytes").alias("payload_bytes"), "payload_digest", "record_type", F.col("_key").alias("refers_to"))
    )
