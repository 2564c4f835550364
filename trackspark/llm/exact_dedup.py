"""Exact deduplication of texts by Grace hashing with complete comparison of content.

Texts count as equal when they are the same after every blank, tab and line
break is deleted. Each scan task first folds the copies it sees itself, so a
text that makes up a third of the corpus leaves every task once. The folded
texts are then partitioned by hash. Each task builds an open-addressing table
over its partition; texts for which the table has no room go to spill files by
further bits of the hash, and each spill file is handled the same way in turn.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import struct
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.llm.common import ROW, numbered, slices, stored, text_or_empty, with_ids

#: Blank characters that don't count when texts are compared: the blank and the codes 9 to 13.
BLANKS = b" \t\n\v\f\r"
#: Bytes of text that a table holds in memory before further texts go to spill files.
TABLE_BYTES = 96 << 20
#: Spill files that one partition is cut into at a time.
FAN_OUT = 8

# One entry of a table: digest, content, code points and place of the copy that stays, number of copies.
Entry = tuple[bytes, bytes, int, bytes, int]
_FOLDED = pa.schema(
    [("digest", pa.binary()), ("content", pa.binary()), ("chars", pa.int64()), ("keep", pa.binary()), ("group_size", pa.int64())]
)
_PLACE = struct.Struct(">?QQ")


def _place(doc: int | None, row: int) -> bytes:
    """Id and row number of a copy as bytes that sort like them, null ids last."""
    return _PLACE.pack(doc is None, (doc or 0) + (1 << 63), row)


def _id_and_row(place: bytes) -> tuple[int | None, int]:
    unknown, doc, row = _PLACE.unpack(place)
    return None if unknown else doc - (1 << 63), row


class CopyTable:
    """Open-addressing hash table from complete contents to the copy that stays and the number of copies."""

    def __init__(self, limit: int = TABLE_BYTES):
        self.limit, self.used = limit, 0
        self.slots: list[int] = [-1] * 1024
        self.entries: list[list] = []

    def _slot(self, digest: bytes, content: bytes) -> int:
        """The slot that holds ``content``, or the free one where it belongs."""
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[-8:], "little") & mask
        while (entry := self.slots[at]) >= 0 and self.entries[entry][1] != content:
            at = (at + 1) & mask
        return at

    def add(self, digest: bytes, content: bytes, chars: int, keep: bytes, copies: int) -> bool:
        """Count copies of a text; False if the text is new and the table is full."""
        at = self._slot(digest, content)
        if (found := self.slots[at]) >= 0:
            entry = self.entries[found]
            if (-chars, keep) < (-entry[2], entry[3]):
                entry[2], entry[3] = chars, keep
            entry[4] += copies
            return True
        if self.entries and self.used + len(content) > self.limit:
            return False
        self.slots[at] = len(self.entries)
        self.entries.append([digest, content, chars, keep, copies])
        self.used += len(content) + 200
        if len(self.entries) * 2 > len(self.slots):
            self.slots = [-1] * (4 * len(self.slots))
            for i, entry in enumerate(self.entries):
                self.slots[self._slot(entry[0], entry[1])] = i
        return True


def grace_groups(entries: Iterable[Entry], limit: int = TABLE_BYTES, level: int = 0) -> Iterator[list]:
    """Fold equal contents; those that don't fit in one table are partitioned to spill files and folded in turn."""
    table, spill = CopyTable(limit), None
    with tempfile.TemporaryDirectory() as folder:
        for entry in entries:
            if not table.add(*entry):
                if spill is None:
                    spill = [open(os.path.join(folder, str(k)), "w+b") for k in range(FAN_OUT)]
                pickle.dump(tuple(entry), spill[hashlib.blake2b(entry[0], digest_size=2, salt=level.to_bytes(2, "big")).digest()[0] % FAN_OUT])
        yield from table.entries
        del table
        for file in spill or ():
            file.seek(0)
            yield from grace_groups(_spilled(file), limit, level + 1)
            file.close()


def _spilled(file) -> Iterator[Entry]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _batches(entries: Iterable, schema: pa.Schema, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for entry in entries:
        rows.append(entry[: len(schema)])
        held += len(entry[1]) + 100
        if held > size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _fold_scan(limit: int):
    """Fold the copies that one scan task sees; a full table is handed on and a new one begun."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = CopyTable(limit)
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            for doc, row, text, chars in zip(batch.column("id").to_pylist(), batch.column("row").to_pylist(), texts.cast(pa.binary()).to_pylist(), pc.utf8_length(texts).to_pylist()):
                content = text.translate(None, BLANKS)
                entry = hashlib.sha256(content).digest(), content, chars, _place(doc, row), 1
                if not table.add(*entry):
                    yield from _batches(table.entries, _FOLDED)
                    table = CopyTable(limit)
                    table.add(*entry)
        yield from _batches(table.entries, _FOLDED)

    return fold


def _fold_partition(limit: int):
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (row for b in batches for row in zip(*(b.column(n).to_pylist() for n in _FOLDED.names)))
        short = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("keep_row", pa.int64()), ("group_size", pa.int64())])
        yield from _batches_short(grace_groups(entries, limit), short)

    return fold


def _batches_short(entries: Iterator, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = []
    for digest, _, _, keep, copies in entries:
        rows.append((digest, *_id_and_row(keep), copies))
        if len(rows) == 50_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found = [hashlib.sha256(t.translate(None, BLANKS)).digest() for t in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], ["id", "digest"])


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES, row_col: str | None = None) -> DataFrame:
    """One row per distinct text: digest (SHA-256 of the text without blanks), keep_id, keep_row, group_size.

    Of equal texts the one with the most code points stays, then the one with
    the smallest id (null ids last), then the one with the smallest number in
    ``row_col``; without that column ``keep_row`` is 0. Null texts count as empty. An empty table gives no rows.
    """
    row = F.col(row_col) if row_col else F.lit(0).cast("long")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), row.alias("row"), text_or_empty(text_col).alias("text"))
    folded = rows.mapInArrow(_fold_scan(table_bytes), "digest binary, content binary, chars long, keep binary, group_size long")
    return folded.repartition("digest").mapInArrow(_fold_partition(table_bytes), "digest binary, keep_id long, keep_row long, group_size long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Every document with the copy of its text that stays.

    Columns: doc_id, keep_id, group_size, kept, text_sha256 (lowercase hex of
    the text without blanks). One row per input row: rows that repeat an id are
    counted one by one and share its fate. Other columns of ``docs`` don't matter.
    """
    groups = stored(copy_groups(docs, id_col, text_col, table_bytes), "copy-groups")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    return (
        rows.mapInArrow(_digests, "id long, digest binary")
        .join(groups, "digest")
        .select(
            F.col("id").alias("doc_id"),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each text, with all its columns, also where ids are null or repeated."""
    rows = numbered(docs)
    keep = copy_groups(rows, id_col, text_col, row_col=ROW).select(F.col("keep_row").alias(ROW))
    return with_ids(rows, keep, ROW).drop(ROW)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents: which copy of each text stays, and how many there are."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
