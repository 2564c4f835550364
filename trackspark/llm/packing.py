"""Packing documents into training sequences of equal length by local search.

Documents become token ids, and only those longer than a sequence are cut. Every
piece starts in a sequence of its own. The search fills the fullest one by moving
documents into it from emptier ones. Then it goes through the sequences that have room
left, where it also exchanges a document for one or two that fill the sequence further;
this result stays if it needs fewer sequences. Each step raises the sum of squared
fill, and sequences that are left without documents disappear.

Pieces are searched in groups, one per task at a time. The emptiest sequences of
16 groups are taken apart and searched again together, and so on until one group
is left, so the loss doesn't grow with the number of groups.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trackspark.llm.byte_bpe import SPLIT_PATTERN
from trackspark.llm.common import slices, stored, text_or_empty

#: Tokens in a sequence, and the id that ends each document.
SEQUENCE_TOKENS, END_ID = 2048, 0
#: Pieces that are searched together, pieces in the emptiest sequences of a group, and groups whose emptiest meet in the next pass.
GROUP_PIECES, OPEN_PIECES, MERGED_GROUPS = 1 << 14, 1 << 10, 16
#: Bytes of text, and of token ids, that one Arrow batch holds at most, unless a single text has more.
TEXT_BYTES, ID_BYTES = 4 << 20, 16 << 20


class Encoder:
    """Token ids as the ``tokenizers`` library gives them for a byte-level BPE file, several times faster.

    The file's merges are in order of their ids, so they serve as ranks. Special
    tokens inside a text are recognised, as that library does.
    """

    def __init__(self, tokenizer: str):
        described = json.loads(tokenizer)
        # Such files write each byte as one printable character: itself where it is printable, else one from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}
        special = {token["content"]: token["id"] for token in described["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): rank for token, rank in described["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.whole = Tokenizer.from_str(tokenizer)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except ValueError:  # a run of over a million blanks is too much for its pattern matcher
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)


_ENCODERS: dict[str, Encoder] = {}


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids.

    Each document ends with END_ID. Only longer ones are cut: their last pieces
    are full, and the first has the rest. ``ids`` are little-endian unsigned
    32-bit integers. Null texts count as empty and are one piece of one token.
    Rows that repeat an id, or have none, are documents of their own.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary: under 2 MB whatever the corpus

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hashlib.sha256(tokenizer.value.encode()).hexdigest()
        if key not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[key] = Encoder(tokenizer.value)
        encode = _ENCODERS[key].encode
        rows: list[tuple] = []
        size = 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids"])

        for batch in slices(batches, "text", TEXT_BYTES):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py()), END_ID).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                    size += 4 * (end - start)
                    if size > ID_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
        if rows:
            yield batch_of(rows)

    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length int, ids binary")


class _Loose:
    """Pieces that are alone in a sequence, by length. Sets of lengths are the bits of one number."""

    def __init__(self, capacity: int):
        self.capacity, self.of_length = capacity, [[] for _ in range(capacity + 1)]
        self.present = self.mirrored = 0  # bit n, or bit capacity - n, is set if there is a piece of length n

    def _switch(self, length: int) -> None:
        self.present ^= 1 << length
        self.mirrored ^= 1 << (self.capacity - length)

    def give(self, number: int, length: int) -> None:
        if not self.of_length[length]:
            self._switch(length)
        self.of_length[length].append(number)

    def take(self, length: int) -> int:
        number = self.of_length[length].pop()
        if not self.of_length[length]:
            self._switch(length)
        return number

    def longest(self, limit: int) -> int:
        """Length of the longest piece of at most ``limit`` tokens; 0 if there is none."""
        return max(0, (self.present & ((1 << (limit + 1)) - 1)).bit_length() - 1)

    def two(self, total: int) -> tuple[int, int] | None:
        """Lengths of two pieces of ``total`` tokens together, as different as possible."""
        both = self.present & (self.mirrored >> (self.capacity - total)) & ((1 << total) - 1)
        one = both.bit_length() - 1
        if one < 1 or (2 * one == total and len(self.of_length[one]) < 2):
            return None
        return one, total - one


def _filled(lengths: Sequence[int], numbers: Sequence[int], capacity: int, exchange: bool) -> list[list[int]]:
    """Fill one sequence after another with the pieces ``numbers``, the longest first, by moves or by exchanges too."""
    loose, sequences = _Loose(capacity), []
    for number in numbers:
        loose.give(number, lengths[number])
    while loose.present:
        longest = loose.longest(capacity)
        inside, gap = [loose.take(longest)], capacity - longest
        while gap:
            if length := loose.longest(gap):
                inside.append(loose.take(length))
                gap -= length
                continue
            gain, place, better = 0, 0, ()
            for k, number in enumerate(inside if exchange else ()):
                own = lengths[number]
                other = loose.longest(own + gap)
                if other - own > gain:
                    gain, place, better = other - own, k, (other,)
                if gain < gap and (pair := loose.two(own + gap)):
                    gain, place, better = gap, k, pair
            if not gain:
                break
            found = [loose.take(length) for length in better]
            loose.give(inside[place], lengths[inside[place]])
            inside[place : place + 1] = found
            gap -= gain
        sequences.append(inside)
    return sequences


def search(lengths: Sequence[int], capacity: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Sequences of at most ``capacity`` tokens, as lists of positions in ``lengths``, all of which are 1 to ``capacity``."""
    found = _filled(lengths, range(len(lengths)), capacity, exchange=False)
    full = [inside for inside in found if sum(lengths[k] for k in inside) == capacity]
    open_pieces = [k for inside in found if sum(lengths[k] for k in inside) < capacity for k in inside]
    again = _filled(lengths, open_pieces, capacity, exchange=True)
    return full + again if len(full) + len(again) < len(found) else found


def _placing(names: list[str], capacity: int, level: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """The search of one group as a function of its rows, in pass ``level``."""

    def place(table: pa.Table) -> pa.Table:
        lengths, group = table.column("length").to_pylist(), table.column("_group")[0].as_py()
        found = search(lengths, capacity)
        fill = [sum(lengths[k] for k in inside) for inside in found]
        # The emptiest sequences go on to the next pass, until they hold OPEN_PIECES.
        opened, held = set(), 0
        for k in sorted(range(len(found)), key=fill.__getitem__):
            if last or held >= OPEN_PIECES or fill[k] == capacity:
                break
            opened.add(k)
            held += len(found[k])
        ids, offsets, still = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), np.zeros(len(lengths), bool)
        for k, inside in enumerate(found):
            at = 0
            for number in inside:
                ids[number], offsets[number], still[number] = (level << 58) + (group << 20) + k, at, k in opened
                at += lengths[number]
        next_group = np.full(len(lengths), group // MERGED_GROUPS)
        columns = [*(table.column(c) for c in names), *map(pa.array, (ids, offsets, next_group, still))]
        return pa.table(columns, names=[*names, "sequence_id", "offset", "_group", "_open"])

    return place


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset: their sequence and their place in it, without gaps from 0.

    Uses the column ``length``, 1 to ``capacity``; other columns stay as they
    are. One row per input row, repeated rows included. ``pieces`` should be a
    stored table, since it is read twice.
    """
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    rows = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    found = {"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long"), "_group": F.lit(0).cast("long"), "_open": F.lit(True)}
    schema = pieces.withColumns(found).schema
    done, level = [], 0
    while True:
        place = _placing(pieces.columns, capacity, level, groups == 1)
        packed = stored(rows.groupBy("_group").applyInArrow(place, schema), "packed")
        done.append(packed.where("not _open").drop("_group", "_open"))
        if groups == 1:
            return reduce(DataFrame.unionByName, done)
        rows = packed.where("_open").drop("sequence_id", "offset", "_open")
        groups, level = -(-groups // MERGED_GROUPS), level + 1


def sequences(packed: DataFrame) -> DataFrame:
    """The sequences of packed pieces with their token ids: sequence_id, ids (little-endian unsigned 32-bit integers)."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(inside, F.lit(b""), lambda before, piece: F.concat(before, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def document_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens, and a checksum of its ids."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(spark.read.parquet(f"{folder}/documents.parquet"), path)
    checked = stored(pieces.select("doc_id", "piece", "start", F.col("length").cast("long"), F.crc32("ids").alias("ids_crc32")), "token-pieces")
    return pack(checked).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
