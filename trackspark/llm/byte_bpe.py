"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside Spark tasks.

A task keeps the rank file's merge table in an in-memory DuckDB database. The
distinct pre-tokens of a batch of texts become token-position rows; a recursive
query joins neighbouring rows with the merge table and contracts each word's
leftmost pair of minimum rank until no pair is left. Words recur, so a task
remembers the ids of those it has met. Decoding joins token-position rows with
the vocabulary and aggregates the pieces in order.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.llm.common import slices, text_or_empty

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of a word up to which the recursive query merges it; it makes one pass for each merge of the longest word.
QUERY_BYTES = 64
#: Words handed to one recursive query, and words (and cuts of texts) whose ids a task remembers.
QUERY_WORDS, REMEMBERED = 20_000, 500_000
#: Bytes of text that are encoded together.
TEXT_BYTES = 4 << 20

# start: one row per token; spot and upto are the word's number times 256 plus the byte where the token begins or ends.
# best packs the merge's id with the bytes where the pair's left token begins, its right one begins, and its right one ends.
MERGE_SQL = """
with recursive tokens(spot, upto, id, step) as (
    select spot, upto, id, 0::utinyint from start
    union all
    (with best as (
        select l.spot >> 8 as word,
               min((m.merged::bigint << 24) + ((l.spot & 255) << 16) + ((r.spot & 255) << 8) + (r.upto & 255)) as pair
        from tokens l join tokens r on r.spot = l.upto join merges m on m.pair = l.id::bigint * 65536 + r.id
        group by all)
     select t.spot,
            if((t.spot & 255) = ((pair >> 16) & 255), (t.spot - (t.spot & 255) + (pair & 255))::int, t.upto),
            if((t.spot & 255) = ((pair >> 16) & 255), (pair >> 24)::int, t.id),
            (t.step + 1)::utinyint
     from tokens t join best on best.word = t.spot >> 8
     where (t.spot & 255) <> ((pair >> 8) & 255)))
select t.spot, t.id
from tokens t join (select spot >> 8 as word, max(step) as step from tokens group by all) last
  on last.word = t.spot >> 8 and last.step = t.step
order by t.spot
"""
DECODE_SQL = "select string_agg(piece, '' order by spot) from ids join vocabulary using (id)"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a tiktoken rank file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merge_by_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge one long word: always the leftmost pair of minimum rank, found with a heap."""
    ends, before = list(range(1, len(word) + 1)), list(range(-1, len(word)))
    heap = [(r, i, i + 2) for i in range(len(word) - 1) if (r := ranks.get(word[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, at, end = heapq.heappop(heap)
        middle = ends[at]
        if middle < 0 or middle >= len(word) or ends[middle] != end:
            continue
        ends[at], ends[middle] = end, -1
        if end < len(word):
            before[end] = at
            if (r := ranks.get(word[at : ends[end]])) is not None:
                heapq.heappush(heap, (r, at, ends[end]))
        if at and (r := ranks.get(word[before[at] : end])) is not None:
            heapq.heappush(heap, (r, before[at], end))
    return [ranks[word[at:end]] for at, end in enumerate(ends) if end > 0]


class ByteBpe:
    """Encoder and decoder of one vocabulary, with a DuckDB database of its own."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.words: dict[str, bytes] = {}
        self.cuts: dict[str, bytes] = {}
        self.db = duckdb.connect()
        self.db.execute("set threads = 1")
        self.db.execute("set memory_limit = '500MB'")
        pairs = [
            (ranks[token[:k]] * 65536 + ranks[token[k:]], rank)
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        ]
        self._table("merges", pair=np.array([p for p, _ in pairs], np.int64), merged=np.array([m for _, m in pairs], np.int32))
        # A piece holds one character per byte, moved up by 256 so that none is a control character.
        pieces = pa.array(["".join(chr(256 + b) for b in token) for token in ranks])
        self._table("vocabulary", id=np.array(list(ranks.values()), np.int32), piece=pieces)

    def _table(self, name: str, **columns) -> None:
        self.db.register("_given", pa.table(columns))
        self.db.execute(f"create or replace table {name} as select * from _given")
        self.db.unregister("_given")

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of at most QUERY_BYTES bytes, as little-endian 32-bit integers."""
        found: list[bytes] = []
        for first in range(0, len(words), QUERY_WORDS):
            some = words[first : first + QUERY_WORDS]
            lengths = np.array([len(w) for w in some])
            starts = np.cumsum(lengths) - lengths
            data = np.frombuffer(b"".join(some), np.uint8)
            at = (np.repeat(np.arange(len(some)) * 256 - starts, lengths) + np.arange(len(data))).astype(np.int32)
            self._table("start", spot=at, upto=at + 1, id=self.byte_ids[data])
            out = self.db.execute(MERGE_SQL).fetchnumpy()
            ids = np.asarray(out["id"]).astype("<u4").tobytes()
            ends = np.searchsorted(np.asarray(out["spot"]) >> 8, np.arange(len(some) + 1)) * 4
            found += [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        return found

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of ``words``."""
        short, data = [], []
        for word in words:
            raw = word.encode()
            if (rank := self.ranks.get(raw)) is not None:
                self.words[word] = rank.to_bytes(4, "little")
            elif len(raw) > QUERY_BYTES:
                self.words[word] = np.array(merge_by_heap(raw, self.ranks), "<u4").tobytes()
            else:
                short.append(word)
                data.append(raw)
        self.words.update(zip(short, self._merge(data)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers.

        A single blank between two other characters always begins a pre-token,
        so texts are cut there, and each distinct cut is split by the pattern once.
        """
        texts_cuts = [_cuts(text) for text in texts]
        for cuts in texts_cuts:
            cuts[0] = " " + cuts[0]  # tells a text's beginning, which has no blank before it, from other cuts
        needed = set().union(*texts_cuts)
        new = needed.difference(self.cuts)
        if len(self.cuts) + len(new) > REMEMBERED:
            self.cuts.clear()
            new = needed
        split = {cut: self.split(cut[1:] if cut[0] == " " else " " + cut) for cut in new}
        words = {word for found in split.values() for word in found}
        if len(self.words) + len(words) > REMEMBERED:
            self.words.clear()
        self._learn(words.difference(self.words))
        self.cuts.update((cut, b"".join([self.words[word] for word in found])) for cut, found in split.items())
        return [b"".join([self.cuts[cut] for cut in cuts]) for cuts in texts_cuts]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each sequence of ids stands for."""
        ids = np.frombuffer(b"".join(encoded), "<u4")
        ends = np.concatenate([[0], np.cumsum(self.lengths[ids])])[np.cumsum([0] + [len(i) // 4 for i in encoded])].tolist()
        self.db.register("ids", pa.table({"spot": np.arange(len(ids), dtype=np.int32), "id": ids.astype(np.int32)}))
        text = (self.db.execute(DECODE_SQL).fetchall()[0][0] or "").encode("utf-16-le")[::2]
        self.db.unregister("ids")
        return [text[a:b] for a, b in zip(ends[:-1], ends[1:])]


_ADJACENT_BLANKS = regex.compile(r"\s\s|^\s|\s$")
_SINGLE_BLANK = regex.compile(r"(?<=\S) (?=\S)")


def _cuts(text: str) -> list[str]:
    return _SINGLE_BLANK.split(text) if _ADJACENT_BLANKS.search(text) else text.split(" ")


_CODERS: dict[str, ByteBpe] = {}


def _coder(data: bytes) -> ByteBpe:
    """The worker's coder for a rank file's content; workers serve many tasks."""
    key = hashlib.sha256(data).hexdigest()
    if key not in _CODERS:
        _CODERS.clear()
        _CODERS[key] = ByteBpe({base64.b64decode(t): int(r) for t, r in map(bytes.split, data.splitlines())})
    return _CODERS[key]


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: doc_id, n_tokens, ids (little-endian 32-bit integers), decoded (the ids' bytes).

    Null texts count as empty and have no tokens. One row per input row, in
    the same partitions; other columns of ``docs`` don't matter.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary file: about 1 MB whatever the corpus

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks.value)
        for batch in slices(batches, "text", TEXT_BYTES):
            ids = coder.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(coder.decode(ids), pa.binary())],
                ["doc_id", "n_tokens", "ids", "decoded"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, ids binary, decoded binary")


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document the number of tokens and the SHA-256 of its ids and of the text decoded from them."""
    return encode_texts(docs, ranks_path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents with the multilingual byte-level vocabulary and decode them again."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
