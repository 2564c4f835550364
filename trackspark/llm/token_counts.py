"""Token counts of texts by two-tier lookup of pre-token lengths, without shuffling pre-tokens.

The token count of a text is the sum over its blank-separated pre-tokens. A
compact hash table of frequent pre-tokens' lengths goes to every worker; what it
misses is encoded by the tokenizer once and remembered in the worker's cache.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trackspark.llm.common import slices, text_or_empty

#: Texts of more tokens than this are over the limit.
TOKEN_LIMIT = 2048
#: Entries of the broadcast table, and documents from which it is filled. They set the speed, never a count.
FREQUENT_ENTRIES, FREQUENT_DOCUMENTS = 50_000, 2_000
#: Pre-tokens that a worker remembers before it starts anew.
REMEMBERED = 700_000
#: Bytes of text that are counted together.
TEXT_BYTES = 4 << 20


def pre_tokens(text: str) -> list[str]:
    """The text cut at every blank and line break.

    Cutting there never changes a count for tokenizers that drop white space
    before they form words; other white space stays inside for the tokenizer.
    """
    return text.replace("\n", " ").split(" ")


class LengthCache:
    """Token counts of pre-tokens: a fixed table of frequent ones, then a bounded cache filled by the tokenizer."""

    def __init__(self, tokenizer: str, frequent: dict[str, int], remembered: int = REMEMBERED):
        self.tokenizer, self.frequent, self.remembered = Tokenizer.from_str(tokenizer), frequent, remembered
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache: dict[str, int] = {}

    def encode(self, words: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        frequent, cuts = self.frequent, [pre_tokens(text) for text in texts]
        missed = [[cut for cut in found if cut not in frequent] for found in cuts]
        needed = set().union(*missed)
        new = needed.difference(self.cache)
        if len(self.cache) + len(new) > self.remembered:
            self.cache.clear()
            new = needed
        new = list(new)
        self.cache.update(zip(new, self.encode(new)))
        seen = self.cache
        return [sum([frequent[c] for c in found if c in frequent]) + sum([seen[c] for c in rest]) for found, rest in zip(cuts, missed)]


_CACHES: dict[str, LengthCache] = {}


def frequent_lengths(docs: DataFrame, tokenizer: str, entries: int = FREQUENT_ENTRIES, documents: int = FREQUENT_DOCUMENTS) -> dict[str, int]:
    """Lengths of pre-tokens that are frequent in a random sample of about ``documents`` texts."""
    rows = max(1, docs.count())

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in slices(batches, "text", TEXT_BYTES):
            for text in batch.column("text").to_pylist():
                found.update(pre_tokens(text))
        top = found.most_common(entries)
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    sample = docs.select("text").sample(min(1.0, documents / rows), seed=1).mapInArrow(counts, "word string, n long")
    words = [r.word for r in sample.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(entries).collect()]
    return dict(zip(words, LengthCache(tokenizer, {}).encode(words)))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every text: doc_id, n_bytes (UTF-8), n_tokens, over_limit.

    Counts equal those of the tokenizer file's own library for the whole text,
    without added begin, end or padding tokens. Null texts count as empty and
    have none. One row per input row; other columns of ``docs`` don't matter.
    The tokenizer must drop white space, as word-level vocabularies do.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, frequent_lengths(rows, tokenizer)))  # a vocabulary and at most FREQUENT_ENTRIES words
    key = hashlib.sha256(tokenizer.encode()).hexdigest()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        if key not in _CACHES:
            _CACHES.clear()
            _CACHES[key] = LengthCache(*shared.value)
        for batch in slices(batches, "text", TEXT_BYTES):
            found = _CACHES[key].count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64()), batch.column("n_bytes")], ["doc_id", "n_tokens", "n_bytes"])

    counted = rows.withColumn("n_bytes", F.octet_length("text").cast("long")).mapInArrow(count, "doc_id long, n_tokens long, n_bytes long")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Count the tokens of all documents with the lower-case word vocabulary."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path)
