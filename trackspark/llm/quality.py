"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features are shares of character classes, its
length and how often its words repeat, with those of the lines before and after
it. Forward-backward gives each line's probability of being good; weighted by
the lines' lengths, these make up the document's quality, which a logistic curve
fitted on the same labelled documents turns into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.llm.common import slices, text_or_empty
from trackspark.llm.linear_chain import Chain, fit, marginals

#: Documents from this score on count as good.
GOOD_SCORE = 0.3
#: At most so many labelled documents are used to fit the model; all documents are scored.
FIT_DOCUMENTS = 4_000
#: Bytes of text that are scored together.
TEXT_BYTES = 2 << 20

#: Character classes whose shares are features; bytes of other scripts than ASCII are letters.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!", b"|<>{}[]/\\_=~", b"#$%&*@^+`", b" \t\r\v\f")
_CLASS = np.full(256, len(CLASSES), np.uint8)
for _number, _bytes in enumerate(CLASSES):
    _CLASS[list(_bytes)] = _number
_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


class Lines(NamedTuple):
    """Lines of a batch of texts: features, lengths, and where each text's lines begin and how many there are."""

    features: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


class Model(NamedTuple):
    """Centre and spread of the features, the fitted chain, and slope and offset of the logistic curve."""

    centre: np.ndarray
    spread: np.ndarray
    chain: Chain
    slope: float
    offset: float


def line_features(texts: list[bytes]) -> Lines:
    """Features of all lines of ``texts`` (UTF-8), without those of their neighbours."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    begins = np.concatenate([[0], ends[:-1] + 1])
    sizes = ends - begins
    text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    last = np.searchsorted(ends, text_ends)
    starts = np.concatenate([[0], last[:-1] + 1])
    kinds = _CLASS[data]
    whole = np.maximum(sizes, 1)
    shares = [np.add.reduceat((kinds == k), begins, dtype=np.int32) / whole for k in range(len(CLASSES))]
    # A word's hash tells whether it repeats the word before it or the one before that.
    blank = (kinds == len(CLASSES) - 1) | (data == 10)
    first = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    repeats = np.zeros((2, len(begins)))
    words = np.zeros(len(begins))
    if len(first):
        index = np.arange(len(data))
        begun = np.zeros(len(data), np.int64)
        begun[first] = first
        place = index - np.maximum.accumulate(begun)
        mixed = np.where(blank, np.uint64(0), (data.astype(np.uint64) + np.uint64(1)) * _POWERS[place & 63])
        hashes = np.add.reduceat(mixed, first)
        line = np.searchsorted(ends, first)
        words = np.bincount(line, minlength=len(begins)).astype(float)
        for k in (1, 2):
            same = (hashes[k:] == hashes[:-k]) & (line[k:] == line[:-k])
            repeats[k - 1] = np.bincount(line[k:][same], minlength=len(begins))
    per_word = np.maximum(words, 1)
    columns = [np.sqrt(s) for s in shares] + [np.log1p(sizes), sizes / per_word / 10, *(np.sqrt(repeats / per_word)), sizes == 0]
    return Lines(np.column_stack(columns).astype(float), sizes, starts, last - starts + 1)


def with_neighbours(features: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each line's features, those of the line before and after it in the same text, and a constant."""
    before, after = np.roll(features, 1, 0), np.roll(features, -1, 0)
    before[starts] = 0
    after[np.append(starts[1:], len(features)) - 1] = 0
    return np.hstack([features, before, after, np.ones((len(features), 1))])


def document_quality(model: Model, lines: Lines) -> np.ndarray:
    """Length-weighted mean of the lines' probabilities of being good."""
    features = with_neighbours((lines.features - model.centre) / model.spread, lines.starts)
    good = marginals(features @ model.chain.weights, model.chain.transitions, lines.starts, lines.counts)[0][:, 1]
    weight = lines.sizes + 1.0
    return np.add.reduceat(good * weight, lines.starts) / np.add.reduceat(weight, lines.starts)


def fit_model(lines: Lines, good: np.ndarray) -> Model:
    """Fit the chain to documents' labels.

    All lines of a good document are good. Those of a bad one are all taken as
    bad at first; a second fit takes as good the ones that the first finds good,
    unless that leaves less than half of the document bad.
    """
    centre, spread = lines.features.mean(0), lines.features.std(0) + 1e-3
    features = with_neighbours((lines.features - centre) / spread, lines.starts)
    owner = np.repeat(np.arange(len(good)), lines.counts)
    labels = good[owner].astype(int)
    chain = fit(features, labels, lines.starts, lines.counts, 2)
    model = Model(centre, spread, chain, 1.0, 0.0)
    found = marginals(features @ chain.weights, chain.transitions, lines.starts, lines.counts)[0][:, 1]
    clear = (document_quality(model, lines) < 0.5)[owner]
    chain = fit(features, np.where((labels == 0) & clear, found > 0.5, labels).astype(int), lines.starts, lines.counts, 2)
    model = Model(centre, spread, chain, 1.0, 0.0)
    quality = np.column_stack([document_quality(model, lines), np.ones(len(good))])
    curve = np.zeros(2)
    for _ in range(50):  # Newton steps for the logistic curve, with a small penalty that keeps it finite
        p = 1 / (1 + np.exp(-quality @ curve))
        curve += np.linalg.solve((quality * (p * (1 - p))[:, None]).T @ quality + 0.05 * np.eye(2), quality.T @ (good - p) - 0.05 * curve)
    return Model(centre, spread, chain, *curve.tolist())


def held_out(id_col: str = "doc_id") -> Column:
    """Documents whose labels are never used to fit: a fifth of them, by the CRC-32 of the id."""
    return F.crc32(F.encode(F.col(id_col).cast("string"), "UTF-8")) % 5 == 0


def train_quality_model(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS) -> Model | None:
    """Fit on at most ``documents`` labelled documents that aren't held out; None if there are none."""
    known = labels.where(F.col("quality").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    rows = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id")  # at most ``documents`` ids

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            lines = line_features(batch.column("text").cast(pa.binary()).to_pylist())
            cells = [lines.features[a : a + n].tobytes() for a, n in zip(lines.starts, lines.counts)]
            sizes = [lines.sizes[a : a + n].astype(np.int64).tobytes() for a, n in zip(lines.starts, lines.counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(cells, pa.binary()), pa.array(sizes, pa.binary())], ["doc_id", "quality", "features", "sizes"])

    found = rows.select("doc_id", F.col("quality").cast("long"), "text").mapInArrow(features, "doc_id long, quality long, features binary, sizes binary").collect()
    if not found:
        return None
    found.sort(key=lambda r: r.doc_id)
    sizes = [np.frombuffer(r.sizes, np.int64) for r in found]
    counts = np.array([len(s) for s in sizes])
    cells = np.frombuffer(b"".join(bytes(r.features) for r in found)).reshape(counts.sum(), -1)
    return fit_model(Lines(cells, np.concatenate(sizes), np.cumsum(counts) - counts, counts), np.array([r.quality > 0 for r in found], float))


def _scores(texts: pa.Array, model: Model | None) -> np.ndarray:
    if model is None:
        return np.full(len(texts), 0.5)
    quality = document_quality(model, line_features(texts.cast(pa.binary()).to_pylist()))
    return 1 / (1 + np.exp(-(model.slope * quality + model.offset)))


def score_quality(docs: DataFrame, model: Model | None) -> DataFrame:
    """Quality of every document: doc_id, held_out, score (0 to 1), predicted (1 from GOOD_SCORE on).

    Null texts count as empty; an empty text is one empty line. Without a model,
    that is without any label, every score is 0.5. One row per input row.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(batch.column("text"), model), pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double").select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the model doesn't reject, with all their columns.

    Each row is judged by its own text, so null and repeated ids don't matter.
    """
    model = train_quality_model(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            yield batch.filter(pa.array(_scores(batch.column("text").fill_null(""), model) >= GOOD_SCORE))

    return docs.mapInArrow(keep, docs.schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learn quality from the labelled documents and score all documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_quality(docs, train_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet")))
