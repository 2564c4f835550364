"""Near-duplicate documents by SetSketch registers over five-word shingles.

A sketch holds, for each of many hash functions, the minimum over a document's
shingles on an exponential scale, cut off to a whole number. Registers of a union
are the larger ones of its parts, and equal registers are as likely as the sets
are similar. Documents that agree in a band of registers are candidates. The
likelihood of all registers together estimates their similarity, and pairs that
may be similar enough are confirmed on their complete sets of shingles.

Only as many links are confirmed as the groups need: the members of a bucket are
compared with one of them first, then with several, and at last all that are
still in different groups with each other. After the first comparison, buckets
are split by set size. Shingles that at most three documents have name the pairs
that share them; for all other pairs they rule out partners that a document can't
be similar enough to. So texts that share a long passage but differ in the rest
aren't compared pair by pair, nor are edits of one text that lie far apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.llm.common import ROW, components, numbered, slices, stored, text_or_empty, with_ids

#: Words in a shingle.
SHINGLE_WORDS = 5
#: Documents are linked from this share of common shingles on, unless another is given: (85, 100) is 0.85.
SIMILARITY = (85, 100)
#: Registers in a band, and the share of just similar enough pairs that may have no band in common.
BAND_REGISTERS, MISSED = 5, 1e-5
#: Base of the exponential scale, rate of the minima and largest register.
SCALE, RATE, LARGEST = 1.001, 20.0, (1 << 16) - 1
#: Standard errors by which an estimate may fall short before a pair is given up.
TOLERANCE = 4.0
#: Members of a bucket that the others are compared with, round by round; 0 stands for all that are still apart.
LEADERS = (1, 16, 0)
#: Set sizes whose natural logarithms, times this, have the same whole part are of one class: about 4% wide.
SIZE_CLASSES = 25
#: Bytes of text that are sketched together, and of compressed text that are unpacked together.
TEXT_BYTES, PACKED_BYTES = 2 << 20, 1 << 19

_WORD_BASE, _SHINGLE_BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_BLANK = np.zeros(256, bool)
_BLANK[list(b" \t\n\v\f\r")] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def band_count(similarity: tuple[int, int]) -> int:
    """Bands by which pairs of this similarity are found in all but a share of MISSED cases."""
    return math.ceil(math.log(MISSED) / math.log1p(-((similarity[0] / similarity[1]) ** BAND_REGISTERS)))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


def shingles(texts: list[bytes], words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 64-bit shingle hashes of all texts (UTF-8), sorted within each text, and where each text's begin.

    A text of fewer words has its whole sequence as one shingle; one without
    words has none. Letters A to Z count as lower case.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    blank = _BLANK[data]
    first = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    begun = np.zeros(len(data), np.int64)
    begun[first] = first
    place = np.arange(len(data)) - np.maximum.accumulate(begun)
    place[blank] = 0
    cells = np.where(blank, np.uint64(0), (_LOWER[data] + np.uint64(1)) * _powers(_WORD_BASE, int(place.max()) + 1)[place])
    hashes = _mix(np.add.reduceat(cells, first))
    ends = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(ends, first, "right")
    counts = np.bincount(owner, minlength=len(texts))
    starts = np.cumsum(counts) - counts
    powers = _powers(_SHINGLE_BASE, words)
    sums = np.zeros(len(hashes), np.uint64)
    left = starts[owner] + counts[owner] - np.arange(len(hashes))  # words from here to the text's end
    for k in range(words):
        sums[: len(hashes) - k] += np.where(left[: len(hashes) - k] > k, hashes[k:], np.uint64(0)) * powers[k]
    whole = (left >= words) | ((counts[owner] < words) & (left == counts[owner]))
    found, owner = _mix(sums[whole]), owner[whole]
    edges = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
    for begin, end in zip(edges, edges[1:]):
        found[begin:end].sort()
    new = np.concatenate([[True], (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])])
    return found[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def registers(found: np.ndarray, bounds: np.ndarray, n: int = band_count(SIMILARITY) * BAND_REGISTERS) -> np.ndarray:
    """Sketches of sets that lie one after another: one row of ``n`` registers each; empty sets have zeros."""
    out = np.zeros((len(bounds) - 1, n), np.uint16)
    full = np.flatnonzero(np.diff(bounds))
    if not len(full):
        return out
    least = np.empty((len(full), n), np.uint64)
    for k, factor in enumerate(_mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)):
        least[:, k] = np.minimum.reduceat(found * factor, bounds[full])
    exponential = -np.log1p(-(least.astype(float) + 0.5) / 2.0**64) / RATE
    out[full] = np.clip(np.floor(1 - np.log(exponential) / np.log(SCALE)), 0, LARGEST)
    return out


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum likelihood estimate of the similarity of pairs of sets, from their registers and known sizes."""
    more, less = (a > b).sum(1), (a < b).sum(1)
    same = a.shape[1] - more - less
    u = size_a / (size_a + size_b)
    v = 1 - u

    def chance(x: np.ndarray) -> np.ndarray:  # that one register is larger than the other
        return np.clip(-np.log1p(-x * (SCALE - 1) / SCALE) / np.log(SCALE), 1e-12, 1)

    def likelihood(j: np.ndarray) -> np.ndarray:
        up, down = chance(u - v * j), chance(v - u * j)
        return more * np.log(up) + less * np.log(down) + same * np.log(np.clip(1 - up - down, 1e-12, 1))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(30):  # the likelihood has one peak
        one, two = low + (high - low) / 3, high - (high - low) / 3
        rising = likelihood(one) < likelihood(two)
        low, high = np.where(rising, one, low), np.where(rising, high, two)
    return (low + high) / 2


def sketches(docs: DataFrame, bands: int) -> DataFrame:
    """Sketch of every document: doc_id, n_shingles, content (equal for equal sets), registers (16 bits each)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            found, bounds = shingles(batch.column("text").cast(pa.binary()).to_pylist())
            sizes = np.diff(bounds)
            content = np.zeros((len(sizes), 2), np.uint64)
            if len(found):
                full = sizes > 0
                for k, other in enumerate((_mix(found + _WORD_BASE), _mix(found + _SHINGLE_BASE))):
                    content[full, k] = np.add.reduceat(other, bounds[:-1][full])
            rows = registers(found, bounds, bands * BAND_REGISTERS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([c.tobytes() for c in content], pa.binary()), pa.array([r.tobytes() for r in rows], pa.binary())],
                ["doc_id", "n_shingles", "content", "registers"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return rows.mapInArrow(sketch, "doc_id long, n_shingles long, content binary, registers binary")


def _similar(pairs: DataFrame, sets: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Pairs (a, b) whose registers don't rule out that they are similar enough."""
    wanted = similarity[0] / similarity[1]
    wanted -= TOLERANCE * (wanted * (1 - wanted) / (band_count(similarity) * BAND_REGISTERS)) ** 0.5

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1) for c in ("registers_a", "registers_b"))
                near = estimated_similarity(a, b, *(batch.column(c).to_numpy() for c in ("size_a", "size_b")))
                yield batch.select(["a", "b"]).filter(pa.array(near >= wanted))

    for end in "ab":
        side = sets.select(F.col("doc_id").alias(end), F.col("n_shingles").alias(f"size_{end}"), F.col("registers").alias(f"registers_{end}"))
        pairs = pairs.join(side, end)
    return pairs.mapInArrow(judge, "a long, b long")


def _confirmed(pairs: DataFrame, docs: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Pairs (a, b) whose complete sets of shingles are similar enough."""
    many, out_of = similarity

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(iter([whole]), "text_a", PACKED_BYTES):
                texts = [_unpacked(batch.column(c)) for c in ("text_a", "text_b")]
                (a, bounds_a), (b, bounds_b) = map(shingles, texts)
                keep = []
                for k in range(batch.num_rows):
                    one, two = a[bounds_a[k] : bounds_a[k + 1]], b[bounds_b[k] : bounds_b[k + 1]]
                    common = len(np.intersect1d(one, two, assume_unique=True))
                    keep.append(out_of * common >= many * (len(one) + len(two) - common))
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    ids = pairs
    for end in "ab":
        side = with_ids(docs, ids.select(F.col(end).alias("doc_id")), "doc_id")
        pairs = pairs.join(side.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}")), end)
    return pairs.mapInArrow(confirm, "a long, b long")


def _packed_texts(docs: DataFrame) -> DataFrame:
    """Texts of the documents, compressed because they are shuffled to their candidates: doc_id, text."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            packed = [len(text).to_bytes(8, "little") + pa.compress(text, "zstd", asbytes=True) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "text"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(pack, "doc_id long, text binary")


def _unpacked(column: pa.Array) -> list[bytes]:
    return [pa.decompress(text[8:], int.from_bytes(text[:8], "little"), "zstd", asbytes=True) for text in column.to_pylist()]


def _rare_shingles(texts: DataFrame) -> DataFrame:
    """How many shingles just these rows of ``texts`` have, for up to three rows: holders (ascending ids), n."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", PACKED_BYTES):
            found, bounds = shingles(_unpacked(batch.column("text")))
            owner = np.repeat(batch.column("doc_id").to_numpy(), np.diff(bounds))
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(found.view(np.int64))], ["doc_id", "shingle"])

    found = texts.select("doc_id", "text").mapInArrow(spread, "doc_id long, shingle long")
    # The exclusive or of three ids, the least and the largest gives the one between.
    held = found.groupBy("shingle").agg(F.count("*").alias("rows"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.bit_xor("doc_id").alias("all"))
    holders = F.expr("CASE rows WHEN 1 THEN array(low) WHEN 2 THEN array(low, high) ELSE array(low, low ^ high ^ all, high) END")
    return held.where("rows <= 3").groupBy(holders.alias("holders")).agg(F.count("*").alias("n"))


def _sharing_rare(rare: DataFrame, sizes: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Pairs (a, b) from different groups that share rare shingles and may be similar enough."""
    many, out_of = similarity
    couples = F.expr("filter(array((holders[0], holders[1]), (holders[0], get(holders, 2)), (holders[1], get(holders, 2))), x -> x.col2 IS NOT NULL)")
    pairs = rare.where("size(holders) > 1").select(F.explode(couples).alias("pair"), "n").groupBy(F.col("pair.col1").alias("a"), F.col("pair.col2").alias("b")).agg(F.sum("n").alias("n"))
    for end in "ab":
        pairs = pairs.join(sizes.select(F.col("doc_id").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in ("part", "size", "shared")]), end)
    common = F.least(F.col("n") + F.least("shared_a", "shared_b"), "size_a", "size_b")
    return pairs.where("part_a <> part_b").where(out_of * common >= many * (F.col("size_a") + F.col("size_b") - common)).select("a", "b")


def _bands(bands: int) -> Column:
    """Hashes of a sketch's bands, in order."""
    width = 2 * BAND_REGISTERS
    return F.array(*[F.xxhash64(F.lit(k), F.substring("registers", k * width + 1, width)) for k in range(bands)])


def _size_class(size: Column) -> Column:
    return F.floor(F.log(size.cast("double")) * SIZE_CLASSES)


def _by_size(placed: DataFrame, sets: DataFrame, texts: DataFrame, similarity: tuple[int, int]) -> tuple[DataFrame, DataFrame]:
    """Split open buckets by the size of the smaller set of a pair, and leave out members that can't have a link.

    Pairs that share a rare shingle are returned too, as (a, b). In all other pairs
    rare shingles are in no intersection, so they bound how large a partner in a
    bucket may be. A member is ``inner`` where its own size belongs: the
    smaller set of every possible pair is inner in a bucket that holds the larger one too.
    ``earlier`` lists the member's buckets of the bands before this one.
    """
    many, out_of = similarity
    open_members = stored(placed.join(_open(placed).select("bucket"), "bucket").select("doc_id", "bucket", "part"), "open-members")
    ids = stored(open_members.select("doc_id", "part").distinct(), "open-documents")
    rare = stored(_rare_shingles(with_ids(texts, ids, "doc_id")), "rare-shingles")
    own = rare.select(F.explode("holders").alias("doc_id"), "n").groupBy("doc_id").agg(F.sum("n").alias("own"))
    sizes = ids.join(with_ids(sets, ids, "doc_id").select("doc_id", F.col("n_shingles").alias("size"), _bands(band_count(similarity)).alias("bands")), "doc_id").join(own, "doc_id", "left")
    sizes = stored(sizes.withColumn("shared", F.col("size") - F.coalesce("own", F.lit(0))), "shared-shingles")
    pairs = stored(_sharing_rare(rare, sizes, similarity), "pairs")
    largest = F.floor(F.col("shared") * (many + out_of) / many) - F.col("size")  # size of the largest set that may be similar enough
    sizes = sizes.withColumn("largest", largest).withColumn("smallest", F.greatest(F.lit(1), F.floor(F.col("size") * many / out_of)))
    sizes = sizes.where("largest >= smallest").select(
        "doc_id",
        "size",
        "largest",
        "bands",
        F.when(F.col("largest") >= F.col("size"), _size_class(F.col("size"))).alias("home"),
        F.explode(F.sequence(_size_class(F.col("smallest")), _size_class(F.least("size", "largest")))).alias("class"),
    )
    members = open_members.join(stored(sizes, "sizes"), "doc_id").select(
        "doc_id",
        F.xxhash64("bucket", "class").alias("bucket"),
        "part",
        F.coalesce(F.col("home") == F.col("class"), F.lit(False)).alias("inner"),
        "size",
        "largest",
        F.slice("bands", F.lit(1), F.array_position("bands", F.col("bucket")).cast("int") - 1).alias("earlier"),
    )
    return stored(members, "members-by-size"), pairs


def _open(placed: DataFrame, *more: Column) -> DataFrame:
    """Buckets that still hold documents of different groups."""
    return placed.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.max("inner").alias("any"), *more).where("low < high and any")


def _apart(placed: DataFrame, leaders: int) -> DataFrame:
    """Pairs (a, b) of members of one bucket, one of them inner, that are in different groups so far.

    With ``leaders``, members are paired only with so many of the bucket's inner
    members. Half of these have the fewest rare shingles: among edits of
    one text they are the closest to it, and so to the others. The rest are drawn
    by hash. With 0, members are paired with all of them, each pair in the first
    band that it shares.
    """
    sides = ["doc_id", "part", "inner", "size", "largest", "earlier"]
    central = leaders // 2
    own = F.try_divide(-F.col("largest"), F.col("size"))  # grows with the share of rare shingles
    drawn = [F.min(F.when(F.col("inner") & (F.pmod(F.xxhash64("doc_id"), F.lit(central)) == k), F.struct(own, F.xxhash64("doc_id"), *sides))) for k in range(central)]
    drawn += [F.min(F.when(F.col("inner"), F.struct(F.lit(0.0), F.xxhash64("doc_id", "bucket", F.lit(k)), *sides))) for k in range(central, leaders)]
    buckets = stored(_open(placed, F.array(*drawn).alias("leaders")).select("bucket", "leaders"), "open-buckets")
    rest = placed.join(buckets.select("bucket"), "bucket")
    inner = buckets.select("bucket", F.explode("leaders").alias("l")).select("bucket", "l.*") if leaders else rest.where("inner")
    other = inner.select("bucket", *[F.col(c).alias(f"other_{c}") for c in sides])
    possible = "part <> other_part and size <= other_largest and other_size <= largest"
    if not leaders:
        possible += " and (not inner or doc_id < other_doc_id) and not arrays_overlap(earlier, other_earlier)"
    pairs = rest.join(other, "bucket").where(possible)
    return pairs.select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """Groups of near-duplicate documents, linked from ``similarity`` on.

    Columns: doc_id, n_shingles, component_id (smallest doc_id that links
    reach), kept (whether that is the document itself). Null texts count as
    empty; empty texts link with nothing. One row per input row; rows that
    repeat an id count as one document, whose text is any of theirs.
    """
    every = stored(sketches(docs, band_count(similarity)), "sketches")
    # Documents with equal sets are one from here on, under their smallest id.
    classes = stored(
        every.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "equal-sets"
    )
    sets = stored(with_ids(every, classes.select(F.col("first_id").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"]), "sets")
    in_bands = sets.select("doc_id", F.explode(_bands(band_count(similarity))).alias("bucket"))
    shared = in_bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(in_bands.join(stored(shared, "buckets"), "bucket"), "members")
    candidates = with_ids(docs.select(F.col("doc_id").cast("long"), "text"), members, "doc_id")
    texts = stored(_packed_texts(candidates).dropDuplicates(["doc_id"]), "candidate-texts")

    # Before sizes are looked at, every member may be the smaller set of a pair.
    anyone = ["true AS inner", "0L AS size", "0L AS largest", "CAST(array() AS array<bigint>) AS earlier"]
    placed, groups, judged = members.selectExpr("doc_id", "bucket", "doc_id AS part", *anyone), None, None
    for turn, leaders in enumerate(LEADERS):
        if turn:
            placed = placed.join(groups, F.col("doc_id") == F.col("id"), "left").withColumn("part", F.coalesce("component_id", "doc_id"))
            placed = stored(placed.drop("id", "component_id"), "placed")
        if turn == 1:
            placed, sharing = _by_size(placed, sets, texts, similarity)
        pairs = _apart(placed, leaders)
        if turn == 1:
            pairs = pairs.unionByName(sharing).distinct()
        near = stored(_similar(pairs if judged is None else pairs.join(judged, ["a", "b"], "left_anti"), sets, similarity), "near")
        found = stored(_confirmed(near, texts, similarity), "links")
        judged = near if judged is None else judged.unionByName(near)
        # Groups so far stand for the links that made them.
        groups = components(found if groups is None else found.unionByName(groups.select(F.col("id").alias("a"), F.col("component_id").alias("b"))))

    # Documents without copies or links are alone, so only the others are looked up; empty ones get keys that no set has.
    reached = classes.join(groups, F.col("first_id") == F.col("id"), "left").where("copies > 1 or component_id is not null")
    reached = stored(reached.select("content", F.coalesce("component_id", "first_id").alias("component_id")), "classes")
    content = F.when(F.col("n_shingles") > 0, F.col("content")).otherwise(F.unhex(F.hex("doc_id")))
    found = every.withColumn("content", content).join(reached, "content", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame, similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that stay, with all columns: of each group the one with the smallest id, null ids last."""
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"), similarity).select(F.col("doc_id").alias(ROW), "component_id")
    place = F.struct(F.col("doc_id").isNull(), F.col("doc_id").cast("long"), F.col(ROW))
    keep = rows.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id").agg(F.min_by(ROW, place).alias(ROW)).select(ROW)
    return with_ids(rows, keep, ROW).drop(ROW)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
