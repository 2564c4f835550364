"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled into one stream of words, which is cut
into blocks of equal length. The mix is a sequence of slots, one per block. A
van der Corput sequence visits every slot position once; the interval of the
cumulative weights that a position falls in names the source, so every stretch
of the mix holds the sources close to their weights. A source's slots are ranked
in schedule order, and the slot of rank k takes the source's block k. Sources
whose target exceeds their size go round their stream again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackspark.llm.common import stored, text_or_empty
from trackspark.operators.ranking import rank_within_groups, running_totals

#: Weights given to the sources in order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: A source is read at most so many times.
MAX_EPOCHS = 3
#: Words in a block.
BLOCK_WORDS = 256
#: Slots that are ranked together: stretches of the schedule, whose counts are then summed up.
STRETCH = 1 << 14


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blanks and the codes 9 to 13."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source: (source, size) -> (source, source_size, target).

    Sources sorted by name, null last, get ``weights`` in turn and share the
    total size by weight. A target stops at ``max_epochs`` times its source's
    size; the excess goes to the other sources by weight. Sharing is settled at
    once: with sources in order of size per weight, the capped ones come first,
    and the first source that its share of the rest doesn't fill ends them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ordered = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1))
        .withColumn("cap", max_epochs * F.col("source_size").cast("double"))
    )
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.partitionBy()
    return (
        ordered.withColumn("rest", F.sum("source_size").over(all_rows) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("level", F.col("rest") / F.sum("weight").over(after))
        .withColumn("open", F.col("level") * F.col("weight") <= F.col("cap"))
        .withColumn("share", F.max(F.when(F.col("open"), F.col("level"))).over(all_rows))
        .select("source", "source_size", F.when(F.col("open"), F.col("weight") * F.col("share")).otherwise(F.col("cap")).alias("target"))
    )


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: (source_no, block, slot), where ``slot`` is the place in the mix.

    ``targets`` has source_no and words. A source gets one slot for each block
    that its words fill. Position p of the cumulative slot counts comes at the
    place that p's binary digits name when read backwards.
    """
    by_source = Window.orderBy("source_no")
    counts = (
        targets.withColumn("slots", F.expr(f"cast(ceil(words / {block_words}) as long)"))
        .where("slots > 0")
        .withColumn("first", F.sum("slots").over(by_source) - F.col("slots"))
        .withColumn("digits", F.length(F.bin(F.sum("slots").over(Window.partitionBy()))))
    )
    stretches = counts.withColumn("stretch", F.explode(F.expr(f"sequence(0L, (slots - 1) div {STRETCH})"))).repartition("source_no", "stretch")
    places = stretches.select(
        "source_no",
        "digits",
        F.explode(F.expr(f"sequence(first + stretch * {STRETCH}, first + least(slots, (stretch + 1) * {STRETCH}) - 1)")).alias("position"),
    ).select("source_no", F.expr("cast(conv(reverse(lpad(bin(position), digits, '0')), 2, 10) as long)").alias("slot"))
    return rank_within_groups(places, ["source_no"], ["slot"], "block", "_slots").select("source_no", "block", "slot")


def mix_pieces(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS, block_words: int = BLOCK_WORDS, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """The mix itself and the documents' places in it.

    ``docs`` has doc_id, source and size (words). Returns

    * pieces (doc_id, row_no, slot, from_word, words): the mix, in order of
      slot and place within the block, takes these words of the document;
    * rows (doc_id, row_no, size, source_size, target): every row of ``docs``.
    """
    sized = stored(docs.select("doc_id", "source", "size"), "sizes")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    targets = stored(
        source_targets(sized, weights, max_epochs)
        .withColumn("source_no", F.row_number().over(by_name))
        .withColumn("words", F.round("target").cast("long")),
        "targets",
    )
    order = [F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id"), F.col("size")]
    streams = running_totals(sized, ["source"], order, "size", "start", "_size").withColumnRenamed("source", "_source")
    rows = stored(
        streams.join(targets, F.col("_source").eqNullSafe(F.col("source"))).select(
            "doc_id", "size", "source_size", "target", "source_no", "words", "start", F.monotonically_increasing_id().alias("row_no")
        ),
        "streams",
    )
    taken = (
        rows.where("size > 0 and start < words")
        .withColumn("epoch", F.explode(F.expr("sequence(0L, (words - start - 1) div source_size)")))
        .withColumn("begin", F.expr("start + epoch * source_size"))
        .withColumn("end", F.expr("least(begin + size, words)"))
        .withColumn("block", F.explode(F.expr(f"sequence(begin div {block_words}, (end - 1) div {block_words})")))
        .select(
            "doc_id",
            "row_no",
            "source_no",
            "block",
            F.expr(f"greatest(begin, block * {block_words}) - begin").alias("from_word"),
            F.expr(f"least(end, (block + 1) * {block_words}) - greatest(begin, block * {block_words})").alias("words"),
        )
    )
    pieces = taken.join(schedule(targets.select("source_no", "words"), block_words), ["source_no", "block"])
    return pieces.select("doc_id", "row_no", "slot", "from_word", "words"), rows.select("doc_id", "row_no", "size", "source_size", "target")


def mix_report(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    ``docs`` has doc_id, source and text. Columns: doc_id, size, source_size,
    target (of the document's source), taken. Null texts have size 0 and are
    never taken; a null source is a source of its own. One row per input row.
    """
    pieces, rows = mix_pieces(docs.select("doc_id", "source", word_count(text_or_empty()).alias("size")), weights, max_epochs)
    taken = pieces.groupBy("row_no").agg(F.sum("words").alias("taken"))
    return rows.join(taken, "row_no", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The documents of the mix with all columns of ``docs``, each as often as the mix takes it.

    Documents are kept whole: one that a target ends within counts if at least
    half of it is taken. They are told apart by id, source and text, so null and
    repeated ids don't matter; of rows equal in all three, each is taken as often as
    the one taken most.
    """
    key = F.xxhash64("doc_id", "source", "text")
    copies = (
        mix_report(docs.select(key.alias("doc_id"), "source", "text"), weights, max_epochs)
        .groupBy(F.col("doc_id").alias("_key"))
        .agg(F.max(F.expr("cast(round(try_divide(taken, size)) as int)")).alias("_copies"))
        .where("_copies > 0")
    )
    return (
        docs.join(copies, key == F.col("_key"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*[docs[c] for c in docs.columns])
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to the sources' target weights and report what is taken of each."""
    return mix_report(spark.read.parquet(f"{folder}/documents.parquet"))
