"""One name per artist, and artists whose names are one typing error apart."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackspark.session import cut_lineage
from trackspark.sources.catalog import read_catalog

#: Characters that stand in for others in artist names.
STAND_INS = str.maketrans({"$": "S", "\\": "/", "_": " "})


def spelling_key(name: str) -> str:
    """What equal artists have in common: stand-ins undone, composed, lower case, single blanks."""
    return re.sub(" +", " ", unicodedata.normalize("NFC", name.translate(STAND_INS)).lower()).strip(" ")


@F.pandas_udf(T.StringType())
def _spelling_key(names: pd.Series) -> pd.Series:
    return names.map(spelling_key)


def unify_spellings(rows: DataFrame, column: str) -> DataFrame:
    """(column, canonical_<column>, n_rows) per distinct spelling.

    The canonical spelling is the one with the most rows, then the smallest by code
    points. Only distinct spellings reach Python and the second shuffle.
    """
    spellings = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n_rows")).withColumn("_key", _spelling_key(column))
    best = spellings.groupBy("_key").agg(F.min(F.struct(-F.col("n_rows"), F.col(column).alias("name")))["name"].alias(f"canonical_{column.lower()}"))
    return spellings.join(best, "_key").select(column, f"canonical_{column.lower()}", "n_rows")


def unify_artist_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of an artist in the catalogue with the name to count it under."""
    return unify_spellings(read_catalog(spark, data_dir), "Artist")


def one_edit_apart(names: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b), a < b, of distinct texts in ``column`` that a single inserted, removed or replaced character makes equal.

    Each text is looked up by what is left of it without one of its characters: the
    same rest at the same place means a replaced character, and a rest that is itself a
    text means an inserted one. Only texts that have a rest in common meet. Meant for names: a text
    of n characters has n rests.
    """
    texts = names.select(F.col(column).alias("text")).where("text is not null").distinct()
    rests = texts.where("text <> ''").select("text", F.posexplode(F.expr("transform(sequence(1, char_length(text)), i -> concat(left(text, i - 1), substring(text, i + 1)))")).alias("place", "rest"))
    other = rests.select(F.col("text").alias("b"), "place", "rest")
    replaced = rests.withColumnRenamed("text", "a").join(other, ["place", "rest"]).where("a < b").select("a", "b")
    longer = rests.join(texts.select(F.col("text").alias("rest")), "rest").select(F.least("text", "rest").alias("a"), F.greatest("text", "rest").alias("b"))
    return replaced.unionByName(longer).distinct()


def misspelt_pairs(rows: DataFrame, column: str) -> DataFrame:
    """Names one typing error apart, all spellings of a name taken together: (name, suspect, n_name, n_suspect).

    The suspect is the name with fewer rows; of equally frequent ones, the greater by code points.
    """
    canonical = f"canonical_{column.lower()}"
    names = unify_spellings(rows, column).groupBy(canonical).agg(F.sum("n_rows").alias("n")).select(F.col(canonical).alias("name"), "n", _spelling_key(canonical).alias("key"))
    names = cut_lineage(names)  # read three times below
    pairs = one_edit_apart(names, "key")
    for end in "ab":
        pairs = pairs.join(names.select(F.col("key").alias(end), F.struct((-F.col("n")).alias("minus"), F.col("name").alias("name")).alias(f"_{end}")), end)
    first, second = F.least("_a", "_b"), F.greatest("_a", "_b")
    return pairs.select(first["name"].alias("name"), second["name"].alias("suspect"), (-first["minus"]).alias("n_name"), (-second["minus"]).alias("n_suspect"))


def misspelt_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of catalogue artists whose names differ by one typing error, for someone to check."""
    return misspelt_pairs(read_catalog(spark, data_dir), "Artist").withColumnsRenamed({"name": "artist", "n_name": "n_artist"})
