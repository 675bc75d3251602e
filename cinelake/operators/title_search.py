"""Find the stored titles that misspelt ones were probably meant to be, without comparing all pairs.

A stored title is cut into several stretches.  Edits touch no more
stretches than there are edits, and all the others stand in the misspelt
title too, shifted by what the edits before them added.  Titles meet on the
letters of all untouched stretches together, so a common beginning or
ending alone brings no titles together, and only those that meet are
compared letter by letter.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.session import cut_lineage

MOST_EDITS = 2
# Stretches of a stored title for each allowed edit.
STRETCHES = 3


def _places(most_edits: int, growths: range) -> Column:
    """One row for each choice of touched stretches and of the code points that each gains, or loses if negative."""
    numbers = combinations(range(STRETCHES * most_edits), most_edits)
    gains = [g for g in product(growths, repeat=most_edits) if sum(map(abs, g)) <= most_edits]
    return F.explode(F.array(*[F.struct(F.array(*map(F.lit, n)).alias("touched"), F.array(*map(F.lit, g)).alias("gained"))
                               for n, g in product(numbers, gains)]))


def _keyed(texts: DataFrame, most_edits: int, growths: range) -> DataFrame:
    """``texts`` with ``_key``, a hash of the untouched stretches, for each of the places where edits can be."""
    parallel = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    touched, gained = ([F.col(f"_place.{name}")[i] for i in range(most_edits)] for name in ("touched", "gained"))
    length = F.char_length("text") - reduce(Column.__add__, gained)
    border = lambda number: F.floor(length * number / (STRETCHES * most_edits)).cast("int")
    parts, fits, at, shift = [], length >= 0, F.lit(0), F.lit(0)
    for number, gain in zip(touched, gained):
        parts.append(F.substring(F.col("text"), at + 1, border(number) + shift - at))
        fits &= border(number + 1) - border(number) + gain >= 0
        shift += gain
        at = border(number + 1) + shift
    parts.append(F.substring(F.col("text"), at + 1, F.char_length("text")))
    return (texts.repartition(parallel).select("text", _places(most_edits, growths).alias("_place")).where(fits)
            .select("text", F.xxhash64(length, F.col("_place.touched"), *parts).alias("_key")))


def nearest_texts(asked: DataFrame, stored: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """(text, nearest, edits): the stored texts with the fewest edits from each asked one, if that is ``most_edits`` at most.

    Both inputs have a column ``text`` with distinct values.  An edit inserts,
    deletes or replaces one code point.  A text has many keys, so few texts
    are much work: they are dealt to all tasks first, and then by key, so
    that the keys' real size decides how they are joined.
    """
    indexed = _keyed(stored, most_edits, range(1)).withColumnRenamed("text", "nearest").repartition("_key")
    probes = _keyed(asked, most_edits, range(-most_edits, most_edits + 1)).repartition("_key")
    compared = (probes.join(indexed, "_key").withColumn("edits", F.levenshtein("text", "nearest", most_edits))
                .where("edits >= 0").select("text", "nearest", "edits").distinct())
    fewest = F.min("edits").over(Window.partitionBy("text"))
    return compared.withColumn("_fewest", fewest).where("edits = _fewest").drop("_fewest")


def misspelt_titles(titles: dict[str, DataFrame], movie: DataFrame) -> DataFrame:
    """For each source's titles that no movie holds exactly, the nearest stored titles, one or two edits away.

    ``titles`` maps a source's name to its titles (column title).  A null title is none.
    """
    stored = movie.select(F.col("title").alias("text")).distinct()
    parts = [df.select(F.lit(source).alias("source"), F.col("title").alias("text")) for source, df in titles.items()]
    asked = parts[0]
    for part in parts[1:]:
        asked = asked.unionByName(part)
    unknown = cut_lineage(asked.where("text IS NOT NULL").distinct().join(stored, "text", "left_anti"))
    found = nearest_texts(unknown.select("text").distinct(), stored)
    return unknown.join(found, "text").select("source", F.col("text").alias("unknown_title"),
                                              F.col("nearest").alias("stored_title"), F.col("edits").cast("int"))
