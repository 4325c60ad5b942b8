"""Pairs of titles that differ by one or two characters.

Titles are looked up by keys that two such titles must share, and only those with a common key are compared.

* Short titles: all texts that are left after taking out up to two characters. Two titles within two edits
  have one in common, and few others do.
* Long titles would have too many of these. They are cut into three parts; two edits leave one of them
  as it is, and move it by two places at most. So each title is searched for the parts of titles that are
  as long or up to two characters longer.

Titles near the limit have both kinds of keys, so every pair of lengths is covered by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.session import cut_lineage

LONGEST_SHORT = 32  # up to 1 + n + n(n - 1) / 2 keys for a title of n characters


def _without_one(text: Column, first: Column) -> Column:
    """The texts left after taking out the character at each place from ``first`` on."""
    places = F.when(first <= F.char_length(text), F.sequence(first, F.char_length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(i.alias("place"), F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))).alias("text")))


def _shortened(name: Column) -> Column:
    """Hashes of a text and of all texts left after taking out one or two of its characters."""
    once = _without_one(name, F.lit(1))
    twice = F.flatten(F.transform(once, lambda v: F.transform(_without_one(v["text"], v["place"]), lambda w: F.xxhash64(w["text"]))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(name)), F.transform(once, lambda v: F.xxhash64(v["text"])), twice))


def _part(n: int, length: Column) -> tuple[Column, Column]:
    """Place and length of the n-th third of a text."""
    start, end = F.floor(length * n / 3).cast("int"), F.floor(length * (n + 1) / 3).cast("int")
    return start + 1, end - start


def _pairs_of_short(names: DataFrame, longest: int) -> DataFrame:
    keyed = names.where(F.char_length("name") <= longest + 2).select("name", F.explode(_shortened(F.col("name"))).alias("key"))
    left, right = keyed.withColumnRenamed("name", "name_a"), keyed.withColumnRenamed("name", "name_b")
    return left.join(right, "key").where("name_a < name_b").select("name_a", "name_b")


def _pairs_of_long(names: DataFrame, longest: int) -> DataFrame:
    long = names.where(F.char_length("name") > longest).withColumn("length", F.char_length("name"))
    own, searched = [], []
    for n in range(3):
        start, size = _part(n, F.col("length"))
        own.append(F.struct(F.lit(n).alias("part"), F.col("length").alias("of_length"), F.substring("name", start, size).alias("text")))
        for more in range(3):
            start, size = _part(n, F.col("length") + more)
            searched += [F.struct(F.lit(n).alias("part"), (F.col("length") + more).alias("of_length"), F.substring(F.col("name"), F.greatest(start + move, F.lit(1)), size).alias("text"))
                         for move in range(-2, 3)]
    parts = long.select(F.col("name").alias("other"), F.inline(F.array(*own)))
    wanted = long.select("name", F.inline(F.array_distinct(F.array(*searched))))
    found = wanted.join(parts, ["part", "of_length", "text"]).where("name != other")
    return found.select(F.least("name", "other").alias("name_a"), F.greatest("name", "other").alias("name_b"))


def misspelt_titles(titles: DataFrame, longest_short: int = LONGEST_SHORT) -> DataFrame:
    """All pairs of different names at most two insertions, deletions or replacements apart.

    ``titles`` has normalised names (``id``, ``name``); NULL and empty ones are left out. ``games_a`` and ``games_b``
    count the games with each name.
    """
    names = titles.where("name != ''").groupBy("name").agg(F.count_distinct("id").alias("games")).transform(cut_lineage)
    candidates = _pairs_of_short(names, longest_short).unionByName(_pairs_of_long(names, longest_short))
    near = candidates.withColumn("distance", F.levenshtein("name_a", "name_b", 2)).where("distance > 0").distinct()
    count_a = names.select(F.col("name").alias("name_a"), F.col("games").alias("games_a"))
    count_b = names.select(F.col("name").alias("name_b"), F.col("games").alias("games_b"))
    return near.join(count_a, "name_a").join(count_b, "name_b").select("name_a", "name_b", "distance", "games_a", "games_b")
