"""Remove boilerplate lines: those that many different sites repeat.

How many sites a line occurs on is estimated by a HyperLogLog sketch per line
hash; sketches merge, so a line on every page of the corpus is never gathered
anywhere. Only lines whose estimate lies so near the threshold that the sketch could be
wrong are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.session import cut_lineage

MIN_SITES = 5
MIN_WORDS = 4  # shorter lines can be common by chance, so they must occur on more sites
SHORT_FACTOR = 2  # times as many
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"  # each letter counts as a word
_WHITE = "\x20\t\n\x0b\f\r"
_MORE_WORDS = r"^[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++){%d}[^\x20\x09-\x0D]"
_WORD = rf"[{_UNSPACED}]|[^\x20\x09-\x0D{_UNSPACED}]+"
SKETCH_BITS = 10
MARGIN = 0.15  # over four standard errors of a sketch of 2^10 registers


def line_key(line: Column) -> Column:
    """A 64-bit hash of a line without surrounding white space."""
    return F.xxhash64(F.btrim(line, F.lit(_WHITE)))


def boilerplate_lines(lines: DataFrame) -> DataFrame:
    """(key, sites) of the lines that occur on enough sites; ``lines`` has (site, key, enough).

    ``sites`` is an estimate far above the threshold and exact near it. NULL is no site.
    """
    spread = lines.where("site IS NOT NULL").groupBy("key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("site"), F.lit(SKETCH_BITS))).alias("sites"),
        F.max("enough").alias("enough"),
    ).where(F.col("sites") >= F.col("enough") * (1 - MARGIN)).transform(cut_lineage)
    sure = F.col("sites") > F.col("enough") * (1 + MARGIN)
    near = lines.join(spread.where(~sure).select("key"), "key", "left_semi").groupBy("key", "enough").agg(F.count_distinct("site").alias("sites"))
    return spread.where(sure).unionByName(near.where("sites >= enough")).select("key", "sites")


def drop_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document without the lines that ``min_sites`` sites or more share.

    ``docs`` needs ``doc_id``, ``text`` and ``source`` (the site). Returns
    ``doc_id``, ``text`` without those lines, ``lines`` and ``removed`` (how
    many lines there were and how many went). Lines of fewer than
    ``min_words`` words go from twice as many sites on; blank lines stay. NULL texts stay NULL with no lines; a text of
    boilerplate alone becomes empty. Repeated rows are treated alike.
    """
    # Rows are told apart by doc_id and text, so rows that repeat both share their removed lines.
    rows = docs.select("doc_id", "text", "source", F.xxhash64("doc_id", "text").alias("_row"), F.split("text", "\n").alias("_lines"))
    lines = rows.select("_row", F.col("source").alias("site"), F.posexplode("_lines").alias("at", "line"))
    # The first test reads no further than it must and settles most lines.
    long_enough = F.col("line").rlike(_MORE_WORDS % (min_words - 1)) | (F.regexp_count("line", F.lit(_WORD)) >= min_words)
    enough = F.when(long_enough, min_sites).otherwise(SHORT_FACTOR * min_sites)
    keyed = lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).select(
        "_row", "site", "at", line_key(F.col("line")).alias("key"), enough.alias("enough")
    ).transform(cut_lineage)
    boilerplate = boilerplate_lines(keyed)
    gone = keyed.join(boilerplate.select("key"), "key", "left_semi").groupBy("_row").agg(F.collect_set("at").alias("_gone"))
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")
    kept = F.transform(places, lambda i: F.get("_lines", i))
    return rows.join(gone, "_row", "left").select(
        "doc_id",
        F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size("_lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).alias("removed"),
    )
