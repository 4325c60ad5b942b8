"""Releases that compete: games of a common genre that come out within two weeks of each other.

No pair of games is formed. The games near a date that list any of a game's
genres are counted by inclusion and exclusion: those with one of them, less those
with two, and so on. That needs counts per day for every combination of genres,
which are summed up before the shuffle, and sliding sums over those days. The
strongest rival comes from the two strongest games of each genre and day, one of which is
not the game itself. So a week in which very many games appear costs no more than its
days and combinations.

Combinations double with every genre, so the few games with very many genres
are compared with the games near them one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.operators.reports import distinct_ids
from ludex.session import cut_lineage

MOST_COMBINED = 8  # genres of a game up to which all their combinations are listed
_NO_VOTES = -(2**40)  # below any 32-bit count


def _combinations(ids: Column) -> Column:
    """All non-empty subsets of an array."""
    masks = F.sequence(F.lit(1), F.pow(F.lit(2), F.size(ids)).cast("int") - 1)
    return F.transform(masks, lambda mask: F.filter(ids, lambda _, i: F.getbit(mask.cast("bigint"), i) == 1))


def _rivals_one_by_one(listed: DataFrame, few: DataFrame, days: int) -> DataFrame:
    """(id, other) for each of ``few`` games and every other game of a common genre within ``days``."""
    width = days + 1
    left = few.select("id", "day", F.explode("genres").alias("genre"), F.explode(F.expr(f"sequence(floor(day / {width}) - 1, floor(day / {width}) + 1)")).alias("span"))
    right = listed.select(F.col("id").alias("other"), F.col("day").alias("other_day"), F.explode("genres").alias("genre"), F.expr(f"floor(day / {width})").alias("span"))
    near = (F.abs(F.col("day") - F.col("other_day")) <= days) & (F.col("id") != F.col("other"))
    return left.join(right, ["genre", "span"]).where(near).select("id", "other").distinct()


def release_competition(games: DataFrame, days: int = 14, most_combined: int = MOST_COMBINED) -> DataFrame:
    """Per game with a release date and a genre: how many rivals it has, and the one with the most ratings.

    ``games`` has one row per id. Games are rivals if they share a genre and
    their release dates are at most ``days`` apart. Returns ``id``, ``release_date``, ``rivals`` and
    ``top_rival_id`` (of equally rated ones the smallest id; NULL without rivals).
    """
    listed = games.where("release_date IS NOT NULL").select(
        "id", "release_date", F.unix_date("release_date").alias("day"), F.array_sort(distinct_ids(F.col("genres"))).alias("genres"),
        F.struct(F.coalesce(F.col("total_rating_count").cast("bigint"), F.lit(_NO_VOTES)).alias("votes"), (-F.col("id").cast("bigint")).alias("minus_id")).alias("game"),
    ).where(F.size("genres") > 0).transform(cut_lineage)

    usual, wide = (listed.where(F.size("genres") <= most_combined), listed.where(F.size("genres") > most_combined))
    groups = usual.groupBy("genres", "day").agg(F.count(F.lit(1)).alias("n"))
    combined = groups.select("genres", "day", "n", F.explode(_combinations(F.col("genres"))).alias("part"))
    around = Window.partitionBy("part").orderBy("day").rangeBetween(-days, days)
    near = combined.groupBy("part", "day").agg(F.sum("n").alias("n")).select("part", "day", F.sum("n").over(around).alias("near"))
    signed = F.when(F.size("part") % 2 == 1, F.col("near")).otherwise(-F.col("near"))
    in_groups = combined.join(near, ["part", "day"]).groupBy("genres", "day").agg((F.sum(signed) - 1).alias("rivals"))

    pairs = _rivals_one_by_one(listed, wide, days).transform(cut_lineage)
    of_wide = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("rivals"))
    with_wide = pairs.join(usual.select(F.col("id").alias("other")), "other").groupBy(F.col("other").alias("id")).agg(F.count(F.lit(1)).alias("rivals"))
    counted = usual.join(in_groups, ["genres", "day"]).select("id", "rivals").unionByName(of_wide).unionByName(with_wide)
    rivals = counted.groupBy("id").agg(F.sum("rivals").alias("rivals"))

    by_genre = listed.select("id", "day", "game", F.explode("genres").alias("genre"))
    place = F.row_number().over(Window.partitionBy("genre", "day").orderBy(F.desc("game")))
    best = by_genre.withColumn("place", place).where("place <= 2").groupBy("genre", "day").agg(F.collect_list("game").alias("best"))
    around = Window.partitionBy("genre").orderBy("day").rangeBetween(-days, days)
    best = best.select("genre", "day", F.slice(F.sort_array(F.flatten(F.collect_list("best").over(around)), asc=False), 1, 2).alias("best"))
    other = F.get(F.filter("best", lambda g: g["minus_id"] != -F.col("id")), F.lit(0))
    strongest = by_genre.join(best, ["genre", "day"]).groupBy("id").agg(F.max(other).alias("top"))

    return listed.select("id", "release_date").join(rivals, "id", "left").join(strongest, "id").select(
        "id", "release_date", F.coalesce("rivals", F.lit(0)).alias("rivals"), (-F.col("top.minus_id")).cast("int").alias("top_rival_id")
    )
