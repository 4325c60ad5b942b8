"""Exact numbers of distinct games over any period, from stored daily summaries.

A summary is a bitmap of the game ids that were updated on one day on one platform, cut into ranges of
32,768 ids. Bitmaps of several days or platforms are combined with a bitwise OR, so a game counts once however
often it was updated, and the record lines needn't be read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.operators.reports import distinct_ids


def daily_game_sets(lines: DataFrame) -> DataFrame:
    """(day, platform_id, id_range, games) for typed change lines (id, extracted_ts, platforms).

    The rows with a NULL ``platform_id`` hold all games of the day, also those without platforms.
    """
    platforms = F.array_append(distinct_ids(F.col("platforms")), F.lit(None).cast("int"))
    listed = lines.select(F.to_date("extracted_ts").alias("day"), "id", F.explode(platforms).alias("platform_id"))
    return listed.groupBy("day", "platform_id", F.bitmap_bucket_number("id").alias("id_range")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("games")
    )


def _count(sets: DataFrame, *by: str) -> DataFrame:
    united = sets.groupBy(*by, "id_range").agg(F.bitmap_count(F.bitmap_or_agg("games")).alias("games"))
    return united.groupBy(*by).agg(F.coalesce(F.sum("games"), F.lit(0)).alias("games"))


def distinct_games_by_period(sets: DataFrame) -> DataFrame:
    """Distinct games per platform for each day, week from Monday, month, and for all days together."""
    periods = F.array(
        F.struct(F.lit("day").alias("period"), F.col("day").alias("starts")),
        F.struct(F.lit("week").alias("period"), F.to_date(F.date_trunc("week", "day")).alias("starts")),
        F.struct(F.lit("month").alias("period"), F.trunc("day", "month").alias("starts")),
        F.struct(F.lit("all").alias("period"), F.lit(None).cast("date").alias("starts")),
    )
    return _count(sets.select("platform_id", "id_range", "games", F.inline(periods)), "period", "starts", "platform_id")


def distinct_games_between(sets: DataFrame, first: dt.date, last: dt.date, platforms: list[int] | None = None) -> DataFrame:
    """One row: how many games were updated from ``first`` to ``last`` on any of ``platforms`` (None: on all or none)."""
    wanted = F.col("platform_id").isNull() if platforms is None else F.col("platform_id").isin(platforms)
    return _count(sets.where(F.col("day").between(first, last) & wanted))
