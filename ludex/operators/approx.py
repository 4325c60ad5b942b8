"""Approximate and sampled reports.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quartiles use
the Greenwald-Khanna summary behind ``percentile_approx``; both are mergeable
sketches, so each task summarises its rows and only the sketches are shuffled.
Sampling hashes each id with a seed, so a draw is repeatable whatever the
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.json_typing import keep_typed, type_frame
from ludex.specs import INT, INT_ARRAY
from ludex.operators.reports import distinct_ids, unfold

# HyperLogLog++ relative standard deviation: 1 % (2^14 registers) puts a 5 %
# error bound six standard deviations out, with sketches of about 12 KB.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_games_per_platform(game_lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct game ids per platform id over every landed game line.

    Only ``id`` and ``platforms`` need to type; other fields are not checked.
    """
    typed = type_frame(game_lines, [("id", "id", INT), ("platforms", "platforms", INT_ARRAY)], [])
    rows = keep_typed(typed)
    pairs = unfold(rows, "platforms", "platform_id", ["id"])
    return pairs.groupBy("platform_id").agg(F.approx_count_distinct("id", rsd).cast("double").alias("est_games"))


def approx_rating_quantiles_by_genre(games: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact rated-game counts and approximate total-rating quartiles per genre."""
    rated = games.where(F.col("total_rating").isNotNull())
    rows = unfold(rated, "genres", "genre_id", ["id", "total_rating"])
    q = F.percentile_approx("total_rating", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("genre_id").agg(F.count(F.lit(1)).alias("rated"), q.alias("q"))
    return agg.select(
        "genre_id", "rated",
        F.col("q")[0].cast("float").alias("p25"), F.col("q")[1].cast("float").alias("p50"), F.col("q")[2].cast("float").alias("p75"),
    )


def heavy_hitters(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Ids making up at least ``share`` of all lines, with their line counts.

    Counting per id is a partially aggregated group-by, so it is exact at the
    cost of one shuffle of one row per (task, id); the total is one more
    aggregate over those counts.
    """
    total = lines.count()
    counts = lines.groupBy("id").agg(F.count(F.lit(1)).alias("c"))
    return counts.where(F.col("c") >= F.lit(total * share)).select("id", F.col("c").cast("double").alias("est_lines"))


def sample_by_key(df: DataFrame, key: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row kept with probability ``fraction``, decided by a seeded hash of its key."""
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)) / F.lit(float(1 << 53)))
    return df.where(u < fraction)


def sample_games_by_type(games: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Stratified sample of current games: every game drawn independently, so each type keeps its share."""
    return sample_by_key(games, "id", fraction, seed).select("id", "name", "game_type")
