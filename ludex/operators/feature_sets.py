"""Sets of genres, platforms and engines that many games have together, and what they imply."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.operators.reports import distinct_ids
from ludex.session import cut_lineage

FEATURES = {"genre": "genres", "platform": "platforms", "engine": "game_engines"}


def _named(kind: str, column: str) -> Column:
    return F.transform(distinct_ids(F.col(column)), lambda i: F.concat(F.lit(f"{kind}:"), i.cast("string")))


def frequent_feature_sets(games: DataFrame, percent: int = 1) -> DataFrame:
    """One row for each set of features that ``percent`` of all games have, and each feature in it.

    ``confidence`` is the share of games with the features ``given`` that also have the one ``implied``.
    Sets may have any size from two.
    """
    named = [_named(kind, column) for kind, column in FEATURES.items()]
    baskets = games.select(F.concat(*named).alias("items")).transform(cut_lineage)
    total = baskets.count()
    # The search takes a share and rounds; half a game less makes sure that no set at the limit is missed.
    least = max(total * percent / 100 - 0.5, 0) / max(total, 1)
    found = FPGrowth(itemsCol="items", minSupport=least).fit(baskets).freqItemsets.where(F.col("freq") * 100 >= total * percent)
    sets = found.select(F.array_sort("items").alias("items"), F.col("freq").alias("games")).transform(cut_lineage)

    rules = sets.where(F.size("items") > 1).select("items", "games", F.explode("items").alias("implied"))
    rules = rules.withColumn("given", F.array_remove("items", F.col("implied")))
    parts = sets.select(F.col("items").alias("given"), F.col("games").alias("with_given"))
    return rules.join(parts, "given").select(
        "given", "implied", "games", (F.col("games") / total).alias("support"), (F.col("games") / F.col("with_given")).alias("confidence")
    )
