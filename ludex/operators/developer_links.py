"""Which companies develop games that other companies publish.

A game of very many companies links each of its developers to each of its publishers. Such crowded games are
not unfolded into pairs until these are asked for. Companies that developed the same crowded games form a set, and so do
those that published the same ones; a table of the sets that have a game in common stands for all pairs of their members.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.id_arrays import unfold
from ludex.session import cut_lineage

CROWDED = 10_000  # developers times publishers of one game
BLOCK = 1_000  # companies of one set that are paired up together
PAIRS_PER_TASK = 2_000_000


@dataclass
class DeveloperLinks:
    """Links of developers to publishers.

    ``few``: (developer_id, publisher_id, games, crowded_games) of different companies with a game in common that isn't crowded
    ``developers``: (developer_id, developed), the crowded games a company developed
    ``publishers``: (publisher_id, published), the crowded games a company published
    ``sets``: (developed, published, games, developers, publishers, set_id) for all sets with ``games`` in common, and their sizes
    """

    few: DataFrame
    developers: DataFrame
    publishers: DataFrame
    sets: DataFrame

    def pairs(self) -> DataFrame:
        """(developer_id, publisher_id, games), each pair once."""
        few = self.few.select("developer_id", "publisher_id", (F.col("games") + F.col("crowded_games")).alias("games"))
        total = self.sets.agg(F.sum(F.col("developers") * F.col("publishers"))).first()[0]
        if not total:
            return few
        # Blocks of both sides meet, so that no task holds all the companies of a game.
        listed = self.few.where("crowded_games > 0").groupBy("developer_id").agg(F.collect_list("publisher_id").alias("listed"))
        blocks = F.floor(F.col("developers") / BLOCK), F.floor(F.col("publishers") / BLOCK)
        left = self.developers.join(listed, "developer_id", "left").join(self.sets, "developed").select(
            "developer_id", "listed", "games", "developed", "published",
            F.pmod(F.xxhash64("developer_id"), blocks[0] + 1).alias("block"), F.explode(F.sequence(F.lit(0).cast("bigint"), blocks[1])).alias("block_2"),
        )
        right = self.publishers.join(self.sets, "published").select(
            "publisher_id", "developed", "published",
            F.explode(F.sequence(F.lit(0).cast("bigint"), blocks[0])).alias("block"), F.pmod(F.xxhash64("publisher_id"), blocks[1] + 1).alias("block_2"),
        )
        meet, tasks = ["developed", "published", "block", "block_2"], total // PAIRS_PER_TASK + 1
        crowd = left.repartition(tasks, *meet).join(right.repartition(tasks, *meet), meet).where(
            "developer_id != publisher_id AND (listed IS NULL OR NOT array_contains(listed, publisher_id))"
        )
        return few.unionByName(crowd.select("developer_id", "publisher_id", F.col("games").cast("bigint").alias("games")))

    def edges(self) -> DataFrame:
        """(src, dst) for each pair that has no crowded game in common."""
        return self.few.where("crowded_games = 0").select(F.col("developer_id").alias("src"), F.col("publisher_id").alias("dst"))

    def to_sets(self) -> DataFrame:
        """(src, set_id) for each developer and set of publishers with a crowded game in common."""
        sets = self.sets.select("developed", F.col("set_id").cast("bigint").alias("set_id"))
        return self.developers.join(sets, "developed").select(F.col("developer_id").alias("src"), "set_id")

    def members(self) -> DataFrame:
        """(set_id, dst) for each publisher of crowded games."""
        sets = self.sets.select("published", F.col("set_id").cast("bigint").alias("set_id")).distinct()
        return self.publishers.join(sets, "published").select("set_id", F.col("publisher_id").alias("dst"))


def developer_links(companies: DataFrame, crowded: int = CROWDED) -> DeveloperLinks:
    """Links between companies (id, game_developed, game_published); games with over ``crowded`` pairs are kept apart."""
    companies = companies.select("id", "game_developed", "game_published").where("id IS NOT NULL").transform(cut_lineage)
    developed = unfold(companies, "game_developed", "game_id", [F.col("id").alias("developer_id")]).distinct()
    published = unfold(companies, "game_published", "game_id", [F.col("id").alias("publisher_id")]).distinct()
    sizes = developed.groupBy("game_id").agg(F.count(F.lit(1)).alias("developers")).join(
        published.groupBy("game_id").agg(F.count(F.lit(1)).alias("publishers")), "game_id"
    )
    crowds = sizes.where(F.col("developers") * F.col("publishers") > crowded).select("game_id").transform(cut_lineage)

    games = F.array_sort(F.collect_list("game_id"))
    developers = developed.join(crowds, "game_id").groupBy("developer_id").agg(games.alias("developed")).transform(cut_lineage)
    publishers = published.join(crowds, "game_id").groupBy("publisher_id").agg(games.alias("published")).transform(cut_lineage)
    common = F.coalesce(F.size(F.array_intersect("developed", "published")), F.lit(0))
    left = developers.groupBy("developed").agg(F.count(F.lit(1)).alias("developers")).withColumn("game_id", F.explode("developed"))
    right = publishers.groupBy("published").agg(F.count(F.lit(1)).alias("publishers"), F.min("publisher_id").alias("set_id")).withColumn(
        "game_id", F.explode("published")
    )
    sets = left.join(right, "game_id").drop("game_id").distinct().withColumn("games", common).transform(cut_lineage)

    few = developed.join(crowds, "game_id", "left_anti").join(published, "game_id").where("developer_id != publisher_id")
    few = few.groupBy("developer_id", "publisher_id").agg(F.count(F.lit(1)).alias("games"))
    few = few.join(developers, "developer_id", "left").join(publishers, "publisher_id", "left").select(
        "developer_id", "publisher_id", "games", common.alias("crowded_games")
    )
    return DeveloperLinks(few.transform(cut_lineage), developers, publishers, sets)
