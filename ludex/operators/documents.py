"""Companies as nested documents, for a website or a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.operators.reports import distinct_ids

GAME_ENTRIES = "array<struct<game_id:int,name:string,release_date:date,developed:boolean,published:boolean>>"


def company_pages(companies: DataFrame, games: DataFrame) -> DataFrame:
    """One document per company with its current games by release date, undated ones last.

    Both inputs have one row per id. A company without current games has an empty list.
    """
    def role(column: str, developed: bool) -> DataFrame:
        return companies.select(F.col("id").alias("company_id"), F.explode(distinct_ids(F.col(column))).alias("game_id"),
                                F.lit(developed).alias("developed"), F.lit(not developed).alias("published"))

    roles = role("game_developed", True).unionByName(role("game_published", False)).groupBy("company_id", "game_id").agg(
        F.max("developed").alias("developed"), F.max("published").alias("published")
    )
    known = roles.join(games.select(F.col("id").alias("game_id"), "name", "release_date"), "game_id")
    entry = F.struct("game_id", "name", "release_date", "developed", "published")
    placed = F.struct(F.col("release_date").isNull().alias("undated"), "release_date", "game_id", entry.alias("entry"))
    lists = known.groupBy("company_id").agg(F.transform(F.array_sort(F.collect_list(placed)), lambda g: g["entry"]).alias("games"))
    return companies.select(F.col("id").alias("company_id"), "name", "country").join(lists, "company_id", "left").withColumn(
        "games", F.coalesce(F.col("games"), F.array()).cast(GAME_ENTRIES)
    )
