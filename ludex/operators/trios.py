"""Groups of three companies that have each worked with both others, though never all three on one game.

Partners are linked by an edge that carries the games they have in common. Each edge is kept at the end with fewer
partners, so even a company with very many has few edges of its own. Two partners of a company make a
candidate only if they share no game with it in common. These are told apart by their sets of
games, so the companies of one crowded title are never paired up again.

A game of very many companies gives no edges at all. Partners by such games alone are found through
the lists of companies in it, starting from a third company that has worked with both otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.id_arrays import distinct_ids
from ludex.session import cut_lineage


CROWDED = 200  # companies of one game


def _named(trios: DataFrame, *ids: str) -> DataFrame:
    trio = F.array_sort(F.array(*ids))
    return trios.select(*[trio[i].alias(f"company_{c}") for i, c in enumerate("abc")])


def company_trios(companies: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """(company_a, company_b, company_c) in ascending order, from companies with one row per id."""
    games = F.array_union(distinct_ids(F.col("game_developed")), distinct_ids(F.col("game_published")))
    worked = companies.select("id", F.explode(games).alias("game")).transform(cut_lineage)
    crowds = worked.groupBy("game").agg(F.count(F.lit(1)).alias("companies")).where(F.col("companies") > crowded).select("game").transform(cut_lineage)
    members = worked.join(crowds, "game").select("id", "game").transform(cut_lineage)
    lists = members.groupBy("id").agg(F.array_sort(F.collect_set("game")).alias("crowds")).transform(cut_lineage)

    few = worked.join(crowds, "game", "left_anti")
    pairs = few.join(few.select(F.col("id").alias("other"), "game"), "game").where("id < other")
    edges = pairs.groupBy("id", "other").agg(F.collect_set("game").alias("common"))
    edges = edges.join(lists, "id", "left").join(lists.select(F.col("id").alias("other"), F.col("crowds").alias("crowds_2")), "other", "left")
    both = F.coalesce(F.array_intersect("crowds", "crowds_2"), F.array().cast("array<int>"))
    edges = edges.select("id", "other", F.array_sort(F.concat("common", both)).alias("common")).transform(cut_lineage)

    found = _closed_by_edge(edges).unionByName(_closed_by_crowd(edges, members))
    if crowds.count() > 1:
        found = found.unionByName(_joined_by_crowds(edges, members, lists)).unionByName(_of_crowds(edges, lists))
    return found


def _without_edge(trios: DataFrame, edges: DataFrame, a: str, b: str) -> DataFrame:
    """Rows whose companies ``a`` and ``b`` have no edge."""
    known = edges.select(F.col("id").alias("_low"), F.col("other").alias("_high"))
    return trios.join(known, (F.least(a, b) == F.col("_low")) & (F.greatest(a, b) == F.col("_high")), "left_anti")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("id").alias("hub"), F.col("other").alias("partner"), "common").union(edges.select("other", "id", "common"))


def _closed_by_crowd(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Trios with two edges, whose ends share a crowded game only."""
    ends = _both_ways(edges).join(members.select(F.col("id").alias("partner"), "game"), "partner")
    ends = ends.join(members.withColumnRenamed("id", "hub"), ["hub", "game"], "left_anti").transform(cut_lineage)
    wedges = ends.join(ends.select("hub", "game", F.col("partner").alias("partner_2"), F.col("common").alias("common_2")), ["hub", "game"])
    wedges = wedges.where("partner < partner_2 AND NOT arrays_overlap(common, common_2)").select("hub", "partner", "partner_2").distinct()
    return _named(_without_edge(wedges, edges, "partner", "partner_2"), "hub", "partner", "partner_2")


def _joined_by_crowds(edges: DataFrame, members: DataFrame, lists: DataFrame) -> DataFrame:
    """Trios with one edge, whose third company shares one crowded game with each end."""
    crowds = edges.join(lists, "id").join(lists.select(F.col("id").alias("other"), F.col("crowds").alias("crowds_2")), "other")
    apart = crowds.select("id", "other", "common", F.explode(F.array_except("crowds", "crowds_2")).alias("game"), F.array_except("crowds_2", "crowds").alias("rest"))
    apart = apart.select("id", "other", "common", "game", F.explode("rest").alias("game_2"))
    thirds = members.join(lists, "id").select(F.col("id").alias("third"), "crowds", "game", F.explode("crowds").alias("game_2")).where("game != game_2")
    found = apart.join(thirds, ["game", "game_2"]).where("NOT arrays_overlap(common, crowds)").select("id", "other", "third").distinct()
    return _named(_without_edge(_without_edge(found, edges, "id", "third"), edges, "other", "third"), "id", "other", "third")


def _of_crowds(edges: DataFrame, lists: DataFrame) -> DataFrame:
    """Trios without edges: every two companies share another crowded game. Lists of crowded games are matched before companies."""
    kinds = lists.where(F.size("crowds") > 1).select(F.col("crowds").alias("a")).distinct().withColumn("game", F.explode("a"))
    meet = kinds.join(kinds.withColumnRenamed("a", "b"), "game").where("a < b").select("a", "b").distinct().transform(cut_lineage)
    triples = meet.join(meet.select(F.col("a").alias("b"), F.col("b").alias("c")), "b").join(meet.select("a", F.col("b").alias("c")), ["a", "c"])
    found = triples.where(F.size(F.array_intersect(F.array_intersect("a", "b"), "c")) == 0)
    for kind in "abc":
        found = found.join(lists.select(F.col("id").alias(f"id_{kind}"), F.col("crowds").alias(kind)), kind)
    for one, two in ("ab", "ac", "bc"):
        found = _without_edge(found, edges, f"id_{one}", f"id_{two}")
    return _named(found, "id_a", "id_b", "id_c")


def _closed_by_edge(edges: DataFrame) -> DataFrame:
    """Trios with an edge between every two companies."""
    ends = edges.select(F.explode(F.array("id", "other")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("partners"))
    low = edges.join(ends, "id").join(ends.select(F.col("id").alias("other"), F.col("partners").alias("other_partners")), "other")
    first = F.struct("partners", "id") < F.struct(F.col("other_partners").alias("partners"), F.col("other").alias("id"))
    directed = low.select(
        F.when(first, F.col("id")).otherwise(F.col("other")).alias("hub"), F.when(first, F.col("other")).otherwise(F.col("id")).alias("partner"), "common"
    ).transform(cut_lineage)

    sets = directed.select("hub", "common").distinct()
    apart = sets.join(sets.select("hub", F.col("common").alias("common_2")), "hub").where("common < common_2 AND NOT arrays_overlap(common, common_2)")
    wedges = apart.join(directed, ["hub", "common"]).join(
        directed.select("hub", F.col("partner").alias("partner_2"), F.col("common").alias("common_2")), ["hub", "common_2"]
    ).select("hub", F.least("partner", "partner_2").alias("id"), F.greatest("partner", "partner_2").alias("other"))
    closed = wedges.join(edges.select("id", "other"), ["id", "other"], "left_semi")
    return _named(closed, "hub", "id", "other")
