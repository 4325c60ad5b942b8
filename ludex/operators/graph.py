"""Company graphs: collaboration components and a random-walk influence score.

Both are iterative DataFrame jobs. Each round is a join and a grouped
aggregation; lineage is cut with ``checkpoint()`` into the shared checkpoint
folder every round, so a lost executor only repeats the current round and the
plan never grows with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.id_arrays import distinct_ids
from ludex.operators.components import connected_components
from ludex.operators.ordering import global_row_number
from ludex.session import cut_lineage, ensure_checkpoint_dir


def company_game_edges(companies: DataFrame) -> DataFrame:
    """(company_id, game_id) for each distinct game a company developed or published."""
    games = F.array_union(distinct_ids(F.col("game_developed")), distinct_ids(F.col("game_published")))
    return companies.select(F.col("id").alias("company_id"), F.explode(games).alias("game_id"))


def collaboration_components(companies: DataFrame) -> DataFrame:
    """Connected groups of companies linked by sharing a game; labelled by the smallest company id.

    Each company is linked to the first company of every game it shares, which
    keeps the links as few as the company-game pairs.
    """
    edges = company_game_edges(companies).transform(cut_lineage)
    first = edges.groupBy("game_id").agg(F.min("company_id").alias("dst"))
    links = edges.join(first, "game_id").select(F.col("company_id").alias("src"), "dst")
    alone = companies.select(F.col("id").alias("src"), F.col("id").alias("dst"))
    labels = connected_components(links.union(alone)).transform(cut_lineage)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("company_id"), F.col("component").alias("component_id"), "component_size"
    )


def influence_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6, max_rounds: int = 1000,
                   rounds_per_checkpoint: int = 10, to_sets: DataFrame | None = None, members: DataFrame | None = None) -> DataFrame:
    """Stationary score of a random walk on directed edges (src, dst), with ranks.

    With probability ``damping`` the walk follows a uniform out-edge, otherwise
    it jumps to a uniform node; a node without out-edges always jumps. That
    stationary vector is proportional to the solution of
    ``y = damping * M y + 1``, where ``M`` moves score along out-edges and drops
    it at nodes without out-edges, so the iteration needs no per-round total of
    that dropped score: ``y`` is iterated with joins and aggregations only and
    normalised once at the end. Every ``rounds_per_checkpoint`` rounds the
    lineage is cut and compared with the stored scores before; it ends once no node's
    score has changed by more than ``tolerance`` of itself. Duplicate edges count once.

    Edges to very many nodes can be given by sets: each src in ``to_sets`` (src, set_id) has an edge to every other node
    that ``members`` (set_id, dst) lists for the set. A node is in one set at most, and these edges aren't in ``edges``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select("src", "dst").distinct().transform(cut_lineage)
    ends = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node")))
    # Links lead to a node (twice its id) or to all members of a set (an odd number); a member's link to itself is taken back.
    to_node, to_set = F.col("dst").cast("bigint") * 2, F.col("set_id").cast("bigint") * 2 + 1
    links = e.select("src", to_node.alias("to"), F.lit(1).alias("sign"), F.lit(1).cast("bigint").alias("reached"))
    if members is not None and members.isEmpty():
        members = None
    if members is not None:
        sizes = members.groupBy("set_id").agg(F.count(F.lit(1)).alias("reached"))
        itself = to_sets.join(members.withColumn("src", F.col("dst")), ["set_id", "src"])
        links = links.union(to_sets.join(sizes, "set_id").select("src", to_set, F.lit(1), "reached")).union(
            itself.select("src", to_node, F.lit(-1), F.lit(1))
        )
        ends = ends.union(to_sets.select("src")).union(members.select("dst"))
        members = members.select(to_set.alias("to"), F.col("dst").alias("member")).transform(cut_lineage)
    nodes = ends.distinct().transform(cut_lineage)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "company_id int, score double, rank int")
    out_deg = links.groupBy("src").agg(F.sum(F.col("sign") * F.col("reached")).alias("deg")).where("deg > 0")
    # Edges are hash-partitioned by source and nodes by id, with the shuffle
    # partition count: the score vector, partitioned by node, then joins the
    # edges without a shuffle, and only the per-target sum moves data.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = links.join(out_deg, "src").select("src", "to", (F.lit(damping) * F.col("sign") / F.col("deg")).alias("w"))
    links = links.repartition(parts, "src").transform(cut_lineage)
    nodes = nodes.repartition(parts, "node").transform(cut_lineage)
    y = settled = nodes.select("node", F.lit(1.0).alias("y"))
    for round_no in range(1, max_rounds + 1):
        flow = links.join(y.withColumnRenamed("node", "src"), "src").groupBy("to").agg(F.sum(F.col("y") * F.col("w")).alias("inflow"))
        node = F.shiftright("to", 1).alias("node")
        if members is None:
            flow = flow.select(node, "inflow")
        else:
            flow = flow.join(members, "to", "left").groupBy(F.coalesce("member", node).alias("node")).agg(F.sum("inflow").alias("inflow"))
        y = nodes.join(flow, "node", "left").select(
            "node", (F.lit(1.0) + F.coalesce("inflow", F.lit(0.0))).alias("y")
        )
        if round_no % rounds_per_checkpoint:
            continue
        y = y.transform(cut_lineage)
        change = y.join(settled.withColumnRenamed("y", "before"), "node").agg(F.max(F.abs(F.col("y") - F.col("before")) / F.col("y"))).first()[0]
        settled = y
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"scores did not settle in {max_rounds} rounds")
    total = y.agg(F.sum("y")).first()[0]
    score = y.select("node", (F.col("y") / F.lit(total)).alias("score"))
    ranked = global_row_number(score, [F.col("score").desc(), F.col("node").asc()])
    return ranked.select(F.col("node").cast("int").alias("company_id"), "score", "rank")
