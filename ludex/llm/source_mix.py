"""Mix document sources to target weights by weighted fair queueing.

Every source is a queue of documents in a fixed random order. A document gets a
*virtual finish time*: the words of its source up to and including it, divided by
the source's target. Served in the order of finish times, all sources advance
in step and each has had its target at time 1. A queue that ends before its
target starts over, up to ``max_repeats`` times. The mix is everything served
until the total budget is spent.

Running totals are found without gathering a source in one task: rows fall into
hash slots, slot totals are accumulated in a small table, and only rows of one
slot are summed in order. The point at which the budget is spent is found the
same way, on slots of the finish time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.session import cut_lineage

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SLOTS = 4096  # slots of the random order in each source
TIME_SLOTS = 16384  # slots of the finish time
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add each source's ``_target`` to a table of (_source, _source_size).

    Sources in code point order, NULL last, take the weights in turn. They
    share the sum of all sizes by weight; a target stops at ``max_repeats``
    times its source's size and the excess is shared again by weight. The
    shares that settle are ``least(limit, level * weight)`` for one level, the
    highest that any set of stopped sources gives.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("_source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn(
        "_weight", F.element_at(cycle, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    ).withColumn("_limit", F.col("_source_size") * float(max_repeats))
    stopping = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("_source").asc_nulls_last())
    total = F.sum("_source_size").over(everything)
    stopped = F.coalesce(F.sum("_limit").over(stopping.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("_weight").over(stopping.rowsBetween(0, Window.unboundedFollowing))
    level = weighted.withColumn("_level", (total - stopped) / sharing)
    return level.withColumn("_level", F.max("_level").over(everything)).select(
        "_source", "_source_size", F.least("_limit", F.col("_level") * F.col("_weight")).alias("_target")
    )


def _queued(docs: DataFrame, seed: int) -> DataFrame:
    """The input with its size, its place in the random order and its slot."""
    return docs.withColumns({
        "_size": word_count(F.col("text")), "_place": F.xxhash64(F.lit(seed), "doc_id", "text"),
    }).withColumn("_slot", F.expr(f"pmod(_place, {SLOTS})"))


def _timed(queued: DataFrame, before: DataFrame) -> DataFrame:
    """Rows with ``_upto``: the words of their source up to and including them."""
    keys = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slot") == F.col("_s"))
    inside = Window.partitionBy("_source", "_slot").orderBy("_place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return queued.join(before, keys).withColumn("_upto", F.col("_before") + F.sum("_size").over(inside))


def _finish_times() -> Column:
    """Virtual finish times of a row's copies, one for each pass over its source."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)), lambda k: (k * F.col("_source_size") + F.col("_upto")) / F.col("_target")
    )


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, seed: int = 7) -> DataFrame:
    """Decide how often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; all its columns are
    kept and these are added: ``_size`` (words), ``_source_size`` (words of
    its source), ``_target`` (words its source should give) and ``_copies`` (0
    to 3). The order depends only on the rows and the seed, so reruns agree. A
    NULL source is a source of its own; a NULL or blank text has size 0 and is
    never taken.
    """
    narrow = _queued(docs.select("doc_id", "text", "source"), seed).drop("text").transform(cut_lineage)
    slots = narrow.groupBy("source", "_slot").agg(F.sum("_size").alias("_n")).transform(cut_lineage)
    sizes = slots.groupBy(F.col("source").alias("_source")).agg(F.sum("_n").alias("_source_size"))
    targets = source_targets(sizes, weights).transform(cut_lineage)
    earlier = Window.partitionBy("source").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    before = slots.select(
        F.col("source").alias("_of"), F.col("_slot").alias("_s"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    ).join(targets, F.col("_of").eqNullSafe(F.col("_source"))).drop("_of").transform(cut_lineage)

    budget = targets.agg(F.sum("_target")).first()[0] or 0.0
    copies = _timed(narrow, before).where("_size > 0").select("_size", "doc_id", "_place", F.explode(_finish_times()).alias("_time"))
    copies = copies.withColumn("_t", F.floor(F.least(F.col("_time"), F.lit(4.0)) * TIME_SLOTS)).transform(cut_lineage)
    served = Window.orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    full = copies.groupBy("_t").agg(F.sum("_size").alias("_n")).withColumn("_sum", F.sum("_n").over(served))
    last = full.where(F.col("_sum") > budget).orderBy("_t").select("_t", F.col("_sum") - F.col("_n")).first()
    if last is None:
        end = 4.0
    else:
        in_order = Window.orderBy("_time", "_place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
        spent = copies.where(F.col("_t") == last[0]).withColumn("_sum", F.sum("_size").over(in_order) + last[1])
        end = spent.where(F.col("_sum") <= budget).agg(F.max("_time")).first()[0] or last[0] / TIME_SLOTS
    taken = F.when(F.col("_size") > 0, F.size(F.filter(_finish_times(), lambda t: t <= F.lit(end)))).otherwise(0)
    return _timed(_queued(docs, seed), before).withColumn("_copies", taken).select(
        *docs.columns, "_size", "_source_size", "_target", "_copies"
    )


def mixed_documents(docs: DataFrame, weights: tuple = WEIGHTS, seed: int = 7) -> DataFrame:
    """The mix itself: the input's own columns, each document as often as it is taken."""
    mixed = mix_sources(docs, weights, seed).where("_copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
