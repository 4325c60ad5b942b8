"""Find benchmark items inside documents: size-partitioned MinHash containment search.

MinHash values of a long document say little about a short passage in it, so
the sketch is taken of the benchmark item alone, and its values are looked up
among the document's shingles. Items are partitioned by size (number of distinct
shingles, in powers of two), and each partition has its own sketch length: the
smallest number of values of which at least one must occur in every document
that contains the required share of an item of that size. The search therefore
misses nothing; candidates are then confirmed by counting the item's distinct
shingles in the whole document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.session import BROADCAST_ROWS, broadcast_if_small, cut_lineage

SHINGLE_WORDS = 5
CONTAINMENT = 0.75


def _words() -> Column:
    """Runs of characters other than ASCII white space in ``text``, with A-Z lower-cased; none for blank texts."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    spaced = F.trim(F.translate("text", "\t\n\x0b\f\r" + upper, " " * 5 + lower))
    return F.when(spaced != "", F.split(spaced, " +"))


def _exploded(df: DataFrame, keep: str, width: int = SHINGLE_WORDS) -> DataFrame:
    """(keep, shingle): the 64-bit hash of every run of ``width`` words in ``text``, repeats included.

    NULL and texts of fewer words give no row.
    """
    words = df.select(keep, _words().alias("words"))
    last = F.size("words") - width
    starts = words.where(last >= 0).select(keep, "words", F.explode(F.sequence(F.lit(0), last)).alias("i"))
    return starts.select(keep, F.xxhash64(*[F.get("words", F.col("i") + k) for k in range(width)]).alias("shingle"))


def _all_exploded(df: DataFrame, keep: str, widths: list[int]) -> DataFrame:
    return reduce(DataFrame.unionByName, [_exploded(df, keep, width) for width in widths])


def item_sketches(items: DataFrame, containment: float, short: tuple[int, ...] = ()) -> DataFrame:
    """(item, shingle, item_shingles, sketched) for every distinct shingle of the benchmark items.

    An item of fewer than five words is one shingle of all its words, if their number is among ``short``.

    ``sketched`` marks the values with the smallest hashes. An item of n
    shingles of which ``need`` must be found has n - need shingles to spare,
    so any n - need + 1 of them include one that is found.
    """
    whole = [_exploded(items.where(F.size(_words()) == width), "item", width) for width in short]
    shingles = reduce(DataFrame.unionByName, whole, _exploded(items, "item")).distinct()
    of_item = Window.partitionBy("item")
    sized = shingles.withColumn("item_shingles", F.count(F.lit(1)).over(of_item))
    # Sizes from 2^k up to 2^(k+1) - 1 share one sketch length, that of the largest.
    largest = F.pow(F.lit(2), F.floor(F.log2("item_shingles")) + 1) - 1
    length = F.floor(largest * F.lit(1 - containment)) + 1
    rank = F.row_number().over(of_item.orderBy(F.xxhash64(F.lit(1), "shingle"), "shingle"))
    return sized.withColumn("sketched", rank <= length)


def contained_items(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT, shortest_item: int = 1) -> DataFrame:
    """Every (document, item) where the document holds the required share of the item's shingles.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Returns ``doc_id``, ``item_id``,
    ``found`` and ``item_shingles`` (distinct shingles of the item, in the
    document and in all) and ``containment``, their ratio.

    Items of fewer than five words are found as whole word sequences; those of fewer than ``shortest_item`` words
    aren't searched for. NULL and blank texts match nothing. Repeated rows of one doc_id count as one document,
    rows with a NULL doc_id likewise. Items with the same item_id are one item.
    """
    items = benchmark.select(F.struct("item_id").alias("item"), "text")
    size = F.size(_words())
    short = tuple(sorted(r[0] for r in items.select(size).where((size >= shortest_item) & size.between(1, SHINGLE_WORDS - 1)).distinct().collect()))
    widths = [*short, SHINGLE_WORDS]
    sketches = item_sketches(items, containment, short).transform(cut_lineage)
    lookup = sketches.where("sketched").select("shingle").distinct()
    small = lookup.count() <= BROADCAST_ROWS
    lookup = F.broadcast(lookup) if small else lookup
    texts = docs.select(F.struct("doc_id").alias("doc"), "text")
    suspects = _all_exploded(texts, "doc", widths).join(lookup, "shingle").select("doc", "shingle").distinct()
    candidates = suspects.join(sketches.where("sketched"), "shingle").select("doc", "item").distinct().transform(cut_lineage)

    wanted = F.broadcast(sketches) if small and sketches.count() <= BROADCAST_ROWS else sketches
    suspected = texts.join(candidates.select("doc").distinct(), "doc", "left_semi")
    held = _all_exploded(suspected, "doc", widths).join(wanted, "shingle").select("doc", "item", "shingle", "item_shingles").distinct()
    counts = held.groupBy("doc", "item", "item_shingles").agg(F.count(F.lit(1)).alias("found"))
    return counts.join(candidates, ["doc", "item"], "left_semi").where(
        F.col("found") >= F.col("item_shingles") * F.lit(containment)
    ).select("doc.doc_id", "item.item_id", "found", "item_shingles", (F.col("found") / F.col("item_shingles")).alias("containment"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The documents that hold no benchmark item, with the input's own columns.

    Rows are judged by doc_id and text together, so rows without a doc_id stand for themselves. Items of fewer than
    five words are no reason to drop a document: clean ones hold such phrases too.
    """
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text")
    hit = contained_items(keyed, benchmark, containment, SHINGLE_WORDS).select(F.col("doc_id.doc_id").alias("_hit"), F.col("doc_id.text_hash").alias("_hit_text"))
    same = F.col("doc_id").eqNullSafe(F.col("_hit")) & (F.xxhash64("text") == F.col("_hit_text"))
    return docs.join(hit.distinct().transform(cut_lineage).transform(broadcast_if_small), same, "left_anti")
