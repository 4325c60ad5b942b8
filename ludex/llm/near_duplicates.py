"""Near-duplicate documents by MinHash with tensored banding, confirmed on whole shingle sets.

Banding for a high recall normally needs one independent group of MinHash
values per table. Here two small collections of groups are computed instead,
and a table is formed for every pair of one group from each: 14 + 14 groups of
three values give 196 tables of six values from 84 values rather than 1,176. Two
documents with similarity 0.75 share no table with a probability below 0.1 %.

Steps:

1. One scan gives each document its number of shingles, a fingerprint of its
   whole shingle set and its 28 group keys. Documents with equal sets collapse
   into one member, whatever the size of the group of copies.
2. Groups that no other member shares cannot form a shared table, so tables are
   formed only from shared groups. Members of one table are linked to its
   smallest member; the connected components of these links are *families*.
   Two members that share any table are always in the same family.
3. Shingle sets of family members are compared within their family. A member
   is compared with all others through an inverted index; members already
   known to be connected need no further comparison, so a family around one
   original costs one comparison per member that is not close to it. Families
   with very many shingles are cut into blocks and every pair of blocks is a
   task of its own.
4. The confirmed links' connected components are the result.

No pair list of a family is ever written: a task returns one link per member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.words import mix, shingle_set, slices, texts_of, word_hash_cache
from ludex.operators.components import connected_components
from ludex.session import BROADCAST_ROWS, broadcast_if_small, cut_lineage

GROUPS = 14  # groups in each of the two collections
GROUP_VALUES = 3  # MinHash values in a group
BLOCK_SHINGLES = 3_000_000  # shingles one comparison task holds from each of its blocks
_CHUNK = 4096

_SEEDS = np.random.default_rng(20240501).integers(1, 2**63, 2 * GROUPS * GROUP_VALUES, dtype=np.uint64) | np.uint64(1)


def group_keys(shingles: np.ndarray) -> np.ndarray:
    """The 28 group keys of a shingle set: MinHash values hashed together three by three."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), _CHUNK):
        np.minimum(least, (shingles[i : i + _CHUNK, None] * _SEEDS).min(axis=0), out=least)
    values = least.reshape(-1, GROUP_VALUES)
    key = np.arange(1, len(values) + 1, dtype=np.uint64)
    for j in range(GROUP_VALUES):
        key = mix(key + values[:, j])
    return key.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = word_hash_cache()
    for batch in slices(batches, "text"):
        sizes, prints, keys = [], [], []
        for text in texts_of(batch, "text"):
            shingles = shingle_set(text, hashes)
            sizes.append(len(shingles))
            prints.append(xxhash.xxh3_128_digest(shingles) if len(shingles) else None)
            keys.append(group_keys(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
             pa.array(keys, pa.list_(pa.int64()))],
            names=["doc_id", "text_hash", "n_shingles", "set_print", "keys"],
        )


def _member_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = word_hash_cache()
    for batch in slices(batches, "text"):
        sets = [shingle_set(text, hashes).tobytes() for text in texts_of(batch, "text")]
        yield pa.RecordBatch.from_arrays(
            [batch["member"], batch["family"], batch["blocks"], pa.array(sets, pa.binary())],
            names=["member", "family", "blocks", "shingles"],
        )


def linked_roots(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the index of a set it is connected with through links of similarity 0.75 or more.

    Two sets get the same index exactly when a chain of links joins them. Sets
    are taken in turn (the one sharing most with the others first) and compared
    with all others through an inverted index. Once all sets not yet taken are
    in one component, the rest of the comparisons cannot change the result.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    frequency = np.bincount(ids)
    holders = owner[np.argsort(ids, kind="stable")]
    first = np.concatenate([[0], np.cumsum(frequency)])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    shared = np.add.reduceat(frequency[ids], starts[:-1]) / sizes
    root = np.arange(n)
    waiting = np.ones(n, bool)
    while True:
        left = np.flatnonzero(waiting)
        if not len(left):
            return root
        labels, counts = np.unique(root[left], return_counts=True)
        if len(labels) == 1:
            return root
        if waiting.all():
            pivot = int(np.argmax(shared))
        else:
            outside = left[root[left] != labels[np.argmax(counts)]]
            pivot = int(outside[np.argmax(shared[outside])])
        waiting[pivot] = False
        mine = ids[starts[pivot] : starts[pivot + 1]]
        lengths = frequency[mine]
        offsets = np.repeat(first[mine] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
        common = np.bincount(holders[offsets + np.arange(len(offsets))], minlength=n)
        # 100 * common >= 75 * union, where union = sizes - common
        joined = np.unique(root[7 * common >= 3 * (sizes + sizes[pivot])])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]


def _link_family(rows: pd.DataFrame) -> pd.DataFrame:
    members = rows["member"].to_numpy()
    root = linked_roots([np.frombuffer(s, np.uint64) for s in rows["shingles"]])
    moved = root != np.arange(len(root))
    return pd.DataFrame({"src": members[moved], "dst": members[root[moved]]})


def _families(members: DataFrame) -> DataFrame:
    """(member, family) for members that share at least one table with another member."""
    half = F.lit(GROUPS)
    keyed = members.select("member", F.posexplode("keys").alias("g", "key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    sides = keyed.join(shared, "key").groupBy("member").agg(
        F.collect_list(F.when(F.col("g") < half, F.col("key"))).alias("a"),
        F.collect_list(F.when(F.col("g") >= half, F.col("key"))).alias("b"),
    )
    tables = sides.select("member", "b", F.explode("a").alias("x")).select(
        "member", F.explode("b").alias("y"), "x"
    ).select("member", F.xxhash64("x", "y").alias("table")).transform(cut_lineage)
    heads = tables.groupBy("table").agg(F.min("member").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = tables.join(heads, "table").select(F.col("member").alias("src"), F.col("head").alias("dst")).distinct()
    return connected_components(stars.where("src != dst")).select(
        F.col("node").alias("member"), F.col("component").alias("family")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents by chains of near-duplicate links.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id of the group) and ``kept``, true for one row of each group:
    the one with the smallest doc_id. ``row_hash`` is a hash of the text.

    A NULL, empty or blank text has no shingles and is a group of its own. Of
    repeated rows with one doc_id exactly one is kept. A NULL doc_id counts as
    larger than any other; a group of such rows only has a NULL component_id.
    """
    spark = docs.sparkSession
    source = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    signed = source.mapInArrow(
        _signatures, f"doc_id {id_type}, text_hash bigint, n_shingles bigint, set_print binary, keys array<bigint>"
    ).withColumn("row", F.monotonically_increasing_id()).transform(cut_lineage)

    members = signed.where("n_shingles > 0").groupBy("set_print").agg(
        F.min("row").alias("member"), F.min_by("keys", "row").alias("keys"), F.min_by("text_hash", "row").alias("text_hash"),
        F.first("n_shingles").alias("n_shingles"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("lead"),
    ).transform(cut_lineage)

    families = _families(members).transform(cut_lineage)
    sized = families.join(members.select("member", "text_hash", "n_shingles"), "member")
    blocks = sized.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    wanted = sized.join(blocks, "family").select("member", "family", "blocks", "text_hash").transform(cut_lineage)
    if wanted.count() <= BROADCAST_ROWS:  # then texts that aren't compared needn't move
        source = source.join(F.broadcast(wanted.select("text_hash")), "text_hash", "left_semi")
    # One text for each hash before anything else: copies go where they are read, not into one task.
    texts = source.groupBy("text_hash").agg(F.any_value("text").alias("text")).join(wanted, "text_hash")
    compared = (
        texts.mapInArrow(_member_shingles, "member bigint, family bigint, blocks int, shingles binary")
        .withColumn("block", F.expr("pmod(xxhash64(member), blocks)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .groupBy("family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .applyInPandas(_link_family, "src bigint, dst bigint")
    )
    groups = connected_components(compared)

    labelled = members.join(groups.withColumnRenamed("node", "member"), "member", "left").select(
        "set_print", "lead", F.coalesce("component", "member").alias("component")
    )
    leads = labelled.groupBy("component").agg(F.min("lead").alias("lead"))
    of_set = labelled.drop("lead").join(leads, "component").select("set_print", "lead")
    out = ["doc_id", "n_shingles", F.col("lead.doc_id").alias("component_id"), (F.col("row") == F.col("lead.row")).alias("kept"),
           F.col("text_hash").alias("row_hash")]
    grouped = signed.where("n_shingles > 0").join(of_set, "set_print").select(*out)
    alone = signed.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"), F.col("text_hash").alias("row_hash")
    )
    return grouped.unionByName(alone)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The input's own columns, one document of each near-duplicate group (see :func:`near_duplicates`).

    Rows are matched by doc_id and text, so columns of any name may be present;
    of rows that repeat both, one stays.
    """
    keys = near_duplicates(docs).groupBy(F.col("doc_id").alias("_d"), F.col("row_hash").alias("_h")).agg(
        F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("n")
    ).where("NOT kept OR n > 1").transform(cut_lineage)
    match = F.col("doc_id").eqNullSafe(F.col("_d")) & F.xxhash64("text").eqNullSafe(F.col("_h"))
    single = docs.join(keys.select("_d", "_h").transform(broadcast_if_small), match, "left_anti")
    repeated = docs.join(keys.where("kept").select("_d", "_h").transform(broadcast_if_small), match, "inner")
    return single.unionByName(repeated.dropDuplicates(["_d", "_h"]).select(*docs.columns))
