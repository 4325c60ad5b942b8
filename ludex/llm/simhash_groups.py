"""Near-duplicate documents by 64-bit SimHash fingerprints that differ in at most three bits.

If two fingerprints differ in at most three bits, one of their two halves differs
in at most one. Such halves are found by equality alone: every half is
listed 32 times, each time with another bit left out, and two halves that agree
on such a variant are neighbours. Only distinct halves are listed, so at most two
share a variant, however many documents stand behind them.

The fingerprints behind a half and its neighbour form a small group in which
links are confirmed on all 64 bits. A group yields a tree of links, never all
pairs: once a fingerprint is linked it is not compared with again.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.words import slices, texts_of
from ludex.operators.components import connected_components
from ludex.session import cut_lineage

MAX_BITS = 3
SHINGLE_WORDS = 3
SEED = 42
HALF_BITS = 32
BLOCK_PRINTS = 500_000  # fingerprints one comparison holds from each of its blocks
_CHUNK = 65_536

_hash = functools.partial(xxhash.xxh64_intdigest, seed=SEED)


def fingerprint(text: bytes) -> int:
    """Each bit is set if it is in over half of the hashes of the text's three-word shingles; no words: zero."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _CHUNK):
        part = words[i : i + _CHUNK + width - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(width))))
        hashes = np.fromiter(map(_hash, shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little", signed=True)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        prints = pa.array([fingerprint(text) for text in texts_of(batch, "text")], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], prints], names=["doc_id", "print"])


def linked_tree(prints: np.ndarray) -> tuple[list[int], list[int]]:
    """Links of at most three differing bits that connect exactly what all such links would connect."""
    sources, targets = [], []
    rest = prints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = np.bitwise_count(rest ^ one) <= MAX_BITS
            if near.any():
                found, rest = rest[near], rest[~near]
                sources += [int(one)] * len(found)
                targets += found.tolist()
                queue.extend(found)
    return sources, targets


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sources, targets = [], []
        for prints in batch["prints"]:
            src, dst = linked_tree(np.asarray(prints.values))
            sources += src
            targets += dst
        yield pa.RecordBatch.from_arrays([pa.array(sources, pa.int64()), pa.array(targets, pa.int64())], names=["src", "dst"])


def _groups(halves: DataFrame) -> DataFrame:
    """(group, side, half, n): halves that occur in several fingerprints, and pairs of halves that differ in one bit."""
    left_out = halves.select("side", "half", F.explode(F.sequence(F.lit(0), F.lit(HALF_BITS - 1))).alias("bit"))
    mask = F.expr("shiftleft(1L, bit)")
    variants = left_out.select(
        F.expr("shiftleft(side * 32L + bit, 32)").bitwiseOR(F.col("half").bitwiseAND(F.bitwise_not(mask))).alias("variant"),
        F.when(F.col("half").bitwiseAND(mask) == 0, 1).otherwise(2).alias("value"),
    )
    neighbours = variants.groupBy("variant").agg(F.bit_or("value").alias("values")).where("values = 3")
    pairs = neighbours.select(
        F.col("variant").alias("group"), F.expr("CAST(shiftright(variant, 37) AS int)").alias("side"),
        F.explode(F.expr("array(variant & 4294967295L, (variant & 4294967295L) | shiftleft(1L, CAST(shiftright(variant, 32) & 31 AS int)))")).alias("half"),
    ).join(halves, ["side", "half"])
    repeated = halves.where("n > 1").select("side", "half", F.expr("-1 - (shiftleft(CAST(side AS bigint), 32) | half)").alias("group"), "n")
    return pairs.select("group", "side", "half", "n").unionByName(repeated)


def simhash_groups(docs: DataFrame) -> DataFrame:
    """Group documents by chains of fingerprints that differ in at most three bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest doc_id of the group. NULL, empty and blank texts have the
    fingerprint zero and are linked like any other. Rows without a doc_id get their group's id too; a
    group of such rows only has none.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = docs.select("doc_id", "text").mapInArrow(_fingerprints, f"doc_id {id_type}, print bigint").transform(cut_lineage)
    prints = signed.groupBy("print").agg(F.min("doc_id").alias("lead")).transform(cut_lineage)
    members = prints.select("print", F.posexplode(F.expr("array(print & 4294967295L, shiftrightunsigned(print, 32))")).alias("side", "half"))
    halves = members.groupBy("side", "half").agg(F.count(F.lit(1)).alias("n")).transform(cut_lineage)
    groups = _groups(halves).transform(cut_lineage)
    # Only a group too large for one comparison is cut, and every pair of its blocks compared.
    sizes = groups.groupBy("group").agg(F.ceil(F.sum("n") / BLOCK_PRINTS).cast("int").alias("blocks"))
    compared = (
        groups.join(sizes, "group").join(members, ["side", "half"])
        .withColumn("block", F.expr("pmod(xxhash64(print), blocks)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .groupBy("group", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .agg(F.collect_list("print").alias("prints"))
    )
    links = compared.select("prints").mapInArrow(_confirmed, "src bigint, dst bigint").distinct()
    labelled = prints.join(connected_components(links).withColumnRenamed("node", "print"), "print", "left").select(
        "print", "lead", F.coalesce("component", "print").alias("component")
    )
    leads = labelled.groupBy("component").agg(F.min("lead").alias("component_id"))
    named = labelled.join(leads, "component").select("print", "component_id")
    return signed.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
