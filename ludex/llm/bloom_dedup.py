"""Exact duplicates by two passes over a Bloom filter: only possibly repeated rows are shuffled.

The first pass finds the filter bits that two or more rows fell on, the second
sends a row on to the exact comparison only if all its bits are such bits. In a
corpus with few copies nearly all rows pass straight through.

The filter is split into segments by hash. A task sends each segment the hashes
of its own distinct rows, a few bytes each, so a text with very many copies
counts once per task; one task per segment then sets the bits. The filter
grows with the number of rows up to ``max_filter_bytes``, which bounds what is
broadcast. Beyond that more rows take the exact way; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from ludex.llm.words import mix
from ludex.session import cut_lineage

SEGMENT_BITS = 1 << 21
BITS_PER_ROW = 16
MAX_FILTER_BYTES = 64 << 20
WHITE_SPACE = " \t\n\x0b\f\r"


def _bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two bit positions in its segment for each hash."""
    mask = np.uint64(SEGMENT_BITS - 1)
    return mix(hashes) & mask, mix(hashes + np.uint64(1)) & mask


def _segment(hashes: np.ndarray, segments: int) -> np.ndarray:
    return (mix(hashes ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(segments)).astype(np.int64)


def _packed_hashes(segments: int):
    """Per task and segment: its distinct hashes, those that occurred repeatedly listed twice."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = np.unique(batch["hash"].to_numpy().view(np.uint64), return_counts=True)
            found = np.repeat(found, np.minimum(counts, 2))
            of = _segment(found, segments)
            order = np.argsort(of, kind="stable")
            ids, starts = np.unique(of[order], return_index=True)
            parts = [p.tobytes() for p in np.split(found[order], starts[1:])] if len(ids) else []
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(parts, pa.binary())], names=["segment", "hashes"])

    return pack


def _shared_bits(rows: pd.DataFrame) -> pd.DataFrame:
    """The bits of one segment that two or more rows fell on."""
    hit = np.zeros(SEGMENT_BITS, np.uint8)
    for packed in rows["hashes"]:
        # A hash can set both its bits in one place; that alone doesn't make them shared.
        first, second = _bits(np.frombuffer(packed, np.uint64))
        for bits in (first, second[second != first]):
            hit = np.minimum(hit + np.minimum(np.bincount(bits.astype(np.int64), minlength=SEGMENT_BITS), 2), 2).astype(np.uint8)
    return pd.DataFrame({"segment": [rows["segment"].iloc[0]], "bits": [np.packbits(hit > 1).tobytes()]})


def possibly_repeated(rows: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Add ``maybe`` to rows with a bigint column ``hash``: false only if no other row has that hash."""
    spark = rows.sparkSession
    segments = max(1, min(rows.count() * BITS_PER_ROW, max_filter_bytes * 8) // SEGMENT_BITS)
    packed = rows.select("hash").mapInArrow(_packed_hashes(segments), "segment bigint, hashes binary")
    crowded = packed.groupBy("segment").applyInPandas(_shared_bits, "segment bigint, bits binary").collect()
    table = np.zeros((segments, SEGMENT_BITS // 8), np.uint8)
    for row in crowded:
        table[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(table)

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["hash"].to_numpy().view(np.uint64)
            segment, maybe = _segment(hashes, segments), np.ones(len(hashes), bool)
            for bits in _bits(hashes):
                byte = shared.value[segment, (bits >> np.uint64(3)).astype(np.int64)]
                maybe &= (byte >> (7 - (bits & np.uint64(7)).astype(np.uint8))) & 1 > 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(maybe)], names=[*batch.schema.names, "maybe"])

    return rows.mapInArrow(test, StructType([*rows.schema.fields, StructField("maybe", BooleanType())]))


def exact_duplicates(docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Group documents whose texts are equal once ASCII white space is deleted.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``keep_id`` (the doc_id of the row that
    stays: the longest original text, then the smallest doc_id), ``group_size``,
    ``kept`` (true for exactly one row of each group, also when rows repeat
    whole) and ``text_sha256`` of the text without white space.

    NULL counts as the empty text, and all blank texts are equal. A NULL doc_id
    loses against any other.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.translate(text, WHITE_SPACE, "").cast("binary"), 256)
    signed = docs.select("doc_id", F.length(text).alias("length"), digest.alias("text_sha256")).select(
        "*", F.xxhash64("text_sha256").alias("hash"), F.monotonically_increasing_id().alias("row")
    ).transform(cut_lineage)
    tested = possibly_repeated(signed, max_filter_bytes).transform(cut_lineage)

    passed = tested.where("NOT maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    repeated = tested.where("maybe")
    best = F.min(F.struct((-F.col("length")).alias("l"), F.col("doc_id").isNull().alias("n"), "doc_id", "row"))
    groups = repeated.groupBy("text_sha256").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
    compared = repeated.join(groups, "text_sha256").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256"
    )
    return passed.unionByName(compared)
