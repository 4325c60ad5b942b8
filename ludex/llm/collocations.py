"""Phrases whose words occur together far more often than apart, found by dynamic itemset counting.

The corpus is stored in shards that are scanned in a cycle. Single words are counted from
the start. A longer phrase joins in with the next shard as soon as it and both its
parts (all words but the last, all but the first) have reached the threshold, and is
counted until it has seen every shard once. So phrases of all lengths are counted
in the same scans, and two cycles suffice.

Whether a phrase has reached the threshold is read from small counters that phrases
share by hash. A counter is never below a phrase's own count, so no frequent phrase is
missed; a rare one that shares a counter with others is merely counted for nothing.
Exact counts are summed up once, at the end, and for those phrases only.

There are about as many counters as letters in the corpus. They are kept in segments, each summed
up in a task of its own, and no task holds them all. What every task gets is a table of
the counters that have reached the threshold, which only frequent phrases fill.
It has ``MAX_SLOTS`` places at most; neighbouring counters then share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.words import mix, slices, texts_of
from ludex.session import cut_lineage, fresh_work_dir

MIN_COUNT = 10
TOP = 2000
SHARDS = 4
CONTAINED_PERCENT = 50  # a phrase goes if a longer one makes up so much of its occurrences
MAX_SLOTS = 1 << 26
COUNTER_BITS = 36  # counters are numbered by so many bits of a phrase's hash at most
SEGMENT_BITS = 22
MAX_SEGMENTS_BITS = 12
NEVER = 255
_UNKNOWN_LANGUAGE = "und"
# Pieces end at these characters; tabs part words as spaces do.
_BORDERS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\n" * 10 + b" ")
_BORDER, _NOTHING = -1, -2
_STEP_SCHEMA = "segment int, counters binary, lang string, phrase string, words int, n bigint"


class _WordNumbers(dict):
    """Numbers for the words of one language, from a list that several languages share."""

    def __init__(self, words: list[bytes]):
        super().__init__({b"\n": _BORDER, b"": _NOTHING})
        self.words = words

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.words)
        self.words.append(word)
        return number


class _Slice:
    """The words of some documents as numbers, with borders between pieces, and a hash for each word and language."""

    def __init__(self, batch: pa.RecordBatch):
        self.words: list[bytes] = []
        languages: dict[str, _WordNumbers] = {}
        numbers, owners = [], []
        for lang, text in zip(batch["lang"].to_pylist(), texts_of(batch, "text")):
            known = languages.get(lang)
            if known is None:
                known = languages[lang] = _WordNumbers(self.words)
            before = len(self.words)
            numbers += map(known.__getitem__, text.lower().translate(_BORDERS).replace(b"\n", b" \n ").split(b" "))
            numbers.append(_BORDER)
            owners += [lang] * (len(self.words) - before)
        found = np.array(numbers, np.int64)
        self.text = found[found != _NOTHING]
        self.languages = owners
        seeds = {lang: xxhash.xxh3_64_intdigest(lang) for lang in languages}
        self.hashes = np.fromiter((xxhash.xxh3_64_intdigest(w, seeds[o]) for w, o in zip(self.words, owners)), np.uint64, len(owners))


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash for each pair of hashes, in order."""
    return mix(first * np.uint64(3) + mix(second))


def _packed(counted: np.ndarray) -> bytes:
    """Sorted numbers below 2^32 as compressed differences, byte by byte: about two bytes for each."""
    steps = np.diff(counted, prepend=counted.dtype.type(0)).astype(np.uint32)
    return pa.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * size, codec="zstd", asbytes=True), np.uint8).reshape(4, size)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.uint64)


def _scan(step: int, counter_bits: int, segment_bits: int, slots: int, table):
    """Count the phrases active in this step; in the first cycle, also list what the shared counters are to add."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = np.frombuffer(pa.decompress(table.value, slots, codec="zstd", asbytes=True), np.uint8)
        place = np.uint64(64 - (slots.bit_length() - 1))

        def reached_at(hashes: np.ndarray) -> np.ndarray:
            return since[(hashes >> place).astype(np.int64)]

        def additions(hashes: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
            """A row for each segment: its counters in order, each with what to add in the last four bits."""
            counter = np.concatenate(hashes) >> np.uint64(64 - counter_bits)
            added = np.sort(counter << np.uint64(4) | np.minimum(np.concatenate(counts), MIN_COUNT).astype(np.uint64))
            width = np.uint64(segment_bits + 4)
            segments, starts, sizes = np.unique(added >> width, return_index=True, return_counts=True)
            added &= (np.uint64(1) << width) - np.uint64(1)
            packed = [_packed(added[i : i + n]) for i, n in zip(starts, sizes)]
            return _rows(len(packed), segment=pa.array(segments.astype(np.int32)), counters=pa.array(packed, pa.binary()), n=pa.array(sizes, pa.int64()))

        def active(start: np.ndarray) -> np.ndarray:
            return (start <= step) & (step < start.astype(np.int64) + SHARDS)

        for batch in slices(batches, "text", 4_000_000):
            part = _Slice(batch)
            text, words, size = part.text, part.words, len(part.words)
            if not size:
                continue
            rows = []
            counts = np.bincount(text[text >= 0], minlength=size)
            if step < SHARDS:
                rows.append((1, range(size), words, counts))
            at = np.flatnonzero((text[:-1] >= 0) & (text[1:] >= 0))
            pairs, pair_of, pair_counts = np.unique(text[at] * size + text[at + 1], return_inverse=True, return_counts=True)
            one, two = pairs // size, pairs % size
            pair_hashes = _pairs(part.hashes[one], part.hashes[two])
            reached = reached_at(part.hashes)
            start = np.maximum(np.maximum(reached[one], reached[two]), reached_at(pair_hashes))
            chosen = np.flatnonzero(active(start))
            a, b = one[chosen].tolist(), two[chosen].tolist()
            rows.append((2, a, [words[i] + b" " + words[j] for i, j in zip(a, b)], pair_counts[chosen]))
            # Two neighbouring pairs that overlap in a word make three words.
            follows = np.flatnonzero(at[1:] == at[:-1] + 1)
            begins = start[pair_of]
            begins = np.maximum(begins[follows], begins[follows + 1])
            if step >= SHARDS:
                follows, begins = follows[begins <= step], begins[begins <= step]
            triples, where, triple_counts = np.unique(pair_of[follows] * size + text[at[follows] + 2], return_index=True, return_counts=True)
            left, last = triples // size, triples % size
            triple_hashes = _pairs(pair_hashes[left], part.hashes[last])
            if step < SHARDS:
                yield additions([part.hashes, pair_hashes, triple_hashes], [counts, pair_counts, triple_counts])
            chosen = np.flatnonzero(active(np.maximum(begins[where], reached_at(triple_hashes))))
            a, b, c = one[left[chosen]].tolist(), two[left[chosen]].tolist(), last[chosen].tolist()
            rows.append((3, a, [b" ".join((words[i], words[j], words[k])) for i, j, k in zip(a, b, c)], triple_counts[chosen]))
            for length, owners, phrases, n in rows:
                yield _rows(len(phrases), lang=pa.array([part.languages[i] for i in owners], pa.string()),
                            phrase=pa.array(phrases, pa.binary()).cast(pa.string()), words=pa.array(np.full(len(phrases), length, np.int32)), n=pa.array(n, pa.int64()))

    return scan


def _rows(count: int, **columns: pa.Array) -> pa.RecordBatch:
    """A batch of the step schema, with NULL in columns that aren't given."""
    kinds = {"segment": pa.int32(), "counters": pa.binary(), "lang": pa.string(), "phrase": pa.string(), "words": pa.int32(), "n": pa.int64()}
    return pa.RecordBatch.from_arrays([columns[name] if name in columns else pa.nulls(count, kind) for name, kind in kinds.items()], names=list(kinds))


def _merged_counters(segment_bits: int, places: int):
    """Sum up one segment; ``reached`` has a bit for each of its places in the table."""

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        added = np.concatenate([_unpacked(packed, n) for packed, n in zip(rows["counters"], rows["n"])])
        total = np.bincount((added >> np.uint64(4)).astype(np.int64), added & np.uint64(15), 1 << segment_bits)
        total = np.minimum(total, MIN_COUNT).astype(np.uint64)
        used = np.flatnonzero(total).astype(np.uint64)
        reached = np.packbits((total >= MIN_COUNT).reshape(places, -1).any(axis=1)).tobytes()
        return pd.DataFrame({"segment": rows["segment"].iloc[:1], "counters": [_packed(used << np.uint64(4) | total[total > 0])], "n": [len(used)], "reached": [reached]})

    return merge


def phrase_counts(docs: DataFrame) -> DataFrame:
    """(lang, phrase, words, n) of every phrase of one to three words that occurs ``MIN_COUNT`` times, and of all single words."""
    spark = docs.sparkSession
    folder = fresh_work_dir(spark, "phrases")
    rows = docs.select(F.coalesce("lang", F.lit(_UNKNOWN_LANGUAGE)).alias("lang"), "text")
    rows.withColumn("shard", F.monotonically_increasing_id() % SHARDS).write.partitionBy("shard").parquet(f"{folder}/shards")
    stored = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/shards")
    letters = stored.agg(F.sum(F.length("text"))).first()[0] or 0
    counter_bits = min(COUNTER_BITS, max(16, (letters // 2).bit_length()))
    slots = min(MAX_SLOTS, 1 << counter_bits)
    segment_bits = max(min(counter_bits, SEGMENT_BITS), counter_bits - min(MAX_SEGMENTS_BITS, slots.bit_length() - 1))
    places = slots >> (counter_bits - segment_bits)
    merge = _merged_counters(segment_bits, places)
    since = np.full(slots, NEVER, np.uint8)
    for step in range(2 * SHARDS):
        table = spark.sparkContext.broadcast(pa.compress(since.tobytes(), codec="zstd", asbytes=True))
        shard = stored.where(F.col("shard") == step % SHARDS).select("lang", "text")
        shard.mapInArrow(_scan(step, counter_bits, segment_bits, slots, table), _STEP_SCHEMA).write.parquet(f"{folder}/steps/{step}")
        if step < SHARDS:
            added = spark.read.schema(_STEP_SCHEMA).parquet(f"{folder}/steps/{step}").where("segment IS NOT NULL").select("segment", "counters", "n")
            if step:
                added = added.unionByName(spark.read.parquet(f"{folder}/counters/{step - 1}").drop("reached"))
            added.groupBy("segment").applyInPandas(merge, "segment int, counters binary, n bigint, reached binary").write.parquet(f"{folder}/counters/{step}")
            for row in spark.read.parquet(f"{folder}/counters/{step}").select("segment", "reached").collect():
                reached = np.unpackbits(np.frombuffer(row["reached"], np.uint8), count=places).astype(bool)
                of_segment = since[row["segment"] * places :][:places]
                of_segment[reached & (of_segment == NEVER)] = step + 1
        table.destroy()
    counted = spark.read.schema(_STEP_SCHEMA).parquet(*[f"{folder}/steps/{step}" for step in range(2 * SHARDS)]).where("phrase IS NOT NULL")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(f"words = 1 OR n >= {MIN_COUNT}")


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two or three words of each language that are most than the sum of their parts.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. A phrase
    lies within a piece of text between punctuation marks or line breaks. It is cut in two where its
    parts are bound most loosely: ``score`` is a million times a^2 / (l * r), rounded down, for the
    cut where that is lowest, with ``a`` occurrences of the phrase, ``l`` of its first part
    and ``r`` of the rest. A phrase goes if a longer one with at least half its occurrences contains it.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of that language) and
    ``score``. A NULL language is called ``und``; NULL and empty texts have no words. Repeated rows count repeatedly.
    """
    counts = phrase_counts(docs).transform(cut_lineage)
    totals = counts.where("words = 1").groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.where(F.col("n") >= MIN_COUNT)
    phrases = frequent.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    joined = [F.array_join(F.slice("w", start, length), " ") for start, length in ((1, F.col("k")), (F.col("k") + 1, F.col("words") - F.col("k")))]
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))).select("lang", "phrase", "words", "a", "k", joined[0].alias("first"), joined[1].alias("rest"))
    cuts = cuts.join(frequent.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(frequent.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    # Decimals hold the products exactly.
    wide = {c: f"CAST({c} AS DECIMAL(19, 0))" for c in "alr"}
    score = F.expr(f"CAST(1000000 * ({wide['a']} * {wide['a']}) AS DECIMAL(38, 0)) div ({wide['l']} * {wide['r']})")
    loosest = cuts.withColumn("score", score).groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    longer = phrases.where("words > 2").select("lang", "a", F.explode(F.array(F.array_join(F.slice("w", 1, 2), " "), F.array_join(F.slice("w", 2, 2), " "))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    alone = loosest.join(longer, ["lang", "phrase"], "left").where(F.expr(f"within IS NULL OR 100 * within < {CONTAINED_PERCENT} * a"))
    ranked = alone.select("lang", "phrase", "a", "cut.*").withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    ).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
